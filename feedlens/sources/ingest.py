"""Validated loads of the raw logs: valid rows to a day-partitioned table, the rest quarantined.

A row is rejected with the first failing reason, in order: 'missing_key' (a
null id or time), 'bad_action' (feed only: action not exactly 'view' or
'like'), 'out_of_span' (time outside the accepted span, end exclusive).
Valid rows pass unchanged plus ``day``, their UTC date; repeated rows are kept,
since they cannot be told apart from real repeats.

A load reads its input once and writes one table partitioned by
``status`` ('valid' or 'quarantine') and ``day``: the valid rows are the
``status=valid`` partitions, the quarantine all others, each row carrying its
``reject_reason``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedlens.functions.columns import LIKE, VIEW, utc_day, utc_instant
from feedlens.sources.partitions import MARK, replace_partitions
from feedlens.sources.tables import FEED_SCHEMA, MESSAGE_SCHEMA

MISSING_KEY, BAD_ACTION, OUT_OF_SPAN = "missing_key", "bad_action", "out_of_span"


def _span(start: dt.datetime, end: dt.datetime) -> Column:
    t = F.col("time")
    return (t >= F.lit(utc_instant(start))) & (t < F.lit(utc_instant(end)))


def feed_reject_reason(start: dt.datetime, end: dt.datetime) -> Column:
    """First failing reason of a feed row, or null for a valid row."""
    return (F.when(F.col("user_id").isNull() | F.col("time").isNull(), F.lit(MISSING_KEY))
            .when(~F.coalesce(F.col("action").isin(VIEW, LIKE), F.lit(False)), F.lit(BAD_ACTION))
            .when(~_span(start, end), F.lit(OUT_OF_SPAN)))


def message_reject_reason(start: dt.datetime, end: dt.datetime) -> Column:
    """First failing reason of a message row, or null for a valid row."""
    return (F.when(F.col("user_id").isNull() | F.col("receiver_id").isNull()
                   | F.col("time").isNull(), F.lit(MISSING_KEY))
            .when(~_span(start, end), F.lit(OUT_OF_SPAN)))


VALID, QUARANTINE = "valid", "quarantine"


def validate(df: DataFrame, reason: Column) -> DataFrame:
    """Add ``reject_reason`` (null for valid rows), ``status`` and ``day``."""
    return (df.withColumn("reject_reason", reason)
            .withColumn("status", F.when(F.col("reject_reason").isNull(), F.lit(VALID))
                        .otherwise(F.lit(QUARANTINE)))
            .withColumn("day", utc_day("time")))


def valid_rows(checked: DataFrame) -> DataFrame:
    """The valid rows of a validated frame, as loaded (input columns plus day)."""
    return checked.where(F.col("reject_reason").isNull()).drop("reject_reason", "status")


def rejected_rows(checked: DataFrame) -> DataFrame:
    """The rejected rows with their reason and day."""
    return checked.where(F.col("reject_reason").isNotNull()).drop("status")


def stored_schema(schema: T.StructType) -> T.StructType:
    """Schema of a stored validated table: input columns, reason, status, day."""
    return T.StructType([*schema.fields, T.StructField("reject_reason", T.StringType()),
                         T.StructField("status", T.StringType()), T.StructField("day", T.DateType())])


def load_validated(spark: SparkSession, source_path: str, schema: T.StructType, reason: Column,
                   target: str, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """Read ``source_path`` with ``schema`` and store it validated under ``target``.

    Replaces all stored days from ``start`` to ``end``, also those the source has
    no more rows of, and leaves the others: loads of different days add up, and
    a rerun leaves every row of the source in one place.  Each range of days has
    a quarantine of its own.  Returns the stored valid rows.
    """
    first, last = utc_instant(start).date(), (utc_instant(end) - dt.timedelta(microseconds=1)).date()
    own = f"{QUARANTINE} {first} {last}"
    valid = F.col("status") == VALID
    checked = validate(spark.read.schema(schema).parquet(source_path), reason).withColumns({
        "status": F.when(valid, F.lit(VALID)).otherwise(F.lit(own)),
        "day": F.when(valid, F.col("day")).otherwise(F.lit(first))})  # a rejected row may have any time or none
    days = [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]
    replace_partitions(checked, target, ["status", "day"], [(own, first), *[(VALID, day) for day in days]])
    return read_validated(spark, target, schema)


def read_validated(spark: SparkSession, target: str, schema: T.StructType) -> DataFrame:
    """The stored valid rows, typed, with ``day`` last (only valid partitions are read)."""
    return (spark.read.schema(stored_schema(schema)).parquet(target)
            .where((F.col("status") == VALID) & F.col("reject_reason").isNull()).select(*schema.fieldNames(), "day"))


def read_quarantine(spark: SparkSession, target: str, schema: T.StructType) -> DataFrame:
    """The stored rejected rows with their reason and day."""
    return (spark.read.schema(stored_schema(schema)).parquet(target)
            .where((F.col("status") != VALID) & (F.col("reject_reason") != MARK))
            .withColumn("day", utc_day("time")).drop("status"))


def load_feed(spark: SparkSession, source_path: str, target: str,
              start: dt.datetime, end: dt.datetime) -> DataFrame:
    """Validated load of a feed log accepting times in [start, end)."""
    return load_validated(spark, source_path, FEED_SCHEMA, feed_reject_reason(start, end), target,
                          start, end)


def load_messages(spark: SparkSession, source_path: str, target: str,
                  start: dt.datetime, end: dt.datetime) -> DataFrame:
    """Validated load of a message log accepting times in [start, end)."""
    return load_validated(spark, source_path, MESSAGE_SCHEMA, message_reject_reason(start, end),
                          target, start, end)


def reject_summary(checked: DataFrame, source_table: str) -> DataFrame:
    """Rows lost to validation per reason (reasons with no rows are absent)."""
    return (rejected_rows(checked).groupBy("reject_reason").agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(source_table).alias("source_table"),
                    F.col("reject_reason").alias("reason"), "rows"))
