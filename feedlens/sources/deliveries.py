"""Loads of events that the collector may deliver more than once.

All deliveries of an event carry its ``event_id``, and the one that was loaded
last counts.  It is checked, and the event is stored once: in the feed's or the
messages' table on its UTC day, or in quarantine on the day it was loaded.  A
later delivery takes the stored event's place wherever that is, and an earlier
or equal one changes nothing, so reruns and repeated files are harmless.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedlens.functions.columns import utc_day
from feedlens.session import checkpointed
from feedlens.sources.ingest import feed_reject_reason, message_reject_reason
from feedlens.sources.partitions import MARK, path_exists, replace_partitions
from feedlens.sources.tables import DELIVERY_SCHEMA

FEED, MESSAGE, QUARANTINE = "feed", "message", "quarantine"
BAD_LOG = "bad_log"
KEYS = ["kind", "day"]
STORED_SCHEMA = T.StructType([
    *DELIVERY_SCHEMA.fields, T.StructField("reject_reason", T.StringType()),
    T.StructField("kind", T.StringType()), T.StructField("day", T.DateType())])


def latest_deliveries(deliveries: DataFrame) -> DataFrame:
    """The delivery of each event that was loaded last; of different ones loaded at once, the greatest row."""
    rest = [c for c in deliveries.columns if c not in ("event_id", "loaded_at")]
    last = deliveries.groupBy("event_id").agg(F.max(F.struct("loaded_at", *rest)).alias("last"))
    return last.select("event_id", "last.*").select(*deliveries.columns)


def reject_reason(start: dt.datetime, end: dt.datetime) -> Column:
    """First failing reason of a delivery, or null for a valid one."""
    return (F.when(F.col("log") == FEED, feed_reject_reason(start, end))
            .when(F.col("log") == MESSAGE, message_reject_reason(start, end))
            .otherwise(F.lit(BAD_LOG)))


def _placed(deliveries: DataFrame, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """Deliveries with their reject reason and the partition that they belong in."""
    valid = F.col("reject_reason").isNull()
    return deliveries.withColumn("reject_reason", reject_reason(start, end)).withColumns({
        "kind": F.when(valid, F.col("log")).otherwise(F.lit(QUARANTINE)),
        "day": F.when(valid, utc_day("time")).otherwise(utc_day("loaded_at"))})


def _stored(spark: SparkSession, target: str) -> DataFrame:
    if not path_exists(spark, target):
        return spark.createDataFrame([], STORED_SCHEMA)
    return spark.read.schema(STORED_SCHEMA).parquet(target).where(F.coalesce("reject_reason", F.lit("")) != MARK)


def load_deliveries(spark: SparkSession, deliveries: DataFrame, target: str,
                    start: dt.datetime, end: dt.datetime) -> None:
    """Merge ``deliveries`` into the events stored under ``target``; times in [start, end) are valid.

    Only ids and load times of the stored events are read to find what the new
    deliveries replace, and only the days that change are written again, all in
    one commit.  A load that stops before or within it can simply be run again.
    """
    new = checkpointed(_placed(latest_deliveries(deliveries.select(*DELIVERY_SCHEMA.names)), start, end))
    stored = _stored(spark, target)
    key = ["event_id", "loaded_at", *KEYS]
    earlier = stored.select(*key).join(new.select("event_id", F.col("loaded_at").alias("new_loaded_at")), "event_id")
    earlier = checkpointed(earlier.withColumn("replaced", F.col("loaded_at") < F.col("new_loaded_at")))
    coming = new.join(earlier.where("NOT replaced").select("event_id").distinct(), "event_id", "left_anti")
    gone = earlier.where("replaced").select(*key)
    scope = [tuple(r) for r in gone.select(*KEYS).union(coming.select(*KEYS)).distinct().collect()]
    if not scope:
        return
    partitions = [F.struct(*[F.lit(v).alias(k) for k, v in zip(KEYS, values)]) for values in scope]
    kept = stored.where(F.struct(*KEYS).isin(partitions)).join(gone, key, "left_anti")
    replace_partitions(kept.unionByName(coming), target, KEYS, scope)


def read_events(spark: SparkSession, target: str, log: str | None = None) -> DataFrame:
    """The stored valid events, of one log or of both, with their day."""
    kind = F.col("kind").isin(FEED, MESSAGE) if log is None else F.col("kind") == log
    return _stored(spark, target).where(kind).select(*DELIVERY_SCHEMA.names, "day")


def read_rejected_events(spark: SparkSession, target: str) -> DataFrame:
    """The events in quarantine, each with its reason."""
    return _stored(spark, target).where(F.col("kind") == QUARANTINE).select(*DELIVERY_SCHEMA.names, "reject_reason")
