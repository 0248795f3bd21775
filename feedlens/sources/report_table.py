"""The stored dimension report: a Parquet table partitioned by ``event_date``.

A day is the unit of replacement.  Writing a day overwrites exactly that
partition (static partition overwrite), so a rerun or a load that stopped
half-way leaves one copy of the day, and a day that turned out empty loses its
stale rows.  Ranges of days are written in one job with dynamic partition
overwrite, which commits all touched days together.
"""

from __future__ import annotations

from collections.abc import Iterable
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.functions.columns import as_date
from feedlens.session import checkpointed
from feedlens.sources.tables import REPORT_COLUMNS, quote_name

REPORT_DDL = """
CREATE TABLE IF NOT EXISTS {table} (
    event_date DATE,
    dimension STRING,
    dimension_value STRING,
    views BIGINT,
    likes BIGINT,
    messages_received BIGINT,
    messages_sent BIGINT,
    users_received BIGINT,
    users_sent BIGINT
) USING parquet
PARTITIONED BY (event_date)
{location}
"""

DATA_COLUMNS = [c for c in REPORT_COLUMNS if c != "event_date"]


def create_report_table(spark: SparkSession, table: str, location: str | None = None) -> None:
    """Create the typed report table once; a no-op when it already exists."""
    loc = f"LOCATION '{location}'" if location else ""
    spark.sql(REPORT_DDL.format(table=quote_name(table), location=loc))


def typed_report(rows: DataFrame) -> DataFrame:
    """Cast and order a report frame as the table stores it (partition column last)."""
    return rows.select(*[F.col(c).cast(t) for c, t in [
        ("dimension", "string"), ("dimension_value", "string"), ("views", "long"),
        ("likes", "long"), ("messages_received", "long"), ("messages_sent", "long"),
        ("users_received", "long"), ("users_sent", "long"), ("event_date", "date")]])


def replace_day(spark: SparkSession, table: str, rows: DataFrame, day) -> None:
    """Overwrite partition ``day`` with ``rows`` (rows of other days are ignored)."""
    d = as_date(day)
    view = f"report_rows_{d:%Y%m%d}_{abs(hash(table)) % 10**8}"
    typed_report(rows.where(F.col("event_date") == F.lit(d))).createOrReplaceTempView(view)
    cols = ", ".join(DATA_COLUMNS)
    spark.sql(f"INSERT OVERWRITE TABLE {quote_name(table)} PARTITION (event_date = DATE'{d}') "
              f"SELECT {cols} FROM {view}")
    spark.catalog.dropTempView(view)


@contextmanager
def dynamic_partition_overwrite(spark: SparkSession):
    """Within the block, an overwrite replaces only the partitions it writes."""
    key = "spark.sql.sources.partitionOverwriteMode"
    before = spark.conf.get(key, "static")
    spark.conf.set(key, "dynamic")
    try:
        yield
    finally:
        spark.conf.set(key, before)


def replace_days(spark: SparkSession, table: str, rows: DataFrame, days: Iterable) -> None:
    """Overwrite the partitions of ``days`` with ``rows`` in one job.

    ``rows`` is checkpointed first (a report is a few rows per day), so the
    days it holds are known without recomputing it.  Those days are replaced by
    dynamic partition overwrite; days of the list with no rows are cleared with
    an empty static overwrite, so stale rows never survive.
    """
    wanted = sorted({as_date(d) for d in days})
    if not wanted:
        return
    typed = checkpointed(typed_report(rows.where(F.col("event_date").isin(wanted))))
    present = {r[0] for r in typed.select("event_date").distinct().collect()}
    if present:
        with dynamic_partition_overwrite(spark):
            typed.write.insertInto(table, overwrite=True)
    for d in wanted:
        if d not in present:
            replace_day(spark, table, typed.limit(0), d)


def append_rows(rows: DataFrame, table: str) -> None:
    """Plain append, kept for loads that must not touch existing rows."""
    typed_report(rows).write.insertInto(table, overwrite=False)


def read_report(spark: SparkSession, table: str) -> DataFrame:
    """The whole report table in its nine-column order."""
    return spark.table(table).select(*REPORT_COLUMNS)
