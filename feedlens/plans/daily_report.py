"""The daily dimension report job, its idempotent load, backfill and clean-up.

The job computes yesterday's report in one plan (scans, user-grain aggregates,
one join, one expand, one aggregate) and replaces that day's partition of the
report table, so reruns and stopped loads never leave two copies of a day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedlens.session import checkpointed
from feedlens.functions.columns import as_date, today
from feedlens.operators.rollup import report_for_days
from feedlens.sources import report_table as rt


def report_day(run_date=None) -> dt.date:
    """The day a run reports on: the day before the run date (default today)."""
    return as_date(run_date or today()) - dt.timedelta(days=1)


def run_daily_report(spark: SparkSession, feed: DataFrame, messages: DataFrame, table: str,
                     run_date=None, location: str | None = None,
                     unknown_label: str | None = None, mode: str = "replace") -> DataFrame:
    """Create the report table if absent, store yesterday's rows, return them.

    ``mode='replace'`` (the default) overwrites the day's partition, so reruns
    leave one copy; ``mode='append'`` adds the rows as a plain load would.
    """
    if mode not in ("replace", "append"):
        raise ValueError(f"unknown mode {mode!r}")
    day = report_day(run_date)
    rt.create_report_table(spark, table, location)
    rows = report_for_days(feed, messages, day, day, unknown_label=unknown_label)
    if mode == "append":
        rt.append_rows(rows, table)
    else:
        rt.replace_day(spark, table, rows, day)
    return rt.read_report(spark, table).where(F.col("event_date") == F.lit(day))


PROGRESS_SCHEMA = T.StructType([T.StructField("day", T.DateType())])


def completed_days(spark: SparkSession, progress_dir: str) -> set[dt.date]:
    """Days a backfill has already stored (one marker row per finished day)."""
    try:
        rows = (spark.read.option("recursiveFileLookup", "true").schema(PROGRESS_SCHEMA)
                .parquet(progress_dir).collect())
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return set()
        raise
    return {r[0] for r in rows}


def mark_done(spark: SparkSession, progress_dir: str, days: list[dt.date]) -> None:
    """Record ``days`` as stored (one small marker file per chunk of days)."""
    name = f"{days[0]:%Y-%m-%d}_{days[-1]:%Y-%m-%d}"
    (spark.createDataFrame([(d,) for d in days], PROGRESS_SCHEMA).coalesce(1)
     .write.mode("overwrite").parquet(f"{progress_dir}/{name}"))


def backfill_report(spark: SparkSession, feed: DataFrame, messages: DataFrame, table: str,
                    first_day, last_day, progress_dir: str, location: str | None = None,
                    days_per_job: int = 7) -> DataFrame:
    """Rebuild the report for every day of a range, resumable after a stop.

    Days not yet marked done are processed in chunks of ``days_per_job``: one
    pass over the logs computes the chunk's days (each from its own rows), one
    dynamic-partition write replaces exactly those days, and only then are
    they marked done.  A restart skips marked days and resumes at the first
    missing one; since a day's write replaces its partition, redoing an
    unmarked day never stores it twice.  Returns the whole table afterwards.
    """
    rt.create_report_table(spark, table, location)
    first, last = as_date(first_day), as_date(last_day)
    days = [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]
    done = completed_days(spark, progress_dir)
    todo = [d for d in days if d not in done]
    for start in range(0, len(todo), days_per_job):
        chunk = todo[start:start + days_per_job]
        rows = report_for_days(feed, messages, chunk[0], chunk[-1])
        rt.replace_days(spark, table, rows, chunk)
        mark_done(spark, progress_dir, chunk)
    return rt.read_report(spark, table)


def deduplicate_report(spark: SparkSession, table: str) -> DataFrame:
    """Collapse exact repeated rows of the report table and store the result in its place.

    The distinct rows are checkpointed, written beside the table, and take the
    place of each day's rows only when all of them are written; a job that fails
    before leaves the table as it was.  Rows that differ in any column stay.
    """
    distinct = checkpointed(rt.read_report(spark, table).distinct())
    with rt.dynamic_partition_overwrite(spark):
        rt.typed_report(distinct).write.insertInto(table, overwrite=True)
    return rt.read_report(spark, table)
