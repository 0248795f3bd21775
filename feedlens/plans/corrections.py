"""Corrections of stored daily reports for events that arrive or are mended later.

Each day's report is stored twice when it first runs: in the current table, and
in one that keeps the figures as first reported.  A later run finds the days
that new deliveries touch and replaces only these in the current table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.functions.columns import as_date, utc_day, utc_midnight
from feedlens.operators.rollup import MEASURES, report_for_days
from feedlens.session import checkpointed
from feedlens.sources import report_table as rt
from feedlens.sources.deliveries import FEED, MESSAGE, latest_deliveries, reject_reason

#: A day's report first runs so long after the day began: at 23:00 UTC on the next day.
FIRST_RUN = dt.timedelta(hours=47)
SLICE = ["event_date", "dimension", "dimension_value"]


def report_from_deliveries(deliveries: DataFrame, first_day, last_day, valid: tuple[dt.datetime, dt.datetime]) -> DataFrame:
    """The dimension report of a range of days from the valid events, each counted by its latest delivery."""
    events = latest_deliveries(deliveries).where(reject_reason(*valid).isNull())
    return report_for_days(events.where(F.col("log") == FEED), events.where(F.col("log") == MESSAGE), first_day, last_day)


def store_first_report(spark: SparkSession, deliveries: DataFrame, day, current: str, reported: str,
                       valid: tuple[dt.datetime, dt.datetime]) -> None:
    """Store the report of ``day`` from what was loaded before its first run; a day stored before stays as it is."""
    for table in (current, reported):
        rt.create_report_table(spark, table)
    if not rt.read_report(spark, reported).where(F.col("event_date") == F.lit(as_date(day))).isEmpty():
        return
    known = deliveries.where(F.col("loaded_at") < F.lit(utc_midnight(day) + FIRST_RUN))
    rows = checkpointed(report_from_deliveries(known, day, day, valid))
    for table in (current, reported):  # the kept figures last: a run that stops between the two is simply repeated
        rt.replace_day(spark, table, rows, day)


def _first_run(day: Column) -> Column:
    return F.timestamp_seconds(F.unix_date(day) * 86400 + int(FIRST_RUN.total_seconds()))


def changed_days(deliveries: DataFrame, days: list[dt.date]) -> list[dt.date]:
    """Those of ``days`` with an event, in any of its deliveries, that was delivered after the day's first run."""
    since = utc_midnight(min(days)) + FIRST_RUN
    late = deliveries.where(F.col("loaded_at") >= F.lit(since)).groupBy("event_id").agg(F.max("loaded_at").alias("last"))
    touched = deliveries.select("event_id", utc_day("time").alias("day")).where(F.col("day").isin(days)).join(late, "event_id")
    return sorted(r[0] for r in touched.where(F.col("last") >= _first_run(F.col("day"))).select("day").distinct().collect())


def correct_reports(spark: SparkSession, deliveries: DataFrame, days: list[dt.date], current: str,
                    valid: tuple[dt.datetime, dt.datetime]) -> list[dt.date]:
    """Replace the stored reports of the days whose events changed, and return these days."""
    changed = changed_days(deliveries, days) if days else []
    if changed:
        rt.replace_days(spark, current, report_from_deliveries(deliveries, changed[0], changed[-1], valid), changed)
    return changed


def corrections(reported: DataFrame, current: DataFrame) -> DataFrame:
    """Each figure as first reported and as it is now; a version without the slice gives null."""
    before, after = (report.unpivot(SLICE, list(MEASURES), "measure", name)
                     for report, name in ((reported, "reported"), (current, "final")))
    change = F.coalesce("final", F.lit(0)) - F.coalesce("reported", F.lit(0))
    return before.join(after, [*SLICE, "measure"], "full").withColumn("change", change)
