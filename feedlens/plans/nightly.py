"""The nightly run over a catalog database: dimension report, KPI trend and metric monitor.

The inputs are the database's tables, and each result is stored in a table of
its own there, which is created by the first run.  A rerun replaces the rows of
its run date and no others.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.functions.columns import as_date, today
from feedlens.operators import kpi, monitoring
from feedlens.plans import daily_report
from feedlens.sources import report_table
from feedlens.sources.tables import Database, quote_name, read_alert_rules, read_feed, read_messages

DIMENSION_REPORT, KPI_TREND, METRIC_MONITOR = "dimension_report", "kpi_trend", "metric_monitor"


def store_run(rows: DataFrame, table: str, run_date: dt.date) -> None:
    """Make ``rows`` the table's rows of ``run_date``; the table is created if absent."""
    spark, name = rows.sparkSession, quote_name(table)
    columns = ", ".join(f"{quote_name(f.name)} {f.dataType.simpleString()}" for f in rows.schema.fields)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({columns}, run_date DATE) USING parquet PARTITIONED BY (run_date)")
    chosen = ", ".join(quote_name(c) for c in rows.columns)
    spark.sql(f"INSERT OVERWRITE TABLE {name} PARTITION (run_date = DATE'{run_date}') SELECT {chosen} FROM {{rows}}",
              rows=rows)


def numbers(rows: DataFrame, job: str, part, item, measures: list[str]) -> DataFrame:
    """One row for each number of ``rows``: (job, part, item, measure, value)."""
    doubles = rows.select(F.lit(job).alias("job"), part.alias("part"), item.alias("item"),
                          *[F.col(m).cast("double") for m in measures])
    return doubles.unpivot(["job", "part", "item"], measures, "measure", "value")


def run_nightly(spark: SparkSession, database: str, run_date=None) -> DataFrame:
    """Run all three jobs for ``run_date`` (default today) and return their stored numbers as one list."""
    run, tables = as_date(run_date or today()), Database(database)
    report, trend, monitor = (f"{database}.{t}" for t in (DIMENSION_REPORT, KPI_TREND, METRIC_MONITOR))
    feed, messages = read_feed(spark, tables), read_messages(spark, tables)
    daily_report.run_daily_report(spark, feed, messages, report, run_date=run)
    store_run(kpi.kpi_trend(feed, run), trend, run)
    store_run(monitoring.run_monitor(feed, messages, read_alert_rules(spark, tables), run), monitor, run)
    return read_nightly(spark, database, run)


def read_nightly(spark: SparkSession, database: str, run_date) -> DataFrame:
    """All numbers that the nightly run of ``run_date`` stored; a null number has a null value."""
    run = as_date(run_date)
    report, trend, monitor = (
        spark.table(quote_name(f"{database}.{t}")) for t in (DIMENSION_REPORT, KPI_TREND, METRIC_MONITOR))
    day = daily_report.report_day(run)
    measures = [c for c in report_table.DATA_COLUMNS if c not in ("dimension", "dimension_value")]
    return (numbers(report.where(F.col("event_date") == F.lit(day)), DIMENSION_REPORT, F.col("dimension"),
                    F.col("dimension_value"), measures)
            .union(numbers(trend.where(F.col("run_date") == F.lit(run)), KPI_TREND, F.lit("day"),
                           F.date_format("day", "yyyy-MM-dd"), ["dau", "views", "likes", "ctr"]))
            .union(numbers(monitor.where(F.col("run_date") == F.lit(run)), METRIC_MONITOR, F.col("os"), F.col("metric"),
                           ["latest_value", "outliers", "points"])))
