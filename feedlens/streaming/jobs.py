"""Continuous jobs: loads, bucket metrics, alerts, KPIs and the dimension report.

Every aggregating job stores each micro-batch's own counts in a folder of that
batch's number, and a reader adds them up.  A batch that is replayed after a
stop writes its own folder again and touches no other, so a stop at any moment
loses and repeats nothing.  No row is dropped however late it arrives, and the
jobs keep no state between batches.

A job can also keep a table of results current.  After each batch it works out
the days that the batch has rows of again, from all counts of these days, and
replaces them in the table.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedlens.functions.columns import (
    LIKE, VIEW, age_band, bucket_start, count_action, gender_label, ratio, time_between, utc_day,
)
from feedlens.operators import monitoring, rollup
from feedlens.sources import ingest
from feedlens.sources.tables import FEED_SCHEMA, MESSAGE_SCHEMA, REPORT_COLUMNS, REPORT_SCHEMA
from feedlens.streaming.sources import days_of_batch, read_batches, read_stream, replace_stored_days, write_batch


def _start(writer, checkpoint: str, available_now: bool, interval: str) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    writer = (writer.trigger(availableNow=True) if available_now
              else writer.trigger(processingTime=interval))
    return writer.start()


# ---------------------------------------------------------------- validated load

def ingest_feed(spark: SparkSession, source: str, target: str, checkpoint: str,
                start: dt.datetime, end: dt.datetime, available_now: bool = True,
                interval: str = "1 minute", files_per_trigger: int | None = None
                ) -> StreamingQuery:
    """Validate arriving feed rows into one table partitioned by (status, day).

    The file sink commits each micro-batch exactly once through its metadata
    log: a restart neither loses nor repeats rows.  Valid rows are the
    ``status=valid`` partitions, the quarantine the others (with a reason).
    Rows are dealt by partition first: a task that writes sorts its rows by
    partition, and what one reads from a packed file may not fit its memory.
    """
    checked = ingest.validate(read_stream(spark, source, FEED_SCHEMA, files_per_trigger),
                              ingest.feed_reject_reason(start, end))
    writer = (checked.hint("rebalance", "status", "day").writeStream.format("parquet").partitionBy("status", "day")
              .option("path", target))
    return _start(writer, checkpoint, available_now, interval)


# ---------------------------------------------------------------- counts of each batch

Publish = Callable[[SparkSession, list[dt.date]], None]


def _counted(rows: DataFrame, keys: list, counts: list, target: str, checkpoint: str, available_now: bool,
             interval: str, publish: Publish | None = None) -> StreamingQuery:
    """Store every micro-batch's own counts by ``keys``, among them ``day``, then ``publish`` the days it touched."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.groupBy(*keys).agg(*counts), target, batch_id)
        if publish and (days := days_of_batch(batch.sparkSession, target, batch_id)):
            publish(batch.sparkSession, days)

    return _start(rows.writeStream.foreachBatch(sink), checkpoint, available_now, interval)


FEED_BUCKETS = "bucket timestamp, os string, active_users long, likes long, views long, day date"
MESSAGE_BUCKETS = "bucket timestamp, os string, messages long, day date"


def feed_buckets(spark: SparkSession, source: str, target: str, checkpoint: str,
                 start: dt.datetime, end: dt.datetime, every: int = monitoring.BUCKET_SECONDS,
                 available_now: bool = True, interval: str = "1 minute", files_per_trigger: int | None = None,
                 rules: DataFrame | None = None, alerts: str | None = None) -> StreamingQuery:
    """Count feed events per (bucket, os) as they arrive; late rows count in their own bucket.

    With ``rules`` and ``alerts``, every bucket is checked as soon as it has rows, and again when late ones arrive.
    """

    def publish(session: SparkSession, days: list[dt.date]) -> None:
        _store_alerts(read_feed_buckets(session, target, days), session.createDataFrame([], MESSAGE_BUCKETS), rules,
                      f"{alerts}/log=feed")

    rows = read_stream(spark, source, FEED_SCHEMA, files_per_trigger).where(time_between("time", start, end))
    return _counted(rows, [bucket_start("time", every).alias("bucket"), "os", utc_day("time").alias("day")],
                    [F.count(F.lit(1)).alias("active_users"), count_action(LIKE).alias("likes"),
                     count_action(VIEW).alias("views")], target, checkpoint, available_now, interval,
                    publish if alerts else None)


def message_buckets(spark: SparkSession, source: str, target: str, checkpoint: str,
                    start: dt.datetime, end: dt.datetime, every: int = monitoring.BUCKET_SECONDS,
                    available_now: bool = True, interval: str = "1 minute", files_per_trigger: int | None = None,
                    rules: DataFrame | None = None, alerts: str | None = None) -> StreamingQuery:
    """Count messages per (bucket, os) as they arrive, and check them as ``feed_buckets`` does."""

    def publish(session: SparkSession, days: list[dt.date]) -> None:
        none = session.createDataFrame([], FEED_BUCKETS).withColumn("ctr", F.lit(None).cast("double"))
        _store_alerts(none, read_message_buckets(session, target, days), rules, f"{alerts}/log=message")

    rows = read_stream(spark, source, MESSAGE_SCHEMA, files_per_trigger).where(time_between("time", start, end))
    return _counted(rows, [bucket_start("time", every).alias("bucket"), "os", utc_day("time").alias("day")],
                    [F.count(F.lit(1)).alias("messages")], target, checkpoint, available_now, interval,
                    publish if alerts else None)


def read_feed_buckets(spark: SparkSession, target: str, days: list[dt.date] | None = None) -> DataFrame:
    """Feed metrics per (bucket, os) of everything counted so far."""
    return (read_batches(spark, target, ["bucket", "os"], ["active_users", "likes", "views"], FEED_BUCKETS, days)
            .withColumn("ctr", ratio("likes", "views")))


def read_message_buckets(spark: SparkSession, target: str, days: list[dt.date] | None = None) -> DataFrame:
    """Messages per (bucket, os) of everything counted so far."""
    return read_batches(spark, target, ["bucket", "os"], ["messages"], MESSAGE_BUCKETS, days)


ALERT_COLUMNS = ["os", "metric", "bucket", "value", "status"]


def _store_alerts(feed_buckets: DataFrame, message_buckets: DataFrame, rules: DataFrame, table: str) -> None:
    points = monitoring.metric_points(feed_buckets, message_buckets)
    checked = monitoring.flag_outliers(monitoring.control_bands(points, rules))
    replace_stored_days(checked.select(*ALERT_COLUMNS, utc_day("bucket").alias("day")), table)


def read_stored_alerts(spark: SparkSession, alerts: str) -> DataFrame:
    """Each bucket's rule checks as the jobs have stored them."""
    schema = "os string, metric string, bucket timestamp, value double, status string, log string, day date"
    return spark.read.schema(schema).parquet(alerts).select(*ALERT_COLUMNS)


def read_alerts(spark: SparkSession, feed_target: str, message_target: str, rules: DataFrame) -> DataFrame:
    """Each bucket's rule checks from the counts of ``feed_buckets`` and ``message_buckets``."""
    points = monitoring.metric_points(read_feed_buckets(spark, feed_target),
                                      read_message_buckets(spark, message_target))
    rules = rules.select("os", "metric", "mean", "sd").distinct()
    return monitoring.flag_outliers(monitoring.control_bands(points, rules)).select(
        "os", "metric", "bucket", "value", "status")


# ---------------------------------------------------------------- daily activity and KPIs

ACTIVITY = "day date, user_id long, exp_group int, views long, likes long"


def daily_activity(spark: SparkSession, source: str, target: str, checkpoint: str,
                   start: dt.datetime, end: dt.datetime, available_now: bool = True, interval: str = "1 minute",
                   files_per_trigger: int | None = None, table: str | None = None) -> StreamingQuery:
    """Count each user's daily views and likes as they arrive, and keep one row for each user and day in ``table``."""

    def publish(session: SparkSession, days: list[dt.date]) -> None:
        replace_stored_days(read_activity(session, target, days), table)

    rows = read_stream(spark, source, FEED_SCHEMA, files_per_trigger).where(time_between("time", start, end))
    return _counted(rows, [utc_day("time").alias("day"), "user_id", "exp_group"],
                    [count_action(VIEW).alias("views"), count_action(LIKE).alias("likes")],
                    target, checkpoint, available_now, interval, publish if table else None)


def read_activity(spark: SparkSession, target: str, days: list[dt.date] | None = None) -> DataFrame:
    """Views and likes per day, user and arm."""
    return read_batches(spark, target, ["day", "user_id", "exp_group"], ["views", "likes"], ACTIVITY, days)


def read_stored_activity(spark: SparkSession, table: str) -> DataFrame:
    """Views and likes per day, user and arm as ``daily_activity`` has stored them."""
    return spark.read.schema(ACTIVITY).parquet(table).select("day", "user_id", "exp_group", "views", "likes")


def read_kpis(spark: SparkSession, target: str) -> DataFrame:
    """Daily KPIs from the counts of ``daily_activity``, users counted once a day."""
    return (read_activity(spark, target).groupBy("day")
            .agg(F.count_distinct("user_id").alias("dau"), F.sum("views").cast("long").alias("views"),
                 F.sum("likes").cast("long").alias("likes"))
            .withColumn("ctr", ratio("likes", "views")))


# ---------------------------------------------------------------- dimension report

REPORT_KEYS = ["day", "kind", "user_id", "receiver_id", "gender", "age", "os"]
REPORT_COUNTS = ("day date, kind string, user_id long, receiver_id long, gender string, age string, os string,"
                 " views long, likes long, messages long")


def report_counts(spark: SparkSession, feed_source: str, message_source: str, target: str, checkpoint: str,
                  start: dt.datetime, end: dt.datetime, available_now: bool = True, interval: str = "1 minute",
                  files_per_trigger: int | None = None, report: str | None = None) -> StreamingQuery:
    """Keep the two reductions that the daily report is made of, from both arriving logs.

    These are feed counts per (day, user, labels, os) and message counts per
    (day, sender, receiver).  ``report`` is where the report itself is kept.
    """

    def publish(session: SparkSession, days: list[dt.date]) -> None:
        replace_stored_days(read_report(session, target, days).withColumnRenamed("event_date", "day"), report)

    none = F.lit(None)
    feed = (read_stream(spark, feed_source, FEED_SCHEMA, files_per_trigger)
            .where(time_between("time", start, end))
            .select(utc_day("time").alias("day"), F.lit("feed").alias("kind"), "user_id",
                    none.cast("long").alias("receiver_id"), gender_label("gender").alias("gender"),
                    age_band("age").alias("age"), "os", "action"))
    messages = (read_stream(spark, message_source, MESSAGE_SCHEMA, files_per_trigger)
                .where(time_between("time", start, end))
                .select(utc_day("time").alias("day"), F.lit("message").alias("kind"), "user_id", "receiver_id",
                        *[none.cast("string").alias(c) for c in ("gender", "age", "os", "action")]))
    return _counted(feed.unionByName(messages), REPORT_KEYS,
                    [count_action(VIEW).alias("views"), count_action(LIKE).alias("likes"),
                     F.count(F.lit(1)).alias("messages")], target, checkpoint, available_now, interval,
                    publish if report else None)


def read_report(spark: SparkSession, target: str, days: list[dt.date] | None = None) -> DataFrame:
    """The daily dimension report from the counts of ``report_counts``."""
    counts = read_batches(spark, target, REPORT_KEYS, ["views", "likes", "messages"], REPORT_COUNTS, days)
    feed = counts.where(F.col("kind") == "feed").select("day", "user_id", "gender", "age", "os", "views", "likes")
    pairs = counts.where(F.col("kind") == "message").select("day", "user_id", "receiver_id", "messages")
    return rollup.dimension_report(rollup.user_activity_daily(feed, rollup.message_daily_from_pairs(pairs)))


def read_stored_report(spark: SparkSession, report: str) -> DataFrame:
    """The daily dimension report as ``report_counts`` has stored it."""
    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in REPORT_SCHEMA.fields if f.name != "event_date")
    return spark.read.schema(f"{columns}, day date").parquet(report).withColumnRenamed("day", "event_date").select(
        *REPORT_COLUMNS)


def run_to_end(queries: StreamingQuery | list[StreamingQuery]) -> None:
    """Wait for available-now queries to drain their sources, re-raising failures."""
    for q in queries if isinstance(queries, list) else [queries]:
        q.awaitTermination()
        if q.exception():
            raise q.exception()
