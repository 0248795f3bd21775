"""30-minute metric monitoring against fixed control limits.

Each log is aggregated once per (bucket, os); the feed aggregate is unpivoted
to one value per metric, both are stacked and joined to the rules table, so all
rules of a run share two scans.  Limits are inputs (mean, sd per os and
metric), never fitted; a null value (CTR of a bucket without views) is 'ok'.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.functions.columns import (
    LIKE, VIEW, as_date, bucket_start, count_action, ratio, time_between, today, utc_instant,
    utc_midnight,
)
from feedlens.session import checkpointed

BUCKET_SECONDS = 1800
ALARM_SD = 3.0
WARN_SD = 1.96
# Rule metric names and the bucket-table column each one reads.
FEED_METRICS = {"active_users": "active_users", "likes": "likes", "views": "views", "CTR": "ctr"}
MESSAGE_METRICS = {"messages": "messages"}
OUTLIER, OK = "outlier", "ok"


def monitor_window(run_date=None, days: int = 7, include_last_day: bool = False,
                   every: int = BUCKET_SECONDS) -> tuple[dt.datetime, dt.datetime]:
    """First and last bucket start the monitor reads for a run date.

    By default the window covers the six days before yesterday plus yesterday's
    first bucket (the buckets whose start is at most yesterday 00:00);
    ``include_last_day=True`` covers all buckets of the seven days.
    """
    run = as_date(run_date or today())
    first = utc_midnight(run - dt.timedelta(days=days))
    last = utc_midnight(run - dt.timedelta(days=1))
    if include_last_day:
        last = utc_midnight(run) - dt.timedelta(seconds=every)
    return first, last


def _bucketed(df: DataFrame, first_bucket, last_bucket, every: int) -> DataFrame:
    end = last_bucket + dt.timedelta(seconds=every)
    rows = df.where(time_between("time", first_bucket, end))
    if "day" in df.columns:
        last_day = (end - dt.timedelta(microseconds=1)).astimezone(dt.timezone.utc).date()
        first_day = utc_instant(first_bucket).astimezone(dt.timezone.utc).date()
        rows = rows.where(F.col("day").between(F.lit(first_day), F.lit(last_day)))
    return rows.withColumn("bucket", bucket_start("time", every))


def feed_bucket_metrics(feed: DataFrame, first_bucket, last_bucket,
                        every: int = BUCKET_SECONDS, distinct_users: bool = False) -> DataFrame:
    """Events ('active_users'), likes, views and CTR per bucket and OS.

    ``active_users`` counts rows, as the monitor's limits were set on; with
    ``distinct_users=True`` it counts people instead.  Null OS is its own group.
    """
    active = F.count_distinct("user_id") if distinct_users else F.count(F.lit(1))
    return (_bucketed(feed, first_bucket, last_bucket, every)
            .groupBy("bucket", "os")
            .agg(active.alias("active_users"), count_action(LIKE).alias("likes"),
                 count_action(VIEW).alias("views"))
            .withColumn("ctr", ratio("likes", "views")))


def feed_bucket_users(feed: DataFrame, first_bucket, last_bucket, every: int = BUCKET_SECONDS,
                      approx: bool = False, rsd: float = 0.01) -> DataFrame:
    """Rows and distinct people per bucket and OS (exact, or from a sketch)."""
    users = F.approx_count_distinct("user_id", rsd) if approx else F.count_distinct("user_id")
    return (_bucketed(feed, first_bucket, last_bucket, every)
            .groupBy("bucket", "os")
            .agg(F.count(F.lit(1)).alias("events"), users.cast("long").alias("users")))


def message_bucket_metrics(messages: DataFrame, first_bucket, last_bucket,
                           every: int = BUCKET_SECONDS) -> DataFrame:
    """Messages sent per bucket and OS."""
    return (_bucketed(messages, first_bucket, last_bucket, every)
            .groupBy("bucket", "os").agg(F.count(F.lit(1)).alias("messages")))


def metric_points(feed_buckets: DataFrame, message_buckets: DataFrame) -> DataFrame:
    """Stack both bucket tables as (os, metric, bucket, value), one row per metric."""
    feed_long = feed_buckets.select(
        "bucket", "os",
        F.inline(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(c).cast("double").alias("value"))
                           for m, c in FEED_METRICS.items()])))
    msg_long = message_buckets.select(
        "bucket", "os",
        F.inline(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(c).cast("double").alias("value"))
                           for m, c in MESSAGE_METRICS.items()])))
    return feed_long.unionByName(msg_long).select("os", "metric", "bucket", "value")


def control_bands(points: DataFrame, rules: DataFrame, alarm: float = ALARM_SD,
                  warn: float = WARN_SD) -> DataFrame:
    """Attach alarm (mean ± alarm·sd) and warning (mean ± warn·sd) limits to each point.

    Only points of an (os, metric) that has a rule are kept.  The rules table is
    one row per os and metric; the planner broadcasts it by its size.
    """
    r = rules.select("os", "metric", "mean", "sd").distinct()
    return (points.join(r, ["os", "metric"], "inner")
            .select("os", "metric", "bucket", "value",
                    (F.col("mean") - alarm * F.col("sd")).alias("lower"),
                    (F.col("mean") + alarm * F.col("sd")).alias("upper"),
                    (F.col("mean") - warn * F.col("sd")).alias("warn_lower"),
                    (F.col("mean") + warn * F.col("sd")).alias("warn_upper")))


def flag_outliers(banded: DataFrame) -> DataFrame:
    """'outlier' when strictly outside [lower, upper]; equal to a limit, or null, is 'ok'."""
    v = F.col("value")
    status = F.when((v > F.col("upper")) | (v < F.col("lower")), F.lit(OUTLIER)).otherwise(F.lit(OK))
    return banded.withColumn("status", status)


def alert_summary(flagged: DataFrame, rules: DataFrame) -> DataFrame:
    """Per rule: latest bucket and value, outlier count and times, and non-null points.

    Every rule gets a row, even one whose os has no data (null latest fields,
    zero counts).  The outlier list is bounded by the window's bucket count.
    """
    summary = (flagged.groupBy("os", "metric").agg(
        F.max("bucket").alias("latest_bucket"),
        F.max_by("value", "bucket").alias("latest_value"),
        F.count_if(F.col("status") == OUTLIER).alias("outliers"),
        F.sort_array(F.collect_list(F.when(F.col("status") == OUTLIER, F.col("bucket"))))
        .alias("outlier_times"),
        F.count("value").alias("points")))
    keys = rules.select("os", "metric").distinct()
    return (keys.join(summary, ["os", "metric"], "left")
            .select("os", "metric", "latest_bucket", "latest_value",
                    F.coalesce("outliers", F.lit(0)).cast("long").alias("outliers"),
                    F.coalesce("outlier_times", F.array().cast("array<timestamp>"))
                    .alias("outlier_times"),
                    F.coalesce("points", F.lit(0)).cast("long").alias("points")))


def monitor(feed: DataFrame, messages: DataFrame, rules: DataFrame, run_date=None,
            include_last_day: bool = False) -> DataFrame:
    """Flag every point of every rule over the monitor's window (one scan per log)."""
    first, last = monitor_window(run_date, include_last_day=include_last_day)
    points = metric_points(feed_bucket_metrics(feed, first, last),
                           message_bucket_metrics(messages, first, last))
    return flag_outliers(control_bands(points, rules))


def run_monitor(feed: DataFrame, messages: DataFrame, rules: DataFrame, run_date=None,
                include_last_day: bool = False) -> DataFrame:
    """The daily monitoring job: one summary row per rule."""
    return alert_summary(monitor(feed, messages, rules, run_date, include_last_day), rules)


def fit_rules(points: DataFrame, rules: DataFrame) -> DataFrame:
    """Control limits learned from a baseline: mean and sample sd of each (os, metric).

    ``points`` is the long (os, metric, bucket, value) table of a baseline
    window; null values (CTR without views) are left out.  Limits are fitted for
    the OS and metric pairs of ``rules``, whose layout the result has.
    """
    return (points.where(F.col("value").isNotNull())
            .join(rules.select("os", "metric").distinct(), ["os", "metric"])
            .groupBy("os", "metric")
            .agg(F.avg("value").alias("mean"), F.stddev_samp("value").alias("sd")))


#: The words of the monitor's message; a team may pass its own, also for metrics (``{"CTR": "click rate"}``).
ALERT_LABELS = {"title": "Current report (%s):", "outliers": "outliers", "times": "outlier times", "none": "null"}


def alert_messages(summary: DataFrame, labels: dict[str, str] | None = None) -> DataFrame:
    """One message per rule: OS, metric, latest value, outlier count and outlier times (UTC).

    The text the monitor sends, for example
    ``Current report (iOS):\nCTR: 0.21, outliers: 1, outlier times: [2024-10-01 13:30:00]``.
    ``labels`` replaces words of ALERT_LABELS and names of metrics, for messages
    in another language.
    """
    words = ALERT_LABELS | (labels or {})
    utc, none = F.lit("UTC"), F.lit(words["none"])
    times = F.array_join(F.transform(
        F.col("outlier_times"),
        lambda t: F.date_format(F.convert_timezone(None, utc, t), "yyyy-MM-dd HH:mm:ss")), ", ")
    metric = F.coalesce(F.element_at(F.create_map(*[F.lit(x) for pair in words.items() for x in pair]), F.col("metric")),
                        F.col("metric"))
    text = F.concat(
        F.format_string(words["title"], F.coalesce(F.col("os"), none)), F.lit("\n"),
        metric, F.lit(": "), F.coalesce(F.col("latest_value").cast("string"), none),
        F.lit(f", {words['outliers']}: "), F.col("outliers").cast("string"),
        F.lit(f", {words['times']}: ["), times, F.lit("]"))
    return summary.select("os", "metric", "latest_bucket", "latest_value", "outliers",
                          text.alias("text"))


def bucket_series(feed: DataFrame, messages: DataFrame, first: dt.datetime, last: dt.datetime) -> DataFrame:
    """Views, likes and messages of both OS in every bucket from ``first`` to ``last``, 0 where there are no rows."""
    points = metric_points(feed_bucket_metrics(feed, first, last), message_bucket_metrics(messages, first, last))
    every_bucket = feed.sparkSession.range(1).select(
        F.explode(F.array(F.lit("Android"), F.lit("iOS"))).alias("os"),
        F.sequence(F.lit(first), F.lit(last), F.lit(dt.timedelta(seconds=BUCKET_SECONDS))).alias("buckets")).select(
        "os", F.explode(F.array(*[F.lit(m) for m in ("views", "likes", "messages")])).alias("metric"), "buckets").select(
        "os", "metric", F.explode("buckets").alias("bucket"))
    return every_bucket.join(points, ["os", "metric", "bucket"], "left").select(
        "os", "metric", "bucket", F.coalesce("value", F.lit(0)).cast("long").alias("value"))


def compared_shifts(days: int = 7) -> list[dt.timedelta]:
    """How much earlier the buckets start that a bucket is compared with: the same time on each day, and beside it."""
    step, day = dt.timedelta(seconds=BUCKET_SECONDS), dt.timedelta(days=1)
    return [k * day + j * step for k in range(1, days + 1) for j in (-1, 0, 1)]


def seasonal_monitor(feed: DataFrame, messages: DataFrame, run_date=None, days: int = 7,
                     alarm: float = ALARM_SD) -> DataFrame:
    """Half-hours of the last week that stand out from the same time on the days before.

    Each bucket is compared with the same time on the ``days`` days before it
    and the buckets beside those.  A bucket without rows counts as 0, so a total
    outage is 'low'.
    """
    first = monitor_window(run_date, days=2 * days)[0]
    last = monitor_window(run_date, include_last_day=True)[1]
    series = checkpointed(bucket_series(feed, messages, first, last))
    shifts = F.array(*[F.lit(shift) for shift in compared_shifts(days)])
    usual = (series.select("os", "metric", "value", "bucket", F.explode(shifts).alias("shift"))
             .groupBy("os", "metric", (F.col("bucket") + F.col("shift")).alias("bucket"))
             .agg(F.avg("value").alias("expected"), F.stddev_samp("value").alias("sd")))
    status = (F.when(F.col("value") < F.col("expected") - alarm * F.col("sd"), "low")
              .when(F.col("value") > F.col("expected") + alarm * F.col("sd"), "high").otherwise(OK))
    return (series.where(F.col("bucket") >= F.lit(first + dt.timedelta(days=days))).join(usual, ["os", "metric", "bucket"], "left")
            .withColumn("status", status))
