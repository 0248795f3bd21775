"""Which users an alert's missing or surplus events come from.

The alerts of the seasonal monitor name a half-hour of one OS and metric.  Here
the events of that half-hour, and of those it was compared with, are counted by
each trait of the users, so that an outage in one city or one experiment arm
stands out from a general one.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.functions.columns import LIKE, VIEW, age_band, bucket_start, gender_label, time_between
from feedlens.operators.monitoring import BUCKET_SECONDS, OK, compared_shifts, monitor_window, seasonal_monitor
from feedlens.session import checkpointed

#: Traits that alerts are split by as they are stored, beside gender and age.
STORED_TRAITS = ("country", "city", "source", "exp_group")


def _slice_counts(events: DataFrame, wanted: DataFrame) -> DataFrame:
    """Events per (os, metric, bucket, dimension, slice) in the buckets of ``wanted``."""
    labels = {"gender": gender_label(), "age": age_band(), **{c: F.col(c).cast("string") for c in STORED_TRAITS}}
    slices = F.array(*[F.struct(F.lit(name).alias("dimension"), label.alias("slice")) for name, label in labels.items()])
    return (events.withColumn("bucket", bucket_start("time", BUCKET_SECONDS))
            .join(wanted, ["os", "metric", "bucket"], "left_semi")
            .select("os", "metric", "bucket", F.inline(slices))
            .groupBy("os", "metric", "bucket", "dimension", "slice").agg(F.count("*").alias("events")))


def alert_root_cause(feed: DataFrame, messages: DataFrame, run_date=None, days: int = 7) -> DataFrame:
    """Value and expectation of every slice of every alert of the seasonal monitor.

    ``contribution`` is the slice's part of the alert's deviation and
    ``usual_share`` its part of the expected events; where the first is far above
    the second, the slice stands out.  A null trait is a slice of its own.
    Within an alert and dimension the values, the expectations and the
    contributions add up to those of the alert.
    """
    alerts = checkpointed(seasonal_monitor(feed, messages, run_date, days).where(F.col("status") != OK))
    first = monitor_window(run_date, days=2 * days)[0]
    end = monitor_window(run_date, include_last_day=True)[1] + dt.timedelta(seconds=BUCKET_SECONDS)
    # At most one row for each half-hour of a series and each half-hour it is compared with.
    shifts = F.array(*[F.lit(shift) for shift in [dt.timedelta(0), *compared_shifts(days)]])
    read = (alerts.select("os", "metric", F.col("bucket").alias("alert"), F.explode(shifts).alias("shift"))
            .withColumn("bucket", F.col("alert") - F.col("shift")).where(F.col("bucket") >= F.lit(first)).drop("shift"))
    compared = read.where("bucket < alert").groupBy("os", "metric", "alert").agg(F.count("*").alias("compared"))

    traits = ["os", "time", "gender", "age", *STORED_TRAITS]
    during = time_between("time", first, end)
    views_and_likes = feed.where(during & F.col("action").isin(VIEW, LIKE)).select(
        F.when(F.col("action") == VIEW, "views").otherwise("likes").alias("metric"), *traits)
    events = views_and_likes.unionByName(messages.where(during).select(F.lit("messages").alias("metric"), *traits))
    counts = _slice_counts(events, read.select("os", "metric", "bucket").distinct())

    own = F.col("bucket") == F.col("alert")
    slices = (counts.join(read, ["os", "metric", "bucket"])
              .groupBy("os", "metric", "alert", "dimension", "slice")
              .agg(F.coalesce(F.sum(F.when(own, F.col("events"))), F.lit(0)).alias("slice_value"),
                   F.coalesce(F.sum(F.when(~own, F.col("events"))), F.lit(0)).alias("usual")))
    slice_expected = F.col("usual") / F.col("compared")
    return (slices.join(compared, ["os", "metric", "alert"])
            .join(alerts.withColumnRenamed("bucket", "alert"), ["os", "metric", "alert"])
            .select("os", "metric", F.col("alert").alias("bucket"), "status", "dimension", "slice",
                    F.col("slice_value").alias("value"), slice_expected.alias("expected"),
                    ((F.col("slice_value") - slice_expected) / (F.col("value") - F.col("expected"))).alias("contribution"),
                    F.try_divide(slice_expected, F.col("expected")).alias("usual_share")))
