"""Data-quality and traffic-shape checks that size the distortions in the metrics.

Each is one or two aggregates.  Top-k uses ``orderBy().limit()``, which Spark
plans as a per-task top-k merged on the driver, never a global sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

from feedlens.functions.columns import (
    LIKE, VIEW, as_date, count_action, during, on_days, ratio, utc_day,
)
from feedlens.session import checkpointed


def duplicate_rows_by_day(df: DataFrame, source_table: str) -> DataFrame:
    """Rows, distinct whole rows and exact repeats per UTC day (nulls equal nulls).

    Rows are told apart by a 128-bit fingerprint, so only that and the day are
    shuffled, and each task's copies are folded before.
    """
    # Hashing skips nulls, so each column also says whether it is null.
    parts = [c for name in df.columns for c in (F.col(name), F.col(name).isNull())]
    copies = (df.groupBy(utc_day("time").alias("day"), F.xxhash64(*parts).alias("_a"),
                         F.xxhash64(F.lit(1), *parts).alias("_b"))
              .agg(F.count(F.lit(1)).alias("_copies")))
    return (copies.groupBy("day")
            .agg(F.sum("_copies").cast("long").alias("rows"),
                 F.count(F.lit(1)).alias("distinct_rows"))
            .select(F.lit(source_table).alias("source_table"), "day", "rows", "distinct_rows",
                    (F.col("rows") - F.col("distinct_rows")).alias("repeated")))


def top_users(feed: DataFrame, first_day, last_day, k: int = 20) -> DataFrame:
    """The k users with the most feed rows (ties to the smaller id), with their share."""
    rows = during(feed, first_day, last_day)
    per_user = checkpointed(rows.groupBy("user_id")
                            .agg(F.count(F.lit(1)).alias("events"), count_action(VIEW).alias("views"),
                                 count_action(LIKE).alias("likes")))
    total = per_user.agg(F.sum("events")).scalar()
    top = per_user.orderBy(F.col("events").desc(), F.col("user_id").asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("events").desc(), F.col("user_id").asc()))
    return top.select(rank.cast("int").alias("rank"), "user_id", "events", "views", "likes",
                      (F.col("events") / total).alias("share"))


def counterparts_check(messages: DataFrame, first_day, last_day) -> DataFrame:
    """Per day: messages, summed per-sender distinct receivers, true distinct receivers and senders."""
    pairs = (during(messages, first_day, last_day)
             .groupBy(utc_day("time").alias("day"), "user_id", "receiver_id")
             .agg(F.count(F.lit(1)).alias("messages")))
    return (pairs.groupBy("day")
            .agg(F.sum("messages").cast("long").alias("messages"),
                 F.count(F.lit(1)).alias("summed_users_sent"),
                 F.count_distinct("receiver_id").alias("distinct_receivers"),
                 F.count_distinct("user_id").alias("distinct_senders")))


def daily_arm_ctr(feed: DataFrame, first_day, last_day) -> DataFrame:
    """Per day and arm: distinct users, views, likes and pooled CTR."""
    return (during(feed, first_day, last_day)
            .groupBy(utc_day("time").alias("day"), "exp_group")
            .agg(F.count_distinct("user_id").alias("users"), count_action(VIEW).alias("views"),
                 count_action(LIKE).alias("likes"))
            .withColumn("ctr", ratio("likes", "views")))


def eligible_users(feed: DataFrame, weeks: dict, min_views: int = 30) -> DataFrame:
    """Per named week and arm: users, users with at least ``min_views`` views, and their share."""
    week = None
    for name, (first, last) in weeks.items():
        cond = on_days("time", first, last)
        week = F.when(cond, F.lit(name)) if week is None else week.when(cond, F.lit(name))
    first = min(as_date(f) for f, _ in weeks.values())
    last = max(as_date(t) for _, t in weeks.values())
    per_user = (during(feed, first, last).withColumn("week", week).where(F.col("week").isNotNull())
                .groupBy("week", "exp_group", "user_id").agg(count_action(VIEW).alias("views")))
    return (per_user.groupBy("week", "exp_group")
            .agg(F.count(F.lit(1)).alias("users"),
                 F.count_if(F.col("views") >= min_views).alias("eligible"))
            .withColumn("share", F.col("eligible") / F.col("users")))


def report_reconciliation(report: DataFrame, kpis: DataFrame) -> DataFrame:
    """Per day and dimension: the report's summed views and likes against the day's feed totals.

    Gender and age label every feed row, so their gaps are zero; the OS
    dimension drops rows without an OS, and its gap sizes them.
    """
    sums = (report.groupBy("event_date", "dimension")
            .agg(F.sum("views").cast("long").alias("report_views"),
                 F.sum("likes").cast("long").alias("report_likes")))
    totals = kpis.select(F.col("day").alias("event_date"), F.col("views").alias("feed_views"),
                         F.col("likes").alias("feed_likes"))
    return (sums.join(totals, "event_date", "inner")
            .select("event_date", "dimension", "report_views", "feed_views",
                    (F.col("feed_views") - F.col("report_views")).alias("views_gap"),
                    "report_likes", "feed_likes",
                    (F.col("feed_likes") - F.col("report_likes")).alias("likes_gap")))
