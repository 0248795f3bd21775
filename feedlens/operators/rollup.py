"""Daily activity rollup: per-user feed and message measures, sliced by segment.

The report has nine columns in long format: ``(event_date, dimension,
dimension_value)`` plus six measures.  The plan is scans -> per-user aggregates
-> full outer join on (day, user) -> one expand over the three dimensions ->
one aggregate.  Both logs are reduced to user grain before the join, so the join
never sees raw events and hot users (bots, official accounts) are single rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.functions.columns import (
    LIKE, VIEW, age_band, count_action, during, gender_label, utc_day,
)

MEASURES = ("views", "likes", "messages_received", "messages_sent", "users_received", "users_sent")
MESSAGE_MEASURES = ("messages_sent", "users_sent", "messages_received", "users_received")
DIMENSIONS = ("gender", "os", "age")


def user_feed_daily(feed: DataFrame, first_day, last_day) -> DataFrame:
    """Views and likes per day, user and (gender label, age band, OS).

    A user seen on two devices in a day gets one row per OS.  Rows whose action
    is neither 'view' nor 'like' still create the group, with zero counts.
    """
    return (during(feed, first_day, last_day)
            .select(utc_day("time").alias("day"), "user_id",
                    gender_label("gender").alias("gender"), age_band("age").alias("age"),
                    "os", "action")
            .groupBy("day", "user_id", "gender", "age", "os")
            .agg(count_action(VIEW).alias("views"), count_action(LIKE).alias("likes")))


def message_pairs(messages: DataFrame, first_day, last_day) -> DataFrame:
    """Messages per (day, sender, receiver): the reduction both message sides share."""
    return (during(messages, first_day, last_day)
            .select(utc_day("time").alias("day"), "user_id", "receiver_id")
            .groupBy("day", "user_id", "receiver_id")
            .agg(F.count(F.lit(1)).alias("messages")))


def message_daily_from_pairs(pairs: DataFrame, keep_receivers: bool = False) -> DataFrame:
    """Per (day, user) message measures from a (day, user_id, receiver_id, messages) table.

    Each pair is routed to both its users, as a sent row for the sender and a
    received row for the receiver, and one aggregate per (day, user) adds them
    up: no join, and a pair's distinctness makes ``count`` a distinct count.
    A self-message counts on both sides.  Without ``keep_receivers`` users who
    sent nothing that day are dropped.
    """
    sides = F.array(
        F.struct(F.col("user_id").alias("uid"), F.lit(True).alias("sent")),
        F.struct(F.col("receiver_id").alias("uid"), F.lit(False).alias("sent")))
    routed = pairs.select("day", "messages", F.inline(sides)).where(F.col("uid").isNotNull())
    daily = (routed.groupBy("day", F.col("uid").alias("user_id"))
             .agg(F.sum(F.when(F.col("sent"), F.col("messages")).otherwise(0)).alias("messages_sent"),
                  F.count_if(F.col("sent")).alias("users_sent"),
                  F.sum(F.when(~F.col("sent"), F.col("messages")).otherwise(0))
                  .alias("messages_received"),
                  F.count_if(~F.col("sent")).alias("users_received")))
    if not keep_receivers:
        daily = daily.where(F.col("users_sent") > 0)
    return daily.select("day", "user_id", *[F.col(c).cast("long").alias(c) for c in MESSAGE_MEASURES])


def user_message_daily(messages: DataFrame, first_day, last_day,
                       keep_receivers: bool = False) -> DataFrame:
    """Per (day, user): messages sent, distinct receivers, messages received, distinct senders.

    By default only users who sent that day are kept (their received side is 0
    when they got nothing).  ``keep_receivers=True`` keeps pure receivers too.
    Distinct counts come from the (day, sender, receiver) pair table, so every
    aggregate is a partial sum and a hot receiver never lands in one task.
    """
    return message_daily_from_pairs(message_pairs(messages, first_day, last_day), keep_receivers)


def user_activity_daily(feed_daily: DataFrame, message_daily: DataFrame) -> DataFrame:
    """Feed and message measures of each user and day side by side (full outer join).

    A user's message measures are copied to each of their feed rows of the day;
    a sender with no feed row gives one row with null labels and feed measures.
    """
    return (feed_daily.join(message_daily, ["day", "user_id"], "full")
            .select("day", "user_id", "gender", "age", "os", "views", "likes",
                    *MESSAGE_MEASURES))


def dimension_report(activity: DataFrame, dimensions: Sequence[str] = DIMENSIONS,
                     unknown_label: str | None = None) -> DataFrame:
    """Sum the six measures per (day, dimension, label) in the long report format.

    One ``inline`` expands each activity row into one row per dimension (the
    same Expand a GROUPING SETS query plans), followed by a single aggregate.
    Rows with a null label are dropped, or kept under ``unknown_label``.
    """
    slices = F.array(*[
        F.struct(F.lit(d).alias("dimension"), F.col(d).cast("string").alias("dimension_value"))
        for d in dimensions])
    expanded = activity.select("day", *MEASURES, F.inline(slices))
    if unknown_label is None:
        expanded = expanded.where(F.col("dimension_value").isNotNull())
    else:
        expanded = expanded.withColumn(
            "dimension_value", F.coalesce("dimension_value", F.lit(unknown_label)))
    return (expanded.groupBy(F.col("day").alias("event_date"), "dimension", "dimension_value")
            .agg(*[F.coalesce(F.sum(m), F.lit(0)).cast("long").alias(m) for m in MEASURES]))


def activity_for_days(feed: DataFrame, messages: DataFrame, first_day, last_day) -> DataFrame:
    """The activity table of a day range; labels and counterparts match within a day."""
    return user_activity_daily(user_feed_daily(feed, first_day, last_day),
                               user_message_daily(messages, first_day, last_day))


def report_for_days(feed: DataFrame, messages: DataFrame, first_day, last_day,
                    unknown_label: str | None = None) -> DataFrame:
    """The dimension report of every day in a range, each day as the daily job computes it."""
    return dimension_report(activity_for_days(feed, messages, first_day, last_day),
                            unknown_label=unknown_label)


def dimension_slice(activity: DataFrame, dimension: str, unknown_label: str | None = None) -> DataFrame:
    """The report rows of one dimension ('gender', 'os' or 'age')."""
    return dimension_report(activity, [dimension], unknown_label=unknown_label)
