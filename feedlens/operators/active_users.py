"""Daily, weekly and monthly active users from one stored summary a day.

A summary is a distinct-count sketch of the day's users.  Sketches of several
days merge into the sketch of all their users, so the log of a day is read once
and never again, however many spans it counts in.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.functions.columns import as_date, during, utc_day

#: 2**16 registers: 64 KB a day, and an error of about 0.4 %.
LOG_REGISTERS = 16
SUMMARY_SCHEMA = "users binary, day date"
SPANS = {"dau": 1, "wau": 7, "mau": 28}


def _days(spark: SparkSession, first_day, last_day) -> DataFrame:
    return spark.sql("SELECT explode(sequence(:first, :last)) AS day",
                     args={"first": as_date(first_day), "last": as_date(last_day)})


def store_user_summaries(feed: DataFrame, target: str, first_day, last_day) -> None:
    """Summarise the users of each day under ``target``, in place of the days' earlier summaries."""
    users = during(feed, first_day, last_day).groupBy(utc_day("time").alias("day")).agg(
        F.hll_sketch_agg("user_id", LOG_REGISTERS).alias("users"))
    # a day without rows gets an empty summary, which replaces an earlier one
    summaries = _days(feed.sparkSession, first_day, last_day).join(users, "day", "left").select("users", "day")
    (summaries.repartition("day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("day").parquet(target))


def rolling_active_users(spark: SparkSession, target: str, first_day, last_day) -> DataFrame:
    """(day, dau, wau, mau): users of the 1, 7 and 28 days that end with each day; days without a summary are empty."""
    longest = max(SPANS.values())
    earliest = as_date(first_day) - dt.timedelta(days=longest - 1)
    stored = spark.read.schema(SUMMARY_SCHEMA).parquet(target).where(
        F.col("day").between(F.lit(earliest), F.lit(as_date(last_day))))
    reach = stored.select("users", F.posexplode(F.sequence("day", F.date_add("day", longest - 1))).alias("age", "day"))
    counts = reach.groupBy("day").agg(*[
        F.hll_sketch_estimate(F.hll_union_agg(F.when(F.col("age") < days, F.col("users")))).alias(name)
        for name, days in SPANS.items()])
    return _days(spark, first_day, last_day).join(counts, "day", "left").select(
        "day", *[F.coalesce(name, F.lit(0)).cast("long").alias(name) for name in SPANS])
