"""Experiment planning from the app's own traffic.

How many users an experiment needs follows from the means and variances of
views and CTR, which are two aggregates of the feed.
"""

from __future__ import annotations

from collections.abc import Sequence
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.functions.columns import VIEW, count_action, during, ratio, utc_day
from feedlens.functions.stats import erfc
from feedlens.session import checkpointed


def views_distribution(feed: DataFrame, first_day, last_day) -> DataFrame:
    """Users per value of views in the period (exact 'view' rows per user), with share p."""
    per_user = (during(feed, first_day, last_day)
                .groupBy("user_id").agg(count_action(VIEW).alias("views")))
    dist = per_user.groupBy("views").agg(F.count(F.lit(1)).alias("users"))
    total = dist.agg(F.sum("users")).scalar()
    return dist.select("views", "users", (F.col("users") / total).alias("p")).orderBy("views")


def ctr_distribution(feed: DataFrame, first_day, last_day) -> DataFrame:
    """User-days per value of daily CTR (zero-view user-days left out), with share p."""
    per_day = (during(feed, first_day, last_day)
               .groupBy(utc_day("time").alias("day"), "user_id")
               .agg(F.count_if(F.col("action") == "like").alias("likes"),
                    count_action(VIEW).alias("views"))
               .where(F.col("views") > 0)
               .select(ratio("likes", "views").alias("ctr")))
    dist = per_day.groupBy("ctr").agg(F.count(F.lit(1)).alias("users"))
    total = dist.agg(F.sum("users")).scalar()
    return dist.select("ctr", "users", (F.col("users") / total).alias("p"))


def audience(feed: DataFrame, first_day, last_day, arms: int = 2, approx: bool = False,
             rsd: float = 0.01) -> DataFrame:
    """Distinct users of the period and that audience split into ``arms`` equal arms."""
    users = F.approx_count_distinct("user_id", rsd) if approx else F.count_distinct("user_id")
    return (during(feed, first_day, last_day)
            .agg(users.cast("long").alias("audience"))
            .withColumn("per_arm", F.col("audience") / F.lit(float(arms))))


ALL_ACCOUNTS = "all"


def traffic_moments(feed: DataFrame, first_day, last_day, min_views: int = 30,
                    most_views: int | None = None) -> DataFrame:
    """Moments of weekly views per user and of daily CTR per user-day.

    ``eligible`` is the share of users with at least ``min_views`` views,
    ``eligible_views`` the mean of views over all users with the others as 0,
    and ``largest_share`` the part of the summed squared views that comes from
    the most active account: near 1, that account alone decides the variance.
    A day's CTR counts as 1 at most, as likes are drawn from views.

    One row for all ``accounts``; with ``most_views``, a second one leaves out
    the accounts that have more views than that in the period.
    """
    ctr = F.least(ratio("likes", "day_views"), F.lit(1.0))
    users = checkpointed(
        during(feed, first_day, last_day).groupBy(utc_day("time").alias("day"), "user_id")
        .agg(F.count_if(F.col("action") == "like").alias("likes"), count_action(VIEW).alias("day_views"))
        .groupBy("user_id").agg(F.sum("day_views").cast("double").alias("views"), F.sum(ctr).alias("ctr"),
                                F.sum(ctr * ctr).alias("ctr2"), F.count(ctr).alias("days")))
    views = F.col("views")

    def moments(rows: DataFrame, accounts: str) -> DataFrame:
        return rows.agg(
            F.avg(views).alias("views"), F.avg(views * views).alias("views2"),
            F.avg((views >= min_views).cast("double")).alias("eligible"),
            F.avg(F.when(views >= min_views, views).otherwise(0.0)).alias("eligible_views"),
            F.try_divide(F.max(views * views), F.sum(views * views)).alias("largest_share"),
            F.try_divide(F.sum("ctr"), F.sum("days")).alias("ctr"),
            F.try_divide(F.sum("ctr2"), F.sum("days")).alias("ctr2")).withColumn("accounts", F.lit(accounts))

    everyone = moments(users, ALL_ACCOUNTS)
    if most_views is None:
        return everyone
    return everyone.union(moments(users.where(views <= most_views), f"up to {most_views} views"))


def power_plan(moments: DataFrame, gains: Sequence[tuple[int, int]], arm_size: int | Column, chance: float = 0.9,
               alpha: float = 0.05, target: float = 0.8) -> DataFrame:
    """Power and needed arm size of a test on likes per user, one row per uplift and row of ``moments``.

    Each eligible user gains the lower or the higher number of views, half of
    ``chance`` each, and likes are binomial in views and CTR.  That gives the
    mean and variance of likes in both arms, and the normal approximation of
    the two-sided test gives the rest:

    * ``power`` in percent with ``arm_size`` users in each arm;
    * ``needed_arm_size``, the smallest arm with at least ``target`` power
      (null if the uplift changes nothing).
    """
    z, z_target = NormalDist().inv_cdf(1 - alpha / 2), NormalDist().inv_cdf(target)

    def variance(mean_views: Column, squared_views: Column) -> Column:
        return (mean_views * (F.col("ctr") - F.col("ctr2")) + squared_views * F.col("ctr2")
                - F.pow(mean_views * F.col("ctr"), 2))

    def above(x: Column) -> Column:
        return erfc(x / F.lit(2 ** 0.5)) / 2

    rows = moments.withColumn("gain", F.explode(F.array(*[
        F.struct(F.lit(low).alias("low"), F.lit(high).alias("high")) for low, high in gains])))
    gain = (F.col("gain.low") + F.col("gain.high")) * (chance / 2)
    gain2 = (F.pow("gain.low", F.lit(2)) + F.pow("gain.high", F.lit(2))) * (chance / 2)
    rows = rows.select(
        "*", (F.col("eligible") * gain * F.col("ctr")).alias("diff"),
        (variance(F.col("views"), F.col("views2")) + variance(
            F.col("views") + F.col("eligible") * gain,
            F.col("views2") + 2 * F.col("eligible_views") * gain + F.col("eligible") * gain2)).alias("spread"))
    shift = F.col("diff") / F.sqrt(F.col("spread") / F.lit(arm_size))
    needed = F.ceil(F.lit((z + z_target) ** 2) * F.try_divide(F.col("spread"), F.pow("diff", F.lit(2))))
    return rows.select(
        *[c for c in moments.columns if c == "accounts"], F.col("gain.low").alias("gain_low"), F.col("gain.high").alias("gain_high"),
        F.lit(arm_size).cast("long").alias("arm_size"),
        (100 * (above(F.lit(z) - shift) + above(F.lit(z) + shift))).alias("power"),
        needed.cast("long").alias("needed_arm_size"), F.col("diff").alias("likes_gained"),
        F.col("largest_share").alias("largest_account_share"))
