"""A/B experiment metrics: per-user likes, views and CTR and the ratio metrics built on them.

The per-user table is the only intermediate: it is one aggregate of the feed
(partial aggregation absorbs hot users) and stays distributed.  Arm-level
statistics are a handful of rows joined back by arm; a global statistic (one
row) is broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.functions.columns import LIKE, VIEW, count_action, during, ratio
from feedlens.session import checkpointed


def user_experiment_metrics(feed: DataFrame, first_day, last_day,
                            groups: Sequence[int] | None = None) -> DataFrame:
    """Likes, views and CTR per (user, arm) over a period; CTR is null without views."""
    rows = during(feed, first_day, last_day)
    if groups is not None:
        rows = rows.where(F.col("exp_group").isin(list(groups)))
    return (rows.groupBy("user_id", "exp_group")
            .agg(count_action(LIKE).alias("likes"), count_action(VIEW).alias("views"))
            .withColumn("ctr", ratio("likes", "views")))


def mean_user_ctr(users: DataFrame, by: Sequence[str] = ("exp_group",)) -> DataFrame:
    """Unweighted mean of per-user CTR; users without views are left out."""
    return (users.where(F.col("ctr").isNotNull()).groupBy(*by)
            .agg(F.count("ctr").alias("users"), F.avg("ctr").alias("mean_ctr")))


def pooled_ctr(users: DataFrame, by: Sequence[str] = ("exp_group",)) -> DataFrame:
    """Total likes over total views per arm."""
    return (users.groupBy(*by)
            .agg(F.sum("likes").cast("long").alias("likes"), F.sum("views").cast("long").alias("views"))
            .withColumn("ctr", ratio("likes", "views")))


def per_arm_value(stats: DataFrame, group: str, value: str) -> Column:
    """A per-arm statistic as a scalar map subquery, looked up by each row's arm.

    The map holds one entry per arm (a handful of rows, whatever the data
    size), so rows are never shuffled by arm: an arm holding a third of all
    users cannot end up in one task.
    """
    mapping = stats.agg(F.map_from_entries(F.collect_list(F.struct(group, value)))).scalar()
    return F.element_at(mapping, F.col(group))


def smoothed_ctr(users: DataFrame, alpha: float = 5.0, group: str = "exp_group") -> DataFrame:
    """(likes + alpha·g) / (views + alpha), g being the pooled CTR of the user's own arm.

    Defined for users with zero views too; alpha = 0 gives the raw CTR.
    """
    g = per_arm_value(pooled_ctr(users, [group]), group, "ctr")
    return users.withColumn(
        "smoothed_ctr", F.try_divide(F.col("likes") + F.lit(alpha) * g,
                                     (F.col("views") + F.lit(alpha)).cast("double")))


def control_coefficient(users: DataFrame, control: int, group: str = "exp_group") -> Column:
    """k, the control arm's unweighted mean user CTR, as a scalar subquery."""
    return users.agg(F.avg(F.when(F.col(group) == control, F.col("ctr"))).alias("k")).scalar()


def linearized_likes(users: DataFrame, control: int = 0, coefficient: float | None = None,
                     group: str = "exp_group") -> DataFrame:
    """likes − k·views per user, with k the control arm's mean user CTR (or a given value)."""
    if coefficient is None:
        users = checkpointed(users)  # read twice: for k and for the users themselves
    k = (control_coefficient(users, control, group) if coefficient is None
         else F.lit(float(coefficient)))
    return (users.withColumn("k", k)
            .withColumn("lin_likes", F.col("likes") - F.col("k") * F.col("views")))


def arm_summary(users: DataFrame, group: str = "exp_group") -> DataFrame:
    """Per arm: users, users without views, views, likes, pooled and mean user CTR."""
    return (users.groupBy(group)
            .agg(F.count(F.lit(1)).alias("users"),
                 F.count_if(F.col("views") == 0).alias("zero_view_users"),
                 F.sum("views").cast("long").alias("views"), F.sum("likes").cast("long").alias("likes"),
                 F.avg("ctr").alias("mean_user_ctr"))
            .select(group, "users", "zero_view_users", "views", "likes",
                    ratio("likes", "views").alias("pooled_ctr"), "mean_user_ctr"))
