"""Poisson bootstrap of pooled CTR.

In each replicate every user has an independent Poisson(1) weight.  Users of an
arm with equal likes and views count alike, so they are counted first and get
one draw for the sum of their weights.  The work follows the number of different
(likes, views) pairs and not the number of users.  Draws are hashes of (seed,
arm, likes, views, replicate), so results do not depend on partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.functions.random import poisson_of_many

DEFAULT_SEED = 20241004


def poisson_bootstrap(users: DataFrame, arms: Sequence[int], replicates: int = 2000,
                      seed: int = DEFAULT_SEED, group: str = "exp_group",
                      partitions: int | None = None, by: Sequence[str] = ()) -> DataFrame:
    """Per (segment, arm, replicate): Σ w·likes / Σ w·views with w ~ Poisson(1) per user."""
    by = list(by)
    n = partitions or users.sparkSession.sparkContext.defaultParallelism * 2
    weight = poisson_of_many("users", seed, "bootstrap", group, "likes", "views", "replicate")
    expanded = (users.where(F.col(group).isin(list(arms)))
                .groupBy(*by, group, "likes", "views").agg(F.count(F.lit(1)).alias("users"))
                .repartition(n)
                .select("*", F.explode(F.sequence(F.lit(1), F.lit(int(replicates)))).alias("replicate"))
                .withColumn("w", weight))
    return (expanded.groupBy(*by, F.col(group).cast("int").alias(group), "replicate")
            .agg(F.sum(F.col("w") * F.col("likes")).alias("wl"),
                 F.sum(F.col("w") * F.col("views")).alias("wv"))
            .select(*by, group, "replicate", F.try_divide(F.col("wl").cast("double"),
                                                          F.col("wv").cast("double")).alias("ctr")))


def bootstrap_difference(replicated: DataFrame, arm_a: int, arm_b: int,
                         group: str = "exp_group", by: Sequence[str] = ()) -> DataFrame:
    """ctr_b − ctr_a of the same replicate number (and segment)."""
    return (replicated.groupBy(*by, "replicate")
            .agg(F.max(F.when(F.col(group) == arm_a, F.col("ctr"))).alias("ctr_a"),
                 F.max(F.when(F.col(group) == arm_b, F.col("ctr"))).alias("ctr_b"))
            .withColumn("diff", F.col("ctr_b") - F.col("ctr_a")))


def difference_interval(differences: DataFrame, level: float = 0.95,
                        by: Sequence[str] = ()) -> DataFrame:
    """Percentile interval, mean and share below zero of the replicate differences."""
    tail = (1.0 - level) / 2
    return differences.groupBy(*by).agg(
        F.percentile("diff", F.lit(tail)).alias("low"),
        F.percentile("diff", F.lit(1.0 - tail)).alias("high"),
        F.avg("diff").alias("mean_diff"),
        F.avg((F.col("diff") < 0).cast("double")).alias("share_below_zero"))
