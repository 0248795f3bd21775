"""Two-sample tests as distributed aggregates.

Both tests reduce the sample to a handful of rows before any arithmetic: the
Welch test to (n, mean, variance) per arm, the Mann-Whitney test to counts per
distinct value.  ``pairs`` lists the (arm_a, arm_b) comparisons and ``by`` adds
segment columns, so one job evaluates many comparisons.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlens.functions.columns import finite
from feedlens.functions.stats import normal_two_sided_p, student_t_two_sided_p
from feedlens.session import checkpointed


def _pair_sides(pairs: Sequence[tuple[int, int]], arm: Column) -> Column:
    """For a row of ``arm``: one struct per pair it belongs to, tagged with its side."""
    return F.filter(F.array(*[
        F.struct(F.lit(a).cast("int").alias("arm_a"), F.lit(b).cast("int").alias("arm_b"),
                 F.when(arm == a, F.lit("a")).when(arm == b, F.lit("b")).alias("side"))
        for a, b in pairs]), lambda x: x["side"].isNotNull())


def _asked_pairs(df: DataFrame, pairs: Sequence[tuple[int, int]]) -> DataFrame:
    """One row for each pair, so that a pair without any value has a result too."""
    return df.sparkSession.range(1).select(F.inline(F.array(*[
        F.struct(F.lit(a).cast("int").alias("arm_a"), F.lit(b).cast("int").alias("arm_b")) for a, b in pairs])))


def arm_moments(df: DataFrame, value: str, group: str, by: Sequence[str] = ()) -> DataFrame:
    """n, mean and sample variance of the finite values per (segment, arm)."""
    return (df.where(finite(value)).groupBy(*by, F.col(group).alias("arm"))
            .agg(F.count(value).alias("n"), F.avg(value).alias("mean"),
                 F.var_samp(value).alias("var")))


def welch_from_moments(moments: DataFrame, pairs: Sequence[tuple[int, int]],
                       by: Sequence[str] = ()) -> DataFrame:
    """Welch's t, degrees of freedom and two-sided p from per-arm moments.

    ``moments`` has columns (by..., arm, n, mean, var).  Each row is routed to
    the pairs its arm belongs to and one aggregate per (segment, pair) lines
    the two sides up: a single pass, no join.  t, df and p are null when an arm
    has fewer than two values or both variances are zero.
    """
    by = list(by)
    routed = moments.select(*by, "n", "mean", "var",
                            F.inline(_pair_sides(pairs, F.col("arm"))))
    if not by:
        routed = routed.unionByName(_asked_pairs(moments, pairs), allowMissingColumns=True)

    def pick(side: str, c: str) -> Column:
        return F.max(F.when(F.col("side") == side, F.col(c))).alias(f"{c}_{side}")

    j = (routed.groupBy(*by, "arm_a", "arm_b")
         .agg(*[pick(side, c) for side in ("a", "b") for c in ("n", "mean", "var")])
         .withColumn("n_a", F.coalesce("n_a", F.lit(0)).cast("long"))
         .withColumn("n_b", F.coalesce("n_b", F.lit(0)).cast("long")))
    va = F.col("var_a") / F.col("n_a")
    vb = F.col("var_b") / F.col("n_b")
    valid = ((F.col("n_a") >= 2) & (F.col("n_b") >= 2)
             & ~((F.col("var_a") == 0) & (F.col("var_b") == 0)))
    t = F.when(valid, (F.col("mean_a") - F.col("mean_b")) / F.sqrt(va + vb))
    dof = F.when(valid, (va + vb) * (va + vb)
                 / (va * va / (F.col("n_a") - 1) + vb * vb / (F.col("n_b") - 1)))
    out = j.select(*by, "arm_a", "arm_b", "n_a", "n_b", "mean_a", "mean_b",
                   t.alias("t"), dof.alias("df"))
    return out.withColumn("p", student_t_two_sided_p(F.col("t"), F.col("df")))


def welch_ttest(df: DataFrame, value: str, group: str, pairs: Sequence[tuple[int, int]],
                by: Sequence[str] = ()) -> DataFrame:
    """Two-sided unequal-variance t-test of ``value`` between the arms of each pair."""
    return welch_from_moments(arm_moments(df, value, group, by), pairs, by)


def cumulative_below(df: DataFrame, by: Sequence[str], order: str, cols: Sequence[str],
                     blocks: int | None = None) -> DataFrame:
    """Add ``<c>_below``: the sum of ``c`` over rows of the segment with a smaller ``order``.

    A running sum over a global order would put every row in one task.  Rows
    are instead range-partitioned into ordered blocks; each block's totals give
    offsets (a table of segments x blocks rows), and the running sum is taken
    within blocks.  The block assignment is checkpointed so both uses of it
    agree even if a stage is recomputed.  ``order`` must be unique per segment.
    """
    by = list(by)
    spark = df.sparkSession
    n_blocks = blocks or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = checkpointed(df.repartitionByRange(n_blocks, *by, order)
                          .withColumn("_block", F.spark_partition_id()))
    totals = ranged.groupBy(*by, "_block").agg(*[F.sum(c).alias(c) for c in cols])
    before = Window.partitionBy(*by).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*by, "_block", *[
        F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"{c}_offset") for c in cols])
    inside = (Window.partitionBy(*by, "_block").orderBy(order)
              .rowsBetween(Window.unboundedPreceding, -1))
    within = ranged.select("*", *[
        F.coalesce(F.sum(c).over(inside), F.lit(0)).alias(f"{c}_within") for c in cols])
    return (within.join(offsets, [*by, "_block"], "inner")
            .select(*df.columns, *[(F.col(f"{c}_offset") + F.col(f"{c}_within")).alias(f"{c}_below")
                                   for c in cols]))


def mann_whitney_u(df: DataFrame, value: str, group: str, pairs: Sequence[tuple[int, int]],
                   by: Sequence[str] = (), blocks: int | None = None) -> DataFrame:
    """Two-sided Mann-Whitney test with tie and continuity corrections (normal approximation).

    u counts pairs (x from arm_a, y from arm_b) with x > y plus half the ties,
    on exact double equality.  The sample is reduced to one row per distinct
    value with a count per arm; the rank information is the running count of
    each arm below every value (``cumulative_below``), never a global sort.
    """
    by = list(by)
    arms = sorted({int(a) for pair in pairs for a in pair})
    idx = {a: i for i, a in enumerate(arms)}
    counts = (df.where(finite(value) & F.col(group).isin(arms))
              .groupBy(*by, F.col(value).cast("double").alias("_v"))
              .agg(*[F.count_if(F.col(group) == a).cast("double").alias(f"c{idx[a]}") for a in arms]))
    ranked = cumulative_below(counts, by, "_v", [f"c{i}" for i in range(len(arms))], blocks)
    per_pair = F.array(*[
        F.struct(F.lit(a).cast("int").alias("arm_a"), F.lit(b).cast("int").alias("arm_b"),
                 F.col(f"c{idx[a]}").alias("ca"), F.col(f"c{idx[b]}").alias("cb"),
                 F.col(f"c{idx[b]}_below").alias("below_b"))
        for a, b in pairs])
    routed = ranked.select(*by, F.inline(per_pair))
    if not by:
        routed = routed.unionByName(_asked_pairs(df, pairs), allowMissingColumns=True)
    sums = (routed.groupBy(*by, "arm_a", "arm_b")
            .agg(F.sum("ca").alias("n_a"), F.sum("cb").alias("n_b"),
                 F.sum(F.col("ca") * (F.col("below_b") + F.col("cb") / 2)).alias("u"),
                 F.sum(F.pow(F.col("ca") + F.col("cb"), 3) - (F.col("ca") + F.col("cb")))
                 .alias("ties")))
    j = sums
    na = F.coalesce(F.col("n_a"), F.lit(0.0))
    nb = F.coalesce(F.col("n_b"), F.lit(0.0))
    big_n = na + nb
    tie_term = F.coalesce(F.try_divide(F.col("ties"), big_n * (big_n - 1)), F.lit(0.0))
    sigma = F.sqrt(na * nb / 12 * ((big_n + 1) - tie_term))
    ok = (na > 0) & (nb > 0) & (sigma > 0)
    z = F.when(ok, (F.abs(F.col("u") - na * nb / 2) - 0.5) / sigma)
    return j.select(*by, "arm_a", "arm_b", na.cast("long").alias("n_a"),
                    nb.cast("long").alias("n_b"), F.coalesce("u", F.lit(0.0)).alias("u"), z.alias("z"),
                    normal_two_sided_p(z).alias("p"))
