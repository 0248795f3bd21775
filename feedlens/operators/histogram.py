"""Equal-width histograms per arm on shared bins (the data behind distribution plots)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.functions.columns import finite
from feedlens.session import checkpointed


def metric_histogram(df: DataFrame, value: str, arms: Sequence[int], bins: int = 50,
                     group: str = "exp_group") -> DataFrame:
    """Counts per (arm, bin) over ``bins`` equal-width bins from the joint min to max.

    Bin i holds lo + (i−1)·w <= x < lo + i·w; the maximum goes to the last bin
    and, when min equals max, everything is in bin 1.  Empty bins are listed.
    The values are stored once and give both the range and the counts.
    """
    vals = checkpointed(df.where(finite(value) & F.col(group).isin(list(arms))).select(
        F.col(group).cast("int").alias(group), F.col(value).cast("double").alias("x")))
    bounds = vals.agg(F.min("x").alias("lo"), F.max("x").alias("hi"))
    lo = bounds.select("lo").scalar()
    hi = bounds.select("hi").scalar()
    width = (hi - lo) / F.lit(float(bins))
    x = F.col("x")
    guess = F.floor((x - lo) / width).cast("int") + 1
    fixed = (F.when(x < lo + (guess - 1) * width, guess - 1)
             .when(x >= lo + guess * width, guess + 1).otherwise(guess))
    bin_no = F.when(hi == lo, F.lit(1)).otherwise(F.greatest(F.lit(1), F.least(F.lit(bins), fixed)))
    counts = vals.groupBy(group, bin_no.alias("bin")).agg(F.count(F.lit(1)).alias("users"))
    grid = (vals.sparkSession.range(1)
            .select(F.explode(F.array(*[F.lit(int(a)) for a in arms])).alias(group))
            .select(group, F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin")))
    return (grid.join(counts, [group, "bin"], "left")
            .select(group, "bin",
                    (lo + (F.col("bin") - 1) * width).alias("bin_start"),
                    (lo + F.col("bin") * width).alias("bin_end"),
                    F.coalesce("users", F.lit(0)).cast("long").alias("users")))
