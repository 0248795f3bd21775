"""Exact quantiles of whole numbers without sorting all rows in one place."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.operators.hypothesis import cumulative_below


def exact_quantiles(df: DataFrame, group: str, value: str, parts: int = 10) -> DataFrame:
    """(group, part, rows, value): for each part from 1, the smallest value that part/parts of the group reach or fall below.

    Rows are counted by value first.  The counts are cut into ordered blocks, and
    a value's rank is the sum of the blocks before it and the counts before it
    in its block, so no task sees a whole group.  Rows with a null group or value
    are left out.
    """
    counts = df.dropna(subset=[group, value]).groupBy(group, value).agg(F.count("*").alias("rows"))
    ranked = cumulative_below(counts, [group], value, ["rows"])
    totals = ranked.groupBy(F.col(group).alias("of")).agg(F.sum("rows").alias("total"))
    upto = F.col("rows_below") + F.col("rows")
    reached = F.array(*[F.min(F.when(upto * parts >= F.col("total") * i, F.col(value))) for i in range(1, parts)])
    return (ranked.join(totals, F.col(group) == F.col("of")).groupBy(group)
            .agg(F.max("total").alias("rows"), reached.alias("values"))
            .select(group, "rows", F.posexplode("values").alias("part", value))
            .select(group, (F.col("part") + 1).alias("part"), "rows", value))


def deciles_beside_control(users: DataFrame, control: int = 0) -> DataFrame:
    """Deciles of views per user in each arm, beside those of the control arm."""
    deciles = exact_quantiles(users, "exp_group", "views").toDF("exp_group", "decile", "users", "views")
    of_control = deciles.where(F.col("exp_group") == control).select("decile", F.col("views").alias("control_views"))
    return deciles.join(of_control, "decile", "left").select("exp_group", "decile", "users", "views", "control_views")
