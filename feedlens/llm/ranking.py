"""Gapless row numbers within groups of any size, and each row beside the next."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Rows numbered by one task at a time.
BLOCK_ROWS = 10_000


def numbered(df: DataFrame, groups: list[str], order: list[str], name: str) -> DataFrame:
    """``df`` with a long column ``name`` that counts from 0 without gaps in each group.

    A group is dealt by the hash of ``order`` into blocks of about BLOCK_ROWS
    rows; rows are numbered within a block and start where the blocks before
    it end.  So a group that holds most of the table still spreads over many
    tasks.  The numbering depends only on the rows, and null group values form
    a group.  ``df`` is read three times and should be a stored table.
    """
    blocks = max(1, math.ceil(df.count() / BLOCK_ROWS))
    keys = [*groups, "_block"]
    dealt = df.withColumn("_block", F.pmod(F.xxhash64(*order), F.lit(blocks)))
    before = Window.partitionBy(*groups).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = (dealt.groupBy(*keys).agg(F.count("*").alias("_rows"))
              .select(*[F.col(k).alias(f"{k}_") for k in keys],
                      F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start")))
    own = F.row_number().over(Window.partitionBy(*keys).orderBy(*order)) - 1
    same = [dealt[k].eqNullSafe(starts[f"{k}_"]) for k in keys]
    return (dealt.withColumn("_own", own).join(starts, same)
            .withColumn(name, (F.col("_own") + F.col("_start")).cast("long"))
            .select(*df.columns, name))


#: Rows, with their texts, that one task puts beside the next.
RUN_ROWS = 2_000


def _count_upto(x: Column, sorted_values: list[int]) -> Column:
    """How many of ``sorted_values`` are at most ``x``, by binary search."""
    values, n = F.array(*map(F.lit, sorted_values)), len(sorted_values)
    steps = F.array(*[F.lit(1 << i) for i in reversed(range(n.bit_length()))])
    return F.aggregate(steps, F.lit(0), lambda found, step: F.when(
        (found + step <= n) & (F.get(values, found + step - 1) <= x), found + step).otherwise(found))


def with_next(df: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Each row with the given columns of the next one by ``key`` (``next_*``); after the last comes the first.

    Rows are cut into runs of about RUN_ROWS by key, and the first row of each
    run is also lent to the run before.  The driver holds one key a run.  Keys
    are whole numbers without nulls; rows with equal keys stand in any order.
    """
    ids = df.select(key)
    runs = max(1, ids.count() // RUN_ROWS)
    cuts, least = ids.agg(F.percentile_approx(key, [i / runs for i in range(1, runs)] or [0.5], max(10_000, 4 * runs)),
                          F.min(key)).first()
    firsts = sorted({least, *(cuts or [])} - {None}) or [0]  # cuts are keys of the table, so each run has rows
    run = _count_upto(F.col(key), firsts)
    own, before = F.col("_run"), F.when(F.col("_run") == 1, len(firsts)).otherwise(F.col("_run") - 1)
    first = F.get(F.array(*map(F.lit, firsts)), own - 1) == F.col(key)
    seats = F.array_compact(F.array(F.struct(own.alias("run"), F.lit(False).alias("guest")), F.when(
        first, F.struct(before.alias("run"), F.lit(True).alias("guest")))))
    order = Window.partitionBy("_seat.run").orderBy("_seat.guest", key)
    return (df.withColumn("_run", run).withColumn("_seat", F.explode(seats))
            .withColumns({f"next_{c}": F.lead(c).over(order) for c in columns})
            .where(~F.col("_seat.guest")).drop("_run", "_seat"))
