"""Mixing sources to target weights by fitting documents to a word budget.

For each source the documents are counted by exact length.  Whole passes over
the source come first; what is left of its target is filled with the same share
of every length, and the last words by a bounded knapsack over the lengths that
remain.  The fit says how many documents of each length to take, and a seeded
order picks them.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.functions.shipping import ship_with_tasks
from feedlens.llm.ranking import numbered
from feedlens.llm.text import stored, word_count

ship_with_tasks(__name__)

#: Words that the knapsack fits exactly, after the proportional part.
KNAPSACK_WORDS = 20_000


def share_budget(sizes: dict, weights: dict, budget: float, max_repeats: float) -> dict:
    """Target of each source: the budget by weight, no source above ``max_repeats`` times its size.

    What a full source cannot take is shared among the others, again by weight.
    """
    open_sources = {s for s in sizes if weights[s] > 0 and sizes[s] > 0}
    targets = dict.fromkeys(sizes, 0.0)
    while open_sources:
        unit = budget / sum(weights[s] for s in open_sources)
        full = {s for s in open_sources if unit * weights[s] > max_repeats * sizes[s]}
        for s in full or open_sources:
            targets[s] = float(max_repeats * sizes[s] if full else unit * weights[s])
        if not full:
            break
        budget -= sum(targets[s] for s in full)
        open_sources -= full
    return targets


def knapsack(counts: dict[int, int], budget: int) -> dict[int, int]:
    """How many of each length to take so that the sum comes as near below ``budget`` as it can.

    A reachable sum is a set bit of an integer; each length is offered in
    powers of two up to its count.
    """
    reach, steps, full = 1, [], (1 << (budget + 1)) - 1
    for length, count in sorted(counts.items(), reverse=True):
        left, piece = min(count, budget // length), 1
        while left > 0:
            piece = min(piece, left)
            steps.append((length, piece, reach))
            reach |= (reach << (length * piece)) & full
            left, piece = left - piece, piece * 2
    at, taken = reach.bit_length() - 1, {}
    for length, piece, before in reversed(steps):
        if not before >> at & 1:
            at -= length * piece
            taken[length] = taken.get(length, 0) + piece
    return taken


def fit_lengths(counts: dict[int, int], budget: int) -> dict[int, int]:
    """Documents to take of each length (over 0) for a budget of at most all words."""
    total = sum(length * n for length, n in counts.items())
    if budget <= 0 or not total:
        return {}
    share = {length: divmod(n * budget, total) for length, n in counts.items()}
    taken = {length: whole for length, (whole, _) in share.items()}
    rest = budget - sum(length * n for length, n in taken.items())
    while rest > KNAPSACK_WORDS:  # one more of the lengths that the rounding cut most
        before = rest
        for length in sorted(counts, key=lambda x: (-share[x][1], x)):
            if taken[length] < counts[length] and length <= rest - KNAPSACK_WORDS // 2:
                taken[length], rest = taken[length] + 1, rest - length
        if rest == before:
            break
    left = {length: n - taken[length] for length, n in counts.items() if n > taken[length] and length <= rest}
    for length, n in knapsack(left, rest).items():
        taken[length] += n
    return taken


def _quotas(group: pd.DataFrame) -> pd.DataFrame:
    """Copies of all documents of a source, and how many of each length get one more."""
    target, repeats = group["target"].iloc[0], int(group["max_repeats"].iloc[0])
    counts = {int(s): int(n) for s, n in zip(group["size"], group["n"]) if s > 0}
    total = sum(s * n for s, n in counts.items())
    passes = min(int(target // total), repeats) if total else 0
    taken = fit_lengths(counts, min(round(target) - passes * total, total) if passes < repeats else 0)
    return group[["source", "size"]].assign(passes=passes, extra=[taken.get(int(s), 0) for s in group["size"]])


def mixed(docs: DataFrame, weights: list[float], ratio: float, max_repeats: int, seed: int = 0,
          id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """One row per document: (id, size, source_size, target, times, taken).

    The sources, in code point order with null last, get ``weights`` in turn,
    from the first again when they run out, and share ``ratio`` times all
    words.  ``size`` is the document's number of words, ``times`` how often the
    mix holds it (0 to ``max_repeats``) and ``taken`` the words that makes.
    Texts without words add nothing and have the ``times`` of their source's
    whole passes.  The driver sees one row per source, and a task the lengths
    of one source.
    """
    sized = stored(docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"),
                               word_count(text_col).alias("size")), "sizes")
    lengths = sized.groupBy("source", "size").agg(F.count("*").alias("n"))
    sizes = {r.source: r.words for r in lengths.groupBy("source").agg(
        F.sum(F.col("size") * F.col("n")).alias("words")).collect()}
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    targets = share_budget(sizes, {s: weights[i % len(weights)] for i, s in enumerate(order)},
                           ratio * sum(sizes.values()), max_repeats)
    aims = docs.sparkSession.createDataFrame(
        [(s, int(sizes[s]), targets[s], max_repeats) for s in order],
        "source string, source_size long, target double, max_repeats int")
    told = lengths.join(F.broadcast(aims.withColumnRenamed("source", "of")), F.col("source").eqNullSafe(F.col("of")))
    quotas = stored(told.groupBy("source").applyInPandas(
        _quotas, "source string, size long, passes int, extra long"), "quotas").toDF("of", "length", "passes", "extra")
    drawn = numbered(sized.withColumn("draw", F.xxhash64(F.lit(seed), "id")), ["source", "size"], ["draw", "id"],
                     "number")
    times = F.col("passes") + (F.col("number") < F.col("extra")).cast("int")
    return (drawn.join(quotas, F.col("source").eqNullSafe(F.col("of")) & (F.col("size") == F.col("length")))
            .drop("of").join(F.broadcast(aims.withColumnRenamed("source", "of")),
                             F.col("source").eqNullSafe(F.col("of")))
            .select(F.col("id").alias(id_col), "size", "source_size", "target", times.alias("times"),
                    (times * F.col("size")).alias("taken")))
