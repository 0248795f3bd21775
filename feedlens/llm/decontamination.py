"""Finding benchmark passages in training documents by spaced-seed hashing.

A mask picks some of ten consecutive words and ignores the others, so a passage
whose ignored words were replaced still has the same hash.  Document positions
whose masked hash occurs in the benchmark are hits; at each hit the benchmark
text is laid over the document, and the overlap counts when enough of its words
agree in one stretch.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.llm.text import plain_words

#: Positions of a window that count (1) and that may differ (0).
MASKS = ("1110010111", "1101101011")
SPAN = len(MASKS[0])
#: A stretch of so many agreeing words is a leak; of a shorter item, this share of it.
LEAK_WORDS = 12
LEAK_SHARE = 0.6
#: What a differing word costs, in agreeing words.
MISMATCH = 2
#: Benchmark windows that are sent to all executors at a time.
BROADCAST_WINDOWS = 500_000


def _hashed_words(text: str) -> Column:
    return F.transform(plain_words(text), lambda w: F.xxhash64(w))


def _windows(df: DataFrame, tokens: str) -> DataFrame:
    """A row for each window and mask: ``at``, the window's first word, and ``seed``, its masked hash."""
    last = F.size(tokens) - SPAN
    placed = df.withColumn("at", F.explode(F.when(last >= 0, F.sequence(F.lit(0), last))))
    masked = [F.xxhash64(F.lit(m), *[F.get(tokens, F.col("at") + k) for k, bit in enumerate(mask) if bit == "1"])
              for m, mask in enumerate(MASKS)]
    return placed.withColumn("seed", F.explode(F.array(*masked)))


def _best_stretch(agree: Column) -> Column:
    """Highest sum of one stretch, an agreeing word adding 1 and another taking MISMATCH."""
    start = F.struct(F.lit(0).alias("now"), F.lit(0).alias("best"))

    def step(acc: Column, same: Column) -> Column:
        now = F.greatest(F.lit(0), acc["now"] + F.when(same, 1).otherwise(-MISMATCH))
        return F.struct(now.alias("now"), F.greatest(acc["best"], now).alias("best"))

    return F.aggregate(agree, start, step, lambda acc: acc["best"])


def leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, item_id, first_word, agreeing_words, score) of every benchmark item found in a document.

    ``benchmark`` has item_id and text.  Words are lower-case runs of letters
    and digits.  ``first_word`` is where the item's first word would lie in the
    document (below 0 if only its end is there), ``score`` the best stretch of
    agreeing words.  Each pair appears once, with its best overlap, the first
    of equal ones.  Items of fewer words than a mask spans are too short to
    tell a leak from chance and never match; null and empty texts match nothing.

    The benchmark goes to all executors in blocks of bounded size, each of them
    one pass over the documents.
    """
    items = (benchmark.select("item_id", _hashed_words("text").alias("item"))
             .where(F.size("item") >= SPAN).dropDuplicates())
    windows = items.agg(F.sum((F.size("item") - SPAN + 1) * len(MASKS))).first()[0] or 0
    blocks = max(1, math.ceil(windows / BROADCAST_WINDOWS))
    tokens = docs.select(F.col(id_col).alias("id"), _hashed_words(text_col).alias("tokens"))
    found = None
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item"), F.lit(blocks)) == block)
        seeds = _windows(part, "item").select("item_id", "item", "seed", F.col("at").alias("item_at"))
        hits = _windows(tokens, "tokens").join(F.broadcast(seeds), "seed").select(
            "id", "item_id", (F.col("at") - F.col("item_at")).alias("first_word"), "item",
            F.slice("tokens", F.greatest(F.lit(0), F.col("at") - F.col("item_at")) + 1, F.size("item")).alias("over"))
        found = hits if found is None else found.union(hits)
    own = F.when(F.col("first_word") < 0, F.slice("item", 1 - F.col("first_word"), F.size("item"))).otherwise(
        F.col("item"))
    # One row per overlap before it is scored, which also keeps the join free of lambda functions and so compiled.
    scored = (found.groupBy("id", "item_id", "first_word").agg(F.first("item").alias("item"),
                                                               F.first("over").alias("over"))
              .withColumn("agree", F.zip_with("over", own, lambda a, b: F.coalesce(a == b, F.lit(False))))
              .withColumn("score", _best_stretch(F.col("agree")))
              .where(F.col("score") >= F.least(F.lit(LEAK_WORDS), F.floor(F.size("item") * LEAK_SHARE))))
    best = F.max(F.struct("score", (-F.col("first_word")).alias("back"),
                          F.size(F.filter("agree", lambda x: x)).alias("agreeing_words")))
    return (scored.groupBy("id", "item_id").agg(best.alias("best"))
            .select(F.col("id").alias(id_col), "item_id", (-F.col("best.back")).alias("first_word"),
                    "best.agreeing_words", "best.score"))
