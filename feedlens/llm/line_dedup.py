"""Repeated lines across documents, found by an exact set-similarity join.

A line is its set of words.  The words of each line are put in order of rarity;
two lines as alike as asked must then share one of their first few words, so
only those are joined.  The sizes of the sets, the places of the shared word and
sketches of 64 and 256 bits rule out most pairs, and the rest are verified on
the whole sets.  The first of two matching lines stays, and the later one is
removed.

One earlier match is enough to remove a line.  So each line is first compared with
the first line that has the same few words, picked by hash.  That finds most
near copies, and only lines it leaves open look for matches by their rare words:
many near copies of one line cost by their number, not by their pairs.

The word sets are built in NumPy, for many lines at once: hashing and sorting
every word of the corpus costs Spark's array functions about ten times as much.
Spark does the grouping and the joins.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlens.functions.shipping import ship_with_tasks
from feedlens.llm.text import stored, text_or_empty

ship_with_tasks(__name__)

THRESHOLD = 0.8
#: Words are counted in so many places; only the order of rarity depends on it.
PLACE_BITS = 16
#: A word in a set: 6 bits of rarity above 42 bits of hash.
HASH_BITS = 42
#: Bytes of text and number of lines that a task handles at once; a longer line is handled whole.
CHUNK_BYTES, CHUNK_LINES = 1 << 19, 1 << 16
#: An odd factor, and what undoes it modulo 2**64.
FACTOR = 0x9E3779B97F4A7C15
UNDO = pow(FACTOR, -1, 1 << 64)
#: Words picked by hash, and which of them make up each key that near copies are likely to share.
PICKS = 6
PICKED = ((0, 1, 2), (3, 4, 5), (0, 3, 4), (1, 2, 5))
BLANK = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def _mixed(x: np.ndarray, salt: int = 0) -> np.ndarray:
    """Every bit of the result depends on every bit of ``x``."""
    x = (x ^ np.uint64(salt)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(29))


BYTE_VALUES = np.where(BLANK, np.uint64(0), _mixed(np.arange(1, 257, dtype=np.uint64)))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def _lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All bytes, and for each line its first byte, its end, the place of its text and its number there."""
    texts = texts.cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    ends = np.flatnonzero(data[offsets[0]:offsets[-1]] == 10) + offsets[0]
    before = np.searchsorted(ends, offsets)
    count = np.diff(before) + 1
    text = np.repeat(np.arange(len(texts)), count)
    number = np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count)
    return (data, np.sort(np.concatenate([offsets[:-1], ends + 1])), np.sort(np.concatenate([ends, offsets[1:]])),
            text, number)


def _words(data: np.ndarray, first: np.ndarray, end: np.ndarray) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(from, to, line, hash): chunks of lines, with the line and the hash of each of their words."""
    up, down = _powers(FACTOR, CHUNK_BYTES), _powers(UNDO, CHUNK_BYTES)
    i = 0
    while i < len(first):
        j = max(i + 1, min(i + CHUNK_LINES, int(np.searchsorted(end, first[i] + CHUNK_BYTES, "right"))))
        part = data[first[i]:end[j - 1]]
        if len(part) > len(up):
            up, down = _powers(FACTOR, len(part)), _powers(UNDO, len(part))
        blank = BLANK[part]
        begins = ~blank
        begins[1:] &= blank[:-1]
        starts = first[i:j] - first[i]
        inside = starts[starts < len(part)]
        begins[inside] = ~blank[inside]  # texts follow each other without a blank
        at = np.flatnonzero(begins)
        if len(at):
            sums = np.add.reduceat(BYTE_VALUES[part] * up[:len(part)], at)
            yield i, j, np.searchsorted(starts, at, "right") - 1, _mixed(sums * down[at])
        i = j


def count_places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many words of a task's texts fall in each place."""
    counts = np.zeros(1 << PLACE_BITS, np.int64)
    for batch in batches:
        data, first, end, _, _ = _lines(batch.column(0))
        for _, _, _, hashes in _words(data, first, end):
            counts += np.bincount((hashes >> np.uint64(64 - PLACE_BITS)).astype(np.int64), minlength=len(counts))
    used = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(used.astype(np.int32)), pa.array(counts[used])], ["place", "words"])


def rarity(docs: DataFrame) -> np.ndarray:
    """For each place, the logarithm of how often its words occur in all of ``docs``."""
    counts = (docs.select("text").mapInArrow(count_places, "place int, words long")
              .groupBy("place").agg(F.ceil(F.log2(F.sum("words") + 1)).cast("int").alias("log")).toPandas())
    rare = np.zeros(1 << PLACE_BITS, np.uint8)
    rare[counts["place"]] = counts["log"]
    return rare


def _sets(data: np.ndarray, first: np.ndarray, end: np.ndarray,
          rare: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(lines, sizes, words): the lines that have words, and their different words, the rarest first."""
    for i, _, line, hashes in _words(data, first, end):
        words = (line.astype(np.uint64) << np.uint64(48)) | (
            rare[(hashes >> np.uint64(64 - PLACE_BITS)).astype(np.int64)].astype(np.uint64) << np.uint64(HASH_BITS)) | (
            hashes & np.uint64((1 << HASH_BITS) - 1))
        words.sort()
        words = words[np.concatenate([[True], words[1:] != words[:-1]])]
        sizes = np.bincount((words >> np.uint64(48)).astype(np.int64))
        lines = np.flatnonzero(sizes)
        yield i + lines, sizes[lines], words & np.uint64((1 << 48) - 1)


def _lists(sizes: np.ndarray, values: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32), pa.array(values))


def describe_lines(rare: np.ndarray, threshold: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Task that turns (id, text) into a row per line with words.

    ``key`` and ``key2`` tell sets apart.  ``sketch`` says for each of 256 groups
    of words whether the set has an odd number of them: two sets differ in at
    least as many words as their sketches do in bits.  ``rare`` has the words to
    join on: of n words the first n - ceil(threshold * n) + 1, and none for sets
    too small to match any but equal ones.  ``picked`` has keys that most near
    copies of a set share with it.
    """
    smallest = next(k for k in range(1, 1000) if int(k / threshold + 1e-9) > k)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, first, end, text, number = _lines(batch.column(1))
            for lines, n, words in _sets(data, first, end, rare):
                starts = np.cumsum(n) - n
                keys = [np.add.reduceat(_mixed(words, salt), starts).view(np.int64) for salt in (1, 2)]
                bit, part = np.uint64(1) << (words & np.uint64(63)), (words >> np.uint64(6)) & np.uint64(3)
                sketch = np.stack([np.bitwise_xor.reduceat(np.where(part == k, bit, np.uint64(0)), starts)
                                   for k in range(4)], axis=1).view(np.int64)
                joined = np.where(n >= smallest, n - np.ceil(n * threshold - 1e-9).astype(np.int64) + 1, 0)
                at = np.arange(len(words)) - np.repeat(starts, n)
                hashes = words & np.uint64((1 << HASH_BITS) - 1)
                picks = [np.minimum.reduceat(_mixed(hashes, salt), starts) for salt in range(3, 3 + PICKS)]
                picked = np.stack([_mixed(sum(picks[k] for k in some), i) for i, some in enumerate(PICKED)], axis=1).view(np.int64)
                large = n >= smallest
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).take(pa.array(text[lines])), pa.array(number[lines].astype(np.int32)), *map(pa.array, keys),
                    pa.array(n.astype(np.int32)), _lists(np.full(len(n), 4), sketch.ravel()),
                    _lists(joined, (words[at < np.repeat(joined, n)] & np.uint64(0x7FFFFFFF)).astype(np.int32)),
                    _lists(large * len(PICKED), picked[large].ravel())],
                    ["id", "line", "key", "key2", "n", "sketch", "rare", "picked"])
    return run


def asked_sets(rare: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Task that turns (id, text, asked) into the whole word sets of the lines numbered in ``asked``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, first, end, text, number = _lines(batch.column(1))
            asked = batch.column(2)
            wanted = np.zeros(len(text), bool)
            count = np.bincount(text, minlength=len(batch))
            of = np.repeat(np.arange(len(batch)), asked.value_lengths().to_numpy())
            line = asked.flatten().to_numpy()
            there = line < count[of]  # where an id has several texts, not all have the line
            wanted[((np.cumsum(count) - count)[of] + line)[there]] = True
            for lines, n, words in _sets(data, first, end, rare):
                keep = wanted[lines]
                lines, n, words = lines[keep], n[keep], words[np.repeat(keep, n)]
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).take(pa.array(text[lines])), pa.array(number[lines].astype(np.int32)), _lists(n, words.view(np.int64))],
                    ["id", "line", "words"])
    return run


def _matching(pairs: DataFrame, docs: DataFrame, rare: np.ndarray, threshold: float, name: str) -> DataFrame:
    """(id, line, of): the lines b of ``pairs`` (id, line, b_id, b_line) that match, each with its first match."""
    pairs = stored(pairs, f"{name}_pairs")
    # Stored, so that Spark knows its size and moves the texts only if it is large.
    asked = stored(pairs.select("id", "line").union(pairs.select("b_id", "b_line")).groupBy("id").agg(
        F.collect_set("line").alias("asked")), f"{name}_asked")
    whole = stored(docs.join(asked, "id").select("id", "text", "asked").mapInArrow(
        asked_sets(rare), f"id {docs.schema['id'].dataType.simpleString()}, line int, words array<long>"), f"{name}_sets")
    b = whole.toDF("b_id", "b_line", "b_words")
    common = F.size(F.array_intersect("words", "b_words"))
    return stored(pairs.join(whole, ["id", "line"]).join(b, ["b_id", "b_line"])
                  .where(common >= threshold * (F.size("words") + F.size("b_words") - common) - 1e-9)
                  .groupBy(F.col("b_id").alias("id"), F.col("b_line").alias("line"))
                  .agg(F.min(F.struct("id", "line")).alias("of")), name)


def repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   threshold: float = THRESHOLD) -> DataFrame:
    """(id, line, of_id, of_line): every line to remove, and an earlier line that it repeats.

    Lines match when the Jaccard similarity of their sets of lower-case words is
    ``threshold`` or more.  Lines are in order of document id and place.  Lines
    without words are layout and stay, as do all lines of documents without an id.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.lower(text_or_empty(text_col)).alias("text")).where("id IS NOT NULL")
    id_type = docs.schema["id"].dataType.simpleString()
    rare = rarity(docs)
    lines = stored(docs.mapInArrow(
        describe_lines(rare, threshold),
        f"id {id_type}, line int, key long, key2 long, n int, sketch array<long>, rare array<int>, picked array<long>"), "lines")
    distinct = lines.groupBy("key", "key2").agg(
        F.min(F.struct("id", "line", "n", "sketch", "rare", "picked")).alias("first"), F.count("*").alias("copies"))
    distinct = stored(distinct.select("key", "key2", "copies", "first.*"), "distinct_lines")

    parity = F.get("sketch", F.lit(0))
    for k in range(1, 4):
        parity = parity.bitwiseXOR(F.get("sketch", F.lit(k)))
    here = F.struct("id", "line")

    def alike(a: dict[str, Column], b: dict[str, Column]) -> Column:
        """Whether the later line b may match a, by their sizes and sketches of 64 bits."""
        most_bits = (a["n"] + b["n"]) * ((1 - threshold) / (1 + threshold)) + 1e-9
        return ((F.bit_count(a["parity"].bitwiseXOR(b["parity"])) <= most_bits)
                & (a["n"] >= b["n"] * threshold - 1e-9) & (b["n"] >= a["n"] * threshold - 1e-9)
                & ((a["id"] < b["id"]) | ((a["id"] == b["id"]) & (a["line"] < b["line"]))))

    columns = ["id", "line", "n", "parity"]
    picked = distinct.select("id", "line", "n", parity.alias("parity"), F.explode("picked").alias("pick"))
    firsts = picked.select("*", F.first(F.struct(*columns)).over(Window.partitionBy("pick").orderBy("id", "line")).alias("a"))
    near = _matching(
        firsts.where(alike({c: F.col(f"a.{c}") for c in columns}, {c: F.col(c) for c in columns}))
        .select("a.id", "a.line", F.col("id").alias("b_id"), F.col("line").alias("b_line")).distinct(),
        docs, rare, threshold, "near_copies")

    # The open lines are the same rows under several names, so that they are shuffled once.
    described = distinct.select("id", "line", "n", parity.alias("parity"), "rare")
    still_open, found = (described.join(near, ["id", "line"], how).select(*columns, F.posexplode("rare").alias("at", "word"))
                         for how in ("left_anti", "left_semi"))
    a, b = ({c: F.col(f"{side}.{c}") for c in still_open.columns} for side in "ab")
    # Cheapest and most selective first.
    pairs = [index.alias("a").join(still_open.alias("b"), a["word"] == b["word"]).where(
        alike(a, b) & (F.least(a["n"] - a["at"], b["n"] - b["at"]) >= (a["n"] + b["n"]) * (threshold / (1 + threshold)) - 1e-9)
    ).select(a["id"], a["line"], b["id"].alias("b_id"), b["line"].alias("b_line")) for index in (still_open, found)]
    pairs = stored(pairs[0].union(pairs[1]).distinct(), "candidates")
    sketches = distinct.select("id", "line", "n", "sketch")
    most_bits = (a["n"] + b["n"]) * ((1 - threshold) / (1 + threshold)) + 1e-9
    bits = [F.bit_count(F.get("a.sketch", F.lit(k)).bitwiseXOR(F.get("b.sketch", F.lit(k)))) for k in range(4)]
    pairs = (pairs.alias("p").join(sketches.alias("a"), (F.col("p.id") == a["id"]) & (F.col("p.line") == a["line"]))
             .join(sketches.alias("b"), (F.col("b_id") == b["id"]) & (F.col("b_line") == b["line"]))
             .where(sum(bits[1:], bits[0]) <= most_bits).select("p.*"))
    match = near.union(_matching(pairs, docs, rare, threshold, "matches"))
    known = (distinct.join(match, ["id", "line"], "left").where("copies > 1 OR of IS NOT NULL")
             .select("key", "key2", F.coalesce("of", here).alias("of")))
    return (lines.join(known, ["key", "key2"]).where(here != F.col("of"))
            .select(F.col("id").alias(id_col), "line", F.col("of.id").alias("of_id"), F.col("of.line").alias("of_line")))


def without_lines(docs: DataFrame, removed: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the lines that ``removed`` (id, line, ...) lists; other columns stay as they are."""
    gone = removed.groupBy(F.col(id_col).alias("_id")).agg(F.collect_set("line").alias("_gone"))
    kept = F.filter(F.split(text_col, "\n"), lambda s, i: ~F.array_contains("_gone", i))
    return (docs.join(gone, F.col(id_col) == F.col("_id"), "left")
            .withColumn(text_col, F.when(F.col("_gone").isNull(), F.col(text_col)).otherwise(F.array_join(kept, "\n")))
            .select(*docs.columns))
