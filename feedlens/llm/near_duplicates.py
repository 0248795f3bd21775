"""Near-duplicate documents: an n-gram Jaccard join by MinHash banding.

Every document is reduced to a MinHash signature; the signature is cut into
bands, and only documents that agree on a whole band meet.  Those pairs are
verified on their full n-gram sets, so no wrong link is returned, and the number
of bands is chosen so that a pair at the threshold meets with the asked recall.

Equal texts are one class and are compared once.  A bucket of documents that
agree on a band is dealt into parts of bounded size, and each pair of parts is
compared on its own; only link counts and a spanning forest leave a comparison,
never its pairs.  So thousands of copies of one text with small edits cost time
on many tasks, but no long list of pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.functions.shipping import ship_with_tasks
from feedlens.llm.components import connected_components
from feedlens.llm.text import stored, text_or_empty, words

ship_with_tasks(__name__)

NGRAM = 5
THRESHOLD = 0.8
RECALL = 0.998
#: Words a signature task handles at once, small enough for a CPU's cache.
CHUNK_WORDS = 1 << 16
#: N-grams and documents in one part of a bucket; a comparison holds a square of the documents of two parts.
PART_NGRAMS, PART_ROWS = 250_000, 1_500


def choose_bands(threshold: float, recall: float, rows: int = 5) -> tuple[int, int]:
    """(bands, rows): the fewest bands of ``rows`` values with which a pair at the threshold
    shares at least one band with probability ``recall``."""
    return math.ceil(math.log(1 - recall) / math.log(1 - threshold ** rows)), rows


def padded_words(text: str | Column, ngram: int) -> Column:
    """Hashed words, filled up to one whole n-gram; a text without words counts as one word, itself."""
    w = words(text)
    hashes = F.when(F.size(w) > 0, F.transform(w, lambda x: F.xxhash64(x))).otherwise(
        F.array(F.xxhash64(text_or_empty(text))))
    return F.when(F.size(w) >= ngram, hashes).otherwise(
        F.slice(F.concat(hashes, F.array_repeat(F.lit(0).cast("long"), ngram)), 1, ngram))


def _ngrams(values: np.ndarray, offsets: np.ndarray, ngram: int) -> tuple[np.ndarray, np.ndarray]:
    """Mixed 64-bit hashes of all n-grams, and where each document's begin.  Documents have ``ngram`` words at least."""
    span = len(values) - ngram + 1
    h = np.zeros(span, np.uint64)
    for k in range(ngram):
        h = h * np.uint64(0x9E3779B97F4A7C15) + values[k:span + k]
    inside = np.ones(span, bool)
    crossing = (offsets[1:-1, None] - np.arange(1, ngram)).ravel()
    inside[crossing] = False
    h = h[inside]
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(29)
    return h, offsets - np.arange(len(offsets)) * (ngram - 1)


def _chunks(lists: pa.ListArray) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, end row, values, offsets) of runs of about CHUNK_WORDS values."""
    offsets = lists.offsets.to_numpy().astype(np.int64)
    values = lists.values.to_numpy(zero_copy_only=False).view(np.uint64)
    first = 0
    while first < len(lists):
        end = max(first + 1, int(np.searchsorted(offsets, offsets[first] + CHUNK_WORDS, "right")) - 1)
        yield first, end, values[offsets[first]:offsets[end]], offsets[first:end + 1] - offsets[first]
        first = end


def _as_lists(offsets: np.ndarray, values: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values.view(np.int64)))


def signatures(docs: DataFrame, bands: int, rows: int, ngram: int) -> DataFrame:
    """Band hashes of each row of (id, copy_key, text)."""
    rng = np.random.default_rng(20240607)
    factors = rng.integers(1, 1 << 63, bands * rows, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    shifts = rng.integers(0, 1 << 63, bands * rows, dtype=np.uint64)
    weights = rng.integers(1, 1 << 63, rows, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = np.zeros((batch.num_rows, bands), np.uint64)
            for first, end, values, offsets in _chunks(batch.column("hashes")):
                grams, starts = _ngrams(values, offsets, ngram)
                for i in range(bands * rows):
                    least = np.minimum.reduceat(grams * factors[i] + shifts[i], starts[:-1])
                    out[first:end, i // rows] += (least ^ (least >> np.uint64(31))) * weights[i % rows]
            lists = _as_lists(np.arange(batch.num_rows + 1) * bands, out.ravel())
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("copy_key"), lists],
                                             ["id", "copy_key", "bands"])

    return docs.select("id", "copy_key", padded_words("text", ngram).alias("hashes")).mapInArrow(
        sign, "id long, copy_key string, bands array<long>")


def ngram_sets(docs: DataFrame, ngram: int) -> DataFrame:
    """The set of hashed n-grams of each row of (id, text)."""

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, values, offsets in _chunks(batch.column("hashes")):
                grams, starts = _ngrams(values, offsets, ngram)
                own = [np.unique(grams[a:b]) for a, b in zip(starts[:-1], starts[1:])]
                lists = _as_lists(np.cumsum([0, *map(len, own)]), np.concatenate(own))
                yield pa.RecordBatch.from_arrays([batch.column("id").slice(first, end - first), lists],
                                                 ["id", "grams"])

    return docs.select("id", padded_words("text", ngram).alias("hashes")).mapInArrow(
        sets, "id long, grams array<long>")


def overlaps(grams: pa.ListArray) -> np.ndarray:
    """Sizes of the intersections of all pairs of sets."""
    n = len(grams)
    sizes = np.diff(grams.offsets.to_numpy())
    row = np.repeat(np.arange(n), sizes)
    _, column, counts = np.unique(grams.flatten().to_numpy(), return_inverse=True, return_counts=True)
    shared = counts > 1
    row, column = row[shared[column]], (np.cumsum(shared) - 1)[column[shared[column]]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    common = np.zeros((n, n), np.float32)
    width = max(64, (1 << 22) // max(n, 1))
    for start in range(0, int(shared.sum()), width):
        a, b = np.searchsorted(column, [start, start + width])
        block = np.zeros((n, width), np.float32)
        block[row[a:b], column[a:b] - start] = 1
        common += block @ block.T
    return common


def _verified(threshold: float):
    """Links within one pair of parts of a bucket."""

    def verify(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        ids, side = table["id"].to_numpy(), table["part"].to_numpy()
        band = table["band"][0].as_py()
        bands = np.array(table["bands"].combine_chunks().flatten().to_numpy()).reshape(len(ids), -1)
        grams = table["grams"].combine_chunks()
        common, sizes = overlaps(grams), np.diff(grams.offsets.to_numpy())
        linked = common >= threshold * (sizes[:, None] + sizes - common) - 1e-6
        np.fill_diagonal(linked, False)
        if table["low_part"][0].as_py() != table["high_part"][0].as_py():
            linked &= side[:, None] != side
        for earlier in range(band):  # a pair counts where it first meets
            linked &= bands[:, earlier, None] != bands[:, earlier]
        root = ids.copy()
        while True:
            low = np.minimum(root, np.where(linked, root, np.iinfo(np.int64).max).min(axis=1))
            if (low == root).all():
                break
            root = low
        links = linked.sum(axis=1)
        found = links > 0
        return pa.table({"id": ids[found], "root": root[found], "links": links[found].astype(np.int64)})

    return verify


def candidate_buckets(reps: DataFrame, bands: int) -> DataFrame:
    """(id, band, value, bands) of documents that agree with another on a band.

    A bucket whose members all agree on one earlier band too is left out: its pairs meet there.
    """
    spread = reps.select("id", "bands", F.posexplode("bands").alias("band", "value"))
    met = (spread.groupBy("band", "value").agg(F.count("*").alias("n"))
           .where("n > 1").select("band", "value"))
    members = stored(spread.join(met, ["band", "value"]), "buckets")
    earlier = [(F.col("band") > j) & (F.min(F.get("bands", F.lit(j))) == F.max(F.get("bands", F.lit(j))))
               for j in range(bands)]
    needed = members.groupBy("band", "value").agg(F.max(F.lit(True)).alias("_"), *[
        e.alias(f"_{j}") for j, e in enumerate(earlier)])
    needed = needed.where(~F.array_contains(F.array(*[f"_{j}" for j in range(bands)]), True)).select("band", "value")
    return members.join(needed, ["band", "value"])


def dealt_in_parts(members: DataFrame, sets: DataFrame) -> DataFrame:
    """``members`` of buckets, once for each pair of parts (``low_part``, ``high_part``) that they are compared in."""
    sized = members.join(sets.select("id", F.size("grams").alias("n")), "id")
    parts = sized.groupBy("band", "value").agg(F.greatest(
        F.ceil(F.sum("n") / F.lit(PART_NGRAMS)), F.ceil(F.count("*") / F.lit(PART_ROWS))).alias("parts"))
    return (members.join(parts, ["band", "value"])
            .withColumn("part", F.pmod(F.xxhash64("id"), F.col("parts")))
            .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
            .withColumns({"low_part": F.least("part", "other"), "high_part": F.greatest("part", "other")})
            .drop("parts", "other"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", ngram: int = NGRAM,
                    threshold: float = THRESHOLD, recall: float = RECALL) -> DataFrame:
    """One row per document: (id, class_id, links, copies).

    Two texts are linked when the Jaccard similarity of their sets of
    ``ngram`` consecutive words (lower case) is ``threshold`` or more.
    ``class_id`` is the smallest id among the documents that links and equal
    texts connect, ``links`` the number of different texts linked to this one,
    and ``copies`` the number of rows with exactly this text, itself included.

    Texts of fewer than ``ngram`` words count as one n-gram; texts without any
    word are copies of equal texts only.  A null text is the empty text.  Texts
    that occur only under null ids are compared with equal texts alone and have a null class.
    """
    bands, rows = choose_bands(threshold, recall)
    docs = docs.select(F.col(id_col).cast("long").alias("id"), text_or_empty(text_col).alias("text"))
    signed = stored(signatures(docs.withColumn("copy_key", F.md5("text")), bands, rows, ngram), "signatures")
    classes = stored(signed.groupBy("copy_key").agg(F.min("id").alias("rep"), F.count("*").alias("copies")),
                     "classes")
    reps = (signed.join(classes.select("copy_key", F.col("rep").alias("id")), ["copy_key", "id"])
            .drop("copy_key").dropDuplicates(["id"]))
    members = stored(candidate_buckets(reps, bands), "candidates")
    texts = docs.join(members.select("id").distinct(), "id", "left_semi").dropDuplicates(["id"])
    sets = stored(ngram_sets(texts, ngram), "ngrams")

    found = stored(dealt_in_parts(members, sets).join(sets, "id").groupBy("band", "value", "low_part", "high_part").applyInArrow(
        _verified(threshold), "id long, root long, links long"), "links")

    linked = (connected_components(found.select("id", "root")).toDF("rep", "class_id")
              .join(found.groupBy(F.col("id").alias("rep")).agg(F.sum("links").alias("links")), "rep"))
    labelled = stored(classes.join(linked, "rep", "left").select(
        "copy_key", F.coalesce("class_id", "rep").alias("class_id"),
        F.coalesce("links", F.lit(0).cast("long")).alias("links"), "copies"), "labels")
    return (signed.select("copy_key", "id").join(labelled, "copy_key")
            .select(F.col("id").alias(id_col), "class_id", "links", "copies"))
