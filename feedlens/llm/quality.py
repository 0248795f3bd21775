"""Text quality: random-indexing word vectors, pooled per document, and a small network.

Every word has a fixed random vector with a few entries of 1 or -1.  A word's
context vector is the sum of its neighbours' random vectors over all documents,
so words used alike have like vectors.  A document is the mean of its words'
context vectors; a network with one hidden layer turns it into a score, and a
temperature fitted on held-back rows makes the score a probability.

Words are hashed to a fixed number of places, so the vectors have the same size
for any corpus.  There are so many that a frequent word rarely shares its place
with another one; rare words that fall there hardly move its vector.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.functions.shipping import ship_with_tasks
from feedlens.llm.text import stored, text_or_empty

ship_with_tasks(__name__)

PLACES, DIMENSIONS, ENTRIES = 1 << 16, 48, 4
#: Neighbours on each side that make up a word's context.
WINDOW = 2
HIDDEN = 24
MAX_TRAINING_ROWS = 20_000
CHUNK_WORDS = 1 << 18
#: Words, numbers and runs of signs.
TOKEN = r"\p{L}+|\p{N}+|[^\p{L}\p{N}\s]+"


def token_places(text: str | Column) -> Column:
    """The place of each token of a text."""
    return F.transform(F.regexp_extract_all(text_or_empty(text), F.lit(TOKEN), F.lit(0)),
                       lambda t: F.pmod(F.xxhash64(t), F.lit(PLACES)).cast("int"))


def random_vectors() -> tuple[np.ndarray, np.ndarray]:
    """For each place, the dimensions in which its random vector is not 0, and the 1 or -1 there."""
    rng = np.random.default_rng(11)
    return (np.argsort(rng.random((PLACES, DIMENSIONS)), axis=1)[:, :ENTRIES], rng.choice([-1.0, 1.0], (PLACES, ENTRIES)))


def _tokens(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """The row of each token, and its place."""
    return (np.repeat(np.arange(len(lists)), np.diff(lists.offsets.to_numpy())),
            lists.flatten().to_numpy(zero_copy_only=False).astype(np.int64))


def context_vectors(docs: DataFrame) -> np.ndarray:
    """Context vector of every place, from the neighbours of all words in rows of (text)."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        dimensions, signs = random_vectors()
        sums = np.zeros(PLACES * DIMENSIONS)
        for batch in batches:
            row, place = _tokens(batch.column("places"))
            for at, step in itertools.product(range(0, len(place), CHUNK_WORDS), range(1, WINDOW + 1)):
                later = slice(at + step, at + step + CHUNK_WORDS)
                earlier = slice(at, at + len(place[later]))
                same = row[earlier] == row[later]
                pair = place[earlier][same], place[later][same]
                for word, near in (pair, pair[::-1]):
                    sums += np.bincount((word[:, None] * DIMENSIONS + dimensions[near]).ravel(), signs[near].ravel(), len(sums))
        sums = sums.reshape(PLACES, DIMENSIONS).astype(np.int64)
        used = np.flatnonzero(sums.any(axis=1))
        yield pa.RecordBatch.from_arrays(
            [pa.array(used, pa.int32()), pa.ListArray.from_arrays(
                pa.array(np.arange(len(used) + 1) * DIMENSIONS, pa.int32()), pa.array(sums[used].ravel()))], ["place", "sums"])

    parts = docs.select(token_places("text").alias("places")).mapInArrow(add, "place int, sums array<long>")
    table = parts.groupBy("place").agg(
        F.array(*[F.sum(F.get("sums", F.lit(i))) for i in range(DIMENSIONS)]).alias("sums")).toArrow()
    vectors = np.zeros((PLACES, DIMENSIONS), np.float32)
    if len(table):
        sums = table["sums"].combine_chunks().flatten().to_numpy().reshape(-1, DIMENSIONS).astype(np.float64)
        sums /= np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-9)
        vectors[table["place"].to_numpy()] = sums - sums.mean(axis=0)
    return vectors


def pooled(docs: DataFrame, vectors: np.ndarray) -> DataFrame:
    """(id, vector): the mean context vector of each document of (id, text), zeros without words."""

    def pool(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, place = _tokens(batch.column("places"))
            sums = np.zeros((len(batch), DIMENSIONS))
            for at in range(0, len(place), CHUNK_WORDS):
                rows = row[at:at + CHUNK_WORDS]
                starts = np.flatnonzero(np.diff(rows, prepend=-1))
                sums[rows[starts]] += np.add.reduceat(vectors[place[at:at + CHUNK_WORDS]], starts)
            means = sums / np.maximum(np.bincount(row, minlength=len(batch)), 1)[:, None]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.ListArray.from_arrays(
                    pa.array(np.arange(len(batch) + 1) * DIMENSIONS, pa.int32()), pa.array(means.ravel().astype(np.float32)))],
                ["id", "vector"])

    return docs.select("id", token_places("text").alias("places")).mapInArrow(pool, "id long, vector array<float>")


class Network:
    """Two layers, trained by Adam on the logistic loss; inputs are standardised."""

    def __init__(self, x: np.ndarray, y: np.ndarray, epochs: int = 60, batch: int = 256, rate: float = 5e-3):
        rng = np.random.default_rng(3)
        self.mean, self.scale, self.temperature = x.mean(axis=0), x.std(axis=0) + 1e-6, 1.0
        self.layers = [rng.normal(0, x.shape[1] ** -0.5, (x.shape[1], HIDDEN)), np.zeros(HIDDEN),
                       rng.normal(0, HIDDEN ** -0.5, HIDDEN), np.zeros(1)]
        x = (x - self.mean) / self.scale
        first, second = [np.zeros_like(w) for w in self.layers], [np.zeros_like(w) for w in self.layers]
        step = 0
        for _ in range(epochs):
            order = rng.permutation(len(x))
            for at in range(0, len(x), batch):
                own, step = order[at:at + batch], step + 1
                for w, g, m, v in zip(self.layers, self._gradients(x[own], y[own]), first, second):
                    m += 0.1 * (g - m)
                    v += 0.001 * (g * g - v)
                    w -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)

    def _gradients(self, x: np.ndarray, y: np.ndarray) -> list[np.ndarray]:
        w1, b1, w2, b2 = self.layers
        hidden = np.maximum(x @ w1 + b1, 0)
        error = (1 / (1 + np.exp(-np.clip(hidden @ w2 + b2, -30, 30))) - y) / len(y)
        back = np.outer(error, w2) * (hidden > 0)
        return [x.T @ back + 1e-4 * w1, back.sum(axis=0), hidden.T @ error + 1e-4 * w2, np.array([error.sum()])]

    def logits(self, x: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.layers
        return np.maximum((x - self.mean) / self.scale @ w1 + b1, 0) @ w2 + b2

    def probabilities(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(x) / self.temperature, -30, 30)))

    def calibrate(self, x: np.ndarray, y: np.ndarray) -> None:
        """Take the temperature with the lowest logistic loss on rows kept back."""
        logits = self.logits(x)
        tried = np.geomspace(0.25, 16, 61)
        losses = [np.logaddexp(0, np.where(y > 0, -1, 1) * logits / t).mean() for t in tried]
        self.temperature = float(tried[int(np.argmin(losses))])


def quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
            max_training_rows: int = MAX_TRAINING_ROWS) -> DataFrame:
    """(id, score) of every document, the score being the calibrated chance that it is good.

    ``labels`` has two columns, the id and 1 for good or 0; of more than
    ``max_training_rows`` labels a fixed sample is used.  Null labels and ids
    teach nothing.  Null and empty texts are scored like any other.  If the
    labelled texts are not of both kinds, every score is their mean label, or 0 without any.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    vectors = stored(pooled(docs, context_vectors(docs)), "vectors")
    sample = (labels.toDF("id", "label").where("id IS NOT NULL AND label IN (0, 1)")
              .orderBy(F.xxhash64("id"), "label").limit(max_training_rows))
    rows = vectors.join(F.broadcast(sample), "id").select("id", "label", "vector").orderBy("id").toPandas()
    y = rows["label"].to_numpy(np.float64)
    if len(set(y)) < 2:
        return vectors.select(F.col("id").alias(id_col), F.lit(float(y.max(initial=0))).alias("score"))
    x = np.stack(rows["vector"]).astype(np.float64)
    kept_back = np.arange(len(y)) % 5 == 0
    network = Network(x[~kept_back], y[~kept_back])
    network.calibrate(x[kept_back], y[kept_back])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch.column("vector").flatten().to_numpy().reshape(-1, DIMENSIONS)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(network.probabilities(x))], ["id", "score"])

    return vectors.mapInArrow(score, "id long, score double").withColumnRenamed("id", id_col)
