"""Exact top-k search by inner product, a few dimensions at a time.

A block of vectors is laid out by dimension.  Scores grow by STEP dimensions at a
time, and what the other dimensions can still add is at most the product of the
two vectors' lengths in them.  Vectors that can no longer reach the k-th best
score are dropped, and only the survivors are carried on.

Queries go to the tasks in groups of about GROUP, and every group passes over all
vectors once.  It is first compared with itself: the k-th best score found there
is a score that the whole table reaches too, so tasks start with a good limit and
hand on few rows.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlens.functions.shipping import ship_with_tasks
from feedlens.llm.text import stored
from feedlens.llm.vectors import LIMIT, blocks, complete_vectors

ship_with_tasks(__name__)

#: Queries sent to the tasks at once, and compared with a block of vectors at once.
GROUP, TILE = 1 << 16, 256
#: Dimensions added between two looks at the bounds.
STEP = 16
#: Pairs are followed one by one once this share of them is left.
FEW = 0.25
NONE = -(1 << 62)


class Queries(NamedTuple):
    """Queries of one length, a row each, with a score that their k-th best vector reaches."""

    ids: np.ndarray
    rows: np.ndarray
    limits: np.ndarray


class Best(NamedTuple):
    """Pairs of a query's place and a vector."""

    query: np.ndarray
    ids: np.ndarray
    score: np.ndarray

    def first(self, k: int) -> Best:
        """The ``k`` best of each query; of equal scores the smaller id comes first."""
        order = np.lexsort((self.ids, -self.score, self.query))
        query = self.query[order]
        order = order[np.arange(len(query)) - np.searchsorted(query, query) < k]
        return Best(*(column[order] for column in self))


NO_PAIRS = Best(*(np.zeros(0, np.int64) for _ in Best._fields))


def lengths_left(rows: np.ndarray) -> np.ndarray:
    """Length of each row in the dimensions from every STEP-th one on; rounded up a little."""
    squares = rows.astype(np.float64) ** 2
    return np.sqrt(np.stack([squares[:, d:].sum(axis=1) for d in range(0, max(1, rows.shape[1]), STEP)])) * (1 + 1e-9)


def reaching(tile: Queries, ids: np.ndarray, columns: np.ndarray, left: np.ndarray, k: int) -> Best:
    """Pairs of a tile's queries and a block's vectors whose score reaches the query's limit."""
    dims = len(columns)
    query_left = lengths_left(tile.rows)
    limits, own = tile.limits, tile.ids[:, None] == ids
    score = np.zeros(own.shape, columns.dtype)
    done, alive = 0, ~own
    while done < dims:
        score += tile.rows[:, done:done + STEP] @ columns[done:done + STEP]
        done += STEP
        if done < dims and limits.min() > NONE:
            alive &= score + query_left[done // STEP][:, None] * left[done // STEP] >= limits[:, None]
            if alive.mean() < FEW:
                break
    if done >= dims:
        if limits.min() == NONE and len(ids) > k:  # the k-th best score of this block is a limit too
            score[own] = NONE
            limits = np.maximum(limits, np.partition(score, len(ids) - k, axis=1)[:, len(ids) - k].astype(np.int64))
        alive &= score >= limits[:, None]
    query, vector = np.nonzero(alive)
    score = score[query, vector]
    while done < dims:
        for d in range(done, min(done + STEP, dims)):
            score += tile.rows[query, d] * columns[d, vector]
        done += STEP
        rest = query_left[done // STEP][query] * left[done // STEP][vector] if done < dims else 0
        keep = score + rest >= limits[query]
        query, vector, score = query[keep], vector[keep], score[keep]
    return Best(query, ids[vector], score.astype(np.int64))


def search(groups: list[Queries], k: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """For a task's vectors: the ``k`` best of every query, as far as they reach its limit."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tiles = [Queries(*(part[i:i + TILE] for part in group)) for group in groups for i in range(0, len(group.ids), TILE)]
        best = [NO_PAIRS] * len(tiles)
        for ids, columns in blocks(batches):
            ids, largest = ids.to_numpy(zero_copy_only=False), np.abs(columns, dtype=np.int64).max(initial=1)
            # doubles hold whole numbers exactly up to 2**53, and multiply much faster
            exact = np.float64 if len(columns) * int(largest) * LIMIT < 1 << 53 else np.int64
            columns, left = columns.astype(exact), lengths_left(columns.T)
            for i, tile in enumerate(tiles):
                if tile.rows.shape[1] != len(columns):
                    continue
                found = reaching(tile._replace(rows=tile.rows.astype(exact)), ids, columns, left, k)
                best[i] = Best(*map(np.concatenate, zip(best[i], found))).first(k)
                count = np.bincount(best[i].query, minlength=len(tile.ids))
                full = np.flatnonzero(count >= k)
                limits = tile.limits.copy()
                limits[full] = np.maximum(limits[full], best[i].score[np.cumsum(count)[full] - 1])
                tiles[i] = tile._replace(limits=limits)
        for tile, (query, ids, score) in zip(tiles, best):
            yield pa.RecordBatch.from_arrays([pa.array(tile.ids[query]), pa.array(ids), pa.array(score)],
                                             ["query_id", "id", "score"])

    return task


def top_k(df: DataFrame, id_column: str, vector: str, is_query: Column, k: int = 10) -> DataFrame:
    """The ``k`` rows with the highest inner product for every row that ``is_query``.

    Returns (query_id, rank from 1, id column, score).  A component x counts as
    floor(1024 x), at most 2**26 in size, and the score is exact.  Of equal
    scores the smaller id comes first.  A query is compared with all rows of its
    own length that have another id, and gets fewer than ``k`` where there are no
    more.  Rows without an id and vectors that are null or hold null or
    non-finite components take no part.  Of queries with equal ids the greatest
    vector asks; repeated rows are found as often as they occur.  Ids are whole
    numbers.
    """
    rows = df.where(F.col(id_column).isNotNull())
    vectors = complete_vectors(rows, id_column, vector).withColumn("id", F.col("id").cast("long"))
    asked = stored(complete_vectors(rows.where(is_query), id_column, vector).groupBy(F.col("id").cast("long").alias("id"))
                   .agg(F.max("vector").alias("vector")), "queries")
    groups = max(1, math.ceil(asked.count() / GROUP))
    pairs = "query_id long, id long, score long"
    found = None
    for number in range(groups):
        own = asked.where(F.pmod(F.xxhash64("id"), F.lit(groups)) == number)
        queries = [Queries(ids.to_numpy(), np.ascontiguousarray(columns.T), np.full(len(ids), NONE))
                   for ids, columns in blocks(iter(own.toArrow().to_batches()))]
        best = ranked(own.mapInArrow(search(queries, k), pairs), k).where(F.col("rank") == k)
        limits = {row.query_id: row.score for row in best.collect()}
        queries = [q._replace(limits=np.array([limits.get(i, NONE) for i in q.ids.tolist()])) for q in queries]
        part = ranked(vectors.mapInArrow(search(queries, k), pairs), k)
        found = part if found is None else found.union(part)
    return found.withColumnRenamed("id", id_column)


def ranked(pairs: DataFrame, k: int) -> DataFrame:
    """The ``k`` best pairs of each query, numbered from 1."""
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return pairs.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "id", "score")
