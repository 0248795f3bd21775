"""Clusters of vectors around centroids, with distances read from lookup tables.

A component takes few different whole-number values.  So each round tabulates,
for every dimension, value that occurs and centroid, the squared difference, and
the distance of a vector is the sum of one table entry a dimension.  Vectors are
kept as codes into the values of their block, and tables are made block by block,
so that memory does not grow with the number of vectors.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedlens.functions.shipping import ship_with_tasks
from feedlens.llm.text import stored
from feedlens.llm.vectors import blocks, complete_vectors

ship_with_tasks(__name__)

Batches = Iterator[pa.RecordBatch]


def encode(batches: Batches) -> Batches:
    """Blocks of vectors: the values of every dimension one after another, and each component's place among them."""
    for ids, columns in blocks(batches):
        values, codes, before = [], [], 0
        for column in columns:
            occurring, places = np.unique(column, return_inverse=True)
            values.append(occurring)
            codes.append((places + before).astype(np.int32))
            before += len(occurring)
        sizes = np.array([len(v) for v in values], np.int32)
        yield pa.RecordBatch.from_arrays(
            [pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), ids), pa.array([sizes.tobytes()]),
             pa.array([np.concatenate(values).tobytes()]), pa.array([np.concatenate(codes).tobytes()])],
            ["ids", "sizes", "values", "codes"])


def assign(batch: pa.RecordBatch, row: int, centroids: np.ndarray) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """Ids, components, nearest centroid and squared distance of the vectors of a block."""
    ids = batch.column("ids")[row].values
    sizes, values, codes = (np.frombuffer(batch.column(c)[row].as_buffer(), np.int32) for c in ("sizes", "values", "codes"))
    codes = codes.reshape(len(sizes), -1)
    dimension = np.repeat(np.arange(len(sizes)), sizes)
    table = (values[:, None] - centroids.T[dimension]) ** 2
    distances = np.zeros((codes.shape[1], len(centroids)), np.int64)
    for places in codes:
        distances += table[places]
    nearest = distances.argmin(axis=1)
    return ids, values[codes], nearest, distances[np.arange(len(nearest)), nearest]


def cluster_sums(centroids: np.ndarray) -> Callable[[Batches], Batches]:
    """For a task's vectors: how many each centroid has, and their sum in every dimension."""

    def task(batches: Batches) -> Batches:
        k, dims = centroids.shape
        count, total = np.zeros(k, np.int64), np.zeros((k, dims), np.int64)
        for batch in batches:
            for row in range(batch.num_rows):
                _, columns, nearest, _ = assign(batch, row, centroids)
                count += np.bincount(nearest, minlength=k)
                for c in np.unique(nearest):
                    total[c] += columns[:, nearest == c].sum(axis=1, dtype=np.int64)
        cluster, dimension = np.indices(total.shape, np.int32)
        yield pa.RecordBatch.from_arrays(
            [pa.array(cluster.ravel()), pa.array(dimension.ravel()), pa.array(np.repeat(count, dims)),
             pa.array(total.ravel())], ["cluster", "dimension", "rows", "total"])

    return task


def assignments(centroids: np.ndarray) -> Callable[[Batches], Batches]:
    """Id, nearest centroid and squared distance of every vector."""

    def task(batches: Batches) -> Batches:
        for batch in batches:
            for row in range(batch.num_rows):
                ids, _, nearest, distance = assign(batch, row, centroids)
                yield pa.RecordBatch.from_arrays(
                    [ids, pa.array(nearest.astype(np.int32)), pa.array(distance)], ["id", "cluster", "distance"])

    return task


def first_centroids(vectors: DataFrame, k: int, seed: int) -> np.ndarray:
    """The ``k`` vectors whose ids have the smallest hashes; of equal ids the smaller vector comes first."""
    mark = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")).cast("binary"), 256)
    rows = vectors.orderBy(mark.asc_nulls_last(), "vector").limit(k).toArrow().to_batches()
    return np.concatenate([columns.T for _, columns in blocks(iter(rows))] or [np.zeros((0, 0))]).astype(np.int64)


def clustered(df: DataFrame, id_column: str, vector: str, k: int = 8, dims: int = 64, rounds: int = 10,
              seed: int = 3) -> DataFrame:
    """Every vector's cluster after ``rounds`` rounds of k-means on whole numbers.

    Returns (id column, cluster, distance, cluster_inertia, inertia,
    centroid_sha256), one row for each vector of ``dims`` finite components; all
    others are left out, and so is every other column.  A component x counts as
    floor(1024 x), at most 2**26 in size.  Ties go to the centroid with the
    smaller number, a centroid moves to the floor of its vectors' mean, and one
    without vectors stays.  Repeated rows count as often as they occur.  With
    fewer than ``k`` vectors there are as many centroids as vectors.
    """
    id_type = df.schema[id_column].dataType
    vectors = complete_vectors(df, id_column, vector).where(F.size("vector") == dims)
    centroids = first_centroids(vectors, k, seed)
    found = T.StructType([T.StructField(id_column, id_type), T.StructField("cluster", T.IntegerType()),
                          T.StructField("distance", T.LongType())])
    ends = T.StructType([T.StructField("cluster", T.IntegerType()), T.StructField("cluster_inertia", T.LongType()),
                         T.StructField("inertia", T.LongType()), T.StructField("centroid_sha256", T.StringType())])
    spark = df.sparkSession
    if not len(centroids):
        return spark.createDataFrame([], T.StructType([*found.fields, *ends.fields[1:]]))
    coded = stored(vectors.mapInArrow(
        encode, T.StructType([T.StructField("ids", T.ArrayType(id_type)), *[
            T.StructField(c, T.BinaryType()) for c in ("sizes", "values", "codes")]])), "coded_vectors")
    for _ in range(rounds):
        sums = coded.mapInArrow(cluster_sums(centroids), "cluster int, dimension int, rows long, total long").groupBy(
            "cluster", "dimension").agg(F.sum("rows").alias("rows"), F.sum("total").alias("total"))
        for cluster, dimension, rows, total in sums.where("rows > 0").collect():
            centroids[cluster, dimension] = total // rows
    assigned = stored(coded.mapInArrow(assignments(centroids), T.StructType(
        [T.StructField("id", id_type), *found.fields[1:]])).withColumnRenamed("id", id_column), "cluster_of_vector")
    inertia = {c: total for c, total in assigned.groupBy("cluster").agg(F.sum("distance")).collect()}
    marks = [hashlib.sha256(",".join(map(str, c.tolist())).encode()).hexdigest() for c in centroids]
    per_cluster = spark.createDataFrame([(c, total, sum(inertia.values()), marks[c]) for c, total in inertia.items()], ends)
    return assigned.join(F.broadcast(per_cluster), "cluster").select(
        id_column, "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
