"""Vectors as whole numbers, dealt in blocks that hold each dimension together."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.functions.shipping import ship_with_tasks

ship_with_tasks(__name__)

#: A component x becomes floor(SCALE * x), at most LIMIT in size, so that squares and products still fit 64 bits.
SCALE, LIMIT = 1024, 1 << 26
#: Vectors that a task works on at once.
BLOCK_ROWS = 4096


def complete(vector: str | Column) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    vector = F.col(vector) if isinstance(vector, str) else vector
    return F.coalesce(F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))), F.lit(False))


def complete_vectors(df: DataFrame, id_column: str, vector: str) -> DataFrame:
    """(id, vector) of the rows whose vector is complete."""
    return df.select(F.col(id_column).alias("id"), F.col(vector).cast("array<double>").alias("vector")).where(
        complete("vector"))


def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Ids and whole-number components, one row a dimension, of up to BLOCK_ROWS vectors of one length."""
    for batch in batches:
        ids, vectors = batch.columns
        lengths = vectors.value_lengths().to_numpy(zero_copy_only=False)
        starts = np.cumsum(lengths) - lengths
        flat = vectors.flatten().to_numpy(zero_copy_only=False)
        whole = np.clip(np.floor(flat * SCALE), -LIMIT, LIMIT).astype(np.int32)
        for length in np.unique(lengths):
            rows = np.flatnonzero(lengths == length)
            for i in range(0, len(rows), BLOCK_ROWS):
                part = rows[i:i + BLOCK_ROWS]
                yield ids.take(pa.array(part)), whole[starts[part] + np.arange(length)[:, None]]
