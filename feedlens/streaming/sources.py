"""Streaming sources, and the per-batch tables that every aggregating job keeps."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedlens.sources.partitions import fs_path, path_exists


def read_stream(spark: SparkSession, path: str, schema: T.StructType,
                files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files arriving in a folder, oldest first.

    ``path`` may also name one file; its folder is then watched for that name.
    """
    p, fs = fs_path(spark, path)
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(files_per_trigger))
    if fs.exists(p) and fs.getFileStatus(p).isFile():
        return reader.option("pathGlobFilter", p.getName()).parquet(p.getParent().toString())
    return reader.parquet(path)


def write_batch(rows: DataFrame, target: str, batch_id: int) -> None:
    """Store a micro-batch's own counts in the folder of its number, by day.

    A batch that is replayed after a stop replaces its own folder and no other.
    """
    rows.write.mode("overwrite").partitionBy("day").parquet(f"{target}/batch={batch_id}")


def read_batches(spark: SparkSession, target: str, keys: Sequence[str], counts: Sequence[str],
                 schema: str, days: Sequence[dt.date] | None = None) -> DataFrame:
    """The counts of all batches added up by ``keys`` (empty if nothing was written yet), of all days or of ``days``."""
    if path_exists(spark, target):
        stored = spark.read.schema(schema).option("basePath", target).parquet(target)
    else:
        stored = spark.createDataFrame([], schema)
    if days is not None:
        stored = stored.where(F.col("day").isin(list(days)))
    return stored.groupBy(*keys).agg(*[F.sum(c).cast("long").alias(c) for c in counts])


def days_of_batch(spark: SparkSession, target: str, batch_id: int) -> list[dt.date]:
    """The days that a stored micro-batch has counts of."""
    rows = spark.read.schema("day date").parquet(f"{target}/batch={batch_id}")
    return sorted(r.day for r in rows.distinct().collect())


def replace_stored_days(rows: DataFrame, table: str) -> None:
    """Store ``rows``, partitioned by ``day``, in place of what the table has of their days."""
    (rows.hint("rebalance", "day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("day").parquet(table))


def merge_batches(totals: DataFrame, new_target: str) -> None:
    """Write added-up counts as the first batch of a new folder.

    Run it while the job is stopped, then start the job again with the new
    folder and its old checkpoint: until then the old folder stays whole.
    """
    write_batch(totals, new_target, -1)
