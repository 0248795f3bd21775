"""Stored tables whose partitions a load replaces as a whole.

A load replaces all partitions of its scope in one commit, those that end up
empty too.  Spark replaces only partitions that get rows, so every partition of
the scope also gets one row that holds nothing but its keys and MARK as the
reject reason.  The readers of these tables leave such rows out.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MARK = "partition replaced"


def fs_path(spark: SparkSession, path: str):
    """A path as the cluster's file system knows it, and that file system."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on the file system the cluster uses."""
    p, fs = fs_path(spark, path)
    return bool(fs.exists(p))


def replace_partitions(rows: DataFrame, target: str, keys: list[str], scope: Iterable[tuple]) -> None:
    """Store ``rows`` under ``target``, partitioned by ``keys``, in place of all partitions of ``scope``.

    ``scope`` has the key values of each partition.  ``rows`` may come from
    ``target`` itself: old files go only after all new ones are written.  Rows
    are dealt by partition before the write, which keeps the number of files
    small and splits large partitions.
    """
    schema = T.StructType([*[rows.schema[k] for k in keys], T.StructField("reject_reason", T.StringType())])
    marks = rows.sparkSession.createDataFrame([(*values, MARK) for values in scope], schema)
    (rows.unionByName(marks, allowMissingColumns=True).hint("rebalance", *keys)
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*keys).parquet(target))
