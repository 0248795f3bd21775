"""From raw documents to training shards, in five stages.

Toxic documents go, one document of each group of near duplicates stays, and
documents that hold benchmark passages go.  The rest is mixed to the weights of
its sources, some documents more than once, and placed in shards.  Each stage is
written as Parquet in the shared folder before the next reads it.

The stages know documents by id.  The first one gives an id made from the text to
documents without one and to different texts that share one; of rows that then
have the same id, and so the same text, the near-duplicate stage keeps one.
Further columns of the documents come through as they are; only a column named
``shard`` is replaced by the shard.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.llm import decontamination, mixing, near_duplicates, queries, sharding, toxicity
from feedlens.llm.text import stored, text_or_empty


def _without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    return docs.join(ids.select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def with_own_ids(docs: DataFrame) -> DataFrame:
    """``docs`` with a new ``doc_id`` where it is null or stands for different texts.

    New ids are above 2**62, so that a group of near duplicates keeps a document with an id of its own.
    """
    mark = F.xxhash64(text_or_empty("text"))
    made = mark.bitwiseAND(F.lit((1 << 62) - 1)).bitwiseOR(F.lit(1 << 62))
    shared = stored(docs.where("doc_id IS NOT NULL").groupBy("doc_id").agg(
        F.min(mark).alias("low"), F.max(mark).alias("high")).where("low != high").select(
        "doc_id", F.lit(True).alias("_id_is_shared")), "shared_ids")
    if shared.isEmpty():
        return docs.withColumn("doc_id", F.coalesce("doc_id", made))
    return docs.join(shared, "doc_id", "left").withColumn(
        "doc_id", F.when(F.col("_id_is_shared") | F.col("doc_id").isNull(), made).otherwise(F.col("doc_id"))).select(*docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that are probably not toxic."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").select("doc_id", "toxic")
    docs = with_own_ids(docs)
    return _without(docs, toxicity.toxicity(docs, labels).where(F.col("score") >= queries.TOXIC))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates."""
    if not docs.groupBy("doc_id").count().where("count > 1").isEmpty():
        docs = docs.dropDuplicates(["doc_id"])
    return _without(docs, near_duplicates.near_duplicates(docs).where("doc_id != class_id"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    return _without(docs, decontamination.leaks(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet")))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Every document as many times as the mix of sources takes it."""
    mix = mixing.mixed(docs, queries.SOURCE_WEIGHTS, queries.MIX_RATIO, queries.MIX_REPEATS)
    copies = docs.join(mix.where("times > 0").select("doc_id", F.col("times").alias("_taken_times")), "doc_id")
    return copies.withColumn("_copy", F.explode(F.sequence(F.lit(1), "_taken_times"))).select(*docs.columns)


def place_in_shards(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Every document with its shard."""
    return docs.withColumn("shard", sharding.shard_of("doc_id", sharding.even_tree(queries.SHARDS)))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("source mix", mix_sources),
    ("sharding", place_in_shards),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents of ``data_dir`` after all stages."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "_"))
    return docs
