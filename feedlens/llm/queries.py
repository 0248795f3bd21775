"""The operators applied to the stored tables, each to its whole table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.llm import (
    clustering, decontamination, line_dedup, mixing, near_duplicates, quality, sharding, top_k, toxicity,
)

#: Weights of the sources in the training mix, in turn.
SOURCE_WEIGHTS = [5, 2, 1]
#: Words of the mix as a share of all words, and how often it holds a document at most.
MIX_RATIO, MIX_REPEATS = 1.5, 2
SHARDS = 8
#: Documents with this chance of being toxic count as toxic.
TOXIC = 0.3


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class and number of near-duplicate links of every document."""
    return near_duplicates.near_duplicates(_table(spark, data_dir, "documents"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items that occur in documents."""
    return decontamination.leaks(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of every document in eight shards, and its shard when a ninth opens."""
    return sharding.placed(
        _table(spark, data_dir, "documents"), sharding.even_tree(SHARDS), sharding.even_tree(SHARDS + 1)).select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that the training mix takes of every document, none more than twice."""
    return mixing.mixed(_table(spark, data_dir, "documents"), SOURCE_WEIGHTS, MIX_RATIO, MIX_REPEATS)


def _fold(folds: int) -> Column:
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(folds))


def _scored(scores: DataFrame, held_out: Column, cut: float) -> DataFrame:
    return scores.select("doc_id", held_out.alias("held_out"), "score",
                         (F.col("score") >= cut).cast("int").alias("predicted"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chance that each document is toxic; a quarter of the labels is held out."""
    held_out = _fold(4) == 2
    labels = _table(spark, data_dir, "labels").where(~held_out).select("doc_id", "toxic")
    return _scored(toxicity.toxicity(_table(spark, data_dir, "documents"), labels), held_out, TOXIC)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chance that each document is of good quality; a third of the labels is held out."""
    held_out = _fold(3) == 1
    labels = _table(spark, data_dir, "labels").where(~held_out).select("doc_id", "quality")
    return _scored(quality.quality(_table(spark, data_dir, "documents"), labels), held_out, 0.5)


def removed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines that repeat an earlier line of any document."""
    return line_dedup.repeated_lines(_table(spark, data_dir, "documents"))


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster of every embedding of 64 components after ten rounds with eight centroids."""
    return clustering.clustered(_table(spark, data_dir, "embeddings"), "vec_id", "embedding")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten embeddings with the highest inner product for every hundredth id."""
    return top_k.top_k(_table(spark, data_dir, "embeddings"), "vec_id", "embedding", F.col("vec_id") % 100 == 0)
