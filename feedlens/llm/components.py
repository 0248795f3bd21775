"""Connected components of an undirected graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.session import checkpointed


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node of its neighbourhood."""
    both = edges.union(edges.select(F.col("low").alias("high"), F.col("high").alias("low")))
    both = both.toDF("node", "other")
    least = both.groupBy("node").agg(F.min("other").alias("least"))
    return (both.join(least, "node").where("other > node")
            .select(F.col("other").alias("high"), F.least("least", "node").alias("low"))
            .where("high > low").distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("high").agg(F.min("low").alias("least"))
    joined = edges.join(least, "high")
    return (joined.select(F.col("low").alias("high"), F.col("least").alias("low"))
            .union(joined.select("high", "least")).where("high > low").distinct())


def connected_components(edges: DataFrame) -> DataFrame:
    """Component of every node that has an edge: (node, component), the component being its smallest node.

    ``edges`` has two columns of node ids.  Alternates the large-star and
    small-star steps (Kiveris et al., "Connected Components in MapReduce and
    Beyond", 2014) until nothing changes; neighbourhoods are only ever reduced
    to their minimum, so a node with very many edges needs no memory.  Edges
    with a null end and self-links are ignored.
    """
    a, b = edges.columns
    current = checkpointed(
        edges.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"), (F.col(a) + F.col(b)).alias("sum"))
        .where("high > low AND sum IS NOT NULL").drop("sum").distinct())

    def state(e: DataFrame) -> tuple:
        return tuple(e.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first())

    before = state(current)
    while True:
        current = checkpointed(_small_star(_large_star(current)))
        after = state(current)
        if after == before:
            break
        before = after
    roots = current.select("low").distinct().select(F.col("low").alias("node"), F.col("low").alias("component"))
    return current.toDF("node", "component").union(roots)
