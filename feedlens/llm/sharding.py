"""Placing documents in a tree of regions, racks and shards by weighted hash draws.

At each level every child draws a number from the document's id and its own
name, scaled by its weight, and the lowest draw wins.  A child's share follows
its weight, and when weights change, documents move only into or out of the
subtrees whose weights changed.  A shard that is added in a region of its own
therefore takes documents into itself and moves no other.
"""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.llm.ranking import numbered
from feedlens.llm.text import stored, text_or_empty


class Shard(NamedTuple):
    region: str
    rack: str
    number: int
    weight: float = 1.0


def even_tree(shards: int, per_rack: int = 2, racks: int = 2) -> list[Shard]:
    """Equal shards 0, 1, ... that fill rack after rack and region after region."""
    per_region = per_rack * racks
    return [Shard(f"region{n // per_region}", f"rack{n % per_region // per_rack}", n) for n in range(shards)]


def _draw(key: Column, name: str, weight: float) -> Column:
    """Exponential draw with rate ``weight``."""
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(name), key), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
    return -F.log(uniform) / F.lit(weight)


def _descend(key: Column, shards: list[Shard], path: str, levels: list[str]) -> Column:
    """The shard number that the draws below ``path`` lead to."""
    if not levels:
        return F.lit(shards[0].number)
    children: dict[object, list[Shard]] = {}
    for s in shards:
        children.setdefault(getattr(s, levels[0]), []).append(s)
    below = {name: _descend(key, own, f"{path}/{name}", levels[1:]) for name, own in children.items()}
    if len(below) == 1:
        return next(iter(below.values()))
    draws = {name: _draw(key, f"{path}/{name}", sum(s.weight for s in own)) for name, own in children.items()}
    lowest = F.least(*draws.values())
    chosen = None
    for name, column in below.items():
        hit = draws[name] == lowest
        chosen = F.when(hit, column) if chosen is None else chosen.when(hit, column)
    return chosen


def shard_of(key: str | Column, tree: Iterable[Shard]) -> Column:
    """Number of the shard that holds ``key``; a null key has a place like any other value.

    Shards of weight 0 or less get nothing.
    """
    shards = sorted(s for s in tree if s.weight > 0)
    if not shards:
        raise ValueError("the tree has no shard with a positive weight")
    key = F.col(key) if isinstance(key, str) else key
    return _descend(F.coalesce(key.cast("string"), F.lit("")), shards, "", ["region", "rack", "number"])


def placed(docs: DataFrame, tree: list[Shard], grown: list[Shard] | None = None, id_col: str = "doc_id",
           text_col: str = "text") -> DataFrame:
    """One row per document: (id, size, text_crc32, shard, slot, grown_shard).

    ``size`` is the text's UTF-8 bytes plus 1 (a null text has none), ``slot``
    the document's place in its shard, counted from 0 without gaps, and
    ``grown_shard`` its shard in the tree ``grown``, null without one.
    Equal ids share a shard.
    """
    text = text_or_empty(text_col)
    rows = stored(docs.select(
        F.col(id_col).alias("id"), (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), shard_of(id_col, tree).alias("shard"),
        (shard_of(id_col, grown) if grown else F.lit(None).cast("int")).alias("grown_shard")), "placed")
    return numbered(rows, ["shard"], ["id", "text_crc32", "size"], "slot").withColumnRenamed("id", id_col)


def write_shards(docs: DataFrame, tree: list[Shard], path: str, id_col: str = "doc_id") -> None:
    """Write each document below ``path`` in the folder of its shard."""
    number = "shard" if "shard" not in docs.columns else "shard_number"
    docs.withColumn(number, shard_of(id_col, tree)).write.partitionBy(number).parquet(path)
