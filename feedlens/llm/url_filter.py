"""Blocking and allowing pages by URL with cascades of Bloom filters.

A list of keys becomes a cascade: the first filter holds the listed keys, the
second the keys of the corpus that the first lets through wrongly, the third
the listed keys that the second would take back wrongly, and so on until no
key is left over.  All keys that the corpus can ask for are known, so the
cascade answers each of them exactly, and pages are judged without a join.

A key is the end of a host with the start of a path, such as
``example.net/en/``.  It covers the host, its subdomains, and every path with
that start.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.llm.text import text_or_empty
from feedlens.session import checkpointed

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Largest filter that is sent along with the query.
MAX_FILTER_BYTES = 64 << 20
#: Bits in one bitmap of Spark's bitmap functions.
BITMAP_BITS = 32768


def url_host(url: str | Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, in lower case; empty without ``://``."""
    return F.translate(F.regexp_extract(text_or_empty(url), r"^(?s:.*?)://([^/?#]*)", 1), UPPER, LOWER)


def url_path(url: str | Column) -> Column:
    """What follows the host up to ``?`` or ``#``."""
    return F.regexp_extract(text_or_empty(url), r"^(?s:.*?)://[^/?#]*([^?#]*)", 1)


def _positions(key: Column, level: int, bits: int, hashes: int) -> list[Column]:
    """The bits of a key in the filter of a level."""
    a, b = F.xxhash64(F.lit(2 * level), key), F.xxhash64(F.lit(2 * level + 1), key)
    return [F.pmod(F.shiftright(a, 8) + F.shiftright(b, 8) * i, F.lit(bits)) for i in range(hashes)]


def _bloom(keys: DataFrame, level: int, bits: int, hashes: int) -> Callable[[Column], Column]:
    """Membership test of a new Bloom filter over the column ``key``."""
    if bits > MAX_FILTER_BYTES * 8:
        raise ValueError(f"a filter of {bits // 8} bytes is too large to send along; split the list of rules")
    bit = F.col("bit")
    maps = {r.part: bytes(r.bitmap) for r in keys.select(
        F.explode(F.array(*_positions(F.col("key"), level, bits, hashes))).alias("bit")).groupBy(
        F.bitmap_bucket_number(bit).alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bitmap")).collect()}
    # Bucket numbers start at 1 for bit 1, and 0 holds bit 0 alone.
    empty = bytes(BITMAP_BITS // 8)
    whole = F.lit(b"".join(maps.get(i, empty) for i in range(bits // BITMAP_BITS + 2)))

    def holds(key: Column) -> Column:
        found = F.lit(True)
        for p in _positions(key, level, bits, hashes):
            at = F.bitmap_bucket_number(p) * BITMAP_BITS + F.bitmap_bit_position(p)
            byte = F.ascii(F.decode(F.substring(whole, F.shiftright(at, 3).cast("int") + 1, F.lit(1)), "ISO-8859-1"))
            found = found & (F.getbit(byte, F.pmod(at, F.lit(8)).cast("int")) == 1)
        return found

    return holds


def cascade(listed: DataFrame, universe: DataFrame) -> Callable[[Column], Column]:
    """Exact test of membership in ``listed`` for every key of ``universe``; both have one column ``key``."""
    listed = listed.dropDuplicates()
    n = listed.count()
    if not n:
        return lambda key: F.lit(False)
    asked = universe.agg(F.approx_count_distinct("key")).first()[0]
    # The first filter lets about as many wrong keys through as there are listed ones; the later ones halve them.
    hashes = max(1, math.ceil(math.log2(max(2.0, asked / n))))
    levels = []
    inside, outside = listed, None
    while True:
        count = n if not levels else inside.count()
        if not count:
            break
        k = hashes if not levels else 1
        bits = max(64, math.ceil(count * k / math.log(2)))
        test = _bloom(inside, len(levels), bits, k)
        levels.append(test)
        other = universe.dropDuplicates().join(listed, "key", "left_anti") if outside is None else outside
        passed = checkpointed(other.where(test(F.col("key"))).dropDuplicates())
        inside, outside = passed, inside

    def holds(key: Column) -> Column:
        answer = F.lit(len(levels) % 2 == 1)
        for level in range(len(levels) - 1, -1, -1):
            answer = F.when(levels[level](key), answer).otherwise(F.lit(level % 2 == 1))
        return answer

    return holds


def judged(pages: DataFrame, block: Iterable[str], allow: Iterable[str], default: str = "allow",
           id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """One row per page: (id, host, path, rule, verdict).

    ``block`` and ``allow`` list rules: a host, then the start of a path.  The
    longest rule that fits decides, of equally long ones that with the longer
    host, and a rule in both lists blocks.  Without a rule the verdict is
    ``default`` and the rule null.  A null url, or one without ``://``, has an
    empty host and path and fits no rule.
    """
    block, allow = sorted(set(block)), sorted(set(allow))
    spark = pages.sparkSession
    hosts = [r.partition("/") for r in (*block, *allow)]
    shapes = sorted({(h.count(".") + 1, len(slash + rest)) for h, slash, rest in hosts})
    parsed = pages.select(F.col(id_col).alias("id"), url_host(url_col).alias("host"), url_path(url_col).alias("path"))
    labels = F.length("host") - F.length(F.replace(F.col("host"), F.lit("."), F.lit(""))) + 1
    keys = [F.when((labels >= n) & (F.length("path") >= start) & (F.col("host") != ""),
                   F.concat(F.substring_index("host", ".", -n), F.left(F.col("path"), F.lit(start))))
            for n, start in shapes]
    if not keys:
        return parsed.select(F.col("id").alias(id_col), "host", "path", F.lit(None).cast("string").alias("rule"),
                             F.lit(default).alias("verdict"))
    universe = parsed.select(F.explode(F.array(*keys)).alias("key")).where("key IS NOT NULL")
    tests = [(verdict, cascade(spark.createDataFrame([(r,) for r in rules], "key string"), universe))
             for verdict, rules in (("block", block), ("allow", allow))]
    fits = [F.when(test(key), F.struct(F.length(key).alias("length"), F.lit(n).alias("labels"),
                                       F.lit(verdict).alias("verdict"), key.alias("rule")))
            for (n, _), key in zip(shapes, keys) for verdict, test in tests]
    best = parsed.withColumn("best", F.array_max(F.array(*fits)))
    return best.select(F.col("id").alias(id_col), "host", "path", "best.rule",
                       F.coalesce("best.verdict", F.lit(default)).alias("verdict"))
