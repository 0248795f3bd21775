"""Document fingerprints that can be added and subtracted: a homomorphic multiset hash.

Every paragraph is hashed to a wide vector, and a document's fingerprint is the
sum of its paragraphs' vectors modulo 2**32.  The order of paragraphs does not
matter, and adding or taking away a paragraph adds or subtracts its vector.

The first WHOLE numbers of a paragraph's vector are hashes of all of it; they
tell unequal documents apart.  The others count its different phrases, a few
words each: how many there are, and for each of PARTS bits of a phrase's hash, how many have
it set.  Documents with common phrases have counts that differ from one half in
the same places, which tells how alike they are.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedlens.llm.text import text_or_empty

WHOLE, PARTS = 8, 56
MODULUS = 1 << 32
#: A phrase ends after a word with one of these last letters or a mark as its end, wherever it stands in a text.
PHRASE_END = r"(?<=[adehnst\W])\s+"


def paragraphs(text: str | Column) -> Column:
    """The lines of a text; an empty or null text is one empty line."""
    return F.split(text_or_empty(text), "\n")


def _low(h: Column) -> Column:
    return h.bitwiseAND(F.lit(MODULUS - 1))


def _high(h: Column) -> Column:
    return F.shiftrightunsigned(h, 32)


def _sum(hashes: Column, part: Callable[[Column], Column]) -> Column:
    return F.aggregate(hashes, F.lit(0).cast("long"), lambda a, h: a + part(h))


def _over_hashes(pieces: Column, seed: int, sums: Callable[[Column], Column]) -> Column:
    """``sums`` of the pieces' hashes, which are computed once: they enter as the argument of a lambda function."""
    hashes = F.transform(pieces, lambda p: F.xxhash64(F.lit(seed), p))
    return F.get(F.transform(F.array(hashes), sums), F.lit(0))


def _bit_counts(hashes: Column) -> Column:
    """How many hashes there are, and how many have each of the first PARTS bits set; two bits are counted in one sum."""
    both = F.lit(MODULUS + 1)
    pairs = [_sum(hashes, lambda h, i=i: F.shiftrightunsigned(h, i).bitwiseAND(both)) for i in range(PARTS // 2)]
    return F.concat(F.array(F.size(hashes).cast("long")),
                    F.flatten(F.transform(F.array(*pairs), lambda pair: F.array(_low(pair), _high(pair)))))


def fingerprint(text: str | Column) -> Column:
    """Vector of WHOLE + 1 + PARTS numbers below 2**32."""
    lines = paragraphs(text)
    whole = [_over_hashes(lines, seed, lambda own: F.array(_low(_sum(own, _low)), _low(_sum(own, _high))))
             for seed in range(WHOLE // 2)]
    phrases = F.flatten(F.transform(lines, lambda line: F.array_distinct(F.split(line, PHRASE_END))))
    return F.concat(*whole, _over_hashes(phrases, WHOLE, _bit_counts))


def added(a: str | Column, b: str | Column) -> Column:
    """Fingerprint of two documents' paragraphs together."""
    return F.zip_with(a, b, lambda x, y: _low(x + y))


def removed(a: str | Column, b: str | Column) -> Column:
    """Fingerprint of what is left of ``a`` without the paragraphs of ``b``."""
    return F.zip_with(a, b, lambda x, y: _low(x - y))


def as_text(vector: str | Column) -> Column:
    """The fingerprint as hexadecimal text, eight digits a number."""
    return F.array_join(F.transform(vector, lambda x: F.lpad(F.lower(F.hex(x)), 8, "0")), "")


def likeness(a: str | Column, b: str | Column) -> Column:
    """1 for equal fingerprints; else about the share of phrases that two documents have in common, from 0 to 1.

    It is the cosine between the two documents' counts, measured from half of
    their phrases, and 0.13 off in two of three cases.
    """
    a, b = (F.col(x) if isinstance(x, str) else x for x in (a, b))

    def leanings(vector: Column) -> Column:
        counts = F.slice(vector, WHOLE + 2, PARTS)
        return F.transform(counts, lambda c: (2 * c - F.get(vector, F.lit(WHOLE))).cast("double"))

    def product(x: Column, y: Column) -> Column:
        return F.aggregate(F.zip_with(x, y, lambda p, q: p * q), F.lit(0.0), lambda total, z: total + z)

    def cosine(both: Column) -> Column:
        x, y = both["a"], both["b"]
        return F.coalesce(F.try_divide(product(x, y), F.sqrt(product(x, x) * product(y, y))), F.lit(0.0))

    leaning = F.struct(leanings(a).alias("a"), leanings(b).alias("b"))
    alike = F.get(F.transform(F.array(leaning), cosine), F.lit(0))
    return F.when(a == b, 1.0).otherwise(F.greatest(F.lit(0.0), F.least(F.lit(1.0), alike)))
