"""Reproducible random draws keyed by data, independent of partitioning.

``rand(seed)`` depends on how rows are split into tasks.  Here a uniform is a
hash of (seed, purpose, key columns): the same row always gets the same draw,
wherever it is processed, and different purposes give independent streams.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_53 = float(2 ** 53)


def seeded_uniform(seed: int, purpose: str, *keys: Column | str) -> Column:
    """A uniform in [0, 1) from the top 53 bits of xxhash64(seed, purpose, keys)."""
    h = F.xxhash64(F.lit(int(seed)), F.lit(purpose), *[F.col(k) if isinstance(k, str) else k
                                                       for k in keys])
    return F.shiftrightunsigned(h, 11).cast("double") / F.lit(TWO_POW_53)


def poisson_cdf(lam: float, upto: int) -> list[float]:
    """P(X <= k) for k = 0..upto."""
    out, term, total = [], math.exp(-lam), 0.0
    for k in range(upto + 1):
        total += term
        out.append(total)
        term *= lam / (k + 1)
    return out


def poisson_from_uniform(u: Column, lam: float = 1.0, upto: int = 20) -> Column:
    """Inverse-CDF Poisson draw: the number of cumulative probabilities at or below u."""
    expr = F.lit(upto + 1)
    for k, p in reversed(list(enumerate(poisson_cdf(lam, upto)))):
        expr = F.when(u < F.lit(p), F.lit(k)).otherwise(expr)
    return expr.cast("int")


#: From this mean on, a Poisson draw is a normal one with its skew put right.
LARGE_MEAN = 32


def poisson_of_many(n: str | Column, seed: int, purpose: str, *keys: Column | str) -> Column:
    """The sum of ``n`` independent Poisson(1) draws, as one draw.

    Few draws are made one by one, many as a single normal draw with a
    correction of its skew; the two can't be told apart at that size.
    """
    n = F.col(n) if isinstance(n, str) else n

    def one(i: Column) -> Column:
        return poisson_from_uniform(seeded_uniform(seed, purpose, *keys, i)).cast("long")

    few = F.aggregate(F.sequence(F.lit(1), n.cast("int")), F.lit(0).cast("long"), lambda total, i: total + one(i))
    u, v = (seeded_uniform(seed, f"{purpose} {part}", *keys) for part in ("length", "angle"))
    z = F.sqrt(-2 * F.log(1 - u)) * F.cos(2 * math.pi * v)
    many = F.greatest(F.round(n + F.sqrt(n) * z + (z * z - 1) / 6), F.lit(0)).cast("long")
    return F.when(n == 1, one(F.lit(1))).when(n < LARGE_MEAN, few).otherwise(many)
