"""Distribution functions as Spark expressions.

Spark has no Student-t or normal CDF, but it ships Apache Commons Math, whose
static methods ``reflect`` can call: the regularized incomplete beta function
gives the two-sided t tail and ``erfc`` the normal tail.  ``reflect`` returns a
string, so results are cast; arguments are guarded so a null never reaches the
method.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BETA = "org.apache.commons.math3.special.Beta"
ERF = "org.apache.commons.math3.special.Erf"


def _reflect(cls: str, method: str, *args: Column) -> Column:
    return F.reflect(F.lit(cls), F.lit(method), *[a.cast("double") for a in args]).cast("double")


def regularized_beta(x: Column, a: Column, b: Column) -> Column:
    """I_x(a, b); null when any argument is null."""
    ok = x.isNotNull() & a.isNotNull() & b.isNotNull()
    return F.when(ok, _reflect(BETA, "regularizedBeta", x, a, b))


def erfc(x: Column) -> Column:
    """Complementary error function; null for a null argument."""
    return F.when(x.isNotNull(), _reflect(ERF, "erfc", x))


def student_t_two_sided_p(t: Column, df: Column) -> Column:
    """P(|T| >= |t|) for Student's t with ``df`` degrees of freedom."""
    x = df / (df + t * t)
    return regularized_beta(x, df / F.lit(2.0), F.lit(0.5))


def normal_two_sided_p(z: Column) -> Column:
    """min(1, 2·(1 − Φ(z))) for a z that may be negative after continuity correction.

    Null for a null z (``least`` alone would skip the null and return 1).
    """
    return F.when(z.isNotNull(), F.least(F.lit(1.0), erfc(z / F.lit(2.0 ** 0.5))))


def chi_square_p(x: Column, df: Column) -> Column:
    """P(X >= x) for a chi-square variable with ``df`` degrees of freedom; null if ``df`` is 0."""
    return F.when(x.isNotNull() & (df > 0), _reflect(
        "org.apache.commons.math3.special.Gamma", "regularizedGammaQ", df / F.lit(2.0), F.greatest(x, F.lit(0.0)) / 2))
