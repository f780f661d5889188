"""Test statistics as column expressions.

Spark SQL has no Student t distribution, so the two-sided tail probability is
built from the closed forms of Abramowitz and Stegun (26.7.3 and 26.7.4).  For
``nu`` degrees of freedom, ``c = nu / (nu + t^2)`` and ``s = |t| / sqrt(nu + t^2)``:

* even ``nu = 2m``: ``p = s * sum_{k>=m} a_k c^k`` with ``a_k = prod_{j<=k} (2j-1)/(2j)``;
* odd ``nu = 2m+1``: ``p = (2/pi) s sqrt(c) * sum_{k>=m} b_k c^k`` with
  ``b_k = prod_{j<=k} 2j/(2j+1)`` (and ``p = 1 - 2 atan(|t|)/pi`` for ``nu = 1``).

Both are the tails of series whose full sums are known, so the tail is summed
directly and small p-values keep their relative precision.  When ``c`` is close
to 1 (a small ``|t|``, hence a large p) the finite complement is summed instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _tail_series(m: Column, c: Column, odd: Column, terms: Column) -> Column:
    """log of the first tail term, times the sum of the term ratios."""
    # log coefficient at k = m: sum over j = 1..m of log((2j-1)/(2j)) or log(2j/(2j+1))
    log_coef = F.aggregate(
        F.sequence(F.lit(1), F.greatest(m, F.lit(1))),
        F.lit(0.0),
        lambda acc, j: acc + F.when(
            j <= m,
            F.when(odd, F.log(2 * j) - F.log(2 * j + 1)).otherwise(F.log(2 * j - 1) - F.log(2 * j)),
        ).otherwise(F.lit(0.0)),
    )
    start = F.exp(log_coef + m * F.log(c))
    # sum over i = 0..terms of prod_{l<i} ratio(m + l), ratio(k) = c (2k+1)/(2k+2) or c (2k+2)/(2k+3)
    acc0 = F.struct(F.lit(1.0).alias("term"), F.lit(0.0).alias("total"))
    summed = F.aggregate(
        F.sequence(F.lit(0), terms),
        acc0,
        lambda acc, i: F.struct(
            (acc["term"] * c * F.when(odd, (2 * (m + i) + 2) / (2 * (m + i) + 3.0))
             .otherwise((2 * (m + i) + 1) / (2 * (m + i) + 2.0))).alias("term"),
            (acc["total"] + acc["term"]).alias("total"),
        ),
        lambda acc: acc["total"],
    )
    return start * summed


def _finite_complement(m: Column, c: Column, s: Column, odd: Column, theta: Column) -> Column:
    """1 - A(t|nu) from the finite series with m terms."""
    acc0 = F.struct(F.lit(1.0).alias("term"), F.lit(0.0).alias("total"))
    summed = F.aggregate(
        F.sequence(F.lit(0), F.greatest(m - 1, F.lit(0))),
        acc0,
        lambda acc, k: F.struct(
            (acc["term"] * c * F.when(odd, (2 * k + 2) / (2 * k + 3.0))
             .otherwise((2 * k + 1) / (2 * k + 2.0))).alias("term"),
            (acc["total"] + F.when(k < m, acc["term"]).otherwise(F.lit(0.0))).alias("total"),
        ),
        lambda acc: acc["total"],
    )
    a_even = s * summed
    a_odd = (2.0 / F.lit(3.141592653589793)) * (theta + s * F.sqrt(c) * summed)
    return F.lit(1.0) - F.when(odd, a_odd).otherwise(a_even)


def student_t_two_sided_p(t: Column, df: Column) -> Column:
    """P(|T| >= |t|) for Student's T with ``df`` degrees of freedom (integer >= 1)."""
    nu = df.cast("int")
    at = F.abs(t)
    c = nu / (nu + at * at)
    s = at / F.sqrt(nu + at * at)
    odd = (nu % 2) == 1
    m = F.floor(nu / 2).cast("int")
    theta = F.atan(at / F.sqrt(nu.cast("double")))
    # enough ratio terms for the tail to converge to double precision
    terms = F.least(F.ceil(F.lit(40.0) / -F.log(F.least(c, F.lit(0.999999)))), F.lit(200000)).cast("int")
    tail_even = s * _tail_series(m, c, F.lit(False), terms)
    tail_odd = (2.0 / F.lit(3.141592653589793)) * s * F.sqrt(c) * _tail_series(m, c, F.lit(True), terms)
    tail = F.when(odd, tail_odd).otherwise(tail_even)
    p = (
        F.when(nu < 1, F.lit(None).cast("double"))
        .when(at.isNull() | F.isnan(at), F.lit(None).cast("double"))
        .when(at == F.lit(float("inf")), F.lit(0.0))
        .when(nu == 1, F.lit(1.0) - 2.0 * F.atan(at) / F.lit(3.141592653589793))
        .when(c > 0.98, _finite_complement(m, c, s, odd, theta))
        .otherwise(tail)
    )
    return F.least(F.greatest(p, F.lit(0.0)), F.lit(1.0))
