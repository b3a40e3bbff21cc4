"""Distribution tails for hypothesis tests, built on ``math`` alone.

Spark computes the test statistics per group; these helpers turn the
aggregated statistics into p-values inside Arrow-batched pandas UDFs, so the
p-values stay part of the lazy plan.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


TERMS = 10_000_000  # their number grows with the square root of the sample size


def _betacf(a: float, b: float, x: float) -> float:
    """Continued fraction for the regularised incomplete beta (modified Lentz)."""
    tiny = 1e-300
    qab, qap, qam = a + b, a + 1.0, a - 1.0
    c, d = 1.0, 1.0 - qab * x / qap
    d = tiny if abs(d) < tiny else d
    d = 1.0 / d
    h = d
    for m in range(1, TERMS):
        m2 = 2 * m
        aa = m * (b - m) * x / ((qam + m2) * (a + m2))
        d = 1.0 + aa * d
        d = tiny if abs(d) < tiny else d
        c = 1.0 + aa / c
        c = tiny if abs(c) < tiny else c
        d = 1.0 / d
        h *= d * c
        aa = -(a + m) * (qab + m) * x / ((a + m2) * (qap + m2))
        d = 1.0 + aa * d
        d = tiny if abs(d) < tiny else d
        c = 1.0 + aa / c
        c = tiny if abs(c) < tiny else c
        d = 1.0 / d
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < 1e-15:
            return h
    raise ArithmeticError(f"the incomplete beta function does not converge at {a}, {b}, {x}")


def betainc(a: float, b: float, x: float) -> float:
    """Regularised incomplete beta I_x(a, b)."""
    if x <= 0.0:
        return 0.0
    if x >= 1.0:
        return 1.0
    ln_front = (math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b)
                + a * math.log(x) + b * math.log1p(-x))
    front = math.exp(ln_front)
    if x < (a + 1.0) / (a + b + 2.0):
        return front * _betacf(a, b, x) / a
    return 1.0 - front * _betacf(b, a, 1.0 - x) / b


def t_two_sided_p(t: float, dof: float) -> float:
    """Two-sided p-value of Student's t with ``dof`` degrees of freedom."""
    if t is None or dof is None or math.isnan(t) or dof <= 0:
        return float("nan")
    if math.isinf(t):
        return 0.0
    return betainc(dof / 2.0, 0.5, dof / (dof + t * t))


def normal_two_sided_p(z: float) -> float:
    return math.erfc(abs(z) / math.sqrt(2.0))


def binom_logpmf(k: int, n: int, p: float) -> float:
    if p == 0.0:
        return 0.0 if k == 0 else float("-inf")
    if p == 1.0:
        return 0.0 if k == n else float("-inf")
    return (math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1)
            + k * math.log(p) + (n - k) * math.log1p(-p))


def binom_cdf(k: int, n: int, p: float) -> float:
    """P(X <= k) for X ~ Binomial(n, p)."""
    if k < 0:
        return 0.0
    if k >= n:
        return 1.0
    return betainc(n - k, k + 1, 1.0 - p)


def binom_sf(k: int, n: int, p: float) -> float:
    """P(X > k)."""
    if k < 0:
        return 1.0
    if k >= n:
        return 0.0
    return betainc(k + 1, n - k, p)


def binom_two_sided_p(k: int, n: int, p: float, rtol: float = 1e-7) -> float:
    """Exact two-sided binomial test: total probability of outcomes no likelier than ``k``.

    The pmf is unimodal, so the outcomes on the far side of the mode that are
    no likelier than ``k`` form one tail, found by bisection; both tails are
    then incomplete-beta evaluations, O(log n) work per test.
    """
    if n <= 0:
        return 1.0
    if p <= 0.0 or p >= 1.0:
        return 1.0 if (k == 0 and p <= 0.0) or (k == n and p >= 1.0) else 0.0
    limit = binom_logpmf(k, n, p) + math.log1p(rtol)
    mode = n * p
    if k == mode:
        return 1.0
    if k < mode:
        # smallest j > mode with pmf(j) <= limit (pmf falls after the mode)
        lo, hi = int(math.ceil(mode)), n
        if binom_logpmf(hi, n, p) > limit:
            return min(1.0, binom_cdf(k, n, p))
        while lo < hi:
            mid = (lo + hi) // 2
            if binom_logpmf(mid, n, p) <= limit:
                hi = mid
            else:
                lo = mid + 1
        return min(1.0, binom_cdf(k, n, p) + binom_sf(lo - 1, n, p))
    # largest j < mode with pmf(j) <= limit (pmf rises before the mode)
    lo, hi = 0, int(math.floor(mode))
    if binom_logpmf(lo, n, p) > limit:
        return min(1.0, binom_sf(k - 1, n, p))
    while lo < hi:
        mid = (lo + hi + 1) // 2
        if binom_logpmf(mid, n, p) <= limit:
            lo = mid
        else:
            hi = mid - 1
    return min(1.0, binom_cdf(lo, n, p) + binom_sf(k - 1, n, p))


@F.pandas_udf(T.DoubleType())
def _t_p_udf(t: pd.Series, dof: pd.Series) -> pd.Series:
    return pd.Series([t_two_sided_p(float(a), float(b)) if pd.notna(a) and pd.notna(b) else None
                      for a, b in zip(t, dof)], dtype="float64")


@F.pandas_udf(T.DoubleType())
def _binom_p_udf(k: pd.Series, n: pd.Series, p: pd.Series) -> pd.Series:
    return pd.Series([binom_two_sided_p(int(a), int(b), float(c))
                      if pd.notna(a) and pd.notna(b) and pd.notna(c) else None
                      for a, b, c in zip(k, n, p)], dtype="float64")


def t_p_value(t: Column, dof: Column) -> Column:
    """Column of two-sided Student-t p-values (evaluated on aggregated rows)."""
    return _t_p_udf(t.cast("double"), dof.cast("double"))


def binomial_p_value(k: Column, n: Column, p: Column) -> Column:
    """Column of exact two-sided binomial p-values (evaluated on aggregated rows)."""
    return _binom_p_udf(k.cast("long"), n.cast("long"), p.cast("double"))
