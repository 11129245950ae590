"""Tail probabilities and quantiles of textbook distributions.

These are applied to a handful of aggregated statistics (a t or F value per
test), so they are plain Python on scalars, wrapped as vectorised pandas UDFs
where a plan needs them as columns.
"""

from __future__ import annotations

import math
from statistics import NormalDist

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _beta_fraction(a: float, b: float, x: float) -> float:
    """Continued fraction 1 / (1 + d1 / (1 + d2 / ...)) of the incomplete beta
    function. It is evaluated from its last term inward, with twice as many terms
    each time until the value settles."""

    def value(terms: int) -> float:
        rest = 1.0
        for n in range(terms, 0, -1):
            m = n // 2
            if n % 2:
                d = -(a + m) * (a + b + m) * x / ((a + 2 * m) * (a + 2 * m + 1))
            else:
                d = m * (b - m) * x / ((a + 2 * m - 1) * (a + 2 * m))
            rest = 1.0 + d / rest
        return 1.0 / rest

    terms, found = 64, value(32)
    while not math.isclose(found, last := value(terms), rel_tol=1e-12):
        terms, found = 2 * terms, last
    return last


def betainc(a: float, b: float, x: float) -> float:
    """Regularised incomplete beta function I_x(a, b)."""
    if x <= 0.0:
        return 0.0
    if x >= 1.0:
        return 1.0
    lbt = (math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b)
           + a * math.log(x) + b * math.log1p(-x))
    if x < (a + 1.0) / (a + b + 2.0):
        return math.exp(lbt) * _beta_fraction(a, b, x) / a
    return 1.0 - math.exp(lbt) * _beta_fraction(b, a, 1.0 - x) / b


def t_two_sided_p(t: float, df: float) -> float | None:
    """Two-sided tail probability of Student's t with ``df`` degrees of freedom."""
    if t is None or df is None or df <= 0 or math.isnan(t):
        return None
    return betainc(df / 2.0, 0.5, df / (df + t * t))


def f_upper_p(f: float, d1: float, d2: float) -> float | None:
    """Upper tail probability of the F distribution."""
    if f is None or d1 is None or d2 is None or d1 <= 0 or d2 <= 0 or math.isnan(f):
        return None
    if f <= 0:
        return 1.0
    return betainc(d2 / 2.0, d1 / 2.0, d2 / (d2 + d1 * f))


def normal_cdf(z: float) -> float:
    return 0.5 * math.erfc(-z / math.sqrt(2.0))


def normal_quantile(p: float) -> float:
    """Inverse standard normal CDF."""
    if p <= 0.0:
        return -math.inf
    if p >= 1.0:
        return math.inf
    return NormalDist().inv_cdf(p)


def t_quantile(p: float, df: float) -> float:
    """Quantile of Student's t by bisection on the CDF."""
    lo, hi = -1e3, 1e3
    for _ in range(200):
        mid = (lo + hi) / 2
        cdf = 1 - 0.5 * t_two_sided_p(mid, df) if mid >= 0 else 0.5 * t_two_sided_p(mid, df)
        if cdf < p:
            lo = mid
        else:
            hi = mid
    return (lo + hi) / 2


def _ptukey_inner(w: float, k: int) -> float:
    """P(range of k standard normals < w), by Simpson integration."""
    if w <= 0:
        return 0.0
    n, lo, hi = 400, -8.0, 8.0
    step = (hi - lo) / n
    total = 0.0
    for i in range(n + 1):
        z = lo + i * step
        f = math.exp(-z * z / 2) / math.sqrt(2 * math.pi) * (normal_cdf(z + w) - normal_cdf(z)) ** (k - 1)
        total += f * (1 if i in (0, n) else 4 if i % 2 else 2)
    return k * total * step / 3


def tukey_p(q: float, k: int, df: float) -> float:
    """Upper tail of the studentized range with k means and df error degrees of
    freedom: integrates the normal-range CDF over the chi distribution of s."""
    if q is None or q <= 0:
        return 1.0
    n, hi = 300, 4.0
    step = hi / n
    total = 0.0
    logc = (df / 2) * math.log(df / 2) - math.lgamma(df / 2) + math.log(2)
    for i in range(1, n + 1):
        s = i * step
        dens = math.exp(logc + (df - 1) * math.log(s) - df * s * s / 2)
        total += dens * _ptukey_inner(q * s, k) * (1 if i == n else 4 if i % 2 else 2)
    return max(0.0, min(1.0, 1 - total * step / 3))


@F.pandas_udf(T.DoubleType())
def t_two_sided_p_udf(t: pd.Series, df: pd.Series) -> pd.Series:
    return pd.Series([t_two_sided_p(a, b) if pd.notna(a) and pd.notna(b) else None
                      for a, b in zip(t, df)], dtype="float64")
