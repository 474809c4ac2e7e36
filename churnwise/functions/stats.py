"""Significance levels of drift statistics, evaluated on a few aggregated numbers per column.

The statistics themselves (KS distance, category counts) are computed by Spark;
these helpers only turn one statistic and its sample sizes into a p-value.
"""

from __future__ import annotations

import math

import numpy as np

EXACT_KS_LIMIT = 10000
"""Largest sample size for which the exact two-sample KS distribution is used."""


def ks_pvalue(d: float, n: int, m: int) -> float:
    """Two-sided p-value of the two-sample KS statistic ``d`` for sample sizes ``n`` and ``m``.

    Exact (lattice-path count of the null distribution) when both samples have at
    most 10,000 values, else Kolmogorov's limiting distribution.
    """
    if n <= 0 or m <= 0:
        return float("nan")
    if d <= 0:
        return 1.0
    if max(n, m) <= EXACT_KS_LIMIT:
        return _ks_exact(d, n, m)
    en = n * m / (n + m)
    return kolmogorov_sf(math.sqrt(en) * d)


def ks_significant(d: float, n: int, m: int, level: float) -> bool:
    """Whether :func:`ks_pvalue` lies below ``level``.

    The exact distribution takes n times m steps; it is only worked out where the limiting one, with
    Stephens' correction for the sample sizes, lies within a factor of four of the level.
    """
    if n * m > 100_000:
        root = math.sqrt(n * m / (n + m))
        near = kolmogorov_sf((root + 0.12 + 0.11 / root) * d)
        if not level / 4 < near < level * 4:
            return near < level
    return ks_pvalue(d, n, m) < level


def _ks_exact(d: float, n: int, m: int) -> float:
    if n > m:
        n, m = m, n
    bound = round(d * n * m)  # d is a multiple of 1/(n m) up to rounding
    j = np.arange(m + 1)
    row = np.where(np.abs(0 * m - j * n) < bound, 1.0, 0.0)
    # Paths start at (0, 0); within row 0 a path is inside only while every earlier cell was.
    row = np.cumprod(row)
    log_scale = 0.0
    for i in range(1, n + 1):
        inside = np.abs(i * m - j * n) < bound
        row = np.cumsum(np.where(inside, row, 0.0))
        row = np.where(inside, row, 0.0)
        top = row.max()
        if top == 0.0:
            return 1.0
        row /= top
        log_scale += math.log(top)
    log_paths = math.log(row[m]) + log_scale if row[m] > 0 else float("-inf")
    log_total = math.lgamma(n + m + 1) - math.lgamma(n + 1) - math.lgamma(m + 1)
    inside_prob = math.exp(log_paths - log_total) if log_paths > float("-inf") else 0.0
    return min(1.0, max(0.0, 1.0 - inside_prob))


def kolmogorov_sf(x: float) -> float:
    """Survival function of Kolmogorov's limiting distribution."""
    if x <= 0:
        return 1.0
    total = 0.0
    for k in range(1, 101):
        term = 2.0 * (-1) ** (k - 1) * math.exp(-2.0 * k * k * x * x)
        total += term
        if abs(term) < 1e-16:
            break
    return min(1.0, max(0.0, total))


def chi2_sf(x: float, df: int) -> float:
    """Upper tail of the chi-square distribution (regularised upper incomplete gamma)."""
    if df <= 0:
        return float("nan")
    if x <= 0:
        return 1.0
    if math.isinf(x):
        return 0.0
    a, z = df / 2.0, x / 2.0
    if z < a + 1.0:
        term = total = 1.0 / a
        k = a
        for _ in range(10000):
            k += 1.0
            term *= z / k
            total += term
            if abs(term) < abs(total) * 1e-15:
                break
        lower = total * math.exp(-z + a * math.log(z) - math.lgamma(a))
        return max(0.0, 1.0 - lower)
    tiny = 1e-300
    b = z + 1.0 - a
    c = 1.0 / tiny
    dd = 1.0 / b
    h = dd
    for i in range(1, 10000):
        an = -i * (i - a)
        b += 2.0
        dd = an * dd + b
        dd = tiny if abs(dd) < tiny else dd
        c = b + an / c
        c = tiny if abs(c) < tiny else c
        dd = 1.0 / dd
        delta = dd * c
        h *= delta
        if abs(delta - 1.0) < 1e-15:
            break
    return min(1.0, math.exp(-z + a * math.log(z) - math.lgamma(a)) * h)


def chisquare_pvalue(observed: list[float], expected: list[float]) -> float:
    """Pearson goodness-of-fit p-value with ``len(observed) - 1`` degrees of freedom."""
    stat = 0.0
    for o, e in zip(observed, expected):
        if e == 0:
            if o != 0:
                return 0.0
            continue
        stat += (o - e) ** 2 / e
    return chi2_sf(stat, len(observed) - 1)


def two_proportion_pvalue(k1: float, n1: float, k2: float, n2: float) -> float:
    """Two-sided p-value of the pooled two-proportion z-test."""
    if n1 <= 0 or n2 <= 0:
        return float("nan")
    p1, p2 = k1 / n1, k2 / n2
    pooled = (k1 + k2) / (n1 + n2)
    var = pooled * (1.0 - pooled) * (1.0 / n1 + 1.0 / n2)
    if var <= 0:
        return 1.0 if p1 == p2 else 0.0
    z = (p1 - p2) / math.sqrt(var)
    return math.erfc(abs(z) / math.sqrt(2.0))
