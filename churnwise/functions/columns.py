"""Scalar expressions: date keys, clipping and safe ratios."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

EPSILON = 1e-6
"""Added to every ratio's denominator so a zero count gives a large finite value."""


def date_key(d: date) -> int:
    """A date as the ``yyyyMMdd`` integer the raw tables store."""
    return d.year * 10000 + d.month * 100 + d.day


def parse_yyyymmdd(c: Column | str) -> Column:
    """A ``yyyyMMdd`` integer as a date; impossible values (20170230, 0, 7 digits) and NULL give NULL."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(
        c.between(10000101, 99991231), F.try_to_date(c.cast("string"), "yyyyMMdd")
    )


def nan_to_null(c: Column | str) -> Column:
    """NaN becomes NULL so that comparisons and clipping treat it as missing."""
    c = F.col(c) if isinstance(c, str) else c
    return F.nanvl(c.cast("double"), F.lit(None).cast("double"))


def clip(c: Column | str, lo: float, hi: float) -> Column:
    """Clamp to [lo, hi]; NULL stays NULL."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c < F.lit(lo), F.lit(lo)).when(c > F.lit(hi), F.lit(hi)).otherwise(c)


def ratio(a: Column | str, b: Column | str) -> Column:
    """``a / (b + 1e-6)`` as a double."""
    a = F.col(a) if isinstance(a, str) else a
    b = F.col(b) if isinstance(b, str) else b
    return a.cast("double") / (b.cast("double") + F.lit(EPSILON))


def sql_date(c: str) -> str:
    """Spark SQL text of :func:`parse_yyyymmdd` for column ``c``."""
    return f"(CASE WHEN {c} BETWEEN 10000101 AND 99991231 THEN try_to_date(CAST({c} AS STRING), 'yyyyMMdd') END)"


def sql_clip(x: str, lo: float, hi: float) -> str:
    """Spark SQL text of :func:`clip`."""
    return f"(CASE WHEN {x} < {lo!r}D THEN {lo!r}D WHEN {x} > {hi!r}D THEN {hi!r}D ELSE {x} END)"


def sql_ratio(a: str, b: str) -> str:
    """Spark SQL text of :func:`ratio`."""
    return f"(CAST({a} AS DOUBLE) / (CAST({b} AS DOUBLE) + {EPSILON!r}D))"
