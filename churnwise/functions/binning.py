"""Bin assignment for the churn reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def bin_by_edges(c: Column, edges: Sequence[float], labels: Sequence[str]) -> Column:
    """Right-closed bins ``(edges[i], edges[i+1]]`` named by ``labels``; values outside give NULL."""
    if len(edges) != len(labels) + 1:
        raise ValueError("need one more edge than labels")
    expr = None
    for lo, hi, label in zip(edges[:-1], edges[1:], labels):
        cond = (c > F.lit(lo)) & (c <= F.lit(hi))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def equal_width_edges(lo: Column, hi: Column, k: int) -> tuple[Column, Column]:
    """Range of ``k`` equal-width bins over [lo, hi]; a constant range is widened by 0.1% of |lo| (0.001 at 0)."""
    same = lo == hi
    pad = F.when(lo == F.lit(0.0), F.lit(0.001)).otherwise(F.abs(lo) * F.lit(0.001))
    low = F.when(same, lo - pad).otherwise(lo)
    high = F.when(same, hi + pad).otherwise(hi)
    return low, high
