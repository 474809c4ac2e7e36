"""Column expressions shared by the operators (all JVM-side, codegen-friendly)."""

from churnwise.functions.columns import clip, nan_to_null, parse_yyyymmdd, ratio, date_key, EPSILON
from churnwise.functions.binning import bin_by_edges, equal_width_edges

__all__ = [
    "EPSILON",
    "bin_by_edges",
    "clip",
    "date_key",
    "equal_width_edges",
    "nan_to_null",
    "parse_yyyymmdd",
    "ratio",
]
