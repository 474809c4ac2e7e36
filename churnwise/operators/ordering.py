"""Distributed global ordering: exact 1-based ranks without a single-partition window.

``row_number()`` over an unpartitioned window moves every row into one task. Here
the rows are range-partitioned and sorted on the full key (so heavily tied values
still spread over many partitions, because the key ends in a unique column),
numbered within each partition, and written to the reliable checkpoint folder so
the numbering is fixed. A small table of per-partition counts (one row per
partition and group) then gives each partition its offset.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from churnwise.session import materialize

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in its lower 33 bits
MAX_BROADCAST_ROWS = 100_000
"""Offset tables with more rows than this are joined by a shuffle."""


def _small_or_shuffled(offsets: DataFrame, groups: Sequence[str]) -> DataFrame:
    """``offsets`` marked for broadcast if it is small: one row per partition, or few enough once groups multiply them."""
    if groups:
        offsets = materialize(offsets)
        if offsets.count() > MAX_BROADCAST_ROWS:
            return offsets
    return F.broadcast(offsets)


def global_rank(
    df: DataFrame,
    order: Sequence[Column | str],
    groups: Sequence[str] = (),
    rank_col: str = "rank",
) -> DataFrame:
    """Adds ``rank_col``: the 1-based position of each row in ``order`` within each group of ``groups``.

    ``order`` must be a total order (end it with a unique key) for ranks to be
    deterministic. The offset table has at most partitions + groups rows and is
    broadcast only if that is few, so ``groups`` may have any number of values.
    """
    keys = [F.col(g) for g in groups] + [F.col(o) if isinstance(o, str) else o for o in order]
    numbered = materialize(df.orderBy(*keys).withColumn("_pos", F.monotonically_increasing_id()))
    # An int, so that a broadcast join packs it and a small group key into one long, whose table is as small as its rows.
    part = F.shiftright(F.col("_pos"), _LOCAL_BITS).cast("int").alias("_part")
    local = F.col("_pos").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1)).alias("_local")
    numbered = numbered.select("*", part, local).drop("_pos")

    counts = numbered.groupBy("_part", *groups).agg(
        F.min("_local").alias("_first"), F.count(F.lit(1)).alias("_n")
    )
    before = Window.partitionBy(*groups).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "_part", *groups, "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset")
    )
    ranked = numbered.join(_small_or_shuffled(offsets, groups), ["_part", *groups], "inner")
    return ranked.withColumn(
        rank_col, (F.col("_offset") + F.col("_local") - F.col("_first") + F.lit(1)).cast("long")
    ).drop("_part", "_local", "_first", "_offset")


def quantile_bin(rank: Column, n: Column, q: int) -> Column:
    """Equal-frequency bin (1..q) of a 1-based rank among n rows; ties in value may fall in different bins.

    ``max(1, floor((q(r-1) + n - 2) / (n - 1)))`` for n >= 2, and the middle bin 3 when n = 1.
    """
    bin_no = F.greatest(
        F.lit(1), F.floor((F.lit(q) * (rank - 1) + n - 2) / (n - 1).cast("double"))
    ).cast("int")
    return F.when(n >= 2, bin_no).when(n == 1, F.lit(3)).cast("int")


def running_totals(
    df: DataFrame,
    order: str,
    groups: Sequence[str],
    sums: Sequence[str],
    tiebreak: Sequence[str] = (),
) -> DataFrame:
    """Adds inclusive running sums ``cum_<s>`` of ``sums`` in ascending ``order`` within each group, and
    ``next_<order>``: the following row's value (NULL on a group's last row).

    Same scheme as :func:`global_rank`: a range-partitioned sort fixed in the
    checkpoint folder, running sums inside each partition (a window per
    partition, so work stays spread), and per-partition totals and first values
    that carry across partition boundaries.
    """
    keys = [F.col(g) for g in groups] + [F.col(order)] + [F.col(t) for t in tiebreak]
    numbered = materialize(df.orderBy(*keys).withColumn("_pos", F.monotonically_increasing_id()))
    numbered = numbered.select(
        "*",
        F.shiftright(F.col("_pos"), _LOCAL_BITS).alias("_part"),
        F.col("_pos").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1)).alias("_local"),
    ).drop("_pos")
    inside = Window.partitionBy("_part", *groups).orderBy("_local")
    upto = inside.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = numbered.select(
        "*",
        *[F.sum(s).over(upto).alias(f"_lc_{s}") for s in sums],
        F.lead(order).over(inside).alias("_lead"),
    )
    parts = numbered.groupBy("_part", *groups).agg(
        *[F.sum(s).alias(f"_pt_{s}") for s in sums], F.min_by(order, "_local").alias("_first")
    )
    across = Window.partitionBy(*groups).orderBy("_part")
    before = across.rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.select(
        "_part",
        *groups,
        *[F.coalesce(F.sum(f"_pt_{s}").over(before), F.lit(0)).alias(f"_off_{s}") for s in sums],
        F.lead("_first").over(across).alias("_next_first"),
    )
    joined = local.join(_small_or_shuffled(offsets, groups), ["_part", *groups])
    return joined.select(
        *[c for c in df.columns],
        *[(F.col(f"_off_{s}") + F.col(f"_lc_{s}")).alias(f"cum_{s}") for s in sums],
        F.coalesce(F.col("_lead"), F.col("_next_first")).alias(f"next_{order}"),
    )
