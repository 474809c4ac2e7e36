"""Drift of the scoring log as it stood at the end of each hour, for all hours in one pass.

Each hour's check covers all lines before its end, so its value counts are sums over the hours before it, and
its distribution functions are sums over the smaller values too. The log is reduced to counts per value and
hour, and the values are sorted and cut into blocks. A block's tasks add up both ways in one array of values
by hours, starting from the sums of the blocks before it. Only sums per column and hour leave a block.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from churnwise.functions.stats import chi2_sf, ks_significant
from churnwise.operators import drift
from churnwise.session import materialize

HISTORY_SCHEMA = (
    "hour_start timestamp, new_lines bigint, total_lines bigint, drifted_columns bigint, drift_share double, "
    "dataset_drifted boolean"
)
_CELLS = 1 << 20
"""Values by hours that a task adds up at a time."""
_SUMS = ("width", "categories", "js", "chi2", "unexpected", "differences", "pooled")
_PARTIAL = "column_name string, hour int, ks double, " + ", ".join(f"{name} double" for name in _SUMS)


@dataclass(frozen=True)
class Side:
    """One column's baseline values (number, deviation), whether it is numeric, and its log values up to each hour."""

    values: int
    deviation: float | None
    numeric: bool
    upto: np.ndarray


def _chunks(rows: pd.DataFrame, value: str, hours: int) -> Iterator[tuple[pd.DataFrame, np.ndarray, np.ndarray, np.ndarray]]:
    """Some values at a time: the values, their baseline counts, and their log counts by value and hour so far."""
    values, at = np.unique(rows[value].to_numpy(), return_inverse=True)
    order = np.argsort(at, kind="stable")
    at, rows = at[order], rows.iloc[order]
    step = max(1, _CELLS // hours)
    for low in range(0, len(values), step):
        first, last = np.searchsorted(at, [low, low + step])
        part, place = rows.iloc[first:last], at[first:last] - low
        size = min(step, len(values) - low)
        b, c = np.zeros(size), np.zeros((size, hours))
        np.add.at(b, place, part["b"].to_numpy())
        np.add.at(c, (place, part["hour"].to_numpy()), part["c"].to_numpy())
        yield values[low : low + size], b, np.cumsum(c, axis=1)


def _numeric_block(rows: pd.DataFrame, before: pd.DataFrame, side: Side) -> dict[str, np.ndarray]:
    """Largest gap of the two distribution functions, and the area between them, over a block's values."""
    hours = len(side.upto)
    c_before = np.cumsum(before.sort_values("hour")["c_before"].to_numpy(float))
    b_before, following = before["b_before"].iloc[0], before["following"].iloc[0]
    ks, area, last = np.zeros(hours), np.zeros(hours), None
    for values, b, c in _chunks(rows, "num", hours):
        if last is not None:
            area += last[1] * (values[0] - last[0])
        b_upto, c_upto = b_before + np.cumsum(b), c_before + np.cumsum(c, axis=0)
        gaps = np.abs(b_upto[:, None] / side.values - c_upto / np.maximum(side.upto, 1))
        ks = np.maximum(ks, gaps.max(axis=0))
        area += np.diff(values) @ gaps[:-1]
        last, b_before, c_before = (values[-1], gaps[-1]), b_upto[-1], c_upto[-1]
    if not math.isnan(following):
        area += last[1] * (following - last[0])
    return {"ks": ks, "width": area}


def _category_block(rows: pd.DataFrame, side: Side) -> dict[str, np.ndarray]:
    """A block's part of the Jensen-Shannon, chi-square and two-proportion statistics."""
    found = {name: np.zeros(len(side.upto)) for name in _SUMS[1:]}
    sizes = np.maximum(side.upto, 1)
    for _, b, c in _chunks(rows, "cat", len(side.upto)):
        b = b[:, None]
        p, q, expected = b / side.values, c / sizes, b * side.upto / side.values
        middle = (p + q) / 2
        with np.errstate(divide="ignore", invalid="ignore"):
            found["js"] += np.nansum(np.where(p > 0, p * np.log(p / middle), 0) + np.where(q > 0, q * np.log(q / middle), 0), axis=0)
            found["chi2"] += np.where(expected > 0, (c - expected) ** 2 / expected, 0).sum(axis=0)
        found["categories"] += ((b > 0) | (c > 0)).sum(axis=0)
        found["unexpected"] += ((b == 0) & (c > 0)).sum(axis=0)
        found["differences"] += ((p - q) ** 2).sum(axis=0)
        found["pooled"] += (((b + c) / (side.values + sizes)) ** 2).sum(axis=0)
    return found


def _drifted(row, side: Side, small: bool) -> bool:
    """The verdict on one column at one hour, by the tests of :func:`churnwise.operators.drift.drift_report`."""
    n, m = side.values, int(side.upto[row.hour])
    if not n or not m:
        return False
    if side.numeric:
        if small:
            return ks_significant(row.ks, n, m, drift.P_VALUE_LEVEL)
        return bool(side.deviation) and row.width / side.deviation >= drift.DISTANCE_LEVEL
    if not small:
        return math.sqrt(max(0.0, row.js / 2)) >= drift.DISTANCE_LEVEL
    if row.categories < 2:
        return False
    if row.categories == 2:  # the squared difference and the pooled variance of either category's share
        variance = (1 - row.pooled) / 2 * (1 / n + 1 / m)
        z = math.sqrt(row.differences / 2 / variance)
        return math.erfc(z / math.sqrt(2)) < drift.P_VALUE_LEVEL
    return chi2_sf(math.inf if row.unexpected else row.chi2, int(row.categories) - 1) < drift.P_VALUE_LEVEL


def _blocks(counts: DataFrame, hours: int) -> tuple[DataFrame, DataFrame]:
    """The counts with their ``block``, and per block and column what the smaller values come to: the baseline's
    values (``b_before``), the log's by hour (``c_before``), and the ``following`` block's first value."""
    ordered = counts.repartitionByRange("column_name", "num", "cat")
    blocks = materialize(ordered.withColumn("block", F.spark_partition_id()))
    across = Window.partitionBy("column_name").orderBy("block")
    earlier = across.rowsBetween(Window.unboundedPreceding, -1)
    sizes = blocks.groupBy("column_name", "block").agg(F.sum("b").alias("b"), F.min("num").alias("first"))
    sizes = sizes.select(
        "column_name",
        "block",
        F.coalesce(F.sum("b").over(earlier), F.lit(0)).cast("double").alias("b_before"),
        F.lead("first").over(across).alias("following"),
    )
    by_hour = blocks.groupBy("column_name", "block", "hour").agg(F.sum("c").alias("c"))
    grid = sizes.select("*", F.explode(F.sequence(F.lit(0), F.lit(hours - 1))).alias("hour"))
    upto = Window.partitionBy("column_name", "hour").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    before = grid.join(by_hour, ["column_name", "block", "hour"], "left").select(
        F.col("column_name").alias("of_column"),
        F.col("block").alias("of_block"),
        "hour",
        "b_before",
        "following",
        F.coalesce(F.sum("c").over(upto), F.lit(0)).alias("c_before"),
    )
    return blocks, before


def hourly_verdicts(baseline: DataFrame, lines: DataFrame, columns: Sequence[str] = drift.DRIFT_COLUMNS) -> DataFrame:
    """One row per UTC hour with a line's ``event_time``: the drift verdict on all lines before the hour's end.

    The latest hour also covers lines without ``event_time``, so that its verdict is that of
    :func:`churnwise.operators.drift.drift_report`. Without any ``event_time`` the result is empty.
    """
    spark = baseline.sparkSession
    cols = drift.compared_columns(baseline, lines, columns)
    timed = materialize(lines.select(*cols, F.floor(F.unix_seconds("event_time") / 3600).cast("long").alias("at")))
    # One row per hour of traffic: some nine thousand a year.
    found = {row["at"]: row["n"] for row in timed.groupBy("at").agg(F.count(F.lit(1)).alias("n")).collect()}
    untimed = found.pop(None, 0)
    if not found:
        return spark.createDataFrame([], HISTORY_SCHEMA)
    hours = sorted(found)
    numbers = spark.createDataFrame(list(enumerate(hours)), "hour int, at long")
    numbered = timed.join(numbers, "at", "left").withColumn("hour", F.coalesce("hour", F.lit(len(hours) - 1)))

    current = drift.long_values(numbered, baseline, cols, keep=["hour"]).withColumn("b", F.lit(0)).withColumn("c", F.lit(1))
    base = drift.long_values(baseline, baseline, cols).withColumn("hour", F.lit(0)).withColumn("b", F.lit(1)).withColumn("c", F.lit(0))
    counts = current.unionByName(base).groupBy("column_name", "num", "cat", "hour").agg(F.sum("b").alias("b"), F.sum("c").alias("c"))
    blocks, before = _blocks(counts, len(hours))

    kinds = drift.column_kinds(blocks, baseline, cols)
    upto = {c: np.zeros(len(hours), np.int64) for c in cols}
    for name, hour, n in blocks.groupBy("column_name", "hour").agg(F.sum("c")).collect():
        upto[name][hour] = n
    sizes = baseline.agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count(c).alias(f"n_{c}") for c in cols],
        *[F.stddev_pop(F.col(c).cast("double")).alias(f"s_{c}") for c in cols if kinds[c]],
    ).first()
    sides = {c: Side(sizes[f"n_{c}"], sizes[f"s_{c}"] if kinds[c] else None, kinds[c], np.cumsum(upto[c])) for c in cols}
    small = sizes["rows"] <= drift.SMALL_BASELINE

    def add_up(rows: pd.DataFrame, before: pd.DataFrame) -> pd.DataFrame:
        name = rows["column_name"].iloc[0]
        side = sides[name]
        if not side.values or not side.upto[-1]:
            return pd.DataFrame(columns=["column_name", "hour", "ks", *_SUMS])
        sums = _numeric_block(rows, before, side) if side.numeric else _category_block(rows, side)
        zero = np.zeros(len(hours))
        return pd.DataFrame(
            {"column_name": name, "hour": np.arange(len(hours), dtype=np.int32)} | {k: sums.get(k, zero) for k in ("ks", *_SUMS)}
        )

    def judge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            verdicts = [_drifted(row, sides[row.column_name], small) for row in rows.itertuples()]
            yield pd.DataFrame({"hour": rows["hour"], "drifted": pd.Series(verdicts, dtype=bool)})

    pairs = blocks.groupBy("column_name", "block").cogroup(before.groupBy("of_column", "of_block"))
    partial = pairs.applyInPandas(add_up, _PARTIAL)
    statistics = partial.groupBy("column_name", "hour").agg(F.max("ks").alias("ks"), *[F.sum(c).alias(c) for c in _SUMS])
    drifted = statistics.mapInPandas(judge, "hour int, drifted boolean").groupBy("hour").agg(F.count_if("drifted").alias("drifted_columns"))
    lines_upto = np.cumsum([found[h] for h in hours])
    lines_upto[-1] += untimed
    checks = spark.createDataFrame(
        [(i, h, found[h], int(n)) for i, (h, n) in enumerate(zip(hours, lines_upto))], "hour int, at long, new_lines long, total_lines long"
    )
    share = F.col("drifted_columns") / F.lit(len(cols))
    return checks.join(drifted, "hour", "left").withColumn("drifted_columns", F.coalesce("drifted_columns", F.lit(0))).select(
        F.timestamp_seconds(F.col("at") * 3600).alias("hour_start"),
        "new_lines",
        "total_lines",
        F.col("drifted_columns").cast("long"),
        share.alias("drift_share"),
        (share >= drift.DATASET_SHARE).alias("dataset_drifted"),
    )
