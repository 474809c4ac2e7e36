"""Distribution drift between a baseline population and live scoring traffic.

Both sides are unpivoted to (column, value) and reduced to counts per distinct
value, so every statistic is computed from aggregates:

* numeric columns (numbers with more than 5 distinct baseline values): the KS
  distance and the Wasserstein-1 distance over the baseline's population
  deviation, from running sums of the two empirical distributions;
* other columns: Jensen-Shannon distance of the two value shares, and for the
  small-baseline tests chi-square or two-proportion counts.

Only per-column results (a few numbers each) reach the driver, where small
baselines (at most 1,000 rows) turn statistics into p-values.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from churnwise.functions.stats import chi2_sf, ks_pvalue, two_proportion_pvalue
from churnwise.operators.ordering import running_totals
from churnwise.session import materialize

DRIFT_COLUMNS = (
    "city",
    "bd",
    "gender",
    "registered_via",
    "total_transactions",
    "total_payment",
    "total_cancel_count",
    "promo_transaction_count",
    "avg_plan_days",
    "days_since_last_transaction",
    "total_secs_played",
    "total_unique_songs",
    "total_songs_played",
    "total_songs_100_percent",
    "active_days",
)
"""Scoring inputs compared between the training population and live traffic."""
NUMERIC_MIN_DISTINCT = 5
SMALL_BASELINE = 1000
P_VALUE_LEVEL = 0.05
DISTANCE_LEVEL = 0.1
DATASET_SHARE = 0.5


def compared_columns(baseline: DataFrame, current: DataFrame, columns: Sequence[str] = DRIFT_COLUMNS) -> list[str]:
    """Columns present on both sides, in baseline order."""
    shared = set(current.columns)
    return [c for c in columns if c in baseline.columns and c in shared]


def long_values(df: DataFrame, baseline: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """``column_name, num, cat`` and the columns ``keep`` for every value of ``columns`` that is not NULL.

    Numbers (by the baseline's types) are compared as doubles (``num``), with ``cat`` their text; text
    columns have only ``cat``.
    """
    numeric = {f.name for f in baseline.schema.fields if isinstance(f.dataType, NumericType)}
    items = []
    for c in columns:
        num = F.col(c).cast("double") if c in numeric else F.lit(None).cast("double")
        cat = num.cast("string") if c in numeric else F.col(c).cast("string")
        items.append(F.struct(F.lit(c).alias("column_name"), num.alias("num"), cat.alias("cat")))
    return df.select(*keep, F.inline(F.array(*items))).where(F.col("cat").isNotNull())


def value_counts(baseline: DataFrame, current: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``column_name, num, cat, b, c``: counts per distinct value on the baseline (b) and current (c) side.

    NULLs are dropped per column and side. Counts are reduced map-side before the shuffle.
    """
    both = long_values(baseline, baseline, columns).withColumn("side", F.lit(0)).unionByName(
        long_values(current, baseline, columns).withColumn("side", F.lit(1))
    )
    return both.groupBy("column_name", "num", "cat").agg(
        F.count_if(F.col("side") == 0).alias("b"), F.count_if(F.col("side") == 1).alias("c")
    )


def column_kinds(counts: DataFrame, baseline: DataFrame, columns: Sequence[str]) -> dict[str, bool]:
    """``{column: is_numeric}``: a number with more than five distinct baseline values."""
    numeric = {f.name for f in baseline.schema.fields if isinstance(f.dataType, NumericType)}
    distinct = {
        r["column_name"]: r["n"]
        for r in counts.where(F.col("b") > 0).groupBy("column_name").agg(F.count(F.lit(1)).alias("n")).collect()
    }
    return {c: c in numeric and distinct.get(c, 0) > NUMERIC_MIN_DISTINCT for c in columns}


def numeric_statistics(counts: DataFrame, numeric_columns: Sequence[str]) -> DataFrame:
    """Per numeric column with values on both sides: ``column_name, ks_statistic, wasserstein`` plus sizes.

    ``wasserstein`` is the Wasserstein-1 distance divided by the baseline
    population deviation (NULL when that is 0).
    """
    nums = counts.where(F.col("column_name").isin(*numeric_columns)).select("column_name", "num", "b", "c")
    totals = nums.groupBy("column_name").agg(
        F.sum("b").alias("nb"),
        F.sum("c").alias("nc"),
        F.try_divide(F.sum(F.col("num") * F.col("b")), F.sum("b")).alias("mean_b"),
    ).where((F.col("nb") > 0) & (F.col("nc") > 0))
    spread = nums.join(totals, "column_name").groupBy("column_name").agg(
        F.sqrt(F.sum(F.col("b") * (F.col("num") - F.col("mean_b")) ** 2) / F.first("nb")).alias("sd_b")
    )
    cum = running_totals(nums, "num", ["column_name"], ["b", "c"])
    gaps = cum.join(totals, "column_name").select(
        "column_name",
        F.abs(F.col("cum_b") / F.col("nb") - F.col("cum_c") / F.col("nc")).alias("gap"),
        (F.col("next_num") - F.col("num")).alias("width"),
    )
    stats = gaps.groupBy("column_name").agg(
        F.max("gap").alias("ks_statistic"), F.sum(F.coalesce(F.col("gap") * F.col("width"), F.lit(0.0))).alias("w1")
    )
    return (
        stats.join(totals, "column_name")
        .join(spread, "column_name")
        .select(
            "column_name",
            "ks_statistic",
            F.when(F.col("sd_b") > 0, F.col("w1") / F.col("sd_b")).alias("wasserstein"),
            "nb",
            "nc",
        )
    )


def categorical_statistics(counts: DataFrame, categorical_columns: Sequence[str]) -> DataFrame:
    """Per categorical column with values on both sides: ``column_name, categories, js_distance`` plus sizes.

    ``js_distance`` is the square root of the Jensen-Shannon divergence (natural
    log) between the two sides' value shares.
    """
    cats = counts.where(F.col("column_name").isin(*categorical_columns)).select("column_name", "cat", "b", "c")
    totals = cats.groupBy("column_name").agg(F.sum("b").alias("nb"), F.sum("c").alias("nc"))
    shares = cats.join(totals, "column_name").where((F.col("nb") > 0) & (F.col("nc") > 0)).select(
        "column_name", (F.col("b") / F.col("nb")).alias("p"), (F.col("c") / F.col("nc")).alias("q"), "nb", "nc"
    )
    m = (F.col("p") + F.col("q")) / 2

    def kl_term(x: F.Column) -> F.Column:
        return F.when(x > 0, x * F.log(x / m)).otherwise(F.lit(0.0))

    return shares.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("categories"),
        F.sqrt(F.greatest(F.lit(0.0), F.sum(kl_term(F.col("p")) + kl_term(F.col("q"))) / 2)).alias("js_distance"),
        F.first("nb").alias("nb"),
        F.first("nc").alias("nc"),
    )


def category_tests(counts: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per categorical column: the Pearson statistic of current counts against baseline shares scaled to
    the current size, whether a category absent from the baseline occurs, and the counts of the first
    category (for the two-category z-test). One aggregate; a few numbers per column."""
    cats = counts.where(F.col("column_name").isin(*columns)).select("column_name", "cat", "b", "c")
    totals = cats.groupBy("column_name").agg(F.sum("b").alias("nb"), F.sum("c").alias("nc"))
    expected = F.col("b") * F.col("nc") / F.col("nb")
    return (
        cats.join(totals, "column_name")
        .where((F.col("nb") > 0) & (F.col("nc") > 0))
        .groupBy("column_name")
        .agg(
            F.count(F.lit(1)).alias("categories"),
            F.first("nb").alias("nb"),
            F.first("nc").alias("nc"),
            F.sum(F.when(F.col("b") > 0, (F.col("c") - expected) ** 2 / expected)).alias("chi2"),
            F.max((F.col("b") == 0) & (F.col("c") > 0)).alias("unexpected"),
            F.min_by("b", "cat").alias("b_first"),
            F.min_by("c", "cat").alias("c_first"),
        )
    )


def numeric_drift(baseline: DataFrame, current: DataFrame, columns: Sequence[str] = DRIFT_COLUMNS) -> DataFrame:
    """``column_name, ks_statistic, wasserstein`` for each numeric column."""
    cols = compared_columns(baseline, current, columns)
    counts = materialize(value_counts(baseline, current, cols))  # every statistic reads them
    kinds = column_kinds(counts, baseline, cols)
    return numeric_statistics(counts, [c for c in cols if kinds[c]]).select("column_name", "ks_statistic", "wasserstein")


def categorical_drift(baseline: DataFrame, current: DataFrame, columns: Sequence[str] = DRIFT_COLUMNS) -> DataFrame:
    """``column_name, categories, js_distance`` for each categorical column."""
    cols = compared_columns(baseline, current, columns)
    counts = materialize(value_counts(baseline, current, cols))  # every statistic reads them
    kinds = column_kinds(counts, baseline, cols)
    return categorical_statistics(counts, [c for c in cols if not kinds[c]]).select(
        "column_name", "categories", "js_distance"
    )


REPORT_SCHEMA = (
    "column_name string, method string, score double, drifted boolean, drift_share double, dataset_drifted boolean"
)


def drift_verdict(spark: SparkSession, counts: DataFrame, baseline: DataFrame, columns: Sequence[str], baseline_rows: int) -> DataFrame:
    """Per-column test, score and verdict from value counts, plus the dataset verdict.

    The counts are stored once, since every statistic reads them.
    """
    counts = materialize(counts)
    kinds = column_kinds(counts, baseline, columns)
    numeric = [c for c in columns if kinds[c]]
    categorical = [c for c in columns if not kinds[c]]
    small = baseline_rows <= SMALL_BASELINE
    results: dict[str, tuple[str, float, bool]] = {}
    for r in numeric_statistics(counts, numeric).collect():
        if small:
            p = ks_pvalue(r["ks_statistic"], int(r["nb"]), int(r["nc"]))
            results[r["column_name"]] = ("ks", p, p < P_VALUE_LEVEL)
        else:
            w = r["wasserstein"]
            results[r["column_name"]] = ("wasserstein", w, w is not None and w >= DISTANCE_LEVEL)
    cat_stats = {r["column_name"]: r for r in categorical_statistics(counts, categorical).collect()}
    if small and cat_stats:
        for r in category_tests(counts, list(cat_stats)).collect():
            if r["categories"] == 2:
                p = two_proportion_pvalue(r["b_first"], r["nb"], r["c_first"], r["nc"])
                results[r["column_name"]] = ("z", p, p < P_VALUE_LEVEL)
            elif r["categories"] < 2:
                results[r["column_name"]] = ("chisquare", 1.0, False)
            else:
                stat = float("inf") if r["unexpected"] else r["chi2"]
                p = chi2_sf(stat, int(r["categories"]) - 1)
                results[r["column_name"]] = ("chisquare", p, p < P_VALUE_LEVEL)
    elif cat_stats:
        for c, r in cat_stats.items():
            d = r["js_distance"]
            results[c] = ("jensen_shannon", d, d >= DISTANCE_LEVEL)
    for c in columns:  # without values on one side there is nothing to compare: no score, no drift
        untested = ("ks" if small else "wasserstein") if kinds[c] else ("chisquare" if small else "jensen_shannon")
        results.setdefault(c, (untested, None, False))
    ordered = list(columns)
    if not ordered:
        return spark.createDataFrame([], REPORT_SCHEMA)
    share = sum(1 for c in ordered if results[c][2]) / len(ordered)
    rows = [
        (c, results[c][0], None if results[c][1] is None or math.isnan(results[c][1]) else float(results[c][1]),
         bool(results[c][2]), share, share >= DATASET_SHARE)
        for c in ordered
    ]
    return spark.createDataFrame(rows, REPORT_SCHEMA)


def drift_report(baseline: DataFrame, current: DataFrame, columns: Sequence[str] = DRIFT_COLUMNS) -> DataFrame:
    """Per compared column: test, score, verdict, and the dataset's drift share and verdict.

    Empty when the current side has no rows.
    """
    spark = baseline.sparkSession
    cols = compared_columns(baseline, current, columns)
    if current.limit(1).count() == 0:
        return spark.createDataFrame([], REPORT_SCHEMA)
    counts = value_counts(baseline, current, cols)
    return drift_verdict(spark, counts, baseline, cols, baseline.count())
