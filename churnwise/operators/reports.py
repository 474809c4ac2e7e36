"""Churn reports by cohort: the tables behind the published findings and the dashboard.

Every report is a grouped aggregate over the labelled population, so it runs as
one partial/final aggregation. Population-wide scalars (a median, a range) are
one-row scalar subqueries that Spark evaluates once and broadcasts. One that is
used several times becomes a column first, so that its plan occurs only once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from churnwise.functions.binning import bin_by_edges, equal_width_edges
from churnwise.operators.spine import labelled


def churn_by(df: DataFrame, *keys: Column | str) -> DataFrame:
    """``user_count`` and ``churn_rate`` (share with is_churn 1) per group of ``keys``."""
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("user_count"), F.avg(F.col("is_churn").cast("double")).alias("churn_rate")
    )


def overall_churn(master: DataFrame) -> DataFrame:
    """One row: labelled users and their churn rate (0 and NULL on an empty population)."""
    return labelled(master).agg(
        F.count(F.lit(1)).alias("user_count"), F.avg(F.col("is_churn").cast("double")).alias("churn_rate")
    )


def label_distribution(spine: DataFrame) -> DataFrame:
    """Share of each label value among all spine users, largest first.

    The window runs over the grouped result, one row per label value.
    """
    counts = spine.groupBy("is_churn").agg(F.count(F.lit(1)).alias("user_count"))
    total = F.sum("user_count").over(Window.partitionBy())
    return counts.select(
        "is_churn", "user_count", (F.col("user_count") / total).alias("share")
    ).orderBy(F.desc("user_count"), F.asc("is_churn"))


def churn_ghost_vs_active(master: DataFrame) -> DataFrame:
    """Users without a transaction before the snapshot ('Ghost') against the rest ('Active')."""
    cohort = F.when(F.col("total_transactions") == 0, "Ghost").otherwise("Active").alias("cohort")
    return churn_by(labelled(master), cohort)


def churn_by_history(master: DataFrame) -> DataFrame:
    """Churn by ``has_transaction_history``."""
    return churn_by(labelled(master), "has_transaction_history")


PROMO_COUNT_BINS = ("0 Promos", "1-2 Promos", "> 2 Promos")
"""Labels of the promo-count groups, in report order."""


def _promo_count_bin(max_count: int | None = None) -> tuple[Column, Column]:
    n = F.col("promo_transaction_count")
    upper = n > 2 if max_count is None else (n > 2) & (n <= max_count)
    label = (
        F.when(n == 0, PROMO_COUNT_BINS[0]).when(n.between(1, 2), PROMO_COUNT_BINS[1]).when(upper, PROMO_COUNT_BINS[2])
    )
    order = F.when(n == 0, 1).when(n.between(1, 2), 2).when(upper, 3).cast("int")
    return label, order


def churn_by_promo_count(master: DataFrame) -> DataFrame:
    """Churn by number of zero-paid transactions: none, one or two, more than two (unbounded)."""
    label, order = _promo_count_bin()
    df = labelled(master).select(label.alias("promo_bin"), order.alias("bin_order"), "is_churn")
    return churn_by(df, "promo_bin", "bin_order").orderBy("bin_order")


PROMO_BANDS = (("Low (<10%)", -0.01, 0.1), ("Medium (10%-50%)", 0.1, 0.5), ("High (>50%)", 0.5, 1.0))
"""Right-closed promo-ratio bands: label, lower edge (open), upper edge (closed)."""


def churn_by_promo_band(master: DataFrame) -> DataFrame:
    """Churn by promo ratio in three fixed right-closed bands; every band appears, empty ones with NULL rate."""
    edges = [PROMO_BANDS[0][1]] + [hi for _, _, hi in PROMO_BANDS]
    labels = [name for name, _, _ in PROMO_BANDS]
    band = bin_by_edges(F.col("promo_ratio"), edges, labels)
    counts = churn_by(labelled(master).select(band.alias("promo_band"), "is_churn"), "promo_band")
    spark = master.sparkSession
    bands = spark.createDataFrame(
        [(name, i + 1) for i, name in enumerate(labels)], "promo_band string, band_order int"
    )
    return (
        bands.join(F.broadcast(counts.where(F.col("promo_band").isNotNull())), "promo_band", "left")
        .select(
            "promo_band",
            "band_order",
            F.coalesce(F.col("user_count"), F.lit(0)).cast("long").alias("user_count"),
            "churn_rate",
        )
        .orderBy("band_order")
    )


def _equal_width_bins(df: DataFrame, value: str, k: int) -> DataFrame:
    range_ = df.select(F.struct(F.min(value).alias("lo"), F.max(value).alias("hi"))).scalar()
    lo, hi = equal_width_edges(F.col("_range.lo"), F.col("_range.hi"), k)
    edges = df.withColumn("_range", range_).select(*df.columns, lo.alias("_lo"), ((hi - lo) / F.lit(k)).alias("_w"))
    bin_no = F.lit(1)
    for i in range(1, k):
        bin_no = bin_no + F.when(F.col(value) > F.col("_lo") + F.col("_w") * F.lit(i), 1).otherwise(0)
    return edges.withColumn("bin", bin_no.cast("int"))


def promo_width_bins(master: DataFrame, k: int = 5) -> DataFrame:
    """Labelled users with ``bin`` (1..k): equal-width right-closed bins of promo ratio over its observed range."""
    binned = _equal_width_bins(labelled(master).select("promo_ratio", "is_churn"), "promo_ratio", k)
    return binned.select(
        "bin",
        (F.col("_lo") + F.col("_w") * (F.col("bin") - 1)).alias("bin_low"),
        (F.col("_lo") + F.col("_w") * F.col("bin")).alias("bin_high"),
        "is_churn",
    )


def churn_by_promo_width(master: DataFrame, k: int = 5) -> DataFrame:
    """Churn per equal-width promo-ratio bin, with the bin edges."""
    return churn_by(promo_width_bins(master, k), "bin", "bin_low", "bin_high").orderBy("bin")


def churn_above_median_promo(master: DataFrame) -> DataFrame:
    """Churn for promo counts strictly above the exact population median, against the rest.

    The exact median buffers one entry per distinct count, a small integer domain.
    """
    pop = labelled(master)
    median = pop.select(F.median(F.col("promo_transaction_count").cast("double"))).scalar()
    df = pop.select("promo_transaction_count", "is_churn", median.alias("median_promo")).select(
        (F.col("promo_transaction_count") > F.col("median_promo")).alias("above_median"), "median_promo", "is_churn"
    )
    return churn_by(df, "above_median", "median_promo")


def churn_high_promo_ratio(master: DataFrame) -> DataFrame:
    """Churn for promo ratio above one half, against the rest."""
    return churn_by(labelled(master), (F.col("promo_ratio") > 0.5).alias("high_promo_ratio"))


def churn_by_cancellation(master: DataFrame) -> DataFrame:
    """Churn for users who cancelled at least once (cancel rate above 0), against the rest."""
    return churn_by(labelled(master), (F.col("cancel_rate") > 0).alias("has_cancelled"))


def _renewal() -> Column:
    return F.when(F.col("auto_renew_ratio") > 0.5, "Majority Auto-Renew").otherwise("Manual Renewal")


def churn_by_auto_renew(master: DataFrame) -> DataFrame:
    """Mostly auto-renewing users against manual renewers (users without transactions among the latter)."""
    return churn_by(labelled(master), _renewal().alias("renewal"))


def churn_by_recency_quintile(master: DataFrame, q: int = 5) -> DataFrame:
    """Churn by value quantile bins of days since the last transaction, over users who have one.

    Edges are the exact interpolated 0, 1/q, ..., 1 quantiles with repeats dropped;
    equal values share a bin. The exact percentile buffers one entry per distinct
    day count, which is bounded by the history length.
    """
    pop = labelled(master).where(F.col("days_since_last_transaction") >= 0)
    probs = [i / q for i in range(q + 1)]
    edges = pop.select(
        F.array_distinct(F.percentile(F.col("days_since_last_transaction").cast("double"), probs))
    ).scalar()
    pop = pop.select("days_since_last_transaction", "is_churn", edges.alias("_edges"))
    edges, v = F.col("_edges"), F.col("days_since_last_transaction").cast("double")
    n_edges = F.size(edges)
    bin_no = F.lit(1)
    for j in range(2, q + 1):  # inner edges sit at 1-based positions 2 .. size-1
        below = (F.lit(j) < n_edges) & (F.try_element_at(edges, F.lit(j)) < v)
        bin_no = bin_no + F.when(below, 1).otherwise(0)
    binned = pop.where(n_edges >= 2).select(bin_no.cast("int").alias("bin"), "_edges", "is_churn")
    binned = binned.select(
        "bin",
        F.element_at(edges, F.col("bin")).alias("bin_low"),
        F.element_at(edges, F.col("bin") + 1).alias("bin_high"),
        "is_churn",
    )
    return churn_by(binned, "bin", "bin_low", "bin_high").orderBy("bin")


def recency_histogram_by_label(master: DataFrame, bins: int = 60) -> DataFrame:
    """Histogram of days since the last transaction (-1 without one) per label, ``bins`` equal-width bins.

    Bin b covers [lo + (b-1)w, lo + bw); the maximum goes to the last bin.
    """
    pop = labelled(master).select(
        F.col("days_since_last_transaction").cast("double").alias("v"), "is_churn"
    )
    range_ = pop.select(F.struct(F.min("v").alias("lo"), F.max("v").alias("hi"))).scalar()
    pop = pop.withColumn("_range", range_)
    lo, hi = F.col("_range.lo"), F.col("_range.hi")
    w = (hi - lo) / F.lit(bins)
    v = F.col("v")
    guess = F.floor((v - lo) / w).cast("int") + 1
    guess = F.when(v < lo + w * (guess - 1), guess - 1).when(v >= lo + w * guess, guess + 1).otherwise(guess)
    b = F.when(hi == lo, F.lit(1)).otherwise(F.least(F.greatest(guess, F.lit(1)), F.lit(bins))).cast("int")
    binned = pop.select(b.alias("bin"), "_range", "is_churn")
    return (
        binned.groupBy("bin", "is_churn", "_range")
        .agg(F.count(F.lit(1)).alias("users"))
        .select(
            "bin",
            "is_churn",
            (lo + w * (F.col("bin") - 1)).alias("bin_low"),
            (lo + w * F.col("bin")).alias("bin_high"),
            "users",
        )
        .orderBy("bin", "is_churn")
    )


def business_insights(master: DataFrame) -> DataFrame:
    """The published findings in one table: overall, ghost vs active, promo-count groups, auto-renew vs manual.

    One scan: each user contributes one row per insight (four rows), then a single
    grouped aggregate. The promo group keeps counts up to 999, as published.
    """
    promo, _ = _promo_count_bin(max_count=999)
    ghost = F.when(F.col("total_transactions") == 0, "Ghost Users").otherwise("Active Users")
    tagged = labelled(master).select(
        F.inline(
            F.array(
                F.struct(F.lit("overall").alias("insight"), F.lit("all").alias("cohort")),
                F.struct(F.lit("ghost").alias("insight"), ghost.alias("cohort")),
                F.struct(F.lit("promo").alias("insight"), promo.alias("cohort")),
                F.struct(F.lit("auto_renew").alias("insight"), _renewal().alias("cohort")),
            )
        ),
        "is_churn",
    )
    return churn_by(tagged.where(F.col("cohort").isNotNull()), "insight", "cohort")


def eda_churn_drivers(master: DataFrame, k: int = 5) -> DataFrame:
    """The exploratory drivers in one table: above-median promo count, high promo ratio, cancellation, promo bins."""
    pop = labelled(master)
    median = pop.select(F.median(F.col("promo_transaction_count").cast("double"))).scalar()
    binned = _equal_width_bins(pop, "promo_ratio", k)

    def flag(c: Column) -> Column:
        return F.when(c, "true").otherwise("false")

    tagged = binned.select(
        F.inline(
            F.array(
                F.struct(F.lit("overall").alias("analysis"), F.lit("all").alias("cohort")),
                F.struct(
                    F.lit("above_median_promo").alias("analysis"),
                    flag(F.col("promo_transaction_count") > median).alias("cohort"),
                ),
                F.struct(F.lit("high_promo_ratio").alias("analysis"), flag(F.col("promo_ratio") > 0.5).alias("cohort")),
                F.struct(F.lit("has_cancelled").alias("analysis"), flag(F.col("cancel_rate") > 0).alias("cohort")),
                F.struct(F.lit("promo_ratio_bin").alias("analysis"), F.col("bin").cast("string").alias("cohort")),
            )
        ),
        "is_churn",
    )
    return churn_by(tagged, "analysis", "cohort")


def payment_method_usage(payments: DataFrame) -> DataFrame:
    """Transactions per payment method over all rows (NULL is its own group), largest first."""
    total = payments.select(F.count(F.lit(1))).scalar()
    return (
        payments.groupBy("payment_method_id")
        .agg(F.count(F.lit(1)).alias("transactions"))
        .select("payment_method_id", "transactions", (F.col("transactions") / total).alias("share"))
        .orderBy(F.desc("transactions"), F.asc_nulls_last("payment_method_id"))
    )


def numeric_feature_view(master: DataFrame, feature: str = "total_secs_played") -> DataFrame:
    """One numeric feature as ``value`` with the label, per labelled user whose value is not NULL."""
    from churnwise.operators.profiling import NUMERIC_FEATURES

    if feature not in NUMERIC_FEATURES:
        raise ValueError(f"{feature!r} is not a numeric feature; choose one of {', '.join(NUMERIC_FEATURES)}")
    if feature not in master.columns:
        master = master.withColumn(
            "activity_trend_abs", F.col("recent_30_active_days") - F.col("previous_30_active_days")
        )
    return (
        labelled(master)
        .select("msno", F.col(feature).cast("double").alias("value"), "is_churn")
        .where(F.col("value").isNotNull())
    )


def segment_churn(df: DataFrame, key: str) -> DataFrame:
    """Churn per segment over all its users: size, and churn rate among the labelled (NULL if none)."""
    label = F.when(F.col("is_churn").isin(0, 1), F.col("is_churn").cast("double"))
    return df.groupBy(key).agg(F.count(F.lit(1)).alias("user_count"), F.avg(label).alias("churn_rate"))


def order_profile(df: DataFrame, key: str, extra: Sequence[Column] = ()) -> DataFrame:
    """Profiles ordered by churn rate, highest first (NULL last), then the given tie-breakers and the key."""
    return df.orderBy(F.desc_nulls_last("churn_rate"), *extra, F.asc(key))


def primary_payment_method(payments: DataFrame, cutoff=None) -> DataFrame:
    """``msno, payment_method_id``: each user's most-used method among transactions up to the cutoff.

    Ties go to the smaller method id; rows without a method are ignored. Both
    steps are partial aggregates, so a user with many rows stays map-side.
    """
    from churnwise import SNAPSHOT_DATE
    from churnwise.functions.columns import date_key

    key = date_key(cutoff or SNAPSHOT_DATE)
    counts = (
        payments.where((F.col("transaction_date") <= F.lit(key)) & F.col("payment_method_id").isNotNull())
        .groupBy("msno", "payment_method_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return counts.groupBy("msno").agg(
        F.max_by("payment_method_id", F.struct(F.col("n"), -F.col("payment_method_id"))).alias("payment_method_id")
    )


def churn_by_payment_method(spine: DataFrame, payments: DataFrame, cutoff=None) -> DataFrame:
    """Churn by each labelled user's most-used payment method before the snapshot (NULL: no transaction),
    largest group first."""
    users = labelled(spine).join(primary_payment_method(payments, cutoff), "msno", "left")
    return churn_by(users, "payment_method_id").orderBy(F.desc("user_count"), F.asc_nulls_last("payment_method_id"))


def churn_by_registration_channel(master: DataFrame) -> DataFrame:
    """Per sign-up channel (-1: no member row): labelled users, their share of all labelled users and churn rate."""
    pop = labelled(master)
    total = pop.select(F.count(F.lit(1))).scalar()
    return (
        churn_by(pop, "registered_via")
        .select("registered_via", "user_count", (F.col("user_count") / total).alias("share"), "churn_rate")
        .orderBy(F.desc("user_count"), F.asc("registered_via"))
    )


def daily_scoring_summary(traffic: DataFrame) -> DataFrame:
    """Per UTC day of parsed traffic-log rows: requests, mean churn probability and share predicted to churn.

    Rows without a time are left out; a missing class counts as not predicted.
    """
    day = F.to_date(F.to_utc_timestamp(F.col("event_time"), traffic.sparkSession.conf.get("spark.sql.session.timeZone")))
    return (
        traffic.where(F.col("event_time").isNotNull())
        .groupBy(day.alias("day"))
        .agg(
            F.count(F.lit(1)).alias("requests"),
            F.avg("prediction_prob").alias("mean_churn_probability"),
            F.avg(F.coalesce((F.col("prediction_class") == 1).cast("double"), F.lit(0.0))).alias("churn_share"),
        )
        .orderBy("day")
    )
