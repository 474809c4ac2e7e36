"""Churn report jobs over the master table of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from churnwise.operators import profiling, reports
from churnwise.plans.features import with_master_sql
from churnwise.plans.inputs import gold, payment_master, spine
from churnwise.sources.tables import read_table


def overall_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled users and their overall churn rate."""
    return reports.overall_churn(spine(spark, data_dir))


def label_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each label value among spine users, largest first."""
    return reports.label_distribution(spine(spark, data_dir))


def churn_ghost_vs_active(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn of users without transactions before the snapshot against users with some."""
    return reports.churn_ghost_vs_active(payment_master(spark, data_dir))


def churn_by_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn by whether the user has any transaction history."""
    return reports.churn_by_history(payment_master(spark, data_dir))


def churn_by_promo_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn by number of free transactions: none, one or two, more."""
    return reports.churn_by_promo_count(payment_master(spark, data_dir))


def churn_by_promo_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn by promo ratio in three fixed bands."""
    return reports.churn_by_promo_band(payment_master(spark, data_dir))


def churn_by_promo_width(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn by promo ratio in five equal-width bins."""
    return reports.churn_by_promo_width(payment_master(spark, data_dir))


def churn_above_median_promo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn above against at-or-below the median promo count."""
    return reports.churn_above_median_promo(payment_master(spark, data_dir))


def churn_high_promo_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn for promo ratio above one half against the rest."""
    return reports.churn_high_promo_ratio(payment_master(spark, data_dir))


def churn_by_cancellation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn of users who ever cancelled against those who never did."""
    return reports.churn_by_cancellation(payment_master(spark, data_dir))


def churn_by_auto_renew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn of mostly auto-renewing users against manual renewers."""
    return reports.churn_by_auto_renew(payment_master(spark, data_dir))


def churn_by_recency_quintile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn by value quintile of days since the last transaction."""
    return reports.churn_by_recency_quintile(payment_master(spark, data_dir))


def recency_histogram_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """60-bin histogram of days since the last transaction, per label."""
    return reports.recency_histogram_by_label(payment_master(spark, data_dir))


def business_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    """The published churn findings in one table."""
    return reports.business_insights(payment_master(spark, data_dir))


def eda_churn_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The exploratory churn drivers in one table."""
    return reports.eda_churn_drivers(payment_master(spark, data_dir))


def payment_method_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions per payment method over all payments, largest first."""
    return reports.payment_method_usage(read_table(spark, data_dir, "payments"))


def numeric_feature_view(spark: SparkSession, data_dir: str, feature: str = "total_secs_played") -> DataFrame:
    """One numeric feature with the churn label per labelled user, NULLs removed."""
    return reports.numeric_feature_view(gold(spark, data_dir), feature)


def box_stats_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-number summary of every numeric feature per label."""
    return profiling.box_stats_by_label(gold(spark, data_dir))


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairwise-complete Pearson correlations of the numeric features and the label."""
    return profiling.correlation_matrix(gold(spark, data_dir))


def sample_users(spark: SparkSession, data_dir: str, n: int = 10000, seed: int = 42) -> DataFrame:
    """Seeded sample of exactly min(n, users) distinct spine users."""
    return profiling.sample_users(spine(spark, data_dir), n, seed)


def _churn_by_sql(key_sql: str, alias: str, where: str = "") -> str:
    return with_master_sql(
        f"SELECT {key_sql} AS {alias}, count(*) AS user_count, avg(CAST(is_churn AS DOUBLE)) AS churn_rate "
        f"FROM labelled {where} GROUP BY 1"
    )


OVERALL_CHURN_SQL = with_master_sql(
    "SELECT count(*) AS user_count, avg(CAST(is_churn AS DOUBLE)) AS churn_rate FROM labelled"
)
LABEL_DISTRIBUTION_SQL = with_master_sql(
    "SELECT is_churn, count(*) AS user_count, count(*) / sum(count(*)) OVER () AS share FROM spine "
    "GROUP BY is_churn ORDER BY user_count DESC, is_churn"
)
CHURN_GHOST_VS_ACTIVE_SQL = _churn_by_sql(
    "CASE WHEN total_transactions = 0 THEN 'Ghost' ELSE 'Active' END", "cohort"
)
CHURN_BY_HISTORY_SQL = _churn_by_sql("has_transaction_history", "has_transaction_history")
CHURN_BY_PROMO_COUNT_SQL = with_master_sql(
    """SELECT promo_bin, bin_order, count(*) AS user_count, avg(CAST(is_churn AS DOUBLE)) AS churn_rate FROM (
  SELECT CASE WHEN promo_transaction_count = 0 THEN '0 Promos' WHEN promo_transaction_count <= 2 THEN '1-2 Promos'
              ELSE '> 2 Promos' END AS promo_bin,
         CAST(CASE WHEN promo_transaction_count = 0 THEN 1 WHEN promo_transaction_count <= 2 THEN 2 ELSE 3 END AS INTEGER)
           AS bin_order, is_churn FROM labelled) GROUP BY 1, 2 ORDER BY bin_order"""
)
CHURN_BY_PROMO_BAND_SQL = with_master_sql(
    """, bands AS (SELECT * FROM (VALUES ('Low (<10%)', 1), ('Medium (10%-50%)', 2), ('High (>50%)', 3))
                  AS t(promo_band, band_order)),
     binned AS (SELECT CASE WHEN promo_ratio > -0.01 AND promo_ratio <= 0.1 THEN 'Low (<10%)'
                            WHEN promo_ratio > 0.1 AND promo_ratio <= 0.5 THEN 'Medium (10%-50%)'
                            WHEN promo_ratio > 0.5 AND promo_ratio <= 1.0 THEN 'High (>50%)' END AS promo_band,
                       is_churn FROM labelled),
     agg AS (SELECT promo_band, count(*) AS user_count, avg(CAST(is_churn AS DOUBLE)) AS churn_rate
             FROM binned WHERE promo_band IS NOT NULL GROUP BY 1)
SELECT b.promo_band, CAST(b.band_order AS INTEGER) AS band_order, CAST(coalesce(a.user_count, 0) AS BIGINT) AS user_count,
       a.churn_rate FROM bands b LEFT JOIN agg a USING (promo_band) ORDER BY band_order"""
)
_WIDTH_CTE = """, rng AS (SELECT min(promo_ratio) AS lo0, max(promo_ratio) AS hi0 FROM labelled),
     edges AS (SELECT CASE WHEN lo0 = hi0 THEN lo0 - CASE WHEN lo0 = 0 THEN 0.001 ELSE abs(lo0) * 0.001 END ELSE lo0 END AS lo,
                      CASE WHEN lo0 = hi0 THEN hi0 + CASE WHEN lo0 = 0 THEN 0.001 ELSE abs(lo0) * 0.001 END ELSE hi0 END AS hi
               FROM rng),
     wbins AS (SELECT l.*, e.lo, (e.hi - e.lo) / 5 AS w,
                      CAST(1 + (promo_ratio > e.lo + (e.hi - e.lo) / 5 * 1)::INT + (promo_ratio > e.lo + (e.hi - e.lo) / 5 * 2)::INT
                             + (promo_ratio > e.lo + (e.hi - e.lo) / 5 * 3)::INT + (promo_ratio > e.lo + (e.hi - e.lo) / 5 * 4)::INT
                           AS INTEGER) AS bin
               FROM labelled l, edges e)"""
CHURN_BY_PROMO_WIDTH_SQL = with_master_sql(
    _WIDTH_CTE
    + """
SELECT bin, lo + w * (bin - 1) AS bin_low, lo + w * bin AS bin_high, count(*) AS user_count,
       avg(CAST(is_churn AS DOUBLE)) AS churn_rate FROM wbins GROUP BY bin, lo, w ORDER BY bin"""
)
CHURN_ABOVE_MEDIAN_PROMO_SQL = with_master_sql(
    """, med AS (SELECT median(CAST(promo_transaction_count AS DOUBLE)) AS m FROM labelled)
SELECT promo_transaction_count > m AS above_median, m AS median_promo, count(*) AS user_count,
       avg(CAST(is_churn AS DOUBLE)) AS churn_rate FROM labelled, med GROUP BY 1, 2"""
)
CHURN_HIGH_PROMO_RATIO_SQL = _churn_by_sql("promo_ratio > 0.5", "high_promo_ratio")
CHURN_BY_CANCELLATION_SQL = _churn_by_sql("cancel_rate > 0", "has_cancelled")
CHURN_BY_AUTO_RENEW_SQL = _churn_by_sql(
    "CASE WHEN auto_renew_ratio > 0.5 THEN 'Majority Auto-Renew' ELSE 'Manual Renewal' END", "renewal"
)
CHURN_BY_RECENCY_QUINTILE_SQL = with_master_sql(
    """, pop AS (SELECT CAST(days_since_last_transaction AS DOUBLE) AS v, is_churn FROM labelled
             WHERE days_since_last_transaction >= 0),
     q AS (SELECT list_sort(list_distinct([quantile_cont(v, 0.0), quantile_cont(v, 0.2), quantile_cont(v, 0.4),
                  quantile_cont(v, 0.6), quantile_cont(v, 0.8), quantile_cont(v, 1.0)])) AS e FROM pop),
     b AS (SELECT pop.*, q.e, CAST(1 + len(list_filter(q.e[2:len(q.e) - 1], lambda x: x < v)) AS INTEGER) AS bin
           FROM pop, q WHERE len(q.e) >= 2)
SELECT bin, e[bin] AS bin_low, e[bin + 1] AS bin_high, count(*) AS user_count,
       avg(CAST(is_churn AS DOUBLE)) AS churn_rate FROM b GROUP BY bin, e ORDER BY bin"""
)
RECENCY_HISTOGRAM_BY_LABEL_SQL = with_master_sql(
    """, pop AS (SELECT CAST(days_since_last_transaction AS DOUBLE) AS v, is_churn FROM labelled),
     r AS (SELECT min(v) AS lo, max(v) AS hi, (max(v) - min(v)) / 60 AS w FROM pop),
     g AS (SELECT pop.*, r.lo, r.hi, r.w, CAST(floor((v - lo) / w) AS INTEGER) + 1 AS g0 FROM pop, r WHERE r.hi > r.lo),
     adj AS (SELECT *, CASE WHEN v < lo + w * (g0 - 1) THEN g0 - 1 WHEN v >= lo + w * g0 THEN g0 + 1 ELSE g0 END AS g1 FROM g),
     b AS (SELECT CAST(least(greatest(g1, 1), 60) AS INTEGER) AS bin, is_churn, lo, w FROM adj
           UNION ALL SELECT 1, is_churn, lo, 0.0 FROM pop, r WHERE r.hi = r.lo)
SELECT bin, is_churn, lo + w * (bin - 1) AS bin_low, lo + w * bin AS bin_high, count(*) AS users
FROM b GROUP BY bin, is_churn, lo, w ORDER BY bin, is_churn"""
)
BUSINESS_INSIGHTS_SQL = with_master_sql(
    """SELECT insight, cohort, count(*) AS user_count, avg(CAST(is_churn AS DOUBLE)) AS churn_rate FROM (
  SELECT 'overall' AS insight, 'all' AS cohort, is_churn FROM labelled
  UNION ALL SELECT 'ghost', CASE WHEN total_transactions = 0 THEN 'Ghost Users' ELSE 'Active Users' END, is_churn FROM labelled
  UNION ALL SELECT 'promo', CASE WHEN promo_transaction_count = 0 THEN '0 Promos' WHEN promo_transaction_count <= 2 THEN '1-2 Promos'
                                 WHEN promo_transaction_count <= 999 THEN '> 2 Promos' END, is_churn FROM labelled
  UNION ALL SELECT 'auto_renew', CASE WHEN auto_renew_ratio > 0.5 THEN 'Majority Auto-Renew' ELSE 'Manual Renewal' END, is_churn
            FROM labelled) WHERE cohort IS NOT NULL GROUP BY 1, 2"""
)
EDA_CHURN_DRIVERS_SQL = with_master_sql(
    _WIDTH_CTE
    + """, med AS (SELECT median(CAST(promo_transaction_count AS DOUBLE)) AS m FROM labelled)
SELECT analysis, cohort, count(*) AS user_count, avg(CAST(is_churn AS DOUBLE)) AS churn_rate FROM (
  SELECT 'overall' AS analysis, 'all' AS cohort, is_churn FROM labelled
  UNION ALL SELECT 'above_median_promo', CAST(promo_transaction_count > m AS VARCHAR), is_churn FROM labelled, med
  UNION ALL SELECT 'high_promo_ratio', CAST(promo_ratio > 0.5 AS VARCHAR), is_churn FROM labelled
  UNION ALL SELECT 'has_cancelled', CAST(cancel_rate > 0 AS VARCHAR), is_churn FROM labelled
  UNION ALL SELECT 'promo_ratio_bin', CAST(bin AS VARCHAR), is_churn FROM wbins) GROUP BY 1, 2"""
)
PAYMENT_METHOD_USAGE_SQL = """SELECT payment_method_id, count(*) AS transactions,
       count(*) / sum(count(*)) OVER () AS share FROM payments GROUP BY payment_method_id
ORDER BY transactions DESC, payment_method_id ASC NULLS LAST"""
NUMERIC_FEATURE_VIEW_SQL = with_master_sql(
    "SELECT msno, CAST(total_secs_played AS DOUBLE) AS value, is_churn FROM labelled WHERE total_secs_played IS NOT NULL"
)


def _correlation_sql() -> str:
    from churnwise.operators.profiling import NUMERIC_FEATURES

    cols = list(NUMERIC_FEATURES) + ["is_churn"]
    parts = []
    for a in cols:
        for b in cols:
            x, y = f"CAST({a} AS DOUBLE)", f"CAST({b} AS DOUBLE)"
            both = f"{x} IS NOT NULL AND {y} IS NOT NULL"
            valid = (
                f"count(CASE WHEN {both} THEN 1 END) >= 2 AND stddev_pop(CASE WHEN {both} THEN {x} END) > 0 "
                f"AND stddev_pop(CASE WHEN {both} THEN {y} END) > 0"
            )
            value = "1.0" if a == b else f"greatest(-1.0, least(1.0, corr({y}, {x})))"
            parts.append(f"SELECT '{a}' AS column_a, '{b}' AS column_b, CASE WHEN {valid} THEN {value} END AS r FROM labelled")
    return with_master_sql("\nUNION ALL ".join(parts))


CORRELATION_MATRIX_SQL = _correlation_sql()
"""DuckDB reference for :func:`correlation_matrix` (pairwise-complete Pearson)."""


def churn_by_payment_method(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn by each labelled user's most-used payment method before the snapshot date."""
    return reports.churn_by_payment_method(spine(spark, data_dir), read_table(spark, data_dir, "payments"))


CHURN_BY_PAYMENT_METHOD_SQL = with_master_sql(
    """, per_method AS (SELECT msno, payment_method_id, count(*) AS n FROM payments
                    WHERE transaction_date <= 20170228 AND payment_method_id IS NOT NULL GROUP BY 1, 2),
     primary_method AS (SELECT msno, payment_method_id FROM (
                    SELECT *, row_number() OVER (PARTITION BY msno ORDER BY n DESC, payment_method_id) AS rn FROM per_method)
                  WHERE rn = 1)
SELECT p.payment_method_id, count(*) AS user_count, avg(CAST(s.is_churn AS DOUBLE)) AS churn_rate
FROM spine s LEFT JOIN primary_method p USING (msno) WHERE s.is_churn IN (0, 1)
GROUP BY 1 ORDER BY user_count DESC, payment_method_id ASC NULLS LAST"""
)
"""DuckDB reference for :func:`churn_by_payment_method`."""


def churn_by_registration_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size, share and churn rate of labelled users per sign-up channel."""
    return reports.churn_by_registration_channel(payment_master(spark, data_dir))


CHURN_BY_REGISTRATION_CHANNEL_SQL = with_master_sql(
    """SELECT registered_via, count(*) AS user_count, count(*) / sum(count(*)) OVER () AS share,
       avg(CAST(is_churn AS DOUBLE)) AS churn_rate
FROM labelled GROUP BY registered_via ORDER BY user_count DESC, registered_via"""
)
"""DuckDB reference for :func:`churn_by_registration_channel`."""
