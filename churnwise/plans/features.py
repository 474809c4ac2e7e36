"""Feature jobs: label spine, per-source features, the master table, medians, enrichment, validation."""

from __future__ import annotations

import posixpath
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from churnwise import SNAPSHOT_DATE
from churnwise.operators import features as feat
from churnwise.operators.profiling import table_preview as preview_rows
from churnwise.operators.profiling import table_profile as profile_columns
from churnwise.operators.spine import label_spine as build_spine
from churnwise.operators.transformer import SubscriberFeatures, fit_medians
from churnwise.operators.validation import validation_failures
from churnwise.plans.inputs import gold, master, register_gold, spine
from churnwise.session import output_root
from churnwise.sources.tables import read_table, write_table


def _date(col: str) -> str:
    return (
        f"CASE WHEN {col} BETWEEN 10000101 AND 99991231 "
        f"THEN CAST(try_strptime(CAST({col} AS VARCHAR), '%Y%m%d') AS DATE) END"
    )


def _ratio(a: str, b: str) -> str:
    return f"(CAST({a} AS DOUBLE) / (CAST({b} AS DOUBLE) + CAST(1e-6 AS DOUBLE)))"


def _clip(x: str, lo: float, hi: float) -> str:
    return f"(CASE WHEN {x} < {lo} THEN {lo} WHEN {x} > {hi} THEN {hi} ELSE {x} END)"


MASTER_TABLE_SQL = f"""
spine AS (
  SELECT msno,
         CAST(CASE WHEN count(is_churn) > 0 AND min(is_churn) = max(is_churn) AND min(is_churn) IN (0, 1)
                   THEN min(is_churn) ELSE -1 END AS BIGINT) AS is_churn
  FROM churn_labels GROUP BY msno
),
mem AS (
  SELECT * FROM (
    SELECT msno, city, bd, gender, registered_via, registration_init_time,
           row_number() OVER (PARTITION BY msno ORDER BY registration_init_time NULLS LAST, city NULLS LAST,
                              bd NULLS LAST, registered_via NULLS LAST, gender NULLS LAST) AS rn
    FROM members) WHERE rn = 1
),
tx AS (
  SELECT msno, count(payment_method_id) AS n, sum(actual_amount_paid) AS paid, avg(payment_plan_days) AS plan_days,
         sum(is_cancel) AS cancels, count_if(actual_amount_paid = 0) AS promos, sum(is_auto_renew) AS renews,
         max({_date('transaction_date')}) AS last_tx, max({_date('membership_expire_date')}) AS last_exp
  FROM payments WHERE transaction_date <= 20170228 GROUP BY msno
),
lg_rows AS (
  SELECT msno, num_unq, num_100, num_25 + num_50 + num_75 + num_985 + num_100 AS songs,
         {_date('date')} AS day,
         CASE WHEN isnan(total_secs) THEN NULL ELSE {_clip('total_secs', 0.0, 86400.0)} END AS secs
  FROM user_logs WHERE date <= 20170228
),
lg AS (
  SELECT msno, sum(secs) AS secs, sum(num_unq) AS uniq, sum(songs) AS songs, sum(num_100) AS full_plays,
         count(day) AS days,
         sum(CASE WHEN date_diff('day', day, DATE '2017-02-28') BETWEEN 0 AND 29 THEN secs END) AS r_secs,
         count_if(date_diff('day', day, DATE '2017-02-28') BETWEEN 0 AND 29) AS r_days,
         sum(CASE WHEN date_diff('day', day, DATE '2017-02-28') BETWEEN 30 AND 59 THEN secs END) AS p_secs,
         count_if(date_diff('day', day, DATE '2017-02-28') BETWEEN 30 AND 59) AS p_days
  FROM lg_rows GROUP BY msno
),
base AS (
  SELECT s.msno, s.is_churn,
         CAST(coalesce(m.city, -1) AS BIGINT) AS city, CAST(m.bd AS DOUBLE) AS bd, m.gender,
         CAST(coalesce(m.registered_via, -1) AS BIGINT) AS registered_via,
         {_date('m.registration_init_time')} AS registration_init_time,
         CAST(coalesce(t.n, 0) AS BIGINT) AS total_transactions,
         CAST(coalesce(t.paid, 0) AS DOUBLE) AS total_payment,
         CAST(coalesce(t.plan_days, 0) AS DOUBLE) AS avg_plan_days,
         CAST(coalesce(t.cancels, 0) AS BIGINT) AS total_cancel_count,
         CAST(coalesce(t.promos, 0) AS BIGINT) AS promo_transaction_count,
         CAST(coalesce(t.renews, 0) AS BIGINT) AS auto_renew_count,
         t.last_tx AS last_transaction_date, t.last_exp AS last_membership_expire_date,
         CAST(coalesce(l.secs, 0) AS DOUBLE) AS total_secs_played,
         CAST(coalesce(l.uniq, 0) AS BIGINT) AS total_unique_songs,
         CAST(coalesce(l.songs, 0) AS BIGINT) AS total_songs_played,
         CAST(coalesce(l.full_plays, 0) AS BIGINT) AS total_songs_100_percent,
         CAST(coalesce(l.days, 0) AS BIGINT) AS active_days,
         CAST(coalesce(l.r_secs, 0) AS DOUBLE) AS recent_30_secs,
         CAST(coalesce(l.r_days, 0) AS BIGINT) AS recent_30_active_days,
         CAST(coalesce(l.p_secs, 0) AS DOUBLE) AS previous_30_secs,
         CAST(coalesce(l.p_days, 0) AS BIGINT) AS previous_30_active_days
  FROM spine s LEFT JOIN mem m USING (msno) LEFT JOIN tx t USING (msno) LEFT JOIN lg l USING (msno)
),
master AS (
  SELECT msno, is_churn, city, bd, gender, registered_via, registration_init_time,
         CASE WHEN registration_init_time IS NULL THEN 0.0
              ELSE CAST(greatest(date_diff('day', registration_init_time, DATE '2017-02-28'), 0) AS DOUBLE)
         END AS registration_age_days,
         total_transactions, total_payment, avg_plan_days, total_cancel_count, promo_transaction_count,
         auto_renew_count, last_transaction_date, last_membership_expire_date,
         CAST(coalesce(date_diff('day', last_transaction_date, DATE '2017-02-28'), -1) AS BIGINT)
           AS days_since_last_transaction,
         CAST(coalesce(date_diff('day', DATE '2017-02-28', last_membership_expire_date), 0) AS DOUBLE)
           AS days_until_membership_expire,
         {_ratio('total_payment', 'total_transactions')} AS avg_payment_value,
         {_clip(_ratio('total_cancel_count', 'total_transactions'), 0.0, 1.0)} AS cancel_rate,
         {_clip(_ratio('promo_transaction_count', 'total_transactions'), 0.0, 1.0)} AS promo_ratio,
         {_clip(_ratio('auto_renew_count', 'total_transactions'), 0.0, 1.0)} AS auto_renew_ratio,
         CAST(total_transactions > 0 AS BIGINT) AS has_transaction_history,
         total_secs_played, total_unique_songs, total_songs_played, total_songs_100_percent, active_days,
         {_ratio('total_secs_played', 'active_days')} AS avg_secs_played_daily,
         {_ratio('total_unique_songs', 'active_days')} AS avg_unique_songs_daily,
         {_clip(_ratio('total_songs_100_percent', 'total_songs_played'), 0.0, 1.0)} AS completion_rate,
         {_clip(_ratio('total_unique_songs', 'total_songs_played'), 0.0, 1.0)} AS uniqueness_rate,
         CAST(active_days > 0 AS BIGINT) AS has_log_history,
         recent_30_secs, recent_30_active_days, previous_30_secs, previous_30_active_days,
         {_clip(_ratio('recent_30_active_days', 'previous_30_active_days'), 0.0, 30.0)} AS recent_activity_ratio,
         {_clip(_ratio('recent_30_secs', 'previous_30_secs'), 0.0, 30.0)} AS recent_listening_ratio,
         recent_30_active_days - previous_30_active_days AS activity_trend_abs
  FROM base
),
labelled AS (SELECT * FROM master WHERE is_churn IN (0, 1))
"""
"""DuckDB CTEs (``spine``, ``master``, ``labelled``) for the master table at the default snapshot date."""


def with_master_sql(select: str) -> str:
    """A full DuckDB statement: the master-table CTEs followed by ``select``."""
    return "WITH " + MASTER_TABLE_SQL + "\n" + select


LABEL_SPINE_SQL = with_master_sql("SELECT msno, is_churn FROM spine")
TRANSACTION_FEATURES_SQL = with_master_sql(
    "SELECT msno, " + ", ".join(feat.TRANSACTION_COLUMNS) + " FROM master"
)
LISTENING_FEATURES_SQL = with_master_sql("SELECT msno, " + ", ".join(feat.LISTENING_COLUMNS) + " FROM master")
ACTIVITY_WINDOWS_SQL = with_master_sql(
    "SELECT msno, " + ", ".join(feat.WINDOW_COLUMNS) + ", activity_trend_abs FROM master"
)
MEMBER_FEATURES_SQL = with_master_sql("SELECT msno, " + ", ".join(feat.MEMBER_COLUMNS) + " FROM master")
IMPUTATION_MEDIANS_SQL = with_master_sql(
    "SELECT coalesce(median(CASE WHEN bd > 0 AND bd <= 100 THEN bd END), 28.0) AS bd_median, "
    "coalesce(median(CASE WHEN registration_age_days >= 0 THEN registration_age_days END), 365.0) AS tenure_median "
    "FROM master"
)
ENRICHED_MASTER_SQL = with_master_sql(
    """, med AS (SELECT coalesce(median(CASE WHEN bd > 0 AND bd <= 100 THEN bd END), 28.0) AS bd_median,
                 coalesce(median(CASE WHEN registration_age_days >= 0 THEN registration_age_days END), 365.0) AS tenure_median
          FROM master),
     cleaned AS (SELECT m.*, CASE WHEN bd > 0 AND bd <= 100 THEN bd ELSE med.bd_median END AS bd_clean,
                        med.tenure_median FROM master m, med)
SELECT msno, is_churn, bd_clean AS bd,
       CASE WHEN bd_clean >= 0 AND bd_clean < 18 THEN '0-18' WHEN bd_clean >= 18 AND bd_clean < 25 THEN '19-25'
            WHEN bd_clean >= 25 AND bd_clean < 35 THEN '26-35' WHEN bd_clean >= 35 AND bd_clean < 50 THEN '36-50'
            WHEN bd_clean >= 50 AND bd_clean < 101 THEN '51-100' ELSE 'Unknown' END AS age_group,
       lower(coalesce(gender, 'unknown')) AS gender, CAST(city AS VARCHAR) AS city,
       CAST(registered_via AS VARCHAR) AS registered_via,
       coalesce(registration_age_days, tenure_median) AS registration_age_days, activity_trend_abs
FROM cleaned"""
)
VALIDATION_FAILURES_SQL = with_master_sql(
    """SELECT * FROM (
  SELECT msno, 'msno' AS column_name, 'not_null' AS check_name, CAST(msno AS VARCHAR) AS value FROM master WHERE msno IS NULL
  UNION ALL SELECT msno, 'total_payment', 'non_negative', CAST(total_payment AS VARCHAR) FROM master WHERE NOT coalesce(total_payment >= 0, false)
  UNION ALL SELECT msno, 'total_transactions', 'non_negative', CAST(total_transactions AS VARCHAR) FROM master WHERE NOT coalesce(total_transactions >= 0, false)
  UNION ALL SELECT msno, 'total_secs_played', 'non_negative', CAST(total_secs_played AS VARCHAR) FROM master WHERE NOT coalesce(total_secs_played >= 0, false)
  UNION ALL SELECT msno, 'active_days', 'non_negative', CAST(active_days AS VARCHAR) FROM master WHERE NOT coalesce(active_days >= 0, false)
  UNION ALL SELECT msno, 'recent_30_active_days', 'non_negative', CAST(recent_30_active_days AS VARCHAR) FROM master WHERE NOT coalesce(recent_30_active_days >= 0, false)
  UNION ALL SELECT msno, 'previous_30_active_days', 'non_negative', CAST(previous_30_active_days AS VARCHAR) FROM master WHERE NOT coalesce(previous_30_active_days >= 0, false)
  UNION ALL SELECT msno, 'avg_plan_days', 'in_range', CAST(avg_plan_days AS VARCHAR) FROM master WHERE NOT coalesce(avg_plan_days BETWEEN 0 AND 450, false)
  UNION ALL SELECT msno, 'is_churn', 'in_set', CAST(is_churn AS VARCHAR) FROM master WHERE NOT coalesce(is_churn IN (0, 1), false)
)"""
)


def label_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per labelled-table user with a single usable churn label (else -1)."""
    return build_spine(read_table(spark, data_dir, "churn_labels"))


def transaction_features(spark: SparkSession, data_dir: str, cutoff: date = SNAPSHOT_DATE) -> DataFrame:
    """Point-in-time payment features per spine user."""
    return feat.transaction_features(spine(spark, data_dir), read_table(spark, data_dir, "payments"), cutoff)


def listening_features(spark: SparkSession, data_dir: str, cutoff: date = SNAPSHOT_DATE) -> DataFrame:
    """Lifetime listening features per spine user."""
    return feat.listening_features(spine(spark, data_dir), read_table(spark, data_dir, "user_logs"), cutoff)


def activity_windows(spark: SparkSession, data_dir: str, cutoff: date = SNAPSHOT_DATE) -> DataFrame:
    """Recent against previous 30-day listening per spine user, with trend ratios."""
    return feat.activity_windows(spine(spark, data_dir), read_table(spark, data_dir, "user_logs"), cutoff)


def member_features(spark: SparkSession, data_dir: str, cutoff: date = SNAPSHOT_DATE) -> DataFrame:
    """Demographics and tenure per spine user."""
    return feat.member_features(spine(spark, data_dir), read_table(spark, data_dir, "members"), cutoff)


def master_path(spark: SparkSession, name: str = "master") -> str:
    """Where the gold tables of this session's output root live."""
    return posixpath.join(output_root(spark), "gold", name)


def build_master_features(
    spark: SparkSession, data_dir: str, out_path: str | None = None, cutoff: date = SNAPSHOT_DATE
) -> DataFrame:
    """Build the 39-column master table, write it as zstd Parquet (replacing old output) and return it.

    The returned DataFrame reads the written table, and later jobs of the same
    application use it as their master table instead of recomputing the joins.
    """
    path = out_path or master_path(spark, f"master_{_digest(data_dir)}")
    write_table(master(spark, data_dir, cutoff), path)
    written = spark.read.parquet(path)
    register_gold(spark, data_dir, written, cutoff)
    return written


def fit_imputation_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median valid age and median tenure over the master table (28 and 365 when nothing qualifies)."""
    return fit_medians(gold(spark, data_dir).select("bd", "registration_age_days"))


ENRICHED_COLUMNS = (
    "msno", "is_churn", "bd", "age_group", "gender", "city", "registered_via", "registration_age_days",
    "activity_trend_abs",
)


def enriched_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """The master table after fitting and applying the feature transformer (all columns)."""
    m = gold(spark, data_dir)
    return SubscriberFeatures().fit(m).transform(m)


def enrich_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned age, age group, category text, tenure fill and activity trend per spine user."""
    return enriched_master(spark, data_dir).select(*ENRICHED_COLUMNS)


def validate_master_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every failing (row, rule) of the master table's data contract; no rows means it passes."""
    return validation_failures(gold(spark, data_dir))


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type and non-null count of every master-table column."""
    return profile_columns(gold(spark, data_dir))


def table_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """First 25 master rows by user key."""
    return preview_rows(gold(spark, data_dir))


TABLE_PREVIEW_SQL = with_master_sql(
    "SELECT msno, is_churn, total_transactions, total_payment, days_since_last_transaction, active_days "
    "FROM master ORDER BY msno LIMIT 25"
)


def ingest_raw_tables(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Copy the four raw subscription tables to typed zstd Parquet, replacing earlier output."""
    from churnwise.sources.ingest import default_sources, ingest

    target = out_dir or posixpath.join(output_root(spark), "silver", _digest(data_dir))
    return ingest(spark, default_sources(data_dir), target)


def _digest(data_dir: str) -> str:
    import hashlib

    return hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]
