"""Membership jobs: periods, retention, cancellations, derived labels, the monthly scoring run and its backtest."""

from __future__ import annotations

import posixpath
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise import SNAPSHOT_DATE
from churnwise.operators import memberships as ops
from churnwise.operators import training as tr
from churnwise.operators.scoring import score
from churnwise.operators.spine import NO_LABEL
from churnwise.plans.features import _date, _digest
from churnwise.plans.models import churn_model, training_rows
from churnwise.plans.monthly import features_as_of
from churnwise.session import materialize, output_root
from churnwise.sources.tables import read_table, write_table

LABEL_MONTH = (date(2017, 1, 31), date(2017, 2, 1), date(2017, 2, 28))
"""Snapshot, first and last expiry day of the cohort whose labels are derived."""
SCORING_MONTH = (date(2017, 3, 31), date(2017, 4, 1), date(2017, 4, 30))
"""Snapshot, first and last expiry day of the next cohort to score."""


def _written(df: DataFrame, path: str) -> DataFrame:
    write_table(df, path)
    return df.sparkSession.read.parquet(path)


def _month_path(spark: SparkSession, data_dir: str, kind: str, month: date, name: str) -> str:
    return posixpath.join(output_root(spark), kind, _digest(data_dir), f"{month:%Y-%m}", name)


def membership_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's unbroken memberships: when they began and ended, what was paid, whether the user left."""
    return ops.membership_periods(read_table(spark, data_dir, "payments"))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of the users who first subscribed in a month that are still members in each month after."""
    return ops.cohort_retention(membership_periods(spark, data_dir))


def cancellation_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many cancellations lead to the same plan, another plan or no renewal."""
    return ops.cancellation_outcomes(read_table(spark, data_dir, "payments"))


def derive_churn_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labels for a month that came without any, written as a ``churn_labels`` table that other jobs can read."""
    labels = ops.derive_churn_labels(read_table(spark, data_dir, "payments"), *LABEL_MONTH)
    return _written(labels, _month_path(spark, data_dir, "labels", LABEL_MONTH[1], "churn_labels.parquet"))


def score_next_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores the members who expire next month with the saved model; a rerun replaces the month's scores."""
    snapshot, first, last = SCORING_MONTH
    model = churn_model(spark, data_dir)
    expiring = materialize(ops.expiring_members(read_table(spark, data_dir, "payments"), snapshot, first, last))
    users = expiring.select("msno", F.lit(NO_LABEL).cast("long").alias("is_churn"))
    scored = score(materialize(features_as_of(spark, data_dir, users, snapshot)), model).drop("_p_raw")
    result = expiring.join(scored, "msno")
    return _written(result, _month_path(spark, data_dir, "scores", first, "scored_members"))


def backtest_churn_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trains on the derived labels of one month and tests on the supplied labels of the next.

    Each side sees only what was known on its own snapshot date. The test users' probabilities are written.
    """
    labels = derive_churn_labels(spark, data_dir).select("msno", "is_churn")
    train = materialize(features_as_of(spark, data_dir, labels, LABEL_MONTH[0]))
    test = training_rows(spark, data_dir)
    scored = tr.churn_probability(tr.fit_churn_model(train).transform(test))
    path = _month_path(spark, data_dir, "backtests", SNAPSHOT_DATE, "test_scores")
    scored = _written(scored.select("msno", "is_churn", F.col("p_churn").alias("churn_probability")), path)
    auc = tr.roc_auc(scored, "churn_probability", "is_churn")
    sizes = [
        df.agg(F.count(F.lit(1)).alias(f"{side}_rows"), F.count_if(F.col("is_churn") == 1).alias(f"{side}_churners"))
        for side, df in (("train", train), ("test", scored))
    ]
    return sizes[0].crossJoin(sizes[1]).withColumn("auc", F.lit(auc))  # one row each


def _real(column: str) -> str:
    return f"CASE WHEN {column} <> 19700101 THEN {_date(column)} END"


MEMBERSHIP_PERIODS_SQL = f"""
WITH paid AS (
  SELECT msno, {_real('transaction_date')} AS d, {_real('membership_expire_date')} AS e, actual_amount_paid AS amount
  FROM payments WHERE is_cancel = 0),
marked AS (
  SELECT *, max(e) OVER (PARTITION BY msno ORDER BY d RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING) AS seen
  FROM paid WHERE d IS NOT NULL AND e >= d),
starts AS (SELECT DISTINCT msno, d AS s FROM marked WHERE seen IS NULL OR d - CAST(seen AS DATE) > 30),
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY msno ORDER BY s) AS membership_no,
         lead(s) OVER (PARTITION BY msno ORDER BY s) AS following FROM starts)
SELECT n.msno, membership_no, s AS start_date, max(e) AS end_date, count(*) AS payments,
       CAST(coalesce(sum(amount), 0) AS BIGINT) AS total_paid,
       max(e) + 30 <= DATE '2017-03-31' OR following IS NOT NULL AS churned
FROM numbered n JOIN marked m ON m.msno = n.msno AND m.d >= s AND (following IS NULL OR m.d < following)
GROUP BY n.msno, membership_no, s, following"""
"""DuckDB reference for :func:`membership_periods`."""

COHORT_RETENTION_SQL = f"""
WITH periods AS ({MEMBERSHIP_PERIODS_SQL}),
joined AS (SELECT msno, date_trunc('month', min(start_date)) AS cohort FROM periods GROUP BY msno),
months AS (SELECT unnest(generate_series(DATE '2010-01-01', DATE '2017-03-01', INTERVAL 1 MONTH)) AS m),
active AS (
  SELECT DISTINCT p.msno, cohort, m FROM periods p JOIN joined USING (msno)
  JOIN months ON m <= end_date AND m + INTERVAL 1 MONTH > start_date)
SELECT CAST(a.cohort AS DATE) AS cohort_month, CAST(date_diff('month', a.cohort, m) AS INTEGER) AS months_since,
       any_value(size) AS users, count(*) AS active_users, count(*) / any_value(size) AS retention
FROM active a JOIN (SELECT cohort, count(*) AS size FROM joined GROUP BY cohort) s ON a.cohort = s.cohort
GROUP BY a.cohort, m"""
"""DuckDB reference for :func:`cohort_retention`."""

CANCELLATION_OUTCOMES_SQL = f"""
WITH dated AS (SELECT msno, {_real('transaction_date')} AS d, payment_plan_days AS plan, is_cancel FROM payments),
cancelled AS (SELECT DISTINCT msno, d, plan FROM dated WHERE is_cancel = 1 AND d <= DATE '2017-03-01'),
renewed AS (
  SELECT c.msno, c.d, c.plan, min(r.d) AS day
  FROM cancelled c LEFT JOIN dated r ON r.msno = c.msno AND r.is_cancel = 0 AND r.d > c.d AND r.d <= c.d + 30
  GROUP BY ALL),
judged AS (
  SELECT day - d AS waited, CASE WHEN day IS NULL THEN 'not_renewed'
    WHEN EXISTS (SELECT 1 FROM dated r WHERE r.msno = n.msno AND r.d = n.day AND r.is_cancel = 0
                 AND r.plan IS NOT DISTINCT FROM n.plan) THEN 'same_plan' ELSE 'changed_plan' END AS outcome
  FROM renewed n)
SELECT outcome, count(*) AS cancellations, count(*) / sum(count(*)) OVER () AS share, avg(waited) AS mean_days
FROM judged GROUP BY outcome"""
"""DuckDB reference for :func:`cancellation_outcomes`."""

DERIVE_CHURN_LABELS_SQL = f"""
WITH dated AS (
  SELECT msno, {_real('transaction_date')} AS d, {_real('membership_expire_date')} AS e, is_cancel FROM payments),
newest AS (SELECT msno, max(d) AS d FROM dated WHERE d <= DATE '2017-01-31' GROUP BY msno),
expiring AS (
  SELECT msno, max(e) AS expiry FROM dated JOIN newest USING (msno, d) GROUP BY msno
  HAVING max(e) BETWEEN DATE '2017-02-01' AND DATE '2017-02-28')
SELECT x.msno, expiry AS membership_expire_date, min(d) AS renewal_date,
       CAST(min(d) IS NULL AS BIGINT) AS is_churn
FROM expiring x LEFT JOIN dated r
  ON r.msno = x.msno AND is_cancel = 0 AND d > DATE '2017-01-31' AND d <= expiry + 30 AND e > expiry
GROUP BY x.msno, expiry"""
"""DuckDB reference for :func:`derive_churn_labels`."""
