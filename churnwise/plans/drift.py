"""Drift jobs: live scoring traffic against the training population."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from churnwise.operators import drift, reports
from churnwise.operators.drift_history import hourly_verdicts
from churnwise.plans.inputs import gold
from churnwise.sources.tables import read_table
from churnwise.sources.traffic import parse_traffic_log

__all__ = ["drift_baseline", "traffic_log_parse", "numeric_drift", "categorical_drift", "drift_report", "drift_history", "parse_traffic_log"]


def drift_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Master rows of all spine users (raw ages), restricted to the compared columns."""
    return gold(spark, data_dir).select(*drift.DRIFT_COLUMNS)


def traffic_log_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rows of the scoring service's traffic log, malformed lines skipped."""
    return parse_traffic_log(read_table(spark, data_dir, "traffic_log"))


def numeric_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """KS and normalised Wasserstein distance of each numeric scoring input."""
    return drift.numeric_drift(drift_baseline(spark, data_dir), traffic_log_parse(spark, data_dir))


def categorical_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Jensen-Shannon distance of each categorical scoring input."""
    return drift.categorical_drift(drift_baseline(spark, data_dir), traffic_log_parse(spark, data_dir))


def drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-column and overall drift verdict of live traffic against the training population."""
    return drift.drift_report(drift_baseline(spark, data_dir), traffic_log_parse(spark, data_dir))


def drift_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The drift verdict of every hourly check of the growing log, to see when live traffic began to drift."""
    return hourly_verdicts(drift_baseline(spark, data_dir), traffic_log_parse(spark, data_dir))


def daily_scoring_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily request volume, mean churn probability and churn-prediction share of live traffic."""
    return reports.daily_scoring_summary(traffic_log_parse(spark, data_dir))
