"""Snapshots of users at month ends: stored monthly sums, and the training panel built from them."""

from __future__ import annotations

import posixpath
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise import SNAPSHOT_DATE
from churnwise.operators import memberships as ops
from churnwise.operators import monthly
from churnwise.operators.spine import labelled
from churnwise.plans.features import _digest
from churnwise.plans.inputs import spine
from churnwise.session import output_root
from churnwise.sources.tables import read_table
from churnwise.streaming.sources import is_directory

PANEL_SNAPSHOTS = (date(2016, 11, 30), date(2016, 12, 31), date(2017, 1, 31), SNAPSHOT_DATE)
"""Month ends whose users train the churn model together; the last one has supplied labels."""

_FACTS = {
    "payments": ("transaction_date", monthly.PAYMENT_SUMS),
    "user_logs": ("date", monthly.LISTENING_SUMS),
}
PANEL_COLUMNS = (
    "snapshot_date",
    "msno",
    "is_churn",
    "total_transactions",
    "total_payment",
    "avg_plan_days",
    "total_cancel_count",
    "promo_transaction_count",
    "days_since_last_transaction",
    "total_secs_played",
    "total_unique_songs",
    "total_songs_played",
    "total_songs_100_percent",
    "active_days",
    "recent_30_active_days",
    "previous_30_active_days",
)


def _in_months(facts: DataFrame, column: str, months: list[int]) -> DataFrame:
    """The facts of some months; the plain range on the raw date prunes the scan."""
    low, high = min(months), max(months)
    wide = F.col(column).between((low - 1) // 12 * 10000 + (low - 1) % 12 * 100, high // 12 * 10000 + (high % 12 + 1) * 100 + 99)
    return facts.where(wide & monthly.month_number(F.col(column)).isin(months))


def stored_sums(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The monthly sums of a fact table, kept by month under the output root.

    Only months that are new, or whose number of rows has changed since (late arrivals), are computed; finding
    them reads nothing but the date column.
    """
    column, sums = _FACTS[name]
    path = posixpath.join(output_root(spark), "monthly", _digest(data_dir), name)
    facts = read_table(spark, data_dir, name)
    found = facts.where(F.col(column).isNotNull()).groupBy(monthly.month_number(F.col(column)).alias("month"))
    rows = {r["month"]: r["rows"] for r in found.agg(F.count(F.lit(1)).alias("rows")).collect()}
    known = {}
    if is_directory(spark, path):
        stored = spark.read.parquet(path).groupBy("month").agg(F.sum("rows").alias("rows"))
        known = {r["month"]: r["rows"] for r in stored.collect()}
    changed = [month for month, n in rows.items() if known.get(month) != n]
    if changed or not known:
        new = _in_months(facts, column, changed) if changed else facts.limit(0)
        writer = monthly.monthly_sums(new, column, sums).repartition("month").write.partitionBy("month")
        writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(path)
    return spark.read.parquet(path)


def features_as_of(spark: SparkSession, data_dir: str, users: DataFrame, snapshot: date) -> DataFrame:
    """The master table of ``users`` (``msno, is_churn``) as it stood on ``snapshot``, the last day of a month."""
    sums = [stored_sums(spark, data_dir, name) for name in _FACTS]
    members, logs = (read_table(spark, data_dir, name) for name in ("members", "user_logs"))
    return monthly.features_as_of(users, members, *sums, logs, snapshot)


def build_training_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users of four month ends with the features and labels of each, written as one table for training.

    Labels come from the payments of the following month, but for the last snapshot, whose labels are supplied.
    """
    payments = read_table(spark, data_dir, "payments")
    path = posixpath.join(output_root(spark), "panel", _digest(data_dir))
    panel = None
    for snapshot in PANEL_SNAPSHOTS:
        users = labelled(spine(spark, data_dir))
        if snapshot != SNAPSHOT_DATE:
            users = ops.derive_churn_labels(payments, snapshot, *ops.following_month(snapshot))
        rows = features_as_of(spark, data_dir, users.select("msno", "is_churn"), snapshot)
        rows = rows.select(F.lit(snapshot).alias("snapshot_date"), "*")
        panel = rows if panel is None else panel.unionByName(rows)
    panel.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).select(*PANEL_COLUMNS)
