"""Loading the subscription tables of one data folder and the master table built from them."""

from __future__ import annotations

import threading
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from churnwise import SNAPSHOT_DATE
from churnwise.operators.features import master_table
from churnwise.operators.spine import label_spine
from churnwise.session import materialize
from churnwise.sources.tables import RAW_SCHEMAS, read_table

_GOLD: dict[tuple[str, str, date], DataFrame] = {}
_GOLD_LOCK = threading.Lock()


def spine(spark: SparkSession, data_dir: str) -> DataFrame:
    """The label spine of ``data_dir``."""
    return label_spine(read_table(spark, data_dir, "churn_labels"))


def master(spark: SparkSession, data_dir: str, cutoff: date = SNAPSHOT_DATE) -> DataFrame:
    """The master table of ``data_dir`` as one lazy plan (recomputed by every action)."""
    return master_table(
        spine(spark, data_dir),
        read_table(spark, data_dir, "members"),
        read_table(spark, data_dir, "payments"),
        read_table(spark, data_dir, "user_logs"),
        cutoff,
    )


def master_types(spark: SparkSession) -> DataFrame:
    """An empty master table with the columns and types that sound raw tables give it."""
    tables = {name: spark.createDataFrame([], RAW_SCHEMAS[name]) for name in ("churn_labels", "members", "payments", "user_logs")}
    return master_table(label_spine(tables.pop("churn_labels")), *tables.values(), SNAPSHOT_DATE)


def payment_master(spark: SparkSession, data_dir: str, cutoff: date = SNAPSHOT_DATE) -> DataFrame:
    """The master table without listening history, for jobs that use members and payments only.

    One lazy plan that neither needs nor scans the listening logs; their columns hold the values of a user
    without any.
    """
    return master_table(
        spine(spark, data_dir),
        read_table(spark, data_dir, "members"),
        read_table(spark, data_dir, "payments"),
        spark.createDataFrame([], RAW_SCHEMAS["user_logs"]),
        cutoff,
    )


def register_gold(spark: SparkSession, data_dir: str, table: DataFrame, cutoff: date = SNAPSHOT_DATE) -> None:
    """Use ``table`` (a written master table of ``data_dir``) as the application's stored master table."""
    key = (spark.sparkContext.applicationId, data_dir.rstrip("/"), cutoff)
    with _GOLD_LOCK:
        _GOLD[key] = table


def gold(spark: SparkSession, data_dir: str, cutoff: date = SNAPSHOT_DATE) -> DataFrame:
    """The master table, computed once per application and data folder and kept in the checkpoint folder.

    Reports and segmentation read the master several times (population
    statistics, then the rows); reading the stored table keeps the large log
    scan to a single pass for all of them. The raw tables are treated as
    immutable for the life of the application.
    """
    key = (spark.sparkContext.applicationId, data_dir.rstrip("/"), cutoff)
    with _GOLD_LOCK:
        found = _GOLD.get(key)
        if found is None:
            found = materialize(master(spark, data_dir, cutoff))
            _GOLD[key] = found
        return found
