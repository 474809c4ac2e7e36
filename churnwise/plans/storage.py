"""Fact tables laid out for repeated feature runs, and the master table of any day built from them."""

from __future__ import annotations

import posixpath
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise import SNAPSHOT_DATE
from churnwise.operators.features import master_table
from churnwise.plans.features import _digest
from churnwise.plans.inputs import spine
from churnwise.session import output_root
from churnwise.sources.facts import BUCKETS, FACT_DATES, facts_between, open_facts, write_facts
from churnwise.sources.tables import read_table


def _facts_root(spark: SparkSession, data_dir: str) -> str:
    return posixpath.join(output_root(spark), "facts", _digest(data_dir))


def store_fact_tables(spark: SparkSession, data_dir: str, buckets: int = BUCKETS) -> DataFrame:
    """Writes payments and listening logs by month and user bucket; ``table_name, month, rows`` of what was stored.

    ``month`` is a ``yyyyMM`` number, NULL for rows without a date.
    """
    root = _facts_root(spark, data_dir)
    written = [
        write_facts(read_table(spark, data_dir, name), root, name, buckets)
        .groupBy(F.lit(name).alias("table_name"), "month")
        .agg(F.count(F.lit(1)).alias("rows"))
        for name in FACT_DATES
    ]
    return reduce(DataFrame.unionByName, written)


def master_from_stored_facts(spark: SparkSession, data_dir: str, cutoff: date = SNAPSHOT_DATE, buckets: int = BUCKETS) -> DataFrame:
    """The master table as of ``cutoff``, from the tables that :func:`store_fact_tables` wrote.

    Opens no month after ``cutoff`` and sums each user's facts without a shuffle.
    """
    root = _facts_root(spark, data_dir)
    payments, logs = (facts_between(open_facts(spark, root, name, buckets), name, None, cutoff) for name in FACT_DATES)
    return master_table(spine(spark, data_dir), read_table(spark, data_dir, "members"), payments, logs, cutoff)


STORE_FACT_TABLES_SQL = """
SELECT 'payments' AS table_name, CAST(floor(transaction_date / 100) AS INTEGER) AS month, count(*) AS rows
FROM payments GROUP BY ALL
UNION ALL
SELECT 'user_logs', CAST(floor(date / 100) AS INTEGER), count(*) FROM user_logs GROUP BY ALL"""
"""DuckDB reference for :func:`store_fact_tables`."""
