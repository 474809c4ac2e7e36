"""Payments and listening logs stored for repeated feature runs: by month, and within a month in buckets by user.

A run up to some date opens only the folders of the months until then. Rows of one user always lie in the bucket of
the same number, so sums per user need no shuffle, however often they are computed.
"""

from __future__ import annotations

import hashlib
import posixpath
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.functions.columns import date_key
from churnwise.sources.tables import RAW_SCHEMAS

FACT_DATES = {"payments": "transaction_date", "user_logs": "date"}
"""The fact tables and the ``yyyyMMdd`` column that dates their rows."""
BUCKETS = 64


def _table_name(path: str) -> str:
    """The catalog's name for the fact table at ``path``."""
    return f"facts_{hashlib.sha1(path.rstrip('/').encode()).hexdigest()[:16]}"


def _month(c: Column) -> Column:
    return F.floor(c / 100).cast("int")


def write_facts(facts: DataFrame, root: str, name: str, buckets: int = BUCKETS) -> DataFrame:
    """Stores fact table ``name`` under ``root`` in place of an earlier version; all rows are kept, undated ones too.

    Rows are dealt by user as the buckets are, so each task writes one file a month.
    """
    path = posixpath.join(root.rstrip("/"), name)
    table = _table_name(path)
    rows = facts.select(*RAW_SCHEMAS[name].names, _month(F.col(FACT_DATES[name])).alias("month"))
    writer = rows.repartition(buckets, "msno").write.mode("overwrite").format("parquet").option("path", path)
    writer.partitionBy("month").bucketBy(buckets, "msno").sortBy("msno").saveAsTable(table)
    return facts.sparkSession.table(table)


def open_facts(spark: SparkSession, root: str, name: str, buckets: int = BUCKETS) -> DataFrame:
    """The fact table that :func:`write_facts` stored under ``root``, also in a session whose catalog is new.

    ``buckets`` must be the number that it was written with.
    """
    path = posixpath.join(root.rstrip("/"), name)
    table = _table_name(path)
    if not spark.catalog.tableExists(table):
        columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in RAW_SCHEMAS[name].fields)
        place = path.replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(
            f"CREATE TABLE {table} ({columns}, month INT) USING parquet PARTITIONED BY (month) "
            f"CLUSTERED BY (msno) SORTED BY (msno) INTO {buckets} BUCKETS LOCATION '{place}'"
        )
        spark.sql(f"ALTER TABLE {table} RECOVER PARTITIONS")
    return spark.table(table)


def facts_between(facts: DataFrame, name: str, first: date | None, last: date) -> DataFrame:
    """Stored facts dated from ``first`` (or ever) to ``last``; folders of other months are not opened."""
    key = F.col(FACT_DATES[name])
    chosen = (F.col("month") <= date_key(last) // 100) & (key <= date_key(last))
    if first is not None:
        chosen &= (F.col("month") >= date_key(first) // 100) & (key >= date_key(first))
    return facts.where(chosen).drop("month")
