"""Explicit schemas for the raw subscription tables and helpers to read and write them."""

from __future__ import annotations

import posixpath
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


RAW_SCHEMAS: dict[str, StructType] = {
    "members": _schema(
        ("msno", StringType()),
        ("city", LongType()),
        ("bd", LongType()),
        ("gender", StringType()),
        ("registered_via", LongType()),
        ("registration_init_time", LongType()),
    ),
    "churn_labels": _schema(("msno", StringType()), ("is_churn", LongType())),
    "payments": _schema(
        ("msno", StringType()),
        ("payment_method_id", LongType()),
        ("payment_plan_days", LongType()),
        ("plan_list_price", LongType()),
        ("actual_amount_paid", LongType()),
        ("is_auto_renew", LongType()),
        ("transaction_date", LongType()),
        ("membership_expire_date", LongType()),
        ("is_cancel", LongType()),
    ),
    "user_logs": _schema(
        ("msno", StringType()),
        ("date", LongType()),
        ("num_25", LongType()),
        ("num_50", LongType()),
        ("num_75", LongType()),
        ("num_985", LongType()),
        ("num_100", LongType()),
        ("num_unq", LongType()),
        ("total_secs", DoubleType()),
    ),
    "score_requests": _schema(
        ("request_id", LongType()), ("received_at", TimestampType()), ("body", StringType())
    ),
    "traffic_log": _schema(("line_no", LongType()), ("line", StringType())),
}
"""Column names and types of every input table, in file order."""

RAW_TABLES = ("members", "churn_labels", "payments", "user_logs")
"""The four tables the feature jobs read."""


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` in ``data_dir`` (a Parquet file or folder named ``name.parquet``)."""
    return posixpath.join(data_dir.rstrip("/"), f"{name}.parquet")


def column_types(df: DataFrame, expected: Mapping[str, str]) -> list[tuple[str, str, str | None]]:
    """(column, expected type, found type or None) of each required column; names ignore case and outer blanks."""
    found = {f.name.strip().lower(): f.dataType.simpleString() for f in df.schema.fields}
    return [(column, dtype, found.get(column)) for column, dtype in expected.items()]


def require_types(df: DataFrame, schema: StructType, source: str) -> None:
    """Raises with every column of ``df`` that is missing or not of its declared type."""
    checks = column_types(df, {f.name: f.dataType.simpleString() for f in schema.fields})
    wrong = [f"{column}: {found or 'missing'} instead of {dtype}" for column, dtype, found in checks if found != dtype]
    if wrong:
        raise ValueError(f"{source}: " + "; ".join(wrong))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan a Parquet table, typed by its declared schema when it has one.

    Casting to the declared types is a no-op for conforming files and keeps the
    scan prunable: Catalyst still pushes filters and projections into Parquet.
    """
    df = spark.read.parquet(table_path(data_dir, name))
    schema = RAW_SCHEMAS.get(name)
    if schema is None:
        return df
    actual = [(f.name, f.dataType) for f in df.schema.fields]
    if actual == [(f.name, f.dataType) for f in schema.fields]:
        return df
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"{table_path(data_dir, name)}: missing columns {missing}")
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def normalize_columns(df: DataFrame) -> DataFrame:
    """Column names lower-cased and stripped of surrounding blanks."""
    return df.toDF(*[c.strip().lower() for c in df.columns])


def read_raw_csv(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """A headered CSV table with an explicit schema (column names matched after normalising).

    The header is read as text first so that names can be lower-cased and trimmed
    before the declared types are applied; unparseable cells become NULL.
    """
    raw = normalize_columns(spark.read.option("header", True).option("mode", "PERMISSIVE").csv(path))
    if schema is None:
        return raw
    present = set(raw.columns)
    missing = [f.name for f in schema.fields if f.name not in present]
    if missing:
        raise ValueError(f"{path}: missing columns {missing}")
    return raw.select(*[F.col(f.name).try_cast(f.dataType).alias(f.name) for f in schema.fields])


def write_table(df: DataFrame, path: str, mode: str = "overwrite", compression: str = "zstd") -> None:
    """Write a table as compressed Parquet (many files, one per task)."""
    df.write.mode(mode).option("compression", compression).parquet(path)


def write_profile(df: DataFrame, path: str) -> None:
    """A small profile table as headered CSV (replacing earlier output)."""
    df.write.mode("overwrite").option("header", True).csv(path)


def read_profile(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """A profile table written by :func:`write_profile`, typed by ``schema``."""
    return spark.read.option("header", True).schema(schema).csv(path)


def write_summary(df: DataFrame, path: str) -> None:
    """A one-row summary as JSON (replacing earlier output)."""
    df.coalesce(1).write.mode("overwrite").json(path)


def read_summary(spark: SparkSession, path: str) -> DataFrame:
    """A summary written by :func:`write_summary`."""
    return spark.read.json(path)
