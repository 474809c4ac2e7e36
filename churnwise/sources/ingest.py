"""Bronze to silver: the raw subscription tables copied to typed, compressed Parquet."""

from __future__ import annotations

import posixpath
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from churnwise.sources.tables import RAW_SCHEMAS, RAW_TABLES, normalize_columns, read_raw_csv, require_types, write_table


def read_raw(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Raw table ``name`` at ``path`` (CSV when the path ends in ``.csv``, else Parquet),
    with normalised column names. Parquet columns must have their declared types."""
    schema = RAW_SCHEMAS[name]
    if path.lower().endswith(".csv") or path.lower().endswith(".csv.gz"):
        return read_raw_csv(spark, path, schema)
    df = normalize_columns(spark.read.parquet(path))
    require_types(df, schema, path)
    return df.select(*schema.names)


def ingest(spark: SparkSession, sources: Mapping[str, str], out_dir: str) -> DataFrame:
    """Copy each raw table unchanged (no filtering, dedup or repair) to ``out_dir/<name>`` as zstd Parquet.

    Tables are processed in order and earlier output is replaced; the first table
    that fails to read or write stops the job with its error. Returns
    ``table_name, rows`` with the row count of each written table.
    """
    written = []
    for name, path in sources.items():
        target = posixpath.join(out_dir, name)
        write_table(read_raw(spark, path, name), target)
        written.append((name, spark.read.parquet(target).count()))
    return spark.createDataFrame(written, "table_name string, rows bigint")


def default_sources(data_dir: str) -> dict[str, str]:
    """The four raw tables of a data folder, by name."""
    return {name: posixpath.join(data_dir.rstrip("/"), f"{name}.parquet") for name in RAW_TABLES}
