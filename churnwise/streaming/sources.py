"""Streaming reads of stored tables."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

from churnwise.sources.tables import RAW_SCHEMAS, table_path


def is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def stream_table(spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet table as a file stream with its declared schema.

    A table stored as a folder is watched as a whole; a table stored as a single
    file is watched through its parent folder with a file-name filter.
    """
    path = table_path(data_dir, name)
    reader = spark.readStream.schema(RAW_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", posixpath.basename(path)).parquet(posixpath.dirname(path))
