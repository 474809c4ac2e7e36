"""Helpers shared by the corpus operators: tables on shared storage and text expressions."""

from __future__ import annotations

import posixpath
import string
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.session import checkpoint_dir


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """One Parquet table of a data folder."""
    return spark.read.parquet(posixpath.join(data_dir, f"{table}.parquet"))


def stored(df: DataFrame) -> DataFrame:
    """Writes ``df`` as Parquet to the shared checkpoint folder and reads it back.

    Cuts the lineage, so that later jobs neither repeat the work nor depend on the executors that
    did it. The files go when the application ends.
    """
    return stored_with_path(df)[0]


def stored_with_path(df: DataFrame) -> tuple[DataFrame, str]:
    """As :func:`stored`, with the table's path, by which :func:`discard` can remove it early."""
    spark = df.sparkSession
    path = posixpath.join(checkpoint_dir(spark), f"table-{uuid.uuid4().hex}")
    df.write.parquet(path)
    target, files = _target(spark, path)
    files.deleteOnExit(target)
    return spark.read.schema(df.schema).parquet(path), path


def discard(spark: SparkSession, path: str) -> None:
    """Removes a table that :func:`stored_with_path` wrote and nothing reads any more."""
    target, files = _target(spark, path)
    files.delete(target, True)


def _target(spark: SparkSession, path: str):
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target, target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def whole_text(column: str = "text") -> Column:
    """The text, with null read as the empty text."""
    return F.coalesce(F.col(column), F.lit(""))


def ascii_lower(text: Column) -> Column:
    """Lower-cases A-Z and nothing else; texts without other letters take the faster built-in."""
    plain = F.octet_length(text) == F.length(text)
    return F.when(plain, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )
