"""Keep judging the whole scoring log for drift as new lines arrive.

Value counts are additive, so they are stored as a binary indexed tree over the batches: the table of
batch number n (from 1) holds the counts of as many batches, n included, as the largest power of two that
divides n. A batch therefore reads a logarithmic number of stored tables, both to build its own and to
total the log so far, and a table never changes once a later batch reads it.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.operators import drift
from churnwise.session import materialize
from churnwise.sources.traffic import parse_traffic_log
from churnwise.streaming.sources import stream_table

_VALUE = ["column_name", "num", "cat"]


def covering_tables(number: int) -> list[int]:
    """The tables that together hold the counts of batches 1 to ``number``, each batch once."""
    found = []
    while number > 0:
        found.append(number)
        number &= number - 1
    return found


def merged_tables(number: int) -> list[int]:
    """The earlier tables whose counts go into table ``number`` beside those of its own batch."""
    start = number & (number - 1)
    return [n for n in covering_tables(number - 1) if n > start]


def _stored(spark: SparkSession, counts_dir: str, numbers: list[int]) -> DataFrame:
    return spark.read.parquet(*[posixpath.join(counts_dir, f"upto={n}") for n in numbers])


def store_counts(spark: SparkSession, counts: DataFrame, number: int, counts_dir: str) -> DataFrame:
    """Store a batch's value counts (``column_name, num, cat, c``) as table ``number``; returns those of all batches so far.

    Repeating a batch writes the same table again.
    """
    if merged := merged_tables(number):
        counts = counts.unionByName(_stored(spark, counts_dir, merged)).groupBy(*_VALUE).agg(F.sum("c").alias("c"))
    counts.write.mode("overwrite").parquet(posixpath.join(counts_dir, f"upto={number}"))
    return _stored(spark, counts_dir, covering_tables(number)).groupBy(*_VALUE).agg(F.sum("c").alias("c"))


def baseline_counts(baseline: DataFrame, columns: list[str]) -> DataFrame:
    """The baseline's value counts (``b``), stored once for all batches."""
    return materialize(drift.value_counts(baseline, baseline.limit(0), columns).select(*_VALUE, "b"))


def monitor_batch(
    spark: SparkSession,
    batch: DataFrame,
    batch_id: int,
    baseline: DataFrame,
    baseline_values: DataFrame,
    columns: list[str],
    out_dir: str,
) -> None:
    """Store this batch's value counts under its id, then judge drift on all lines so far."""
    lines = parse_traffic_log(batch).select(*columns)
    new = drift.value_counts(baseline.limit(0), lines, columns).select(*_VALUE, "c")
    current = store_counts(spark, new, batch_id + 1, posixpath.join(out_dir, "counts"))
    both = baseline_values.withColumn("c", F.lit(0)).unionByName(current.withColumn("b", F.lit(0)))
    merged = materialize(both.groupBy(*_VALUE).agg(F.sum("b").alias("b"), F.sum("c").alias("c")))
    if merged.where("c > 0").isEmpty():
        verdict = spark.createDataFrame([], drift.REPORT_SCHEMA)
    else:
        verdict = drift.drift_verdict(spark, merged, baseline, columns, baseline.count())
    verdict.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").parquet(
        posixpath.join(out_dir, "verdicts", f"batch_id={batch_id}")
    )


def run_drift_monitor(
    spark: SparkSession,
    data_dir: str,
    baseline: DataFrame,
    out_dir: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream ``traffic_log`` and emit a drift verdict after every micro-batch; returns the latest verdict."""
    columns = drift.compared_columns(baseline, parse_traffic_log(spark.createDataFrame([], "line_no bigint, line string")))
    values = baseline_counts(baseline, columns)
    log = stream_table(spark, data_dir, "traffic_log", max_files_per_trigger)
    writer = log.writeStream.option("checkpointLocation", posixpath.join(out_dir, "_checkpoint")).foreachBatch(
        lambda batch, batch_id: monitor_batch(spark, batch, batch_id, baseline, values, columns, out_dir)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 hour")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return latest_verdict(spark, out_dir)


def latest_verdict(spark: SparkSession, out_dir: str) -> DataFrame:
    """The verdict written after the most recent micro-batch."""
    verdicts = spark.read.parquet(posixpath.join(out_dir, "verdicts"))
    last = verdicts.select(F.max("batch_id")).scalar()
    return verdicts.where(F.col("batch_id") == last).select(
        "column_name", "method", "score", "drifted", "drift_share", "dataset_drifted"
    )
