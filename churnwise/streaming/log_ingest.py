"""Ingest daily listening logs as a file stream into the typed log table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from churnwise.streaming.sources import stream_table


def ingest_user_logs(
    spark: SparkSession, data_dir: str, table_path: str, checkpoint: str, available_now: bool = True
) -> DataFrame:
    """Append every new ``user_logs`` row to the Parquet table at ``table_path``, exactly once.

    The file sink records committed batches next to the data, and the checkpoint
    records consumed input files, so a restart neither loses nor repeats rows.
    Returns the table as written.
    """
    rows = stream_table(spark, data_dir, "user_logs")
    writer = rows.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    query = writer.start(table_path)
    if available_now:
        query.awaitTermination()
    return spark.read.parquet(table_path)
