"""Score requests as they arrive and log each scored request, exactly once per request id."""

from __future__ import annotations

import posixpath

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.operators.scoring import REQUEST_FIELDS, request_model_inputs, score, typed_requests
from churnwise.sources.traffic import traffic_log_lines
from churnwise.streaming.sources import stream_table

REMEMBERED = "30 days"
"""How long after its arrival a request id is remembered, so that a redelivery is recognised."""


def first_deliveries(requests: DataFrame, remembered: str = REMEMBERED) -> DataFrame:
    """The stream without redelivered requests.

    The ids seen are keyed state, which leaves after ``remembered``. Time is that of the batch a request
    arrives in, not the time it was sent, so that a request is never too late to be scored.
    """
    return (
        requests.withColumn("_arrived_at", F.current_timestamp())
        .withWatermark("_arrived_at", remembered)
        .dropDuplicatesWithinWatermark(["request_id"])
        .drop("_arrived_at")
    )


def score_batch(spark: SparkSession, batch: DataFrame, batch_id: int, model: PipelineModel, out_dir: str) -> None:
    """Score one micro-batch of first deliveries and write its results and log lines under ``batch_id``.

    Rewriting a batch's own folders makes a replayed batch idempotent. The log lines come from the stored
    results, so that the batch is computed once.
    """
    fields = [name for name, _, _ in REQUEST_FIELDS]
    # Kept before the accepted ones are picked: the filter would otherwise parse each body once per field.
    valid = typed_requests(batch).withColumn("_request", F.struct(*fields)).persist()
    scored = score(request_model_inputs(valid), model, keep=("request_id", "msno", "_request"))
    results = posixpath.join(out_dir, "results", f"batch_id={batch_id}")
    try:
        scored.write.mode("overwrite").parquet(results)
    finally:
        valid.unpersist()
    stored = spark.read.schema(scored.schema).parquet(results)
    traffic_log_lines(stored).write.mode("overwrite").json(posixpath.join(out_dir, "traffic_log", f"batch_id={batch_id}"))


def run_scoring_stream(
    spark: SparkSession,
    data_dir: str,
    model: PipelineModel,
    out_dir: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream ``score_requests`` through validation and the model; returns all scored requests so far."""
    requests = first_deliveries(stream_table(spark, data_dir, "score_requests", max_files_per_trigger))
    writer = (
        requests.writeStream.option("checkpointLocation", posixpath.join(out_dir, "_checkpoint"))
        .foreachBatch(lambda batch, batch_id: score_batch(spark, batch, batch_id, model, out_dir))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return scored_requests(spark, out_dir)


def scored_requests(spark: SparkSession, out_dir: str) -> DataFrame:
    """All requests scored by the stream, one row per request id."""
    results = spark.read.parquet(posixpath.join(out_dir, "results"))
    return results.select("request_id", "msno", "churn_probability", "prediction", "model_version")
