"""Streaming jobs over a data folder, each with its own output and checkpoint folders."""

from __future__ import annotations

import hashlib
import posixpath

from pyspark.sql import DataFrame, SparkSession

from churnwise.plans.drift import drift_baseline
from churnwise.plans.models import churn_model
from churnwise.session import output_root
from churnwise.streaming.drift_monitor import run_drift_monitor
from churnwise.streaming.log_ingest import ingest_user_logs
from churnwise.streaming.scoring import run_scoring_stream


STREAM_LAYOUT = 3
"""Version of the stream output layout."""


def stream_dir(spark: SparkSession, data_dir: str, name: str) -> str:
    """Output folder of stream ``name`` reading ``data_dir`` (stable across restarts).

    ``STREAM_LAYOUT`` is part of the path: output written under an older layout is never resumed.
    """
    digest = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]
    return posixpath.join(output_root(spark), "streams", f"v{STREAM_LAYOUT}", digest, name)


def user_logs_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest ``user_logs`` as a file stream into the typed log table; resumes after a stop."""
    out = stream_dir(spark, data_dir, "user_logs")
    return ingest_user_logs(spark, data_dir, posixpath.join(out, "table"), posixpath.join(out, "_checkpoint"))


def score_request_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score scoring requests as they arrive, logging each; returns every request scored so far.

    Progress and results are kept per fitted model (every fit saves an id of its own), so a retrained model
    scores all requests anew.
    """
    model = churn_model(spark, data_dir)
    return run_scoring_stream(spark, data_dir, model, stream_dir(spark, data_dir, posixpath.join("scoring", model.uid)))


def drift_monitor_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-judge drift on the whole traffic log after every micro-batch; returns the latest verdict."""
    return run_drift_monitor(spark, data_dir, drift_baseline(spark, data_dir), stream_dir(spark, data_dir, "drift_monitor"))
