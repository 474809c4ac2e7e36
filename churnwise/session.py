"""Session settings the jobs rely on: a shared checkpoint folder and an output root."""

from __future__ import annotations

import posixpath
import tempfile

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

OUTPUT_CONF = "spark.churnwise.output.dir"


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's reliable checkpoint folder.

    Uses the folder already set on the SparkContext, else ``spark.checkpoint.dir``.
    On a cluster the folder must be shared storage that every executor can reach,
    so it is never chosen here; only a ``local[...]`` session without a setting
    gets a fresh temporary folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir")
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running this job")
        # A single-machine session has no other executors: a private temporary folder is shared enough.
        configured = tempfile.mkdtemp(prefix="churnwise-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def output_root(spark: SparkSession) -> str:
    """Folder under which jobs write their tables and models.

    ``spark.churnwise.output.dir`` when set, else a ``churnwise`` folder beside the
    checkpoint data, so written tables land on the same shared storage.
    """
    explicit = spark.conf.get(OUTPUT_CONF, None)
    if explicit:
        return explicit.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get(
        "spark.checkpoint.dir"
    )
    if configured:
        return posixpath.join(configured.rstrip("/"), "churnwise")
    return posixpath.join(posixpath.dirname(checkpoint_dir(spark).rstrip("/")), "churnwise")


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the reliable checkpoint folder and cut its lineage.

    Used where a plan contains a nondeterministic step (range-partition sampling,
    row ids) whose result must be read more than once, and to keep iterative
    jobs' plans short. The data survives executor loss.
    """
    checkpoint_dir(df.sparkSession)
    # Persist first: otherwise the checkpoint write recomputes the whole plan after the eager count.
    staged = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return staged.checkpoint(eager=True)
    finally:
        staged.unpersist()
