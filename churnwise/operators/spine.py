"""The label spine: one row per labelled-table user, the population of every per-user job."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NO_LABEL = -1
"""Label of a user whose labels are missing, conflicting or outside {0, 1}."""


def label_spine(churn_labels: DataFrame) -> DataFrame:
    """One row per distinct ``msno`` with a single usable ``is_churn`` (0 or 1), else -1.

    A user's label is kept only when all of its non-null values agree and are 0
    or 1, so repeated rows change nothing. The aggregation combines map-side, so
    a user with many rows costs one partial row per task, not a hot partition.
    """
    agg = churn_labels.groupBy("msno").agg(
        F.count("is_churn").alias("_n"),
        F.min("is_churn").alias("_lo"),
        F.max("is_churn").alias("_hi"),
    )
    usable = (F.col("_n") > 0) & (F.col("_lo") == F.col("_hi")) & F.col("_lo").isin(0, 1)
    return agg.select(
        "msno",
        F.when(usable, F.col("_lo")).otherwise(F.lit(NO_LABEL)).cast("long").alias("is_churn"),
    )


def labelled(df: DataFrame) -> DataFrame:
    """Spine rows with a usable label (0 or 1)."""
    return df.where(F.col("is_churn").isin(0, 1))
