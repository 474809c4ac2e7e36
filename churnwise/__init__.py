"""Subscriber-retention analytics on Spark.

Turns raw membership, payment and listening tables into point-in-time user
features, validates them, reports churn by cohort, segments users (RFM,
principal components, k-means, DBSCAN), trains and evaluates a churn model,
scores users in batch or as a stream, and checks live scoring inputs for drift.

Every operator is a function of DataFrames that returns a lazy DataFrame, so
Catalyst sees each job as one plan; ``churnwise.plans`` holds the jobs that read
the tables from a folder and compose the operators.
"""

from datetime import date

SNAPSHOT_DATE = date(2017, 2, 28)
"""Default point-in-time cutoff: facts dated after it are hidden from features."""

__all__ = ["SNAPSHOT_DATE"]
