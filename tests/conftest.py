"""Shared fixtures: one local Spark session, the test-data folder and a DuckDB helper."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pandas as pd
import pytest
from pyspark.sql import SparkSession

TABLES = ("members", "churn_labels", "payments", "user_logs", "score_requests", "traffic_log")


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("churnwise-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "4g")
        .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
        .config("spark.churnwise.output.dir", os.path.join(scratch, "output"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def folder(root: str, name: str) -> str:
    return os.path.join(root, name)


def duck(sql: str, data_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _missing(v) -> bool:
    if v is None:
        return True
    try:
        return bool(pd.isna(v))
    except (TypeError, ValueError):
        return False


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, key, rel: float = 1e-9) -> None:
    """Same columns, same row count and equal values after sorting by ``key`` (doubles to ``rel``)."""
    assert list(actual.columns) == list(expected.columns)
    assert len(actual) == len(expected)
    a = actual.sort_values(key, na_position="last").reset_index(drop=True)
    b = expected.sort_values(key, na_position="last").reset_index(drop=True)
    for c in a.columns:
        for i, (x, y) in enumerate(zip(a[c], b[c])):
            if _missing(x) and _missing(y):
                continue
            assert not _missing(x) and not _missing(y), (c, i, x, y)
            if isinstance(x, (bool,)) or isinstance(y, (bool,)):
                assert bool(x) == bool(y), (c, i, x, y)
            elif isinstance(x, (int, float)) and isinstance(y, (int, float)):
                assert math.isclose(float(x), float(y), rel_tol=rel, abs_tol=1e-9), (c, i, x, y)
            elif hasattr(x, "year") or hasattr(y, "year"):
                assert pd.Timestamp(x).date() == pd.Timestamp(y).date(), (c, i, x, y)
            else:
                assert x == y, (c, i, x, y)
