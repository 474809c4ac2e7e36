"""Membership and data-quality jobs against SQL, and against hand-worked rows made up for the test."""

from __future__ import annotations

from datetime import date, datetime, timezone

import pytest

from churnwise.operators import memberships as ops
from churnwise.operators.monitoring import live_model_performance, training_serving_skew
from churnwise.operators.quarantine import fault_counts, judged_rows
from churnwise.plans import memberships, quality
from churnwise.sources.ingest import read_raw
from tests.conftest import  folder
PAYMENTS = "msno string, transaction_date long, membership_expire_date long, is_cancel long, payment_plan_days long, actual_amount_paid long"


def test_periods_break_after_thirty_days(spark):
    rows = [
        ("a", 20170101, 20170110, 0, 7, 5),
        ("a", 20170209, 20170215, 0, 7, None),  # thirty days after expiry: goes on
        ("a", 20170318, 20170401, 0, 7, 2),  # thirty-one days: a new membership
        ("b", 20170101, 20161231, 0, 7, 5),  # expires before it begins
        ("c", 19700101, 20170301, 0, 7, 5),
    ]
    got = ops.membership_periods(spark.createDataFrame(rows, PAYMENTS)).orderBy("start_date").collect()
    assert [tuple(r) for r in got] == [
        ("a", 1, date(2017, 1, 1), date(2017, 2, 15), 2, 5, True),
        ("a", 2, date(2017, 3, 18), date(2017, 4, 1), 1, 2, False),
    ]


def test_copies_and_faults(spark):
    rows = [("a", 1), ("a", 1), ("a", 0), ("b", 1), ("b", 1), ("c", None)]
    judged = judged_rows(spark.createDataFrame(rows, "msno string, is_churn long"), "churn_labels")
    assert sorted((r["msno"], r["is_churn"]) for r in judged.collect() if r["is_churn"] is not None) == sorted(rows[:5])
    assert {r["reason"]: r["rows"] for r in fault_counts(judged).collect()} == {
        "conflicting_rows": 3, "repeated_row": 2, "clean": 1, "missing_value": 1
    }


def test_live_performance(spark):
    at = datetime(2017, 4, 1, 12, tzinfo=timezone.utc)
    log = [("x", at, 0.9), ("y", at, 0.9), ("z", at, 0.1), ("x", at, 0.2), ("?", at, 0.5), ("x", None, 0.5)]
    spine = spark.createDataFrame([("x", 1), ("y", 0), ("z", 0)], "msno string, is_churn long")
    row = live_model_performance(spark.createDataFrame(log, "msno string, event_time timestamp, prediction_prob double"), spine).first()
    assert (row["day"], row["predictions"], row["churners"]) == (date(2017, 4, 1), 4, 2)
    assert row["auc"] == pytest.approx(2.5 / 4) and row["precision"] == 0.5 and row["recall"] == 0.5
    assert row["brier"] == pytest.approx((0.01 + 0.81 + 0.01 + 0.64) / 4)


def test_schemas_and_skew(spark, data_root):
    d = folder(data_root, "sf0.001")
    schemas = quality.check_table_schemas(spark, d).collect()
    assert len(schemas) == 35 and all(r["valid"] for r in schemas)
    master = quality.gold(spark, d)
    skew = {r["column_name"]: r for r in training_serving_skew(master, master).collect()}
    assert len(skew) == 15 and all(r["mismatched"] == 0 for r in skew.values())
    assert quality.training_serving_skew(spark, d).count() == 15


def test_ingest_stops_at_wrong_types(spark, tmp_path):
    path = str(tmp_path / "churn_labels.parquet")
    spark.createDataFrame([(1, "0")], "msno int, is_churn string").write.parquet(path)
    with pytest.raises(ValueError, match="msno: int.*is_churn: string"):
        read_raw(spark, path, "churn_labels")


def test_next_cohort_and_backtest(spark, data_root):
    d = folder(data_root, "sf0.01")
    scored = memberships.score_next_cohort(spark, d)
    assert scored.columns == ["msno", "membership_expire_date", "churn_probability", "prediction", "model_version"]
    assert scored.count() == scored.select("msno").distinct().count() > 0
    row = memberships.backtest_churn_model(spark, d).first()
    assert 0 <= row["auc"] <= 1 and row["train_rows"] == memberships.derive_churn_labels(spark, d).count()
