"""Folds, class balance, the churn pipeline, AUC, persistence, request validation and scoring."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F
from churnwise.operators.scoring import request_model_inputs, score, validate_requests
from churnwise.plans.inputs import gold

from tests.conftest import folder


def test_validation_gate_blocks_training(spark, data_root):
    from churnwise.operators.validation import ValidationError, require_valid

    bad = gold(spark, folder(data_root, "sf0.001")).withColumn("avg_plan_days", F.lit(999.0))
    with pytest.raises(ValidationError):
        require_valid(bad)


# GOOD has the required fields and a user key; it and its variations are made up for the test.
GOOD = {
    "msno": "k7", "active_days": 61, "avg_plan_days": 29.5, "promo_transaction_count": 1, "total_cancel_count": 2,
    "total_payment": 1341, "total_secs_played": 80250.25, "total_songs_100_percent": 290, "total_songs_played": 377,
    "total_transactions": 9, "total_unique_songs": 208,
}


def requests_frame(spark, bodies):
    rows = [(i, f"2017-03-0{1 + i % 9} 00:00:00", b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, "request_id bigint, received_at string, body string").withColumn(
        "received_at", F.col("received_at").cast("timestamp")
    )


def test_request_validation_rules(spark):
    missing = dict(GOOD)
    del missing["active_days"]
    bodies = [
        json.dumps(GOOD),
        json.dumps({**GOOD, "total_transactions": " 12 ", "city": "4", "extra": 1, "active_days_first_half": 3}),
        json.dumps({**GOOD, "total_transactions": 2.5}),
        json.dumps({**GOOD, "total_payment": None}),
        json.dumps({**GOOD, "bd": "abc"}),
        json.dumps(missing),
        str(GOOD),
        json.dumps(GOOD)[:40],
        "[1, 2]",
        json.dumps({**GOOD, "total_transactions": 7.0, "total_payment": "1e3"}),
        json.dumps(GOOD) + " trailing",
        json.dumps({**GOOD, "total_secs_played": "NaN"}),
    ]
    got = {r.request_id: r for r in validate_requests(requests_frame(spark, bodies)).collect()}
    reasons = [got[i].reject_reason for i in range(len(bodies))]
    assert reasons == [
        None, None, "bad_value", "bad_value", "bad_value", "missing_field", "malformed", "malformed", "malformed", None,
        "malformed", "bad_value",
    ]
    first = got[0]
    assert (first.city, first.bd, first.gender, first.registered_via, first.days_since_last_transaction) == (1, 28, "unknown", 7, -1)
    assert got[1].total_transactions == 12 and got[1].city == 4
    assert got[9].total_transactions == 7 and got[9].total_payment == 1000.0
    assert got[2].msno is None and not got[2].accepted


def test_redelivered_request_counts_once(spark):
    df = requests_frame(spark, [json.dumps(GOOD)]).unionByName(requests_frame(spark, [json.dumps(GOOD)]))
    assert validate_requests(df).count() == 1


def test_request_inputs_fill_absent_history(spark):
    df = validate_requests(requests_frame(spark, [json.dumps(GOOD)]))
    row = request_model_inputs(df).first()
    assert row.auto_renew_count == 0 and row.registration_age_days is None and row.has_log_history == 0
