"""Hand-worked odd cases of requests, log lines, drift columns and narrow jobs; all rows are made up."""

from __future__ import annotations

import os
import tempfile
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from churnwise.operators import drift
from churnwise.operators.scoring import validate_requests
from churnwise.operators.validation import ValidationError, require_valid, validation_failures
from churnwise.plans import quality
from churnwise.plans.inputs import gold
from churnwise.sources.tables import RAW_TABLES
from churnwise.sources.traffic import parse_traffic_log
from tests.conftest import folder

NUMBERS = (
    '"total_transactions": 1, "total_payment": 1, "total_cancel_count": 0, "promo_transaction_count": 0, '
    '"avg_plan_days": 30, "total_secs_played": 1, "total_unique_songs": 1, "total_songs_played": 1, '
    '"total_songs_100_percent": 1, "active_days": '
)


def body(active_days: str = "1", more: str = "") -> str:
    return f"{{{NUMBERS}{active_days}{more}}}"


REQUESTS = [
    (body(), None),
    ("\n\t" + body() + "\r\n", None),
    (body('" 12 "'), None),
    (body("5.0"), None),
    (body("1e2"), None),
    (body(more=', "msno": 5'), None),
    (body(more=', "extra": {"a": [1]}'), None),
    (body() + body(), "malformed"),
    (body() + ", " + body(), "malformed"),
    (body() + " x }", "malformed"),
    (body() + "],[{}", "malformed"),
    (body("5.0000001"), "bad_value"),
    (body('"100d"'), "bad_value"),
    (body('"007"'), "bad_value"),
    (body("true"), "bad_value"),
    (body(more=', "gender": {"a": 1}'), "bad_value"),
    (body(more=', "msno": ["a"]'), "bad_value"),
    (body(more=', "gender": false'), "bad_value"),
]


def test_requests_are_judged_strictly(spark):
    rows = [(i, datetime(2017, 3, 1), text) for i, (text, _) in enumerate(REQUESTS)]
    table = spark.createDataFrame(rows, "request_id long, received_at timestamp, body string")
    got = {r["request_id"]: r["reject_reason"] for r in validate_requests(table).collect()}
    assert got == {i: reason for i, (_, reason) in enumerate(REQUESTS)}


def test_log_lines(spark):
    line = '{"timestamp": "%s", "input": %s, "prediction_prob": 0.5}'
    lines = [
        line % ("2025-01-15", "{}"),
        line % ("2025-01-15T10:00:00+02:00", "{}"),
        line % ("2025-01-15T10:00:00", '"{}"'),
        line % ("2025-01-15T10:00:00", "{}") * 2,
    ]
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        parsed = parse_traffic_log(spark.createDataFrame(list(enumerate(lines)), "line_no long, line string"))
        got = {r["line_no"]: r["at"] for r in parsed.select("line_no", F.unix_timestamp("event_time").alias("at")).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    seconds = lambda *when: int(datetime(*when, tzinfo=timezone.utc).timestamp())
    assert got == {0: seconds(2025, 1, 15), 1: seconds(2025, 1, 15, 8)}


@pytest.mark.parametrize("rows", [50, 1100])
def test_drift_report_keeps_columns_without_values(spark, rows):
    baseline = spark.range(rows).select(
        F.col("id").cast("double").alias("bd"), F.col("id").alias("city"), F.lit("a").alias("gender")
    )
    current = baseline.select("bd", F.lit(None).cast("long").alias("city"), F.lit(None).cast("string").alias("gender"))
    got = {r["column_name"]: r for r in drift.drift_report(baseline, current, ["bd", "city", "gender"]).collect()}
    assert set(got) == {"bd", "city", "gender"}
    assert got["city"]["score"] is None and got["gender"]["score"] is None
    assert not any(r["drifted"] for r in got.values()) and got["bd"]["drift_share"] == 0
    assert got["gender"]["method"] == ("chisquare" if rows <= 1000 else "jensen_shannon")
    assert [r["column_name"] for r in drift.numeric_drift(baseline, current, ["bd", "city"]).collect()] == ["bd"]


def test_wrong_column_type_is_reported(spark):
    table = spark.createDataFrame([("a", "1")], "msno string, is_churn string")
    found = {(r["column_name"], r["check_name"]): r["value"] for r in validation_failures(table).collect()}
    assert found["is_churn", "column_type"] == "string" and ("total_payment", "column_present") in found


def test_broken_raw_table_is_reported_whole(spark, data_root, tmp_path):
    src = folder(data_root, "sf0.001")
    for name in RAW_TABLES:
        table = spark.read.parquet(os.path.join(src, f"{name}.parquet"))
        if name == "members":
            table = table.drop("city").withColumnRenamed("bd", " Bd ").withColumn("gender", F.lit(1))
        table.write.parquet(str(tmp_path / f"{name}.parquet"))
    got = quality.check_table_schemas(spark, str(tmp_path)).collect()
    assert len(got) == 35
    assert {(r.column_name, r.found_type) for r in got if not r.valid} == {("city", None), ("gender", "int")}


def test_training_gate_covers_unlabelled_users(spark, data_root):
    master = gold(spark, folder(data_root, "sf0.001")).limit(50)
    unlabelled = master.withColumn("is_churn", F.lit(-1).cast("long"))
    require_valid(unlabelled)
    with pytest.raises(ValidationError, match="avg_plan_days:in_range=50"):
        require_valid(unlabelled.withColumn("avg_plan_days", F.lit(999.0)))
    with pytest.raises(ValidationError, match="is_churn:in_set"):
        require_valid(master.withColumn("is_churn", F.lit(2).cast("long")))
