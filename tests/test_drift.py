"""Traffic-log parsing and drift statistics against brute-force computations."""

from __future__ import annotations

import json
import math
import random

import numpy as np
import pytest

from churnwise.functions.stats import chi2_sf, chisquare_pvalue, ks_pvalue, two_proportion_pvalue
from churnwise.operators import drift
from churnwise.plans import drift as D
from churnwise.sources.traffic import parse_traffic_log

from tests.conftest import folder


def ecdf_gap_and_w1(a, b):
    a, b = np.sort(a), np.sort(b)
    grid = np.union1d(a, b)
    fa = np.searchsorted(a, grid, side="right") / len(a)
    fb = np.searchsorted(b, grid, side="right") / len(b)
    gaps = np.abs(fa - fb)
    return gaps.max(), float(np.sum(gaps[:-1] * np.diff(grid)))


def test_numeric_and_categorical_statistics(spark):
    rnd = random.Random(5)
    base = [(float(rnd.randint(0, 40)), rnd.choice(["x", "y", "z"])) for _ in range(400)]
    cur = [(float(rnd.randint(10, 60)), rnd.choice(["x", "y", "y", "w"])) for _ in range(150)] + [(None, None)]
    b = spark.createDataFrame(base, "v double, g string")
    c = spark.createDataFrame(cur, "v double, g string")
    num = drift.numeric_drift(b, c, ["v", "g"]).first()
    ks, w1 = ecdf_gap_and_w1([x for x, _ in base], [x for x, _ in cur if x is not None])
    assert num.ks_statistic == pytest.approx(ks) and num.wasserstein == pytest.approx(w1 / np.std([x for x, _ in base]))
    cat = drift.categorical_drift(b, c, ["v", "g"]).first()
    keys = sorted({g for _, g in base} | {g for _, g in cur if g})
    p = np.array([sum(g == k for _, g in base) for k in keys], float)
    q = np.array([sum(g == k for _, g in cur) for k in keys], float)
    p, q = p / p.sum(), q / q.sum()
    m = (p + q) / 2
    js = 0.5 * sum(x * math.log(x / y) for x, y in zip(p, m) if x > 0) + 0.5 * sum(x * math.log(x / y) for x, y in zip(q, m) if x > 0)
    assert cat.categories == 4 and cat.js_distance == pytest.approx(math.sqrt(js))


def test_p_values():
    assert ks_pvalue(0.5, 10, 10) == pytest.approx(0.16782134274394334, rel=1e-9)
    assert ks_pvalue(0.0, 10, 10) == 1.0
    assert chi2_sf(3.841458820694124, 1) == pytest.approx(0.05, rel=1e-9)
    assert chisquare_pvalue([10, 10], [10, 10]) == pytest.approx(1.0)
    assert chisquare_pvalue([5, 0], [0, 5]) == 0.0
    assert two_proportion_pvalue(50, 100, 50, 100) == pytest.approx(1.0)
    assert two_proportion_pvalue(30, 100, 60, 100) < 0.001


def test_table_does_not_drift_from_itself(spark, data_root):
    base = D.drift_baseline(spark, folder(data_root, "sf0.01"))
    report = drift.drift_report(base, base).collect()
    assert report and not any(r.drifted for r in report) and report[0].drift_share == 0.0


def test_empty_log_gives_empty_report(spark, data_root):
    base = D.drift_baseline(spark, folder(data_root, "sf0.001"))
    assert drift.drift_report(base, base.limit(0)).count() == 0


def test_planted_shift_is_found(spark, data_root):
    d = folder(data_root, "sf0.1")
    report = {r.column_name: r for r in D.drift_report(spark, d).collect()}
    assert report["bd"].drifted and report["total_payment"].drifted and report["bd"].dataset_drifted


# Log lines below are made up for the test, including the broken ones.
def test_traffic_log_parse_rules(spark):
    rec = {"msno": "m1", "city": 1, "bd": None, "gender": "male", "registered_via": 7, "total_transactions": "3",
           "total_payment": 10.5, "total_cancel_count": 0, "promo_transaction_count": 0, "avg_plan_days": 30.0,
           "days_since_last_transaction": 4, "total_secs_played": 5.0, "total_unique_songs": 1, "total_songs_played": 2,
           "total_songs_100_percent": 1, "active_days": 1, "active_days_first_half": 0}
    lines = [
        json.dumps({"timestamp": "2017-03-20T10:00:00+00:00", "input": rec, "prediction_prob": 0.7, "prediction_class": 1}),
        json.dumps({"timestamp": "2017-03-20T10:00:00", "input": rec, "prediction_prob": 0.2}),
        json.dumps({"timestamp": "2017-03-20T10:00:00", "prediction_prob": 0.2}),
        json.dumps({"timestamp": "2017-03-20T10:00:00", "input": rec}),
        "",
        json.dumps({"input": rec, "prediction_prob": 0.1})[:30],
    ]
    df = spark.createDataFrame(list(enumerate(lines)), "line_no bigint, line string")
    got = parse_traffic_log(df).orderBy("line_no").collect()
    assert [r.line_no for r in got] == [0, 1]
    assert got[0].event_time == got[1].event_time
    assert got[0].bd is None and got[0].total_transactions == 3 and got[1].prediction_class is None
    assert "active_days_first_half" not in parse_traffic_log(df).columns


def test_traffic_log_parse_matches_python(spark, data_root):
    import pyarrow.parquet as pq

    d = folder(data_root, "odd")
    raw = pq.read_table(f"{d}/traffic_log.parquet").to_pandas()
    kept = set()
    for n, line in zip(raw.line_no, raw.line):
        try:
            obj = json.loads(line)
        except (ValueError, TypeError):
            continue
        if isinstance(obj, dict) and isinstance(obj.get("input"), dict) and "prediction_prob" in obj:
            kept.add(int(n))
    assert {r.line_no for r in D.traffic_log_parse(spark, d).select("line_no").collect()} == kept


def test_small_baseline_categorical_tests(spark):
    base = [("a",)] * 30 + [("b",)] * 50 + [("c",)] * 20
    cur = [("a",)] * 10 + [("b",)] * 5 + [("c",)] * 15 + [("d",)] * 1
    b = spark.createDataFrame(base, "g string")
    c = spark.createDataFrame(cur, "g string")
    row = drift.drift_report(b, c, ["g"]).first()
    assert row.method == "chisquare" and row.score == 0.0 and row.drifted  # 'd' never occurs in the baseline
    c2 = spark.createDataFrame(cur[:-1], "g string")
    row2 = drift.drift_report(b, c2, ["g"]).first()
    expected = chisquare_pvalue([10, 5, 15], [30 * 0.3, 50 * 0.3, 20 * 0.3])
    assert row2.score == pytest.approx(expected, rel=1e-9)
    two = drift.drift_report(spark.createDataFrame([("x",)] * 40 + [("y",)] * 60, "g string"),
                             spark.createDataFrame([("x",)] * 30 + [("y",)] * 20, "g string"), ["g"]).first()
    assert two.method == "z" and two.score == pytest.approx(two_proportion_pvalue(40, 100, 30, 50), rel=1e-9)


def test_daily_scoring_summary_matches_python(spark, data_root):
    import pandas as pd

    d = folder(data_root, "sf0.01")
    got = D.daily_scoring_summary(spark, d).toPandas()
    rows = D.traffic_log_parse(spark, d).toPandas().dropna(subset=["event_time"])
    rows["day"] = pd.to_datetime(rows.event_time).dt.date
    rows["churned"] = (rows.prediction_class == 1).astype(float)
    exp = rows.groupby("day").agg(requests=("line_no", "size"), mean=("prediction_prob", "mean"), share=("churned", "mean")).reset_index()
    assert got.requests.tolist() == exp.requests.tolist() and got.requests.sum() == len(rows)
    assert np.allclose(got.mean_churn_probability, exp["mean"]) and np.allclose(got.churn_share, exp["share"])
