"""Hourly drift verdicts against the drift report of the log as it stood at each hour's end."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from churnwise.functions.stats import ks_pvalue, ks_significant
from churnwise.operators import drift, drift_history
from churnwise.plans import drift as D
from tests.conftest import folder

COLUMNS = ("bd", "city", "gender", "total_payment")
SCHEMA = "bd long, city long, gender string, total_payment double"


def people(draw, n, shift):
    """Made-up users; ``shift`` moves ages and payments and adds a gender that the baseline lacks."""
    for _ in range(n):
        gender = draw.choice(["male", "female"] + ["other"] * (shift > 20))
        yield (draw.randrange(15, 70) + shift, draw.choice([1, 1, 5]), gender, round(draw.random() * 90, 1) - shift)


@pytest.mark.parametrize("size", [600, 1400])  # a small baseline is judged by other tests than a large one
@pytest.mark.parametrize("cells", [1 << 20, 40])  # many values at a time, or few
def test_every_hour_has_the_verdict_of_its_log(spark, monkeypatch, size, cells):
    monkeypatch.setattr(drift_history, "_CELLS", cells)
    draw, start = random.Random(size), datetime(2017, 3, 1, 5, 30)
    baseline = spark.createDataFrame(list(people(draw, size, 0)), SCHEMA)
    rows = [(start + timedelta(hours=h, minutes=draw.randrange(90)), *r) for h in range(0, 24, 3) for r in people(draw, 25, 2 * h)]
    rows += [(None, *r) for r in people(draw, 20, 60)] + [(start, None, None, None, None)]
    lines = spark.createDataFrame(rows, "event_time timestamp, " + SCHEMA).repartition(3)
    got = drift_history.hourly_verdicts(baseline, lines, COLUMNS).orderBy("hour_start").collect()
    starts = sorted({r[0].replace(minute=0) for r in rows if r[0]})
    assert [r.hour_start for r in got] == starts
    assert len({r.drifted_columns for r in got}) > 1
    for r in got:
        last = r.hour_start == starts[-1]
        if r not in (got[1], got[-2], got[-1]):
            continue
        seen = [x for x in rows if x[0] is None and last or x[0] and x[0] < r.hour_start + timedelta(hours=1)]
        assert (r.new_lines, r.total_lines) == (sum(bool(x[0]) and x[0].replace(minute=0) == r.hour_start for x in rows), len(seen))
        report = drift.drift_report(baseline, spark.createDataFrame([x[1:] for x in seen], SCHEMA), COLUMNS).collect()
        assert r.drifted_columns == sum(x.drifted for x in report)
        assert (r.drift_share, r.dataset_drifted) == (report[0].drift_share, report[0].dataset_drifted)


def test_last_hour_equals_the_report(spark, data_root):
    src = folder(data_root, "sf0.01")
    last = D.drift_history(spark, src).orderBy(F.desc("hour_start")).first()
    report = D.drift_report(spark, src).first()
    assert (last.drift_share, last.dataset_drifted) == (report.drift_share, report.dataset_drifted)
    assert last.total_lines == D.traffic_log_parse(spark, src).count()


def test_log_without_times_has_no_history(spark):
    lines = spark.createDataFrame([(None, 1)], "event_time timestamp, bd long")
    assert drift_history.hourly_verdicts(spark.createDataFrame([(1,)], "bd long"), lines).count() == 0


def test_quick_significance_agrees_with_the_p_value():
    draw = random.Random(1)
    for _ in range(150):
        n, m = draw.randrange(100, 900), draw.randrange(100, 2500)
        d = round(draw.uniform(0.5, 2.2) * (1 / n + 1 / m) ** 0.5 * n * m) / (n * m)
        assert ks_significant(d, n, m, 0.05) == (ks_pvalue(d, n, m) < 0.05)
