"""Churn reports against their SQL reference, plus edge cases built in the test."""

from __future__ import annotations

import pandas as pd
import pytest

from churnwise.operators import reports as ops
from churnwise.plans import reports as P

from tests.conftest import  folder


def norm(v):
    if v is None or (not isinstance(v, str) and pd.isna(v)):
        return None
    return float(v) if not isinstance(v, str) else v


def master_rows(spark, rows):
    schema = "msno string, is_churn bigint, total_transactions bigint, promo_transaction_count bigint, promo_ratio double, cancel_rate double, auto_renew_ratio double, days_since_last_transaction bigint, has_transaction_history bigint"
    return spark.createDataFrame(rows, schema)


def test_band_edges_and_empty_band(spark):
    df = master_rows(spark, [
        ("a", 1, 10, 1, 0.1, 0.0, 0.0, 3, 1),   # 0.1 is Low
        ("b", 0, 2, 1, 0.5, 0.0, 0.0, 3, 1),    # 0.5 is Medium
        ("c", 0, 2, 1, 0.5, 0.0, 0.0, 3, 1),
        ("d", 1, 0, 0, 0.0, 0.0, 0.0, -1, 0),   # ghost, 0 is Low
        ("e", -1, 1, 1, 1.0, 0.0, 0.0, 3, 1),   # unlabelled users are left out
    ])
    rows = {r.promo_band: r for r in ops.churn_by_promo_band(df).collect()}
    assert rows["Low (<10%)"].user_count == 2 and rows["Low (<10%)"].churn_rate == 1.0
    assert rows["Medium (10%-50%)"].user_count == 2 and rows["Medium (10%-50%)"].churn_rate == 0.0
    assert rows["High (>50%)"].user_count == 0 and rows["High (>50%)"].churn_rate is None


def test_constant_promo_ratio_widens_range(spark):
    df = master_rows(spark, [(f"u{i}", i % 2, 1, 0, 0.0, 0.0, 0.0, 1, 1) for i in range(4)])
    rows = ops.churn_by_promo_width(df).collect()
    # 0 widens to [-0.001, 0.001]; five bins of 0.0004 put it in the middle one.
    assert len(rows) == 1 and rows[0].bin == 3
    assert rows[0].bin_low == pytest.approx(-0.0002) and rows[0].bin_high == pytest.approx(0.0002)


def test_empty_population(spark):
    df = master_rows(spark, [("x", -1, 0, 0, 0.0, 0.0, 0.0, -1, 0)])
    row = ops.overall_churn(df).collect()[0]
    assert row.user_count == 0 and row.churn_rate is None


def test_recency_quintiles_keep_ties_together(spark):
    df = master_rows(spark, [(f"u{i}", i % 2, 1, 0, 0.0, 0.0, 0.0, v, 1) for i, v in enumerate([5, 5, 5, 5, 5, 9, 12, 40, -1])])
    rows = ops.churn_by_recency_quintile(df).collect()
    assert sum(r.user_count for r in rows) == 8
    fives = [r for r in rows if r.bin_low <= 5 <= r.bin_high]
    assert fives[0].bin == 1 and fives[0].user_count == 5


def test_primary_method_ties_and_late_rows(spark):
    from churnwise.sources.tables import RAW_SCHEMAS

    pay = spark.createDataFrame(
        [
            ("a", 41, 30, 1, 1, 1, 20170101, 20170131, 0),
            ("a", 38, 30, 1, 1, 1, 20170102, 20170131, 0),  # tie with 41: the smaller id wins
            ("b", 41, 30, 1, 1, 1, 20170101, 20170131, 0),
            ("b", 39, 30, 1, 1, 1, 20170301, 20170331, 0),  # after the snapshot: ignored
            ("b", 39, 30, 1, 1, 1, 20170302, 20170331, 0),
            ("c", None, 30, 1, 1, 1, 20170101, 20170131, 0),
        ],
        RAW_SCHEMAS["payments"],
    )
    got = {r.msno: r.payment_method_id for r in ops.primary_payment_method(pay).collect()}
    assert got == {"a": 38, "b": 41}


def test_numeric_feature_view_checks_its_feature(spark, data_root):
    d = folder(data_root, "sf0.001")
    with pytest.raises(ValueError):
        P.numeric_feature_view(spark, d, "gender")
    trend = P.numeric_feature_view(spark, d, "activity_trend_abs")
    assert trend.count() == P.overall_churn(spark, d).first().user_count
