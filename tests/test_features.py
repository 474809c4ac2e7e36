"""Point-in-time features: a hand-worked table, edge rows and the SQL reference on the given tables."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql import functions as F

from churnwise.operators.features import MASTER_COLUMNS, master_table
from churnwise.operators.spine import label_spine
from churnwise.plans import features as P
from churnwise.sources.tables import RAW_SCHEMAS

from tests.conftest import assert_same_rows, duck, folder


def frames(spark, labels, members, payments, logs):
    return (
        spark.createDataFrame(labels, RAW_SCHEMAS["churn_labels"]),
        spark.createDataFrame(members, RAW_SCHEMAS["members"]),
        spark.createDataFrame(payments, RAW_SCHEMAS["payments"]),
        spark.createDataFrame(logs, RAW_SCHEMAS["user_logs"]),
    )


def hand_worked(spark):
    labels = [("a", 0), ("b", 1), ("c", 0)]
    members = [
        ("a", 5, 25, "Male", 7, 20160229),
        ("b", 1, -7000, None, 9, 20170315),
        ("z", 4, 40, "female", 3, 20150101),
    ]
    payments = [
        ("a", 41, 30, 149, 149, 1, 20170101, 20170131, 0),
        ("a", 41, 30, 149, 0, 1, 20170228, 20170330, 1),
        ("a", 41, 30, 149, 149, 1, 20170301, 20170401, 0),
        ("b", 38, 7, 35, 35, 0, 20170110, 20170117, 0),
    ]
    secs = {20170301: 50.0, 20170228: 100000.0, 20170130: -5.0, 20170129: 600.0, 20161231: 400.0, 20161230: 1000.0}
    logs = [("a", d, 1, 1, 1, 1, 6, 8, s) for d, s in secs.items()]
    spine, m, p, l = frames(spark, labels, members, payments, logs)
    return master_table(label_spine(spine), m, p, l, date(2017, 2, 28))


def test_hand_worked_master(spark):
    rows = {r["msno"]: r for r in hand_worked(spark).collect()}
    assert set(rows) == {"a", "b", "c"}
    a, b, c = rows["a"], rows["b"], rows["c"]
    assert (a.city, a.registered_via, a.registration_age_days) == (5, 7, 365.0)
    assert (b.city, b.registered_via, b.registration_age_days) == (1, 9, 0.0)
    assert (c.city, c.registered_via, c.registration_age_days, c.bd) == (-1, -1, 0.0, None)
    assert (a.total_transactions, a.total_payment, a.avg_plan_days) == (2, 149.0, 30.0)
    assert (a.total_cancel_count, a.promo_transaction_count, a.auto_renew_count) == (1, 1, 2)
    assert (a.days_since_last_transaction, a.days_until_membership_expire) == (0, 30.0)
    assert (b.days_since_last_transaction, b.days_until_membership_expire) == (49, -42.0)
    assert (c.days_since_last_transaction, c.days_until_membership_expire) == (-1, 0.0)
    assert a.avg_payment_value == pytest.approx(74.5, rel=1e-6)
    assert (a.cancel_rate, a.promo_ratio, a.auto_renew_ratio) == pytest.approx((0.5, 0.5, 1.0), rel=1e-5)
    assert (a.total_secs_played, a.active_days) == (88400.0, 5)
    assert (a.total_songs_played, a.total_unique_songs, a.total_songs_100_percent) == (50, 40, 30)
    assert (a.avg_secs_played_daily, a.avg_unique_songs_daily) == pytest.approx((17680.0, 8.0), rel=1e-6)
    assert (a.completion_rate, a.uniqueness_rate) == pytest.approx((0.6, 0.8), rel=1e-6)
    assert (a.recent_30_secs, a.recent_30_active_days, a.previous_30_secs, a.previous_30_active_days) == (86400.0, 2, 1000.0, 2)
    assert a.recent_activity_ratio == pytest.approx(1.0, rel=1e-5)
    assert a.recent_listening_ratio == 30.0
    assert (a.has_transaction_history, a.has_log_history) == (1, 1)
    assert (b.has_transaction_history, b.has_log_history) == (1, 0)
    assert (c.total_transactions, c.total_payment, c.active_days, c.cancel_rate) == (0, 0.0, 0, 0.0)


def test_master_shape(spark):
    m = hand_worked(spark)
    assert tuple(m.columns) == MASTER_COLUMNS and len(MASTER_COLUMNS) == 39


def test_edge_rows(spark):
    labels = [("u", 1), ("u", 1), ("v", 0), ("v", 1), ("w", None), ("x", 3), ("y", 0)]
    members = [("u", 1, 30, "male", 3, 20160101), ("u", 2, 31, "male", 3, 20150101), ("u", None, 1, None, 3, None)]
    payments = [
        ("u", None, 30, 100, 0, 1, 20170101, 20170230, 1),  # NULL method does not count; impossible expiry
        ("u", 41, 30, 100, 100, 0, 0, 20170201, 0),  # date 0 passes the integer cut
        ("u", 41, 30, 100, 100, 0, None, 20170201, 0),  # NULL date is excluded
    ]
    logs = [
        ("u", 20170227, 1, None, 1, 1, 1, 3, 100.0),  # NULL bucket: no songs for this row
        ("u", 20170227, 1, 1, 1, 1, 1, 3, float("nan")),  # two rows on one day both count
        ("u", 20161131, 1, 1, 1, 1, 1, 3, 10.0),  # impossible date before the cutoff: sums yes, active days no
    ]
    spine, m, p, l = frames(spark, labels, members, payments, logs)
    s = {r["msno"]: r["is_churn"] for r in label_spine(spine).collect()}
    assert s == {"u": 1, "v": -1, "w": -1, "x": -1, "y": 0}
    rows = {r["msno"]: r for r in master_table(label_spine(spine), m, p, l).collect()}
    u = rows["u"]
    assert u.city == 2 and u.bd == 31.0  # first member row by registration date
    assert (u.total_transactions, u.total_payment, u.promo_transaction_count, u.total_cancel_count) == (1, 100.0, 1, 1)
    assert u.last_transaction_date == date(2017, 1, 1)
    assert u.last_membership_expire_date == date(2017, 2, 1)
    assert u.total_songs_played == 10 and u.total_unique_songs == 9
    assert u.active_days == 2 and u.total_secs_played == 110.0
    assert u.recent_30_active_days == 2 and u.recent_30_secs == 100.0


@pytest.mark.parametrize("where", ["sf0.001", "odd"])
def test_master_matches_sql(spark, data_root, where):
    from churnwise.plans.inputs import master

    d = folder(data_root, where)
    m = master(spark, d).withColumn("activity_trend_abs", F.col("recent_30_active_days") - F.col("previous_30_active_days"))
    assert_same_rows(m.toPandas(), duck(P.with_master_sql("SELECT * FROM master"), d), "msno")


def test_cutoff_reaches_scan(spark, data_root):
    from churnwise.plans.inputs import master

    plan = master(spark, folder(data_root, "sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert "LessThanOrEqual(transaction_date,20170228)" in plan
    assert "LessThanOrEqual(date,20170228)" in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan


def test_unused_joins_are_pruned(spark, data_root):
    from churnwise.plans.inputs import master

    plan = master(spark, folder(data_root, "sf0.001")).select("msno", "total_transactions")._jdf.queryExecution().executedPlan().toString()
    assert "user_logs" not in plan and "members.parquet" not in plan


def test_late_facts_change_nothing(spark, data_root):
    from churnwise.sources.tables import read_table

    d = folder(data_root, "sf0.001")
    spine = label_spine(read_table(spark, d, "churn_labels"))
    members, payments, logs = (read_table(spark, d, t) for t in ("members", "payments", "user_logs"))
    base = master_table(spine, members, payments, logs)
    late_payments = payments.unionByName(payments.withColumn("transaction_date", F.lit(20170315)))
    late_logs = logs.unionByName(logs.withColumn("date", F.lit(20170310)))
    moved = master_table(spine, members, late_payments, late_logs)
    assert sorted(map(tuple, base.collect())) == sorted(map(tuple, moved.collect()))


def test_build_master_writes_table(spark, data_root, tmp_path):
    out = str(tmp_path / "gold")
    written = P.build_master_features(spark, folder(data_root, "sf0.001"), out)
    assert written.count() == P.label_spine(spark, folder(data_root, "sf0.001")).count()
    assert set(written.columns) == set(MASTER_COLUMNS)


def test_repartitioning_changes_nothing_and_one_row_per_user(spark, data_root):
    from churnwise.sources.tables import read_table

    d = folder(data_root, "odd")
    tables = {t: read_table(spark, d, t) for t in ("churn_labels", "members", "payments", "user_logs")}
    base = master_table(label_spine(tables["churn_labels"]), tables["members"], tables["payments"], tables["user_logs"])
    shuffled = {t: df.repartition(7, F.rand(3)) for t, df in tables.items()}
    moved = master_table(label_spine(shuffled["churn_labels"]), shuffled["members"], shuffled["payments"], shuffled["user_logs"])
    # Double sums may differ in the last bits with the order partial sums are added in.
    a = sorted(map(tuple, base.collect()), key=lambda r: r[0])
    b = sorted(map(tuple, moved.collect()), key=lambda r: r[0])
    assert len(a) == len(b)
    for ra, rb in zip(a, b):
        for x, y in zip(ra, rb):
            assert (x == pytest.approx(y, rel=1e-9)) if isinstance(x, float) and isinstance(y, float) else x == y
    spine_users = tables["churn_labels"].select("msno").distinct().count()
    assert base.count() == spine_users == base.select("msno").distinct().count()
