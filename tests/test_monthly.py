"""Features from stored monthly sums against the full scan, also after late rows."""

from __future__ import annotations

import os
from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from churnwise.operators.features import master_table
from churnwise.operators.monthly import month_number, snapshot_month
from churnwise.plans import inputs, monthly
from churnwise.sources.tables import read_table
from tests.conftest import assert_same_rows, folder


def test_every_integer_goes_to_the_first_month_end_that_passes_it(spark):
    ends = [d for y in (2015, 2016, 2017) for d in (f"{y}0131", f"{y}0228" if y != 2016 else "20160229", f"{y}0331", f"{y}1231")]
    keys = [0, 999, 1970010, 19700101, 20170200, 20170229, 20170231, 20160229, 20160230, 20161131, 20161301, 20169999, 20170331]
    rows = spark.createDataFrame([(k,) for k in keys], "k long").select("k", month_number(F.col("k"))).collect()
    for key, month in rows:
        for end in ends:
            snapshot = date(int(end[:4]), int(end[4:6]), int(end[6:]))
            assert (month <= snapshot_month(snapshot)) == (key <= int(end)), (key, end)
    with pytest.raises(ValueError, match="last day"):
        snapshot_month(date(2017, 2, 27))


@pytest.mark.parametrize("where,snapshot", [("odd", date(2017, 2, 28)), ("odd", date(2016, 11, 30)), ("sf0.01", date(2017, 3, 31))])
def test_features_equal_those_of_the_full_scan(spark, data_root, where, snapshot):
    src = folder(data_root, where)
    users = inputs.spine(spark, src)
    full = master_table(users, *[read_table(spark, src, n) for n in ("members", "payments", "user_logs")], snapshot)
    assert_same_rows(monthly.features_as_of(spark, src, users, snapshot).toPandas(), full.toPandas(), "msno")


def test_only_changed_months_are_summed_again(spark, tmp_path):
    row = {"msno": "a", "payment_method_id": 1, "payment_plan_days": 30, "plan_list_price": 9, "actual_amount_paid": 9,
           "is_auto_renew": 1, "transaction_date": 20170105, "membership_expire_date": 20170205, "is_cancel": 0}
    table = str(tmp_path / "payments.parquet")
    os.makedirs(table)

    def deliver(name, *changes):
        pq.write_table(pa.Table.from_pylist([row | c for c in changes]), os.path.join(table, name))
        sums = monthly.stored_sums(spark, str(tmp_path), "payments")
        months = {r["month"]: r["paid"] for r in sums.groupBy("month").agg(F.sum("paid").alias("paid")).collect()}
        return months, {f.split("month=")[1].split("/")[0]: f for f in sums.inputFiles()}

    months, files = deliver("first.parquet", {}, {"transaction_date": 20170230}, {"transaction_date": None})
    assert months == {2017 * 12: 9, 2017 * 12 + 2: 9}
    months, later = deliver("late.parquet", {"transaction_date": 20170131, "actual_amount_paid": 5}, {"transaction_date": 20161201})
    assert months == {2017 * 12 - 1: 9, 2017 * 12: 14, 2017 * 12 + 2: 9}
    same = str(2017 * 12 + 2)
    assert later[same] == files[same] and later[str(2017 * 12)] != files[str(2017 * 12)]


def test_panel_has_the_master_rows_of_the_last_snapshot(spark, data_root):
    src = folder(data_root, "sf0.01")
    panel = monthly.build_training_panel(spark, src)
    assert panel.groupBy("snapshot_date", "msno").count().where("count > 1").isEmpty()
    assert {r[0] for r in panel.select("snapshot_date").distinct().collect()} == set(monthly.PANEL_SNAPSHOTS)
    last = panel.where(F.col("snapshot_date") == F.lit(monthly.PANEL_SNAPSHOTS[-1])).drop("snapshot_date")
    master = inputs.gold(spark, src).where("is_churn IN (0, 1)").select(*last.columns)
    assert_same_rows(last.toPandas(), master.toPandas(), "msno")
