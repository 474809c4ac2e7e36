"""Stored fact tables: every row kept, months pruned, users summed without a shuffle, same features as the raw tables."""

from __future__ import annotations

from datetime import date

import pytest

from churnwise.operators.features import log_aggregates, transaction_aggregates
from churnwise.plans import storage
from churnwise.plans.inputs import master
from churnwise.sources import facts
from tests.conftest import assert_same_rows, duck, folder

BUCKETS = 4


@pytest.fixture(scope="module")
def stored(spark, data_root):
    d = folder(data_root, "odd")
    return d, storage.store_fact_tables(spark, d, BUCKETS).toPandas()


def test_every_row_is_stored(stored):
    d, counts = stored
    assert_same_rows(counts, duck(storage.STORE_FACT_TABLES_SQL, d), ["table_name", "month"])


def test_sums_need_neither_a_shuffle_nor_later_months(spark, stored):
    root = storage._facts_root(spark, stored[0])
    for name, sums in (("payments", transaction_aggregates), ("user_logs", log_aggregates)):
        rows = facts.facts_between(facts.open_facts(spark, root, name, BUCKETS), name, date(2016, 12, 1), date(2017, 1, 31))
        plan = sums(rows, date(2017, 1, 31))._jdf.queryExecution().executedPlan().toString()
        assert "Exchange" not in plan and "Bucketed: true" in plan
        assert "(month#" in plan.split("PartitionFilters: [")[1].split("]")[0]


def test_same_features_as_from_raw_tables(spark, stored):
    d, _ = stored
    for day in (date(2016, 12, 31), date(2017, 2, 28)):
        found = storage.master_from_stored_facts(spark, d, day, BUCKETS).toPandas()
        assert_same_rows(found, master(spark, d, day).toPandas(), "msno")


def test_tables_outlive_the_catalog(spark, stored):
    d, counts = stored
    root = storage._facts_root(spark, d)
    before = facts.open_facts(spark, root, "payments", BUCKETS).count()
    spark.sql(f"DROP TABLE {facts._table_name(root + '/payments')}")  # the files stay, as after a restart
    assert facts.open_facts(spark, root, "payments", BUCKETS).count() == before
    spark.sql(f"DROP TABLE {facts._table_name(root + '/payments')}")
    assert len(storage.store_fact_tables(spark, d, BUCKETS).collect()) == len(counts)
    assert facts.open_facts(spark, root, "payments", BUCKETS).count() == before
