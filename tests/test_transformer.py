"""The feature transformer, imputation medians and the master-table contract."""

from __future__ import annotations

import pytest
from churnwise.operators.validation import ValidationError, require_valid, validation_failures
from churnwise.plans import features as P

from tests.conftest import assert_same_rows, duck, folder


@pytest.mark.parametrize("where", ["sf0.01", "odd"])
def test_enrich_and_medians_match_sql(spark, data_root, where):
    d = folder(data_root, where)
    assert_same_rows(P.enrich_master(spark, d).toPandas(), duck(P.ENRICHED_MASTER_SQL, d), "msno")
    assert_same_rows(P.fit_imputation_medians(spark, d).toPandas(), duck(P.IMPUTATION_MEDIANS_SQL, d), "bd_median")


def test_validation_lists_every_failure(spark):
    df = spark.createDataFrame(
        [("a", 0, -1.0, 0, 5.0, 0, 0, 0, 10.0), (None, 3, 1.0, -2, 1.0, 1, 1, 1, 500.0), ("c", None, None, 1, 1.0, 1, 1, 1, 10.0)],
        "msno string, is_churn bigint, total_payment double, total_transactions bigint, total_secs_played double, active_days bigint, recent_30_active_days bigint, previous_30_active_days bigint, avg_plan_days double",
    )
    got = {(r.msno, r.column_name, r.check_name, r.value) for r in validation_failures(df).collect()}
    assert got == {
        ("a", "total_payment", "non_negative", "-1.0"),
        (None, "msno", "not_null", None),
        (None, "is_churn", "in_set", "3"),
        (None, "total_transactions", "non_negative", "-2"),
        (None, "avg_plan_days", "in_range", "500.0"),
        ("c", "is_churn", "in_set", None),
        ("c", "total_payment", "non_negative", None),
    }
    with pytest.raises(ValidationError):
        require_valid(df)


def test_missing_column_is_reported(spark):
    df = spark.createDataFrame([("a", 0)], "msno string, is_churn bigint")
    got = validation_failures(df).where("check_name = 'column_present'").collect()
    assert {r.column_name for r in got} >= {"total_payment", "avg_plan_days"} and all(r.msno is None for r in got)


@pytest.mark.parametrize("where", ["sf0.01", "odd"])
def test_validation_matches_sql(spark, data_root, where):
    d = folder(data_root, where)
    assert_same_rows(P.validate_master_table(spark, d).toPandas(), duck(P.VALIDATION_FAILURES_SQL, d), ["msno", "column_name"])
