"""Distributed global rank, running totals and quantile scores against brute force."""

from __future__ import annotations

import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from churnwise.operators import ordering
from churnwise.operators.ordering import global_rank, quantile_bin, running_totals
from churnwise.operators.rfm import RFM_RULES, segment_name


def test_global_rank_with_heavy_ties(spark):
    rnd = random.Random(7)
    rows = [(f"k{i:05d}", float(rnd.choice([0, 0, 0, 1, 2, 3])) if i % 9 else None) for i in range(3000)]
    df = spark.createDataFrame(rows, "msno string, value double").repartition(7)
    got = {r.msno: r.rank for r in global_rank(df, [F.asc_nulls_last("value"), "msno"]).collect()}
    order = sorted(rows, key=lambda t: (t[1] is None, t[1] if t[1] is not None else 0, t[0]))
    assert got == {k: i + 1 for i, (k, _) in enumerate(order)}


def test_grouped_rank_restarts_per_group(spark):
    rows = [(f"k{i}", i % 3, float(i % 5)) for i in range(500)]
    df = spark.createDataFrame(rows, "msno string, g int, value double")
    got = {r.msno: r.rank for r in global_rank(df, ["value", "msno"], groups=["g"]).collect()}
    for g in range(3):
        members = sorted((v, k) for k, gg, v in rows if gg == g)
        assert [got[k] for _, k in members] == list(range(1, len(members) + 1))


def test_running_totals_match_cumsum(spark):
    rnd = random.Random(3)
    rows = [(c, float(v), rnd.randint(0, 3), rnd.randint(0, 2)) for c in ("a", "b") for v in rnd.sample(range(10000), 800)]
    df = spark.createDataFrame(rows, "column_name string, num double, b long, c long").repartition(5)
    got = running_totals(df, "num", ["column_name"], ["b", "c"]).toPandas().sort_values(["column_name", "num"])
    exp = pd.DataFrame(rows, columns=["column_name", "num", "b", "c"]).sort_values(["column_name", "num"])
    exp["cum_b"] = exp.groupby("column_name").b.cumsum()
    exp["cum_c"] = exp.groupby("column_name").c.cumsum()
    exp["next_num"] = exp.groupby("column_name").num.shift(-1)
    assert got.cum_b.tolist() == exp.cum_b.tolist() and got.cum_c.tolist() == exp.cum_c.tolist()
    assert got.next_num.fillna(-1).tolist() == exp.next_num.fillna(-1).tolist()


@pytest.mark.parametrize("n", [1, 2, 3, 7, 10, 11, 99, 250])
def test_quantile_bin_matches_equal_frequency_cut(spark, n):
    df = spark.range(1, n + 1).select(F.col("id").alias("r"))
    got = [r.b for r in df.select(quantile_bin(F.col("r"), F.lit(n), 5).alias("b")).orderBy("r").collect()]
    if n == 1:
        assert got == [3]
        return
    expected = pd.qcut(pd.Series(range(1, n + 1)), 5, labels=False, duplicates="drop") + 1 if n >= 5 else None
    if expected is not None:
        assert got == expected.tolist()
    assert got == sorted(got) and min(got) >= 1 and max(got) <= 5


def test_rfm_rules_cover_every_vector(spark):
    rows = [(r, f, m) for r in range(1, 6) for f in range(1, 6) for m in range(1, 6)] + [(0, 0, 0)]
    df = spark.createDataFrame(rows, "r int, f int, m int")
    names = [x.s for x in df.select(segment_name(F.col("r"), F.col("f"), F.col("m")).alias("s")).collect()]
    assert "Others" not in names and len(names) == 126
    assert {n for n, *_ in RFM_RULES} == set(names)


def test_offsets_of_very_many_groups_are_not_broadcast(spark, monkeypatch):
    rows = [(f"k{i:04d}", i * 7 % 400, i % 11) for i in range(1500)]
    df = spark.createDataFrame(rows, "msno string, g int, value long").repartition(5)
    few = global_rank(df, ["value", "msno"], groups=["g"])
    monkeypatch.setattr(ordering, "MAX_BROADCAST_ROWS", 100)
    many = global_rank(df, ["value", "msno"], groups=["g"])
    assert "ResolvedHint" not in many._jdf.queryExecution().analyzed().toString()
    assert sorted(many.collect()) == sorted(few.collect())
    got = running_totals(df, "value", ["g"], ["value"], tiebreak=["msno"]).groupBy("g").agg(F.max("cum_value").alias("total"))
    assert sorted(got.collect()) == sorted(df.groupBy("g").agg(F.sum("value")).collect())
