"""Raw-table ingest: typed copies with normalised names, every row kept."""

from __future__ import annotations

import os

import pytest

from churnwise.plans import features as P
from churnwise.sources.ingest import ingest

from tests.conftest import folder


def test_csv_ingest_keeps_every_row(spark, tmp_path):
    raw = tmp_path / "members.csv"
    # Made-up member rows: mixed-case padded header, a duplicate row, an impossible date and a bad number.
    raw.write_text(
        " MSNO ,City,bd,Gender,registered_via,REGISTRATION_INIT_TIME\n"
        "u1,1,30,male,7,20150101\n"
        "u1,1,30,male,7,20150101\n"
        "u2,,abc,,9,20170230\n"
    )
    out = ingest(spark, {"members": str(raw)}, str(tmp_path / "silver")).collect()
    assert [(r.table_name, r.rows) for r in out] == [("members", 3)]
    rows = spark.read.parquet(str(tmp_path / "silver" / "members")).orderBy("msno", "bd").collect()
    assert rows[0].msno == "u1" and rows[2].bd is None and rows[2].registration_init_time == 20170230


def test_parquet_ingest_counts(spark, data_root, tmp_path):
    d = folder(data_root, "odd")
    out = {r.table_name: r.rows for r in P.ingest_raw_tables(spark, d, str(tmp_path / "silver")).collect()}
    for name, rows in out.items():
        assert rows == spark.read.parquet(os.path.join(d, f"{name}.parquet")).count()
    again = {r.table_name: r.rows for r in P.ingest_raw_tables(spark, d, str(tmp_path / "silver")).collect()}
    assert again == out


def test_ingest_stops_at_failing_table(spark, tmp_path):
    with pytest.raises(Exception):
        ingest(spark, {"members": str(tmp_path / "absent.csv"), "payments": str(tmp_path / "other.csv")}, str(tmp_path / "out"))
    assert not os.path.exists(tmp_path / "out" / "payments")


def test_profile_and_summary_round_trip(spark, tmp_path):
    from churnwise.sources.tables import read_profile, read_summary, write_profile, write_summary

    prof = spark.createDataFrame([("Champions", 3, 0.5), ("Lost / Hibernating", 2, None)], "rfm_segment string, user_count bigint, churn_rate double")
    write_profile(prof, str(tmp_path / "p"))
    back = read_profile(spark, str(tmp_path / "p"), "rfm_segment string, user_count bigint, churn_rate double")
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, prof.collect()), key=str)
    summary = spark.createDataFrame([(10, ["a", "b"])], "users bigint, features array<string>")
    write_summary(summary, str(tmp_path / "s"))
    row = read_summary(spark, str(tmp_path / "s")).first()
    assert row.users == 10 and row.features == ["a", "b"]


def test_traffic_log_append_and_read(spark, tmp_path):
    from pyspark.sql import functions as F

    from churnwise.operators.scoring import REQUEST_FIELDS
    from churnwise.sources.traffic import append_traffic_log, parse_traffic_log, read_traffic_log

    values = {"msno": "m", "gender": "male"}
    cols = [F.lit(values.get(n, 1)).cast(t).alias(n) for n, t, _ in REQUEST_FIELDS]
    scored = spark.range(3).select(F.struct(*cols).alias("_request"), (F.col("id") / 4).alias("_p_raw"))
    path = str(tmp_path / "log")
    append_traffic_log(scored, path)
    append_traffic_log(scored, path)
    parsed = parse_traffic_log(read_traffic_log(spark, path)).collect()
    assert len(parsed) == 6 and len({r.line_no for r in parsed}) == 6
    assert sorted(r.prediction_prob for r in parsed) == [0.0, 0.0, 0.25, 0.25, 0.5, 0.5]
