"""Active listeners and segment moves against SQL; point-in-time features against the features of each single day."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql import functions as F

from churnwise.operators import engagement as ops
from churnwise.operators import features as feat
from churnwise.plans import engagement, segments
from churnwise.sources.tables import RAW_SCHEMAS, read_table
from tests.conftest import assert_same_rows, duck, folder


@pytest.mark.parametrize("where", ["sf0.01", "odd"])
@pytest.mark.parametrize(
    "module,name,key", [(engagement, "listening_activity", "day"), (segments, "rfm_migration", ["from_segment", "to_segment"])]
)
def test_job_matches_sql(spark, data_root, module, name, key, where):
    d = folder(data_root, where)
    assert_same_rows(getattr(module, name)(spark, d).toPandas(), duck(getattr(module, name.upper() + "_SQL"), d), key)


def test_monthly_users_leave_after_thirty_days(spark):
    listened = [("a", 20170101), ("a", 20170101), ("b", 20170130), ("a", 20170131), ("c", 20170301), ("c", 19700101), (None, 20170301)]
    logs = spark.createDataFrame([(u, d, *[1] * 6, 3600.0) for u, d in listened], RAW_SCHEMAS["user_logs"])
    got = {r["day"]: tuple(r)[1:] for r in ops.listening_activity(logs).collect()}
    assert got == {
        date(2017, 1, 1): (1, 1, 1.0, 2.0),
        date(2017, 1, 30): (1, 2, 0.5, 1.0),
        date(2017, 1, 31): (1, 2, 0.5, 1.0),
        date(2017, 3, 1): (1, 2, 0.5, 2.0),
    }
    assert ops.listening_activity(logs.limit(0)).count() == 0


def test_features_of_each_day(spark, data_root):
    d = folder(data_root, "odd")
    payments, logs = (read_table(spark, d, name) for name in ("payments", "user_logs"))
    users = payments.select("msno").union(logs.select("msno")).where("msno IS NOT NULL").distinct()
    users = users.union(spark.createDataFrame([("nobody",)], "msno string"))
    days = [date(2015, 6, 30), date(2017, 2, 14), date(2017, 3, 31)]
    lines = None
    for day in days:
        asked = users.select(F.xxhash64("msno", F.lit(day)).alias("line_no"), "msno", F.lit(day).alias("snapshot_date"))
        lines = asked if lines is None else lines.union(asked)
    got = ops.point_in_time_features(lines.union(lines.limit(3)), payments, logs).toPandas()
    assert len(got) == lines.count() + 3
    got = got.drop_duplicates()
    for day in days:
        want = feat.transaction_features(users, payments, day).join(feat.listening_features(users, logs, day), "msno")
        mine = got[got["snapshot_date"] == day].drop(columns=["line_no", "snapshot_date"])
        assert_same_rows(mine, want.select(*mine.columns).toPandas(), "msno")


def test_every_usable_log_line_gets_features(spark, data_root):
    d = folder(data_root, "sf0.01")
    lines = engagement.traffic_log_parse(spark, d).where("event_time IS NOT NULL AND msno IS NOT NULL")
    got = engagement.point_in_time_features(spark, d)
    assert sorted(r[0] for r in got.select("line_no").collect()) == sorted(r[0] for r in lines.select("line_no").collect())
