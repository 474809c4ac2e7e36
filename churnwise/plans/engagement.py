"""Engagement jobs: active listeners over time, and users' true features behind every logged prediction."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.operators import engagement as ops
from churnwise.plans.drift import traffic_log_parse
from churnwise.plans.features import _clip
from churnwise.plans.memberships import _real
from churnwise.sources.tables import read_table


def listening_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily and monthly active listeners and the hours they played, to see engagement fall before memberships end."""
    return ops.listening_activity(read_table(spark, data_dir, "user_logs"))


def point_in_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The features that each logged prediction should have had: the user's facts up to the (UTC) day before it."""
    zone = F.lit(spark.conf.get("spark.sql.session.timeZone"))
    day = F.to_date(F.to_utc_timestamp("event_time", zone))
    lines = traffic_log_parse(spark, data_dir).where("event_time IS NOT NULL AND msno IS NOT NULL")
    lines = lines.select("line_no", "msno", F.date_sub(day, 1).alias("snapshot_date"))
    payments, logs = (read_table(spark, data_dir, name) for name in ("payments", "user_logs"))
    return ops.point_in_time_features(lines, payments, logs)


LISTENING_ACTIVITY_SQL = f"""
WITH listened AS (
  SELECT msno, {_real('date')} AS day,
         CASE WHEN isnan(total_secs) THEN NULL ELSE {_clip('total_secs', 0.0, 86400.0)} END AS secs
  FROM user_logs),
users AS (SELECT DISTINCT msno, day FROM listened WHERE day IS NOT NULL),
days AS (
  SELECT day, count(DISTINCT msno) AS daily_users, CAST(coalesce(sum(secs), 0) AS DOUBLE) / 3600 AS hours_played
  FROM listened WHERE day IS NOT NULL GROUP BY day)
SELECT d.day, any_value(daily_users) AS daily_users, count(DISTINCT u.msno) AS monthly_users,
       any_value(daily_users) / count(DISTINCT u.msno) AS stickiness, any_value(hours_played) AS hours_played
FROM days d JOIN users u ON u.day BETWEEN d.day - 29 AND d.day GROUP BY d.day"""
"""DuckDB reference for :func:`listening_activity`."""
