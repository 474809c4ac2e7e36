"""Payments and listening per user and month, as partial aggregates that merge into features of any month's end.

A snapshot at a month's end needs all facts up to that day. Their sums per user and month never change once a
month is complete, so they are kept, and the next snapshot reads raw rows only for new months and for the two
30-day windows before it.
"""

from __future__ import annotations

import calendar
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnwise.functions.columns import date_key, sql_clip, sql_date
from churnwise.operators.features import MAX_DAILY_SECS, WINDOW_DAYS, joined_features, log_aggregates

PAYMENT_SUMS = (
    "count(payment_method_id) AS transactions",
    "sum(actual_amount_paid) AS paid",
    "sum(payment_plan_days) AS plan_days",
    "count(payment_plan_days) AS plans",
    "sum(is_cancel) AS cancels",
    "count_if(actual_amount_paid = 0) AS promos",
    "sum(is_auto_renew) AS auto_renews",
    f"max({sql_date('transaction_date')}) AS last_transaction_date",
    f"max({sql_date('membership_expire_date')}) AS last_membership_expire_date",
)
LISTENING_SUMS = (
    f"sum({sql_clip('nanvl(total_secs, CAST(NULL AS DOUBLE))', 0.0, MAX_DAILY_SECS)}) AS secs",
    "sum(num_unq) AS unique_songs",
    "sum(num_25 + num_50 + num_75 + num_985 + num_100) AS songs",
    "sum(num_100) AS full_songs",
    f"count({sql_date('date')}) AS days",
)


def month_number(key: Column) -> Column:
    """Months since year 0 of the first month whose last day is no less than a ``yyyyMMdd`` integer.

    For a real date that is its own month. An impossible one, such as 20170230, goes to the month at whose
    end a comparison of the integers first lets it pass.
    """
    year, month, day = F.floor(key / 10000), F.floor(key / 100) % 100, key % 100
    leap = ((year % 4 == 0) & (year % 100 != 0)) | (year % 400 == 0)
    length = F.when(month == 2, 28 + leap.cast("int")).when(month.isin(4, 6, 9, 11), 30).otherwise(31)
    inside = F.when(month < 1, 0).when(month > 12, 12).when(day > length, month).otherwise(month - 1)
    return (year * 12 + inside).cast("int")


def snapshot_month(snapshot: date) -> int:
    """The :func:`month_number` of a snapshot, which must be the last day of its month."""
    if snapshot.day != calendar.monthrange(snapshot.year, snapshot.month)[1]:
        raise ValueError(f"{snapshot} is not the last day of a month")
    return snapshot.year * 12 + snapshot.month - 1


def monthly_sums(facts: DataFrame, date_column: str, sums: tuple[str, ...]) -> DataFrame:
    """``msno, month``, the number of ``rows`` and ``sums`` over the facts that have a date."""
    dated = facts.where(F.col(date_column).isNotNull()).withColumn("month", month_number(F.col(date_column)))
    return dated.groupBy("msno", "month").agg(F.count(F.lit(1)).alias("rows"), *[F.expr(e) for e in sums])


def features_as_of(
    users: DataFrame, members: DataFrame, paid: DataFrame, listened: DataFrame, user_logs: DataFrame, snapshot: date
) -> DataFrame:
    """The master table of ``users`` (``msno, is_churn``) at a month's end, from monthly sums.

    ``paid`` and ``listened`` are the sums of payments and logs; ``user_logs`` is read for the 60 days before the
    snapshot only.
    """
    upto = F.col("month") <= snapshot_month(snapshot)
    payments = paid.where(upto).groupBy("msno").agg(
        *[
            F.expr(e)
            for e in (
                "sum(transactions) AS total_transactions",
                "sum(paid) AS _paid",
                "try_divide(sum(plan_days), sum(plans)) AS _plan_days",
                "sum(cancels) AS _cancels",
                "sum(promos) AS promo_transaction_count",
                "sum(auto_renews) AS _auto_renews",
                "max(last_transaction_date) AS last_transaction_date",
                "max(last_membership_expire_date) AS last_membership_expire_date",
            )
        ]
    )
    lifetime = listened.where(upto).groupBy("msno").agg(
        F.sum("secs").alias("_secs"),
        F.sum("unique_songs").alias("_unique"),
        F.sum("songs").alias("_songs"),
        F.sum("full_songs").alias("_full"),
        F.sum("days").alias("_days"),
    )
    first_day = date_key(snapshot - timedelta(days=2 * WINDOW_DAYS - 1))
    windows = log_aggregates(user_logs.where(F.col("date") >= F.lit(first_day)), snapshot).select(
        "msno", "_recent_secs", "_recent_days", "_previous_secs", "_previous_days"
    )
    return joined_features(users, members, payments, lifetime.join(windows, "msno", "left"), snapshot)
