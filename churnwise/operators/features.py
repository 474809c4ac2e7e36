"""Point-in-time user features: payments, listening, activity windows and demographics.

Each fact table is cut to the snapshot date on its raw integer date (so the
filter reaches the Parquet scan), aggregated per user with map-side partial
aggregation, and only then joined to the label spine. The joins are therefore
one-to-one on ``msno`` and never see a hot key, however skewed the facts are.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnwise import SNAPSHOT_DATE
from churnwise.functions.columns import date_key, sql_clip, sql_date, sql_ratio

MAX_DAILY_SECS = 86400.0
WINDOW_DAYS = 30
MAX_TREND_RATIO = 30.0

TRANSACTION_COLUMNS = (
    "total_transactions",
    "total_payment",
    "avg_plan_days",
    "total_cancel_count",
    "promo_transaction_count",
    "auto_renew_count",
    "last_transaction_date",
    "last_membership_expire_date",
    "days_since_last_transaction",
    "days_until_membership_expire",
    "avg_payment_value",
    "cancel_rate",
    "promo_ratio",
    "auto_renew_ratio",
    "has_transaction_history",
)
LISTENING_COLUMNS = (
    "total_secs_played",
    "total_unique_songs",
    "total_songs_played",
    "total_songs_100_percent",
    "active_days",
    "avg_secs_played_daily",
    "avg_unique_songs_daily",
    "completion_rate",
    "uniqueness_rate",
    "has_log_history",
)
WINDOW_COLUMNS = (
    "recent_30_secs",
    "recent_30_active_days",
    "previous_30_secs",
    "previous_30_active_days",
    "recent_activity_ratio",
    "recent_listening_ratio",
)
MEMBER_COLUMNS = ("city", "bd", "gender", "registered_via", "registration_init_time", "registration_age_days")

MASTER_COLUMNS = (
    ("msno", "is_churn") + MEMBER_COLUMNS + TRANSACTION_COLUMNS + LISTENING_COLUMNS + WINDOW_COLUMNS
)
"""The 39 columns of the master (gold) table, in output order."""


def _snap(cutoff: date) -> str:
    return f"DATE'{cutoff.isoformat()}'"


def transaction_aggregates(payments: DataFrame, cutoff: date = SNAPSHOT_DATE) -> DataFrame:
    """Per-user payment measures over transactions dated (as an integer) up to the cutoff.

    Impossible dates such as 0 still pass the integer cut and count in the sums,
    but give no date to the two maxima.
    """
    tx = payments.where(F.col("transaction_date") <= F.lit(date_key(cutoff)))
    return tx.groupBy("msno").agg(
        *[
            F.expr(e)
            for e in (
                "count(payment_method_id) AS total_transactions",
                "sum(actual_amount_paid) AS _paid",
                "avg(payment_plan_days) AS _plan_days",
                "sum(is_cancel) AS _cancels",
                "count_if(actual_amount_paid = 0) AS promo_transaction_count",
                "sum(is_auto_renew) AS _auto_renews",
                f"max({sql_date('transaction_date')}) AS last_transaction_date",
                f"max({sql_date('membership_expire_date')}) AS last_membership_expire_date",
            )
        ]
    )


def _transaction_base_sql() -> list[str]:
    return [
        "CAST(coalesce(total_transactions, 0) AS BIGINT) AS total_transactions",
        "coalesce(CAST(_paid AS DOUBLE), 0D) AS total_payment",
        "coalesce(_plan_days, 0D) AS avg_plan_days",
        "CAST(coalesce(_cancels, 0) AS BIGINT) AS total_cancel_count",
        "CAST(coalesce(promo_transaction_count, 0) AS BIGINT) AS promo_transaction_count",
        "CAST(coalesce(_auto_renews, 0) AS BIGINT) AS auto_renew_count",
        "last_transaction_date",
        "last_membership_expire_date",
    ]


def _transaction_derived_sql(cutoff: date) -> list[str]:
    snap = _snap(cutoff)
    n = "total_transactions"
    return [
        f"CAST(coalesce(datediff({snap}, last_transaction_date), -1) AS BIGINT) AS days_since_last_transaction",
        f"CAST(coalesce(datediff(last_membership_expire_date, {snap}), 0) AS DOUBLE) AS days_until_membership_expire",
        f"{sql_ratio('total_payment', n)} AS avg_payment_value",
        f"{sql_clip(sql_ratio('total_cancel_count', n), 0.0, 1.0)} AS cancel_rate",
        f"{sql_clip(sql_ratio('promo_transaction_count', n), 0.0, 1.0)} AS promo_ratio",
        f"{sql_clip(sql_ratio('auto_renew_count', n), 0.0, 1.0)} AS auto_renew_ratio",
        f"CAST({n} > 0 AS BIGINT) AS has_transaction_history",
    ]


def transaction_features(spine: DataFrame, payments: DataFrame, cutoff: date = SNAPSHOT_DATE) -> DataFrame:
    """Payment features per spine user; users without transactions get the absent values."""
    joined = spine.select("msno").join(transaction_aggregates(payments, cutoff), "msno", "left")
    base = joined.selectExpr("msno", *_transaction_base_sql())
    return base.selectExpr("*", *_transaction_derived_sql(cutoff)).select("msno", *TRANSACTION_COLUMNS)


def log_aggregates(user_logs: DataFrame, cutoff: date = SNAPSHOT_DATE) -> DataFrame:
    """Lifetime and 30-day-window listening measures per user in one scan of the logs.

    Lifetime sums use every row dated (as an integer) up to the cutoff; the row
    count ``active_days`` and the two windows use only rows with a real date.
    Seconds are clipped per row to [0, 86400] before summing (NaN counts as NULL).
    """
    snap = _snap(cutoff)
    logs = user_logs.where(F.col("date") <= F.lit(date_key(cutoff))).selectExpr(
        "msno",
        "num_unq",
        "num_100",
        "num_25 + num_50 + num_75 + num_985 + num_100 AS _songs",
        f"{sql_date('date')} AS _day",
        f"{sql_clip('nanvl(total_secs, CAST(NULL AS DOUBLE))', 0.0, MAX_DAILY_SECS)} AS _row_secs",
    ).selectExpr("*", f"datediff({snap}, _day) AS _offset")
    last = WINDOW_DAYS - 1
    return logs.groupBy("msno").agg(
        *[
            F.expr(e)
            for e in (
                "sum(_row_secs) AS _secs",
                "sum(num_unq) AS _unique",
                "sum(_songs) AS _songs",
                "sum(num_100) AS _full",
                "count(_day) AS _days",
                f"sum(CASE WHEN _offset BETWEEN 0 AND {last} THEN _row_secs END) AS _recent_secs",
                f"count_if(_offset BETWEEN 0 AND {last}) AS _recent_days",
                f"sum(CASE WHEN _offset BETWEEN {WINDOW_DAYS} AND {2 * WINDOW_DAYS - 1} THEN _row_secs END) AS _previous_secs",
                f"count_if(_offset BETWEEN {WINDOW_DAYS} AND {2 * WINDOW_DAYS - 1}) AS _previous_days",
            )
        ]
    )


def _listening_base_sql() -> list[str]:
    return [
        "coalesce(_secs, 0D) AS total_secs_played",
        "CAST(coalesce(_unique, 0) AS BIGINT) AS total_unique_songs",
        "CAST(coalesce(_songs, 0) AS BIGINT) AS total_songs_played",
        "CAST(coalesce(_full, 0) AS BIGINT) AS total_songs_100_percent",
        "CAST(coalesce(_days, 0) AS BIGINT) AS active_days",
        "coalesce(_recent_secs, 0D) AS recent_30_secs",
        "CAST(coalesce(_recent_days, 0) AS BIGINT) AS recent_30_active_days",
        "coalesce(_previous_secs, 0D) AS previous_30_secs",
        "CAST(coalesce(_previous_days, 0) AS BIGINT) AS previous_30_active_days",
    ]


def _listening_derived_sql() -> list[str]:
    return [
        f"{sql_ratio('total_secs_played', 'active_days')} AS avg_secs_played_daily",
        f"{sql_ratio('total_unique_songs', 'active_days')} AS avg_unique_songs_daily",
        f"{sql_clip(sql_ratio('total_songs_100_percent', 'total_songs_played'), 0.0, 1.0)} AS completion_rate",
        f"{sql_clip(sql_ratio('total_unique_songs', 'total_songs_played'), 0.0, 1.0)} AS uniqueness_rate",
        "CAST(active_days > 0 AS BIGINT) AS has_log_history",
    ]


def _window_derived_sql() -> list[str]:
    return [
        f"{sql_clip(sql_ratio('recent_30_active_days', 'previous_30_active_days'), 0.0, MAX_TREND_RATIO)}"
        " AS recent_activity_ratio",
        f"{sql_clip(sql_ratio('recent_30_secs', 'previous_30_secs'), 0.0, MAX_TREND_RATIO)} AS recent_listening_ratio",
    ]


def listening_features(spine: DataFrame, user_logs: DataFrame, cutoff: date = SNAPSHOT_DATE) -> DataFrame:
    """Lifetime listening features per spine user; users without logs get zeros."""
    joined = spine.select("msno").join(log_aggregates(user_logs, cutoff), "msno", "left")
    base = joined.selectExpr("msno", *_listening_base_sql())
    return base.selectExpr("*", *_listening_derived_sql()).select("msno", *LISTENING_COLUMNS)


def activity_windows(spine: DataFrame, user_logs: DataFrame, cutoff: date = SNAPSHOT_DATE) -> DataFrame:
    """Recent (offsets 0..29) against previous (30..59) listening per spine user, with trend ratios.

    Only the days of the two windows are scanned.
    """
    first_day = date_key(cutoff - timedelta(days=2 * WINDOW_DAYS - 1))
    recent = user_logs.where(F.col("date") >= F.lit(first_day))
    joined = spine.select("msno").join(log_aggregates(recent, cutoff), "msno", "left")
    base = joined.selectExpr("msno", *_listening_base_sql())
    return base.selectExpr(
        "*", *_window_derived_sql(), "recent_30_active_days - previous_30_active_days AS activity_trend_abs"
    ).select("msno", *WINDOW_COLUMNS, "activity_trend_abs")


def first_member_rows(members: DataFrame) -> DataFrame:
    """One member row per user: the first by (registration_init_time, city, bd, registered_via, gender), NULLs last.

    ``min`` over a struct whose fields are preceded by null flags is an ordinary
    partial aggregate, so duplicates are resolved map-side without a sort.
    """
    order = ", ".join(
        f"{name} IS NULL, {name}" for name in ("registration_init_time", "city", "bd", "registered_via", "gender")
    )
    picked = members.groupBy("msno").agg(F.expr(f"min(struct({order})) AS _m"))
    names = ("city", "bd", "gender", "registered_via", "registration_init_time")
    return picked.selectExpr("msno", *[f"_m.{n} AS {n}" for n in names])


def _member_sql(cutoff: date) -> list[str]:
    snap = _snap(cutoff)
    reg = sql_date("registration_init_time")
    return [
        "CAST(coalesce(city, -1) AS BIGINT) AS city",
        "CAST(bd AS DOUBLE) AS bd",
        "gender",
        "CAST(coalesce(registered_via, -1) AS BIGINT) AS registered_via",
        f"{reg} AS registration_init_time",
        f"CASE WHEN {reg} IS NULL THEN 0D ELSE CAST(greatest(datediff({snap}, {reg}), 0) AS DOUBLE) END"
        " AS registration_age_days",
    ]


def member_features(spine: DataFrame, members: DataFrame, cutoff: date = SNAPSHOT_DATE) -> DataFrame:
    """Demographics and tenure per spine user; members are not cut by date."""
    joined = spine.select("msno").join(first_member_rows(members), "msno", "left")
    return joined.selectExpr("msno", *_member_sql(cutoff))


def master_table(
    spine: DataFrame,
    members: DataFrame,
    payments: DataFrame,
    user_logs: DataFrame,
    cutoff: date = SNAPSHOT_DATE,
) -> DataFrame:
    """The 39-column point-in-time master table: one row per spine user.

    One plan: two fact aggregates and the member dedup, each reduced to one row
    per user, then three left joins on ``msno`` from the spine. Columns a caller
    does not use are pruned, and a left join whose columns are all unused is
    removed by Catalyst, since each joined side is unique on ``msno``.
    """
    return joined_features(spine, members, transaction_aggregates(payments, cutoff), log_aggregates(user_logs, cutoff), cutoff)


def joined_features(spine: DataFrame, members: DataFrame, paid: DataFrame, listened: DataFrame, cutoff: date) -> DataFrame:
    """The master table from the per-user aggregates of payments (``paid``) and logs (``listened``)."""
    joined = (
        spine.select("msno", "is_churn")
        .join(first_member_rows(members), "msno", "left")
        .join(paid, "msno", "left")
        .join(listened, "msno", "left")
    )
    base = joined.selectExpr(
        "msno", "is_churn", *_member_sql(cutoff), *_transaction_base_sql(), *_listening_base_sql()
    )
    derived = base.selectExpr(
        "*", *_transaction_derived_sql(cutoff), *_listening_derived_sql(), *_window_derived_sql()
    )
    return derived.select(*MASTER_COLUMNS)
