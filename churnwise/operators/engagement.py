"""Listeners per day and per month, and each user's features at the moments somebody asked for them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from churnwise.functions.columns import sql_clip
from churnwise.operators.features import MAX_DAILY_SECS
from churnwise.operators.memberships import real_date
from churnwise.operators.monthly import LISTENING_SUMS, PAYMENT_SUMS

MONTH_DAYS = 30


def listening_activity(user_logs: DataFrame) -> DataFrame:
    """``day, daily_users, monthly_users, stickiness, hours_played`` for every day with a log row.

    A user who listens on a day counts as a monthly user from then on until the month is over or the user listens
    again, whichever is first. These spans do not overlap, so the monthly users of a day are the spans begun less
    the spans ended: a user is never counted twice, and no row is copied to the days that it is counted on.
    """
    secs = f"sum({sql_clip('nanvl(total_secs, CAST(NULL AS DOUBLE))', 0.0, MAX_DAILY_SECS)}) AS secs"
    days = user_logs.withColumn("day", real_date("date")).where("day IS NOT NULL").groupBy("msno", "day").agg(F.expr(secs))
    following = F.lead("day").over(Window.partitionBy("msno").orderBy("day"))
    over = F.date_add("day", MONTH_DAYS)
    listeners = days.where("msno IS NOT NULL").select("day", F.least(over, following).alias("until"))
    per_day = days.groupBy("day").agg(F.count("msno").alias("daily_users"), F.coalesce(F.sum("secs"), F.lit(0.0)).alias("secs"))
    ended = listeners.groupBy(F.col("until").alias("day")).agg(F.count(F.lit(1)).alias("ended"))
    upto = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)  # one row per calendar day
    begun = F.coalesce("daily_users", F.lit(0)) - F.coalesce("ended", F.lit(0))
    counted = per_day.join(ended, "day", "full").withColumn("monthly_users", F.sum(begun).over(upto))
    return counted.where("daily_users IS NOT NULL").select(
        "day",
        "daily_users",
        "monthly_users",
        F.try_divide("daily_users", "monthly_users").alias("stickiness"),
        (F.col("secs") / 3600).alias("hours_played"),
    )


def _sums_upto(asked: DataFrame, facts: DataFrame, date_column: str, sums: tuple[str, ...]) -> DataFrame:
    """Each of ``asked`` (``msno, upto``) with ``sums`` over the user's facts dated no later than ``upto``.

    Facts are summed per user and day first, so one user's share of a task is bounded by the calendar.
    """
    names = [s.rsplit(" AS ", 1)[1] for s in sums]
    days = (
        facts.where(F.col(date_column).isNotNull())
        .join(asked.select("msno").distinct(), "msno", "left_semi")
        .groupBy("msno", F.col(date_column).alias("upto"))
        .agg(*[F.expr(s) for s in sums])
    )
    # In a range frame the facts of the asked day itself count, wherever they stand among the rows.
    before = Window.partitionBy("msno").orderBy("upto").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    merged = days.withColumn("asked", F.lit(False)).unionByName(asked.withColumn("asked", F.lit(True)), allowMissingColumns=True)
    total = [(F.max if name.endswith("_date") else F.sum)(name).over(before).alias(name) for name in names]
    return merged.select("msno", "upto", "asked", *total).where("asked").drop("asked")


def point_in_time_features(lines: DataFrame, payments: DataFrame, user_logs: DataFrame) -> DataFrame:
    """``lines`` (``line_no, msno, snapshot_date``) with the user's payment and listening features as of that date.

    Facts of the snapshot date count and later ones never do. Users without facts get the values of a user without
    history. Lines that ask for the same user and date are answered once and joined back.
    """
    upto = F.date_format("snapshot_date", "yyyyMMdd").cast("long")
    lines = lines.withColumn("upto", upto)
    asked = lines.select("msno", "upto").distinct()
    answers = [
        _sums_upto(asked, payments, "transaction_date", PAYMENT_SUMS),
        _sums_upto(asked, user_logs, "date", LISTENING_SUMS),
    ]
    found = reduce(lambda left, right: left.join(right, ["msno", "upto"]), answers, lines)
    count = lambda name, to: F.coalesce(F.col(name).cast("long"), F.lit(0)).alias(to)
    return found.select(
        "line_no",
        "msno",
        "snapshot_date",
        count("transactions", "total_transactions"),
        F.coalesce(F.col("paid").cast("double"), F.lit(0.0)).alias("total_payment"),
        F.coalesce(F.try_divide("plan_days", "plans"), F.lit(0.0)).alias("avg_plan_days"),
        count("cancels", "total_cancel_count"),
        count("promos", "promo_transaction_count"),
        F.coalesce(F.datediff("snapshot_date", "last_transaction_date"), F.lit(-1)).cast("long").alias("days_since_last_transaction"),
        F.coalesce("secs", F.lit(0.0)).alias("total_secs_played"),
        count("unique_songs", "total_unique_songs"),
        count("songs", "total_songs_played"),
        count("full_songs", "total_songs_100_percent"),
        count("days", "active_days"),
    )
