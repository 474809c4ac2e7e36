"""Memberships over time: periods, cohorts, cancellations, and churn labels derived from payments."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from churnwise.functions.columns import date_key, parse_yyyymmdd

GRACE_DAYS = 30
"""Days after expiry within which a payment still renews the membership."""
DATA_END = date(2017, 3, 31)
"""Last day that the payments cover."""
FILLER_DATE = 19700101
"""Stands for an unknown date in the raw tables."""


def real_date(c: str) -> Column:
    """A ``yyyyMMdd`` integer as a date; impossible dates and the filler give NULL."""
    return F.when(F.col(c) != FILLER_DATE, parse_yyyymmdd(c))


def following_month(snapshot: date) -> tuple[date, date]:
    """First and last day of the month after a month's last day."""
    first = snapshot + timedelta(days=1)
    return first, (first + timedelta(days=31)).replace(day=1) - timedelta(days=1)


def membership_periods(payments: DataFrame, data_end: date = DATA_END) -> DataFrame:
    """One row per user and unbroken membership: ``membership_no``, first and last day, payments and churn.

    A payment more than ``GRACE_DAYS`` after everything paid for so far starts a new membership.
    Payments are first summed per user and day, so a user's share of a task is bounded by the calendar.
    """
    days = (
        payments.where("is_cancel = 0")
        .select("msno", real_date("transaction_date").alias("day"), real_date("membership_expire_date").alias("expiry"), "actual_amount_paid")
        .where("expiry >= day")
        .groupBy("msno", "day")
        .agg(F.max("expiry").alias("expiry"), F.count(F.lit(1)).alias("payments"), F.sum("actual_amount_paid").alias("paid"))
    )
    by_day = Window.partitionBy("msno").orderBy("day")
    paid_until = F.max("expiry").over(by_day.rowsBetween(Window.unboundedPreceding, -1))
    starts = paid_until.isNull() | (F.datediff("day", paid_until) > GRACE_DAYS)
    numbered = days.withColumn("starts", starts.cast("long")).withColumn("membership_no", F.sum("starts").over(by_day))
    periods = numbered.groupBy("msno", "membership_no").agg(
        F.min("day").alias("start_date"),
        F.max("expiry").alias("end_date"),
        F.sum("payments").alias("payments"),
        F.coalesce(F.sum("paid"), F.lit(0)).alias("total_paid"),
    )
    came_back = F.lead("membership_no").over(Window.partitionBy("msno").orderBy("membership_no")).isNotNull()
    lapsed = F.date_add("end_date", GRACE_DAYS) <= F.lit(data_end)
    return periods.withColumn("churned", lapsed | came_back)


def cohort_retention(periods: DataFrame, data_end: date = DATA_END) -> DataFrame:
    """Per month of first subscription and month since: cohort size, members active in the month and their share."""
    last_month = F.trunc(F.lit(data_end), "month")
    joined = F.min("start_date").over(Window.partitionBy("msno"))
    months = F.sequence(F.trunc("start_date", "month"), F.least(F.trunc("end_date", "month"), last_month), F.expr("INTERVAL 1 MONTH"))
    active = (
        periods.where(F.col("start_date") <= F.lit(data_end))
        .select("msno", F.trunc(joined, "month").alias("cohort_month"), F.explode(months).alias("month"))
        .distinct()
    )
    since = F.months_between("month", "cohort_month").cast("int")
    counted = active.groupBy("cohort_month", since.alias("months_since")).agg(F.count(F.lit(1)).alias("active_users"))
    # Everyone is active in the month of joining, so month 0 holds the size of the cohort.
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_users"))).over(Window.partitionBy("cohort_month"))
    return counted.withColumn("users", size).select(
        "cohort_month", "months_since", "users", "active_users", (F.col("active_users") / F.col("users")).alias("retention")
    )


def cancellation_outcomes(payments: DataFrame, data_end: date = DATA_END) -> DataFrame:
    """What follows a cancellation within ``GRACE_DAYS``: the same plan, a changed plan or no renewal.

    A cancellation counts once per user, day and plan, and only if its whole grace period is known.
    """
    plan = F.coalesce(F.col("payment_plan_days").cast("string"), F.lit("unknown"))
    days = (
        payments.select("msno", real_date("transaction_date").alias("day"), "is_cancel", plan.alias("plan"))
        .where("day IS NOT NULL")
        .groupBy("msno", "day")
        .agg(
            F.collect_set(F.when(F.col("is_cancel") == 1, F.col("plan"))).alias("cancelled"),
            F.collect_set(F.when(F.col("is_cancel") == 0, F.col("plan"))).alias("taken"),
        )
    )
    renewal = F.when(F.size("taken") > 0, F.struct("day", "taken"))
    later = Window.partitionBy("msno").orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, -1)
    followed = days.withColumn("next", F.last(renewal, ignorenulls=True).over(later))
    waited = F.datediff("next.day", "day")
    cancelled = followed.where(F.date_add("day", GRACE_DAYS) <= F.lit(data_end)).select(
        F.explode("cancelled").alias("plan"), F.when(waited <= GRACE_DAYS, waited).alias("waited"), "next.taken"
    )
    outcome = (
        F.when(F.col("waited").isNull(), "not_renewed")
        .when(F.array_contains("taken", F.col("plan")), "same_plan")
        .otherwise("changed_plan")
    )
    counted = cancelled.groupBy(outcome.alias("outcome")).agg(
        F.count(F.lit(1)).alias("cancellations"), F.avg("waited").alias("mean_days")
    )
    total = F.sum("cancellations").over(Window.partitionBy())  # three rows at most
    return counted.select("outcome", "cancellations", (F.col("cancellations") / total).alias("share"), "mean_days")


def expiring_members(payments: DataFrame, snapshot: date, first: date, last: date) -> DataFrame:
    """Users whose membership, as known on ``snapshot``, expires from ``first`` to ``last``.

    The latest expiry among a user's rows on the last transaction day counts. Day and expiry are
    compared as one number, which keeps the aggregate hash-based.
    """
    expiry = F.when(real_date("membership_expire_date").isNotNull(), F.col("membership_expire_date")).otherwise(0)
    newest = (
        payments.where((F.col("transaction_date") <= date_key(snapshot)) & real_date("transaction_date").isNotNull())
        .groupBy("msno")
        .agg(F.max(F.col("transaction_date") * 100_000_000 + expiry).alias("newest"))
    )
    current = newest.select("msno", (F.col("newest") % 100_000_000).alias("expiry"))
    return current.where(F.col("expiry").between(date_key(first), date_key(last))).select(
        "msno", real_date("expiry").alias("membership_expire_date")
    )


def derive_churn_labels(payments: DataFrame, snapshot: date, first: date, last: date) -> DataFrame:
    """Churn labels of the members expiring from ``first`` to ``last``: churned unless renewed in time.

    A renewal is paid after the snapshot, at most ``GRACE_DAYS`` after expiry, and extends the membership.
    """
    paid = (
        payments.where((F.col("is_cancel") == 0) & (F.col("transaction_date") > date_key(snapshot)))
        .select("msno", real_date("transaction_date").alias("day"), real_date("membership_expire_date").alias("until"))
        .groupBy("msno", "day")
        .agg(F.max("until").alias("until"))
    )
    expiring = expiring_members(payments, snapshot, first, last)
    renews = (
        (expiring["msno"] == paid["msno"])
        & (paid["day"] <= F.date_add(expiring["membership_expire_date"], GRACE_DAYS))
        & (paid["until"] > expiring["membership_expire_date"])
    )
    return (
        expiring.join(paid, renews, "left")
        .groupBy(expiring["msno"], "membership_expire_date")
        .agg(F.min("day").alias("renewal_date"))
        .withColumn("is_churn", F.col("renewal_date").isNull().cast("long"))
    )
