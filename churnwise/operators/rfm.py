"""RFM scoring and segments.

Ghosts (no transaction before the snapshot) score '000'. The other users get
recency, frequency and monetary quintiles of their exact ranks; the three ranks
come from one distributed sort of the users unpivoted to (metric, value).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from churnwise.operators.ordering import global_rank, quantile_bin
from churnwise.operators.reports import order_profile, segment_churn
from churnwise.session import materialize

RFM_METRICS = (
    ("r", "days_since_last_transaction"),
    ("f", "total_transactions"),
    ("m", "total_payment"),
)

# Segment rules, first match wins: (segment, R scores, F scores, M scores or None for any).
RFM_RULES = (
    ("Champions", (5,), (4, 5), (4, 5)),
    ("Loyal / Engaged", (5,), (3, 4, 5), None),
    ("Loyal / Engaged", (4,), (4, 5), None),
    ("Promising", (4, 5), (1, 2, 3), None),
    ("Potential Loyalists", (3,), (4, 5), None),
    ("Needs Attention", (3,), (1, 2, 3), None),
    ("High-Value Churn Risk", (1, 2), (4, 5), (4, 5)),
    ("Discount Sensitive", (1, 2), (4, 5), (1, 2, 3)),
    ("High-Value Sleepers", (1, 2), (1, 2, 3), (4, 5)),
    ("Lost / Hibernating", (1, 2), (1, 2, 3), (1, 2, 3)),
    ("No History", (0,), (0,), (0,)),
)
FALLBACK_SEGMENT = "Others"


def rfm_scores(master: DataFrame, q: int = 5) -> DataFrame:
    """Per user of ``master``: key, label, the three metrics, ``r_score, f_score, m_score`` and ``rfm_vector``."""
    metrics = [c for _, c in RFM_METRICS]
    base = materialize(master.select("msno", "is_churn", *metrics))  # counted, ranked and joined below
    active = base.where(F.col("total_transactions") > 0)
    n = active.select(F.count(F.lit(1))).scalar()
    long_form = active.select(
        "msno",
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(metric).alias("metric"), F.col(c).cast("double").alias("value"))
                    for metric, c in RFM_METRICS
                ]
            )
        ),
    )
    ranked = global_rank(long_form, ["value", "msno"], groups=["metric"])
    binned = ranked.withColumn("_n", n).select("msno", "metric", quantile_bin(F.col("rank"), F.col("_n"), q).alias("bin"))
    wide = binned.groupBy("msno").agg(
        *[F.max(F.when(F.col("metric") == metric, F.col("bin"))).alias(f"_{metric}") for metric, _ in RFM_METRICS]
    )
    scored = base.join(wide, "msno", "left").select(
        "msno",
        "is_churn",
        *metrics,
        F.coalesce(F.lit(q + 1) - F.col("_r"), F.lit(0)).cast("int").alias("r_score"),
        F.coalesce(F.col("_f"), F.lit(0)).cast("int").alias("f_score"),
        F.coalesce(F.col("_m"), F.lit(0)).cast("int").alias("m_score"),
    )
    return scored.withColumn(
        "rfm_vector", F.concat(*[F.col(c).cast("string") for c in ("r_score", "f_score", "m_score")])
    )


def segment_name(r: F.Column, f: F.Column, m: F.Column) -> F.Column:
    """Segment of a score triple by the first matching rule."""
    expr = None
    for name, rs, fs, ms in RFM_RULES:
        cond = r.isin(*rs) & f.isin(*fs)
        if ms is not None:
            cond = cond & m.isin(*ms)
        expr = F.when(cond, name) if expr is None else expr.when(cond, name)
    return expr.otherwise(FALLBACK_SEGMENT)


def rfm_segments(scores: DataFrame) -> DataFrame:
    """Adds ``rfm_segment`` to RFM scores."""
    return scores.withColumn(
        "rfm_segment", segment_name(F.col("r_score"), F.col("f_score"), F.col("m_score"))
    )


def rfm_profile(segmented: DataFrame) -> DataFrame:
    """Per segment: size, churn rate, mean recency (ghosts -1), mean transactions and payment; highest churn first."""
    churn = segment_churn(segmented, "rfm_segment")
    means = segmented.groupBy("rfm_segment").agg(
        F.avg("days_since_last_transaction").alias("avg_recency_days"),
        F.avg("total_transactions").alias("avg_transactions"),
        F.avg("total_payment").alias("avg_payment"),
    )
    return order_profile(churn.join(means, "rfm_segment"), "rfm_segment", [F.desc("user_count")]).select(
        "rfm_segment", "user_count", "churn_rate", "avg_recency_days", "avg_transactions", "avg_payment"
    )


def rfm_size_vs_churn(segmented: DataFrame) -> DataFrame:
    """Per segment: size, churn rate and share of all users."""
    total = segmented.select(F.count(F.lit(1))).scalar()
    return segment_churn(segmented, "rfm_segment").select(
        "rfm_segment", "user_count", "churn_rate", (F.col("user_count") / total).alias("size_share")
    )


def segment_members(segmented: DataFrame, segment: str = "Champions", n: int = 50) -> DataFrame:
    """The ``n`` users of ``segment`` with the smallest key, with the segment's full size."""
    members = segmented.where(F.col("rfm_segment") == F.lit(segment))
    size = members.select(F.count(F.lit(1))).scalar()
    return members.select("msno", "is_churn", size.alias("segment_size")).orderBy("msno").limit(n)


def segment_migration(before: DataFrame, after: DataFrame) -> DataFrame:
    """Users by their segment ``before`` and ``after``: how many, their share of the first segment and churn rate."""
    pairs = before.select("msno", F.col("rfm_segment").alias("from_segment")).join(
        after.select("msno", "is_churn", F.col("rfm_segment").alias("to_segment")), "msno"
    )
    moved = pairs.groupBy("from_segment", "to_segment").agg(
        F.count(F.lit(1)).alias("users"), F.avg(F.when(F.col("is_churn").isin(0, 1), F.col("is_churn"))).alias("churn_rate")
    )
    everyone = F.sum("users").over(Window.partitionBy("from_segment"))  # as many rows as segments
    return moved.select("from_segment", "to_segment", "users", (F.col("users") / everyone).alias("share"), "churn_rate")
