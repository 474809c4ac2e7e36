"""How the deployed model fares: its probabilities against what users did, and its inputs against the features."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnwise.operators.drift import DRIFT_COLUMNS
from churnwise.operators.ordering import running_totals
from churnwise.operators.spine import labelled

TOLERANCE = 0.005
"""Numbers further apart than this differ."""


def live_model_performance(traffic: DataFrame, spine: DataFrame) -> DataFrame:
    """Per UTC day of scored requests by labelled users: calibration, Brier score, AUC, precision and recall.

    All figures come from counts per distinct probability, so a busy day is spread over the cluster.
    """
    zone = traffic.sparkSession.conf.get("spark.sql.session.timeZone")
    day = F.to_date(F.to_utc_timestamp("event_time", zone))
    scored = (
        traffic.where("event_time IS NOT NULL AND prediction_prob IS NOT NULL")
        .select("msno", day.alias("day"), F.col("prediction_prob").alias("p"))
        .join(labelled(spine), "msno")
    )
    counts = scored.groupBy("day", "p").agg(
        F.count_if(F.col("is_churn") == 1).alias("pos"), F.count_if(F.col("is_churn") == 0).alias("neg")
    )
    ranked = running_totals(counts, "p", ["day"], ["neg"])
    both, flagged = F.col("pos") + F.col("neg"), F.col("p") > 0.5
    # Pairs of a churner and a stayer in which the churner has the higher probability; ties count one half.
    right = F.sum(F.col("pos") * (F.col("cum_neg") - F.col("neg") / 2))
    squares = F.col("pos") * (1 - F.col("p")) ** 2 + F.col("neg") * F.col("p") ** 2
    sums = ranked.groupBy("day").agg(
        F.sum(both).alias("predictions"),
        F.sum("pos").alias("churners"),
        F.sum(F.col("p") * both).alias("p_sum"),
        F.sum(squares).alias("squares"),
        right.alias("right"),
        F.sum(F.when(flagged, both).otherwise(0)).alias("flagged"),
        F.sum(F.when(flagged, F.col("pos")).otherwise(0)).alias("hits"),
    )
    stayers = F.col("predictions") - F.col("churners")
    return sums.select(
        "day",
        "predictions",
        "churners",
        (F.col("p_sum") / F.col("predictions")).alias("mean_probability"),
        (F.col("squares") / F.col("predictions")).alias("brier"),
        F.try_divide("right", F.col("churners") * stayers).alias("auc"),
        F.try_divide("hits", "flagged").alias("precision"),
        F.try_divide("hits", "churners").alias("recall"),
    )


def training_serving_skew(traffic: DataFrame, master: DataFrame) -> DataFrame:
    """Per scoring input: how often callers send another value for a known user than the features hold."""
    pairs = traffic.select("msno", *[F.col(c).alias(f"sent_{c}") for c in DRIFT_COLUMNS]).join(
        master.select("msno", *DRIFT_COLUMNS), "msno"
    )

    def compared(c: str):
        if c == "gender":
            sent, held = (F.lower(F.coalesce(F.col(x), F.lit("unknown"))) for x in ("sent_gender", "gender"))
            gap, differs = F.lit(None).cast("double"), sent != held
        else:
            gap = F.col(f"sent_{c}").cast("double") - F.col(c).cast("double")
            differs = F.abs(gap) > TOLERANCE
        return F.struct(F.lit(c).alias("column_name"), gap.alias("gap"), differs.alias("differs"))

    # Starting from the column names keeps a row for every column, also without any pair.
    names = master.sparkSession.createDataFrame([(c,) for c in DRIFT_COLUMNS], "column_name string")
    counts = pairs.select(F.inline(F.array(*map(compared, DRIFT_COLUMNS)))).groupBy("column_name").agg(
        F.count("differs").alias("compared"), F.count_if("differs").alias("mismatched"), F.avg("gap").alias("mean_difference")
    )
    zero = lambda c: F.coalesce(F.col(c), F.lit(0)).alias(c)
    return names.join(counts, "column_name", "left").select(
        "column_name",
        zero("compared"),
        zero("mismatched"),
        F.try_divide("mismatched", "compared").alias("mismatch_rate"),
        "mean_difference",
    )
