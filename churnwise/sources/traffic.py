"""The scoring service's JSON-lines traffic log: parsing and appending."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnwise.operators.scoring import OBSOLETE_FIELDS, REQUEST_FIELDS, json_fields, json_kind, typed_value

_OFFSET = r"[T ][0-9:.]+ ?(Z|[+-][0-9]{2}(:?[0-9]{2})?)$"
_DATE_ONLY = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def utc_instant(text: Column) -> Column:
    """ISO-8601 text as a timestamp; text without an offset is read as UTC. NULL when unparseable."""
    timed = F.when(text.rlike(_DATE_ONLY), F.concat(text, F.lit("T00:00:00"))).otherwise(text)
    with_zone = F.when(timed.rlike(_OFFSET), timed).otherwise(F.concat(timed, F.lit("Z")))
    return with_zone.try_cast("timestamp")


def parse_traffic_log(log: DataFrame, line_col: str = "line") -> DataFrame:
    """One typed row per usable log line: ``line_no, event_time``, the sixteen request fields,
    ``prediction_prob`` and ``prediction_class``.

    A line is usable when it is a JSON object holding an ``input`` object and a
    ``prediction_prob`` key; empty, truncated and incomplete lines are skipped.
    Field values that are JSON null or not convertible become NULL.
    """
    top = json_fields(F.col(line_col))
    own = F.element_at(F.col("_m"), F.lit("input"))
    # An object follows the only "input" without a quote; in other lines it may be text that spells an object.
    line = F.col(line_col)
    plain = line.rlike(r'"input"[ \t\n\r]*:[ \t\n\r]*\{') & ~line.rlike(r'(?s)"input".*"input"')
    spelled = ~plain & F.coalesce(json_kind(line, "input", own) == "STRING", F.lit(False))
    staged = log.select("line_no", line_col, top.alias("_m")).select(
        "line_no", "_m", json_fields(own).alias("_in"), spelled.alias("_spelled")
    )
    usable = staged.where(
        F.col("_m").isNotNull()
        & F.col("_in").isNotNull()
        & ~F.col("_spelled")
        & F.map_contains_key(F.col("_m"), F.lit("prediction_prob"))
    )
    fields = [
        typed_value(F.element_at(F.col("_in"), F.lit(name)), dtype).cast(dtype).alias(name)
        for name, dtype, _ in REQUEST_FIELDS
    ]
    return usable.select(
        "line_no",
        utc_instant(F.element_at(F.col("_m"), F.lit("timestamp"))).alias("event_time"),
        *fields,
        typed_value(F.element_at(F.col("_m"), F.lit("prediction_prob")), "double").alias("prediction_prob"),
        typed_value(F.element_at(F.col("_m"), F.lit("prediction_class")), "bigint").cast("int").alias("prediction_class"),
    )


def traffic_log_lines(scored: DataFrame, request_col: str = "_request", at: Column | None = None) -> DataFrame:
    """Log lines for scored requests: ``timestamp`` (UTC with offset), ``input`` (all twenty request
    fields as received after defaults, obsolete ones 0), ``prediction_prob`` (unrounded) and
    ``prediction_class`` (1 above 0.5). ``request_col`` is a struct of the request fields."""
    when = at if at is not None else F.current_timestamp()
    zone = scored.sparkSession.conf.get("spark.sql.session.timeZone")
    request = F.struct(
        *[F.col(request_col).getField(name).alias(name) for name, _, _ in REQUEST_FIELDS],
        *[F.lit(value).cast(dtype).alias(name) for name, dtype, value in OBSOLETE_FIELDS],
    )
    return scored.select(
        F.date_format(F.to_utc_timestamp(when, zone), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'+00:00'").alias("timestamp"),
        request.alias("input"),
        F.col("_p_raw").alias("prediction_prob"),
        (F.col("_p_raw") > 0.5).cast("int").alias("prediction_class"),
    )


def read_traffic_log(spark, path: str) -> DataFrame:
    """A JSON-lines traffic log stored as text files, as ``line_no, line`` rows for :func:`parse_traffic_log`.

    ``line_no`` orders lines within each file and files by name; it is unique but
    leaves gaps between files.
    """
    lines = spark.read.text(path).select(F.col("value").alias("line"))
    return lines.select(F.monotonically_increasing_id().alias("line_no"), "line")


def append_traffic_log(scored: DataFrame, path: str, request_col: str = "_request") -> None:
    """Append one JSON line per scored request to the traffic log at ``path``."""
    traffic_log_lines(scored, request_col).write.mode("append").json(path)
