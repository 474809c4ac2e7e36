"""Scoring requests: parsing, validation with defaults, and scoring with a saved churn model.

A request body is parsed once into a JSON map (a malformed body, including
single-quoted or truncated JSON, gives no map), and every field is typed with
built-in expressions, so validation is a single projection that also runs on
streams. Scoring is the saved pipeline's ``transform`` plus a projection.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MODEL_VERSION = "v3-pipeline"
THRESHOLD = 0.5

# Request fields in record order: (name, type, default); a default of None marks a required field.
REQUEST_FIELDS = (
    ("msno", "string", "unknown_user"),
    ("city", "bigint", 1),
    ("bd", "bigint", 28),
    ("gender", "string", "unknown"),
    ("registered_via", "bigint", 7),
    ("total_transactions", "bigint", None),
    ("total_payment", "double", None),
    ("total_cancel_count", "bigint", None),
    ("promo_transaction_count", "bigint", None),
    ("avg_plan_days", "double", None),
    ("days_since_last_transaction", "bigint", -1),
    ("total_secs_played", "double", None),
    ("total_unique_songs", "bigint", None),
    ("total_songs_played", "bigint", None),
    ("total_songs_100_percent", "bigint", None),
    ("active_days", "bigint", None),
)
OBSOLETE_FIELDS = (
    ("active_days_first_half", "bigint", 0),
    ("active_days_second_half", "bigint", 0),
    ("total_secs_first_half", "double", 0.0),
    ("total_secs_second_half", "double", 0.0),
)
"""Fields older clients still send; they are accepted and ignored (logged as 0)."""

# Model inputs a request does not carry, with the master table's values for a user without that history.
# registration_age_days stays NULL so the model's transformer fills its fitted median tenure.
REQUEST_ABSENT_INPUTS = (
    ("auto_renew_count", "bigint", 0),
    ("days_until_membership_expire", "double", 0.0),
    ("registration_age_days", "double", None),
    ("recent_30_secs", "double", 0.0),
    ("recent_30_active_days", "bigint", 0),
    ("previous_30_secs", "double", 0.0),
    ("previous_30_active_days", "bigint", 0),
    ("has_transaction_history", "bigint", 0),
    ("has_log_history", "bigint", 0),
)

_JSON_NUMBER = r"^-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?$"
_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowUnquotedFieldNames": "false", "allowNonNumericNumbers": "false"}


def json_fields(text: Column) -> Column:
    """A JSON object's members as a map of raw texts; NULL when ``text`` is not one strict JSON object.

    Single quotes, unquoted names, NaN and text after the closing brace are rejected. The parser stops
    after one value, so the text is parsed inside a list, which text after its own value breaks or
    lengthens. Only text that may close that list itself is parsed a second time, inside an object.
    """
    whole = text.rlike(r"(?s)^[ \t\n\r]*\{.*\}[ \t\n\r]*$")
    listed = F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<map<string,string>>", _JSON_OPTIONS)
    nested = F.from_json(F.concat(F.lit('{"v":'), text, F.lit("}")), "map<string,string>", _JSON_OPTIONS)
    single = ~text.rlike(r"\}[ \t\n\r]*\]") | (F.size(nested) == 1)
    # The list stands in an array so that it is parsed once and named twice.
    only = F.transform(F.array(listed), lambda x: F.when(F.size(x) == 1, F.get(x, 0)))
    return F.when(whole & single, F.get(only, 0))


def json_kind(text: Column, name: str, raw: Column) -> Column:
    """The JSON type of member ``name``, such as ``STRING`` or ``OBJECT<...>``, if its text ``raw`` reads like an
    object, a list or a truth value; NULL for other members, whose text tells what they are."""
    member = F.try_variant_get(F.try_parse_json(text), f"$.{name}", "variant")
    return F.when(raw.rlike(r"^([\[{]|true$|false$)"), F.schema_of_variant(member))


def typed_value(raw: Column, dtype: str) -> Column:
    """A JSON member's text typed as ``dtype``: JSON numbers may come as text (blanks trimmed); integer types
    need a whole number; NaN and infinities are not numbers. NULL when not convertible."""
    if dtype == "string":
        return raw
    text = F.trim(raw)
    text = F.when(text.rlike(_JSON_NUMBER), text)
    if dtype == "double":
        d = text.try_cast("double")
        return F.when(~F.isnan(d) & (F.abs(d) < F.lit(float("inf"))), d)
    plain = F.when(text.rlike(r"^-?[0-9]+(\.0+)?$"), F.regexp_replace(text, r"\..*", "")).try_cast("bigint")
    power = F.when(text.rlike("[eE]"), text.try_cast("decimal(38,18)"))
    return F.coalesce(plain, F.when(power == F.floor(power), power.try_cast("bigint")))


def validate_requests(requests: DataFrame) -> DataFrame:
    """One row per distinct ``request_id``: ``received_at, accepted, reject_reason`` and the typed fields.

    Reasons, first that applies: ``malformed`` (not a JSON object), ``missing_field``
    (a required field absent), ``bad_value`` (a present field null or not
    convertible). Absent optional fields take their defaults; unknown and
    obsolete fields are ignored; rejected rows carry NULL fields. Redelivered
    copies of a message (same id) count once.
    """
    return typed_requests(requests.dropDuplicates(["request_id"]))


def typed_requests(requests: DataFrame) -> DataFrame:
    """As :func:`validate_requests`, for messages of which each stands there once."""
    parsed = requests.select("request_id", "received_at", "body", json_fields(F.col("body")).alias("_m"))
    missing = F.lit(False)
    bad = F.lit(False)
    values = {}
    for name, dtype, default in REQUEST_FIELDS:
        present = F.map_contains_key(F.col("_m"), F.lit(name))
        raw = F.element_at(F.col("_m"), F.lit(name))
        typed = typed_value(raw, dtype)
        if default is None:
            missing = missing | ~present
        bad = bad | (present & typed.isNull())
        if dtype == "string":  # a number may stand for its text, an object, list or boolean may not
            bad = bad | F.coalesce(json_kind(F.col("body"), name, raw).rlike("^(OBJECT|ARRAY|BOOLEAN)"), F.lit(False))
        values[name] = F.when(present, typed).otherwise(F.lit(default).cast(dtype) if default is not None else F.lit(None).cast(dtype))
    reason = (
        F.when(F.col("_m").isNull(), "malformed").when(missing, "missing_field").when(bad, "bad_value")
    )
    staged = parsed.select("request_id", "received_at", "_m", reason.alias("reject_reason"))
    accepted = F.col("reject_reason").isNull()
    return staged.select(
        "request_id",
        "received_at",
        accepted.alias("accepted"),
        "reject_reason",
        *[F.when(accepted, expr).cast(dtype).alias(name) for (name, dtype, _), expr in zip(REQUEST_FIELDS, values.values())],
    )


def request_model_inputs(requests: DataFrame) -> DataFrame:
    """Accepted requests with the model inputs they lack set to their no-history values."""
    out = requests.where("accepted")
    for name, dtype, value in REQUEST_ABSENT_INPUTS:
        if name not in out.columns:
            out = out.withColumn(name, F.lit(value).cast(dtype))
    return out


def score(features: DataFrame, model: PipelineModel, keep=("msno",)) -> DataFrame:
    """Score rows with the saved pipeline: ``churn_probability`` (4 places), ``prediction``
    ('Churn' when the unrounded probability is above 0.5) and ``model_version``."""
    scored = model.transform(features)
    p = F.get(F.col("_p"), 1)
    return scored.select(*keep, vector_to_array(F.col("probability")).alias("_p")).select(
        *keep,
        F.round(p, 4).alias("churn_probability"),
        F.when(p > F.lit(THRESHOLD), "Churn").otherwise("Stay").alias("prediction"),
        F.lit(MODEL_VERSION).alias("model_version"),
        p.alias("_p_raw"),
    )
