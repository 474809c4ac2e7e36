"""The master table's data contract: required columns, types and value rules.

Checking is one projection: each row yields the rules it fails (NULL fails every
rule), exploded to one row per failure. No shuffle, and every failure is listed.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    column: str
    check: str
    passes: object  # callable: Column -> Column (true when the value is acceptable)
    dtype: str | None = None


MASTER_RULES = (
    Rule("msno", "not_null", lambda c: c.isNotNull(), "string"),
    Rule("total_payment", "non_negative", lambda c: c >= 0, "double"),
    Rule("total_transactions", "non_negative", lambda c: c >= 0, "bigint"),
    Rule("total_secs_played", "non_negative", lambda c: c >= 0, "double"),
    Rule("active_days", "non_negative", lambda c: c >= 0, "bigint"),
    Rule("recent_30_active_days", "non_negative", lambda c: c >= 0, "bigint"),
    Rule("previous_30_active_days", "non_negative", lambda c: c >= 0, "bigint"),
    Rule("avg_plan_days", "in_range", lambda c: c.between(0, 450), "double"),
    Rule("is_churn", "in_set", lambda c: c.isin(0, 1), "bigint"),
)
"""Rules of the master table; a NULL value fails every rule."""


class ValidationError(RuntimeError):
    """Raised when a table fails its data contract."""


def schema_failures(df: DataFrame, rules=MASTER_RULES) -> list[tuple[str, str]]:
    """(column, problem) for required columns that are missing or of the wrong type (extra columns allowed)."""
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    out = []
    for rule in rules:
        if rule.column not in types:
            out.append((rule.column, "column_present"))
        elif rule.dtype and types[rule.column] != rule.dtype:
            out.append((rule.column, "column_type"))
    return out


def validation_failures(df: DataFrame, rules=MASTER_RULES) -> DataFrame:
    """One row per (row, failed rule): ``msno, column_name, check_name, value`` (value as text, NULL when NULL).

    A required column that is missing or of the wrong type gives one row with NULL ``msno`` and check
    ``column_present`` or ``column_type`` (with the type found); its values are not checked.
    """
    spark = df.sparkSession
    schema = "msno string, column_name string, check_name string, value string"
    wrong = dict(schema_failures(df, rules))
    checks: list[Column] = []
    key = F.col("msno") if "msno" in df.columns else F.lit(None).cast("string")
    for rule in rules:
        if rule.column in wrong:
            continue
        c = F.col(rule.column)
        ok = F.coalesce(rule.passes(c), F.lit(False))
        checks.append(
            F.when(
                ~ok,
                F.struct(
                    key.alias("msno"),
                    F.lit(rule.column).alias("column_name"),
                    F.lit(rule.check).alias("check_name"),
                    c.cast("string").alias("value"),
                ),
            )
        )
    found = spark.createDataFrame([(None, c, what, dict(df.dtypes).get(c)) for c, what in wrong.items()], schema)
    if not checks:
        return found
    failures = df.select(F.explode(F.filter(F.array(*checks), lambda x: x.isNotNull())).alias("f")).select("f.*")
    return failures.unionByName(found) if wrong else failures


def require_valid(df: DataFrame, rules=MASTER_RULES) -> None:
    """Stop the pipeline when any rule fails in any row; the error names the failing checks.

    The label of users without one (-1) may fail: they are not trained on.
    """
    unlabelled = (F.col("column_name") == "is_churn") & (F.col("check_name") == "in_set") & F.col("value").eqNullSafe("-1")
    failures = validation_failures(df, rules).where(~unlabelled)
    summary = failures.groupBy("column_name", "check_name").count().collect()
    if summary:
        detail = ", ".join(f"{r['column_name']}:{r['check_name']}={r['count']}" for r in summary)
        raise ValidationError(f"master table failed validation: {detail}")
