"""Separates faulty rows of the raw tables from clean ones."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from churnwise.operators.memberships import real_date

DATE_COLUMNS = ("registration_init_time", "transaction_date", "membership_expire_date", "date")
ONE_ROW_PER_USER = ("members", "churn_labels")
OPTIONAL_COLUMNS = ("gender",)
MAX_SECONDS = 86400
BLOCK = 10_000


def judged_rows(table: DataFrame, name: str) -> DataFrame:
    """Each row of raw table ``name`` as it came, with ``reasons``: its faults, none for a clean row.

    Equal rows are counted first, so one that repeats millions of times is checked once. The first copy
    carries the row's own faults, further ones ``repeated_row`` as well.
    """
    columns = table.columns
    rows = table.groupBy(*columns).agg(F.count(F.lit(1)).alias("_copies"))
    dated = [c for c in columns if c in DATE_COLUMNS]
    faults = {
        "missing_value": [F.col(c).isNull() for c in columns if c not in OPTIONAL_COLUMNS],
        "bad_date": [F.col(c).isNotNull() & real_date(c).isNull() for c in dated],
        "bad_seconds": [~F.col(c).between(0, MAX_SECONDS) for c in columns if c == "total_secs"],
    }
    if name in ONE_ROW_PER_USER:
        faults["conflicting_rows"] = [F.count(F.lit(1)).over(Window.partitionBy("msno")) > 1]
    found = [
        F.when(F.coalesce(F.array_max(F.array(*checks)), F.lit(False)), F.lit(reason)) for reason, checks in faults.items() if checks
    ]
    own = rows.withColumn("_own", F.array_compact(F.array(*found)))
    # Copies are written out in blocks, so that no array grows with their number.
    blocks = own.withColumn("_block", F.explode(F.sequence(F.lit(0), F.floor((F.col("_copies") - 1) / BLOCK))))
    in_block = F.least(F.lit(BLOCK), F.col("_copies") - F.col("_block") * BLOCK)
    each = blocks.withColumn("_copy", F.explode(F.sequence(F.lit(1), in_block.cast("int"))))
    first = (F.col("_block") == 0) & (F.col("_copy") == 1)
    reasons = F.when(first, F.col("_own")).otherwise(F.array_append("_own", F.lit("repeated_row")))
    return each.select(*columns, reasons.alias("reasons"))


def fault_counts(judged: DataFrame) -> DataFrame:
    """``reason, rows``: a row counts under each of its faults, or as ``clean``."""
    reason = F.when(F.size("reasons") == 0, F.array(F.lit("clean"))).otherwise(F.col("reasons"))
    return judged.select(F.explode(reason).alias("reason")).groupBy("reason").agg(F.count(F.lit(1)).alias("rows"))
