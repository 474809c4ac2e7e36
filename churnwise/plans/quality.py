"""Data-quality jobs: table schemas, faulty raw rows, and the deployed model's inputs and results."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.operators import monitoring, quarantine
from churnwise.operators.validation import MASTER_RULES
from churnwise.plans.drift import traffic_log_parse
from churnwise.plans.features import _date, _digest
from churnwise.plans.inputs import gold, master_types, spine
from churnwise.session import output_root
from churnwise.sources.tables import RAW_SCHEMAS, RAW_TABLES, column_types, read_table, table_path, write_table


def check_table_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Required against found type of every column of the raw tables and the master table.

    The master table's types are those it gets from sound raw tables, so that a broken one is reported too.
    """
    checks = []
    for name in RAW_TABLES:
        expected = {f.name: f.dataType.simpleString() for f in RAW_SCHEMAS[name].fields}
        checks += [(name, *c) for c in column_types(spark.read.parquet(table_path(data_dir, name)), expected)]
    required = {rule.column: rule.dtype for rule in MASTER_RULES}
    checks += [("master", *c) for c in column_types(master_types(spark), required)]
    found = spark.createDataFrame(checks, "table_name string, column_name string, expected_type string, found_type string")
    return found.withColumn("valid", F.col("expected_type").eqNullSafe(F.col("found_type")))


def quarantine_raw_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the clean and the faulty rows of each raw table apart and counts the rows by fault.

    ``clean/<table>.parquet`` can be read like the raw table; ``quarantined/<table>.parquet`` has the reasons too.
    """
    out = posixpath.join(output_root(spark), "quarantine", _digest(data_dir))
    counts = []
    for name in RAW_TABLES:
        staged = posixpath.join(out, "judged", name)
        write_table(quarantine.judged_rows(read_table(spark, data_dir, name), name), staged)
        judged = spark.read.parquet(staged)
        write_table(judged.where("size(reasons) = 0").drop("reasons"), table_path(posixpath.join(out, "clean"), name))
        write_table(judged.where("size(reasons) > 0"), table_path(posixpath.join(out, "quarantined"), name))
        counts.append(quarantine.fault_counts(judged).select(F.lit(name).alias("table_name"), "reason", "rows"))
    first, *others = counts
    for other in others:
        first = first.unionByName(other)
    return first


def live_model_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily quality of the probabilities that the scoring service gave out, judged by what users did later."""
    return monitoring.live_model_performance(traffic_log_parse(spark, data_dir), spine(spark, data_dir))


def training_serving_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the feature values that callers send differ from those the model was trained on."""
    return monitoring.training_serving_skew(traffic_log_parse(spark, data_dir), gold(spark, data_dir))


def _faults_sql(name: str) -> str:
    columns = [f.name for f in RAW_SCHEMAS[name].fields]
    dates = [c for c in columns if c in quarantine.DATE_COLUMNS]
    missing = " OR ".join(f"{c} IS NULL" for c in columns if c != "gender")
    bad_date = " OR ".join(f"({c} IS NOT NULL AND ({c} = 19700101 OR ({_date(c)}) IS NULL))" for c in dates) or "false"
    seconds = "coalesce(total_secs NOT BETWEEN 0 AND 86400, false)" if "total_secs" in columns else "false"
    variants = "false"
    if name in quarantine.ONE_ROW_PER_USER:
        variants = f"msno IN (SELECT msno FROM (SELECT DISTINCT * FROM {name}) GROUP BY msno HAVING count(*) > 1)"
    return f"""
  SELECT '{name}' AS table_name, row_number() OVER (PARTITION BY {', '.join(columns)}) > 1 AS repeated_row,
         {variants} AS conflicting_rows, {missing} AS missing_value, {bad_date} AS bad_date, {seconds} AS bad_seconds
  FROM {name}"""


QUARANTINE_RAW_ROWS_SQL = f"""
WITH judged AS ({' UNION ALL '.join(map(_faults_sql, RAW_TABLES))}),
reasons AS (
  SELECT table_name, unnest(CASE WHEN repeated_row OR conflicting_rows OR missing_value OR bad_date OR bad_seconds
    THEN [CASE WHEN repeated_row THEN 'repeated_row' END, CASE WHEN conflicting_rows THEN 'conflicting_rows' END,
          CASE WHEN missing_value THEN 'missing_value' END, CASE WHEN bad_date THEN 'bad_date' END,
          CASE WHEN bad_seconds THEN 'bad_seconds' END] ELSE ['clean'] END) AS reason FROM judged)
SELECT table_name, reason, count(*) AS rows FROM reasons WHERE reason IS NOT NULL GROUP BY ALL"""
"""DuckDB reference for :func:`quarantine_raw_rows`."""
