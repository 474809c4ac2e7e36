"""Sharding by proportional stratified interleaving.

The rows of each source are put in a seeded random order and get their fractional rank in it. Sorted
by that fraction, the sources interleave in proportion to their size, so that equal cuts give shards
whose mixture is that of the corpus.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.llm.common import read, stored, whole_text
from churnwise.operators.ordering import global_rank

SEED = 17


def assign_shards(docs: DataFrame, shards: int, seed: int = SEED) -> DataFrame:
    """``doc_id``, ``size``, ``text_crc32``, ``source``, ``shard`` and ``slot`` of every document.

    Row counts of any two shards differ by one at most, and each source is spread over the shards
    alike. ``slot`` numbers the rows of a shard from 0. Null texts are empty, null sources form one
    source of their own, repeated rows each get a place, and an empty table gives an empty result.
    """
    text = whole_text()
    rows = stored(
        docs.select(
            "doc_id",
            "source",
            F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("stratum"),
            (F.octet_length(text).cast("long") + 1).alias("size"),
            F.crc32(text).alias("text_crc32"),
            F.xxhash64(F.lit(seed), "doc_id").alias("shuffled"),
        )
    )
    order = ["shuffled", "doc_id", "text_crc32"]
    ranked = global_rank(rows, order, groups=["stratum"], rank_col="in_source")
    strata = rows.groupBy("stratum").agg(F.count(F.lit(1)).alias("in_stratum"))
    mixed = ranked.join(strata, "stratum").withColumn(
        "fraction", (F.col("in_source") - 0.5) / F.col("in_stratum")
    )
    total = rows.count()
    place = F.col("place") - 1
    shard = F.expr(f"(place - 1) * {shards} div {max(total, 1)}")
    first = F.expr(f"(shard * {total} + {shards - 1}) div {shards}")
    return (
        global_rank(mixed, ["fraction", *order], rank_col="place")
        .withColumn("shard", shard)
        .select(
            "doc_id", "size", "text_crc32", "source", F.col("shard").cast("int"), (place - first).alias("slot")
        )
    )


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Puts the whole ``documents`` table into eight shards with equal row counts."""
    placed = assign_shards(read(spark, data_dir, "documents"), shards=8)
    return placed.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "source",
    )
