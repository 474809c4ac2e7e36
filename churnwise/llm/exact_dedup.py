"""Exact deduplication with an extendible-hash index on shared files.

Texts are hashed; the leading bits of the hash address a bucket. The directory doubles until no
bucket holds more than its capacity, and buckets that were never overfull stay shared between
several addresses. Each bucket range is written by one owner task. Texts whose hashes collide
are chained: they are told apart by their bytes, never by the hash alone.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from churnwise.llm.common import ascii_lower, read, stored, whole_text

BUCKET_CAPACITY = 1 << 16


def _address(depth: int) -> Column:
    """The leading ``depth`` bits of the hash."""
    return F.shiftrightunsigned("hash", 64 - depth) if depth else F.lit(0).cast("long")


def directory(entries: DataFrame, capacity: int = BUCKET_CAPACITY) -> tuple[DataFrame, int]:
    """The directory over ``entries.hash`` and its depth: ``address``, ``bucket`` and ``local_depth``.

    Starts at the depth that an even spread would need and doubles while a bucket is overfull. A
    bucket that holds one hash only cannot be split and is left to its chain.
    """
    start = max(0, math.ceil(math.log2(max(1, entries.count()) / capacity)))
    depth = start
    while depth < 63:
        over = (
            entries.groupBy(_address(depth).alias("address"))
            .agg(F.count(F.lit(1)).alias("n"), F.min("hash").alias("lo"), F.max("hash").alias("hi"))
            .filter((F.col("n") > capacity) & (F.col("lo") != F.col("hi")))
        )
        if over.isEmpty():
            break
        depth += 1
    table = entries.groupBy(_address(depth).alias("address")).agg(F.count(F.lit(1)).alias("n"))
    local = F.lit(depth)
    for d in range(depth - 1, start - 1, -1):
        shared = F.sum("n").over(Window.partitionBy(F.shiftrightunsigned("address", depth - d)))
        local = F.when(shared <= capacity, F.lit(d)).otherwise(local)
    table = table.withColumn("local_depth", local)
    bucket = F.expr(f"shiftleft(shiftrightunsigned(address, {depth} - local_depth), {depth} - local_depth)")
    return table.select("address", bucket.alias("bucket"), "local_depth"), depth


def build_index(docs: DataFrame, capacity: int = BUCKET_CAPACITY) -> DataFrame:
    """One row per distinct text: ``bucket``, ``hash``, ``text_sha256``, ``keep_id`` and ``group_size``.

    Copies are combined before the shuffle, so a text that fills a third of the corpus sends one row
    per task. Grouping by the text itself compares bytes.
    """
    text = ascii_lower(whole_text())
    entries = stored(
        docs.select("doc_id", text.alias("body"))
        .groupBy(F.xxhash64("body").alias("hash"), "body")
        .agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        .select("hash", F.sha2("body", 256).alias("text_sha256"), "keep_id", "group_size")
    )
    buckets, depth = directory(entries, capacity)
    placed = entries.withColumn("address", _address(depth)).join(buckets, "address").drop("address")
    return stored(placed.repartitionByRange("bucket", "hash").sortWithinPartitions("bucket", "hash"))


def exact_duplicates(docs: DataFrame, capacity: int = BUCKET_CAPACITY) -> DataFrame:
    """One row per document with its group of equal texts; the largest ``doc_id`` of a group stays.

    Texts are equal when identical after lower-casing A-Z. A null text counts as empty. Rows that
    repeat a ``doc_id`` are kept as they come and are all marked alike; a group whose ids are all
    null keeps its rows. An empty table gives an empty result, and other columns are ignored.
    """
    index = build_index(docs, capacity)
    body = ascii_lower(whole_text())
    looked_up = docs.select("doc_id", F.xxhash64(body).alias("hash"), F.sha2(body, 256).alias("text_sha256"))
    return looked_up.join(index, ["hash", "text_sha256"]).select(
        "doc_id",
        "keep_id",
        "group_size",
        F.coalesce(F.col("doc_id") == F.col("keep_id"), F.col("keep_id").isNull()).alias("kept"),
        "text_sha256",
    )


def duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of equal texts over the whole ``documents`` table."""
    return exact_duplicates(read(spark, data_dir, "documents"))


DUPLICATE_DOCUMENTS_SQL = """
WITH t AS (
    SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS body
    FROM documents
)
SELECT doc_id, max(doc_id) OVER g AS keep_id, count(*) OVER g AS group_size,
       doc_id = max(doc_id) OVER g AS kept, sha256(body) AS text_sha256
FROM t WINDOW g AS (PARTITION BY body)
"""
