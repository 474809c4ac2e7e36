"""Prepares a text corpus for training: from raw documents to packed token sequences.

Documents without any recognisable language go first, then exact copies, near copies and documents that
hold benchmark items; what is left is packed. Each stage works on all that the one before it kept.
The first stage numbers the rows, and the later ones drop rows by that number: a ``doc_id`` may be missing
or stand for several rows. Null texts go first; a stage gives an empty table for an empty one, and further
columns stay as they are.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.llm import decontamination, exact_dedup, language_id, packing, simhash
from churnwise.llm.common import read, stored


ROW = "_corpus_row"
"""The column of row numbers, from the first stage on."""


def _numbered(docs: DataFrame) -> DataFrame:
    """Adds ```_corpus_row```, unique and in the order of ``doc_id``. Written once, so that it never changes."""
    keys = ["doc_id", ROW]
    docs = docs.withColumn(ROW, F.monotonically_increasing_id())
    ordered = docs.repartitionByRange(*keys).sortWithinPartitions(*keys)
    return stored(ordered.withColumn(ROW, F.monotonically_increasing_id()))


def _by_row(docs: DataFrame) -> DataFrame:
    """The documents with their row number as ``doc_id``."""
    return docs.withColumn("doc_id", F.col(ROW))


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """The rows whose number is not rejected. The numbers are written first, so that Spark knows their size."""
    rows = stored(rejected.select(F.col("doc_id").alias(ROW)).distinct())
    return docs.join(rows, ROW, "left_anti").select(docs.columns)


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents in which no language can be recognised: null, empty and letterless texts.

    Without any labelled document no language can be learned; every text with a letter stays then.
    """
    docs = _numbered(docs)
    model = language_id.train(docs)
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    found = language_id.predict(_by_row(docs), model)
    return _without(docs, found.filter(F.col("lang_pred") == language_id.UNDETERMINED))


def unique_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps the document with the largest id of each group of equal texts."""
    return _without(docs, exact_dedup.exact_duplicates(_by_row(docs)).filter(~F.col("kept")))


def no_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near duplicates.

    Null and empty texts, which earlier stages drop, count as near duplicates of each other.
    """
    return _without(docs, simhash.near_duplicates(_by_row(docs)).filter("doc_id != component_id"))


def no_benchmark_items(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that hold a benchmark item, whole or in part, with few edits.

    Null and blank items are not searched for, and null texts hold nothing.
    """
    return _without(docs, decontamination.contaminated(_by_row(docs), read(spark, data_dir, "benchmark")))


def packed_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Places the documents' tokens in training sequences.

    A row without ``doc_id`` is packed like any other; a null text is an empty document, which is its end mark.
    """
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE))


STAGES = [
    ("language_id", known_language),
    ("exact_dedup", unique_texts),
    ("near_dedup", no_near_copies),
    ("decontamination", no_benchmark_items),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies all stages to the ``documents`` table; each stage's result is written before the next one."""
    docs = read(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir))
    return docs
