"""Quality rules for documents: repetition inside a text, and lines that many documents of a host share.

One pass measures each text and hashes its normalised lines. Menus, notices and other lines that a host puts
on many of its pages are found by counting distinct documents per host and line. They do not count as
content: a document that has little else is rejected.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.llm.common import read, stored, whole_text

WINDOW = 8
MIN_WORDS = 20
MAX_REPEATED = 30  # per cent of the words
#: A line is a host's boilerplate if this many of its documents hold it, and this share of them.
LINE_DOCUMENTS = 5
LINE_SHARE = 0.1
#: A document is depleted if boilerplate makes up more than this share of its words.
MAX_BOILERPLATE = 0.5
_SYMBOLS = b"#*$%&|<>"


def repeated_words(words: list[bytes], window: int = WINDOW) -> int:
    """How many words lie in a run of ``window`` words that occurs twice or more; ``window`` is a power of two."""
    numbers: dict[bytes, int] = {}
    runs = np.array([numbers.setdefault(word, len(numbers)) for word in words], np.int64)
    length = 1
    while length < window and len(runs) > length:  # numbers of runs twice as long, from pairs of numbers
        pairs = runs[:-length] * len(words) + runs[length:]
        _, runs, counts = np.unique(pairs, return_inverse=True, return_counts=True)
        length *= 2
    if length < window or len(numbers) == 0 or counts.max() < 2:
        return 0
    starts = np.flatnonzero(counts[runs] > 1)
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + window, -1)
    return int((np.cumsum(change) > 0).sum())


def line_hash(words: list[bytes]) -> int:
    """Hash of a line, alike for lines that differ in A-Z case and white space only."""
    return xxhash.xxh3_64_intdigest(b" ".join(words).lower()) - (1 << 63)


def measure(text: str) -> dict:
    """The measures of one text, its own hash, and the hashes and word counts of its lines."""
    data = text.encode("utf-8", "replace")
    lines = data.split(b"\n")
    by_line = [line.split() for line in lines]
    words = [word for line in by_line for word in line]
    spoken = [line for line, found in zip(lines, by_line) if found]
    own: Counter[int] = Counter()
    for found in by_line:
        if found:
            own[line_hash(found)] += len(found)
    return {
        "n_words": len(words),
        "word_chars": len(text) - len(data) + sum(map(len, words)),  # white space takes a byte a character
        "n_symbols": len(data) - len(data.translate(None, _SYMBOLS)),
        "n_dup_lines": len(spoken) - len(set(spoken)),
        "n_repeat_words": repeated_words(words),
        "text_hash": xxhash.xxh3_64_intdigest(data) - (1 << 63),
        "lines": list(own.items()),
    }


_MEASURES = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, text_hash long, "
    "lines array<struct<line: long, words: long>>"
)


def measured_documents(docs: DataFrame) -> DataFrame:
    """``row`` (a number of its own for every row), ``doc_id``, ``host`` and the measures of each text."""
    rows = docs.select(
        F.monotonically_increasing_id().alias("row"),
        "doc_id",
        F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit("")).alias("host"),
        whole_text().alias("text"),
    )
    schema = rows.drop("text").schema
    line = pa.list_(pa.struct([("line", pa.int64()), ("words", pa.int64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            found = [measure(text.as_py()) for text in batch.column("text")]
            values = {name: [m[name] for m in found] for name in found[0]}
            lines = pa.array([[{"line": h, "words": n} for h, n in own] for own in values.pop("lines")], line)
            kept = {name: batch.column(name) for name in ("row", "doc_id", "host")}
            yield pa.RecordBatch.from_pydict(kept | {k: pa.array(v, pa.int64()) for k, v in values.items()} | {"lines": lines})

    return rows.mapInArrow(run, ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema) + ", " + _MEASURES)


def boilerplate_lines(measured: DataFrame, min_documents: int = LINE_DOCUMENTS, min_share: float = LINE_SHARE) -> DataFrame:
    """``host`` and ``line`` of the lines that too many distinct documents of a host hold; copies of a text count once."""
    texts = measured.groupBy("host", "text_hash").agg(F.first("lines").alias("lines"))
    documents = texts.groupBy("host").agg(F.count(F.lit(1)).alias("documents"))
    holders = texts.select("host", F.explode("lines.line").alias("line")).groupBy("host", "line").agg(F.count(F.lit(1)).alias("n"))
    common = holders.filter(F.col("n") >= min_documents).join(documents, "host")
    return common.filter(F.col("n") >= min_share * F.col("documents")).select("host", "line")


def judge_documents(docs: DataFrame, max_boilerplate: float = MAX_BOILERPLATE) -> DataFrame:
    """The measures of every document, ``n_boilerplate_words``, ``base_failed`` and ``kept``.

    ``source`` is the host; rows without one share a host of their own. ``base_failed`` marks texts of fewer than
    20 words or with over 30% of them in repeated runs of eight. Such texts and depleted ones are not kept. A
    null text is empty, and so has no words. Repeated rows each give a row with the same verdict, and an
    empty table gives an empty result.
    """
    measured = stored(measured_documents(docs))
    held = measured.select("row", "host", F.inline("lines"))
    depletion = held.join(boilerplate_lines(measured), ["host", "line"]).groupBy("row").agg(F.sum("words").alias("common"))
    words, common = F.col("n_words"), F.coalesce("common", F.lit(0))
    return (
        measured.drop("lines", "text_hash")
        .join(depletion, "row", "left")
        .withColumn("n_boilerplate_words", common)
        .withColumn("base_failed", (words < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED * words))
        .withColumn("kept", ~F.col("base_failed") & (common <= max_boilerplate * words))
        .drop("row", "host", "common")
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and verdict of every document."""
    return judge_documents(read(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "n_boilerplate_words",
    )
