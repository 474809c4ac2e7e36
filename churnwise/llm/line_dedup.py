"""Removal of lines that repeat across documents, with two Bloom filters.

A first pass marks each line's hash in a filter of lines seen once and, when it is there already, in a
second filter of lines seen twice. Tasks send the marks of their own documents to the owners of the
filter's segments, who put them together. Only lines in the second filter can repeat; they alone are
shuffled, compared by their characters and counted, and their last document is chosen.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.llm.common import read, stored, whole_text

MIN_CHARS = 40
MIN_DOCUMENTS = 5
#: Bits per expected line in each filter, and the largest filter (64 MB), which bounds the broadcast.
BITS_PER_LINE = 16
MAX_FILTER_BITS = 1 << 29
_SEGMENT_BITS = 1 << 20


def line_key(line: bytes, min_chars: int = MIN_CHARS) -> bytes | None:
    """What makes lines equal: no ASCII white space at the ends, A-Z lower-cased; None if too short."""
    key = line.strip().lower()
    if len(key) < min_chars or not key.isascii() and len(key.decode("utf-8", "replace")) < min_chars:
        return None
    return key


def _keys(text: str | None, min_chars: int) -> set[bytes]:
    lines = (text or "").encode("utf-8", "replace").split(b"\n")
    return {key for line in lines if (key := line_key(line, min_chars)) is not None}


def _filter_bits(docs: DataFrame, min_chars: int) -> int:
    """A power of two with ``BITS_PER_LINE`` bits for each line that the texts have room for."""
    chars = docs.agg(F.sum(F.length("text"))).first()[0] or 0
    wanted = BITS_PER_LINE * chars // (2 * min_chars)
    return max(_SEGMENT_BITS, min(MAX_FILTER_BITS, 1 << int(wanted).bit_length()))


def seen_twice(docs: DataFrame, min_chars: int = MIN_CHARS) -> np.ndarray:
    """The packed bits of the filter of lines that more than one document may hold."""
    bits = _filter_bits(docs, min_chars)
    shift = np.uint64(64 - (bits.bit_length() - 1))

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes = [xxhash.xxh3_64_intdigest(k) for t in batch.column("text") for k in _keys(t.as_py(), min_chars)]
            at, n = np.unique(np.array(hashes, np.uint64) >> shift, return_counts=True)
            segment = (at // _SEGMENT_BITS).astype(np.int32)
            cuts = np.flatnonzero(np.diff(segment)) + 1
            groups = [g for g in np.split(np.arange(len(at)), cuts) if len(g)]
            inside = (at % _SEGMENT_BITS).astype(np.uint32) * np.uint32(2) + (n > 1).astype(np.uint32)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([int(segment[g[0]]) for g in groups], pa.int32()),
                    pa.array([inside[g].tobytes() for g in groups], pa.binary()),
                ],
                names=["segment", "marks"],
            )

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        once: dict[int, np.ndarray] = {}
        twice: dict[int, np.ndarray] = {}
        for batch in batches:
            for segment, marks in zip(batch.column("segment").to_pylist(), batch.column("marks")):
                found = np.frombuffer(marks.as_py(), np.uint32)
                if segment not in once:
                    once[segment], twice[segment] = np.zeros((2, _SEGMENT_BITS), bool)
                at = found >> np.uint32(1)
                twice[segment][at] |= once[segment][at] | (found & np.uint32(1)).astype(bool)
                once[segment][at] = True
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(twice), pa.int32()), pa.array([np.packbits(b).tobytes() for b in twice.values()], pa.binary())],
            names=["segment", "bits"],
        )

    schema = "segment int, marks binary"
    segments = docs.select("text").mapInArrow(mark, schema).repartition("segment").mapInArrow(merge, "segment int, bits binary")
    twice = np.zeros(bits // 8, np.uint8)
    for row in segments.toLocalIterator():
        first = row["segment"] * (_SEGMENT_BITS // 8)
        twice[first : first + _SEGMENT_BITS // 8] = np.frombuffer(bytes(row["bits"]), np.uint8)
    return twice


def _suspects(docs: DataFrame, min_chars: int) -> DataFrame:
    """``doc_id`` and ``line`` of every line that the second filter holds, once per document."""
    held = docs.sparkSession.sparkContext.broadcast(seen_twice(docs, min_chars))

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        twice = held.value
        shift = np.uint64(64 - ((8 * len(twice)).bit_length() - 1))
        for batch in batches:
            ids, lines = [], []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                keys = _keys(text.as_py(), min_chars)
                ids += [doc_id] * len(keys)
                lines += keys
            at = np.array([xxhash.xxh3_64_intdigest(k) for k in lines], np.uint64) >> shift
            hit = (twice[at >> np.uint64(3)] >> (7 - (at & np.uint64(7))).astype(np.uint8)) & 1
            mask = pa.array(hit.astype(bool))
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()).filter(mask), pa.array(lines, pa.binary()).filter(mask)],
                names=["doc_id", "line"],
            )

    return docs.mapInArrow(probe, "doc_id long, line binary")


def drop_repeated_lines(
    docs: DataFrame, min_chars: int = MIN_CHARS, min_documents: int = MIN_DOCUMENTS
) -> DataFrame:
    """``doc_id``, ``text`` without repeated lines, ``n_lines`` (before) and ``n_dropped``.

    A line of at least ``min_chars`` characters that at least ``min_documents`` documents hold stays only
    in the one with the largest ``doc_id``, as often as it stands there. A null or empty text is one empty
    line. Rows that repeat a ``doc_id`` count as documents of their own and are cut alike; rows without
    ``doc_id`` keep their lines. An empty table gives an empty result.
    """
    slim = docs.select(F.col("doc_id").cast("long"), "text")
    suspects = stored(_suspects(slim, min_chars))
    repeated = (
        suspects.groupBy("line")
        .agg(F.count(F.lit(1)).alias("n"), F.max("doc_id").alias("keep_id"))
        .filter(F.col("n") >= min_documents)
    )
    drops = (
        suspects.join(repeated, "line")
        .filter("doc_id != keep_id")
        .groupBy("doc_id")
        .agg(F.collect_set(F.xxhash64("line")).alias("drops"))  # a document's own lines at most
    )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, lines, dropped = [], [], []
            for text, drops in zip(batch.column("text"), batch.column("drops")):
                text, drops = text.as_py(), drops.as_py()
                n = text.count("\n") + 1
                if drops:
                    drops = set(drops)
                    kept = [x for x in text.split("\n") if _signed(line_key(x.encode("utf-8", "replace"), min_chars)) not in drops]
                    text = "\n".join(kept)
                    dropped.append(n - len(kept))
                else:
                    dropped.append(0)
                texts.append(text)
                lines.append(n)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(texts, pa.string()), pa.array(lines, pa.int64()), pa.array(dropped, pa.int64())],
                names=["doc_id", "text", "n_lines", "n_dropped"],
            )

    joined = slim.withColumn("text", whole_text()).join(drops, "doc_id", "left").select("doc_id", "text", "drops")
    return joined.mapInArrow(cut, "doc_id long, text string, n_lines long, n_dropped long")


def _signed(key: bytes | None) -> int | None:
    """The hash that Spark's ``xxhash64`` gives the same bytes."""
    if key is None:
        return None
    value = xxhash.xxh64_intdigest(key, 42)
    return value - (1 << 64) if value >> 63 else value


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line counts and the hash of what is left of every document."""
    cleaned = drop_repeated_lines(read(spark, data_dir, "documents"))
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


DEDUPLICATED_LINES_SQL = r"""
WITH lines AS (
    SELECT doc_id, unnest(string_split(coalesce(text, ''), chr(10))) AS line,
           generate_subscripts(string_split(coalesce(text, ''), chr(10)), 1) AS position
    FROM documents
), keyed AS (
    SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM lines
), repeated AS (
    SELECT key, max(doc_id) AS keep_id FROM keyed
    WHERE length(key) >= 40 GROUP BY key HAVING count(DISTINCT doc_id) >= 5
), marked AS (
    SELECT k.*, r.key IS NOT NULL AND k.doc_id <> r.keep_id AS dropped FROM keyed k LEFT JOIN repeated r USING (key)
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY position) FILTER (NOT dropped), '')) AS kept_sha256
FROM marked GROUP BY doc_id
"""
