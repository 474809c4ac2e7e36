"""Fill-in-the-middle training texts: the middle of a text moves to its end, behind marks.

A batch of texts is one array of bytes. Every byte moves by the displacement of its piece (prefix, middle
or suffix). A difference array holds the changes of the displacement where pieces start; its running sum
gives each byte's place, and one numpy scatter writes all texts of the batch. The way back finds the marks,
derives the same displacements and gathers the bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.llm.common import read, whole_text

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
_MARK = 3  # bytes of a mark
PLAIN, PREFIX_FIRST, SUFFIX_FIRST = "plain", "psm", "spm"
#: Per cent of the texts that stay as they are, and of the others those that start with the suffix.
PLAIN_SHARE = 10
SUFFIX_FIRST_SHARE = 20
_BATCH_BYTES = 1 << 24  # texts rearranged at a time; a longer text is alone
_WINDOW = 1 << 20  # bytes moved at a time


def _bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string array and the offsets of its texts."""
    texts = texts.cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def _texts(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(
        pa.large_string(), len(offsets) - 1, [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    ).cast(pa.string())


def _slices(texts: pa.Array) -> Iterator[slice]:
    """Cuts a batch into runs of texts of bounded size."""
    ends, start = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False)), 0
    while start < len(ends):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + _BATCH_BYTES, side="right")))
        yield slice(start, stop)
        start = stop


def _byte_places(data: np.ndarray, characters: np.ndarray) -> np.ndarray:
    """Where in the bytes the characters with the given ascending numbers start."""
    places, seen = np.full(len(characters), len(data)), 0
    for low in range(0, len(data), _WINDOW):
        starts = np.flatnonzero((data[low : low + _WINDOW] & 0xC0) != 0x80)
        first, last = np.searchsorted(characters, [seen, seen + len(starts)])
        places[first:last] = low + starts[characters[first:last] - seen]
        seen += len(starts)
    return places


def _displacements(starts: np.ndarray, shifts: np.ndarray, size: int) -> Iterator[tuple[int, int, np.ndarray]]:
    """The new place of every byte, a window at a time, for pieces that start in ascending order."""
    changes, shift = np.diff(shifts, prepend=0), 0
    for low in range(0, size, _WINDOW):
        high = min(low + _WINDOW, size)
        first, last = np.searchsorted(starts, [low, high])
        difference = np.zeros(high - low, np.int64)
        np.add.at(difference, starts[first:last] - low, changes[first:last])
        difference[0] += shift
        moved = np.cumsum(difference)
        shift = moved[-1]
        yield low, high, moved + np.arange(low, high)


def _pieces(offsets, moved_offsets, prefix, middle, suffix, form) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where the pieces start in the texts, how far they move, and where the three marks go."""
    starts = np.stack([offsets[:-1], offsets[:-1] + prefix, offsets[:-1] + prefix + middle], axis=1)
    begin, plain, swapped = moved_offsets[:-1], form == PLAIN, form == SUFFIX_FIRST
    prefix_at = begin + _MARK + np.where(swapped, suffix + _MARK, 0)
    suffix_at = begin + _MARK + np.where(swapped, 0, prefix + _MARK)
    middle_at = begin + 3 * _MARK + prefix + suffix
    places = np.stack([prefix_at, middle_at, suffix_at], axis=1)
    shifts = np.where(plain[:, None], begin[:, None] - offsets[:-1, None], places - starts)
    return starts.ravel(), shifts.ravel(), places[~plain] - _MARK


def rearrange(texts: pa.Array, characters: np.ndarray, first: np.ndarray, second: np.ndarray, form: np.ndarray) -> pa.Array:
    """The texts with the characters between both cuts behind a mark at the end, unless the form is plain."""
    data, offsets = _bytes(texts)
    before = np.cumsum(characters) - characters
    cuts = _byte_places(data, np.stack([before + first, before + second], axis=1).ravel()).reshape(-1, 2)
    cuts = np.minimum(cuts, offsets[1:, None])
    prefix, middle, suffix = cuts[:, 0] - offsets[:-1], cuts[:, 1] - cuts[:, 0], offsets[1:] - cuts[:, 1]
    moved_offsets = offsets + np.concatenate([[0], np.cumsum(np.where(form == PLAIN, 0, 3 * _MARK))])
    starts, shifts, marks = _pieces(offsets, moved_offsets, prefix, middle, suffix, form)
    out = np.empty(moved_offsets[-1], np.uint8)
    for low, high, place in _displacements(starts, shifts, len(data)):
        out[place] = data[low:high]
    for column, mark in enumerate((PREFIX, MIDDLE, SUFFIX)):
        out[marks[:, column, None] + np.arange(_MARK)] = np.frombuffer(mark.encode(), np.uint8)
    return _texts(out, moved_offsets)


def restore(outputs: pa.Array, form: np.ndarray) -> pa.Array:
    """The original texts, from rearranged ones and their forms alone."""
    data, moved_offsets = _bytes(outputs)
    found = outputs.cast(pa.large_binary())
    at = {m: pc.find_substring(found, m.encode()).to_numpy(zero_copy_only=False) for m in (PREFIX, SUFFIX, MIDDLE)}
    size, plain, swapped = np.diff(moved_offsets), form == PLAIN, form == SUFFIX_FIRST
    second = np.where(swapped, at[PREFIX], at[SUFFIX])
    head, tail = second - _MARK, at[MIDDLE] - second - _MARK
    prefix = np.where(plain, size, np.where(swapped, tail, head))
    suffix = np.where(plain, 0, np.where(swapped, head, tail))
    middle = np.where(plain, 0, size - at[MIDDLE] - _MARK)
    offsets = np.concatenate([[0], np.cumsum(prefix + middle + suffix)])
    starts, shifts, _ = _pieces(offsets, moved_offsets, prefix, middle, suffix, form)
    out = np.empty(offsets[-1], np.uint8)
    for low, high, place in _displacements(starts, shifts, len(out)):
        out[low:high] = data[place]
    return _texts(out, offsets)


def fill_in_middle(docs: DataFrame, seed: str = "1") -> DataFrame:
    """``doc_id``, ``n`` (characters), ``form``, ``prefix_chars``, ``middle_chars`` and ``output`` of every document.

    The cuts and the form are drawn from a hash of ``seed`` and ``doc_id``, so that they are the same on every run.
    A null text is empty, and a null ``doc_id`` draws as an empty one. Empty texts and texts that spell a
    mark stay plain. Repeated rows each give a row, and an empty table gives an empty result.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draw = [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]
    text, n = F.col("text"), F.col("n")
    marked = text.contains(PREFIX) | text.contains(SUFFIX) | text.contains(MIDDLE)
    form = (
        F.when((n == 0) | marked | (draw[2] % 100 >= 100 - PLAIN_SHARE), PLAIN)
        .when(draw[3] % 100 < SUFFIX_FIRST_SHARE, SUFFIX_FIRST)
        .otherwise(PREFIX_FIRST)
    )
    cuts = [d % (n + 1) for d in draw[:2]]
    drawn = (
        docs.select("doc_id", whole_text().alias("text"))
        .withColumn("n", F.length("text").cast("long"))
        .select("doc_id", "text", "n", form.alias("form"), F.least(*cuts).alias("first"), F.greatest(*cuts).alias("second"))
    )

    def move(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in _slices(batch.column("text")):
                part = batch.slice(rows.start, rows.stop - rows.start)
                n, first, second = (part.column(c).to_numpy() for c in ("n", "first", "second"))
                form = part.column("form").to_numpy(zero_copy_only=False)
                output = rearrange(part.column("text"), n, first, second, form)
                plain = form == PLAIN
                chars = [pa.array(c, pa.int64(), mask=plain) for c in (first, second - first)]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("n"), part.column("form"), *chars, output],
                    names=["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"],
                )

    schema = docs.select("doc_id").schema.add("n", "long").add("form", "string")
    return drawn.mapInArrow(move, schema.add("prefix_chars", "long").add("middle_chars", "long").add("output", "string"))


def restored(made: DataFrame) -> DataFrame:
    """Adds ``text``, rebuilt from ``output`` and ``form`` alone."""

    def back(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in _slices(batch.column("output")):
                part = batch.slice(rows.start, rows.stop - rows.start)
                text = restore(part.column("output"), part.column("form").to_numpy(zero_copy_only=False))
                yield pa.RecordBatch.from_arrays([*part.columns, text], names=[*part.schema.names, "text"])

    return made.mapInArrow(back, made.withColumn("text", F.lit(None).cast("string")).schema)


def middle_filled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Form, piece lengths and hashes of the rearranged and the rebuilt text of every document."""
    made = restored(fill_in_middle(read(spark, data_dir, "documents")))
    return made.select(
        "doc_id",
        "n",
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2("text", 256).alias("restored_sha256"),
    )
