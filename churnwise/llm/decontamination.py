"""Benchmark decontamination by the q-gram lemma.

A passage within ``k`` edits of a text of ``m`` characters shares at least ``m - q + 1 - k * q`` of the
text's q-grams with it, all within a narrow band of diagonals (position in the document less position
in the text). Items are cut into overlapping windows, so that a part of an item is found too. Shared
q-grams are counted in overlapping bands; bands that reach the bound are verified by a banded alignment,
which gives the number of edits. Items too short for edits are looked up as they are, at word borders.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.llm.common import read

Q = 9
#: Edits allowed per character.
EDIT_RATE = 0.05
#: Shorter items must occur without edits, between word borders.
MIN_EDITED_CHARS = 50
#: Items are searched for in windows of this length that start every half of it.
WINDOW = 100
#: Characters of benchmark text that are searched for, and broadcast, in one pass over the documents.
BLOCK_CHARS = 2_000_000
_FILTER_BITS = 22
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_REACH = WINDOW + int(WINDOW * EDIT_RATE)
_PAIRS = 1 << 20  # equal q-grams of a document and the benchmark that are counted at a time


def characters(text: str) -> np.ndarray:
    """Code points with A-Z lower-cased and ASCII white space read as blanks; positions stay."""
    chars = np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32).copy()
    chars[(chars >= 65) & (chars <= 90)] += np.uint32(32)
    chars[(chars >= 9) & (chars <= 13)] = 32
    return chars


def qgrams(chars: np.ndarray, q: int = Q) -> np.ndarray:
    """A 64-bit hash of the q-gram at each position."""
    if len(chars) < q:
        return np.empty(0, np.uint64)
    out, done, code, size = None, 0, chars.astype(np.uint64), 1
    while done < q:  # q is put together from powers of two
        if q & size:
            part = code[done : len(chars) - q + done + 1]
            out = part.copy() if out is None else (out ^ (out >> np.uint64(29))) * _FACTOR + part
            done += size
        if done < q:
            code = (code[:-size] ^ (code[:-size] >> np.uint64(29))) * _FACTOR + code[size:]
            size *= 2
    return (out ^ (out >> np.uint64(32))) * _FACTOR


def windows(chars: np.ndarray) -> list[np.ndarray]:
    """Overlapping windows that cover the text; a shorter text is its own window."""
    last = max(0, len(chars) - WINDOW)
    return [chars[start : start + WINDOW] for start in [*range(0, last, WINDOW // 2), last]]


@dataclass
class ItemIndex:
    """A block of items: their texts, the longer ones as a whole and in windows with their sorted q-grams, the short ones.

    ``owners`` lists the items that hold a window; equal windows are kept once. ``bound`` is the number of q-grams that
    a passage must share with a window.
    """

    ids: list
    texts: list[np.ndarray]
    windows: list[np.ndarray]
    owners: list[list[int]]
    codes: np.ndarray
    window: np.ndarray
    position: np.ndarray
    seen: np.ndarray
    edits: np.ndarray
    bound: np.ndarray
    short: ahocorasick.Automaton | None

    @cached_property
    def least(self) -> int:
        """How many q-grams a passage to be found shares at least within some stretch of a window's length."""
        stretches = -(-(np.array([len(w) for w in self.windows]) + self.edits) // _REACH)
        return max(1, int((self.bound // stretches).min()))

    @classmethod
    def build(cls, items: list[tuple[object, str]], q: int, edit_rate: float) -> ItemIndex:
        texts = [characters(text) for _, text in items]
        owners: dict[bytes, list[int]] = {}
        short: dict[str, list[int]] = {}
        for i, chars in enumerate(texts):
            if len(chars) < max(MIN_EDITED_CHARS, 2 * q):
                short.setdefault(_string(chars).strip(), []).append(i)
            else:
                for window in {w.tobytes() for w in (chars, *windows(chars))}:
                    owners.setdefault(window, []).append(i)
        found = [np.frombuffer(w, np.uint32) for w in owners]
        grams = [qgrams(w, q) for w in found] or [np.empty(0, np.uint64)]
        codes = np.concatenate(grams)
        window = np.repeat(np.arange(len(grams), dtype=np.int32), [len(g) for g in grams])
        position = np.concatenate([np.arange(len(g), dtype=np.int32) for g in grams])
        order = np.argsort(codes, kind="stable")
        seen = np.zeros(1 << _FILTER_BITS, bool)
        seen[codes >> np.uint64(64 - _FILTER_BITS)] = True
        sizes = np.array([len(w) for w in found], np.int64)
        # The bound must stay above zero for the lemma to filter.
        edits = np.minimum((sizes * edit_rate).astype(np.int64), (sizes - q) // q)
        bound = sizes - q + 1 - edits * q
        automaton = None
        short.pop("", None)
        if short:
            automaton = ahocorasick.Automaton()
            for text, numbers in short.items():
                automaton.add_word(text, (len(text), numbers))
            automaton.make_automaton()
        ids = [i for i, _ in items]
        return cls(ids, texts, found, list(owners.values()), codes[order], window[order], position[order], seen, edits, bound, automaton)


def _string(chars: np.ndarray) -> str:
    return chars.tobytes().decode("utf-32-le", "replace")


def aligned(item: np.ndarray, region: np.ndarray, diagonal: int, band: int, edits: int) -> tuple[int, int, int] | None:
    """The best alignment of the whole item inside ``region`` with at most ``edits`` edits.

    Only diagonals ``diagonal`` to ``diagonal + band`` are filled in. Returns the start and end in the
    region and the number of edits, or None.
    """
    width, far = band + 1, len(item) + 1
    at = diagonal + np.arange(width)
    cost = np.where((at >= 0) & (at <= len(region)), 0, far)
    start = at.copy()
    steps, up, from_up = np.arange(width), np.full(width, far), np.zeros(width, np.int64)
    for i, char in enumerate(item):
        here = at + i  # region index that this row's diagonal step takes
        inside = (here >= 0) & (here < len(region))
        same = np.zeros(width, bool)
        same[inside] = region[here[inside]] == char
        best = np.where(inside, cost + ~same, far)
        origin = start.copy()
        up[:-1] = cost[1:] + 1
        from_up[:-1] = start[1:]
        take = up < best
        best, origin = np.where(take, up, best), np.where(take, from_up, origin)
        # Characters that only the document has: each costs one, carried along the row.
        run = np.minimum.accumulate(best - steps)
        source = np.maximum.accumulate(np.where(best - steps == run, steps, 0))
        cost, start = run + steps, origin[source]
        ends = here + 1
        cost = np.where((ends >= 0) & (ends <= len(region)), np.minimum(cost, far), far)
        if cost.min() > edits:
            return None
    k = int(cost.argmin())
    return int(start[k]), int(at[k] + len(item)), int(cost[k])


def _dense(places: np.ndarray, index: ItemIndex) -> bool:
    """Whether some stretch of a window's length has as many of the places as any passage to be found has in one."""
    n = index.least
    return bool((places[n - 1 :] - places[: max(0, len(places) - n + 1)] < _REACH).any())


def _candidates(chars: np.ndarray, index: ItemIndex, q: int) -> list[tuple[int, int, int]]:
    """Windows and bands of the text that share enough q-grams: (shared, window, band), the most alike first.

    Equal q-grams are counted a bounded number at a time; the parts of the text overlap by the longest item and its edits.
    """
    grams = qgrams(chars, q)
    maybe = np.flatnonzero(index.seen[grams >> np.uint64(64 - _FILTER_BITS)])
    if not index.windows or not _dense(maybe, index):
        return []
    lo = np.searchsorted(index.codes, grams[maybe])
    n = np.searchsorted(index.codes, grams[maybe], "right") - lo
    maybe, lo, n = maybe[n > 0], lo[n > 0], n[n > 0]
    longest = max(map(len, index.windows)) + int(index.edits.max())
    upto, found, first = np.cumsum(n), {}, 0
    span = 2 * (len(chars) + longest) + 4
    while first < len(maybe):
        before = upto[first] - n[first]
        last = max(np.searchsorted(upto, before + _PAIRS), np.searchsorted(maybe, maybe[first] + 2 * longest))
        part = slice(first, int(last))
        counts = n[part]
        entry = np.repeat(lo[part] - np.r_[0, np.cumsum(counts)[:-1]], counts) + np.arange(counts.sum())
        window = index.window[entry].astype(np.int64)
        # Bands are 2(k + 1) wide and start every k + 1 diagonals, so that one holds all of an alignment.
        band = (np.repeat(maybe[part], counts) - index.position[entry]) // (index.edits[window] + 1)
        keys = np.concatenate([window * span + band, window * span + band - 1]) + span // 2
        keys, shared = np.unique(keys, return_counts=True)
        window, band = keys // span, keys % span - span // 2
        enough = shared >= index.bound[window]
        for w, b, count in zip(window[enough].tolist(), band[enough].tolist(), shared[enough].tolist()):
            found[w, b] = max(count, found.get((w, b), 0))
        first = len(maybe) if last >= len(maybe) else int(np.searchsorted(maybe, maybe[last] - longest))
    return sorted(((count, w, b) for (w, b), count in found.items()), key=lambda c: (-c[0], c[2], c[1]))


def leaks(text: str, index: ItemIndex, q: int = Q) -> list[tuple[int, int, int, int, bool]]:
    """Items found in a text: item number, start, end (exclusive), edits, and whether the whole item is there."""
    chars = characters(text)
    best: dict[int, tuple[int, int, int, int, bool]] = {}
    for _, w, b in _candidates(chars, index, q):
        owners = [i for i in index.owners[w] if i not in best or not best[i][4]]
        if not owners:
            continue
        k = int(index.edits[w])
        part = aligned(index.windows[w], chars, b * (k + 1), 2 * (k + 1) - 1, k)
        if part is None:
            continue
        for i in owners:
            whole = len(index.texts[i]) == len(index.windows[w])
            if whole or i not in best:
                best[i] = (i, *part, whole)
    if index.short is not None:
        plain = _string(chars)
        for end, (size, numbers) in index.short.iter(plain):
            start, end = end + 1 - size, end + 1
            if not (start and plain[start - 1].isalnum() or plain[end : end + 1].isalnum()):
                for i in numbers:
                    best.setdefault(i, (i, start, end, 0, True))
    return [best[i] for i in sorted(best)]


def _blocks(benchmark: DataFrame) -> Iterator[list[tuple[object, str]]]:
    """The items in blocks of bounded size."""
    block, size = [], 0
    for row in benchmark.filter("text IS NOT NULL").select("item_id", "text").toLocalIterator():
        block.append((row["item_id"], row["text"]))
        size += len(row["text"])
        if size >= BLOCK_CHARS:
            yield block
            block, size = [], 0
    if block:
        yield block


def contaminated(docs: DataFrame, benchmark: DataFrame, q: int = Q, edit_rate: float = EDIT_RATE) -> DataFrame:
    """One row for each document and benchmark item that it holds, whole or in part, with few edits.

    ``start`` and ``end`` (exclusive) are character positions of a place of the item, ``edits`` its distance. If
    not the ``whole`` item is there, they are those of one of its windows of 100 characters: a part of 150
    characters or more always holds one. Items of fewer than 50 characters must occur as they are between word
    borders. The case of A-Z and the kind of white space do not count. Null and blank items are not searched for;
    null and empty texts hold nothing; repeated documents or items repeat their rows. The benchmark is a
    query set: it is broadcast in blocks of bounded size, one pass over the documents each.
    """
    spark = docs.sparkSession
    schema = "doc_id long, item_id long, start long, end long, edits int, whole boolean"
    slim = docs.select(F.col("doc_id").cast("long"), "text").filter("text IS NOT NULL")
    result = spark.createDataFrame([], schema)
    for block in _blocks(benchmark):
        held = spark.sparkContext.broadcast(ItemIndex.build(block, q, edit_rate))

        def search(batches: Iterator[pa.RecordBatch], held=held) -> Iterator[pa.RecordBatch]:
            index = held.value
            for batch in batches:
                rows = [
                    (doc_id, index.ids[i], *place)
                    for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"))
                    for i, *place in leaks(text.as_py(), index, q)
                ]
                kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.bool_())
                columns = list(zip(*rows)) or [()] * 6
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, k) for c, k in zip(columns, kinds)],
                    names=["doc_id", "item_id", "start", "end", "edits", "whole"],
                )

        result = result.unionByName(slim.mapInArrow(search, schema))
    return result


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items found in the whole ``documents`` table."""
    return contaminated(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))
