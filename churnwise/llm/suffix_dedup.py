"""Removal of long passages that occur more than once, with a logarithmic family of suffix arrays.

Only suffixes that share their first ``length`` bytes matter. Each such string is filed under the
smallest of its hashed substrings, so equal strings meet in the same task, and neighbouring strings of a
document form runs with the same file key. Runs that are copies as a whole are settled by counting. One
example of each remaining run goes to the owner of its key, which takes them in batches: each batch gets
a suffix array (its suffixes in the order of their hashed ``length``-byte prefixes), is scanned against
the existing levels, and joins them; levels of about equal size merge.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.llm.common import read, stored, whole_text

MIN_BYTES = 400
#: Bytes of the substrings that file keys are taken from.
KEY_BYTES = 100
#: A file key with more different runs than this is dealt to several tasks, by 64 ranges of the strings' hashes.
MANY_RUNS = 1000
_PART_BITS = 6
#: Positions worked on at a time; longer texts are taken in parts.
_PART = 1 << 20
_LOW = np.uint64(_PART - 1)
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_TABLES: list[np.ndarray] = []


def _tables() -> list[np.ndarray]:
    """Random values of the 256 bytes, and the powers of an odd base and of its inverse modulo 2**64."""
    if not _TABLES:
        base = 0xD1342543DE82EF95
        for b in (base, pow(base, -1, 1 << 64)):
            powers = np.full(2 * _PART, b, np.uint64)
            powers[0] = 1
            _TABLES.append(np.multiply.accumulate(powers))
        _TABLES.append(np.random.default_rng(7).integers(0, 1 << 64, 256, np.uint64))
    return _TABLES


def _sums(data: np.ndarray) -> np.ndarray:
    """Running sums from which :func:`_hashes` takes the hash of any substring."""
    _, inverse, values = _tables()
    out = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(values[data] * inverse[: len(data)], out=out[1:])
    return out


def _hashes(sums: np.ndarray, start, end) -> np.ndarray:
    """64-bit hashes of the substrings from ``start`` to ``end`` (slices or index arrays of equal size)."""
    h = (sums[end] - sums[start]) * _tables()[0][: len(sums)][start]
    h = (h ^ (h >> np.uint64(32))) * _FACTOR
    return h ^ (h >> np.uint64(29))


def _smallest(x: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` neighbours."""
    n = len(x)
    blocks = np.full(-(-n // width) * width, np.iinfo(x.dtype).max, x.dtype)
    blocks[:n] = x
    blocks = blocks.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[: n - width + 1], ahead[width - 1 : n])


def runs_of(data: np.ndarray, length: int = MIN_BYTES) -> list[np.ndarray]:
    """Runs of neighbouring ``length``-byte strings with the same file key.

    Returns columns: first start, number of strings, file key, hash of all bytes the run covers, and
    whether the key's substring occurs more than once in the run, so that the run may repeat itself.
    """
    key_bytes = min(KEY_BYTES, length)
    parts = []
    for begin in range(0, len(data) - length + 1, _PART // 2):
        part = data[begin : begin + _PART // 2 + length - 1]
        sums = _sums(part)
        keys = _hashes(sums, slice(0, len(part) - key_bytes + 1), slice(key_bytes, None))
        at = np.arange(len(keys), dtype=np.uint64)
        # The position in the low bits makes the leftmost of equal substrings the smallest.
        place = (_smallest((keys & ~_LOW) | at, length - key_bytes + 1) & _LOW).astype(np.int64)
        key = keys[place]
        first = np.flatnonzero(np.r_[True, key[1:] != key[:-1]])
        last = np.r_[first[1:], len(key)] - 1
        whole = _hashes(sums, first, last + length)
        parts.append((first + begin, last - first + 1, key[first], whole, place[first] != place[last]))
    return [np.concatenate(column) for column in zip(*parts)]


class SuffixLevels:
    """A logarithmic family of suffix arrays over numbered suffixes.

    ``add`` takes a batch of suffixes as the hashes of their prefixes. A suffix whose prefix is known
    already is marked, as is the one that brought it. Levels hold each prefix once, so a family's size is
    that of the distinct text, and each suffix moves up a logarithmic number of times.
    """

    def __init__(self) -> None:
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []
        self.marks: list[np.ndarray] = []
        self.size = 0

    def add(self, prefixes: np.ndarray) -> None:
        order = np.argsort(prefixes, kind="stable")
        keys, numbers = prefixes[order], order + self.size
        self.size += len(prefixes)
        new = np.r_[True, keys[1:] != keys[:-1]]
        again = ~new
        self.marks += [numbers[again], numbers[np.r_[again[1:], False] & new]]
        keys, numbers = keys[new], numbers[new]
        for level_keys, level_numbers in self.levels:
            at = np.minimum(np.searchsorted(level_keys, keys), len(level_keys) - 1)
            known = level_keys[at] == keys
            self.marks += [numbers[known], level_numbers[at[known]]]
            keys, numbers = keys[~known], numbers[~known]
        if not len(keys):
            return
        self.levels.append((keys, numbers))
        while len(self.levels) > 1 and len(self.levels[-2][0]) < 2 * len(self.levels[-1][0]):
            (a, x), (b, y) = self.levels.pop(), self.levels.pop()
            keys, numbers = np.concatenate([b, a]), np.concatenate([y, x])
            order = np.argsort(keys, kind="stable")
            self.levels.append((keys[order], numbers[order]))

    def repeated(self) -> np.ndarray:
        """For each suffix added so far, whether another one starts with the same prefix."""
        out = np.zeros(self.size, bool)
        for marks in self.marks:
            out[marks] = True
        return out


def _find_runs(texts: DataFrame, length: int) -> DataFrame:
    names = ["doc_id", "version", "first", "n", "key", "whole", "again"]

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, sizes = [], []
            for text in batch.column("text"):
                data = np.frombuffer(text.as_buffer() or b"", np.uint8)
                runs = runs_of(data, length) if len(data) >= length else None
                sizes.append(len(runs[0]) if runs else 0)
                if runs:
                    found.append(runs)
            if found:
                first, n, key, whole, again = (np.concatenate(c) for c in zip(*found))
                row = pa.array(np.repeat(np.arange(len(sizes)), sizes))
                columns = [batch.column("doc_id").take(row), batch.column("version").take(row)]
                columns += [pa.array(c) for c in (first, n, key.view(np.int64), whole.view(np.int64), again)]
                yield pa.RecordBatch.from_arrays(columns, names=names)

    schema = "doc_id long, version long, first long, n long, key long, whole long, again boolean"
    return texts.mapInArrow(find, schema)


def _match_runs(examples: DataFrame, length: int) -> DataFrame:
    """Repeated strings in the examples: ``key``, ``whole`` and ranges ``low`` to ``high`` within the run.

    Strings can only be equal if their runs have one file key, so a task gets all runs of a key. The strings of
    a key with very many runs are dealt by a range of their hash as well (see :func:`_by_hash`).
    """

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        family, keys, wholes, sizes, offsets = SuffixLevels(), [], [], [], []
        for batch in batches:
            keys.append(batch.column("key").to_numpy())
            wholes.append(batch.column("whole").to_numpy())
            held, held_bytes = [], 0
            for data, n, places in zip(batch.column("bytes"), batch.column("n").to_numpy(), batch.column("offsets")):
                data = data.as_buffer()
                if held and held_bytes + data.size > _PART:
                    family.add(np.concatenate(held))
                    held, held_bytes = [], 0
                if places.is_valid:  # the bytes are hashes already
                    held.append(np.frombuffer(data, np.uint64))
                    offsets.append(np.frombuffer(places.as_buffer(), np.int32))
                else:
                    held.append(_prefixes(np.frombuffer(data, np.uint8), n, length))
                    offsets.append(np.arange(n, dtype=np.int32))
                sizes.append(len(held[-1]))
                held_bytes += data.size
            if held:
                family.add(np.concatenate(held))
        if not family.size:
            return
        key, whole, offset = (np.concatenate(x) for x in (keys, wholes, offsets))
        hit = family.repeated()
        run = np.repeat(np.arange(len(sizes)), sizes)
        edge = np.r_[True, (run[1:] != run[:-1]) | (offset[1:] != offset[:-1] + 1)]
        begin = np.flatnonzero(hit & (edge | ~np.r_[False, hit[:-1]]))
        end = np.flatnonzero(hit & (np.r_[edge[1:], True] | ~np.r_[hit[1:], False]))
        of = run[begin]
        columns = [key[of], whole[of], offset[begin].astype(np.int64), offset[end].astype(np.int64) + 1]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["key", "whole", "low", "high"])

    return examples.repartition("key", "part").mapInArrow(match, "key long, whole long, low long, high long")


def _prefixes(data: np.ndarray, n: int, length: int) -> np.ndarray:
    """Hashes of the first ``n`` strings of ``length`` bytes."""
    return _hashes(_sums(data), slice(0, n), slice(length, length + n))


def _by_hash(prefixes: np.ndarray) -> Iterator[tuple[int, bytes, bytes]]:
    """A run's strings by range of their hash: the range, the hashes in it and where their strings start.

    Equal strings share a range, so that the ranges of a key can go to different tasks.
    """
    part = (prefixes >> np.uint64(64 - _PART_BITS)).astype(np.int64)
    order = np.argsort(part, kind="stable")
    for places in np.split(order, np.flatnonzero(np.diff(part[order])) + 1):
        yield int(part[places[0]]), prefixes[places].tobytes(), places.astype(np.int32).tobytes()


def repeated_ranges(texts: DataFrame, length: int = MIN_BYTES) -> DataFrame:
    """``doc_id``, ``version`` and ``ranges``: where strings start that occur more than once in the corpus."""
    runs = stored(_find_runs(texts, length))
    kinds = stored(
        runs.groupBy("key", "whole").agg(
            F.count(F.lit(1)).alias("copies"),
            F.max("again").alias("again"),
            F.min(F.struct("doc_id", "version", "first", "n")).alias("example"),
        )
    )
    mixed = kinds.groupBy("key").agg(F.count(F.lit(1)).alias("kinds"), F.max("again").alias("self"))
    mixed = mixed.filter((F.col("kinds") > 1) | F.col("self")).select("key", (F.col("kinds") > MANY_RUNS).alias("many"))
    wanted = (
        kinds.join(mixed, "key")
        .groupBy("example.doc_id", "example.version")
        .agg(F.collect_list(F.struct("key", "whole", "example.first", "example.n", "many")).alias("runs"))
    )
    same = texts["doc_id"].eqNullSafe(wanted["doc_id"]) & (texts["version"] == wanted["version"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, runs in zip(batch.column("text"), batch.column("runs")):
                data, rows = text.as_buffer(), []
                for run in runs.as_py():
                    piece = data[run["first"] : run["first"] + run["n"] - 1 + length]
                    same = (run["key"], run["whole"], run["n"])
                    if run["many"]:
                        prefixes = _prefixes(np.frombuffer(piece, np.uint8), run["n"], length)
                        rows += [(*same, part, hashes, offsets) for part, hashes, offsets in _by_hash(prefixes)]
                    else:
                        rows.append((*same, 0, piece.to_pybytes(), None))
                kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.binary(), pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=["key", "whole", "n", "part", "bytes", "offsets"]
                )

    examples = texts.join(wanted, same).select("text", "runs").mapInArrow(
        cut, "key long, whole long, n long, part int, bytes binary, offsets binary"
    )
    whole_runs = kinds.filter("copies > 1").select(
        "key", "whole", F.lit(0).cast("long").alias("low"), F.col("example.n").alias("high")
    )
    ranges = stored(whole_runs.unionByName(_match_runs(examples, length)))
    start = lambda edge: (F.col("first") + F.col(edge)).alias(edge)
    return (
        runs.join(ranges, ["key", "whole"])
        .groupBy("doc_id", "version")
        .agg(F.collect_list(F.struct(start("low"), start("high"))).alias("ranges"))  # at most a document's length
    )


def drop_repeated_passages(docs: DataFrame, length: int = MIN_BYTES) -> DataFrame:
    """``doc_id``, ``kept`` (the bytes that stay), ``n_bytes``, ``n_removed`` and ``n_spans`` of every document.

    Removes each byte covered by a string of ``length`` bytes that also starts anywhere else in the corpus,
    in the same document or another; all copies go, the first included. Texts are UTF-8 bytes; null and
    empty texts have none. A row that repeats another one is a copy of it. An empty table gives an empty
    result.
    """
    texts = docs.select(F.col("doc_id").cast("long"), whole_text().alias("text")).withColumn(
        "version", F.xxhash64("text")
    )
    found = repeated_ranges(texts, length)
    same = texts["doc_id"].eqNullSafe(found["doc_id"]) & (texts["version"] == found["version"])

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, removed, spans = [], [], []
            for text, ranges in zip(batch.column("text"), batch.column("ranges")):
                data = text.as_buffer() or pa.py_buffer(b"")
                if not ranges.is_valid:
                    kept.append(data.to_pybytes())
                    removed.append(0)
                    spans.append(0)
                    continue
                ranges = pa.RecordBatch.from_struct_array(ranges.values)
                low, high = np.sort(ranges.column("low").to_numpy()), np.sort(ranges.column("high").to_numpy())
                high = high + length - 1
                apart = np.flatnonzero(low[1:] > high[:-1])
                low, high = low[np.r_[0, apart + 1]], high[np.r_[apart, len(high) - 1]]
                edges = zip([0, *high.tolist()], [*low.tolist(), data.size])
                kept.append(b"".join(data[a:b].to_pybytes() for a, b in edges))
                removed.append(int((high - low).sum()))
                spans.append(len(low))
            sizes = [len(k) + r for k, r in zip(kept, removed)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(kept, pa.binary()), *(pa.array(x, pa.int64()) for x in (sizes, removed, spans))],
                names=["doc_id", "kept", "n_bytes", "n_removed", "n_spans"],
            )

    joined = texts.join(found, same, "left").select(texts["doc_id"], "text", "ranges")
    return joined.mapInArrow(remove, "doc_id long, kept binary, n_bytes long, n_removed long, n_spans long")


def unique_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What repeated passages leave of every document, as sizes and a hash."""
    cleaned = drop_repeated_passages(read(spark, data_dir, "documents"))
    return cleaned.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
