"""Short codes for vectors: each part of a vector is replaced by the number of its nearest codebook entry.

Codebooks come from Ball k-means. The parts that belong to an entry form a ball around it. Only entries
whose distance is at most twice the ball's radius can take a part away; they are the ball's neighbours.
Half the distances to the neighbours cut the ball into a stable core, whose parts need no comparison,
and rings, whose parts are compared with as many neighbours as their ring number says. All values are
integers, so that skipping a comparison never changes a result.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.llm.common import discard, read, stored, stored_with_path

PARTS = 8
ENTRIES = 16
ROUNDS = 6
SCALE = 4096
#: Scaled components stay below this, so that squared distances fit into 64 bits.
MAX_COMPONENT = 1 << 24
_CELLS = 1 << 20  # components compared at a time, which bounds a task's memory


@dataclass(frozen=True)
class Codebooks:
    """``entries[part, number]`` and, per part and entry, its neighbours by distance with their squared distances."""

    entries: np.ndarray
    neighbours: list[list[tuple[np.ndarray, np.ndarray]]] | None = None


def _squared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return ((a - b) ** 2).sum(axis=-1)


def _root_above(square: int) -> int:
    """The smallest integer that is no less than the square root."""
    return math.isqrt(square - 1) + 1 if square else 0


def with_neighbours(entries: np.ndarray, before: np.ndarray, reach: np.ndarray) -> Codebooks:
    """Codebooks with the neighbours of every ball.

    ``reach`` holds the largest squared distance of a ball's parts to the entry as it was ``before``; with
    the way that the entry moved since, it bounds the radius.
    """
    found = []
    for now, old, far in zip(entries, before, reach):
        gaps, balls = _squared(now[:, None], now), []
        for e, moved in enumerate(_squared(now, old)):
            radius = _root_above(int(far[e])) + _root_above(int(moved))
            order = np.argsort(gaps[e], kind="stable")
            near = order[(gaps[e][order] <= min(4 * radius * radius, 1 << 62)) & (order != e)]
            balls.append((near, gaps[e][near]))
        found.append(balls)
    return Codebooks(entries, found)


def nearest_entries(cells: np.ndarray, books: Codebooks, codes: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
    """Nearest entry (the lower number of equally near ones) and its squared distance, for (vectors, parts, width) cells.

    ``codes`` are the entries that the parts belong to; without them every entry is compared.
    """
    if codes is None:
        distances = _squared(cells[:, :, None], books.entries)
        return distances.argmin(axis=2), distances.min(axis=2)
    new = codes.copy()
    best = _squared(cells, books.entries[np.arange(cells.shape[1]), codes])
    for part, balls in enumerate(books.neighbours):
        for entry, (near, gaps) in enumerate(balls):
            members = np.flatnonzero(codes[:, part] == entry)
            own = best[members, part]
            ring = np.searchsorted(gaps, 4 * own, side="right")
            outside = ring > 0  # the others lie in the stable core
            if not outside.any():
                continue
            members, own, ring = members[outside], own[outside], ring[outside]
            near = near[: ring.max()]
            distances = _squared(cells[members, part][:, None], books.entries[part, near])
            distances[np.arange(len(near)) >= ring[:, None]] = np.iinfo(np.int64).max
            least = np.minimum(distances.min(axis=1), own)
            number = np.where(distances == least[:, None], near, len(balls)).min(axis=1)
            new[members, part] = np.where(own == least, np.minimum(number, entry), number)
            best[members, part] = least
    return new, best


def _cells(vectors: pa.Array, parts: int) -> Iterator[tuple[slice, np.ndarray]]:
    """Integer cells (vectors, parts, width) of a batch, some vectors at a time."""
    lengths = np.unique(vectors.value_lengths().to_numpy(zero_copy_only=False))
    if len(lengths) != 1 or not lengths[0] or lengths[0] % parts:
        raise ValueError(f"vectors must have one length, a multiple of {parts}; found {lengths.tolist()}")
    width = int(lengths[0])
    flat = vectors.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)
    step = max(1, _CELLS // (width * ENTRIES))
    for start in range(0, len(flat), step):
        scaled = np.floor(flat[start : start + step].astype(np.float64) * SCALE)
        if np.abs(scaled).max() >= MAX_COMPONENT:
            raise ValueError(f"vector components must lie between -{MAX_COMPONENT // SCALE} and {MAX_COMPONENT // SCALE}")
        yield slice(start, start + len(scaled)), scaled.astype(np.int64).reshape(len(scaled), parts, -1)


def _assign(points: DataFrame, books: Codebooks) -> DataFrame:
    """The points with new ``codes``, and one row per task with only ``moves``, which tells what changed.

    ``moves`` lists for each part and entry: the change of its number of parts, the largest squared
    distance of its parts, and the change of its sums. Parts that stay add nothing to the changes.
    """
    parts, entries, width = books.entries.shape
    held = points.sparkSession.sparkContext.broadcast(books)

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        books, moves = held.value, np.zeros((parts, entries, width + 2), np.int64)
        known = books.neighbours is not None
        for batch in filter(len, batches):
            codes = np.zeros((len(batch), parts), np.int64)
            if known:
                codes[:] = np.frombuffer(b"".join(batch.column("codes").to_pylist()), np.uint8).reshape(-1, parts)
            for rows, cells in _cells(batch.column("embedding"), parts):
                old = codes[rows]
                new, distance = nearest_entries(cells, books, old if known else None)
                np.maximum.at(moves[:, :, 1], (np.arange(parts), new), distance)
                row, part = np.nonzero(new != old) if known else np.indices(new.shape).reshape(2, -1)
                for sign, code in ((1, new), (-1, old))[: 1 + known]:
                    np.add.at(moves[:, :, 0], (part, code[row, part]), sign)
                    np.add.at(moves[:, :, 2:], (part, code[row, part]), sign * cells[row, part])
                codes[rows] = new
            columns = dict(zip(batch.schema.names, batch.columns))
            columns["codes"] = pa.array([c.tobytes() for c in codes.astype(np.uint8)], pa.binary())
            columns["moves"] = pa.nulls(len(batch), pa.list_(pa.int64()))
            yield pa.RecordBatch.from_pydict(columns)
        if moves.any():
            columns = {name: pa.nulls(1, column.type) for name, column in columns.items()}
            columns["moves"] = pa.array([moves.ravel()], pa.list_(pa.int64()))
            yield pa.RecordBatch.from_pydict(columns)

    return points.mapInArrow(step, points.schema)


def _changes(assigned: DataFrame, shape: tuple[int, ...]) -> np.ndarray:
    """What the tasks' ``moves`` come to: sums, and the largest of the distances."""
    width = shape[2]
    at = F.col("pos") % width
    rows = (
        assigned.filter("moves IS NOT NULL")
        .select(F.posexplode("moves"))
        .groupBy("pos")
        .agg(F.sum(F.when(at != 1, F.col("col"))).alias("total"), F.max("col").alias("most"))
        .collect()  # as many rows as the codebooks have components
    )
    found = np.zeros(shape, np.int64).ravel()
    for pos, total, most in rows:
        found[pos] = most if pos % width == 1 else total
    return found.reshape(shape)


def compress_vectors(
    vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS
) -> tuple[DataFrame, np.ndarray]:
    """``vec_id``, ``label`` (as text), ``codes`` (one byte a part) and ``error`` of every usable vector; the codebooks.

    Vectors that are null or hold null, infinite or NaN components are left out. The others need one length,
    a multiple of ``parts``, and components between -4096 and 4096; anything else raises. Each component x
    counts as floor(4096 * x). The codebooks start from the vectors with the smallest ``vec_id`` (of equal
    ones, the smaller vector) and are fitted for a fixed number of rounds over all vectors. Of equally near
    entries the first one counts. Repeated rows count as often as they stand there; fewer vectors than
    entries give smaller codebooks; without any vector the result is empty.
    """
    spark = vectors.sparkSession
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    points = vectors.filter(F.col("embedding").isNotNull() & sound).select(
        F.col("vec_id").cast("long"),
        F.col("label").cast("string"),
        "embedding",
        F.lit(None).cast("binary").alias("codes"),
        F.lit(None).cast("array<long>").alias("moves"),
    )
    first = points.select("vec_id", "embedding").orderBy(F.col("vec_id").asc_nulls_last(), "embedding").limit(entries)
    start = [row["embedding"] for row in first.collect()]
    if not start:
        return points.select("vec_id", "label", "codes", F.lit(0).cast("long").alias("error")), np.empty((parts, 0, 0), int)
    start = np.concatenate([cells for _, cells in _cells(pa.array(start, pa.list_(pa.float64())), parts)])
    books, state = Codebooks(start.transpose(1, 0, 2).copy()), np.zeros((parts, len(start), start.shape[2] + 2), object)
    path = None
    for _ in range(rounds):
        (points, new_path), old_path = stored_with_path(_assign(points, books)), path
        path = new_path
        if old_path:
            discard(spark, old_path)
        changes = _changes(points, state.shape)
        points = points.filter("moves IS NULL")
        state = state + changes
        moved = books.entries.copy()
        for at in zip(*np.nonzero(state[:, :, 0])):
            moved[at] = state[at][2:] // state[at][0]
        books = with_neighbours(moved, books.entries, changes[:, :, 1])
    return _encode(points, books), books.entries


def _encode(points: DataFrame, books: Codebooks) -> DataFrame:
    """The final codes of all points and the squared distances to their entries, summed over the parts."""
    held = points.sparkSession.sparkContext.broadcast(books)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        books = held.value
        for batch in filter(len, batches):
            known = np.frombuffer(b"".join(batch.column("codes").to_pylist()), np.uint8).astype(np.int64)
            known = known.reshape(len(batch), -1)
            codes, errors = [], []
            for rows, cells in _cells(batch.column("embedding"), known.shape[1]):
                new, distance = nearest_entries(cells, books, known[rows])
                codes += [c.tobytes() for c in new.astype(np.uint8)]
                errors.append(distance.sum(axis=1))
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), batch.column("label"), pa.array(codes, pa.binary()), pa.array(np.concatenate(errors))],
                names=["vec_id", "label", "codes", "error"],
            )

    return points.mapInArrow(encode, "vec_id long, label string, codes binary, error long")


def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Code and error of every usable row of ``embeddings``, its label's summed error, and the codebooks' hash."""
    coded, books = compress_vectors(read(spark, data_dir, "embeddings"))
    coded = stored(coded.withColumn("label", F.coalesce(F.concat(F.lit("="), "label"), F.lit(""))))
    by_label = coded.groupBy("label").agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return coded.join(by_label, "label").select(
        "vec_id",
        F.lower(F.hex("codes")).alias("code"),
        "error",
        "label_error",
        F.lit(digest).alias("codebooks_sha256"),
    )
