"""Near-duplicate detection: SimHash fingerprints linked by a binary trie self-join.

Two fingerprints that differ in at most ``distance`` bits agree fully in at least two of
``distance + 2`` blocks of bits. For each choice of two blocks the fingerprints are written with these
blocks first and so form one trie; a link never leaves the subtree below its shared first blocks, and
each subtree is searched on its own. Inside it, pairs of nodes are walked down together: differing bits
add up, and a pair is dropped as soon as it exceeds the budget.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.llm.common import read, stored
from churnwise.llm.components import connected_components

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42
#: Subtrees with more fingerprints are searched as pairs of parts, each pair in a task of its own.
SUBTREE_PART = 20_000
_FRONTIER = 1 << 20
_GATHER = 1 << 19
_ONE = np.uint64(1)


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash of the word shingles of a text (A-Z lower-cased, split at ASCII white space).

    Repeated shingles count each time; a shorter text is one shingle; a text without words gives zero.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    blanks = np.flatnonzero(np.frombuffer(joined, np.uint8) == 32)
    n = max(1, len(words) - shingle_words + 1)
    starts = [0, *(blanks[: n - 1] + 1).tolist()]
    ends = [*blanks[len(words) - n :].tolist(), len(joined)]
    digest = xxhash.xxh64_digest
    hashes = b"".join([digest(joined[a:b], HASH_SEED) for a, b in zip(starts, ends)])
    ones = np.zeros(64, np.int64)
    rows = np.frombuffer(hashes, np.uint8).reshape(n, 8)
    for part in range(0, n, 1 << 16):
        ones += np.unpackbits(rows[part : part + (1 << 16)], axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > n).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and ``bits`` (the fingerprint as a signed long) of every document."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.array([fingerprint(t.as_py(), shingle_words) for t in batch.column("text")], np.uint64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(bits.view(np.int64))], names=["doc_id", "bits"]
            )

    slim = docs.select(F.col("doc_id").cast("long"), "text")
    return slim.mapInArrow(compute, "doc_id long, bits long")


def _orders(distance: int) -> list[list[tuple[int, int]]]:
    """Bit blocks (shift, width) of each trie, the two shared blocks first."""
    count = distance + 2
    edges = [64 * i // count for i in range(count + 1)]
    blocks = [(edges[i], edges[i + 1] - edges[i]) for i in range(count)]
    return [
        [blocks[i], blocks[j], *(b for k, b in enumerate(blocks) if k not in (i, j))]
        for i, j in combinations(range(count), 2)
    ]


def _arranged(blocks: list[tuple[int, int]]):
    """The column ``bits`` with its blocks put in the given order, as a signed long."""
    out, left = F.lit(0).cast("long"), 64
    for shift, width in blocks:
        left -= width
        block = F.shiftrightunsigned("bits", shift).bitwiseAND(F.lit((1 << width) - 1))
        out = out.bitwiseOR(F.shiftleft(block, left))
    return out


def _restored(values: np.ndarray, blocks: list[tuple[int, int]]) -> np.ndarray:
    out, left = np.zeros(len(values), np.uint64), 64
    for shift, width in blocks:
        left -= width
        mask = np.uint64((1 << width) - 1)
        out |= ((values >> np.uint64(left)) & mask) << np.uint64(shift)
    return out


def trie_links(values: np.ndarray, shared: int, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links between sorted distinct 64-bit values that agree in their ``shared`` leading bits.

    Returns index pairs that join all values linked by ``distance`` differing bits or fewer, directly
    or over others; links within a group that is already joined are left out. Node pairs wait on a
    stack in blocks of bounded size, so memory does not grow with the number of pairs.
    """
    root = np.arange(len(values))
    heads = values >> np.uint64(64 - shared)
    lo = np.flatnonzero(np.r_[True, heads[1:] != heads[:-1]]) if len(values) else np.empty(0, np.int64)
    hi = np.r_[lo[1:], len(values)] if len(values) else lo
    some = hi - lo > 1
    stack = [(64 - shared, lo[some], hi[some], lo[some], hi[some], np.zeros(some.sum(), np.int8))]
    found_a, found_b = [], []

    def split(lo: np.ndarray, hi: np.ndarray, bit: int) -> np.ndarray:
        """First index of each node whose given bit is set."""
        at = np.uint64(bit)
        first = (((values[lo] >> at) | _ONE) << at)
        return np.clip(np.searchsorted(values, first), lo, hi)

    while stack:
        left, al, ah, bl, bh, diff = stack.pop()
        if not len(al):
            continue
        joined = root[al] == root[bl]
        single = (ah - al == 1) & (bh - bl == 1)
        ends = single & ~((al == bl) | joined)
        if ends.any():
            a, b = al[ends], bl[ends]
            close = np.bitwise_count(values[a] ^ values[b]) <= distance
            a, b = a[close], b[close]
            if len(a):
                found_a.append(a)
                found_b.append(b)
                _join(root, a, b)
        go = ~single
        al, ah, bl, bh, diff = al[go], ah[go], bl[go], bh[go], diff[go]
        if not len(al) or not left:
            continue
        if len(al) > _FRONTIER:
            half = len(al) // 2
            stack.append((left, al[half:], ah[half:], bl[half:], bh[half:], diff[half:]))
            stack.append((left, al[:half], ah[:half], bl[:half], bh[:half], diff[:half]))
            continue
        am, bm, same = split(al, ah, left - 1), split(bl, bh, left - 1), al == bl
        other = ~same
        parts = [
            (al, am, bl, bm, diff, slice(None)),
            (am, ah, bm, bh, diff, slice(None)),
            (al, am, bm, bh, diff + 1, slice(None)),
            (am, ah, bl, bm, diff + 1, other),
        ]
        nodes = [np.concatenate([p[i][p[5]] for p in parts]) for i in range(5)]
        al, ah, bl, bh, diff = nodes
        keep = (ah > al) & (bh > bl) & (diff <= distance)
        stack.append((left - 1, al[keep], ah[keep], bl[keep], bh[keep], diff[keep].astype(np.int8)))
    none = np.empty(0, np.int64)
    return (np.concatenate(found_a), np.concatenate(found_b)) if found_a else (none, none)


def _join(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Merges the groups of each pair; ``root`` holds the smallest index of each value's group."""
    while True:
        ra, rb = root[a], root[b]
        apart = ra != rb
        if not apart.any():
            return
        a, b, ra, rb = a[apart], b[apart], ra[apart], rb[apart]
        np.minimum.at(root, np.maximum(ra, rb), np.minimum(ra, rb))
        while True:
            up = root[root]
            if np.array_equal(up, root):
                break
            root[:] = up


def link_fingerprints(distinct: DataFrame, distance: int = MAX_DISTANCE) -> DataFrame:
    """Links ``a``, ``b`` that join all of the distinct ``bits`` within ``distance`` differing bits."""
    orders = _orders(distance)
    shared = [o[0][1] + o[1][1] for o in orders]
    rows = distinct.select(
        F.posexplode(F.array(*[_arranged(o) for o in orders])).alias("trie", "path")
    )
    top = F.element_at(F.array(*[F.shiftrightunsigned("path", 64 - s) for s in shared]), F.col("trie") + 1)
    rows = stored(rows.select("trie", "path", top.alias("subtree")))
    sizes = rows.groupBy("trie", "subtree").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    parts = F.ceil(F.col("n") / SUBTREE_PART).cast("int")
    mine = F.pmod(F.xxhash64("path"), F.col("parts")).cast("int")
    tasks = (
        rows.join(sizes, ["trie", "subtree"])
        .withColumn("parts", parts)
        .withColumn("mine", mine)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .select("trie", "subtree", F.least("mine", "other").alias("i"), F.greatest("mine", "other").alias("j"), "path")
        .repartition("trie", "subtree", "i", "j")
        .sortWithinPartitions("trie", "i", "j", "subtree", "path")
    )

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def links(table: pa.Table) -> pa.RecordBatch:
            trie, i, j = (table.column(c).to_numpy() for c in ("trie", "i", "j"))
            path = table.column("path").to_numpy().view(np.uint64)
            cuts = np.flatnonzero((np.diff(trie) != 0) | (np.diff(i) != 0) | (np.diff(j) != 0)) + 1
            out_a, out_b = [np.empty(0, np.uint64)], [np.empty(0, np.uint64)]
            for lo, hi in zip([0, *cuts], [*cuts, len(path)]):
                if hi > lo:
                    values = np.sort(path[lo:hi])
                    a, b = trie_links(values, shared[trie[lo]], distance)
                    out_a.append(_restored(values[a], orders[trie[lo]]))
                    out_b.append(_restored(values[b], orders[trie[lo]]))
            return pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(x).view(np.int64)) for x in (out_a, out_b)], names=["a", "b"]
            )

        held: list[pa.RecordBatch] = []
        rows_held = 0
        for batch in batches:
            held.append(batch)
            rows_held += batch.num_rows
            if rows_held < _GATHER:
                continue
            table = pa.Table.from_batches(held)
            keys = [table.column(c).to_numpy() for c in ("trie", "i", "j", "subtree")]
            last = np.flatnonzero(np.any([k[:-1] != k[-1] for k in keys], axis=0))
            cut = int(last[-1]) + 1 if len(last) else 0  # the last subtree may go on in the next batch
            if cut:
                yield links(table.slice(0, cut))
            held = table.slice(cut).to_batches()
            rows_held = table.num_rows - cut
        if rows_held:
            yield links(pa.Table.from_batches(held))

    return tasks.mapInArrow(search, "a long, b long")


def near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, distance: int = MAX_DISTANCE
) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` of every document.

    Documents are linked when their fingerprints differ in at most ``distance`` bits; ``component_id``
    is the smallest ``doc_id`` reachable over links, the document's own included. Null and wordless
    texts have fingerprint zero and link like any other. Repeated rows come back as often as they came,
    rows without ``doc_id`` take their group's id, and an empty table gives an empty result.
    """
    marked = stored(fingerprints(docs, shingle_words))
    distinct = stored(marked.groupBy("bits").agg(F.min("doc_id").alias("first_id")))
    groups = connected_components(link_fingerprints(distinct, distance))
    placed = distinct.join(groups, distinct["bits"] == groups["node"], "left").select(
        "bits", "first_id", F.coalesce("component", "bits").alias("component")
    )
    smallest = placed.groupBy("component").agg(F.min("first_id").alias("component_id"))
    ids = placed.select("bits", "component").join(smallest, "component")
    return marked.join(ids, "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id"
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups over the whole ``documents`` table."""
    return near_duplicates(read(spark, data_dir, "documents"))
