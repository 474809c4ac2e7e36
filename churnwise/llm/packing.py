"""Best-fit packing of tokenised documents into sequences of fixed length.

Pieces are sorted by length, longest first, over range partitions, which ranks the pieces of each
length. Sequences with a gap of equal size are interchangeable, and so are pieces of equal length, so
one sweep places a whole length class: each piece takes the smallest gap that holds it (its successor
among the gap sizes), rank decides which piece gets which gap, and the gaps shrink before the next
sweep. The state of the sweeps is a table of gap sizes with runs of sequence numbers. Its size depends
on the sequence length, not on the number of documents.
"""

from __future__ import annotations

import os
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tiktoken import Encoding
from tokenizers import Tokenizer

from churnwise.llm.common import read, stored
from churnwise.operators.ordering import global_rank

SEQUENCE_TOKENS = 2048
TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 0
#: How byte-level BPE cuts a text before it merges; tokens never cross these cuts.
PIECE = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def token_bytes() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for.

    Printable Latin-1 characters stand for themselves, the characters from 256 on for the other bytes.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [byte for byte in range(256) if byte not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class TokenIds:
    """Token ids of texts as little-endian 32-bit numbers.

    The vocabulary numbers its tokens in the order of their merges, so tiktoken, which merges by
    number, gives the tokenizer's own ids, and sooner.
    """

    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        vocabulary, byte = self.tokenizer.get_vocab(with_added_tokens=False), token_bytes()
        ranks = {bytes(map(byte.__getitem__, token)): i for token, i in vocabulary.items()}
        self.fast = Encoding("vocabulary", pat_str=PIECE, mergeable_ranks=ranks, special_tokens={})

    def of(self, text: str) -> bytes:
        """Ids of a whole text; one that spells a special token goes to the tokenizer itself."""
        if not any(token in text for token in self.special):
            try:
                return self.fast.encode_to_numpy(text, disallowed_special=()).astype("<u4", copy=False).tobytes()
            except ValueError:
                # Runs of about a million blanks are too long for tiktoken's pattern matcher.
                pass
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()


@lru_cache(maxsize=1)
def token_ids(tokenizer_json: str) -> TokenIds:
    """The vocabulary of this Python worker; later tasks find it loaded."""
    return TokenIds(tokenizer_json)


def token_pieces(docs: DataFrame, tokenizer_path: str, tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pieces of every document: ``doc_id``, ``piece``, ``start``, ``length`` and ``ids_crc32``.

    A document's ids end with ``END_ID``. Only documents of more than ``tokens`` ids are cut, into full
    pieces after a first one that takes the rest.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        vocabulary = docs.sparkSession.sparkContext.broadcast(file.read())

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = token_ids(vocabulary.value)
        end = np.array([END_ID], "<u4").tobytes()
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                ids = tokenizer.of(text.as_py() or "") + end
                n = len(ids) // 4
                edges = [0, *range(n % tokens or tokens, n + 1, tokens)]
                for piece, (a, b) in enumerate(zip(edges, edges[1:])):
                    rows.append((doc_id, piece, a, b - a, zlib.crc32(ids[4 * a : 4 * b])))
            kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            columns = list(zip(*rows)) or [()] * 5
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(columns, kinds)],
                names=["doc_id", "piece", "start", "length", "ids_crc32"],
            )

    slim = docs.select(F.col("doc_id").cast("long"), "text")
    return slim.mapInArrow(cut, "doc_id long, piece int, start long, length long, ids_crc32 long")


def best_fit(counts: dict[int, int], tokens: int = SEQUENCE_TOKENS) -> list[tuple[int, int, int, int]]:
    """Places ``counts[length]`` pieces of each length, longest first, each in the smallest gap that holds it.

    Returns runs ``(length, rank, sequence, offset)``: from that rank (counted from 0) within the
    length on, pieces go to consecutive sequences from ``sequence`` on, all at ``offset``.
    """
    gaps: dict[int, list[tuple[int, int]]] = {}  # gap size: runs of sequences (first, count)
    sizes: list[int] = []
    runs, opened = [], 0

    def leave(gap: int, first: int, n: int) -> None:
        if gap:
            if gap not in gaps:
                gaps[gap] = []
                insort(sizes, gap)
            gaps[gap].append((first, n))

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            if (at := bisect_left(sizes, length)) < len(sizes):
                gap = sizes[at]
                first, n = gaps[gap].pop()
                if n > left:
                    gaps[gap].append((first + left, n - left))
                    n = left
                if not gaps[gap]:
                    del gaps[gap], sizes[at]
            else:
                # A new sequence takes as many pieces of this length as fit, one layer at a time.
                gap, first = tokens, opened
                n = -(-left // (tokens // length))
                opened += n
            runs.append((length, rank, first, tokens - gap))
            leave(gap - length, first, n)
            rank, left = rank + n, left - n
    return runs


def pack(docs: DataFrame, tokenizer_path: str, tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """Every document's pieces with their place: ``sequence_id`` and ``offset`` are added to the pieces.

    A null text is empty and still has its end id. Repeated rows are packed as often as they come, an
    empty table gives an empty result, and columns besides ``doc_id`` and ``text`` are ignored.
    """
    pieces = stored(token_pieces(docs, tokenizer_path, tokens))
    # At most one row per length up to the sequence length.
    counts = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()}
    ranked = global_rank(pieces, ["doc_id", "piece", "start", "ids_crc32"], groups=["length"], rank_col="place")
    runs = np.array(best_fit(counts, tokens) or [(0, 0, 0, 0)], np.int64)
    runs = runs[np.lexsort((runs[:, 1], runs[:, 0]))]
    span = max([1, *counts.values()])
    keys = runs[:, 0] * span + runs[:, 1]
    held = docs.sparkSession.sparkContext.broadcast((keys, runs))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, runs = held.value
        for batch in batches:
            rank = batch.column("place").to_numpy() - 1
            run = runs[np.searchsorted(keys, batch.column("length").to_numpy() * span + rank, "right") - 1]
            columns = [*batch.columns[:-1], pa.array(run[:, 2] + rank - run[:, 1]), pa.array(run[:, 3])]
            yield pa.RecordBatch.from_arrays(columns, names=[*names, "sequence_id", "offset"])

    names = ["doc_id", "piece", "start", "length", "ids_crc32"]
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"
    return ranked.select(*names, "place").mapInArrow(place, schema)


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Packs the whole ``documents`` table with the tokenizer found in ``TOKENIZER_DIR``."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return pack(read(spark, data_dir, "documents"), path)
