"""Vector codes against plain k-means in Python integers, on vectors made up for the test."""

from __future__ import annotations

import math

import numpy as np
import pytest

from churnwise.llm import vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, codes string, moves int"


def plain_codes(vectors: dict[int, list[float]], parts: int, entries: int, rounds: int):
    """Every part compared with every entry in every round."""
    ids = sorted(vectors)
    width = len(vectors[ids[0]]) // parts
    cells = {i: [math.floor(4096 * x) for x in vectors[i]] for i in ids}
    cells = {i: [c[p * width : (p + 1) * width] for p in range(parts)] for i, c in cells.items()}
    books = [[list(cells[i][p]) for i in ids[:entries]] for p in range(parts)]

    def nearest(p, cell):
        gaps = [sum((a - b) ** 2 for a, b in zip(cell, entry)) for entry in books[p]]
        return gaps.index(min(gaps)), min(gaps)

    for _ in range(rounds):
        for p in range(parts):
            members = [[] for _ in books[p]]
            for i in ids:
                members[nearest(p, cells[i][p])[0]].append(cells[i][p])
            books[p] = [[sum(x) // len(m) for x in zip(*m)] if m else e for m, e in zip(members, books[p])]
    found = {i: [nearest(p, cells[i][p]) for p in range(parts)] for i in ids}
    return {i: (bytes(n for n, _ in f), sum(d for _, d in f)) for i, f in found.items()}, books


@pytest.fixture(scope="module")
def vectors():
    draw = np.random.default_rng(5)
    centres = draw.normal(0, 0.3, (12, 8))
    found = {i: (centres[i % 12] + draw.normal(0, 0.02, 8)).tolist() for i in range(400)}
    found |= {400 + i: draw.integers(-2, 3, 8).astype(float).tolist() for i in range(300)}  # many ties
    found |= {i: found[7] for i in (3, 4, 5, 900)}  # equal vectors among the first ones
    return {i: np.float32(v).tolist() for i, v in found.items()}


@pytest.mark.parametrize("entries", [1, 5, 16])
def test_codes_are_those_of_plain_kmeans(spark, vectors, entries):
    odd = [(-1, None, 1), (-2, [1.0, None] * 4, 1), (-3, [float("nan")] * 8, 1), (-4, [float("-inf")] * 8, None)]
    rows = [(i, v, i % 3 or None) for i, v in vectors.items()] + odd
    table = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA).repartition(5)
    coded, books = vector_codes.compress_vectors(table, parts=4, entries=entries)
    want, want_books = plain_codes(vectors, 4, entries, vector_codes.ROUNDS)
    assert books.tolist() == want_books
    assert {r["vec_id"]: (bytes(r["codes"]), r["error"]) for r in coded.collect()} == want


def test_few_and_no_vectors(spark):
    few = spark.createDataFrame([(1, [0.5] * 8, None, "", 0), (1, [0.5] * 8, None, "", 0)], SCHEMA)
    coded, books = vector_codes.compress_vectors(few)
    assert [(r["error"], bytes(r["codes"])) for r in coded.collect()] == [(0, bytes(8))] * 2 and books.shape == (8, 2, 1)
    assert vector_codes.compress_vectors(few.limit(0))[0].count() == 0


def test_vectors_that_cannot_be_cut_are_refused(spark):
    with pytest.raises(ValueError, match="multiple of 8"):
        vector_codes.compress_vectors(spark.createDataFrame([(1, [0.5] * 9, None, "", 0)], SCHEMA))


def test_stable_parts_skip_comparisons():
    """Parts near their entry are not compared: a wrong code beyond reach would otherwise be mended."""
    entries = np.array([[[0], [1000]]])
    books = vector_codes.with_neighbours(entries, entries, np.array([[100, 100]]))
    assert [len(near) for near, _ in books.neighbours[0]] == [0, 0]
    books = vector_codes.with_neighbours(entries, entries, np.array([[500**2, 100]]))
    assert [near.tolist() for near, _ in books.neighbours[0]] == [[1], []]
    codes, distances = vector_codes.nearest_entries(np.array([[[499]], [[500]], [[501]]]), books, np.zeros((3, 1), int))
    assert codes.ravel().tolist() == [0, 0, 1] and distances.ravel().tolist() == [499**2, 500**2, 499**2]
