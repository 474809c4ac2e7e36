"""The stages of the corpus pipeline on small rows made up for the tests."""

from __future__ import annotations

import random

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string"


def test_unlabelled_documents_stay(spark):
    texts = [None, "", "12 - 3", "some words", "é"]
    docs = spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], SCHEMA)
    kept = corpus_pipeline.known_language(spark, docs, "")
    assert sorted(r["doc_id"] for r in kept.collect()) == [3, 4]


def test_one_row_of_each_text_stays(spark):
    """A row delivered twice, an id with two texts, and rows without an id."""
    rows = [(1, "twice"), (1, "twice"), (2, "clean"), (2, "copied"), (3, "copied"), (None, "no id"), (None, "no id")]
    docs = spark.createDataFrame([(i, t, "en") for i, t in rows], SCHEMA)
    kept = corpus_pipeline.unique_texts(spark, corpus_pipeline.known_language(spark, docs, ""), "")
    assert sorted((r["text"], r["doc_id"]) for r in kept.collect()) == [
        ("clean", 2), ("copied", 3), ("no id", None), ("twice", 1)
    ]


def test_whole_pipeline(spark, tmp_path):
    """Made-up documents without ids, repeated and null ones, and a column that is called like a row number."""
    draw = random.Random(4)
    prose = lambda n: " ".join(draw.choice(("river", "stone", "window", "carpet", "silver", "über")) + str(draw.randrange(99)) for _ in range(n))
    item, text = prose(25), prose(900)
    clean = [prose(40) for _ in range(5)]
    rows = [(i, t) for i, t in enumerate(clean)] + [(None, prose(30)), (7, text), (7, text), (8, text.encode().upper().decode()), (9, f"{text} end")]
    rows += [(10, f"{prose(9)} {item} {prose(9)}"), (11, None), (12, ""), (13, "--- 1")]
    docs = spark.createDataFrame([(i, t, "en", "mine") for i, t in rows], SCHEMA + ", row_id string")
    docs.write.parquet(str(tmp_path / "full" / "documents.parquet"))
    docs.limit(0).write.parquet(str(tmp_path / "none" / "documents.parquet"))
    for name in ("full", "none"):
        items = spark.createDataFrame([(1, item), (2, None)], "item_id long, text string")
        items.write.parquet(str(tmp_path / name / "benchmark.parquet"))
    kept = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, str(tmp_path / "full"))
        assert set(docs.columns) <= set(kept.columns)
    left = kept.collect()
    assert {r["row_id"] for r in left} == {"mine"}
    ids = [r["doc_id"] for r in left]
    assert sorted(i for i in ids if i is not None and i < 7) == [0, 1, 2, 3, 4] and ids.count(None) == 1
    assert len({7, 8, 9} & set(ids)) == 1, ids
    assert len(ids) == 7, ids
    packed = corpus_pipeline.run(spark, str(tmp_path / "full")).collect()
    assert {r["doc_id"] for r in packed} == set(ids)
    assert corpus_pipeline.run(spark, str(tmp_path / "none")).count() == 0
