"""Fill-in-the-middle texts against string slices, and back, on texts made up for the test."""

from __future__ import annotations

import hashlib

from churnwise.llm import fill_in_middle as fim

SCHEMA = "doc_id long, text string, n int, form string, output string"


def plainly(doc_id, text):
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i : 8 * i + 8], 16) for i in range(4)]
    n = len(text)
    first, second = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return n, "plain", None, None, text
    prefix, middle, suffix = text[:first], text[first:second], text[second:]
    if h[3] % 100 < 20:
        return n, "spm", first, second - first, f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", first, second - first, f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_every_text_is_rearranged_and_comes_back(spark, monkeypatch):
    texts = ["", None, "a", "é🙂ß" * 50, "<P>", "x<M", "<" * 30, "M>S>P>" * 9, "word " * 300_000, "über 🙂 " * 200_000]
    rows = [(i, texts[i % len(texts)]) for i in range(150)] + [(None, "no id"), (3, "twice"), (3, "twice")]
    docs = spark.createDataFrame([(*r, 1, "f", "o") for r in rows], SCHEMA).repartition(3)
    got = fim.restored(fim.fill_in_middle(docs)).collect()
    key = lambda r: (r[0] is None, r[0] or 0, r[-1])
    want = [(i, *plainly(i, text or ""), text or "") for i, text in rows]
    assert sorted(map(tuple, got), key=key) == sorted(want, key=key)
    assert {r["form"] for r in got} == {"plain", "psm", "spm"}
    assert fim.restored(fim.fill_in_middle(docs.limit(0))).count() == 0
