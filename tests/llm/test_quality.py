"""Document quality rules against brute force, on texts made up for the test."""

from __future__ import annotations

import random
import re

from churnwise.llm import quality

SCHEMA = "doc_id long, text string, source string, host string, n_words int, row string"
WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def measures(text):
    words = WORDS.findall(text)
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    inside = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(8)}
    lines = [x for x in text.split("\n") if WORDS.search(x)]
    dups = sum(x in lines[:i] for i, x in enumerate(lines))
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), dups, len(inside)


def prose(seed, n):
    draw = random.Random(seed)
    return " ".join(draw.choice("stone river über garden wind <b> 50% señor".split()) + str(draw.randrange(90)) for _ in range(n))


def texts():
    notice = "Alle Rechte vorbehalten, all rights reserved by this made-up site and its many friends."
    found = [("a", None), ("a", ""), ("a", "    \n\n"), ("b", "one"), ("b", prose(0, 7) + "\n" + prose(0, 8)), (None, prose(1, 900))]
    found += [("a", f"{prose(9, 10)} {prose(i, 12)}\n{prose(9, 10)}\n{prose(i, 12)}\r\n{prose(9, 10)}") for i in range(3)]
    found += [("a", f"{notice.upper() if i % 2 else notice}\n{prose(10 + i, 60)}") for i in range(6)]
    found += [("a", f"{prose(40 + i, 9)}\n  {notice}") for i in range(6)]
    found += [("b", f"{prose(60 + i, 9)}\n{notice}") for i in range(3)]  # too few documents of this host
    found += [("c", prose(70, 40))] * 50  # copies of one document are no boilerplate
    return found


def test_measures_and_verdicts(spark):
    rows = [(i, text, host) for i, (host, text) in enumerate(texts())]
    docs = spark.createDataFrame([(*r, "x", 0, "r") for r in rows], SCHEMA).repartition(4)
    got = {r["doc_id"]: r for r in quality.judge_documents(docs).collect()}
    assert len(got) == len(rows)
    for i, text, host in rows:
        n, *rest, repeated = measures(text or "")
        assert [got[i][c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")] == [n, *rest, repeated]
        failed = n < 20 or 100 * repeated > 30 * n
        depleted = host == "a" and "rights reserved" in (text or "").lower() and n < 30
        assert (got[i]["base_failed"], got[i]["kept"]) == (failed, not failed and not depleted)
    assert sum(r["n_boilerplate_words"] > 0 for r in got.values()) == 12
    assert quality.judge_documents(docs.limit(0)).count() == 0


def test_repeated_runs_of_words():
    for seed in range(60):
        draw = random.Random(seed)
        words = [str(draw.randrange(draw.choice((1, 2, 3, 40)))).encode() for _ in range(draw.randrange(80))]
        assert quality.repeated_words(words) == measures(b" ".join(words).decode())[4]
