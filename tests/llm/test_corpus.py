"""The corpus operators against brute force, on small rows made up for the tests, odd ones included."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from churnwise.llm import (
    decontamination,
    exact_dedup,
    language_id,
    line_dedup,
    packing,
    sanitize,
    sharding,
    simhash,
    suffix_dedup,
    url_filter,
)
from tests.conftest import assert_same_rows, folder

SCHEMA = "doc_id long, text string, lang string, source string, hash string, n int"
WORDS = "river stone letter window garden morning silver carpet engine village über señor".split()


def prose(seed: int, n: int) -> str:
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) + str(draw.randrange(50)) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Copies, near copies, shared passages and lines, null and empty texts, a very long one, an emoji."""
    shared, line = prose(1, 90), "  This LINE stands in many documents, word for word.\t"
    texts = [None, "", " \n", "one", "ÉCOLE école 🙂", "Ab" * 30_000, prose(2, 3000)]
    texts += [prose(3, 60)] * 3 + [prose(3, 60).upper(), prose(3, 60) + " end"]
    texts += [f"{prose(10 + i, 20)} {shared} {prose(30 + i, 20)}" for i in range(4)]
    texts += [f"{prose(50 + i, 5)}\n{line}\nshort\n{line.lower()}" for i in range(6)]
    return [(i, t, None if i % 5 == 0 else "en", None if i % 3 == 0 else f"s{i % 2}", "x", i) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(df) -> dict:
    return {r["doc_id"]: r for r in df.collect()}


def test_exact_duplicates(docs, rows, empty):
    low = lambda t: (t or "").encode().lower().decode()
    groups = defaultdict(list)
    for row in rows:
        groups[low(row[1])].append(row[0])
    for capacity in (1, 1 << 16):  # one entry a bucket makes the directory double
        got = by_id(exact_dedup.exact_duplicates(docs, capacity))
        assert len(got) == len(rows)
        for i, text, *_ in rows:
            ids = groups[low(text)]
            want = (max(ids), len(ids), i == max(ids), hashlib.sha256(low(text).encode()).hexdigest())
            assert tuple(got[i])[1:] == want
    assert exact_dedup.exact_duplicates(empty).count() == 0


@pytest.mark.parametrize("many_runs", [1000, 0])  # file keys stay whole, or all are dealt by hash
def test_repeated_passages(docs, rows, empty, monkeypatch, many_runs):
    monkeypatch.setattr(suffix_dedup, "MANY_RUNS", many_runs)
    texts = {r[0]: (r[1] or "").encode() for r in rows}
    seen = Counter(t[s : s + 400] for t in texts.values() for s in range(len(t) - 399))
    got = by_id(suffix_dedup.drop_repeated_passages(docs))
    assert len(got) == len(rows)
    for i, text in texts.items():
        gone = np.zeros(len(text), bool)
        for s in range(len(text) - 399):
            if seen[text[s : s + 400]] > 1:
                gone[s : s + 400] = True
        assert bytes(got[i]["kept"]) == bytes(np.frombuffer(text, np.uint8)[~gone])
        assert got[i]["n_spans"] == int(np.diff(np.r_[0, gone.astype(int)]).clip(0).sum())
        assert (got[i]["n_bytes"], got[i]["n_removed"]) == (len(text), gone.sum())
    assert suffix_dedup.drop_repeated_passages(empty).count() == 0


def test_suffix_levels_find_every_repeat():
    family, drawn = suffix_dedup.SuffixLevels(), np.random.default_rng(0).integers(0, 3000, 4000, np.uint64)
    for batch in np.array_split(drawn, 23):
        family.add(batch)
    counts = Counter(drawn.tolist())
    assert family.repeated().tolist() == [counts[x] > 1 for x in drawn.tolist()]
    sizes = [len(keys) for keys, _ in family.levels]
    assert all(a >= 2 * b for a, b in zip(sizes, sizes[1:]))


def test_repeated_lines(docs, rows, empty):
    key = lambda line: line.strip(" \t\n\v\f\r").encode().lower().decode()
    holders = defaultdict(set)
    for i, text, *_ in rows:
        for line in (text or "").split("\n"):
            if len(key(line)) >= 40:
                holders[key(line)].add(i)
    got = by_id(line_dedup.drop_repeated_lines(docs))
    assert len(got) == len(rows) and any(r["n_dropped"] for r in got.values())
    for i, text, *_ in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(holders[key(x)]) < 5 or i == max(holders[key(x)])]
        assert (got[i]["text"], got[i]["n_lines"], got[i]["n_dropped"]) == ("\n".join(kept), len(lines), len(lines) - len(kept))
    assert line_dedup.drop_repeated_lines(empty).count() == 0


def test_trie_links_join_what_brute_force_joins():
    draw = np.random.default_rng(4)
    centres = draw.integers(0, 1 << 64, 60, np.uint64)
    values = [c ^ np.uint64(sum(1 << int(b) for b in draw.choice(40, draw.integers(0, 4), False))) for c in centres for _ in range(12)]
    values = np.unique(np.array(values, np.uint64))
    a, b = simhash.trie_links(values, 20, 4)
    assert (np.bitwise_count(values[a] ^ values[b]) <= 4).all()

    def groups(pairs):
        root = np.arange(len(values))
        if len(pairs[0]):
            simhash._join(root, *pairs)
        return root.tolist()

    near = np.bitwise_count(values[:, None] ^ values) <= 4
    near &= (values[:, None] >> np.uint64(44)) == (values >> np.uint64(44))
    assert groups((a, b)) == groups(np.nonzero(near))


def test_near_duplicates(docs, rows, empty):
    got = by_id(simhash.near_duplicates(docs))
    bits = {i: int(r["fingerprint"], 16) for i, r in got.items()}
    assert bits[0] == bits[1] == bits[2] == 0
    group = {i: i for i in bits}
    for _ in bits:
        group = {i: min(group[j] for j in bits if (bits[i] ^ bits[j]).bit_count() <= 4) for i in bits}
    assert {i: r["component_id"] for i, r in got.items()} == group
    assert simhash.near_duplicates(empty).count() == 0


def test_packing_round_trip(docs, rows, empty):
    path = os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE)
    tokenizer = Tokenizer.from_file(path)
    placed = packing.pack(docs, path).toPandas().sort_values(["doc_id", "piece"])
    for i, text, *_ in rows:
        own = placed[placed.doc_id == i]
        assert own.length.sum() == len(tokenizer.encode(text or "", add_special_tokens=False).ids) + 1
        assert (own.length.iloc[1:] == 2048).all() and (own.start == own.length.cumsum() - own.length).all()
    ordered = placed.sort_values(["sequence_id", "offset"])
    assert (ordered.groupby("sequence_id").length.cumsum() - ordered.length == ordered.offset).all()
    assert ordered.groupby("sequence_id").length.sum().max() <= 2048
    assert packing.pack(empty, path).count() == 0


def test_best_fit_takes_the_smallest_gap():
    runs = packing.best_fit({7: 1, 6: 2, 4: 1, 3: 1}, 10)
    assert runs == [(7, 0, 0, 0), (6, 0, 1, 0), (4, 0, 1, 6), (3, 0, 0, 7)]


def test_token_ids_equal_the_tokenizer():
    path = os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE)
    tokenizer = Tokenizer.from_file(path)
    with open(path, encoding="utf-8") as file:
        ours = packing.TokenIds(file.read())
    letters = "".join(f"a{chr(c)}1 " for c in range(0x3000) if chr(c).isprintable())
    odd = ["a  b   c \n d \n \n e ", "  x", "it's 's  's\t1 23\r\n", "a <|endoftext|> b", "é  　ü !! ?", " ", ""]
    for text in (letters, " " * 2_000_000 + "x", *odd):
        assert np.frombuffer(ours.of(text), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_languages_held_out(spark, data_root, docs, empty):
    table = spark.read.parquet(folder(data_root, "sf0.01/documents.parquet"))
    model = language_id.train(table.filter(~language_id.held_out()), per_language=50)
    found = language_id.predict(table.filter(language_id.held_out()), model).join(table, "doc_id")
    assert found.filter("lang = lang_pred").count() > 0.97 * found.count()
    odd = by_id(language_id.predict(docs, model))
    assert [odd[i]["lang_pred"] for i in range(3)] == ["und"] * 3 and odd[3]["lang_pred"] != "und"
    assert language_id.predict(empty, language_id.train(empty)).count() == 0


def test_benchmark_items_are_found_with_edits(spark, docs, empty):
    item = prose(99, 30)
    changed = item[:40] + "#" + item[41:90] + item[92:]
    capitals = item.encode().upper().decode()  # A-Z only
    texts = [item, f"{prose(5, 40)} {capitals} tail", f"x {changed}", item[:90], None, "", prose(6, 80)]
    table = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    items = spark.createDataFrame([(7, item), (8, None), (9, "short")], "item_id long, text string")
    got = by_id(decontamination.contaminated(table, items))
    assert {i: (r["item_id"], r["edits"]) for i, r in got.items()} == {0: (7, 0), 1: (7, 0), 2: (7, 3)}
    assert texts[1][got[1]["start"] : got[1]["end"]] == capitals
    assert decontamination.contaminated(empty, items).count() == decontamination.contaminated(docs, items.limit(0)).count() == 0


def test_shards(docs, rows, empty):
    got = sharding.assign_shards(docs, 4).toPandas()
    sizes = got.groupby("shard").slot.agg(["min", "max", "count"])
    assert len(got) == len(rows) and sizes["count"].max() - sizes["count"].min() <= 1
    assert (sizes["min"] == 0).all() and (sizes["max"] == sizes["count"] - 1).all()
    mixture = got.fillna("").groupby(["source", "shard"]).size().unstack(fill_value=0)
    assert (mixture.max(axis=1) - mixture.min(axis=1) <= 2).all()
    assert sharding.assign_shards(empty, 4).count() == 0


def test_personal_data(spark, docs, rows, empty):
    # Made-up addresses and numbers; the card number is the usual test number.
    texts = [
        "ä a.b@c.de+x@y.z.org, 1.2.3.4.5.6.7.8 and 300.1.1.1",
        "4111 1111 1111 1111 or 4111 1111 1111 1112, +49 (30) 123-456 78, +1 2",
        "9" * 5000 + " " + "1 " * 5000,
    ]
    for i, place in enumerate(("in the quiet", "near an old", "by some grey", "at the far")):
        texts.append(f"{prose(i, 8)} {place} Zanzibarium jo@ex.org {prose(i + 9, 8)}")
    table = docs.unionByName(spark.createDataFrame([(100 + i, t) for i, t in enumerate(texts)], "doc_id long, text string"), True)
    got = by_id(sanitize.sanitize(table))
    patterns = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+",
        "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }

    def valid(kind, match):
        digits = [int(c) for c in match if c.isdigit()]
        doubled = [d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(reversed(digits))]
        return {
            "email": True,
            "ip": kind == "ip" and all(int(p) <= 255 for p in match.split(".")),
            "card": 13 <= len(digits) <= 19 and sum(doubled) % 10 == 0,
            "phone": 9 <= len(digits) <= 15,
        }[kind]

    everything = [(r[0], r[1]) for r in rows] + [(100 + i, t) for i, t in enumerate(texts)]
    for i, text in everything:
        want = [(k, *m.span()) for k, p in patterns.items() for m in re.finditer(p, text or "") if valid(k, m[0])]
        assert [(s["kind"], s["start"], s["end"]) for s in got[i]["spans"] if s["kind"] != "term"] == want
    assert "[term] [email]" in got[103]["text"] and "Zanzibarium" not in got[103]["text"]
    assert sanitize.sanitize(empty).count() == 0


@pytest.mark.parametrize("others", [60, 3000])
def test_terms_that_reveal_a_rare_entity(spark, others):
    # Made-up names and addresses.
    filler = " ".join(WORDS)
    texts = [filler + f" {i}" for i in range(others)]
    texts[7] = f"Quillfeather lives here. {filler * 3} Write to quillfeather@ex.org now. {filler} QUILLFEATHER"
    texts[8] = texts[9] = f"Ask Brannoch, {filler * 2}, or call +49 30 1234567."
    texts[9] += " Soon."
    texts[10] = f"Nobody {filler}"
    texts[11] = f"Unheard of: {filler}, seen from 192.0.2.7"
    table = spark.createDataFrame(list(enumerate(texts)) + [(7, texts[7])], "doc_id long, text string")
    got = by_id(sanitize.sanitize(table))
    assert got[7]["text"].startswith("[term] lives here. river") and got[7]["text"].endswith(" village über señor [term]")
    assert "[email]" in got[7]["text"] and "quillfeather" not in got[7]["text"].lower()
    assert all("Brannoch" not in got[i]["text"] and "[phone]" in got[i]["text"] for i in (8, 9))
    assert all(got[i]["text"] == texts[i] for i in (0, 10, 59))
    assert got[11]["text"] == f"Unheard of: {filler}, seen from [ip]"  # rare words beside an entity, by chance


def test_urls(spark):
    urls = [
        ("http://a.NET/x", "net/", "block"),
        ("https://www.example.net/en/1?q=://z", "example.net/en/", "allow"),
        ("http://example.net", None, "allow"),
        ("http://myexample.com/de/1", None, "allow"),
        ("ftp://example.com/de/#a", "example.com/de/", "block"),
        ("http://b.test/casino/win", None, "block"),
        ("http://b.test/casino", None, "allow"),
        ("no scheme", None, "allow"),
        (None, None, "allow"),
    ]
    pages = spark.createDataFrame([(i, u[0]) for i, u in enumerate(urls)], "page_id long, url string")
    labelled = [(f"http://s{i}.test/casino/win", True) for i in range(30)] + [(f"http://s{i}.test/casino", False) for i in range(30)]
    mined = url_filter.mine_rules(spark.createDataFrame(labelled, "url string, unwanted boolean"), 20, 0.9)
    got = {r["page_id"]: (r["rule"], r["verdict"]) for r in url_filter.judge_urls(pages, mined).collect()}
    assert got == {i: u[1:] for i, u in enumerate(urls)}


def test_url_rules_do_not_depend_on_the_table_size(spark):
    schema, names = "url string, unwanted boolean", [a + b for a in WORDS[:10] for b in WORDS[:10]]
    few = [(f"http://{name}.test/", i % 4 == 0) for i, name in enumerate(names)]
    assert url_filter.mine_rules(spark.createDataFrame(few, schema)).count() == 0
    many = [(f"http://{names[i % 100]}.test/", i % 7 == 0) for i in range(20_000)]
    many += [("http://casino.test/", True)] * 25
    found = url_filter.mine_rules(spark.createDataFrame(many, schema)).collect()
    assert ["casino"] in [r["words"] for r in found] and all("casino" in r["words"] for r in found)


@pytest.mark.parametrize(
    "job, sql",
    [
        (exact_dedup.duplicate_documents, exact_dedup.DUPLICATE_DOCUMENTS_SQL),
        (line_dedup.deduplicated_lines, line_dedup.DEDUPLICATED_LINES_SQL),
    ],
)
def test_reference_sql(spark, data_root, job, sql):
    import duckdb

    data = folder(data_root, "sf0.001")
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{data}/documents.parquet')")
    want = con.execute(sql).df()
    assert_same_rows(job(spark, data).select(*want.columns).toPandas(), want, "doc_id")
