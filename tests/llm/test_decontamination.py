"""Benchmark overlap against a search for every window in every text, and odd rows."""

from __future__ import annotations

import random
import re

from termlens.llm.decontamination import benchmark_hits


def split(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain(text, items):
    found, hit, names = split(text), set(), set()
    for name, item in items:
        of_item = split(item)
        size = min(10, len(of_item))
        windows = {tuple(of_item[i : i + size]) for i in range(len(of_item) - size + 1)} if size else set()
        for i in range(len(found)):
            if tuple(found[i : i + size]) in windows:
                hit |= set(range(i, i + size))
                names |= {name} - {None}
    return len(found), len(hit), sorted(names)


def test_equals_plain_search(spark):
    rng = random.Random(8)
    items = [(f"i{k}", " ".join(rng.choice("abcd") for _ in range(rng.randint(1, 30)))) for k in range(25)]
    items += [("none", None), ("empty", " - "), (None, "one two three"), ("i1", "ünï Code-word"), ("same", items[3][1]), ("same", items[4][1])]
    texts = [" ".join(rng.choice("ABcd") for _ in range(rng.randint(0, 80))) for _ in range(60)]
    texts += [None, "", "x", "ÜNÏ code word ünï", "ünï code/word", "One, two: THREE two three", f"before {items[5][1]} after " * 3, "a b " * 30_000]
    rows = list(enumerate(texts))
    docs = spark.createDataFrame([*rows, (None, "one two three")], "doc_id long, text string").selectExpr("*", "'clash' AS items", "1 AS id", "2 AS n_hit")
    table = spark.createDataFrame(items, "item_id string, text string").selectExpr("*", "3 AS words")
    found = {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in benchmark_hits(docs, table).collect()}
    short = {i: plain(t, items) for i, t in rows[:-1]}
    assert {i: found[i] for i in short} == short
    assert found[None] == plain("one two three", items) and found[len(rows) - 1][0] == 60_000
    assert benchmark_hits(docs.limit(0), table).collect() == []
    assert {r.n_hit for r in benchmark_hits(docs, table.limit(0)).collect()} == {0}
