"""Text counts against plain Python, and outliers among made-up texts of one kind."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from termlens.llm.quality import judge_quality

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def _plain(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(8)}
    return [len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)]


def test_counts_equal_plain_python(spark):
    rng = random.Random(2)
    parts = ["a", "b", "ü#", "<|>", "\n", "\n\n", "\t", "$", "one two three four five six seven eight", "x\ny", " ", "[]"]
    texts = {i: " ".join(rng.choices(parts, k=rng.randrange(60))) for i in range(200)}
    texts |= {200: None, 201: "", 202: " \n ", 203: "w " * 9, 204: "w " * 8, 205: "same line\nsame line\n" * 30}
    docs = spark.createDataFrame([(i, t, None, "s", "clash") for i, t in texts.items()], "doc_id int, text string, lang string, source string, n_words string")
    found = {r.doc_id: r for r in judge_quality(docs).collect()}
    assert {i: [found[i][c] for c in COUNTS] for i in texts} == {i: _plain(t) for i, t in texts.items()}
    for row in found.values():
        assert row.base_failed == (row.n_words < 20 or 100 * row.n_repeat_words > 30 * row.n_words)
        assert not (row.base_failed and row.kept)
    assert judge_quality(docs.limit(0)).collect() == []


def test_very_long_repetitive_text(spark):
    docs = spark.createDataFrame([(1, "ab " * 300_000)], "doc_id int, text string").withColumns({"lang": F.lit("x"), "source": F.lit("y")})
    row = judge_quality(docs).first()
    assert [row.n_words, row.n_repeat_words, row.kept] == [300_000, 300_000, False]


def test_outliers_go_though_they_are_many(spark):
    rng = random.Random(4)

    def prose(n):
        return " ".join("".join(rng.choices("etaoinshrdlu", k=rng.randrange(1, 10))) for _ in range(n)).capitalize() + "."

    rows = []
    for source, junk_share in (("hot", 0.2), ("small", 0.1), (None, 0.1)):
        for _ in range(900 if source == "hot" else 60):
            text = " ".join(prose(12) for _ in range(rng.randrange(3, 30)))
            junk = rng.random() < junk_share
            rows.append((len(rows), text.replace(" ", " $%| ") if junk else text, "x", source, junk))
    docs = spark.createDataFrame(rows, "doc_id int, text string, lang string, source string, junk boolean")
    kept = {r.doc_id for r in judge_quality(docs).where("kept").collect()}
    assert not kept & {r[0] for r in rows if r[4]}
    clean = {r[0] for r in rows if not r[4]}
    assert len(kept & clean) > 0.98 * len(clean)
