"""Repeated passages, what must stay, and odd rows."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from termlens.llm.line_duplicates import without_repeated_passages

PASSAGE = "\n".join(" ".join(f"p{i}w{j}" for j in range(15)) for i in range(4))
NOTICE = "All rights reserved"


def test_passages_stay_only_where_they_stand_first(spark):
    rows = [
        (1, f"one\n{PASSAGE}\n{NOTICE}"),
        (2, f"{NOTICE}\ntwo\n{PASSAGE.upper()}\nend\n"),
        (3, PASSAGE),
        (4, f"{PASSAGE}\n{PASSAGE}"),
        (5, f"{NOTICE}\nonly the notice is shared"),
        (6, PASSAGE.split("\n")[0]),
        (7, None),
        (8, ""),
        (None, PASSAGE),
        (9, "a line\n" * 50_000),
        (9, "a line\n" * 50_000),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("deleted_lines", F.lit("clash")).withColumn("line", F.lit(1))
    result = without_repeated_passages(docs)
    found = {r.doc_id: r for r in result.collect()}
    texts = dict(rows)
    assert {i: found[i].text for i in (1, 5, 6, 7, 8, 9, None)} == {i: texts[i] for i in (1, 5, 6, 7, 8, 9, None)}
    assert found[2].text == f"{NOTICE}\ntwo\nend\n" and found[2].deleted_lines == [2, 3, 4, 5] and found[2].earlier_docs == [1]
    assert found[3].text == "" and result.count() == len(rows)
    assert found[4].text == ""
    assert without_repeated_passages(docs.limit(0)).collect() == []


def test_passage_of_lines_that_stood_elsewhere(spark):
    lines = [" ".join(f"l{i}w{j}" for j in range(15)) for i in range(3)]
    texts = [*lines, "\n".join(lines), "new\n" + "\n".join(lines), "\n".join([lines[2], "x", *lines[:2]])]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    found = {r.doc_id: r.text for r in without_repeated_passages(docs).collect()}
    assert [found[i] for i in range(6)] == [*texts[:4], "new", f"{lines[2]}\nx"]


def test_passage_in_many_documents(spark):
    text = F.concat(F.lit("own line "), "id", F.lit("\n" + PASSAGE))
    docs = spark.range(1, 2001).select(F.col("id").alias("doc_id"), text.alias("text"))
    left = without_repeated_passages(docs).where(F.col("text").contains("p0w0")).collect()
    assert [r.doc_id for r in left] == [1]


def test_passage_inside_longer_lines(spark):
    passage = " ".join(f"w{i}" for i in range(60))
    changed = passage.replace("w29 ", "other ")
    rows = [(1, f"It began. {passage} So it went."), (2, f"  Before  this {passage}\nand after"), (3, f"x {changed} y"), (4, f"a\n{passage.replace(' ', chr(10), 30)}  b")]
    found = {r.doc_id: r for r in without_repeated_passages(spark.createDataFrame(rows, "doc_id int, text string")).collect()}
    assert [found[i].text for i in range(1, 5)] == [rows[0][1], "  Before  this\nand after", "x other y", "a\nb"]
    assert [found[i].cut_lines for i in range(1, 5)] == [[], [0], [0], [31]]
    assert found[4].deleted_lines == list(range(1, 31)) and found[4].earlier_docs == [1]


def test_equals_plain_comparison_of_all_runs(spark):
    rng = random.Random(1)
    pool = [[rng.choice("abcdefgh") for _ in range(rng.randrange(3, 25))] for _ in range(12)]
    texts = [[w for _ in range(rng.randrange(6)) for w in rng.choice(pool)] for _ in range(150)]
    seen, expected = set(), []
    for words in texts:
        runs = [tuple(words[i : i + 10]) for i in range(len(words) - 9)]
        gone = {i + k for i, run in enumerate(runs) if run in seen for k in range(10)}
        expected.append(" ".join(w for i, w in enumerate(words) if i not in gone))
        seen.update(runs)
    docs = spark.createDataFrame([(i, " ".join(words)) for i, words in enumerate(texts)], "doc_id int, text string")
    found = {r.doc_id: r.text for r in without_repeated_passages(docs, min_words=10).collect()}
    assert [found[i] for i in range(len(texts))] == expected


def test_passage_on_the_other_side_of_short_lines(spark):
    passage = " ".join(f"w{i}" for i in range(40))
    docs = spark.createDataFrame([(1, f"first head\nsecond head\n{passage}"), (2, f"{passage}\nfirst head\nsecond head")], "doc_id int, text string")
    assert {r.doc_id: r.text for r in without_repeated_passages(docs).collect()}[2] == "first head\nsecond head"
