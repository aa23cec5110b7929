"""The stages of the corpus pipeline on the test corpus, and on an empty one."""

from __future__ import annotations

import os

import corpus_pipeline
from termlens.llm.toxicity import TOXIC, learn_from_labels, toxicity
from termlens.session import saved
from termlens.sources.tables import read_table


def test_stages_take_effect(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    docs = read_table(spark, folder, "documents")
    result = corpus_pipeline.run(spark, folder)
    assert result.columns == [*docs.columns, "token_ids"]
    kept = {r.doc_id for r in result.select("doc_id").collect()}
    scores = toxicity(docs, learn_from_labels(docs, read_table(spark, folder, "labels"))).collect()
    toxic = {r.doc_id for r in scores if r.score >= TOXIC}
    assert toxic and not toxic & kept
    assert len(kept) > 0.7 * docs.count()
    assert result.where("text IS NOT NULL AND token_ids IS NULL OR n_chars != length(text)").count() == 0


def test_stages_accept_empty_tables(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    docs = read_table(spark, folder, "documents").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, folder).count() == 0


def test_near_duplicates_go_by_row(spark):
    copied, own = (" ".join(f"{name}{i}" for i in range(60)) for name in "ab")
    rows = [("1", copied), ("1", copied), ("2", copied + " end"), ("2", own), ("3", own), ("4", None), (None, own)]
    docs = spark.createDataFrame(rows, "doc_id string, text string")
    left = corpus_pipeline.without_near_duplicates(spark, docs, "")
    assert left.columns == docs.columns
    assert sorted(map(str, map(tuple, left.collect()))) == sorted(map(str, [rows[0], rows[3], rows[5], rows[6]]))


def test_copies_leave_no_empty_documents(spark, data_root):
    """Made-up groups of exact and near copies, and columns named like those that stages add."""
    folder = os.path.join(data_root, "sf0.01")
    item = read_table(spark, folder, "benchmark").where("length(text) > 100").first().text
    words = [[f"{name}{i}" for i in range(90)] for name in "abc"]
    texts = [" ".join(own) for own in words]
    near = " ".join([*words[0][:40], "changed", *words[0][41:]])
    rows = [(1, texts[0]), (2, texts[0]), (3, near), (4, texts[1]), (4, f"leaked: {item}"), (None, f"{item}"), (5, texts[2]), (6, None), (7, "")]
    docs = spark.createDataFrame([(*row, len(row[1] or "")) for row in rows], "doc_id long, text string, n_chars long")
    docs = docs.selectExpr("*", "'x' AS row", "'y' AS gone", "'z' AS id", "'w' AS digest")
    left = docs
    for name, stage in corpus_pipeline.STAGES[1:4]:
        left = saved(stage(spark, left, folder), name)
        assert left.columns == docs.columns
    found = sorted(((r.doc_id, r.text) for r in left.collect()), key=str)
    assert [i for i, _ in found if i != 3] == [1, 4, 5, 6, 7]
    assert all(text == dict(rows[:1] + rows[3:4] + rows[6:]).get(i) for i, text in found if i != 3)
    assert left.where("row != 'x' OR gone != 'y' OR id != 'z' OR digest != 'w' OR n_chars != length(text)").count() == 0
