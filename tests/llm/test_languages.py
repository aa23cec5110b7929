"""Held-out accuracy, mixed texts and odd rows."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from termlens.llm.languages import document_languages, identify_languages, learn_languages
from termlens.sources.tables import read_table


def test_held_out_accuracy(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    found = document_languages(spark, folder).where("held_out").join(read_table(spark, folder, "documents").select("doc_id", "lang"), "doc_id")
    rows = found.where("lang IS NOT NULL AND lang_pred != 'und'").collect()
    assert len(rows) > 100
    assert sum(r.lang == r.lang_pred for r in rows) >= 0.97 * len(rows)


def test_mixed_and_odd_texts(spark):
    english = "the weather was with us and they thought that nothing could go wrong this time "
    german = "das Wetter war schön und wir dachten nicht dass etwas schief gehen könnte "
    model = learn_languages(spark.createDataFrame([(english * 9, "en"), (german * 9, "de"), (None, "fr"), ("x", None)], "text string, lang string"))
    assert model.names == ["de", "en"]
    texts = [english, german, english * 6 + german * 3, None, "", "12 -- 3", "é", "a", english * 20_000]
    docs = spark.createDataFrame(list(enumerate(texts)) + [(None, german)], "doc_id long, text string").withColumn("score", F.lit("clash"))
    found = {r.doc_id: r for r in identify_languages(docs, model).collect()}
    assert [found[i].lang_pred for i in (0, 1, 2, 3, 4, 5, 8, None)] == ["en", "de", "en", "und", "und", "und", "en", "de"]
    assert found[0].languages == ["en"] and found[2].languages == ["en", "de"] and 0.5 < found[2].score < 0.8
    assert all(0 <= r.score <= 1 for r in found.values()) and len(found) == 10
    assert identify_languages(docs.limit(0), model).count() == 0
    nothing = learn_languages(docs.limit(0).selectExpr("text", "text AS lang"))
    assert {r.lang_pred for r in identify_languages(docs, nothing).collect()} == {"und"}


def test_text_in_many_languages(spark):
    # Made-up languages with letters of their own.
    samples = {name: " ".join(a + b + c for a in letters for b in letters for c in letters) + " " for name, letters in zip("vwxyz", ("abcd", "efgh", "ijkl", "mnop", "qrst"))}
    model = learn_languages(spark.createDataFrame([(text * 5, name) for name, text in samples.items()], "text string, lang string"))
    text = "".join(samples[name] * n for name, n in zip("vwxyz", (7, 5, 4, 3, 2)))
    found = identify_languages(spark.createDataFrame([(1, text)], "doc_id int, text string"), model).first()
    assert found.languages == list("vwxyz") and abs(found.score - 1 / 3) < 0.02
