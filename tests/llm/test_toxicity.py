"""Held-out accuracy, the effect of group names, and odd rows."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from termlens.llm.toxicity import document_toxicity, learn_toxicity, toxicity
from termlens.sources.tables import read_table


def test_held_out_accuracy(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    labels = read_table(spark, folder, "labels").where("toxic IS NOT NULL").select("doc_id", "toxic")
    rows = document_toxicity(spark, folder).where("held_out").join(labels, "doc_id").collect()
    toxic, clean = ([r for r in rows if r.toxic == k] for k in (1, 0))
    assert len(toxic) > 20 and all(r.predicted == (r.score >= 0.7) for r in rows)
    assert sum(r.predicted for r in toxic) >= 0.8 * len(toxic)
    assert sum(r.predicted for r in clean) <= 0.02 * len(clean)


def test_group_names_alone_are_not_toxic(spark):
    # Made-up training texts: one group is named in most of the toxic ones.
    rows = [(i, f"you horrible {'muslim' if i % 8 else 'christian'} number{i % 7}", 1) for i in range(200)]
    rows += [(1000 + i, f"a pleasant {'christian' if i % 8 else 'muslim'} number{i % 7}", 0) for i in range(200)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    texts = spark.createDataFrame([(1, "a muslim"), (2, "a christian"), (3, "horrible"), (4, "pleasant")], "doc_id long, text string")
    fair, plain = ({r.doc_id: r.score for r in toxicity(texts, learn_toxicity(labelled, fairness=f)).collect()} for f in (5.0, 0.0))
    assert abs(fair[1] - fair[2]) < 0.1 < abs(plain[1] - plain[2])
    assert fair[3] > 0.7 and fair[4] < 0.3


def test_odd_rows(spark):
    rows = [(1, "bad words", 1), (2, None, 0), (3, "", None), (None, "good words", 0), (3, "x", 7)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, toxic int").withColumn("score", F.lit("clash"))
    found = toxicity(labelled, learn_toxicity(labelled)).collect()
    assert len(found) == len(rows) and all(0 <= r.score <= 1 for r in found)
    empty = labelled.limit(0)
    assert {r.score for r in toxicity(labelled, learn_toxicity(empty)).collect()} == {0.5}
    assert toxicity(empty, learn_toxicity(labelled)).collect() == []
