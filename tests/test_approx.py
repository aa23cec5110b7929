"""Approximate counts against exact ones, and the classifier's held-out accuracy."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from termlens.operators.approx import approx_frequent_terms, approx_select_terms, approx_vocabulary_sizes
from termlens.operators.classifier import learn_categories, predict_categories
from termlens.operators.counts import term_doc_counts, term_category_counts
from termlens.operators.terms import document_terms
from termlens.plans import reviews
from termlens.plans.selection import chi_square_selection, select_terms

from helpers import normalise


def test_vocabulary_estimates_within_five_percent(spark, sf001):
    exact = {r.category: r for r in reviews.category_vocabulary_sizes(spark, sf001).collect()}
    approx = approx_vocabulary_sizes(reviews.reviews(spark, sf001), reviews.core_stopwords(spark, sf001))
    for r in approx.collect():
        e = exact[r.category]
        assert r.n_c == e.n_c
        if e.distinct_terms == 0:
            assert r.approx_distinct_terms == 0
        else:
            assert abs(r.approx_distinct_terms - e.distinct_terms) <= 0.05 * e.distinct_terms


def test_frequent_terms_bounds(spark, sf001):
    docs = reviews.reviews(spark, sf001)
    stop = reviews.core_stopwords(spark, sf001)
    n = docs.where(F.col("category").isNotNull() & (F.col("category") != "")).count()
    exact = {r.term: r.n_t for r in term_doc_counts(term_category_counts(document_terms(docs, stop))).collect()}
    got = {r.term: r.approx_n_t for r in approx_frequent_terms(docs, stop).collect()}
    assert all(t in got for t, v in exact.items() if v >= 0.01 * n)
    assert all(exact[t] >= 0.005 * n for t in got)
    assert all(abs(got[t] - exact[t]) <= 0.02 * exact[t] for t in got)


def test_approx_top_terms_is_exact_on_small_corpora(spark, sf001):
    docs = reviews.reviews(spark, sf001)
    stop = reviews.core_stopwords(spark, sf001)
    assert normalise(approx_select_terms(docs, stop).collect()) == normalise(select_terms(docs, stop).collect())


def test_approx_top_terms_with_a_small_sketch_finds_the_strong_terms(spark, sf001):
    docs = reviews.reviews(spark, sf001).unionAll(reviews.reviews(spark, sf001))
    stop = reviews.core_stopwords(spark, sf001)
    exact = {(r.category, r.term) for r in select_terms(docs, stop, top_n=10).collect()}
    approx = {(r.category, r.term) for r in approx_select_terms(docs, stop, top_n=75, tracked_terms=1024).collect()}
    assert len(exact & approx) >= 0.7 * len(exact)


def test_word_of_every_document_has_no_score(spark):
    # Made-up texts with far more distinct words than the sketch tracks.
    text = F.concat(F.lit("everywhere "), F.expr("if(id % 2 = 0, 'even', 'odd')"), F.expr("concat(' w', translate(id, '0123456789', 'abcdefghij'))"))
    docs = spark.range(4000).select(F.expr("if(id % 2 = 0, 'a', 'b')").alias("category"), text.alias("reviewText"))
    found = approx_select_terms(docs, (), tracked_terms=256).collect()
    assert {(r.category, r.term) for r in found if r.rank == 1} == {("a", "even"), ("b", "odd")}
    assert "everywhere" not in {r.term for r in found}


def test_classifier_held_out_accuracy(spark):
    # Made-up documents: each category has its own marker words plus shared noise.
    rng = random.Random(7)
    markers = {"alpha": ["apple", "apricot", "avocado"], "beta": ["banana", "blueberry", "bramble"],
               "gamma": ["grape", "guava", "gooseberry"]}
    noise = ["common", "shared", "words", "filler", "stuff", "things"]
    rows = []
    for i in range(900):
        cat = ["alpha", "beta", "gamma"][i % 3]
        words = rng.sample(markers[cat], 2) + rng.sample(noise, 3)
        rows.append((i, cat, " ".join(words)))
    docs = spark.createDataFrame(rows, "id long, category string, reviewText string")
    train, test = docs.where(F.col("id") % 5 != 0), docs.where(F.col("id") % 5 == 0)
    known = chi_square_selection(train, [], top_n=5)
    model = learn_categories(known.marginals, known.category_counts, 5)
    without_text = spark.createDataFrame([(1, "alpha", ""), (2, "alpha", None)], test.schema)
    pred = predict_categories(model, test.unionAll(without_text), [], keep=("category",)).collect()
    assert len(pred) == test.count()
    accuracy = sum(r.category == r.predicted_category for r in pred) / len(pred)
    assert accuracy > 0.95
