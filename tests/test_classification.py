"""Held-out evaluation of the category classifier against a brute-force naive Bayes."""

from __future__ import annotations

import math
from collections import Counter

from pyspark.sql import functions as F

from termlens.functions.text import distinct_terms
from termlens.operators import classifier
from termlens.operators.classifier import SMOOTHING, learn_categories, predict_categories
from termlens.operators.filters import documents_with_text
from termlens.plans import reviews
from termlens.plans.classification import dictionary_size_comparison, held_out, held_out_accuracy
from termlens.plans.selection import chi_square_selection, select_terms

from helpers import normalise


def test_split_keeps_copies_together_and_holds_out_a_fifth(spark, sf001):
    docs = reviews.reviews(spark, sf001)
    flagged = docs.withColumn("test", held_out(docs))
    sides = flagged.groupBy(*docs.columns).agg(F.countDistinct("test").alias("sides"))
    assert sides.where(F.col("sides") > 1).count() == 0
    share = flagged.where("test").count() / flagged.count()
    assert 0.15 < share < 0.25


def _bayes(train, test, dictionary, n_c, smoothing=SMOOTHING):
    """Predicted label of each test term set, from first principles."""
    n = sum(n_c.values())
    n_tc, n_t = Counter(), Counter()
    for c, terms in train:
        n_tc.update((t, c) for t in terms)
        n_t.update(terms)
    out = []
    for _, terms in test:
        known = [t for t in terms if t in dictionary]
        best = (-math.inf, max(sorted(n_c), key=n_c.get))
        for c, size in n_c.items():
            if any(n_tc[t, c] for t in known):
                shares = [(n_tc[t, c] + smoothing * n_t[t] / n) / (size + smoothing) / (n_t[t] / n) for t in known]
                best = max(best, (math.log(size) + sum(map(math.log, shares)), c))
        out.append(best[1])
    return out


def test_accuracy_matches_brute_force_bayes(spark, sf001):
    docs = reviews.reviews(spark, sf001)
    stop = reviews.core_stopwords(spark, sf001)
    got = {r.category: r for r in held_out_accuracy(docs, stop).collect()}

    flagged = docs.withColumn("_test", held_out(docs))
    train_rows = flagged.where(~F.col("_test")).drop("_test")
    dictionary = sorted({r.term for r in select_terms(train_rows, stop).collect()})
    rows = documents_with_text(flagged, "category", "reviewText").select(
        "_test", "category", distinct_terms(F.col("reviewText"), stop.inline).alias("terms")
    ).collect()
    train = [(r.category, r.terms) for r in rows if not r._test]
    test = [(r.category, r.terms) for r in rows if r._test]
    n_c = Counter(r.category for r in train_rows.select("category").collect() if r.category)
    predicted = _bayes(train, test, set(dictionary), n_c)

    actual = Counter(c for c, _ in test)
    hits = Counter(c for (c, _), p in zip(test, predicted) if c == p)
    guesses = Counter(predicted)
    assert set(got) == set(actual) | set(guesses)
    for category, r in got.items():
        assert (r.test_documents, r.correct, r.predicted) == (actual[category], hits[category], guesses[category])
        if actual[category]:
            assert r.accuracy == hits[category] / actual[category]
    overall = sum(hits.values()) / len(test)
    assert overall > 2 * max(actual.values()) / len(test)


def test_rejects_empty_or_full_test_share(spark):
    df = spark.createDataFrame([("a", "x y")], "category string, reviewText string")
    for share in (0.0, 1.0):
        try:
            held_out(df, share)
        except ValueError:
            continue
        raise AssertionError(f"share {share} accepted")


def test_dictionary_of_150_000_terms(spark):
    """More terms than a broadcast side may have rows: each made-up document has a word of its own."""
    docs = spark.range(150_000).select(
        F.when(F.col("id") % 3 == 0, "a").otherwise("b").alias("category"),
        F.concat(F.when(F.col("id") % 3 == 0, "red ").otherwise("blue "), F.translate(F.col("id").cast("string"), "0123456789", "abcdefghij")).alias("reviewText"),
    )
    known = chi_square_selection(docs, [], top_n=100_000)
    model = learn_categories(known.marginals, known.category_counts, 100_000)
    assert model.dictionary().count() > 149_000
    texts = spark.createDataFrame([("x red",), ("blue y",), ("?",), (None,)], "reviewText string")
    found = predict_categories(model, texts, [], keep=("reviewText",)).collect()
    assert {r.reviewText: r.predicted_category for r in found} == {"x red": "a", "blue y": "b", "?": "b"}


def test_size_comparison(spark):
    words = {"a": ["red", "rose", "ruby"], "b": ["blue", "sky", "sea"], "c": ["green", "leaf"]}
    rows = [(c, f"{w} common", t) for t in (5, 20) for c, own in words.items() for k, w in enumerate(own) for _ in range(9 - 3 * k)]
    rows += [(None, "red", 5), ("a", None, 20), ("a", "red", None), ("a", None, 5)]
    docs = spark.createDataFrame(rows, "category string, reviewText string, unixReviewTime long")
    found = [tuple(r) for r in dictionary_size_comparison(docs, [], 10, (1, 20)).collect()]
    earlier = docs.where("unixReviewTime < 10")
    for (top_n, terms, trained, tested, accuracy, baseline), size in zip(found, (1, 20)):
        assert (top_n, trained, tested) == (size, 52, 51)
        assert terms == select_terms(earlier, [], top_n=size).select("term").distinct().count()
        assert accuracy > baseline == 18 / 51
    assert found[1][4] == 1.0 and found[0][1] < found[1][1]
    for part in (docs.where("unixReviewTime > 10"), earlier, docs.limit(0)):
        assert all(r.accuracy is None and r.baseline is None for r in dictionary_size_comparison(part, [], 10, (1,)).collect())


def test_small_model_judges_texts_where_they_are_read(spark, sf001, monkeypatch):
    docs, stop = reviews.reviews(spark, sf001), reviews.core_stopwords(spark, sf001)
    known = chi_square_selection(docs, stop)
    model = learn_categories(known.marginals, known.category_counts, 75)
    texts = docs.select("reviewText").distinct().unionByName(spark.createDataFrame([("?",), ("zzzz",)], "reviewText string")).localCheckpoint()

    def judged(**sizes):
        return predict_categories(model, texts, stop, keep=("reviewText",), **sizes)

    small = judged(), judged(sizes=(5, 75))
    assert all("hashpartitioning" not in found._jdf.queryExecution().executedPlan().toString() for found in small)
    monkeypatch.setattr(classifier, "MAX_CELLS", 0)
    large = judged(), judged(sizes=(5, 75))
    assert all("hashpartitioning" in found._jdf.queryExecution().executedPlan().toString() for found in large)
    for one, other in zip(small, large):
        assert normalise(one.collect()) == normalise(other.collect())
