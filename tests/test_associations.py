"""Significant terms, phrases and term vectors against plain Python, and stopword lists of thousands of words."""

from __future__ import annotations

import math
import random
from collections import Counter

from pyspark.sql import functions as F

from helpers import normalise
from termlens.operators.phrases import find_phrases
from termlens.operators.significance import significant_terms
from termlens.operators.vectors import dictionary_weights, term_vectors
from termlens.plans import reviews
from termlens.plans.selection import chi_square_selection, select_terms


def _step_up(rows, rate):
    """The rule as it is defined: sort by p-value, find the last position that passes."""
    out, by_category = [], {}
    for r in rows:
        if min(r.n_t, r.n - r.n_t) * min(r.n_c, r.n - r.n_c) >= 5 * r.n and r.n_t != r.n and r.n_c != r.n:
            off = r.n * r.n_tc - r.n_t * r.n_c
            chi2 = r.n * off**2 / (r.n_t * (r.n - r.n_t) * r.n_c * (r.n - r.n_c))
            by_category.setdefault(r.category, []).append((math.erfc(math.sqrt(chi2 / 2)), r.term, chi2, off > 0))
    for category, tested in by_category.items():
        tested.sort()
        last = max((k for k, (p, *_) in enumerate(tested, 1) if p <= rate * k / len(tested)), default=0)
        out += [(category, *found) for _, *found in tested[:last]]
    return out


def test_significant_terms_equal_the_step_up_rule(spark, sf001):
    marginals = chi_square_selection(reviews.reviews(spark, sf001), reviews.core_stopwords(spark, sf001)).marginals
    rows = marginals.collect()
    for rate in (0.05, 0.5):
        found = significant_terms(marginals, rate).collect()
        assert normalise(found) == normalise(_step_up(rows, rate)) and found
    assert significant_terms(marginals, 1e-300).collect() == []
    assert significant_terms(marginals.limit(0)).collect() == []


def test_phrases_equal_plain_counts(spark):
    rng = random.Random(8)
    pool = ["king", "of", "spain", "red", "hot", "chili", "I", "x", "Straße", "strasse"]
    texts = [rng.choice([" ", ", ", "\n3 "]).join(rng.choices(pool, weights=range(1, 11), k=rng.randrange(12))) for _ in range(400)]
    texts += ["king of spain"] * 9 + ["Salt-pepper"] * 5 + ["once only", "", None]
    docs = spark.createDataFrame([(t,) for t in texts], "reviewText string")
    pairs = Counter()
    for text in texts:
        words = (text or "").casefold().replace(",", " ").replace("3", " ").replace("-", " ").split()
        pairs.update((a, b) for a, b in zip(words, words[1:]) if not {a, b} & {"of", "i", "x"})
    total, first, second = sum(pairs.values()), Counter(), Counter()
    for (a, b), n in pairs.items():
        first[a] += n
        second[b] += n
    expected = []
    for (a, b), n in pairs.items():
        f, s = first[a], second[b]
        if n >= 5 and n * total > f * s:
            expected.append((a, b, n, f, s, total * (total * n - f * s) ** 2 / (f * (total - f) * s * (total - s))))
    found = find_phrases(docs, ["of"])
    assert normalise(found.collect()) == normalise(expected) and ("salt", "pepper") in {r[:2] for r in expected}
    assert find_phrases(docs.limit(0), ["of"]).collect() == []


def test_vectors(spark):
    rows = [("a", "Red red rose"), ("a", "red stop"), ("b", "blue sky"), ("b", "Blue blue common"), ("a", "common"), (None, "rose, ROSE blue"), ("b", ""), ("b", None), ("b", "blue sky")]
    docs = spark.createDataFrame(rows, "category string, reviewText string")
    marginals = chi_square_selection(docs, ["stop"]).marginals
    found = {r.reviewText: [tuple(w) for w in r.weights] for r in term_vectors(docs, dictionary_weights(marginals, 2), ["stop"]).collect()}
    assert found.keys() == {t for _, t in rows if t is not None}
    idf = {"red": math.log(8 / 2), "rose": math.log(8 / 1), "blue": math.log(8 / 3), "sky": math.log(8 / 2)}
    words = {r.term for r in select_terms(docs, ["stop"], top_n=2).collect()}
    for text, weights in found.items():
        counts = Counter(w for w in text.lower().replace(",", "").split() if w in words)
        assert [w for w, _ in weights] == sorted(counts)
        assert all(math.isclose(x, counts[w] * idf[w]) and x > 0 for w, x in weights)
    assert found[""] == []


def test_long_stopword_lists_keep_the_group_limit(spark, tmp_path):
    rng = random.Random(9)
    letters = "abcdefghij"
    words = ["".join(letters[int(d)] for d in f"{i:04}") for i in range(3000)]
    docs = [(rng.choice("xyz"), " ".join(rng.choices(words, k=30))) for _ in range(600)]
    lists = {"long": words[:2000], "odd": words[1::2], "none": ["", " padded "]}
    spark.createDataFrame(docs, "category string, reviewText string").write.parquet(str(tmp_path / "reviews.parquet"))
    rows = [(name, i, word) for name, own in lists.items() for i, word in enumerate(own)]
    spark.createDataFrame(rows, "list_name string, line_no int, word string").write.parquet(str(tmp_path / "stopword_lists.parquet"))
    found = reviews.select_terms_per_stopword_list(spark, str(tmp_path))
    corpus = reviews.reviews(spark, str(tmp_path))
    for name, own in lists.items():
        mine = found.where(F.col("list_name") == name).drop("list_name")
        assert normalise(mine.collect()) == normalise(select_terms(corpus, own).collect())
