"""Grouped selections equal the plain selection run on each group by brute force."""

from __future__ import annotations

from pyspark.sql import functions as F

from termlens.plans import reviews
from termlens.plans.selection import chi_square_selection, select_terms
from termlens.sources.stopwords import stopword_list
from termlens.sources.tables import read_table

from helpers import normalise


def test_per_year_equals_selection_on_each_year(spark, sf001):
    got = normalise(reviews.select_terms_by_year(spark, sf001).collect())
    rows = reviews.reviews(spark, sf001).where(F.col("unixReviewTime").isNotNull())
    rows = rows.withColumn("year", reviews.review_year())
    stop = reviews.core_stopwords(spark, sf001)
    expected = []
    for (year,) in rows.select("year").distinct().collect():
        part = select_terms(rows.where(F.col("year") == year), stop)
        expected += [(year, *r) for r in part.collect()]
    assert got == normalise(expected)


def test_per_stopword_list_equals_one_run_per_list(spark, sf001):
    got = normalise(reviews.select_terms_per_stopword_list(spark, sf001).collect())
    lists = read_table(spark, sf001, "stopword_lists")
    expected = []
    for (name,) in lists.select("list_name").distinct().collect():
        words = [r.word for r in stopword_list(lists, name).collect()]
        expected += [(name, *r) for r in select_terms(reviews.reviews(spark, sf001), words).collect()]
    assert got == normalise(expected)


def test_helpfulness_labels_share_scores_with_opposite_directions(spark, sf001):
    rows = reviews.select_terms_by_helpfulness(spark, sf001).collect()
    by_label = {}
    for r in rows:
        by_label.setdefault(r.category, {})[r.term] = (r.chi2, r.over_represented)
    assert set(by_label) == {"helpful", "not helpful"}
    helpful, unhelpful = by_label["helpful"], by_label["not helpful"]
    # Only observed pairs are scored: a term of one label's reviews alone has
    # no pair under the other label, and it is over-represented where it is.
    both = helpful.keys() & unhelpful.keys()
    assert both
    for term in both:
        assert helpful[term][0] == unhelpful[term][0]
        assert helpful[term][1] != unhelpful[term][1] or helpful[term][0] == 0.0
    # A term selected under one label only is either unobserved under the
    # other (and then over-represented where it is) or was ranked out there.
    docs = reviews.reviews(spark, sf001).select(reviews.helpfulness_label().alias("label"), "reviewText")
    scores = chi_square_selection(docs, reviews.core_stopwords(spark, sf001), "label").scores.collect()
    scored = {(r.category, r.term): r.chi2 for r in scores}
    for label, side, other in (("helpful", helpful, unhelpful), ("not helpful", unhelpful, helpful)):
        other_label = "not helpful" if label == "helpful" else "helpful"
        cut = min(v[0] for v in other.values())
        for term in side.keys() - other.keys():
            if (other_label, term) in scored:
                assert scored[(other_label, term)] <= cut
            else:
                assert side[term][1]


def test_helpfulness_label_rule(spark):
    # Made-up vote lists: majorities, ties, no votes and malformed lists.
    votes = [([3, 4],), ([2, 4],), ([0, 0],), ([],), (None,), ([5, 9],), ([5],)]
    df = spark.createDataFrame(votes, "helpful array<bigint>")
    got = [r[0] for r in df.select(reviews.helpfulness_label()).collect()]
    assert got == ["helpful", "not helpful", None, None, None, "helpful", None]


def test_term_totals_joined_equal_windowed(spark, sf001):
    from termlens.operators.scoring import attach_marginals, term_totals

    docs = reviews.reviews(spark, sf001).withColumn("year", reviews.review_year())
    stop = reviews.core_stopwords(spark, sf001)
    for label, by in (("asin", ()), ("category", ("year",))):
        sel = chi_square_selection(docs, stop, label, by=by)
        windowed = attach_marginals(sel.term_category, sel.category_counts, by)
        joined = attach_marginals(sel.term_category, sel.category_counts, by, window_max_categories=0)
        assert normalise(windowed.collect()) == normalise(joined.collect())
        plan = lambda df: df._jdf.queryExecution().optimizedPlan().toString()
        assert "Window" in plan(term_totals(sel.term_category, by, categories=10))
        assert "Window" not in plan(term_totals(sel.term_category, by, categories=None))


def test_all_stopword_lists_load_as_written(spark, data_root):
    import os

    from termlens.sources.stopwords import stopword_sets

    for sub in ("sf0.01", "odd"):
        lists = read_table(spark, os.path.join(data_root, sub), "stopword_lists")
        rows = lists.collect()
        expected = {}
        for r in rows:
            words = expected.setdefault(r.list_name, set())
            if r.word is not None:
                words.add(r.word)
        got = stopword_sets(lists)
        assert {name: set(s.inline) for name, s in got.items()} == expected
        # Past the inline bound every list stays a table with the same words.
        tables = stopword_sets(lists, max_inline=1)
        for name, stop in tables.items():
            held = set(stop.inline) if stop.frame is None else {r.word for r in stop.frame.collect()}
            assert held == expected[name]
