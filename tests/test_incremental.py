"""Stored counts: merging by day, reruns, and scoring from the store alone."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import ParseException

from termlens.operators.counts import term_category_counts
from termlens.operators.terms import document_terms
from termlens.plans import incremental
from termlens.plans.incremental import CountStore, counts_with_category_totals, merge_reviews_by_day, rescore, withdraw_author
from termlens.plans.selection import select_terms

from helpers import normalise

UTC = dt.timezone.utc

# Made-up reviews arriving over three days; one label has rows without text.
ROWS = [
    ("Books", "plot twist", dt.datetime(2014, 1, 1, 23, 59, tzinfo=UTC)),
    ("Books", "plot drags", dt.datetime(2014, 1, 2, 0, 1, tzinfo=UTC)),
    ("Music", "beat melody", dt.datetime(2014, 1, 2, 8, 0, tzinfo=UTC)),
    ("Music", "beat heavy", dt.datetime(2014, 1, 3, 9, 0, tzinfo=UTC)),
    ("Tools", None, dt.datetime(2014, 1, 3, 9, 0, tzinfo=UTC)),
    ("Music", "beat heavy", dt.datetime(2014, 1, 3, 9, 0, tzinfo=UTC)),
    (None, "orphan", dt.datetime(2014, 1, 3, 10, 0, tzinfo=UTC)),
]
SCHEMA = "category string, reviewText string, loaded_at timestamp"


def test_day_by_day_equals_all_at_once(spark, tmp_path):
    reviews = spark.createDataFrame(ROWS, SCHEMA)
    one = CountStore(spark, str(tmp_path / "one"))
    merge_reviews_by_day(one, reviews, [], days_per_merge=1)
    assert one.version() == 3
    many = CountStore(spark, str(tmp_path / "many"))
    merge_reviews_by_day(many, reviews, [])
    assert normalise(counts_with_category_totals(one).collect()) == normalise(counts_with_category_totals(many).collect())
    expected = term_category_counts(document_terms(reviews, []))
    assert normalise(one.term_category().collect()) == normalise(expected.collect())
    assert {r.category: r.n_c for r in one.categories().collect()} == {"Books": 2, "Music": 3, "Tools": 1}


def test_rerun_changes_nothing(spark, tmp_path):
    reviews = spark.createDataFrame(ROWS, SCHEMA)
    store = CountStore(spark, str(tmp_path / "s"))
    v = merge_reviews_by_day(store, reviews, [], days_per_merge=2)
    before = normalise(store.term_category().collect())
    assert merge_reviews_by_day(store, reviews, []) == v
    assert normalise(store.term_category().collect()) == before


def test_rescore_equals_direct_selection(spark, tmp_path):
    reviews = spark.createDataFrame(ROWS, SCHEMA)
    store = CountStore(spark, str(tmp_path / "r"))
    merge_reviews_by_day(store, reviews, [], days_per_merge=1)
    assert normalise(rescore(store, 75).collect()) == normalise(select_terms(reviews, []).collect())


def test_each_day_is_stored_once(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(incremental, "MAX_PARTS", 2)
    reviews = spark.createDataFrame(ROWS, SCHEMA)
    store = CountStore(spark, str(tmp_path / "s"))
    merge_reviews_by_day(store, reviews.where("loaded_at < '2014-01-02'"), [])
    old = {p: p.stat().st_mtime_ns for p in (tmp_path / "s").glob("part-*/**/*.parquet")}
    merge_reviews_by_day(store, reviews, [], days_per_merge=1)
    assert all(p.stat().st_mtime_ns == t for p, t in old.items())
    expected = term_category_counts(document_terms(reviews, []))
    assert normalise(store.term_category().collect()) == normalise(expected.collect())


def test_stop_between_the_tables_loses_nothing(spark, tmp_path, monkeypatch):
    reviews = spark.createDataFrame(ROWS, SCHEMA)
    store = CountStore(spark, str(tmp_path / "s"))
    merge_reviews_by_day(store, reviews.where("loaded_at < '2014-01-02'"), [])
    with monkeypatch.context() as broken:
        broken.setattr(incremental, "_SCHEMAS", incremental._SCHEMAS | {"unknown": "no type"})
        with pytest.raises(ParseException):  # after both count tables were written
            merge_reviews_by_day(store, reviews, [])
    assert {r.category: r.n_c for r in store.categories().collect()} == {"Books": 1}
    merge_reviews_by_day(store, reviews, [])
    assert {r.category: r.n_c for r in store.categories().collect()} == {"Books": 2, "Music": 3, "Tools": 1}


def test_withdrawn_author_stays_out(spark, tmp_path):
    names = ["ann", "bob", "ann", "bob", "bob", "ann", "bob"]
    reviews = spark.createDataFrame([(*row, name) for row, name in zip(ROWS, names)], f"{SCHEMA}, writer string")
    store = CountStore(spark, str(tmp_path / "s"))
    early = reviews.where("loaded_at < '2014-01-03'")
    merge_reviews_by_day(store, early, [], author="writer")
    assert withdraw_author(store, reviews, [], "bob", "writer") == 2  # his later days aren't merged yet
    left = early.where("writer != 'bob'")
    assert normalise(store.term_category().collect()) == normalise(term_category_counts(document_terms(left, [])).collect())
    assert withdraw_author(store, reviews, [], "bob", "writer") == merge_reviews_by_day(store, early, [], author="writer") == 2
    with pytest.raises(ValueError):
        merge_reviews_by_day(store, reviews, [])
    merge_reviews_by_day(store, reviews, [], author="writer")
    left = reviews.where("writer != 'bob'")
    assert normalise(store.term_category().collect()) == normalise(term_category_counts(document_terms(left, [])).collect())
    assert {r.category: r.n_c for r in store.categories().collect()} == {"Books": 1, "Music": 2}
    assert withdraw_author(store, reviews, [], "nobody", "writer") == 4
