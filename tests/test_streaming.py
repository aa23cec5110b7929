"""Streaming counts: batch boundaries, restarts and the watermark."""

from __future__ import annotations

import datetime as dt
import threading

import pytest
from pyspark.sql.streaming import StreamingQueryListener

from termlens.operators.counts import category_doc_counts
from termlens.plans.incremental import CountStore
from termlens.plans.selection import select_terms
from termlens.streaming.reviews import (
    daily_counts_with_watermark,
    maintain_selection,
    review_stream,
    running_category_counts,
    maintain_counts,
    streaming_category_counts,
    streaming_daily_counts_with_watermark,
    streaming_term_category_counts,
    streaming_term_selection,
    write_running_counts,
)

from helpers import normalise

SCHEMA = "category string, reviewText string, unixReviewTime bigint"
DAY = 86400

# Made-up arrivals, one file each; the last file holds a review 30 days old.
BATCHES = [
    [("Books", "plot twist", 100 * DAY), ("Music", "beat melody", 100 * DAY)],
    [("Books", "plot drags", 101 * DAY), ("Music", None, 101 * DAY), (None, "orphan", 101 * DAY)],
    [("Music", "beat heavy", 120 * DAY), ("Books", "plot", 120 * DAY)],
    [("Books", "late plot", 90 * DAY), ("Music", "beat", 121 * DAY)],
]


def _land(spark, folder, batches):
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def _all(spark, batches):
    return spark.createDataFrame([r for b in batches for r in b], SCHEMA)


def test_counts_do_not_depend_on_batches_and_survive_restart(spark, tmp_path):
    land, out, cp = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "cp")
    schema = spark.createDataFrame([], SCHEMA).schema
    _land(spark, land, BATCHES[:2])
    first = write_running_counts(
        running_category_counts(review_stream(spark, land, "*.parquet", 1, schema)), out, cp
    )
    assert {r.category: r.n_c for r in first.collect()} == {"Books": 2, "Music": 2}
    _land(spark, land, BATCHES[2:])
    # A new run on the same checkpoint picks up only the new files.
    again = write_running_counts(
        running_category_counts(review_stream(spark, land, "*.parquet", 1, schema)), out, cp
    )
    expected = category_doc_counts(_all(spark, BATCHES), "category")
    assert normalise(again.collect()) == normalise(expected.collect())


def test_term_category_counts_stream(spark, tmp_path):
    land = str(tmp_path / "in")
    schema = spark.createDataFrame([], SCHEMA).schema
    _land(spark, land, BATCHES)
    stream = review_stream(spark, land, "*.parquet", 1, schema)
    store = CountStore(spark, str(tmp_path / "store"))
    maintain_counts(stream, ["the"], store, str(tmp_path / "c"))
    got = store.term_category()
    from termlens.operators.counts import term_category_counts
    from termlens.operators.terms import document_terms

    expected = term_category_counts(document_terms(_all(spark, BATCHES), ["the"]))
    assert normalise(got.collect()) == normalise(expected.collect())


def test_selection_stream_equals_batch_selection(spark, tmp_path):
    land = str(tmp_path / "in")
    schema = spark.createDataFrame([], SCHEMA).schema
    _land(spark, land, BATCHES)
    store = CountStore(spark, str(tmp_path / "store"))
    got = maintain_selection(
        review_stream(spark, land, "*.parquet", 1, schema), [], store, str(tmp_path / "o"), str(tmp_path / "c")
    )
    assert store.version() == len(BATCHES)
    assert normalise(got.collect()) == normalise(select_terms(_all(spark, BATCHES), []).collect())


@pytest.fixture(params=["UTC", "America/Los_Angeles"])
def time_zone(spark, request):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", request.param)
    yield request.param
    spark.conf.set("spark.sql.session.timeZone", before)


def test_watermark_drops_late_rows(spark, tmp_path, time_zone):
    land = str(tmp_path / "in")
    schema = spark.createDataFrame([], SCHEMA).schema
    _land(spark, land, BATCHES)
    got = daily_counts_with_watermark(
        review_stream(spark, land, "*.parquet", 1, schema), str(tmp_path / "o"), str(tmp_path / "c"), "7 days"
    )
    counts = {(r.review_day.toordinal(), r.category): r.n_c for r in got.collect()}
    epoch = dt.date(1970, 1, 1).toordinal()
    assert counts[(epoch + 100, "Books")] == 1
    assert counts[(epoch + 101, "Music")] == 1
    assert counts[(epoch + 121, "Music")] == 1
    # the review of day 90 arrives after the watermark reached day 113
    assert (epoch + 90, "Books") not in counts


def _forget_last_commit(checkpoint):
    """Drop the stream's record that its last batch finished, as after a crash
    between the result commit and the stream's own commit: a restart replays it."""
    last = max((p for p in (checkpoint / "commits").iterdir() if p.name.isdigit()), key=lambda p: int(p.name))
    for p in (last, last.with_name(f".{last.name}.crc")):
        if p.exists():
            p.unlink()


def test_selection_stream_survives_a_replayed_batch(spark, tmp_path):
    land, ckpt = str(tmp_path / "in"), tmp_path / "c"
    schema = spark.createDataFrame([], SCHEMA).schema
    _land(spark, land, BATCHES)
    store = CountStore(spark, str(tmp_path / "store"))

    def run():
        stream = review_stream(spark, land, "*.parquet", 1, schema)
        return normalise(maintain_selection(stream, [], store, str(tmp_path / "out"), str(ckpt)).collect())

    first = run()
    version = store.version()
    _forget_last_commit(ckpt)
    assert run() == first
    assert store.version() == version


def test_watermark_counts_survive_a_replayed_batch(spark, tmp_path):
    land, out, ckpt = str(tmp_path / "in"), str(tmp_path / "o"), tmp_path / "c"
    schema = spark.createDataFrame([], SCHEMA).schema
    _land(spark, land, BATCHES)

    def run():
        stream = review_stream(spark, land, "*.parquet", 1, schema)
        return normalise(daily_counts_with_watermark(stream, out, str(ckpt), "7 days").collect())

    first = run()
    _forget_last_commit(ckpt)
    assert run() == first


class _StateUpdates(StreamingQueryListener):
    """Sums the state rows that a stream's batches have updated."""

    def __init__(self):
        self.rows, self.ended = 0, threading.Event()

    def onQueryStarted(self, event):
        pass

    def onQueryProgress(self, event):
        self.rows += sum(s.numRowsUpdated for s in event.progress.stateOperators)

    def onQueryIdle(self, event):
        pass

    def onQueryTerminated(self, event):
        self.ended.set()


def test_watermark_counts_update_their_state_once_per_batch(spark, tmp_path):
    land = str(tmp_path / "in")
    schema = spark.createDataFrame([], SCHEMA).schema
    _land(spark, land, BATCHES)
    updates = _StateUpdates()
    spark.streams.addListener(updates)
    try:
        daily_counts_with_watermark(review_stream(spark, land, "*.parquet", 1, schema), str(tmp_path / "o"), str(tmp_path / "c"))
        assert updates.ended.wait(60)
    finally:
        spark.streams.removeListener(updates)
    # two groups in each of the first three files; the last has one that is not late
    assert updates.rows == 7


@pytest.fixture(scope="module")
def tables_of_files(spark, tmp_path_factory):
    """A table folder whose reviews are several files in a folder of their own."""
    folder = str(tmp_path_factory.mktemp("tables"))
    _land(spark, f"{folder}/reviews.parquet", BATCHES)
    spark.createDataFrame([("core", 1, "the")], "list_name string, line_no int, word string").write.parquet(f"{folder}/stopword_lists.parquet")
    return folder


def test_category_counts_of_a_table_of_files(spark, tables_of_files):
    got = streaming_category_counts(spark, tables_of_files)
    assert {r.category: r.n_c for r in got.collect()} == {"Books": 4, "Music": 4}


def test_daily_counts_of_a_table_of_files(spark, tables_of_files):
    got = streaming_daily_counts_with_watermark(spark, tables_of_files)
    assert {(r.category, r.n_c) for r in got.collect()} == {("Books", 1), ("Music", 1)} and got.count() == 8


def test_term_counts_of_a_table_of_files(spark, tables_of_files):
    got = {(r.term, r.category): r.n_tc for r in streaming_term_category_counts(spark, tables_of_files).collect()}
    assert got == {("plot", "Books"): 4, ("twist", "Books"): 1, ("drags", "Books"): 1, ("late", "Books"): 1, ("beat", "Music"): 3, ("melody", "Music"): 1, ("heavy", "Music"): 1}


def test_selection_of_a_table_of_files(spark, tables_of_files):
    got = streaming_term_selection(spark, tables_of_files)
    assert normalise(got.collect()) == normalise(select_terms(_all(spark, BATCHES), ["the"]).collect())
