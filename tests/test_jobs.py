"""Whole jobs over files written by the test: NDJSON in, counts and report out."""

from __future__ import annotations

import glob
import json
import os

from termlens.plans import jobs

# Made-up review lines: the golden corpus plus damaged lines the reader skips.
REVIEW_LINES = [
    '{"category":"Books","reviewText":"Great plot, great PLOT twist!"}',
    '{"category":"Books","reviewText":"The plot drags; item 2","overall":2.0}',
    '{"category":"Books","reviewText":""}',
    '{"category":"Music","reviewText":"Great beat & melody"}',
    '{"category":"Music","reviewText":"beat-heavy item"}',
    '{"category":"Tools","reviewText":"Straße-grade drill, a GREAT item"}',
    '{"category":"Tools"}',
    '{"category":"","reviewText":"orphan plot"}',
    '{"reviewText":"orphan beat"}',
    "{'category':'Books','reviewText':'single quoted'}",
    '{"category":"Books","reviewText":"cut off',
]


def _write(path, lines):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as handle:
        handle.write("\n".join(lines) + "\n")


def _files(tmp_path):
    reviews = tmp_path / "reviews" / "part-0.json"
    stop = tmp_path / "stop" / "words.txt"
    _write(str(reviews), REVIEW_LINES)
    _write(str(stop), ["the", "The", ""])
    return str(tmp_path / "reviews"), str(tmp_path / "stop")


def test_report_job_writes_one_file(spark, tmp_path):
    reviews, stop = _files(tmp_path)
    report = jobs.term_selection_report(
        spark, reviews, stop, str(tmp_path / "counts"), str(tmp_path / "report"), top_n=2,
        selection_path=str(tmp_path / "selection"),
    )
    expected = [
        "Books plot:3.7333 twist:1.5556",
        "Music beat:7.0000 melody:2.9167",
        "Tools strasse:2.9167 grade:2.9167",
        "beat grade melody plot strasse twist",
    ]
    assert [r.line for r in report.orderBy("line_no").collect()] == expected
    parts = glob.glob(str(tmp_path / "report" / "part-*"))
    assert len(parts) == 1
    with open(parts[0], encoding="utf-8") as handle:
        assert handle.read() == "\n".join(expected) + "\n"


def test_count_job_round_trip(spark, tmp_path):
    reviews, _ = _files(tmp_path)
    counts = {r.category: r.n_c for r in jobs.category_count_job(spark, reviews, str(tmp_path / "counts")).collect()}
    assert counts == {"Books": 3, "Music": 2, "Tools": 2}
    saved = []
    for part in glob.glob(str(tmp_path / "counts" / "part-*")):
        with open(part, encoding="utf-8") as handle:
            saved += [json.loads(line) for line in handle if line.strip()]
    assert sorted((d["category"], d["n_c"]) for d in saved) == sorted(counts.items())


def test_selection_job_uses_saved_counts(spark, tmp_path):
    reviews, stop = _files(tmp_path)
    counts = tmp_path / "saved" / "part-0.json"
    _write(str(counts), ['{"category":"Books","n_c":3}', '{"category":"Music","n_c":2}'])
    rows = {r.category: r.terms for r in jobs.chi_square_selection_job(spark, reviews, stop, str(tmp_path / "saved"), 2).collect()}
    assert set(rows) == {"Books", "Music"}
    assert [t.term for t in rows["Music"]] == ["beat", "melody"]


def test_word_count_job(spark, tmp_path):
    text = tmp_path / "texts" / "a.txt"
    _write(str(text), ["The THE the cat", "", "   \t", "cat's  dog 42dogs"])
    _, stop = _files(tmp_path)
    got = {r.word: r["count"] for r in jobs.word_count_job(spark, str(tmp_path / "texts"), stop, str(tmp_path / "wc")).collect()}
    assert got == {"cat": 2, "dog": 1, "dogs": 1}
    assert {r.word: r["count"] for r in jobs.word_count_job(spark, str(tmp_path / "texts")).collect()}["the"] == 3


def test_saved_words_keep_control_characters(spark, tmp_path):
    _write(str(tmp_path / "texts" / "a.txt"), ["\x01ab ab ab\x02"])
    got = jobs.word_count_job(spark, str(tmp_path / "texts"), None, str(tmp_path / "wc")).collect()
    assert sorted((r.word, r["count"]) for r in got) == [("\x01ab", 1), ("ab", 1), ("ab\x02", 1)]


def test_bom_at_file_start_is_skipped(spark, tmp_path):
    # Made-up shard whose first line carries a byte-order mark.
    folder = tmp_path / "bom"
    _write(str(folder / "a.json"), ['﻿{"category":"Books","reviewText":"first"}', '{"category":"Books","reviewText":"second"}'])
    _write(str(folder / "b.json"), ['{"category":"Music","reviewText":"first"}'])
    counts = {r.category: r.n_c for r in jobs.category_count_job(spark, str(folder), str(tmp_path / "c")).collect()}
    assert counts == {"Books": 1, "Music": 1}
