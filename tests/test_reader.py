"""NDJSON review lines: strict one-object lines, typed values, nothing else."""

from __future__ import annotations

import gzip
import json
import os

from termlens.plans.jobs import load_reviews, parse_review_table, read_reviews
from termlens.sources.reviews import parse_review_lines, read_review_files

# Made-up raw lines covering every kind of damage a shard can carry.
LINES = [
    "",
    "   ",
    "{bad",
    "{'category':'a','reviewText':'sq'}",
    "null",
    '[{"category":"a"}]',
    '{"category":5,"reviewText":"num"}',
    '{"category":0,"reviewText":"zero"}',
    '{"category":false,"reviewText":"no"}',
    '{"category":true,"reviewText":"yes"}',
    '{"category":"a","reviewText":7}',
    '{"category":"a","reviewText":"tr"} x',
    '{"category":"a","reviewText":"two"} {"b":1}',
    '{"category":"a","category":"b","reviewText":"dup"}',
    '﻿{"category":"a","reviewText":"bom"}',
    '{"category":"a","reviewText":"cr"}\r',
    '  {"category":" Books ","reviewText":"\\u00df pad"}  ',
    '{"category":"","reviewText":"empty label"}',
    '{"reviewText":"no label"}',
    '{"category":"a","reviewText":null,"extra":{"votes":[1,2]}}',
    '{"category":"a"} ] {}',
    '{"category":"a"},{"_end":1}]',
    '{"category":"a"},{"category":"b"}',
    '{"category":12345678901234567890123456789012345678901234567890}',
    '{"category":0.1234567890123456789,"reviewText":12345678.90}',
    '{"category":1.0,"reviewText":2.50}',
    '{"category":"a","reviewText":"cut',
]


def python_reader(lines):
    """What Python's json module accepts, with Python's truthiness and str()."""
    out = []
    for i, line in enumerate(lines):
        try:
            obj = json.loads(line)
        except ValueError:
            continue
        if not isinstance(obj, dict):
            continue

        def text(v):
            return (v if isinstance(v, str) else str(v)) if v else None

        out.append((i, text(obj.get("category")), text(obj.get("reviewText"))))
    return out


def test_dirty_lines(spark):
    df = spark.createDataFrame([(i, s) for i, s in enumerate(LINES)], "line_no long, line string")
    got = sorted(tuple(r) for r in parse_review_lines(df, "line", keep=("line_no",)).collect())
    assert got == sorted(python_reader(LINES))


def test_review_line_table_matches_python(spark, data_root):
    import pyarrow.parquet as pq

    for sub in ("sf0.01", "odd"):
        folder = os.path.join(data_root, sub)
        rows = pq.read_table(os.path.join(folder, "review_lines.parquet")).to_pylist()
        expected = []
        for r in rows:
            for _, cat, txt in python_reader([r["line"]]):
                expected.append((r["shard"], r["line_no"], cat, txt))
        got = [tuple(r) for r in read_reviews(spark, folder).collect()]
        assert sorted(got, key=repr) == sorted(expected, key=repr)


def test_parse_table_keeps_keys(spark):
    df = spark.createDataFrame([("s1", 1, '{"category":"x","reviewText":"y"}')], "shard string, line_no long, line string")
    assert [tuple(r) for r in parse_review_table(df).collect()] == [("s1", 1, "x", "y")]


def test_typed_load_keeps_every_line_once(spark, tmp_path):
    fields = ["reviewerID", "asin", "reviewerName", "helpful", "reviewText", "overall", "summary", "unixReviewTime", "reviewTime", "category"]
    # Made-up reviews with values of the right and of other types.
    good = {
        '{"reviewerID":"A","asin":" B ","reviewerName":"","helpful":[1,2],"overall":4,"summary":"\\u00df","unixReviewTime":5,"reviewTime":"x","category":"c","reviewText":"t","more":{}}': ["A", " B ", "", [1, 2], "t", 4.0, "ß", 5, "x", "c"],
        '{"reviewerID":1,"helpful":[1,"2"],"overall":"4","unixReviewTime":5.5,"category":7}': [None] * 9 + ["7"],
        '{"helpful":[],"summary":"a","summary":"b","overall":null}': [None] * 3 + [[]] + [None] * 2 + ["b"] + [None] * 3,
        '{"helpful":3,"unixReviewTime":"5","overall":1.5}': [None] * 5 + [1.5] + [None] * 4,
    }
    lines = [*good, *LINES]
    df = spark.createDataFrame([("s", i, line) for i, line in enumerate(lines)], "shard string, line_no long, line string")
    reviews, quarantine = load_reviews(df, str(tmp_path / "reviews"))
    assert reviews.columns == ["shard", "line_no", *fields]
    found = {r.line_no: list(r)[2:] for r in reviews.collect()}
    assert [found[i] for i in range(len(good))] == list(good.values())
    skipped = {r.line_no: r for r in quarantine.collect()}
    assert found.keys() == {i for i, _, _ in python_reader(lines)} and found.keys().isdisjoint(skipped)
    assert found.keys() | skipped.keys() == set(range(len(lines)))
    assert all(r.line == lines[i] and r.reason for i, r in skipped.items())
    assert [t.count() for t in load_reviews(df.limit(0), str(tmp_path / "empty"))] == [0, 0]


def test_byte_order_marks_in_files(spark, tmp_path):
    mark = "\ufeff".encode()
    for name, start in (("a", mark), ("b", b""), ("c", b"\n" + mark)):
        (tmp_path / f"{name} 1.json").write_bytes(start + b'{"category":"%s"}\n{"category":"x"}\n' % name.encode())
    with gzip.open(tmp_path / "d.json.gz", "wb") as handle:
        handle.write(mark + b'{"category":"d"}\n')
    assert sorted(r.category for r in read_review_files(spark, str(tmp_path)).collect()) == ["b", "x", "x", "x"]
