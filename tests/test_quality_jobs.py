"""Related terms, term support, label repair, drawn lines and suspect labels against plain Python."""

from __future__ import annotations

import glob
import json
import math
import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from helpers import normalise
from termlens.operators.labels import repair_labels
from termlens.operators.related import related_terms, term_support
from termlens.operators.sampling import sample_groups
from termlens.plans import jobs
from termlens.plans.classification import mislabelled_documents
from termlens.plans.selection import chi_square_selection

SCHEMA = "category string, reviewText string, asin string, reviewerID string"


@pytest.fixture(scope="module")
def docs():
    """Made-up reviews of three categories that share some words."""
    rng = random.Random(4)
    words = {c: [f"{c}{w}" for w in ("ab", "cd", "ef", "gh")] + ["common", "odd", "the"] for c in "xyz"}
    rows = [(c, " ".join(rng.choices(words[c], k=rng.randrange(1, 9))), f"p{rng.randrange(4)}", f"r{rng.randrange(50)}") for c in "xyz" for _ in range(60)]
    return rows + [("x", None, "p1", "r1"), ("x", "", "p1", "r1"), (None, "xab xcd", "p1", "r1"), ("", "xab", "p1", "r1")] + rows[:9]


def test_related_terms_equal_plain_counts(spark, docs):
    table = spark.createDataFrame(docs, SCHEMA)
    chosen = chi_square_selection(table, ["the"], top_n=4)
    dictionary = {r.term for r in chosen.selected.collect()}
    sets = [set((t or "").split()) & dictionary for c, t, *_ in docs if c]
    single, both = Counter(t for s in sets for t in s), Counter(p for s in sets for p in combinations(sorted(s), 2))
    n, near = len(sets), defaultdict(list)
    for (s, t), k in both.items():
        a, b = single[s], single[t]
        if k >= 5 and k * n > a * b:
            chi2 = n * (n * k - a * b) ** 2 / (a * (n - a) * b * (n - b))
            near[s].append((chi2, t, k))
            near[t].append((chi2, s, k))
    expected = [(s, i, t, k, chi2) for s, found in near.items() for i, (chi2, t, k) in enumerate(sorted(found, reverse=True)[:3], 1)]
    found = related_terms(table, chosen.marginals, ["the"], top_n=4, most=3).collect()
    assert normalise(found) == normalise(expected) and len(expected) > 9
    assert related_terms(table.limit(0), chosen.marginals, ["the"]).collect() == []


def test_support_equals_plain_counts(spark, docs):
    table = spark.createDataFrame(docs, SCHEMA)
    chosen = chi_square_selection(table, ["the"], top_n=5).selected
    expected = []
    for r in chosen.collect():
        behind = [(p, w) for c, t, p, w in docs if c == r.category and r.term in (t or "").split()]
        products, reviewers = (Counter(x) for x in zip(*behind))
        expected.append((r.category, r.rank, r.term, len(behind), len(products), len(reviewers), max(products.values()) / len(behind), max(reviewers.values()) / len(behind)))
    assert normalise(term_support(table, chosen, ["the"]).collect()) == normalise(expected)


def test_sample_takes_the_rounded_share_of_each_group(spark):
    rows = [("a", i) for i in range(701)] + [("b", i) for i in range(100)] + [(None, 1)] + [("c", 7)] * 250
    table = spark.createDataFrame(rows, "g string, i int")
    drawn = [tuple(r) for r in sample_groups(table, "g", ["g", "i"]).collect()]
    assert Counter(g for g, _ in drawn) == {"a": 8, "b": 1, None: 1, "c": 3}
    assert len(set(drawn)) == len(drawn) - 2 and set(drawn) <= set(rows)
    again = sample_groups(table.orderBy("i").repartition(3), "g", ["g", "i"]).collect()
    assert sorted(map(str, drawn)) == sorted(str(tuple(r)) for r in again)
    assert sorted(map(str, drawn)) != sorted(str(tuple(r)) for r in sample_groups(table, "g", ["g", "i"], seed=1).collect())
    assert sample_groups(table, "g", ["g", "i"], share=1).count() == len(rows)
    assert sample_groups(table.limit(0), "g", ["g", "i"]).collect() == []


def test_devset_lines_are_written_unchanged(spark, tmp_path):
    # Made-up lines, some damaged on purpose.
    lines = [json.dumps({"category": c, "reviewText": str(i)}) + " \r" for i, c in enumerate("ab" * 75)] + ["{'bad'}  ", "", '{"reviewText": "é"}']
    table = spark.createDataFrame([("s", i, line) for i, line in enumerate(lines)], "shard string, line_no long, line string")
    drawn = jobs.draw_devset(table, str(tmp_path / "out")).collect()
    assert len(drawn) == 4 and all(lines[r.line_no] == r.line for r in drawn)
    written = "".join(open(p, encoding="utf-8", newline="").read() for p in glob.glob(str(tmp_path / "out" / "part-*")))
    assert sorted(written.split("\n")[:-1]) == sorted(r.line for r in drawn)
    assert {r.category for r in jobs.category_count_job(spark, str(tmp_path / "out"), str(tmp_path / "n")).collect()} == {"a", "b"}


def test_repaired_labels(spark):
    given = [("Books", "p"), ("books ", "p"), (" BOOKS", "q"), ("books", "q"), ("Straße", "q"), ("STRASSE", "q"), ("STRASSE", "r"), (None, "p"), ("", "q"), (" \t", "r"), (None, "s"), ("e books", "t"), (None, None)]
    table = spark.createDataFrame([(*row, i) for i, row in enumerate(given)], "category string, asin string, i int")
    repaired = repair_labels(table)
    rows = sorted(repaired.collect(), key=lambda r: r.i)
    assert [(r.original_category, r.asin) for r in rows] == given
    assert [r.category for r in rows] == ["books"] * 4 + ["STRASSE"] * 3 + ["books", "STRASSE", "STRASSE", None, "e books", None]
    again = repair_labels(repaired)
    assert again.columns == repaired.columns == ["category", "asin", "i", "original_category"]
    assert {r.i: r.category for r in again.collect()} == {r.i: r.category for r in rows}
    assert repair_labels(table.limit(0)).collect() == []


def test_wrong_labels_are_found(spark, docs):
    own = {t: c for c, t, *_ in docs if c and t and {w for w in t.split()} - {"the", "odd", "common"}}
    wrong = dict.fromkeys(list(own)[::12])
    rows = [("z" if t in wrong and c == "x" else "x" if t in wrong else c, t) for t, c in own.items()] + [("x", "the"), ("x", ""), (None, "yab")]
    found = mislabelled_documents(spark.createDataFrame(rows, "category string, reviewText string"), ["the"], top_n=10).collect()
    assert all(r.suggested_category != r.category and 0 <= r.score <= 1 and r.reviewText in own for r in found)
    right = [r for r in found if r.reviewText in wrong and r.suggested_category == own[r.reviewText]]
    assert len(right) >= 0.8 * len(wrong) and len(found) - len(right) <= 0.1 * len(own) and not math.isnan(found[0].score)


def test_texts_are_not_joined_to_their_suggestions(spark):
    rows = [(c, f"{w} {c}word") for c in ("a", "b") for w in ("one", "two", "six", "ten") for _ in range(3)] + [("a", "bword"), ("c", "bword")]
    found = mislabelled_documents(spark.createDataFrame(rows, "category string, reviewText string"), [], top_n=10)
    assert "Join" not in found._jdf.queryExecution().executedPlan().toString()
    assert {(r.category, r.suggested_category) for r in found.collect() if r.reviewText == "bword"} == {("a", "b"), ("c", "b")}
