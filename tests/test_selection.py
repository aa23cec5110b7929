"""Chi-square selection on small hand-made corpora with exactly known answers."""

from __future__ import annotations

from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from termlens.operators.report import format_score, report_lines
from termlens.operators.scoring import chi_square
from termlens.operators.selection import merged_dictionary, top_term_lists
from termlens.plans.selection import chi_square_selection, select_terms

# A made-up review corpus: labels, missing labels, empty and missing texts.
GOLDEN = [
    ("Books", "Great plot, great PLOT twist!"),
    ("Books", "The plot drags; item 2"),
    ("Books", ""),
    ("Music", "Great beat & melody"),
    ("Music", "beat-heavy item"),
    ("Tools", "Straße-grade drill, a GREAT item"),
    ("Tools", None),
    ("", "orphan plot"),
    (None, "orphan beat"),
]
SCHEMA = "category string, reviewText string"


def exact_chi2(n, n_tc, n_t, n_c):
    a, b, c, d = n_tc, n_t - n_tc, n_c - n_tc, n - n_c - n_t + n_tc
    return Fraction(n * (a * d - b * c) ** 2, (a + b) * (c + d) * (a + c) * (b + d))


@pytest.fixture(scope="module")
def golden(spark):
    return spark.createDataFrame(GOLDEN, SCHEMA)


def test_golden_scores_are_exact(golden):
    sel = chi_square_selection(golden, ["the"], top_n=75)
    rows = {(r.category, r.term): r for r in sel.marginals.collect()}
    assert {r.n for r in rows.values()} == {7}
    assert rows[("Books", "plot")].n_tc == 2 and rows[("Books", "plot")].n_c == 3
    scores = {(r.category, r.term): r.chi2 for r in sel.scores.collect()}
    for key, m in rows.items():
        assert scores[key] == pytest.approx(float(exact_chi2(m.n, m.n_tc, m.n_t, m.n_c)), rel=1e-12)
    assert scores[("Books", "plot")] == pytest.approx(56 / 15)
    assert scores[("Music", "beat")] == pytest.approx(7.0)


def test_golden_ranking_breaks_ties_by_later_term(golden):
    got = [(r.category, r.rank, r.term) for r in select_terms(golden, ["the"], top_n=2).orderBy("category", "rank").collect()]
    assert got == [
        ("Books", 1, "plot"), ("Books", 2, "twist"),
        ("Music", 1, "beat"), ("Music", 2, "melody"),
        ("Tools", 1, "strasse"), ("Tools", 2, "grade"),
    ]


def test_golden_report(golden):
    lines = report_lines(select_terms(golden, ["the"], top_n=2)).orderBy("line_no").collect()
    assert [r.line for r in lines] == [
        "Books plot:3.7333 twist:1.5556",
        "Music beat:7.0000 melody:2.9167",
        "Tools strasse:2.9167 grade:2.9167",
        "beat grade melody plot strasse twist",
    ]
    assert [r.line_no for r in lines] == [1, 2, 3, 4]


def test_ranked_lists_and_dictionary(golden):
    selected = select_terms(golden, ["the"], top_n=2)
    lists = {r.category: [(t.term, round(t.chi2, 4)) for t in r.terms] for r in top_term_lists(selected).collect()}
    assert lists["Music"] == [("beat", 7.0), ("melody", 2.9167)]
    dictionary = [(r.term, r.position) for r in merged_dictionary(selected).orderBy("position").collect()]
    assert dictionary == [("beat", 1), ("grade", 2), ("melody", 3), ("plot", 4), ("strasse", 5), ("twist", 6)]


def test_doubling_rows_doubles_scores_and_keeps_terms(spark, golden):
    once = {(r.category, r.term): r.chi2 for r in select_terms(golden, ["the"]).collect()}
    twice = {(r.category, r.term): r.chi2 for r in select_terms(golden.unionAll(golden), ["the"]).collect()}
    assert once.keys() == twice.keys()
    for key, value in once.items():
        assert twice[key] == pytest.approx(2 * value, rel=1e-12)


def test_repeating_words_changes_nothing(spark, golden):
    repeated = golden.withColumn("reviewText", F.concat_ws(" ", "reviewText", "reviewText"))
    a = sorted((r.category, r.rank, r.term, r.chi2) for r in select_terms(golden, ["the"]).collect())
    b = sorted((r.category, r.rank, r.term, r.chi2) for r in select_terms(repeated, ["the"]).collect())
    assert a == b


def test_supplied_counts(spark, golden):
    counts = spark.createDataFrame([("Books", 3), ("Music", 2)], "category string, n_c bigint")
    sel = chi_square_selection(golden, ["the"], category_counts=counts)
    marg = {(r.category, r.term): r for r in sel.marginals.collect()}
    assert {r.category for r in marg.values()} == {"Books", "Music"}
    assert {r.n for r in marg.values()} == {5}
    # 'item' is in one Tools document too: it still counts in n_t.
    assert marg[("Books", "item")].n_t == 3


def test_single_category_and_empty_corpus(spark):
    one = spark.createDataFrame([("a", "alpha beta"), ("a", "beta gamma")], SCHEMA)
    assert select_terms(one, []).count() == 0
    empty = spark.createDataFrame([], SCHEMA)
    assert select_terms(empty, []).count() == 0
    assert [r.line for r in report_lines(select_terms(empty, [])).collect()] == [""]


def test_term_in_every_document_gets_no_score(spark):
    docs = spark.createDataFrame([("a", "common x1"), ("b", "common y1"), ("a", "common zz")], SCHEMA)
    terms = {r.term for r in chi_square_selection(docs, []).scores.collect()}
    assert "common" not in terms and "zz" in terms


def test_zero_score_is_kept(spark):
    # N=4, N_c=2, N_t=2, N_tc=1 gives AD - BC = 0.
    docs = spark.createDataFrame([("a", "tt"), ("a", "uu"), ("b", "tt"), ("b", "vv")], SCHEMA)
    scores = {(r.category, r.term): r.chi2 for r in chi_square_selection(docs, []).scores.collect()}
    assert scores[("a", "tt")] == 0.0


def test_large_counts_do_not_overflow(spark):
    n = 142_800_000
    df = spark.createDataFrame([(n, n // 2, n // 2, n // 2)], "n long, n_tc long, n_t long, n_c long")
    got = df.select(chi_square(F.col("n"), F.col("n_tc"), F.col("n_t"), F.col("n_c"))).first()[0]
    assert got == pytest.approx(float(n), rel=1e-12)


def test_corpora_beyond_three_billion_documents_score_exactly_enough(spark):
    from fractions import Fraction

    tables = [
        (250_000_000_000, 40_000_000_000, 90_000_000_000, 60_000_000_000),
        (250_000_000_000, 1, 2, 1),
        (3_000_000_001, 1_000_000_000, 1_500_000_000, 2_000_000_000),
        (10**15, 10**14, 3 * 10**14, 2 * 10**14),
    ]
    df = spark.createDataFrame(tables, "n long, n_tc long, n_t long, n_c long")
    got = df.select(chi_square(F.col("n"), F.col("n_tc"), F.col("n_t"), F.col("n_c"))).collect()
    for (n, a, nt, nc), (value,) in zip(tables, got):
        exact = Fraction(n * (n * a - nt * nc) ** 2, nt * (n - nt) * nc * (n - nc))
        assert value == pytest.approx(float(exact), rel=1e-12)


def test_four_decimals_round_half_even_on_exact_value(spark):
    df = spark.createDataFrame([(0.03125,), (0.00015,), (1234567.03125,)], "x double")
    assert [r[0] for r in df.select(format_score(F.col("x"))).collect()] == ["0.0312", "0.0001", "1234567.0312"]


def test_code_point_order_of_categories(spark):
    docs = spark.createDataFrame([("a", "xx yy"), ("Z", "zz ww"), ("a", "xx"), ("Z", "zz")], SCHEMA)
    lines = [r.line for r in report_lines(select_terms(docs, [])).orderBy("line_no").collect()]
    assert lines[0].startswith("Z ") and lines[1].startswith("a ")


def test_top_n_must_be_positive(golden):
    with pytest.raises(ValueError):
        select_terms(golden, [], top_n=0)


def test_matches_mllib_chi_square_test(spark):
    from pyspark.ml.linalg import Vectors
    from pyspark.ml.stat import ChiSquareTest

    docs = spark.createDataFrame(
        [("a", "xx yy"), ("a", "xx"), ("b", "yy"), ("b", "zz"), ("a", "zz xx"), ("b", "xx")], SCHEMA
    )
    ours = {(r.category, r.term): r.chi2 for r in chi_square_selection(docs, []).scores.collect()}
    rows = [(1.0 if c == "a" else 0.0, Vectors.dense([1.0 if "xx" in t.split() else 0.0])) for c, t in
            [(r.category, r.reviewText) for r in docs.collect()]]
    stat = ChiSquareTest.test(spark.createDataFrame(rows, ["label", "features"]), "features", "label").first()
    assert ours[("a", "xx")] == pytest.approx(stat.statistics[0], rel=1e-9)
