"""Approximate counts for corpora too large to count exactly.

Every document is read; what is saved is the shuffle of a whole vocabulary:

* vocabulary sizes use HyperLogLog++ sketches (``approx_count_distinct``),
  merged per category from one sketch per task;
* top terms are found among the most frequent terms of each category, which a
  frequent-items sketch of bounded size tracks (``approx_top_k``);
* frequent terms are counted with partial sums in every task. Their counts are
  exact: no sketch of bounded size can promise a relative error for long texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termlens.operators.counts import category_doc_counts, corpus_summary
from termlens.operators.filters import drop_degenerate_pairs
from termlens.operators.scoring import category_marginals, chi_square, term_totals
from termlens.operators.selection import DEFAULT_TOP_N, top_terms
from termlens.operators.terms import document_terms
from termlens.session import spread
from termlens.sources.stopwords import Stopwords


def approx_vocabulary_sizes(
    docs: DataFrame, stopwords, label: str = "category", text: str = "reviewText", rsd: float = 0.01
) -> DataFrame:
    """``(category, n_c, approx_distinct_terms)`` with HyperLogLog++ estimates.

    ``rsd`` is the sketch's relative standard deviation; the default keeps
    estimates well within 5% of the exact vocabulary size. A category with
    no terms gets exactly 0.
    """
    counts = category_doc_counts(docs, label)
    postings = document_terms(spread(docs.select(label, text)), Stopwords.of(stopwords), label, text)
    sketches = postings.groupBy("category").agg(F.approx_count_distinct("term", rsd).alias("approx"))
    return counts.join(sketches, "category", "left").select(
        "category", "n_c", F.coalesce(F.col("approx"), F.lit(0)).cast("double").alias("approx_distinct_terms")
    )


def approx_frequent_terms(
    docs: DataFrame, stopwords, label: str = "category", text: str = "reviewText", min_share: float = 0.01
) -> DataFrame:
    """Terms in at least ``min_share`` of labelled documents: ``(term, approx_n_t)``."""
    n = corpus_summary(category_doc_counts(docs, label)).first()["n"]
    postings = document_terms(spread(docs.select(label, text)), Stopwords.of(stopwords), label, text)
    counts = postings.groupBy("term").agg(F.count(F.lit(1)).alias("n_t"))
    return counts.where(F.col("n_t") >= F.lit(min_share * n)).select("term", F.col("n_t").cast("double").alias("approx_n_t"))


def approx_select_terms(
    docs: DataFrame,
    stopwords,
    label: str = "category",
    text: str = "reviewText",
    top_n: int = DEFAULT_TOP_N,
    tracked_terms: int = 100_000,
) -> DataFrame:
    """Top terms per category from sketched term counts: ``(category, rank, term, chi2)``.

    ``N`` and ``N_c`` are exact. Each category's sketch tracks up to
    ``tracked_terms`` frequent terms over all its documents, so a category
    with fewer distinct terms than about three quarters of that is counted
    exactly; beyond it rare terms drop out and counts are estimates, never
    above ``N_c``.
    """
    counts = category_doc_counts(docs, label)
    postings = document_terms(spread(docs.select(label, text)), Stopwords.of(stopwords), label, text)
    sketched = postings.groupBy("category").agg(F.expr(f"approx_top_k(term, {int(tracked_terms)}, {int(tracked_terms)})").alias("top"))
    tc = sketched.select("category", F.inline("top").alias("term", "found")).join(counts, "category")
    tc = tc.select("term", "category", F.least("found", "n_c").alias("n_tc"))
    marginals, categories = category_marginals(counts)
    pairs = term_totals(tc, categories=categories).join(marginals, "category")
    chi2 = chi_square(F.col("n"), F.col("n_tc"), F.col("n_t"), F.col("n_c"))
    return top_terms(drop_degenerate_pairs(pairs).select("category", "term", chi2.alias("chi2")), top_n)
