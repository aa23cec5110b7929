"""Chi-square term selection composed from the operators, as one lazy DataFrame plan.

The plan reads the corpus twice, as the statistic needs: once for the
category counts (only the label column is read), once for the text. The
category counts are tiny and are broadcast after a size check; the
term-category counts are aggregated partially in every task; the top-N
selection is limited per task before its shuffle.

Physical outline::

    scan(label) -> partial count -> Exchange(category) -> count      [collected, broadcast]
    scan(label, text) -> tokenize -> explode(distinct terms)
      -> partial count -> Exchange(term, category) -> count
      -> Exchange(term) -> window sum (n_t)
      -> broadcast join (n_c, n) -> chi2
      -> partial group limit -> Exchange(category) -> group limit -> rank
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from termlens.operators.counts import category_doc_counts, term_category_counts
from termlens.operators.scoring import attach_marginals, chi_square_scores
from termlens.operators.selection import DEFAULT_TOP_N, check_top_n, top_terms
from termlens.operators.terms import document_terms
from termlens.session import spread
from termlens.sources.stopwords import Stopwords


@dataclass(frozen=True)
class TermSelection:
    """The intermediate tables of one selection run, for inspection and reuse."""

    category_counts: DataFrame
    postings: DataFrame
    term_category: DataFrame
    marginals: DataFrame
    scores: DataFrame
    selected: DataFrame


def chi_square_selection(
    docs: DataFrame,
    stopwords,
    label: str = "category",
    text: str = "reviewText",
    top_n: int = DEFAULT_TOP_N,
    by: Sequence[str] = (),
    category_counts: DataFrame | None = None,
) -> TermSelection:
    """Build every stage of the selection over ``docs``.

    ``label`` and ``text`` name the category and text columns; ``by`` names
    columns that split the input into independent corpora (each with its
    own ``N``). ``category_counts`` (``by..., category, n_c``) replaces the
    counts taken from ``docs``: ``N`` is then their sum and pairs of
    categories missing from them get no score.
    """
    check_top_n(top_n)
    stop = Stopwords.of(stopwords)
    columns = [*by, label, text]
    docs = docs.select(*dict.fromkeys(columns))
    if category_counts is None:
        category_counts = category_doc_counts(docs, label, by)
    postings = document_terms(spread(docs), stop, label, text, by)
    term_category = term_category_counts(postings, by)
    marginals = attach_marginals(term_category, category_counts, by)
    scores = chi_square_scores(marginals, by)
    selected = top_terms(scores, top_n, by)
    return TermSelection(category_counts, postings, term_category, marginals, scores, selected)


def select_terms(
    docs: DataFrame,
    stopwords,
    label: str = "category",
    text: str = "reviewText",
    top_n: int = DEFAULT_TOP_N,
    by: Sequence[str] = (),
    category_counts: DataFrame | None = None,
) -> DataFrame:
    """The ``top_n`` terms per category by chi-square: ``by..., category, rank, term, chi2``."""
    return chi_square_selection(docs, stopwords, label, text, top_n, by, category_counts).selected
