"""Document counts: per category, per term and category, per term, and corpus size.

All counts are plain ``groupBy`` aggregations; Spark computes a partial count
in every task before shuffling, so a hot category or a very common term adds
one row per task to the shuffle, not one per document.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termlens.operators.filters import labelled_documents


def category_doc_counts(docs: DataFrame, label: str = "category", by: Sequence[str] = ()) -> DataFrame:
    """``N_c``: labelled documents per category, texts or not. Columns ``by..., category, n_c``."""
    return (
        labelled_documents(docs, label)
        .groupBy(*by, F.col(label).cast("string").alias("category"))
        .agg(F.count(F.lit(1)).alias("n_c"))
    )


def corpus_summary(category_counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """``N`` (sum of ``n_c``) and the number of categories.

    Without ``by`` there is always exactly one row, with zeros for an empty corpus.
    """
    return category_counts.groupBy(*by).agg(
        F.coalesce(F.sum("n_c"), F.lit(0)).cast("bigint").alias("n"),
        F.count(F.lit(1)).cast("bigint").alias("n_categories"),
    )


def term_category_counts(postings: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """``N_tc``: documents of each category holding each term; only observed pairs."""
    return postings.groupBy(*by, "term", "category").agg(F.count(F.lit(1)).alias("n_tc"))


def term_doc_counts(term_category: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """``N_t``: the sum of ``n_tc`` over categories, without a second pass over the text."""
    return term_category.groupBy(*by, "term").agg(F.sum("n_tc").cast("bigint").alias("n_t"))
