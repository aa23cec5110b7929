"""Row filters that define the populations of the chi-square statistic.

Two populations are counted and must not be mixed up:

* labelled documents (category present) give the corpus size ``N`` and the
  per-category sizes ``N_c``; a document without text still counts;
* labelled documents that also have text are the only ones whose terms are
  counted (``N_tc`` and ``N_t``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def present(column: str) -> Column:
    """True when a string column is neither null nor the empty string.

    The test is exact: ``' '`` and ``' Books '`` are present values.
    """
    return F.col(column).isNotNull() & (F.col(column) != F.lit(""))


def labelled_documents(docs: DataFrame, label: str = "category") -> DataFrame:
    """Documents that carry a label; repeated rows are kept as often as they occur."""
    return docs.where(present(label))


def documents_with_text(docs: DataFrame, label: str = "category", text: str = "reviewText") -> DataFrame:
    """Labelled documents whose text is not null and not empty (white space is kept)."""
    return docs.where(present(label) & present(text))


def drop_degenerate_pairs(pairs: DataFrame) -> DataFrame:
    """Keep pairs whose chi-square denominator is not zero.

    A term found in no or in every document (``n_t`` of 0 or ``n``) and a
    category holding no or all documents (``n_c`` of 0 or ``n``) give a zero
    denominator; such pairs get no row at all.
    """
    n = F.col("n")
    return pairs.where(
        (F.col("n_t") != 0) & (F.col("n_t") != n) & (F.col("n_c") != 0) & (F.col("n_c") != n)
    )
