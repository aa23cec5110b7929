"""Table-level tokenizing: postings of terms per document and word occurrences."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termlens.functions import text as tx
from termlens.operators.filters import documents_with_text
from termlens.sources.stopwords import Stopwords


def with_tokens(docs: DataFrame, text: str, stopwords, out: str = "tokens") -> DataFrame:
    """Add the ordered term list of ``text`` as column ``out``."""
    stop = Stopwords.of(stopwords)
    return stop.remove_from_lists(docs.withColumn(out, tx.tokenize(F.col(text), stop.inline)), out)


def document_terms(
    docs: DataFrame,
    stopwords,
    label: str = "category",
    text: str = "reviewText",
    by: Sequence[str] = (),
) -> DataFrame:
    """One ``(term, category)`` posting per distinct term of each labelled document with text.

    Terms are de-duplicated inside each document before the explode, so the
    counts built on top are document frequencies, and the largest
    intermediate never carries repeats. Repeated documents give one posting
    each. Columns: ``by..., term, category``.
    """
    stop = Stopwords.of(stopwords)
    postings = documents_with_text(docs, label, text).select(
        *by,
        F.col(label).cast("string").alias("category"),
        F.explode(tx.distinct_terms(F.col(text), stop.inline)).alias("term"),
    )
    postings = stop.remove_from(postings, "term")
    return postings.select(*by, "term", "category")


def word_occurrences(lines: DataFrame, stopwords, text: str = "line") -> DataFrame:
    """One ``word`` row per term occurrence of ``text`` (repeats within a line kept)."""
    stop = Stopwords.of(stopwords)
    words = lines.select(F.explode(tx.tokenize(F.col(text), stop.inline)).alias("word"))
    return stop.remove_from(words, "word")


def word_counts(lines: DataFrame, stopwords, text: str = "line") -> DataFrame:
    """Occurrences of every word over all rows: ``(word, count)``.

    The count is partially aggregated in each task before the shuffle, so a
    very frequent word costs one row per task, not one per occurrence.
    """
    return word_occurrences(lines, stopwords, text).groupBy("word").agg(F.count(F.lit(1)).alias("count"))
