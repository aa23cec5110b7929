"""Term selection on the shared document tables: documents, conversations, labels.

The same chi-square selection as for reviews, with other labels: the
language or source of a document, the speaker role of a conversation turn,
and the quality or toxicity judgement joined from ``labels``. All use the
stopword list named ``multilingual``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termlens.plans.selection import select_terms
from termlens.sources.stopwords import Stopwords, list_words
from termlens.sources.tables import read_table

STOPWORD_LIST = "multilingual"
TOP_N = 75


def _stopwords(spark: SparkSession, folder: str) -> Stopwords:
    return Stopwords.from_frame(list_words(read_table(spark, folder, "stopword_lists"), STOPWORD_LIST))


def _documents_by(spark: SparkSession, folder: str, label: str) -> DataFrame:
    docs = read_table(spark, folder, "documents").select(label, "text")
    return select_terms(docs, _stopwords(spark, folder), label, "text", TOP_N)


def select_terms_by_language(spark: SparkSession, folder: str) -> DataFrame:
    """Terms that best distinguish each document language."""
    return _documents_by(spark, folder, "lang")


def select_terms_by_source(spark: SparkSession, folder: str) -> DataFrame:
    """Terms that best distinguish each document source."""
    return _documents_by(spark, folder, "source")


def select_terms_by_role(spark: SparkSession, folder: str) -> DataFrame:
    """Terms that distinguish speaker roles; every turn is one document."""
    turns = read_table(spark, folder, "conversations").select("role", "text")
    return select_terms(turns, _stopwords(spark, folder), "role", "text", TOP_N)


def _labelled_documents(spark: SparkSession, folder: str, judgement: str) -> DataFrame:
    """Documents joined to their ``labels`` row; the judgement becomes decimal text.

    The join is an inner equi-join on ``doc_id``; Spark (with adaptive
    execution) broadcasts the label side when it is small and shuffles both
    sides otherwise.
    """
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    labels = read_table(spark, folder, "labels").select(
        "doc_id", F.col(judgement).cast("string").alias("label")
    ).where(F.col("label").isNotNull())
    return docs.join(labels, "doc_id", "inner").select("label", "text")


def select_terms_by_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Terms that distinguish documents judged high from low quality."""
    docs = _labelled_documents(spark, folder, "quality")
    return select_terms(docs, _stopwords(spark, folder), "label", "text", TOP_N)


def select_terms_by_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Terms that distinguish documents judged toxic from the rest."""
    docs = _labelled_documents(spark, folder, "toxic")
    return select_terms(docs, _stopwords(spark, folder), "label", "text", TOP_N)
