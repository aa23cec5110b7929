"""Texts as sparse weighted vectors over a dictionary of terms."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termlens.operators.scoring import chi_square_scores
from termlens.operators.selection import top_terms
from termlens.operators.terms import with_tokens
from termlens.session import saved, spread


def dictionary_weights(marginals: DataFrame, top_n: int) -> DataFrame:
    """``term, idf`` for the merged dictionary: the logarithm of all documents over those with the term."""
    selected = top_terms(chi_square_scores(marginals, keep_marginals=True), top_n, keep=["n_t", "n"])
    return selected.select("term", F.log(F.col("n") / F.col("n_t")).alias("idf")).distinct()


def term_vectors(texts: DataFrame, dictionary: DataFrame, stopwords, text: str = "reviewText") -> DataFrame:
    """``text, weights`` for every distinct text that is not null.

    ``weights`` has ``(term, weight)`` for each dictionary term of the text, in
    code-point order; ``weight`` is the term's occurrences times its ``idf``. A text
    without dictionary terms has an empty list. ``dictionary`` is a table of any
    length. Only terms and numbers are grouped; each text moves once to its list.
    """
    distinct = texts.select(text).where(F.col(text).isNotNull()).distinct()
    rows = saved(distinct.withColumn("_row", F.monotonically_increasing_id()), "texts")
    terms = with_tokens(spread(rows), text, stopwords, "term").select("_row", F.explode("term").alias("term"))
    counts = terms.join(dictionary, "term").groupBy("_row", "term").agg((F.count("*") * F.first("idf")).alias("weight"))
    lists = counts.groupBy("_row").agg(F.sort_array(F.collect_list(F.struct("term", "weight"))).alias("weights"))
    empty = F.array().cast("array<struct<term: string, weight: double>>")
    return rows.join(lists, "_row", "left").select(text, F.coalesce("weights", empty).alias("weights"))
