"""Two-word phrases: neighbouring words that stand together more often than chance."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termlens.functions import text as tx
from termlens.operators.scoring import chi_square, is_over_represented
from termlens.session import saved, spread
from termlens.sources.stopwords import Stopwords

#: Least occurrences of a phrase.
MIN_COUNT = 5


def neighbour_pairs(docs: DataFrame, stopwords, text: str = "reviewText") -> DataFrame:
    """One ``first_term, second_term`` row per two neighbouring tokens that are both terms.

    A stopword or a one-letter token between two terms keeps them apart.
    """
    stop = Stopwords.of(stopwords)
    words = [w for w in stop.inline if w]
    tokens = spread(docs.select(text).where(F.col(text).isNotNull())).select(tx.split_tokens(tx.casefold(F.col(text))).alias("tokens"))
    is_term = (lambda t: (F.length(t) > 1) & ~t.isin(words)) if words else (lambda t: F.length(t) > 1)
    terms = tokens.select(F.transform("tokens", lambda t: F.when(is_term(t), t)).alias("terms"))
    both = F.arrays_zip(F.col("terms").alias("first_term"), F.slice("terms", F.lit(2), F.size("terms")).alias("second_term"))
    pairs = terms.where(F.size("terms") > 1).select(F.explode(both).alias("pair"))
    pairs = pairs.select(F.col("pair")["first_term"].alias("first_term"), F.col("pair")["second_term"].alias("second_term"))
    pairs = pairs.where("first_term IS NOT NULL AND second_term IS NOT NULL")
    return stop.remove_from(stop.remove_from(pairs, "first_term"), "second_term").select("first_term", "second_term")


def find_phrases(docs: DataFrame, stopwords, text: str = "reviewText", min_count: int = MIN_COUNT) -> DataFrame:
    """``first_term, second_term, n_pair, n_first, n_second, chi2`` for pairs more frequent than chance.

    ``n_first`` and ``n_second`` count the pairs with the same first and the same
    second term; they are sums over distinct pairs, taken in every task before the
    shuffle, so a word with very many neighbours is never gathered in one place.
    Order matters, and repeated texts count each time.
    """
    pairs = saved(neighbour_pairs(docs, stopwords, text).groupBy("first_term", "second_term").agg(F.count("*").alias("n_pair")), "word-pairs")
    total = pairs.agg(F.coalesce(F.sum("n_pair"), F.lit(0))).first()[0]
    frequent = pairs.where(F.col("n_pair") >= min_count)
    for side in ("first", "second"):
        frequent = frequent.join(pairs.groupBy(f"{side}_term").agg(F.sum("n_pair").alias(f"n_{side}")), f"{side}_term")
    counts = [F.lit(total).cast("long"), F.col("n_pair"), F.col("n_first"), F.col("n_second")]
    found = frequent.where(is_over_represented(*counts))
    return found.select("first_term", "second_term", "n_pair", "n_first", "n_second", chi_square(*counts).alias("chi2"))
