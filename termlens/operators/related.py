"""Dictionary terms that stand in the same documents, and what a selected term rests on."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from termlens.operators.filters import documents_with_text
from termlens.operators.scoring import chi_square, chi_square_scores, is_over_represented
from termlens.operators.selection import top_terms
from termlens.operators.terms import document_terms, with_tokens
from termlens.session import saved, small_side, spread

#: Least documents that two related terms share.
MIN_SHARED = 5


def related_terms(
    docs: DataFrame, marginals: DataFrame, stopwords, top_n: int = 75, most: int = 10, min_shared: int = MIN_SHARED, label: str = "category", text: str = "reviewText"
) -> DataFrame:
    """``term, rank, related_term, n_both, chi2``: the ``most`` terms most strongly tied to each dictionary term.

    The dictionary has the ``top_n`` terms per category of ``marginals``, which were
    counted over the same documents. ``n_both`` counts the labelled documents with
    both terms; terms that share fewer than ``min_shared``, or no more than chance
    would give, aren't related. Each pair is counted once, in every task before the
    shuffle, and serves both of its terms.
    """
    selected = top_terms(chi_square_scores(marginals, keep_marginals=True), top_n, keep=["n_t", "n"])
    dictionary = saved(selected.select("term", "n_t", "n").distinct(), "dictionary")
    known, _ = small_side(dictionary.select("term"))
    rows = documents_with_text(spread(docs.select(*dict.fromkeys([label, text]))), label, text).select(text, F.monotonically_increasing_id().alias("_row"))
    terms = with_tokens(rows, text, stopwords, "term").select("_row", F.explode(F.array_distinct("term")).alias("term"))
    lists = terms.join(known, "term").groupBy("_row").agg(F.sort_array(F.collect_list("term")).alias("terms")).where(F.size("terms") > 1)
    firsts = lists.select("terms", F.posexplode("terms").alias("at", "first"))
    pairs = firsts.select("first", F.explode(F.slice("terms", F.col("at") + 2, F.size("terms"))).alias("second"))
    counts = pairs.groupBy("first", "second").agg(F.count("*").alias("n_both")).where(F.col("n_both") >= min_shared)
    for side in ("first", "second"):
        counts = counts.join(dictionary.select(F.col("term").alias(side), F.col("n_t").alias(f"n_{side}"), "n").drop(*(["n"] if side == "second" else [])), side)
    table = [F.col(c) for c in ("n", "n_both", "n_first", "n_second")]
    scored = counts.where(is_over_represented(*table)).withColumn("chi2", chi_square(*table))
    ways = F.array(F.struct(F.col("first").alias("term"), F.col("second").alias("related_term")), F.struct(F.col("second").alias("term"), F.col("first").alias("related_term")))
    both = scored.select(F.inline(ways), "n_both", "chi2")
    order = Window.partitionBy("term").orderBy(F.desc("chi2"), F.desc("related_term"))
    return both.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most).select("term", "rank", "related_term", "n_both", "chi2")


def term_support(
    docs: DataFrame, selected: DataFrame, stopwords, product: str = "asin", reviewer: str = "reviewerID", label: str = "category", text: str = "reviewText"
) -> DataFrame:
    """How many products and reviewers the documents behind each selected term come from.

    ``selected`` has ``category, rank, term``. Added are ``n_tc``, the documents of the
    category with the term, their distinct ``products`` and ``reviewers``, and
    ``top_product_share`` and ``top_reviewer_share``, the share of those from the
    commonest one. Rows without a product or reviewer count as from one of their own.
    """
    chosen, _ = small_side(saved(selected.select("category", "rank", "term"), "selected"))
    postings = document_terms(spread(docs.select(*dict.fromkeys([product, reviewer, label, text]))), stopwords, label, text, by=(product, reviewer))
    behind = postings.join(chosen, ["category", "term"])
    # Each document counts once for its product and once for its reviewer.
    sources = F.array(*(F.struct(F.lit(kind).alias("kind"), F.col(c).cast("string").alias("source")) for kind, c in (("product", product), ("reviewer", reviewer))))
    counts = behind.select("category", "rank", "term", F.inline(sources)).groupBy("category", "rank", "term", "kind", "source").agg(F.count("*").alias("n"))

    def of(kind: str):
        return F.when(F.col("kind") == kind, F.col("n"))

    totals = counts.groupBy("category", "rank", "term").agg(
        F.sum(of("product")).alias("n_tc"),
        *(F.count(of(kind)).alias(f"{kind}s") for kind in ("product", "reviewer")),
        *(F.max(of(kind)).alias(f"top_{kind}") for kind in ("product", "reviewer")),
    )
    shares = [(F.col(f"top_{kind}") / F.col("n_tc")).alias(f"top_{kind}_share") for kind in ("product", "reviewer")]
    return totals.select("category", "rank", "term", "n_tc", "products", "reviewers", *shares)
