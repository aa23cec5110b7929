"""Per-category top-N selection and the merged dictionary."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_TOP_N = 75


def check_top_n(top_n: int) -> int:
    if not isinstance(top_n, int) or top_n <= 0:
        raise ValueError(f"top_n must be a positive integer, got {top_n!r}")
    return top_n


def top_terms(
    scores: DataFrame, top_n: int = DEFAULT_TOP_N, by: Sequence[str] = (), keep: Sequence[str] = ()
) -> DataFrame:
    """The best ``top_n`` terms of each category: ``by..., category, rank, term, chi2``.

    Order is score descending, then term descending in code-point order, so
    of two equal scores the later term ranks first and exactly
    ``min(top_n, scored terms)`` rows remain per category. Filtering a
    ``row_number`` by a constant lets Spark keep only ``top_n`` rows per
    category inside every task before the shuffle (a group limit), so the
    exchange carries at most ``top_n`` rows per category and task however
    large a category's vocabulary is.
    """
    check_top_n(top_n)
    order = Window.partitionBy(*by, "category").orderBy(F.col("chi2").desc(), F.col("term").desc())
    return (
        scores.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= F.lit(top_n))
        .select(*by, "category", "rank", "term", "chi2", *keep)
    )


def top_term_lists(selected: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """One row per category with its ranked ``terms: array<struct<term, chi2>>``.

    The list per category is bounded by ``top_n``.
    """
    ranked = F.array_sort(F.collect_list(F.struct("rank", "term", "chi2")))
    return selected.groupBy(*by, "category").agg(
        F.transform(ranked, lambda e: F.struct(e["term"].alias("term"), e["chi2"].alias("chi2"))).alias("terms")
    )


def merged_dictionary(selected: DataFrame) -> DataFrame:
    """Distinct union of all selected terms with their 1-based code-point ``position``.

    The input holds at most ``top_n`` rows per category, so the final
    numbering runs over a small, bounded set.
    """
    terms = selected.select("term").distinct()
    return terms.select("term", F.row_number().over(Window.orderBy("term")).alias("position"))
