"""Marginals, contingency tables and Pearson chi-square scores of term-category pairs.

For an observed pair with ``A = N_tc`` documents of category ``c`` holding
term ``t`` the one-versus-rest table is::

    A = N_tc                 B = N_t - N_tc
    C = N_c - N_tc           D = N - N_c - N_t + N_tc

and the score, without continuity correction, is
``N (AD - BC)^2 / (N_t (N - N_t) N_c (N - N_c))``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from termlens.operators.filters import drop_degenerate_pairs
from termlens.session import MAX_BROADCAST_ROWS, small_side


#: Most categories for which ``N_t`` is a window per term. The window holds
#: one row per category of a term, so this bounds its largest partition;
#: with more categories (say, one per product) a common term would make one
#: huge window task, and ``N_t`` is aggregated and joined back instead.
WINDOW_MAX_CATEGORIES = 10_000


def category_marginals(
    category_counts: DataFrame, by: Sequence[str] = (), max_broadcast_rows: int = MAX_BROADCAST_ROWS
) -> tuple[DataFrame, int | None]:
    """Category counts with the corpus size ``n`` of their group attached.

    The table has one row per category, so it is normally tiny: it is then
    collected once (size checked) and returned as a broadcast table with its
    row count. A table above the bound stays distributed (count ``None``)
    and is joined with a shuffle.
    """
    counts = category_counts.select(*by, "category", "n_c")
    table, rows = small_side(counts, max_broadcast_rows)
    if rows is not None or by:
        # Small table, or one corpus per group: a window per group is cheap.
        w = Window.partitionBy(*by)
        return table.withColumn("n", F.sum("n_c").over(w).cast("bigint")), rows
    total = counts.agg(F.coalesce(F.sum("n_c"), F.lit(0))).first()[0]
    return table.withColumn("n", F.lit(int(total)).cast("bigint")), rows


def term_totals(term_category: DataFrame, by: Sequence[str] = (), categories: int | None = None,
                window_max_categories: int = WINDOW_MAX_CATEGORIES) -> DataFrame:
    """The pairs with ``n_t``, the sum of ``n_tc`` over every category holding the term.

    The sum keeps the type of ``n_tc`` (a long for exact counts).

    With at most ``window_max_categories`` categories this is a window per
    term: one shuffle, and no window partition larger than the number of
    categories. With more (or an unknown number), ``n_t`` is a grouped sum,
    partially aggregated in every task, joined back to the pairs on the
    term; a term found in most categories then only makes one large join
    partition, which adaptive execution splits.
    """
    if categories is not None and categories <= window_max_categories:
        return term_category.withColumn("n_t", F.sum("n_tc").over(Window.partitionBy(*by, "term")))
    totals = term_category.groupBy(*by, "term").agg(F.sum("n_tc").alias("n_t"))
    return term_category.join(totals, [*by, "term"], "inner")


def attach_marginals(term_category: DataFrame, category_counts: DataFrame, by: Sequence[str] = (),
                     window_max_categories: int = WINDOW_MAX_CATEGORIES) -> DataFrame:
    """Give each observed pair its ``n_t``, ``n_c`` and ``n``.

    ``n_t`` is summed over *all* categories holding the term before the join
    with the category counts, so a category missing from supplied counts
    still adds to ``n_t``; its own pairs then drop out of the inner join.
    See :func:`term_totals` for how ``n_t`` is computed.
    """
    marginals, categories = category_marginals(category_counts, by)
    with_nt = term_totals(term_category, by, categories, window_max_categories)
    return with_nt.join(marginals, [*by, "category"], "inner").select(
        *by, "term", "category", "n_tc", "n_t", "n_c", "n"
    )


def contingency_table(marginals: DataFrame) -> DataFrame:
    """Add the four cells ``a, b, c, d`` of every pair's one-versus-rest table."""
    return marginals.withColumns(
        {
            "a": F.col("n_tc"),
            "b": F.col("n_t") - F.col("n_tc"),
            "c": F.col("n_c") - F.col("n_tc"),
            "d": F.col("n") - F.col("n_c") - F.col("n_t") + F.col("n_tc"),
        }
    )


#: Largest corpus for which ``N * N_tc`` cannot overflow a 64-bit integer.
EXACT_LONG_MAX_N = 3_000_000_000


def chi_square(n: Column, n_tc: Column, n_t: Column, n_c: Column) -> Column:
    """Pearson chi-square of a 2x2 table given by its marginals, as a double.

    ``AD - BC`` equals ``N*N_tc - N_t*N_c``. Below three billion documents it
    is exact in 64-bit integers and the large products are taken in double
    precision, in a fixed order so that results are reproducible to the last
    bit. Larger corpora take ``AD - BC`` in 38-digit decimals (still exact)
    and every product of marginals in doubles, so nothing overflows.
    """
    small = n < F.lit(EXACT_LONG_MAX_N)
    wide = [c.cast("decimal(20,0)") for c in (n, n_tc, n_t, n_c)]
    delta = F.when(small, (n * n_tc - n_t * n_c).cast("double")).otherwise(
        (wide[0] * wide[1] - wide[2] * wide[3]).cast("double")
    )
    as_double = [c.cast("double") for c in (n, n_t, n_c)]
    denominator = F.when(small, (n_t * (n - n_t)).cast("double") * (n_c * (n - n_c)).cast("double")).otherwise(
        (as_double[1] * (n - n_t).cast("double")) * (as_double[2] * (n - n_c).cast("double"))
    )
    return n.cast("double") * (delta * delta) / denominator


def is_over_represented(n="n", n_tc="n_tc", n_t="n_t", n_c="n_c") -> Column:
    """Whether a pair is more frequent than chance: ``AD > BC``, compared exactly in 38-digit decimals."""
    wide = [(F.col(c) if isinstance(c, str) else c).cast("decimal(19,0)") for c in (n, n_tc, n_t, n_c)]
    return wide[0] * wide[1] > wide[2] * wide[3]


def chi_square_scores(marginals: DataFrame, by: Sequence[str] = (), keep_marginals: bool = False) -> DataFrame:
    """Score every pair with a nonzero denominator: ``by..., category, term, chi2``.

    Scores are unsigned, so under-represented terms score too; a score of 0
    is kept. With ``keep_marginals`` the columns ``n_tc, n_t, n_c, n`` stay.
    """
    scored = drop_degenerate_pairs(marginals)
    extra = ["n_tc", "n_t", "n_c", "n"] if keep_marginals else []
    return scored.select(
        *by,
        "category",
        "term",
        chi_square(F.col("n"), F.col("n_tc"), F.col("n_t"), F.col("n_c")).alias("chi2"),
        *extra,
    )
