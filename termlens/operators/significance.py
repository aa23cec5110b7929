"""Terms whose association with a category is statistically significant.

With thousands of terms per category some reach a high chi-square score by chance.
The step-up rule of Benjamini and Hochberg keeps the expected share of such terms
among the reported ones below a given rate.
"""

from __future__ import annotations

from math import erfc, sqrt

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termlens.operators.scoring import chi_square_scores, is_over_represented
from termlens.session import saved

#: Least document count that chance must make likely in every cell of a pair's table.
MIN_EXPECTED = 5


def p_value(chi2: Column) -> Column:
    """The probability that a chi-square variable with one degree of freedom is at least ``chi2``."""

    @F.arrow_udf("double")
    def tail(values: pa.Array) -> pa.Array:
        return pa.array([erfc(sqrt(x / 2)) for x in values.to_pylist()], pa.float64())

    return tail(chi2)


def significant_terms(marginals: DataFrame, rate: float = 0.05) -> DataFrame:
    """``category, term, chi2, over_represented`` for every significant pair.

    Tested are the pairs whose four expected counts reach ``MIN_EXPECTED``. Of a
    category's ``m`` tested pairs the ``k`` with the smallest p-values are
    significant, ``k`` being the last position with ``p <= rate * k / m``.

    That position is found by counting instead of sorting: from ``k = m`` on, the
    number of pairs with ``p <= rate * k / m`` is the next ``k``, until it stays.
    It never falls below the last valid position, and where it stays it is one. So
    a category of any size is only ever counted, with partial sums in every task.
    """
    n, n_t, n_c = (F.col(c).cast("double") for c in ("n", "n_t", "n_c"))
    likely = F.least(n_t, n - n_t) * F.least(n_c, n - n_c) >= MIN_EXPECTED * n
    scored = chi_square_scores(marginals.where(likely), keep_marginals=True)
    tested = saved(scored.select("category", "term", "chi2", is_over_represented().alias("over_represented"), p_value(F.col("chi2")).alias("p")), "tested-terms")
    limits = saved(tested.groupBy("category").agg(F.count("*").alias("m")).withColumn("k", F.col("m")), "limits")
    passes = F.col("p") <= F.lit(rate) * F.col("k") / F.col("m")
    total = None
    while total != (total := limits.agg(F.sum("k")).first()[0]):
        limits = saved(tested.join(limits, "category").where(passes).groupBy("category").agg(F.first("m").alias("m"), F.count("*").alias("k")), "limits")
    return tested.join(limits, "category").where(passes).select("category", "term", "chi2", "over_represented")
