"""Repair of category labels: one spelling per label, and labels for products' unlabelled documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termlens.functions import text as tx
from termlens.session import saved, small_side


def _commonest(counts: DataFrame, key: str, value: str) -> DataFrame:
    """The ``value`` with the highest sum of ``n`` for each ``key``; of equal ones the first in code-point order."""
    sums = counts.groupBy(key, value).agg(F.sum("n").alias("n"))
    return sums.groupBy(key).agg(F.min(F.struct(-F.col("n"), F.col(value).alias("value")))["value"].alias("best"))


def repair_labels(docs: DataFrame, label: str = "category", product: str = "asin") -> DataFrame:
    """All rows of ``docs`` with a repaired ``label`` and the one they came with as ``original_<label>``.

    Labels that differ only in case or outer white space become the commonest of
    their spellings, without that white space. A row without a label takes the
    commonest repaired label of its product's labelled rows, or null if there is
    none. An ``original_<label>`` column of an earlier repair is replaced. Only
    distinct labels and products are grouped, so no row of ``docs`` is shuffled
    while their tables are small.
    """
    has_label: Column = F.coalesce(tx.strip_space(F.col(label)) != "", F.lit(False))
    given = docs.where(has_label).groupBy(F.col(product).alias("_product"), F.col(label).alias("_given")).agg(F.count("*").alias("n"))
    given = saved(given, "labels")
    spellings = given.groupBy("_given").agg(F.sum("n").alias("n")).withColumn("spelling", tx.strip_space(F.col("_given")))
    spellings = spellings.withColumn("key", tx.casefold(F.col("spelling")))
    repaired = spellings.join(_commonest(spellings, "key", "spelling"), "key").select("_given", F.col("best").alias("_label"))
    repaired = saved(repaired, "labels")
    by_product = _commonest(given.join(repaired, "_given"), "_product", "_label").select("_product", F.col("best").alias("_label"))

    old = f"original_{label}"
    kept = [c for c in docs.columns if c != old]
    columns = [F.col("_label").alias(c) if c == label else F.col(c) for c in kept] + [F.col(label).alias(old)]
    named = docs.where(has_label).join(small_side(repaired)[0], F.col(label) == F.col("_given"), "left")
    unnamed = docs.where(~has_label).join(small_side(saved(by_product, "labels"))[0], F.col(product) == F.col("_product"), "left")
    return named.select(columns).unionByName(unnamed.select(columns))
