"""The text report: one line per category with its ranked terms, then the dictionary."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def format_score(score: Column) -> Column:
    """A score with exactly four decimals and no thousands separators.

    ``format_number`` rounds the exact binary value half to even
    (``0.03125`` gives ``0.0312``); its grouping commas are removed.
    """
    return F.regexp_replace(F.format_number(score, 4), ",", "")


def category_lines(selected: DataFrame) -> DataFrame:
    """``(category, line)``: the category, then ``term:score`` pairs in rank order."""
    ranked = F.array_sort(F.collect_list(F.struct("rank", "term", "chi2")))
    pairs = F.transform(ranked, lambda e: F.concat(e["term"], F.lit(":"), format_score(e["chi2"])))
    return selected.groupBy("category").agg(
        F.concat(F.col("category"), F.lit(" "), F.array_join(pairs, " ")).alias("line")
    )


def report_lines(selected: DataFrame) -> DataFrame:
    """``(line_no, line)``: category lines in code-point order, then the dictionary line.

    The dictionary line lists every distinct selected term in code-point
    order, separated by single spaces; it is empty when nothing was
    selected, so the report always has at least one line. Both kinds of
    line come from one ``rollup`` over the selection: the per-category
    groups give the category lines, the grand total the dictionary, so the
    selection (and the corpus behind it) is computed once. Everything here
    is bounded by the number of categories times ``top_n``.
    """
    ranked = F.array_sort(F.collect_list(F.struct("rank", "term", "chi2")))
    pairs = F.transform(ranked, lambda e: F.concat(e["term"], F.lit(":"), format_score(e["chi2"])))
    is_total = F.grouping("category") == 1
    grouped = selected.rollup("category").agg(
        is_total.alias("is_total"),
        F.array_join(pairs, " ").alias("pairs"),
        F.array_join(F.array_sort(F.collect_set("term")), " ").alias("dictionary"),
    )
    lines = grouped.select(
        F.col("is_total").cast("int").alias("section"),
        "category",
        F.when(F.col("is_total"), F.col("dictionary"))
        .otherwise(F.concat(F.col("category"), F.lit(" "), F.col("pairs")))
        .alias("line"),
    )
    # A rollup over no rows has no grand total either; an empty dictionary
    # line stands in for it (any real dictionary line sorts after '').
    empty = selected.sparkSession.range(1).select(
        F.lit(1).alias("section"), F.lit(None).cast("string").alias("category"), F.lit("").alias("line")
    )
    lines = lines.unionByName(empty).groupBy("section", "category").agg(F.max("line").alias("line"))
    order = Window.orderBy("section", "category")
    return lines.select(F.row_number().over(order).alias("line_no"), "line")


def write_report(report: DataFrame, path: str) -> None:
    """Write the report as one UTF-8 text file (inside folder ``path``), overwriting.

    Every line, the last included, ends with a newline.
    """
    (
        report.repartition(1)
        .sortWithinPartitions("line_no")
        .select("line")
        .write.mode("overwrite")
        .text(path)
    )
