"""Saved documents-per-category counts, to supply to a later scoring run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

COUNTS_SCHEMA = "category string, n_c bigint"


def save_category_counts(counts: DataFrame, path: str) -> None:
    """Write ``(category, n_c)`` rows as JSON lines, one record per category, overwriting."""
    counts.select("category", "n_c").write.mode("overwrite").json(path)


def load_category_counts(spark: SparkSession, path: str) -> DataFrame:
    """Read counts saved by :func:`save_category_counts`, with a fixed schema."""
    return spark.read.schema(COUNTS_SCHEMA).json(path)
