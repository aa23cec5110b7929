"""Named Parquet tables stored side by side in one folder (``<folder>/<name>.parquet``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder``; columns are pruned and filters pushed by Spark."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
