"""Exact random shares of groups of any size."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from termlens.session import saved

#: Ranges of hashes whose rows are counted per group.
RANGES = 1 << 16


def sample_groups(rows: DataFrame, group: str, identity: Sequence[str], share: float = 0.01, seed: int = 42) -> DataFrame:
    """A ``share`` of each group's rows, rounded up, drawn at random without replacement.

    Null is a group of its own. The rows with the smallest hashes of ``seed`` and
    ``identity`` are drawn, so the same seed draws the same rows in whatever order
    they come. No group is sorted as a whole: counts per range of hashes tell the
    range in which a group's share ends, and only rows of that range are ranked.
    """
    if not 0 < share <= 1:
        raise ValueError(f"share must be above 0 and at most 1, got {share!r}")
    mixed = F.xxhash64(F.lit(seed), *identity)
    rows = saved(rows.select(F.struct(*rows.columns).alias("row"), F.col(group).alias("g"), mixed.alias("hash"), F.pmod(mixed, F.lit(RANGES)).alias("range")), "rows")
    counts = rows.groupBy("g", "range").agg(F.count("*").alias("n"))
    of_group = Window.partitionBy("g")
    before = F.coalesce(F.sum("n").over(of_group.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    wanted = F.ceil(F.sum("n").over(of_group) * F.lit(Decimal(str(share)))).cast("long")
    ends = counts.select("g", "range", (wanted - before).alias("left"), "n").where("left > 0 AND left <= n")
    ends = ends.select(F.col("g").alias("end_g"), F.col("range").alias("end_range"), "left")
    placed = rows.join(ends, F.col("g").eqNullSafe(F.col("end_g")))
    whole = placed.where("range < end_range").select("row.*")
    last = Window.partitionBy("g").orderBy("hash", "row")
    cut = placed.where("range = end_range").withColumn("place", F.row_number().over(last)).where("place <= left")
    return whole.unionByName(cut.select("row.*"))
