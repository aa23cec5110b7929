"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termlens.session import saved


def components(edges: DataFrame) -> DataFrame:
    """The smallest node reachable from each node: ``(node, component)``.

    ``edges`` has two columns of one sortable type, in any direction, repeats
    and loops allowed; null ends are ignored. Alternates two steps until the
    edges no longer change: first every node links its larger neighbours to
    the smallest one it sees, then every node links its smaller neighbours
    and itself to the smallest. Each step is an aggregation and a join on the
    same key, so a node with very many neighbours is never gathered in one
    place. The number of passes grows with the logarithm of the longest path.
    """
    a, b = edges.columns
    own = edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
    own = saved(own.where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b))).distinct(), "edges")
    state = _state(own)
    while True:
        both = own.unionByName(own.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
        large = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        # A node without larger neighbours keeps its own link through the neighbours' rows.
        large = large.where("u != v").distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u")
        small = small.select(F.col("v").alias("u"), F.col("m").alias("v")).unionByName(least.select("u", F.col("m").alias("v")))
        own = saved(small.where("u != v").distinct(), "edges")
        state, before = _state(own), state
        if state == before:
            break
    return own.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
        own.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    )


def _state(edges: DataFrame) -> tuple:
    """Equal for equal sets of edges, and in practice for no others."""
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())
