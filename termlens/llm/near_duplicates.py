"""Groups of near-duplicate texts by sketches, banding and exact verification.

Every text becomes a set of word shingles and a fast similarity sketch of it.
Texts with equal sets are one class. Sketches are cut into bands, and classes
that agree in a whole band share a bucket. Links are confirmed on the full
sets, in two passes:

1. Every class is compared with the first class of each of its buckets. This
   finds nearly all groups with one comparison per bucket and member, whatever
   the size of the group.
2. Buckets that still hold several groups are searched for the links that the
   first pass can't see (A is like B and B like C, but C is the first and not
   like A). Their members are compared in blocks on the full sets, and each
   block returns only as many links as join its groups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termlens.llm.components import components
from termlens.llm.sketch import sketches
from termlens.llm.words import SPACED, mix, shingle_sets, words
from termlens.session import saved
from termlens.sources.tables import read_table

#: Bands and rows per band. Sets with a similarity of 0.8 share no band with
#: a probability of (1 - 0.8**4)**24, about 3 in a million.
BANDS, BAND_ROWS = 24, 4
#: Members of a bucket that one task compares with as many others.
BLOCK = 512


def near_duplicate_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 5, percent: int = 80
) -> DataFrame:
    """The group of every document: ``(id, n_shingles, component_id, kept)``, one row per input row.

    Documents are linked when their sets of ``shingle``-word shingles have a
    Jaccard similarity of at least ``percent``/100. Words are runs without
    white space, ASCII capitals count as small letters, and a text with fewer
    words than a shingle is one shingle. ``component_id`` is the smallest id
    reachable over links, the row's own included, and ``kept`` says that it
    is the row's own. Null, empty and blank texts have no shingles and are
    linked with nothing; so are rows with a null id, which are kept with a
    null ``component_id``. Rows that repeat an id are documents of their own.
    An empty table gives an empty result.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in words(batch.column(1), SPACED):
                elements, bounds = shingle_sets(block, shingle)
                sketch = sketches(elements, bounds, BANDS * BAND_ROWS)
                bands = np.zeros((block.n_rows, BANDS), np.uint64)
                for row in range(BAND_ROWS):
                    bands = mix(bands ^ sketch[:, row::BAND_ROWS])
                bands = mix(bands + np.arange(BANDS, dtype=np.uint64))
                total = np.zeros((2, len(elements) + 1), np.uint64)
                np.cumsum(mix(elements), out=total[0, 1:])
                np.cumsum(mix(elements ^ np.uint64(1 << 60)), out=total[1, 1:])
                key = (total[:, bounds[1:]] - total[:, bounds[:-1]]).view(np.int64)
                filled = np.diff(bounds) > 0
                lists = pa.ListArray.from_arrays(
                    np.append(0, np.cumsum(filled * BANDS)).astype(np.int32), bands[filled].view(np.int64).ravel()
                )
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(block.first_row, block.n_rows), np.diff(bounds).astype(np.int64), *key, lists],
                    ["id", "n", "k1", "k2", "bands"],
                )

    rows = saved(texts.mapInArrow(profile, f"id {kind}, n long, k1 long, k2 long, bands array<long>"), "profiles")
    linked = rows.where("n > 0 AND id IS NOT NULL")
    # A class of equal sets is known by the two halves of its set's hash.
    classes = linked.groupBy("k1", "k2").agg(F.min("id").alias("first_id"), F.first("n").alias("n"), F.first("bands").alias("bands"))
    classes = classes.select(F.struct("k1", "k2").alias("c"), "first_id", "n", "bands")
    buckets = classes.select("c", "first_id", "n", F.explode("bands").alias("bucket"))
    heads = buckets.groupBy("bucket").agg(F.min(F.struct("c", "n")).alias("head"), F.count("*").alias("size")).where("size > 1")
    members = saved(buckets.join(heads, "bucket"), "buckets")
    sets = saved(_shingle_sets(texts, members.select("c", "first_id").distinct(), shingle), "sets")

    pairs = members.where(f"c != head.c AND 100 * least(n, head.n) >= {percent} * greatest(n, head.n)")
    pairs = pairs.select("c", F.col("head.c").alias("d")).distinct()
    links = saved(_confirmed(pairs, sets, percent), "links")
    groups = components(links)
    more = saved(_links_across_groups(members.select("bucket", "c"), groups, sets, percent), "links")
    if not more.isEmpty():
        groups = components(links.unionByName(more))

    first_ids = classes.select("c", "first_id").join(groups.withColumnRenamed("node", "c"), "c", "left")
    first_ids = first_ids.withColumn("component", F.coalesce("component", "c"))
    least = first_ids.groupBy("component").agg(F.min("first_id").alias("component_id"))
    by_class = first_ids.join(least, "component").select("c.k1", "c.k2", "component_id")
    out = linked.join(by_class, ["k1", "k2"]).select("id", "n", "component_id")
    out = out.unionByName(rows.where("n = 0 OR id IS NULL").select("id", "n", F.col("id").alias("component_id")))
    return out.select(
        F.col("id").alias(id_col),
        F.col("n").alias("n_shingles"),
        "component_id",
        F.col("id").eqNullSafe(F.col("component_id")).alias("kept"),
    )


def _shingle_sets(texts: DataFrame, wanted: DataFrame, shingle: int) -> DataFrame:
    """The full shingle set of each wanted class, read from the text of its first id: ``(c, shingles)``."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in words(batch.column(1), SPACED):
                elements, bounds = shingle_sets(block, shingle)
                lists = pa.ListArray.from_arrays(bounds.astype(np.int32), elements.view(np.int64))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(block.first_row, block.n_rows), lists], ["c", "shingles"])

    first_texts = texts.join(wanted.withColumnRenamed("first_id", "id"), "id").select("c", "text")
    sets = first_texts.mapInArrow(read, "c struct<k1: long, k2: long>, shingles array<long>")
    return sets


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``(c, d)`` whose full sets are similar enough."""
    both = pairs.join(sets, "c").join(sets.select(F.col("c").alias("d"), F.col("shingles").alias("others")), "d")
    both = both.select("c", "d", F.size("shingles").alias("n"), F.size("others").alias("m"), F.size(F.array_intersect("shingles", "others")).alias("i"))
    return both.where(f"100L * i >= {percent}L * (n + m - i)").select("c", "d")


def _links_across_groups(members: DataFrame, groups: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links between members of one bucket that are not in one group yet.

    Members outside the bucket's largest group are compared with all members,
    one block of each at a time.
    """
    grouped = members.join(groups.withColumnRenamed("node", "c"), "c", "left").withColumn("g", F.coalesce("component", "c")).drop("component")
    sizes = grouped.groupBy("bucket", "g").agg(F.count("*").alias("size"), F.sum(F.xxhash64("c").cast("decimal(38,0)")).alias("ids"))
    sizes = sizes.groupBy("bucket").agg(
        F.max_by("g", F.struct("size", "g")).alias("largest"), F.max("size").alias("most"), F.sum("size").alias("size"), F.sum("ids").alias("ids"), F.count("*").alias("groups")
    )
    # Near duplicates share most of their buckets: equal buckets are searched once.
    sizes = sizes.where("groups > 1").groupBy("ids", "size", "most").agg(F.min(F.struct("bucket", "largest")).alias("b"))
    sizes = sizes.select(
        "b.bucket", "b.largest", F.ceil((F.col("size") - F.col("most")) / BLOCK).alias("lefts"), F.ceil(F.col("size") / BLOCK).alias("rights")
    )
    open_members = grouped.join(sizes, "bucket")
    number = F.xxhash64("c")
    left = open_members.where("g != largest").withColumn("l", F.pmod(number, "lefts")).withColumn("r", F.explode(F.sequence(F.lit(0), F.col("rights") - 1)))
    right = open_members.withColumn("r", F.pmod(number, "rights")).withColumn("l", F.explode(F.sequence(F.lit(0), F.col("lefts") - 1)))
    sides = left.withColumn("left", F.lit(True)).unionByName(right.withColumn("left", F.lit(False)))
    sides = sides.select("bucket", "l", "r", "left", "c", "g").join(sets, "c")

    def compare(table: pa.Table) -> pa.Table:
        return _block_links(table, percent)

    return sides.groupBy("bucket", "l", "r").applyInArrow(compare, "c struct<k1: long, k2: long>, d struct<k1: long, k2: long>").distinct()


def _block_links(table: pa.Table, percent: int) -> pa.Table:
    """Enough links between the left and the right rows to join all groups that have any."""
    table = table.combine_chunks()
    is_left = table["left"].to_numpy()
    lists = table["shingles"].chunk(0) if table.num_rows else pa.array([], pa.list_(pa.int64()))
    sizes = np.diff(lists.offsets.to_numpy())
    values, column = np.unique(lists.flatten().to_numpy(), return_inverse=True)
    row = np.repeat(np.arange(len(sizes)), sizes)
    common = np.zeros((is_left.sum(), (~is_left).sum()), np.float32)
    position = np.where(is_left, np.cumsum(is_left), np.cumsum(~is_left)) - 1
    order = np.argsort(column, kind="stable")
    column, row = column[order], row[order]
    shared = np.bincount(column, minlength=len(values)) > 1
    keep = shared[column]
    column, row = (np.cumsum(shared) - 1)[column[keep]], row[keep]
    for start in range(0, int(shared.sum()), 2048):
        part = slice(*np.searchsorted(column, [start, start + 2048]))
        r, k = row[part], column[part] - start
        a, b = np.zeros((common.shape[0], 2048), np.float32), np.zeros((common.shape[1], 2048), np.float32)
        a[position[r[is_left[r]]], k[is_left[r]]] = 1
        b[position[r[~is_left[r]]], k[~is_left[r]]] = 1
        common += a @ b.T
    either = sizes[is_left][:, None] + sizes[~is_left][None, :] - common
    names = {}
    group = np.array([names.setdefault((g["k1"], g["k2"]), len(names)) for g in table["g"].to_pylist()], int)
    lefts, rights = np.flatnonzero(is_left), np.flatnonzero(~is_left)
    linked = (100 * common >= percent * either) & (group[lefts][:, None] != group[rights][None, :])
    parent, out = list(range(len(names))), []

    def root(x: int) -> int:
        while parent[x] != x:
            parent[x] = x = parent[parent[x]]
        return x

    for i, j in zip(*np.nonzero(linked)):
        a, b = root(group[lefts[i]]), root(group[rights[j]])
        if a != b:
            parent[a] = b
            out.append((lefts[i], rights[j]))
    ends = np.array(out, int).reshape(-1, 2)
    return pa.table({"c": table["c"].take(ends[:, 0]), "d": table["c"].take(ends[:, 1])})


def document_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate groups of the document corpus, on four-word shingles."""
    return near_duplicate_groups(read_table(spark, sf_dir, "documents"), shingle=4)
