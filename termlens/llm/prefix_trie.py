"""The trie of conversations that begin alike, with totals over its subtrees.

A node stands for the conversations whose first turns are the same. A model that
reads them together computes a shared turn once, and the totals say how much that
saves. A node is known by a hash of its turns, so members find it by grouping.

Totals are passed from later to earlier nodes, as in time-forward processing.
Nodes with few members are dealt out in shards, each a whole subtree. A task reads
its shards from the deepest level up, sorted outside of memory, and hands every
node's total to its parent through a priority queue. The tops of the shards do the
same for the few nodes above them. For ``n`` conversations both a shard's members
and the nodes of a level above the shards number at most the square root of ``n``,
so no queue outgrows a task's memory.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from heapq import heappop, heappush
from math import isqrt

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termlens.llm.scan import numbered
from termlens.session import saved

_NODE = "struct<a: long, b: long>"


def _root() -> Column:
    """The hash of no turns."""
    return F.struct(F.lit(0).cast("long").alias("a"), F.lit(0).cast("long").alias("b"))


def turn_order(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """``(conv_id, turn, role, digest, text)`` with 16-byte digests of role and text, null ones taken as empty.

    These columns but the last order the turns of each conversation, also where a number is null or repeated.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in (role_col, text_col))
    digest = F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)))
    return turns.select(F.col(id_col).alias("conv_id"), F.col(turn_col).alias("turn"), role.alias("role"), digest.alias("digest"), text.alias("text"))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct beginning of the conversations in ``turns (conv_id, turn, role, text)``.

    ``conv_id`` is the smallest member and ``depth`` the number of turns, from
    the root with none. ``parent_conv_id`` is null for the root. ``n_convs`` counts
    members, ``n_children`` the nodes with one turn more, and ``n_leaves`` the
    childless nodes of the subtree. ``saved_tokens`` sums over the subtree each
    node's members but one, times the characters of its last turn.
    ``ends_sha256`` is the digest of the ids of the members without further turns.

    ``conversations`` may name further ``conv_id`` values that have no turns.
    Rows are ordered by turn, nulls first, then role; repeated rows stay, null
    roles and texts are empty, and rows without a ``conv_id`` are left out. Other
    columns are not read. Without conversations there is no node.
    """
    ordered = turn_order(turns).where("conv_id IS NOT NULL").select("conv_id", "turn", "role", "digest", F.length("text").cast("long").alias("chars"))
    ids = ordered.select("conv_id") if conversations is None else ordered.select("conv_id").unionByName(conversations.select("conv_id").where("conv_id IS NOT NULL"))
    steps = numbered(ordered, ["conv_id", "turn", "role", "digest"], "digest")
    steps = saved(steps.select("conv_id", F.col("position").alias("depth"), F.col("prefix").alias("node"), F.col("before").alias("parent"), "chars"), "steps")
    ids = saved(ids.distinct(), "conversations")

    first = {c: F.first(c).alias(c) for c in ("depth", "parent", "chars")}
    nodes = steps.groupBy("node").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), *first.values())
    root = ids.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).where("n_convs > 0")
    root = root.withColumns({"node": _root(), "depth": F.lit(0).cast("long"), "parent": F.lit(None).cast(_NODE), "chars": F.lit(0).cast("long")})
    nodes = saved(nodes.unionByName(root), "nodes")
    n = ids.count()

    above = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"), F.col("n_convs").alias("parent_convs"))
    below = nodes.groupBy("parent").agg(F.count("*").alias("n_children"), F.count_if(F.col("n_convs") == 1).alias("n_single"))
    nodes = nodes.join(above, "parent", "left").join(below.select(F.col("parent").alias("node"), "n_children", "n_single"), "node", "left")
    nodes = saved(nodes.fillna(0, ["n_children", "n_single"]), "nodes")
    found = nodes.join(_totals(nodes, steps, isqrt(n)), "node").join(_ends(steps, ids), "node", "left")
    return found.select(
        "conv_id",
        "depth",
        "parent_conv_id",
        "n_convs",
        "n_children",
        "n_leaves",
        "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )


def _totals(nodes: DataFrame, steps: DataFrame, most: int) -> DataFrame:
    """``(node, n_leaves, saved_tokens)``, summed over subtrees; shards have up to ``most`` members."""
    # A node with one member is the start of a single line without savings: its total is known.
    single = nodes.where("n_convs = 1 AND depth > 0").select("node", F.lit(1).cast("long").alias("n_leaves"), F.lit(0).cast("long").alias("saved_tokens"))
    own = nodes.where("n_convs > 1 OR depth = 0").select(
        "node",
        "parent",
        "depth",
        "conv_id",
        (F.col("n_single") + (F.col("n_children") == 0).cast("long")).alias("n_leaves"),
        ((F.col("n_convs") - 1) * F.col("chars")).alias("saved_tokens"),
        ((F.col("n_convs") > most) | (F.col("depth") == 0)).alias("is_high"),
        ((F.col("parent_convs") > most) | (F.col("depth") == 1)).alias("is_top"),
    )
    # A shard is named by its top node, and all members of the top pass through it.
    tops = own.where("NOT is_high AND is_top").select("node")
    shards = steps.join(tops, "node").select("conv_id", F.col("node").alias("shard"))
    low = own.where("NOT is_high").join(shards, "conv_id").select("shard", "depth", "node", "parent", "n_leaves", "saved_tokens")
    low = saved(_passed_up(low.repartition("shard")), "totals")
    sent = low.where("node = shard").groupBy(F.col("parent").alias("node")).agg(F.sum("n_leaves").alias("more_leaves"), F.sum("saved_tokens").alias("more_saved"))
    high = own.where("is_high").join(sent, "node", "left").fillna(0, ["more_leaves", "more_saved"])
    high = high.select(_root().alias("shard"), "depth", "node", "parent", (F.col("n_leaves") + F.col("more_leaves")).alias("n_leaves"), (F.col("saved_tokens") + F.col("more_saved")).alias("saved_tokens"))
    columns = ["node", "n_leaves", "saved_tokens"]
    return single.unionByName(low.select(columns)).unionByName(_passed_up(high.repartition(1)).select(columns))


def _passed_up(nodes: DataFrame) -> DataFrame:
    """``nodes (shard, depth, node, parent, n_leaves, saved_tokens)`` with the totals of the nodes below them in their shard added."""

    def forward(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queue: list[tuple] = []
        for batch in batches:
            leaves, savings = [], []
            lanes = [batch.column(name).field(i).to_pylist() for name in ("shard", "node", "parent") for i in range(2)]
            for sa, sb, a, b, pa_, pb, depth, n_leaves, saved_tokens in zip(*lanes, *(batch.column(c).to_pylist() for c in ("depth", "n_leaves", "saved_tokens"))):
                while queue and queue[0][:3] == (-depth, a, b):
                    _, _, _, more_leaves, more_saved = heappop(queue)
                    n_leaves, saved_tokens = n_leaves + more_leaves, saved_tokens + more_saved
                leaves.append(n_leaves)
                savings.append(saved_tokens)
                if (a, b) != (sa, sb):
                    heappush(queue, (1 - depth, pa_, pb, n_leaves, saved_tokens))
            columns = dict(zip(batch.schema.names, batch.columns)) | {"n_leaves": pa.array(leaves, pa.int64()), "saved_tokens": pa.array(savings, pa.int64())}
            yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

    return nodes.sortWithinPartitions("shard", F.col("depth").desc(), "node").mapInArrow(forward, nodes.schema)


def _ends(steps: DataFrame, ids: DataFrame) -> DataFrame:
    """``(node, ends_sha256)`` for every node where conversations end.

    The ids of a node are hashed as they stream by in order, however many they are.
    """
    last = steps.groupBy("conv_id").agg(F.max_by("node", "depth").alias("node"))
    last = ids.join(last, "conv_id", "left").select(F.coalesce("node", _root()).alias("node"), "conv_id")

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, None
        for batch in batches:
            done = []
            for a, b, conv_id in zip(*(batch.column(0).field(i).to_pylist() for i in range(2)), batch.column(1).to_pylist()):
                if (a, b) != node:
                    if node:
                        done.append((node, state.hexdigest()))
                    node, state = (a, b), hashlib.sha256(str(conv_id).encode())
                else:
                    state.update(f",{conv_id}".encode())
            yield _digests(done)
        if node:
            yield _digests([(node, state.hexdigest())])

    return last.repartition("node").sortWithinPartitions("node", "conv_id").mapInArrow(digest, f"node {_NODE}, ends_sha256 string")


def _digests(rows: list[tuple]) -> pa.RecordBatch:
    nodes = pa.StructArray.from_arrays([pa.array([node[i] for node, _ in rows], pa.int64()) for i in range(2)], ["a", "b"])
    return pa.RecordBatch.from_arrays([nodes, pa.array([d for _, d in rows], pa.string())], ["node", "ends_sha256"])
