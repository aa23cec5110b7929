"""Exact nearest neighbours of binary codes by multi-index hashing.

A code is cut into segments, and an index per segment finds all codes whose
segment differs in a given number of bits. The number grows until the k-th
distance found proves that no unseen code can be as near. Codes and queries
are spread over blocks; every pair of blocks is searched on its own, and the
best of all blocks are merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from termlens.session import saved
from termlens.sources.tables import read_table

SEGMENTS, SEGMENT_BITS = 4, 16
#: Codes and queries that one task searches at a time, on average.
CODE_BLOCK, QUERY_BLOCK = 1 << 18, 1 << 14
_MASKS = np.argsort(np.bitwise_count(np.arange(1 << SEGMENT_BITS)), kind="stable")
_MASK_ENDS = np.append(0, np.cumsum(np.bincount(np.bitwise_count(np.arange(1 << SEGMENT_BITS)))))


def binary_codes(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``(id, code)``: 64 signs of fixed random projections of each vector.

    Rows without an id or a vector are left out; null components count as 0.
    """
    kind = vectors.schema[id_col].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(1)
            sizes = lists.value_lengths().to_numpy()
            dense = np.zeros((len(sizes), sizes.max(initial=0)))
            dense[np.arange(dense.shape[1]) < sizes[:, None]] = np.nan_to_num(lists.flatten().fill_null(0).to_numpy().astype(float))
            # Row i of the projection is the same for vectors of every length.
            signs = dense @ np.random.default_rng(0).standard_normal((dense.shape[1], 64)) > 0
            codes = np.packbits(signs, axis=1).view(np.int64).ravel()
            yield pa.RecordBatch.from_arrays([batch.column(0), codes], ["id", "code"])

    given = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("v")).where("id IS NOT NULL AND v IS NOT NULL")
    return given.mapInArrow(encode, f"id {kind}, code long")


def nearest_codes(codes: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` nearest codes of every query: ``(query_id, rank, id, distance)``.

    Both tables have ``(id, code)`` with 64-bit codes. Neighbours are ordered
    by Hamming distance, then id, and a query that is in ``codes`` finds itself
    too. Fewer than ``k`` codes are all returned. Rows that repeat an id count
    once per code, and an empty table on either side gives an empty result.
    """
    # Of equal codes only the k smallest ids can be among the k nearest.
    same = Window.partitionBy("code").orderBy("id")
    codes = saved(codes.distinct().withColumn("n", F.row_number().over(same)).where(f"n <= {k}").drop("n"), "codes")
    queries = saved(queries.distinct(), "codes")
    code_blocks, query_blocks = codes.count() // CODE_BLOCK + 1, queries.count() // QUERY_BLOCK + 1
    spread = F.xxhash64("id", "code")
    left = codes.withColumn("c", F.pmod(spread, F.lit(code_blocks))).withColumn("q", F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1))))
    right = queries.withColumn("q", F.pmod(spread, F.lit(query_blocks))).withColumn("c", F.explode(F.sequence(F.lit(0), F.lit(code_blocks - 1))))
    sides = left.select("c", "q", "id", "code", F.lit(False).alias("asks")).unionByName(right.select("c", "q", "id", "code", F.lit(True).alias("asks")))
    kind = codes.schema["id"].dataType.simpleString()

    def search(table: pa.Table) -> pa.Table:
        table = table.sort_by("id").combine_chunks()
        asks, code = table["asks"].to_numpy(), table["code"].to_numpy().view(np.uint64)
        wanted, place = np.unique(code[asks], return_inverse=True)
        found, distance, bounds = search_block(code[~asks], wanted, k)
        counts = np.diff(bounds)[place]
        at = np.arange(counts.sum()) + np.repeat(bounds[place] - np.cumsum(counts) + counts, counts)
        ids = table["id"]
        return pa.table(
            {
                "query_id": ids.take(np.repeat(np.flatnonzero(asks), counts)),
                "query_code": np.repeat(code[asks].view(np.int64), counts),
                "id": ids.take(np.flatnonzero(~asks)[found[at]]),
                "distance": distance[at].astype(np.int32),
            }
        )

    found = sides.groupBy("c", "q").applyInArrow(search, f"query_id {kind}, query_code long, id {kind}, distance int")
    order = Window.partitionBy("query_id", "query_code").orderBy("distance", "id")
    return found.withColumn("rank", F.row_number().over(order)).where(f"rank <= {k}").select("query_id", "rank", "id", "distance")


def search_block(codes: np.ndarray, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Positions in ``codes`` and distances of the ``k`` nearest of each query, and each query's bounds in them.

    Equal distances are ordered by position.
    """
    shifts = np.arange(SEGMENTS, dtype=np.uint64) * np.uint64(SEGMENT_BITS)
    segments = (codes[:, None] >> shifts & np.uint64(0xFFFF)).astype(np.int64)
    orders = [np.argsort(segments[:, s], kind="stable") for s in range(SEGMENTS)]
    starts = [np.append(0, np.cumsum(np.bincount(segments[:, s], minlength=1 << SEGMENT_BITS))) for s in range(SEGMENTS)]
    parts = []
    for first in range(0, len(queries), 64):
        own = queries[first : first + 64]
        is_open = np.ones(len(own), bool)
        query, code, distance = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        for radius in range(SEGMENT_BITS + 1):
            asking = np.flatnonzero(is_open)
            masks = _MASKS[_MASK_ENDS[radius] : _MASK_ENDS[radius + 1]]
            for s in range(SEGMENTS):
                probes = (own[asking] >> shifts[s] & np.uint64(0xFFFF)).astype(np.int64)[:, None] ^ masks
                begin, size = starts[s][probes].ravel(), (starts[s][probes + 1] - starts[s][probes]).ravel()
                at = np.arange(size.sum()) + np.repeat(begin - np.cumsum(size) + size, size)
                near, asker = orders[s][at], np.repeat(np.repeat(asking, len(masks)), size)
                bits = np.bitwise_count(codes[near] ^ own[asker]).astype(np.int64)
                query, code, distance = _nearest(np.append(query, asker), np.append(code, near), np.append(distance, bits), k, len(codes))
            counts = np.bincount(query, minlength=len(own))
            farthest = np.zeros(len(own), np.int64)
            np.maximum.at(farthest, query, distance)
            # Unseen codes differ in more than ``radius`` bits of every segment.
            is_open = (counts < min(k, len(codes))) | (farthest >= SEGMENTS * (radius + 1))
            if not is_open.any():
                break
        parts.append((code, distance, np.bincount(query, minlength=len(own))))
    if not parts:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(1, np.int64)
    code, distance, counts = (np.concatenate(x) for x in zip(*parts))
    return code, distance, np.append(0, np.cumsum(counts))


def _nearest(query: np.ndarray, code: np.ndarray, distance: np.ndarray, k: int, n_codes: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` nearest distinct codes of each query, in order."""
    key = np.unique((query * 65 + distance) * n_codes + code)
    query = key // (65 * n_codes) if n_codes else key
    first = np.searchsorted(query, query)
    key = key[np.arange(len(key)) - first < k]
    return (key // (65 * n_codes), key % n_codes, key // n_codes % 65) if n_codes else (key, key, key)


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 10 nearest embeddings, by binary code, of every embedding whose id is divisible by 20."""
    codes = saved(binary_codes(read_table(spark, sf_dir, "embeddings"), "vec_id", "embedding"), "codes")
    found = nearest_codes(codes, codes.where("id % 20 = 0"))
    return found.select(F.col("query_id").alias("vec_id"), "rank", F.col("id").alias("neighbour_id"), "distance")
