"""Words of documents that also stand in benchmark items, as a prefix-filtered set join.

A window is a run of words of an item. It can only occur in a document that
has all of the window's word shingles, so one of them is enough to find the
candidates: the rarest over all documents, which is the prefix that exact
containment needs. Each place where a document has that shingle fixes where
the window would have to start and end; places where it doesn't fit into the
text are dropped, and the rest are compared word by word.

The documents are read twice, once to count the shingles and once to look the
rarest ones up, and their words are never shuffled: a bit table of fixed size
first tells which shingles can matter at all.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termlens.llm.words import ALPHANUMERIC, Block, mix, shingles, words
from termlens.session import saved
from termlens.sources.tables import read_table

#: Size of the bit table that is sent to all executors: 2**25 bits are 4 MB,
#: whatever the number of items. More items let more shingles through to the
#: join; they never change the result.
FILTER_BITS = 25


def benchmark_hits(
    docs: DataFrame,
    items: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    window: int = 10,
    shingle: int = 5,
) -> DataFrame:
    """Overlap of every document with the items: ``(id, n_words, n_hit, items)``, one row per input row.

    A document word is hit when it lies in an occurrence of ``window``
    consecutive words of an item, or of a shorter item's whole text.
    ``items`` has the ids of the items with such windows as strings, in
    string order. Words are runs of ASCII letters and digits and of all
    characters beyond ASCII; capitals A to Z count as small letters. Null and
    empty texts have no words. Rows that share an id, a null one included,
    report the hits of all of them; items with a null id mark words but are
    not listed. An empty table of documents gives an empty result, an empty
    table of items no hits.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    item_texts = items.select(F.col(item_col).cast("string").alias("item"), F.col(item_text_col).alias("text"))

    windows = saved(item_texts.mapInArrow(_windows(window, shingle), "item string, words array<long>, shingles array<long>"), "windows")
    sizes = sorted(r.n for r in windows.select(F.least(F.size("words"), F.lit(shingle)).alias("n")).distinct().collect())
    tokens = windows.select("item", "words", F.posexplode("shingles").alias("place", "token"))

    maybe = _bit_table(tokens.select("token"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen = [np.zeros(0, np.uint64)]
            for block in words(batch.column(0), ALPHANUMERIC):
                seen += [found for found, _ in _marked(block, sizes, maybe.value)]
            token, n = np.unique(np.concatenate(seen), return_counts=True)
            yield pa.RecordBatch.from_arrays([token.view(np.int64), n.astype(np.int64)], ["token", "n"])

    counts = texts.select("text").mapInArrow(count, "token long, n long").groupBy("token").agg(F.sum("n").alias("n"))
    # A window with a shingle that no document has occurs nowhere.
    rarest = tokens.join(counts, "token", "left").groupBy("item", "words").agg(F.min(F.struct(F.coalesce("n", F.lit(0)), "token", "place")).alias("r"))
    rarest = saved(rarest.where("r.col1 > 0").select("item", "words", "r.token", "r.place"), "windows")

    wanted = _bit_table(rarest.select("token"))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        around = np.arange(1 - window, window)
        for batch in batches:
            for block in words(batch.column(1), ALPHANUMERIC):
                found = _marked(block, sizes, wanted.value)
                token, at = (np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, np.uint64), np.zeros(0, int))
                order = np.argsort(at, kind="stable")
                token, at = token[order], at[order]
                row = np.searchsorted(block.bounds, at, "right") - 1
                near = np.clip(at[:, None] + around, 0, max(len(block.hashes) - 1, 0))
                hits = pa.StructArray.from_arrays(
                    [
                        token.view(np.int64),
                        at - block.bounds[row],
                        pa.ListArray.from_arrays((np.arange(len(at) + 1) * len(around)).astype(np.int32), block.hashes[near].view(np.int64).ravel()),
                    ],
                    ["token", "at", "near"],
                )
                hits = pa.ListArray.from_arrays(np.searchsorted(at, block.bounds).astype(np.int32), hits)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(block.first_row, block.n_rows), block.counts.astype(np.int64), hits], ["id", "n_words", "hits"]
                )

    schema = f"id {kind}, n_words long, hits array<struct<token: long, at: long, near: array<long>>>"
    rows = saved(texts.mapInArrow(find, schema), "hits")
    places = rows.select("id", "n_words", F.inline("hits")).join(rarest, "token").withColumn("start", F.col("at") - F.col("place"))
    places = places.where("start >= 0 AND start + size(words) <= n_words")
    places = places.where(F.slice("near", F.lit(window) - F.col("place"), F.size("words")) == F.col("words"))
    spans = places.select("id", "item", "start", F.size("words").alias("length"))
    hit = spans.select("id", F.explode(F.sequence("start", F.expr("start + length - 1"))).alias("word")).distinct().groupBy("id").agg(F.count("*").alias("n_hit"))
    by_item = spans.select("id", "item").distinct().groupBy("id").agg(F.array_sort(F.collect_list("item")).alias("items"))
    found = hit.join(by_item, hit.id.eqNullSafe(by_item.id)).select(hit.id.alias("hit_id"), "n_hit", "items")
    out = rows.select("id", "n_words").join(found, F.col("id").eqNullSafe(F.col("hit_id")), "left")
    return out.select(
        F.col("id").alias(id_col),
        "n_words",
        F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
    )


def _tokens(block: Block, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Shingle hashes that differ between shingle sizes, and their first words."""
    hashes, first = shingles(block, size)
    return mix(hashes ^ np.uint64(size)), first


def _marked(block: Block, sizes: list[int], table: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each shingle size, the shingles whose bit is set, and their first words."""
    out = []
    for size in sizes:
        token, first = _tokens(block, size)
        place = token >> np.uint64(64 - FILTER_BITS)
        is_set = (table[(place >> np.uint64(3)).astype(np.int64)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 == 1
        out.append((token[is_set], first[is_set]))
    return out


def _bit_table(tokens: DataFrame):
    """Broadcast a table of ``2**FILTER_BITS`` bits with those of all tokens set."""
    place = F.shiftrightunsigned("token", 64 - FILTER_BITS)
    octets = tokens.groupBy(F.shiftright(place, 3).alias("octet")).agg(F.bit_or(F.expr(f"shiftleft(1, cast(shiftrightunsigned(token, {64 - FILTER_BITS}) & 7 as int))")).alias("bits"))
    found = octets.toArrow()
    table = np.zeros(1 << (FILTER_BITS - 3), np.uint8)
    table[found["octet"].to_numpy()] = found["bits"].to_numpy().astype(np.uint8)
    return tokens.sparkSession.sparkContext.broadcast(table)


def _windows(window: int, shingle: int):
    """Reader of item texts: each run of ``window`` words with the shingles in it."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            item, run, inner = [], [], []
            for block in words(batch.column(1), ALPHANUMERIC):
                tokens = {size: dict(zip(*reversed(_tokens(block, size)))) for size in range(1, shingle + 1)}
                for row in range(block.n_rows):
                    start, end = block.bounds[row], block.bounds[row + 1]
                    length = min(window, end - start)
                    size = min(length, shingle)
                    for first in range(start, end - length + 1) if length else ():
                        item.append(batch.column(0)[block.first_row + row].as_py())
                        run.append(block.hashes[first : first + length].view(np.int64))
                        inner.append(np.array([tokens[size][i] for i in range(first, first + length - size + 1)], np.uint64).view(np.int64))
            lists = pa.list_(pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(item, pa.string()), pa.array(run, lists), pa.array(inner, lists)], ["item", "words", "shingles"])

    return read


def document_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of each corpus document stands in the benchmark, with a digest of the items."""
    hits = benchmark_hits(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))
    return hits.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
