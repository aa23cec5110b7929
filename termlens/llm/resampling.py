"""Draw the documents that are likest a target text collection.

Words, or runs of a few words, fall into buckets by their CRC-32. A bucket's gain
is the logarithm of how much likelier it is in the target than in the corpus, and
a document weighs as much as the gains of its features. Adding random Gumbel
numbers to the weights and taking the highest sums is the same as drawing
documents without replacement by importance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from termlens.llm.crc import crc32_spans
from termlens.llm.scan import numbered
from termlens.llm.words import ALPHANUMERIC, Block, ranges, words
from termlens.session import saved
from termlens.sources.tables import read_table

BUCKETS = 10_000
#: Percent of the documents with enough words that are drawn.
PERCENT = 10
MIN_WORDS = 20
SEED = "2024"

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def _features(block: Block, longest: int, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """The row and the bucket of every run of 1 to ``longest`` words, joined by single spaces."""
    lengths = block.ends - block.starts
    end = np.cumsum(lengths + 1) - 1
    start = end - lengths
    text = np.full(lengths.sum() + len(lengths), 32, np.uint8)
    text[ranges(start, lengths)] = _LOWER[block.data[ranges(block.starts, lengths)]]
    row, last = block.rows, np.repeat(block.bounds[1:], block.counts)
    rows, hashes = [], []
    for size in range(1, longest + 1):
        first = np.flatnonzero(np.arange(len(lengths)) + size <= last)
        rows.append(row[first])
        hashes.append(crc32_spans(text, start[first], end[first + size - 1]))
    return np.concatenate(rows), np.concatenate(hashes) % buckets


def bucket_counts(texts: DataFrame, text_col: str = "text", longest: int = 1, buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all texts fall into each bucket; every task sends one sum per bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for block in words(batch.column(0), ALPHANUMERIC):
                total += np.bincount(_features(block, longest, buckets)[1], minlength=buckets)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["bucket", "n"])

    found = texts.select(F.col(text_col)).mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(buckets, np.int64)
    counts[found["bucket"].to_numpy()] = found["n"].to_numpy()
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's smoothed share in the target and in the corpus, rounded down."""
    sizes = [counts.sum(dtype=float) + len(counts) for counts in (corpus, target)]
    return np.floor(1000 * np.log((target + 1.0) * sizes[0] / ((corpus + 1.0) * sizes[1]))).astype(np.int64)


def _gumbel(id_col: str, seed: str) -> Column:
    """Thousandths of a Gumbel number that depends only on the id and the seed."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.log(-F.log(uniform)))


def resample(
    docs: DataFrame,
    target: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    longest: int = 1,
    buckets: int = BUCKETS,
    min_words: int = MIN_WORDS,
    percent: int = PERCENT,
    seed: str = SEED,
) -> DataFrame:
    """``(id, n_features, weight, score, rank)`` for every document; ``rank`` is null where it isn't drawn.

    ``percent`` of the documents with at least ``min_words`` words are drawn,
    rounded down, by highest score and then smallest id. Words are runs of ASCII
    letters and digits and of characters beyond ASCII, in small ASCII letters;
    both tables have their texts in ``text_col``. Null and empty texts have no
    features, the weight 0 and no rank. Rows with a null id are scored as if it
    were empty, rows that repeat an id count one by one, and empty tables give
    even gains or no rows. Other columns are not read.
    """
    gains = bucket_gains(*(bucket_counts(texts, text_col, longest, buckets) for texts in (docs, target)))
    kind = docs.schema[id_col].dataType.simpleString()

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in words(batch.column(1), ALPHANUMERIC):
                row, bucket = _features(block, longest, buckets)
                weight = np.zeros(block.n_rows, np.int64)
                np.add.at(weight, row, gains[bucket])
                sums = [block.counts, np.bincount(row, minlength=block.n_rows), weight]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(block.first_row, block.n_rows), *map(pa.array, sums)], ["id", "n_words", "n_features", "weight"])

    weighed = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(weigh, f"id {kind}, n_words long, n_features long, weight long")
    scored = saved(weighed.withColumn("score", F.col("weight") + _gumbel("id", seed)), "scores")
    enough = scored.where(F.col("n_words") >= min_words)
    drawn = enough.count() * percent // 100
    # One group over all tasks: no task ranks the whole corpus.
    ranked = numbered(enough.select(F.lit(0).alias("all"), (-F.col("score")).alias("low"), "id", "n_features", "weight", "score"), ["all", "low", "id"])
    ranked = ranked.withColumn("rank", F.when(F.col("position") <= drawn, F.col("position")))
    rest = scored.where(F.col("n_words") < min_words).withColumn("rank", F.lit(None).cast("long"))
    columns = [F.col("id").alias(id_col), "n_features", "weight", "score", "rank"]
    return ranked.select(columns).unionByName(rest.select(columns))


def documents_like_benchmark(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A tenth of the corpus documents, drawn by how much their words are those of the benchmark items."""
    return resample(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))
