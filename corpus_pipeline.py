"""Clean a document corpus for training: five stages, each on what the one before kept.

Toxic documents go, passages stay only where they stand first, one document of
each group of near duplicates stays, documents with benchmark passages go, and
the rest is encoded to token ids.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termlens.llm.decontamination import benchmark_hits
from termlens.llm.line_duplicates import without_repeated_passages
from termlens.llm.near_duplicates import near_duplicate_groups
from termlens.llm.pieces import MODEL_FILE, load_vocabulary, piece_coder
from termlens.llm.toxicity import TOXIC, learn_from_labels, toxicity
from termlens.session import saved
from termlens.sources.tables import read_table


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents with a toxicity score below the threshold; null and empty texts are scored too."""
    model = learn_from_labels(docs, read_table(spark, sf_dir, "labels"))
    scored = toxicity(docs.select(F.struct(*docs.columns).alias("row"), "text"), model, "row")
    return scored.where(F.col("score") < TOXIC).select("row.*")


def without_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents with passages of 25 words or more left only in the first document that has them.

    A document that loses all its words goes, such as an exact copy; ``n_chars`` follows the text.
    """
    # All columns travel in one, so that none clashes with those that are added.
    cleaned = without_repeated_passages(docs.select(F.struct(*docs.columns).alias("doc"), "doc_id", "text"))
    is_cut = F.size("earlier_docs") > 0
    new = {"text": F.col("text"), "n_chars": F.when(is_cut, F.length("text").cast("long")).otherwise(F.col("doc.n_chars"))}
    left = cleaned.where(~is_cut | F.col("text").rlike(r"\S"))
    return left.select([new.get(c, F.col("doc")[c]).alias(c) for c in docs.columns])


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each near-duplicate group, one with the smallest id.

    Rows are judged one by one, also those that share an id: of equal texts one stays, and a text of
    its own stays whatever the others are. Texts without words and rows without an id are no duplicates.
    """
    row = F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", F.monotonically_increasing_id().alias("n")))
    numbered = saved(docs.select(F.struct(*docs.columns).alias("doc"), "text", row.alias("row")), "rows")
    dropped = near_duplicate_groups(numbered, "row").where("NOT kept").select("row")
    return numbered.join(dropped, "row", "left_anti").select("doc.*")


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that hold no passage of a benchmark item, whatever their ids."""
    digest = F.struct(F.xxhash64("text").alias("a"), F.xxhash64(F.lit(1), "text").alias("b"))
    texts = docs.select(F.struct(*docs.columns).alias("doc"), "text", digest.alias("digest"))
    hits = benchmark_hits(texts, read_table(spark, sf_dir, "benchmark"), "digest").where("n_hit > 0")
    return texts.join(hits.select("digest").distinct(), "digest", "left_anti").select("doc.*")


def as_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All columns of the documents with ``token_ids`` of the text, in place of a column of that name; a null text has null."""
    encode, _ = piece_coder(spark, load_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)))
    return docs.withColumn("token_ids", encode("text"))


STAGES = [
    ("toxicity", without_toxic),
    ("line_dedup", without_repeats),
    ("near_dedup", without_near_duplicates),
    ("decontamination", without_benchmark),
    ("tokens", as_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``; each result is written before the next stage reads it."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name)
    return docs
