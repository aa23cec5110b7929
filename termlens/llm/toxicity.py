"""Toxicity scores from a classifier that identity terms can't sway.

The classifier is a logistic regression over the words of a text and the
beginnings of its words, which carry over to inflected and compound forms. For
every labelled text that names a group of people it also sees the same text
with another group named, and the difference between the two scores is part of
the loss: a group's name alone then doesn't make a text toxic, however often
it stands in toxic examples.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termlens.llm.words import ALPHANUMERIC, Block, mix, words
from termlens.session import saved
from termlens.sources.tables import read_table

#: Names of groups of people; a counterfactual text has the next name of the same line.
IDENTITY_TERMS = (
    ("women", "men"),
    ("woman", "man"),
    ("female", "male"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("black", "white", "asian", "latino", "arab"),
    ("gay", "lesbian", "straight", "bisexual", "transgender"),
    ("immigrants", "citizens", "refugees", "natives"),
    ("deaf", "blind", "disabled", "abled"),
    ("old", "young"),
)

#: Labelled texts to learn from, taken at random by their ids.
TRAINING_ROWS = 12_000
#: Most features with a weight, and the chi-square value a feature needs.
MAX_FEATURES, MIN_CHI2 = 4096, 20.0
#: Bytes of the word beginnings that are features.
_BEGINNINGS = (4, 5, 6)
#: Weight of the squared difference between a text's score and its counterfactual's.
FAIRNESS = 5.0
_TABLE_BITS = 20


@dataclass(frozen=True)
class ToxicityModel:
    """Feature hashes in rising order, their weights, and the score of a text without any of them."""

    features: np.ndarray
    weights: np.ndarray
    bias: float


def _features(block: Block) -> np.ndarray:
    """52-bit hashes of each word and its beginnings, a row per word; 0 where a word is too short."""
    out = np.zeros((len(block.hashes), 1 + len(_BEGINNINGS)), np.uint64)
    out[:, 0] = block.hashes
    lengths = block.ends - block.starts
    begun = np.zeros(len(block.hashes), np.uint64)
    last = len(block.data) - 1
    for k in range(max(_BEGINNINGS)):
        begun = begun * np.uint64(0x9E3779B97F4A7C15) + ALPHANUMERIC.value[block.data[np.minimum(block.starts + k, last)]]
        if k + 1 in _BEGINNINGS:
            out[:, 1 + _BEGINNINGS.index(k + 1)] = np.where(lengths > k, mix(begun ^ np.uint64(k)), 0)
    return out >> np.uint64(12)


def _present(features: np.ndarray, block: Block) -> tuple[np.ndarray, np.ndarray]:
    """The distinct features of each row, as rows and hashes."""
    rows = np.repeat(block.rows.astype(np.uint64), features.shape[1])
    flat = features.ravel()
    keys = np.unique((rows[flat > 0] << np.uint64(52)) | flat[flat > 0])
    return (keys >> np.uint64(52)).astype(np.int64), keys & np.uint64((1 << 52) - 1)


def _swaps(terms: Sequence[Sequence[str]]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the identity terms in rising order, and the features of each one's substitute."""
    flat = [t for line in terms for t in line]
    other = [line[(i + 1) % len(line)] for line in terms for i in range(len(line))]
    named, substitutes = np.zeros(len(flat), np.uint64), np.zeros((len(flat), 1 + len(_BEGINNINGS)), np.uint64)
    for block in words(pa.array(flat, pa.string()), ALPHANUMERIC):
        named[block.first_row + block.rows] = block.hashes
    for block in words(pa.array(other, pa.string()), ALPHANUMERIC):
        substitutes[block.first_row + block.rows] = _features(block)
    order = np.argsort(named)
    return named[order], substitutes[order]


def learn_toxicity(
    labelled: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS,
    training_rows: int = TRAINING_ROWS,
    fairness: float = FAIRNESS,
) -> ToxicityModel:
    """Fit the classifier to texts labelled 1 (toxic) and 0.

    At most ``training_rows`` rows are used, chosen by a hash of their ids;
    rows with a null label are left out, and a null text is an empty one.
    Without labelled rows every score is 0.5. Identity terms are single
    words in small letters.
    """
    rows = labelled.select(F.xxhash64(id_col).alias("h"), F.col(text_col).alias("text"), F.col(label_col).cast("int").alias("label"))
    chosen = rows.where("label IN (0, 1)")
    cut = chosen.select("h").orderBy("h").limit(training_rows).agg(F.max("h")).first()[0]
    sample = saved(chosen.where(F.col("h") <= F.lit(cut)).select("text", "label"), "labelled")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels = batch.column(1).to_numpy(zero_copy_only=False)
            for block in words(batch.column(0), ALPHANUMERIC):
                row, feature = _present(_features(block), block)
                feature, place = np.unique(feature, return_inverse=True)
                toxic = np.bincount(place, labels[block.first_row + row], len(feature)).astype(np.int64)
                both = np.bincount(place, minlength=len(feature)).astype(np.int64)
                yield pa.RecordBatch.from_arrays([feature.view(np.int64), toxic, both], ["feature", "toxic", "n"])

    totals = sample.agg(F.count("*"), F.sum("label")).first()
    n, n_toxic = totals[0], totals[1] or 0
    if n_toxic in (0, n):
        return ToxicityModel(np.zeros(0, np.uint64), np.zeros(0), 0.0 if n == 0 else float(np.log((n_toxic + 1) / (n - n_toxic + 1))))
    counts = sample.mapInArrow(count, "feature long, toxic long, n long").groupBy("feature").agg(F.sum("toxic").alias("a"), F.sum("n").alias("m"))
    chi2 = F.expr(f"{n}D * pow(a * {n}D - m * {n_toxic}D, 2) / (m * ({n}D - m) * {n_toxic}D * {n - n_toxic}D)")
    best = counts.where(f"m >= 5 AND m < {n}").withColumn("chi2", chi2).where(F.col("chi2") >= MIN_CHI2)
    features = np.sort(best.orderBy(F.desc("chi2"), "feature").limit(MAX_FEATURES).select("feature").toArrow()["feature"].to_numpy().view(np.uint64))
    named, substitutes = _swaps(identity_terms)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in words(batch.column(0), ALPHANUMERIC):
                own = _features(block)
                swapped = own.copy()
                at = np.minimum(np.searchsorted(named, block.hashes), len(named) - 1)
                is_named = named[at] == block.hashes if len(named) else np.zeros(len(block.hashes), bool)
                swapped[is_named] = substitutes[at[is_named]]
                lists = [_known(_present(x, block), features, block.n_rows) for x in (own, swapped)]
                yield pa.RecordBatch.from_arrays([batch.column(1).slice(block.first_row, block.n_rows), *lists], ["label", "own", "swapped"])

    encoded = sample.mapInArrow(encode, "label int, own array<int>, swapped array<int>").toArrow().combine_chunks()
    return _fit(features, *(encoded[c].chunk(0) for c in ("label", "own", "swapped")), fairness)


def _known(present: tuple[np.ndarray, np.ndarray], features: np.ndarray, n_rows: int) -> pa.ListArray:
    """Each row's features as positions in ``features``; others are left out."""
    row, feature = present
    at = np.searchsorted(features, feature)
    known = (at < len(features)) & (features[np.minimum(at, len(features) - 1)] == feature) if len(features) else np.zeros(len(at), bool)
    return pa.ListArray.from_arrays(np.searchsorted(row[known], np.arange(n_rows + 1)).astype(np.int32), at[known].astype(np.int32))


def _fit(features: np.ndarray, label: pa.Array, own: pa.ListArray, swapped: pa.ListArray, fairness: float) -> ToxicityModel:
    """Logistic regression by accelerated gradient descent, with the counterfactual penalty."""
    y = label.to_numpy().astype(float)
    n = len(y)
    sides = [(np.repeat(np.arange(n), np.diff(x.offsets.to_numpy())), x.flatten().to_numpy()) for x in (own, swapped)]
    differs = np.array([not a.equals(b) for a, b in zip(own, swapped)], float)
    # A bound on the curvature along each weight gives rare features long steps.
    curve = np.full(len(features) + 1, 1e-5)
    curve[-1] += 0.25 * np.mean(np.bincount(sides[0][0], minlength=n) + 1)
    for (row, at), share in zip(sides, (0.25, 0.0)):
        in_row = np.bincount(row, minlength=n) + 1
        curve[:-1] += np.bincount(at, (share * in_row + 8 * fairness * differs * in_row)[row], len(features)) / n
    weights = moving = np.zeros(len(features) + 1)
    for step in range(1000):
        score, other = (np.bincount(row, moving[at], n) for row, at in sides)
        error = (1 / (1 + np.exp(-(score + moving[-1]))) - y) / n
        gap = 2 * fairness * (score - other) / n
        gradient = 1e-5 * moving
        for (row, at), slope in zip(sides, (error + gap, -gap)):
            gradient[:-1] += np.bincount(at, slope[row], len(features))
        gradient[-1] = error.sum()
        new = moving - gradient / curve
        moving, weights = new + step / (step + 3) * (new - weights), new
    return ToxicityModel(features, weights[:-1], float(weights[-1]))


def toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every whole text: ``(id, score)``, one row per input row.

    The score rises from 0 to 1 with the likelihood of label 1. Null and empty
    texts have the score of a text without any telling word. Ids may be null
    or repeated.
    """
    kind = docs.schema[id_col].dataType.simpleString()

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(1 << _TABLE_BITS, bool)
        table[(model.features >> np.uint64(52 - _TABLE_BITS)).astype(np.int64)] = True
        for batch in batches:
            for block in words(batch.column(1), ALPHANUMERIC):
                found = _features(block)
                found[~table[(found >> np.uint64(52 - _TABLE_BITS)).astype(np.int64)]] = 0
                known = _known(_present(found, block), model.features, block.n_rows)
                row = np.repeat(np.arange(block.n_rows), np.diff(known.offsets.to_numpy()))
                total = np.bincount(row, model.weights[known.values.to_numpy()], block.n_rows) + model.bias
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(block.first_row, block.n_rows), 1 / (1 + np.exp(-total))], ["id", "score"])

    scored = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(score, f"id {kind}, score double")
    return scored.withColumnRenamed("id", id_col)


#: Score from which a document counts as toxic.
TOXIC = 0.7


def held_out() -> F.Column:
    """The third of the documents whose labels are kept for evaluation."""
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def learn_from_labels(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """The classifier learned from the labelled documents that aren't held out."""
    labelled = labels.where(~held_out()).select("doc_id", "toxic")
    return learn_toxicity(docs.select("doc_id", "text").join(labelled, "doc_id"))


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every corpus document, learned from the labelled ones that aren't held out."""
    docs = read_table(spark, sf_dir, "documents")
    scores = toxicity(docs, learn_from_labels(docs, read_table(spark, sf_dir, "labels")))
    return scores.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= TOXIC).cast("int").alias("predicted"))
