"""The languages of a text as a mixture, found by expectation maximisation.

Each language has a distribution of letter pairs and triples, learned from labelled
texts. A text is a mixture of them: its proportions are those that make its own
letter groups likeliest. A further language is taken in only where it raises
the likelihood by more than its penalty.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from termlens.llm.words import mix, text_blocks
from termlens.sources.tables import read_table

BUCKETS = 1 << 15
STEPS = 12
UNKNOWN = "und"


@dataclass(frozen=True)
class LanguageModel:
    """Names, and the likelihood of every letter-group bucket (rows) in every language (columns)."""

    names: list[str]
    likelihood: np.ndarray


def _groups(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray]]:
    """Blocks of texts: first row, rows, and ``(row, bucket, count)`` of their letter groups."""
    fold = np.arange(256, dtype=np.uint64)
    fold[65:91] += np.uint64(32)
    fold[[i for i in range(128) if not chr(i).isalpha()]] = 32
    for first, data, offsets in text_blocks(column):
        folded = np.append(fold[data], np.full(2, 32, np.uint64))
        row = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
        pair = folded[:-2] << np.uint64(8) | folded[1:-1]
        triple = pair << np.uint64(8) | folded[2:] | np.uint64(1 << 24)
        keys = []
        for group, last in ((pair, folded[1:-1]), (triple, folded[2:])):
            told = (folded[:-2] != 32) | (last != 32)
            keys.append(row[told] * BUCKETS + (mix(group[told]) % np.uint64(BUCKETS)).astype(np.int64))
        key, count = np.unique(np.concatenate(keys), return_counts=True)
        yield first, len(offsets) - 1, key // BUCKETS, key % BUCKETS, count


def learn_languages(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Count the letter groups of all texts with a language.

    The driver holds one row of ``BUCKETS`` numbers per language. Rows with a
    null text or language teach nothing; without any others the model knows
    no language.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            names = batch.column(1).to_pylist()
            for first, n_rows, row, bucket, n in _groups(batch.column(0)):
                own = names[first : first + n_rows]
                for name in set(own):
                    is_own = np.array([x == name for x in own])[row]
                    totals[name] = totals.get(name, 0) + np.bincount(bucket[is_own], n[is_own], BUCKETS)
        for name, total in totals.items():
            seen = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(seen), pa.string()), seen, total[seen].astype(np.int64)], ["lang", "bucket", "n"])

    given = docs.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).where("text IS NOT NULL AND lang IS NOT NULL")
    counts = given.mapInArrow(count, "lang string, bucket long, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow()
    names = sorted(set(counts["lang"].to_pylist()))
    table = np.full((BUCKETS, len(names)), 0.5)
    table[counts["bucket"].to_numpy(), np.searchsorted(names, counts["lang"].to_pylist()) if names else []] += counts["n"].to_numpy()
    return LanguageModel(names, table / table.sum(axis=0))


def mixtures(model: LanguageModel, n_rows: int, row: np.ndarray, bucket: np.ndarray, count: np.ndarray) -> np.ndarray:
    """The proportion of every language in every text; each text has as many languages as pay their penalty.

    Nearly every text is in one language. A text is fitted further only while some
    mixture could still be likelier than its best one so far.
    """
    n_languages = len(model.names)
    size = np.maximum(np.bincount(row, count, n_rows), 1)
    # Letter groups overlap, so a language must pay for more than one free number.
    penalty = 3 * np.log(size + 1)
    logs = np.log(model.likelihood)
    alone = np.stack([np.bincount(row, count * logs[bucket, k], n_rows) for k in range(n_languages)], axis=1)
    best = np.eye(n_languages)[alone.argmax(axis=1)]
    best_value = alone.max(axis=1) - penalty

    # The texts that are still open: their numbers, proportions and letter groups.
    texts, shares = np.arange(n_rows), 0.9 * best + 0.1 / n_languages
    likelihood = model.likelihood[bucket]

    def close(is_open: np.ndarray) -> None:
        nonlocal texts, shares, row, count, likelihood
        inside = is_open[row]
        row, count, likelihood = (np.cumsum(is_open) - 1)[row[inside]], count[inside], likelihood[inside]
        texts, shares = texts[is_open], shares[is_open]

    def fit(shares: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """One step: better proportions, and the value and the largest slope of the given ones."""
        total = np.einsum("ij,ij->i", shares[row], likelihood)
        weight = count / total
        slope = np.stack([np.bincount(row, weight * part, len(texts)) for part in likelihood.T], axis=1)
        return shares * slope / size[texts][:, None], np.bincount(row, count * np.log(total), len(texts)), slope.max(axis=1)

    bound = np.full(n_rows, np.inf)
    for _ in range(STEPS):
        better, value, steepest = fit(shares)
        # No mixture is likelier than this: the logarithm is concave, and the steepest language bounds the rise.
        bound[texts] = value + size[texts] * np.log(np.maximum(steepest / size[texts], 1))
        shares = better
        close(bound[texts] - 2 * penalty[texts] > best_value[texts])
        if not len(texts):
            return best
    for n in range(2, n_languages + 1):
        close(bound[texts] - n * penalty[texts] > best_value[texts])
        if not len(texts):
            break
        start = np.zeros_like(shares)
        np.put_along_axis(start, np.argsort(-shares, axis=1, kind="stable")[:, :n], 1 / n, axis=1)
        for _ in range(STEPS):
            start, value, _ = fit(start)
        value = fit(start)[1] - n * penalty[texts]
        found = value > best_value[texts]
        best[texts[found]], best_value[texts[found]] = start[found], value[found]
    return best


def identify_languages(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, lang_pred, score, languages)`` for every row: the main language, its proportion and all that were found.

    Whole texts are read. Null texts and texts without a letter have the
    language ``und``, the score 0 and no list entries, and so have all texts if
    the model knows no language. Ids may be null or repeated.
    """
    kind = docs.schema[id_col].dataType.simpleString()

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, n_rows, row, bucket, count in _groups(batch.column(1)):
                known = batch.column(2).slice(first, n_rows).to_numpy(zero_copy_only=False).astype(bool)
                if model.names:
                    shares = mixtures(model, n_rows, row, bucket, count)
                else:
                    shares, known = np.zeros((n_rows, 1)), np.zeros(n_rows, bool)
                names = [model.names[i] if k else UNKNOWN for i, k in zip(shares.argmax(axis=1), known)]
                found = [[model.names[i] for i in np.argsort(-s, kind="stable") if s[i] > 0] if k else [] for s, k in zip(shares, known)]
                score = np.clip(np.where(known, shares.max(axis=1), 0.0), 0, 1)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, n_rows), pa.array(names, pa.string()), score, pa.array(found, pa.list_(pa.string()))],
                    ["id", "lang_pred", "score", "languages"],
                )

    has_letter = F.coalesce(F.col(text_col).rlike(r"\p{L}"), F.lit(False))
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), has_letter.alias("has_letter"))
    return rows.mapInArrow(predict, f"id {kind}, lang_pred string, score double, languages array<string>").withColumnRenamed("id", id_col)


def held_out() -> Column:
    """The fifth of the documents whose languages are kept for evaluation."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The languages of every corpus document, learned from the documents that aren't held out."""
    docs = read_table(spark, sf_dir, "documents")
    found = identify_languages(docs, learn_languages(docs.where(~held_out())))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "languages")
