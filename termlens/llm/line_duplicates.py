"""Repeated passages deleted from later documents, wherever they stand in their lines.

A passage is a run of words, and it is known by the hashes of all its runs of the
shortest length that counts. Hashing every such run of a corpus would cost more
than its text, so two steps share the work:

1. Every run has a mark, the least hash of the few-word groups in it.
   Neighbouring runs mostly have the same mark, and equal runs always do.
2. Only runs whose mark stands in several documents are compared themselves.
   The first document that has a run keeps it, and all later ones lose its words.

No documents are compared in pairs: a passage in a million documents costs a
million rows, not a million squared. The order of passages doesn't matter.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termlens.llm.words import SPACED, Block, mix, shingles, words
from termlens.session import saved
from termlens.sources.tables import read_table

#: Words from which a common run is a passage. Notices, headings and
#: greetings are shorter and stay.
MIN_WORDS = 25
#: Words of the groups that marks are chosen from. Longer groups are rarely
#: equal by chance; shorter ones give fewer marks.
GROUP = 8


def without_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = MIN_WORDS) -> DataFrame:
    """All columns of ``docs`` with passages that an earlier document has deleted from the text.

    Earlier means a smaller id. A passage is a run of at least ``min_words``
    words that stands in both documents, whatever the white space between them
    and wherever lines begin; ASCII capitals count as small letters. Three
    columns are added: ``deleted_lines`` and ``cut_lines``, the positions of
    the lines that lost all or some of their words in the original text (from
    0), and ``earlier_docs``, the ids of the documents that have the passages,
    all in order and empty if nothing was deleted. A text that loses all its
    lines becomes empty. Null texts stay null, rows with a null id stay as they
    are, and rows that repeat an id are treated as one document. Columns of
    ``docs`` with the added names are replaced.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    docs = docs.drop(*({"deleted_lines", "cut_lines", "earlier_docs"} - {id_col, text_col}))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("id IS NOT NULL AND text IS NOT NULL")

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in words(batch.column(1), SPACED):
                _, marks, first = _runs(block, min_words)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(block.first_row, block.n_rows), _lists(block, first, marks)], ["id", "marks"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in words(batch.column(1), SPACED):
                runs, marks, first = _runs(block, min_words)
                common = _listed(block, first, marks, batch.column(2))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(block.first_row, block.n_rows), _lists(block, first[common], runs[common])], ["id", "runs"])

    marks = saved(texts.mapInArrow(mark, f"id {kind}, marks array<long>"), "marks").select("id", F.explode(F.array_distinct("marks")).alias("mark"))
    shared = marks.join(_in_several(marks, "mark"), "mark").groupBy("id").agg(F.collect_list("mark").alias("marks"))
    runs = saved(texts.join(shared, "id").select("id", "text", "marks").mapInArrow(compare, f"id {kind}, runs array<long>"), "runs")
    runs = runs.select("id", F.explode(F.array_distinct("runs")).alias("run"))
    repeated = runs.join(_in_several(runs, "run"), "run").where("first_id < id")
    repeated = repeated.groupBy(F.col("id").alias("gone_id")).agg(F.collect_list("run").alias("gone"), F.array_sort(F.collect_set("first_id")).alias("earlier_docs"))

    @F.arrow_udf("struct<text: string, deleted: array<int>, cut: array<int>>")
    def cut(text: pa.Array, gone: pa.Array) -> pa.Array:
        return _without_runs(text, gone, min_words)

    out = docs.join(saved(repeated, "repeated"), docs[id_col] == F.col("gone_id"), "left").withColumn("gone", cut(F.when(F.col("gone").isNotNull(), F.col(text_col)), "gone"))
    return out.withColumns(
        {
            text_col: F.coalesce("gone.text", text_col),
            "deleted_lines": F.coalesce("gone.deleted", F.array().cast("array<int>")),
            "cut_lines": F.coalesce("gone.cut", F.array().cast("array<int>")),
            "earlier_docs": F.coalesce("earlier_docs", F.array().cast(f"array<{kind}>")),
        }
    ).drop("gone_id", "gone")


def _in_several(rows: DataFrame, value: str) -> DataFrame:
    """The values that several ids have, with the first of them: ``(value, first_id)``."""
    ids = rows.groupBy(value).agg(F.min("id").alias("first_id"), F.max("id").alias("last_id"))
    return ids.where("first_id < last_id").select(value, "first_id")


def _runs(block: Block, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes and marks of each row's runs of ``size`` words, and each one's first word in the block."""
    runs, first = shingles(block, size)
    group = min(GROUP, size)
    hashes, at = shingles(block, group)
    least = np.full(len(block.hashes), np.iinfo(np.uint64).max)
    least[at] = hashes
    wide = 1
    while wide < size - group + 1:
        step = min(wide, size - group + 1 - wide)
        least = np.minimum(least[:-step], least[step:])
        wide += step
    return runs, least[first], first


def _lists(block: Block, first: np.ndarray, values: np.ndarray) -> pa.ListArray:
    """Each row's values, without those that equal the one before."""
    row = np.searchsorted(block.bounds, first, "right") - 1
    new = np.append(True, (values[1:] != values[:-1]) | (row[1:] != row[:-1]))[: len(values)]
    return pa.ListArray.from_arrays(np.searchsorted(row[new], np.arange(block.n_rows + 1)).astype(np.int32), values[new].view(np.int64))


def _listed(block: Block, first: np.ndarray, values: np.ndarray, lists: pa.ListArray) -> np.ndarray:
    """Whether each value stands in its own row's list."""
    lists = lists.slice(block.first_row, block.n_rows)
    of_row = mix(np.arange(1, block.n_rows + 1, dtype=np.uint64))
    wanted = lists.flatten().to_numpy().view(np.uint64) ^ np.repeat(of_row, lists.value_lengths().fill_null(0).to_numpy())
    return np.isin(values ^ of_row[np.searchsorted(block.bounds, first, "right") - 1], wanted)


def _without_runs(texts: pa.Array, gone: pa.Array, size: int) -> pa.Array:
    """The texts without the words of the runs in ``gone``, and the lines that lost all or some words; null without runs."""
    given = np.flatnonzero(gone.is_valid().to_numpy(zero_copy_only=False))
    texts, lists = texts.take(pa.array(given)), gone.take(pa.array(given))
    out: list[dict | None] = [None] * len(gone)
    for block in words(texts, SPACED):
        runs, _, first = _runs(block, size)
        first = first[_listed(block, first, runs, lists)]
        change = np.bincount(first, minlength=len(block.hashes) + 1) - np.bincount(first + size, minlength=len(block.hashes) + 1)
        is_gone = np.cumsum(change) > 0
        for row in range(block.n_rows):
            begin, end = block.offsets[row : row + 2]
            own = slice(*block.bounds[row : row + 2])
            parts = _cut(block.data[begin:end].tobytes(), (block.starts[own] - begin).tolist(), (block.ends[own] - begin).tolist(), is_gone[own].tolist())
            out[given[block.first_row + row]] = dict(zip(("text", "deleted", "cut"), parts))
    return pa.array(out, pa.struct([("text", pa.string()), ("deleted", pa.list_(pa.int32())), ("cut", pa.list_(pa.int32()))]))


def _cut(text: bytes, starts: list[int], ends: list[int], gone: list[bool]) -> tuple[bytes, list[int], list[int]]:
    """The text without the words that are gone, and the positions of the lines that lost all or some words.

    Lines that lose all words go with their line break. What is left of a line is joined by single spaces.
    """
    lines, deleted, cut = [], [], []
    begin = 0
    for number, line in enumerate(text.split(b"\n")):
        a, b = bisect_left(starts, begin), bisect_left(starts, begin + len(line))
        if True not in gone[a:b]:
            lines.append(line)
        elif False not in gone[a:b]:
            deleted.append(number)
        else:
            parts = []
            for k in range(a, b):
                if not gone[k]:
                    if k == a or gone[k - 1]:
                        parts.append([begin if k == a else starts[k], 0])
                    parts[-1][1] = begin + len(line) if k == b - 1 else ends[k]
            lines.append(b" ".join(text[i:j] for i, j in parts))
            cut.append(number)
        begin += len(line) + 1
    return b"\n".join(lines), deleted, cut


def documents_without_repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The document corpus with passages kept only where they stand first."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    return without_repeated_passages(docs)
