"""Stopword lists: one word per line, taken exactly as written."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termlens.session import saved

#: Most distinct stopwords kept as an in-expression hash set. Real lists hold
#: hundreds of words; a larger list is applied with a join instead.
MAX_INLINE_STOPWORDS = 5_000


def stopword_file_lines(spark: SparkSession, path: str) -> DataFrame:
    """The lines of a UTF-8 stopword file (or folder of files) as ``word`` rows, repeats kept."""
    return spark.read.text(path).select(F.col("value").alias("word"))


def read_stopword_file(spark: SparkSession, path: str) -> DataFrame:
    """Read a UTF-8 stopword file (or folder of files) into distinct ``word`` rows.

    Lines are kept exactly: no trimming, no case folding, duplicates once.
    """
    return stopword_file_lines(spark, path).distinct()


def list_words(lists: DataFrame, list_name: str = "core") -> DataFrame:
    """The non-null ``word`` rows of one named list of a ``(list_name, line_no, word)`` table, repeats kept."""
    return lists.where(F.col("list_name") == F.lit(list_name)).select("word").where(F.col("word").isNotNull())


def stopword_list(lists: DataFrame, list_name: str = "core") -> DataFrame:
    """The distinct words of one named list of a ``(list_name, line_no, word)`` table.

    Words are compared as stored: ``'the'``, ``'The'`` and ``' the'`` are three
    words, and the empty line is a word of its own (it can match no term).
    """
    return list_words(lists, list_name).distinct()


@dataclass(frozen=True)
class Stopwords:
    """A stopword set ready to apply while tokenizing.

    Small sets (every realistic list) are held as a Python tuple and compiled
    into the tokenizer expression as a hash-set lookup, which keeps filtering
    inside generated code. A set above ``MAX_INLINE_STOPWORDS`` stays a
    DataFrame and is applied by a join on the exploded terms.
    """

    words: tuple[str, ...] | None = None
    frame: DataFrame | None = None

    @property
    def inline(self) -> tuple[str, ...]:
        return self.words or ()

    @classmethod
    def of(cls, words) -> "Stopwords":
        """Build from a Python iterable, a ``word`` DataFrame, or an existing set."""
        if isinstance(words, Stopwords):
            return words
        if words is None:
            return cls(words=())
        if isinstance(words, DataFrame):
            return cls.from_frame(words)
        return cls(words=tuple(sorted({w for w in words if w is not None})))

    @classmethod
    def from_frame(cls, words: DataFrame, column: str = "word", max_inline: int | None = None) -> "Stopwords":
        """Load the non-null words of ``column``; repeats are allowed in the input.

        When the input holds at most ``max_inline`` rows (by default
        ``MAX_INLINE_STOPWORDS``) they are collected
        as they are (no shuffle) and de-duplicated here; otherwise the
        distinct words are counted first, and a set still above the bound
        stays a table.
        """
        max_inline = MAX_INLINE_STOPWORDS if max_inline is None else max_inline
        values = words.select(F.col(column).alias("word")).where(F.col("word").isNotNull())
        rows = values.limit(max_inline + 1).collect()
        if len(rows) <= max_inline:
            return cls(words=tuple(sorted({r["word"] for r in rows})))
        distinct = values.distinct()
        rows = distinct.limit(max_inline + 1).collect()
        if len(rows) <= max_inline:
            return cls(words=tuple(sorted(r["word"] for r in rows)))
        return cls(frame=distinct)

    def remove_from(self, terms: DataFrame, column: str = "term") -> DataFrame:
        """Drop rows whose ``column`` is a stopword when the set is held as a table."""
        if self.frame is None:
            return terms
        return terms.join(self.frame.withColumnRenamed("word", column), column, "left_anti")

    def remove_from_lists(self, docs: DataFrame, column: str) -> DataFrame:
        """Drop stopwords from the word lists in ``column`` when the set is held as a table.

        The lists are written once, so that the row numbers hold; only the
        stopwords found in each list are shuffled back to it.
        """
        if self.frame is None:
            return docs
        rows = saved(docs.withColumn("_row", F.monotonically_increasing_id()), "word-lists")
        words = rows.select("_row", F.explode(F.array_distinct(column)).alias("word"))
        found = words.join(self.frame, "word", "left_semi").groupBy("_row").agg(F.collect_list("word").alias("_found"))
        kept = F.filter(column, lambda word: ~F.array_contains("_found", word))
        joined = rows.join(found, "_row", "left")
        return joined.withColumn(column, F.when(F.col("_found").isNull(), F.col(column)).otherwise(kept)).drop("_row", "_found")


def stopword_sets(lists: DataFrame, max_inline: int = MAX_INLINE_STOPWORDS) -> dict[str, Stopwords]:
    """Every named list of a ``(list_name, line_no, word)`` table as a :class:`Stopwords`.

    The ``(list_name, word)`` rows of all lists are read in one job when
    they number at most ``max_inline`` in total, counting repeats only if
    the raw rows exceed the bound (a list whose lines are all null is still
    named, with no words); otherwise each list is loaded on its own and may
    stay a table.
    """
    pairs = lists.where(F.col("list_name").isNotNull()).select("list_name", "word")
    rows = pairs.limit(max_inline + 1).collect()
    if len(rows) > max_inline:
        pairs = pairs.distinct()
        rows = pairs.limit(max_inline + 1).collect()
    if len(rows) <= max_inline:
        words: dict[str, set[str]] = {}
        for r in rows:
            bucket = words.setdefault(r["list_name"], set())
            if r["word"] is not None:
                bucket.add(r["word"])
        return {name: Stopwords.of(words[name]) for name in sorted(words)}
    names = sorted(r["list_name"] for r in pairs.select("list_name").distinct().collect())
    return {name: Stopwords.from_frame(list_words(lists, name), max_inline=max_inline) for name in names}
