"""Stored counts kept current by merging arriving reviews, and scoring from them.

The chi-square statistic needs only four kinds of counts, and all of them
add up over disjoint batches of documents: ``N_tc`` per pair, ``N_c`` per
category, and from those ``N_t`` and ``N``. So a corpus can be scored from
stored counts without reading any text again, new reviews are folded in by
adding their counts, and withdrawn ones are taken out by subtracting theirs.

:class:`CountStore` keeps two tables, ``term_category`` and ``category``, whose
rows belong to a batch (a review arrival day, or a micro-batch id). A merge
writes the new batches' rows into files of their own, without touching older
ones, and then appends one record to the commit log that makes both tables'
files visible together. A job stopped halfway leaves nothing visible, and a
rerun skips batches that are already merged. Counts are summed when read.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termlens.operators.counts import category_doc_counts, term_category_counts
from termlens.operators.scoring import attach_marginals, chi_square_scores
from termlens.operators.selection import DEFAULT_TOP_N, top_terms
from termlens.operators.terms import document_terms
from termlens.session import is_missing_path, new_run_folder, small_side, spread
from termlens.sources.stopwords import Stopwords
from termlens.sources.tables import read_table

_SCHEMAS = {
    "term_category": "batch_key string, term string, category string, n_tc bigint",
    "category": "batch_key string, category string, n_c bigint",
    "merged": "batch_key string",
    "withdrawn": "author string",
}
#: Merges whose files are read side by side; the next one joins them into one set.
MAX_PARTS = 50


def arrival_day(timestamp: str = "loaded_at"):
    """UTC calendar day of a timestamp column as ``yyyy-MM-dd`` text (time-zone independent)."""
    days = F.floor(F.unix_micros(F.col(timestamp)) / F.lit(86_400_000_000)).cast("int")
    return F.date_format(F.date_from_unix_date(days), "yyyy-MM-dd")


class CountStore:
    """Term-category and category counts of merged batches below one folder, for one writer at a time."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    # -- reading -------------------------------------------------------------

    def _state(self) -> tuple[int, list[str]]:
        """The latest version (0 for an empty store) and the parts that it consists of."""
        try:
            log = self.spark.read.schema("version int, parts array<string>").parquet(f"{self.path}/_commits")
            row = log.agg(F.max_by("parts", "version").alias("parts"), F.max("version").alias("version")).first()
        except Exception as error:
            # Only a store that was never committed has no commit log; any
            # other failure must not pass for an empty store.
            if is_missing_path(error):
                return 0, []
            raise
        return int(row["version"] or 0), list(row["parts"] or [])

    def version(self) -> int:
        """How many merges and withdrawals the store has seen."""
        return self._state()[0]

    def _rows(self, name: str, parts: Sequence[str]) -> DataFrame:
        if not parts:
            return self.spark.createDataFrame([], _SCHEMAS[name])
        return self.spark.read.schema(_SCHEMAS[name]).parquet(*[f"{self.path}/{part}/{name}" for part in parts])

    def counts(self) -> tuple[DataFrame, DataFrame]:
        """``(term, category, n_tc)`` and ``(category, n_c)``, both of one version; no count is zero."""
        _, parts = self._state()
        pairs = self._rows("term_category", parts).groupBy("term", "category").agg(F.sum("n_tc").alias("n_tc"))
        categories = self._rows("category", parts).groupBy("category").agg(F.sum("n_c").alias("n_c"))
        return pairs.where("n_tc != 0"), categories.where("n_c != 0")

    def term_category(self) -> DataFrame:
        return self.counts()[0]

    def categories(self) -> DataFrame:
        return self.counts()[1]

    def merged_keys(self) -> DataFrame:
        return self._rows("merged", self._state()[1])

    def withdrawn(self) -> DataFrame:
        """The authors whose reviews have been taken out."""
        return self._rows("withdrawn", self._state()[1])

    # -- writing -------------------------------------------------------------

    def _commit(self, added: dict[str, DataFrame]) -> int:
        """Write the rows of one more part, then make all its tables visible with one record."""
        version, parts = self._state()
        joined = len(parts) >= MAX_PARTS
        part = f"part-{uuid.uuid4().hex}"
        for name, schema in _SCHEMAS.items():
            rows = added.get(name, self.spark.createDataFrame([], schema))
            if joined:
                rows = rows.unionByName(self._rows(name, parts))
            rows.write.parquet(f"{self.path}/{part}/{name}")
        record = [(version + 1, [part] if joined else [*parts, part])]
        self.spark.createDataFrame(record, "version int, parts array<string>").write.mode("append").parquet(f"{self.path}/_commits")
        return version + 1

    def merge(self, docs: DataFrame, stopwords, keys: Sequence[str], label: str = "category",
              text: str = "reviewText", key_column: str = "batch_key", author: str | None = None) -> int:
        """Add the counts of ``docs`` rows whose ``key_column`` is in ``keys`` and not merged yet.

        Each key's counts are rows of their own. Reviews of withdrawn authors stay
        out; a store that has any needs the ``author`` column. Returns the new
        version, or the current one when nothing was new.
        """
        wanted = sorted(set(keys))
        # Only this merge's keys are looked up: the merged list grows with every batch.
        done = {r["batch_key"] for r in self.merged_keys().where(F.col("batch_key").isin(wanted)).collect()}
        todo = [k for k in wanted if k not in done]
        if not todo:
            return self.version()
        batch = docs.where(F.col(key_column).isin(todo))
        gone = self.withdrawn()
        if author is not None:
            batch = batch.join(gone, batch[author] == gone["author"], "left_anti")
        elif not gone.isEmpty():
            raise ValueError("reviews have been withdrawn from these counts: name the author column")
        merged = self.spark.createDataFrame([(k,) for k in todo], _SCHEMAS["merged"])
        return self._commit(_batch_counts(batch, stopwords, label, text, key_column) | {"merged": merged})

    def withdraw(self, docs: DataFrame, stopwords, author: str, name: str, label: str = "category",
                 text: str = "reviewText", key_column: str = "batch_key") -> int:
        """Take the reviews whose ``author`` column is ``name`` out of the counts.

        Only this author's rows of ``docs`` are read, and only those of merged
        batches are subtracted. The withdrawal is recorded together with the
        subtraction, so that a second one changes nothing, and later merges leave
        the author out. Returns the version afterwards.
        """
        if not self.withdrawn().where(F.col("author") == F.lit(name)).isEmpty():
            return self.version()
        own = docs.where(F.col(author) == F.lit(name))
        merged = self.merged_keys().select(F.col("batch_key").alias("_merged")).distinct()
        counts = _batch_counts(own.join(merged, own[key_column] == F.col("_merged"), "left_semi"), stopwords, label, text, key_column)
        less = {table: rows.withColumn(n, -F.col(n)) for (table, rows), n in zip(counts.items(), ("n_tc", "n_c"))}
        return self._commit(less | {"withdrawn": self.spark.createDataFrame([(name,)], _SCHEMAS["withdrawn"])})


def _batch_counts(docs: DataFrame, stopwords, label: str, text: str, key_column: str) -> dict[str, DataFrame]:
    """The two count tables' rows for the batches in ``docs``."""
    keyed = docs.withColumnRenamed(key_column, "batch_key")
    by = ["batch_key"]
    return {
        "term_category": term_category_counts(document_terms(spread(keyed), Stopwords.of(stopwords), label, text, by), by),
        "category": category_doc_counts(keyed, label, by),
    }


def merge_reviews_by_day(store: CountStore, reviews: DataFrame, stopwords, days_per_merge: int | None = None,
                         label: str = "category", text: str = "reviewText", author: str | None = None) -> int:
    """Merge reviews into ``store`` in arrival-day order, skipping days already merged.

    Every day (UTC calendar day of ``loaded_at``) has its own rows in the store.
    One Spark job counts ``days_per_merge`` consecutive days, by default all
    pending ones, and commits them together. Counts add up, so the result does
    not depend on how days are grouped.
    """
    dated = reviews.select(label, text, *([author] if author else []), arrival_day().alias("batch_key"))
    days = sorted(r["batch_key"] for r in dated.select("batch_key").distinct().collect() if r["batch_key"])
    step = days_per_merge or max(len(days), 1)
    version = store.version()
    for i in range(0, len(days), step):
        version = store.merge(dated, stopwords, days[i : i + step], label, text, author=author)
    return version


def withdraw_author(store: CountStore, reviews: DataFrame, stopwords, name: str, author: str = "reviewerID",
                    label: str = "category", text: str = "reviewText") -> int:
    """Take one author's reviews back out of counts that :func:`merge_reviews_by_day` has stored."""
    dated = reviews.select(label, text, author, arrival_day().alias("batch_key"))
    return store.withdraw(dated, stopwords, author, name, label, text)


def counts_with_category_totals(store: CountStore) -> DataFrame:
    """The stored pair counts with their category's stored ``n_c``, both of one version."""
    pairs, categories = store.counts()
    return pairs.join(small_side(categories)[0], "category", "inner").select("term", "category", "n_tc", "n_c")


def rescore(store: CountStore, top_n: int = DEFAULT_TOP_N) -> DataFrame:
    """Top terms per category from stored counts alone: ``category, rank, term, chi2``.

    Both tables are read at the same committed version, so a merge that
    commits meanwhile never mixes two versions into one scoring.
    """
    return top_terms(chi_square_scores(attach_marginals(*store.counts())), top_n)


def _review_store(spark: SparkSession, folder: str) -> CountStore:
    from termlens.plans.reviews import core_stopwords

    store = CountStore(spark, new_run_folder(spark, "review-counts"))
    merge_reviews_by_day(store, read_table(spark, folder, "reviews"), core_stopwords(spark, folder), author="reviewerID")
    return store


def incremental_count_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Merge all review days into a fresh store; return its pair counts with ``n_c``."""
    return counts_with_category_totals(_review_store(spark, folder))


def rescore_from_stored_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Build the stored counts from the reviews, then select the top 75 terms from them alone."""
    return rescore(_review_store(spark, folder), 75)


def withdraw_reviewer(spark: SparkSession, folder: str, reviewer: str | None = None) -> DataFrame:
    """Take one reviewer out of the stored counts; return the pair counts with ``n_c`` that are left.

    Without ``reviewer`` it is the one with the most rows, the first of several in code-point order.
    """
    from termlens.plans.reviews import core_stopwords

    reviews = read_table(spark, folder, "reviews")
    if reviewer is None:
        first = reviews.groupBy("reviewerID").count().orderBy(F.col("count").desc(), "reviewerID").first()
        reviewer = first["reviewerID"] if first else ""
    store = _review_store(spark, folder)
    withdraw_author(store, reviews, core_stopwords(spark, folder), reviewer)
    return counts_with_category_totals(store)
