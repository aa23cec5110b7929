"""Counts and selections kept current over reviews arriving as a stream.

Reviews land as files in a folder; a Structured Streaming file source picks
them up in arrival order. Progress (which files are done) and aggregation
state live in the query's checkpoint folder, so a stopped query resumes
without losing or double counting rows. Results are written as tables and
read back once the stream has caught up (``availableNow`` trigger); a
long-running deployment would use a processing-time trigger instead.

* documents per category are a stateful streaming aggregation; every
  micro-batch rewrites the small result table from the state;
* documents per term and category are folded into a
  :class:`~termlens.plans.incremental.CountStore` keyed by batch id (a
  replayed batch is skipped), and the running term selection is scored from it;
* daily counts per review day use an event-time watermark: rows whose
  review day is older than the watermark are dropped as too late.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termlens.operators.counts import category_doc_counts
from termlens.plans.incremental import CountStore, rescore
from termlens.session import is_missing_path, new_run_folder
from termlens.sources.stopwords import Stopwords, list_words
from termlens.sources.tables import read_table

LABEL = "category"
TEXT = "reviewText"


def review_stream(spark: SparkSession, folder: str, file_glob: str = "*", max_files_per_trigger: int | None = None,
                  schema=None) -> DataFrame:
    """A streaming DataFrame over the Parquet review files of ``folder`` matching ``file_glob``."""
    if schema is None:
        schema = spark.read.option("pathGlobFilter", file_glob).parquet(folder).schema
    reader = spark.readStream.schema(schema).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def _run_until_caught_up(query_writer, checkpoint: str) -> None:
    query = query_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def _overwrite(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)

    return write


def running_category_counts(stream: DataFrame, label: str = LABEL) -> DataFrame:
    """Streaming ``(category, n_c)`` over labelled rows."""
    return category_doc_counts(stream, label)


def write_running_counts(counts: DataFrame, output: str, checkpoint: str) -> DataFrame:
    """Run a streaming aggregation until caught up, keeping its full result at ``output``."""
    spark = counts.sparkSession
    writer = counts.writeStream.outputMode("complete").foreachBatch(_overwrite(output))
    _run_until_caught_up(writer, checkpoint)
    return spark.read.parquet(output)


def maintain_counts(stream: DataFrame, stopwords, store: CountStore, checkpoint: str, label: str = LABEL,
                    text: str = TEXT, after: Callable[[], None] | None = None) -> None:
    """Fold every micro-batch's term and category counts into ``store``, then call ``after``.

    A micro-batch only writes the pairs that it has itself, keyed by its number, so
    one that is replayed after a stop is not counted twice.
    """
    stop = Stopwords.of(stopwords)

    def merge(batch: DataFrame, batch_id: int) -> None:
        keyed = batch.select(label, text).withColumn("batch_key", F.lit(str(batch_id)))
        store.merge(keyed, stop, [str(batch_id)], label, text)
        if after:
            after()

    _run_until_caught_up(stream.writeStream.foreachBatch(merge), checkpoint)


def maintain_selection(stream: DataFrame, stopwords, store: CountStore, output: str, checkpoint: str,
                       top_n: int = 75, label: str = LABEL, text: str = TEXT) -> DataFrame:
    """Fold every micro-batch into ``store`` and rewrite the top terms at ``output``."""
    maintain_counts(stream, stopwords, store, checkpoint, label, text, lambda: rescore(store, top_n).write.mode("overwrite").parquet(output))
    return stream.sparkSession.read.parquet(output)


def _utc_day(time):
    """UTC day of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_timestamp(time) / 86400).cast("int"))


def daily_counts_with_watermark(stream: DataFrame, output: str, checkpoint: str, delay: str = "7 days",
                                label: str = LABEL, day_seconds: str = "unixReviewTime") -> DataFrame:
    """Documents per review day and category; rows later than the watermark are dropped.

    The event time is the review day. The watermark trails the latest review
    day seen by ``delay``; a row whose day is already behind it when it
    arrives no longer changes any count. Each micro-batch's updated groups
    replace their old values in a small versioned table at ``output``.
    """
    spark = stream.sparkSession
    events = stream.where(F.col(label).isNotNull() & (F.col(label) != "") & F.col(day_seconds).isNotNull())
    events = events.select(F.timestamp_seconds(day_seconds).alias("review_ts"), F.col(label).alias("category"))
    counts = (
        events.withWatermark("review_ts", delay)
        .groupBy(F.window("review_ts", "1 day"), "category")
        .agg(F.count(F.lit(1)).alias("n_c"))
        .select(_utc_day(F.col("window.start")).alias("review_day"), "category", "n_c")
    )
    schema = "review_day date, category string, n_c bigint"

    def upsert(batch: DataFrame, batch_id: int) -> None:
        committed = _latest_version(spark, output)
        if committed is not None and committed >= batch_id:
            # A replay of a batch whose result was already committed: run it
            # through (so its aggregation state is committed) and write nothing.
            batch.write.format("noop").mode("overwrite").save()
            return
        current = _latest(spark, output, schema)
        # A group's count only grows, so its largest value is the latest. The batch is
        # used once: each use runs its aggregation again, on the same state files.
        merged = current.unionByName(batch).groupBy("review_day", "category").agg(F.max("n_c").alias("n_c"))
        merged.write.mode("overwrite").parquet(f"{output}/v{batch_id:09d}")
        spark.createDataFrame([(batch_id,)], "version long").write.mode("append").parquet(f"{output}/_commits")

    writer = counts.writeStream.outputMode("update").foreachBatch(upsert)
    _run_until_caught_up(writer, checkpoint)
    return _latest(spark, output, schema)


def _latest_version(spark: SparkSession, output: str) -> int | None:
    try:
        return spark.read.schema("version long").parquet(f"{output}/_commits").agg(F.max("version")).first()[0]
    except Exception as error:
        if is_missing_path(error):
            return None
        raise


def _latest(spark: SparkSession, output: str, schema: str) -> DataFrame:
    version = _latest_version(spark, output)
    if version is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{output}/v{version:09d}")


# ---------------------------------------------------------------- jobs over a table folder


def _core(spark: SparkSession, folder: str) -> Stopwords:
    return Stopwords.from_frame(list_words(read_table(spark, folder, "stopword_lists"), "core"))


def _reviews_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The review table as a stream, whether it is stored as one file or as a folder of files.

    The braces make the path a pattern: a stream takes a plain path for a folder.
    """
    schema = read_table(spark, folder, "reviews").schema
    return review_stream(spark, f"{folder.rstrip('/')}/{{reviews.parquet}}", schema=schema)


def streaming_category_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Documents per category over the review stream."""
    run = new_run_folder(spark, "stream-category-counts")
    counts = running_category_counts(_reviews_stream(spark, folder))
    return write_running_counts(counts, f"{run}/result", f"{run}/checkpoint")


def streaming_term_category_counts(spark: SparkSession, folder: str) -> DataFrame:
    """N_tc over the review stream."""
    run = new_run_folder(spark, "stream-term-category-counts")
    store = CountStore(spark, f"{run}/store")
    maintain_counts(_reviews_stream(spark, folder), _core(spark, folder), store, f"{run}/checkpoint")
    return store.term_category()


def streaming_term_selection(spark: SparkSession, folder: str) -> DataFrame:
    """Top 75 terms per category, updated after every micro-batch of the review stream."""
    run = new_run_folder(spark, "stream-term-selection")
    store = CountStore(spark, f"{run}/store")
    return maintain_selection(
        _reviews_stream(spark, folder), _core(spark, folder), store, f"{run}/result", f"{run}/checkpoint"
    )


def streaming_daily_counts_with_watermark(spark: SparkSession, folder: str) -> DataFrame:
    """Documents per review day and category over the stream, late rows dropped."""
    run = new_run_folder(spark, "stream-daily-counts")
    return daily_counts_with_watermark(_reviews_stream(spark, folder), f"{run}/result", f"{run}/checkpoint")
