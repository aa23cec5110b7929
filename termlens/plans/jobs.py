"""Whole jobs over files: NDJSON reviews, stopword files, saved counts, text files.

These are the command-line style entry points: paths in, files out. Each
returns a DataFrame of its result so that callers (and tests) can inspect it
without reading the written files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termlens.operators.counts import category_doc_counts
from termlens.operators.labels import repair_labels
from termlens.operators.report import report_lines, write_report
from termlens.operators.sampling import sample_groups
from termlens.operators.selection import DEFAULT_TOP_N, top_term_lists
from termlens.operators.terms import word_counts
from termlens.plans.selection import select_terms
from termlens.session import new_run_folder, saved, spread
from termlens.sources.counts import load_category_counts, save_category_counts
from termlens.sources.reviews import parse_review_lines, parse_typed_reviews, read_review_files, with_line_group
from termlens.sources.stopwords import Stopwords, stopword_file_lines
from termlens.sources.tables import read_table


def category_count_job(spark: SparkSession, reviews_path: str, counts_path: str) -> DataFrame:
    """Count labelled documents per category in NDJSON review files and save them.

    The counts are written to ``counts_path`` as JSON, one record per
    category, and the saved copy is returned.
    """
    records = read_review_files(spark, reviews_path)
    save_category_counts(category_doc_counts(records, "category"), counts_path)
    return load_category_counts(spark, counts_path)


def chi_square_selection_job(
    spark: SparkSession,
    reviews_path: str,
    stopwords_path: str,
    counts_path: str,
    top_n: int = DEFAULT_TOP_N,
) -> DataFrame:
    """Score NDJSON reviews against previously saved category counts.

    ``N`` is the sum of the saved counts and ``N_c`` the saved count of each
    category, not checked against the reviews; pairs of categories missing
    from the saved counts get no score. Returns one row per category with
    its ranked ``terms: array<struct<term, chi2>>``.
    """
    records = read_review_files(spark, reviews_path)
    stopwords = Stopwords.from_frame(stopword_file_lines(spark, stopwords_path))
    counts = load_category_counts(spark, counts_path)
    selected = select_terms(records, stopwords, "category", "text", top_n, category_counts=counts)
    return top_term_lists(selected)


def term_selection_report(
    spark: SparkSession,
    reviews_path: str,
    stopwords_path: str,
    counts_path: str,
    report_path: str,
    top_n: int = DEFAULT_TOP_N,
    selection_path: str | None = None,
) -> DataFrame:
    """The whole job: NDJSON reviews and a stopword file in, a text report out.

    Category counts are taken first and saved to ``counts_path``; scoring
    reads them back, as a separate scoring run would. The report (one line
    per category, then the merged dictionary) is written as one UTF-8 file
    below ``report_path`` and returned as ``(line_no, line)``. With
    ``selection_path`` the selected terms (a small table) are saved there
    first, so the report and the returned frame are built from the saved
    copy instead of scoring the corpus again.
    """
    records = read_review_files(spark, reviews_path)
    save_category_counts(category_doc_counts(records, "category"), counts_path)
    stopwords = Stopwords.from_frame(stopword_file_lines(spark, stopwords_path))
    counts = load_category_counts(spark, counts_path)
    selected = select_terms(records, stopwords, "category", "text", top_n, category_counts=counts)
    if selection_path is not None:
        selected.write.mode("overwrite").parquet(selection_path)
        selected = spark.read.parquet(selection_path)
    report = report_lines(selected)
    write_report(report, report_path)
    return report


def word_count_job(
    spark: SparkSession, text_path: str, stopwords_path: str | None = None, output_path: str | None = None
) -> DataFrame:
    """Count word occurrences over text files, read line by line.

    Words are the terms of the selection tokenizer. With ``output_path`` the
    counts are saved there as tab-separated ``word``/``count`` lines.
    """
    lines = spread(spark.read.text(text_path))
    stopwords = Stopwords.from_frame(stopword_file_lines(spark, stopwords_path)) if stopwords_path else ()
    counts = word_counts(lines, stopwords, "value")
    if output_path is None:
        return counts
    # Words never hold tabs, commas or quotes (all are delimiters), so the
    # saved lines read back unchanged; control characters at their ends stay
    # only where the CSV format doesn't trim them as white space.
    form = {"sep": "\t", "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
    counts.write.mode("overwrite").options(**form).csv(output_path)
    return spark.read.schema("word string, count bigint").options(**form).csv(output_path)


def parse_review_table(lines: DataFrame) -> DataFrame:
    """Parse a ``(shard, line_no, line)`` table of NDJSON lines into records."""
    return parse_review_lines(lines, "line", keep=("shard", "line_no"))


def read_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the ``review_lines`` table of a folder: ``shard, line_no, category, text``."""
    return parse_review_table(read_table(spark, folder, "review_lines"))


def load_reviews(lines: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """Load a ``(shard, line_no, line)`` table of NDJSON lines into typed reviews and a quarantine.

    Each line is parsed once and written once below ``path``, overwriting: accepted
    ones to ``status=accepted`` with all fields of a review, skipped ones to
    ``status=rejected`` unchanged, with the reason. Both parts appear together, so no
    line is ever in both or in neither. Returns both tables as read back.
    """
    parsed = parse_typed_reviews(lines, keep=("shard", "line_no"))
    parsed = parsed.withColumn("status", F.when(F.col("reason").isNull(), "accepted").otherwise("rejected"))
    parsed.write.mode("overwrite").partitionBy("status").parquet(path)
    stored = lines.sparkSession.read.schema(parsed.schema).parquet(path)
    reviews = stored.where("status = 'accepted'").drop("status", "rejected_line", "reason")
    return reviews, stored.where("status = 'rejected'").select("shard", "line_no", F.col("rejected_line").alias("line"), "reason")


def load_reviews_job(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Load the raw lines of ``review_lines`` into a typed review table; skipped lines are set aside with a reason.

    Without ``path`` a fresh folder below the session's shared folder is used.
    """
    return load_reviews(read_table(spark, folder, "review_lines"), path or new_run_folder(spark, "reviews"))[0]


def draw_devset(lines: DataFrame, path: str, share: float = 0.01, seed: int = 42) -> DataFrame:
    """Draw a ``share`` of each category's raw lines, rounded up, and write them unchanged as text files.

    ``lines`` has ``shard, line_no, line``. Records without a category are a group of
    their own, and so are the lines that the reader skips, so the small set keeps
    every category and the share of bad lines. The files below ``path``, which must
    not exist yet, can be read by all jobs over review files. Returns the drawn rows.
    """
    lines = lines.select("shard", "line_no", "line")
    grouped = with_line_group(lines).select(*lines.columns, F.struct("is_skipped", "category").alias("group"))
    drawn = saved(sample_groups(grouped, "group", lines.columns, share, seed).drop("group"), "devset")
    drawn.select("line").write.option("lineSep", "\n").text(path)
    return drawn


def draw_devset_job(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Draw a hundredth of each category's lines from ``review_lines``, to try a run before the full corpus.

    Without ``path`` a fresh folder below the session's shared folder is used.
    """
    return draw_devset(read_table(spark, folder, "review_lines"), path or new_run_folder(spark, "devset-lines"))


def repair_labels_job(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Unite the spellings of review categories, fill missing ones from the product's other reviews, and store the result.

    The table is written below ``path``, which must not exist yet, and returned as
    read back. Without ``path`` a fresh folder below the session's shared folder is used.
    """
    path = path or new_run_folder(spark, "repaired-reviews")
    repaired = repair_labels(read_table(spark, folder, "reviews"))
    repaired.write.parquet(path)
    return spark.read.schema(repaired.schema).parquet(path)
