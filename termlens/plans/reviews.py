"""Jobs over the typed review table (``reviews``) and the stopword lists.

Every function takes ``(spark, folder)``, where ``folder`` holds the tables as
``<name>.parquet``, and returns a lazy DataFrame. The label is the
``category`` column and the text ``reviewText`` unless stated otherwise; the
stopwords are the list named ``core`` of ``stopword_lists``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from termlens.functions import text as tx
from termlens.operators import approx, classifier, phrases, related, report, scoring, significance, terms, vectors
from termlens.operators import counts as cnt
from termlens.operators import filters as flt
from termlens.operators import selection as sel_ops
from termlens.operators.scoring import contingency_table as add_cells
from termlens.operators.selection import top_terms
from termlens.plans import classification
from termlens.plans.selection import chi_square_selection
from termlens.plans.selection import select_terms as select
from termlens.session import new_run_folder, spread
from termlens.session import saved as keep_scores
from termlens.sources import counts as saved
from termlens.sources.stopwords import Stopwords, list_words, stopword_list, stopword_sets
from termlens.sources.tables import read_table

LABEL = "category"
TEXT = "reviewText"
STOPWORD_LIST = "core"
TOP_N = 75


def reviews(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "reviews")


def core_stopwords(spark: SparkSession, folder: str, list_name: str = STOPWORD_LIST) -> Stopwords:
    return Stopwords.from_frame(list_words(read_table(spark, folder, "stopword_lists"), list_name))


def _selection(spark: SparkSession, folder: str):
    return chi_square_selection(reviews(spark, folder), core_stopwords(spark, folder), LABEL, TEXT, TOP_N)


# ---------------------------------------------------------------- sources and filters


def read_stopwords(spark: SparkSession, folder: str, list_name: str = STOPWORD_LIST) -> DataFrame:
    """The distinct words of one stopword list, exactly as stored."""
    return stopword_list(read_table(spark, folder, "stopword_lists"), list_name)


def labelled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Reviews with a category (null and '' excluded), repeated rows kept."""
    return flt.labelled_documents(reviews(spark, folder), LABEL).select(LABEL, TEXT)


def documents_with_text(spark: SparkSession, folder: str) -> DataFrame:
    """Labelled reviews whose text is not null and not ''."""
    return flt.documents_with_text(reviews(spark, folder), LABEL, TEXT).select(LABEL, TEXT)


# ---------------------------------------------------------------- tokenizer steps


def _distinct_texts(spark: SparkSession, folder: str) -> DataFrame:
    return reviews(spark, folder).select(TEXT).where(F.col(TEXT).isNotNull()).distinct()


def casefold_text(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct review text with its full Unicode case folding."""
    return _distinct_texts(spark, folder).select(TEXT, tx.casefold(F.col(TEXT)).alias("folded"))


def split_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct review text with its folded text cut at delimiter runs."""
    return _distinct_texts(spark, folder).select(TEXT, tx.split_tokens(tx.casefold(F.col(TEXT))).alias("tokens"))


def drop_short_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Split tokens of each distinct text without those of at most one code point."""
    pieces = tx.split_tokens(tx.casefold(F.col(TEXT)))
    return _distinct_texts(spark, folder).select(TEXT, tx.drop_short_tokens(pieces).alias("tokens"))


def drop_stopwords(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of each distinct text without short tokens and stopwords."""
    stop = core_stopwords(spark, folder)
    pieces = tx.drop_short_tokens(tx.split_tokens(tx.casefold(F.col(TEXT))))
    return stop.remove_from_lists(_distinct_texts(spark, folder).select(TEXT, tx.drop_stopwords(pieces, stop.inline).alias("tokens")), "tokens")


def tokenize(spark: SparkSession, folder: str) -> DataFrame:
    """The ordered term list of each distinct review text."""
    return terms.with_tokens(_distinct_texts(spark, folder), TEXT, core_stopwords(spark, folder))


# ---------------------------------------------------------------- counts and scores


def document_terms(spark: SparkSession, folder: str) -> DataFrame:
    """One (term, category) posting per distinct term of each labelled review with text."""
    return _selection(spark, folder).postings


def corpus_summary(spark: SparkSession, folder: str) -> DataFrame:
    """N and the number of categories of the labelled reviews."""
    return cnt.corpus_summary(cnt.category_doc_counts(reviews(spark, folder), LABEL))


def term_category_counts(spark: SparkSession, folder: str) -> DataFrame:
    """N_tc for every observed (term, category) pair."""
    return _selection(spark, folder).term_category


def term_doc_counts(spark: SparkSession, folder: str) -> DataFrame:
    """N_t for every term."""
    return cnt.term_doc_counts(_selection(spark, folder).term_category)


def attach_marginals(spark: SparkSession, folder: str) -> DataFrame:
    """Observed pairs with n_tc, n_t, n_c and n."""
    return _selection(spark, folder).marginals


def contingency_table(spark: SparkSession, folder: str) -> DataFrame:
    """The 2x2 one-versus-rest table of every observed pair."""
    return add_cells(_selection(spark, folder).marginals).select("term", "category", "a", "b", "c", "d")


def drop_degenerate_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Observed pairs whose chi-square denominator is not zero."""
    return flt.drop_degenerate_pairs(_selection(spark, folder).marginals)


def chi_square_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Chi-square score of every scorable pair."""
    return _selection(spark, folder).scores


def select_terms(spark: SparkSession, folder: str) -> DataFrame:
    """The 75 terms per category with the highest chi-square score, ranked."""
    return _selection(spark, folder).selected


def merged_dictionary(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct selected terms with their code-point position."""
    return sel_ops.merged_dictionary(_selection(spark, folder).selected)


def report_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Report lines: one per category with four-decimal scores, then the dictionary."""
    return report.report_lines(_selection(spark, folder).selected)


def _ranked_with_direction(marginals: DataFrame, top_n: int = TOP_N) -> DataFrame:
    """Top pairs per category with their 2x2 cells and whether the term is over-represented.

    The cells travel with the scores through the ranking, so no join back to
    the (large) pair table is needed.
    """
    scored = scoring.chi_square_scores(marginals, keep_marginals=True)
    ranked = top_terms(scored, top_n, keep=["n_tc", "n_t", "n_c", "n"])
    cells = add_cells(ranked)
    return cells.select("category", "rank", "term", "chi2", "a", "b", "c", "d", scoring.is_over_represented().alias("over_represented"))


def category_doc_counts(spark: SparkSession, folder: str) -> DataFrame:
    """N_c: labelled reviews per category, with or without text."""
    return cnt.category_doc_counts(reviews(spark, folder), LABEL)


def category_stats_io(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Save the category counts as JSON records and return the copy read back.

    This is how counts taken once are handed to later scoring runs. Without
    ``path`` a fresh folder below the session's shared folder is used.
    """
    path = path or new_run_folder(spark, "category-counts")
    saved.save_category_counts(category_doc_counts(spark, folder), path)
    return saved.load_category_counts(spark, path)


def top_terms_per_category(spark: SparkSession, folder: str) -> DataFrame:
    """Rank every scored pair within its category and keep the best 75."""
    return top_terms(_selection(spark, folder).scores, TOP_N)


def top_term_lists(spark: SparkSession, folder: str) -> DataFrame:
    """One row per category with its ranked ``terms: array<struct<term, chi2>>``."""
    return sel_ops.top_term_lists(_selection(spark, folder).selected)


def category_lines(spark: SparkSession, folder: str) -> DataFrame:
    """``(category, line)``: each category's report line with four-decimal scores."""
    return report.category_lines(_selection(spark, folder).selected)


def write_report(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Write the report as one UTF-8 text file and return its lines as read back.

    Lines are numbered in file order. Without ``path`` a fresh folder below
    the session's shared folder is used.
    """
    path = path or new_run_folder(spark, "report")
    report.write_report(report.report_lines(_selection(spark, folder).selected), path)
    # The report is one small file, read as one split in file order.
    lines = spark.read.option("lineSep", "\n").text(path).withColumn("_at", F.monotonically_increasing_id())
    return lines.select(F.row_number().over(Window.orderBy("_at")).alias("line_no"), F.col("value").alias("line"))


def selected_term_direction(spark: SparkSession, folder: str) -> DataFrame:
    """Selected terms with their 2x2 tables and whether they are over-represented."""
    return _ranked_with_direction(_selection(spark, folder).marginals)


# ---------------------------------------------------------------- variants of the selection


def rating_label(overall: str = "overall"):
    """Star rating as a label: shortest decimal text without a trailing '.0' (4.0 -> '4')."""
    return F.regexp_replace(F.col(overall).cast("string"), r"\.0$", "")


def select_terms_by_rating(spark: SparkSession, folder: str) -> DataFrame:
    """Chi-square selection with the star rating as the category; unrated rows count nowhere."""
    docs = reviews(spark, folder).select(rating_label().alias("rating"), F.col(TEXT))
    return select(docs, core_stopwords(spark, folder), "rating", TEXT, TOP_N)


def helpfulness_label(helpful: str = "helpful"):
    """``'helpful'`` when more than half of a review's votes call it helpful, else ``'not helpful'``.

    ``helpful`` holds ``[helpful votes, total votes]``. A review without votes
    (null or short list, or zero total votes) gets no label and so counts
    nowhere: nobody has judged it.
    """
    up, votes = F.get(F.col(helpful), 0), F.get(F.col(helpful), 1)
    judged = (votes > F.lit(0)) & up.isNotNull()
    return F.when(judged, F.when(up * F.lit(2) > votes, F.lit("helpful")).otherwise(F.lit("not helpful")))


def select_terms_by_helpfulness(spark: SparkSession, folder: str) -> DataFrame:
    """Terms that separate reviews voted helpful from those voted unhelpful.

    The label comes from the vote counts (:func:`helpfulness_label`). With two
    labels both get the same scores, so each row also says whether the term
    is over-represented in its label's reviews: the helpful label's
    over-represented terms are the words of helpful reviews.
    """
    docs = reviews(spark, folder).select(helpfulness_label().alias("helpfulness"), F.col(TEXT))
    sel = chi_square_selection(docs, core_stopwords(spark, folder), "helpfulness", TEXT, TOP_N)
    return _ranked_with_direction(sel.marginals).select("category", "rank", "term", "chi2", "over_represented")


def select_terms_by_product(spark: SparkSession, folder: str) -> DataFrame:
    """The 75 terms that best distinguish each product's reviews from all other reviews.

    The label is the product key, so there are as many categories as
    products and one product may hold a large share of the reviews. Product
    counts are broadcast only while they fit the size bound, and past
    :data:`~termlens.operators.scoring.WINDOW_MAX_CATEGORIES` products the
    term totals are joined rather than windowed, so a term found in most
    products never lands in a single window task.
    """
    docs = reviews(spark, folder).select(F.col("asin").alias("product"), F.col(TEXT))
    return select(docs, core_stopwords(spark, folder), "product", TEXT, TOP_N)


def select_terms_in_summaries(spark: SparkSession, folder: str) -> DataFrame:
    """Chi-square selection per category over the review titles (``summary``)."""
    return select(reviews(spark, folder), core_stopwords(spark, folder), LABEL, "summary", TOP_N)


def review_year(seconds: str = "unixReviewTime"):
    """UTC calendar year of a Unix-seconds column, independent of the session time zone."""
    return F.year(F.date_from_unix_date(F.floor(F.col(seconds) / 86400).cast("int")))


def select_terms_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Chi-square selection run as one independent corpus per review year."""
    docs = reviews(spark, folder).where(F.col("unixReviewTime").isNotNull())
    docs = docs.select(review_year().alias("year"), LABEL, TEXT)
    return select(docs, core_stopwords(spark, folder), LABEL, TEXT, TOP_N, by=["year"])


def select_terms_deduplicated(spark: SparkSession, folder: str) -> DataFrame:
    """Chi-square selection after removing rows repeated in every column."""
    return select(reviews(spark, folder).distinct(), core_stopwords(spark, folder), LABEL, TEXT, TOP_N)


def select_terms_per_stopword_list(spark: SparkSession, folder: str) -> DataFrame:
    """Chi-square selection once per stopword list, tokenizing the corpus only once.

    Stopwords only remove terms: they change neither N nor N_c nor the N_t of
    the remaining terms, so a pair's score is the same under every list. The
    corpus is therefore scored once without stopwords. Candidates are the best
    ``top_n`` pairs of each category whose terms are in no list, which no list
    can remove, and all pairs whose terms are in some list, which are few. Each
    list then filters and ranks the saved candidates.
    """
    lists = stopword_sets(read_table(spark, folder, "stopword_lists"))
    inline = {name: stop for name, stop in lists.items() if stop.frame is None}
    runs = []
    if inline:
        listed = F.col("term").isin(sorted({word for stop in inline.values() for word in stop.inline}))
        scores = keep_scores(chi_square_selection(reviews(spark, folder), (), LABEL, TEXT, TOP_N).scores, "scores")
        best = top_terms(scores.where(~listed), TOP_N).drop("rank")
        candidates = keep_scores(best.unionByName(scores.where(listed).select(best.columns)), "candidates")
        for name, stop in inline.items():
            kept = candidates.where(~F.col("term").isin(list(stop.inline))) if stop.inline else candidates
            ranked = top_terms(kept, TOP_N)
            runs.append(ranked.select(F.lit(name).alias("list_name"), "category", "rank", "term", "chi2"))
    for name, stop in lists.items():
        if stop.frame is not None:
            # A list too large to inline is applied by a join in its own full selection.
            ranked = select(reviews(spark, folder), stop, LABEL, TEXT, TOP_N)
            runs.append(ranked.select(F.lit(name).alias("list_name"), "category", "rank", "term", "chi2"))
    if not runs:
        return spark.createDataFrame([], "list_name string, category string, rank int, term string, chi2 double")
    out = runs[0]
    for r in runs[1:]:
        out = out.unionByName(r)
    return out


# ---------------------------------------------------------------- corpus analysis


def snapshot_count_drift(spark: SparkSession, folder: str, snapshot_id: int = 3) -> DataFrame:
    """Saved category counts next to the current corpus counts, and their difference."""
    supplied = (
        read_table(spark, folder, "count_snapshots")
        .where(F.col("snapshot_id") == F.lit(snapshot_id))
        .select("category", F.col("n_c").alias("supplied"))
    )
    observed = cnt.category_doc_counts(reviews(spark, folder), LABEL).select(
        "category", F.col("n_c").alias("observed")
    )
    joined = supplied.join(observed, "category", "full_outer")
    return joined.select(
        "category", "supplied", "observed", (F.col("observed") - F.col("supplied")).alias("difference")
    )


def category_vocabulary_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Per category: documents, with text, yielding terms, and distinct terms.

    One tokenizing pass: every document emits one summary row (term null)
    carrying its flags, plus one row per distinct term. A first aggregation
    by (category, term) removes repeated terms, a second folds each
    category; both are partially aggregated before their shuffles.
    """
    stop = core_stopwords(spark, folder)
    docs = spread(flt.labelled_documents(reviews(spark, folder), LABEL).select(LABEL, TEXT))
    term_set = F.when(flt.present(TEXT), tx.distinct_terms(F.col(TEXT), stop.inline)).otherwise(
        F.array().cast("array<string>")
    )
    # The term set is its own projection so that the tokenizer runs once per row.
    staged = docs.select(
        F.col(LABEL).alias("category"), flt.present(TEXT).cast("int").alias("has_text"), term_set.alias("terms")
    )
    staged = stop.remove_from_lists(staged, "terms")
    rows = staged.select(
        "category",
        "has_text",
        (F.size("terms") > 0).cast("int").alias("has_terms"),
        F.explode(F.concat(F.array(F.lit(None).cast("string")), F.col("terms"))).alias("term"),
    )
    per_term = rows.groupBy("category", "term").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("has_text").alias("with_text"), F.sum("has_terms").alias("with_terms")
    )
    is_doc = F.col("term").isNull()
    return per_term.groupBy("category").agg(
        F.sum(F.when(is_doc, F.col("rows"))).cast("bigint").alias("n_c"),
        F.sum(F.when(is_doc, F.col("with_text"))).cast("bigint").alias("with_text"),
        F.sum(F.when(is_doc, F.col("with_terms"))).cast("bigint").alias("with_terms"),
        F.count("term").cast("bigint").alias("distinct_terms"),
    )


def top_document_frequency_terms(spark: SparkSession, folder: str, k: int = 100) -> DataFrame:
    """The ``k`` terms in the most labelled reviews, with their share of N.

    The global top-k is taken per task first and merged (``TakeOrderedAndProject``).
    """
    sel = _selection(spark, folder)
    n = cnt.corpus_summary(sel.category_counts).first()["n"]
    top = cnt.term_doc_counts(sel.term_category).orderBy(F.col("n_t").desc(), F.col("term").asc()).limit(k)
    order = Window.orderBy(F.col("n_t").desc(), F.col("term").asc())
    return top.select(
        F.row_number().over(order).alias("rank"),
        "term",
        "n_t",
        (F.col("n_t") / F.lit(n if n else None).cast("double")).alias("share"),
    )


def word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences of every term over the lines of the plain text files (``text_lines``)."""
    lines = spread(read_table(spark, folder, "text_lines").select("line"))
    return terms.word_counts(lines, core_stopwords(spark, folder), "line")


def review_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences of every term over all review texts, whatever their category."""
    texts = spread(reviews(spark, folder).select(TEXT))
    return terms.word_counts(texts, core_stopwords(spark, folder), TEXT)


# ---------------------------------------------------------------- approximate counts and the classifier


def approx_category_vocabulary_size(spark: SparkSession, folder: str) -> DataFrame:
    """Per category: exact document count and a HyperLogLog estimate of its vocabulary size."""
    return approx.approx_vocabulary_sizes(reviews(spark, folder), core_stopwords(spark, folder), LABEL, TEXT)


def approx_frequent_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Terms in at least 1% of labelled reviews, with their document counts."""
    return approx.approx_frequent_terms(reviews(spark, folder), core_stopwords(spark, folder), LABEL, TEXT)


def approx_top_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Top 75 terms per category from a frequent-terms sketch of each category."""
    return approx.approx_select_terms(reviews(spark, folder), core_stopwords(spark, folder), LABEL, TEXT, TOP_N)


def category_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted category of every review with text, from its merged-dictionary terms.

    The dictionary is the union of the 75 selected terms per category; the model
    learns from the labelled reviews and is applied to all reviews with text,
    labelled or not.
    """
    stop = core_stopwords(spark, folder)
    known = _selection(spark, folder)
    model = classifier.learn_categories(known.marginals, known.category_counts, TOP_N)
    return classifier.predict_categories(model, reviews(spark, folder), stop, TEXT, ("reviewerID", "asin", "unixReviewTime", LABEL))


def category_classifier_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out recall and precision per category of the merged-dictionary classifier.

    A fifth of the reviews (by a hash of the whole row) is held out; the
    dictionary and the model come from the rest.
    """
    return classification.held_out_accuracy(reviews(spark, folder), core_stopwords(spark, folder), LABEL, TEXT, TOP_N)


def compare_dictionary_sizes(spark: SparkSession, folder: str, split_at: int = 1_388_534_400) -> DataFrame:
    """How well dictionaries of 10, 25, 75 and 200 terms per category, from reviews before 2014, classify later ones."""
    return classification.dictionary_size_comparison(reviews(spark, folder), core_stopwords(spark, folder), split_at)


# ---------------------------------------------------------------- significance, phrases and vectors


def significant_terms(spark: SparkSession, folder: str) -> DataFrame:
    """All terms significantly associated with a category, at a false discovery rate of 5 percent."""
    return significance.significant_terms(_selection(spark, folder).marginals)


def find_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """Neighbouring words of the review texts that occur together more often than chance."""
    return phrases.find_phrases(reviews(spark, folder), core_stopwords(spark, folder), TEXT)


def review_term_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct review text as weighted terms of the merged dictionary."""
    dictionary = vectors.dictionary_weights(_selection(spark, folder).marginals, TOP_N)
    return vectors.term_vectors(reviews(spark, folder), dictionary, core_stopwords(spark, folder), TEXT)


def related_terms(spark: SparkSession, folder: str) -> DataFrame:
    """For each term of the merged dictionary, the ten others most strongly tied to it by standing in the same reviews."""
    return related.related_terms(reviews(spark, folder), _selection(spark, folder).marginals, core_stopwords(spark, folder), TOP_N)


def selected_term_support(spark: SparkSession, folder: str) -> DataFrame:
    """How many products and reviewers each selected term rests on."""
    return related.term_support(reviews(spark, folder), select_terms(spark, folder), core_stopwords(spark, folder))


def find_mislabelled_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Reviews whose text speaks for another category than their label."""
    return classification.mislabelled_documents(reviews(spark, folder), core_stopwords(spark, folder), LABEL, TEXT, TOP_N)
