"""Reference SQL (DuckDB dialect) for the review-table jobs, used to cross-check them.

Each constant computes what the function of the same name in
``termlens.plans.reviews`` returns, written independently as plain SQL over
the tables registered as views (``reviews``, ``stopword_lists``). Case
folding is spelled out with the same rule as the Spark expression
(``lower``, then the remaining foldings), and splitting uses the same
delimiter class, which RE2 reads like Java.
"""

from __future__ import annotations

from termlens.functions.text import DELIMITER_PATTERN_RE2, fold_tables


def _quote(s: str) -> str:
    return "'" + s.replace("'", "''") + "'"


def fold_sql(expr: str) -> str:
    """SQL for the full case folding of string expression ``expr``."""
    single_from, single_to, multi = fold_tables()
    # DuckDB lower-cases 'İ' to plain 'i'; full lower-casing gives 'i' + U+0307.
    out = f"lower(replace({expr}, 'İ', 'i̇'))"
    for src, dst in multi:
        out = f"replace({out}, {_quote(src)}, {_quote(dst)})"
    return f"translate({out}, {_quote(single_from)}, {_quote(single_to)})"


def split_sql(expr: str) -> str:
    """SQL list of the non-empty delimiter-separated pieces of ``expr``."""
    return f"list_filter(regexp_split_to_array({expr}, {_quote(DELIMITER_PATTERN_RE2)}), lambda p: p <> '')"


def _selection_ctes(label: str = "category", text: str = "reviewText", source: str = "reviews",
                    stop_list: str = "core") -> str:
    return f"""
docs AS (
  SELECT row_number() OVER () AS rid, CAST({label} AS VARCHAR) AS category, {text} AS body
  FROM {source}
  WHERE {label} IS NOT NULL AND CAST({label} AS VARCHAR) <> ''
),
stats AS (SELECT category, CAST(count(*) AS BIGINT) AS n_c FROM docs GROUP BY category),
total AS (SELECT CAST(coalesce(sum(n_c), 0) AS BIGINT) AS n FROM stats),
stop AS (SELECT DISTINCT word FROM stopword_lists WHERE list_name = {_quote(stop_list)}),
pieces AS (
  SELECT rid, category, unnest({split_sql(fold_sql('body'))}) AS term
  FROM docs WHERE body IS NOT NULL AND body <> ''
),
postings AS (
  SELECT DISTINCT rid, category, term FROM pieces
  WHERE length(term) > 1 AND term NOT IN (SELECT word FROM stop)
),
tc AS (SELECT term, category, CAST(count(*) AS BIGINT) AS n_tc FROM postings GROUP BY term, category),
marg AS (
  SELECT tc.term, tc.category, tc.n_tc,
         CAST(sum(tc.n_tc) OVER (PARTITION BY tc.term) AS BIGINT) AS n_t, s.n_c, t.n
  FROM tc JOIN stats s ON s.category = tc.category, total t
),
scored AS (
  SELECT category, term, n_tc, n_t, n_c, n,
         CAST(n AS DOUBLE) * (CAST(n * n_tc - n_t * n_c AS DOUBLE) * CAST(n * n_tc - n_t * n_c AS DOUBLE))
           / (CAST(n_t * (n - n_t) AS DOUBLE) * CAST(n_c * (n - n_c) AS DOUBLE)) AS chi2
  FROM marg WHERE n_t <> 0 AND n_t <> n AND n_c <> 0 AND n_c <> n
),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY category ORDER BY chi2 DESC, term DESC) AS INTEGER) AS rank
  FROM scored
),
selected AS (SELECT category, rank, term, chi2 FROM ranked WHERE rank <= 75)"""


def selection_sql(final: str, **kw) -> str:
    """The selection CTE chain (docs, stats, total, stop, pieces, postings, tc, marg,
    scored, ranked, selected) followed by ``final``; ``kw`` picks label, text,
    source and stopword list."""
    return "WITH" + _selection_ctes(**kw) + "\n" + final


#: Top 75 terms per category (flagship).
SELECT_TERMS_SQL = selection_sql("SELECT category, rank, term, chi2 FROM selected")

#: Observed term-category document counts.
TERM_CATEGORY_COUNTS_SQL = selection_sql("SELECT term, category, n_tc FROM tc")

#: Term document counts.
TERM_DOC_COUNTS_SQL = selection_sql("SELECT term, CAST(sum(n_tc) AS BIGINT) AS n_t FROM tc GROUP BY term")

#: Pairs with their marginals.
ATTACH_MARGINALS_SQL = selection_sql("SELECT term, category, n_tc, n_t, n_c, n FROM marg")

#: One-versus-rest tables.
CONTINGENCY_TABLE_SQL = selection_sql(
    "SELECT term, category, n_tc AS a, n_t - n_tc AS b, n_c - n_tc AS c, n - n_c - n_t + n_tc AS d FROM marg"
)

#: Pairs with nonzero denominator.
DROP_DEGENERATE_PAIRS_SQL = selection_sql(
    "SELECT term, category, n_tc, n_t, n_c, n FROM marg WHERE n_t <> 0 AND n_t <> n AND n_c <> 0 AND n_c <> n"
)

#: Chi-square scores.
CHI_SQUARE_SCORES_SQL = selection_sql("SELECT category, term, chi2 FROM scored")

#: Postings of distinct terms per document.
DOCUMENT_TERMS_SQL = selection_sql("SELECT term, category FROM postings")

#: Merged dictionary with code-point positions.
MERGED_DICTIONARY_SQL = selection_sql(
    "SELECT term, CAST(row_number() OVER (ORDER BY term) AS INTEGER) AS position "
    "FROM (SELECT DISTINCT term FROM selected)"
)

#: Corpus size and number of categories.
CORPUS_SUMMARY_SQL = selection_sql("SELECT n, CAST((SELECT count(*) FROM stats) AS BIGINT) AS n_categories FROM total")

#: Report lines: category lines then the dictionary line.
REPORT_LINES_SQL = selection_sql(
    """
SELECT CAST(row_number() OVER (ORDER BY section, category) AS INTEGER) AS line_no, line FROM (
  SELECT 0 AS section, category,
         category || ' ' || string_agg(term || ':' || printf('%.4f', chi2), ' ' ORDER BY rank) AS line
  FROM selected GROUP BY category
  UNION ALL
  SELECT 1 AS section, NULL AS category,
         coalesce((SELECT string_agg(term, ' ' ORDER BY term) FROM (SELECT DISTINCT term FROM selected)), '') AS line
)"""
)

#: Report lines of the categories alone.
CATEGORY_LINES_SQL = selection_sql(
    """
SELECT category, category || ' ' || string_agg(term || ':' || printf('%.4f', chi2), ' ' ORDER BY rank) AS line
FROM selected GROUP BY category"""
)

#: Ranked term lists per category.
TOP_TERM_LISTS_SQL = selection_sql(
    "SELECT category, list(row(term, chi2) ORDER BY rank) AS terms FROM selected GROUP BY category"
)

#: Selected terms with their cells and direction.
SELECTED_TERM_DIRECTION_SQL = selection_sql(
    """
SELECT category, rank, term, chi2, n_tc AS a, n_t - n_tc AS b, n_c - n_tc AS c, n - n_c - n_t + n_tc AS d,
       n_tc * (n - n_c - n_t + n_tc) > (n_t - n_tc) * (n_c - n_tc) AS over_represented
FROM ranked WHERE rank <= 75"""
)

#: Distinct stopwords of the core list.
READ_STOPWORDS_SQL = "SELECT DISTINCT word FROM stopword_lists WHERE list_name = 'core' AND word IS NOT NULL"

#: Labelled reviews.
LABELLED_DOCUMENTS_SQL = "SELECT category, reviewText FROM reviews WHERE category IS NOT NULL AND category <> ''"

#: Labelled reviews with text.
DOCUMENTS_WITH_TEXT_SQL = (
    "SELECT category, reviewText FROM reviews WHERE category IS NOT NULL AND category <> '' "
    "AND reviewText IS NOT NULL AND reviewText <> ''"
)

_TEXTS = "(SELECT DISTINCT reviewText FROM reviews WHERE reviewText IS NOT NULL)"

#: Folded distinct texts.
CASEFOLD_TEXT_SQL = f"SELECT reviewText, {fold_sql('reviewText')} AS folded FROM {_TEXTS}"

#: Split folded distinct texts.
SPLIT_TOKENS_SQL = f"SELECT reviewText, {split_sql(fold_sql('reviewText'))} AS tokens FROM {_TEXTS}"

#: Split texts without one-code-point pieces.
DROP_SHORT_TOKENS_SQL = (
    f"SELECT reviewText, list_filter({split_sql(fold_sql('reviewText'))}, lambda t: length(t) > 1) AS tokens FROM {_TEXTS}"
)

_STOP_LIST = "(SELECT list(DISTINCT word) FROM stopword_lists WHERE list_name = 'core' AND word IS NOT NULL)"

#: Terms of each distinct text (tokens without short pieces and stopwords).
TOKENIZE_SQL = (
    f"SELECT reviewText, list_filter({split_sql(fold_sql('reviewText'))}, "
    f"lambda t: length(t) > 1 AND NOT list_contains(s.words, t)) AS tokens "
    f"FROM {_TEXTS}, (SELECT {_STOP_LIST} AS words) s"
)

#: Same as TOKENIZE_SQL (stopword removal is the last tokenizer step).
DROP_STOPWORDS_SQL = TOKENIZE_SQL

#: Word counts over the lines of the text files.
WORD_COUNT_SQL = f"""
WITH stop AS (SELECT DISTINCT word FROM stopword_lists WHERE list_name = 'core'),
words AS (SELECT unnest({split_sql(fold_sql('line')) }) AS word FROM text_lines WHERE line IS NOT NULL)
SELECT word, CAST(count(*) AS BIGINT) AS count FROM words
WHERE length(word) > 1 AND word NOT IN (SELECT word FROM stop) GROUP BY word"""

#: Word counts over all review texts.
REVIEW_WORD_COUNT_SQL = f"""
WITH stop AS (SELECT DISTINCT word FROM stopword_lists WHERE list_name = 'core'),
words AS (SELECT unnest({split_sql(fold_sql('reviewText'))}) AS word FROM reviews WHERE reviewText IS NOT NULL)
SELECT word, CAST(count(*) AS BIGINT) AS count FROM words
WHERE length(word) > 1 AND word NOT IN (SELECT word FROM stop) GROUP BY word"""

#: Selection with the star rating as label.
SELECT_TERMS_BY_RATING_SQL = selection_sql(
    "SELECT category, rank, term, chi2 FROM selected",
    label="regexp_replace(CAST(overall AS VARCHAR), '\\.0$', '')",
)

#: Helpful against unhelpful reviews, by their votes, with each term's direction.
SELECT_TERMS_BY_HELPFULNESS_SQL = selection_sql(
    """
SELECT category, rank, term, chi2, n_tc * (n - n_c - n_t + n_tc) > (n_t - n_tc) * (n_c - n_tc) AS over_represented
FROM ranked WHERE rank <= 75""",
    label="CASE WHEN helpful[2] > 0 AND helpful[1] IS NOT NULL "
    "THEN CASE WHEN 2 * helpful[1] > helpful[2] THEN 'helpful' ELSE 'not helpful' END END",
)

#: Selection with the product as label.
SELECT_TERMS_BY_PRODUCT_SQL = selection_sql("SELECT category, rank, term, chi2 FROM selected", label="asin")

#: Selection over review titles.
SELECT_TERMS_IN_SUMMARIES_SQL = selection_sql("SELECT category, rank, term, chi2 FROM selected", text="summary")

#: Selection over distinct rows.
SELECT_TERMS_DEDUPLICATED_SQL = selection_sql(
    "SELECT category, rank, term, chi2 FROM selected", source="(SELECT DISTINCT * FROM reviews)"
)

#: Saved counts against current counts.
SNAPSHOT_COUNT_DRIFT_SQL = """
WITH s AS (SELECT category, n_c AS supplied FROM count_snapshots WHERE snapshot_id = 3),
o AS (SELECT category, CAST(count(*) AS BIGINT) AS observed FROM reviews
      WHERE category IS NOT NULL AND category <> '' GROUP BY category)
SELECT coalesce(s.category, o.category) AS category, supplied, observed, observed - supplied AS difference
FROM s FULL OUTER JOIN o ON s.category = o.category"""

#: Documents, documents with text, documents with terms and vocabulary per category.
CATEGORY_VOCABULARY_SIZES_SQL = selection_sql(
    """, per_doc AS (
  SELECT d.category, d.rid, (d.body IS NOT NULL AND d.body <> '') AS has_text,
         EXISTS (SELECT 1 FROM postings p WHERE p.rid = d.rid) AS has_terms
  FROM docs d
)
SELECT category, CAST(count(*) AS BIGINT) AS n_c, CAST(count(*) FILTER (WHERE has_text) AS BIGINT) AS with_text,
       CAST(count(*) FILTER (WHERE has_terms) AS BIGINT) AS with_terms,
       CAST(coalesce((SELECT count(DISTINCT term) FROM postings p WHERE p.category = per_doc.category), 0) AS BIGINT)
         AS distinct_terms
FROM per_doc GROUP BY category"""
)

#: The 100 terms in most labelled reviews.
TOP_DOCUMENT_FREQUENCY_TERMS_SQL = selection_sql(
    """, nt AS (SELECT term, CAST(sum(n_tc) AS BIGINT) AS n_t FROM tc GROUP BY term)
SELECT CAST(row_number() OVER (ORDER BY n_t DESC, term) AS INTEGER) AS rank, term, n_t,
       CAST(n_t AS DOUBLE) / (SELECT n FROM total) AS share
FROM nt ORDER BY n_t DESC, term LIMIT 100"""
)

#: Labelled documents per category.
CATEGORY_DOC_COUNTS_SQL = selection_sql("SELECT category, n_c FROM stats")

#: Observed pair counts with their category's document count.
TERM_CATEGORY_COUNTS_WITH_TOTALS_SQL = selection_sql(
    "SELECT tc.term, tc.category, tc.n_tc, s.n_c FROM tc JOIN stats s ON s.category = tc.category"
)

#: Terms in at least 0.75% of labelled reviews (exact below the sampling size).
APPROX_FREQUENT_TERMS_SQL = selection_sql(
    """, nt AS (SELECT term, sum(n_tc) AS n_t FROM tc GROUP BY term)
SELECT term, CAST(n_t AS DOUBLE) AS approx_n_t FROM nt WHERE n_t >= 0.01 * (SELECT n FROM total)"""
)
