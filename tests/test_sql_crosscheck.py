"""Each review and corpus query against its independently written DuckDB SQL."""

from __future__ import annotations

import os

import pytest

from termlens.plans import corpora, corpora_sql, reviews, reviews_sql

from helpers import duck_for, normalise

REVIEW_QUERIES = [
    "select_terms", "read_stopwords", "labelled_documents", "documents_with_text", "casefold_text",
    "split_tokens", "drop_short_tokens", "drop_stopwords", "tokenize", "document_terms", "corpus_summary",
    "term_category_counts", "term_doc_counts", "attach_marginals", "contingency_table", "drop_degenerate_pairs",
    "chi_square_scores", "merged_dictionary", "report_lines", "selected_term_direction", "select_terms_by_rating",
    "select_terms_by_helpfulness", "select_terms_by_product",
    "select_terms_in_summaries", "select_terms_deduplicated", "snapshot_count_drift", "category_vocabulary_sizes",
    "top_document_frequency_terms", "review_word_count", "category_doc_counts", "top_term_lists",
    "category_lines", "word_count",
]
# Queries whose result another query's SQL already states.
SAME_RESULT_AS = {
    "category_stats_io": "CATEGORY_DOC_COUNTS_SQL",
    "top_terms_per_category": "SELECT_TERMS_SQL",
    "write_report": "REPORT_LINES_SQL",
}
CORPUS_QUERIES = [
    "select_terms_by_language", "select_terms_by_source", "select_terms_by_role", "select_terms_by_quality",
    "select_terms_by_toxicity",
]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def duck(folder):
    return duck_for(folder)


@pytest.mark.parametrize("name", REVIEW_QUERIES)
def test_review_query_matches_sql(spark, folder, duck, name):
    got = normalise(getattr(reviews, name)(spark, folder).collect())
    expected = normalise(duck.execute(getattr(reviews_sql, name.upper() + "_SQL")).fetchall())
    assert got == expected


@pytest.mark.parametrize("name", sorted(SAME_RESULT_AS))
def test_review_query_matches_shared_sql(spark, folder, duck, name):
    got = normalise(getattr(reviews, name)(spark, folder).collect())
    expected = normalise(duck.execute(getattr(reviews_sql, SAME_RESULT_AS[name])).fetchall())
    assert got == expected


@pytest.mark.parametrize("name", CORPUS_QUERIES)
def test_corpus_query_matches_sql(spark, folder, duck, name):
    got = normalise(getattr(corpora, name)(spark, folder).collect())
    expected = normalise(duck.execute(getattr(corpora_sql, name.upper() + "_SQL")).fetchall())
    assert got == expected
