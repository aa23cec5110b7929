"""Reference SQL (DuckDB) for the shared-corpus selections in ``termlens.plans.corpora``."""

from __future__ import annotations

from termlens.plans.reviews_sql import selection_sql

_SELECTED = "SELECT category, rank, term, chi2 FROM selected"

#: Selection by document language.
SELECT_TERMS_BY_LANGUAGE_SQL = selection_sql(_SELECTED, label="lang", text="text", source="documents",
                                     stop_list="multilingual")

#: Selection by document source.
SELECT_TERMS_BY_SOURCE_SQL = selection_sql(_SELECTED, label="source", text="text", source="documents",
                                   stop_list="multilingual")

#: Selection by speaker role.
SELECT_TERMS_BY_ROLE_SQL = selection_sql(_SELECTED, label="role", text="text", source="conversations",
                                 stop_list="multilingual")

#: Selection by quality judgement.
SELECT_TERMS_BY_QUALITY_SQL = selection_sql(
    _SELECTED, label="quality", text="text", stop_list="multilingual",
    source="(SELECT d.text, l.quality FROM documents d JOIN labels l ON d.doc_id = l.doc_id)",
)

#: Selection by toxicity judgement.
SELECT_TERMS_BY_TOXICITY_SQL = selection_sql(
    _SELECTED, label="toxic", text="text", stop_list="multilingual",
    source="(SELECT d.text, l.toxic FROM documents d JOIN labels l ON d.doc_id = l.doc_id)",
)
