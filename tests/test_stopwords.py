"""Stopword lists too long for an expression give the same rows as short ones."""

from __future__ import annotations

import pytest

from termlens.plans import reviews
from termlens.sources import stopwords

from helpers import normalise


@pytest.mark.parametrize("query", [reviews.tokenize, reviews.drop_stopwords, reviews.category_vocabulary_sizes, reviews.select_terms])
def test_length_of_the_list_does_not_matter(spark, data_root, monkeypatch, query):
    folder = f"{data_root}/sf0.001"
    inline = normalise(query(spark, folder).collect())
    monkeypatch.setattr(stopwords, "MAX_INLINE_STOPWORDS", 1)
    assert reviews.core_stopwords(spark, folder).frame is not None
    assert normalise(query(spark, folder).collect()) == inline
