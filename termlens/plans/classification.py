"""Evaluation of the dictionary-based category classifier on reviews it has not learned from.

Dictionaries of several sizes are compared by learning from earlier reviews and
predicting later ones. For the accuracy per category the labelled corpus is split by a hash of each whole row, so the split is
the same on every run and every recomputation (a lost task reproduces its
rows' sides exactly), and a re-delivered review always lands on the same
side as its copies: the test part never holds a copy of a training row.
The chi-square dictionary and the naive Bayes model are both learned from
the training part only; the test part is scored and compared with its
labels in one aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termlens.operators.classifier import learn_categories, predict_categories
from termlens.operators.filters import documents_with_text, labelled_documents
from termlens.operators.selection import DEFAULT_TOP_N
from termlens.operators.terms import with_tokens
from termlens.plans.selection import chi_square_selection
from termlens.session import saved, spread
from termlens.sources.stopwords import Stopwords

#: Hash buckets of the split; ``test_share`` is rounded to whole buckets.
SPLIT_BUCKETS = 1000


def held_out(docs: DataFrame, test_share: float = 0.2, seed: int = 42) -> Column:
    """True for the rows of the test part: a ``test_share`` of the hash buckets of whole rows."""
    if not 0.0 < test_share < 1.0:
        raise ValueError(f"test_share must lie strictly between 0 and 1, got {test_share!r}")
    bucket = F.pmod(F.xxhash64(F.lit(seed), *[F.col(c) for c in docs.columns]), F.lit(SPLIT_BUCKETS))
    return bucket < F.lit(round(test_share * SPLIT_BUCKETS))


def held_out_accuracy(
    docs: DataFrame,
    stopwords,
    label: str = "category",
    text: str = "reviewText",
    top_n: int = DEFAULT_TOP_N,
    test_share: float = 0.2,
    seed: int = 42,
) -> DataFrame:
    """Per category of the test part: how well the classifier trained on the rest finds it.

    Columns ``category, test_documents, correct, accuracy, predicted,
    precision``: labelled test documents with text, those predicted
    correctly, their share (the category's recall), test documents predicted
    as the category, and the share of those that are right. A category
    only predicted, never seen in the test part, has ``test_documents`` 0
    and a null accuracy.
    """
    stop = Stopwords.of(stopwords)
    flagged = docs.withColumn("_test", held_out(docs, test_share, seed))
    train = flagged.where(~F.col("_test")).drop("_test")
    known = chi_square_selection(train, stop, label, text, top_n)
    model = learn_categories(known.marginals, known.category_counts, top_n)
    test = documents_with_text(flagged.where("_test"), label, text)
    scored = predict_categories(model, test, stop, text, keep=(label,))
    actual = F.col(label).cast("string")
    hit = (F.col("predicted_category") == actual).cast("long")
    # Each test document counts once for its own category and once for the one predicted.
    votes = scored.select(
        F.explode(
            F.array(
                F.struct(actual.alias("category"), F.lit(1).cast("long").alias("actual"), hit.alias("hit"),
                         F.lit(0).cast("long").alias("predicted")),
                F.struct(F.col("predicted_category").alias("category"), F.lit(0).cast("long").alias("actual"),
                         F.lit(0).cast("long").alias("hit"), F.lit(1).cast("long").alias("predicted")),
            )
        ).alias("v")
    ).select("v.*")
    totals = votes.groupBy("category").agg(
        F.sum("actual").alias("test_documents"), F.sum("hit").alias("correct"), F.sum("predicted").alias("predicted")
    )
    return totals.select(
        "category",
        "test_documents",
        "correct",
        (F.col("correct") / F.when(F.col("test_documents") > 0, F.col("test_documents"))).alias("accuracy"),
        "predicted",
        (F.col("correct") / F.when(F.col("predicted") > 0, F.col("predicted"))).alias("precision"),
    )


def dictionary_size_comparison(
    docs: DataFrame,
    stopwords,
    split_at: int,
    sizes: Sequence[int] = (10, 25, 75, 200),
    label: str = "category",
    text: str = "reviewText",
    time: str = "unixReviewTime",
) -> DataFrame:
    """How well dictionaries with different numbers of terms per category classify later reviews.

    Dictionary and classifier come from the labelled reviews before ``split_at``
    (Unix seconds), and predict the labelled reviews with text from then on. The
    corpus is scored once for the largest size, which holds all smaller ones, and
    one pass over the later reviews predicts for all. Columns ``top_n,
    dictionary_terms, train_reviews, test_reviews, accuracy, baseline``, the last
    being the share of the commonest earlier category; both are null if there are no
    earlier or no later reviews.
    """
    stop = Stopwords.of(stopwords)
    earlier = labelled_documents(docs.where(F.col(time) < split_at), label)
    later = documents_with_text(docs.where(F.col(time) >= split_at), label, text)
    known = chi_square_selection(earlier, stop, label, text, max(sizes))
    model = learn_categories(known.marginals, known.category_counts, max(sizes))
    terms = model.dictionary().agg(*[F.count_if(F.col("rank") <= size).alias(str(size)) for size in sizes]).first()
    trained = known.category_counts.agg(F.coalesce(F.sum("n_c"), F.lit(0))).first()[0]
    own = F.col(label).cast("string")
    guessed = predict_categories(model, later, stop, text, keep=(label,), sizes=sizes)
    hits = [F.avg((F.col(f"predicted_{size}") == own).cast("double")).alias(f"accuracy_{size}") for size in sizes]
    tested = guessed.agg(F.count("*").alias("test_reviews"), F.avg((own == F.lit(model.commonest)).cast("double")).alias("baseline"), *hits)
    rows = [
        F.struct(
            F.lit(size).alias("top_n"),
            F.lit(terms[str(size)]).cast("long").alias("dictionary_terms"),
            F.lit(trained).cast("long").alias("train_reviews"),
            "test_reviews",
            F.col(f"accuracy_{size}").alias("accuracy"),
            "baseline",
        )
        for size in sizes
    ]
    return tested.select(F.inline(F.array(*rows)))


def mislabelled_documents(
    docs: DataFrame, stopwords, label: str = "category", text: str = "reviewText", top_n: int = DEFAULT_TOP_N, parts: int = 2
) -> DataFrame:
    """``label, text, suggested_category, score`` for texts that speak for another category than their label.

    The texts are dealt to ``parts`` by a hash, copies together. Dictionary and
    classifier for one part come from the labelled documents of the others, so no
    text has a say in its own suggestion. ``score`` is the suggestion's probability,
    and 0 for a text without dictionary terms, which gets the commonest category.
    A text's label has no part in it, so a text with several labels has the same
    suggestion in all; texts without terms are left out.
    """
    stop = Stopwords.of(stopwords)
    part = F.pmod(F.xxhash64(F.lit("part"), F.col(text)), F.lit(parts))
    labelled = labelled_documents(docs, label).select(label, text)
    found = with_tokens(spread(documents_with_text(labelled, label, text).distinct()), text, stop, "_terms")
    found = saved(found.where(F.size("_terms") > 0).select(label, text), "labelled-texts")
    suggestions = None
    for own in range(parts):
        known = chi_square_selection(labelled.where(part != own), stop, label, text, top_n)
        model = learn_categories(known.marginals, known.category_counts, top_n)
        judged = predict_categories(model, found.where(part == own), stop, text, keep=(label, text))
        suggestions = judged if suggestions is None else suggestions.unionByName(judged)
    others = suggestions.where(F.col("predicted_category") != F.col(label))
    return others.select(label, text, F.col("predicted_category").alias("suggested_category"), F.coalesce("confidence", F.lit(0.0)).alias("score"))
