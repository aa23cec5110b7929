"""A category classifier over the merged dictionary: naive Bayes from stored counts.

The model is a table with what each dictionary term says for each category. While
it is small, every task has it as a matrix and texts are judged where they are read,
without a shuffle. A larger one stays a table and is joined with the texts' terms, so
neither the dictionary nor the number of categories has to fit on the driver or
in a task. A term speaks for a category as far as it is more frequent there than
in all documents; counts of small categories are drawn towards the overall share.

Every term also knows its best rank in any category. A dictionary of fewer terms
per category is part of a larger one, so predictions for several sizes come from
one pass over the texts.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termlens.functions import text as tx
from termlens.operators.filters import present
from termlens.operators.scoring import chi_square_scores
from termlens.operators.selection import top_terms
from termlens.session import saved, spread
from termlens.sources.stopwords import Stopwords

#: Documents of average content that every category is filled up with.
SMOOTHING = 20.0
#: Most terms times categories of a model that tasks hold as a matrix (32 MB).
MAX_CELLS = 4_000_000
#: Gains are whole multiples of this, so that their sums are exact in any order.
GRAIN = 2.0**-32
#: Cells of the matrix that are added up at once.
BLOCK_CELLS = 1 << 19


@dataclass(frozen=True)
class CategoryModel:
    """``terms (term, rank, _category, gain)``, with a null category once per term,
    ``categories (_category, prior, absent)`` and the commonest category."""

    terms: DataFrame
    categories: DataFrame
    commonest: str | None

    def dictionary(self) -> DataFrame:
        """Every dictionary term once, with its best ``rank``."""
        return self.terms.where("_category IS NULL").select("term", "rank")


def learn_categories(marginals: DataFrame, category_counts: DataFrame, top_n: int, smoothing: float = SMOOTHING) -> CategoryModel:
    """Learn from the marginals of observed pairs and ``(category, n_c)``; the dictionary has the ``top_n`` terms per category."""
    pairs = saved(marginals, "marginals")
    ranks = saved(top_terms(chi_square_scores(pairs), top_n).groupBy("term").agg(F.min("rank").alias("rank")), "dictionary")
    gain = F.rint(F.log(1 + F.col("n_tc") * F.col("n") / (F.lit(smoothing) * F.col("n_t"))) / GRAIN) * GRAIN
    told = pairs.join(ranks, "term").select("term", "rank", F.col("category").alias("_category"), gain.alias("gain"))
    terms = told.unionByName(ranks.select("term", "rank", F.lit(None).cast("string").alias("_category"), F.lit(0.0).alias("gain")))
    counts = saved(category_counts.select("category", "n_c"), "categories")
    first = counts.orderBy(F.col("n_c").desc(), "category").first()
    categories = counts.select(
        F.col("category").alias("_category"), F.log("n_c").alias("prior"), F.log(F.lit(smoothing) / (F.col("n_c") + smoothing)).alias("absent")
    )
    return CategoryModel(saved(terms, "model"), categories, first["category"] if first else None)


def predict_categories(
    model: CategoryModel, docs: DataFrame, stopwords, text: str = "reviewText", keep: Sequence[str] = (), sizes: Sequence[int] | None = None
) -> DataFrame:
    """``keep...`` and a prediction for every row of ``docs`` with text.

    The prediction is ``predicted_category`` and ``confidence``, its probability
    among the categories that share a dictionary term with the text. A text
    without such terms gets the commonest category and a null confidence. With
    ``sizes`` there is one ``predicted_<size>`` for each number of terms per
    category instead.
    """
    stop = Stopwords.of(stopwords)
    rows = spread(docs.where(present(text)).select(*keep, text))
    names = [str(size) for size in sizes] if sizes else ["category"]
    judge = _matrix_judge(model, sizes or [None]) if stop.frame is None else None
    if judge is not None:
        fields = ", ".join(f"predicted_{name}: string, confidence_{name}: double" for name in names)
        judged = F.arrow_udf(judge, f"struct<{fields}>")
        found = rows.select(*keep, judged(tx.distinct_terms(F.col(text), stop.inline)).alias("_found"))
        confidence = [] if sizes else [F.col("_found.confidence_category").alias("confidence")]
        return found.select(*keep, *(F.col(f"_found.predicted_{name}").alias(f"predicted_{name}") for name in names), *confidence)
    rows = rows.withColumn("_row", F.monotonically_increasing_id())
    terms = rows.select(*keep, "_row", F.explode_outer(tx.distinct_terms(F.col(text), stop.inline)).alias("term"))
    found = stop.remove_from(terms, "term").join(model.terms, "term", "left")
    limits = {str(size): F.col("rank") <= size for size in sizes} if sizes else {"category": F.col("rank").isNotNull()}
    sums = [F.sum(F.when(inside, F.col("gain"))).alias(f"_gain_{name}") for name, inside in limits.items()]
    sums += [F.count_if(inside).alias(f"_terms_{name}") for name, inside in limits.items()]
    told = found.groupBy("_row", *keep, "_category").agg(*sums).join(model.categories, "_category", "left")
    # The rows without a category count the text's dictionary terms.
    lists = []
    for name in limits:
        speaks = F.col("_category").isNotNull() & (F.col(f"_terms_{name}") > 0)
        lists.append(F.max(F.when(F.col("_category").isNull(), F.col(f"_terms_{name}"))).alias(f"_terms_{name}"))
        lists.append(F.collect_list(F.when(speaks, F.struct("prior", "absent", F.col(f"_gain_{name}").alias("gain"), "_category"))).alias(f"_told_{name}"))
    scored = told.groupBy("_row", *keep).agg(*lists)
    for name in limits:
        n_terms = F.col(f"_terms_{name}")
        total = F.transform(f"_told_{name}", lambda c: F.struct((c["prior"] + n_terms * c["absent"] + c["gain"]).alias("score"), c["_category"].alias("name")))
        scored = scored.withColumn(f"_told_{name}", total).withColumn(f"_best_{name}", F.array_max(f"_told_{name}"))
    predicted = [F.coalesce(F.col(f"_best_{name}")["name"], F.lit(model.commonest)).alias(f"predicted_{name}") for name in limits]
    if sizes is None:
        odds = F.aggregate("_told_category", F.lit(0.0), lambda s, c: s + F.exp(c["score"] - F.col("_best_category")["score"]))
        predicted.append(F.when(F.size("_told_category") > 0, 1 / odds).alias("confidence"))
    return scored.select(*keep, *predicted)


def _matrix_judge(model: CategoryModel, sizes: Sequence[int | None]) -> Callable[[pa.Array], pa.Array] | None:
    """A function from lists of distinct terms to predictions with confidences, or None if the model is too large.

    There is a prediction for every dictionary size; None stands for the whole dictionary.
    """
    known = model.dictionary().limit(MAX_CELLS + 1).count()
    if known * model.categories.limit(MAX_CELLS + 1).count() > MAX_CELLS:
        return None
    # The last of equal scores wins, so that it is the last category in code-point order.
    categories = sorted(model.categories.collect(), key=lambda r: r["_category"])
    prior, absent = (np.array([r[name] for r in categories], float) for name in ("prior", "absent"))
    labels = pa.array([r["_category"] for r in categories], pa.string())
    told = model.terms.toArrow()
    dictionary = told.filter(pc.is_null(told["_category"]))
    terms, rank = dictionary["term"].combine_chunks(), dictionary["rank"].to_numpy()
    told = told.filter(pc.is_valid(told["_category"]))
    gains = np.zeros((len(terms), len(categories)))
    gains[pc.index_in(told["term"], terms).to_numpy(), pc.index_in(told["_category"], labels).to_numpy()] = told["gain"].to_numpy()
    shared = model.terms.sparkSession.sparkContext.broadcast((terms, rank, gains))
    commonest = model.commonest

    def judge(lists: pa.Array) -> pa.Array:
        terms, rank, _ = shared.value
        place = pc.fill_null(pc.index_in(lists.flatten(), terms), -1).to_numpy(zero_copy_only=False)
        text = np.repeat(np.arange(len(lists)), pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False))
        columns = []
        for size in sizes:
            inside = place >= 0
            if size is not None and len(rank):
                inside &= rank[place] <= size
            columns += best_of(text[inside], place[inside], len(lists))
        return pa.StructArray.from_arrays(columns, [f"{name}_{'category' if size is None else size}" for size in sizes for name in ("predicted", "confidence")])

    def best_of(text: np.ndarray, place: np.ndarray, n_texts: int) -> list[pa.Array]:
        gains = shared.value[2]
        best, confidence = np.full(n_texts, -1), np.full(n_texts, np.nan)
        starts = np.flatnonzero(np.diff(text, prepend=-1))
        ends = np.append(starts[1:], len(text))
        first = 0
        while first < len(starts):
            last = max(first + 1, int(np.searchsorted(ends, starts[first] + BLOCK_CELLS // gains.shape[1], "right")))
            begin, end = starts[first], ends[last - 1]
            sums = np.add.reduceat(gains[place[begin:end]], starts[first:last] - begin, axis=0)
            n_terms = (ends - starts)[first:last, None]
            scores = np.where(sums > 0, prior + n_terms * absent + sums, -np.inf)
            top = scores.shape[1] - 1 - np.argmax(scores[:, ::-1], axis=1)
            highest = scores[np.arange(len(top)), top]
            speaks = np.isfinite(highest)
            own = text[starts[first:last]][speaks]
            best[own] = top[speaks]
            confidence[own] = 1 / np.exp(scores[speaks] - highest[speaks, None]).sum(axis=1)
            first = last
        names = labels.take(pa.array(best, mask=best < 0))
        return [names if commonest is None else pc.fill_null(names, commonest), pa.array(confidence, mask=best < 0)]

    return judge
