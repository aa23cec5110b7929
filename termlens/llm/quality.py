r"""Quality rules for texts: fixed limits, and outliers among texts of the same kind.

Every text is described by a few statistics: its length, word length, marks,
capitals and repetition. What is usual depends on the language and the source, so
each pair of these has its own centre and covariance. They are estimated from the
three quarters of its texts whose covariance matrix has the smallest determinant;
odd texts thus can't hide themselves by widening the estimate. Texts too far from
the centre, by Mahalanobis distance, are rejected.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from termlens.session import saved
from termlens.sources.tables import read_table

_SPACE = r"\x20\x09-\x0D"
_SYMBOLS = "#*$%&|<>"
#: Words of the windows that count as repeated where they occur again.
WINDOW = 8
MIN_WORDS = 20
#: Most percent of a text's words that may stand in repeated windows.
MAX_REPEATED = 30
#: Share of a group's texts that its centre and covariance describe.
CORE = 0.75
#: Least texts for estimates of their own; smaller groups share those of their language, or of all texts.
MIN_GROUP = 200
#: Standard deviations from which a distance is too large. Texts stray farther than a normal distribution.
LIMIT = 10.0
#: The statistics, each with the least standard deviation that it is given, so that
#: one that hardly varies doesn't reject the first text that differs.
STATISTICS = {"width": 0.05, "marks": 0.05, "capitals": 0.05, "lines": 0.2, "repeats": 0.2}


def _bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _repeated_words(words: Column) -> Column:
    """How many words stand in windows that the text has twice or more."""

    def covered(windows: Column) -> Column:
        ranked = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def again(r: Column) -> Column:
            def same(j: Column, x: Column) -> Column:
                return F.coalesce(F.get(r, j)["h"] == x["h"], F.lit(False))

            return F.sort_array(F.transform(F.filter(r, lambda x, j: same(j + 1, x) | same(F.when(j > 0, j - 1), x)), lambda x: x["i"]))

        def total(places: Column) -> Column:
            new = F.transform(places, lambda x, j: F.least(F.lit(WINDOW), F.coalesce(F.get(places, j + 1) - x, F.lit(WINDOW))))
            return F.aggregate(new, F.lit(0), lambda a, b: a + b)

        repeated = _bind(_bind(ranked, again), total)
        return F.when(F.size(F.array_distinct(windows)) < F.size(windows), repeated).otherwise(F.lit(0))

    def of_hashes(hashes: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(hashes) - (WINDOW - 1))
        windows = F.transform(starts, lambda i: F.xxhash64(F.slice(hashes, i, F.lit(WINDOW))))
        return F.when(F.size(hashes) > WINDOW, _bind(windows, covered)).otherwise(F.lit(0))

    return _bind(F.transform(words, lambda w: F.xxhash64(w)), of_hashes)


def text_statistics(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with whole-text counts in place of the text; a null text has none of anything.

    Words are runs without ASCII white space. ``n_dup_lines`` are the lines with
    a word that equal an earlier line, and ``n_repeat_words`` the words in
    repeated windows of eight words.
    """

    def size_of(characters: str) -> Column:
        return F.length(F.regexp_replace(text_col, f"[^{characters}]+", "")).cast("long")

    others = [c for c in docs.columns if c != text_col]
    texts = docs.withColumn(text_col, F.coalesce(text_col, F.lit("")))
    texts = texts.withColumn("words", F.filter(F.split(text_col, f"[{_SPACE}]+"), lambda w: w != ""))
    lines = F.filter(F.split(text_col, "\n"), lambda line: line.rlike(f"[^{_SPACE}]"))
    return texts.select(
        *others,
        F.size("words").cast("long").alias("n_words"),
        F.length(F.regexp_replace(text_col, f"[{_SPACE}]+", "")).cast("long").alias("word_chars"),
        size_of(_SYMBOLS).alias("n_symbols"),
        _bind(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        _repeated_words(F.col("words")).cast("long").alias("n_repeat_words"),
        size_of(r"!-/:-@\[-`{-~").alias("n_marks"),
        size_of(r"\p{Lu}").alias("n_capitals"),
        F.size(F.split(text_col, "\n")).cast("long").alias("n_lines"),
    )


def _vector() -> dict[str, Column]:
    """The statistics on scales where usual texts spread evenly: the logarithm of a size, angles of shares."""

    def share(part: str, whole: str) -> Column:
        return F.asin(F.sqrt(F.least(F.col(part) / F.greatest(whole, F.lit(1)), F.lit(1.0))))

    words = F.greatest("n_words", F.lit(1))
    return {
        "width": F.log((F.col("word_chars") + 1) / words),
        "marks": share("n_marks", "word_chars"),
        "capitals": share("n_capitals", "word_chars"),
        "lines": share("n_dup_lines", "n_lines"),
        "repeats": share("n_repeat_words", "n_words"),
    }


def _with_groups(rows: DataFrame, by: Sequence[str], least: int) -> DataFrame:
    """``rows`` with ``group``, the finest group of at least so many rows: all of ``by``, fewer of them, or none."""
    sizes = rows.groupBy(*by).count()
    levels = []
    for n in range(len(by), 0, -1):
        total = F.sum("count").over(Window.partitionBy(*by[:n]))
        levels.append(F.when(total >= least, F.to_json(F.struct(F.lit(n).alias("by"), *by[:n]))))
    groups = saved(sizes.select(*[F.col(c).alias(f"_{c}") for c in by], F.coalesce(*levels, F.lit("{}")).alias("group")), "groups")
    same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in by])
    return rows.join(groups, same).drop(*[f"_{c}" for c in by])


def _factor(estimates: DataFrame, floors: Sequence[float]) -> DataFrame:
    """The lower triangular factor ``f_i_j`` of each covariance ``s_i_j``, and ``log_size``, half the logarithm of its determinant."""
    for j in range(len(floors)):
        done = range(j)
        pivot = F.sqrt(F.greatest(F.col(f"s_{j}_{j}") - sum((F.col(f"f_{j}_{k}") ** 2 for k in done), F.lit(0.0)), F.lit(floors[j] ** 2)))
        estimates = estimates.withColumn(f"f_{j}_{j}", pivot)
        below = {f"f_{i}_{j}": (F.col(f"s_{i}_{j}") - sum((F.col(f"f_{i}_{k}") * F.col(f"f_{j}_{k}") for k in done), F.lit(0.0))) / F.col(f"f_{j}_{j}") for i in range(j + 1, len(floors))}
        estimates = estimates.withColumns(below) if below else estimates
    return estimates.withColumn("log_size", sum((F.log(f"f_{j}_{j}") for j in range(len(floors))), F.lit(0.0)))


def _distances(rows: DataFrame, estimates: DataFrame, names: Sequence[str]) -> DataFrame:
    """``rows`` with ``d2``, the squared Mahalanobis distance from the centre of their group."""
    found = rows.join(estimates, "group")
    for j, name in enumerate(names):
        off = F.col(name) - F.col(f"m_{j}") - sum((F.col(f"f_{j}_{k}") * F.col(f"z_{k}") for k in range(j)), F.lit(0.0))
        found = found.withColumn(f"z_{j}", off / F.col(f"f_{j}_{j}"))
    return found.withColumn("d2", sum((F.col(f"z_{j}") ** 2 for j in range(len(names))), F.lit(0.0))).select(*rows.columns, "d2")


def _chi_square(n: int, deviations: float) -> float:
    """The square of a distance that lies so many standard deviations above the median (Wilson and Hilferty)."""
    spread = 2 / (9 * n)
    return n * (1 - spread + deviations * spread**0.5) ** 3


def robust_distances(rows: DataFrame, statistics: dict[str, float], core: float = CORE) -> DataFrame:
    """``rows`` with ``distance``: how far each is from the centre of its ``group``, in standard deviations.

    ``statistics`` names the columns to compare, with their least standard deviations.
    Starts from medians and quartiles. Then each step estimates centre and
    covariance anew from the ``core`` share of rows that are nearest by the last
    ones. This never raises the determinant, and it ends when no group's falls any
    more. Squared distances are scaled so that their median is that of a normal
    distribution. All steps are grouped sums and quantile sketches, so a group
    may hold any share of the rows. The estimates have one row per group; they
    are written, so that Spark knows their size when it picks a join.
    """
    names, floors = list(statistics), list(statistics.values())
    quartiles = [F.percentile_approx(name, [0.25, 0.5, 0.75]).alias(f"q_{i}") for i, name in enumerate(names)]
    start = rows.groupBy("group").agg(*quartiles)
    spread = {f"s_{i}_{j}": ((F.col(f"q_{i}")[2] - F.col(f"q_{i}")[0]) / 1.349) ** 2 if i == j else F.lit(0.0) for i in range(len(names)) for j in range(i + 1)}
    estimates = saved(_factor(start.withColumns({f"m_{i}": F.col(f"q_{i}")[1] for i in range(len(names))} | spread), floors), "estimates")
    last = None
    while True:
        near = _distances(rows, estimates, names)
        cuts = saved(near.groupBy("group").agg(F.percentile_approx("d2", [0.5, core]).alias("cut")), "cuts")
        moments = [F.avg(name).alias(f"m_{i}") for i, name in enumerate(names)]
        moments += [F.covar_pop(names[i], names[j]).alias(f"s_{i}_{j}") for i in range(len(names)) for j in range(i + 1)]
        inside = near.join(cuts, "group").where(F.col("d2") <= F.col("cut")[1])
        better = saved(_factor(inside.groupBy("group").agg(*moments), floors), "estimates")
        total = better.agg(F.sum("log_size")).first()[0]
        if last is not None and (total is None or total > last - 0.01):
            break
        estimates, last = better, total if total is not None else 0.0
    scale = F.sqrt(F.greatest(F.col("cut")[0], F.lit(1e-9)) / _chi_square(len(names), 0))
    return near.join(cuts, "group").withColumn("distance", F.sqrt("d2") / scale).drop("cut", "d2")


def judge_quality(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", by: Sequence[str] = ("lang", "source"), limit: float = LIMIT, min_group: int = MIN_GROUP
) -> DataFrame:
    """Counts of every text, ``base_failed`` for fixed limits, ``distance`` from usual texts and ``kept``.

    A text fails the limits with fewer than 20 words or with more than 30 percent
    of them in repeated windows. It is kept if it doesn't and if its distance isn't
    beyond ``limit`` standard deviations. Texts that fail have no distance and
    take no part in the estimates. Null and empty texts fail; null values of
    ``by`` are a group like others; ids may be null or repeated, other columns are
    not read, and an empty table gives an empty result.
    """
    given = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), *[F.col(c).alias(f"by_{i}") for i, c in enumerate(by)])
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words"))
    counted = saved(text_statistics(given).withColumn("base_failed", failed).withColumns(_vector()), "statistics")
    columns = [F.col("id").alias(id_col), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    usual = _with_groups(counted.where("NOT base_failed"), [f"by_{i}" for i in range(len(by))], min_group)
    judged = robust_distances(usual, STATISTICS)
    far = F.col("distance") > _chi_square(len(STATISTICS), limit) ** 0.5
    judged = judged.select(*columns, (~far).alias("kept"), "distance")
    rest = counted.where("base_failed").select(*columns, F.lit(False).alias("kept"), F.lit(None).cast("double").alias("distance"))
    return judged.unionByName(rest)


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which corpus documents pass the quality rules of their language and source."""
    return judge_quality(read_table(spark, sf_dir, "documents"))
