r"""Personal data in texts: strict formats, and loose ones that boosted trees accept.

Generators propose spans of four kinds. Spans of a strict format that pass
their check (digits, Luhn sum, address parts) always count. They also teach
gradient-boosted trees which other proposals to add: loosely written ones, and
strict ones that fail their check, such as a card number with a wrong digit. The
trees never see the check itself, only the words before a span and its format.
Each kind has its own trees; they learn it from its right spans against its
failed ones and the right spans of the other kinds. Their threshold is calibrated
on documents that the trees haven't seen. The trees are scored as a
column expression, so texts never leave the JVM and are never shuffled.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from functools import reduce
from multiprocessing.pool import ThreadPool
from operator import or_

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from termlens.session import saved
from termlens.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")
# Runs are taken from their start and whole, so that long ones are read once.
_LOCAL = r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++"
STRICT = {
    "email": _LOCAL + r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    # A run of 12 digits may be a card number that lacks one; shorter ones are other numbers.
    "card": r"[0-9](?:[\x20-]?[0-9]){11,}+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
LOOSE = {
    "email": _LOCAL + r" ?(?:\(at\)|\[at\]) ?[A-Za-z0-9-]++(?:(?:\.| ?(?:\(dot\)|\[dot\]) ?)[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]{1,3}(?: ?(?:\[\.\]|\(\.\)|\[dot\]|\(dot\)) ?[0-9]{1,3}){3}(?![0-9])",
    "phone": r"(?<![0-9+.(-])(?<!\+[0-9]{1,3}[ .-])\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![0-9])",
}
_PART = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
#: Every match of these patterns holds one of these; other texts need no search.
SIGNS = {
    STRICT["email"]: ("@",),
    STRICT["phone"]: ("+",),
    LOOSE["email"]: ("(at)", "[at]"),
    LOOSE["ip"]: ("[.]", "(.)", "[dot]", "(dot)"),
}
#: Words that announce a kind of personal data.
HINTS = {
    "email": "mail|write|contact",
    "ip": "host|server|address|login",
    "card": "card|visa|credit|paid",
    "phone": "phone|tel|call|mobile|fax",
}
#: Share of right spans that the threshold must reach on unseen documents.
PRECISION = 0.95


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _passes(kind: str, value: Column) -> Column:
    digits = _digits(value)
    if kind == "ip":
        return value.rlike(rf"^{_PART}(?:\.{_PART}){{3}}$")
    if kind == "card":
        return F.length(digits).between(13, 19) & F.call_function("luhn_check", digits)
    return F.length(digits).between(9, 15) if kind == "phone" else F.lit(True)


def _features(value: Column, before: Column) -> dict[str, Column]:
    return {
        **{f"says_{kind}": before.rlike(rf"(?i)(?:{words})[^\n]*$") for kind, words in HINTS.items()},
        "apart": before.rlike(r"(?:^|[\s(\":;,])$"),
        "letters": F.length(F.regexp_replace(value, "[^A-Za-z]", "")),
        "marks": F.length(F.regexp_replace(value, "[A-Za-z0-9]", "")),
        "groups": F.length(F.regexp_replace(F.regexp_replace(value, "[0-9]+", "0"), "[^0]", "")),
    }


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often lambdas in ``use`` refer to it."""
    return F.transform(F.array(value), use)[0]


def _running_sums(sizes: Column) -> Column:
    """Sums of a long array up to each element.

    Adding to an array copies it, so the sums are made in blocks of about the
    square root of the array's size, and each block is shifted by the sum before it.
    """
    empty = F.array().cast("array<bigint>")

    def summed(values: Column) -> Column:
        first = F.struct(F.lit(0).cast("long").alias("sum"), empty.alias("sums"))
        return F.aggregate(values, first, lambda s, v: F.struct((s["sum"] + v).alias("sum"), F.array_append(s["sums"], s["sum"] + v).alias("sums")))

    def in_blocks(sizes: Column, width: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(sizes), width)
        blocks = F.transform(starts, lambda start: summed(F.slice(sizes, start, width)))
        return _with(blocks, lambda b: _with(summed(b["sum"])["sums"], lambda ends: F.flatten(F.transform(b, lambda block, i: F.transform(block["sums"], lambda v: v + ends[i] - block["sum"])))))

    width = F.ceil(F.sqrt(F.size(sizes))).cast("int")
    return F.when(F.size(sizes) == 0, empty).otherwise(in_blocks(sizes, width))


def _proposals(text: Column, kind: str, pattern: str) -> Column:
    """All matches as ``(span, passes, features)``; ``span`` is the start times 2**32 plus the end, in code points."""
    parts = F.arrays_zip(F.split(text, pattern).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("value"))

    def described(part: Column, end: Column) -> Column:
        gap, value = part["gap"], part["value"]
        features = F.struct(*(c.cast("int").alias(name) for name, c in _features(value, F.right(gap, F.lit(24))).items()))
        return F.struct(((end - F.length(value)) * (1 << 32) + end).alias("span"), _passes(kind, value).alias("passes"), features.alias("f"))

    def placed(parts: Column) -> Column:
        sizes = F.transform(parts, lambda p: (F.length(p["gap"]) + F.length(p["value"])).cast("long"))
        ends = _with(sizes, _running_sums)
        return _with(ends, lambda ends: F.transform(parts, lambda part, i: described(part, ends[i])))

    # Most texts hold no match, which one short search tells.
    has_sign = [text.contains(sign) for sign in SIGNS.get(pattern, ())]
    has_match = reduce(or_, has_sign) & text.rlike(pattern) if has_sign else text.rlike(pattern)
    names = ", ".join(f"{name}: int" for name in _features(text, text))
    none = F.array().cast(f"array<struct<span: bigint, passes: boolean, f: struct<{names}>>>")
    # The last part is the text after the last match.
    return F.when(has_match, _with(F.slice(parts, 1, F.size(parts) - 1), placed)).otherwise(none)


def learn_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> Callable[[str, Column], Column]:
    """Trees that tell from a proposal's kind and features whether it is personal data.

    They learn from all documents. Where these hold nothing but
    right spans of one kind, its proposals are accepted as they are; a kind without
    right spans, or without a threshold that is precise enough, is never accepted.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))

    def of_kind(kind: str) -> Column:
        return F.transform(_proposals(F.col("text"), kind, STRICT[kind]), lambda p: F.struct(F.lit(kind).alias("kind"), p.alias("p")))

    # The outer form, as Spark would repeat the whole search in a filter for the other.
    found = texts.select("id", F.explode_outer(F.concat(*map(of_kind, KINDS))).alias("k")).where("k IS NOT NULL").select("id", "k.*")
    rows = found.select((F.pmod(F.xxhash64("id"), F.lit(4)) == 0).alias("unseen"), "kind", "p.passes", "p.f.*")
    rows = saved(rows.groupBy(*rows.columns).agg(F.count("*").cast("double").alias("weight")), "proposals")

    def lessons(kind: str) -> DataFrame:
        own = F.col("kind") == kind
        return rows.where(own | F.col("passes")).withColumn("label", (own & F.col("passes")).cast("double")).drop("kind", "passes")

    with ThreadPool(len(KINDS)) as pool:
        accepts = dict(zip(KINDS, pool.map(lambda kind: _learn_kind(lessons(kind)), KINDS)))
    return lambda kind, features: accepts[kind](features)


def _learn_kind(rows: DataFrame) -> Callable[[Column], Column]:
    """The trees of one kind, with their threshold."""
    names = [c for c in rows.columns if c not in ("unseen", "label", "weight")]
    seen = rows.where("NOT unseen")
    labels = [r["label"] for r in seen.select("label").distinct().collect()]
    if not labels:
        return lambda features: F.lit(False)
    if len(labels) == 1:
        trees = [(1.0, [f"Predict: {2 * labels[0] - 1}"])]
    else:
        assembled = VectorAssembler(inputCols=names, outputCol="features").transform(seen)
        model = GBTClassifier(maxIter=8, maxDepth=4, weightCol="weight", seed=1).fit(assembled)
        trees = [(float(weight), body.splitlines()) for weight, body in re.findall(r"Tree \d+ \(weight ([^)]+)\):\n(.*?)(?=\n  Tree |\Z)", model.toDebugString, re.S)]

    def score(get: Callable[[str], Column]) -> Column:
        return sum((F.lit(weight) * _tree(iter(lines), names, get) for weight, lines in trees), F.lit(0.0))

    scores = rows.where("unseen").groupBy(F.round(score(F.col), 6).alias("score")).agg(F.sum("weight").alias("n"), F.sum(F.col("weight") * F.col("label")).alias("right"))
    ordered = scores.where("score > 0").orderBy(F.desc("score")).collect()
    threshold, n, right = None, 0.0, 0.0
    for row, below in zip(ordered, [*(r["score"] for r in ordered[1:]), 0.0]):
        n, right = n + row["n"], right + row["right"]
        if right >= PRECISION * n:
            threshold = (row["score"] + below) / 2
    return lambda features: F.lit(False) if threshold is None else score(lambda name: features[name]) >= threshold


def _tree(lines, names: list[str], get: Callable[[str], Column]) -> Column:
    """One printed decision tree as a column expression."""
    line = next(lines).strip()
    if line.startswith("Predict"):
        return F.lit(float(line.split(":")[1]))
    feature, limit = re.match(r"If \(feature (\d+) <= ([^)]+)\)", line).groups()
    low = _tree(lines, names, get)
    next(lines)
    return F.when(get(names[int(feature)]) <= float(limit), low).otherwise(_tree(lines, names, get))


def personal_data(docs: DataFrame, accept: Callable[[str, Column], Column], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Spans in every whole text: ``(id, <kind>, <kind>_all)`` for each kind, one row per input row.

    ``<kind>`` has the strict spans and ``<kind>_all`` also those that
    ``accept`` adds, each as an ordered array of ``(start, end)`` in code points,
    the end exclusive. Null and empty texts have none; ids may be null or repeated.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(
        F.col(id_col).alias("id"),
        *(_proposals(text, kind, STRICT[kind]).alias(kind) for kind in KINDS),
        *(_proposals(text, kind, pattern).alias(f"{kind}_loose") for kind, pattern in LOOSE.items()),
    )

    def spans(proposals: Column) -> Column:
        return F.transform(proposals, lambda p: p["span"])

    def ends(codes: Column) -> Column:
        return F.transform(codes, lambda c: F.struct(F.shiftright(c, 32).cast("int").alias("start"), (c % (1 << 32)).cast("int").alias("end")))

    columns = []
    for kind in KINDS:
        strict = spans(F.filter(kind, lambda p: p["passes"]))
        others = F.filter(kind, lambda p: ~p["passes"])
        if kind in LOOSE:
            others = F.concat(others, f"{kind}_loose")
        added = spans(F.filter(others, lambda p: accept(kind, p["f"])))
        columns += [ends(strict).alias(kind), ends(F.array_sort(F.array_union(strict, added))).alias(f"{kind}_all")]
    return rows.select(F.col("id").alias(id_col), *columns)


def _as_text(kind: str, spans: str) -> Column:
    return F.transform(spans, lambda s: F.concat_ws(":", F.lit(kind), s["start"], s["end"]))


def document_personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Personal data in every corpus document: counts and a digest of strict spans, and all spans."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    found = personal_data(docs, learn_spans(docs))

    def listed(suffix: str) -> Column:
        return F.array_join(F.concat(*(_as_text(kind, kind + suffix) for kind in KINDS)), ",")

    counts = [F.size(kind).cast("long").alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(listed(""), 256).alias("base_sha256"), listed("_all").alias("spans"))
