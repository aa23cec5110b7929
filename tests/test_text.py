"""Tokenizer expressions against Python's own Unicode rules and hand-made cases."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from termlens.functions import text as tx

# Python's view of a delimiter run: white space, decimal digits and the symbols.
PY_DELIMITERS = re.compile("[\\s\\d" + re.escape(tx.DELIMITER_SYMBOLS) + "]+")


def _all_chars(step_filter=lambda cp: True):
    return [chr(cp) for cp in range(0x110000) if not 0xD800 <= cp < 0xE000 and step_filter(cp)]


def test_casefold_equals_python_for_every_code_point(spark):
    # Code points unassigned in Python's Unicode tables are left out: the JVM
    # may already know newer letters and lower-case them.
    import unicodedata

    chars = [c for c in _all_chars() if unicodedata.category(c) != "Cn"]
    chunks = ["".join(chars[i : i + 4096]) for i in range(0, len(chars), 4096)]
    df = spark.createDataFrame([(i, c) for i, c in enumerate(chunks)], "i int, s string")
    got = dict(df.select("i", tx.casefold(F.col("s")).alias("f")).collect())
    for i, chunk in enumerate(chunks):
        assert got[i] == chunk.casefold(), f"chunk {i}"


def test_casefold_context_and_multi_character_cases(spark):
    cases = ["Straße", "ΟΔΟΣ ΣΟΦΟΣ", "ﬁne ﬂow", "İstanbul", "ẞ", "ŉ", "ᾈ", "µ", "MiXeD ςσ", "", "plain ascii"]
    df = spark.createDataFrame([(c,) for c in cases], "s string")
    got = [r[0] for r in df.select(tx.casefold(F.col("s"))).collect()]
    assert got == [c.casefold() for c in cases]
    assert spark.createDataFrame([(None,)], "s string").select(tx.casefold(F.col("s"))).first()[0] is None


def test_split_matches_python_delimiters(spark):
    text = "a".join(_all_chars())
    expected = [p for p in PY_DELIMITERS.split(text) if p]
    got = spark.createDataFrame([(text,)], "s string").select(tx.split_tokens(F.col("s"))).first()[0]
    assert got == expected


@pytest.mark.parametrize(
    "text, expected",
    [
        ("The CAT, the cat!", ["cat", "cat"]),
        ("mp3player x2 b52s", ["mp", "player"]),
        ("don't re-use snake_case", ["don", "re", "use", "snake", "case"]),
        ("a<br>b x|y ^^", ["a<br>b", "x|y", "^^"]),
        ("5€off §12ab", ["off", "ab"]),
        ("Straße ΟΔΟΣ ﬁne ß", ["strasse", "οδοσ", "fine", "ss"]),
        ("ab\xa0cd\x1fef٣gh", ["ab", "cd", "ef", "gh"]),
        ("it’s “fine”", ["it’s", "“fine”"]),
        ("😀 😀😀", ["😀😀"]),
        ("ab\U0001e4f1cd\U00011f50ef", ["ab", "cd", "ef"]),
        ("   ", []),
        ("tab\there\r\nnext\x85line sep", ["tab", "here", "next", "line", "sep"]),
    ],
)
def test_tokenize_cases(spark, text, expected):
    got = spark.createDataFrame([(text,)], "s string").select(tx.tokenize(F.col("s"), ["the"])).first()[0]
    assert got == expected


def test_stopwords_compare_exactly(spark):
    stop = ["The", " cat", "dog", "", "x"]
    got = spark.createDataFrame([("The cat dog x-ray",)], "s string").select(tx.tokenize(F.col("s"), stop)).first()[0]
    # 'The' and ' cat' never match a folded token; 'dog' does.
    assert got == ["the", "cat", "ray"]


def test_case_does_not_matter(spark):
    rows = [("Hello WORLD Straße",), ("hello world STRASSE",)]
    got = [r[0] for r in spark.createDataFrame(rows, "s string").select(tx.tokenize(F.col("s"))).collect()]
    assert got[0] == got[1] == ["hello", "world", "strasse"]


def test_short_tokens_are_counted_in_code_points(spark):
    # 'e' plus a combining acute accent is two code points and stays.
    rows = [("x e\u0301 \u00e9 😀 ab",)]
    got = spark.createDataFrame(rows, "s string").select(tx.tokenize(F.col("s"))).first()[0]
    assert got == ["e\u0301", "ab"]
