"""Column expressions for turning review text into terms.

Everything here builds plain Spark SQL expressions (``lower``, ``translate``,
``replace``, ``split``, ``filter``), so tokenizing stays inside whole-stage
code generation on the executors; no Python runs per row.

Terms are produced in four steps:

1. full Unicode case folding (``casefold``), which is lower-casing plus the
   extra mappings of the Unicode case-folding table (``ß`` to ``ss``, final
   ``ς`` to ``σ``, ``ﬁ`` to ``fi`` and so on);
2. splitting at maximal runs of delimiters (``split_tokens``);
3. dropping pieces of at most one code point (``drop_short_tokens``);
4. dropping pieces equal to a stopword, compared exactly as written
   (``drop_stopwords``).
"""

from __future__ import annotations

import functools
import unicodedata
from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII punctuation marks that split words: every ASCII punctuation mark except
# '<', '>', '^' and '|', plus the euro and section signs.
DELIMITER_SYMBOLS = "!\"#$%&'()*+,-./:;=?@[\\]_`{}~€§"

# Unicode white space as Python's str.isspace() sees it: ASCII controls TAB..CR,
# the information separators U+001C..U+001F, NEL (U+0085) and the separator
# categories Zs, Zl and Zp (no-break spaces included). Decimal digits of any
# script (category Nd) split words too.
_WHITESPACE_CLASS = "\\t-\\r\\x{1c}-\\x{1f}\\x{85}\\p{Z}"
_DIGIT_CLASS = "\\p{Nd}"


def _escape_for_class(chars: str) -> str:
    return "".join("\\" + c if c in "\\[]^-" else c for c in chars)


#: Java regular expression matching one maximal run of delimiters.
DELIMITER_PATTERN = "[" + _WHITESPACE_CLASS + _DIGIT_CLASS + _escape_for_class(DELIMITER_SYMBOLS) + "]+"

#: The same delimiter run for RE2-based engines (DuckDB), used by SQL cross-checks.
DELIMITER_PATTERN_RE2 = DELIMITER_PATTERN


@functools.lru_cache(maxsize=1)
def fold_tables() -> tuple[str, str, tuple[tuple[str, str], ...]]:
    """Mappings that turn a lower-cased string into its full case folding.

    Spark's ``lower`` already maps each character the way Python's
    ``str.lower`` does. The characters still left to map are those that are
    their own lower case but fold to something else: ``c.lower() == c !=
    c.casefold()``. They are derived here by rule from the running Python's
    Unicode tables rather than listed by hand.

    Returns ``(single_from, single_to, multi)``: the characters that fold to
    one character, as a ``translate`` pair, and the ones that fold to several
    characters, as ``(source, target)`` pairs in code-point order.
    """
    single_from: list[str] = []
    single_to: list[str] = []
    multi: list[tuple[str, str]] = []
    for code_point in range(0x110000):
        if 0xD800 <= code_point < 0xE000:
            continue
        ch = chr(code_point)
        folded = ch.casefold()
        if folded == ch or ch.lower() != ch:
            continue
        if len(folded) == 1:
            single_from.append(ch)
            single_to.append(folded)
        else:
            multi.append((ch, folded))
    return "".join(single_from), "".join(single_to), tuple(multi)


@functools.lru_cache(maxsize=1)
def _high_digits() -> str:
    """Decimal digits beyond U+FFFF. The JVM's tables may be older and lack some of them."""
    return "".join(c for c in map(chr, range(0x10000, 0x110000)) if unicodedata.category(c) == "Nd")


def _rare_multi() -> tuple[tuple[str, str], ...]:
    # 'ß' is common in German text and always replaced; the rest are rare.
    return tuple((src, dst) for src, dst in fold_tables()[2] if src != "ß")


def casefold(text: Column) -> Column:
    """Full Unicode case folding of a string column (Python's ``str.casefold``).

    ``lower`` does most of the work and ``ß`` is replaced on every row. One
    ``translate`` then applies the one-character foldings (final sigma,
    micro sign, ...) and deletes the rare characters that fold to several
    characters (ligatures, Greek with iota subscript, ...). When nothing was
    deleted, which is almost always, that is the result; otherwise the row
    goes through the ``replace`` chain for those characters first. Null
    stays null.
    """
    return _fold(text)


def _fold(text: Column, digits: str = "") -> Column:
    """Case folding that also writes each of ``digits`` as 0, in the same pass."""
    single_from, single_to, _ = fold_tables()
    single_from, single_to = single_from + digits, single_to + "0" * len(digits)
    rare = _rare_multi()
    low = F.replace(F.lower(text), F.lit("ß"), F.lit("ss"))
    quick = F.translate(low, single_from + "".join(src for src, _ in rare), single_to)
    full = low
    for src, dst in rare:
        full = F.replace(full, F.lit(src), F.lit(dst))
    full = F.translate(full, single_from, single_to)
    return F.when(F.length(quick) == F.length(low), quick).otherwise(full)


def strip_space(text: Column) -> Column:
    """The text without white space at its ends, as the tokenizer knows white space."""
    space = f"[{_WHITESPACE_CLASS}]"
    return F.regexp_replace(text, f"^{space}++|(?<!{space}){space}++$", "")


def split_tokens(folded: Column) -> Column:
    """Cut a (folded) string at every maximal run of delimiters.

    Empty pieces, which a leading or trailing delimiter run leaves, are
    removed; order and repeats are kept. A null string gives null.
    """
    digits = _high_digits()
    return F.filter(F.split(F.translate(folded, digits, "0" * len(digits)), DELIMITER_PATTERN), lambda t: t != F.lit(""))


def drop_short_tokens(tokens: Column) -> Column:
    """Drop tokens of at most one code point (``length`` counts code points)."""
    return F.filter(tokens, lambda t: F.length(t) > 1)


def drop_stopwords(tokens: Column, stopwords: Sequence[str] | None) -> Column:
    """Drop tokens exactly equal to one of ``stopwords`` (no folding, no trimming).

    With more than a handful of words Spark evaluates the membership test as a
    hash-set lookup (``InSet``).
    """
    words = _clean_words(stopwords)
    if not words:
        return tokens
    return F.filter(tokens, lambda t: ~t.isin(words))


def tokenize(text: Column, stopwords: Sequence[str] | None = None) -> Column:
    """Ordered list of terms of a text: fold, split, drop short tokens and stopwords.

    One pass over the split pieces applies both filters. Repeats and order are
    kept; a null text gives null.
    """
    words = _clean_words(stopwords)
    pieces = F.split(_fold(text, _high_digits()), DELIMITER_PATTERN)
    if words:
        return F.filter(pieces, lambda t: (F.length(t) > 1) & ~t.isin(words))
    return F.filter(pieces, lambda t: F.length(t) > 1)


def distinct_terms(text: Column, stopwords: Sequence[str] | None = None) -> Column:
    """The set of terms of a text, as an array without repeats."""
    return F.array_distinct(tokenize(text, stopwords))


def _clean_words(stopwords: Iterable[str] | None) -> list[str]:
    if stopwords is None:
        return []
    # The empty word can never equal a token: split_tokens drops empty pieces.
    return sorted({w for w in stopwords if w})
