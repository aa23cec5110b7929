"""Raw review records: NDJSON lines to ``(category, text)`` or to typed reviews.

A line counts only when it is exactly one JSON object in strict JSON
(double-quoted strings, no ``NaN``), optionally surrounded by JSON white
space. Everything else is skipped, never failing the job: blank lines,
truncated or single-quoted objects, a leading byte-order mark, text after the
object, and JSON values that are not objects. With duplicate keys the last
value wins.

Each line is parsed once, with a fixed schema and no inference. It is wrapped
in a JSON array, followed by an object that holds the line's own hash. Only if
the array has just these two elements was the line one whole value: a parser
that stops early never sees the hash, and no line can contain its own.

Values are read as variants so that their JSON type is known: a string is
kept as is, an integer becomes its decimal text, ``true`` becomes ``'True'``,
and ``false``, ``0``, ``null``, ``''`` and a missing field all become null.
"""

from __future__ import annotations

from collections.abc import Sequence
from multiprocessing.pool import ThreadPool

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowUnquotedControlChars": "false",
    "mode": "PERMISSIVE",
}
# JSON white space is exactly space, tab, line feed and carriage return.
_JSON_SPACE = " \t\n\r"
_BYTE_ORDER_MARK = "\ufeff"

#: The fields of a typed review besides its category and text.
REVIEW_FIELDS = {
    "reviewerID": "string",
    "asin": "string",
    "reviewerName": "string",
    "helpful": "array<bigint>",
    "overall": "double",
    "summary": "string",
    "unixReviewTime": "bigint",
    "reviewTime": "string",
}
_NUMERIC = "^(BIGINT|INT|SMALLINT|TINYINT|DECIMAL|DOUBLE|FLOAT)"


def _number_text(line: Column, field: str) -> Column:
    """A number's text: all digits of an integer, else the shortest that gives the same double."""
    text = F.from_json(line, f"struct<`{field}`: string>", _JSON_OPTIONS)[field]
    plain = F.regexp_replace(text.cast("double").cast("decimal(38,18)").cast("string"), r"(\.\d+?)0+$", "$1")
    return F.when(text.contains("E"), F.coalesce(plain, text)).otherwise(text)


def json_value_text(value: Column, number_text: Column) -> Column:
    """The text of a JSON value as a review field, or null for "no value".

    Strings stay as they are (empty gives null), numbers give their decimal
    text (zero gives null), ``true`` gives ``'True'`` and ``false`` null;
    a non-empty object or array gives its JSON text. ``number_text`` is only
    computed for numbers that are no 64-bit integers.
    """
    kind = F.schema_of_variant(value)
    text = value.cast("string")
    is_zero = F.try_variant_get(value, "$", "double") == F.lit(0.0)
    return (
        F.when(value.isNull() | (kind == F.lit("VOID")), F.lit(None))
        .when(kind == F.lit("BOOLEAN"), F.when(text == F.lit("true"), F.lit("True")))
        .when(kind == F.lit("BIGINT"), F.when(~is_zero, text))
        .when(kind.rlike(_NUMERIC), F.when(~is_zero, number_text))
        .when(kind == F.lit("STRING"), F.when(text != F.lit(""), text))
        .otherwise(F.when(~text.isin("{}", "[]"), text))
        .cast("string")
    )


def json_value_as(value: Column, kind: str) -> Column:
    """A JSON value as a column of type ``kind``, null where its own type is another one."""
    accepted = {"string": "^STRING$", "bigint": "^BIGINT$", "double": _NUMERIC, "array<bigint>": "^ARRAY<(BIGINT|VOID)>$"}[kind]
    return F.when(F.schema_of_variant(value).rlike(accepted), F.try_variant_get(value, "$", kind))


def _with_record(lines: DataFrame, line: str, keep: Sequence[str], fields: Sequence[str]) -> DataFrame:
    """``keep...``, the line as ``_line`` and its ``_record`` of variants, null unless it is one JSON object."""
    own = F.xxhash64(F.col(line))
    wrapped = F.concat(F.lit("["), F.col(line), F.lit(',{"_end":'), own.cast("string"), F.lit("}]"))
    schema = ", ".join([*(f"`{name}`: variant" for name in fields), "_end: bigint"])
    parsed = lines.select(*keep, F.col(line).alias("_line"), F.from_json(wrapped, f"array<struct<{schema}>>", _JSON_OPTIONS).alias("_values"))
    trimmed = F.btrim("_line", F.lit(_JSON_SPACE))
    is_one = (F.size("_values") == 2) & (F.get("_values", F.lit(1))["_end"] == F.xxhash64("_line")) & trimmed.startswith("{")
    return parsed.select(*keep, "_line", F.when(is_one, F.get("_values", F.lit(0))).alias("_record"))


def _text_of(field: str) -> Column:
    return json_value_text(F.col("_record")[field], _number_text(F.col("_line"), field))


def parse_review_lines(lines: DataFrame, line: str = "line", keep: tuple[str, ...] = ()) -> DataFrame:
    """Parse NDJSON review lines into ``keep..., category, text``, dropping invalid lines."""
    valid = _with_record(lines, line, keep, ["category", "reviewText"]).where("_record IS NOT NULL")
    return valid.select(*keep, _text_of("category").alias("category"), _text_of("reviewText").alias("text"))


def with_line_group(lines: DataFrame, line: str = "line") -> DataFrame:
    """All lines with ``is_skipped`` and the ``category`` of those that aren't, which may be null."""
    parsed = _with_record(lines, line, lines.columns, ["category"])
    return parsed.select(*lines.columns, F.col("_record").isNull().alias("is_skipped"), _text_of("category").alias("category"))


def parse_typed_reviews(lines: DataFrame, line: str = "line", keep: tuple[str, ...] = ()) -> DataFrame:
    """Every line as ``keep...``, all review fields, and ``rejected_line`` and ``reason`` where it is skipped.

    ``category`` and ``reviewText`` are read as in :func:`parse_review_lines`. The
    other fields are null where the line has another JSON type. An accepted line
    has no ``reason``, and a skipped one no fields.
    """
    trimmed = F.btrim("_line", F.lit(_JSON_SPACE))
    reason = (
        F.when(F.col("_record").isNotNull(), F.lit(None))
        .when(trimmed == "", F.lit("blank"))
        .when(trimmed.startswith(_BYTE_ORDER_MARK), F.lit("byte-order mark before the object"))
        .when(~trimmed.startswith("{"), F.lit("not a JSON object"))
        .otherwise(F.lit("invalid JSON, or text after the object"))
    )
    fields = [json_value_as(F.col("_record")[name], kind).alias(name) for name, kind in REVIEW_FIELDS.items()]
    fields[4:4] = [_text_of("reviewText").alias("reviewText")]
    parsed = _with_record(lines, line, keep, ["category", "reviewText", *REVIEW_FIELDS])
    rejected = F.when(F.col("_record").isNull(), F.col("_line")).alias("rejected_line")
    return parsed.select(*keep, *fields, _text_of("category").alias("category"), rejected, reason.cast("string").alias("reason"))


def _files_with_bom(spark: SparkSession, paths: Sequence[str]) -> list[str]:
    """The files whose first bytes are a UTF-8 byte-order mark, on any storage that Spark reads.

    Spark's own line reader removes the mark, so the first three bytes are read
    here, decompressed if need be, many files at a time.
    """
    jvm, conf = spark._jvm, spark._jsparkSession.sessionState().newHadoopConf()
    codecs = jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(conf)

    def marked(path: str) -> str | None:
        file = jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(path))
        stream = file.getFileSystem(conf).open(file)
        try:
            codec = codecs.getCodec(file)
            source = codec.createInputStream(stream) if codec else stream
            return path if all(source.read() == byte for byte in b"\xef\xbb\xbf") else None
        finally:
            stream.close()

    with ThreadPool(16) as pool:
        return [path for path in pool.map(marked, paths) if path]


def read_review_file_lines(spark: SparkSession, path: str) -> DataFrame:
    """The lines of NDJSON review files (a file, folder or glob) as ``line``.

    Lines are split on line feeds only, so a carriage return stays part of
    its line, where it counts as JSON white space. The line reader drops a
    byte-order mark at the very start of a file; it is put back here, so that
    such a first line is skipped as it would be when read line by line.
    """
    text = spark.read.option("lineSep", "\n").text(path)
    marked = _files_with_bom(spark, text.inputFiles())
    if not marked:
        return text.select(F.col("value").alias("line"))
    files = spark.createDataFrame([(file,) for file in marked], "marked_file string")

    def same_form(path: str) -> Column:
        return F.regexp_replace(path, "^([^/]+:)/+", "$1/")  # file:/ or file:///

    lines = text.select("value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"), F.monotonically_increasing_id().alias("at"))
    first = lines.where("start = 0").join(files, same_form("file") == same_form("marked_file")).groupBy("file").agg(F.min("at").alias("first_at"))
    lines = lines.join(first.select("first_at"), F.col("at") == F.col("first_at"), "left")
    return lines.select(F.when(F.col("first_at").isNotNull(), F.concat(F.lit(_BYTE_ORDER_MARK), "value")).otherwise(F.col("value")).alias("line"))


def read_review_files(spark: SparkSession, path: str) -> DataFrame:
    """Read NDJSON review files (a file, folder or glob) into ``category, text``."""
    return parse_review_lines(read_review_file_lines(spark, path))
