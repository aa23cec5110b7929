r"""Chat formatting with a grammar that reads every turn back exactly.

A turn is written as ``### role``, the text on the lines after it and a last
line ``</turn>``. The parser cuts the output at every control string that has
no backslash before it. Each rendered turn is parsed at once; where the text
doesn't come back, because it holds control strings itself, these get a
backslash, which the parser takes off again.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "### ", "</turn>"
_CONTROL = rf"(?<!\\)(?:{START}|{END})"


def _escape(text: Column) -> Column:
    return reduce(lambda t, mark: F.replace(t, F.lit(mark), F.lit("\\" + mark)), (START, END), text)


def _unescape(text: Column) -> Column:
    return reduce(lambda t, mark: F.replace(t, F.lit("\\" + mark), F.lit(mark)), (START, END), text)


def _render(role: Column, text: Column) -> Column:
    return F.concat(F.lit(START), F.url_encode(role), F.lit("\n"), text, F.lit("\n" + END + "\n"))


def parse_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation: an array of ``(role, text, body)``.

    ``body`` is the turn as it stands between its control strings, which the
    loss mask counts in.
    """
    bodies = F.filter(F.split(formatted, _CONTROL), lambda _, i: i % 2 == 1)

    def turn(body: Column) -> Column:
        role = F.substring_index(body, "\n", 1)
        text = F.substr(body, F.length(role) + 2, F.length(body) - F.length(role) - 2)
        return F.struct(F.url_decode(role).alias("role"), _unescape(text).alias("text"), body.alias("body"))

    return F.transform(bodies, turn)


def format_conversations(
    turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text", learned_role: str = "assistant"
) -> DataFrame:
    """One row per conversation: ``(id, formatted, loss_mask)``.

    ``loss_mask`` has ``(start, length)`` for each turn, in code points of the
    turn's body (see ``parse_turns``): the text of ``learned_role``, and
    nothing for other roles. Turns are ordered by number, then role and the text's digest;
    repeated turns stay. Null roles and texts count as empty, rows without an
    id are one conversation, and an empty table gives an empty result.
    """
    rows = turns.select(
        F.col(id_col).alias("id"),
        F.col(turn_col).alias("turn"),
        F.coalesce(F.col(role_col), F.lit("")).alias("role"),
        F.coalesce(F.col(text_col), F.lit("")).alias("text"),
    )
    plain = _render(F.col("role"), F.col("text"))
    parsed = parse_turns(plain)
    comes_back = (F.size(parsed) == 1) & (parsed[0]["text"] == F.col("text"))
    rows = rows.withColumn("written", F.when(comes_back, F.col("text")).otherwise(_escape(F.col("text"))))
    length = F.when(F.col("role") == learned_role, F.length("written")).otherwise(0)
    mask = F.struct((F.length(F.url_encode("role")) + 1).alias("start"), length.alias("length"))
    rows = rows.select("id", F.struct("turn", "role", "text", _render(F.col("role"), F.col("written")).alias("out"), mask.alias("mask")).alias("t"))
    # The text takes part in the order only through its digest, so it is not carried twice.
    rows = rows.withColumn("t", F.col("t").withField("text", F.sha2(F.col("t.text"), 256)))
    grouped = rows.groupBy("id").agg(F.array_sort(F.collect_list("t")).alias("t"))
    return grouped.select(F.col("id").alias(id_col), F.array_join("t.out", "").alias("formatted"), F.col("t.mask").alias("loss_mask"))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Formatted conversations with digests of what is read back from them."""
    read = format_conversations(turns).withColumn("turns", parse_turns(F.col("formatted")))
    all_turns = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learned = F.zip_with("turns", "loss_mask", lambda t, m: _unescape(F.substr(t["body"], m["start"] + 1, m["length"])))
    read = read.withColumn("learned", F.array_join(learned, ""))
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(all_turns, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
        "formatted",
    )
