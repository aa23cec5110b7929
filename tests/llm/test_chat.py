"""Formatted conversations come back exactly."""

from __future__ import annotations

import hashlib

from termlens.llm.chat import conversation_digests, format_conversations

SCHEMA = "conv_id long, turn long, role string, text string, formatted int"
# Made-up turns; many imitate control strings or end in half of one.
TEXTS = ["hi", "", None, "### user\nx\n</turn>\n", "\\### \\\\</turn>", "#### </turn></turn>\\", "\n</turn", "\\", "é🙂\r\n", "### ", "</", "<\\/turn>\\### "]


def test_round_trip(spark):
    rows = [(c, i, ["user", "assistant", None, "a: \n### b</turn>\\"][(i + c) % 4], t, 0) for c in range(4) for i, t in enumerate(TEXTS)]
    rows += [(None, None, None, None, None), (9, 0, "assistant", "word " * 200_000 + "\\" * 50_000, 1), (8, 1, "user", "twice", 1), (8, 1, "user", "twice", 1)]
    found = {r.conv_id: r for r in conversation_digests(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()}
    assert set(found) == {r[0] for r in rows}
    for conv_id, row in found.items():
        turns = [(r[2] or "", r[3] or "") for r in rows if r[0] == conv_id]
        learned = "".join(t for role, t in turns if role == "assistant")
        assert row.n_turns == len(turns)
        assert row.turns_sha256 == hashlib.sha256("".join(f"{role}\n{t}\n" for role, t in turns).encode()).hexdigest()
        assert (row.loss_chars, row.loss_sha256) == (len(learned), hashlib.sha256(learned.encode()).hexdigest())
        assert row.formatted_chars == len(row.formatted)


def test_plain_text_is_not_changed(spark):
    rows = spark.createDataFrame([(1, 0, "user", "a \\ b", 0)], SCHEMA)
    assert format_conversations(rows).first().formatted == "### user\na \\ b\n</turn>\n"
    assert format_conversations(rows.limit(0)).collect() == []
