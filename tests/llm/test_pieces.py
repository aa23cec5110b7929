"""Token ids against a plain search over all splits, and exact round trips."""

from __future__ import annotations

import os

import numpy as np
import pytest

from termlens.llm.pieces import MODEL_FILE, document_tokens, encode_block, load_vocabulary, piece_coder

TEXTS = [
    "Hello world, this is a test",
    "  two  spaces and a tab\t\n\nend ",
    "",
    " ",
    "▁marker ▁ and é ü 漢字 🙂 \x00\x01",
    "aaaaaaaaaaaaaaaaaaaaaaaaaaa",
    "𐍈𐍈𐍈 unheard-of",
    "<s></s><unk><0x41>",
    "Hello world, this is a test",
]


@pytest.fixture(scope="module")
def vocabulary():
    return load_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE))


def best_score(vocabulary, text):
    """The largest sum of scores over all splits, character by character."""
    texts = [vocabulary.texts[a:b].tobytes() for a, b in zip(vocabulary.bounds, vocabulary.bounds[1:])]
    in_bytes = set(vocabulary.byte_ids.tolist())
    pieces = {t: s for i, (t, s) in enumerate(zip(texts, vocabulary.scores)) if t and i not in in_bytes}
    data = " " + text
    best = [0.0] + [-np.inf] * len(data)
    for i in range(len(data)):
        for j in range(i + 1, min(len(data), i + vocabulary.longest) + 1):
            piece = data[i:j].encode()
            score = pieces.get(piece, vocabulary.scores.min() - 10 if j == i + 1 else -np.inf)
            best[j] = max(best[j], best[i] + score)
    return best[-1]


def score_of(vocabulary, ids):
    """The sum of scores; the bytes of one character count once."""
    total, value = 0.0, {i: b for b, i in enumerate(vocabulary.byte_ids.tolist())}
    for i in ids:
        if i not in value:
            total += vocabulary.scores[i]
        elif value[i] & 0xC0 != 0x80:
            total += vocabulary.scores.min() - 10
    return total


def test_best_split(vocabulary):
    for text in filter(None, TEXTS):
        data = np.frombuffer(text.encode(), np.uint8)
        ids, _ = encode_block(vocabulary, data, np.array([0, len(data)]))
        assert score_of(vocabulary, ids) == pytest.approx(best_score(vocabulary, text)), text


def test_round_trip(spark, vocabulary):
    encode, decode = piece_coder(spark, vocabulary)
    rows = [(i, t) for i, t in enumerate([*TEXTS, None, "long words " * 100_000, "x" * 300_000])]
    docs = spark.createDataFrame(rows, "id long, text string").select("id", "text", encode("text").alias("ids"))
    found = {r.id: r for r in docs.withColumn("back", decode("ids")).collect()}
    assert [found[i].back for i, _ in rows] == [t for _, t in rows]
    assert found[2].ids == [] and found[len(TEXTS)].ids is None
    assert found[0].ids == found[8].ids
    assert docs.where("false").withColumn("back", decode("ids")).collect() == []


def test_corpus(spark, data_root):
    tokens = document_tokens(spark, os.path.join(data_root, "sf0.001"))
    assert tokens.where("NOT is_exact").count() == 0 and tokens.where("n_tokens > 0").count() > 0
