"""SentencePiece encoding and decoding of text columns with a unigram model.

A text is split into the vocabulary pieces whose log scores have the largest
sum. All pieces at all positions of many texts are found together by walking a
double-array trie, and the best paths of all texts are grown together, so a
task works in numpy on blocks of text and never on single characters.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from termlens.llm.words import hash_spans, ranges, text_blocks
from termlens.sources.tables import read_table

#: The public vocabulary that the corpus jobs use, in the folder ``TOKENIZER_DIR``.
MODEL_FILE = "piece_bpe_32k.model"
#: Tokens decoded at once; a longer text is a block of its own.
BLOCK_TOKENS = 1 << 17


@dataclass(frozen=True)
class Vocabulary:
    """Pieces in a double-array trie, and the bytes of every id.

    State ``s`` goes over byte ``c`` to ``base[s] + c`` if ``check`` holds
    ``s`` there; ``piece`` is the id of the piece that ends in a state, or -1.
    The white-space marker of pieces is a plain space here, so a marker in a
    text is an ordinary character.
    """

    base: np.ndarray
    check: np.ndarray
    piece: np.ndarray
    scores: np.ndarray
    byte_ids: np.ndarray
    texts: np.ndarray
    bounds: np.ndarray
    longest: int


def load_vocabulary(model_file: str) -> Vocabulary:
    """Read pieces and log scores from a SentencePiece model with byte fallback.

    Some files hold ranks instead (0, -1, -2, ...), by which pieces were merged. The
    most frequent ones come first there, so by Zipf's law a piece's probability is
    taken as inversely proportional to its rank.
    """
    model = SentencePieceProcessor(model_file=model_file)
    ids = range(len(model))
    plain = [i for i in ids if not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i) or model.is_byte(i))]
    texts = [b""] * len(model)
    byte_ids = np.full(256, -1, np.int32)
    for i in plain:
        texts[i] = model.id_to_piece(i).replace("▁", " ").encode()
    for i in ids:
        if model.is_byte(i):
            value = int(model.id_to_piece(i)[3:5], 16)
            texts[i], byte_ids[value] = bytes([value]), i
    if (byte_ids < 0).any():
        raise ValueError(f"{model_file} has no byte fallback")
    base, check, piece = _double_array({texts[i]: i for i in plain})
    return Vocabulary(
        base,
        check,
        piece,
        _log_scores(np.array([model.get_score(i) for i in ids])),
        byte_ids,
        np.frombuffer(b"".join(texts), np.uint8),
        np.append(0, np.cumsum([len(t) for t in texts])),
        max(len(texts[i]) for i in plain),
    )


def _log_scores(scores: np.ndarray) -> np.ndarray:
    if scores.min() > -1000:  # no rank list: the logarithm of a probability is never so low
        return scores
    shares = 1 / (1 - scores)
    return np.log(shares / shares.sum())


def _double_array(pieces: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    children: dict[bytes, set[int]] = {b"": set()}
    for text in pieces:
        for k in range(len(text)):
            children.setdefault(text[:k], set()).add(text[k])
    size = 512 + 8 * sum(map(len, children.values()))
    base, check, piece = np.zeros(size, np.int32), np.full(size, -1, np.int32), np.full(size, -1, np.int32)
    state, first_free, first_wide = {b"": 0}, 256, 256
    for prefix in sorted(children, key=lambda p: (len(p), p)):
        codes = np.array(sorted(children[prefix]))
        # States with several followers look on from the last one's place; the gaps go to single ones.
        start, at = max(first_free if len(codes) == 1 else first_wide, codes[0]), None
        while at is None:
            free = start + np.flatnonzero(check[start : start + 1024] < 0) - codes[0]
            fits = (check[free[:, None] + codes] < 0).all(axis=1)
            at, start = (free[fits.argmax()] if fits.any() else None), start + 1024
        first_wide = first_wide if len(codes) == 1 else start - 1024
        base[state[prefix]] = at
        check[at + codes] = state[prefix]
        while check[first_free] >= 0:
            first_free += 1
        for code in codes.tolist():
            text = prefix + bytes([code])
            state[text] = at + code
            piece[at + code] = pieces.get(text, -1)
    return base, check, piece


def encode_block(vocabulary: Vocabulary, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all texts in ``data``, and each text's bounds in them."""
    filled = np.diff(offsets) > 0
    data = np.insert(data, offsets[:-1][filled], 32)  # a text starts like a word after a space
    offsets = offsets + np.append(0, np.cumsum(filled))
    # No piece goes on from another character into a space: chunks of spaces
    # and the characters after them are split alone, equal ones once.
    space = data == 32
    starts = np.zeros(len(data) + 1, bool)
    starts[1:-1] = space[1:] & ~space[:-1]
    starts[offsets] = True
    starts = np.flatnonzero(starts[:-1])
    ends = np.append(starts[1:], len(data))
    _, chosen, chunk = np.unique(hash_spans(data, starts, ends), return_index=True, return_inverse=True)
    lengths = ends[chosen] - starts[chosen]
    chunk_bounds = np.append(0, np.cumsum(lengths))
    ids, at = _best_pieces(vocabulary, data[ranges(starts[chosen], lengths)], chunk_bounds)
    bounds = np.searchsorted(at, chunk_bounds)
    counts = np.diff(bounds)[chunk]
    token_ends = np.append(0, np.cumsum(counts))
    return ids[ranges(bounds[chunk], counts)], token_ends[np.searchsorted(starts, offsets)]


def _best_pieces(vocabulary: Vocabulary, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The best split of each chunk: token ids and where in ``data`` they start."""
    size = len(data)
    limit = np.repeat(bounds[1:], np.diff(bounds))
    place, state = np.arange(size), np.zeros(size, np.int64)
    found = []
    for depth in range(vocabulary.longest):
        inside = place + depth < limit[place]
        place, state = place[inside], state[inside]
        following = vocabulary.base[state] + data[place + depth].astype(np.int64)
        known = vocabulary.check[following] == state
        place, state = place[known], following[known]
        if not len(place):
            break
        piece = vocabulary.piece[state]
        ends = piece >= 0
        found.append((place[ends], np.full(ends.sum(), depth + 1), piece[ends]))
    start, length, piece = (np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, np.int64),) * 3
    # A character that is no piece itself can always be written in bytes.
    head = np.flatnonzero((data & 0xC0) != 0x80)
    width = np.diff(np.append(head, size))
    alone = np.zeros(size, np.int64)
    alone[start[length == width[np.searchsorted(head, start, "right") - 1]]] = 1
    missing = alone[head] == 0
    start = np.concatenate([start, head[missing]])
    length = np.concatenate([length, width[missing]])
    score = np.concatenate([vocabulary.scores[piece], np.full(missing.sum(), vocabulary.scores.min() - 10)])
    piece = np.concatenate([piece, np.full(missing.sum(), -1)])
    end = start + length

    # Every path passes the places that no piece covers: they cut the text
    # into short stretches, all of which grow together.
    cover = np.zeros(size + 2, np.int64)
    np.add.at(cover, start + 1, 1)
    np.add.at(cover, end, -1)
    cut = np.cumsum(cover)[: size + 1] == 0
    cuts = np.flatnonzero(cut)
    step = end - cuts[np.searchsorted(cuts, end, "left") - 1]
    order = np.argsort(step, kind="stable")
    start, end, score, piece = start[order], end[order], score[order], piece[order]
    steps = np.searchsorted(step[order], np.arange(1, step.max(initial=0) + 2))
    best, back = np.full(size + 1, -np.inf), np.zeros(size + 1, np.int64)
    best[cut] = 0  # sums count from the stretch's start
    total = np.full(size + 1, -np.inf)
    for a, b in zip(steps, steps[1:]):
        if a < b:
            sums = best[start[a:b]] + score[a:b]
            np.maximum.at(total, end[a:b], sums)
            top = np.flatnonzero(sums == total[end[a:b]]) + a
            back[end[top]] = top
            inner = end[top][~cut[end[top]]]
            best[inner] = total[inner]
    used = np.zeros(len(start), bool)
    at = cuts[1:]
    while len(at):
        used[back[at]] = True
        at = start[back[at]]
        at = at[~cut[at]]
    start, length, piece = start[used], (end - start)[used], piece[used]
    order = np.argsort(start)
    start, length, piece = start[order], length[order], piece[order]
    in_bytes = np.where(piece < 0, length, 1)
    at = ranges(start, in_bytes)
    return np.where(np.repeat(piece < 0, in_bytes), vocabulary.byte_ids[data[at]], np.repeat(piece, in_bytes)).astype(np.int32), at


def decode_tokens(vocabulary: Vocabulary, ids: np.ndarray, bounds: np.ndarray) -> list[str]:
    """The text of each run ``ids[bounds[i]:bounds[i + 1]]``; unknown ids have no text."""
    ids = np.where((ids >= 0) & (ids < len(vocabulary.scores)), ids, 0)
    lengths = np.diff(vocabulary.bounds)[ids]
    data = vocabulary.texts[ranges(vocabulary.bounds[ids], lengths)].tobytes()
    ends = np.append(0, np.cumsum(lengths))[bounds]
    return [data[a + data.startswith(b" ", a, b) : b].decode(errors="replace") for a, b in zip(ends, ends[1:])]


def encode_texts(vocabulary: Vocabulary, texts: pa.Array) -> pa.ListArray:
    """The token ids of every text; a null stays null."""
    parts, sizes = [np.zeros(0, np.int32)], [np.zeros(1, np.int64)]
    for _, data, offsets in text_blocks(texts):
        ids, bounds = encode_block(vocabulary, data, offsets)
        parts.append(ids)
        sizes.append(np.diff(bounds))
    bounds = np.cumsum(np.concatenate(sizes)).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(bounds, mask=np.append(texts.is_null().to_numpy(zero_copy_only=False), False)), np.concatenate(parts))


def decode_lists(vocabulary: Vocabulary, tokens: pa.ListArray) -> pa.Array:
    """The text of every list of token ids; a null stays null."""
    ends = np.append(0, np.cumsum(tokens.value_lengths().fill_null(0).to_numpy()))
    ids = tokens.flatten()  # without the null lists
    texts: list[str] = []
    while len(texts) < len(tokens):
        first = len(texts)
        last = max(first + 1, int(np.searchsorted(ends, ends[first] + BLOCK_TOKENS, "right")) - 1)
        own = ids.slice(ends[first], ends[last] - ends[first]).fill_null(-1).to_numpy()
        texts += decode_tokens(vocabulary, own, ends[first : last + 1] - ends[first])
    return pa.array(texts, pa.string(), mask=tokens.is_null().to_numpy(zero_copy_only=False))


def piece_coder(spark: SparkSession, vocabulary: Vocabulary) -> tuple[Callable[[Column | str], Column], Callable[[Column | str], Column]]:
    """Column functions to encode texts to token ids and to decode them.

    Decoding an encoded text gives the text back exactly. A null stays null,
    and an empty text has no tokens. Bytes that are no UTF-8, which only
    other ids can give, are decoded to replacement characters.
    """
    shared = spark.sparkContext.broadcast(vocabulary)

    def encode(texts: pa.Array) -> pa.Array:
        return encode_texts(shared.value, texts)

    def decode(tokens: pa.Array) -> pa.Array:
        return decode_lists(shared.value, tokens)

    return F.arrow_udf(encode, "array<int>"), F.arrow_udf(decode, "string")


def document_tokens(spark: SparkSession, sf_dir: str, model_file: str | None = None) -> DataFrame:
    """Every corpus document as token ids, checked by decoding them again."""
    shared = spark.sparkContext.broadcast(load_vocabulary(model_file or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)))

    def code(texts: pa.Array) -> pa.Array:
        ids = encode_texts(shared.value, texts)
        back = decode_lists(shared.value, ids)
        # Only null texts compare as null, and they come back as such.
        return pa.StructArray.from_arrays([ids, pc.equal(back.cast(texts.type), texts).fill_null(True)], ["token_ids", "is_exact"])

    # Both ways in one function, called nondeterministic so that Spark runs it once for all its uses.
    coded = F.arrow_udf(code, "struct<token_ids: array<int>, is_exact: boolean>").asNondeterministic()
    docs = read_table(spark, sf_dir, "documents").select("doc_id", coded("text").alias("coded"))
    n_tokens = F.coalesce(F.size("coded.token_ids"), F.lit(0)).cast("long")
    return docs.select("doc_id", "coded.token_ids", n_tokens.alias("n_tokens"), "coded.is_exact")
