"""Words and word shingles of whole Arrow text columns as 64-bit hashes.

The functions work on the UTF-8 bytes of many texts at once with numpy, so a
Spark task pays a few nanoseconds per byte and never holds more than one block
of expanded bytes, however many texts its Arrow batch has.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa

#: Text bytes expanded at once; a longer text is a block of its own.
BLOCK_BYTES = 1 << 19
#: Most rows of a block: a row number and a 52-bit hash then share one sort key.
BLOCK_ROWS = 1 << 12

_BASE = 0x9E3779B97F4A7C15


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@dataclass(frozen=True)
class Alphabet:
    """Which bytes belong to words, and the random 64-bit value of each (0: separator)."""

    is_word: np.ndarray
    value: np.ndarray


def alphabet(separators: bytes) -> Alphabet:
    """Words are runs of bytes outside ``separators``; ASCII capitals count as small letters."""
    folded = np.arange(256)
    folded[65:91] += 32
    value = mix((folded.astype(np.uint64) + np.uint64(1)) * np.uint64(_BASE))
    is_word = np.ones(256, bool)
    is_word[list(separators)] = False
    value[~is_word] = 0
    return Alphabet(is_word, value)


_BYTES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
#: Words between white space.
SPACED = alphabet(b" \t\n\v\f\r")
#: Runs of ASCII letters and digits and of all characters beyond ASCII.
ALPHANUMERIC = alphabet(bytes([*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]))


@cache
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64, for ``size`` positions."""
    inverse = pow(_BASE, -1, 1 << 64)
    up, down = np.full(size, _BASE, np.uint64), np.full(size, inverse, np.uint64)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions ``start`` to ``start + length`` of every range, one range after the other."""
    before = np.cumsum(lengths) - lengths
    return np.arange(lengths.sum()) + np.repeat(starts - before, lengths)


def hash_runs(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the runs ``values[start:end]``; equal runs have equal hashes wherever they stand."""
    up, down = _powers(1 << max(20, len(values).bit_length()))
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[: len(values)], out=total[1:])
    return mix((total[ends] - total[starts]) * down[starts])


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, value: np.ndarray | None = None) -> np.ndarray:
    """64-bit hashes of the byte spans; ``value`` has the number that stands for each byte."""
    return hash_runs((_BYTES if value is None else value)[data], starts, ends)


@dataclass
class Block:
    """Consecutive rows ``first_row`` to ``first_row + n_rows`` of a column, and their words.

    ``bounds[i]:bounds[i + 1]`` are row i's words in ``hashes``, ``starts`` and
    ``ends``; the last two are byte positions in ``data``.
    """

    first_row: int
    n_rows: int
    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def rows(self) -> np.ndarray:
        """The row (within the block) of each word."""
        return np.repeat(np.arange(self.n_rows), self.counts)


def text_blocks(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a text column into blocks of whole rows: first row, bytes, row offsets into them.

    Null texts come as empty ones.
    """
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + BLOCK_BYTES, "right")) - 1)
        end = min(end, row + BLOCK_ROWS)
        yield row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def words(column: pa.Array, letters: Alphabet) -> Iterator[Block]:
    """The words of every text, with a 64-bit hash of each word's bytes in small letters."""
    for first, data, offsets in text_blocks(column):
        size = len(data)
        inside = np.zeros(size + 1, bool)
        inside[:size] = letters.is_word[data]
        before = np.zeros(size + 1, bool)
        before[1:] = inside[:size]
        before[offsets] = False  # a text's first word starts with the text
        starts = np.flatnonzero(inside & ~before)
        after = np.zeros(size + 1, bool)
        after[:size] = inside[1:]
        after[offsets[offsets > 0] - 1] = False  # and its last word ends with it
        ends = np.flatnonzero(inside & ~after) + 1
        hashes = hash_spans(data, starts, ends, letters.value)
        yield Block(first, len(offsets) - 1, data, offsets, starts, ends, hashes, np.searchsorted(starts, offsets))


def shingles(block: Block, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each row's runs of ``size`` words, and each one's first word in the block.

    A row with fewer words has none.
    """
    n = len(block.hashes)
    if n < size:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    total = np.zeros(n - size + 1, np.uint64)
    for k in range(size):
        total = total * np.uint64(_BASE) + block.hashes[k : n - size + 1 + k]
    last = np.repeat(block.bounds[1:], block.counts)  # the end of each word's row
    first = np.flatnonzero(np.arange(n - size + 1) + size <= last[: n - size + 1])
    return mix(total[first]), first


def shingle_sets(block: Block, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Each row's set of distinct shingles: 52-bit hashes ordered by row and hash, and row bounds.

    A row with fewer than ``size`` words has its whole word sequence as its
    one shingle; a row without words has an empty set.
    """
    hashes, first = shingles(block, size)
    rows = np.searchsorted(block.bounds, first, "right") - 1
    counts = block.counts
    short = np.flatnonzero((counts > 0) & (counts < size))
    if len(short):
        whole = np.zeros(len(short), np.uint64)
        for k in range(size - 1):
            has = counts[short] > k
            at = np.where(has, block.bounds[short] + k, 0)
            whole = np.where(has, whole * np.uint64(_BASE) + block.hashes[at], whole)
        # A sequence of fewer words never equals a full shingle: its length is part of it.
        hashes = np.concatenate([hashes, mix(mix(whole) + counts[short].astype(np.uint64))])
        rows = np.concatenate([rows, short])
    keys = np.sort((rows.astype(np.uint64) << np.uint64(52)) | (hashes >> np.uint64(12)))
    keys = keys[np.append(True, keys[1:] != keys[:-1])] if len(keys) else keys
    bounds = np.searchsorted(keys, np.arange(block.n_rows, dtype=np.uint64) << np.uint64(52))
    return keys & np.uint64((1 << 52) - 1), np.append(bounds, len(keys))
