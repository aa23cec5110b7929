"""CRC-32 of many byte spans at once.

A CRC is linear: it is the exclusive or of what each byte adds, and a byte adds
a value that depends only on its distance from the end of the span, plus a
constant for the span's length. These values are looked up and joined without
going through the spans byte by byte. Spans longer than the table are cut into
blocks, and a block's value is moved to its place by tables for whole blocks.
"""

from __future__ import annotations

from functools import cache

import numpy as np

from termlens.llm.words import ranges

#: Distances from the end that the table covers, and so the length of a block.
BLOCK = 64
_POLYNOMIAL = 0xEDB88320
_ALL = np.uint32(0xFFFFFFFF)


@cache
def _tables() -> tuple[np.ndarray, np.ndarray]:
    """What a byte adds by distance from the end, and the CRC register after up to ``BLOCK`` zero bytes."""
    one = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        one = (one >> np.uint32(1)) ^ (one & np.uint32(1)) * np.uint32(_POLYNOMIAL)
    added, zeros = [one], [_ALL]
    for _ in range(BLOCK - 1):
        added.append((added[-1] >> np.uint32(8)) ^ one[added[-1] & np.uint32(255)])
        zeros.append((zeros[-1] >> np.uint32(8)) ^ one[zeros[-1] & np.uint32(255)])
    return np.stack(added), np.array(zeros, np.uint32)


@cache
def _jump(doubling: int) -> np.ndarray:
    """What each register byte becomes after ``2 ** doubling`` blocks of zero bytes."""
    if doubling == 0:
        return _tables()[0][[BLOCK - 1, BLOCK - 2, BLOCK - 3, BLOCK - 4]]
    half = _jump(doubling - 1)
    return _moved(half, half)


def _moved(registers: np.ndarray, jump: np.ndarray) -> np.ndarray:
    return np.bitwise_xor.reduce([jump[i][registers >> np.uint32(8 * i) & np.uint32(255)] for i in range(4)])


def _advance(registers: np.ndarray, blocks: np.ndarray) -> np.ndarray:
    """The registers after so many blocks of zero bytes."""
    out = registers.copy()
    for doubling in range(int(blocks.max(initial=0)).bit_length()):
        far = (blocks >> doubling & 1).astype(bool)
        out[far] = _moved(out[far], _jump(doubling))
    return out


def crc32_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The CRC-32 of every span ``data[start:end]``; spans may overlap but not be empty."""
    if not len(starts):
        return np.zeros(0, np.uint32)
    added, zeros = _tables()
    lengths = ends - starts
    distance = np.repeat(ends, lengths) - 1 - (at := ranges(starts, lengths))
    values = added.ravel()[distance % BLOCK * 256 + data[at]]
    first = np.cumsum(lengths) - lengths
    if lengths.max() <= BLOCK:
        joined = np.bitwise_xor.reduceat(values, first)
    else:
        opens = distance % BLOCK == BLOCK - 1
        opens[first] = True
        opens = np.flatnonzero(opens)
        parts = _advance(np.bitwise_xor.reduceat(values, opens), distance[opens] // BLOCK)
        joined = np.bitwise_xor.reduceat(parts, np.searchsorted(opens, first))
    return joined ^ _advance(zeros[lengths % BLOCK], lengths // BLOCK) ^ _ALL
