"""Fast similarity sketches: one value per coordinate, every coordinate filled.

Each round throws every element of a set into one bin with a random value that
grows with the round, and a bin keeps its smallest value. The first ``size``
rounds choose bins at random, which fills nearly all of them in a round or two;
the next ``size`` rounds throw all elements into one fixed bin each, so no bin
can stay empty. Two sets agree in a coordinate with a probability equal to
their Jaccard similarity, and the number of agreements concentrates as it does
for independent draws.
"""

from __future__ import annotations

import numpy as np

from termlens.llm.words import mix


def sketches(elements: np.ndarray, bounds: np.ndarray, size: int) -> np.ndarray:
    """A row of ``size`` 64-bit values for each set ``elements[bounds[i]:bounds[i + 1]]``.

    An empty set has the largest value everywhere.
    """
    n_sets = len(bounds) - 1
    empty = np.iinfo(np.uint64).max
    out = np.full(n_sets * size, empty, np.uint64)
    first_bin = np.repeat(np.arange(n_sets) * size, np.diff(bounds))
    for round_no in range(2 * size):
        thrown = mix(elements ^ _round_key(round_no))
        if round_no < size:
            bins = first_bin + ((thrown >> np.uint64(32)) * np.uint64(size) >> np.uint64(32)).astype(np.int64)
        else:
            bins = first_bin + (round_no - size)
        # The round is the leading part of a value: earlier rounds always win.
        values = (thrown * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(16)) | np.uint64(round_no << 48)
        np.minimum.at(out, bins, values)
        open_sets = (out.reshape(n_sets, size) == empty).any(axis=1)
        again = open_sets[first_bin // size]
        if not again.any():
            break
        if not again.all():
            elements, first_bin = elements[again], first_bin[again]
    return out.reshape(n_sets, size)


def _round_key(round_no: int) -> np.uint64:
    return np.uint64((round_no + 1) * 0xD1342543DE82EF95 % (1 << 64))
