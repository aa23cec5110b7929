"""Nearest codes against a plain comparison with all codes."""

from __future__ import annotations

import numpy as np
import pytest

from termlens.llm import nearest_codes as nc


def plain(codes, queries, k):
    out = []
    for query_id, a in set(queries):
        nearest = sorted((((a ^ b) & (2**64 - 1)).bit_count(), i) for i, b in set(codes))
        out += [(query_id, rank, i, d) for rank, (d, i) in enumerate(nearest[:k], 1)]
    return sorted(out)


@pytest.mark.parametrize("blocks", [(1 << 18, 1 << 14), (150, 7)])
def test_equals_plain_search(spark, monkeypatch, blocks):
    monkeypatch.setattr(nc, "CODE_BLOCK", blocks[0])
    monkeypatch.setattr(nc, "QUERY_BLOCK", blocks[1])
    values = np.random.default_rng(5).integers(-(2**63), 2**63, 300).tolist()
    codes = list(enumerate(values)) + [(1000 + i, values[0]) for i in range(200)] + [(2000 + i, values[1] ^ (1 << i % 60)) for i in range(90)] + [(3, values[3])]
    queries = [c for c in codes if c[0] % 20 == 0]
    tables = [spark.createDataFrame(x, "id long, code long") for x in (codes, queries)]
    assert sorted(map(tuple, nc.nearest_codes(*tables).collect())) == plain(codes, queries, 10)
    few = nc.nearest_codes(tables[0].where("id < 4"), tables[1].limit(2)).count()
    assert few == 8
    assert nc.nearest_codes(tables[0].limit(0), tables[1]).count() == nc.nearest_codes(tables[0], tables[1].limit(0)).count() == 0


def test_codes_of_odd_vectors(spark):
    rows = [(1, [1.0, 2.0], "x"), (2, [1.0, 2.0, 0.0], "x"), (3, None, "x"), (None, [1.0], "x"), (4, [], "x"), (5, [None, float("nan")], "x")]
    found = dict(map(tuple, nc.binary_codes(spark.createDataFrame(rows, "n long, v array<float>, code string"), "n", "v").collect()))
    assert found[1] == found[2] and found[4] == found[5] == 0 and set(found) == {1, 2, 4, 5}
