"""Near-duplicate groups against a comparison of all pairs, and odd rows."""

from __future__ import annotations

import random
import re

import pytest

from termlens.llm import near_duplicates as nd


def plain(rows, size):
    """(id, set size, smallest reachable id) of every row, from all pairs."""
    sets = []
    for _, text in rows:
        folded = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        found = re.findall(r"[^\x20\x09-\x0D]+", folded)
        sets.append({tuple(found[i : i + size]) for i in range(max(1, len(found) - size + 1))} if found else set())
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and None not in (rows[i][0], rows[j][0]) and 100 * len(a & b) >= 80 * len(a | b):
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    least = {}
    for g, (i, _) in zip(group, rows):
        least[g] = i if i is None else min(i, least.get(g, i))
    return sorted(((i, len(s), least[g]) for (i, _), s, g in zip(rows, sets, group)), key=repr)


@pytest.mark.parametrize("block", [512, 5])
def test_equals_comparison_of_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(nd, "BLOCK", block)
    rng = random.Random(3)
    rows, text = [], []
    for i in range(120):
        if i % 30 == 0:
            text = [rng.choice("abcdefghijklmnopqrst") * rng.randint(1, 4) for _ in range(90)]
        # Each text differs a little from the one before: chains whose ends are far apart.
        text = list(text)
        text[rng.randrange(90)] = f"w{i}"
        rows.append((1000 - i, " ".join(text)))
    rows += [(2000 + i, rows[0][1].upper()) for i in range(40)]
    rows += [(1, None), (2, ""), (3, " \t\n"), (4, "two words"), (5, "TWO\twords "), (6, "é"), (7, "É"), (None, "two words"), (4, "two words"), (4, "others here")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'clash' AS n_shingles", "1 AS id", "2 AS component_id")
    found = nd.near_duplicate_groups(docs, shingle=4).collect()
    assert sorted(((r.doc_id, r.n_shingles, r.component_id) for r in found), key=repr) == plain(rows, 4)
    assert all(r.kept == (r.doc_id == r.component_id) for r in found)


def test_long_text_and_empty_table(spark):
    long = " ".join(map(str, range(200_000)))
    docs = spark.createDataFrame([(1, long), (2, long + " end"), (3, "else")], "doc_id long, text string")
    assert {r.doc_id: r.component_id for r in nd.near_duplicate_groups(docs).collect()} == {1: 1, 2: 1, 3: 3}
    assert nd.near_duplicate_groups(docs.limit(0)).collect() == []
