"""The trie of made-up conversations against a plain one."""

from __future__ import annotations

import hashlib
import random

from pyspark.sql import functions as F

from termlens.llm.prefix_trie import prefix_trie


def plain_trie(convs):
    """``{conv_id: [(role, text), ...]}`` to the expected rows."""
    members = {}
    for c, turns in convs.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(c)
    children = {}
    for node in members:
        if node:
            children.setdefault(node[:-1], []).append(node)
    totals = {}
    for node in sorted(members, key=len, reverse=True):
        below = [totals[c] for c in children.get(node, [])]
        own = (len(members[node]) - 1) * len(node[-1][1]) if node else 0
        totals[node] = (sum(x for x, _ in below) or 1, own + sum(x for _, x in below))
    return sorted(
        (
            min(m),
            len(node),
            min(members[node[:-1]]) if node else None,
            len(m),
            len(children.get(node, [])),
            *totals[node],
            hashlib.sha256(",".join(map(str, sorted(c for c in m if len(convs[c]) == len(node)))).encode()).hexdigest(),
        )
        for node, m in members.items()
    )


def test_equals_plain_trie(spark):
    rng = random.Random(6)
    convs = {}
    for c in range(400):
        old = convs[rng.randrange(c)] if c and rng.random() < 0.8 else []
        convs[c] = old[: rng.randrange(len(old) + 1)] + [(rng.choice(["user", ""]), rng.choice(["hi", "ß", "", "yes\nno"])) for _ in range(rng.randrange(4))]
    convs[400] = [("user", "long")] * 3000
    convs[401] = [("user", "long")] * 2999
    rows = [(c, t or None, role or None, text or None, "clash") for c, turns in convs.items() for t, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    rows.append((None, 1, "user", "nobody's", "clash"))
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, depth string")
    ids = spark.createDataFrame([(c,) for c in convs], "conv_id long")
    assert sorted(map(tuple, prefix_trie(turns, ids).collect()), key=lambda r: (r[0], r[1])) == plain_trie(convs)


def test_few_or_no_conversations(spark):
    turns = spark.createDataFrame([(5, 1, "user", "a"), (5, 1, "user", "a")], "conv_id long, turn int, role string, text string")
    assert sorted(map(tuple, prefix_trie(turns).collect())) == plain_trie({5: [("user", "a")] * 2})
    assert prefix_trie(turns.where(F.lit(False))).collect() == []
