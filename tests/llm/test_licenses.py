"""License notices in long, odd and nearly right texts."""

from __future__ import annotations

import pytest

from termlens.llm.licenses import NOTICES, find_licenses


def test_notices_are_found_anywhere(spark):
    filler = [f"word{i}" for i in range(40)]
    rows, expected = [], []
    for name, notice in NOTICES:
        for at in (0, 3, 17, 40):
            rows.append((len(rows), " ".join([*filler[:at], notice.upper(), *filler[at:]]), "x"))
            expected.append([name])
    others = [None, "", "under the MIT", "Licensed under another License, Version 2.0 of it", "plain words " * 50_000, "a b c d e"]
    rows += [(len(rows) + i, text, "x") for i, text in enumerate(others)] + [(None, "\n".join(n for _, n in NOTICES), "x")]
    expected += [[]] * len(others)
    docs = spark.createDataFrame(rows, "doc_id long, text string, licenses string")
    found = {r.doc_id: r.licenses for r in find_licenses(docs).collect()}
    assert found.pop(None) == sorted({name for name, _ in NOTICES})
    assert [found[i] for i in range(len(expected))] == expected
    assert find_licenses(docs.limit(0)).collect() == []
    with pytest.raises(ValueError):
        find_licenses(docs, [("x", "too short")])


def test_short_notices_are_hardly_ever_missed(spark):
    # A single shingle each, among 1,000 different surroundings.
    notices = [(f"n{i}", " ".join(f"w{i}x{k}" for k in range(5))) for i in range(10)]
    rows = [(i, " ".join([*(f"a{i}b{k}" for k in range(5 + i % 7)), notices[i % 10][1], *(f"c{i}d{k}" for k in range(12))])) for i in range(1000)]
    found = find_licenses(spark.createDataFrame(rows, "doc_id int, text string"), notices).collect()
    assert all(r.licenses in ([], [f"n{r.doc_id % 10}"]) for r in found)
    assert sum(bool(r.licenses) for r in found) >= 998


def test_headers_of_common_licenses(spark):
    texts = {
        "GPL": "This program is free software: you can redistribute it and/or modify\n# it under the terms of the GNU General Public License as published by",
        "LGPL": "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation",
        "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public\n * License, v. 2.0. If a copy of the MPL was not distributed with this file",
        "ISC": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that",
        "CC-BY-SA-4.0": "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    }
    found = find_licenses(spark.createDataFrame(list(texts.items()), "doc_id string, text string")).collect()
    assert {r.doc_id: r.licenses for r in found} == {name: [name] for name in texts}


def test_texts_longer_than_a_block(spark):
    long = " ".join(f"word{i}" for i in range(131_082))
    rows = [(0, "Licensed under CC BY 4.0"), (1, f"{long} {NOTICES[0][1]}"), (2, ""), (3, long), (4, NOTICES[2][1])]
    found = find_licenses(spark.createDataFrame(rows, "doc_id int, text string").coalesce(1)).collect()
    assert {r.doc_id: r.licenses for r in found} == {0: ["CC-BY-4.0"], 1: ["Apache-2.0"], 2: [], 3: [], 4: ["MIT"]}
