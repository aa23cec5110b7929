"""License notices in texts, retrieved by MinHash bands and confirmed by exact containment.

A text's word shingles are read in windows of two, side by side. In every band a
window has the smaller of its shingles' hashes as its key, and a window that shares
a key with a window of a notice is looked at closely: the notice is reported where
enough of its own shingles stand around it. Even a notice of a single shingle among
strange words has a chance of 1/2 per band, and 12 bands miss it in 0.03 percent of
cases at most. An exact copy of a notice of three or more shingles is always retrieved, as
it holds a whole window. All of it is one column expression, so texts never leave the
JVM and are never shuffled.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from termlens.sources.tables import read_table

#: Telling words of common license notices. Names without a version stand for all versions.
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("GPL", "under the terms of the GNU General Public License"),
    ("LGPL", "under the terms of the GNU Lesser General Public License"),
    ("LGPL", "under the terms of the GNU Library General Public License"),
    ("AGPL", "under the terms of the GNU Affero General Public License"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("EPL", "under the terms of the Eclipse Public License"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    ("ISC", "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted"),
    ("Unlicense", "This is free and unencumbered software released into the public domain"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    ("CC-BY-4.0", "licensed under a Creative Commons Attribution 4.0 International License"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"),
    ("CC-BY-SA-4.0", "licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"),
    ("CC-BY-SA-3.0", "Licensed under CC BY-SA 3.0"),
    ("CC-BY-SA-3.0", "licensed under a Creative Commons Attribution-ShareAlike 3.0 Unported License"),
    ("CC-BY-NC-4.0", "licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"),
]
SHINGLE = 5
#: Shingles of a window, the step from one window to the next, and the keys of each.
WINDOW, STEP, BANDS = 2, 2, 12


def _shingles(text: Column) -> Column:
    words = F.filter(F.split(F.lower(text), "[^a-z0-9]+"), lambda w: w != "")
    # The words are wrapped once, so that they are not split again for every shingle.
    hashed = F.transform(F.array(words), lambda w: F.transform(w, lambda _, i: F.when(i + SHINGLE <= F.size(w), F.xxhash64(*(F.get(w, i + k) for k in range(SHINGLE))))))
    return F.filter(hashed[0], lambda h: h.isNotNull())


def _window_keys(shingles: Column, step: int, use: Callable[[Column, Column], Column]) -> Column:
    """``use(keys, start)`` for every window of ``shingles``; the first window starts ``STEP`` places before them.

    Places outside repeat the nearest shingle, which adds nothing to a window's set.
    """
    around = F.concat(F.array_repeat(F.get(shingles, F.lit(0)), STEP), shingles, F.array_repeat(F.get(shingles, F.size(shingles) - 1), WINDOW - 1))

    def keys(s: Column, start: Column) -> Column:
        return F.array(*(F.least(*(F.xxhash64(F.get(s, start + k), F.lit(band)) for k in range(WINDOW))) for band in range(BANDS)))

    def windows(s: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.size(s) - WINDOW, F.lit(step)), lambda start: use(keys(s, start), start - STEP))

    return F.when(F.size(shingles) > 0, F.transform(F.array(around), windows)[0])


def find_licenses(
    docs: DataFrame, notices: list[tuple[str, str]] = NOTICES, id_col: str = "doc_id", text_col: str = "text", percent: int = 80
) -> DataFrame:
    """``(id, licenses)`` for every row: the distinct names of the licenses whose notices stand in the text, in order.

    A notice counts where at least ``percent`` of its distinct five-word
    shingles stand within its own length around a window that shares a key with it. Words are runs of
    ASCII letters and digits in any case. Notices of fewer than five words are
    refused. Null and empty texts have no licenses; ids may be null or repeated.
    """
    spark = docs.sparkSession
    known = spark.createDataFrame(notices, "name string, notice string").select("name", _shingles(F.col("notice")).alias("s"))
    known = known.select("name", "s", F.flatten(_window_keys(F.col("s"), 1, lambda keys, _: keys)).alias("keys")).collect()
    if any(not notice.s for notice in known):
        raise ValueError(f"a notice needs {SHINGLE} words or more")
    of_notices = sorted({key for notice in known for key in notice["keys"]})

    shingles = F.col("s")
    rows = docs.select(F.col(id_col).alias("id"), _shingles(F.coalesce(F.col(text_col), F.lit(""))).alias("s"))
    places = _window_keys(shingles, STEP, lambda keys, start: F.when(F.exists(keys, lambda key: key.isin(of_notices)), start))
    rows = rows.select("id", "s", F.array_compact(places).alias("hits"))

    def stands_here(notice: Row) -> Callable[[Column], Column]:
        own, size = sorted(set(notice.s)), len(notice.s)

        def test(at: Column) -> Column:
            first = F.greatest(at - size, F.lit(0))
            near = F.slice(shingles, first + 1, at + WINDOW + size - first)
            return F.size(F.array_intersect(near, F.array(*map(F.lit, own)))) * 100 >= percent * len(own)

        return test

    found = [F.when(F.exists("hits", stands_here(notice)), F.lit(notice.name)) for notice in known]
    names = F.array_sort(F.array_distinct(F.array_compact(F.array(*found)))) if found else F.array().cast("array<string>")
    return rows.select(F.col("id").alias(id_col), names.alias("licenses"))


def document_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The license notices in every corpus document."""
    return find_licenses(read_table(spark, sf_dir, "documents"))
