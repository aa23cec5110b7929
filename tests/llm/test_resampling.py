"""CRC-32 of spans against zlib, ordered positions, and the whole draw against plain Python."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from termlens.llm.crc import BLOCK, crc32_spans
from termlens.llm.resampling import resample
from termlens.llm.scan import numbered


def test_crc_equals_zlib():
    rng = np.random.default_rng(3)
    data = rng.integers(0, 256, 60_000).astype(np.uint8)
    lengths = np.concatenate([np.arange(1, 3 * BLOCK + 2), rng.integers(1, 30_000, 40)])
    starts = rng.integers(0, 30_000, len(lengths))
    found = crc32_spans(data, starts, starts + lengths).tolist()
    assert found == [zlib.crc32(data[s : s + n].tobytes()) for s, n in zip(starts, lengths)]
    assert len(crc32_spans(data, starts[:0], starts[:0])) == 0


def test_positions_in_a_group_over_many_tasks(spark):
    sizes = {None: 3, 1: 1, 2: 4000, 3: 2}
    rows = [(k, None if i == 0 else i, i % 7) for k, n in sizes.items() for i in range(n)]
    random.Random(1).shuffle(rows)
    df = spark.createDataFrame(rows, "k int, i int, other int").withColumn("digest", F.unhex(F.md5(F.col("i").cast("string").substr(-1, 1))))
    df = df.withColumn("digest", F.coalesce("digest", F.unhex(F.md5(F.lit("")))))
    found = numbered(df, ["k", "i"], "digest").collect()
    assert all(r.position == (r.i or 0) + 1 for r in found) and len(found) == len(rows)
    prefix = {(r.k, r.position): tuple(r.prefix) for r in found}
    assert len(set(prefix.values())) == 4000  # equal sequences have equal hashes, others don't
    assert all(tuple(r.before) == prefix.get((r.k, r.position - 1), (0, 0)) for r in found)
    assert numbered(df.limit(0), ["k", "i"]).count() == 0


def _words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def _plain(docs, target, longest, buckets, min_words, percent):
    def features(text):
        w = _words(text)
        return [zlib.crc32(" ".join(w[i : i + n]).encode()) % buckets for n in range(1, longest + 1) for i in range(len(w) - n + 1)]

    s, t = (Counter(b for text in texts for b in features(text)) for texts in (docs.values(), target))
    sizes = sum(s.values()), sum(t.values())

    def gain(b):
        return math.floor(1000 * math.log((t[b] + 1) * (sizes[0] + buckets) / ((s[b] + 1) * (sizes[1] + buckets))))

    rows = {}
    for i, text in docs.items():
        weight = sum(map(gain, features(text)))
        h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        rows[i] = [len(features(text)), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None]
    enough = sorted((i for i in docs if len(_words(docs[i])) >= min_words), key=lambda i: (-rows[i][2], i))
    for rank, i in enumerate(enough[: len(enough) * percent // 100], 1):
        rows[i][3] = rank
    return rows


def test_draw_equals_plain_computation(spark):
    rng = random.Random(5)
    pool = ["Red", "grün", "blue2", "x" * 300, "été", "stop", "I", "go"]
    texts = {i: " ,.\n"[i % 4].join(rng.choices(pool, k=rng.randrange(40))) for i in range(300)}
    texts |= {300: None, 301: "", 302: "?! --", 303: "z" * 100_000}
    target = ["red blue2 go", "GO stop", None]
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").withColumn("rank", F.lit("clash"))
    items = spark.createDataFrame([(t,) for t in target], "text string")
    for longest in (1, 3):
        found = resample(docs, items, longest=longest, buckets=50, min_words=5, percent=30).collect()
        assert {r.doc_id: [*r[1:]] for r in found} == _plain(texts, target, longest, 50, 5, 30)
    assert resample(docs.limit(0), items).collect() == []
    assert resample(docs.withColumn("doc_id", F.lit(None).cast("long")), items.limit(0)).where("rank IS NOT NULL").count() > 10
