"""Strict spans against plain regular expressions, loose ones, and odd texts."""

from __future__ import annotations

import hashlib
import re

from pyspark.sql import functions as F

from termlens.llm.personal_data import document_personal_data, learn_spans, personal_data

# Made-up personal data, right and nearly right.
TEXTS = [
    "mail a.b@c.example.org_d@e.fr or x@y, 🙂 z@q.de.",
    "hosts 10.0.0.1 and 256.1.1.1, 1.2.3.4.5.6.7.8 001.002.003.004",
    "card 4111 1111 1111 1111, 4111-1111-1111-1112, 4111111111111111 12 34",
    "call +1 (559) 555-3817 or +12 34 or +1 - (2) - 3.4, or +49 30 1234567-, +1 555 123 456",
    "write to jane(at)example.org or call 555-123-4567 today",
    None,
    "",
    "9" * 50_000 + " " + "a" * 200_000 + "@ " + "é" * 1000 + " +1 (559) 555-3817",
]


def luhn(digits):
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def plain(text):
    patterns = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+",
        "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }
    out = []
    for kind, pattern in patterns.items():
        for m in re.finditer(pattern, (text or "").replace("9" * 50_000, "x" * 50_000).replace("a" * 200_000, "é" * 200_000)):
            digits = re.sub("[^0-9]", "", m[0])
            right = {"email": True, "ip": all(int(p) <= 255 for p in m[0].split(".")) if kind == "ip" else 0, "card": 13 <= len(digits) <= 19 and luhn(digits), "phone": 9 <= len(digits) <= 15}
            if right[kind]:
                out.append(f"{kind}:{m.start()}:{m.end()}")
    return out


def test_spans(spark, tmp_path):
    rows = [(i, t) for i, t in enumerate(TEXTS * 12)] + [(None, TEXTS[0]), (0, TEXTS[3])]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = document_personal_data(spark, str(tmp_path)).collect()
    assert len(found) == len(rows)
    expected = sorted((-1 if i is None else i, hashlib.sha256(",".join(plain(t)).encode()).hexdigest()) for i, t in rows)
    assert sorted((-1 if r.doc_id is None else r.doc_id, r.base_sha256) for r in found) == expected
    assert [r.spans.split(",") for r in found if r.doc_id is None] == [plain(TEXTS[0])]
    by_id = {r.doc_id: r for r in found if r.doc_id}
    for i in range(1, len(TEXTS)):
        assert set(plain(TEXTS[i])) <= set(filter(None, by_id[i].spans.split(",")))
    assert by_id[4].n_email == by_id[4].n_phone == 0 and by_id[4].spans.split(",") == ["email:9:28", "phone:37:49"]


def test_no_documents(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    assert document_personal_data(spark, str(tmp_path)).collect() == []


def test_many_spans_in_one_text(spark):
    docs = spark.createDataFrame([(1, "1234 5678 9012 a " * 100_000 + "+1 (559) 555-3817")], "doc_id long, text string")
    assert personal_data(docs, lambda kind, features: F.lit(False)).first().phone == [(1_700_000, 1_700_017)]


def test_context_decides(spark):
    # Made-up numbers: cards follow "card", phones follow "call".
    cards = [(i, f"card 4111 1111 1111 {n}") for i, n in enumerate(["1111", "1129", "1137", "1145"] * 30)]
    phones = [(200 + i, f"call +1 559 555 {1000 + i}") for i in range(120)]
    accept = learn_spans(spark.createDataFrame(cards + phones, "doc_id long, text string"))
    asked = spark.createDataFrame([(1, "call 559-555-3817"), (2, "card 559-555-3817")], "doc_id long, text string")
    found = {r.doc_id: r.phone_all for r in personal_data(asked, accept).collect()}
    assert found == {1: [(5, 17)], 2: []}


def test_all_documents_teach(spark):
    # Made-up numbers in about 400 of 40,000 documents, none among those whose ids have the smallest hashes.
    number = F.when(F.col("doc_id") % 2 == 0, F.concat(F.lit("call +1 559 555 "), 1000 + F.col("doc_id") % 9000)).otherwise("card 4111 1111 1111 1111")
    docs = spark.range(40_000).withColumnRenamed("id", "doc_id")
    docs = docs.withColumn("text", F.when(F.xxhash64("doc_id") > int(0.98 * 2**63), number).otherwise("nothing"))
    asked = spark.createDataFrame([(1, "call 559-555-3817")], "doc_id long, text string")
    assert personal_data(asked, learn_spans(docs)).first().phone_all == [(5, 17)]
