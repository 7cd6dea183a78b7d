"""Fill-in-the-middle texts against slices in plain Python, and restored exactly."""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import functions as F

from vitalspark.llm import fill_in_middle as fim


def expected(text: str | None, id: int | None) -> tuple[str, str]:
    text, digest = text or "", sha256(f"1:{'' if id is None else id}".encode()).hexdigest()
    h = [int(digest[8 * i:8 * i + 8], 16) for i in range(4)]
    low, high = sorted((h[0] % (len(text) + 1), h[1] % (len(text) + 1)))
    prefix, middle, suffix = text[:low], text[low:high], text[high:]
    if not text or any(mark in text for mark in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return "plain", text
    if h[3] % 100 < 20:
        return "spm", f"<S>{suffix}<P>{prefix}<M>{middle}"
    return "psm", f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_forms_cuts_and_round_trip(spark):
    # Made up: short texts, so that parts are often empty, half sentinels, combining marks, and a very long text.
    texts = [None, "", "a", "é", "日本語", "a<P>b", "<P", "P>", "<S<M", "<>", "é" * 5, "😀 smile 😀", "\r\n\0x", "tea " * 300_000]
    rows = [(i, texts[i % len(texts)], "clash", 1) for i in range(60 * len(texts))] + [(None, "no id", "clash", 1), (3, "again", "clash", 1)]
    docs = spark.createDataFrame(rows[-400:], "doc_id long, text string, output string, cut int").repartition(4)
    moved = docs.withColumn("plan", fim.cuts(F.col("text"), F.col("doc_id")))
    moved = moved.withColumn("moved", fim.transformed(F.col("text"), F.col("plan")))
    moved = moved.withColumn("back", fim.restored(F.col("moved"), F.col("plan.form")))
    forms = set()
    for row in moved.collect():
        assert (row.plan.form, row.moved) == expected(row.text, row.doc_id)
        assert row.back == (row.text or "") and row.plan.n == len(row.back)
        forms.add(row.plan.form)
    assert forms == {"plain", "psm", "spm"}
    assert moved.limit(0).count() == 0


def test_exchange_of_neighbouring_blocks():
    data = bytearray(b"..abcde12--")
    fim.exchange(data, 2, 7, 9)
    assert data == b"..12abcde--"
    fim.exchange(data, 2, 4, 9)
    assert data == b"..abcde12--"
