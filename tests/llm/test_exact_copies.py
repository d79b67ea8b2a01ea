"""Equal texts, against grouping in plain Python."""

from __future__ import annotations

import hashlib
import string
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from fundscope.llm import exact_copies, joins

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
TEXTS = ["Same text", "same TEXT", "same text ", None, "", "É", "é", "İ", "i̇", "\0", "long " * 60_000,
         *["copied very often"] * 300, *[f"only here {k}" for k in range(400)]]


def plain_marks(rows):
    groups = defaultdict(list)
    for doc, text in rows:
        groups[(text or "").translate(LOWER)].append(doc)
    out = []
    for text, ids in groups.items():
        known = [i for i in ids if i is not None]
        keep = max(known) if known else None
        out += [(i, keep, len(ids), i == keep, hashlib.sha256(text.encode()).hexdigest()) for i in ids]
    return sorted(out, key=str)


@pytest.mark.parametrize("max_filter_bytes", [1 << 20, 4096])
def test_marks_match_plain_grouping(spark, monkeypatch, max_filter_bytes):
    # More cells a text than usual, so that the smaller limit cuts the filter into slices.
    monkeypatch.setattr(exact_copies, "CELLS_PER_TEXT", 128)
    rows = list(enumerate(TEXTS)) + [(None, "same text"), (None, "no id"), (5, ""), (5, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").select(
        "doc_id", exact_copies.text_digest(F.col("text")).alias("digest"))
    got = exact_copies.mark_copies(docs, digest=F.col("digest"), max_filter_bytes=max_filter_bytes)
    columns = ["doc_id", "keep_id", "group_size", "kept", "text_sha256"]
    assert sorted(map(tuple, got.select(columns).collect()), key=str) == plain_marks(rows)


def test_most_single_texts_are_not_grouped(spark):
    digests = spark.range(20_000).select(F.unhex(F.sha2(F.col("id").cast("string"), 256)).alias("digest"))
    bitmaps = 20_000 * exact_copies.CELLS_PER_TEXT // joins.BITMAP_BITS + 1
    cells = exact_copies.repeated_cells(digests, bitmaps)
    assert cells.count() == bitmaps
    hit = digests.withColumn("bitmap", joins.bitmap_of(F.col("digest"), bitmaps)).join(cells, "bitmap")
    for shift in exact_copies.CELL_SHIFTS:
        hit = hit.where(joins.is_set(F.col("bits"), joins.bit_of(F.col("digest"), shift)))
    assert 0 < hit.count() < 20_000 * 0.08


def test_dropping_keeps_all_columns(spark):
    docs = spark.createDataFrame([(1, "a", 10, "x"), (2, "A", 20, "y"), (3, "b", 30, None)],
                                 "id long, body string, `row` int, `keep_id` string")
    got = exact_copies.drop_exact_copies(docs, doc_id="id", text="body")
    assert got.columns == docs.columns
    assert sorted(map(tuple, got.collect())) == [(2, "A", 20, "y"), (3, "b", 30, None)]


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert exact_copies.exact_copies(docs).count() == 0
    assert exact_copies.drop_exact_copies(docs).count() == 0


@pytest.mark.parametrize("max_filter_bytes", [joins.MAX_FILTER_BYTES, 0])
def test_matching_rows(spark, monkeypatch, max_filter_bytes):
    monkeypatch.setattr(joins, "MAX_FILTER_BYTES", max_filter_bytes)
    rows = spark.range(5000).select("id", F.lit("x").alias("key"), F.lit(1).alias("bits"))
    ids = spark.range(0, 10_000, 7).union(spark.createDataFrame([(None,)], "id long"))
    got = joins.matching_rows(rows, ids)
    assert got.columns == rows.columns
    assert sorted(r.id for r in got.collect()) == list(range(0, 5000, 7))
