"""Runs of repeated words, against a search that tries every period at every place."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from fundscope.llm import periodic_runs


def plain_runs(words, min_length=6, min_exponent=4):
    """Runs by start and period: for each period, stretches in which words that far apart are equal."""
    found = {}
    for period in range(1, len(words) // min_exponent + 1):
        i = 0
        while i + period < len(words):
            j = i
            while j + period < len(words) and words[j] == words[j + period]:
                j += 1
            if j > i and j + period - i >= max(min_length, min_exponent * period):
                found.setdefault((i, j + period - i), period)
            i = max(j, i + 1)
    return sorted((start, length, period) for (start, length), period in found.items())


def plain_collapse(words, runs):
    return " ".join(w for i, w in enumerate(words) if not any(s + p <= i < s + n for s, n, p in runs))


@pytest.mark.parametrize("limits", [(6, 4), (1, 2), (9, 3)])
def test_runs_match_plain_search(limits):
    rng = random.Random(7)
    for _ in range(700):
        words = [rng.randrange(rng.choice([1, 2, 2, 3, 8])) for _ in range(rng.randrange(60))]
        if len(words) > 8 and rng.random() < 0.5:
            start, period = rng.randrange(len(words)), rng.randrange(1, 6)
            words[start:] = [words[start:][k % period % len(words[start:])] for k in range(len(words) - start)]
        got = periodic_runs.find_runs(np.array(words, np.int64), *limits)
        assert [tuple(row) for row in got.tolist()] == plain_runs(words, *limits)


def made_texts():
    rng = random.Random(3)
    texts = [None, "", " \n ", "once", "ha " * 6, "ha " * 5, "one two " * 4, "one two " * 4 + "one",
             "ha ha " * 7, "\x1cx \x1cx\tx " * 9, "same same " * 4 + "end", "é è é è é è é è é"]
    for _ in range(60):
        words = [rng.choice("ab") for _ in range(rng.randrange(1, 80))]
        texts.append(rng.choice([" ", "\n", "  "]).join(words))
    return texts + ["a long text that repeats itself " * 3000, texts[-1]]


def test_texts_are_told_apart_and_collapsed(spark):
    texts = made_texts()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    for row in periodic_runs.with_runs(docs).collect():
        words = (row.text or "").encode().split()
        words = [w.decode() for w in words]
        runs = [tuple(r) for r in row.repetition.runs]
        if len(words) < 1000:
            assert runs == plain_runs(words)
        else:
            assert runs == [(0, 18_000, 6)]
        assert row.repetition.collapsed == plain_collapse(words, runs)


def test_strongest_run(spark):
    runs = [(0, 8, 2), (9, 9, 2), (20, 18, 4), (40, 6, 1), (50, 12, 2)]
    schema = "runs array<struct<start:bigint,length:bigint,period:bigint>>"
    rows = spark.createDataFrame([(runs,), (runs[:3],), ([],)], schema)
    got = [r[0] and tuple(r[0]) for r in rows.select(periodic_runs.strongest_run(F.col("runs"))).collect()]
    assert got == [(40, 6, 1), (9, 9, 2), None]


def test_digests(spark):
    docs = spark.createDataFrame([(1, "go go go go go go on"), (2, None)], "id long, body string")
    rows = {r.id: r for r in periodic_runs.run_digests(docs, doc_id="id", text="body").collect()}
    assert tuple(rows[1])[1:6] == (1, 0, 6, 1, 6000)
    assert tuple(rows[2])[1:6] == (0, None, None, None, None)
    empty = "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855"
    assert (rows[2].runs_sha256, rows[2].collapsed_sha256) == (empty, empty)
    assert periodic_runs.run_digests(docs.limit(0), doc_id="id", text="body").count() == 0
