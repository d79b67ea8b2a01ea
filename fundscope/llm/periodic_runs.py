"""Find stretches of text that repeat the same words over and over, and collapse them.

All suffixes of a text are sorted. Neighbours that share their first words are united, the
longest shared beginnings first, while each class keeps its positions in text order. When two
positions become neighbours at a distance no longer than what they share, the text between
them repeats: they seed a run.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MIN_LENGTH = 6
MIN_EXPONENT = 4
# Texts are handled together up to this size, which bounds the memory of a task; a longer text
# is handled alone and takes about 20 times its size.
BLOCK_BYTES = 1 << 20
_RUNS = "array<struct<start:bigint,length:bigint,period:bigint>>"


def least_shared(min_length: int, min_exponent: int) -> int:
    """How many words the first two periods' suffixes of any wanted run share at least."""
    return min(max(min_length - q, (min_exponent - 1) * q) for q in range(1, min_length + 1))


def _repeated(ids: np.ndarray, owner: np.ndarray, length: int) -> np.ndarray:
    """Owners (texts) in which some ``length`` words in a row occur twice."""
    n = len(ids) - length + 1
    if n < 2:
        return owner[:0]
    window = owner[:n].astype(np.uint64)
    for k in range(length):
        window = (window ^ (window >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15)
        window += ids[k:k + n].astype(np.uint64)
    window, owner = window[owner[:n] == owner[length - 1:]], owner[:n][owner[:n] == owner[length - 1:]]
    order = np.argsort(window)
    same = window[order[1:]] == window[order[:-1]]
    return np.unique(owner[order[1:]][same])


def shared_beginnings(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes of ``ids`` in order, and how many elements each shares with the one before."""
    n = len(ids)
    levels = [np.unique(ids, return_inverse=True)[1].astype(np.int32)]
    while levels[-1].max() < n - 1:
        step, rank = 1 << (len(levels) - 1), levels[-1]
        key = (rank.astype(np.int64) + 1) * (n + 1)
        key[:-step] += rank[step:] + 1
        levels.append(np.unique(key, return_inverse=True)[1].astype(np.int32))
    suffix = np.argsort(levels[-1])
    left, right = suffix[:-1].copy(), suffix[1:].copy()
    shared = np.zeros(n, np.int64)
    for k in range(len(levels) - 2, -1, -1):
        inside = np.flatnonzero(np.maximum(left, right) + (1 << k) <= n)
        same = inside[levels[k][left[inside]] == levels[k][right[inside]]]
        shared[same + 1] += 1 << k
        left[same] += 1 << k
        right[same] += 1 << k
    return suffix, shared


def find_runs(ids: np.ndarray, min_length: int = MIN_LENGTH, min_exponent: int = MIN_EXPONENT) -> np.ndarray:
    """Rows (start, length, period) of all runs in a sequence of word numbers, by start and period.

    A run has its smallest period, spans ``min_exponent`` of them and ``min_length`` words at
    least, and cannot be extended. ``min_exponent`` is 2 or more.
    """
    if len(ids) < 2:
        return np.zeros((0, 3), np.int64)
    suffix, shared = shared_beginnings(ids)
    edges = np.flatnonzero(shared >= least_shared(min_length, min_exponent))
    edges = edges[np.argsort(-shared[edges], kind="stable")]
    parent: dict[int, int] = {}
    members: dict[int, list[int]] = {}
    seeds: list[tuple[int, int, int]] = []

    def root(x: int) -> int:
        while (up := parent.get(x, x)) != x:
            parent[x] = x = parent.get(up, up)
        return x

    for a, b, length in zip(suffix[edges - 1].tolist(), suffix[edges].tolist(),
                            shared[edges].tolist(), strict=True):
        a, b = root(a), root(b)
        large, small = members.pop(a, None) or [a], members.pop(b, None) or [b]
        if len(large) < len(small):
            a, b, large, small = b, a, small, large
        # Neighbours within either class were found when it was formed.
        for before, x, after in zip([-1, *small], small, [*small[1:], len(ids)]):
            k = bisect_left(large, x)
            if k and before < large[k - 1] and (x - large[k - 1]) * (min_exponent - 1) <= length:
                seeds.append((large[k - 1], length, x - large[k - 1]))
            if k < len(large) and large[k] < after and (large[k] - x) * (min_exponent - 1) <= length:
                seeds.append((x, length, large[k] - x))
        for x in small:
            insort(large, x)
        parent[b], members[a] = a, large
    found = np.array(seeds, np.int64).reshape(-1, 3)
    start, period = found[:, 0], found[:, 2]
    found[:, 1] += period
    first = (start == 0) | (ids[start - 1] != ids[start - 1 + period])
    found = found[first & (found[:, 1] >= min_length)]
    return found[np.lexsort((found[:, 2], found[:, 0]))]


def _blocks(texts: pa.Array):
    """Yield lists of the word lists of consecutive texts, about a megabyte at a time."""
    block, size = [], 0
    for text in texts:
        words = (text.as_py() or "").encode().split()
        size += sum(map(len, words))
        block.append(words)
        if size > BLOCK_BYTES:
            yield block
            block, size = [], 0
    if block:
        yield block


def _block_runs(block: list[list[bytes]], min_length: int, min_exponent: int) -> dict[int, np.ndarray]:
    """Runs of the texts that have any, by the text's place in the block."""
    ids = pa.array(list(chain.from_iterable(block)), pa.binary()).dictionary_encode().indices.to_numpy()
    size = np.array([len(words) for words in block])
    first = np.concatenate(([0], np.cumsum(size)))
    some = _repeated(ids, np.repeat(np.arange(len(block)), size), least_shared(min_length, min_exponent))
    if not len(some):
        return {}
    # All these texts are one sequence, with a number of its own after each text.
    parts = [np.append(ids[first[k]:first[k + 1]], len(ids) + k) for k in some]
    begins = np.concatenate(([0], np.cumsum([len(part) for part in parts])))
    runs = find_runs(np.concatenate(parts), min_length, min_exponent)
    place = np.searchsorted(begins, runs[:, 0], "right") - 1
    runs[:, 0] -= begins[place]
    return {int(some[k]): runs[place == k] for k in np.unique(place)}


def _without_runs(words: list[bytes], runs: np.ndarray) -> list[bytes]:
    drop = np.zeros(len(words) + 1, np.int64)
    np.add.at(drop, runs[:, 0] + runs[:, 2], 1)
    np.add.at(drop, runs[:, 0] + runs[:, 1], -1)
    return [words[k] for k in np.flatnonzero(np.cumsum(drop[:-1]) == 0)]


def with_runs(docs: DataFrame, *, text: str = "text", out: str = "repetition",
              min_length: int = MIN_LENGTH, min_exponent: int = MIN_EXPONENT) -> DataFrame:
    """Add struct column ``out``: ``runs`` (start, length, period in words) and ``collapsed``.

    Words are separated by white space (space, and tab to carriage return). A run is a
    stretch with a smallest period (words that far apart are equal) that spans at least
    ``min_exponent`` periods and ``min_length`` words, and that no neighbouring word extends.
    ``collapsed`` is the text with each run cut to its first period and words joined by one
    space. A null text counts as empty; both then are empty. A column named ``out`` is replaced.
    """

    @F.arrow_udf(f"struct<runs:{_RUNS},collapsed:string>")
    def repetition(texts: pa.Array) -> pa.Array:
        collapsed, rows, ends = [], [np.zeros((0, 3), np.int64)], [0]
        for block in _blocks(texts):
            found = _block_runs(block, min_length, min_exponent)
            for k, words in enumerate(block):
                runs = found.get(k, rows[0])
                collapsed.append(b" ".join(_without_runs(words, runs) if len(runs) else words))
                if len(runs):
                    rows.append(runs)
                ends.append(ends[-1] + len(runs))
        run = pa.StructArray.from_arrays(list(np.concatenate(rows).T.copy()), ["start", "length", "period"])
        return pa.StructArray.from_arrays(
            [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), run),
             pa.array(collapsed, pa.binary()).cast(pa.string())], ["runs", "collapsed"])

    return docs.withColumn(out, repetition(F.col(text)))


def strongest_run(runs: Column) -> Column:
    """The run of most periods; of equal ones the first, then that of the shortest period."""

    def stronger(a: Column, b: Column) -> Column:
        return F.when(a.isNull() | (b.length * a.period > a.length * b.period), b).otherwise(a)

    # Runs are ordered by start and period, so the first of equal ones is kept.
    return F.aggregate(runs, F.lit(None).cast(_RUNS[6:-1]), stronger)


def run_digests(docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: number of runs, the strongest one, and digests of all runs and the collapsed text."""
    found = with_runs(docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))).select(
        "doc_id", "repetition.*")
    lines = F.transform("runs", lambda r: F.concat_ws(",", r.start, r.length, r.period))
    best = F.col("best")
    return found.withColumn("best", strongest_run(F.col("runs"))).select(
        F.col("doc_id").alias(doc_id), F.size("runs").cast("long").alias("n_runs"), best.start.alias("start"),
        best.length.alias("length"), best.period.alias("period"),
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform(lines, lambda x: F.concat(x, F.lit("\n"))), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))
