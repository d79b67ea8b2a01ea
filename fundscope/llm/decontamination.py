"""Find and remove passages of evaluation benchmarks in training documents.

The windows of ten words of all benchmark items form a hash set that every task holds.
Each document is scanned once, window by window; a window whose hash is in the set is
compared word for word before it counts.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from fundscope.llm.columns import free_name
from fundscope.llm.words import Words, window_hashes, word_blocks
from fundscope.session import cut_lineage, read_table

WINDOW = 10
OVERLAP = ("struct<n_words:bigint,n_hit:bigint,items:array<string>,"
           "spans:array<struct<start:bigint,end:bigint>>>")
_BITS = 22
_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


class WindowSet(NamedTuple):
    """Benchmark windows by length: a bitmap and sorted hashes to find them, words to verify."""

    by_length: dict[int, tuple[np.ndarray, np.ndarray]]
    items: dict[bytes, tuple[str, ...]]


def window_set(rows: list[tuple[object, str | None]], window: int = WINDOW) -> WindowSet:
    """Index the windows of (item id, text) rows; an item of fewer words is one window."""
    found: dict[bytes, set[str]] = {}
    hashes: dict[int, set[int]] = {}
    texts = pa.array([text for _, text in rows], pa.string())
    for first, words in word_blocks(texts):
        by_length: dict[int, np.ndarray] = {}
        for k in range(len(words.first) - 1):
            a, b = int(words.first[k]), int(words.first[k + 1])
            length = min(window, b - a)
            if not length:
                continue
            if length not in by_length:
                by_length[length] = window_hashes(words, length)[0]
            item = rows[first + k][0]
            for i in range(a, b - length + 1):
                ids = found.setdefault(_words_at(words, i, length), set())
                if item is not None:
                    ids.add(str(item))
                hashes.setdefault(length, set()).add(int(by_length[length][i]))
    index = {}
    for length, values in hashes.items():
        ordered = np.sort(np.fromiter(values, np.uint64, len(values)))
        bitmap = np.zeros(1 << _BITS, bool)
        bitmap[ordered >> np.uint64(64 - _BITS)] = True
        index[length] = bitmap, ordered
    return WindowSet(index, {k: tuple(v) for k, v in found.items()})


def _words_at(words: Words, i: int, length: int) -> bytes:
    part = words.folded[words.start[i]:words.end[i + length - 1]].tobytes()
    return b" ".join(w for w in part.split(b"\0") if w)


def scan_block(words: Words, index: WindowSet, earlier: list[dict | None]) -> list[dict]:
    """Overlap of each text of a block with the indexed items, added to ``earlier`` results."""
    n_texts = len(words.first) - 1
    change = np.zeros(len(words.hash) + 1, np.int64)
    items: list[set[str]] = [set(e["items"]) if e else set() for e in earlier]
    for k, e in enumerate(earlier):
        for span in e["spans"] if e else ():
            change[np.searchsorted(words.start, span["start"] + words.offset[k])] += 1
            change[np.searchsorted(words.start, span["end"] + words.offset[k])] -= 1
    for length, (bitmap, ordered) in index.by_length.items():
        hashes, whole = window_hashes(words, length)
        hit = np.flatnonzero(bitmap[hashes >> np.uint64(64 - _BITS)] & whole)
        at = np.minimum(np.searchsorted(ordered, hashes[hit]), len(ordered) - 1)
        hit = hit[ordered[at] == hashes[hit]]
        text_of = np.searchsorted(words.first, hit, "right") - 1
        for i, k in zip(hit.tolist(), text_of.tolist(), strict=True):
            ids = index.items.get(_words_at(words, i, length))
            if ids is not None:
                change[i] += 1
                change[i + length] -= 1
                items[k].update(ids)
    covered = np.cumsum(change[:-1]) > 0
    out = []
    total = np.concatenate(([0], np.cumsum(covered)))
    for k in range(n_texts):
        a, b = int(words.first[k]), int(words.first[k + 1])
        spans = []
        if total[b] > total[a]:
            edge = np.diff(np.concatenate(([0], covered[a:b].astype(np.int8), [0])))
            starts = words.start[a + np.flatnonzero(edge == 1)] - words.offset[k]
            ends = words.end[a + np.flatnonzero(edge == -1) - 1] - words.offset[k]
            spans = [{"start": int(s), "end": int(e)} for s, e in zip(starts, ends, strict=True)]
        out.append({"n_words": b - a, "n_hit": int(total[b] - total[a]),
                    "items": sorted(items[k]), "spans": spans})
    return out


def benchmark_overlaps(docs: DataFrame, items: DataFrame, *, text: str = "text",
                       item_id: str = "item_id", item_text: str = "text",
                       out: str = "overlap", window: int = WINDOW,
                       max_windows: int = 1 << 20) -> DataFrame:
    """Add struct column ``out``: what each document shares with the benchmark items.

    ``n_words`` words, ``n_hit`` of them inside an occurrence of an item's window,
    ``items`` (ids as sorted strings) and ``spans`` (byte offsets of the hit passages in
    the UTF-8 text). Documents keep all rows and columns; a column named ``out`` is
    replaced. Null and empty texts have no words and no hits. A null or empty item never
    matches; an item without id marks words but is not listed; repeated items count once.

    The hash set is held by the driver and sent to every task, so its size is checked: items
    of more than ``max_windows`` words are split into sets of about that size, each scanned in
    a pass of its own. A set of the default size takes about half a gigabyte.
    """
    items = items.select(F.col(item_id).alias("id"), F.col(item_text).alias("text"))
    size = items.agg(F.sum(F.regexp_count("text", F.lit(_WORD)))).first()[0] or 0
    passes = max(1, math.ceil(size / max_windows))
    sc = docs.sparkSession.sparkContext
    for k in range(passes):
        part = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(passes)) == k)
        index = sc.broadcast(window_set([(r.id, r.text) for r in part.collect()], window))

        before: Column = F.col(f"`{out}`") if k else F.lit(None).cast(OVERLAP)
        docs = docs.withColumn(out, _scanner(index)(F.col(text), before))
        if k < passes - 1:
            docs = cut_lineage(docs)
    return docs


def _scanner(index: Broadcast):
    """The scan for one window set as a column function of (text, earlier result)."""

    @F.arrow_udf(OVERLAP)
    def scan(texts: pa.Array, earlier: pa.Array) -> pa.Array:
        found: list[dict] = []
        for first, words in word_blocks(texts):
            known = earlier[first:first + len(words.first) - 1].to_pylist()
            found += scan_block(words, index.value, known)
        return pa.array(found, _ARROW)

    return scan


_ARROW = pa.struct([("n_words", pa.int64()), ("n_hit", pa.int64()),
                    ("items", pa.list_(pa.string())),
                    ("spans", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))])


@F.arrow_udf(StringType())
def without_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """The texts without the given byte spans; a line break marks each cut."""
    out = []
    for text, cuts in zip(texts.to_pylist(), spans.to_pylist(), strict=True):
        if text is not None and cuts:
            raw, kept, at = text.encode(), [], 0
            for cut in cuts:
                kept.append(raw[at:cut["start"]].strip())
                at = cut["end"]
            text = b"\n".join([*kept, raw[at:].strip()]).decode()
        out.append(text)
    return pa.array(out, pa.string())


def decontaminate(docs: DataFrame, items: DataFrame, *, remove: str = "documents",
                  text: str = "text", item_text: str = "text", min_words: int = 1, **options) -> DataFrame:
    """Drop contaminated documents, or with ``remove="spans"`` cut the shared passages out.

    Documents without any shared passage come back unchanged, with the same columns. Items of
    fewer than ``min_words`` words are passed over, as ordinary texts may hold them by chance.
    """
    if remove not in ("documents", "spans"):
        raise ValueError("remove must be 'documents' or 'spans'")
    items = items.where(F.regexp_count(item_text, F.lit(_WORD)) >= min_words)
    overlap = free_name(docs, "overlap")
    found = benchmark_overlaps(docs, items, text=text, item_text=item_text, out=overlap, **options)
    if remove == "documents":
        found = found.where(F.col(overlap)["n_hit"] == 0)
    else:
        found = found.withColumn(text, without_spans(F.col(text), F.col(overlap)["spans"]))
    return found.select(*[F.col(f"`{c}`") for c in docs.columns])


def benchmark_contamination(spark: SparkSession, base: str) -> DataFrame:
    """Per document: its words, those found in benchmark passages, and the items they are from."""
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    found = benchmark_overlaps(docs, read_table(spark, base, "benchmark"))
    return found.select("doc_id", "overlap").select(
        "doc_id", F.col("overlap.n_words"), F.col("overlap.n_hit"),
        F.size("overlap.items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "overlap.items"), 256).alias("items_sha256"),
        (F.col("overlap.n_hit") > 0).alias("contaminated"),
        F.col("overlap.spans").alias("spans"))
