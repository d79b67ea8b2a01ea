"""Words and word windows of many texts at once, as numpy arrays over their UTF-8 bytes.

A word is a run of ASCII letters (lower-cased), ASCII digits and any characters beyond
ASCII. Texts come as an Arrow array and are handled in blocks of about a megabyte, so
memory does not depend on the size of a batch.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20
_SEGMENT = 1 << 17
_BASE = 0x9E3779B97F4A7C15 | 1
_STEP = np.uint64(0xD6E8FEB86659FD93)

# Byte -> lower-cased byte, or 0 where a byte is not part of a word.
_FOLD = np.zeros(256, np.uint8)
for _b in [*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]:
    _FOLD[_b] = _b
_FOLD[0x41:0x5B] = np.arange(0x61, 0x7B)


def _powers(base: int) -> np.ndarray:
    out = np.full(_SEGMENT + 1, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_POWER, _INVERSE = _powers(_BASE), _powers(pow(_BASE, -1, 1 << 64))


class Words(NamedTuple):
    """Words of a block of texts; text ``i`` owns words ``first[i]:first[i + 1]``."""

    folded: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray
    hash: np.ndarray
    offset: np.ndarray


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all bits."""
    h = h ^ (h >> np.uint64(32))
    h *= _STEP
    h ^= h >> np.uint64(29)
    h *= _STEP
    return h ^ (h >> np.uint64(32))


def _word_hashes(folded: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Polynomial hash of each word, from prefix sums over segments of bounded length."""
    out = np.empty(len(start), np.uint64)
    k = 0
    while k < len(start):
        to = int(np.searchsorted(end, start[k] + _SEGMENT, "right"))
        if to <= k:
            word = folded[start[k]:end[k]].tobytes()
            out[k] = int.from_bytes(hashlib.blake2b(word, digest_size=8).digest(), "little")
            k += 1
            continue
        base = start[k]
        part = folded[base:end[to - 1]]
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(part * _POWER[:len(part)], out=sums[1:])
        s, e = start[k:to] - base, end[k:to] - base
        out[k:to] = (sums[e] - sums[s]) * _INVERSE[s]
        k = to
    return mix(out)


def word_blocks(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, Words]]:
    """Yield (index of the first text, words) for consecutive blocks of whole texts.

    A null text counts as empty.
    """
    if texts.null_count:
        texts = texts.fill_null("")
    if len(texts) == 0:
        return
    wide = pa.types.is_large_string(texts.type)
    _, offsets, data = texts.buffers()
    o = np.frombuffer(offsets, np.int64 if wide else np.int32)[
        texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    i = 0
    while i < len(texts):
        j = max(i + 1, int(np.searchsorted(o, o[i] + block_bytes, "right")) - 1)
        folded = _FOLD[raw[o[i]:o[j]]]
        at = o[i:j + 1] - o[i]
        inside = folded != 0
        begins, ends = inside.copy(), inside.copy()
        begins[1:] &= ~inside[:-1]
        ends[:-1] &= ~inside[1:]
        edge = at[:-1][at[:-1] < len(folded)]
        begins[edge] = inside[edge]
        edge = at[1:][at[1:] > 0] - 1
        ends[edge] = inside[edge]
        start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
        yield i, Words(folded, start, end, np.searchsorted(start, at),
                       _word_hashes(folded, start, end), at)
        i = j


def window_hashes(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every window of ``length`` words, and whether it lies in a single text."""
    n = max(0, len(words.hash) - length + 1)
    out = np.zeros(n, np.uint64)
    for k in range(length):
        out *= _STEP
        out += words.hash[k:k + n]
    whole = np.ones(n, bool)
    for k in range(1, length):
        cut = words.first[1:-1] - k
        whole[cut[(cut >= 0) & (cut < n)]] = False
    return mix(out), whole
