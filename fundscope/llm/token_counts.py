"""Count the tokens of texts under a byte-level BPE vocabulary without producing token ids.

Each piece of a text (a word with its leading space, a number, punctuation, white space)
starts as a chain of single bytes. A heap gives the adjacent pair of lowest merge rank;
merging it shortens the chain by one. The count is the number of bytes less the merges.
"""

from __future__ import annotations

import heapq
import json
import os
import re

import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundscope.session import read_table

# How byte-level BPE vocabularies of this family cut a text into pieces.
PIECES = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# The same cut for texts in Latin script only, which the plain regular expressions do faster.
_LETTERS = "A-Za-zªµºÀ-ÖØ-öø-ɏ"
_LATIN_PIECES = re.compile(rf" ?[{_LETTERS}]+|'(?:s|t|re|ve|m|ll|d)| ?[0-9]+"
                           rf"| ?[^\s0-9{_LETTERS}]+|\s+(?!\S)|\s+")
_LATIN = re.compile("[\t-\r -~¡-±´-¸º»¿-ɏ‐-‧]*")
_ANY_PIECES = regex.compile(PIECES.replace(r"\s", r"\p{White_Space}").replace(
    r"\S", r"\P{White_Space}"))


def byte_symbols() -> list[str]:
    """The character that stands for each byte in the vocabulary file.

    Printable Latin-1 bytes stand for themselves, the others for U+0100 onwards.
    """
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b) if b in shown else chr(next(others)) for b in range(256)]


class PieceCounts(dict):
    """Token count of each piece seen, bounded in size; missing pieces are merged on demand."""

    def __init__(self, ranks: dict[tuple[int, int], tuple[int, int]], first: list[int],
                 limit: int = 400_000):
        super().__init__()
        self.ranks, self.first, self.limit = ranks, first, limit

    def __missing__(self, piece: str) -> int:
        if len(self) >= self.limit:
            self.clear()
        n = merged_length([self.first[b] for b in piece.encode()], self.ranks)
        if len(piece) <= 64:
            self[piece] = n
        return n


def merged_length(symbols: list[int], ranks: dict[tuple[int, int], tuple[int, int]]) -> int:
    """Length of a chain of symbols after all merges, lowest rank and leftmost first.

    ``ranks`` maps a pair of symbols to (rank, merged symbol).
    """
    n = count = len(symbols)
    if n < 2:
        return n
    get = ranks.get
    heap = [(found[0], i, found[1], a, b) for i, (a, b) in
            enumerate(zip(symbols, symbols[1:], strict=False)) if (found := get((a, b)))]
    if not heap:
        return n
    heapq.heapify(heap)
    pop, push = heapq.heappop, heapq.heappush
    after, before = list(range(1, n + 1)), list(range(-1, n - 1))
    while heap:
        _, i, new, a, b = pop(heap)
        j = after[i] if symbols[i] == a else n
        if j >= n or symbols[j] != b:
            continue  # one of the two was merged meanwhile
        symbols[i], symbols[j] = new, -1
        count -= 1
        k = after[i] = after[j]
        if k < n:
            before[k] = i
            if found := get((new, symbols[k])):
                push(heap, (found[0], i, found[1], new, symbols[k]))
        h = before[i]
        if h >= 0 and (found := get((symbols[h], new))):
            push(heap, (found[0], h, found[1], symbols[h], new))
    return count


class TokenCounter:
    """Token counts under the vocabulary of a ``tokenizer.json`` file (byte-level BPE)."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        ids = spec["model"]["vocab"]
        pairs = (m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"])
        ranks = {(ids[a], ids[b]): (r, ids[a + b]) for r, (a, b) in enumerate(pairs)}
        self.pieces = PieceCounts(ranks, [ids[s] for s in byte_symbols()])
        special = sorted((t["content"] for t in spec["added_tokens"]), key=len, reverse=True)
        self.special = re.compile("|".join(map(re.escape, special))) if special else None

    def count(self, text: str) -> int:
        """Tokens of a text; a special token's string counts as that one token."""
        n = 0
        parts = [text]
        if self.special and self.special.search(text):
            parts = self.special.split(text)
            n = len(parts) - 1
        for part in parts:
            cut = _LATIN_PIECES if _LATIN.fullmatch(part) else _ANY_PIECES
            n += sum(map(self.pieces.__getitem__, cut.findall(part)))
        return n


_COUNTERS: dict[str, TokenCounter] = {}


def count_tokens(docs: DataFrame, vocabulary: str, *, text: str = "text",
                 out: str = "n_tokens") -> DataFrame:
    """Add ``out``: the number of tokens of each text under the vocabulary file.

    ``vocabulary`` is the path of a byte-level BPE ``tokenizer.json`` on the machine that
    starts the job; Spark hands the file to the executors. No special tokens are added.
    Null and empty texts have 0 tokens. A column named ``out`` is replaced.
    """
    docs.sparkSession.sparkContext.addFile(vocabulary)
    name = os.path.basename(vocabulary)

    @F.arrow_udf("bigint")
    def count(texts: pa.Array) -> pa.Array:
        if name not in _COUNTERS:
            _COUNTERS[name] = TokenCounter(SparkFiles.get(name))
        counter = _COUNTERS[name]
        return pa.array([counter.count(t.as_py() or "") for t in texts], pa.int64())

    return docs.withColumn(out, count(F.col(text)))


def document_token_counts(spark: SparkSession, base: str, vocabulary: str | None = None,
                          limit: int = 512) -> DataFrame:
    """Per document: its UTF-8 bytes, its tokens, and whether they exceed ``limit``.

    The vocabulary defaults to ``byte_bpe_50k.json`` in the folder ``TOKENIZER_DIR`` names.
    """
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    counted = count_tokens(docs, vocabulary)
    return counted.select("doc_id",
                          F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                          "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
