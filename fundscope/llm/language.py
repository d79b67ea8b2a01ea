"""Identify the language of texts with error-correcting output codes.

Every language gets a codeword. For each bit of the code, a naive Bayes classifier over
hashed letter triples tells the languages with a 1 from those with a 0. A text gets the
language whose codeword fits the classifiers' margins at the lowest loss, where a bit
counts as much as it is known to separate that language. When a second codeword fits
nearly as well, the text is flagged as ambiguous.
"""

from __future__ import annotations

import math
import random
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundscope.llm.columns import free_name
from fundscope.llm.words import word_blocks
from fundscope.session import read_table

CELLS = 1 << 14
UNKNOWN = "und"
LANGUAGE = "struct<lang:string,score:double,ambiguous:boolean>"
_ARROW = pa.struct([("lang", pa.string()), ("score", pa.float64()), ("ambiguous", pa.bool_())])


class LanguageCode(NamedTuple):
    """Languages, their codewords (+1/-1), per-cell log odds and the weight of each bit."""

    languages: list[str]
    code: np.ndarray
    log_odds: np.ndarray
    scale: np.ndarray
    weight: np.ndarray


def codewords(n_languages: int, seed: int = 7) -> np.ndarray:
    """One row of +1/-1 per language; columns are distinct, not constant, no two opposite.

    Up to 10 log2(n) bits, or all possible columns where there are fewer.
    """
    possible = 2 ** max(0, n_languages - 1) - 1
    n_bits = min(possible, math.ceil(10 * math.log2(max(2, n_languages))))
    if n_bits == possible:
        columns = list(range(1, possible + 1))
    else:
        rng, chosen = random.Random(seed), set()
        while len(chosen) < n_bits:
            chosen.add(rng.getrandbits(n_languages - 1) or 1)
        columns = sorted(chosen)
    return np.array([[1 if c >> k & 1 else -1 for c in columns] for k in range(n_languages)],
                    np.float32).reshape(n_languages, n_bits)


def letter_triples(texts: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    """Yield (text index, hashed cells of its byte triples that centre on a letter)."""
    for first, words in word_blocks(texts):
        letters = np.where(words.folded >= 0x61, words.folded, 0).astype(np.uint32)
        padded = np.concatenate(([0], letters, [0])).astype(np.uint32)
        edge = words.offset
        for k in range(len(edge) - 1):
            part = padded[edge[k]:edge[k + 1] + 2].copy()
            part[0] = part[-1] = 0
            middle = part[1:-1]
            cell = (part[:-2] * np.uint32(0x9E3779B1) + middle * np.uint32(0x85EBCA77)
                    + part[2:] * np.uint32(0xC2B2AE3D))
            cell ^= cell >> np.uint32(15)
            cell *= np.uint32(0x2C1B3C6D)
            yield first + k, (cell >> np.uint32(18))[middle != 0]


def count_triples(labelled: DataFrame) -> DataFrame:
    """(lang, cell, n) over all rows of a (lang, text) table, summed within tasks first."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = batch.column(0).to_pylist()
            for k, cells in letter_triples(batch.column(1)):
                total = totals.setdefault(langs[k], np.zeros(CELLS, np.int64))
                total += np.bincount(cells, minlength=CELLS)
        for lang, total in totals.items():
            cell = np.flatnonzero(total)
            yield pa.record_batch([pa.array([lang] * len(cell), pa.string()),
                                   pa.array(cell, pa.int64()), pa.array(total[cell])],
                                  names=["lang", "cell", "n"])

    counted = labelled.select("lang", "text").mapInArrow(count, "lang string, cell long, n long")
    return counted.groupBy("lang", "cell").agg(F.sum("n").alias("n"))


def learn_languages(labelled: DataFrame) -> LanguageCode:
    """Learn from all rows with text and language; repeated rows count as often as they occur.

    What reaches the driver is one count per language and cell (at most 16,384 cells).
    """
    known = labelled.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    rows = count_triples(known).toPandas()
    languages = sorted(rows["lang"].unique())
    counts = np.zeros((len(languages), CELLS))
    counts[np.searchsorted(languages, rows["lang"]) if languages else [], rows["cell"]] = rows["n"]
    # Each language weighs the same, however much text it has.
    share = (counts + 0.5) / (counts + 0.5).sum(axis=1, keepdims=True)
    code = codewords(len(languages))
    ones = (code > 0).astype(float)
    with_one = ones.T @ share / np.maximum(ones.sum(axis=0), 1)[:, None]
    with_zero = (1 - ones).T @ share / np.maximum((1 - ones).sum(axis=0), 1)[:, None]
    log_odds = np.log(with_one / with_zero).T.astype(np.float32)
    expected = np.maximum(code * (share @ log_odds), 0)
    scale = np.maximum(expected.mean(axis=0), 1e-6) if len(languages) else np.zeros(0)
    weight = expected / np.maximum(expected.sum(axis=1, keepdims=True), 1e-9)
    return LanguageCode([str(x) for x in languages], code, log_odds, scale, weight)


def nearest_codeword(model: LanguageCode, cells: np.ndarray) -> tuple[str, float]:
    """The language of the codeword with the lowest weighted loss, and a score from 0 to 1."""
    if len(model.languages) < 2:
        return (model.languages[0], 1.0) if model.languages else (UNKNOWN, 0.0)
    count = np.bincount(cells, minlength=CELLS)
    used = np.flatnonzero(count)
    margin = count[used] @ model.log_odds[used] / max(1, len(cells)) / model.scale
    loss = (model.weight * np.logaddexp(0, -3 * model.code * margin)).sum(axis=1)
    best, second = np.argsort(loss, kind="stable")[:2]
    return model.languages[best], float(1 - loss[best] / max(loss[second], 1e-12))


def identify_languages(docs: DataFrame, model: LanguageCode, *, text: str = "text",
                       out: str = "language", ambiguous_below: float = 0.15) -> DataFrame:
    """Add struct column ``out``: ``lang``, ``score`` (0 to 1) and ``ambiguous``.

    The whole text decides, and nothing else. Null texts and texts without a letter get
    ``und`` with score 0. A column named ``out`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf(LANGUAGE)
    def identify(texts: pa.Array) -> pa.Array:
        found = []
        for k, cells in letter_triples(texts):
            # Bytes beyond ASCII may be letters or not, so only then look at the characters.
            if len(cells) and any(map(str.isalpha, texts[k].as_py() or "")):
                lang, score = nearest_codeword(shared.value, cells)
                found.append({"lang": lang, "score": score, "ambiguous": score < ambiguous_below})
            else:
                found.append({"lang": UNKNOWN, "score": 0.0, "ambiguous": True})
        return pa.array(found, _ARROW)

    return docs.withColumn(out, identify(F.col(text)))


def held_out() -> Column:
    """True for the fifth of the documents that language models do not learn from."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def keep_known_language(docs: DataFrame) -> DataFrame:
    """Drop documents in no recognisable language; fill in the language where none is given.

    Ambiguous documents stay: a text in two known languages is still usable text. Where no
    document names its language, there is none to recognise, and all texts with a letter stay.
    """
    model = learn_languages(docs.where(~held_out()))
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    language = free_name(docs, "language")
    found = identify_languages(docs, model, out=language)
    lang = F.coalesce(F.col("lang"), F.col(language)["lang"]).alias("lang")
    return found.where(F.col(language)["lang"] != UNKNOWN).select(
        *[lang if c == "lang" else F.col(f"`{c}`") for c in docs.columns])


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """Per document: its predicted language, learned from the documents not held out."""
    docs = read_table(spark, base, "documents")
    model = learn_languages(docs.where(~held_out()).select("lang", "text"))
    found = identify_languages(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out().alias("held_out"), "language").select(
        "doc_id", "held_out", F.col("language.lang").alias("lang_pred"),
        F.col("language.score").alias("score"), F.col("language.ambiguous").alias("ambiguous"))
