"""Group documents that are exact or near copies of each other.

A document is a set of shingles of five words, weighted by TF-IDF. Improved consistent
weighted sampling draws shingles such that two documents draw the same one with the
probability of their weighted Jaccard similarity. Documents that agree on a whole band of
draws are candidates; their true similarity decides, and linked documents form classes.
A first pass compares few pairs of each bucket of candidates. The members of buckets that
then still hold several classes are dealt anew by fresh, longer bands, which tell texts apart
that only share a passage. Where several classes still meet, all pairs between them are tried.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fundscope.llm.joins import join_groups, matching_rows
from fundscope.llm.words import mix, window_hashes, word_blocks
from fundscope.session import cut_lineage, read_table

SHINGLE = 5
SIMILARITY = 0.8
# 14 bands of 4 draws find a pair of similarity 0.8 with probability 0.999.
BANDS, ROWS = 14, 4
CELL_BITS = 18
# A bucket of candidates is cut into so many parts, so that none is too large for a task.
BUCKET_PARTS = 1024
# Mixed buckets are cut into parts of so many members, which are compared two by two.
PART_MEMBERS = 256
# 38 bands of 8 draws find a pair of similarity 0.8 with probability 0.999, too.
LONG_BANDS, LONG_ROWS = 38, 8
HOT_SHARE = 0.001
_CHUNK = 1024


class Draws(NamedTuple):
    """Tables of the random numbers that consistent weighted sampling assigns to shingles."""

    multiplier: np.ndarray
    rate: np.ndarray
    inverse_rate: np.ndarray
    shift: np.ndarray
    log_gamma: np.ndarray


def random_draws(seed: int = 5, n: int = BANDS * ROWS) -> Draws:
    rng = np.random.default_rng(seed)
    rate = rng.gamma(2, 1, 1 << 14)
    return Draws(rng.integers(1, 1 << 63, (n, 1), np.uint64) | np.uint64(1),
                 rate.astype(np.float32), (1 / rate).astype(np.float32),
                 rng.random(1 << 14, np.float32),
                 np.log(rng.gamma(2, 1, 1 << 16)).astype(np.float32))


def weighted_draws(shingle: np.ndarray, weight: np.ndarray, draws: Draws) -> np.ndarray:
    """One 64-bit value per draw: the shingle drawn from a weighted set, and its level."""
    n = len(draws.multiplier)
    best, out = np.full(n, np.inf, np.float32), np.zeros(n, np.uint64)
    log_weight = np.log(weight).astype(np.float32)
    every = np.arange(n)
    for at in range(0, len(shingle), _CHUNK):
        x = shingle[at:at + _CHUNK]
        random = x * draws.multiplier
        i = (random >> np.uint64(50)).astype(np.int64)
        rate, shift = draws.rate[i], draws.shift[i]
        level = np.floor(log_weight[at:at + _CHUNK] * draws.inverse_rate[i] + shift)
        value = draws.log_gamma[((random >> np.uint64(30)) & np.uint64(0xFFFF)).astype(np.int64)]
        value -= rate * (level - shift + 1)
        least = value.argmin(axis=1)
        lower = value[every, least] < best
        best[lower] = value[every, least][lower]
        drawn = mix(x[least] + level[every, least].astype(np.int64).view(np.uint64)
                    * np.uint64(0x9E3779B97F4A7C15))
        out[lower] = drawn[lower]
    return out


def weighted_shingles(texts: pa.Array, idf: np.ndarray
                      ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (text index, distinct shingles in order, weights) for the texts that have words.

    A shingle weighs its count times the mean inverse document frequency of its words. A
    text of fewer than five words is a single shingle.
    """
    for first, words in word_blocks(texts):
        hashes, _ = window_hashes(words, SHINGLE)
        word_idf = idf[words.hash >> np.uint64(64 - CELL_BITS)]
        total = np.concatenate(([0], np.cumsum(word_idf)))
        for k in range(len(words.first) - 1):
            a, b = int(words.first[k]), int(words.first[k + 1])
            if b - a >= SHINGLE:
                own = hashes[a:b - SHINGLE + 1]
                mean = (total[a + SHINGLE:b + 1] - total[a:b - SHINGLE + 1]) / SHINGLE
            elif b > a:
                own = np.bitwise_xor.reduce(mix(words.hash[a:b] + np.arange(b - a).astype(np.uint64)),
                                            keepdims=True)
                mean = np.array([word_idf[a:b].mean()])
            else:
                continue
            distinct, at, count = np.unique(own, return_index=True, return_counts=True)
            yield first + k, distinct, mean[at] * count


def inverse_document_frequencies(docs: DataFrame, text: str = "text") -> np.ndarray:
    """Inverse document frequency of words over all documents, by hashed word.

    Words share 262,144 cells, so the result has a fixed size; frequent words stand out.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, n = np.zeros(1 << CELL_BITS, np.int64), 0
        for batch in batches:
            n += batch.num_rows
            for _, words in word_blocks(batch.column(0)):
                cell = (words.hash >> np.uint64(64 - CELL_BITS)).astype(np.int64)
                owner = np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))
                once = np.unique(owner << CELL_BITS | cell) & ((1 << CELL_BITS) - 1)
                total += np.bincount(once, minlength=1 << CELL_BITS)
        cell = np.flatnonzero(total)
        yield pa.record_batch([pa.array(np.append(cell, -1)), pa.array(np.append(total[cell], n))],
                              names=["cell", "n"])

    counted = docs.select(text).mapInArrow(count, "cell long, n long")
    rows = counted.groupBy("cell").agg(F.sum("n").alias("n")).toPandas()
    total = np.ones(1 << CELL_BITS)
    words = rows[rows["cell"] >= 0]
    total[words["cell"]] = words["n"]
    return np.log1p(rows.loc[rows["cell"] < 0, "n"].sum() / total).astype(np.float32)


def _band_hashes(drawn: np.ndarray) -> np.ndarray:
    """One hash for each row of draws."""
    band = drawn[:, 0].copy()
    for k in range(1, drawn.shape[1]):
        band = mix(band) + drawn[:, k]
    return mix(band).view(np.int64)


def _signatures(idf, draws):
    """Column function: the band hashes of a text, or null for a text without words."""

    @F.arrow_udf("array<bigint>")
    def sign(texts: pa.Array) -> pa.Array:
        out: list[np.ndarray | None] = [None] * len(texts)
        for k, shingle, weight in weighted_shingles(texts, idf.value):
            out[k] = _band_hashes(weighted_draws(shingle, weight, draws).reshape(BANDS, ROWS))
        return pa.array(out, pa.list_(pa.int64()))

    return sign


def _long_signatures(idf, draws):
    """Column function: the hashes of the long bands and one byte of each draw."""
    kind = pa.struct([("bands", pa.list_(pa.int64())), ("draws", pa.binary())])

    @F.arrow_udf("struct<bands:array<bigint>,draws:binary>")
    def sign(texts: pa.Array) -> pa.Array:
        out: list[dict | None] = [None] * len(texts)
        for k, shingle, weight in weighted_shingles(texts, idf.value):
            drawn = weighted_draws(shingle, weight, draws)
            out[k] = {"bands": _band_hashes(drawn.reshape(LONG_BANDS, LONG_ROWS)),
                      "draws": drawn.astype(np.uint8).tobytes()}
        return pa.array(out, kind)

    return sign


def weighted_jaccard(a: np.ndarray, weight_a: np.ndarray, b: np.ndarray, weight_b: np.ndarray) -> float:
    """Similarity of two weighted sets, each given by distinct elements and their weights."""
    _, i, j = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    shared = np.minimum(weight_a[i], weight_b[j]).sum()
    return shared / (weight_a.sum() + weight_b.sum() - shared)


def _similarity(idf):
    """Column function: the weighted Jaccard similarity of two texts."""

    @F.arrow_udf("double")
    def similarity(left: pa.Array, right: pa.Array) -> pa.Array:
        out = np.zeros(len(left))
        for (k, a, wa), (m, b, wb) in zip(weighted_shingles(left, idf.value),
                                          weighted_shingles(right, idf.value), strict=True):
            assert k == m
            out[k] = weighted_jaccard(a, wa, b, wb)
        return pa.array(out)

    return similarity


def candidate_pairs(signed: DataFrame) -> DataFrame:
    """Distinct pairs (a, b), b < a, of ids that share a band of an (id, bands) table.

    In a bucket, each id is paired with the bucket's lowest and with the one before it, so
    pairs grow in proportion to the ids. Buckets are cut into parts by a hash of the id;
    then the lowest ids of the parts are paired in the same way.
    """
    row = signed.select("id", F.posexplode("bands").alias("band", "hash"))
    row = row.withColumn("part", F.pmod(F.xxhash64("id"), F.lit(BUCKET_PARTS)))
    pairs = None
    for keys in (["band", "hash", "part"], ["band", "hash"]):
        order = Window.partitionBy(*keys).orderBy("id")
        row = row.select("*", F.first("id").over(order).alias("lowest"),
                         F.lag("id").over(order).alias("before"))
        found = row.where("lowest < id").select(
            F.col("id").alias("a"), F.explode(F.array("lowest", "before")).alias("b"))
        pairs = found if pairs is None else pairs.union(found)
        row = row.where("lowest = id").select("id", "band", "hash")
    return pairs.where("b < a").distinct()


def mixed_buckets(signed: DataFrame, classes: DataFrame) -> DataFrame:
    """(id, class_id, band, hash, parts) of the members of all buckets that hold several classes.

    ``signed`` has id and bands; an id missing in ``classes`` is a class of its own.
    """
    row = signed.join(classes, "id", "left").select(
        "id", F.coalesce("class_id", "id").alias("class_id"), F.posexplode("bands").alias("band", "hash"))
    mixed = row.groupBy("band", "hash").agg(
        F.count("*").alias("n"), F.min("class_id").alias("low"), F.max("class_id").alias("high"))
    return row.join(mixed.where("low < high").select(
        "band", "hash", F.ceil(F.col("n") / PART_MEMBERS).alias("parts")), ["band", "hash"])


def links_between_classes(members: DataFrame, idf, similarity: float) -> DataFrame:
    """Links (a, b) of ``similarity`` or more that join different classes.

    ``members`` are those of mixed buckets, with their texts and long draws. All pairs of a
    bucket are looked at; one is left out if its shared draws are four standard deviations below
    those of texts of ``similarity``, or if links already join its classes. So there are fewer
    links than members. Each two parts of a bucket meet in a group of their own, so groups stay
    small and spread over tasks.
    """
    n = LONG_BANDS * LONG_ROWS
    least = n * similarity - 4 * (n * similarity * (1 - similarity)) ** 0.5
    id_type = members.schema["id"].dataType.simpleString()

    def compare(group: pa.Table) -> pa.Table:
        draws = np.frombuffer(b"".join(group["draws"].to_pylist()), np.uint8).reshape(len(group), -1)
        owner = group["class_id"].combine_chunks().dictionary_encode().indices.to_numpy().copy()
        part, text = group["part"].to_numpy(), group["text"].combine_chunks()
        single = group["first"][0] == group["second"][0]
        sets: dict[int, tuple[np.ndarray, np.ndarray]] = {}

        def shingles(i: int) -> tuple[np.ndarray, np.ndarray]:
            if i not in sets:
                sets[i] = next(weighted_shingles(text.slice(i, 1), idf.value))[1:]
            return sets[i]

        left, right = [], []
        for i in range(len(group) - 1):
            j = i + 1 + np.flatnonzero((owner[i + 1:] != owner[i]) & (single | (part[i + 1:] != part[i])))
            for k in j[np.count_nonzero(draws[j] == draws[i], axis=1) >= least]:
                if owner[i] != owner[k] and weighted_jaccard(*shingles(i), *shingles(k)) >= similarity:
                    left.append(i)
                    right.append(k)
                    owner[owner == owner[k]] = owner[i]
        return pa.table({"a": group["id"].take(pa.array(left, pa.int64())),
                         "b": group["id"].take(pa.array(right, pa.int64()))})

    placed = members.withColumn("part", F.pmod(F.xxhash64("id"), "parts")).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).select(
        "id", "class_id", "text", "draws", "part", "band", "hash", F.least("part", "other").alias("first"),
        F.greatest("part", "other").alias("second"))
    return placed.groupBy("band", "hash", "first", "second").applyInArrow(compare, f"a {id_type}, b {id_type}")


def connected_classes(links: DataFrame) -> DataFrame:
    """(id, class_id) for all ids in an (a, b) table of links; a class is named by its lowest id.

    Alternates two steps that hang each id on the lowest id near it, until all classes are
    stars. Ids and links stay distributed; each round is written to the checkpoint folder.
    """
    links = cut_lineage(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                        .where("a > b").distinct())
    state = None
    while True:
        both = links.union(links.select("b", "a"))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        larger = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        own = lowest.where("low < a").select("a", F.col("low").alias("b"))
        spread = larger.union(own).where("a > b").distinct()
        lowest = spread.groupBy("a").agg(F.min("b").alias("low"))
        smaller = spread.join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        links = cut_lineage(smaller.union(lowest.select("a", F.col("low").alias("b")))
                            .where("a > b").distinct())
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return links.select(F.col("a").alias("id"), F.col("b").alias("class_id"))
        state = now


def near_duplicate_classes(docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text",
                           similarity: float = SIMILARITY) -> DataFrame:
    """(doc_id, class_id): one row per document; a class is named by its lowest id.

    Equal texts are always in one class, and so are texts linked by a weighted Jaccard
    similarity of ``similarity`` or more. A null text is a class of its own. Other texts
    without words only match equal ones. Ids should be unique: rows with the same id count
    as one document. A row without id has no class. Other columns of ``docs`` are not read.
    """
    docs = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    sc = docs.sparkSession.sparkContext
    idf = sc.broadcast(inverse_document_frequencies(docs))
    sign = _signatures(idf, random_draws())
    signed = cut_lineage(docs.select("id", F.unhex(F.sha2("text", 256)).alias("digest"),
                                     sign("text").alias("bands")))
    copies = cut_lineage(signed.where("digest is not null").groupBy("digest").agg(
        F.min("id").alias("first_id"), F.count("*").alias("n"), F.any_value("bands").alias("bands")))
    distinct = copies.select(F.col("first_id").alias("id"), "bands")
    pairs = cut_lineage(candidate_pairs(distinct))
    # Only candidates' texts are moved, once; all later comparisons are among them.
    texts = cut_lineage(matching_rows(docs, pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()))
    left = texts.select(F.col("id").alias("a"), F.col("text").alias("text_a"))
    right = texts.select(F.col("id").alias("b"), F.col("text").alias("text_b"))

    def links(pairs: DataFrame) -> DataFrame:
        compared = pairs.join(left, "a").join(right, "b").select(
            "a", "b", _similarity(idf)("text_a", "text_b").alias("similarity"))
        return compared.where(F.col("similarity") >= similarity).select("a", "b")

    classes = connected_classes(links(pairs))
    members = mixed_buckets(distinct, classes).select("id").distinct()
    sign = _long_signatures(idf, random_draws(6, LONG_BANDS * LONG_ROWS))
    members = cut_lineage(texts.join(members, "id").select("id", "text", sign("text").alias("long")).select(
        "id", "text", "long.*"))
    if not members.isEmpty():
        classes = connected_classes(links(candidate_pairs(members)).union(classes.select("id", "class_id")))
        mixed = mixed_buckets(members, classes).join(members.select("id", "text", "draws"), "id")
        classes = connected_classes(links_between_classes(mixed, idf, similarity).union(
            classes.select("id", "class_id")))
    hot_size = int(signed.count() * HOT_SHARE)
    named = join_groups(signed.select("id", "digest"), copies.select("digest", "first_id", "n"), "digest", "n",
                        hot_size).select(F.col("id").alias("doc_id"), F.col("first_id").alias("id"))
    named = named.union(signed.where("digest is null").select("id", "id"))
    return named.join(classes, "id", "left").select(
        F.col("doc_id").alias(doc_id),
        F.when(F.col("doc_id").isNotNull(), F.coalesce("class_id", "id")).alias("class_id"))


def drop_near_duplicates(docs: DataFrame, *, doc_id: str = "doc_id", **options) -> DataFrame:
    """Keep one document of each class, the one of the lowest id, with all columns."""
    classes = near_duplicate_classes(docs, doc_id=doc_id, **options)
    surplus = classes.where(F.col(doc_id) != F.col("class_id")).select(doc_id)
    return docs.join(surplus, doc_id, "left_anti").select(*[f"`{c}`" for c in docs.columns])


def document_near_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Per document: the class of exact and near copies it belongs to."""
    return near_duplicate_classes(read_table(spark, base, "documents"))
