"""Find equal texts with a two-pass Bloom filter, using built-in column functions only.

The first pass counts how many texts hit each cell of a filter; the cells hit more than once
become a bitmap. The second pass looks every row up in it. A row with a cell of its own has a
text that occurs once, and passes straight through. Only the others are shuffled and grouped.
"""

from __future__ import annotations

import string
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundscope.llm.joins import (
    BITMAP_BITS,
    MAX_FILTER_BYTES,
    bit_of,
    bitmap_of,
    bitmaps_from,
    is_set,
    join_groups,
)
from fundscope.session import cut_lineage, read_table

# A text has two cells, at these parts of its hash.
CELL_SHIFTS = (0, 16)
# With 8 cells a text, one in twenty of the texts that occur once is shuffled all the same.
CELLS_PER_TEXT = 8
# A text with more than this share of the rows is hot; there are fewer than 1 / share of them.
HOT_SHARE = 0.001


def text_digest(text: Column) -> Column:
    """SHA-256 of a text whose letters A-Z are lower-cased; a null text counts as empty."""
    text = F.coalesce(text, F.lit(""))
    ascii_only = F.length(text) == F.octet_length(text)
    return F.unhex(F.sha2(F.when(ascii_only, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)), 256))


def repeated_cells(digests: DataFrame, bitmaps: int) -> DataFrame:
    """(bitmap, bits) of the cells that more than one row of a (digest) table hits."""
    hits = digests.select(bitmap_of(F.col("digest"), bitmaps).alias("bitmap"), F.explode(
        F.array(*[bit_of(F.col("digest"), shift) for shift in CELL_SHIFTS])).alias("bit"))
    # Counted within tasks first, so a text with very many copies sends a few rows.
    return bitmaps_from(hits.groupBy("bitmap", "bit").count().where("count > 1"))


def _grouped(rows: DataFrame, cells: DataFrame, bitmaps: int, hot_size: int) -> DataFrame:
    """Add keep_id and group_size to (row, id, digest); ``cells`` is small enough to broadcast."""
    looked_up = rows.withColumn("bitmap", bitmap_of(F.col("digest"), bitmaps)).join(
        F.broadcast(cells), "bitmap", "left")
    maybe = reduce(Column.__and__, [
        is_set(F.col("bits"), bit_of(F.col("digest"), shift)) for shift in CELL_SHIFTS])
    looked_up = looked_up.select("row", "id", "digest", F.coalesce(maybe, F.lit(False)).alias("maybe"))
    single = looked_up.where("not maybe").select(
        "row", "digest", "id", F.col("id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"))
    again = looked_up.where("maybe").drop("maybe")
    groups = cut_lineage(again.groupBy("digest").agg(F.max("id").alias("keep_id"),
                                                     F.count("*").alias("group_size")))
    return single.unionByName(join_groups(again, groups, "digest", "group_size", hot_size))


def mark_copies(docs: DataFrame, *, digest: Column, doc_id: str = "doc_id",
                max_filter_bytes: int = MAX_FILTER_BYTES) -> DataFrame:
    """Add keep_id, group_size, kept and text_sha256 to all rows, by the equality of ``digest``.

    Of rows with equal digests, the one with the largest id is kept. Ids should be unique: rows
    that share digest and id are marked alike. A null id is lower than any other; if a whole
    group has none, all of it is kept. Columns that have one of the four names are replaced.
    A filter that would be larger than ``max_filter_bytes`` is broadcast in slices, one by one.
    """
    rows = docs.select(F.struct(*[f"`{c}`" for c in docs.columns]).alias("row"),
                       F.col(doc_id).alias("id"), digest.alias("digest"))
    n = docs.count()
    bitmaps = n * CELLS_PER_TEXT // BITMAP_BITS + 1
    at_once = max(1, max_filter_bytes * 8 // BITMAP_BITS)
    parts = []
    for first in range(0, bitmaps, at_once):
        own = rows
        if bitmaps > at_once:
            own = rows.where(bitmap_of(F.col("digest"), bitmaps).between(first, first + at_once - 1))
        part = _grouped(own, repeated_cells(own.select("digest"), bitmaps), bitmaps, int(n * HOT_SHARE))
        parts.append(part if bitmaps <= at_once else cut_lineage(part))
    marks = {"keep_id": F.col("keep_id"), "group_size": F.col("group_size"),
             "kept": F.col("id").eqNullSafe(F.col("keep_id")), "text_sha256": F.lower(F.hex("digest"))}
    return reduce(DataFrame.unionByName, parts).select(
        *[F.col("row")[c].alias(c) for c in docs.columns if c not in marks],
        *[value.alias(name) for name, value in marks.items()])


def exact_copies(docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, keep_id, group_size, kept, text_sha256): one row per document, dropped ones too.

    Texts are equal if they differ at most in the case of the letters A-Z; null counts as
    empty. Texts are read once; from then on only ids and digests are handled.
    """
    digests = cut_lineage(docs.select(F.col(doc_id).alias("doc_id"), text_digest(F.col(text)).alias("digest")))
    return mark_copies(digests, digest=F.col("digest")).drop("digest").withColumnRenamed("doc_id", doc_id)


def drop_exact_copies(docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Keep one document of each group of equal texts, the one of the largest id, with all columns.

    Documents whose text occurs once are not shuffled.
    """
    packed = docs.select(F.struct(*[f"`{c}`" for c in docs.columns]).alias("doc"),
                         F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    marked = mark_copies(packed, digest=text_digest(F.col("text")))
    return marked.where("kept").select("doc.*")


def document_exact_copies(spark: SparkSession, base: str) -> DataFrame:
    """Per document: which document of equal text stays, and whether it is this one."""
    return exact_copies(read_table(spark, base, "documents"))
