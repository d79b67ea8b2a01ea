"""Mix documents of several sources to target weights by systematic sampling.

Every document of a source is due the same number of copies. Summed up in a fixed order
and shifted by one random offset, these numbers cross integers; a document is taken once
for each integer crossed at its place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fundscope.llm.columns import free_name
from fundscope.session import cut_lineage, read_table

WEIGHTS = (5.0, 2.0, 1.0)
SHARE = 1.5
MAX_COPIES = 2.0
OFFSETS = 32
# A source's documents of similar size are numbered in so many parts, so that a source
# that holds much of the corpus is not numbered in one task.
PARTS = 64


def count_words(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit("[^ \\t-\\r]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: DataFrame, share: float = SHARE,
                   max_copies: float = MAX_COPIES) -> DataFrame:
    """Add ``target`` to a (source, source_size, ...) table with a (source, weight) table.

    The sources divide ``share`` times the total size by weight. None gets more than
    ``max_copies`` times its size; what is over goes to the others by weight. That is, each
    source gets its weight times one common level, or its maximum if that is less.
    """
    most = max_copies * F.col("source_size")
    each = sizes.join(weights.withColumnRenamed("source", "_source"),
                      F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    each = each.withColumn("full_at", most / F.col("weight"))
    # One row per source, so a single ordering of them is small.
    order = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    rest = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy(F.lit(0))
    total = share * F.sum("source_size").over(everything)
    filled = F.sum(most).over(order.rowsBetween(Window.unboundedPreceding, -1))
    each = each.withColumn("level", (total - F.coalesce(filled, F.lit(0.0)))
                           / F.sum("weight").over(rest))
    level = F.min(F.when(F.col("full_at") > F.col("level"), F.struct("full_at", "level"))).over(everything)
    return each.withColumn("level", level.level).withColumn(
        "target", F.coalesce(F.least(most, F.col("level") * F.col("weight")), most)
    ).drop("full_at", "level")


def copies_at(due: Column, number: Column, offset: Column) -> Column:
    """Integers crossed at a document's number when each document is due ``due`` copies."""
    return (F.floor(due * number + offset) - F.floor(due * (number - 1) + offset)).cast("long")


def sample_copies(docs: DataFrame, weights: DataFrame | None = None, *, share: float = SHARE,
                  max_copies: float = MAX_COPIES, seed: int = 3) -> DataFrame:
    """Copies to take of each row of a (doc_id, source, size) table.

    Returns doc_id, source, size, source_size, target and copies. Without a (source,
    weight) table, sources in order of their names, null last, weigh 5, 2, 1, repeating.
    Rows are numbered by size, so a sample covers all sizes alike; of 32 random offsets,
    each source uses the one whose sample comes nearest its target. The result depends only
    on the rows and the seed. Null is a source like others. Rows of size 0 add nothing. Rows
    that are equal in all columns are interchangeable.
    """
    docs = cut_lineage(docs.select("doc_id", "source", "size"))
    sizes = docs.groupBy("source").agg(F.sum("size").alias("source_size"))
    if weights is None:
        place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
        weights = sizes.select("source", F.element_at(F.array(*map(F.lit, WEIGHTS)),
                                                      place % len(WEIGHTS) + 1).alias("weight"))
    targets = source_targets(sizes, weights, share, max_copies).select(
        F.struct("source").alias("of"), "source_size", "target",
        F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0)).alias("due"))
    # A struct around the source makes null match null in joins by equality.
    keyed = docs.select("*", F.struct("source").alias("of"),
                        F.floor(8 * F.log2(F.col("size") + 1)).alias("size_class"),
                        F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(PARTS)).alias("part"))
    keys = ["of", "size_class", "part"]
    before = F.sum("n").over(Window.partitionBy("of").orderBy("size_class", "part")) - F.col("n")
    starts = keyed.groupBy(*keys).agg(F.count("*").alias("n")).select(*keys, before.alias("before"))
    within = Window.partitionBy(*keys).orderBy("size", F.xxhash64("doc_id", F.lit(seed)), "doc_id")
    numbered = keyed.join(starts, keys).withColumn(
        "number", F.col("before") + F.row_number().over(within)).join(targets, "of")
    numbered = cut_lineage(numbered.select("doc_id", "source", "of", "size", "source_size",
                                           "target", "due", "number"))

    def offset(k: int) -> Column:
        random = F.pmod(F.xxhash64("of", F.lit(seed), F.lit(k)), F.lit(1 << 30))
        return (random + 0.5) / (1 << 30)

    missed = [F.abs(F.sum(F.col("size") * copies_at(F.col("due"), F.col("number"), offset(k)))
                    - F.first("target")).alias(f"missed_{k}") for k in range(OFFSETS)]
    tried = numbered.groupBy("of").agg(*missed)
    best = F.array_min(F.array(*[F.struct(F.col(f"missed_{k}").alias("missed"), offset(k).alias("offset"))
                                 for k in range(OFFSETS)]))
    chosen = tried.select("of", best.offset.alias("offset"))
    return numbered.join(chosen, "of").select(
        "doc_id", "source", "size", "source_size", "target",
        copies_at(F.col("due"), F.col("number"), F.col("offset")).alias("copies"))


def mix_documents(docs: DataFrame, **options) -> DataFrame:
    """The mixed corpus: each document once per copy taken, numbered in column ``copy``.

    A column named ``copy`` is replaced. ``docs`` needs unique ids; a row without id is
    left out, as nothing could tell its copies apart.
    """
    sized = docs.where("doc_id is not null").select("doc_id", "source", count_words(F.col("text")).alias("size"))
    copy = free_name(docs, "copy")
    taken = sample_copies(sized, **options).where("copies > 0").select(
        "doc_id", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))).alias(copy))
    kept = [F.col(f"`{c}`") for c in docs.columns if c != "copy"]
    return docs.join(taken, "doc_id").select(*kept, F.col(copy).alias("copy"))


def document_mix(spark: SparkSession, base: str) -> DataFrame:
    """Per document: its size in words, its source's size and target, and the words taken."""
    docs = read_table(spark, base, "documents")
    sized = docs.select("doc_id", "source", count_words(F.col("text")).alias("size"))
    taken = sample_copies(sized)
    return taken.select("doc_id", "size", "source_size", "target",
                        (F.col("copies") * F.col("size")).alias("taken"), "source", "copies")
