"""Fingerprint documents with order MinHash, using built-in column functions only.

A document is a sequence of k-mers, here of up to three words, each numbered by how often it
has occurred so far. A hash spreads the numbered k-mers over 64 slots. Of each slot, the two
lowest are kept in their order in the text and hashed together. Two documents agree on a slot
if both the k-mers and their order are the same, so likeness follows edit distance.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fundscope.llm.columns import let
from fundscope.session import read_table

# A long holds a hash in its upper bits and the place of a word in the lower 27.
_PLACE = (1 << 27) - 1
_SLOT_SHIFT = 58
LONGEST_WORD = 32


def _hash_of(x: Column) -> Column:
    return x.bitwiseAND(F.lit(~_PLACE))


def _packed(hashed: Column, place: Column) -> Column:
    return _hash_of(hashed).bitwiseOR(place.bitwiseAND(F.lit(_PLACE)))


def _occurrences(ordered: Column) -> Column:
    """For packed k-mers in order of hash and place: how many equal ones come before each."""

    def first_of_run(x: Column, i: Column) -> Column:
        return F.when((i > 0) & (_hash_of(x) == _hash_of(F.get(ordered, i - 1))), 0).otherwise(i)

    def number(marks: Column) -> Column:
        # Running maximum of the marks: each step doubles how far back it looks.
        repeats = F.size(ordered) - F.size(F.filter(marks, lambda m: m > 0)) - 1
        steps = F.slice(F.array(*[F.lit(1 << k) for k in range(28)]), 1,
                        F.ceil(F.log2(repeats + 1)).cast("int"))
        begins = F.aggregate(steps, marks, lambda done, step: F.transform(
            done, lambda m, i: F.greatest(m, F.when(i >= step, F.get(done, i - step)))))
        return F.transform(begins, lambda m, i: i - m)

    return let(F.transform(ordered, first_of_run), number)


def fingerprint(text: Column) -> Column:
    """Array of ints, one per used slot: slot number and a 16-bit hash of its two k-mers.

    Equal texts have equal fingerprints. Null counts as empty; an empty text uses one slot.
    """

    def kmers(word: Column) -> Column:
        # The last k-mers are shorter: beyond the end there is null, which adds nothing.
        return F.sort_array(F.transform(word, lambda w, i: _packed(
            F.xxhash64(w, F.get(word, i + 1), F.get(word, i + 2)), i)))

    def numbered(ordered: Column) -> Column:
        return F.sort_array(F.zip_with(ordered, _occurrences(ordered), lambda x, n: _packed(
            F.xxhash64(_hash_of(x), n), x)))

    def slots(x: Column) -> Column:
        def slot(v: Column) -> Column:
            return F.shiftrightunsigned(v, _SLOT_SHIFT)

        def lowest_two(v: Column, i: Column) -> Column:
            second = F.get(x, i + 1)
            pair = F.when(slot(second) != slot(v), F.xxhash64(_hash_of(v))).when(
                v.bitwiseAND(F.lit(_PLACE)) > second.bitwiseAND(F.lit(_PLACE)),
                F.xxhash64(_hash_of(second), _hash_of(v))).otherwise(
                F.xxhash64(_hash_of(v), _hash_of(second)))
            used = F.shiftleft(slot(v), 16).bitwiseOR(F.shiftrightunsigned(pair, 48)).cast("int")
            return F.when((i == 0) | (slot(v) != slot(F.get(x, i - 1))), used)

        return F.filter(F.transform(x, lowest_two), lambda s: s.isNotNull())

    text = F.coalesce(text, F.lit(""))
    words = F.split(text, r"\s+")
    # Writing without spaces, and any other long stretch, counts by characters.
    characters = F.flatten(F.transform(words, lambda w: F.when(
        F.length(w) > LONGEST_WORD, F.split(w, "")).otherwise(F.array(w))))
    words = F.when(text.rlike(rf"\S{{{LONGEST_WORD + 1}}}"), characters).otherwise(words)
    words = F.transform(words, lambda w: F.xxhash64(w))
    return let(let(let(words, kmers), numbered), slots)


def likeness(left: Column, right: Column) -> Column:
    """Share of the slots used by either fingerprint on which both agree, from 0 to 1."""

    def used(slots: Column) -> Column:
        return F.transform(slots, lambda s: F.shiftright(s, 16))

    return F.size(F.array_intersect(left, right)) / F.size(F.array_union(used(left), used(right)))


def as_text(slots: Column) -> Column:
    """A fingerprint as a string of six hexadecimal digits per slot."""
    return F.array_join(F.transform(slots, lambda s: F.lpad(F.hex(s), 6, "0")), "")


def with_next(docs: DataFrame, doc_id: str, columns: list[str]) -> DataFrame:
    """Add ``next_<column>``: the values of the row with the next higher id, after the last the first.

    Rows are cut into ranges of ids, one per shuffle partition, at ids that occur. The first
    row of each range is also sent to the range before it, so every range is complete in
    itself and each row moves once. Rows without id are left out.
    """
    docs = docs.where(F.col(doc_id).isNotNull())
    value = docs.sparkSession.conf.get("spark.sql.shuffle.partitions")
    n = int(value) if str(value).isdigit() else 200
    cuts = docs.agg(F.min(doc_id), F.percentile_approx(doc_id, [k / n for k in range(1, n)] or [0.5])).first()
    firsts = sorted({cuts[0], *(cuts[1] or [])} - {None})
    bounds = F.array(*map(F.lit, firsts)).cast("array<bigint>")
    own = F.size(F.filter(bounds, lambda b: b <= F.col(doc_id)))
    before = F.when(own > 1, own - 1).otherwise(len(firsts))
    place = F.when(F.array_contains(bounds, F.col(doc_id)), F.array(
        F.struct(own.alias("range"), F.lit(False).alias("extra")),
        F.struct(before.alias("range"), F.lit(True).alias("extra")))).otherwise(
        F.array(F.struct(own.alias("range"), F.lit(False).alias("extra"))))
    order = Window.partitionBy("_place.range").orderBy("_place.extra", doc_id)
    placed = docs.withColumn("_place", F.explode(place))
    return placed.select("*", *[F.lead(c).over(order).alias(f"next_{c}") for c in columns]).where(
        "not _place.extra").drop("_place")


def document_fingerprints(spark: SparkSession, base: str) -> DataFrame:
    """Per document: its fingerprint, that of an edited copy, and how alike they are.

    The copy has its second half replaced by the beginning of the next document. The
    likeness to the next document itself is there for comparison.
    """
    docs = read_table(spark, base, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    docs = with_next(docs.withColumn("slots", fingerprint(F.col("text"))), "doc_id", ["text", "slots"])
    n = F.length("text")
    half = F.floor(n / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), n - half), F.substring("next_text", F.lit(1), half))
    docs = docs.select("doc_id", n.cast("long").alias("n_chars"), "slots", "next_slots", edited.alias("edited"))
    docs = docs.select("doc_id", "n_chars", "slots", "next_slots", F.sha2("edited", 256).alias("edited_sha256"),
                       fingerprint(F.col("edited")).alias("edited_slots"))
    return docs.select("doc_id", "n_chars", "edited_sha256", as_text(F.col("slots")).alias("fingerprint"),
                       as_text(F.col("edited_slots")).alias("edited_fingerprint"),
                       likeness(F.col("slots"), F.col("edited_slots")).alias("near_edited"),
                       likeness(F.col("slots"), F.col("next_slots")).alias("near_next"))
