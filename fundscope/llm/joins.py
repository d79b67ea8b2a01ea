"""Joins that do not shuffle rows without a match, nor gather a large group in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# ``bitmap_construct_agg`` builds bitmaps of so many bits.
BITMAP_BITS = 1 << 15
# With 16 bits an id, one in sixteen of the rows without a match passes the filter.
BITS_PER_ID = 16
MAX_FILTER_BYTES = 512 << 20


def bitmap_of(value: Column, bitmaps: int) -> Column:
    """Which of so many bitmaps holds the bits of a value."""
    return F.pmod(F.xxhash64(value), F.lit(bitmaps))


def bit_of(value: Column, shift: int = 0) -> Column:
    """The bit of a value in its bitmap; shifts 0 and 16 give independent ones."""
    return F.shiftrightunsigned(F.hash(value), shift).bitwiseAND(F.lit(BITMAP_BITS - 1)).cast("long")


def bitmaps_from(bits: DataFrame) -> DataFrame:
    """(bitmap, bits) from a (bitmap, bit) table."""
    return bits.repartition("bitmap").groupBy("bitmap").agg(F.bitmap_construct_agg("bit").alias("bits"))


def is_set(bits: Column, bit: Column) -> Column:
    byte = F.conv(F.hex(F.substring(bits, F.shiftright(bit, 3).cast("int") + 1, F.lit(1))), 16, 10)
    return F.getbit(byte.cast("long"), bit.bitwiseAND(F.lit(7)).cast("int")) == 1


def matching_rows(rows: DataFrame, ids: DataFrame, key: str = "id") -> DataFrame:
    """The rows whose ``key`` is in ``ids``, which has this one column.

    A bitmap of the ids, broadcast as long as it is small, keeps most other rows from being shuffled.
    """
    bitmaps = ids.count() * BITS_PER_ID // BITMAP_BITS + 1
    if bitmaps * BITMAP_BITS // 8 <= MAX_FILTER_BYTES:
        bits = ids.select(bitmap_of(F.col(key), bitmaps).alias("bitmap"), bit_of(F.col(key)).alias("bit"))
        looked_up = rows.select(F.struct(*[f"`{c}`" for c in rows.columns]).alias("row"), F.col(key).alias("key"))
        looked_up = looked_up.withColumn("bitmap", bitmap_of(F.col("key"), bitmaps)).join(
            F.broadcast(bitmaps_from(bits)), "bitmap")
        rows = looked_up.where(is_set(F.col("bits"), bit_of(F.col("key")))).select("row.*")
    return rows.join(ids, key, "left_semi")


def join_groups(rows: DataFrame, groups: DataFrame, key: str, size: str, hot_size: int) -> DataFrame:
    """Inner join with one row per group; groups with more than ``hot_size`` rows stay in place.

    ``size`` names the column of ``groups`` with their number of rows. As there are at most
    total / ``hot_size`` such groups, they are few enough to broadcast if that is a fixed share.
    """
    hot = F.broadcast(groups.where(F.col(size) > hot_size))
    return rows.join(hot, key).unionByName(
        rows.join(hot, key, "left_anti").join(groups.where(F.col(size) <= hot_size), key))
