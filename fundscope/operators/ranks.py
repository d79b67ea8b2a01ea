"""Exact ranks and quantiles of groups of any size.

Values are sorted over all tasks by range, so that a large group spreads over many of them.
Each task numbers its own values, and the counts of the ranges before give the offset.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundscope.session import cut_lineage


def join_by(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Each left row with the right row of the same keys; null keys equal each other."""
    renamed = right.withColumnsRenamed({k: f"_{k}" for k in keys})
    same = reduce(Column.__and__, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys])
    return left.join(renamed, same).drop(*[f"_{k}" for k in keys])


def ranked_values(rows: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """(keys, value, n, below, total): how often each distinct value occurs in its group, how many
    of the group's values are lower, and how many there are. Null values are left out."""
    keys = list(keys)
    counted = rows.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count("*").alias("n"))
    placed = cut_lineage(counted.repartitionByRange(*keys, value).withColumn("_range", F.spark_partition_id()))
    group = Window.partitionBy(*keys)
    before = group.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = placed.groupBy(*keys, "_range").agg(F.sum("n").alias("_n")).select(
        *keys, "_range", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"),
        F.sum("_n").over(group).alias("total"))
    within = Window.partitionBy(*keys, "_range").orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    own = placed.withColumn("_upto", F.sum("n").over(within))
    return join_by(own, ranges, [*keys, "_range"]).select(
        *keys, value, "n", (F.col("_before") + F.col("_upto") - F.col("n")).alias("below"), "total")


def quantiles(ranked: DataFrame, keys: Sequence[str], value: str, shares: dict[str, float]) -> DataFrame:
    """Keys and one column per named share: the exact quantile, interpolated at share * (total - 1)."""

    def at(position: Column) -> Column:
        return F.max(F.when((F.col("below") <= position) & (position < F.col("below") + F.col("n")), F.col(value)))

    found = []
    for name, share in shares.items():
        place = F.lit(share) * (F.col("total") - 1)
        found += [at(F.floor(place)).alias(f"_{name}_low"), at(F.ceil(place)).alias(f"_{name}_high")]
    row = ranked.groupBy(*keys).agg(F.max("total").alias("total"), *found)
    return row.select(*keys, *[
        (F.col(f"_{name}_low") + (F.col(f"_{name}_high") - F.col(f"_{name}_low"))
         * F.pmod(share * (F.col("total") - 1), F.lit(1.0))).alias(name) for name, share in shares.items()])
