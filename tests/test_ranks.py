"""Exact ranks and quantiles, also of one group that is spread over many tasks."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from fundscope.operators.ranks import join_by, quantiles, ranked_values

SHARES = {"q1": 0.25, "median": 0.5, "q3": 0.75, "top": 1.0}


@pytest.fixture()
def rows(spark):
    # One group holds nearly all rows, a third of them with the same value; one key is null.
    value = F.when(F.col("id") % 3 == 0, 7.0).otherwise(F.pmod(F.hash("id"), F.lit(100_000)) / 8)
    large = spark.range(60_000).select(F.lit("large").alias("k"), value.alias("v"))
    return large.union(spark.createDataFrame(
        [("one", 3.0), ("none", None), (None, 1.0), (None, 2.0), (None, 2.0)], "k string, v double"))


def test_quantiles_of_a_large_group(rows):
    ranked = ranked_values(rows, ["k"], "v").cache()
    found = {r.k: [r[c] for c in SHARES] for r in quantiles(ranked, ["k"], "v", SHARES).collect()}
    pdf = rows.where("v IS NOT NULL").toPandas()
    for key, expected in {"large": pdf[pdf["k"] == "large"]["v"], "one": [3.0], None: [1.0, 2.0, 2.0]}.items():
        assert found.pop(key) == pytest.approx(list(np.quantile(expected, list(SHARES.values()))), abs=1e-9)
    assert found == {}


def test_ranks(rows):
    ranked = ranked_values(rows, ["k"], "v")
    pdf = join_by(rows.where("v IS NOT NULL"), ranked, ["k", "v"]).toPandas()
    assert len(pdf) == 60_004
    large = pdf[pdf["k"] == "large"]
    assert (large["below"] == large["v"].rank(method="min") - 1).all() and (large["total"] == 60_000).all()


def test_a_large_group_spreads_over_tasks(spark, rows):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        parts = rows.where("v IS NOT NULL").distinct().repartitionByRange("k", "v").groupBy(
            F.spark_partition_id().alias("p")).count().collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert len(parts) > 4 and max(r["count"] for r in parts) < 15_000
