"""Large groups are fitted from a few rows, with the results of all their rows."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from fundscope.functions.linear import ols
from fundscope.operators import  regression
from fundscope.schema import COVARIATES

ROWS = 60_000


def made_rows(spark, columns):
    """Made-up rows: one fund with nearly all of them, and 20 small funds."""
    noise = [F.randn(k) * (k + 1) + 50 * k for k in range(len(columns))]
    rows = spark.range(ROWS).select(
        F.when(F.col("id") % 200 == 0, F.col("id") / 200 % 20 + 1).otherwise(0).cast("long").alias("fund_id"),
        F.col("id").alias("year"), *[x.alias(c) for x, c in zip(noise, columns, strict=True)])
    return rows.withColumn(columns[0], F.col(columns[1]) * 3 - F.col(columns[2]) + F.randn(99)).checkpoint()


def test_regressions_of_a_large_group_equal_those_of_all_rows(spark):
    design = made_rows(spark, [regression.D_TARGET, *regression.D_DRIVERS])
    inference = regression.ols_inference(design).where("fund_id = 0").toPandas().set_index("term").loc[regression.TERMS]
    stats = regression.ols_fit_stats(design).where("fund_id = 0").first()
    own = design.where("fund_id = 0").toPandas()
    x = np.column_stack([np.ones(len(own)), own[regression.D_DRIVERS]])
    want = ols(x, own[regression.D_TARGET].to_numpy())
    assert np.allclose(inference["coef"], want["coef"], rtol=1e-8, atol=1e-8)
    assert np.allclose(inference["std_err"], want["std_err"], rtol=1e-8)
    assert set(inference["n"]) == {len(own)} and stats.df_resid == want["df_resid"]
    assert stats.llf == pytest.approx(-len(own) / 2 * (np.log(2 * np.pi) + np.log(want["ssr"] / len(own)) + 1), rel=1e-10)


def test_collinear_covariates_of_a_large_group_are_recognised(spark):
    names = [f"d_{c}" for c in COVARIATES]
    rows = made_rows(spark, [regression.D_TARGET, *names]).withColumn(names[6], F.col(names[4]) + F.col(names[5]))
    got = regression._per_group(rows, regression._all_cov_fn, regression.ALL_COV_SCHEMA,
                                [regression.D_TARGET, *names]).where("fund_id = 0").first()
    assert got["rank"] == len(names) and 0.5 < got.r2 < 1
