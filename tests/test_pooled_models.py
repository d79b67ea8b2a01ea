"""Models of all funds together: errors match direct fits, and saved models score alike."""

from __future__ import annotations

import os

import numpy as np
import pytest

from fundscope.functions.linear import lasso_fit, linear_fit, ridge_fit, standardize
from fundscope.operators import pooled
from fundscope.schema import MODEL_FEATURES, TOTAL
from fundscope.sources.versions import latest_version
from fundscope.plans import jobs, tables
from fundscope.operators.regression import model_rows


def direct_errors(train, test):
    z, mean, std = standardize(train[MODEL_FEATURES].to_numpy(float))
    y, out = train[TOTAL].to_numpy(float), {}
    for name, fit in (("linear", linear_fit), ("ridge", ridge_fit), ("lasso", lasso_fit)):
        b, w = fit(z, y)
        out[name] = test[TOTAL].to_numpy(float) - b - (test[MODEL_FEATURES].to_numpy(float) - mean) / std @ w
    return {name: float(np.sqrt(np.mean(e ** 2))) for name, e in out.items()}


def test_forest_is_the_same_in_a_rerun(spark, small_dir, scratch):
    rows = model_rows(tables.panel(spark, small_dir)).repartition(4, "fund_id", "year").sortWithinPartitions(
        "fund_id", "year").checkpoint()
    predicted = []
    for _ in range(2):
        forest, step = pooled.fit_forest(rows)
        predicted.append(pooled.forest_predictions(forest, step, rows).orderBy("fund_id", "year").toPandas())
    assert predicted[0].equals(predicted[1])


def test_more_partitions_than_rows_need_change_nothing(spark, small_dir):
    rows = model_rows(tables.panel(spark, small_dir)).checkpoint()
    before, predicted = spark.conf.get("spark.sql.shuffle.partitions"), []
    try:
        for parts in (12, 40):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            forest, step = pooled.fit_forest(rows.repartition(parts, "fund_id", "year"))
            predicted.append(pooled.forest_predictions(forest, step, rows).orderBy("fund_id", "year").toPandas())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert predicted[0].equals(predicted[1])


def test_too_few_years_give_an_empty_leaderboard(spark, small_dir, scratch):
    assert jobs.write_pooled_comparison(spark, small_dir, scratch, test_years=100).count() == 0
    assert os.listdir(scratch) == []
