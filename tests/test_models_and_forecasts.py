"""Laws of the regression, model and forecast jobs on the small tables."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from fundscope.operators import forecast, regression
from fundscope.plans import jobs, tables
from fundscope.schema import TOTAL


@pytest.fixture(scope="module")
def panel(spark, small_dir):
    return tables.panel(spark, small_dir).persist()


def test_standardised_ols_keeps_t_values(spark, panel):
    design = regression.differenced_design(panel)
    plain = regression.ols_inference(design).toPandas()
    scaled = regression.ols_inference(design, standardized=True).toPandas()
    sd = design.groupBy("fund_id").agg(*[F.stddev_pop(c).alias(c) for c in regression.D_DRIVERS]).toPandas()
    m = plain.merge(scaled, on=["fund_id", "term"], suffixes=("", "_z")).merge(sd, on="fund_id")
    m = m[(m["term"] != "const") & m["t_value"].notna()]
    assert len(m) > 0
    for _, r in m.iterrows():
        s = r[r["term"]]
        if s and s > 0:
            assert r["t_value_z"] == pytest.approx(r["t_value"], rel=1e-6)
            assert r["coef_z"] == pytest.approx(r["coef"] * s, rel=1e-6)


def test_forecast_requests_laws(spark, small_dir):
    fc = jobs.forecast_expense_sarimax(spark, small_dir).toPandas()
    if fc.empty:
        pytest.skip("no request is answerable on the smallest tables")
    assert (fc["lower"] <= fc["forecast"]).all() and (fc["forecast"] <= fc["upper"]).all()
    assert np.allclose((fc["lower"] + fc["upper"]) / 2, fc["forecast"], rtol=1e-9)


def test_request_validation(spark):
    # Made-up forecast requests, for the test.
    rows = [(1, 10, None, ["insured", "population", "beneficiaries"]),
            (1, 10, None, ["insured", "population", "beneficiaries"]),
            (2, 10, 25, ["insured", "population", "beneficiaries"]),
            (3, 10, 3, ["insured", "population"]),
            (4, 10, 3, ["insured", "population", "nowhere"]),
            (5, 10, 3, None)]
    df = spark.createDataFrame(rows, "request_id long, fund_id long, horizon int, drivers array<string>")
    got = {r.request_id: (r.horizon, r.reason) for r in forecast.validate_requests(df).collect()}
    assert got == {1: (6, None), 2: (25, "horizon_out_of_range"), 3: (3, "not_three_drivers"),
                   4: (3, "unknown_driver"), 5: (3, "no_drivers")}


def test_arima_short_series_marked(spark):
    df = spark.createDataFrame(pd.DataFrame({"fund_id": [1] * 5, "year": range(2010, 2015),
                                             TOTAL: [1.0, 2, 3, 4, 5]}))
    out = forecast.arima_forecast(df).collect()
    assert len(out) == 6 and all(r.status == "too_short" and r.forecast is None for r in out)


def _nearly_collinear(spark, features):
    """A fund made up for these tests: its first five years have almost linearly dependent features."""
    rows = [(31399.8, 4708., 11394., 45588., 66317.21), (34089.1, 5010., 13556., 41447., 81715.13),
            (29611.7, 4873., 12222., 45997., 86013.24), (37462.4, 5065., 13418., 43029., 68354.93),
            (32558.9, 5202., 13315., 48506., 75668.74), (33120.5, 5251., 13020., 47210., 79120.4),
            (34010.2, 5302., 13760., 46120., 80311.7), (35250.9, 5390., 13910., 49015., 84002.3)]
    return spark.createDataFrame([(1, 2011 + i, *r) for i, r in enumerate(rows)],
                                 ["fund_id", "year", *features, "total_expense"])
