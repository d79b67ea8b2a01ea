"""Hand-worked cases for the series operators, on small frames built here."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from fundscope.operators import growth, quality
from fundscope.operators.panel import row_total
from fundscope.sources import indicators


def series(spark, values, periods=None, key=1):
    periods = periods or list(range(1, len(values) + 1))
    return spark.createDataFrame([(key, p, None if v is None else float(v))
                                  for p, v in zip(periods, values)],
                                 "fund_id long, year int, v double")


def one(df):
    rows = df.collect()
    assert len(rows) == 1
    return rows[0]


def test_iqr_fences_and_count(spark):
    r = one(quality.iqr_outliers(series(spark, [1, 2, 3, 4, 5, 6, 7, 100]), ["fund_id"], "v"))
    assert (r.low, r.high, r.outlier_count) == (-2.5, 11.5, 1)


def test_iqr_short_series(spark):
    r = one(quality.iqr_outliers(series(spark, [1, 2, 3, 4, 5, 6, 7]), ["fund_id"], "v"))
    assert r.outlier_count == 0 and r.low is None and r.high is None


def test_drift(spark):
    r = one(quality.drift_check(series(spark, [10, 11, 9, 10, 10, 20, 21, 19]), ["fund_id"],
                                "year", "v"))
    assert r.drift is True
    assert r.mean_change == pytest.approx(1.0, abs=1e-6)
    assert r.var_change == pytest.approx(1.0, abs=1e-6)


def test_drift_too_short(spark):
    r = one(quality.drift_check(series(spark, [1.0] * 7), ["fund_id"], "year", "v"))
    assert (r.drift, r.mean_change, r.reason) == (False, None, "too_short")


def test_missing_periods(spark):
    df = series(spark, [1, 1, 1, 1], [1, 2, 2, 5])
    r = one(quality.missing_periods(df))
    assert list(r.missing_years) == [3, 4] and r.n_missing == 2


def test_duplicate_periods_counts_null_years_once(spark):
    # Made-up coverage returns with typed year labels, for the test.
    rows = [(1, 1, " 2015 "), (2, 1, "2015.0"), (3, 1, "FY2015"), (4, 1, None), (5, 1, "2016")]
    df = spark.createDataFrame(rows, "return_id long, fund_id long, year_label string")
    from fundscope.sources.coverage import duplicate_periods
    r = one(duplicate_periods(df))
    assert (r.n_rows, r.n_years, r.duplicate_years) == (5, 3, 2)


def test_compound_growth_ignores_gaps(spark):
    r = one(growth.compound_growth(series(spark, [100, 110, 121], [1, 2, 5]), ["fund_id"],
                                   "year", "v"))
    assert r.cagr == pytest.approx(0.10)


def test_mean_growth_drops_infinite(spark):
    r = one(growth.mean_growth(series(spark, [0, 5, 10]), ["fund_id"], "year", "v"))
    assert r.mean_growth == pytest.approx(1.0) and r.n_changes == 1


def test_mean_growth_drops_nulls_first(spark):
    r = one(growth.mean_growth(series(spark, [1, None, 2]), ["fund_id"], "year", "v"))
    assert r.mean_growth == pytest.approx(1.0)


def test_filled_growth(spark):
    df = series(spark, [1, None, 2])
    r = one(growth.filled_growth(df, ["fund_id"], "year", "v"))
    assert r.growth == pytest.approx(0.5)


def test_row_total_of_nulls_is_zero(spark):
    df = spark.createDataFrame([(None, None)], "a double, b double")
    assert df.select(row_total(["a", "b"]).alias("t")).first().t == 0.0


def test_constant_column_correlation_is_null(spark):
    from fundscope.functions.expr import safe_corr
    df = spark.createDataFrame([(1.0, 3.0), (1.0, 4.0), (1.0, 5.0)], "x double, y double")
    assert df.agg(safe_corr("x", "y").alias("r")).first().r is None


def test_driver_projection(spark):
    panel = spark.createDataFrame([(1, y, v, v, v) for y, v in [(1, 100.0), (2, 110.0), (3, 121.0)]],
                                  "fund_id long, year int, insured double, employed_population double, "
                                  "pensioners_general double")
    g = growth.driver_growth(panel)
    out = growth.driver_projection(panel, g, steps=2).filter(F.col("driver") == "insured")
    vals = [r.value for r in out.orderBy("step").collect()]
    assert vals == pytest.approx([133.1, 146.41])


def test_indicator_envelopes(spark):
    # Made-up stored responses of the statistics API for the test.
    rows = [(1, "XAA", "ECO.GDP.NOM.USD", 200, '[{}, null]'),
            (2, "XAA", "ECO.GDP.NOM.USD", 200, '[{}]'),
            (3, "XAA", "ECO.GDP.NOM.USD", 200, '[{}, [{"date": "2020", "value": 1.5}, {"value": 2}]]'),
            (4, "XAA", "ECO.GDP.NOM.USD", 502, '<html>Bad gateway</html>'),
            (5, "XAA", "ECO.GDP.NOM.USD", 200, '[{}, [{"date": "2021"')]
    df = spark.createDataFrame(rows, "response_id long, country_code string, indicator_code string, "
                                     "http_status int, body string").withColumn(
        "requested_at", F.current_timestamp())
    decoded = indicators.decode_indicator_responses(df).collect()
    assert [(r.response_id, r.year, r.value) for r in decoded] == [(3, 2020, 1.5)]
    rejected = {r.response_id: r.reason for r in indicators.rejected_responses(df).collect()}
    assert rejected == {2: "error_envelope", 4: "http_status", 5: "not_a_json_array"}


def test_cagr_null_for_nonpositive_endpoint(spark):
    r = one(growth.compound_growth(series(spark, [0, 5, 10]), ["fund_id"], "year", "v"))
    assert r.cagr is None and not math.isnan(r.last_value)


def test_numbers_beyond_double_are_not_numbers(spark):
    from fundscope.functions.expr import parse_double

    df = spark.createDataFrame([("1e999",), ("-1e999",), ("1e3",)], "t string")
    assert [r[0] for r in df.select(parse_double("t")).collect()] == [None, None, 1000.0]


def test_requests_need_three_named_drivers(spark):
    from fundscope.operators.forecast import validate_requests

    rows = [(1, 1, None, ["insured", None, "population"]), (2, 1, None, ["insured", "mean_salary", "population"])]
    df = spark.createDataFrame(rows, "request_id long, fund_id long, horizon int, drivers array<string>")
    assert {r.request_id: r.reason for r in validate_requests(df).collect()} == {1: "not_three_drivers", 2: None}
