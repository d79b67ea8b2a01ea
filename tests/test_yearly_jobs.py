"""The yearly jobs on series made up for the tests, and their laws on the small tables."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from fundscope.functions.linear import ridge_fit
from fundscope.operators import books, forecast, growth, quality
from fundscope.plans import jobs, tables
from fundscope.schema import FORECAST_DRIVERS, STUDY_VARIABLES, TOTAL


@pytest.fixture(scope="module")
def panel(spark, small_dir):
    return tables.panel(spark, small_dir).persist()


def test_growth_effects(spark):
    rows = [(1, 2010, 100.0, 50, 3.0), (1, 2011, 130.0, 50, 10.0), (1, 2013, 90.0, 50, 1.0),
            (1, 2014, 0.0, 50, 1.0), (1, 2015, 5.0, None, -100.0)]
    df = spark.createDataFrame(rows, f"fund_id long, year int, {TOTAL} double, insured long, inflation double")
    got = {r.year: r for r in growth.growth_effects(df).collect()}
    assert sorted(got) == [2011, 2014, 2015]
    r = got[2011]
    assert [round(x, 4) for x in (r.total_effect, r.price_effect, r.insured_effect, r.cost_effect)] == [
        0.2624, 0.0953, 0.0, 0.1671]
    assert r.main_driver == "cost"
    assert got[2014].total_effect is None and got[2014].main_driver is None
    assert got[2015].price_effect is None and got[2015].insured_effect is None


def test_drift_years_count_the_run(spark):
    values = [10.0] * 7 + [10.0, 90.0, 95.0, 99.0]
    df = spark.createDataFrame([(1, 2000 + 2 * i, v) for i, v in enumerate(values)],
                               "fund_id long, year int, v double")
    got = quality.drift_history(df, ["fund_id"], "year", "v").orderBy("year").collect()
    assert [r.drift_years for r in got] == [0] * 8 + [1, 2, 3]


def test_scenarios(spark, small_dir):
    got = jobs.scenario_forecast(spark, small_dir).toPandas()
    assert not got.empty
    for _, g in got.groupby(["fund_id", "step"]):
        s = g.set_index("scenario")
        assert len(s) == 3
        low, base, high = (s.loc[k] for k in ("low", "base", "high"))
        size = max(abs(s["forecast"]))
        assert (low["forecast"] + high["forecast"]) / 2 == pytest.approx(base["forecast"], abs=1e-9 * size)
        widths = s["upper"] - s["lower"]
        assert np.allclose(widths, widths.iloc[0], atol=1e-9 * size)
        assert base["change"] == 0
        assert high["change"] == pytest.approx(high["forecast"] / base["forecast"] - 1, rel=1e-9)


def test_book_owners(spark):
    funds = spark.createDataFrame([(1, "FAB-1", "XAA"), (2, "FAB-2", "XAB")],
                                  "fund_id long, fund_code string, country_code string")
    paths = ["/in/FAB-1/a.xlsx", "/in/FAB-1/a_rev2.xlsx", "/in/fab-2/b.xlsx", "/FAB-1/FAB-2/c.xlsx",
             "/in/FAB-2", "FAB-2.xlsx"]
    owners = books.book_owners(spark.createDataFrame([(p,) for p in paths + paths], "book_path string"),
                               funds)
    assert {r.book_path: (r.fund_id, r.reason) for r in owners.collect()} == {
        "/in/FAB-1/a.xlsx": (1, None), "/in/FAB-1/a_rev2.xlsx": (1, None),
        "/in/fab-2/b.xlsx": (None, "no_fund"), "/FAB-1/FAB-2/c.xlsx": (None, "several_funds"),
        "/in/FAB-2": (None, "no_fund"), "FAB-2.xlsx": (None, "no_fund")}
    assert [(r.fund_id, r.book_path) for r in books.counting_books(owners).collect()] == [
        (1, "/in/FAB-1/a_rev2.xlsx")]


def test_dashboard_of_some_years(spark, small_dir, panel, scratch):
    years = [2012, 2013, 2014, 2015, 2017, 2018, 2019, 2020, 2021]
    got = jobs.write_period_dashboard(spark, small_dir, scratch, "run", years).toPandas().set_index("fund_id")
    chosen = panel.filter(F.col("year").isin(years))
    drift = quality.panel_drift(chosen).toPandas().set_index("fund_id")
    assert sorted(got.index) == sorted(drift.index)
    assert (got["drift"] == drift.loc[got.index, "drift"]).all()
    assert (got["next_year"].dropna() <= 2022).all()
    known = got[got["best_model"].notna()]
    assert len(known) > 0
    assert all(m in text for m, text in zip(known["best_model"], known["report_md"]))
    assert not got["report_md"].str.contains("2016").any()


# --- screens, regressions and backtests on made-up series -------------------------

def _study_panel(spark, series: dict[str, np.ndarray]):
    n = len(next(iter(series.values())))
    frame = pd.DataFrame({"fund_id": 1, "year": np.arange(1900, 1900 + n)})
    for i, name in enumerate(STUDY_VARIABLES):
        frame[name] = series.get(name, np.arange(n) + float(i))
    return spark.createDataFrame(frame)


def test_driver_regression_finds_the_coefficients(spark):
    rng = np.random.default_rng(8)
    x = rng.normal(size=(60, 3)).cumsum(axis=0) * 100
    y = 5000 + x @ [3.0, -2.0, 0.5] + rng.normal(size=60).cumsum()
    frame = pd.DataFrame({"fund_id": 1, "year": np.arange(1960, 2020), TOTAL: y})
    frame[FORECAST_DRIVERS] = x
    df = spark.createDataFrame(frame)
    fit = forecast.sarimax_fit(df).first()
    assert np.allclose(fit.beta, [3.0, -2.0, 0.5], atol=0.01)
    assert fit.n == 60 and fit.last_year == 2019
    assert fit.aic == pytest.approx(-2 * fit.llf + 2 * 6)
    terms = {r.term: r for r in forecast.sarimax_diagnostics(df).collect()}
    assert terms["insured"].coef == pytest.approx(fit.beta[0])
    # Ordinary least squares on the differences has nearly the same error.
    dx, dy = np.diff(x, axis=0), np.diff(y)
    coef, ssr, *_ = np.linalg.lstsq(dx, dy, rcond=None)
    se = math.sqrt(ssr[0] / 59 * np.linalg.inv(dx.T @ dx)[0, 0])
    assert terms["insured"].std_err == pytest.approx(se, rel=0.25)
    assert terms["insured"].p_value < 1e-6 < terms["insured"].ljung_box_p


def test_backtest_prefers_what_fits(spark):
    rows = [(1, 2000 + i, 100.0 + 10 * i) for i in range(14)] + [(2, 2000 + i, 1.0) for i in range(5)]
    df = spark.createDataFrame(rows, f"fund_id long, year int, {TOTAL} double")
    got = {(r.fund_id, r.model): r for r in forecast.forecast_backtest(df).collect()}
    line = got[1, "ets"]
    assert (line.n_train, line.n_test) == (11, 3)
    assert line.rmse == pytest.approx(0, abs=1e-6) and line.r2 == pytest.approx(1)
    assert got[2, "arima"].status == got[2, "ets"].status == "too_short"


def test_timeline_joins_history_and_forecasts(spark, small_dir, panel):
    lines = jobs.forecast_timeline(spark, small_dir).toPandas()
    answers = jobs.forecast_expense_sarimax(spark, small_dir).toPandas()
    ahead = lines[lines.kind == "forecast"].merge(answers, on=["request_id", "year"], suffixes=("", "_a"))
    assert len(ahead) == len(answers) == (lines.kind == "forecast").sum()
    assert np.allclose(ahead["value"], ahead["forecast"]) and np.allclose(ahead["upper"], ahead["upper_a"])
    past = lines[lines.kind == "history"].merge(panel.toPandas(), on=["fund_id", "year"])
    sizes = panel.groupBy("fund_id").count().toPandas().set_index("fund_id")["count"]
    asked = answers.drop_duplicates("request_id")["fund_id"]
    assert len(past) == sizes.loc[asked].sum() and (past["value"] == past[TOTAL]).all()
