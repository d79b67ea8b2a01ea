"""Stored models: forecasts without refitting, equal to those from the whole past."""

from __future__ import annotations

import os

import numpy as np
import pytest

from fundscope.functions.statespace import _profile, fit_arima111, forecast_arima111
from fundscope.operators import forecast, stored_forecasts
from fundscope.plans import jobs
from fundscope.schema import FORECAST_DRIVERS, TOTAL
from fundscope.sources import versions

SCHEMA = "scheme string, country string, year int, cost double, a double, b double"
KEYS = ["scheme", "country"]


def made_years(n):
    """Made-up yearly figures of three series; the second has a gap and a zero driver."""
    rng = np.random.default_rng(5)
    rows = []
    for k, name in enumerate("xyz"):
        drivers = 100 + rng.normal(2, 3, (n, 2)).cumsum(axis=0)
        cost = drivers @ [3.0, -1.0] + rng.normal(0, 4, n).cumsum()
        drivers[2, 0] = 0 if k == 1 else drivers[2, 0]
        rows += [(name, "XA", 2000 + i, float(cost[i]), *map(float, drivers[i])) for i in range(n)
                 if not (k == 1 and i == 4)]
    return rows


def refiltered(model, rows):
    """Level forecasts with the model's parameters, from the likelihood of the whole past."""
    y, x = np.array([r[3] for r in rows]), np.array([r[4:] for r in rows])
    beta = np.asarray(model["beta"])
    error = _profile(np.diff(y - x @ beta), None, model["phi"], model["theta"])["kf"]
    return {"phi": model["phi"], "theta": model["theta"], "sigma2": model["sigma2"], "beta": beta,
            "state": error["a_filt"][:, 0], "state_cov": error["p_filt"], "last_y": y[-1], "last_x": x[-1]}


def test_new_years_equal_a_fresh_filter_over_the_whole_past(spark):
    rows = made_years(16)
    years = stored_forecasts.complete_years(spark.createDataFrame(rows, SCHEMA), KEYS, "cost", ["a", "b"])
    models = stored_forecasts.fit_models(years.where("year < 2012"), KEYS)
    advanced = stored_forecasts.advance_models(models, years, KEYS)
    got = {(r.scheme, r.year): r.asDict() for r in advanced.collect()}
    assert sorted(got) == [(s, y) for s in "xyz" for y in range(2012, 2016)]
    latest = stored_forecasts.latest_models(advanced, KEYS)
    ahead = {(r.scheme, r.year): r for r in stored_forecasts.forecast_models(latest, KEYS).collect()}
    for name in "xyz":
        own = [r for r in rows if r[0] == name]
        for row in own[-4:]:
            model = got[name, row[2]]
            past = [r for r in own if r[2] < row[2]]
            mean, error = forecast_arima111(refiltered(model, past), 1, np.array([row[4:]]))
            assert model["forecast"] == pytest.approx(mean[0], rel=1e-9)
            assert model["upper"] - mean[0] == pytest.approx(forecast.Z95 * error[0], rel=1e-9)
            assert model["alert"] == (abs(row[3] - mean[0]) > forecast.Z95 * error[0])
        x = np.array([r[4:] for r in own])
        mean, error = forecast_arima111(refiltered(model, own), 6, forecast._project(x, 6))
        assert [ahead[name, 2016 + i].forecast for i in range(6)] == pytest.approx(list(mean), rel=1e-9)
        assert [ahead[name, 2016 + i].lower for i in range(6)] == pytest.approx(
            list(mean - forecast.Z95 * error), rel=1e-9)


def test_without_new_years_forecasts_equal_those_of_a_fit(spark):
    rows = made_years(12)
    years = stored_forecasts.complete_years(spark.createDataFrame(rows, SCHEMA), KEYS, "cost", ["a", "b"])
    models = stored_forecasts.fit_models(years, KEYS)
    assert stored_forecasts.advance_models(models, years, KEYS).count() == 0
    got = [r.forecast for r in stored_forecasts.forecast_models(models, KEYS).where("scheme = 'x'").sort(
        "year").collect()]
    own = [r for r in rows if r[0] == "x"]
    y, x = np.array([r[3] for r in own]), np.array([r[4:] for r in own])
    assert got == pytest.approx(list(forecast_arima111(fit_arima111(y, x), 6, forecast._project(x, 6))[0]))
    assert stored_forecasts.fit_models(years.where("year < 2007"), KEYS).count() == 0


def test_yearly_refresh_never_changes_what_is_stored(spark, small_dir, scratch):
    panel = jobs.shared_panel(spark, small_dir)
    first = {(r.fund_id, r.year): r for r in jobs.refresh_forecasts(
        panel.where("year <= 2022"), scratch, 2021).where("kind = 'new'").collect()}
    later = jobs.refresh_forecasts(panel, scratch, 2021)
    second = {(r.fund_id, r.year): r for r in later.where("kind = 'new'").collect()}
    assert first and first.items() <= second.items() and len(second) > len(first)
    once = jobs.update_stored_forecasts(spark, small_dir)
    assert sorted(map(str, once.collect())) == sorted(map(str, later.collect()))
    complete = panel.dropna(subset=[TOTAL, *FORECAST_DRIVERS])
    assert later.where("kind = 'future'").groupBy("fund_id").count().where("count <> 6").count() == 0
    assert later.where("kind = 'new'").join(complete, ["fund_id", "year"], "left_anti").count() == 0
    alerts = spark.read.parquet(os.path.join(versions.latest_version(spark, scratch), "alerts"))
    assert alerts.count() == later.where("alert").count()
    plan = stored_forecasts.forecast_models(alerts.sparkSession.read.parquet(
        os.path.join(versions.latest_version(spark, scratch), "models")))._jdf.queryExecution().toString()
    assert "fit(" not in plan
