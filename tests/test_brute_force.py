"""Per-fund fits against a direct NumPy computation on the same rows."""

from __future__ import annotations

import math

import numpy as np
import pytest

from fundscope.operators import regression
from fundscope.plans import jobs, tables
from fundscope.schema import COVARIATES, VIF_REGRESSORS


@pytest.fixture(scope="module")
def design(spark, small_dir):
    return regression.differenced_design(tables.panel(spark, small_dir)).toPandas()


def _xy(g, cols):
    g = g.sort_values("year")
    x = np.column_stack([np.ones(len(g)), g[cols].to_numpy(float)])
    return x, g["d_total_expense"].to_numpy(float)


def test_ols_inference_and_fit_stats(spark, small_dir, design):
    inf = jobs.ols_inference(spark, small_dir).toPandas()
    fit = jobs.ols_fit_stats(spark, small_dir).toPandas().set_index("fund_id")
    checked = 0
    for fund, g in design.groupby("fund_id"):
        x, y = _xy(g, regression.D_DRIVERS)
        n, r = x.shape[0], np.linalg.matrix_rank(x)
        if n - r < 1:
            assert (inf[inf.fund_id == fund]["status"] == "too_short").all()
            continue
        coef = np.linalg.pinv(x) @ y
        resid = y - x @ coef
        ssr, sst = resid @ resid, ((y - y.mean()) ** 2).sum()
        se = np.sqrt(np.diag(ssr / (n - r) * np.linalg.pinv(x.T @ x)))
        rows = inf[inf.fund_id == fund].set_index("term").loc[regression.TERMS]
        assert np.allclose(rows["coef"].to_numpy(float), coef, rtol=1e-6, atol=1e-6 * np.abs(coef).max())
        assert np.allclose(rows["std_err"].to_numpy(float), se, rtol=1e-6)
        f = fit.loc[fund]
        assert f["r2"] == pytest.approx(1 - ssr / sst, rel=1e-9)
        llf = -n / 2 * (math.log(2 * math.pi) + math.log(ssr / n) + 1)
        assert f["aic"] == pytest.approx(-2 * llf + 2 * r, rel=1e-9)
        checked += 1
    assert checked > 0


def test_all_covariates_r2(spark, small_dir):
    panel = tables.panel(spark, small_dir)
    d = regression.differenced_design(panel, ["total_expense", *COVARIATES]).toPandas()
    got = jobs.ols_all_covariates(spark, small_dir).toPandas().set_index("fund_id")
    for fund, g in d.groupby("fund_id"):
        x, y = _xy(g, [f"d_{c}" for c in COVARIATES])
        r = np.linalg.matrix_rank(x)
        fitted = x @ np.linalg.lstsq(x, y, rcond=None)[0]
        sst = ((y - y.mean()) ** 2).sum()
        if len(y) - r < 1 or sst == 0:
            assert got.loc[fund, "status"] == "too_short"
        else:
            assert got.loc[fund, "r2"] == pytest.approx(1 - ((y - fitted) ** 2).sum() / sst, rel=1e-6)


def test_vif(spark, small_dir):
    rows = tables.panel(spark, small_dir).dropna(subset=VIF_REGRESSORS).toPandas()
    got = jobs.vif_table(spark, small_dir).toPandas()
    for fund, g in rows.groupby("fund_id"):
        if len(g) < 6:
            continue
        x = g[VIF_REGRESSORS].to_numpy(float)
        for j, name in enumerate(VIF_REGRESSORS):
            others = np.column_stack([np.ones(len(x)), np.delete(x, j, axis=1)])
            t = x[:, j]
            res = t - others @ np.linalg.lstsq(others, t, rcond=None)[0]
            r2 = 1 - (res @ res) / ((t - t.mean()) ** 2).sum()
            v = got[(got.fund_id == fund) & (got.variable == name)]["vif"].iloc[0]
            if r2 < 1 - 1e-9:
                assert v == pytest.approx(1 / (1 - r2), rel=1e-5)


def test_standardized_coefficients(spark, small_dir, design):
    got = jobs.standardized_coef_ranking(spark, small_dir).toPandas()
    for fund, g in design.groupby("fund_id"):
        if len(g) < 2:
            continue
        g = g.sort_values("year")
        z = g[regression.D_DRIVERS].to_numpy(float)
        sd = z.std(axis=0)
        z = (z - z.mean(axis=0)) / np.where(sd > 0, sd, 1)
        x = np.column_stack([np.ones(len(z)), z])
        coef = np.linalg.pinv(x) @ g["d_total_expense"].to_numpy(float)
        mine = got[got.fund_id == fund].set_index("variable").loc[regression.D_DRIVERS, "coef"].to_numpy()
        assert np.allclose(mine, coef[1:], rtol=1e-6, atol=1e-6 * max(1.0, np.abs(coef).max()))


def test_forecast_queries_match_direct_kernel_runs(spark, small_dir):
    from fundscope.functions.statespace import (fit_arima111, forecast_arima111, holt_fit,
                                               holt_forecast)
    panel = tables.panel(spark, small_dir).select("fund_id", "year", "total_expense").toPandas()
    arima = jobs.arima_forecast(spark, small_dir).toPandas()
    ets = jobs.ets_forecast(spark, small_dir).toPandas()
    for fund, g in panel.groupby("fund_id"):
        g = g.dropna().sort_values("year")
        y, last = g["total_expense"].to_numpy(float), int(g["year"].max())
        a = arima[arima.fund_id == fund].sort_values("step")
        e = ets[ets.fund_id == fund].sort_values("step")
        assert list(a["year"]) == list(range(last + 1, last + 7)) == list(e["year"])
        if len(y) >= 8:
            assert np.allclose(a["forecast"].to_numpy(float), forecast_arima111(fit_arima111(y), 6)[0],
                               rtol=1e-9)
        else:
            assert (a["status"] == "too_short").all()
        if len(y) >= 4:
            assert np.allclose(e["forecast"].to_numpy(float), holt_forecast(holt_fit(y), 6), rtol=1e-9)
        else:
            assert (e["status"] == "too_short").all()


def test_monthly_forecast_matches_direct_kernel_runs(spark, small_dir):
    from fundscope.functions.statespace import fit_arima111, forecast_arima111
    monthly = jobs.ledger_period_totals(spark, small_dir).toPandas()
    got = jobs.monthly_expense_forecast(spark, small_dir).toPandas()
    for fund, g in monthly.groupby("fund_id"):
        g = g.sort_values("month_index")
        y = g["total_amount"].to_numpy(float)
        mine = got[got.fund_id == fund].sort_values("step")
        assert list(mine["month_index"]) == list(range(int(g["month_index"].max()) + 1,
                                                       int(g["month_index"].max()) + 13))
        if len(y) >= 8:
            assert np.allclose(mine["forecast"].to_numpy(float),
                               forecast_arima111(fit_arima111(y), 12)[0], rtol=1e-9)
