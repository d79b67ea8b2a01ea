"""Numeric kernels against closed forms, known values and optimality conditions."""

from __future__ import annotations

import numpy as np
import pytest
from fundscope.functions.linear import (lasso_fit, lasso_objective, linear_fit, ols, ridge_fit,
                                        standardize)
from fundscope.functions.statespace import fit_arima111, forecast_arima111, holt_fit, holt_forecast


def test_ols_matches_lstsq_and_min_norm():
    rng = np.random.default_rng(1)
    x = np.column_stack([np.ones(12), rng.normal(size=(12, 3))])
    x = np.column_stack([x, x[:, 1] + x[:, 2]])
    y = rng.normal(size=12)
    fit = ols(x, y)
    assert fit["rank"] == 4
    assert np.allclose(fit["coef"], np.linalg.lstsq(x, y, rcond=None)[0])


def test_arima_recovers_parameters():
    rng = np.random.default_rng(0)
    e = rng.normal(size=400)
    w = np.zeros(400)
    for t in range(1, 400):
        w[t] = 0.5 * w[t - 1] + e[t] + 0.3 * e[t - 1]
    fit = fit_arima111(100 + np.cumsum(w))
    assert fit["phi"] == pytest.approx(0.5, abs=0.15)
    assert fit["theta"] == pytest.approx(0.3, abs=0.15)
    mean, se = forecast_arima111(fit, 5)
    assert np.all(np.diff(se) > 0)


def test_holt_on_exact_linear_trend():
    y = 50 + 7.0 * np.arange(10)
    fit = holt_fit(y)
    assert fit["sse"] == pytest.approx(0.0, abs=1e-8)
    assert holt_forecast(fit, 2) == pytest.approx([120.0, 127.0])


def test_ridge_and_lasso_against_ols():
    rng = np.random.default_rng(4)
    z, _, _ = standardize(rng.normal(size=(15, 4)))
    y = z @ np.array([5.0, -3.0, 0.0, 1.0]) + 10 + rng.normal(size=15) * 0.1
    b, w = linear_fit(z, y)
    _, wr = ridge_fit(z, y, 1e-9)
    assert np.allclose(wr, w, atol=1e-6)
    _, wr1 = ridge_fit(z, y, 1.0)
    assert np.linalg.norm(wr1) <= np.linalg.norm(w)
    bl, wl = lasso_fit(z, y, 0.05)
    # Optimality: the lasso subgradient condition holds at the reported slopes.
    zc, yc = z - z.mean(axis=0), y - y.mean()
    grad = zc.T @ (yc - zc @ wl) / len(y)
    for g, c in zip(grad, wl):
        assert (abs(g - 0.05 * np.sign(c)) < 1e-8) if c != 0 else (abs(g) <= 0.05 + 1e-8)
    assert lasso_objective(z, y, bl, wl, 0.05) <= lasso_objective(z, y, b, w, 0.05) + 1e-12


def test_lasso_reaches_the_minimum_with_many_collinear_features():
    rng = np.random.default_rng(5)
    for n in (6, 10, 40):
        x = rng.normal(size=(n, 12))
        x[:, 3] = x[:, 0] + x[:, 1]
        x[:, 7] = 4.0
        y = x @ rng.normal(size=12) * 50 + rng.normal(size=n)
        z, _, _ = standardize(x)
        b, w = lasso_fit(z, y, 0.5)
        slope = z.T @ (y - b - z @ w) / n
        assert np.all(np.abs(slope) <= 0.5 + 1e-6)
        assert np.allclose(slope[w != 0], 0.5 * np.sign(w[w != 0]), atol=1e-6)


def test_lasso_ends_where_a_direction_is_only_rounding_error():
    # Three independent directions, two of them narrow, spread over four features.
    rng = np.random.default_rng(14783)
    base = np.cumsum(rng.normal(size=(5, 3)), axis=0) * [1, 1e-4, 1e-5]
    z, _, _ = standardize(1e6 * (10 + base @ rng.normal(size=(3, 4))))
    y = 1e8 * rng.normal(size=5)
    b, w = lasso_fit(z, y)
    exact = np.linalg.pinv(z, rcond=1e-10) @ (y - y.mean())
    assert lasso_objective(z, y, b, w, 0.05) <= lasso_objective(z, y, y.mean(), exact, 0.05) * (1 + 1e-9)


def test_general_arima_agrees_with_specialised_and_random_walk():
    from fundscope.functions.statespace import fit_arima, forecast_arima
    rng = np.random.default_rng(11)
    e = rng.normal(size=200)
    w = np.zeros(200)
    for t in range(1, 200):
        w[t] = 0.4 * w[t - 1] + e[t] - 0.2 * e[t - 1]
    y = 50 + np.cumsum(w)
    g, s = fit_arima(y, (1, 1, 1)), fit_arima111(y)
    assert g["llf"] == pytest.approx(s["llf"], abs=1e-4)
    assert np.allclose(forecast_arima(g, 4)[0], forecast_arima111(s, 4)[0], rtol=1e-6)
    walk = np.cumsum(rng.normal(size=60))
    f = fit_arima(walk, (0, 1, 0))
    mean, se = forecast_arima(f, 3)
    assert np.allclose(mean, walk[-1])
    assert np.allclose(se, np.sqrt(f["sigma2"] * np.arange(1, 4)))
    ar = np.zeros(300)
    for t in range(1, 300):
        ar[t] = 0.6 * ar[t - 1] + rng.normal()
    f = fit_arima(ar + 20, (1, 0, 0))
    # Exact ML and least squares agree closely on a long AR(1) sample.
    xc, yc = ar[:-1] - ar.mean(), ar[1:] - ar.mean()
    assert f["phi"][0] == pytest.approx(float(xc @ yc / (xc @ xc)), abs=0.02)
    assert f["mean"] == pytest.approx(20 + ar.mean(), abs=0.3)


def test_seasonal_smoothing_recovers_exact_pattern():
    from fundscope.functions.statespace import ets_fit, ets_forecast_values
    t = np.arange(24)
    y = 150 + 2 * t + 10 * np.sin(2 * np.pi * t / 4)
    fit = ets_fit(y, "add", "add", 4)
    future = 150 + 2 * np.arange(24, 28) + 10 * np.sin(2 * np.pi * np.arange(24, 28) / 4)
    assert np.allclose(ets_forecast_values(fit, 4), future, atol=1e-3)
    with pytest.raises(ValueError):
        ets_fit(np.array([1.0, -2, 3, 4, 5, 6]), "mul")


def test_lasso_ends_at_the_minimum_for_nearly_collinear_features():
    # Five years made up for this test: the last direction is 27,000 times narrower than the first.
    x = np.array([[31399.8, 4708, 11394, 45588], [34089.1, 5010, 13556, 41447], [29611.7, 4873, 12222, 45997],
                  [37462.4, 5065, 13418, 43029], [32558.9, 5202, 13315, 48506]])
    y = np.array([66317.21, 81715.13, 86013.24, 68354.93, 75668.74])
    z, _, _ = standardize(x)
    b, w = lasso_fit(z, y, 0.05)
    slope = z.T @ (y - b - z @ w) / len(y)
    assert np.abs(slope).max() <= 0.05 + 1e-6
    assert slope[w != 0] == pytest.approx(0.05 * np.sign(w[w != 0]), abs=1e-6)


def test_arima_fits_of_many_series_are_those_of_each_alone():
    from fundscope.functions.statespace import fit_arima111_many
    rng = np.random.default_rng(3)
    for columns in (0, 2):
        series = []
        for n in (8, 14, 40, 11):
            x = np.cumsum(rng.normal(1, 1, (n, columns)), axis=0)
            series.append((np.cumsum(rng.normal(5, 2, n)) + x.sum(axis=1), x if columns else None))
        for (y, x), fit in zip(series, fit_arima111_many(series), strict=True):
            alone = fit_arima111(y, x)
            assert fit["llf"] == pytest.approx(alone["llf"], abs=1e-7)
            assert forecast_arima111(fit, 3, x[-3:] if columns else None)[0] == pytest.approx(
                forecast_arima111(alone, 3, x[-3:] if columns else None)[0], rel=1e-4)
