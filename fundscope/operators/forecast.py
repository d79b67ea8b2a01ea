"""Forecasting per fund: ARIMA(1,1,1), additive-trend smoothing, regression with
ARIMA(1,1,1) errors on three drivers, request answering, timelines and backtests.

A fund's yearly totals are a short series, and each fit is independent, so fits
spread over the cluster with the number of funds. Each fund becomes one row with
its values as arrays, and a task searches the ARIMA parameters of many such rows at
once (smoothing is fitted per fund in ``applyInPandas``). Request validation, de-duplication and the joins
around the fits are native DataFrame operations; one fit per fund and driver
set is shared by all requests that name it.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from typing import Any, NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from fundscope.functions.distributions import chi2_sf, f_sf, norm_sf
from fundscope.functions.normality import moments
from fundscope.functions.statespace import (_profile, ets_fit, ets_forecast_values, fit_arima,
                                           fit_arima111_many, forecast_arima, forecast_arima111,
                                           holt_fit, holt_forecast)
from fundscope.session import cut_lineage, spread
from fundscope.schema import COVARIATES, FORECAST_DRIVERS, TOTAL

Z95 = 1.959964
DEFAULT_STEPS = 6
MAX_STEPS = 20
ARIMA_MIN = 8
ETS_MIN = 4
REQUEST_DRIVERS = [*COVARIATES, "gdp_nominal"]


def _frame(rows: list[dict], names: Sequence[str]) -> pd.DataFrame:
    """Rows as a frame with all the named columns, missing values as null."""
    df = pd.DataFrame(rows).reindex(columns=names).astype(object)
    return df.where(df.notna(), None)


def _fund(pdf: pd.DataFrame) -> int:
    return int(pdf["fund_id"].iloc[0])


def _series(pdf: pd.DataFrame, col: str = TOTAL) -> tuple[np.ndarray, np.ndarray]:
    s = pdf[["year", col]].dropna().sort_values("year")
    return s["year"].to_numpy(int), s[col].to_numpy(float)


# --- many series at once ----------------------------------------------------------

def series_rows(rows: DataFrame, keys: Sequence[str], drivers: Sequence[str] | Column = (), time: str = "year",
                target: str = TOTAL) -> DataFrame:
    """One row per series: arrays ``times``, ``total`` and ``drivers``, in time order.

    They hold the points at which the target and all drivers are known; a series
    without one has empty arrays. ``drivers`` names columns, or is one array column.
    """
    values = drivers if isinstance(drivers, Column) else F.array(*drivers)
    points = rows.select(*keys, F.struct(F.col(time).alias("times"), F.col(target).cast("double").alias("total"),
                                         values.cast("array<double>").alias("drivers")).alias("_point"))
    point = F.col("_point")
    known = (point.times.isNotNull() & point.total.isNotNull() & ~F.isnan(point.total)
             & F.forall(point.drivers, lambda d: d.isNotNull() & ~F.isnan(d)))
    # Grouped by the keys that they are spread by, so that this needs no further exchange.
    return spread(points, *keys).groupBy(*keys).agg(
        F.array_sort(F.collect_list(F.when(known, point))).alias("_points")).select(
        *keys, *[F.col("_points")[part].alias(part) for part in ("times", "total", "drivers")])


class Series(NamedTuple):
    """A series as read from ``series_rows``; ``x`` is None without drivers."""

    key: dict
    times: np.ndarray
    y: np.ndarray
    x: np.ndarray | None


def map_series(series: DataFrame, fit: Callable[[list[Series]], list], answer: Callable[[Series, Any], list[dict]],
               schema: str) -> DataFrame:
    """The rows that ``answer`` gives for each series and its fit; ``fit`` takes many series at once."""
    keys = [c for c in series.columns if c not in ("times", "total", "drivers")]
    names = DataType.fromDDL(schema).names

    def read(pdf: pd.DataFrame) -> pd.DataFrame:
        found = []
        for *key, times, total, drivers in pdf[[*keys, "times", "total", "drivers"]].itertuples(index=False):
            x = np.array(list(drivers), float)
            found.append(Series(dict(zip(keys, key, strict=True)), np.asarray(times, int),
                                np.asarray(total, float), x if x.ndim == 2 and x.shape[1] else None))
        return _frame([row for s, f in zip(found, fit(found), strict=True) for row in answer(s, f)], names)

    # Groups of at most 256 neighbouring series, however many there are.
    grouped = series.withColumn("_group", F.shiftright(F.monotonically_increasing_id(), 8))
    return spread(grouped, "_group").groupBy("_group").applyInPandas(read, schema)


def fit_long_enough(series: list[Series]) -> list[dict | None]:
    """The ARIMA(1,1,1) fit of each series, None for those of fewer than 8 points."""
    fits = iter(fit_arima111_many([(s.y, s.x) for s in series if len(s.y) >= ARIMA_MIN]))
    return [next(fits) if len(s.y) >= ARIMA_MIN else None for s in series]


def _fits(order: tuple[int, int, int]) -> Callable[[list[Series]], list]:
    if tuple(order) == (1, 1, 1):
        return fit_long_enough
    return lambda series: [fit_arima(s.y, order) if len(s.y) >= ARIMA_MIN else None for s in series]


def _steps_ahead(s: Series, fit: dict | None, time: str, steps: int) -> list[dict]:
    """One row per step with the forecast of a fit, or the reason why there is none."""
    last = int(s.times[-1]) if len(s.times) else 0
    ahead = forecast_arima if fit and "order" in fit else forecast_arima111
    mean = ahead(fit, steps)[0].tolist() if fit else [None] * steps
    return [{**s.key, "step": h, time: last + h, "forecast": m, "status": None if fit else "too_short"}
            for h, m in enumerate(mean, 1)]


FORECAST_SCHEMA = "fund_id long, step int, year int, forecast double, status string"


def _forecast_rows(fund: int, last_year: int, values, status, steps: int) -> pd.DataFrame:
    return pd.DataFrame({"fund_id": fund, "step": np.arange(1, steps + 1, dtype="int32"),
                         "year": (last_year + np.arange(1, steps + 1)).astype("int32"),
                         "forecast": values if values is not None else [None] * steps,
                         "status": status})


def _ets_fn(steps: int, trend: str | None, seasonal: str | None, periods: int | None):
    def fn(pdf: pd.DataFrame) -> pd.DataFrame:
        years, y = _series(pdf)
        if len(y) < ETS_MIN:
            return _forecast_rows(_fund(pdf), int(years.max()) if len(years) else 0, None,
                                  "too_short", steps)
        if trend == "add" and seasonal is None:
            values = holt_forecast(holt_fit(y), steps)
        else:
            try:
                values = ets_forecast_values(ets_fit(y, trend, seasonal, periods), steps)
            except ValueError as exc:
                return _forecast_rows(_fund(pdf), int(years[-1]), None, str(exc), steps)
        return _forecast_rows(_fund(pdf), int(years[-1]), values, None, steps)
    return fn


def _totals(panel: DataFrame) -> DataFrame:
    return panel.select("fund_id", "year", F.col(TOTAL).cast("double").alias(TOTAL))


def arima_forecast(panel: DataFrame, steps: int = DEFAULT_STEPS,
                   order: tuple[int, int, int] = (1, 1, 1)) -> DataFrame:
    """ARIMA(p, d, q) by exact ML (a constant only when d = 0), level forecasts for 1..steps."""
    return map_series(series_rows(panel, ["fund_id"]), _fits(order),
                      lambda s, fit: _steps_ahead(s, fit, "year", steps), FORECAST_SCHEMA)


def ets_forecast(panel: DataFrame, steps: int = DEFAULT_STEPS, trend: str | None = "add",
                 seasonal: str | None = None, seasonal_periods: int | None = None) -> DataFrame:
    """Undamped exponential smoothing fitted by least squares (default: additive trend).

    Trend and season are each None, 'add' or 'mul'; the default forecast is
    l_n + h*b_n.
    """
    return spread(_totals(panel), "fund_id").groupBy("fund_id").applyInPandas(
        _ets_fn(steps, trend, seasonal, seasonal_periods), FORECAST_SCHEMA)


# --- regression with ARIMA errors -------------------------------------------------

def _project(x: np.ndarray, steps: int) -> np.ndarray:
    """Future drivers: last * (1 + g)^i per column, g its mean defined yearly change or 0."""
    with np.errstate(divide="ignore", invalid="ignore"):
        changes = x[1:] / x[:-1] - 1
    known = np.isfinite(changes)
    g = np.where(known, changes, 0).sum(axis=0) / np.maximum(known.sum(axis=0), 1)
    return x[-1] * (1 + g) ** np.arange(1, steps + 1)[:, None]


def _arma_se(y: np.ndarray, x: np.ndarray, fit: dict) -> tuple[float | None, float | None]:
    """Standard errors of phi and theta from a numerical Hessian of the profile likelihood."""
    dy = np.diff(y) / fit["scale"]
    dx = np.diff(x, axis=0) / fit["scale"]

    def ll(p, q):
        return _profile(dy, dx, p, q)["llf"]

    p0, q0, h = fit["phi"], fit["theta"], 1e-4
    try:
        f0 = ll(p0, q0)
        hpp = (ll(p0 + h, q0) - 2 * f0 + ll(p0 - h, q0)) / h ** 2
        hqq = (ll(p0, q0 + h) - 2 * f0 + ll(p0, q0 - h)) / h ** 2
        hpq = (ll(p0 + h, q0 + h) - ll(p0 + h, q0 - h) - ll(p0 - h, q0 + h)
               + ll(p0 - h, q0 - h)) / (4 * h * h)
        cov = np.linalg.inv(-np.array([[hpp, hpq], [hpq, hqq]]))
        sp, sq = cov[0, 0], cov[1, 1]
        return (math.sqrt(sp) if sp > 0 else None), (math.sqrt(sq) if sq > 0 else None)
    except (np.linalg.LinAlgError, ValueError, OverflowError):
        return None, None


def _beta_se(y: np.ndarray, x: np.ndarray, fit: dict) -> np.ndarray:
    dy = np.diff(y) / fit["scale"]
    dx = np.diff(x, axis=0) / fit["scale"]
    prof = _profile(dy, dx, fit["phi"], fit["theta"])
    vx = prof["kf"]["v_std"][:, 1:]
    cov = prof["sigma2"] * np.linalg.pinv(vx.T @ vx)
    return np.sqrt(np.clip(np.diag(cov), 0, None))


SARIMAX_SCHEMA = ("fund_id long, drivers array<string>, n long, last_year int, phi double, "
                  "theta double, sigma2 double, beta array<double>, llf double, aic double, "
                  "bic double, state array<double>, state_cov array<double>, status string")


def _model_row(s: Series, fit: dict | None, drivers: Sequence[str]) -> list[dict]:
    row = {**s.key, "drivers": list(drivers), "n": len(s.y), "last_year": int(s.times[-1]) if len(s.y) else None}
    if fit is None:
        return [{**row, "status": "too_short"}]
    return [{**row, **{k: fit[k] for k in ("phi", "theta", "sigma2", "llf", "aic", "bic")},
             **{k: fit[k].ravel().tolist() for k in ("beta", "state", "state_cov")}, "status": None}]


def sarimax_fit(panel: DataFrame, drivers: Sequence[str] = FORECAST_DRIVERS) -> DataFrame:
    """Regression of total expense on three drivers with ARIMA(1,1,1) errors, per fund.

    No intercept; the coefficients and innovation variance are concentrated
    out of the exact likelihood. One row per fund with the parameters, the
    filtered final state and its covariance (for forecasting later).
    """
    return map_series(series_rows(panel, ["fund_id"], drivers), fit_long_enough,
                      lambda s, fit: _model_row(s, fit, drivers), SARIMAX_SCHEMA)


DIAG_SCHEMA = ("fund_id long, term string, coef double, std_err double, z double, p_value double, "
               "n long, ljung_box_q double, ljung_box_p double, het_h double, het_p double, "
               "jb double, jb_p double, aic double, bic double, status string")


def _diagnostic_rows(s: Series, fit: dict | None, drivers: Sequence[str]) -> list[dict]:
    terms = [*drivers, "ar.L1", "ma.L1", "sigma2"]
    base = {**s.key, "n": len(s.y)}
    if fit is None:
        return [{**base, "term": t, "status": "too_short"} for t in terms]
    e = fit["std_resid"]
    m = len(e)
    coefs = [*fit["beta"], fit["phi"], fit["theta"], fit["sigma2"]]
    ses = [*_beta_se(s.y, s.x, fit), *_arma_se(s.y, s.x, fit), fit["sigma2"] * math.sqrt(2.0 / m)]
    ec = e - e.mean()
    r1 = float(ec[1:] @ ec[:-1] / (ec @ ec)) if m > 1 and ec @ ec > 0 else 0.0
    q = m * (m + 2) * r1 ** 2 / (m - 1)
    h = m // 3
    het = float((e[-h:] ** 2).sum() / (e[:h] ** 2).sum()) if h > 0 and (e[:h] ** 2).sum() > 0 else None
    het_p = None if het is None else 2 * min(f_sf(het, h, h), 1 - f_sf(het, h, h))
    skew, k = moments(e)
    jb = m / 6.0 * (skew ** 2 + (k - 3) ** 2 / 4.0) if not math.isnan(skew) else None
    rows = []
    for t, c, se in zip(terms, coefs, ses):
        z = c / se if se else None
        rows.append({**base, "term": t, "coef": float(c), "std_err": se, "z": z,
                     "p_value": None if z is None else 2 * norm_sf(abs(z)),
                     "ljung_box_q": q, "ljung_box_p": chi2_sf(q, 1), "het_h": het,
                     "het_p": het_p, "jb": jb,
                     "jb_p": None if jb is None else math.exp(-jb / 2),
                     "aic": fit["aic"], "bic": fit["bic"], "status": None})
    return rows


def sarimax_diagnostics(panel: DataFrame, drivers: Sequence[str] = FORECAST_DRIVERS) -> DataFrame:
    """Coefficient z tests, Ljung-Box (lag 1), heteroskedasticity H, Jarque-Bera, AIC, BIC."""
    return map_series(series_rows(panel, ["fund_id"], drivers), fit_long_enough,
                      lambda s, fit: _diagnostic_rows(s, fit, drivers), DIAG_SCHEMA)


# --- forecast requests --------------------------------------------------------------

def validate_requests(requests: DataFrame) -> DataFrame:
    """De-duplicated requests with the effective horizon, a driver key and a reason.

    The reason is null for a request that passes the checks that need no data:
    horizon (null means 6) within 1..20, and exactly three distinct known driver
    names.
    """
    r = requests.dropDuplicates(["request_id"])
    horizon = F.coalesce(F.col("horizon"), F.lit(DEFAULT_STEPS))
    distinct = F.array_sort(F.array_distinct("drivers"))
    known = F.forall(distinct, lambda c: c.isin(REQUEST_DRIVERS))
    reason = (F.when(~horizon.between(1, MAX_STEPS), F.lit("horizon_out_of_range"))
              .when(F.col("drivers").isNull(), F.lit("no_drivers"))
              .when((F.size(distinct) != 3) | F.exists("drivers", lambda c: c.isNull()),
                    F.lit("not_three_drivers"))
              .when(~known, F.lit("unknown_driver")))
    return r.select("request_id", "fund_id", horizon.alias("horizon"),
                    F.concat_ws(",", distinct).alias("driver_key"), reason.alias("reason"))


def request_panel(panel: DataFrame, gdp: DataFrame, funds: DataFrame) -> DataFrame:
    """Panel rows with gdp_nominal, the fund's country GDP of that year."""
    rows = panel.join(funds.select("fund_id", "country_code"), "fund_id", "left")
    g = gdp.select("country_code", "year", F.col("gdp_usd").alias("gdp_nominal"))
    return rows.join(g, ["country_code", "year"], "left").drop("country_code")


FIT_FORECAST_SCHEMA = ("fund_id long, driver_key string, step int, year int, forecast double, "
                       "lower double, upper double, status string")


def _request_rows(s: Series, fit: dict | None) -> list[dict]:
    if fit is None:
        return [{**s.key, "step": 0, "status": "too_few_complete_years"}]
    mean, se = forecast_arima111(fit, MAX_STEPS, _project(s.x, MAX_STEPS))
    return [{**s.key, "step": h, "year": int(s.times[-1]) + h, "forecast": m, "lower": m - Z95 * e,
             "upper": m + Z95 * e, "status": None} for h, m, e in zip(range(1, MAX_STEPS + 1), mean, se, strict=True)]


def answer_requests(requests: DataFrame, rpanel: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Forecasts of accepted requests and the rejected requests with a reason.

    One fit per (fund, driver set) serves every request naming it; each fit
    forecasts the longest horizon and requests keep their own steps. The fits are
    stored in the checkpoint folder, so that both results share them.
    """
    checked = validate_requests(requests)
    ok = checked.filter(F.col("reason").isNull())
    pairs = ok.select("fund_id", "driver_key").distinct()
    cols = [F.col(c).cast("double").alias(c) for c in [TOTAL, *REQUEST_DRIVERS]]
    data = pairs.join(rpanel.select("fund_id", "year", *cols), "fund_id")
    by_name = F.create_map(*[part for c in REQUEST_DRIVERS for part in (F.lit(c), F.col(c))])
    chosen = F.transform(F.split("driver_key", ","), lambda name: F.try_element_at(by_name, name))
    fits = cut_lineage(map_series(series_rows(data, ["fund_id", "driver_key"], chosen), fit_long_enough,
                                  _request_rows, FIT_FORECAST_SCHEMA))
    joined = ok.join(fits, ["fund_id", "driver_key"], "left")
    failed = joined.filter(F.col("status").isNotNull() | F.col("step").isNull()).select(
        "request_id", F.coalesce("status", F.lit("too_few_complete_years")).alias("reason")).distinct()
    forecasts = joined.filter(F.col("status").isNull() & (F.col("step") <= F.col("horizon"))).select(
        "request_id", "fund_id", "step", "year", "forecast", "lower", "upper")
    rejected = checked.filter(F.col("reason").isNotNull()).select("request_id", "reason").unionByName(
        failed)
    return forecasts, rejected


def forecast_timeline(forecasts: DataFrame, panel: DataFrame) -> DataFrame:
    """History and forecast of each answered request, the data behind the chart."""
    answered = forecasts.select("request_id", "fund_id").distinct()
    hist = answered.join(panel.select("fund_id", "year", TOTAL), "fund_id").select(
        "request_id", "fund_id", F.lit("history").alias("kind"), "year",
        F.col(TOTAL).alias("value"), F.lit(None).cast("double").alias("lower"),
        F.lit(None).cast("double").alias("upper"))
    fc = forecasts.select("request_id", "fund_id", F.lit("forecast").alias("kind"), "year",
                          F.col("forecast").alias("value"), "lower", "upper")
    return hist.unionByName(fc)


# --- scenarios ----------------------------------------------------------------------

SCENARIOS = {"low": -1, "base": 0, "high": 1}
SCENARIO_SCHEMA = ("fund_id long, scenario string, step int, year int, forecast double, lower double, "
                   "upper double, change double, status string")


def _scenario_rows(s: Series, fit: dict | None, steps: int, variation: float) -> list[dict]:
    if fit is None:
        return [{**s.key, "status": "too_few_complete_years"}]
    future = _project(s.x, steps)
    base, _ = forecast_arima111(fit, steps, future)
    rows = []
    for name, sign in SCENARIOS.items():
        mean, se = forecast_arima111(fit, steps, future * (1 + sign * variation))
        change = np.divide(mean, base, out=np.full(steps, np.nan), where=base != 0) - 1
        rows += [{**s.key, "scenario": name, "step": h, "year": int(s.times[-1]) + h, "forecast": m,
                  "lower": m - Z95 * e, "upper": m + Z95 * e, "change": c, "status": None}
                 for h, m, e, c in zip(range(1, steps + 1), mean, se, change, strict=True)]
    return rows


def scenario_forecasts(panel: DataFrame, steps: int = DEFAULT_STEPS, variation: float = 0.05,
                       drivers: Sequence[str] = FORECAST_DRIVERS) -> DataFrame:
    """Each fund's forecast with its drivers as projected, and all lower or higher by ``variation``.

    One fit per fund serves the three scenarios. ``change`` compares a forecast
    with the base one of its step. A fund with fewer than 8 complete years has
    a single row that gives the reason in ``status``.
    """
    return map_series(series_rows(panel, ["fund_id"], drivers), fit_long_enough,
                      lambda s, fit: _scenario_rows(s, fit, steps, variation), SCENARIO_SCHEMA)


# --- backtest ------------------------------------------------------------------------

BACKTEST_SCHEMA = ("fund_id long, model string, n_train long, n_test long, mae double, "
                   "rmse double, r2 double, status string")


def _metrics(a: np.ndarray, p: np.ndarray) -> tuple[float, float, float | None]:
    err = a - p
    mae, rmse = float(np.abs(err).mean()), float(np.sqrt((err ** 2).mean()))
    if len(a) < 2:
        return mae, rmse, None
    sst = float(((a - a.mean()) ** 2).sum())
    sse = float((err ** 2).sum())
    r2 = (1.0 if sse == 0 else 0.0) if sst == 0 else 1 - sse / sst
    return mae, rmse, r2


def _past(s: Series, test_years: int) -> Series | None:
    """The years before the last ``test_years`` ones; None if too few are left."""
    distinct = np.unique(s.times)
    if len(distinct) <= test_years + 2:
        return None
    past = s.times < distinct[-test_years]
    return s._replace(times=s.times[past], y=s.y[past])


def _backtest_rows(s: Series, fit: dict | None, test_years: int) -> list[dict]:
    past = _past(s, test_years)
    if past is None:
        return [{**s.key, "model": m, "status": "too_short"} for m in ("arima", "ets")]
    test = s.y[len(past.y):]
    rows = []
    for m, need in (("arima", ARIMA_MIN), ("ets", ETS_MIN)):
        row = {**s.key, "model": m, "n_train": len(past.y), "n_test": len(test)}
        if len(past.y) < need:
            rows.append({**row, "status": "too_short"})
            continue
        pred = (forecast_arima111(fit, len(test))[0] if m == "arima"
                else holt_forecast(holt_fit(past.y), len(test)))
        mae, rmse, r2 = _metrics(test, pred)
        rows.append({**row, "mae": mae, "rmse": rmse, "r2": r2, "status": None})
    return rows


def forecast_backtest(panel: DataFrame, test_years: int = 3) -> DataFrame:
    """Hold out the last years, forecast them with ARIMA and smoothing, rank by RMSE."""
    def fit(series: list[Series]) -> list[dict | None]:
        return fit_long_enough([_past(s, test_years) or s._replace(y=s.y[:0]) for s in series])

    bt = map_series(series_rows(panel, ["fund_id"]), fit, lambda s, found: _backtest_rows(s, found, test_years),
                    BACKTEST_SCHEMA)
    w = Window.partitionBy("fund_id").orderBy(F.asc_nulls_last("rmse"), "model")
    return bt.withColumn("rank", F.when(F.col("rmse").isNotNull(), F.row_number().over(w))).select(
        "fund_id", "model", "n_train", "n_test", "mae", "rmse", "r2", F.col("rank").cast("int"),
        "status")


MONTHLY_SCHEMA = "fund_id long, step int, month_index int, forecast double, status string"


def monthly_forecast(monthly: DataFrame, steps: int = 12,
                     order: tuple[int, int, int] = (1, 1, 1)) -> DataFrame:
    """ARIMA forecasts of each fund's monthly ledger totals for the next ``steps`` months.

    Months without lines are absent from the totals and are skipped, as the
    yearly forecasts skip missing years.
    """
    return map_series(series_rows(monthly, ["fund_id"], time="month_index", target="total_amount"), _fits(order),
                      lambda s, fit: _steps_ahead(s, fit, "month_index", steps), MONTHLY_SCHEMA)
