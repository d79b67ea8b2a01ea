"""Forecasting from stored models: fit once, take in new years, forecast again.

A model row holds a series' parameters and everything that a forecast needs of its past: the
state of the error process, the last values, and the sums behind the drivers' mean growth. A
new year updates the row in constant time; no step after the first fit reads older years.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundscope.functions.statespace import forecast_arima111
from fundscope.operators.forecast import DEFAULT_STEPS, Z95, Series, fit_long_enough, map_series, series_rows
from fundscope.schema import FORECAST_DRIVERS, TOTAL

_PARAMETERS = "beta array<double>, phi double, theta double, sigma2 double"
_STATE = ("year int, last_total double, last_drivers array<double>, growth_sum array<double>,"
          " growth_years array<double>, state array<double>, state_var double")
_CHECK = "actual double, forecast double, lower double, upper double, alert boolean"


def _key_schema(df: DataFrame, keys: Sequence[str]) -> str:
    return ", ".join(f"`{k}` {df.schema[k].dataType.simpleString()}" for k in keys)


def complete_years(panel: DataFrame, keys: Sequence[str] = ("fund_id",), target: str = TOTAL,
                   drivers: Sequence[str] = FORECAST_DRIVERS) -> DataFrame:
    """(keys, year, total, drivers array): the years in which the target and all drivers are known."""
    return panel.select(*keys, "year", F.col(target).cast("double").alias("total"), *[
        F.col(d).cast("double").alias(f"_{i}") for i, d in enumerate(drivers)]).dropna(
        subset=["year", "total", *[f"_{i}" for i in range(len(drivers))]]).select(
        *keys, "year", "total", F.array(*[f"_{i}" for i in range(len(drivers))]).alias("drivers"))


def _growth(before: np.ndarray, after: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Relative changes, 0 where undefined, and where they are defined."""
    with np.errstate(divide="ignore", invalid="ignore"):
        change = after / before - 1
    known = np.isfinite(change)
    return np.where(known, change, 0.0), known.astype(float)


def fit_models(years: DataFrame, keys: Sequence[str] = ("fund_id",)) -> DataFrame:
    """One model row per series: regression on the drivers with ARIMA(1,1,1) errors.

    ``years`` is as from ``complete_years``. Series of fewer than 8 years have no row.
    """
    schema = f"{_key_schema(years, keys)}, {_PARAMETERS}, {_STATE}"

    def row(s: Series, found: dict | None) -> list[dict]:
        if found is None:
            return []
        change, known = _growth(s.x[:-1], s.x[1:])
        return [{**s.key, **{k: found[k] for k in ("beta", "phi", "theta", "sigma2", "state")},
                 "year": int(s.times[-1]), "last_total": s.y[-1], "last_drivers": s.x[-1],
                 "growth_sum": change.sum(axis=0), "growth_years": known.sum(axis=0),
                 "state_var": found["state_cov"][1, 1]}]

    return map_series(series_rows(years, keys, F.col("drivers"), target="total"), fit_long_enough, row, schema)


def latest_models(models: DataFrame, keys: Sequence[str] = ("fund_id",)) -> DataFrame:
    """The newest row of each series among stored model rows."""
    order = Window.partitionBy(*keys).orderBy(F.desc("year"))
    return models.withColumn("_age", F.row_number().over(order)).where("_age = 1").drop("_age")


def advance_models(models: DataFrame, years: DataFrame, keys: Sequence[str] = ("fund_id",)) -> DataFrame:
    """Take later years into stored models: one model row per new year, and how it was forecast.

    Each year is forecast from the years before it and its own drivers, then compared: ``alert``
    tells whether ``actual`` lies outside ``lower`` to ``upper``. Parameters never change. Years
    up to a model's own, and series without a model, are passed over.
    """
    schema = f"{_key_schema(models, keys)}, {_PARAMETERS}, {_STATE}, {_CHECK}"

    def advance(model: pd.DataFrame, new: pd.DataFrame) -> pd.DataFrame:
        rows = []
        if len(model):
            row = model.iloc[0].to_dict()
            phi, theta, beta = row["phi"], row["theta"], np.asarray(row["beta"], float)
            for year, total, drivers in new.sort_values("year")[["year", "total", "drivers"]].itertuples(index=False):
                if year <= row["year"]:
                    continue
                last, drivers = np.asarray(row["last_drivers"], float), np.asarray(drivers, float)
                expected = phi * row["state"][0] + row["state"][1]
                forecast = row["last_total"] + float((drivers - last) @ beta) + expected
                spread_ = 1.0 + row["state_var"]
                margin = Z95 * math.sqrt(spread_ * row["sigma2"])
                surprise = total - forecast
                change, known = _growth(last, drivers)
                row = {**row, "year": int(year), "last_total": total, "last_drivers": drivers,
                       "growth_sum": row["growth_sum"] + change, "growth_years": row["growth_years"] + known,
                       "state": np.array([expected + surprise, theta / spread_ * surprise]),
                       "state_var": theta ** 2 * (1 - 1 / spread_), "actual": total, "forecast": forecast,
                       "lower": forecast - margin, "upper": forecast + margin,
                       "alert": not forecast - margin <= total <= forecast + margin}
                rows.append(row)
        return pd.DataFrame(rows)

    return models.groupBy(*keys).cogroup(years.groupBy(*keys)).applyInPandas(advance, schema)


def forecast_models(models: DataFrame, keys: Sequence[str] = ("fund_id",),
                    steps: int = DEFAULT_STEPS) -> DataFrame:
    """(keys, year, forecast, lower, upper) for the next years of each stored model.

    Drivers go on growing at their mean rate so far.
    """
    schema = f"{_key_schema(models, keys)}, year int, forecast double, lower double, upper double"

    def ahead(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for row in pdf.to_dict("records"):
                rate = row["growth_sum"] / np.maximum(row["growth_years"], 1)
                future = row["last_drivers"] * (1 + rate) ** np.arange(1, steps + 1)[:, None]
                mean, error = forecast_arima111(
                    {**row, "state_cov": np.diag([0.0, row["state_var"]]), "last_y": row["last_total"],
                     "last_x": row["last_drivers"]}, steps, future)
                yield pd.DataFrame({**{k: row[k] for k in keys}, "year": row["year"] + np.arange(1, steps + 1),
                                    "forecast": mean, "lower": mean - Z95 * error, "upper": mean + Z95 * error})

    return models.mapInPandas(ahead, schema)


def forecast_report(models: DataFrame, forecasts: DataFrame, keys: Sequence[str] = ("fund_id",)) -> DataFrame:
    """Checked years ('new') and coming ones ('future') of all models in one table."""
    params = F.concat("beta", F.array("phi", "theta", "sigma2")).alias("params")
    columns = [*keys, "year", "kind", "actual", "forecast", "lower", "upper", "alert", "params"]
    new = models.where("actual is not null").withColumns({"kind": F.lit("new"), "params": params})
    future = forecasts.join(latest_models(models, keys).select(*keys, params), list(keys)).withColumns({
        "kind": F.lit("future"), "actual": F.lit(None).cast("double"), "alert": F.lit(None).cast("boolean")})
    return new.select(columns).unionByName(future.select(columns))
