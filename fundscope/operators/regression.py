"""Per-fund regressions of the yearly panel: the differenced design, OLS with
inference, fit statistics, residual diagnostics, standardised coefficients,
collinearity (VIF) and feature standardisation.

Designs are built natively (complete-case filter, then differences against the
previous kept year with ``lag``). Each fit then runs per group with
``applyInPandas``. Groups with many rows are compacted before they meet (see
``reduction``), so a fit never needs all rows of a group in one task; only the
residual diagnostics, which look at single rows, do. Only the columns a fit
needs are selected before the Python boundary.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundscope.functions.linear import fit_stats, ols, pinv, rank, standardize
from fundscope.functions.normality import residual_tests
from fundscope.operators.panel import panel_sql
from fundscope.operators.reduction import compact_groups, group_values
from fundscope.session import spread
from fundscope.schema import COVARIATES, FORECAST_DRIVERS, MODEL_FEATURES, TOTAL, VIF_REGRESSORS

DESIGN_COLUMNS = [TOTAL, *FORECAST_DRIVERS]
D_TARGET = f"d_{TOTAL}"
D_DRIVERS = [f"d_{c}" for c in FORECAST_DRIVERS]
TERMS = ["const", *D_DRIVERS]


def differenced_design(panel: DataFrame, columns: Sequence[str] = DESIGN_COLUMNS) -> DataFrame:
    """Year-on-year differences over complete years only.

    Rows where every column is present are kept in year order and each kept row
    after the first is differenced against the previous kept row, whatever the
    gap; the first kept row is dropped.
    """
    columns = list(columns)
    w = Window.partitionBy("fund_id").orderBy("year")
    kept = panel.dropna(subset=columns).select("fund_id", "year", *columns)
    out = kept.select("fund_id", "year", F.lag("year").over(w).alias("previous_year"),
                      *[(F.col(c).cast("double") - F.lag(c).over(w).cast("double")).alias(f"d_{c}")
                        for c in columns])
    return out.filter(F.col("previous_year").isNotNull())


def _per_fund(design: DataFrame, fn, schema: str, cols: Sequence[str]) -> DataFrame:
    return spread(design.select("fund_id", "year", *cols), "fund_id").groupBy("fund_id").applyInPandas(
        fn, schema)


def _per_group(rows: DataFrame, fn, schema: str, cols: Sequence[str]) -> DataFrame:
    """Run a fit on each fund's rows, compacted where there are many."""
    return spread(compact_groups(rows, ["fund_id"], cols), "fund_id").groupBy("fund_id").applyInPandas(fn, schema)


def _xy(pdf: pd.DataFrame, target: str, regressors: Sequence[str], scale: bool = False):
    """Design with a constant, target, and the number of rows that they stand for."""
    values, n = group_values(pdf, [*regressors, target])
    x, y = values[:, :-1], values[:, -1]
    if scale:
        x = standardize(x)[0]
    return np.column_stack([np.ones(len(y)), x]), y, n


INFERENCE_SCHEMA = ("fund_id long, term string, coef double, std_err double, t_value double, "
                    "p_value double, ci_low double, ci_high double, n long, status string")


def _inference(scale: bool):
    def fn(pdf: pd.DataFrame) -> pd.DataFrame:
        x, y, n = _xy(pdf, D_TARGET, D_DRIVERS, scale)
        fit = ols(x, y, n)
        short = fit["df_resid"] < 1
        rows = []
        for j, term in enumerate(TERMS):
            rows.append({
                "fund_id": int(pdf["fund_id"].iloc[0]), "term": term,
                "coef": None if short else float(fit["coef"][j]),
                "std_err": None if short else fit["std_err"][j],
                "t_value": None if short else fit["t"][j],
                "p_value": None if short else fit["p"][j],
                "ci_low": None if short else fit["ci_low"][j],
                "ci_high": None if short else fit["ci_high"][j],
                "n": n, "status": "too_short" if short else None})
        return pd.DataFrame(rows)
    return fn


def ols_inference(design: DataFrame, standardized: bool = False) -> DataFrame:
    """Coefficient table of d_total_expense on a constant and the three differenced drivers.

    Minimum-norm least squares with df = n - rank; standard errors from the
    pseudo-inverse of X'X; two-sided t p-values and 95% bounds. With
    ``standardized`` the regressors are first put on zero mean and unit
    population deviation per fund (a constant one divided by 1).
    """
    return _per_group(design, _inference(standardized), INFERENCE_SCHEMA, [D_TARGET, *D_DRIVERS])


FIT_SCHEMA = ("fund_id long, n long, rank int, df_model int, df_resid int, r2 double, "
              "adj_r2 double, f_stat double, f_p double, llf double, aic double, bic double, "
              "status string")


def _fit_stats_fn(pdf: pd.DataFrame) -> pd.DataFrame:
    x, y, n = _xy(pdf, D_TARGET, D_DRIVERS)
    st = fit_stats(y, ols(x, y, n))
    if st["df_resid"] < 1:
        st.update(r2=None, adj_r2=None, f_stat=None, f_p=None, llf=None, aic=None, bic=None)
    return pd.DataFrame([{"fund_id": int(pdf["fund_id"].iloc[0]), **st}])


def ols_fit_stats(design: DataFrame) -> DataFrame:
    return _per_group(design, _fit_stats_fn, FIT_SCHEMA, [D_TARGET, *D_DRIVERS])


DIAG_SCHEMA = ("fund_id long, n long, durbin_watson double, skew double, kurtosis double, "
               "jb double, jb_p double, omnibus double, omnibus_p double, condition_number double")


def _diag_fn(pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = pdf.sort_values("year")
    n, y = len(pdf), pdf[D_TARGET].to_numpy(float)
    x = np.column_stack([np.ones(n), pdf[D_DRIVERS].to_numpy(float)])
    row = {"fund_id": int(pdf["fund_id"].iloc[0]), "n": n, "durbin_watson": None,
           "condition_number": None}
    tests = {"skew": None, "kurtosis": None, "jb": None, "jb_p": None, "omnibus": None,
             "omnibus_p": None}
    if n >= x.shape[1]:
        s = np.linalg.svd(x, compute_uv=False)
        if s.min() > 0:
            row["condition_number"] = float(s.max() / s.min())
    if n >= 2:
        e = ols(x, y)["resid"]
        ss = float(e @ e)
        if ss > 0 and ss > 1e-24 * float(y @ y):
            row["durbin_watson"] = float((np.diff(e) ** 2).sum() / ss)
            tests = residual_tests(e)
    return pd.DataFrame([{**row, **tests}])


def ols_residual_diagnostics(design: DataFrame) -> DataFrame:
    return _per_fund(design, _diag_fn, DIAG_SCHEMA, [D_TARGET, *D_DRIVERS])


COEF_RANK_SCHEMA = "fund_id long, variable string, coef double, abs_coef double, rank int"


def _coef_rank_fn(pdf: pd.DataFrame) -> pd.DataFrame:
    if len(pdf) < 2:
        return pd.DataFrame({"fund_id": pd.Series(dtype="int64"), "variable": pd.Series(dtype=str),
                             "coef": pd.Series(dtype=float), "abs_coef": pd.Series(dtype=float),
                             "rank": pd.Series(dtype="int32")})
    x, y, _ = _xy(pdf, D_TARGET, D_DRIVERS, scale=True)
    coef = pinv(x) @ y
    out = pd.DataFrame({"fund_id": int(pdf["fund_id"].iloc[0]), "variable": D_DRIVERS,
                        "coef": coef[1:], "abs_coef": np.abs(coef[1:])})
    out["_k"] = out["abs_coef"].round(12)
    out = out.sort_values(["_k", "variable"], ascending=[False, True])
    out["rank"] = np.arange(1, len(out) + 1)
    return out.drop(columns="_k")


def standardized_coef_ranking(design: DataFrame) -> DataFrame:
    """Slopes on regressors scaled to unit population deviation, ranked by size."""
    return _per_group(design, _coef_rank_fn, COEF_RANK_SCHEMA, [D_TARGET, *D_DRIVERS])


ALL_COV_SCHEMA = "fund_id long, n long, rank int, r2 double, adj_r2 double, status string"
ALL_D = [f"d_{c}" for c in COVARIATES]


def _all_cov_fn(pdf: pd.DataFrame) -> pd.DataFrame:
    x, y, n = _xy(pdf, D_TARGET, ALL_D)
    r = rank(x, n)
    fitted = x @ (pinv(x) @ y) if n else y
    ssr = float(((y - fitted) ** 2).sum())
    sst = float(((y - y.mean()) ** 2).sum()) if n else 0.0
    row = {"fund_id": int(pdf["fund_id"].iloc[0]), "n": n, "rank": r, "r2": None,
           "adj_r2": None, "status": None}
    if n - r < 1 or sst <= 0:
        row["status"] = "too_short"
    else:
        r2 = 1 - ssr / sst
        row.update(r2=r2, adj_r2=1 - (1 - r2) * (n - 1) / (n - r))
    return pd.DataFrame([row])


def ols_all_covariates(panel: DataFrame) -> DataFrame:
    """Fit of the differenced total on all eleven differenced covariates.

    The fitted values are the least-squares projection, unique even when the
    design is rank deficient (a pensioner total equal to its two parts).
    """
    design = differenced_design(panel, [TOTAL, *COVARIATES])
    return _per_group(design, _all_cov_fn, ALL_COV_SCHEMA, [D_TARGET, *ALL_D])


VIF_SCHEMA = "fund_id long, variable string, vif double, n long, status string"


def _vif_fn(pdf: pd.DataFrame) -> pd.DataFrame:
    fund = int(pdf["fund_id"].iloc[0])
    x, n = group_values(pdf, VIF_REGRESSORS)
    m = len(x)
    names = ["const", *VIF_REGRESSORS]
    if n < 6:
        return pd.DataFrame({"fund_id": fund, "variable": names, "vif": None, "n": n,
                             "status": "too_short"})
    full = np.column_stack([np.ones(m), x])
    vals = []
    xtx = full.T @ full
    vals.append(float(m * np.linalg.inv(xtx)[0, 0]) if rank(full, n) == full.shape[1] else math.inf)
    for j in range(len(VIF_REGRESSORS)):
        target = x[:, j]
        others = np.column_stack([np.ones(m), np.delete(x, j, axis=1)])
        resid = target - others @ (pinv(others) @ target)
        sst = float(((target - target.mean()) ** 2).sum())
        ssr = float(resid @ resid)
        if sst <= 0 or ssr <= 1e-12 * sst:
            vals.append(math.inf)
        else:
            vals.append(sst / ssr)
    return pd.DataFrame({"fund_id": fund, "variable": names, "vif": vals, "n": n, "status": None})


def vif_table(panel: DataFrame) -> DataFrame:
    """Variance inflation factors of the head-count regressors per fund.

    vif = 1 / (1 - R2) = SST / SSR of each regressor on a constant and the
    others; exact collinearity gives +Infinity. The constant's row is
    n * inv(X'X)[0, 0].
    """
    return _per_group(panel.dropna(subset=VIF_REGRESSORS), _vif_fn, VIF_SCHEMA, VIF_REGRESSORS)


def model_rows(panel: DataFrame, features: Sequence[str] = MODEL_FEATURES) -> DataFrame:
    """Panel rows with the target and every model feature present."""
    return panel.dropna(subset=[TOTAL, *features]).select(
        "fund_id", "year", F.col(TOTAL).cast("double").alias(TOTAL),
        *[F.col(f).cast("double").alias(f) for f in features])


def standardize_features(panel: DataFrame, features: Sequence[str] = MODEL_FEATURES) -> DataFrame:
    """(value - mean) / population std per fund and feature over its model rows.

    A feature constant over a fund's rows is only centred (divided by 1).
    """
    long = model_rows(panel, features).unpivot(["fund_id", "year"], list(features), "feature",
                                               "value")
    w = Window.partitionBy("fund_id", "feature")
    mu, sd = F.avg("value").over(w), F.stddev_pop("value").over(w)
    return long.select("fund_id", "year", "feature", "value",
                       ((F.col("value") - mu) / F.when(sd > 0, sd).otherwise(1.0)).alias("z"))


# --- reference SQL (DuckDB) ---------------------------------------------------

MIXED_ORDER_DESIGN_SQL = panel_sql("""
SELECT fund_id, year, previous_year, d_total_expense, d_insured, d_employed_population,
       d_pensioners_general FROM (
  SELECT fund_id, year, lag(year) OVER w AS previous_year,
         total_expense - lag(total_expense) OVER w AS d_total_expense,
         CAST(insured AS DOUBLE) - lag(insured) OVER w AS d_insured,
         employed_population - lag(employed_population) OVER w AS d_employed_population,
         CAST(pensioners_general AS DOUBLE) - lag(pensioners_general) OVER w AS d_pensioners_general
  FROM panel
  WHERE total_expense IS NOT NULL AND insured IS NOT NULL AND employed_population IS NOT NULL
        AND pensioners_general IS NOT NULL
  WINDOW w AS (PARTITION BY fund_id ORDER BY year))
WHERE previous_year IS NOT NULL""")

STANDARDIZE_FEATURES_SQL = panel_sql("""
SELECT fund_id, year, feature, value,
       (value - avg(value) OVER w) / CASE WHEN stddev_pop(value) OVER w > 0
                                          THEN stddev_pop(value) OVER w ELSE 1 END AS z
FROM ((SELECT fund_id, year, """ + ", ".join(f"CAST({f} AS DOUBLE) AS {f}" for f in MODEL_FEATURES) + """
       FROM panel WHERE total_expense IS NOT NULL AND """ + " AND ".join(
    f"{f} IS NOT NULL" for f in MODEL_FEATURES) + """)
      UNPIVOT (value FOR feature IN (""" + ", ".join(MODEL_FEATURES) + """)))
WINDOW w AS (PARTITION BY fund_id, feature)""")
