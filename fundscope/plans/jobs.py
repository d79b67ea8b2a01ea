"""Named jobs over a folder of tables.

Each job takes a SparkSession and the folder holding the ``<table>.parquet``
files, builds its plan from the operators and returns the result DataFrame.
Nothing is collected: the caller decides whether to write, show or count.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundscope.operators import (books, diagnostics, drivers, editions, forecast, growth, models, peers, pooled,
                                 profile, quality, regression, stored_forecasts, unposted)
from fundscope.plans import tables as T
from fundscope.functions.expr import parse_integral
from fundscope.schema import INDICATOR_COLUMNS, MODEL_FEATURES
from fundscope.session import checkpoint_dir, cut_lineage, read_table, spread, table_path
from fundscope.sources import coverage, csv_io, indicators, ledger, workbook
from fundscope.sources.versions import complete_versions, latest_version, new_version, publish
from fundscope.streaming import coverage as stream_coverage
from fundscope.streaming import ledger as stream_ledger


def shared_panel(spark: SparkSession, base: str) -> DataFrame:
    """The panel, materialised once in the shared checkpoint folder.

    Jobs that read the panel in several branches use this copy: each branch
    prunes different columns, so without it every branch would re-aggregate
    the whole ledger.
    """
    return cut_lineage(T.panel(spark, base))


def new_folder(spark: SparkSession, name: str) -> str:
    """A folder of its own for one run's tables, in the shared checkpoint folder."""
    return os.path.join(checkpoint_dir(spark), f"{name}_{uuid.uuid4().hex}")


# --- ledger and coverage -------------------------------------------------------

def clean_expense_lines(spark: SparkSession, base: str) -> DataFrame:
    """Publish the clean ledger, its quarantine and the counts; return the clean lines."""
    folder = new_folder(spark, "clean_ledger")
    write_clean_expense_lines(spark, base, folder)
    return spark.read.parquet(os.path.join(latest_version(spark, folder), "clean_lines"))


def upsert_coverage_returns(spark: SparkSession, base: str) -> DataFrame:
    """Merge the returns into a stored table and return it."""
    return write_coverage_table(spark, base, new_folder(spark, "coverage"))


def fund_year_panel(spark: SparkSession, base: str) -> DataFrame:
    """Store the yearly panel and return it."""
    return write_fund_year_panel(spark, base, new_folder(spark, "panel"))


def ledger_period_totals(spark: SparkSession, base: str) -> DataFrame:
    return ledger.ledger_period_totals(T.clean_lines(spark, base))


def duplicate_periods(spark: SparkSession, base: str) -> DataFrame:
    return coverage.duplicate_periods(T.coverage_returns(spark, base))


def estimate_unposted_expense(spark: SparkSession, base: str) -> DataFrame:
    return unposted.estimate_unposted(T.expense_lines(spark, base))


def write_panel_editions(spark: SparkSession, base: str, out_dir: str, before: str) -> DataFrame:
    """Publish the panel of what had arrived ``before`` a date, then that of all rows; return the changes.

    Both editions stay readable as versions of ``out_dir``.
    """
    lines, returns = T.expense_lines(spark, base), T.coverage_returns(spark, base)
    cut = F.lit(before).cast("timestamp")
    early, late = [spark.read.parquet(os.path.join(publish({"panel": edition}, out_dir), "panel")) for edition in (
        T.panel_of(lines.where(F.col("posted_at") < cut), returns.where(F.col("submitted_at") < cut)),
        T.panel_of(lines, returns))]
    return editions.edition_changes(early, late)


def publish_panel_editions(spark: SparkSession, base: str) -> DataFrame:
    """Every figure of the yearly panel that postings and returns from July 2025 on changed."""
    return write_panel_editions(spark, base, new_folder(spark, "panel_editions"), "2025-07-01")


# --- growth, shares and trends ---------------------------------------------------

def compound_growth(spark: SparkSession, base: str) -> DataFrame:
    return growth.panel_compound_growth(T.panel(spark, base))


def mean_period_growth(spark: SparkSession, base: str) -> DataFrame:
    return growth.panel_mean_growth(T.panel(spark, base))


def mean_driver_growth(spark: SparkSession, base: str) -> DataFrame:
    return growth.driver_growth(T.panel(spark, base))


def driver_projection(spark: SparkSession, base: str, steps: int = 6) -> DataFrame:
    p = shared_panel(spark, base)
    return growth.driver_projection(p, growth.driver_growth(p), steps)


def growth_trend_view(spark: SparkSession, base: str) -> DataFrame:
    return growth.growth_trend_view(T.panel(spark, base))


def latest_values(spark: SparkSession, base: str) -> DataFrame:
    return growth.latest_values(T.panel(spark, base))


def category_shares_top(spark: SparkSession, base: str) -> DataFrame:
    return growth.category_shares_top(T.panel(spark, base))


def country_category_shares(spark: SparkSession, base: str) -> DataFrame:
    return growth.country_category_shares(T.panel(spark, base), T.funds(spark, base))


def benchmark_funds_against_peers(spark: SparkSession, base: str) -> DataFrame:
    return peers.compare_with_peers(T.panel(spark, base), T.funds(spark, base))


def dashboard_summary(spark: SparkSession, base: str) -> DataFrame:
    return growth.dashboard_summary(shared_panel(spark, base))


# --- profiling -----------------------------------------------------------------

def overview_figures(spark: SparkSession, base: str) -> DataFrame:
    return profile.overview_figures(T.panel(spark, base))


def column_inventory(spark: SparkSession, base: str) -> DataFrame:
    return profile.column_inventory(T.panel(spark, base))


def descriptive_stats(spark: SparkSession, base: str) -> DataFrame:
    return profile.descriptive_stats(T.panel(spark, base))


def histogram_bins(spark: SparkSession, base: str) -> DataFrame:
    return profile.histogram_bins(T.panel(spark, base))


def correlation_matrix(spark: SparkSession, base: str) -> DataFrame:
    return profile.correlation_matrix(T.panel(spark, base))


def missing_value_pct(spark: SparkSession, base: str) -> DataFrame:
    return profile.missing_value_pct(T.panel(spark, base))


# --- quality audit -------------------------------------------------------------

def missing_periods(spark: SparkSession, base: str) -> DataFrame:
    return quality.missing_periods(T.panel(spark, base))


def iqr_outliers(spark: SparkSession, base: str) -> DataFrame:
    return quality.panel_iqr_outliers(T.panel(spark, base))


def drift_check(spark: SparkSession, base: str) -> DataFrame:
    return quality.panel_drift(T.panel(spark, base))


def audit_series(spark: SparkSession, base: str) -> DataFrame:
    dup = coverage.duplicate_periods(T.coverage_returns(spark, base))
    return quality.audit_series(shared_panel(spark, base), dup)


def audit_report(spark: SparkSession, base: str) -> DataFrame:
    """Store a report per fund and return the latest stored ones."""
    return write_audit_reports(spark, base, new_folder(spark, "audit_reports"), "audit")


def fund_growth_drift_summary(spark: SparkSession, base: str) -> DataFrame:
    return quality.monthly_growth_drift(ledger_period_totals(spark, base))


def approx_iqr_outliers(spark: SparkSession, base: str) -> DataFrame:
    return quality.approx_iqr_outliers(T.clean_lines(spark, base))


def approx_line_amount_profile(spark: SparkSession, base: str) -> DataFrame:
    return quality.approx_line_amount_profile(T.clean_lines(spark, base))


# --- drivers -------------------------------------------------------------------

def elasticity_ranking(spark: SparkSession, base: str) -> DataFrame:
    return drivers.elasticity_ranking(shared_panel(spark, base))


def elasticity_table(spark: SparkSession, base: str) -> DataFrame:
    return drivers.elasticity_table(shared_panel(spark, base))


def sensitivity_ranking(spark: SparkSession, base: str) -> DataFrame:
    return drivers.sensitivity_ranking(shared_panel(spark, base))


# --- workbooks -----------------------------------------------------------------

def _cells(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "workbook_cells")


def load_coverage_sheets(spark: SparkSession, base: str) -> DataFrame:
    return workbook.load_coverage_sheets(_cells(spark, base))


def load_expense_sheets(spark: SparkSession, base: str) -> DataFrame:
    return workbook.load_expense_sheets(_cells(spark, base))


def build_annual_dataset(spark: SparkSession, base: str) -> DataFrame:
    """Write the annual dataset as CSV and return its rows, sorted by book and year."""
    return write_annual_dataset(spark, base, new_folder(spark, "annual_dataset"))


def consolidate_wide_panel(spark: SparkSession, base: str) -> DataFrame:
    cells = _cells(spark, base)
    return workbook.consolidate_wide_panel(workbook.load_coverage_sheets(cells),
                                           workbook.load_expense_sheets(cells))


def write_annual_dataset(spark: SparkSession, base: str, out_path: str) -> DataFrame:
    """The whole workbook job: decode each book's cells once, total, join, write CSV.

    The decoded cells are persisted so the coverage and expense branches read
    the workbook table once. The CSV and the returned rows are sorted by book and year.
    """
    cells = _cells(spark, base).persist()
    try:
        ds = cut_lineage(workbook.build_annual_dataset(
            workbook.load_coverage_sheets(cells), workbook.load_expense_sheets(cells)).orderBy("book_path", "year"))
        csv_io.write_csv(ds, out_path)
        return ds
    finally:
        cells.unpersist()


def load_panel_csv(spark: SparkSession, base: str) -> DataFrame:
    """Round trip of the annual dataset through CSV with padded headers and 'Year'.

    The CSV is written under the session's shared checkpoint folder.
    """
    folder = new_folder(spark, "annual_csv")
    ds = build_annual_dataset(spark, base)
    csv_io.write_csv(csv_io.padded_headers(ds, {"year": "Year"}), folder)
    return csv_io.load_panel_csv(spark, folder)


def _counting_books(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame]:
    owners = books.book_owners(_cells(spark, base), T.funds(spark, base))
    return books.counting_books(owners), owners.filter(F.col("reason").isNotNull())


def write_merged_dataset(spark: SparkSession, base: str, out_dir: str) -> DataFrame:
    """Publish each fund's counting book with indicators as CSV; return the dataset.

    Books that belong to no single fund go to ``rejected`` with a reason.
    """
    counting, rejected = _counting_books(spark, base)
    dataset = cut_lineage(books.published_dataset(
        consolidate_wide_panel(spark, base), counting,
        indicators.indicator_table(_indicator_rows(spark, base))))
    csv_io.write_csv(dataset, os.path.join(out_dir, "dataset"), ["fund_id", "year"])
    rejected.select("book_path", "reason").write.mode("overwrite").parquet(
        os.path.join(out_dir, "rejected"))
    return dataset


def merged_annual_dataset(spark: SparkSession, base: str) -> DataFrame:
    return write_merged_dataset(spark, base, new_folder(spark, "merged_dataset"))


def reconcile_books_with_ledger(spark: SparkSession, base: str) -> DataFrame:
    return books.reconcile(load_expense_sheets(spark, base), _counting_books(spark, base)[0],
                           T.clean_lines(spark, base))


# --- indicators ----------------------------------------------------------------

def _responses(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "indicator_responses")


def _indicator_rows(spark: SparkSession, base: str) -> DataFrame:
    return indicators.decode_indicator_responses(_responses(spark, base))


def decode_indicator_responses(spark: SparkSession, base: str) -> DataFrame:
    """Store decoded rows and rejected responses; return the decoded rows."""
    return write_indicator_tables(spark, base, new_folder(spark, "indicators"))


def extract_gdp_indicator(spark: SparkSession, base: str) -> DataFrame:
    return indicators.extract_gdp_indicator(_indicator_rows(spark, base))


def enrich_panel_with_indicators(spark: SparkSession, base: str) -> DataFrame:
    table = indicators.indicator_table(_indicator_rows(spark, base))
    return indicators.enrich_panel(T.panel(spark, base), T.funds(spark, base), table)


def _panel_with_indicators(spark: SparkSession, base: str) -> DataFrame:
    table = indicators.indicator_table(_indicator_rows(spark, base))
    return indicators.with_indicators(T.panel(spark, base), T.funds(spark, base), table)


def explain_expense_growth(spark: SparkSession, base: str) -> DataFrame:
    return growth.growth_effects(_panel_with_indicators(spark, base))


# --- regression ------------------------------------------------------------------

def mixed_order_design(spark: SparkSession, base: str) -> DataFrame:
    return regression.differenced_design(T.panel(spark, base))


def ols_inference(spark: SparkSession, base: str) -> DataFrame:
    return regression.ols_inference(mixed_order_design(spark, base))


def ols_standardized(spark: SparkSession, base: str) -> DataFrame:
    return regression.ols_inference(mixed_order_design(spark, base), standardized=True)


def ols_fit_stats(spark: SparkSession, base: str) -> DataFrame:
    return regression.ols_fit_stats(mixed_order_design(spark, base))


def ols_residual_diagnostics(spark: SparkSession, base: str) -> DataFrame:
    return regression.ols_residual_diagnostics(mixed_order_design(spark, base))


def standardized_coef_ranking(spark: SparkSession, base: str) -> DataFrame:
    return regression.standardized_coef_ranking(mixed_order_design(spark, base))


def ols_all_covariates(spark: SparkSession, base: str) -> DataFrame:
    return regression.ols_all_covariates(T.panel(spark, base))


def vif_table(spark: SparkSession, base: str) -> DataFrame:
    return regression.vif_table(T.panel(spark, base))


def standardize_features(spark: SparkSession, base: str) -> DataFrame:
    return regression.standardize_features(T.panel(spark, base))


# --- models ------------------------------------------------------------------------

def holdout_split_last_years(spark: SparkSession, base: str) -> DataFrame:
    return models.holdout_split_last_years(regression.model_rows(T.panel(spark, base)))


def guarded_time_split(spark: SparkSession, base: str) -> DataFrame:
    return models.guarded_time_split(T.panel(spark, base))


def expanding_window_folds(spark: SparkSession, base: str) -> DataFrame:
    return models.expanding_window_folds(regression.model_rows(T.panel(spark, base)))


def error_metrics(spark: SparkSession, base: str) -> DataFrame:
    return models.naive_forecast_metrics(shared_panel(spark, base))


def linear_regression_fit(spark: SparkSession, base: str) -> DataFrame:
    return models.fit_coefficients(T.panel(spark, base), "linear")


def ridge_fit(spark: SparkSession, base: str) -> DataFrame:
    return models.fit_coefficients(T.panel(spark, base), "ridge")


def lasso_fit(spark: SparkSession, base: str) -> DataFrame:
    return models.fit_coefficients(T.panel(spark, base), "lasso")


def random_forest_fit(spark: SparkSession, base: str) -> DataFrame:
    return models.random_forest_fit(T.panel(spark, base))


def write_holdout_comparison(spark: SparkSession, base: str, out_dir: str) -> DataFrame:
    """Publish test predictions, leaderboard and best model per fund; return the leaderboard."""
    predictions = cut_lineage(models.holdout_predictions(T.panel(spark, base)))
    board = cut_lineage(models.leaderboard(predictions))
    path = publish({"predictions": predictions, "leaderboard": board, "best_models": models.best_models(board)},
                   out_dir)
    return spark.read.parquet(os.path.join(path, "leaderboard"))


def compare_models_holdout(spark: SparkSession, base: str) -> DataFrame:
    return write_holdout_comparison(spark, base, new_folder(spark, "holdout_comparison"))


def cross_validate_models(spark: SparkSession, base: str) -> DataFrame:
    return models.cross_validate(T.panel(spark, base))


def pooled_ridge_regression(spark: SparkSession, base: str) -> DataFrame:
    """Save the pooled model and return its coefficients."""
    return write_pooled_ridge(spark, base, new_folder(spark, "pooled_ridge")).select("term", "coef", "n")


def write_pooled_comparison(spark: SparkSession, base: str, out_dir: str, test_years: int = 3) -> DataFrame:
    """Train four models on all funds together, save them, and score the last years with the saved ones.

    Publishes ``models``, ``predictions``, ``leaderboard`` and ``best_model``; returns the
    leaderboard. Without a year left to train on, nothing is published and the leaderboard is empty.
    """
    # Fixed partitions and order, so that a rerun samples the same rows for each tree.
    rows = cut_lineage(spread(regression.model_rows(T.panel(spark, base)), "fund_id", "year")
                       .sortWithinPartitions("fund_id", "year"))
    by_year = pooled.yearly_rows(rows)
    train, test = sorted(by_year)[:-test_years], sorted(by_year)[-test_years:]
    if not train:
        return spark.createDataFrame([], pooled.LEADERBOARD)
    is_test = F.col("year") >= test[0]
    with new_version(spark, out_dir) as path:
        pooled.save_models(rows.where(~is_test), by_year, train, os.path.join(path, "models"))
        predictions = pooled.score_saved(os.path.join(path, "models"), rows.where(is_test))
        predictions.write.parquet(os.path.join(path, "predictions"))
        board = pooled.leaderboard(spark.read.parquet(os.path.join(path, "predictions")),
                                   rows.where(~is_test).count(), pooled.cross_validation(rows, by_year))
        board.write.parquet(os.path.join(path, "leaderboard"))
        board = spark.read.parquet(os.path.join(path, "leaderboard"))
        board.where("rank = 1").select("model", "rmse").write.parquet(os.path.join(path, "best_model"))
    return board


def pooled_model_comparison(spark: SparkSession, base: str) -> DataFrame:
    return write_pooled_comparison(spark, base, new_folder(spark, "pooled_comparison"))


def annual_revalidation(spark: SparkSession, base: str) -> DataFrame:
    return models.revalidate_yearly(shared_panel(spark, base))


def _store_comparison(panel: DataFrame, duplicates: DataFrame, out_dir: str, run_id: str,
                      features: Sequence[str] = MODEL_FEATURES,
                      years: Collection[int] | None = None) -> DataFrame:
    """Compare, cross-validate and audit; store every table and the reports; return the audit.

    Each table is read back before the next step uses it, so no model is fitted twice.
    Only ``years``, where given, can be missing ones.
    """
    spark = panel.sparkSession

    def stored(df: DataFrame, name: str) -> DataFrame:
        path = os.path.join(out_dir, name)
        df.write.mode("overwrite").parquet(path)
        return spark.read.parquet(path)

    predictions = stored(models.holdout_predictions(panel, features), "predictions")
    board = stored(models.leaderboard(predictions), "leaderboard")
    cv = stored(models.cross_validate(panel, features), "cv").filter(F.col("rank") == 1).select(
        "fund_id", F.col("model").alias("cv_best_model"))
    series = quality.audit_series(panel, duplicates)
    if years is not None:
        series = series.withColumn("missing_years", F.filter("missing_years", lambda y: y.isin(list(years))))
    audit = stored(series.join(
        models.best_models(board), "fund_id", "left").join(cv, "fund_id", "left"), "audit")
    quality.write_reports(quality.audit_report(audit), os.path.join(out_dir, "reports"), run_id)
    return audit


def write_model_comparison(spark: SparkSession, base: str, out_dir: str, run_id: str) -> DataFrame:
    """Compare models per fund and store predictions, leaderboard, cross-validation, audit and
    reports under ``out_dir``; return each fund's latest report."""
    dup = coverage.duplicate_periods(T.coverage_returns(spark, base))
    _store_comparison(shared_panel(spark, base), dup, out_dir, run_id)
    return quality.latest_reports(spark, os.path.join(out_dir, "reports"))


def model_comparison_audit(spark: SparkSession, base: str) -> DataFrame:
    """The audit with the recommended model of each fund; reports are stored beside it."""
    folder = new_folder(spark, "model_comparison")
    write_model_comparison(spark, base, folder, "comparison")
    return spark.read.parquet(os.path.join(folder, "audit"))


DASHBOARD_FEATURES = ["population", "insured", "gdp_growth", "inflation"]


def write_period_dashboard(spark: SparkSession, base: str, out_dir: str, run_id: str,
                           years: Collection[int] | None = None) -> DataFrame:
    """Growth, forecast, model comparison and audit on the chosen years (default: all).

    Other years are dropped first. The comparison's tables and one report per fund
    are stored under ``out_dir``; the latest reports are read back.
    """
    panel, returns = _panel_with_indicators(spark, base), T.coverage_returns(spark, base)
    if years is not None:
        panel = panel.filter(F.col("year").isin(list(years)))
        returns = returns.filter(parse_integral("year_label").isin(list(years)))
    panel = cut_lineage(panel)
    plain = panel.drop("country_code", *INDICATOR_COLUMNS.values())
    audit = _store_comparison(panel, coverage.duplicate_periods(returns), out_dir, run_id,
                              DASHBOARD_FEATURES, years)
    reports = quality.latest_reports(spark, os.path.join(out_dir, "reports"))
    ahead = forecast.scenario_forecasts(plain, steps=1).filter(F.col("scenario") == "base").select(
        "fund_id", F.col("year").alias("next_year"), F.col("forecast").alias("next_total"))
    out = panel.groupBy("fund_id").agg(F.count(F.lit(1)).alias("n_years"))
    for part in (growth.panel_compound_growth(plain).select("fund_id", "cagr"),
                 growth.panel_mean_growth(plain).select("fund_id", "mean_growth"),
                 audit.select("fund_id", "outlier_count", "drift", "mean_change", "var_change",
                              "best_model", "best_rmse"),
                 ahead, reports.select("fund_id", "report_md")):
        out = out.join(part, "fund_id", "left")
    return out.select("fund_id", "n_years", "cagr", "mean_growth", "outlier_count", "drift", "mean_change",
                      "var_change", "next_year", "next_total", "best_model", "best_rmse", "report_md")


def period_dashboard(spark: SparkSession, base: str) -> DataFrame:
    """The dashboard of the years 2014 to 2024."""
    return write_period_dashboard(spark, base, new_folder(spark, "period_dashboard"), "dashboard",
                                  range(2014, 2025))


# --- diagnostics -----------------------------------------------------------------

def shapiro_normality(spark: SparkSession, base: str) -> DataFrame:
    return diagnostics.shapiro_normality(T.panel(spark, base))


def normality_log_transform(spark: SparkSession, base: str) -> DataFrame:
    return diagnostics.log_transform(T.panel(spark, base))


def adf_test(spark: SparkSession, base: str) -> DataFrame:
    return diagnostics.adf_test(normality_log_transform(spark, base))


def kpss_test(spark: SparkSession, base: str) -> DataFrame:
    return diagnostics.kpss_test(normality_log_transform(spark, base))


def stationarity_screen(spark: SparkSession, base: str) -> DataFrame:
    # The transformed values feed three branches; materialise them once so the
    # normality fits behind them run once.
    return diagnostics.stationarity_screen(cut_lineage(normality_log_transform(spark, base)))


# --- forecasting -------------------------------------------------------------------

def arima_forecast(spark: SparkSession, base: str) -> DataFrame:
    return forecast.arima_forecast(T.panel(spark, base))


def ets_forecast(spark: SparkSession, base: str) -> DataFrame:
    return forecast.ets_forecast(T.panel(spark, base))


def sarimax_fit(spark: SparkSession, base: str) -> DataFrame:
    return forecast.sarimax_fit(T.panel(spark, base))


def sarimax_diagnostics(spark: SparkSession, base: str) -> DataFrame:
    return forecast.sarimax_diagnostics(T.panel(spark, base))


def _answers(spark: SparkSession, base: str, panel: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    panel = panel if panel is not None else shared_panel(spark, base)
    gdp = indicators.indicator_table(_indicator_rows(spark, base))
    rpanel = forecast.request_panel(panel, gdp, T.funds(spark, base))
    return forecast.answer_requests(read_table(spark, base, "forecast_requests"), rpanel)


def forecast_expense_sarimax(spark: SparkSession, base: str) -> DataFrame:
    return write_forecasts(spark, base, new_folder(spark, "forecasts"))


def forecast_timeline(spark: SparkSession, base: str) -> DataFrame:
    panel = shared_panel(spark, base)
    return forecast.forecast_timeline(_answers(spark, base, panel)[0], panel)


def write_scenarios(spark: SparkSession, base: str, out_dir: str, variation: float = 0.05) -> DataFrame:
    """Forecast every fund under low, base and high drivers; store and return the forecasts.

    Funds without enough complete years go to ``rejected`` with a reason.
    """
    fits = cut_lineage(forecast.scenario_forecasts(T.panel(spark, base), variation=variation))
    path = os.path.join(out_dir, "forecasts")
    fits.filter(F.col("status").isNull()).drop("status").write.mode("overwrite").parquet(path)
    fits.filter(F.col("status").isNotNull()).select("fund_id", F.col("status").alias("reason")).write.mode(
        "overwrite").parquet(os.path.join(out_dir, "rejected"))
    return spark.read.parquet(path)


def scenario_forecast(spark: SparkSession, base: str) -> DataFrame:
    return write_scenarios(spark, base, new_folder(spark, "scenarios"))


def refresh_forecasts(panel: DataFrame, out_dir: str, fitted_to: int) -> DataFrame:
    """Take the panel's new years into the models stored under ``out_dir`` and forecast again.

    The first run fits each fund on its years up to ``fitted_to``; later ones never refit. Each
    run publishes all model rows so far, the alerts and the new forecasts; the result reports
    both checked and coming years.
    """
    spark, years = panel.sparkSession, stored_forecasts.complete_years(panel)
    if not complete_versions(spark, out_dir):
        fitted = stored_forecasts.fit_models(years.filter(F.col("year") <= fitted_to))
        checks = [F.lit(None).cast(kind).alias(name) for name, kind in (
            *dict.fromkeys(("actual", "forecast", "lower", "upper"), "double").items(), ("alert", "boolean"))]
        publish({"models": fitted.select("*", *checks)}, out_dir)
    known = spark.read.parquet(os.path.join(latest_version(spark, out_dir), "models"))
    latest = stored_forecasts.latest_models(known)
    rows = cut_lineage(known.unionByName(stored_forecasts.advance_models(latest, years)))
    path = publish({
        "models": rows,
        "alerts": rows.filter("alert").select("fund_id", "year", "actual", "forecast", "lower", "upper"),
        "forecasts": stored_forecasts.forecast_models(stored_forecasts.latest_models(rows))}, out_dir)
    return stored_forecasts.forecast_report(*[
        spark.read.parquet(os.path.join(path, name)) for name in ("models", "forecasts")])


def update_stored_forecasts(spark: SparkSession, base: str, fitted_to: int = 2021) -> DataFrame:
    """Forecast from models fitted up to ``fitted_to``, with every later year taken in."""
    return refresh_forecasts(shared_panel(spark, base), new_folder(spark, "stored_forecasts"), fitted_to)


def forecast_backtest(spark: SparkSession, base: str) -> DataFrame:
    return forecast.forecast_backtest(T.panel(spark, base))


# --- streaming -----------------------------------------------------------------

def _stream_dirs(spark: SparkSession, name: str) -> tuple[str, str]:
    root = new_folder(spark, name)
    return os.path.join(root, "table"), os.path.join(root, "checkpoint")


def stream_ledger_totals(spark: SparkSession, base: str) -> DataFrame:
    """Run the streaming ledger totals over the stored ledger until caught up."""
    folder, ckpt = _stream_dirs(spark, "stream_ledger_totals")
    q = stream_ledger.start_ledger_totals(spark, table_path(base, "expense_lines"), folder, ckpt)
    q.awaitTermination()
    return stream_ledger.latest_totals(spark, folder)


def stream_coverage_upsert(spark: SparkSession, base: str) -> DataFrame:
    """Run the streaming coverage merge over the stored returns until caught up."""
    folder, ckpt = _stream_dirs(spark, "stream_coverage_upsert")
    q = stream_coverage.start_coverage_upsert(spark, table_path(base, "coverage_returns"), folder,
                                              ckpt)
    q.awaitTermination()
    return stream_coverage.latest_table(spark, folder)


# --- the whole study -------------------------------------------------------------

def econometric_study(spark: SparkSession, base: str) -> DataFrame:
    """The notebook study per fund, one summary row built from the operators.

    Consolidation (panel years and the fund's workbook rows), profile (growth,
    drift), normality and stationarity counts over the study variables, the
    three-driver differenced regression fit, the strongest elasticity and
    sensitivity drivers, and the next-year ARIMA forecast. The panel is
    checkpointed once because every part starts from it.
    """
    panel = shared_panel(spark, base)
    funds = T.funds(spark, base).select("fund_id", "fund_code")
    reported = workbook.consolidate_wide_panel(
        workbook.load_coverage_sheets(_cells(spark, base)),
        workbook.load_expense_sheets(_cells(spark, base))).select(
        F.regexp_extract("book_path", r"(F[A-Z]{2}-[0-9]+)", 1).alias("fund_code"))
    book_rows = reported.groupBy("fund_code").agg(F.count(F.lit(1)).alias("workbook_rows")).join(
        funds, "fund_code").select("fund_id", "workbook_rows")
    years = panel.groupBy("fund_id").agg(F.count(F.lit(1)).alias("n_years"))
    cg = growth.panel_compound_growth(panel).select("fund_id", "cagr")
    dr = quality.panel_drift(panel).select("fund_id", "drift")
    normality = cut_lineage(diagnostics.shapiro_normality(panel))
    transformed = cut_lineage(diagnostics.log_transform(panel, normality=normality))
    sw = normality.groupBy("fund_id").agg(
        F.count_if(F.col("normal")).alias("n_normal"))
    st = diagnostics.stationarity_screen(transformed).groupBy("fund_id").agg(
        F.count_if(F.col("adf_stationary")).alias("n_adf_stationary"),
        F.count_if(F.col("kpss_stationary")).alias("n_kpss_stationary"))
    fit = regression.ols_fit_stats(regression.differenced_design(panel)).select(
        "fund_id", F.col("r2").alias("ols_r2"), F.col("adj_r2").alias("ols_adj_r2"))
    el = drivers.elasticity_ranking(panel).filter(F.col("rank") == 1).select(
        "fund_id", F.col("variable").alias("top_elasticity_variable"), "elasticity")
    se = drivers.sensitivity_ranking(panel).filter(F.col("rank") == 1).select(
        "fund_id", F.col("variable").alias("top_sensitivity_variable"),
        F.col("corr").alias("sensitivity_corr"))
    fc = forecast.arima_forecast(panel, steps=1).select(
        "fund_id", F.col("year").alias("next_year"), F.col("forecast").alias("next_year_forecast"))
    out = years
    for part in (book_rows, cg, dr, sw, st, fit, el, se, fc):
        out = out.join(part, "fund_id", "left")
    return out.withColumn("workbook_rows", F.coalesce("workbook_rows", F.lit(0)))


# --- jobs that store their results ---------------------------------------------------

def write_fund_year_panel(spark: SparkSession, base: str, out_dir: str) -> DataFrame:
    """Publish the yearly panel and return it read back."""
    return spark.read.parquet(os.path.join(publish({"panel": T.panel(spark, base)}, out_dir), "panel"))


def write_clean_expense_lines(spark: SparkSession, base: str, out_dir: str) -> dict[str, int]:
    """Write the clean ledger, the quarantine and the counts; see write_clean_ledger."""
    return ledger.write_clean_ledger(T.expense_lines(spark, base), out_dir)


def write_coverage_table(spark: SparkSession, base: str, table_dir: str) -> DataFrame:
    """Merge the stored returns into the versioned covariate table."""
    return coverage.upsert_coverage_table(T.coverage_returns(spark, base), table_dir)


def write_indicator_tables(spark: SparkSession, base: str, out_dir: str) -> DataFrame:
    """Publish decoded indicator rows, and rejected responses with their reason; return the rows."""
    responses = _responses(spark, base)
    path = publish({"decoded": indicators.decode_indicator_responses(responses),
                    "rejected": indicators.rejected_responses(responses)}, out_dir)
    return spark.read.parquet(os.path.join(path, "decoded"))


def write_forecasts(spark: SparkSession, base: str, out_dir: str) -> DataFrame:
    """Answer the forecast requests: forecasts and rejected requests as tables."""
    forecasts, rejected = _answers(spark, base)
    forecasts.write.mode("overwrite").parquet(os.path.join(out_dir, "forecasts"))
    rejected.write.mode("overwrite").parquet(os.path.join(out_dir, "rejected"))
    return spark.read.parquet(os.path.join(out_dir, "forecasts"))


def write_pooled_ridge(spark: SparkSession, base: str, out_dir: str) -> DataFrame:
    """Fit and publish the pooled ridge model (terms, coefficients, means, deviations)."""
    path = publish({"model": models.fit_pooled_ridge(T.panel(spark, base))}, out_dir)
    return spark.read.parquet(os.path.join(path, "model"))


def write_audit_reports(spark: SparkSession, base: str, folder: str, run_id: str) -> DataFrame:
    """Store one Markdown audit report per fund for this run; return the latest per fund."""
    quality.write_reports(quality.audit_report(audit_series(spark, base)), folder, run_id)
    return quality.latest_reports(spark, folder)


def ledger_year_category_totals(spark: SparkSession, base: str) -> DataFrame:
    """Yearly category totals per fund from the clean ledger, the batch twin of the stream."""
    return T.clean_lines(spark, base).groupBy("fund_id", "year", "category").agg(
        F.sum("amount").alias("total_amount"), F.count(F.lit(1)).alias("n_lines"))


def monthly_expense_forecast(spark: SparkSession, base: str) -> DataFrame:
    """ARIMA(1,1,1) forecasts of each fund's monthly spending, twelve months ahead."""
    return forecast.monthly_forecast(ledger_period_totals(spark, base))
