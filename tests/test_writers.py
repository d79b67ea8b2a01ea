"""Jobs that store their results write readable tables with the promised parts."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from fundscope.plans import jobs, tables
from fundscope.session import checkpoint_dir
from fundscope.sources.versions import latest_version


def test_indicator_tables(spark, small_dir, scratch):
    decoded = jobs.write_indicator_tables(spark, small_dir, scratch)
    rejected = spark.read.parquet(os.path.join(latest_version(spark, scratch), "rejected"))
    assert decoded.count() > 0 and rejected.count() > 0
    assert decoded.join(rejected, "response_id").count() == 0
    assert set(r.reason for r in rejected.select("reason").distinct().collect()) <= {
        "http_status", "not_a_json_array", "error_envelope"}


def test_forecasts_and_rejects(spark, small_dir, scratch):
    fc = jobs.write_forecasts(spark, small_dir, scratch)
    rejected = spark.read.parquet(os.path.join(scratch, "rejected"))
    requests = spark.read.parquet(os.path.join(small_dir, "forecast_requests.parquet"))
    answered = fc.select("request_id").distinct()
    assert answered.join(rejected, "request_id").count() == 0
    assert answered.count() + rejected.select("request_id").distinct().count() == \
        requests.select("request_id").distinct().count()


def test_model_comparison_writes_and_reads_reports(spark, small_dir, scratch):
    latest = jobs.write_model_comparison(spark, small_dir, scratch, "run-1")
    for part in ("predictions", "leaderboard", "cv", "audit"):
        assert spark.read.parquet(os.path.join(scratch, part)).count() > 0
    assert latest.count() == spark.read.parquet(os.path.join(scratch, "audit")).count()
    assert latest.filter(F.col("report_md").contains("## Recommendation")).count() == latest.count()


@pytest.mark.parametrize(("job", "folder", "parts"), [
    (jobs.clean_expense_lines, "clean_ledger", ["clean_lines", "quarantine", "counts"]),
    (jobs.upsert_coverage_returns, "coverage", ["table", "quarantine"]),
    (jobs.decode_indicator_responses, "indicators", ["decoded", "rejected"]),
    (jobs.fund_year_panel, "panel", ["panel"]),
    (jobs.compare_models_holdout, "holdout_comparison", ["predictions", "leaderboard", "best_models"]),
    (jobs.pooled_ridge_regression, "pooled_ridge", ["model"])])
def test_jobs_leave_their_tables_behind(spark, small_dir, job, folder, parts):
    root = checkpoint_dir(spark).removeprefix("file:")
    before = set(os.listdir(root))
    result = job(spark, small_dir)
    new = [d for d in set(os.listdir(root)) - before if d.startswith(f"{folder}_")]
    assert len(new) == 1
    stored = [spark.read.parquet(os.path.join(latest_version(spark, os.path.join(root, new[0])), p)) for p in parts]
    assert all(table.count() > 0 for table in stored)
    assert any(table.count() == result.count() and set(result.columns) <= set(table.columns) for table in stored)


def test_annual_dataset_is_written_and_returned_in_order(spark, small_dir):
    root = checkpoint_dir(spark).removeprefix("file:")
    before = set(os.listdir(root))
    rows = [(r.book_path, r.year) for r in jobs.build_annual_dataset(spark, small_dir).collect()]
    new = next(d for d in set(os.listdir(root)) - before if d.startswith("annual_dataset_"))
    assert rows and rows == sorted(rows)
    assert spark.read.option("header", True).csv(os.path.join(root, new)).count() == len(rows)
