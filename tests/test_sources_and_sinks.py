"""Sources and sinks: workbook files, CSV round trip, ledger and coverage tables."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from fundscope.plans import jobs
from fundscope.schema import COVARIATE_TYPES
from fundscope.sources import coverage, ledger, versions

from reference_results import mismatches


def test_clean_ledger_write_is_repeatable(spark, odd_dir, scratch):
    lines = spark.read.parquet(os.path.join(odd_dir, "expense_lines.parquet"))
    first = ledger.write_clean_ledger(lines, os.path.join(scratch, "a"))
    second = ledger.write_clean_ledger(lines, os.path.join(scratch, "a"))
    assert first == second
    assert first["rows"] == lines.count()
    assert first["clean"] + first["quarantined"] == lines.select("line_id").distinct().count()
    clean = spark.read.parquet(os.path.join(versions.latest_version(spark, os.path.join(scratch, "a")), "clean_lines"))
    assert clean.count() == clean.select("line_id").distinct().count() == first["clean"]


def test_coverage_upsert_never_goes_back(spark, scratch):
    # Made-up submissions of one fund and year, for the test.
    cols = "return_id long, fund_id long, year_label string, submitted_at timestamp, " + ", ".join(
        f"{c} {t}" for c, t in COVARIATE_TYPES.items())
    nulls = [None] * len(COVARIATE_TYPES)

    def ret(rid, label, day, pop):
        from datetime import datetime
        return (rid, 1, label, datetime(2016, 1, day), pop, *nulls[1:])

    newer = spark.createDataFrame([ret(2, "2015", 20, 200.0)], cols)
    older = spark.createDataFrame([ret(1, " 2015 ", 10, 100.0), ret(3, "FY2015", 25, 5.0)], cols)
    table = os.path.join(scratch, "cov")
    coverage.upsert_coverage_table(newer, table)
    merged = coverage.upsert_coverage_table(older, table).collect()
    assert [(r.return_id, r.population) for r in merged] == [(2, 200.0)]
    again = coverage.upsert_coverage_table(older, table).collect()
    assert [(r.return_id, r.population) for r in again] == [(2, 200.0)]


def test_interrupted_merge_leaves_the_table_and_does_not_block_the_next(spark, odd_dir, scratch):
    returns = spark.read.parquet(os.path.join(odd_dir, "coverage_returns.parquet"))
    half = coverage.upsert_coverage_table(returns.where("return_id % 2 = 0"), scratch).count()
    with pytest.raises(RuntimeError), versions.new_version(spark, scratch) as path:
        returns.limit(1).write.parquet(os.path.join(path, "table"))
        raise RuntimeError("stopped halfway")
    assert len(os.listdir(scratch)) == 2
    stored = spark.read.parquet(os.path.join(versions.latest_version(spark, scratch), "table"))
    assert stored.count() == half
    merged = coverage.upsert_coverage_table(returns, scratch)
    assert mismatches(merged, coverage.latest_returns(returns).toPandas(), ["fund_id", "year"], rel=0, abs_=0) == []


def test_audit_reports_store_and_read_back(spark, small_dir, scratch):
    from fundscope.operators import quality
    reports = jobs.audit_report(spark, small_dir)
    folder = os.path.join(scratch, "reports")
    quality.write_reports(reports, folder, "run-1")
    quality.write_reports(reports.withColumn("report_md", F.concat("report_md", F.lit("\nrerun"))),
                          folder, "run-2")
    latest = quality.latest_reports(spark, folder)
    assert latest.count() == reports.count()
    assert latest.filter(F.col("run_id") != "run-2").count() == 0
    assert all(r.report_md.startswith("# Audit of fund") for r in latest.collect())
