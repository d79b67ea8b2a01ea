"""Streaming jobs give the batch answer whatever the batches, and resume after a stop."""

from __future__ import annotations

import os

from fundscope.schema import COVARIATES
from fundscope.sources import coverage, ledger
from fundscope.streaming import coverage as stream_coverage
from fundscope.streaming import ledger as stream_ledger

from reference_results import mismatches


def _split_into_files(df, folder, parts, arrived=None):
    """Write the rows in ``parts`` arrival files, in the stored row order; or only those ``arrived``."""
    from pyspark.sql import functions as F
    indexed = df.withColumn("_arrival", F.monotonically_increasing_id())
    n = indexed.count()
    bounds = [i * n // parts for i in range(parts + 1)]
    ordered = indexed.orderBy("_arrival").collect()
    for i in arrived or range(parts):
        chunk = ordered[bounds[i]:bounds[i + 1]]
        df.sparkSession.createDataFrame(chunk, indexed.schema).drop("_arrival").coalesce(1).write.parquet(
            os.path.join(folder, f"part{i:03d}"))


def test_stream_ledger_totals_equal_batch_and_resume(spark, odd_dir, scratch):
    lines = spark.read.parquet(os.path.join(odd_dir, "expense_lines.parquet"))
    landing = os.path.join(scratch, "landing")
    source = os.path.join(landing, "*")
    folder, ckpt = os.path.join(scratch, "totals"), os.path.join(scratch, "ckpt")
    # The second run finds more files and resumes from the checkpoint of the first.
    for arrived in (range(3), range(3, 6)):
        _split_into_files(lines, landing, 6, arrived)
        q = stream_ledger.start_ledger_totals(spark, source, folder, ckpt, max_files_per_trigger=1)
        q.awaitTermination()
    got = stream_ledger.latest_totals(spark, folder)
    # Each run keeps the newest two of its versions.
    assert len(os.listdir(folder)) == 4
    clean = ledger.clean_expense_lines(lines)
    expected = clean.groupBy("fund_id", "year", "category").agg(
        {"amount": "sum", "*": "count"}).withColumnRenamed("sum(amount)", "total_amount") \
        .withColumnRenamed("count(1)", "n_lines").toPandas()
    assert mismatches(got, expected, ["fund_id", "year", "category"], rel=1e-9, abs_=1e-6) == []


def test_stream_coverage_upsert_equals_batch(spark, odd_dir, scratch):
    returns = spark.read.parquet(os.path.join(odd_dir, "coverage_returns.parquet"))
    landing = os.path.join(scratch, "landing")
    _split_into_files(returns.orderBy("submitted_at", ascending=False), landing, 3)
    folder, ckpt = os.path.join(scratch, "cov"), os.path.join(scratch, "ckpt")
    q = stream_coverage.start_coverage_upsert(spark, os.path.join(landing, "*"), folder, ckpt,
                                              max_files_per_trigger=1)
    q.awaitTermination()
    got = stream_coverage.latest_table(spark, folder)
    expected = coverage.latest_returns(returns).toPandas()
    assert mismatches(got, expected, ["fund_id", "year"], rel=0, abs_=0) == []
    assert set(COVARIATES) <= set(got.columns)
