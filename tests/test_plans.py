"""Physical plans keep the properties the jobs rely on at scale."""

from __future__ import annotations

import contextlib
import io
import re

from fundscope.operators import quality
from fundscope.plans import jobs, tables


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def test_ledger_cleaning_is_one_shuffle_with_partial_aggregation(spark, small_dir):
    plan = _plan(tables.clean_lines(spark, small_dir))
    assert len(re.findall(r"^\(\d+\) Exchange", plan, re.M)) == 1
    assert "partial_max_by" in plan
    assert "memo" not in plan.split("ReadSchema")[1].split("\n")[0]


def test_ledger_totals_read_no_unused_text_and_do_not_sort(spark, small_dir):
    plan = _plan(jobs.ledger_period_totals(spark, small_dir))
    assert "claim_ref" not in plan
    assert "SortAggregate" not in plan and "ObjectHashAggregate" not in plan


def test_scans_prune_free_text(spark, small_dir):
    plan = _plan(tables.panel(spark, small_dir))
    schemas = [line for line in plan.splitlines() if line.startswith("ReadSchema")]
    assert schemas and all("memo" not in s and "notes" not in s for s in schemas)


def test_indicator_table_is_broadcast(spark, small_dir):
    plan = _plan(jobs.enrich_panel_with_indicators(spark, small_dir))
    assert "BroadcastExchange" in plan


def test_per_fund_fits_are_spread_by_key(spark, small_dir):
    plan = _plan(jobs.arima_forecast(spark, small_dir))
    assert "FlatMapGroupsInPandas" in plan
    assert "hashpartitioning(fund_id" in plan and "REPARTITION_BY_NUM" in plan


def test_lines_of_a_large_fund_are_counted_by_many_tasks(spark):
    lines = spark.range(20000).selectExpr(
        "id as line_id", "if(id < 19000, 1, id) as fund_id", "if(id % 2 = 0, 'other', 'dental') as category",
        "cast(id % 100 + if(id % 1000 = 0, 900, 0) as double) as amount")
    key = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(key)
    spark.conf.set(key, "-1")
    try:
        found = quality.approx_iqr_outliers(lines)
        assert re.search(r"hashpartitioning\(fund_id#\d+L?, category#\d+, part#\d+", _plan(found))
        assert found.filter("fund_id = 1 and category = 'other'").first().outlier_count == 19
    finally:
        spark.conf.set(key, before)
