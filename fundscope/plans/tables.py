"""Reading the raw tables of a folder and the shared intermediates built from them.

Each function takes a session and the folder holding ``<table>.parquet`` files.
Columns are selected at the scan so parquet reads only what a job needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fundscope.operators.panel import build_fund_year_panel
from fundscope.session import read_table
from fundscope.sources.coverage import latest_returns
from fundscope.sources.ledger import clean_expense_lines

LEDGER_INPUT = ["line_id", "fund_id", "category", "service_date", "posted_at", "amount",
                "claim_ref"]


def expense_lines(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "expense_lines").select(*LEDGER_INPUT)


def coverage_returns(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "coverage_returns").drop("notes")


def clean_lines(spark: SparkSession, base: str) -> DataFrame:
    return clean_expense_lines(expense_lines(spark, base))


def covariates(spark: SparkSession, base: str) -> DataFrame:
    return latest_returns(coverage_returns(spark, base))


def panel(spark: SparkSession, base: str) -> DataFrame:
    """The wide yearly panel of every fund (see build_fund_year_panel)."""
    return panel_of(expense_lines(spark, base), coverage_returns(spark, base))


def panel_of(lines: DataFrame, returns: DataFrame) -> DataFrame:
    """The yearly panel of the given ledger lines and coverage returns."""
    return build_fund_year_panel(clean_expense_lines(lines), latest_returns(returns))


def funds(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "funds")
