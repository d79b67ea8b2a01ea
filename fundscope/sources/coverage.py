"""Coverage returns: year parsing, latest-submission merge and quarantine."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundscope.functions.expr import parse_integral
from fundscope.schema import COVARIATES
from fundscope.sources.versions import complete_versions, publish

UPSERT_COLUMNS = ["fund_id", "year", "return_id", "submitted_at", *COVARIATES]


def with_year(returns: DataFrame) -> DataFrame:
    """Add ``year``: year_label trimmed and read as an integral number, else null."""
    return returns.withColumn("year", parse_integral("year_label"))


def quarantined_returns(returns: DataFrame) -> DataFrame:
    """Returns whose year_label is not an integral year."""
    return (with_year(returns).filter(F.col("year").isNull())
            .select("return_id", "fund_id", "year_label", "submitted_at",
                    F.lit("unusable_year_label").alias("reason")))


def latest_returns(returns: DataFrame) -> DataFrame:
    """One current row per (fund_id, year): the latest submission wins.

    The winner has the greatest submitted_at, then the greatest return_id. Its
    numeric columns are copied as they are, nulls included. This is a hash
    aggregate, so map-side partial aggregation keeps each fund-year's
    candidates small before the shuffle.
    """
    typed = with_year(returns).filter(F.col("year").isNotNull())
    order = F.struct("submitted_at", "return_id")
    won = typed.groupBy("fund_id", "year").agg(
        F.max_by(F.struct("return_id", "submitted_at", *COVARIATES), order).alias("w"))
    return won.select("fund_id", "year", *[F.col(f"w.{c}").alias(c)
                                           for c in ["return_id", "submitted_at", *COVARIATES]])


def merge_returns(current: DataFrame | None, incoming: DataFrame) -> DataFrame:
    """Merge incoming returns into a stored covariate table keyed by fund and year.

    A stored row is replaced only by a strictly newer submission (greater
    submitted_at, then return_id), so an older submission never overwrites it
    and merging the same input again changes nothing.
    """
    fresh = latest_returns(incoming)
    if current is None:
        return fresh
    both = current.select(*UPSERT_COLUMNS).unionByName(fresh.select(*UPSERT_COLUMNS))
    order = F.struct("submitted_at", "return_id")
    won = both.groupBy("fund_id", "year").agg(
        F.max_by(F.struct("return_id", "submitted_at", *COVARIATES), order).alias("w"))
    return won.select("fund_id", "year", *[F.col(f"w.{c}").alias(c)
                                           for c in ["return_id", "submitted_at", *COVARIATES]])


def upsert_coverage_table(returns: DataFrame, table_dir: str) -> DataFrame:
    """Merge returns into the covariate table stored under ``table_dir``.

    The table lives in versions, each holding the merged ``table`` and the
    ``quarantine`` of unusable returns seen so far. Each merge reads the newest
    complete version and writes the next one, so a failed merge leaves the table
    as it was, and merging the same input again gives an identical version.
    """
    spark = returns.sparkSession
    last = next(reversed(complete_versions(spark, table_dir).values()), None)
    current = spark.read.parquet(os.path.join(last, "table")) if last else None
    merged = merge_returns(current, returns)
    bad = quarantined_returns(returns)
    if last:
        bad = bad.unionByName(spark.read.parquet(os.path.join(last, "quarantine")))
    path = publish({"table": merged, "quarantine": bad.dropDuplicates(["return_id"])}, table_dir)
    return spark.read.parquet(os.path.join(path, "table"))


def duplicate_periods(returns: DataFrame) -> DataFrame:
    """Rows per fund that repeat a year already present, before any merging.

    Null years count as one value, equal to each other.
    """
    y = with_year(returns)
    per_year = y.groupBy("fund_id", "year").agg(F.count(F.lit(1)).alias("c"))
    return per_year.groupBy("fund_id").agg(
        F.sum("c").alias("n_rows"), F.count(F.lit(1)).alias("n_years"),
    ).withColumn("duplicate_years", F.col("n_rows") - F.col("n_years"))


# Reference SQL (DuckDB): the integral year of a label, and the merged covariates
# as a CTE named covariates.
NUMBER_SQL = r"'^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$'"


def integral_sql(x: str) -> str:
    t = rf"regexp_replace({x}, '^[\s\x{{00A0}}]+|[\s\x{{00A0}}]+$', '', 'g')"
    d = f"CASE WHEN regexp_matches({t}, {NUMBER_SQL}) THEN TRY_CAST({t} AS DOUBLE) END"
    return f"CASE WHEN ({d}) = floor({d}) AND abs({d}) < 2147483648 THEN CAST({d} AS INTEGER) END"


COVARIATES_CTE = """
typed_returns AS (
  SELECT *, """ + integral_sql("year_label") + """ AS year FROM coverage_returns
),
covariates AS (
  SELECT fund_id, year, return_id, submitted_at, """ + ", ".join(COVARIATES) + """
  FROM typed_returns WHERE year IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY fund_id, year
                             ORDER BY submitted_at DESC, return_id DESC) = 1
)"""

UPSERT_COVERAGE_RETURNS_SQL = "WITH " + COVARIATES_CTE + "\nSELECT * FROM covariates"

DUPLICATE_PERIODS_SQL = "WITH " + COVARIATES_CTE + """
SELECT fund_id, count(*) AS n_rows, count(DISTINCT coalesce(year, -2147483648)) AS n_years,
       count(*) - count(DISTINCT coalesce(year, -2147483648)) AS duplicate_years
FROM typed_returns GROUP BY fund_id"""
