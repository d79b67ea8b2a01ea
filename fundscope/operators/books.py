"""Yearly books of the funds: which book counts, the published dataset, and how the
reported amounts agree with the expense ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundscope.schema import CATEGORIES, EXPENSE_COLUMNS, INDICATOR_COLUMNS, SHEET_COVARIATES, TOTAL
from fundscope.sources.indicators import INDICATORS_CTE
from fundscope.sources.ledger import CLEAN_LINES_CTE
from fundscope.sources.workbook import CONSOLIDATE_WIDE_PANEL_SQL, WORKBOOK_CTES


def book_owners(cells: DataFrame, funds: DataFrame) -> DataFrame:
    """Every book with the fund whose code names one of its folders, or a reason.

    Columns: book_path, fund_id, country_code, reason. A book that names no fund
    or several has a reason and no fund.
    """
    books = cells.select("book_path").distinct()
    parts = F.split("book_path", "/")
    folders = books.select("book_path", F.explode(
        F.array_distinct(F.slice(parts, 1, F.size(parts) - 1))).alias("fund_code"))
    named = folders.join(funds, "fund_code").groupBy("book_path").agg(
        F.count_distinct("fund_id").alias("n"), F.min("fund_id").alias("fund_id"),
        F.min_by("country_code", "fund_id").alias("country_code"))
    reason = F.when(F.col("n").isNull(), "no_fund").when(F.col("n") > 1, "several_funds")
    return books.join(named, "book_path", "left").select(
        "book_path", F.when(reason.isNull(), F.col("fund_id")).alias("fund_id"),
        F.when(reason.isNull(), F.col("country_code")).alias("country_code"), reason.alias("reason"))


def counting_books(owners: DataFrame) -> DataFrame:
    """The book that counts for each fund: the last by path, so a revised copy wins."""
    return owners.filter(F.col("fund_id").isNotNull()).groupBy("fund_id").agg(
        F.max("book_path").alias("book_path"),
        F.max_by("country_code", "book_path").alias("country_code"))


def published_dataset(wide: DataFrame, counting: DataFrame, indicators: DataFrame) -> DataFrame:
    """One row per fund and year of its book, with the country's indicators.

    ``wide`` has one row per book row; of a repeated year the first row counts.
    """
    first = Window.partitionBy("fund_id", "year").orderBy("row_no")
    rows = wide.filter(F.col("year").isNotNull()).join(counting, "book_path").withColumn(
        "_n", F.row_number().over(first)).filter("_n = 1")
    return rows.join(indicators, ["country_code", "year"], "left").select(
        "fund_id", "year", "country_code", "book_path", *SHEET_COVARIATES,
        "gdp_growth", "inflation", "gdp_usd", *EXPENSE_COLUMNS, TOTAL)


def reconcile(expenses: DataFrame, counting: DataFrame, clean: DataFrame) -> DataFrame:
    """Reported against booked amounts per fund, year and category.

    Both sides are summed before they meet, so the join sees fund-years only.
    Funds without a counting book are left out. ``difference`` counts a missing
    side as 0.
    """
    keys = ["fund_id", "year", "category"]
    book = expenses.filter(F.col("category").isin(CATEGORIES)).join(
        counting.select("fund_id", "book_path"), "book_path").groupBy(*keys).agg(
        F.sum("amount").alias("book_amount"))
    booked = clean.groupBy(*keys).agg(
        F.sum("amount").alias("ledger_amount"), F.count(F.lit(1)).alias("n_lines")).join(
        counting.select("fund_id"), "fund_id", "left_semi")
    book_sum, ledger_sum = F.col("book_amount"), F.col("ledger_amount")
    status = (F.when(ledger_sum.isNull(), "book_only").when(book_sum.isNull(), "ledger_only")
              .otherwise("both"))
    return book.join(booked, keys, "full").select(
        *keys, "book_amount", "ledger_amount",
        F.coalesce("n_lines", F.lit(0)).cast("bigint").alias("n_lines"), status.alias("status"),
        (F.coalesce(ledger_sum, F.lit(0.0)) - F.coalesce(book_sum, F.lit(0.0))).alias("difference"),
        F.try_divide(ledger_sum, book_sum).alias("ratio"))


# --- reference SQL (DuckDB) ---------------------------------------------------

_COUNTING_CTE = """
owners AS (
  SELECT book_path, min(f.fund_id) AS fund_id, min(f.country_code) AS country_code
  FROM (SELECT DISTINCT book_path, unnest(string_split(book_path, '/')[:-2]) AS code
        FROM workbook_cells) b
  JOIN funds f ON f.fund_code = b.code
  GROUP BY book_path HAVING count(DISTINCT f.fund_id) = 1
),
counting AS (
  SELECT * FROM owners QUALIFY row_number() OVER (PARTITION BY fund_id ORDER BY book_path DESC) = 1
)"""

MERGED_ANNUAL_DATASET_SQL = (
    "WITH " + INDICATORS_CTE + "," + _COUNTING_CTE + ",\nwide AS (" + CONSOLIDATE_WIDE_PANEL_SQL + """)
SELECT c.fund_id, w.year, c.country_code, w.book_path, """
    + ", ".join(f"w.{c}" for c in [*SHEET_COVARIATES, *EXPENSE_COLUMNS, TOTAL]) + ", "
    + ", ".join(f"i.{c}" for c in INDICATOR_COLUMNS.values()) + """
FROM wide w JOIN counting c ON c.book_path = w.book_path
LEFT JOIN indicators i ON i.country_code = c.country_code AND i.year = w.year
WHERE w.year IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY c.fund_id, w.year ORDER BY w.row_no) = 1""")

RECONCILE_BOOKS_SQL = "WITH " + CLEAN_LINES_CTE + "," + WORKBOOK_CTES + "," + _COUNTING_CTE + """,
book AS (
  SELECT c.fund_id, e.year, e.category, sum(e.amount) AS book_amount
  FROM expense_rows e JOIN counting c ON c.book_path = e.book_path
  WHERE e.category IN (""" + ", ".join(f"'{c}'" for c in CATEGORIES) + """)
  GROUP BY ALL
),
booked AS (
  SELECT fund_id, year, category, sum(amount) AS ledger_amount, count(*) AS n_lines
  FROM clean_lines WHERE fund_id IN (SELECT fund_id FROM counting) GROUP BY ALL
)
SELECT fund_id, year, category, book_amount, ledger_amount, coalesce(n_lines, 0) AS n_lines,
       CASE WHEN ledger_amount IS NULL THEN 'book_only' WHEN book_amount IS NULL THEN 'ledger_only'
            ELSE 'both' END AS status,
       coalesce(ledger_amount, 0) - coalesce(book_amount, 0) AS difference,
       CASE WHEN book_amount <> 0 THEN ledger_amount / book_amount END AS ratio
FROM book FULL JOIN booked USING (fund_id, year, category)"""
