"""The wide yearly panel and the reshaping helpers the panel operators share."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundscope.schema import CATEGORIES, COVARIATES, PANEL_COLUMNS, TOTAL


def category_totals(clean: DataFrame, keys: Sequence[str] = ("fund_id", "year")) -> DataFrame:
    """Per key, the 12 category sums ``exp_<category>`` and their total.

    Written as one hash aggregate of conditional sums, so the shuffle carries one
    partial row per key and map task, whatever the skew of the ledger. A
    category without lines is null; the total counts nulls as 0.
    """
    keys = list(keys)
    sums = [F.sum(F.when(F.col("category") == c, F.col("amount"))).alias(f"exp_{c}")
            for c in CATEGORIES]
    wide = clean.groupBy(*keys).agg(*sums)
    return wide.withColumn(TOTAL, row_total([f"exp_{c}" for c in CATEGORIES]))


def row_total(cols: Sequence[str]) -> Column:
    """Sum of columns with null counted as 0 (an all-null row gives 0)."""
    return sum((F.coalesce(F.col(c), F.lit(0.0)) for c in cols), F.lit(0.0))


def build_fund_year_panel(clean: DataFrame, covariates: DataFrame) -> DataFrame:
    """The wide panel: category totals per (fund_id, year) left-joined to covariates.

    Both sides are aggregates keyed by (fund_id, year), so they arrive hash
    partitioned on the join key and the join adds no exchange of its own.
    """
    totals = category_totals(clean)
    cov = covariates.select("fund_id", "year", *COVARIATES)
    return totals.join(cov, ["fund_id", "year"], "left").select(*PANEL_COLUMNS)


def unpivot(df: DataFrame, ids: Sequence[str], columns: Sequence[str],
            name: str = "variable", value: str = "value") -> DataFrame:
    """Long form (ids..., name, value) of the given columns, as doubles."""
    cast = df.select(*ids, *[F.col(c).cast("double").alias(c) for c in columns])
    return cast.unpivot(list(ids), list(columns), name, value)


def series_window(keys: Sequence[str], period: str = "year") -> Window:
    return Window.partitionBy(*keys).orderBy(period)


def complete_rows(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows where every listed column is present."""
    return df.dropna(subset=list(cols))


# Reference SQL (DuckDB) of the panel as a CTE named panel; it needs the
# clean_lines and covariates CTEs before it.
PANEL_CTE = """
line_totals AS (
  SELECT fund_id, year, """ + ",\n         ".join(
    f"sum(amount) FILTER (WHERE category = '{c}') AS exp_{c}" for c in CATEGORIES) + """
  FROM clean_lines GROUP BY fund_id, year
),
panel AS (
  SELECT t.fund_id, t.year, """ + ", ".join(f"t.exp_{c}" for c in CATEGORIES) + """,
         """ + " + ".join(f"coalesce(t.exp_{c}, 0)" for c in CATEGORIES) + """ AS total_expense,
         """ + ", ".join(f"c.{v}" for v in COVARIATES) + """
  FROM line_totals t LEFT JOIN covariates c ON t.fund_id = c.fund_id AND t.year = c.year
)"""


def panel_sql(body: str, extra_ctes: str = "") -> str:
    """Reference SQL: ``body`` preceded by the CTEs that define the panel."""
    from fundscope.sources.coverage import COVARIATES_CTE
    from fundscope.sources.ledger import CLEAN_LINES_CTE

    ctes = ",".join([CLEAN_LINES_CTE, COVARIATES_CTE, PANEL_CTE] + ([extra_ctes] if extra_ctes else []))
    return "WITH " + ctes + "\n" + body


FUND_YEAR_PANEL_SQL = panel_sql("SELECT * FROM panel")


def enrich_sql() -> str:
    """Reference SQL of the panel enriched with country indicators."""
    from fundscope.sources.indicators import INDICATORS_CTE

    return panel_sql("""
SELECT p.fund_id, p.year, f.country_code, p.total_expense, i.gdp_usd, i.gdp_growth, i.inflation
FROM panel p LEFT JOIN funds f ON p.fund_id = f.fund_id
LEFT JOIN indicators i ON i.country_code = f.country_code AND i.year = p.year""", INDICATORS_CTE)
