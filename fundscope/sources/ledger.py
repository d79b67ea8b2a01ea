"""Expense ledger cleaning: repeats, corrections, category labels and quarantine.

The ledger is the largest table, so the cleaner is a single aggregate on
``line_id``, which reads only the columns that a job uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundscope.functions.expr import clean_name, is_finite
from fundscope.schema import CATEGORIES
from fundscope.session import cut_lineage
from fundscope.sources.versions import publish

CLEAN_COLUMNS = ["line_id", "fund_id", "category", "service_date", "year", "month_index",
                 "posted_at", "amount", "claim_ref"]


# What a category label is, as a small code: labels in this order, 0 for any other.
_LABELS = ["", *CATEGORIES]


def current_postings(lines: DataFrame) -> DataFrame:
    """One row per line_id: its latest posting.

    Rows equal in (line_id, posted_at) are copies, so any of them stands for the
    posting. A single aggregate on line_id takes each column at the greatest
    posted_at. Copies and earlier postings collapse before the shuffle, so even
    a line repeated a very large number of times sends one row per map task.

    Each column is its own aggregate: columns that a job does not use are not
    read. Without the text columns (``category``, ``claim_ref``) all values have
    a fixed width, which a hash aggregate needs; hence ``category_code``.
    """
    name = clean_name("category")
    code = F.coalesce(F.array_position(F.array(*map(F.lit, _LABELS)), name), F.lit(1)).cast("int")
    latest = [F.max_by(c, "posted_at").alias(c) for c in
              ("fund_id", "category_code", "service_date", "amount", "category", "claim_ref")]
    return lines.withColumn("category_code", code).groupBy("line_id").agg(
        F.max("posted_at").alias("posted_at"), *latest)


def posting_counts(lines: DataFrame) -> DataFrame:
    """Per line_id: stored rows (n_rows) and distinct postings (n_postings).

    Two aggregation levels, each with map-side partial aggregation.
    """
    per_posting = lines.groupBy("line_id", "posted_at").agg(F.count(F.lit(1)).alias("copies"))
    return per_posting.groupBy("line_id").agg(F.sum("copies").alias("n_rows"),
                                              F.count(F.lit(1)).alias("n_postings"))


def checked_postings(lines: DataFrame) -> DataFrame:
    """The current postings with ``reason``: why a line cannot be used, or null.

    ``category`` is one of the 12 categories or null, ``label`` the text as booked.
    """
    code = F.col("category_code")
    reason = (
        F.when(F.col("service_date").isNull(), F.lit("missing_service_date"))
        .when(~is_finite("amount"), F.lit("unusable_amount"))
        .when(code == 1, F.lit("missing_category"))
        .when(code == 0, F.lit("unknown_category"))
    )
    category = F.get(F.array(*map(F.lit, CATEGORIES)), code - 2)
    return (current_postings(lines).withColumn("reason", reason)
            .withColumn("label", clean_name("category")).withColumn("category", category))


def _clean_projection(checked: DataFrame) -> DataFrame:
    return checked.filter(F.col("reason").isNull()).select(
        "line_id", "fund_id", "category",
        F.col("service_date"),
        F.year("service_date").alias("year"),
        (F.year("service_date") * 12 + F.month("service_date") - 1).alias("month_index"),
        "posted_at", "amount", "claim_ref",
    )


def clean_expense_lines(lines: DataFrame) -> DataFrame:
    """The clean ledger: one row per usable current line.

    Exact repeats count once, earlier postings of a line are superseded, the
    category label is normalised, and current rows without a service date, with
    an unusable amount (null, NaN, infinite) or with a category outside the 12
    are left out. Negative amounts (reversals) are kept.
    """
    return _clean_projection(checked_postings(lines))


def quarantined_lines(lines: DataFrame) -> DataFrame:
    """Current rows left out of the clean ledger, with the reason."""
    return _quarantine(checked_postings(lines))


def _quarantine(checked: DataFrame) -> DataFrame:
    return checked.filter(F.col("reason").isNotNull()).select(
        "line_id", "fund_id", F.col("label").alias("category"), "service_date", "posted_at",
        "amount", "reason")


def write_clean_ledger(lines: DataFrame, out_dir: str) -> dict[str, int]:
    """Publish the clean ledger, the quarantine and the row counts under ``out_dir``.

    The current postings are computed once and stored; both outputs and the
    counts come from that copy, so a rerun on the same input writes the same
    tables (``clean_lines``, ``quarantine``, ``counts``) as a new version. Returns the counts: ``rows``, ``repeated`` (copies beyond
    the first of a posting), ``superseded`` (earlier postings of a line),
    ``quarantined``, ``clean``.
    """
    spark = lines.sparkSession
    checked = cut_lineage(checked_postings(lines).join(posting_counts(lines), "line_id"))
    row = checked.agg(
        F.sum("n_rows").alias("rows"),
        F.sum(F.col("n_rows") - F.col("n_postings")).alias("repeated"),
        F.sum(F.col("n_postings") - 1).alias("superseded"),
        F.count_if(F.col("reason").isNotNull()).alias("quarantined"),
        F.count_if(F.col("reason").isNull()).alias("clean"),
    ).first()
    counts = {k: int(row[k] or 0) for k in ("rows", "repeated", "superseded", "quarantined", "clean")}
    publish({"clean_lines": _clean_projection(checked), "quarantine": _quarantine(checked),
             "counts": spark.createDataFrame([tuple(counts.values())], list(counts))}, out_dir)
    return counts


def ledger_period_totals(clean: DataFrame) -> DataFrame:
    """Total amount and line count per fund and month index (months with lines only)."""
    return clean.groupBy("fund_id", "month_index").agg(
        F.sum("amount").alias("total_amount"), F.count(F.lit(1)).alias("n_lines"))


# Reference SQL (DuckDB) of the clean ledger, as a CTE named clean_lines.
STRIP_SQL = r"regexp_replace({x}, '^[\s\x{{00A0}}]+|[\s\x{{00A0}}]+$', '', 'g')"
CLEAN_NAME_SQL = r"regexp_replace(lower(" + STRIP_SQL + r"), '[\s\x{{00A0}}]', '_', 'g')"
CLEAN_LINES_CTE = """
postings AS (
  SELECT DISTINCT line_id, posted_at, fund_id, category, service_date, amount, claim_ref
  FROM expense_lines
),
current_lines AS (
  SELECT *, """ + CLEAN_NAME_SQL.format(x="category") + """ AS cat FROM postings
  QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY posted_at DESC) = 1
),
clean_lines AS (
  SELECT line_id, fund_id, cat AS category, service_date,
         CAST(year(service_date) AS INTEGER) AS year,
         CAST(year(service_date) * 12 + month(service_date) - 1 AS INTEGER) AS month_index,
         posted_at, amount, claim_ref
  FROM current_lines
  WHERE service_date IS NOT NULL AND amount IS NOT NULL AND isfinite(amount)
    AND cat IN (""" + ", ".join(f"'{c}'" for c in CATEGORIES) + """)
)"""

CLEAN_EXPENSE_LINES_SQL = "WITH " + CLEAN_LINES_CTE + "\nSELECT * FROM clean_lines"

LEDGER_PERIOD_TOTALS_SQL = "WITH " + CLEAN_LINES_CTE + """
SELECT fund_id, month_index, sum(amount) AS total_amount, count(*) AS n_lines
FROM clean_lines GROUP BY fund_id, month_index"""

LEDGER_YEAR_CATEGORY_TOTALS_SQL = "WITH " + CLEAN_LINES_CTE + """
SELECT fund_id, year, category, sum(amount) AS total_amount, count(*) AS n_lines
FROM clean_lines GROUP BY fund_id, year, category"""
STREAM_LEDGER_TOTALS_SQL = LEDGER_YEAR_CATEGORY_TOTALS_SQL
