"""What changed between two editions of a table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundscope.operators.panel import FUND_YEAR_PANEL_SQL
from fundscope.schema import PANEL_VARIABLES

# Differences up to this share of the larger value are rounding.
TOLERANCE = 1e-9


def edition_changes(old: DataFrame, new: DataFrame, keys: Sequence[str] = ("fund_id", "year"),
                    columns: Sequence[str] = PANEL_VARIABLES) -> DataFrame:
    """(keys, column_name, old_value, new_value, change): every figure that differs.

    ``change`` is 'added' or 'removed' for a row that only the new or the old edition has, else
    'revised'. Keys are unique in each edition; null keys equal each other. Each row is compared
    as a whole, and only its differing figures become rows of their own.
    """
    keys = list(keys)

    def side(df: DataFrame, name: str) -> DataFrame:
        values = F.array(*[F.col(c).cast("double") for c in columns])
        return df.select(*keys, F.lit(name).alias("edition"), values.alias("values"))

    def values(name: str):
        return F.max(F.when(F.col("edition") == name, F.col("values")))

    both = side(old, "old").union(side(new, "new")).groupBy(*keys).agg(
        values("old").alias("old"), values("new").alias("new"))
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("revised")
    figures = F.array(*[F.struct(F.lit(c).alias("column_name"), F.get("old", F.lit(i)).alias("old_value"),
                                 F.get("new", F.lit(i)).alias("new_value")) for i, c in enumerate(columns)])

    def differs(x):
        a, b = x["old_value"], x["new_value"]
        apart = F.abs(a - b) > TOLERANCE * F.greatest(F.abs(a), F.abs(b))
        return ~a.eqNullSafe(b) & F.coalesce(apart, F.lit(True))

    return both.select(*keys, change.alias("change"), F.inline(F.filter(figures, differs))).select(
        *keys, "column_name", "old_value", "new_value", "change")


def edition_changes_sql(before: str) -> str:
    """Reference SQL (DuckDB): panel figures changed by what arrived from ``before`` on."""
    early = FUND_YEAR_PANEL_SQL.replace(
        "FROM expense_lines", f"FROM (SELECT * FROM expense_lines WHERE posted_at < '{before}')").replace(
        "FROM coverage_returns", f"FROM (SELECT * FROM coverage_returns WHERE submitted_at < '{before}')")
    figures = " UNION ALL ".join(
        f"SELECT fund_id, year, '{c}' AS column_name, CAST(o.{c} AS DOUBLE) AS old_value, "
        f"CAST(n.{c} AS DOUBLE) AS new_value, CASE WHEN o.is_there IS NULL THEN 'added' "
        "WHEN n.is_there IS NULL THEN 'removed' ELSE 'revised' END AS change "
        "FROM (SELECT *, 1 AS is_there FROM early) o FULL JOIN (SELECT *, 1 AS is_there FROM late) n "
        "USING (fund_id, year)" for c in PANEL_VARIABLES)
    return f"""WITH early AS ({early}), late AS ({FUND_YEAR_PANEL_SQL})
SELECT * FROM ({figures})
WHERE (old_value IS NULL) <> (new_value IS NULL)
   OR abs(old_value - new_value) > {TOLERANCE} * greatest(abs(old_value), abs(new_value))"""
