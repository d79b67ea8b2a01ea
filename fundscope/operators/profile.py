"""Profiling of the yearly panel: overview, inventory, statistics, histograms,
correlations and missing values.

Multi-variable operators unpivot once to (fund_id, year, variable, value) and
aggregate per (fund_id, variable) instead of looping over columns, so each is a
single shuffle whatever the number of variables.
"""

from __future__ import annotations

import itertools
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundscope.functions.expr import safe_corr
from fundscope.operators.panel import panel_sql, unpivot
from fundscope.schema import EXPENSE_COLUMNS, PANEL_COLUMNS, PANEL_TYPES, PANEL_VARIABLES


def overview_figures(panel: DataFrame, year_from: int = 2011, year_to: int = 2024) -> DataFrame:
    """Rows, rows in [year_from, year_to], distinct years, span and active categories."""
    active = sum((F.when(F.count(c) > 0, 1).otherwise(0) for c in EXPENSE_COLUMNS), F.lit(0))
    return panel.groupBy("fund_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("year").between(year_from, year_to)).alias("n_selected"),
        F.count_distinct("year").alias("n_years"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        active.cast("int").alias("n_categories"),
    )


def column_inventory(panel: DataFrame, columns: Sequence[str] = PANEL_COLUMNS,
                     types: dict[str, str] = PANEL_TYPES) -> DataFrame:
    """Each panel column with its place, its type and its non-null count."""
    counts = panel.agg(*[F.count(c).alias(c) for c in columns])
    long = counts.unpivot([], list(columns), "column_name", "non_null")
    pos = F.create_map(*[x for i, c in enumerate(columns, 1) for x in (F.lit(c), F.lit(i))])
    typ = F.create_map(*[x for c in columns for x in (F.lit(c), F.lit(types[c]))])
    return long.select("column_name", pos[F.col("column_name")].alias("position"),
                       typ[F.col("column_name")].alias("data_type"), "non_null")


def long_values(panel: DataFrame, variables: Sequence[str] = PANEL_VARIABLES) -> DataFrame:
    return unpivot(panel, ["fund_id", "year"], variables)


def descriptive_stats(panel: DataFrame, variables: Sequence[str] = PANEL_VARIABLES) -> DataFrame:
    """Count, mean, sample std, min, interpolated quartiles and max per fund and variable."""
    long = long_values(panel, variables)
    q = F.percentile("value", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))
    s = long.groupBy("fund_id", "variable").agg(
        F.count("value").alias("n"), F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"), F.min("value").alias("min"),
        q.alias("q"), F.max("value").alias("max"))
    return s.select("fund_id", "variable", "n", "mean", "std", "min",
                    F.col("q")[0].alias("q25"), F.col("q")[1].alias("q50"),
                    F.col("q")[2].alias("q75"), "max")


def histogram_bins(panel: DataFrame, variables: Sequence[str] = PANEL_VARIABLES,
                   bins: int = 10) -> DataFrame:
    """Equal-width bin counts per fund and variable, all bins, empty ones as 0.

    The range is [min, max], widened by 0.5 each way when constant. A value on
    an inner edge goes to the upper bin and the maximum to the last bin. The bin
    index is corrected against the reported edges so floating rounding never
    puts a value outside its bin's span.
    """
    long = long_values(panel, variables).filter(F.col("value").isNotNull())
    w = Window.partitionBy("fund_id", "variable")
    lo0, hi0 = F.min("value").over(w), F.max("value").over(w)
    ranged = long.select("fund_id", "variable", "value",
                         F.when(lo0 == hi0, lo0 - 0.5).otherwise(lo0).alias("lo"),
                         F.when(lo0 == hi0, hi0 + 0.5).otherwise(hi0).alias("hi"))
    width = (F.col("hi") - F.col("lo")) / bins
    raw = F.floor((F.col("value") - F.col("lo")) / width).cast("int")

    def edge(b):
        return F.col("lo") + b * width

    fixed = (F.when(F.col("value") >= edge(raw + 1), raw + 1)
             .when(F.col("value") < edge(raw), raw - 1).otherwise(raw))
    binned = ranged.withColumn("bin", F.greatest(F.lit(0), F.least(F.lit(bins - 1), fixed)))
    counts = binned.groupBy("fund_id", "variable").agg(
        F.first("lo").alias("lo"), F.first("hi").alias("hi"),
        F.array(*[F.count_if(F.col("bin") == b) for b in range(bins)]).alias("counts"))
    out = counts.select("fund_id", "variable", "lo", "hi",
                        F.posexplode("counts").alias("bin", "n"))
    width = (F.col("hi") - F.col("lo")) / bins
    return out.select("fund_id", "variable", F.col("bin").cast("int").alias("bin"),
                      (F.col("lo") + F.col("bin") * width).alias("lower"),
                      (F.col("lo") + (F.col("bin") + 1) * width).alias("upper"),
                      F.col("n").cast("bigint").alias("n"))


def correlation_matrix(panel: DataFrame, variables: Sequence[str] = PANEL_VARIABLES
                       ) -> DataFrame:
    """Pearson correlation of every ordered pair of variables per fund.

    Each panel row is expanded once into its unordered variable pairs (a fixed
    number per row, set by the variable list) and a single hash aggregate per
    (fund, pair) computes the correlation over rows where both values are
    present, with map-side partial aggregation. The matrix is mirrored
    afterwards. Constant or too-short pairs give null.
    """
    variables = list(variables)
    pairs = list(itertools.combinations_with_replacement(range(len(variables)), 2))
    vals = F.array(*[F.col(v).cast("double") for v in variables])
    idx = F.array(*[F.struct(F.lit(i).alias("i"), F.lit(j).alias("j")) for i, j in pairs])
    rows = panel.select("fund_id", vals.alias("v")).select(
        "fund_id", "v", F.explode(idx).alias("p"))
    x = F.col("v")[F.col("p.i")]
    y = F.col("v")[F.col("p.j")]
    both = x.isNotNull() & y.isNotNull()
    full = rows.groupBy("fund_id", F.col("p.i").alias("i"), F.col("p.j").alias("j")).agg(
        safe_corr(F.when(both, x), F.when(both, y)).alias("corr"),
        F.count_if(both).alias("n_pairs"))
    names = F.array(*[F.lit(v) for v in variables])
    upper = full.select("fund_id", names[F.col("i")].alias("var_x"),
                        names[F.col("j")].alias("var_y"), "corr", "n_pairs")
    lower = full.filter(F.col("i") != F.col("j")).select(
        "fund_id", names[F.col("j")].alias("var_x"), names[F.col("i")].alias("var_y"),
        "corr", "n_pairs")
    return upper.unionByName(lower)


def missing_value_pct(panel: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Percentage of null values per fund and column, ranked most-missing first."""
    columns = list(columns or ["year", *PANEL_VARIABLES])
    s = panel.groupBy("fund_id").agg(
        *[(100.0 * F.count_if(F.col(c).isNull()) / F.count(F.lit(1))).alias(c) for c in columns])
    long = s.unpivot(["fund_id"], columns, "column_name", "missing_pct")
    w = Window.partitionBy("fund_id").orderBy(F.desc("missing_pct"), "column_name")
    return long.withColumn("rank", F.row_number().over(w))


# --- reference SQL (DuckDB) ---------------------------------------------------
_EXP_ACTIVE = " + ".join(f"(CASE WHEN count({c}) > 0 THEN 1 ELSE 0 END)" for c in EXPENSE_COLUMNS)

OVERVIEW_FIGURES_SQL = panel_sql(f"""
SELECT fund_id, count(*) AS n_rows, count(*) FILTER (WHERE year BETWEEN 2011 AND 2024) AS n_selected,
       count(DISTINCT year) AS n_years, min(year) AS first_year, max(year) AS last_year,
       CAST({_EXP_ACTIVE} AS INTEGER) AS n_categories
FROM panel GROUP BY fund_id""")

COLUMN_INVENTORY_SQL = panel_sql(" UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {i} AS position, '{PANEL_TYPES[c]}' AS data_type, "
    f"count({c}) AS non_null FROM panel" for i, c in enumerate(PANEL_COLUMNS, 1)))

_LONG = """
long_values AS (
  SELECT fund_id, year, variable, value FROM ((SELECT fund_id, year, """ + ", ".join(
    f"CAST({v} AS DOUBLE) AS {v}" for v in PANEL_VARIABLES) + """ FROM panel)
    UNPIVOT INCLUDE NULLS (value FOR variable IN (""" + ", ".join(PANEL_VARIABLES) + """)))
)"""

DESCRIPTIVE_STATS_SQL = panel_sql("""
SELECT fund_id, variable, count(value) AS n, avg(value) AS mean, stddev_samp(value) AS std,
       min(value) AS min, quantile_cont(value, 0.25) AS q25, quantile_cont(value, 0.5) AS q50,
       quantile_cont(value, 0.75) AS q75, max(value) AS max
FROM long_values GROUP BY fund_id, variable""", _LONG)

HISTOGRAM_BINS_SQL = panel_sql("""
SELECT g.fund_id, g.variable, CAST(b.bin AS INTEGER) AS bin,
       g.lo + b.bin * (g.hi - g.lo) / 10 AS lower, g.lo + (b.bin + 1) * (g.hi - g.lo) / 10 AS upper,
       coalesce(c.n, 0) AS n
FROM ranges g CROSS JOIN range(0, 10) b(bin)
LEFT JOIN (SELECT fund_id, variable, bin, count(*) AS n FROM binned GROUP BY ALL) c
  ON c.fund_id = g.fund_id AND c.variable = g.variable AND c.bin = b.bin""", _LONG + """,
ranges AS (
  SELECT fund_id, variable,
         CASE WHEN min(value) = max(value) THEN min(value) - 0.5 ELSE min(value) END AS lo,
         CASE WHEN min(value) = max(value) THEN max(value) + 0.5 ELSE max(value) END AS hi
  FROM long_values WHERE value IS NOT NULL GROUP BY fund_id, variable
),
raw_bins AS (
  SELECT l.fund_id, l.variable, l.value, r.lo, (r.hi - r.lo) / 10 AS w,
         CAST(floor((l.value - r.lo) / ((r.hi - r.lo) / 10)) AS INTEGER) AS raw
  FROM long_values l JOIN ranges r ON l.fund_id = r.fund_id AND l.variable = r.variable
  WHERE l.value IS NOT NULL
),
binned AS (
  SELECT fund_id, variable,
         greatest(0, least(9, CASE WHEN value >= lo + (raw + 1) * w THEN raw + 1
                                   WHEN value < lo + raw * w THEN raw - 1 ELSE raw END)) AS bin
  FROM raw_bins
)""")

CORRELATION_MATRIX_SQL = panel_sql("""
SELECT a.fund_id, a.variable AS var_x, b.variable AS var_y,
       CASE WHEN count(a.value) FILTER (WHERE b.value IS NOT NULL) >= 2
                 AND stddev_samp(a.value) FILTER (WHERE b.value IS NOT NULL) > 0
                 AND stddev_samp(b.value) FILTER (WHERE a.value IS NOT NULL) > 0
            THEN greatest(-1, least(1,
                 covar_samp(a.value, b.value) /
                 (stddev_samp(a.value) FILTER (WHERE b.value IS NOT NULL) *
                  stddev_samp(b.value) FILTER (WHERE a.value IS NOT NULL)))) END AS corr,
       count(*) FILTER (WHERE a.value IS NOT NULL AND b.value IS NOT NULL) AS n_pairs
FROM long_values a JOIN long_values b ON a.fund_id = b.fund_id AND a.year = b.year
GROUP BY ALL""", _LONG)

MISSING_VALUE_PCT_SQL = panel_sql("""
SELECT fund_id, column_name, missing_pct,
       CAST(row_number() OVER (PARTITION BY fund_id ORDER BY missing_pct DESC, column_name) AS INTEGER) AS rank
FROM ((SELECT fund_id, """ + ", ".join(
    f"100.0 * count(*) FILTER (WHERE {c} IS NULL) / count(*) AS {c}" for c in ["year", *PANEL_VARIABLES])
    + """ FROM panel GROUP BY fund_id)
      UNPIVOT INCLUDE NULLS (missing_pct FOR column_name IN (""" + ", ".join(["year", *PANEL_VARIABLES]) + """)))""")
