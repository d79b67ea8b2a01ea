"""Driver rankings against the yearly total: elasticity and sensitivity proxies.

Both are correlations, named as proxies: the "elasticity" correlates
year-on-year percentage changes, the "sensitivity" correlates levels and scales
the correlation by a percentage move. The panel is unpivoted once to
(fund_id, year, variable, value) with the target kept beside each value, so
every variable of every fund is handled by the same window and aggregate.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundscope.functions.expr import pct_change, safe_corr
from fundscope.operators.panel import panel_sql, unpivot
from fundscope.schema import PANEL_VARIABLES, TOTAL

OTHER_VARIABLES = [v for v in PANEL_VARIABLES if v != TOTAL]


def _paired(panel: DataFrame, target: str, variables: Sequence[str]) -> DataFrame:
    long = unpivot(panel.withColumn("_t", F.col(target).cast("double")),
                   ["fund_id", "year", "_t"], variables)
    return long.filter(F.col("value").isNotNull() & F.col("_t").isNotNull())


def elasticity(panel: DataFrame, target: str = TOTAL,
               variables: Sequence[str] = OTHER_VARIABLES) -> DataFrame:
    """Correlation of percentage changes of each variable and the target.

    Per fund and variable, years where both are present are kept in year order;
    each kept year after the first gives both changes against the previous
    kept year. Pairs with a null or infinite change are dropped. With more than
    2 pairs the elasticity is their correlation, else null; a constant change
    also gives null. Columns: fund_id, variable, elasticity, n_pairs.
    """
    w = Window.partitionBy("fund_id", "variable").orderBy("year")
    s = _paired(panel, target, variables).select(
        "fund_id", "variable",
        pct_change(F.col("value"), F.lag("value").over(w)).alias("dx"),
        pct_change(F.col("_t"), F.lag("_t").over(w)).alias("dy"))
    s = s.filter(F.col("dx").isNotNull() & F.col("dy").isNotNull())
    g = s.groupBy("fund_id", "variable").agg(F.count(F.lit(1)).alias("n_pairs"),
                                             safe_corr("dx", "dy").alias("r"))
    # Every (fund, variable) appears, also those without any usable pair.
    grid = panel.select("fund_id").distinct().select(
        "fund_id", F.explode(F.array(*[F.lit(v) for v in variables])).alias("variable"))
    full = grid.join(g, ["fund_id", "variable"], "left")
    n = F.coalesce(F.col("n_pairs"), F.lit(0))
    return full.select("fund_id", "variable", F.when(n > 2, F.col("r")).alias("elasticity"),
                       n.cast("bigint").alias("n_pairs"))


def _rank_abs(df: DataFrame, value: str, name: str = "variable") -> DataFrame:
    # Ranked on |value| rounded to 12 decimals, so values equal up to floating
    # noise (two correlations of 1) tie and are ordered by name.
    key = F.round(F.abs(value), 12)
    w = Window.partitionBy("fund_id").orderBy(F.desc_nulls_last(key), name)
    return df.withColumn("rank", F.row_number().over(w))


def elasticity_ranking(panel: DataFrame, top_n: int = 5) -> DataFrame:
    ranked = _rank_abs(elasticity(panel).filter(F.col("elasticity").isNotNull()), "elasticity")
    return ranked.filter(F.col("rank") <= top_n).select(
        "fund_id", "rank", "variable", "elasticity", "n_pairs")


def elasticity_table(panel: DataFrame) -> DataFrame:
    return _rank_abs(elasticity(panel), "elasticity").select(
        "fund_id", "variable", "elasticity", "n_pairs", "rank")


def sensitivity_ranking(panel: DataFrame, target: str = TOTAL, top_n: int = 6,
                        variation: float = 0.05, threshold: float = 0.3) -> DataFrame:
    """Variables whose levels correlate most with the target, and the implied move.

    corr is the level correlation over years where both are present (null when
    fewer than 2 or constant). Variables with abs(corr) > threshold are ranked
    by abs(corr), the top_n kept, and then those equal to 0 in the fund's latest
    fully complete year are dropped. impact = corr * variation * 100.
    """
    corr = _paired(panel, target, OTHER_VARIABLES).groupBy("fund_id", "variable").agg(
        safe_corr("value", "_t").alias("corr"))
    top = _rank_abs(corr.filter(F.abs("corr") > threshold), "corr").filter(F.col("rank") <= top_n)
    complete = F.lit(True)
    for c in PANEL_VARIABLES:
        complete = complete & F.col(c).isNotNull()
    last = panel.filter(complete).groupBy("fund_id").agg(
        F.max_by(F.struct(*[F.col(v).cast("double").alias(v) for v in OTHER_VARIABLES]),
                 "year").alias("r"))
    last_long = last.select("fund_id", "r.*").unpivot(["fund_id"], OTHER_VARIABLES, "variable",
                                                      "last_value")
    kept = top.join(last_long, ["fund_id", "variable"], "left").filter(
        F.col("last_value").isNull() | (F.col("last_value") != 0))
    w = Window.partitionBy("fund_id").orderBy("rank")
    return kept.select("fund_id", F.row_number().over(w).alias("rank"), "variable", "corr",
                       (F.col("corr") * variation * 100).alias("impact"))


# --- reference SQL (DuckDB) ---------------------------------------------------

_PAIRED = """
paired AS (
  SELECT fund_id, year, variable, value, t FROM (
    (SELECT fund_id, year, CAST(total_expense AS DOUBLE) AS t, """ + ", ".join(
    f"CAST({v} AS DOUBLE) AS {v}" for v in OTHER_VARIABLES) + """ FROM panel)
    UNPIVOT INCLUDE NULLS (value FOR variable IN (""" + ", ".join(OTHER_VARIABLES) + """)))
  WHERE value IS NOT NULL AND t IS NOT NULL
),
changes AS (
  SELECT fund_id, variable,
         CASE WHEN lag(value) OVER w <> 0 AND isfinite(value / lag(value) OVER w - 1)
              THEN value / lag(value) OVER w - 1 END AS dx,
         CASE WHEN lag(t) OVER w <> 0 AND isfinite(t / lag(t) OVER w - 1)
              THEN t / lag(t) OVER w - 1 END AS dy
  FROM paired WINDOW w AS (PARTITION BY fund_id, variable ORDER BY year)
),
elastic AS (
  SELECT g.fund_id, g.variable,
         CASE WHEN coalesce(c.n_pairs, 0) > 2 AND c.sx > 0 AND c.sy > 0
              THEN greatest(-1, least(1, c.cv / (c.sx * c.sy))) END AS elasticity,
         coalesce(c.n_pairs, 0) AS n_pairs
  FROM (SELECT DISTINCT p.fund_id, v.variable FROM panel p
        CROSS JOIN (SELECT unnest([""" + ", ".join(f"'{v}'" for v in OTHER_VARIABLES) + """]) AS variable) v) g
  LEFT JOIN (SELECT fund_id, variable, count(*) AS n_pairs, covar_samp(dx, dy) AS cv,
                    stddev_samp(dx) AS sx, stddev_samp(dy) AS sy
             FROM changes WHERE dx IS NOT NULL AND dy IS NOT NULL GROUP BY ALL) c
    ON c.fund_id = g.fund_id AND c.variable = g.variable
)"""

ELASTICITY_TABLE_SQL = panel_sql("""
SELECT fund_id, variable, elasticity, n_pairs,
       CAST(row_number() OVER (PARTITION BY fund_id ORDER BY round(abs(elasticity), 12) DESC NULLS LAST, variable)
            AS INTEGER) AS rank
FROM elastic""", _PAIRED)

ELASTICITY_RANKING_SQL = panel_sql("""
SELECT * FROM (
  SELECT fund_id, CAST(row_number() OVER (PARTITION BY fund_id ORDER BY round(abs(elasticity), 12) DESC, variable)
                       AS INTEGER) AS rank, variable, elasticity, n_pairs
  FROM elastic WHERE elasticity IS NOT NULL) WHERE rank <= 5""", _PAIRED)

_COMPLETE = " AND ".join(f"{c} IS NOT NULL" for c in PANEL_VARIABLES)

SENSITIVITY_RANKING_SQL = panel_sql("""
SELECT fund_id, CAST(row_number() OVER (PARTITION BY fund_id ORDER BY rk) AS INTEGER) AS rank,
       variable, corr, corr * 0.05 * 100 AS impact
FROM (
  SELECT t.*, l.last_value FROM (
    SELECT *, row_number() OVER (PARTITION BY fund_id ORDER BY round(abs(corr), 12) DESC, variable) AS rk
    FROM (SELECT fund_id, variable,
                 CASE WHEN count(*) >= 2 AND stddev_samp(value) > 0 AND stddev_samp(t) > 0
                      THEN greatest(-1, least(1, covar_samp(value, t) /
                                                 (stddev_samp(value) * stddev_samp(t)))) END AS corr
          FROM paired GROUP BY ALL)
    WHERE abs(corr) > 0.3) t
  LEFT JOIN (SELECT fund_id, variable, last_value FROM (
               (SELECT fund_id, """ + ", ".join(
    f"CAST(arg_max({v}, year) AS DOUBLE) AS {v}" for v in OTHER_VARIABLES) + f"""
                        FROM panel WHERE {_COMPLETE} GROUP BY fund_id)
               UNPIVOT INCLUDE NULLS (last_value FOR variable IN (""" + ", ".join(OTHER_VARIABLES) + """)))) l
    ON l.fund_id = t.fund_id AND l.variable = t.variable
  WHERE t.rk <= 6)
WHERE last_value IS NULL OR last_value <> 0""", _PAIRED)
