"""Growth operators over series in long or wide form.

A series is the rows of one key (``keys``), ordered by an integer ``period``.
All operators are built from window functions and aggregates; a window is
partitioned by the series key, so each series' rows meet in one task while the
number of series is unbounded. Series are panel series (years or months of a
fund), already aggregated from the ledger.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundscope.functions.expr import pct_change
from fundscope.operators.panel import panel_sql, unpivot
from fundscope.schema import CATEGORIES, FORECAST_DRIVERS, PANEL_VARIABLES, TOTAL


def compound_growth(df: DataFrame, keys: Sequence[str], period: str, value: str) -> DataFrame:
    """(last/first)^(1/(n-1)) - 1 over the n non-null values of each series.

    The exponent counts observations, not elapsed periods. Null when n < 2 or
    an endpoint is <= 0. Columns: keys, n, first_value, last_value, cagr.
    """
    keys = list(keys)
    s = df.filter(F.col(value).isNotNull()).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.min_by(value, period).alias("first_value"),
        F.max_by(value, period).alias("last_value"),
    )
    ok = (F.col("n") >= 2) & (F.col("first_value") > 0) & (F.col("last_value") > 0)
    cagr = F.pow(F.col("last_value") / F.col("first_value"), 1.0 / (F.col("n") - 1)) - 1
    return s.withColumn("cagr", F.when(ok, cagr))


def mean_growth(df: DataFrame, keys: Sequence[str], period: str, value: str) -> DataFrame:
    """Mean of value/previous - 1 over consecutive non-null values of each series.

    Nulls are dropped first, so a change spans any gap. Infinite or undefined
    changes (previous value 0) are dropped. Columns: keys, n_changes, mean_growth.
    """
    keys = list(keys)
    w = Window.partitionBy(*keys).orderBy(period)
    s = df.filter(F.col(value).isNotNull()).select(
        *keys, pct_change(F.col(value), F.lag(value).over(w)).alias("chg"))
    return s.groupBy(*keys).agg(F.count("chg").alias("n_changes"),
                                F.avg("chg").alias("mean_growth"))


def filled_growth(long: DataFrame, keys: Sequence[str], period: str, value: str = "value"
                  ) -> DataFrame:
    """Mean change of each series after forward-filling nulls.

    A null takes the latest earlier non-null value (leading nulls stay null);
    each row after the first gives value/previous - 1, and infinite or undefined
    changes are dropped. Columns: keys, growth.
    """
    keys = list(keys)
    w = Window.partitionBy(*keys).orderBy(period)
    filled = F.last(value, ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0))
    s = long.select(*keys, period, filled.alias("v"))
    s = s.select(*keys, pct_change(F.col("v"), F.lag("v").over(w)).alias("chg"))
    return s.groupBy(*keys).agg(F.avg("chg").alias("growth"))


def trend_view(df: DataFrame, keys: Sequence[str], period: str, value: str) -> DataFrame:
    """Each row with the previous row's period, the change and the percentage change."""
    keys = list(keys)
    w = Window.partitionBy(*keys).orderBy(period)
    prev = F.lag(value).over(w)
    return df.select(
        *keys, period, value,
        F.lag(period).over(w).alias(f"previous_{period}"),
        (F.col(value) - prev).alias("change"),
        (F.try_divide(F.col(value), prev) - 1).alias("pct_change"),
    )


# --- panel jobs --------------------------------------------------------------

def panel_compound_growth(panel: DataFrame) -> DataFrame:
    return compound_growth(panel, ["fund_id"], "year", TOTAL)


def panel_mean_growth(panel: DataFrame) -> DataFrame:
    return mean_growth(panel, ["fund_id"], "year", TOTAL)


def driver_growth(panel: DataFrame, drivers: Sequence[str] = FORECAST_DRIVERS) -> DataFrame:
    """Mean forward-filled growth per fund and driver: fund_id, driver, growth."""
    long = unpivot(panel, ["fund_id", "year"], drivers, "driver", "value")
    return filled_growth(long, ["fund_id", "driver"], "year")


def growth_trend_view(panel: DataFrame) -> DataFrame:
    return trend_view(panel.select("fund_id", "year", TOTAL), ["fund_id"], "year", TOTAL)


def growth_effects(panel: DataFrame) -> DataFrame:
    """Each fund's yearly change in spending as a sum of logarithmic effects.

    total = price (``inflation``, in percent) + insured persons + cost per insured
    person in real terms. Only years whose previous calendar year is present have
    a row. An effect is null where a logarithm has no value. main_driver names
    the largest effect, by name among equals.
    """
    w = Window.partitionBy("fund_id").orderBy("year")

    def log_change(c: str):
        now, before = F.col(c), F.col(f"previous_{c}")
        return F.when((now > 0) & (before > 0), F.ln(now / before))

    s = panel.select("fund_id", "year", TOTAL, "insured", "inflation", *[
        F.lag(c).over(w).alias(f"previous_{c}") for c in ("year", TOTAL, "insured")])
    level = 1 + F.col("inflation") / 100
    s = s.filter(F.col("previous_year") == F.col("year") - 1).select(
        "fund_id", "year", log_change(TOTAL).alias("total_effect"),
        F.when(level > 0, F.ln(level)).alias("price_effect"),
        log_change("insured").alias("insured_effect"))
    s = s.withColumn("cost_effect", F.col("total_effect") - F.col("price_effect") - F.col("insured_effect"))
    cost, insured, price = (F.abs(f"{c}_effect") for c in ("cost", "insured", "price"))
    return s.withColumn("main_driver", F.when(
        F.col("cost_effect").isNotNull(),
        F.when((cost >= insured) & (cost >= price), "cost").when(insured >= price, "insured")
        .otherwise("price")))


def latest_values(panel: DataFrame) -> DataFrame:
    """First and latest total per fund and its latest complete year."""
    complete = F.lit(True)
    for c in PANEL_VARIABLES:
        complete = complete & F.col(c).isNotNull()
    return panel.groupBy("fund_id").agg(
        F.min("year").alias("first_year"),
        F.min_by(TOTAL, "year").alias("first_total"),
        F.max("year").alias("last_year"),
        F.max_by(TOTAL, "year").alias("last_total"),
        F.max(F.when(complete, F.col("year"))).alias("last_complete_year"),
    )


def driver_projection(panel: DataFrame, growth: DataFrame, steps: int = 6,
                      drivers: Sequence[str] = FORECAST_DRIVERS) -> DataFrame:
    """Project each driver from the fund's latest year at its mean growth.

    value = last * (1 + g)^i for i = 1..steps, with g = 0 when undefined; a null
    last value gives null for every step.
    """
    if not 1 <= steps <= 20:
        raise ValueError("steps must be between 1 and 20")
    last = panel.groupBy("fund_id").agg(
        F.max("year").alias("last_year"),
        *[F.max_by(F.col(d).cast("double"), "year").alias(d) for d in drivers])
    long = unpivot(last, ["fund_id", "last_year"], drivers, "driver", "last")
    joined = long.join(growth, ["fund_id", "driver"], "left")
    g = F.coalesce(F.col("growth"), F.lit(0.0))
    return joined.select(
        "fund_id", "driver", F.explode(F.sequence(F.lit(1), F.lit(steps))).alias("step"),
        "last_year", "last", g.alias("g"),
    ).select("fund_id", "driver", "step", (F.col("last_year") + F.col("step")).alias("year"),
             (F.col("last") * F.pow(1 + F.col("g"), F.col("step"))).alias("value"))


def category_shares_top(panel: DataFrame, ref_year: int | None = None, n: int = 10,
                        include_total: bool = False) -> DataFrame:
    """The n largest categories of each fund in a reference year (default: latest).

    amount is the category total with null as 0; share = amount / total, null
    when the total is null or 0. Ranked by share (nulls last), then name.
    """
    if ref_year is None:
        latest = Window.partitionBy("fund_id")
        rows = panel.withColumn("_ref", F.max("year").over(latest)).filter(
            F.col("year") == F.col("_ref"))
    else:
        rows = panel.filter(F.col("year") == F.lit(ref_year))
    names = [f"exp_{c}" for c in CATEGORIES] + ([TOTAL] if include_total else [])
    long = rows.select("fund_id", "year", TOTAL, F.stack(
        F.lit(len(names)), *[x for c in names for x in (F.lit(c.removeprefix("exp_")), F.col(c))]
    ).alias("category", "raw"))
    amount = F.coalesce(F.col("raw"), F.lit(0.0))
    share = F.try_divide(amount, F.col(TOTAL))
    ranked = long.select("fund_id", "year", "category", amount.alias("amount"),
                         F.when(F.col(TOTAL) != 0, share).alias("share"))
    w = Window.partitionBy("fund_id").orderBy(F.desc_nulls_last("share"), "category")
    return (ranked.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= n)
            .select("fund_id", "year", "rank", "category", "amount", "share"))


def country_category_shares(panel: DataFrame, funds: DataFrame) -> DataFrame:
    """Each country's yearly spending per category across its funds, with shares."""
    by_country = panel.join(funds.select("fund_id", "country_code"), "fund_id").groupBy(
        "country_code", "year").agg(*[F.sum(F.coalesce(F.col(f"exp_{c}"), F.lit(0.0))).alias(c)
                                      for c in CATEGORIES])
    long = by_country.select("country_code", "year", F.stack(
        F.lit(len(CATEGORIES)), *[x for c in CATEGORIES for x in (F.lit(c), F.col(c))]
    ).alias("category", "amount"))
    w_all = Window.partitionBy("country_code", "year")
    total = F.sum("amount").over(w_all)
    shares = long.withColumn("share", F.when(total != 0, F.col("amount") / total))
    w = Window.partitionBy("country_code", "year").orderBy(F.desc_nulls_last("share"), "category")
    return shares.withColumn("rank", F.row_number().over(w)).select(
        "country_code", "year", "category", "amount", "share", "rank")


def dashboard_summary(panel: DataFrame) -> DataFrame:
    """Headline row per fund: latest spending, growth and largest latest category."""
    lv = latest_values(panel).select("fund_id", "last_year", "last_total")
    years = panel.groupBy("fund_id").agg(F.count_distinct("year").alias("n_years"))
    cg = panel_compound_growth(panel).select("fund_id", "cagr")
    mg = panel_mean_growth(panel).select("fund_id", "mean_growth")
    top = category_shares_top(panel, n=1).select(
        "fund_id", F.col("category").alias("top_category"), F.col("share").alias("top_share"))
    return (years.join(lv, "fund_id").join(cg, "fund_id", "left").join(mg, "fund_id", "left")
            .join(top, "fund_id", "left")
            .select("fund_id", "n_years", "last_year", "last_total", "cagr", "mean_growth",
                    "top_category", "top_share"))


# --- reference SQL (DuckDB) ---------------------------------------------------

_EXP = [f"exp_{c}" for c in CATEGORIES]

COMPOUND_GROWTH_SQL = panel_sql("""
SELECT fund_id, count(*) AS n, arg_min(total_expense, year) AS first_value,
       arg_max(total_expense, year) AS last_value,
       CASE WHEN count(*) >= 2 AND arg_min(total_expense, year) > 0
                 AND arg_max(total_expense, year) > 0
            THEN pow(arg_max(total_expense, year) / arg_min(total_expense, year),
                     1.0 / (count(*) - 1)) - 1 END AS cagr
FROM panel WHERE total_expense IS NOT NULL GROUP BY fund_id""")

MEAN_PERIOD_GROWTH_SQL = panel_sql("""
SELECT fund_id, count(chg) AS n_changes, avg(chg) AS mean_growth FROM (
  SELECT fund_id, CASE WHEN prev <> 0 AND isfinite(total_expense / prev - 1)
                       THEN total_expense / prev - 1 END AS chg
  FROM (SELECT fund_id, total_expense,
               lag(total_expense) OVER (PARTITION BY fund_id ORDER BY year) AS prev
        FROM panel WHERE total_expense IS NOT NULL))
GROUP BY fund_id""")

MEAN_DRIVER_GROWTH_SQL = panel_sql("""
SELECT fund_id, driver, avg(chg) AS growth FROM (
  SELECT fund_id, driver,
         CASE WHEN prev <> 0 AND isfinite(v / prev - 1) THEN v / prev - 1 END AS chg
  FROM (SELECT fund_id, driver, v, lag(v) OVER (PARTITION BY fund_id, driver ORDER BY year) AS prev
        FROM (SELECT fund_id, driver, year,
                     last_value(value IGNORE NULLS) OVER (PARTITION BY fund_id, driver ORDER BY year
                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS v
              FROM ((SELECT fund_id, year, CAST(insured AS DOUBLE) AS insured,
                                    CAST(employed_population AS DOUBLE) AS employed_population,
                                    CAST(pensioners_general AS DOUBLE) AS pensioners_general
                             FROM panel)
                    UNPIVOT INCLUDE NULLS (value FOR driver IN (insured, employed_population, pensioners_general))))))
GROUP BY fund_id, driver""")

GROWTH_TREND_VIEW_SQL = panel_sql("""
SELECT fund_id, year, total_expense,
       lag(year) OVER w AS previous_year,
       total_expense - lag(total_expense) OVER w AS change,
       CASE WHEN lag(total_expense) OVER w <> 0
            THEN total_expense / lag(total_expense) OVER w - 1 END AS pct_change
FROM panel WINDOW w AS (PARTITION BY fund_id ORDER BY year)""")

_COMPLETE = " AND ".join(f"{c} IS NOT NULL" for c in PANEL_VARIABLES)

LATEST_VALUES_SQL = panel_sql(f"""
SELECT fund_id, min(year) AS first_year, arg_min(total_expense, year) AS first_total,
       max(year) AS last_year, arg_max(total_expense, year) AS last_total,
       max(CASE WHEN {_COMPLETE} THEN year END) AS last_complete_year
FROM panel GROUP BY fund_id""")

_SHARES_LONG = """
top_rows AS (
  SELECT * FROM panel QUALIFY year = max(year) OVER (PARTITION BY fund_id)
),
share_long AS (
  SELECT fund_id, year, replace(category, 'exp_', '') AS category,
         coalesce(raw, 0) AS amount,
         CASE WHEN total_expense <> 0 THEN coalesce(raw, 0) / total_expense END AS share
  FROM ((SELECT fund_id, year, total_expense, """ + ", ".join(_EXP) + """ FROM top_rows)
        UNPIVOT INCLUDE NULLS (raw FOR category IN (""" + ", ".join(_EXP) + """)))
),
share_ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY fund_id
                                    ORDER BY share DESC NULLS LAST, category) AS INTEGER) AS rank
  FROM share_long
)"""

CATEGORY_SHARES_TOP_SQL = panel_sql("""
SELECT fund_id, year, rank, category, amount, share FROM share_ranked WHERE rank <= 10""",
                                    _SHARES_LONG)

COUNTRY_CATEGORY_SHARES_SQL = panel_sql("""
SELECT country_code, year, category, amount, share,
       CAST(row_number() OVER (PARTITION BY country_code, year ORDER BY share DESC NULLS LAST, category)
            AS INTEGER) AS rank
FROM (SELECT *, CASE WHEN sum(amount) OVER (PARTITION BY country_code, year) <> 0
                     THEN amount / sum(amount) OVER (PARTITION BY country_code, year) END AS share
      FROM ((SELECT f.country_code, p.year, """ + ", ".join(
    f"sum(coalesce(p.exp_{c}, 0)) AS {c}" for c in CATEGORIES) + """
             FROM panel p JOIN funds f ON p.fund_id = f.fund_id GROUP BY f.country_code, p.year)
            UNPIVOT INCLUDE NULLS (amount FOR category IN (""" + ", ".join(CATEGORIES) + """))))""")

DRIVER_PROJECTION_SQL = panel_sql("""
SELECT l.fund_id, l.driver, CAST(s.step AS INTEGER) AS step,
       CAST(l.last_year + s.step AS INTEGER) AS year,
       l.last * pow(1 + coalesce(g.growth, 0), s.step) AS value
FROM ((SELECT fund_id, max(year) AS last_year,
                      first(CAST(insured AS DOUBLE) ORDER BY year DESC) AS insured,
                      first(CAST(employed_population AS DOUBLE) ORDER BY year DESC) AS employed_population,
                      first(CAST(pensioners_general AS DOUBLE) ORDER BY year DESC) AS pensioners_general
               FROM panel GROUP BY fund_id)
      UNPIVOT INCLUDE NULLS (last FOR driver IN (insured, employed_population, pensioners_general))) l
CROSS JOIN range(1, 7) s(step)
LEFT JOIN driver_growth g ON g.fund_id = l.fund_id AND g.driver = l.driver""",
    "driver_growth AS (" + MEAN_DRIVER_GROWTH_SQL[MEAN_DRIVER_GROWTH_SQL.index("\nSELECT fund_id, driver, avg"):] + ")")

DASHBOARD_SUMMARY_SQL = panel_sql("""
SELECT y.fund_id, y.n_years, y.last_year, y.last_total, c.cagr, m.mean_growth,
       t.category AS top_category, t.share AS top_share
FROM (SELECT fund_id, count(DISTINCT year) AS n_years, max(year) AS last_year,
             arg_max(total_expense, year) AS last_total FROM panel GROUP BY fund_id) y
LEFT JOIN cg c ON c.fund_id = y.fund_id
LEFT JOIN mg m ON m.fund_id = y.fund_id
LEFT JOIN (SELECT * FROM share_ranked WHERE rank = 1) t ON t.fund_id = y.fund_id""",
    _SHARES_LONG + ", cg AS (" + COMPOUND_GROWTH_SQL[COMPOUND_GROWTH_SQL.index("\nSELECT fund_id, count(*) AS n,"):]
    + "), mg AS (" + MEAN_PERIOD_GROWTH_SQL[MEAN_PERIOD_GROWTH_SQL.index("\nSELECT fund_id, count(chg)"):] + ")")


def growth_effects_sql() -> str:
    """Reference SQL of the growth effects."""
    from fundscope.sources.indicators import INDICATORS_CTE

    return panel_sql("""
SELECT fund_id, year, total_effect, price_effect, insured_effect, cost_effect,
       CASE WHEN cost_effect IS NULL THEN NULL
            WHEN abs(cost_effect) >= greatest(abs(insured_effect), abs(price_effect)) THEN 'cost'
            WHEN abs(insured_effect) >= abs(price_effect) THEN 'insured' ELSE 'price' END AS main_driver
FROM (
  SELECT *, total_effect - price_effect - insured_effect AS cost_effect FROM (
    SELECT p.fund_id, p.year,
           CASE WHEN p.total_expense > 0 AND b.total_expense > 0
                THEN ln(p.total_expense / b.total_expense) END AS total_effect,
           CASE WHEN 1 + i.inflation / 100 > 0 THEN ln(1 + i.inflation / 100) END AS price_effect,
           CASE WHEN p.insured > 0 AND b.insured > 0 THEN ln(p.insured / b.insured) END AS insured_effect
    FROM panel p JOIN panel b ON b.fund_id = p.fund_id AND b.year = p.year - 1
    LEFT JOIN funds f ON f.fund_id = p.fund_id
    LEFT JOIN indicators i ON i.country_code = f.country_code AND i.year = p.year))""", INDICATORS_CTE)
