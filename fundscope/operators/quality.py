"""Data-quality audit: outliers, drift, missing and repeated periods, and the
per-fund audit row and report.

The series operators take any (keys, period, value) DataFrame, so the same
code audits yearly panel totals and monthly ledger totals. The ledger-level
operators (approximate quartiles per fund and category) use mergeable
aggregates only, so a fund holding a large share of the ledger is combined
map-side instead of landing in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fundscope.operators.growth import compound_growth, mean_growth
from fundscope.operators.panel import panel_sql
from fundscope.operators.profile import missing_value_pct
from fundscope.schema import PANEL_VARIABLES, TOTAL


def iqr_outliers(df: DataFrame, keys: Sequence[str], value: str, min_n: int = 8,
                 k: float = 1.5) -> DataFrame:
    """Interquartile fences and the count of values strictly outside them.

    Quartiles interpolate at position p*(n-1) of the sorted values. Series with
    fewer than ``min_n`` values get count 0 and null fences. Columns: keys, n,
    q1, q3, low, high, outlier_count.
    """
    keys = list(keys)
    s = df.filter(F.col(value).isNotNull()).select(*keys, F.col(value).alias("v"))
    g = s.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"),
                             F.percentile("v", F.array(F.lit(0.25), F.lit(0.75))).alias("q"))
    return _fenced(g, s, keys, min_n, k)


def _fenced(g: DataFrame, s: DataFrame, keys: list[str], min_n: int, k: float,
            part: str | None = None, parts: int = 1) -> DataFrame:
    """Fences from the quartiles in ``g``, and how many values of ``s`` lie outside.

    Column ``part`` of ``s``, 0 to parts - 1, splits each group's values over tasks.
    """
    ok = F.col("n") >= min_n
    q1, q3 = F.col("q")[0], F.col("q")[1]
    fences = g.select(*keys, "n", F.when(ok, q1).alias("q1"), F.when(ok, q3).alias("q3"))
    fences = fences.withColumn("low", F.col("q1") - k * (F.col("q3") - F.col("q1"))).withColumn(
        "high", F.col("q3") + k * (F.col("q3") - F.col("q1")))
    limits, on = fences.select(*keys, "low", "high"), list(keys)
    if part:
        limits = limits.withColumn(part, F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
        on.append(part)
        # Else the join would deal the values out by the group alone, as the fences are.
        limits = limits.repartition(*on)
    counted = s.join(limits, on).groupBy(*keys).agg(
        F.count_if((F.col("v") < F.col("low")) | (F.col("v") > F.col("high"))).alias("outlier_count"))
    return fences.join(counted, keys, "left").select(
        *keys, "n", "q1", "q3", "low", "high",
        F.coalesce("outlier_count", F.lit(0)).cast("bigint").alias("outlier_count"))


def drift_check(df: DataFrame, keys: Sequence[str], period: str, value: str, last_n: int = 3,
                min_extra: int = 5, mean_limit: float = 0.20, var_limit: float = 0.50
                ) -> DataFrame:
    """Recent values against earlier ones, in mean and sample variance.

    The last ``last_n`` non-null values are recent, the rest earlier. Changes
    are fractions: (recent - earlier) / (earlier + 1e-9). Drift when
    abs(mean change) > mean_limit or abs(variance change) > var_limit. Series
    shorter than last_n + min_extra get drift false, null changes and reason
    'too_short'. Columns: keys, n, mean_change, var_change, drift, reason.
    """
    keys = list(keys)
    w = Window.partitionBy(*keys).orderBy(F.desc(period))
    s = df.filter(F.col(value).isNotNull()).select(
        *keys, F.col(value).alias("v"), F.row_number().over(w).alias("rn"))
    recent = F.col("rn") <= last_n
    g = s.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.when(recent, F.col("v"))).alias("m_recent"),
        F.avg(F.when(~recent, F.col("v"))).alias("m_earlier"),
        F.var_samp(F.when(recent, F.col("v"))).alias("v_recent"),
        F.var_samp(F.when(~recent, F.col("v"))).alias("v_earlier"),
    )
    ok = F.col("n") >= last_n + min_extra
    mc = (F.col("m_recent") - F.col("m_earlier")) / (F.col("m_earlier") + 1e-9)
    vc = (F.col("v_recent") - F.col("v_earlier")) / (F.col("v_earlier") + 1e-9)
    g = g.select(*keys, "n", F.when(ok, mc).alias("mean_change"), F.when(ok, vc).alias("var_change"),
                 ok.alias("ok"))
    drift = F.when(F.col("ok"), (F.abs("mean_change") > mean_limit) | (F.abs("var_change") > var_limit))
    return g.select(*keys, "n", "mean_change", "var_change",
                    F.coalesce(drift, F.lit(False)).alias("drift"),
                    F.when(~F.col("ok"), F.lit("too_short")).alias("reason"))


def missing_periods(df: DataFrame, keys: Sequence[str] = ("fund_id",), period: str = "year"
                    ) -> DataFrame:
    """Periods strictly between each series' first and last that have no row.

    The set of a series' periods is bounded by its span (years or months), so
    it is gathered per series and compared with the full range.
    """
    keys = list(keys)
    g = df.groupBy(*keys).agg(F.min(period).alias("first"), F.max(period).alias("last"),
                              F.collect_set(period).alias("seen"))
    inner = F.sequence(F.col("first") + 1, F.col("last") - 1)
    gaps = F.when(F.col("last") - F.col("first") >= 2, F.array_except(inner, F.col("seen"))
                  ).otherwise(F.array().cast("array<int>"))
    return g.select(*keys, F.col("first").alias(f"first_{period}"),
                    F.col("last").alias(f"last_{period}"),
                    gaps.cast("array<int>").alias(f"missing_{period}s")).withColumn(
        "n_missing", F.size(f"missing_{period}s"))


def drift_history(df: DataFrame, keys: Sequence[str], period: str, value: str, last_n: int = 3,
                  min_extra: int = 5, mean_limit: float = 0.20, var_limit: float = 0.50
                  ) -> DataFrame:
    """``drift_check`` as it would have read after every period, later periods unseen.

    One row per input row; values must not be null. drift_years counts the
    consecutive rows with drift up to and including this one.
    """
    w = Window.partitionBy(*keys).orderBy(period)
    recent, earlier = w.rowsBetween(1 - last_n, 0), w.rowsBetween(Window.unboundedPreceding, -last_n)
    rn = F.row_number().over(w)

    def change(measure):
        before = measure(value).over(earlier)
        return F.when(rn >= last_n + min_extra,
                      (measure(value).over(recent) - before) / (before + 1e-9))

    s = df.select(*keys, period, rn.alias("rn"), change(F.avg).alias("mean_change"),
                  change(F.var_samp).alias("var_change"))
    drift = (F.abs("mean_change") > mean_limit) | (F.abs("var_change") > var_limit)
    s = s.withColumn("drift", F.coalesce(drift, F.lit(False)))
    calm = F.last(F.when(~F.col("drift"), F.col("rn")), ignorenulls=True).over(
        w.rowsBetween(Window.unboundedPreceding, 0))
    return s.select(*keys, period, "drift", "mean_change", "var_change",
                    (F.col("rn") - F.coalesce(calm, F.lit(0))).alias("drift_years"))


# --- panel jobs --------------------------------------------------------------

def panel_iqr_outliers(panel: DataFrame) -> DataFrame:
    return iqr_outliers(panel, ["fund_id"], TOTAL).select(
        "fund_id", "n", "q1", "q3", "low", "high", "outlier_count")


def panel_drift(panel: DataFrame, last_n: int = 3) -> DataFrame:
    return drift_check(panel, ["fund_id"], "year", TOTAL, last_n=last_n)


def audit_series(panel: DataFrame, duplicates: DataFrame, top: int = 10) -> DataFrame:
    """One audit row per fund: most-missing columns, repeated and missing years,
    outliers and drift of the yearly total.

    Every part is an aggregate keyed by fund_id, so the joins meet co-partitioned
    inputs; parts that do not apply to a short series are null or false.
    """
    mv = missing_value_pct(panel).filter(F.col("rank") <= top).groupBy("fund_id").agg(
        F.array_sort(F.collect_list(F.struct("rank", "column_name", "missing_pct"))).alias("m"))
    mv = mv.select("fund_id", F.transform("m", lambda x: F.struct(
        x["column_name"].alias("column_name"), x["missing_pct"].alias("missing_pct"))
    ).alias("missing_top"))
    gaps = missing_periods(panel).select("fund_id", "missing_years")
    out = panel_iqr_outliers(panel).select("fund_id", "outlier_count", F.col("low").alias("iqr_low"),
                                           F.col("high").alias("iqr_high"))
    dr = panel_drift(panel).select("fund_id", "drift", "mean_change", "var_change")
    dup = duplicates.select("fund_id", "duplicate_years")
    funds = panel.select("fund_id").distinct()
    return (funds.join(mv, "fund_id", "left").join(dup, "fund_id", "left")
            .join(gaps, "fund_id", "left").join(out, "fund_id", "left").join(dr, "fund_id", "left")
            .select("fund_id", "missing_top",
                    F.coalesce("duplicate_years", F.lit(0)).cast("bigint").alias("duplicate_years"),
                    "missing_years", "outlier_count", "iqr_low", "iqr_high", "drift",
                    "mean_change", "var_change"))


def _fmt_pct(c: str):
    return F.format_string("%.1f%%", F.round(F.col(c) * 100, 1))


def audit_report(audit: DataFrame, target: str = TOTAL, last_n: int = 3) -> DataFrame:
    """A Markdown audit report per fund from its audit row.

    Sections: data quality (most-missing columns, repeated and missing years),
    outliers (IQR fences), drift (changes shown only when computed) and the
    model recommendation when a ``best_model`` column is present.
    """
    missing = F.array_join(F.transform("missing_top", lambda x: F.format_string(
        "- %s: %s%%", x["column_name"], F.format_number(x["missing_pct"], 2))), "\n")
    years = F.when(F.size("missing_years") > 0, F.array_join("missing_years", ", ")).otherwise(
        F.lit("none"))
    fences = F.when(F.col("iqr_low").isNotNull(), F.format_string(
        "Fences %s to %s; %d values outside.", F.format_number("iqr_low", 0),
        F.format_number("iqr_high", 0), F.col("outlier_count"))).otherwise(
        F.lit("Series too short for IQR fences."))
    drift = F.when(F.col("mean_change").isNotNull(), F.concat(
        F.when(F.col("drift"), F.lit("Drift detected")).otherwise(F.lit("No drift")),
        F.lit(f" over the last {last_n} periods: mean change "), _fmt_pct("mean_change"),
        F.lit(", variance change "), _fmt_pct("var_change"), F.lit("."))).otherwise(
        F.lit("Series too short for a drift check."))
    if "best_model" in audit.columns:
        rec = F.when(F.col("best_model").isNotNull(), F.format_string(
            "Lowest holdout RMSE: %s (%s).", F.col("best_model"),
            F.format_number("best_rmse", 2))).otherwise(F.lit("No model comparison available."))
    else:
        rec = F.lit("No model comparison available.")
    md = F.concat_ws(
        "\n",
        F.format_string("# Audit of fund %d", F.col("fund_id")),
        F.lit("## Data quality"), F.lit("Most missing columns:"), missing,
        F.format_string("Repeated years: %d. Missing years: %s.", F.col("duplicate_years"), years),
        F.lit(f"## Outliers of {target}"), fences,
        F.lit(f"## Drift of {target}"), drift,
        F.lit("## Recommendation"), rec,
    )
    return audit.select("fund_id", md.alias("report_md"))


def write_reports(reports: DataFrame, folder: str, run_id: str) -> None:
    """Append a run of reports to the report table (partitioned by run)."""
    (reports.withColumn("run_id", F.lit(run_id)).withColumn("written_at", F.current_timestamp())
     .write.mode("append").partitionBy("run_id").parquet(folder))


def latest_reports(spark: SparkSession, folder: str) -> DataFrame:
    """The latest stored report of each fund."""
    stored = spark.read.parquet(folder)
    return stored.groupBy("fund_id").agg(
        F.max_by(F.struct("run_id", "written_at", "report_md"),
                 F.struct("written_at", "run_id")).alias("r")).select(
        "fund_id", F.col("r.run_id").alias("run_id"), F.col("r.written_at").alias("written_at"),
        F.col("r.report_md").alias("report_md"))


# --- ledger-level jobs ---------------------------------------------------------

def monthly_growth_drift(monthly: DataFrame) -> DataFrame:
    """Growth, outliers and drift of each fund's monthly totals."""
    keys = ["fund_id"]
    cg = compound_growth(monthly, keys, "month_index", "total_amount").select(
        "fund_id", F.col("n").alias("n_months"), "cagr")
    mg = mean_growth(monthly, keys, "month_index", "total_amount").select("fund_id", "mean_growth")
    iq = iqr_outliers(monthly, keys, "total_amount").select("fund_id", "q1", "q3", "outlier_count")
    dr = drift_check(monthly, keys, "month_index", "total_amount").select(
        "fund_id", "drift", "mean_change", "var_change")
    return (cg.join(mg, "fund_id", "left").join(iq, "fund_id", "left").join(dr, "fund_id", "left")
            .select("fund_id", "n_months", "cagr", "mean_growth", "q1", "q3", "outlier_count",
                    "drift", "mean_change", "var_change"))


def approx_line_amount_profile(clean: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Exact count, mean, std, extremes and approximate quartiles per fund and category.

    percentile_approx keeps a mergeable quantile summary per group, so partial
    aggregation happens map-side and no group is ever sorted in one task; the
    rank error is at most n/accuracy.
    """
    q = F.percentile_approx("amount", [0.25, 0.5, 0.75], accuracy)
    g = clean.groupBy("fund_id", "category").agg(
        F.count(F.lit(1)).alias("n"), F.avg("amount").alias("mean"),
        F.stddev_samp("amount").alias("std"), F.min("amount").alias("min"), q.alias("q"),
        F.max("amount").alias("max"))
    return g.select("fund_id", "category", "n", "mean", "std", "min", F.col("q")[0].alias("q25"),
                    F.col("q")[1].alias("q50"), F.col("q")[2].alias("q75"), "max")


def approx_iqr_outliers(clean: DataFrame, accuracy: int = 10000, min_n: int = 8,
                        k: float = 1.5, parts: int = 64) -> DataFrame:
    """IQR fences from approximate quartiles per fund and category, exact counts.

    The fences come from one mergeable aggregate; the lines are then matched to
    their group's fences to count the outliers exactly. For that, each group's lines
    are split by line_id into ``parts``, and its fences repeated for each, so
    a fund with a large share of the lines is counted by many tasks.
    """
    keys = ["fund_id", "category"]
    lines = clean.select(*keys, F.col("amount").alias("v"),
                         F.pmod(F.xxhash64("line_id"), F.lit(parts)).cast("int").alias("part"))
    g = lines.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"),
                                 F.percentile_approx("v", [0.25, 0.75], accuracy).alias("q"))
    return _fenced(g, lines, keys, min_n, k, "part", parts)


# --- reference SQL (DuckDB) ---------------------------------------------------

IQR_OUTLIERS_SQL = panel_sql("""
SELECT f.fund_id, f.n, f.q1, f.q3, f.low, f.high,
       coalesce(count(*) FILTER (WHERE p.total_expense < f.low OR p.total_expense > f.high), 0) AS outlier_count
FROM (SELECT fund_id, n, q1, q3, q1 - 1.5 * (q3 - q1) AS low, q3 + 1.5 * (q3 - q1) AS high
      FROM (SELECT fund_id, count(*) AS n,
                   CASE WHEN count(*) >= 8 THEN quantile_cont(total_expense, 0.25) END AS q1,
                   CASE WHEN count(*) >= 8 THEN quantile_cont(total_expense, 0.75) END AS q3
            FROM panel WHERE total_expense IS NOT NULL GROUP BY fund_id)) f
JOIN panel p ON p.fund_id = f.fund_id AND p.total_expense IS NOT NULL
GROUP BY ALL""")

_DRIFT = """
drift AS (
  SELECT fund_id, n,
         CASE WHEN n >= 8 THEN (mr - me) / (me + 1e-9) END AS mean_change,
         CASE WHEN n >= 8 THEN (vr - ve) / (ve + 1e-9) END AS var_change,
         CASE WHEN n >= 8 THEN abs((mr - me) / (me + 1e-9)) > 0.2 OR abs((vr - ve) / (ve + 1e-9)) > 0.5
              ELSE false END AS drift,
         CASE WHEN n < 8 THEN 'too_short' END AS reason
  FROM (SELECT fund_id, count(*) AS n,
               avg(v) FILTER (WHERE rn <= 3) AS mr, avg(v) FILTER (WHERE rn > 3) AS me,
               var_samp(v) FILTER (WHERE rn <= 3) AS vr, var_samp(v) FILTER (WHERE rn > 3) AS ve
        FROM (SELECT fund_id, total_expense AS v,
                     row_number() OVER (PARTITION BY fund_id ORDER BY year DESC) AS rn
              FROM panel WHERE total_expense IS NOT NULL)
        GROUP BY fund_id)
)"""

DRIFT_CHECK_SQL = panel_sql("SELECT * FROM drift", _DRIFT)

_GAPS = """
gaps AS (
  SELECT fund_id, first_year, last_year,
         coalesce(list_sort(list_filter(range(first_year + 1, last_year),
                                        lambda y: NOT list_contains(seen, y)))::INTEGER[], []::INTEGER[]) AS missing_years
  FROM (SELECT fund_id, min(year) AS first_year, max(year) AS last_year, list(year) AS seen
        FROM panel GROUP BY fund_id)
)"""

MISSING_PERIODS_SQL = panel_sql(
    "SELECT fund_id, first_year, last_year, missing_years, "
    "CAST(len(missing_years) AS INTEGER) AS n_missing FROM gaps", _GAPS)


_AUDIT_PARTS = ("""
mv AS (
  SELECT fund_id, list({'column_name': column_name, 'missing_pct': missing_pct} ORDER BY rank) AS missing_top
  FROM (SELECT fund_id, column_name, missing_pct,
               row_number() OVER (PARTITION BY fund_id ORDER BY missing_pct DESC, column_name) AS rank
        FROM ((SELECT fund_id, """ + ", ".join(
    f"100.0 * count(*) FILTER (WHERE {c} IS NULL) / count(*) AS {c}" for c in ["year", *PANEL_VARIABLES])
    + """ FROM panel GROUP BY fund_id)
              UNPIVOT INCLUDE NULLS (missing_pct FOR column_name IN (""" + ", ".join(["year", *PANEL_VARIABLES]) + """))))
  WHERE rank <= 10 GROUP BY fund_id
),
dup AS (
  SELECT fund_id, count(*) - count(DISTINCT coalesce(year, -2147483648)) AS duplicate_years
  FROM typed_returns GROUP BY fund_id
),
iqr AS (""" + IQR_OUTLIERS_SQL[IQR_OUTLIERS_SQL.index("\nSELECT f.fund_id, f.n,"):] + """
),""" + _DRIFT + "," + _GAPS)

AUDIT_SERIES_SQL = panel_sql("""
SELECT p.fund_id, mv.missing_top, coalesce(dup.duplicate_years, 0) AS duplicate_years,
       gaps.missing_years, iqr.outlier_count, iqr.low AS iqr_low, iqr.high AS iqr_high,
       drift.drift, drift.mean_change, drift.var_change
FROM (SELECT DISTINCT fund_id FROM panel) p
LEFT JOIN mv ON mv.fund_id = p.fund_id LEFT JOIN dup ON dup.fund_id = p.fund_id
LEFT JOIN gaps ON gaps.fund_id = p.fund_id LEFT JOIN iqr ON iqr.fund_id = p.fund_id
LEFT JOIN drift ON drift.fund_id = p.fund_id""", _AUDIT_PARTS)


def _monthly_sql() -> str:
    from fundscope.sources.ledger import CLEAN_LINES_CTE

    return "WITH " + CLEAN_LINES_CTE + """,
monthly AS (
  SELECT fund_id, month_index, sum(amount) AS v FROM clean_lines GROUP BY fund_id, month_index
),
cg AS (
  SELECT fund_id, count(*) AS n_months,
         CASE WHEN count(*) >= 2 AND arg_min(v, month_index) > 0 AND arg_max(v, month_index) > 0
              THEN pow(arg_max(v, month_index) / arg_min(v, month_index), 1.0 / (count(*) - 1)) - 1
         END AS cagr
  FROM monthly GROUP BY fund_id
),
mg AS (
  SELECT fund_id, avg(chg) AS mean_growth FROM (
    SELECT fund_id, CASE WHEN prev <> 0 AND isfinite(v / prev - 1) THEN v / prev - 1 END AS chg
    FROM (SELECT fund_id, v, lag(v) OVER (PARTITION BY fund_id ORDER BY month_index) AS prev
          FROM monthly))
  GROUP BY fund_id
),
fences AS (
  SELECT fund_id, q1, q3, q1 - 1.5 * (q3 - q1) AS low, q3 + 1.5 * (q3 - q1) AS high FROM (
    SELECT fund_id, CASE WHEN count(*) >= 8 THEN quantile_cont(v, 0.25) END AS q1,
           CASE WHEN count(*) >= 8 THEN quantile_cont(v, 0.75) END AS q3
    FROM monthly GROUP BY fund_id)
),
outliers AS (
  SELECT f.fund_id, f.q1, f.q3,
         count(*) FILTER (WHERE m.v < f.low OR m.v > f.high) AS outlier_count
  FROM fences f JOIN monthly m ON m.fund_id = f.fund_id GROUP BY ALL
),
mdrift AS (
  SELECT fund_id,
         CASE WHEN n >= 8 THEN abs((mr - me) / (me + 1e-9)) > 0.2 OR abs((vr - ve) / (ve + 1e-9)) > 0.5
              ELSE false END AS drift,
         CASE WHEN n >= 8 THEN (mr - me) / (me + 1e-9) END AS mean_change,
         CASE WHEN n >= 8 THEN (vr - ve) / (ve + 1e-9) END AS var_change
  FROM (SELECT fund_id, count(*) AS n,
               avg(v) FILTER (WHERE rn <= 3) AS mr, avg(v) FILTER (WHERE rn > 3) AS me,
               var_samp(v) FILTER (WHERE rn <= 3) AS vr, var_samp(v) FILTER (WHERE rn > 3) AS ve
        FROM (SELECT fund_id, v, row_number() OVER (PARTITION BY fund_id ORDER BY month_index DESC) AS rn
              FROM monthly)
        GROUP BY fund_id)
)
SELECT cg.fund_id, cg.n_months, cg.cagr, mg.mean_growth, o.q1, o.q3, o.outlier_count,
       d.drift, d.mean_change, d.var_change
FROM cg LEFT JOIN mg ON mg.fund_id = cg.fund_id LEFT JOIN outliers o ON o.fund_id = cg.fund_id
LEFT JOIN mdrift d ON d.fund_id = cg.fund_id"""


FUND_GROWTH_DRIFT_SUMMARY_SQL = _monthly_sql()
