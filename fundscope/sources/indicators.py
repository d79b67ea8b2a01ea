"""Country indicators from stored responses of a statistics API.

Each stored call holds the raw body, normally a JSON array ``[metadata, rows]``
with rows of ``{"date": "2019", "value": 4.6, ...}``. Bodies are decoded with
Spark's JSON functions; envelopes that are not a data array go to a rejects
table with a reason instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundscope.functions.expr import parse_integral
from fundscope.schema import GDP_CODE, INDICATOR_COLUMNS

ROW_SCHEMA = "array<struct<date: string, value: double>>"
META = ["response_id", "country_code", "indicator_code", "requested_at"]


def _checked(responses: DataFrame) -> DataFrame:
    n = F.json_array_length("body")
    reason = (F.when(F.col("http_status") != 200, F.lit("http_status"))
              .when(n.isNull(), F.lit("not_a_json_array"))
              .when(n < 2, F.lit("error_envelope")))
    return responses.withColumn("reason", reason)


def rejected_responses(responses: DataFrame) -> DataFrame:
    """Responses that are not a valid data envelope, with the reason."""
    return _checked(responses).filter(F.col("reason").isNotNull()).select(
        "response_id", "country_code", "indicator_code", "http_status", "reason")


def decode_indicator_responses(responses: DataFrame) -> DataFrame:
    """One row per accepted response and year: META columns, year, value.

    Elements without a date, or whose date is not an integral year, are
    skipped; a null value is kept. An accepted body whose second item is null
    gives no rows.
    """
    ok = _checked(responses).filter(F.col("reason").isNull())
    rows = F.from_json(F.get_json_object("body", "$[1]"), ROW_SCHEMA)
    exploded = ok.select(*META, F.explode(rows).alias("r"))
    return exploded.select(*META, parse_integral(F.col("r.date")).alias("year"),
                           F.col("r.value").alias("value")).filter(F.col("year").isNotNull())


def latest_response_rows(decoded: DataFrame, code: str, first_year: int = 2010,
                         last_year: int = 2025) -> DataFrame:
    """Rows of the most recent response per country for one indicator code.

    Only responses with at least one decoded row compete; the winner's rows
    in [first_year, last_year] are returned as (country_code, year, value).
    """
    d = decoded.filter(F.col("indicator_code") == code)
    winner = d.groupBy("country_code").agg(
        F.max_by("response_id", F.struct("requested_at", "response_id")).alias("response_id"))
    return d.join(winner, ["country_code", "response_id"]).filter(
        F.col("year").between(first_year, last_year)).select("country_code", "year", "value")


def extract_gdp_indicator(decoded: DataFrame) -> DataFrame:
    return latest_response_rows(decoded, GDP_CODE).withColumnRenamed("value", "gdp_usd")


def indicator_table(decoded: DataFrame, codes: dict[str, str] = INDICATOR_COLUMNS) -> DataFrame:
    """Per (country_code, year), one column per indicator code.

    Each value comes from the most recent response holding a row for that
    country, indicator and year; its null stays null.
    """
    d = decoded.filter(F.col("indicator_code").isin(list(codes)))
    latest = d.groupBy("country_code", "indicator_code", "year").agg(
        F.max_by("value", F.struct("requested_at", "response_id")).alias("value"))
    return latest.groupBy("country_code", "year").agg(
        *[F.max(F.when(F.col("indicator_code") == c, F.col("value"))).alias(name)
          for c, name in codes.items()])


def with_indicators(panel: DataFrame, funds: DataFrame, indicators: DataFrame) -> DataFrame:
    """Each panel row, all columns kept, with its fund's country and that country-year's indicators.

    The indicator table has at most one row per country and year, so panel rows are never
    dropped or repeated. Adaptive execution broadcasts it once it has measured a small size.
    """
    rows = panel.join(funds.select("fund_id", "country_code"), "fund_id", "left")
    return rows.join(indicators, ["country_code", "year"], "left").select(
        *panel.columns, "country_code", *INDICATOR_COLUMNS.values())


def enrich_panel(panel: DataFrame, funds: DataFrame, indicators: DataFrame) -> DataFrame:
    """The yearly totals with country and indicators."""
    return with_indicators(panel.select("fund_id", "year", "total_expense"), funds, indicators).select(
        "fund_id", "year", "country_code", "total_expense", *INDICATOR_COLUMNS.values())


# --- reference SQL (DuckDB) ---------------------------------------------------

DECODED_CTE = """
decoded AS (
  SELECT response_id, country_code, indicator_code, requested_at, year, value FROM (
    SELECT response_id, country_code, indicator_code, requested_at,
           CASE WHEN regexp_matches(trim(e->>'date'), '^[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?$')
                     AND TRY_CAST(trim(e->>'date') AS DOUBLE) = floor(TRY_CAST(trim(e->>'date') AS DOUBLE))
                THEN CAST(TRY_CAST(trim(e->>'date') AS DOUBLE) AS INTEGER) END AS year,
           TRY_CAST(e->>'value' AS DOUBLE) AS value
    FROM (SELECT *, unnest(CAST(json_extract(TRY_CAST(body AS JSON), '$[1]') AS JSON[])) AS e
          FROM indicator_responses
          WHERE http_status = 200 AND json_valid(body) AND json_type(TRY_CAST(body AS JSON)) = 'ARRAY'
                AND json_array_length(TRY_CAST(body AS JSON)) >= 2
                AND json_type(json_extract(TRY_CAST(body AS JSON), '$[1]')) = 'ARRAY'))
  WHERE year IS NOT NULL
)"""

DECODE_INDICATOR_RESPONSES_SQL = "WITH " + DECODED_CTE + "\nSELECT * FROM decoded"

EXTRACT_GDP_INDICATOR_SQL = "WITH " + DECODED_CTE + f""",
winner AS (
  SELECT country_code, arg_max(response_id, (requested_at, response_id)) AS response_id
  FROM decoded WHERE indicator_code = '{GDP_CODE}' GROUP BY country_code
)
SELECT d.country_code, d.year, d.value AS gdp_usd
FROM decoded d JOIN winner w ON d.country_code = w.country_code AND d.response_id = w.response_id
WHERE d.year BETWEEN 2010 AND 2025"""

INDICATORS_CTE = DECODED_CTE + """,
indicators AS (
  SELECT country_code, year, """ + ", ".join(
    f"max(value) FILTER (WHERE indicator_code = '{c}') AS {n}" for c, n in INDICATOR_COLUMNS.items()) + """
  FROM (SELECT country_code, indicator_code, year,
               first(value ORDER BY requested_at DESC, response_id DESC) AS value
        FROM decoded GROUP BY ALL)
  GROUP BY country_code, year
)"""
