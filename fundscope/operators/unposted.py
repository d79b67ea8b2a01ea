"""How much expense of recent years is still to be posted.

Lines reach the ledger late and are corrected later still, so the totals of recent years look
too low. The way earlier years filled up tells how far the known totals have to grow.
"""

from __future__ import annotations

from itertools import accumulate
from operator import mul

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundscope.schema import CATEGORIES
from fundscope.session import cut_lineage
from fundscope.sources.ledger import CLEAN_LINES_CTE, CLEAN_NAME_SQL, checked_postings


def posting_history(lines: DataFrame) -> DataFrame:
    """(fund_id, year, known_from, known_until, amount): sums of lines by when they stood in the ledger.

    A posting holds from the year it was posted in until the year of the line's next one
    (null: still). The year of service is ``year``. Unusable postings end the one before, too.
    """
    # The latest posting of each line and posting year, by the same rules as the clean ledger.
    dated = lines.where("posted_at IS NOT NULL").withColumn(
        "line_id", F.struct("line_id", F.year("posted_at").alias("known_from")))
    own = Window.partitionBy("line_id.line_id").orderBy("line_id.known_from")
    held = checked_postings(dated).withColumn("known_until", F.lead("line_id.known_from").over(own))
    return held.where("reason IS NULL").groupBy(
        "fund_id", F.year("service_date").alias("year"), F.col("line_id.known_from").alias("known_from"),
        "known_until").agg(F.sum("amount").alias("amount"))


def growth_by_age(history: DataFrame, close: int) -> dict[int, float]:
    """By years since service: the factor by which all totals known by ``close`` grew in the next year."""
    last = F.least(F.coalesce(F.col("known_until") - 1, F.lit(close)), F.lit(close))
    first = F.greatest("known_from", "year")
    known = history.groupBy("year", "known_from", "known_until").agg(F.sum("amount").alias("amount")).where(
        first <= last).select("year", "amount", F.explode(F.sequence(first, last)).alias("known_in"))
    age = F.col("known_in") - F.col("year")
    # Each total is where a year's growth starts and where that of the year before ends.
    steps = F.array(F.struct(age.alias("age"), F.when(F.col("known_in") < close, F.col("amount")).alias("start"),
                             F.lit(None).cast("double").alias("end")),
                    F.struct((age - 1).alias("age"), F.lit(None).cast("double").alias("start"),
                             F.col("amount").alias("end")))
    factors = known.select(F.inline(steps)).where("age >= 0").groupBy("age").agg(
        F.coalesce(F.try_divide(F.coalesce(F.sum("end"), F.lit(0.0)), F.sum("start")), F.lit(1.0)).alias("factor"))
    return {r.age: r.factor for r in factors.collect()}


def estimate_unposted(lines: DataFrame, close: int = 2024) -> DataFrame:
    """Per fund and service year: the total known at the end of ``close`` and what it should grow to.

    ``completion`` is the product of the growth factors of all ages that the year has yet to
    pass. ``final_amount`` is the total by all postings, later ones included, for comparison.
    """
    history = cut_lineage(posting_history(lines))
    factors = growth_by_age(history, close)
    ages = sorted(factors, reverse=True)
    products = dict(zip(ages, accumulate((factors[a] for a in ages), mul), strict=True))
    completion = F.lit(1.0)
    for age in ages:
        completion = F.when(close - F.col("year") <= age, products[age]).otherwise(completion)
    at_close = (F.col("known_from") <= close) & (F.col("known_until").isNull() | (F.col("known_until") > close))
    totals = history.where(F.col("year") <= close).groupBy("fund_id", "year").agg(
        F.sum(F.when(at_close, F.col("amount"))).alias("known_amount"),
        F.sum(F.when(F.col("known_until").isNull(), F.col("amount"))).alias("final_amount"))
    return totals.where("known_amount IS NOT NULL").select(
        "fund_id", "year", "known_amount", completion.alias("completion"),
        (F.col("known_amount") * completion).alias("expected_amount"), "final_amount")


# Reference SQL (DuckDB) for the end of 2024: the ledger as it stood at the end of every year.
UNPOSTED_EXPENSE_SQL = "WITH " + CLEAN_LINES_CTE + """,
closes AS (SELECT DISTINCT unnest(range(least(min(year(posted_at)), min(year(service_date))), 2025)) AS y
           FROM expense_lines),
snapshots AS (
  SELECT y, line_id, fund_id, year(service_date) AS s, amount, service_date, """ + CLEAN_NAME_SQL.format(
    x="category") + """ AS cat
  FROM expense_lines JOIN closes ON year(posted_at) <= y
  QUALIFY row_number() OVER (PARTITION BY y, line_id ORDER BY posted_at DESC) = 1
),
known AS (
  SELECT * FROM snapshots WHERE service_date IS NOT NULL AND isfinite(amount)
    AND cat IN (""" + ", ".join(f"'{c}'" for c in CATEGORIES) + """)
),
k AS (SELECT s, y - s AS a, sum(amount) AS amount FROM known WHERE y >= s GROUP BY ALL),
ages AS (SELECT DISTINCT a FROM k),
factors AS (
  SELECT a, coalesce((SELECT sum(amount) FROM k WHERE k.a = ages.a + 1)
                     / nullif((SELECT sum(amount) FROM k WHERE k.a = ages.a AND s + k.a < 2024), 0), 1) AS factor
  FROM ages
),
at_close AS (SELECT fund_id, s AS year, sum(amount) AS known_amount FROM known
             WHERE y = 2024 AND s <= 2024 GROUP BY ALL),
grown AS (
  SELECT fund_id, year, known_amount,
         coalesce((SELECT product(factor) FROM factors WHERE a >= 2024 - year), 1) AS completion
  FROM at_close
)
SELECT g.fund_id, g.year, known_amount, completion, known_amount * completion AS expected_amount, final_amount
FROM grown g LEFT JOIN (SELECT fund_id, year, sum(amount) AS final_amount FROM clean_lines GROUP BY ALL) f
  ON f.fund_id IS NOT DISTINCT FROM g.fund_id AND f.year = g.year"""
