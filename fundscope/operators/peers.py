"""Each fund's cost per insured person beside that of its peers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundscope.operators.panel import panel_sql
from fundscope.operators.ranks import join_by, quantiles, ranked_values
from fundscope.schema import CATEGORIES
from fundscope.session import cut_lineage

PEERS = ["scheme", "year", "category"]
MIN_PEERS = 8


def compare_with_peers(panel: DataFrame, funds: DataFrame) -> DataFrame:
    """Per fund, year and category: cost, and where it lies among funds of the same scheme.

    Cost is the expense per insured person in mean salaries, which makes currencies comparable.
    ``percentile`` is the share of peers with a lower cost. An outlier lies more than 1.5
    interquartile ranges outside the quartiles of at least eight peers.
    """
    each = F.array(*[F.struct(F.lit(c).alias("category"), F.col(f"exp_{c}").alias("expense")) for c in CATEGORIES])
    costs = cut_lineage(
        panel.where("insured > 0 AND mean_salary > 0").join(funds.select("fund_id", "scheme"), "fund_id")
        .select("fund_id", "year", "scheme", "insured", "mean_salary", F.inline(each))
        .where("expense IS NOT NULL")
        .select("fund_id", "year", "category", "scheme",
                (F.col("expense") / F.col("insured") / F.col("mean_salary")).alias("cost")))
    ranked = cut_lineage(ranked_values(costs, PEERS, "cost"))
    usual = quantiles(ranked, PEERS, "cost", {"q1": 0.25, "peer_median": 0.5, "q3": 0.75})
    spread = F.col("q3") - F.col("q1")
    outside = (F.col("cost") < F.col("q1") - 1.5 * spread) | (F.col("cost") > F.col("q3") + 1.5 * spread)
    placed = join_by(costs, ranked.select(*PEERS, "cost", "below", "total"), [*PEERS, "cost"])
    return join_by(placed, usual, PEERS).select(
        "fund_id", "year", "category", "scheme", "cost", F.col("total").alias("n_peers"), "q1", "peer_median", "q3",
        (F.col("below") / F.col("total")).alias("percentile"),
        ((F.col("total") >= MIN_PEERS) & outside).alias("outlier"))


# Reference SQL (DuckDB)
PEER_COMPARISON_SQL = panel_sql("""
SELECT fund_id, year, category, scheme, cost, n_peers, q1, peer_median, q3,
       (place - 1) / n_peers AS percentile,
       n_peers >= 8 AND (cost < q1 - 1.5 * (q3 - q1) OR cost > q3 + 1.5 * (q3 - q1)) AS outlier
FROM (SELECT *, count(*) OVER peers AS n_peers, rank() OVER (PARTITION BY scheme, year, category ORDER BY cost) AS place,
             quantile_cont(cost, 0.25) OVER peers AS q1, quantile_cont(cost, 0.5) OVER peers AS peer_median,
             quantile_cont(cost, 0.75) OVER peers AS q3
      FROM costs WINDOW peers AS (PARTITION BY scheme, year, category))""", """
costs AS (""" + " UNION ALL ".join(
    f"SELECT fund_id, year, '{c}' AS category, scheme, exp_{c} / insured / mean_salary AS cost "
    f"FROM panel JOIN funds USING (fund_id) WHERE exp_{c} IS NOT NULL AND insured > 0 AND mean_salary > 0"
    for c in CATEGORIES) + ")")
