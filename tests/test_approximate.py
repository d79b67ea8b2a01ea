"""Approximate quartiles keep their rank promise; counts and extremes are exact."""

from __future__ import annotations

import numpy as np

from fundscope.plans import jobs, tables


def _groups(spark, base):
    clean = tables.clean_lines(spark, base).select("fund_id", "category", "amount").toPandas()
    return {k: np.sort(g["amount"].to_numpy()) for k, g in clean.groupby(["fund_id", "category"])}


def _rank_ok(values: np.ndarray, q: float, p: float) -> bool:
    n = len(values)
    lo = np.searchsorted(values, q, side="left") + 1
    hi = np.searchsorted(values, q, side="right")
    # Some rank of q in the sorted values lies within 0.01 n + 1 of p n.
    return q in values and (lo - (0.01 * n + 1) <= p * n <= hi + (0.01 * n + 1))


def test_line_amount_profile_quantile_ranks(spark, small_dir):
    groups = _groups(spark, small_dir)
    rows = jobs.approx_line_amount_profile(spark, small_dir).collect()
    assert len(rows) == len(groups)
    for r in rows:
        v = groups[(r.fund_id, r.category)]
        assert r.n == len(v) and r.min == v.min() and r.max == v.max()
        assert r.q25 <= r.q50 <= r.q75
        for q, p in ((r.q25, 0.25), (r.q50, 0.5), (r.q75, 0.75)):
            assert _rank_ok(v, q, p)


def test_approx_iqr_counts_are_exact_for_reported_fences(spark, small_dir):
    groups = _groups(spark, small_dir)
    for r in jobs.approx_iqr_outliers(spark, small_dir).collect():
        v = groups[(r.fund_id, r.category)]
        assert r.n == len(v)
        if r.n < 8:
            assert r.outlier_count == 0 and r.low is None
            continue
        assert _rank_ok(v, r.q1, 0.25) and _rank_ok(v, r.q3, 0.75)
        assert r.outlier_count == int(((v < r.low) | (v > r.high)).sum())
