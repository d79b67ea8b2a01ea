"""Checking a Spark result against reference SQL run by DuckDB on the same tables.

The tables of a folder are registered as DuckDB views
under their names, the SQL runs there, and both results are compared row by
row after sorting on the key, with a relative tolerance for doubles.
"""

from __future__ import annotations

import math
import os
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

TABLES = ["funds", "expense_lines", "coverage_returns", "workbook_cells", "indicator_responses",
          "forecast_requests"]


def duckdb_result(sql: str, base: str) -> pd.DataFrame:
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(base, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (np.ndarray, list, tuple)):
        return [_norm(x) for x in list(v)]
    if isinstance(v, dict):
        return {k: _norm(x) for k, x in v.items()}
    if isinstance(v, np.generic):
        return _norm(v.item())
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if hasattr(v, "asDict"):
        return {k: _norm(x) for k, x in v.asDict().items()}
    return v


def _close(a, b, rel: float, abs_: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        if math.isinf(a) or math.isinf(b):
            return a == b
        return abs(a - b) <= max(abs_, rel * max(abs(a), abs(b)))
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    if isinstance(a, dict) and isinstance(b, dict):
        return list(a) == list(b) and all(_close(a[k], b[k], rel, abs_) for k in a)
    return a == b


def mismatches(spark_df: DataFrame, expected: pd.DataFrame, key: Sequence[str],
               rel: float = 1e-6, abs_: float = 1e-9, limit: int = 5) -> list[str]:
    """Differences between a Spark result and expected rows (empty when equal)."""
    rows = [{k: _norm(v) for k, v in r.asDict(recursive=True).items()} for r in spark_df.collect()]
    exp = [{k: _norm(v) for k, v in r.items()} for r in expected.to_dict("records")]
    cols = list(spark_df.columns)
    problems = []
    if sorted(expected.columns) != sorted(cols):
        problems.append(f"columns differ: {cols} vs {list(expected.columns)}")
        return problems
    if len(rows) != len(exp):
        problems.append(f"row count {len(rows)} vs expected {len(exp)}")

    def sort_key(r):
        return tuple((r[k] is None, r[k] if r[k] is not None else 0) for k in key)

    rows.sort(key=sort_key)
    exp.sort(key=sort_key)
    for a, b in zip(rows, exp):
        for c in cols:
            if not _close(a[c], b[c], rel, abs_):
                problems.append(f"key {[a[k] for k in key]} column {c}: {a[c]!r} vs {b[c]!r}")
                break
        if len(problems) >= limit:
            break
    return problems
