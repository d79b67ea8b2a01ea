"""fundscope: panel analytics for health-insurance spending on Spark.

Every operator takes and returns Spark DataFrames. A panel is many series in one
DataFrame, identified by key columns (usually ``fund_id``) and ordered by an
integer period (a year or a month index). The package is organised as:

- ``fundscope.sources``: readers and cleaners for the raw tables (ledger, coverage
  returns, workbook cells, indicator responses, CSV panels).
- ``fundscope.operators``: panel operators (growth, shares, profiling, quality
  audit, drivers, regression, models, diagnostics, forecasting).
- ``fundscope.functions``: column expressions and the small numeric kernels that
  run inside tasks.
- ``fundscope.plans``: named jobs that read a folder of tables and return results.
- ``fundscope.streaming``: incremental versions of the ledger and coverage jobs.
"""

from fundscope.session import get_session

__all__ = ["get_session"]
