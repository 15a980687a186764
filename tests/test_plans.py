"""Physical plan checks for scale: scores from cut points, no per-row Python, pushdown."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd

from valuelens.operators.selection import values_at, with_quantile_buckets
from valuelens.plans import cltv, rfm
from valuelens.sources import tables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scores_sort_counted_values_only(spark):
    """No sort of all rows, neither in one task nor in ranges, and no join with a table of ranks."""
    df = spark.createDataFrame(pd.DataFrame({"id": np.arange(5000), "v": np.arange(5000) % 17}))
    plan = _plan(with_quantile_buckets(df, {"v": "b"}, 5, (), {"v": "id"}))
    assert "SinglePartition" not in plan and "SortMergeJoin" not in plan
    windows = _plan(values_at(df.selectExpr("0 AS g", "v"), ["g"], "v", lambda t: t.selectExpr("*", "array(n - 1) AS at"), 1))
    assert "SinglePartition" not in windows and windows.index("Window") < windows.index("HashAggregate")


def test_pipelines_run_without_row_at_a_time_python(spark, sf001):
    lines = tables.invoice_lines(spark, sf001)
    for df in (rfm.rfm_segments(lines), cltv.historical_cltv(lines)):
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_cleaning_filters_reach_the_scan(spark, sf001):
    lines = tables.invoice_lines(spark, sf001)
    df = rfm.rfm_metrics(lines, as_of=dt.datetime(2024, 1, 1))
    plan = spark.sparkContext._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
    assert "PushedFilters: [IsNotNull(invoice)" in plan and "GreaterThan(quantity,0)" in plan
