"""Approximate queries against exact computations, within the tolerances they promise."""

from __future__ import annotations

import numpy as np
import pytest

from tests.frames import duckdb_frame
from valuelens import jobs
from valuelens.plans import reference

FOLDERS = ["sf0.01", "odd"]


def _data(folder: str) -> str:
    from tests.conftest import data_root
    return str(data_root() / folder)


def _bucket(rank: np.ndarray, n: int) -> np.ndarray:
    return np.maximum(1, (5 * (rank - 1) + n - 2) // (n - 1))


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_rfm_scores_within_one_percent_of_rank(spark, folder):
    data = _data(folder)
    approx = jobs.approx_rfm_scores(spark, data).toPandas().set_index("customer_id").sort_index()
    exact = duckdb_frame(reference.load("rfm_metrics"), data).set_index("customer_id").sort_index()
    n = len(exact)
    assert list(approx.index) == list(exact.index)
    slack = int(np.floor(0.01 * n))
    rank_r = exact["recency"].rank(method="min").to_numpy().astype(int)
    rank_m = exact["monetary"].rank(method="min").to_numpy().astype(int)
    order = exact.reset_index().sort_values(["frequency", "customer_id"]).index
    rank_f = np.empty(n, dtype=int)
    rank_f[order] = np.arange(1, n + 1)
    for column, rank, flip in (("recency_score", rank_r, True), ("frequency_score", rank_f, False),
                               ("monetary_score", rank_m, False)):
        got = approx[column].to_numpy()
        bucket = 6 - got if flip else got
        lo, hi = _bucket(np.maximum(rank - slack, 1), n), _bucket(np.minimum(rank + slack, n), n)
        assert ((bucket >= lo) & (bucket <= hi)).all(), column
    for metric, column, flip in (("recency", "recency_score", True), ("monetary", "monetary_score", False)):
        pairs = exact[[metric]].join(approx[[column]]).sort_values(metric)
        bucket = 6 - pairs[column] if flip else pairs[column]
        assert bucket.is_monotonic_increasing


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_distinct_counts(spark, folder):
    data = _data(folder)
    got = jobs.approx_distinct_counts(spark, data).toPandas().set_index(["country", "month"]).sort_index()
    exact = duckdb_frame("""SELECT country, date_trunc('month', invoice_date) AS month,
        count(DISTINCT customer_id) AS customers, count(DISTINCT invoice) AS invoices,
        count(DISTINCT stock_code) AS stock_codes FROM invoice_lines GROUP BY 1, 2""", data)
    exact = exact.set_index(["country", "month"]).sort_index()
    assert len(got) == len(exact)
    for column in ("customers", "invoices", "stock_codes"):
        a, e = got[column].to_numpy(), exact.loc[got.index, column].to_numpy()
        assert (np.abs(a - e) <= 0.05 * e).all(), column
        assert (a[e <= 10] == e[e <= 10]).all(), column


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_summary_positions(spark, folder):
    data = _data(folder)
    got = jobs.approx_numeric_summary(spark, data).toPandas().set_index("column_name")
    values = duckdb_frame("""SELECT CAST(quantity AS DOUBLE) AS quantity,
        CASE WHEN CAST(price AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE price END AS price,
        CAST(customer_id AS DOUBLE) AS customer_id FROM invoice_lines""", data)
    for column in ("quantity", "price", "customer_id"):
        sorted_values = np.sort(values[column].dropna().to_numpy())
        n = len(sorted_values)
        for p, name in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75")):
            value = got.loc[column, name]
            positions = np.nonzero(sorted_values == value)[0]
            assert len(positions), (column, name)
            target = p * (n - 1)
            assert np.min(np.abs(positions - target)) <= 0.01 * n, (column, name)


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_outlier_limits(spark, folder):
    data = _data(folder)
    got = jobs.approx_outlier_thresholds(spark, data).toPandas().set_index("column_name")
    kept = duckdb_frame(reference.load("capped_lines").split("lim AS")[0].rstrip().rstrip(",")
                        + " SELECT CAST(quantity AS DOUBLE) AS quantity, price FROM kept", data)
    for column in ("quantity", "price"):
        sorted_values = np.sort(kept[column].to_numpy())
        n = len(sorted_values)
        for p, name in ((0.01, "q01"), (0.99, "q99")):
            positions = np.nonzero(sorted_values == got.loc[column, name])[0]
            assert np.min(np.abs(positions - p * (n - 1))) <= 0.001 * n, (column, name)
        q01, q99 = got.loc[column, "q01"], got.loc[column, "q99"]
        assert got.loc[column, "up_limit"] == pytest.approx(q99 + 1.5 * (q99 - q01))
