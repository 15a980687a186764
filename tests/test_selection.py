"""Quantile buckets and percentiles from selected cut points against pandas."""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
import pytest

from valuelens.operators import selection
from valuelens.operators.quantiles import exact_percentiles, exact_percentiles_many
from valuelens.operators.selection import with_quantile_buckets


def bucket(rank, n, k):
    return np.maximum(1, (k * (rank - 1) + n - 2) // np.maximum(n - 1, 1)).where(n > 1, 1)


@pytest.fixture(scope="module")
def frame(spark):
    rng = np.random.default_rng(5)
    n = 6000
    # A hot value (a third of the rows) and many ties, as in real frequency data.
    values = np.where(rng.random(n) < 0.33, 1, rng.integers(1, 60, n))
    groups = rng.choice(["A", "B", "C"], n, p=[0.6, 0.3, 0.1])
    groups[0] = "D"
    ids = rng.permutation(n)
    pdf = pd.DataFrame({"id": ids, "code": ["id-" + hashlib.md5(b"%d" % i).hexdigest() for i in ids], "g": groups, "v": values.astype(float),
                        "w": np.where(rng.random(n) < 0.01, np.nan, rng.lognormal(5, 2, n))})
    return pdf, spark.createDataFrame(pdf)


@pytest.mark.parametrize("unique", ["id", "code"])
@pytest.mark.parametrize("groups", [[], ["g"]])
@pytest.mark.parametrize("grid", [selection.GRID, 7])
def test_buckets_match_ranks(frame, monkeypatch, grid, groups, unique):
    monkeypatch.setattr(selection, "GRID", grid)
    monkeypatch.setattr(selection, "ACCURACY", 10 * grid)
    pdf, df = frame
    got = with_quantile_buckets(df, {"v": "vb", "w": "wb"}, 5, groups, {"v": unique}).toPandas().set_index("id").sort_index()
    pdf = pdf.sort_values(["v", unique]).reset_index(drop=True)
    part = pdf.groupby(pdf.g if groups else np.zeros(len(pdf)))
    pdf["vb"] = bucket(part.cumcount() + 1, part.v.transform("count"), 5)
    pdf["wb"] = bucket(part.w.rank(method="min"), part.w.transform("count"), 5)
    expected = pdf.set_index("id").sort_index()
    assert (got.vb == expected.vb).all()
    assert got.wb.isna().equals(expected.w.isna()) and (got.wb.dropna() == expected.wb[expected.w.notna()]).all()


def test_buckets_match_qcut(spark):
    rng = np.random.default_rng(9)
    for n in (1, 2, 3, 7, 50, 501):
        values = rng.integers(0, max(2, n // 3), n).astype(float)
        df = spark.createDataFrame(pd.DataFrame({"i": np.arange(n), "v": values}))
        got = with_quantile_buckets(df, {"v": "b"}, 5).toPandas().sort_values("i")["b"]
        ranked = pd.Series(values).rank(method="min")
        try:
            expected = pd.qcut(ranked, 5, labels=False).to_numpy() + 1 if n > 1 else [1]
        except ValueError:
            continue
        assert (got.to_numpy() == expected).all()


def test_values_at_places(spark):
    df = spark.range(50_000).selectExpr("0 AS g", "cast(id * 7919 % 50021 AS double) AS v")
    found = selection.values_at(df, ["g"], "v", lambda t: t.selectExpr("*", "array(cast(n / 2 AS long), n - 1, null) AS at"), 3)
    ordered = sorted(i * 7919 % 50021 for i in range(50_000))
    assert sorted((r.place, r.value, r.before) for r in found.collect()) == [(0, ordered[25_000], 25_000), (1, ordered[-1], 49_999)]


def test_exact_percentiles_interpolate(spark):
    values = [3.0, 1.0, 4.0, 1.0, 5.0, 9.0, 2.0, 6.0, float("nan"), None]
    df = spark.createDataFrame([(v, None) for v in values], "x double, y double")
    got = exact_percentiles(df, "x", [0.25, 0.5, 0.75])
    clean = pd.Series([v for v in values if v is not None and v == v])
    for p, value in got.items():
        assert value == pytest.approx(clean.quantile(p))
    assert exact_percentiles_many(df, ["x", "y"], [0.5])["y"] == {0.5: None}


def test_percentiles_of_many_rows(frame):
    pdf, df = frame
    for p, value in exact_percentiles(df, "w", [0.0, 0.01, 0.3, 0.99, 1.0]).items():
        assert value == pytest.approx(pdf.w.quantile(p), rel=1e-12)
