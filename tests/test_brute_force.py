"""Queries without reference SQL against independent brute-force computations."""

from __future__ import annotations

import csv
import decimal
import io

import duckdb
import pytest

from tests.conftest import data_root
from valuelens import jobs

D = decimal.Decimal


def _expected_purchases(t: float, x: int, t_x: float, age: float, r, alpha, a, b) -> float:
    """E(t) from the untransformed series, summed in 60-digit decimal arithmetic."""
    with decimal.localcontext() as ctx:
        ctx.prec = 60
        t, t_x, age = D(repr(t)), D(repr(t_x)), D(repr(age))
        r, alpha, a, b = (D(repr(v)) for v in (r, alpha, a, b))
        x = D(x)
        big_a, big_b, big_c = r + x, b + x, a + b + x - 1
        z = t / (alpha + age + t)
        term, total, j = D(1), D(1), 0
        while True:
            term = term * (big_a + j) * (big_b + j) * z / ((big_c + j) * (j + 1))
            total += term
            j += 1
            if j > 10 and abs(term) < total * D("1e-45"):
                break
        head = ((alpha + age) / (alpha + age + t)) ** (r + x)
        numerator = (a + b + x - 1) / (a - 1) * (1 - head * total)
        denominator = 1 + (a / (b + x - 1)) * ((alpha + age) / (alpha + t_x)) ** (r + x) if x > 0 else D(1)
        return float(numerator / denominator)


def test_expected_purchases_against_decimal_series(spark):
    data = str(data_root() / "sf0.01")
    params = jobs.EXAMPLE_PURCHASE_PARAMS
    summary = {r["customer_id"]: r for r in jobs.lifetime_summary(spark, data).collect()}
    got = jobs.bgnbd_expected_purchases(spark, data).collect()
    assert len(got) == len(summary)
    for row in got[:200]:
        s = summary[row["customer_id"]]
        for column, weeks in (("expected_purc_1_week", 1.0), ("expected_purc_1_month", 4.0),
                              ("expected_purc_3_month", 12.0)):
            expected = _expected_purchases(weeks, s["frequency"], s["recency_weeks"], s["age_weeks"],
                                           params.r, params.alpha, params.a, params.b)
            assert row[column] == pytest.approx(expected, rel=1e-9)


def _csv_expected(data: str):
    """Parse every landed CSV with the csv module and apply the same acceptance rules."""
    files = duckdb.sql(f"SELECT path, content FROM '{data}/source_files.parquet' WHERE path LIKE '%.csv'").fetchall()
    numbers = {"order_num_total_ever_online": int, "order_num_total_ever_offline": int,
               "customer_value_total_ever_online": float, "customer_value_total_ever_offline": float}
    rows, rejected = {}, set()
    for path, content in files:
        text = bytes(content).decode("utf-8").lstrip("﻿")
        records = list(csv.reader(io.StringIO(text, newline="")))
        header, body = records[0], records[1:]
        for number, fields in enumerate(body, start=1):
            if len(fields) != len(header):
                rejected.add((path, number))
                continue
            values = {h: (f if f != "" else None) for h, f in zip(header, fields)}
            try:
                for name, kind in numbers.items():
                    if values[name] is not None:
                        values[name] = kind(values[name])
            except ValueError:
                rejected.add((path, number))
                continue
            rows[(path, number)] = values
    return rows, rejected


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_channel_csv_against_csv_module(spark, folder):
    data = str(data_root() / folder)
    expected, _ = _csv_expected(data)
    got = {(r["path"], r["line_number"]): r.asDict() for r in jobs.ingest_channel_csv(spark, data).collect()}
    assert set(got) == set(expected)
    for key, values in expected.items():
        for name, value in values.items():
            assert got[key][name] == value, (key, name)


def _local_minimum(objective, best, reported):
    assert objective(best) == pytest.approx(reported, rel=1e-9)
    for i in range(len(best)):
        for step in (0.999, 1.001):
            moved = list(best)
            moved[i] *= step
            assert objective(moved) >= reported - 1e-9 * abs(reported)


def test_fits_minimize_their_objectives(spark):
    import numpy as np

    from valuelens.models import numeric

    data = str(data_root() / "sf0.01")
    summary = jobs.lifetime_summary(spark, data).toPandas()
    purchase = jobs.fit_bgnbd(spark, data).first()
    scale = 10.0 / summary["age_weeks"].max()
    hist = summary.assign(x=summary["frequency"].astype(float), t_x=summary["recency_weeks"] * scale,
                          T=summary["age_weeks"] * scale, c=1.0)

    def bgnbd_objective(theta):
        return -numeric.bgnbd_kernel(*theta)(hist)[0] / len(hist) + 0.001 * float(np.dot(theta, theta))

    _local_minimum(bgnbd_objective, [purchase["r"], purchase["alpha"] * scale, purchase["a"], purchase["b"]],
                   purchase["objective"])
    spend = jobs.fit_gamma_gamma(spark, data).first()
    rows = summary.assign(x=summary["frequency"].astype(float), m=summary["monetary"], c=1.0)

    def spend_objective(theta):
        return -numeric.gamma_gamma_kernel(*theta)(rows)[0] / len(rows) + 0.01 * float(np.dot(theta, theta))

    _local_minimum(spend_objective, [spend["p"], spend["q"], spend["v"]], spend["objective"])
    assert purchase["customers"] == spend["customers"] == len(summary)
