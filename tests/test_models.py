"""Purchase and spend models: known values, parameter recovery and optimality of the fits."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from valuelens.functions.special import digamma, digamma_scalar, log_gamma
from valuelens.models import bgnbd, numeric
from valuelens.models.bgnbd import BgNbdParams

PARAMS = BgNbdParams(0.243, 4.414, 0.793, 2.426)

# (x, t_x, T, t, expected purchases), each confirmed by numerical integration.
EXPECTED = [
    (2, 30.43, 38.86, 1, 0.037448), (2, 30.43, 38.86, 12, 0.424116), (2, 30.43, 38.86, 39, 1.226028),
    (0, 0.0, 38.86, 39, 0.195098), (2, 0.0, 0.2857, 52, 7.611898), (200, 38.0, 38.86, 39, 113.098524),
    (2000, 38.8, 38.86, 39, 1366.1463),
]


@pytest.mark.parametrize("x,t_x,age,t,value", EXPECTED)
def test_expected_purchases(spark, x, t_x, age, t, value):
    df = spark.createDataFrame([(float(x), t_x, age)], "x double, tx double, age double")
    got = df.select(bgnbd.expected_purchases(float(t), "x", "tx", "age", PARAMS)).first()[0]
    assert got == pytest.approx(value, rel=2e-6)


def test_purchase_count_probabilities(spark):
    probs = bgnbd.purchase_count_probabilities(F.lit(39.0), PARAMS, 60)
    row = spark.range(1).select(*[p.alias(f"p{i}") for i, p in enumerate(probs)]).first()
    assert [row["p0"], row["p1"], row["p2"]] == pytest.approx([0.573786, 0.199395, 0.085430], abs=2e-6)
    assert sum(row) == pytest.approx(1.0, abs=2e-3)


def test_special_functions(spark):
    values = [0.01, 0.5, 1.0, 3.3, 9.99, 10.0, 57.5, 1234.5]
    df = spark.createDataFrame([(v,) for v in values], "z double")
    for row in df.select("z", log_gamma("z").alias("lg"), digamma("z").alias("dg")).collect():
        assert row["lg"] == pytest.approx(math.lgamma(row["z"]), rel=1e-13, abs=1e-13)
        slope = (math.lgamma(row["z"] + 1e-6) - math.lgamma(row["z"] - 1e-6)) / 2e-6
        assert row["dg"] == pytest.approx(slope, rel=1e-5, abs=1e-5)
        assert digamma_scalar(row["z"]) == pytest.approx(row["dg"], rel=1e-14, abs=1e-14)
    assert np.allclose(numeric.log_gamma(np.array(values)), [math.lgamma(v) for v in values], rtol=1e-13)


def _simulate_bgnbd(n: int, r, alpha, a, b, seed=7):
    """Draw customers from the BG/NBD process itself (seeded, so the test is repeatable)."""
    rng = np.random.default_rng(seed)
    lam = rng.gamma(r, 1.0 / alpha, n)
    p = rng.beta(a, b, n)
    age = rng.uniform(26, 52, n)
    rows = []
    for i in range(n):
        t, x, last = 0.0, 0, 0.0
        while True:
            t += rng.exponential(1.0 / lam[i])
            if t > age[i]:
                break
            x += 1
            last = t
            if rng.random() < p[i]:
                break
        rows.append((i, float(last), float(age[i]), x))
    return rows


def test_bgnbd_recovers_parameters(spark):
    rows = _simulate_bgnbd(20_000, 0.8, 6.0, 0.8, 2.5)
    df = spark.createDataFrame(rows, "customer_id long, recency_weeks double, age_weeks double, frequency long")
    fit = bgnbd.fit(df, penalizer=0.0)
    p = fit.params
    assert fit.converged
    assert p.r == pytest.approx(0.8, rel=0.15) and p.alpha == pytest.approx(6.0, rel=0.2)
    assert p.a == pytest.approx(0.8, rel=0.25) and p.b == pytest.approx(2.5, rel=0.35)


def test_fits_are_minima(spark):
    rows = _simulate_bgnbd(3_000, 0.5, 4.0, 0.7, 2.0, seed=3)
    df = spark.createDataFrame(rows, "customer_id long, recency_weeks double, age_weeks double, frequency long")
    fit = bgnbd.fit(df, penalizer=0.001)
    scale = fit.time_scale
    hist = df.select(F.col("frequency").cast("double").alias("x"), (F.col("recency_weeks") * scale).alias("t_x"),
                     (F.col("age_weeks") * scale).alias("T")).toPandas().assign(c=1.0)
    best = [fit.params.r, fit.params.alpha * scale, fit.params.a, fit.params.b]

    def objective(theta):
        ll = numeric.bgnbd_kernel(*theta)(hist)[0]
        return -ll / len(hist) + 0.001 * float(np.dot(theta, theta))

    assert objective(best) == pytest.approx(fit.objective, rel=1e-9)
    for i in range(4):
        for step in (0.99, 1.01):
            moved = list(best)
            moved[i] *= step
            assert objective(moved) >= fit.objective - 1e-12


def test_holdout_calibration_actuals(spark):
    from tests.conftest import data_root
    from tests.frames import duckdb_frame
    from valuelens import jobs
    from valuelens.plans import reference

    data = str(data_root() / "sf0.01")
    got = jobs.holdout_calibration(spark, data).toPandas().set_index("frequency_bin").sort_index()
    lines = reference.load("capped_lines")
    expected = duckdb_frame(f"""
        WITH lines AS ({lines}),
        cut AS (SELECT CAST(CAST(max(invoice_date) AS DATE) AS TIMESTAMP) + INTERVAL 1 DAY - INTERVAL 91 DAY AS c FROM lines),
        calib AS (SELECT customer_id, count(DISTINCT invoice) AS f FROM lines, cut WHERE invoice_date < c GROUP BY 1 HAVING count(DISTINCT invoice) > 1),
        hold AS (SELECT customer_id, count(DISTINCT invoice) AS a FROM lines, cut WHERE invoice_date >= c GROUP BY 1)
        SELECT least(f, 8) AS frequency_bin, count(*) AS customers, avg(coalesce(a, 0)) AS actual_mean
        FROM calib LEFT JOIN hold USING (customer_id) GROUP BY 1 ORDER BY 1""", data).set_index("frequency_bin")
    assert list(got.index) == list(expected.index)
    assert (got["customers"] == expected["customers"]).all()
    assert np.allclose(got["actual_mean"], expected["actual_mean"], rtol=1e-12)
    assert (got["predicted_mean"] > 0).all() and np.isfinite(got["predicted_mean"]).all()


def test_estimators(spark):
    from valuelens.models.estimators import BgNbdEstimator, GammaGammaEstimator

    rows = _simulate_bgnbd(2_000, 0.8, 6.0, 0.8, 2.5, seed=21)
    df = spark.createDataFrame([(i, t, age, x, 10.0 + (i % 7)) for i, t, age, x in rows],
                               "customer_id long, recency_weeks double, age_weeks double, frequency long, monetary double")
    purchase = BgNbdEstimator(penalizer=0.001, horizons=[4.0]).fit(df)
    assert purchase.params_ == bgnbd.fit(df, 0.001).params
    scored = purchase.transform(df)
    assert "expected_purchases_4" in scored.columns and scored.filter("expected_purchases_4 < 0").count() == 0
    spend = GammaGammaEstimator().fit(df.filter("frequency > 0"))
    assert "expected_average_profit" in spend.transform(df).columns
