"""Models of many groups, against likelihoods and forecasts written out in plain Python."""

from __future__ import annotations

import math
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from tests.frames import duckdb_frame
from tests.test_predicted_jobs import average_profit, expected_purchases
from valuelens import jobs
from valuelens.plans import reference
from valuelens.session import output_root

WEEKS_PER_MONTH = 4.345


def purchase_objective(log_params, rows, scale, penalizer):
    """Mean negative log-likelihood of rows (x, t_x, T) plus the penalty, with ``math.lgamma``."""
    r, alpha, a, b = np.exp(log_params)
    total = 0.0
    for x, t_x, age in rows:
        stay = -(r + x) * math.log(alpha + age * scale)
        left = math.log(a / (b + x - 1)) - (r + x) * math.log(alpha + t_x * scale) if x > 0 else -math.inf
        total += (math.lgamma(r + x) - math.lgamma(r) + r * math.log(alpha) + math.lgamma(a + b) + math.lgamma(b + x)
                  - math.lgamma(b) - math.lgamma(a + b + x) + max(stay, left) + math.log1p(math.exp(-abs(stay - left))))
    return -total / len(rows) + penalizer * (r * r + alpha * alpha + a * a + b * b)


def spend_objective(log_params, rows, penalizer):
    p, q, v = np.exp(log_params)
    total = sum(math.lgamma(p * x + q) - math.lgamma(p * x) - math.lgamma(q) + q * math.log(v) + (p * x - 1) * math.log(m)
                + p * x * math.log(x) - (p * x + q) * math.log(v + x * m) for x, m in rows)
    return -total / len(rows) + penalizer * (p * p + q * q + v * v)


def assert_minimum(objective, params, stated):
    """The stated value is right, flat in every direction, and lower than the values around it."""
    at = np.log(params)
    value = objective(at)
    assert math.isclose(value, stated, rel_tol=1e-9)
    for i in range(len(at)):
        step = np.eye(len(at))[i] * 1e-3
        up, down = objective(at + step), objective(at - step)
        assert abs(up - down) / 2e-3 < 1e-5 and min(up, down) >= value - 1e-9


def discounted(x, t_x, age, profit, purchase):
    at = [0.0] + [expected(WEEKS_PER_MONTH * i, x, t_x, age, purchase) for i in (1, 2, 3)]
    return sum(profit * (at[i] - at[i - 1]) / 1.01 ** i for i in (1, 2, 3))


def expected(weeks, x, t_x, age, purchase):
    found = expected_purchases(weeks, x, t_x, age, *purchase) if x else None
    if found is None:
        r, alpha, a, b = purchase
        active = 1 / (1 + a / (b - 1) * ((alpha + age) / (alpha + t_x)) ** r)
        found = expected_purchases(weeks, 0, t_x, age, *purchase) / active
    return found


def stored(spark, job, name):
    return pd.read_parquet(sorted((Path(output_root(spark)) / job).glob(f"*/{name}"))[-1])


def quartiles(values):
    edges = np.quantile(values, [0.25, 0.5, 0.75])
    return np.array(["D", "C", "B", "A"])[np.searchsorted(edges, values)]


def test_each_country_has_its_own_models(spark, sf001):
    found = jobs.predicted_cltv_by_country(spark, sf001).toPandas().set_index("customer_id")
    summary = jobs.lifetime_summary(spark, sf001).toPandas().set_index("customer_id")
    countries = duckdb_frame(f"""SELECT customer_id, arg_min(country, (-epoch_us(invoice_date), country)) AS country
        FROM ({reference.load("capped_lines")}) GROUP BY 1""", sf001).set_index("customer_id").country
    assert set(found.index) == set(summary.index)
    assert (found.country == countries.loc[found.index]).all()
    purchases, spends = (stored(spark, "predicted_cltv_by_country", n).set_index("country") for n in ("purchase_params", "spend_params"))
    assert len(purchases) == found.country.nunique() > 5
    for country, part in found.groupby("country"):
        rows = summary.loc[part.index]
        purchase, spend = purchases.loc[country], spends.loc[country]
        scale = 10 / rows.age_weeks.max()
        r, alpha, a, b = purchase[["r", "alpha", "a", "b"]]
        assert purchase.customers == spend.customers == len(rows)
        assert_minimum(lambda p: purchase_objective(p, rows[["frequency", "recency_weeks", "age_weeks"]].to_numpy(), scale, 0.001),
                       [r, alpha * scale, a, b], purchase.objective)
        assert_minimum(lambda p: spend_objective(p, rows[["frequency", "monetary"]].to_numpy(), 0.01), spend[["p", "q", "v"]].to_numpy(float), spend.objective)
        for customer, row in rows.head(5).iterrows():
            place = row.frequency, row.recency_weeks, row.age_weeks
            profit = average_profit(row.frequency, row.monetary, *spend[["p", "q", "v"]])
            assert math.isclose(part.expected_purc_1_month[customer], expected(4, *place, (r, alpha, a, b)), rel_tol=1e-5, abs_tol=1e-12)
            assert math.isclose(part.expected_average_profit[customer], profit, rel_tol=1e-9)
            assert math.isclose(part.clv[customer], discounted(*place, profit, (r, alpha, a, b)), rel_tol=1e-5, abs_tol=1e-9)
        assert (part.segment == quartiles(part.clv)).all()


def test_activity_of_all_customers(spark, sf001):
    found = jobs.customer_activity_forecast(spark, sf001).toPandas()
    kept = duckdb_frame(f"SELECT customer_id, count(DISTINCT invoice) AS n, sum(line_total) AS total FROM ({reference.load('capped_lines')}) GROUP BY 1", sf001)
    kept = kept.set_index("customer_id").loc[found.customer_id]
    assert (found.invoices.to_numpy() == kept.n.to_numpy()).all() and (found.invoices == 1).any()
    assert np.allclose(found.monetary, kept.total / kept.n, rtol=1e-9)
    purchase, spend = (stored(spark, "customer_activity_forecast", n).iloc[0] for n in ("purchase_params", "spend_params"))
    scale = 10 / found.age_weeks.max()
    r, alpha, a, b = params = purchase[["r", "alpha", "a", "b"]].tolist()
    rows = np.column_stack([found.invoices - 1, found.recency_weeks, found.age_weeks])
    assert_minimum(lambda p: purchase_objective(p, rows, scale, 0.001), [r, alpha * scale, a, b], purchase.objective)
    assert_minimum(lambda p: spend_objective(p, found[["invoices", "monetary"]].to_numpy(), 0.01), spend[["p", "q", "v"]].to_numpy(float), spend.objective)
    for (x, t_x, age), row in list(zip(rows, found.itertuples()))[:80]:
        active = 1 / (1 + a / (b + x - 1) * ((alpha + age) / (alpha + t_x)) ** (r + x)) if x else 1.0
        profit = average_profit(x + 1, row.monetary, *spend[["p", "q", "v"]])
        assert math.isclose(row.probability_active, active, rel_tol=1e-9)
        assert math.isclose(row.expected_purc_3_month, expected(12, x, t_x, age, params), rel_tol=1e-5)
        assert math.isclose(row.clv, discounted(x, t_x, age, profit, params), rel_tol=1e-5)
    assert (found.segment == quartiles(found.clv)).all()


@pytest.fixture(scope="module")
def kept_lines(sf001):
    return duckdb_frame(f"SELECT * FROM ({reference.load('clean_invoice_lines')}) WHERE price > 0", sf001)
