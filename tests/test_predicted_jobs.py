"""Prediction jobs against values computed outside the library from the stored parameters."""

from __future__ import annotations

import datetime as dt
import math
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from valuelens import jobs
from valuelens.models.bgnbd import BgNbdParams
from valuelens.operators import cleaning
from valuelens.plans import predict
from valuelens.session import output_root
from valuelens.sources import tables


def hyp2f1(a, b, c, z):
    term = total = 1.0
    j = 0
    while abs(term) > 1e-17 * abs(total):
        term *= (a + j) * (b + j) * z / ((c + j) * (j + 1))
        total += term
        j += 1
    return total


def expected_purchases(weeks, x, t_x, age, r, alpha, a, b):
    """Conditional expectation of the BG/NBD model (Fader, Hardie and Lee, 2005, equation 10)."""
    series = hyp2f1(r + x, b + x, a + b + x - 1, weeks / (alpha + age + weeks))
    top = (a + b + x - 1) / (a - 1) * (1 - ((alpha + age) / (alpha + age + weeks)) ** (r + x) * series)
    return top / (1 + a / (b + x - 1) * ((alpha + age) / (alpha + t_x)) ** (r + x))


def average_profit(x, mean, p, q, v):
    return (q - 1) / (p * x + q - 1) * v * p / (q - 1) + p * x / (p * x + q - 1) * mean


@pytest.fixture(scope="module")
def summary(spark, sf001):
    return jobs.lifetime_summary(spark, sf001).toPandas().set_index("customer_id")


@pytest.fixture(scope="module")
def predicted(spark, sf001):
    return jobs.predicted_cltv(spark, sf001).toPandas().set_index("customer_id")


def newest(spark, job, name):
    runs = sorted((Path(output_root(spark)) / job).glob(f"*/{name}"))
    return pd.read_parquet(runs[-1]).iloc[0]


def test_predicted_value(spark, predicted, summary):
    purchase = newest(spark, "predicted_cltv", "purchase_params")[["r", "alpha", "a", "b"]].tolist()
    spend = newest(spark, "predicted_cltv", "spend_params")[["p", "q", "v"]].tolist()
    assert len(predicted) == len(summary) > 100
    for customer, row in summary.sample(60, random_state=1).iterrows():
        found = predicted.loc[customer]
        for column, weeks in (("expected_purc_1_week", 1), ("expected_purc_1_month", 4), ("expected_purc_3_month", 12)):
            direct = expected_purchases(weeks, row.frequency, row.recency_weeks, row.age_weeks, *purchase)
            assert math.isclose(found[column], direct, rel_tol=1e-6)
        assert math.isclose(found.expected_average_profit, average_profit(row.frequency, row.monetary, *spend), rel_tol=1e-9)
    ranked = predicted.clv.rank(method="min")
    edges = np.quantile(predicted.clv, [0.25, 0.5, 0.75])
    assert (predicted.segment == np.array(["D", "C", "B", "A"])[np.searchsorted(edges, predicted.clv)]).all() and ranked.notna().all()


def test_total_expected_purchases(spark, sf001, summary):
    params = jobs.EXAMPLE_PURCHASE_PARAMS
    direct = sum(expected_purchases(12, x.frequency, x.recency_weeks, x.age_weeks, *params.as_dict().values()) for x in summary.itertuples())
    row = jobs.total_expected_purchases(spark, sf001).first()
    assert row.customers == len(summary) and math.isclose(row.expected_purchases, direct, rel_tol=1e-6)


def test_tops_and_profile_follow_the_predictions(spark, sf001, predicted):
    for job, column in ((jobs.top_predicted_clv, "clv"), (jobs.top_expected_purchases_week, "expected_purc_1_week"),
                        (jobs.top_expected_purchases_month, "expected_purc_1_month"), (jobs.top_expected_average_profit, "expected_average_profit")):
        top = job(spark, sf001).toPandas().sort_values("top_rank")
        order = predicted.reset_index().sort_values([column, "customer_id"], ascending=[False, True]).head(10)
        assert top.customer_id.tolist() == order.customer_id.tolist()
    profile = jobs.predicted_clv_segment_profile(spark, sf001).toPandas()
    assert set(profile.segment) == set(predicted.segment)


def test_historical_and_predicted_value_side_by_side(spark, sf001, predicted):
    both = jobs.historical_vs_predicted_value(spark, sf001).toPandas().set_index("customer_id")
    assert both.index.is_unique and set(predicted.index) <= set(both.index)
    assert both.clv.notna().sum() == predicted.clv.notna().sum()
    assert np.allclose(both.loc[predicted.index].clv, predicted.clv, rtol=1e-9)


def test_prediction_as_of_a_date_with_repeat_purchases(spark, sf001):
    as_of = dt.datetime(2023, 7, 1)
    lines = tables.invoice_lines(spark, sf001)
    run = predict.predicted_cltv(lines, as_of=as_of, frequency="repeat", monetary="total", value_penalizer=0.01, cap_low=True)
    found = run.scored.toPandas().set_index("customer_id")
    earlier = lines.filter(lines.invoice_date < as_of)
    capped, limits = cleaning.clean_lines_for_prediction(earlier)
    rows = capped.select("customer_id", "invoice", "invoice_date", "quantity", "price").toPandas()
    rows["total"] = rows.quantity.clip(lower=limits["quantity"]["low_limit"]) * rows.price.clip(lower=limits["price"]["low_limit"])
    direct = rows.groupby("customer_id").agg(first=("invoice_date", "min"), invoices=("invoice", "nunique"), total=("total", "sum"))
    assert set(found.index) == set(direct.index) and (direct.invoices == 1).any()
    direct = direct.loc[found.index]
    assert (found.frequency == direct.invoices - 1).all() and np.allclose(found.monetary, direct.total)
    assert np.allclose(found.age_weeks, (as_of - direct["first"]).dt.days / 7)
    r, alpha, a, b = run.purchase_fit.params.as_dict().values()
    for row in found[found.frequency == 0].head(20).itertuples():
        series = hyp2f1(r, b, a + b - 1, 4 / (alpha + row.age_weeks + 4))
        first = (a + b - 1) / (a - 1) * (1 - ((alpha + row.age_weeks) / (alpha + row.age_weeks + 4)) ** r * series)
        assert math.isclose(row.expected_purc_1_month, first, rel_tol=1e-6)
