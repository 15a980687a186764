"""Who is still a customer? Forecasts for everybody, one-time buyers included.

The purchase model counts repeat purchases, as published (Fader, Hardie and Lee, 2005), so customers
with one invoice take part in its fit. The spend model counts all invoices.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from valuelens.models import bgnbd, gamma_gamma
from valuelens.plans.cltv import value_segments
from valuelens.plans.predict import (
    EMPTY_PURCHASE, EMPTY_SPEND, PURCHASE_PENALIZER, SPEND_PENALIZER, PredictionRun, clv_horizons, discounted_clv, prepared_summary, purchases,
    with_purchase_series)

FORECAST_WEEKS = 12.0
COLUMNS = ["customer_id", "invoices", "recency_weeks", "age_weeks", "monetary", "probability_active", "expected_purc_3_month",
           "expected_average_profit", "clv", "segment"]


def customer_activity_forecast(lines: DataFrame) -> PredictionRun:
    """Chance to be active, expected purchases and spend, and value quartile of every customer."""
    summary, limits = prepared_summary(lines, frequency="repeat")
    summary = summary.withColumn("invoices", F.col("frequency") + 1)
    purchase, spend, purchase_fit, spend_fit = EMPTY_PURCHASE, EMPTY_SPEND, None, None
    if not summary.isEmpty():
        with ThreadPoolExecutor(max_workers=2) as pool:
            purchase_job = pool.submit(bgnbd.fit, summary, PURCHASE_PENALIZER)
            spend_job = pool.submit(gamma_gamma.fit, summary, SPEND_PENALIZER, "invoices")
            purchase_fit, spend_fit = purchase_job.result(), spend_job.result()
        purchase, spend = purchase_fit.params, spend_fit.params
    scored = with_purchase_series(summary, [FORECAST_WEEKS, *clv_horizons()], purchase).select(
        "customer_id", "invoices", "recency_weeks", "age_weeks", "monetary",
        bgnbd.probability_active("frequency", "recency_weeks", "age_weeks", purchase).alias("probability_active"),
        purchases(FORECAST_WEEKS, purchase).alias("expected_purc_3_month"),
        gamma_gamma.expected_average_profit("invoices", "monetary", spend).alias("expected_average_profit"),
        discounted_clv(purchase, spend, spend_frequency="invoices").alias("clv"))
    return PredictionRun(value_segments(scored, "clv").select(*COLUMNS), purchase_fit, spend_fit, limits)
