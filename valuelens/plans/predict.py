"""Predicted customer value: purchase and spend models on cleaned, capped invoice lines.

Flow: clean and cap lines, summarize repeat customers (span, age, invoices, average spend),
fit BG/NBD and Gamma-Gamma once each, then score every customer in one projection: expected
purchases over 1, 4 and 12 weeks, expected spend per purchase and a discounted value over the
next months, with an A to D quartile of that value.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from valuelens.models import bgnbd, gamma_gamma
from valuelens.models.bgnbd import BgNbdFit, BgNbdParams
from valuelens.models.gamma_gamma import GammaGammaFit, GammaGammaParams
from valuelens.functions.dates import ntz_literal
from valuelens.models.lifetime import lifetime_summary
from valuelens.operators.cleaning import clean_lines_for_prediction
from valuelens.operators.selection import BROADCAST_ROWS
from valuelens.plans.cltv import segment_metric_profile, value_segments
from valuelens.session import materialize

# Forecast horizons in weeks: one week, a month counted as four weeks, three such months.
FORECAST_WEEKS = {"expected_purc_1_week": 1.0, "expected_purc_1_month": 4.0,
                  "expected_purc_3_month": 12.0}
WEEKS_PER_MONTH = 4.345
MONTHLY_DISCOUNT_RATE = 0.01
CLV_MONTHS = 3
PURCHASE_PENALIZER = 0.001
SPEND_PENALIZER = 0.01
CALIBRATION_BINS = 7

PREDICTED_COLUMNS = ["customer_id", "recency_weeks", "age_weeks", "frequency", "monetary",
                     "expected_purc_1_week", "expected_purc_1_month", "expected_purc_3_month",
                     "expected_average_profit", "clv", "segment"]
PREDICTED_METRICS = PREDICTED_COLUMNS[1:-1]


# Placeholder parameters that only give an empty result its column types.
EMPTY_PURCHASE = BgNbdParams(1.0, 1.0, 0.5, 1.0)
EMPTY_SPEND = GammaGammaParams(1.0, 2.0, 1.0)


@dataclass
class PredictionRun:
    """Scored customers and the two fits (``None`` when there was no repeat customer)."""

    scored: DataFrame
    purchase_fit: BgNbdFit | None
    spend_fit: GammaGammaFit | None
    limits: dict


def prepared_summary(lines: DataFrame, as_of: dt.datetime | None = None, frequency: str = "invoices",
                     monetary: str = "average", cap_low: bool = False) -> tuple[DataFrame, dict]:
    """Lifetime summary of cleaned, capped lines (checkpointed: fits read it many times)."""
    if as_of is not None:
        lines = lines.filter(F.col("invoice_date") < ntz_literal(as_of))
    capped, limits = clean_lines_for_prediction(lines, lower=cap_low)
    return materialize(lifetime_summary(capped, as_of, frequency, monetary)), limits


def _series_name(weeks: float) -> str:
    return "_vl_series_" + f"{weeks:.6f}".replace(".", "_")


def with_purchase_series(summary: DataFrame, weeks: list[float], params: BgNbdParams, by: tuple[str, ...] = ()) -> DataFrame:
    """Add the forecast series for each horizon, computed once per distinct (frequency, age).

    When ``params`` are columns, ``by`` names them.

    The distinct pairs are bounded by the number of days of history times the number of
    distinct purchase counts, however many customers there are; the table is broadcast only
    when its counted size allows.
    """
    horizons = sorted({w for w in weeks if w > 0})
    names = ["frequency", "age_weeks", *by]
    keys = summary.select(*names).distinct()
    series = keys.select(*names, *[
        bgnbd.purchase_series(w, "frequency", "age_weeks", params).alias(_series_name(w)) for w in horizons])
    rows = keys.count()
    table = F.broadcast(series) if rows <= BROADCAST_ROWS else series
    return summary.join(table, names, "left")


def purchases(weeks: float, params: BgNbdParams) -> Column:
    """E(weeks) for rows that carry the series column of that horizon."""
    if weeks <= 0:
        return F.lit(0.0)
    return bgnbd.expected_from_series(_series_name(weeks), weeks, "frequency", "recency_weeks",
                                      "age_weeks", params)


def clv_horizons(months: int = CLV_MONTHS, weeks_per_month: float = WEEKS_PER_MONTH) -> list[float]:
    return [weeks_per_month * i for i in range(months + 1)]


def discounted_clv(purchase: BgNbdParams, spend: GammaGammaParams, months: int = CLV_MONTHS,
                   weeks_per_month: float = WEEKS_PER_MONTH,
                   discount_rate: float = MONTHLY_DISCOUNT_RATE, spend_frequency: str = "frequency") -> Column:
    """Σ_(i=1..months) E[M]·(E(w·i) − E(w·(i−1))) / (1+d)^i; NULL when E[M] is NULL.

    Rows need the series columns of :func:`with_purchase_series` for the month-end horizons.
    ``spend_frequency`` is the purchase count of the spend model.
    """
    profit = gamma_gamma.expected_average_profit(spend_frequency, "monetary", spend)
    cumulative = [purchases(w, purchase) for w in clv_horizons(months, weeks_per_month)]
    total = None
    for i in range(1, months + 1):
        term = profit * (cumulative[i] - cumulative[i - 1]) / F.lit((1.0 + discount_rate) ** i)
        total = term if total is None else total + term
    return total


def score_customers(summary: DataFrame, purchase: BgNbdParams, spend: GammaGammaParams,
                    months: int = CLV_MONTHS, value_purchase: BgNbdParams | None = None,
                    by: tuple[str, ...] = (), keep: tuple[str, ...] = ()) -> DataFrame:
    """All forecast columns for each row of a lifetime summary.

    The discounted value uses ``value_purchase`` when it is given. ``by`` names the columns of
    purchase parameters that differ by row, ``keep`` further columns of the result.
    """
    value_purchase = value_purchase or purchase
    forecasts = [purchases(w, purchase).alias(name) for name, w in FORECAST_WEEKS.items()]
    horizons, value_horizons = list(FORECAST_WEEKS.values()), clv_horizons(months)
    if value_purchase is purchase or not by and value_purchase == purchase:
        summary = with_purchase_series(summary, horizons + value_horizons, purchase, by)
    else:
        summary = with_purchase_series(with_purchase_series(summary, horizons, purchase), value_horizons, value_purchase)
    return summary.select(
        "customer_id", "recency_weeks", "age_weeks", "frequency", "monetary", *forecasts,
        gamma_gamma.expected_average_profit("frequency", "monetary", spend).alias("expected_average_profit"),
        discounted_clv(value_purchase, spend, months).alias("clv"), *keep)


def predicted_cltv(lines: DataFrame, months: int = CLV_MONTHS,
                   purchase_penalizer: float = PURCHASE_PENALIZER,
                   spend_penalizer: float = SPEND_PENALIZER, as_of: dt.datetime | None = None,
                   frequency: str = "invoices", monetary: str = "average",
                   value_penalizer: float | None = None, cap_low: bool = False) -> PredictionRun:
    """Fit both models and score every customer.

    ``as_of`` sets the analysis date, and only earlier lines count; without it the date follows the
    latest purchase. ``frequency`` and ``monetary`` are those of
    :func:`valuelens.models.lifetime.lifetime_summary`. ``value_penalizer`` fits the purchase model
    once more for the discounted value; ``cap_low`` also raises outliers below the lower limits.
    """
    summary, limits = prepared_summary(lines, as_of, frequency, monetary, cap_low)
    if summary.isEmpty():
        empty = score_customers(summary, EMPTY_PURCHASE, EMPTY_SPEND, months)
        return PredictionRun(empty.withColumn("segment", F.lit(None).cast("string")), None, None, limits)
    # The two fits are independent; their small Spark jobs interleave from two driver threads.
    with ThreadPoolExecutor(max_workers=2) as pool:
        purchase_job = pool.submit(bgnbd.fit, summary, purchase_penalizer)
        spend_job = pool.submit(gamma_gamma.fit, summary, spend_penalizer)
        purchase_fit, spend_fit = purchase_job.result(), spend_job.result()
    value_params = None if value_penalizer is None else bgnbd.fit(summary, value_penalizer).params
    scored = score_customers(summary, purchase_fit.params, spend_fit.params, months, value_params)
    segmented = value_segments(scored, "clv").select(*PREDICTED_COLUMNS)
    return PredictionRun(segmented, purchase_fit, spend_fit, limits)


def predicted_segment_profile(predicted: DataFrame) -> DataFrame:
    return segment_metric_profile(predicted, PREDICTED_METRICS, long_sums=("frequency",))


def frequency_calibration(summary: DataFrame, params: BgNbdParams,
                          bins: int = CALIBRATION_BINS) -> DataFrame:
    """Actual and expected customers per purchase count 0..bins−1, the last bin open-ended."""
    last = bins - 1
    probs = bgnbd.purchase_count_probabilities("age_weeks", params, last)
    open_bin = F.lit(1.0)
    for p in probs:
        open_bin = open_bin - p
    expected = probs + [open_bin]
    actual = [F.count_if(F.col("frequency") == j) for j in range(last)]
    actual.append(F.count_if(F.col("frequency") >= last))
    sums = summary.agg(*[a.alias(f"a{j}") for j, a in enumerate(actual)],
                       *[F.coalesce(F.sum(e), F.lit(0.0)).alias(f"m{j}") for j, e in enumerate(expected)])
    rows = [F.struct(F.lit(j).alias("frequency_bin"), F.col(f"a{j}").cast("long").alias("actual_customers"),
                     F.col(f"m{j}").alias("model_customers")) for j in range(bins)]
    return sums.select(F.inline(F.array(*rows)))


HOLDOUT_DAYS = 91
HOLDOUT_BINS = 8


def holdout_calibration(lines: DataFrame, holdout_days: int = HOLDOUT_DAYS,
                        penalizer: float = PURCHASE_PENALIZER, bins: int = HOLDOUT_BINS) -> DataFrame:
    """Forecast accuracy of the purchase model on a held-out period.

    The model is fitted on repeat customers' purchases before the cut-off (``holdout_days``
    before the day after the latest sale) and forecasts their purchases over the held-out days;
    the forecasts are compared with the distinct invoices each customer actually had after the
    cut-off. One row per calibration purchase count (the last bin open-ended): customers, mean
    actual and mean forecast purchases.
    """
    capped, _ = clean_lines_for_prediction(lines)
    latest = capped.agg(F.max("invoice_date")).first()[0]
    schema = "frequency_bin int, customers bigint, actual_mean double, predicted_mean double"
    if latest is None:
        return capped.sparkSession.createDataFrame([], schema)
    cutoff = dt.datetime(latest.year, latest.month, latest.day) + dt.timedelta(days=1 - holdout_days)
    before = capped.filter(F.col("invoice_date") < ntz_literal(cutoff))
    summary = materialize(lifetime_summary(before, as_of=cutoff))
    if summary.isEmpty():
        return capped.sparkSession.createDataFrame([], schema)
    fit = bgnbd.fit(summary, penalizer)
    weeks = holdout_days / 7.0
    actual = (capped.filter(F.col("invoice_date") >= ntz_literal(cutoff)).groupBy("customer_id")
              .agg(F.count_distinct("invoice").alias("actual")))
    scored = (with_purchase_series(summary, [weeks], fit.params)
              .select("customer_id", "frequency", purchases(weeks, fit.params).alias("predicted"))
              .join(actual, "customer_id", "left"))
    frequency_bin = F.least(F.col("frequency"), F.lit(bins)).cast("int").alias("frequency_bin")
    return (scored.groupBy(frequency_bin)
            .agg(F.count(F.lit(1)).alias("customers"),
                 F.avg(F.coalesce(F.col("actual"), F.lit(0)).cast("double")).alias("actual_mean"),
                 F.avg("predicted").alias("predicted_mean")))
