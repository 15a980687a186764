"""Which settings of the prediction would have forecast best?

At several past dates the models are fitted on the sales before the date, and their forecasts are held
against the sales of the following quarter. The dates share their passes: lines are summed once per
customer and invoice with one set of sums for each date, and all fits of all dates run together.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from valuelens.functions.dates import days_to_weeks, elapsed_days, ntz_literal
from valuelens.models import bgnbd, gamma_gamma
from valuelens.models.bgnbd import BgNbdParams
from valuelens.models.gamma_gamma import GammaGammaParams
from valuelens.models.lifetime import analysis_date
from valuelens.operators.cleaning import cap_lower, cap_upper, drop_cancelled, drop_incomplete, keep_positive, outlier_limits_many
from valuelens.plans.predict import PURCHASE_PENALIZER, SPEND_PENALIZER, purchases, with_purchase_series
from valuelens.session import materialize

QUARTER_WEEKS = 13
DATES = 4
VALUE_PENALIZER = 0.01

# Purchase models by what they count, and spend models by what they are given.
PURCHASE_MODELS = {"invoices": PURCHASE_PENALIZER, "repeats": PURCHASE_PENALIZER, "refit": VALUE_PENALIZER}
SPEND_MODELS = {"average": "total", "sum": "total", "raised": "raised_total"}

# Each setting: purchase model of the purchases, purchase model of the spend, and spend model.
SETTINGS = {
    "default": ("invoices", "invoices", "average"),
    "repeat_frequency": ("repeats", "repeats", "average"),
    "total_spend": ("invoices", "invoices", "sum"),
    "value_refit": ("invoices", "refit", "average"),
    "lower_cap": ("invoices", "invoices", "raised"),
}
SCHEMA = ("as_of timestamp_ntz, setting string, customers long, expected_purchases double, actual_purchases long, purchase_error double, "
          "expected_spend double, actual_spend double, spend_error double")


def _period(as_of: dt.datetime) -> tuple[Column, Column]:
    """Whether a line belongs to the history before a date, and to the quarter from it."""
    date = F.col("invoice_date")
    end = as_of + dt.timedelta(weeks=QUARTER_WEEKS)
    return date < ntz_literal(as_of), (date >= ntz_literal(as_of)) & (date < ntz_literal(end))


def customers_at(kept: DataFrame, dates: list[dt.datetime]) -> DataFrame:
    """Each customer's history before each date and its purchases in the quarter after it."""
    masked = kept.select(*[F.when(_period(d)[0], F.col(c)).alias(f"{c}_{i}") for i, d in enumerate(dates) for c in ("quantity", "price")])
    limits = outlier_limits_many(masked, masked.columns)
    sums = [F.min("invoice_date").alias("first")]
    per_customer = [F.min("first").alias("first")]
    for i, date in enumerate(dates):
        before, after = _period(date)
        raised, value = F.lit(1.0), F.lit(1.0)
        for c in ("quantity", "price"):
            limit = limits[f"{c}_{i}"]
            value = value * cap_upper(c, limit["up_limit"])
            raised = raised * cap_lower(cap_upper(c, limit["up_limit"]), limit["low_limit"])
        sums += [F.max(F.when(before, F.col("invoice_date"))).alias(f"last_{i}"), F.max(after).alias(f"bought_{i}")]
        per_customer += [F.max(f"last_{i}").alias(f"last_{i}"), F.count(f"last_{i}").alias(f"invoices_{i}"),
                         F.count_if(f"bought_{i}").alias(f"actual_{i}")]
        for name, when, amount in (("total", before, value), ("raised_total", before, raised), ("spent", after, value), ("raised_spent", after, raised)):
            sums.append(F.sum(F.when(when, amount).otherwise(0.0)).alias(f"{name}_{i}"))
            per_customer.append(F.sum(f"{name}_{i}").alias(f"{name}_{i}"))
    wide = kept.groupBy("customer_id", "invoice").agg(*sums).groupBy("customer_id").agg(*per_customer)
    names = ("invoices", "actual", "total", "raised_total", "spent", "raised_spent")
    each = F.array(*[F.struct(ntz_literal(d).alias("as_of"), F.lit(i).alias("date"), F.col(f"last_{i}").alias("last"),
                              *[F.col(f"{n}_{i}").alias(n) for n in names]) for i, d in enumerate(dates)])
    return (wide.select("customer_id", "first", F.inline(each)).filter("invoices > 0")
            .select("customer_id", "as_of", "date", *names, days_to_weeks(elapsed_days("first", "last")).alias("recency_weeks"),
                    days_to_weeks(elapsed_days("first", "as_of")).alias("age_weeks")))


def _fits(customers: DataFrame) -> tuple[dict, dict]:
    """Purchase and spend fits by kind and date, as ``"invoices 0"``."""
    repeat, key = F.col("invoices") > 1, F.concat_ws(" ", "kind", F.col("date").cast("string"))
    counts = F.array(*[F.struct(F.lit(kind).alias("kind"), (F.col("invoices") - int(kind == "repeats")).alias("frequency"),
                                (repeat | F.lit(kind == "repeats")).alias("used")) for kind in PURCHASE_MODELS])
    amounts = F.array(*[F.struct(F.lit(kind).alias("kind"), _monetary(kind).alias("monetary")) for kind in SPEND_MODELS])
    bought = customers.select("date", "recency_weeks", "age_weeks", F.inline(counts)).filter("used").withColumn("fit", key)
    spent = customers.filter(repeat).select("date", F.col("invoices").alias("frequency"), F.inline(amounts)).withColumn("fit", key)
    penalizers = {f"{kind} {i}": p for kind, p in PURCHASE_MODELS.items() for i in range(DATES)}
    with ThreadPoolExecutor(max_workers=2) as pool:
        purchase_job = pool.submit(bgnbd.fit_many, bought, "fit", penalizers)
        spend_job = pool.submit(gamma_gamma.fit_many, spent, "fit", SPEND_PENALIZER)
        return purchase_job.result(), spend_job.result()


def _monetary(kind: str) -> Column:
    total = F.col(SPEND_MODELS[kind])
    return total if kind == "sum" else total / F.col("invoices")


def forecast_settings_backtest(lines: DataFrame) -> DataFrame:
    """Expected and actual purchases and spend of repeat customers, per past date and setting.

    Errors are mean absolute differences per customer. Dates without repeat customers have no rows.
    """
    kept = keep_positive(drop_cancelled(drop_incomplete(lines)), "quantity", "price").select(
        "customer_id", "invoice", "invoice_date", "quantity", "price")
    end = analysis_date(kept, 1)
    if end is None:
        return lines.sparkSession.createDataFrame([], SCHEMA)
    dates = [end - dt.timedelta(weeks=QUARTER_WEEKS * (i + 1)) for i in range(DATES)]
    customers = materialize(customers_at(kept, dates))
    purchase, spend = _fits(customers)
    rows = customers.filter(F.col("invoices") > 1)

    def parameters(fits: dict, kind: str, names: tuple[str, ...]) -> DataFrame:
        found = [(i, *fits[f"{kind} {i}"].params.as_dict().values()) for i in range(DATES) if f"{kind} {i}" in fits]
        return F.broadcast(lines.sparkSession.createDataFrame(found, "date int, " + ", ".join(f"{n} double" for n in names)))

    for kind in PURCHASE_MODELS:
        names = ("r", "alpha", "a", "b")
        params = BgNbdParams(*map(F.col, names))
        rows = rows.join(parameters(purchase, kind, names), "date").withColumn("frequency", F.col("invoices") - int(kind == "repeats"))
        carried = [c for c in rows.columns if c not in names and c != "frequency"]
        rows = with_purchase_series(rows, [float(QUARTER_WEEKS)], params, names).select(
            *carried, purchases(float(QUARTER_WEEKS), params).alias(f"purchases_{kind}"))
    for kind in SPEND_MODELS:
        names = ("p", "q", "v")
        rows = rows.join(parameters(spend, kind, names), "date").withColumn(
            f"profit_{kind}", gamma_gamma.expected_average_profit("invoices", _monetary(kind), GammaGammaParams(*map(F.col, names)))).drop(*names)
    settings = F.array(*[F.struct(
        F.lit(name).alias("setting"), F.col(f"purchases_{count}").alias("expected"),
        (F.col(f"purchases_{value}") * F.col(f"profit_{amount}")).alias("expected_spent"),
        F.col("raised_spent" if amount == "raised" else "spent").alias("actual_spent")) for name, (count, value, amount) in SETTINGS.items()])
    return (rows.select("as_of", "actual", F.inline(settings)).groupBy("as_of", "setting")
            .agg(F.count(F.lit(1)).alias("customers"), F.sum("expected").alias("expected_purchases"), F.sum("actual").alias("actual_purchases"),
                 F.avg(F.abs(F.col("expected") - F.col("actual"))).alias("purchase_error"), F.sum("expected_spent").alias("expected_spend"),
                 F.sum("actual_spent").alias("actual_spend"), F.avg(F.abs(F.col("expected_spent") - F.col("actual_spent"))).alias("spend_error")))
