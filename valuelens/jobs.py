"""Runnable jobs: each takes a session and the folder holding the raw Parquet tables.

Every job reads the raw tables it needs, runs one plan from :mod:`valuelens.plans` and returns
the result as a DataFrame. Jobs whose result is a file (a CSV result, an audience list, fitted
parameters, a quarantine) write it into a fresh run folder under the output root (see
:mod:`valuelens.session`) and return a reader of what they wrote.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from valuelens.operators import cleaning
from valuelens.operators.cleaning import clean_lines, with_line_total
from valuelens.operators.quantiles import approx_percentiles
from valuelens.operators.topk import top_k
from valuelens.models import bgnbd, gamma_gamma
from valuelens.models.bgnbd import BgNbdParams
from valuelens.models.gamma_gamma import GammaGammaParams
from valuelens.plans import (
    activity, approx_rfm, audiences, backtest, bundles, channels, cltv, cohorts, contacts, history, ingest, markets, predict, profiles, returns, rfm)
from valuelens.session import materialize, new_run_dir, state_dir
from valuelens.sources import tables
from valuelens.sources.sinks import export_ids, write_csv, write_table
from valuelens.streaming import daily_merge, spend_stream

log = logging.getLogger("valuelens")


# ---------------------------------------------------------------- invoice-line profiles

def invoice_table_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Type, row count and null count (NaN counted as null) of every invoice-line column."""
    return profiles.table_profile(tables.invoice_lines(spark, base_dir))


def invoice_numeric_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count, mean, sample std, min, exact quartiles and max of the numeric invoice-line columns."""
    return profiles.numeric_summary(tables.invoice_lines(spark, base_dir))


def approx_numeric_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """The numeric summary of invoice lines with quartiles from approximate percentiles."""
    return profiles.approx_numeric_summary(tables.invoice_lines(spark, base_dir))


def distinct_products_and_invoices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct product descriptions and distinct invoice numbers of the raw lines."""
    return profiles.distinct_products_and_invoices(tables.invoice_lines(spark, base_dir))


def description_value_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw lines per product description."""
    return profiles.value_counts(tables.invoice_lines(spark, base_dir), "description", "line_count")


def product_quantities(spark: SparkSession, base_dir: str) -> DataFrame:
    """Units per product description over the uncleaned lines."""
    return profiles.product_quantities(tables.invoice_lines(spark, base_dir))


def top_products_by_units(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five best-selling descriptions by units."""
    return profiles.top_products(tables.invoice_lines(spark, base_dir), 5)


def invoice_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines and exact value per invoice over its positive-quantity lines."""
    return profiles.invoice_totals(tables.invoice_lines(spark, base_dir))


def approx_distinct_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate distinct customers, invoices and stock codes per country and month."""
    return profiles.approx_distinct_counts(tables.invoice_lines(spark, base_dir))


# ---------------------------------------------------------------- cleaning

def clean_invoice_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Invoice lines after the standard cleaning, with the exact line total."""
    return with_line_total(clean_lines(tables.invoice_lines(spark, base_dir)))


def clean_lines_for_prediction(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines kept for the models, with quantity and price capped at their upper limits."""
    capped, _ = cleaning.clean_lines_for_prediction(tables.invoice_lines(spark, base_dir))
    return capped


def _prediction_kept(lines: DataFrame) -> DataFrame:
    return cleaning.keep_positive(cleaning.drop_cancelled(cleaning.drop_incomplete(lines)),
                                  "quantity", "price")


def outlier_thresholds(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact 1st/99th percentiles and outlier limits of quantity and price."""
    kept = _prediction_kept(tables.invoice_lines(spark, base_dir))
    limits = cleaning.outlier_limits_many(kept, ["quantity", "price"])
    rows = [(c, lim["q01"], lim["q99"], lim["low_limit"], lim["up_limit"]) for c, lim in limits.items()]
    return spark.createDataFrame(rows, "column_name string, q01 double, q99 double, "
                                       "low_limit double, up_limit double")


def approx_outlier_thresholds(spark: SparkSession, base_dir: str) -> DataFrame:
    """Outlier limits of quantity and price from approximate percentiles."""
    kept = _prediction_kept(tables.invoice_lines(spark, base_dir))
    q = approx_percentiles(kept, ["quantity", "price"], [0.01, 0.99])
    rows = []
    for c in ("quantity", "price"):
        lo, hi = q[c]
        factor = cleaning.OUTLIER_FACTOR
        low = None if lo is None else lo - factor * (hi - lo)
        up = None if lo is None else hi + factor * (hi - lo)
        rows.append((c, lo, hi, low, up))
    return spark.createDataFrame(rows, "column_name string, q01 double, q99 double, "
                                       "low_limit double, up_limit double")


# ---------------------------------------------------------------- RFM from invoice lines

def rfm_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Recency, frequency and spend per customer, two days after the latest sale."""
    return rfm.rfm_metrics(tables.invoice_lines(spark, base_dir)).select(
        "customer_id", "last_invoice_date", "recency", "frequency", "monetary", "as_of")


def rfm_segments_from_invoices(spark: SparkSession, base_dir: str) -> DataFrame:
    """RFM segments per customer, written as a CSV result."""
    result = rfm.rfm_segments(tables.invoice_lines(spark, base_dir))
    return write_csv(result, new_run_dir(spark, "rfm_segments_from_invoices"))


def rfm_segment_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers and mean recency, frequency and spend per RFM segment."""
    return rfm.segment_profile(rfm.rfm_segments(tables.invoice_lines(spark, base_dir)))


def new_customer_audience(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ids of customers in the new_customers segment, written as a one-column CSV."""
    ids = audiences.new_customer_ids(rfm.rfm_segments(tables.invoice_lines(spark, base_dir)))
    written, _ = export_ids(ids, "new_customer_id", new_run_dir(spark, "new_customer_audience"),
                            "new_customers")
    return written


# ---------------------------------------------------------------- historical CLTV

def historical_cltv(spark: SparkSession, base_dir: str) -> DataFrame:
    """Historical CLTV and quartile per customer, written as a CSV result."""
    result = cltv.historical_cltv(tables.invoice_lines(spark, base_dir))
    return write_csv(result, new_run_dir(spark, "historical_cltv"))


def repeat_churn_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers, repeat customers, repeat rate and churn rate."""
    return cltv.repeat_churn_rates(cltv.customer_totals(clean_lines(tables.invoice_lines(spark, base_dir))))


def cltv_segment_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count, mean and sum of each historical value metric per value segment."""
    return cltv.cltv_segment_profile(cltv.historical_cltv(tables.invoice_lines(spark, base_dir)))


def top_historical_cltv(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five customers with the highest historical value score."""
    scored = cltv.historical_cltv(tables.invoice_lines(spark, base_dir))
    ranked = top_k(scored.filter(F.col("cltv").isNotNull()),
                   [F.col("cltv").desc(), F.col("customer_id").asc()], 5)
    return ranked.select("top_rank", "customer_id", "cltv", "total_purchase", "total_transaction",
                         "segment")


def cltv_by_rfm_segment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers, spend and mean value score per (RFM segment, value segment)."""
    lines = tables.invoice_lines(spark, base_dir)
    return cltv.cltv_by_rfm_segment(rfm.rfm_segments(lines), cltv.historical_cltv(lines))


# ---------------------------------------------------------------- shopper channels

def _prepared_channels(spark: SparkSession, base_dir: str) -> DataFrame:
    prepared, _ = channels.prepare_channel_summary(tables.customer_channels(spark, base_dir))
    return prepared


def prepare_channel_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Prepared shopper rows; rows with invalid dates are written to a quarantine table."""
    prepared, quarantine = channels.prepare_channel_summary(tables.customer_channels(spark, base_dir))
    run = new_run_dir(spark, "prepare_channel_summary")
    stored = write_table(quarantine, f"{run}/quarantine")
    log.info("quarantined %d date values to %s/quarantine", stored.count(), run)
    return prepared


def channel_table_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Type, row count and null count of every shopper-table column."""
    return profiles.table_profile(tables.customer_channels(spark, base_dir))


def channel_numeric_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Numeric summary of the shopper order counts and spend."""
    return profiles.numeric_summary(tables.customer_channels(spark, base_dir))


def channel_order_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shoppers, orders and spend per sign-up channel."""
    return channels.channel_order_summary(_prepared_channels(spark, base_dir))


def top_channel_customers_by_value(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten shoppers with the highest combined spend."""
    return channels.top_channel_customers(_prepared_channels(spark, base_dir), "customer_value_total")


def top_channel_customers_by_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten shoppers with the most combined orders."""
    return channels.top_channel_customers(_prepared_channels(spark, base_dir), "order_num_total")


def rfm_segments_from_channels(spark: SparkSession, base_dir: str) -> DataFrame:
    """RFM scores and segment per shopper from the channel totals."""
    return channels.rfm_from_channels(_prepared_channels(spark, base_dir))


def channel_rfm_segment_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shoppers and mean metrics per RFM segment from the channel totals."""
    return channels.channel_rfm_segment_profile(
        channels.rfm_from_channels(_prepared_channels(spark, base_dir)))


def _channel_audience(spark: SparkSession, base_dir: str, name: str, build) -> DataFrame:
    prepared = _prepared_channels(spark, base_dir)
    ids = build(prepared, channels.rfm_from_channels(prepared))
    written, _ = export_ids(ids, "master_id", new_run_dir(spark, name), name)
    return written


def new_brand_audience(spark: SparkSession, base_dir: str) -> DataFrame:
    """Champion and loyal shoppers interested in women's items, written as an id list."""
    return _channel_audience(spark, base_dir, "new_brand_audience", audiences.new_brand_audience)


def discount_audience(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lapsed, hibernating and new shoppers interested in men's or children's items, as an id list."""
    return _channel_audience(spark, base_dir, "discount_audience", audiences.discount_audience)


# ---------------------------------------------------------------- contacts

def _contacts_job(rule):
    def job(spark: SparkSession, base_dir: str) -> DataFrame:
        return rule(tables.contacts(spark, base_dir))
    job.__doc__ = rule.__doc__
    return job


contact_last_word = _contacts_job(contacts.contact_last_word)
contact_strip_whitespace = _contacts_job(contacts.contact_strip_whitespace)
contact_domain_match = _contacts_job(contacts.contact_domain_match)
contact_start_end_match = _contacts_job(contacts.contact_start_end_match)
contact_mask_vowels = _contacts_job(contacts.contact_mask_vowels)
contact_has_digit = _contacts_job(contacts.contact_has_digit)
contact_replace_non_word = _contacts_job(contacts.contact_replace_non_word)
contact_two_words = _contacts_job(contacts.contact_two_words)
contact_regex_report = _contacts_job(contacts.contact_regex_report)


def match_cancellations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each cancelled line with the sale it takes back."""
    return returns.match_cancellations(tables.invoice_lines(spark, base_dir))


def cohort_lifetime_value(spark: SparkSession, base_dir: str) -> DataFrame:
    """Retention, spend and value per customer of each first-purchase month by month of life."""
    return cohorts.cohort_lifetime_value(tables.invoice_lines(spark, base_dir))


# ---------------------------------------------------------------- purchase and spend models

# Example parameter sets for the fixed-parameter scoring reports, which let a team compare
# scores across runs and check fits at scale without refitting.
EXAMPLE_PURCHASE_PARAMS = BgNbdParams(r=0.243, alpha=4.414, a=0.793, b=2.426)
EXAMPLE_SPEND_PARAMS = GammaGammaParams(p=6.0, q=4.0, v=15.0)


def _summary(spark: SparkSession, base_dir: str) -> DataFrame:
    summary, _ = predict.prepared_summary(tables.invoice_lines(spark, base_dir))
    return summary


def lifetime_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per repeat customer: purchase span and age in weeks, invoices and average spend."""
    return _summary(spark, base_dir)


def _persist_params(spark: SparkSession, job: str, row: dict) -> DataFrame:
    return write_table(_params_frame(spark, row), f"{new_run_dir(spark, job)}/params")


def _purchase_row(fit) -> dict:
    if fit is None:
        return {"r": None, "alpha": None, "a": None, "b": None, "objective": None, "customers": 0}
    return {**fit.params.as_dict(), "objective": fit.objective, "customers": fit.customers}


def _spend_row(fit) -> dict:
    if fit is None:
        return {"p": None, "q": None, "v": None, "objective": None, "customers": 0}
    return {**fit.params.as_dict(), "objective": fit.objective, "customers": fit.customers}


def _params_frame(spark: SparkSession, row: dict) -> DataFrame:
    schema = ", ".join(f"{k} {'bigint' if k == 'customers' else 'double'}" for k in row)
    return spark.createDataFrame([tuple(row.values())], schema)


def fit_bgnbd(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fit the purchase model and persist its parameters for scoring jobs."""
    fit = bgnbd.fit(_summary(spark, base_dir), predict.PURCHASE_PENALIZER)
    return _persist_params(spark, "fit_bgnbd", _purchase_row(fit)).select(
        "r", "alpha", "a", "b", "objective", F.col("customers").cast("long"))


def fit_gamma_gamma(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fit the spend model and persist its parameters for scoring jobs."""
    fit = gamma_gamma.fit(_summary(spark, base_dir), predict.SPEND_PENALIZER)
    return _persist_params(spark, "fit_gamma_gamma", _spend_row(fit)).select(
        "p", "q", "v", "objective", F.col("customers").cast("long"))


def bgnbd_log_likelihood(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-customer purchase-model log-likelihood at the example parameters."""
    s = _summary(spark, base_dir)
    return s.select("customer_id", bgnbd.log_likelihood(
        "frequency", "recency_weeks", "age_weeks", EXAMPLE_PURCHASE_PARAMS).alias("log_likelihood"))


def gamma_gamma_log_likelihood(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-customer spend-model log-likelihood at the example parameters."""
    s = _summary(spark, base_dir)
    return s.select("customer_id", gamma_gamma.log_likelihood(
        "frequency", "monetary", EXAMPLE_SPEND_PARAMS).alias("log_likelihood"))


def bgnbd_expected_purchases(spark: SparkSession, base_dir: str) -> DataFrame:
    """Expected purchases in 1, 4 and 12 weeks at the example parameters."""
    s = predict.with_purchase_series(_summary(spark, base_dir), list(predict.FORECAST_WEEKS.values()),
                                     EXAMPLE_PURCHASE_PARAMS)
    return s.select("customer_id", *[predict.purchases(w, EXAMPLE_PURCHASE_PARAMS).alias(name)
                                     for name, w in predict.FORECAST_WEEKS.items()])


def total_expected_purchases(spark: SparkSession, base_dir: str, weeks: int = 12) -> DataFrame:
    """Expected purchases of all repeat customers in the next weeks at the example parameters."""
    s = predict.with_purchase_series(_summary(spark, base_dir), [float(weeks)], EXAMPLE_PURCHASE_PARAMS)
    return s.agg(F.lit(weeks).alias("weeks"), F.count(F.lit(1)).alias("customers"),
                 F.coalesce(F.sum(predict.purchases(float(weeks), EXAMPLE_PURCHASE_PARAMS)),
                            F.lit(0.0)).alias("expected_purchases"))


def frequency_calibration(spark: SparkSession, base_dir: str) -> DataFrame:
    """Actual against model-expected customers per purchase count at the example parameters."""
    return predict.frequency_calibration(_summary(spark, base_dir), EXAMPLE_PURCHASE_PARAMS)


def gamma_gamma_expected_profit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Expected spend per purchase at the example spend parameters."""
    s = _summary(spark, base_dir)
    return s.select("customer_id", gamma_gamma.expected_average_profit(
        "frequency", "monetary", EXAMPLE_SPEND_PARAMS).alias("expected_average_profit"))


def discounted_clv_fixed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Three-month discounted value at the example purchase and spend parameters."""
    s = predict.with_purchase_series(_summary(spark, base_dir), predict.clv_horizons(), EXAMPLE_PURCHASE_PARAMS)
    return s.select("customer_id", predict.discounted_clv(
        EXAMPLE_PURCHASE_PARAMS, EXAMPLE_SPEND_PARAMS).alias("clv"))


def _predicted(spark: SparkSession, base_dir: str) -> DataFrame:
    return predict.predicted_cltv(tables.invoice_lines(spark, base_dir)).scored


def _write_fits(spark: SparkSession, folder: str, run) -> None:
    """Persist both fitted parameter sets next to a prediction result."""
    for name, row in (("purchase_params", _purchase_row(run.purchase_fit)),
                      ("spend_params", _spend_row(run.spend_fit))):
        write_table(_params_frame(spark, row), f"{folder}/{name}")


def predicted_cltv(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fit both models, persist their parameters and write the forecasts as a CSV result."""
    run = predict.predicted_cltv(tables.invoice_lines(spark, base_dir))
    folder = new_run_dir(spark, "predicted_cltv")
    _write_fits(spark, folder, run)
    return write_csv(run.scored, f"{folder}/result")


def predicted_clv_segment_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count, mean and sum of each predicted metric per predicted value segment."""
    return predict.predicted_segment_profile(_predicted(spark, base_dir))


def _top_predicted(spark: SparkSession, base_dir: str, metric: str, columns: list[str], k: int = 10):
    scored = _predicted(spark, base_dir)
    ranked = top_k(scored.filter(F.col(metric).isNotNull()),
                   [F.col(metric).desc(), F.col("customer_id").asc()], k)
    return ranked.select("top_rank", "customer_id", *columns)


def top_predicted_clv(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten customers with the highest predicted 3-month value."""
    return _top_predicted(spark, base_dir, "clv", ["clv", "expected_purc_3_month", "expected_average_profit"])


def top_expected_purchases_week(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten customers expected to buy most in the next week."""
    return _top_predicted(spark, base_dir, "expected_purc_1_week",
                          ["expected_purc_1_week", "frequency", "recency_weeks", "age_weeks"])


def top_expected_purchases_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten customers expected to buy most in the next four weeks."""
    return _top_predicted(spark, base_dir, "expected_purc_1_month",
                          ["expected_purc_1_month", "frequency", "recency_weeks", "age_weeks"])


def top_expected_average_profit(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten customers with the highest expected spend per purchase."""
    return _top_predicted(spark, base_dir, "expected_average_profit",
                          ["expected_average_profit", "frequency", "monetary"])


def holdout_calibration(spark: SparkSession, base_dir: str) -> DataFrame:
    """Purchase-model forecasts against actual purchases in the last 13 weeks, per purchase count."""
    return predict.holdout_calibration(tables.invoice_lines(spark, base_dir))


def predicted_cltv_by_country(spark: SparkSession, base_dir: str) -> DataFrame:
    """Forecasts with each country's own models; persists their parameters and writes a CSV result."""
    run = markets.predicted_cltv_by_country(tables.invoice_lines(spark, base_dir))
    folder = new_run_dir(spark, "predicted_cltv_by_country")
    write_table(run.purchase_params, f"{folder}/purchase_params")
    write_table(run.spend_params, f"{folder}/spend_params")
    return write_csv(run.scored, f"{folder}/result")


def customer_activity_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Chance to be active, forecasts and value of every customer; persists both parameter sets."""
    run = activity.customer_activity_forecast(tables.invoice_lines(spark, base_dir))
    _write_fits(spark, new_run_dir(spark, "customer_activity_forecast"), run)
    return run.scored


def forecast_settings_backtest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accuracy of five prediction settings at four past dates."""
    return backtest.forecast_settings_backtest(tables.invoice_lines(spark, base_dir))


def historical_vs_predicted_value(spark: SparkSession, base_dir: str) -> DataFrame:
    """Historical value and segment with the predicted value and segment attached."""
    lines = tables.invoice_lines(spark, base_dir)
    history = cltv.historical_cltv(lines).select(
        "customer_id", "total_purchase", "cltv", F.col("segment").alias("value_segment"))
    predicted = predict.predicted_cltv(lines).scored.select(
        "customer_id", "clv", F.col("segment").alias("clv_segment"))
    return history.join(predicted, on="customer_id", how="left")


# ---------------------------------------------------------------- landed files

def _ingest_workbooks(spark: SparkSession, base_dir: str, job: str, sheets) -> tuple[DataFrame, str]:
    """Decode workbooks once into a table, report missing sheets, return the stored lines."""
    folder = new_run_dir(spark, job)
    decoded = write_table(ingest.decode_workbooks(tables.source_files(spark, base_dir), sheets),
                          f"{folder}/decoded")
    missing = write_table(ingest.missing_sheets(decoded), f"{folder}/missing_sheets")
    for row in missing.collect():
        log.warning("workbook %s has no sheet %r", row["path"], row["sheet"])
    return ingest.workbook_lines(decoded), folder


def ingest_invoice_workbooks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load every landed workbook's sheets into one typed table and report missing sheets."""
    lines, _ = _ingest_workbooks(spark, base_dir, "ingest_invoice_workbooks", ingest.WORKBOOK_SHEETS)
    return lines


def workbook_rfm_segments(spark: SparkSession, base_dir: str) -> DataFrame:
    """RFM segments from the first-year sheets of all landed workbooks, written as CSV."""
    lines, folder = _ingest_workbooks(spark, base_dir, "workbook_rfm_segments", [ingest.FIRST_YEAR_SHEET])
    result = rfm.rfm_segments(ingest.as_invoice_lines(lines, ingest.FIRST_YEAR_SHEET))
    return write_csv(result, f"{folder}/result")


def workbook_historical_cltv(spark: SparkSession, base_dir: str) -> DataFrame:
    """Historical value from the first-year sheets of all landed workbooks, written as CSV."""
    lines, folder = _ingest_workbooks(spark, base_dir, "workbook_historical_cltv", [ingest.FIRST_YEAR_SHEET])
    result = cltv.historical_cltv(ingest.as_invoice_lines(lines, ingest.FIRST_YEAR_SHEET))
    return write_csv(result, f"{folder}/result")


def workbook_predicted_cltv(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted value from the second-year sheets of all landed workbooks, written as CSV."""
    lines, folder = _ingest_workbooks(spark, base_dir, "workbook_predicted_cltv", [ingest.SECOND_YEAR_SHEET])
    run = predict.predicted_cltv(ingest.as_invoice_lines(lines, ingest.SECOND_YEAR_SHEET))
    _write_fits(spark, folder, run)
    return write_csv(run.scored, f"{folder}/result")


def _ingest_csv(spark: SparkSession, base_dir: str, job: str) -> tuple[DataFrame, str]:
    folder = new_run_dir(spark, job)
    rows, rejects = ingest.decode_channel_csv(tables.source_files(spark, base_dir))
    stored = write_table(rows, f"{folder}/rows")
    rejected = write_table(rejects, f"{folder}/rejected_lines")
    log.info("%d malformed CSV lines quarantined in %s/rejected_lines", rejected.count(), folder)
    return stored, folder


def ingest_channel_csv(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load landed shopper CSV exports into one typed table; malformed lines are quarantined."""
    rows, _ = _ingest_csv(spark, base_dir, "ingest_channel_csv")
    return rows.select(*ingest.CHANNEL_CSV_COLUMNS)


def _csv_prepared(spark: SparkSession, base_dir: str, job: str) -> tuple[DataFrame, str]:
    rows, folder = _ingest_csv(spark, base_dir, job)
    prepared, quarantine = channels.prepare_channel_summary(ingest.as_customer_channels(rows))
    write_table(quarantine, f"{folder}/date_quarantine")
    return prepared, folder


def channel_csv_rfm_segments(spark: SparkSession, base_dir: str) -> DataFrame:
    """RFM segments per shopper from all landed CSV exports, written as CSV."""
    prepared, folder = _csv_prepared(spark, base_dir, "channel_csv_rfm_segments")
    return write_csv(channels.rfm_from_channels(prepared), f"{folder}/result")


def channel_csv_audiences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Build both campaign audiences from the CSV exports; each is written as its own id list."""
    prepared, folder = _csv_prepared(spark, base_dir, "channel_csv_audiences")
    scored = materialize(channels.rfm_from_channels(prepared))
    parts = []
    for name, build in (("new_brand", audiences.new_brand_audience), ("discount", audiences.discount_audience)):
        written, _ = export_ids(build(prepared, scored), "master_id", f"{folder}/{name}", name)
        parts.append(written.select(F.lit(name).alias("audience"), "master_id"))
    return parts[0].unionByName(parts[1])


# ---------------------------------------------------------------- RFM over time and markets

#: Start of the second year of sales, and the first and last month start of the segment history.
MIGRATION_CUTOFF = dt.datetime(2023, 1, 1)
SNAPSHOT_MONTHS = dt.datetime(2022, 2, 1), dt.datetime(2024, 1, 1)
# A micro-batch of the streams takes about this many bytes of the files that wait.
STREAM_BATCH_SIZE = 256 * 1024 * 1024


def rfm_segment_migration(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers and spend per (segment a year in, segment now) pair."""
    return history.segment_migration(tables.invoice_lines(spark, base_dir), MIGRATION_CUTOFF)


def cltv_value_segment_migration(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers and spend per (value quartile a year in, value quartile now) pair."""
    return history.value_segment_migration(tables.invoice_lines(spark, base_dir))


def monthly_rfm_segment_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Segment sizes and spend at every month start, each month ranked on its own history."""
    return history.monthly_segment_counts(tables.invoice_lines(spark, base_dir), *SNAPSHOT_MONTHS)


def customer_segment_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every customer's path through the segments, written as a table with validity dates."""
    path = history.segment_history(tables.invoice_lines(spark, base_dir), *SNAPSHOT_MONTHS)
    return write_table(path, f"{new_run_dir(spark, 'customer_segment_history')}/segments")


def country_rfm_segments(spark: SparkSession, base_dir: str) -> DataFrame:
    """RFM scores and segments with customers ranked within their country."""
    return history.country_rfm_segments(tables.invoice_lines(spark, base_dir))


def approx_rfm_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """RFM scores from approximate quantile edges, without a sort of the customer table."""
    return approx_rfm.approx_rfm_scores(tables.invoice_lines(spark, base_dir))


def product_bundles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sets of products that at least one in a hundred invoices holds together, for bundle offers."""
    return bundles.product_bundles(tables.invoice_lines(spark, base_dir))


# ---------------------------------------------------------------- incremental tables

def rfm_metrics_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merge the invoice lines day by day (by arrival) into a persistent metrics table.

    The table is kept for each source folder; a run merges only days that are not in it yet.
    """
    state = daily_merge.merge_daily(spark, tables.invoice_lines(spark, base_dir),
                                    state_dir(spark, "rfm_metrics_upsert", base_dir))
    return daily_merge.rfm_metrics_table(state)


def _stream_invoice_lines(spark: SparkSession, base_dir: str, job: str, with_segments: bool):
    root = state_dir(spark, job, base_dir)
    segments = f"{root}/segments" if with_segments else None
    # A stream reads a pattern of files or folders; this one matches the table itself.
    source = tables.table_path(base_dir, "invoice_line[s]")
    return spend_stream.run_stream(spark, source, f"{root}/state", f"{root}/checkpoint", segments_root=segments,
                                   bytes_per_batch=STREAM_BATCH_SIZE), segments


def streaming_customer_spend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running purchase totals per customer from a stream over the invoice-line files.

    State and progress are kept for each source folder, so a later run reads only new files.
    """
    state, _ = _stream_invoice_lines(spark, base_dir, "streaming_customer_spend", False)
    return spend_stream.spend_totals(state)


def streaming_segment_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """RFM segment sizes after the latest micro-batch of a stream over the invoice-line files."""
    _, segments = _stream_invoice_lines(spark, base_dir, "streaming_segment_counts", True)
    return spend_stream.SegmentCounts(spark, segments).latest()
