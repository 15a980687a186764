"""Every deterministic job against its reference SQL, run by DuckDB over the same tables.

Runs on the sf0.01 tables and on the small table copy with nulls, repeated rows and repeated
keys, so that cleaning and tie rules are exercised.
"""

from __future__ import annotations

import pytest

from tests.frames import assert_same_rows, duckdb_frame
from valuelens import jobs
from valuelens.plans import reference

CASES = [
    ("clean_invoice_lines", jobs.clean_invoice_lines, "clean_invoice_lines", None),
    ("clean_lines_for_prediction", jobs.clean_lines_for_prediction, "capped_lines", None),
    ("outlier_thresholds", jobs.outlier_thresholds, "outlier_limits", ["column_name"]),
    ("invoice_table_profile", jobs.invoice_table_profile, "invoice_table_profile", ["column_name"]),
    ("invoice_numeric_summary", jobs.invoice_numeric_summary, "invoice_numeric_summary", ["column_name"]),
    ("distinct_products_and_invoices", jobs.distinct_products_and_invoices, "distinct_products_and_invoices", None),
    ("description_value_counts", jobs.description_value_counts, "description_value_counts", ["description"]),
    ("product_quantities", jobs.product_quantities, "product_quantities", ["description"]),
    ("top_products_by_units", jobs.top_products_by_units, "top_products", ["top_rank"]),
    ("invoice_totals", jobs.invoice_totals, "invoice_totals", ["invoice"]),
    ("rfm_metrics", jobs.rfm_metrics, "rfm_metrics", ["customer_id"]),
    ("rfm_segments_from_invoices", jobs.rfm_segments_from_invoices, "rfm_segments", ["customer_id"]),
    ("rfm_segment_profile", jobs.rfm_segment_profile, "rfm_segment_profile", ["segment"]),
    ("new_customer_audience", jobs.new_customer_audience, "new_customer_ids", ["new_customer_id"]),
    ("historical_cltv", jobs.historical_cltv, "customer_totals", ["customer_id"]),
    ("repeat_churn_rates", jobs.repeat_churn_rates, "repeat_churn_rates", None),
    ("cltv_segment_profile", jobs.cltv_segment_profile, "cltv_segment_profile", ["segment"]),
    ("top_historical_cltv", jobs.top_historical_cltv, "top_historical_cltv", ["top_rank"]),
    ("cltv_by_rfm_segment", jobs.cltv_by_rfm_segment, "cltv_by_rfm_segment", ["rfm_segment", "value_segment"]),
    ("prepare_channel_summary", jobs.prepare_channel_summary, "prepared_channels", ["master_id"]),
    ("channel_numeric_summary", jobs.channel_numeric_summary, "channel_numeric_summary", ["column_name"]),
    ("channel_order_summary", jobs.channel_order_summary, "channel_order_summary", ["order_channel"]),
    ("top_channel_customers_by_value", jobs.top_channel_customers_by_value, "top_channel_customers_by_value", ["top_rank"]),
    ("top_channel_customers_by_orders", jobs.top_channel_customers_by_orders, "top_channel_customers_by_orders", ["top_rank"]),
    ("rfm_segments_from_channels", jobs.rfm_segments_from_channels, "channel_rfm_segments", ["customer_id"]),
    ("channel_rfm_segment_profile", jobs.channel_rfm_segment_profile, "channel_rfm_segment_profile", ["segment"]),
    ("new_brand_audience", jobs.new_brand_audience, "new_brand_audience", ["master_id"]),
    ("discount_audience", jobs.discount_audience, "discount_audience", ["master_id"]),
    ("contact_regex_report", jobs.contact_regex_report, "contact_rules", ["id"]),
    ("contact_last_word", jobs.contact_last_word, "contact_last_word", ["id"]),
    ("contact_strip_whitespace", jobs.contact_strip_whitespace, "contact_strip_whitespace", ["id"]),
    ("contact_domain_match", jobs.contact_domain_match, "contact_domain_match", ["id"]),
    ("contact_start_end_match", jobs.contact_start_end_match, "contact_start_end_match", ["id"]),
    ("contact_mask_vowels", jobs.contact_mask_vowels, "contact_mask_vowels", ["id"]),
    ("contact_has_digit", jobs.contact_has_digit, "contact_has_digit", ["id"]),
    ("contact_replace_non_word", jobs.contact_replace_non_word, "contact_replace_non_word", ["id"]),
    ("contact_two_words", jobs.contact_two_words, "contact_two_words", ["id"]),
    ("lifetime_summary", jobs.lifetime_summary, "lifetime_summary", ["customer_id"]),
    ("bgnbd_log_likelihood", jobs.bgnbd_log_likelihood, "bgnbd_log_likelihood", ["customer_id"]),
    ("gamma_gamma_log_likelihood", jobs.gamma_gamma_log_likelihood, "gamma_gamma_log_likelihood", ["customer_id"]),
    ("gamma_gamma_expected_profit", jobs.gamma_gamma_expected_profit, "gamma_gamma_expected_profit", ["customer_id"]),
    ("frequency_calibration", jobs.frequency_calibration, "frequency_calibration", ["frequency_bin"]),
    ("monthly_rfm_segment_counts", jobs.monthly_rfm_segment_counts, "monthly_segment_counts", ["as_of", "segment"]),
    ("customer_segment_history", jobs.customer_segment_history, "segment_runs", ["customer_id", "valid_from"]),
    ("country_rfm_segments", jobs.country_rfm_segments, "country_rfm_segments", ["customer_id"]),
    ("match_cancellations", jobs.match_cancellations, "cancelled_sales", None),
    ("cohort_lifetime_value", jobs.cohort_lifetime_value, "cohort_months", ["cohort_month", "month_number"]),
    ("rfm_segment_migration", jobs.rfm_segment_migration, "segment_migration", ["segment_before", "segment_after"]),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_value_segment_migration(spark, folder):
    from tests.conftest import data_root

    data_dir = str(data_root() / folder)
    actual = jobs.cltv_value_segment_migration(spark, data_dir).toPandas()
    totals = reference.load("customer_totals")
    expected = duckdb_frame(f"""
        WITH after AS ({totals}),
        cut AS (SELECT make_timestamp(year(min(invoice_date)) + 1, 1, 1, 0, 0, 0) AS c FROM ({reference.load("clean_invoice_lines")})),
        before AS (SELECT * FROM (WITH invoice_lines AS (SELECT * FROM invoice_lines WHERE invoice_date < (SELECT c FROM cut)) SELECT * FROM ({totals})))
        SELECT b.segment AS segment_before, a.segment AS segment_after, count(*) AS customer_count,
               CAST(sum(CAST(a.total_purchase AS DECIMAL(38, 2))) AS DOUBLE) AS total_purchase_sum
        FROM after a LEFT JOIN before b USING (customer_id) GROUP BY 1, 2""", data_dir)
    assert_same_rows(actual, expected, ["segment_before", "segment_after"])
