"""Jobs on landed files and fixed parameters, against the same steps taken outside the library."""

from __future__ import annotations

import io

import pandas as pd
import pytest

from tests.frames import duckdb_frame
from tests.test_many_models import discounted
from tests.test_predicted_jobs import average_profit
from valuelens import jobs


@pytest.fixture(scope="module")
def landed(sf001):
    return duckdb_frame("SELECT path, content FROM source_files ORDER BY path", sf001)


def test_discounted_value_at_fixed_parameters(spark, sf001):
    purchase = tuple(jobs.EXAMPLE_PURCHASE_PARAMS.as_dict().values())
    spend = jobs.EXAMPLE_SPEND_PARAMS.as_dict().values()
    summary = jobs.lifetime_summary(spark, sf001).toPandas().set_index("customer_id")
    found = jobs.discounted_clv_fixed(spark, sf001).toPandas().set_index("customer_id").clv
    assert set(found.index) == set(summary.index)
    for customer, row in summary.sample(100, random_state=2).iterrows():
        profit = average_profit(row.frequency, row.monetary, *spend)
        assert found[customer] == pytest.approx(discounted(row.frequency, row.recency_weeks, row.age_weeks, profit, purchase), rel=1e-6, abs=1e-9)


def test_channel_table_profile(spark, sf001):
    table = duckdb_frame("SELECT * FROM customer_channels", sf001)
    found = jobs.channel_table_profile(spark, sf001).toPandas().set_index("column_name")
    assert list(found.index.sort_values()) == sorted(table.columns)
    assert (found.null_count == table.isna().sum().loc[found.index]).all() and (found.row_count == len(table)).all()


def test_landed_csv_files_give_segments_and_audiences(spark, sf001, landed):
    files = [bytes(c).decode("utf-8-sig") for p, c in zip(landed.path, landed.content) if p.endswith(".csv")]
    shoppers = pd.concat([pd.read_csv(io.StringIO(f)) for f in files])
    segments = jobs.channel_csv_rfm_segments(spark, sf001).toPandas()
    id_column = segments.columns[0]
    assert segments[id_column].is_unique and set(segments[id_column]) <= set(shoppers.master_id) and len(segments) > 100
    audiences = jobs.channel_csv_audiences(spark, sf001).toPandas()
    assert len(audiences) and set(audiences.master_id) <= set(segments[id_column])


def test_landed_workbooks_give_values(spark, sf001):
    lines = jobs.ingest_invoice_workbooks(spark, sf001).toPandas()
    first_year = lines[(lines.invoice_date < "2023-01-01")]
    kept = first_year.dropna(subset=["customer_id", "description"])
    kept = kept[~kept.invoice.str.contains("C") & (kept.quantity > 0)]
    spend = (kept.quantity * kept.price).groupby(kept.customer_id).sum().round(2)
    value = jobs.workbook_historical_cltv(spark, sf001).toPandas().set_index("customer_id")
    assert len(value) == len(spend)
    assert (abs(value.total_purchase - spend.loc[value.index]) < 0.01).all()
    segments = jobs.workbook_rfm_segments(spark, sf001).toPandas().set_index("customer_id")
    assert set(segments.index) == set(spend.index[spend > 0]) and segments.segment.notna().all()
    # Forecasts are for repeat customers of the second year; small sets of files may have none.
    second = lines[(lines.invoice_date >= "2023-01-01") & ~lines.invoice.str.contains("C") & (lines.quantity > 0) & (lines.price > 0)]
    invoices = second.dropna(subset=["customer_id", "description"]).groupby("customer_id").invoice.nunique()
    assert set(jobs.workbook_predicted_cltv(spark, sf001).toPandas().customer_id) == set(invoices.index[invoices > 1])
