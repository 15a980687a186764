"""Recency, frequency and monetary (RFM) metrics, quintile scores and named segments.

Metrics come either from invoice lines (one aggregate per customer) or from pre-aggregated
shopper channel totals. Scores are exact right-closed quintiles: recency and monetary use SQL
RANK() so ties share a score, frequency uses ROW_NUMBER() with a customer-id tie-break.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from valuelens.functions.dates import elapsed_days, ntz_literal
from valuelens.functions.money import money
from valuelens.operators.cleaning import AMOUNT, clean_lines
from valuelens.operators.selection import with_quantile_buckets
from valuelens.operators.segments import score_codes, segment_of
from valuelens.session import materialize

# Days added to the latest sale to get the analysis date of invoice-based RFM.
INVOICE_AS_OF_OFFSET_DAYS = 2
SCORE_BINS = 5

RFM_COLUMNS = ["customer_id", "recency", "frequency", "monetary", "recency_score",
               "frequency_score", "monetary_score", "rf_score", "rfm_score", "segment"]


def latest_value(df: DataFrame, column: str):
    """The largest value of a column (one small aggregate)."""
    return df.agg(F.max(column)).first()[0]


def customer_metrics(kept: DataFrame, as_of: dt.datetime | None = None,
                     offset_days: int = INVOICE_AS_OF_OFFSET_DAYS,
                     extra: dict | None = None) -> DataFrame:
    """Per customer: last invoice date, recency in days, distinct invoices and exact spend.

    ``kept`` are cleaned lines carrying the exact amount column. Without ``as_of``, the analysis
    date is the latest kept invoice date plus ``offset_days``, time of day kept; it is taken from
    the checkpointed per-customer table, so the lines are scanned once. Customers with spend not
    above 0 are dropped. ``extra`` maps output names to further per-customer aggregates computed
    in the same pass.
    """
    per_customer = (kept.groupBy("customer_id")
                    .agg(F.max("invoice_date").alias("last_invoice_date"),
                         F.count_distinct("invoice").alias("frequency"),
                         F.sum(AMOUNT).alias("_vl_spend"),
                         *[agg.alias(name) for name, agg in (extra or {}).items()]))
    if as_of is None:
        per_customer = materialize(per_customer)
        latest = latest_value(per_customer, "last_invoice_date")
        as_of = None if latest is None else latest + dt.timedelta(days=offset_days)
    as_of_col = ntz_literal(as_of) if as_of is not None else F.lit(None).cast("timestamp_ntz")
    return per_customer.filter(F.col("_vl_spend") > 0).select(
        "customer_id", *(extra or {}).keys(), "last_invoice_date",
        elapsed_days("last_invoice_date", as_of_col).alias("recency"),
        F.col("frequency").cast("long").alias("frequency"),
        money(F.col("_vl_spend")).alias("monetary"),
        as_of_col.alias("as_of"))


def rfm_metrics(lines: DataFrame, as_of: dt.datetime | None = None) -> DataFrame:
    """RFM metrics from raw invoice lines after the standard cleaning."""
    return customer_metrics(clean_lines(lines), as_of)


def score_rfm(metrics: DataFrame, id_col: str = "customer_id", groups: list[str] | tuple = ()) -> DataFrame:
    """Add quintile scores, score codes and segment to per-customer metrics.

    ``metrics`` needs ``recency``, ``frequency`` and ``monetary`` and must be unique on
    ``groups + [id_col]``. With ``groups``, customers are scored only against their own group.
    The input is checkpointed first, since finding the cut points reads it several times.
    """
    names = {"recency": "recency_score", "frequency": "frequency_score", "monetary": "monetary_score"}
    scored = with_quantile_buckets(materialize(metrics), names, SCORE_BINS, groups, {"frequency": id_col})
    scored = score_codes(scored.withColumn("recency_score", F.lit(SCORE_BINS + 1) - F.col("recency_score")))
    return scored.withColumn("segment", segment_of("rf_score"))


def rfm_segments(lines: DataFrame, as_of: dt.datetime | None = None) -> DataFrame:
    """Scores and segment per customer from raw invoice lines."""
    return score_rfm(rfm_metrics(lines, as_of)).select(*RFM_COLUMNS)


def segment_profile(rfm: DataFrame) -> DataFrame:
    """Customers and mean recency, frequency and spend per segment."""
    return (rfm.groupBy("segment")
            .agg(F.count(F.lit(1)).alias("customer_count"),
                 F.avg("recency").alias("recency_mean"),
                 F.avg("frequency").alias("frequency_mean"),
                 F.avg("monetary").alias("monetary_mean")))
