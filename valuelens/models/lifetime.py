"""Per-customer inputs of the purchase and spend models.

``recency_weeks`` is the span from a customer's first to last purchase (not the time since the
last purchase, as in RFM) and ``age_weeks`` the time from the first purchase to the analysis
date, both in whole days divided by 7. ``frequency`` counts distinct invoices; one-time buyers
are left out, as the models here are fitted on repeat customers. That overstates repeat purchases;
``frequency="repeat"`` follows the models' published definition instead: purchases after the first
one, for all customers.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from valuelens.functions.dates import days_to_weeks, elapsed_days, ntz_literal
from valuelens.session import materialize

# The analysis date is midnight this many days after the day of the latest purchase.
AS_OF_OFFSET_DAYS = 2

LIFETIME_COLUMNS = ["customer_id", "recency_weeks", "age_weeks", "frequency", "monetary"]


def analysis_date(lines: DataFrame, offset_days: int = AS_OF_OFFSET_DAYS,
                  column: str = "invoice_date") -> dt.datetime | None:
    """Midnight ``offset_days`` after the day of the latest value of ``column``."""
    latest = lines.agg(F.max(column)).first()[0]
    if latest is None:
        return None
    day = dt.datetime(latest.year, latest.month, latest.day)
    return day + dt.timedelta(days=offset_days)


def lifetime_summary(capped: DataFrame, as_of: dt.datetime | None = None, frequency: str = "invoices",
                     monetary: str = "average", extra: dict[str, Column] | None = None) -> DataFrame:
    """Span, age, invoices and average spend per repeat customer of cleaned, capped lines.

    ``frequency`` is "invoices" or "repeat", ``monetary`` the "average" per invoice or the "total".
    ``extra`` holds further aggregates of a customer's lines to return.

    Without ``as_of`` the analysis date comes from the checkpointed per-customer table (its
    latest purchase), so the lines are scanned once.
    """
    if frequency not in ("invoices", "repeat") or monetary not in ("average", "total"):
        raise ValueError(f"unknown frequency {frequency!r} or monetary {monetary!r}")
    per_customer = (capped.groupBy("customer_id")
                    .agg(F.min("invoice_date").alias("first"), F.max("invoice_date").alias("last"),
                         F.count_distinct("invoice").cast("long").alias("invoices"),
                         F.sum("line_total").alias("total"), *[c.alias(name) for name, c in (extra or {}).items()]))
    if as_of is None:
        per_customer = materialize(per_customer)
        as_of = analysis_date(per_customer, column="last")
    as_of_col = ntz_literal(as_of) if as_of is not None else F.lit(None).cast("timestamp_ntz")
    repeat = frequency == "repeat"
    return (per_customer.filter(F.lit(True) if repeat else F.col("invoices") > 1)
            .select("customer_id",
                    days_to_weeks(elapsed_days("first", "last")).alias("recency_weeks"),
                    days_to_weeks(elapsed_days("first", as_of_col)).alias("age_weeks"),
                    (F.col("invoices") - F.lit(int(repeat))).alias("frequency"),
                    (F.col("total") if monetary == "total" else F.col("total") / F.col("invoices")).alias("monetary"),
                    *(extra or {})))
