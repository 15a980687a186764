"""Keep a per-customer RFM metrics table current by merging each day of arriving lines.

Lines are batched by the calendar day they reached the warehouse (``ingested_at``) and merged
in day order into a :class:`CustomerState`. A day already merged is skipped as long as it has the
same number of lines, so a rerun or a restart after a stop continues with the first day not yet
merged; a day that has got more lines since is merged anew.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from valuelens.functions.money import money
from valuelens.streaming.customer_state import CustomerState

log = logging.getLogger("valuelens")

METRICS_COLUMNS = ["customer_id", "first_invoice_date", "last_invoice_date", "frequency", "monetary"]


def arrival_days(lines: DataFrame, column: str = "ingested_at") -> dict[dt.date, int]:
    """The arrival days in order and their numbers of lines (one row per calendar day, so this stays small)."""
    days = lines.groupBy(F.to_date(column).alias("day")).count().where("day is not null")
    return dict(sorted(map(tuple, days.collect())))


def day_version(day: dt.date) -> int:
    return int(day.strftime("%Y%m%d"))


def merge_daily(spark: SparkSession, lines: DataFrame, root: str,
                column: str = "ingested_at", stop_after: int | None = None) -> CustomerState:
    """Merge every arrival day of ``lines`` that is new or has new lines into the state under ``root``.

    Pending days are computed together, each from the days before it, and committed in day
    order; the table is then compacted without its last day, which may still get lines, so the next run
    reads one snapshot plus a few days. ``stop_after`` merges at most that many days in this call (a stop part-way through).
    """
    state = CustomerState(spark, root)
    merged, sizes = set(state.versions()), state.names("_sizes")
    size = {day_version(d): n for d, n in arrival_days(lines, column).items()}
    pending = [v for v, n in size.items() if v not in merged or f"{v}-{n}" not in sizes]
    if stop_after is not None:
        pending = pending[:stop_after]
    if not pending:
        return state
    for version in pending:
        if version in merged:
            state.reopen(version)
        state.mark("_sizes", f"{version}-{size[version]}")
    day = F.date_format(F.col(column), "yyyyMMdd").cast("long")
    batch = lines.withColumn("_vl_day", day).filter(F.col("_vl_day").between(pending[0], pending[-1]))
    committed = state.merge(batch, version_col="_vl_day", batches=pending)
    earlier = state.versions()[:-1]
    if earlier:
        state.compact(earlier[-1])
    log.info("merged %d arrival days into %s", len(committed), root)
    return state


def rfm_metrics_table(state: CustomerState) -> DataFrame:
    """The stored metrics: first and last invoice date, distinct invoices, exact spend."""
    return state.customers().select(
        "customer_id", "first_invoice_date", "last_invoice_date",
        F.col("invoices").alias("frequency"), money(F.col("spend")).alias("monetary"))
