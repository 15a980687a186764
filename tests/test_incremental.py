"""The incremental customer table: daily merges and streams, stopped part-way and resumed."""

from __future__ import annotations

import datetime as dt

from valuelens.streaming import daily_merge, spend_stream
from valuelens.streaming.customer_state import CustomerState

SCHEMA = ("invoice string, stock_code string, description string, quantity bigint, "
          "invoice_date timestamp_ntz, price double, customer_id bigint, country string, "
          "ingested_at timestamp_ntz")


def _line(invoice, qty, price, customer, day, arrival_day, repeat=0):
    at = dt.datetime(2023, 1, day, 10)
    return (invoice, "S1", "ITEM", qty, at, price, customer, "UK",
            dt.datetime(2023, 1, arrival_day, 12, repeat))


# Invented lines: invoice 2's lines arrive on two days; a repeated row; a cancellation; a
# customer whose only line is cancelled; a line with no customer.
LINES = [
    _line("1", 2, 1.10, 1, 1, 1), _line("2", 1, 5.00, 1, 2, 2), _line("2", 3, 0.50, 1, 2, 4),
    _line("3", 1, 2.00, 2, 3, 3), _line("3", 1, 2.00, 2, 3, 3), _line("C4", -1, 2.00, 2, 3, 4),
    _line("5", 4, 0.25, 3, 4, 4), _line("C6", -2, 1.00, 4, 4, 5), _line("7", 1, 9.99, None, 5, 5),
]
EXPECTED = {1: (3, 6, 8.7, 2, dt.datetime(2023, 1, 1, 10), dt.datetime(2023, 1, 2, 10)),
            2: (2, 2, 4.0, 1, dt.datetime(2023, 1, 3, 10), dt.datetime(2023, 1, 3, 10)),
            3: (1, 4, 1.0, 1, dt.datetime(2023, 1, 4, 10), dt.datetime(2023, 1, 4, 10))}


def _check(rows):
    got = {r["customer_id"]: (r["line_count"], r["units"], float(r["spend"]), r["invoices"],
                              r["first_invoice_date"], r["last_invoice_date"]) for r in rows}
    assert got == EXPECTED


def test_daily_merge_resumes_and_is_idempotent(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("daily") / "state")
    lines = spark.createDataFrame(LINES, SCHEMA)
    state = daily_merge.merge_daily(spark, lines, root, stop_after=2)
    assert len(state.versions()) == 2
    state = daily_merge.merge_daily(spark, lines, root)
    assert state.versions() == [20230101, 20230102, 20230103, 20230104, 20230105]
    _check(state.customers().collect())
    again = daily_merge.merge_daily(spark, lines, root)
    _check(again.customers().collect())
    table = daily_merge.rfm_metrics_table(again)
    assert table.columns == daily_merge.METRICS_COLUMNS


def test_stream_restart_neither_loses_nor_double_counts(spark, tmp_path_factory):
    base = tmp_path_factory.mktemp("stream")
    landing, lines = str(base / "landing"), spark.createDataFrame(LINES, SCHEMA)
    for day in range(1, 6):
        part = lines.filter(f"day(ingested_at) = {day}")
        part.coalesce(1).write.mode("append").parquet(landing)
    args = (spark, landing, str(base / "state"), str(base / "checkpoint"))
    spend_stream.run_stream(*args, max_batches=2)
    state = spend_stream.run_stream(*args)
    _check(state.customers().collect())
    assert len(state.versions()) >= 5
    totals = {r["customer_id"]: r["invoice_count"] for r in spend_stream.spend_totals(state).collect()}
    assert totals == {1: 2, 2: 1, 3: 1}


def test_replayed_batch_changes_nothing(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("replay") / "state")
    lines = spark.createDataFrame(LINES, SCHEMA)
    state = CustomerState(spark, root)
    assert state.merge(lines, 7) == [7]
    assert state.merge(lines, 7) == []
    _check(state.customers().collect())


def test_compaction_keeps_the_table(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("compact") / "state")
    lines = spark.createDataFrame(LINES, SCHEMA)
    state = daily_merge.merge_daily(spark, lines, root, stop_after=3)
    assert state.compact() == 20230103
    state = daily_merge.merge_daily(spark, lines, root)
    _check(state.customers().collect())
    assert [r["customer_id"] for r in state.customers(20230101).collect()] == [1]
