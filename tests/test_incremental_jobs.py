"""Incremental jobs: late batches, restarts in the same folder, audiences and monthly history."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import pandas as pd
import pytest

from valuelens import jobs
from valuelens.session import output_root, state_dir
from valuelens.sources import tables
from valuelens.streaming.customer_state import CustomerState


def lines(spark, rows):
    """Lines of (customer, invoice, day) made up for the test, one unit at 2.00 each."""
    return spark.createDataFrame(
        [(invoice, "10001", "CUP", 1, day, 2.0, customer, "France", day) for customer, invoice, day in rows], tables.INVOICE_LINES)


def test_batch_after_a_later_compaction_is_kept(spark, tmp_path):
    state = CustomerState(spark, str(tmp_path / "state"))
    day = dt.datetime(2022, 5, 1)
    for version in (1, 2, 4):
        state.merge(lines(spark, [(version, f"{version}", day), (9, "77", day)]), version)
    state.compact()
    state.merge(lines(spark, [(3, "3", day), (9, "77", day), (9, "78", day)]), 3)
    before = {r.customer_id: (r.line_count, r.invoices) for r in state.customers().collect()}
    assert before == {1: (1, 1), 2: (1, 1), 3: (1, 1), 4: (1, 1), 9: (5, 2)}
    state.compact()
    assert {r.customer_id: (r.line_count, r.invoices) for r in state.customers().collect()} == before


def metrics(table):
    return {r.customer_id: (r.frequency, r.monetary, r.last_invoice_date) for r in table.collect()}


def test_daily_merge_resumes_after_a_stop(spark, sf001, tmp_path, monkeypatch):
    source = tmp_path / "source"
    spark.read.parquet(f"{sf001}/invoice_lines.parquet").where("customer_id % 20 = 3").coalesce(2).write.parquet(f"{source}/invoice_lines.parquet")
    commit, done = CustomerState._commit, []

    def stop_early(self, version, attempt):
        if len(done) == 5:
            raise KeyboardInterrupt
        done.append(version)
        commit(self, version, attempt)

    monkeypatch.setattr(CustomerState, "_commit", stop_early)
    with pytest.raises(KeyboardInterrupt):
        jobs.rfm_metrics_upsert(spark, str(source))
    monkeypatch.setattr(CustomerState, "_commit", commit)
    found = metrics(jobs.rfm_metrics_upsert(spark, str(source)))
    assert found == metrics(jobs.rfm_metrics(spark, str(source)))
    assert metrics(jobs.rfm_metrics_upsert(spark, str(source))) == found
    assert len(list((Path(output_root(spark)) / "rfm_metrics_upsert").glob("source-*"))) >= 1


def test_lines_that_arrive_later_on_a_merged_day_count(spark, tmp_path):
    table, days = f"{tmp_path}/invoice_lines.parquet", [dt.datetime(2022, 5, d) for d in (1, 2, 3)]
    lines(spark, [(1, "1", days[0]), (1, "2", days[1]), (2, "3", days[2])]).write.parquet(table)
    jobs.rfm_metrics_upsert(spark, str(tmp_path)).collect()
    for more in ([(2, "3", days[2]), (2, "4", days[2]), (3, "5", days[2])], [(1, "2", days[0]), (1, "6", days[0])]):
        lines(spark, more).write.mode("append").parquet(table)
        found = metrics(jobs.rfm_metrics_upsert(spark, str(tmp_path)))
        assert found == metrics(jobs.rfm_metrics(spark, str(tmp_path)))
    assert {c: m[0] for c, m in found.items()} == {1: 3, 2: 2, 3: 1}


def test_streams_read_only_new_files(spark, tmp_path):
    day = dt.datetime(2022, 5, 1)
    table = f"{tmp_path}/invoice_lines.parquet"
    lines(spark, [(1, "1", day), (2, "2", day)]).coalesce(1).write.parquet(table)
    first = {r.customer_id: r.line_count for r in jobs.streaming_customer_spend(spark, str(tmp_path)).collect()}
    lines(spark, [(1, "3", day)]).coalesce(1).write.mode("append").parquet(table)
    second = {r.customer_id: r.line_count for r in jobs.streaming_customer_spend(spark, str(tmp_path)).collect()}
    assert first == {1: 1, 2: 1} and second == {1: 2, 2: 1}


@pytest.mark.parametrize("job", ["streaming_customer_spend", "streaming_segment_counts"])
def test_small_files_share_a_micro_batch(spark, tmp_path, job):
    day = dt.datetime(2022, 5, 1)
    lines(spark, [(c, f"{c}", day) for c in range(1, 7)]).repartition(6, "customer_id").write.option(
        "maxRecordsPerFile", 1).parquet(f"{tmp_path}/invoice_lines.parquet")
    found = getattr(jobs, job)(spark, str(tmp_path)).collect()
    assert sum(r["line_count" if job == "streaming_customer_spend" else "customer_count"] for r in found) == 6
    state = CustomerState(spark, f"{state_dir(spark, job, str(tmp_path))}/state")
    assert state.versions() == [0]


@pytest.mark.parametrize("job", ["new_customer_audience", "new_brand_audience", "discount_audience"])
def test_audience_size_is_stored(spark, sf001, job):
    ids = getattr(jobs, job)(spark, sf001).count()
    size = pd.read_parquet(sorted((Path(output_root(spark)) / job).glob("*/size"))[-1])
    assert size.id_count.tolist() == [ids]
