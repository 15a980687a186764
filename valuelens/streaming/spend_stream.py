"""Running customer purchase totals and RFM segment counts from invoice lines read as a stream.

Files landing in a folder are read with Structured Streaming. Every micro-batch is folded into a
:class:`CustomerState` from ``foreachBatch`` (version = batch id), so a replayed micro-batch after
a restart is a no-op and the streaming checkpoint decides which files come next. No watermark is
set: lines that arrive long after their invoice date are counted like any other.
Optionally each micro-batch also refreshes the RFM segment sizes over all lines received so far.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from valuelens.functions.dates import elapsed_days, ntz_literal
from valuelens.functions.money import money
from valuelens.plans.rfm import INVOICE_AS_OF_OFFSET_DAYS, score_rfm
from valuelens.sources.tables import INVOICE_LINES
from valuelens.session import materialize
from valuelens.streaming.customer_state import CustomerState


def spend_totals(state: CustomerState, up_to: int | None = None) -> DataFrame:
    """Per customer: kept lines, distinct invoices, units, exact spend, latest invoice date."""
    return state.customers(up_to).select(
        "customer_id", "line_count", F.col("invoices").alias("invoice_count"), "units",
        money(F.col("spend")).alias("spend"), "last_invoice_date")


def segment_counts(state: CustomerState, up_to: int | None = None) -> DataFrame:
    """RFM segment sizes over every batch merged up to ``up_to``."""
    customers = materialize(state.customers(up_to))
    latest = customers.agg(F.max("last_invoice_date")).first()[0]
    if latest is None:
        return state.spark.createDataFrame([], "segment string, customer_count bigint")
    as_of = ntz_literal(latest + dt.timedelta(days=INVOICE_AS_OF_OFFSET_DAYS))
    metrics = customers.filter(F.col("spend") > 0).select(
        "customer_id", elapsed_days("last_invoice_date", as_of).alias("recency"),
        F.col("invoices").alias("frequency"), money(F.col("spend")).alias("monetary"))
    return score_rfm(metrics).groupBy("segment").agg(F.count(F.lit(1)).alias("customer_count"))


class SegmentCounts:
    """Segment sizes written once per micro-batch into ``root/batch=<id>-<attempt>``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        self._fs = self._path(self.root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def _committed(self) -> dict[int, str]:
        folder = self._path(f"{self.root}/_commits")
        if not self._fs.exists(folder):
            return {}
        found: dict[int, str] = {}
        for status in sorted(self._fs.listStatus(folder), key=lambda st: st.getPath().getName()):
            batch, attempt = status.getPath().getName().split("-", 1)
            found.setdefault(int(batch), attempt)
        return found

    def write(self, counts: DataFrame, batch_id: int) -> None:
        if batch_id in self._committed():
            return
        attempt = uuid.uuid4().hex
        counts.write.mode("errorifexists").parquet(f"{self.root}/batch={batch_id}-{attempt}")
        self._fs.create(self._path(f"{self.root}/_commits/{batch_id}-{attempt}"), False).close()

    def latest(self) -> DataFrame:
        committed = self._committed()
        if not committed:
            return self.spark.createDataFrame([], "segment string, customer_count bigint")
        batch = max(committed)
        return self.spark.read.parquet(f"{self.root}/batch={batch}-{committed[batch]}")


COMPACT_EVERY = 20


def run_stream(spark: SparkSession, source_dir: str, state_root: str, checkpoint_dir: str,
               files_per_batch: int = 1, segments_root: str | None = None,
               schema: T.StructType = INVOICE_LINES, max_batches: int | None = None,
               compact_every: int = COMPACT_EVERY, bytes_per_batch: int | None = None) -> CustomerState:
    """Process every file available in ``source_dir``, oldest modification time first, and stop.

    That order need not be the order in which the lines arrived. Totals do not depend on it.

    A micro-batch takes ``files_per_batch`` files or, if ``bytes_per_batch`` is given, as many files as
    fit into that size (at least one), so that many small files do not each cost a merge.
    ``max_batches`` stops the query after that many micro-batches of this run, leaving the rest
    for a later run with the same checkpoint.
    """
    state = CustomerState(spark, state_root)
    segments = SegmentCounts(spark, segments_root) if segments_root else None
    processed = []

    def handle(batch: DataFrame, batch_id: int) -> None:
        if max_batches is not None and len(processed) >= max_batches:
            raise _StopRequested()
        state.merge(batch, batch_id)
        if compact_every and (batch_id + 1) % compact_every == 0:
            state.compact()
        if segments is not None:
            segments.write(segment_counts(state, batch_id), batch_id)
        processed.append(batch_id)

    limit = ("maxFilesPerTrigger", files_per_batch) if bytes_per_batch is None else ("maxBytesPerTrigger", bytes_per_batch)
    stream = spark.readStream.schema(schema).option(*limit).parquet(source_dir)
    query = (stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint_dir)
             .trigger(availableNow=True).start())
    try:
        query.awaitTermination()
    except Exception as error:
        if max_batches is None or _StopRequested.__name__ not in str(error):
            raise
    return state


class _StopRequested(RuntimeError):
    """Raised inside a micro-batch to stop a run part-way, as an interrupted run would."""
