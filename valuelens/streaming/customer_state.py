"""A per-customer purchase table that absorbs batches of invoice lines exactly once.

The table is kept as a log of increments with a commit marker per batch, in the manner of a table
transaction log:

* batch ``v``'s increment holds, per customer, the lines, units, exact spend, first and last
  invoice date it adds, and the number of invoices new to that customer; and, per (customer,
  invoice) pair first seen in ``v``, one pair row, so that an invoice whose lines arrive in
  several batches is counted once;
* increments are written into a fresh attempt folder and a batch counts only once its marker
  ``_commits/<v>-<attempt>`` exists; nothing is ever overwritten or deleted;
* merging a committed batch again changes nothing, an attempt that stopped before its marker is
  ignored, and a restart resumes at the first batch without a marker;
* the table itself is the per-customer aggregate of the committed increments;
* a compaction writes that aggregate (and all pairs) as a snapshot whose marker lists the batches
  it holds; reads take the largest usable snapshot and the increments of all other batches, so a
  batch that is committed late, with a lower number than others, is never lost;
* a batch that has got more lines is reopened: a marker in ``_reopened`` voids its commit and every
  snapshot that holds it, and the batch is merged anew from all its lines.

Several pending batches (a backfill) are computed in one job, each only from the batches before
it, and committed one by one in ascending order.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from valuelens.operators.cleaning import AMOUNT, clean_lines

SPEND_TYPE = "decimal(38,2)"
INCREMENT_COLUMNS = ("customer_id bigint, invoice string, line_count bigint, units bigint, "
                     f"spend {SPEND_TYPE}, first_invoice_date timestamp_ntz, "
                     "last_invoice_date timestamp_ntz, invoices bigint")
CUSTOMER, PAIR = "customer", "pair"


class CustomerState:
    """Customer purchase state under ``root`` (a folder on shared storage)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        self._fs = self._path(self.root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    # ------------------------------------------------------------ commit log

    def _markers(self) -> dict[int, str]:
        """Committed batch -> attempt folder, from marker names ``<batch>-<attempt>``."""
        folder = self._path(f"{self.root}/_commits")
        if not self._fs.exists(folder):
            return {}
        found: dict[int, str] = {}
        reopened = self.names("_reopened")
        for status in sorted(self._fs.listStatus(folder), key=lambda st: st.getPath().getName()):
            if status.getPath().getName() not in reopened:
                version, attempt = status.getPath().getName().split("-", 1)
                found.setdefault(int(version), attempt)
        return found

    def names(self, folder: str) -> set[str]:
        """The names of the markers in a folder of the state."""
        path = self._path(f"{self.root}/{folder}")
        return {st.getPath().getName() for st in self._fs.listStatus(path)} if self._fs.exists(path) else set()

    def mark(self, folder: str, name: str) -> None:
        self._fs.create(self._path(f"{self.root}/{folder}/{name}"), True).close()

    def reopen(self, version: int) -> None:
        """Void a batch's commits, so that it can be merged anew."""
        for name in self.names("_commits"):
            if name.startswith(f"{version}-"):
                self.mark("_reopened", name)

    def versions(self) -> list[int]:
        """Committed batches, ascending."""
        return sorted(self._markers())

    def _commit(self, version: int, attempt: str) -> None:
        self._fs.create(self._path(f"{self.root}/_commits/{version}-{attempt}"), False).close()

    # ------------------------------------------------------------ reading

    def _snapshot(self, up_to: int | None = None) -> tuple[str | None, frozenset[int]]:
        """The snapshot with the most batches, none of them after ``up_to``, and those batches."""
        folder = self._path(f"{self.root}/_snapshots")
        best: tuple[str | None, frozenset[int]] = (None, frozenset())
        current = {f"{v}-{a}" for v, a in self._markers().items()}
        if self._fs.exists(folder):
            for row in self.spark.read.text(f"{self.root}/_snapshots/*", wholetext=True).select(
                    "value", F.input_file_name().alias("name")).collect():
                names = row["value"].split(",")
                held = frozenset(int(n.split("-", 1)[0]) for n in names)
                if current.issuperset(names) and len(held) > len(best[1]) and (up_to is None or max(held) <= up_to):
                    best = row["name"].rsplit("/", 1)[1], held
        return best

    def _increments(self, kind: str, up_to: int | None = None) -> DataFrame:
        """Committed rows of one kind up to ``up_to``: a snapshot plus the batches it does not hold."""
        attempt, held = self._snapshot(up_to)
        rest = self._logged(kind, {v: a for v, a in self._markers().items()
                                   if (up_to is None or v <= up_to) and v not in held})
        if attempt is None:
            return rest
        return self.spark.read.schema(INCREMENT_COLUMNS).parquet(
            f"{self.root}/snapshots/attempt={attempt}/kind={kind}").unionByName(rest)

    def _logged(self, kind: str, markers: dict[int, str]) -> DataFrame:
        folder = f"{self.root}/increments"
        if not markers or not self._fs.exists(self._path(folder)):
            return self.spark.createDataFrame([], INCREMENT_COLUMNS)
        keys = [f"{a}/{v}" for v, a in markers.items()]
        log = self.spark.read.schema(
            INCREMENT_COLUMNS + ", version bigint, attempt string, kind string").parquet(folder)
        committed = F.concat_ws("/", F.col("attempt"), F.col("version").cast("string")).isin(keys)
        attempts = F.col("attempt").isin(sorted(set(markers.values())))
        return (log.filter(attempts & (F.col("kind") == kind) & committed)
                .drop("attempt", "version", "kind"))

    def customers(self, up_to: int | None = None) -> DataFrame:
        """The table: one row per customer over all committed batches (up to ``up_to``)."""
        return (self._increments(CUSTOMER, up_to).groupBy("customer_id")
                .agg(*_totals(), F.sum("invoices").cast("long").alias("invoices")))

    def compact(self, up_to: int | None = None) -> int | None:
        """Snapshot the table up to the latest committed batch (not after ``up_to``); returns that batch."""
        markers = self._markers()
        committed = sorted(v for v in markers if up_to is None or v <= up_to)
        if not committed:
            return None
        version = committed[-1]
        if self._snapshot()[1] == frozenset(committed):
            return version
        customers = self.customers(version).select(
            "customer_id", F.lit(None).cast("string").alias("invoice"), "line_count", "units", "spend",
            "first_invoice_date", "last_invoice_date", "invoices", F.lit(CUSTOMER).alias("kind"))
        pairs = self._increments(PAIR, version).select(
            "customer_id", "invoice", "line_count", "units", "spend", "first_invoice_date",
            "last_invoice_date", "invoices", F.lit(PAIR).alias("kind"))
        attempt = uuid.uuid4().hex
        customers.unionByName(pairs).write.mode("errorifexists").partitionBy("kind").parquet(
            f"{self.root}/snapshots/attempt={attempt}")
        marker = self._fs.create(self._path(f"{self.root}/_snapshots/{attempt}"), False)
        marker.write(",".join(f"{v}-{markers[v]}" for v in committed).encode())
        marker.close()
        return version

    # ------------------------------------------------------------ merging

    def merge(self, lines: DataFrame, version: int | None = None, version_col: str | None = None,
              cleaned: bool = False, batches: list[int] | None = None) -> list[int]:
        """Fold batches of raw invoice lines into the table and commit them in ascending order.

        Give either one ``version`` for all of ``lines`` or a ``version_col`` holding each line's
        batch number; ``batches`` names every batch the call covers, so that a batch whose lines
        are all cleaned away is committed too. Batches already committed are left out. Returns
        the batches committed.
        """
        markers = self._markers()
        if version is not None and version in markers:
            return []
        kept = lines if cleaned else clean_lines(lines)
        batch = F.lit(version).cast("long") if version_col is None else F.col(version_col).cast("long")
        kept = kept.withColumn("version", batch)
        if markers:
            kept = kept.filter(~F.col("version").isin(list(markers)))
        pair_totals = (kept.groupBy("version", "customer_id", "invoice")
                       .agg(F.count(F.lit(1)).alias("line_count"), F.sum("quantity").alias("units"),
                            F.sum(AMOUNT).cast(SPEND_TYPE).alias("spend"),
                            F.min("invoice_date").alias("first_invoice_date"),
                            F.max("invoice_date").alias("last_invoice_date")))
        # A pair is new in the first pending batch it appears in, unless a committed batch had it.
        first_seen = (pair_totals.groupBy("customer_id", "invoice").agg(F.min("version").alias("version"))
                      .join(self._increments(PAIR).select("customer_id", "invoice"),
                            ["customer_id", "invoice"], "left_anti"))
        new_invoices = first_seen.groupBy("version", "customer_id").agg(
            F.count(F.lit(1)).cast("long").alias("invoices"))
        customers = (pair_totals.groupBy("version", "customer_id").agg(*_totals())
                     .join(new_invoices, ["version", "customer_id"], "left")
                     .select("version", "customer_id", F.lit(None).cast("string").alias("invoice"),
                             "line_count", "units", "spend", "first_invoice_date", "last_invoice_date",
                             F.coalesce("invoices", F.lit(0)).cast("long").alias("invoices"),
                             F.lit(CUSTOMER).alias("kind")))
        pairs = first_seen.select(
            "version", "customer_id", "invoice",
            *[F.lit(None).cast(t).alias(c) for c, t in (
                ("line_count", "long"), ("units", "long"), ("spend", SPEND_TYPE),
                ("first_invoice_date", "timestamp_ntz"), ("last_invoice_date", "timestamp_ntz"),
                ("invoices", "long"))],
            F.lit(PAIR).alias("kind"))
        attempt = uuid.uuid4().hex
        target = f"{self.root}/increments/attempt={attempt}"
        increments = customers.unionByName(pairs).sortWithinPartitions("kind", "version")
        increments.write.mode("errorifexists").partitionBy("kind").parquet(target)
        stored = self.spark.read.schema(INCREMENT_COLUMNS + ", version bigint, kind string").parquet(target)
        written = {int(r[0]) for r in stored.select("version").distinct().collect()}
        if version is not None:
            written.add(version)
        written |= {b for b in (batches or []) if b not in markers}
        for v in sorted(written):
            self._commit(v, attempt)
        return sorted(written)


def _totals():
    return [F.sum("line_count").cast("long").alias("line_count"), F.sum("units").cast("long").alias("units"),
            F.sum("spend").cast(SPEND_TYPE).alias("spend"),
            F.min("first_invoice_date").alias("first_invoice_date"),
            F.max("last_invoice_date").alias("last_invoice_date")]
