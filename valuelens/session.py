"""Session helpers: sensible defaults, the shared checkpoint folder and per-run output folders.

Every job that cuts lineage or writes a result does so under folders the cluster shares. The
checkpoint folder comes from the session setting ``spark.checkpoint.dir``; results go to
``spark.valuelens.outputDir`` when it is set, otherwise to a ``valuelens-output`` folder beside the
checkpoints. Each run writes into a fresh sub-folder, so reruns never overwrite each other.
"""

from __future__ import annotations

import datetime as _dt
import hashlib
import logging
import uuid

from pyspark.sql import DataFrame, SparkSession

log = logging.getLogger("valuelens")

OUTPUT_DIR_CONF = "spark.valuelens.outputDir"
CHECKPOINT_CONF = "spark.checkpoint.dir"

# Settings a job on this library expects; every one is a standard Spark option.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "valuelens",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the recommended settings plus any given ones."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder, registered with the SparkContext on first use.

    Taken from ``spark.checkpoint.dir``; when that is unset, a ``valuelens-checkpoints`` folder
    in the session's warehouse directory (the cluster's shared table storage) is used.
    """
    sc = spark.sparkContext
    current = sc._jsc.sc().getCheckpointDir()
    if current.isDefined():
        return current.get()
    configured = spark.conf.get(CHECKPOINT_CONF, None)
    if not configured:
        warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        configured = f"{warehouse}/valuelens-checkpoints"
        log.warning("%s is not set; checkpointing to %s", CHECKPOINT_CONF, configured)
    sc.setCheckpointDir(configured)
    return sc._jsc.sc().getCheckpointDir().get()


def output_root(spark: SparkSession) -> str:
    configured = spark.conf.get(OUTPUT_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    base = spark.conf.get(CHECKPOINT_CONF, None) or checkpoint_dir(spark)
    return base.rstrip("/") + "/valuelens-output"


def new_run_dir(spark: SparkSession, job_name: str) -> str:
    """A fresh folder for one run of one job: ``<output root>/<job>/<UTC time>-<random>``."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{output_root(spark)}/{job_name}/{stamp}-{uuid.uuid4().hex[:8]}"


def state_dir(spark: SparkSession, job_name: str, source: str) -> str:
    """The folder in which an incremental job keeps its state for one source, the same in every run."""
    return f"{output_root(spark)}/{job_name}/source-{hashlib.sha256(source.rstrip('/').encode()).hexdigest()[:16]}"


def materialize(df: DataFrame) -> DataFrame:
    """Cut lineage with a reliable checkpoint in the shared folder.

    Used on customer-level tables that later steps read several times (ranking passes, model
    fits), so that recomputation after a lost executor starts from the checkpoint and every
    reader sees the very same values.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
