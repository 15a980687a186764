"""Result sinks: CSV files with a header, audience id lists and Parquet tables.

Each writer writes once and returns a DataFrame that reads the written files, so later steps
and callers consume the stored result instead of recomputing its lineage.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame

log = logging.getLogger("valuelens")

CSV_OPTIONS = {"header": "true", "escape": '"', "quote": '"', "nullValue": "",
               "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}


def write_csv(df: DataFrame, path: str) -> DataFrame:
    """Write a folder of CSV part files with a header row, and read it back with the same schema."""
    df.write.mode("errorifexists").options(**CSV_OPTIONS).csv(path)
    return df.sparkSession.read.schema(df.schema).options(**CSV_OPTIONS).csv(path)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write a Parquet table and return a reader of it."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def export_ids(df: DataFrame, id_col: str, path: str, audience: str | None = None) -> tuple[DataFrame, int]:
    """Write a one-column id list as CSV with a header, and its size as a table beside it.

    The ids lie in ``<path>/ids``; ``<path>/size`` has one row with ``audience`` and ``id_count``.
    """
    written = write_csv(df.select(id_col), f"{path}/ids")
    size = written.count()
    write_table(df.sparkSession.createDataFrame([(audience or id_col, size)], "audience string, id_count bigint"), f"{path}/size")
    log.info("audience %s: %d ids written to %s", audience or id_col, size, path)
    return written, size
