"""Schemas of the raw tables and a reader for a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

INVOICE_LINES = T.StructType([
    T.StructField("invoice", T.StringType()),
    T.StructField("stock_code", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("quantity", T.LongType()),
    T.StructField("invoice_date", T.TimestampNTZType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("country", T.StringType()),
    T.StructField("ingested_at", T.TimestampNTZType()),
])

# The eight data columns a sales workbook carries (invoice lines without the arrival time).
INVOICE_DATA_COLUMNS = [f.name for f in INVOICE_LINES.fields if f.name != "ingested_at"]

CUSTOMER_CHANNELS = T.StructType([
    T.StructField("master_id", T.StringType()),
    T.StructField("order_channel", T.StringType()),
    T.StructField("last_order_channel", T.StringType()),
    T.StructField("first_order_date", T.StringType()),
    T.StructField("last_order_date", T.StringType()),
    T.StructField("last_order_date_online", T.StringType()),
    T.StructField("last_order_date_offline", T.StringType()),
    T.StructField("order_num_total_ever_online", T.LongType()),
    T.StructField("order_num_total_ever_offline", T.LongType()),
    T.StructField("customer_value_total_ever_online", T.DoubleType()),
    T.StructField("customer_value_total_ever_offline", T.DoubleType()),
    T.StructField("interested_in_categories_12", T.StringType()),
])

CONTACTS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("age", T.LongType()),
    T.StructField("email", T.StringType()),
])

SOURCE_FILES = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("modification_time", T.TimestampNTZType()),
    T.StructField("length", T.LongType()),
    T.StructField("content", T.BinaryType()),
])


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``<base_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(base_dir, name))


def invoice_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "invoice_lines")


def customer_channels(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "customer_channels")


def contacts(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "contacts")


def source_files(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "source_files")


def from_columns(spark: SparkSession, columns: dict[str, list], schema: T.StructType | str) -> DataFrame:
    """A table from equally long lists of column values."""
    names = list(columns)
    lengths = {len(values) for values in columns.values()}
    if len(lengths) > 1:
        raise ValueError("columns differ in length")
    return spark.createDataFrame(list(zip(*[columns[n] for n in names])), schema)
