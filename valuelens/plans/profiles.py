"""Profiles of raw tables: column types and null counts, numeric summaries, value counts.

Each profile is one or two aggregate passes over the table; per-column results are turned into
rows with ``inline`` so that the output has one row per column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from valuelens.functions.money import line_amount, money, nan_to_null
from valuelens.operators.quantiles import approx_percentiles, exact_percentiles_many
from valuelens.operators.topk import top_k

SUMMARY_PROBS = (0.25, 0.5, 0.75)
_FLOAT_TYPES = (T.DoubleType, T.FloatType)
_NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType,
                  T.DecimalType)


def table_profile(df: DataFrame) -> DataFrame:
    """One row per column in table order: type name, row count, null count (NaN counts as null)."""
    fields = df.schema.fields
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, f in enumerate(fields):
        missing = F.col(f.name).isNull()
        if isinstance(f.dataType, _FLOAT_TYPES):
            missing = missing | F.isnan(f.name)
        aggs.append(F.count_if(missing).alias(f"_n{i}"))
    counts = df.agg(*aggs)
    rows = [F.struct(F.lit(f.name).alias("column_name"), F.lit(i + 1).alias("column_position"),
                     F.lit(f.dataType.simpleString()).alias("data_type"),
                     F.col("_rows").cast("long").alias("row_count"),
                     F.col(f"_n{i}").cast("long").alias("null_count"))
            for i, f in enumerate(fields)]
    return (counts.select(F.inline(F.array(*rows)))
            .withColumn("non_null_count", F.col("row_count") - F.col("null_count")))


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, _NUMERIC_TYPES)]


def _moments(df: DataFrame, columns: list[str]) -> dict:
    aggs = []
    for i, c in enumerate(columns):
        v = nan_to_null(F.col(c).cast("double"))
        aggs += [F.count(v).alias(f"n{i}"), F.avg(v).alias(f"mean{i}"),
                 F.stddev_samp(v).alias(f"std{i}"), F.min(v).alias(f"min{i}"),
                 F.max(v).alias(f"max{i}")]
    return df.agg(*aggs).first().asDict()


def _summary_frame(df: DataFrame, columns: list[str], quantiles: dict[str, list]) -> DataFrame:
    m = _moments(df, columns)
    rows = []
    for i, c in enumerate(columns):
        n = m[f"n{i}"]
        std = m[f"std{i}"] if n and n >= 2 else None
        q = quantiles[c]
        rows.append((c, int(n), m[f"mean{i}"], std, m[f"min{i}"], q[0], q[1], q[2], m[f"max{i}"]))
    schema = ("column_name string, value_count bigint, mean double, std double, min double, "
              "p25 double, p50 double, p75 double, max double")
    return df.sparkSession.createDataFrame(rows, schema)


def numeric_summary(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Count, mean, sample std, min, exact interpolated quartiles and max per numeric column."""
    columns = columns or numeric_columns(df)
    found = exact_percentiles_many(df, columns, list(SUMMARY_PROBS))
    return _summary_frame(df, columns, {c: [found[c][p] for p in SUMMARY_PROBS] for c in columns})


def approx_numeric_summary(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """As :func:`numeric_summary`, with quartiles from one approximate-percentile pass."""
    columns = columns or numeric_columns(df)
    return _summary_frame(df, columns, approx_percentiles(df, columns, list(SUMMARY_PROBS)))


def distinct_products_and_invoices(lines: DataFrame) -> DataFrame:
    return lines.agg(F.count_distinct("description").cast("long").alias("distinct_descriptions"),
                     F.count_distinct("invoice").cast("long").alias("distinct_invoices"))


def value_counts(df: DataFrame, column: str, count_col: str = "count") -> DataFrame:
    """Rows per non-NULL value."""
    return (df.filter(F.col(column).isNotNull()).groupBy(column)
            .agg(F.count(F.lit(1)).alias(count_col)))


def product_quantities(lines: DataFrame) -> DataFrame:
    """Units per non-NULL description over the uncleaned lines."""
    return (lines.filter(F.col("description").isNotNull()).groupBy("description")
            .agg(F.sum("quantity").cast("long").alias("total_quantity")))


def top_products(lines: DataFrame, k: int = 5) -> DataFrame:
    ranked = top_k(product_quantities(lines),
                   [F.col("total_quantity").desc_nulls_last(), F.col("description").asc()], k)
    return ranked.select("top_rank", "description", "total_quantity")


def invoice_totals(lines: DataFrame) -> DataFrame:
    """Lines and exact value per invoice over positive-quantity lines; NaN prices add nothing."""
    return (lines.filter(F.col("quantity") > 0).groupBy("invoice")
            .agg(F.count(F.lit(1)).alias("line_count"),
                 money(F.coalesce(F.sum(line_amount("quantity", "price")), F.lit(0))).alias("total_price")))


def approx_distinct_counts(lines: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Distinct customers, invoices and stock codes per country and month from HLL sketches.

    Sketches keep exact coupons for small groups, so small counts come out exact; larger ones
    are within about 1% (lgConfigK 14). Sketches merge, so partial aggregation stays cheap.
    """
    month = F.date_trunc("MONTH", "invoice_date").cast("timestamp_ntz").alias("month")

    def estimate(c: str):
        return F.hll_sketch_estimate(F.hll_sketch_agg(c, lg_config_k)).cast("long")

    return (lines.groupBy("country", month)
            .agg(estimate("customer_id").alias("customers"), estimate("invoice").alias("invoices"),
                 estimate("stock_code").alias("stock_codes")))
