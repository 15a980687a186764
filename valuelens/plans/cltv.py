"""Historical customer lifetime value (CLTV) and its A to D quartile segments.

Per customer: distinct invoices, units and spend. Over the population: N and the churn rate
(1 − share of customers with more than one invoice). Then

    avg_purchase_value     = total_purchase / total_transaction
    avg_purchase_frequency = total_transaction / N
    profit_margin          = profit × total_purchase
    customer_value         = avg_purchase_value × avg_purchase_frequency
    cltv                   = customer_value / churn_rate × profit_margin

which reduces to profit × total_purchase² / (N × churn_rate): a ranking score that is
quadratic in spend, not an amount of money. With churn 0 the score is NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from valuelens.functions.money import money
from valuelens.operators.cleaning import AMOUNT, clean_lines
from valuelens.operators.selection import with_quantile_buckets
from valuelens.operators.segments import VALUE_SEGMENT_LABELS, value_segment_label
from valuelens.session import materialize

PROFIT_RATE = 0.10

CLTV_COLUMNS = ["customer_id", "total_transaction", "total_unit", "total_purchase",
                "avg_purchase_value", "avg_purchase_frequency", "profit_margin", "customer_value",
                "cltv", "segment"]
CLTV_METRICS = CLTV_COLUMNS[1:-1]


def customer_totals(kept: DataFrame) -> DataFrame:
    """Distinct invoices, units and exact spend per customer of cleaned lines."""
    return (kept.groupBy("customer_id")
            .agg(F.count_distinct("invoice").cast("long").alias("total_transaction"),
                 F.sum("quantity").cast("long").alias("total_unit"),
                 money(F.sum(AMOUNT)).alias("total_purchase")))


def repeat_churn_rates(totals: DataFrame) -> DataFrame:
    """One row: customers, repeat customers, repeat rate and churn rate (NULL rates when empty)."""
    counts = totals.agg(F.count(F.lit(1)).alias("customers"),
                        F.count_if(F.col("total_transaction") > 1).alias("repeat_customers"))
    rate = F.try_divide(F.col("repeat_customers").cast("double"), F.col("customers").cast("double"))
    return counts.select(F.col("customers").cast("long"), F.col("repeat_customers").cast("long"),
                         rate.alias("repeat_rate"), (F.lit(1.0) - rate).alias("churn_rate"))


def value_segments(df: DataFrame, value: str, out: str = "segment",
                   labels=VALUE_SEGMENT_LABELS, groups: tuple[str, ...] = ()) -> DataFrame:
    """Quartile label of ``value`` among the rows of the same ``groups`` (ties share a label; NULL value gives NULL).

    ``df`` is checkpointed first, since finding the cut points reads it several times and
    floating-point values must be identical in every read.
    """
    scored = with_quantile_buckets(materialize(df), {value: "_v_bucket"}, len(labels), groups)
    return scored.withColumn(out, value_segment_label("_v_bucket", labels)).drop("_v_bucket")


def historical_cltv(lines: DataFrame, profit: float = PROFIT_RATE) -> DataFrame:
    """CLTV metrics and quartile segment per customer from raw invoice lines."""
    totals = materialize(customer_totals(clean_lines(lines)))
    rates = repeat_churn_rates(totals).first()
    n, churn = rates["customers"], rates["churn_rate"]
    apv = F.col("total_purchase") / F.col("total_transaction")
    apf = F.col("total_transaction") / F.lit(float(n or 1))
    margin = F.lit(profit) * F.col("total_purchase")
    value = apv * apf
    cltv = (F.lit(None).cast("double") if not churn
            else (F.col("customer_value") / F.lit(churn)) * F.col("profit_margin"))
    metrics = (totals.withColumn("avg_purchase_value", apv)
               .withColumn("avg_purchase_frequency", apf)
               .withColumn("profit_margin", margin)
               .withColumn("customer_value", value)
               .withColumn("cltv", cltv))
    return value_segments(metrics, "cltv").select(*CLTV_COLUMNS)


def segment_metric_profile(df: DataFrame, metrics: list[str], segment: str = "segment",
                           long_sums: tuple[str, ...] = ()) -> DataFrame:
    """Customers, and mean and sum of each metric, per non-NULL segment (fixed column order)."""
    aggs = [F.count(F.lit(1)).alias("customer_count")]
    for m in metrics:
        total = F.sum(m).cast("long") if m in long_sums else F.sum(m).cast("double")
        aggs += [F.avg(m).alias(f"{m}_mean"), total.alias(f"{m}_sum")]
    return df.filter(F.col(segment).isNotNull()).groupBy(segment).agg(*aggs)


def cltv_segment_profile(cltv: DataFrame) -> DataFrame:
    return segment_metric_profile(cltv, CLTV_METRICS, long_sums=("total_transaction", "total_unit"))


def cltv_by_rfm_segment(rfm: DataFrame, cltv: DataFrame) -> DataFrame:
    """Customers, spend and mean CLTV per (RFM segment, value segment) pair."""
    joined = rfm.select("customer_id", F.col("segment").alias("rfm_segment")).join(
        cltv.select("customer_id", F.col("segment").alias("value_segment"), "total_purchase", "cltv"),
        on="customer_id", how="inner")
    return (joined.groupBy("rfm_segment", "value_segment")
            .agg(F.count(F.lit(1)).alias("customer_count"),
                 F.sum("total_purchase").alias("total_purchase_sum"),
                 F.avg("cltv").alias("cltv_mean")))
