"""Realised lifetime value of customers by the month of their first purchase."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from valuelens.functions.dates import start_of_month
from valuelens.functions.money import money
from valuelens.operators.cleaning import AMOUNT, clean_lines
from valuelens.session import materialize


def cohort_lifetime_value(lines: DataFrame) -> DataFrame:
    """Active customers, spend and value so far of every first-purchase month in every later month.

    The grid is complete: months in which a cohort bought nothing have rows with zeros. Lines are
    summed per customer and month before they are shuffled; all later steps work on those sums.
    """
    months = (clean_lines(lines).groupBy("customer_id", start_of_month("invoice_date").alias("month"))
              .agg(F.sum(AMOUNT).alias("spend")))
    first = F.min("month").over(Window.partitionBy("customer_id"))
    # At most one row for each pair of months.
    cells = materialize(months.withColumn("cohort", first).groupBy("cohort", "month")
                        .agg(F.count(F.lit(1)).alias("active"), F.sum("spend").alias("spend")))
    latest = F.lit(cells.agg(F.max(F.col("month").cast("date"))).first()[0]).cast("date")
    # Every customer is active in the month of its first purchase.
    sizes = cells.filter(F.col("cohort") == F.col("month")).select("cohort", F.col("active").alias("cohort_size"))
    start = F.col("cohort").cast("date")
    grid = (sizes.withColumn("month", F.explode(F.sequence(start, latest, F.expr("INTERVAL 1 MONTH"))))
            .withColumn("month", F.col("month").cast("timestamp_ntz")))
    so_far = Window.partitionBy("cohort").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    spend, active = F.coalesce("spend", F.lit(0)), F.coalesce("active", F.lit(0)).cast("long")
    return (grid.join(cells, ["cohort", "month"], "left")
            .withColumn("total", F.sum(spend).over(so_far))
            .select(start.alias("cohort_month"),
                    F.months_between(F.col("month").cast("date"), start).cast("int").alias("month_number"),
                    "cohort_size", active.alias("active_customers"), (active / F.col("cohort_size")).alias("retention_rate"),
                    money(spend).alias("spend"), (money(F.col("total")) / F.col("cohort_size")).alias("cumulative_value")))
