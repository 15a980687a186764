"""Which sale does a cancelled line take back?

Cleaning drops cancellations, but the sales they take back still count as spend. Sales and
cancellations of the same customer, product, price and quantity are put in one order of time, and
the latest sale is carried forward to each cancellation. One window does it, so there is no join on
a range of dates, and a customer with very many lines is spread over its products.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from valuelens.functions.dates import elapsed_days
from valuelens.functions.money import line_amount, money
from valuelens.operators.cleaning import CANCELLED_MARKER, clean_lines, drop_incomplete

SAME = ["customer_id", "stock_code", "price", "units"]
CANCELLED_COLUMNS = ["invoice", "stock_code", "customer_id", "quantity", "price", "invoice_date"]


def cancelled_lines(lines: DataFrame) -> DataFrame:
    """Lines of cancelled invoices with negative quantity and a known customer; they need no description."""
    kept = drop_incomplete(lines.select(*CANCELLED_COLUMNS))
    return kept.filter(F.col("invoice").contains(CANCELLED_MARKER) & (F.col("quantity") < 0))


def match_cancellations(lines: DataFrame) -> DataFrame:
    """Each cancelled line with the latest earlier sale of the same product, price and quantity.

    Of several sales at that time the one with the greatest invoice number counts. A sale may answer
    several cancellations, and repeated cancelled lines each keep their row. Without a sale the
    three sale columns are null.
    """
    sales = (clean_lines(lines).withColumn("units", F.col("quantity"))
             .groupBy(*SAME, "invoice_date").agg(F.max("invoice").alias("sale_invoice"))
             .withColumn("sale", F.struct("sale_invoice", F.col("invoice_date").alias("sale_date"))).drop("sale_invoice"))
    cancelled = cancelled_lines(lines).withColumn("units", -F.col("quantity"))
    stream = cancelled.unionByName(sales, allowMissingColumns=True)
    # A sale at the very time of the cancellation comes before it.
    so_far = (Window.partitionBy(*SAME).orderBy("invoice_date", F.col("sale").isNull())
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    matched = stream.withColumn("sale", F.last("sale", ignorenulls=True).over(so_far)).filter(F.col("quantity").isNotNull())
    return matched.select(
        "invoice", "stock_code", "customer_id", "quantity", "price", "invoice_date", "sale.sale_invoice", "sale.sale_date",
        elapsed_days("sale.sale_date", "invoice_date").alias("days_to_cancel"),
        money(-line_amount("quantity", "price")).alias("cancelled_value"))
