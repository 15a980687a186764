"""Cleaning rules for invoice lines.

The standard rules drop lines with any missing field, cancelled invoices and non-positive
quantities. Prediction adds positive prices and an upper cap on quantity and price outliers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from valuelens.functions.money import line_amount, money
from valuelens.operators.quantiles import exact_percentiles_many

# An invoice number containing this letter anywhere is a cancellation (case-sensitive).
CANCELLED_MARKER = "C"
# Outlier limits use the 1st and 99th percentiles and 1.5 times their distance.
OUTLIER_LOW_Q, OUTLIER_HIGH_Q, OUTLIER_FACTOR = 0.01, 0.99, 1.5

AMOUNT = "_vl_amount"


def drop_incomplete(df: DataFrame, subset: list[str] | None = None) -> DataFrame:
    """Drop rows with a NULL (or a NaN in a floating-point column) in any column of ``subset``.

    Written as plain predicates so that the NOT NULL tests reach the Parquet scan.
    """
    columns = subset or df.columns
    kinds = dict(df.dtypes)
    cond = None
    for c in columns:
        test = F.col(c).isNotNull()
        if kinds[c] in ("double", "float"):
            test = test & ~F.isnan(c)
        cond = test if cond is None else cond & test
    return df if cond is None else df.filter(cond)


def drop_cancelled(df: DataFrame, invoice: str = "invoice", marker: str = CANCELLED_MARKER) -> DataFrame:
    """Drop invoices that contain the marker letter; NULL invoices stay."""
    return df.filter(~F.coalesce(F.col(invoice).contains(marker), F.lit(False)))


def keep_positive(df: DataFrame, *cols: str) -> DataFrame:
    cond = None
    for c in cols:
        test = F.col(c) > 0
        cond = test if cond is None else cond & test
    return df.filter(cond)


def with_amount(df: DataFrame, quantity: str = "quantity", price: str = "price") -> DataFrame:
    """Add the exact line amount (decimal) used by every money sum downstream."""
    return df.withColumn(AMOUNT, line_amount(quantity, price))


def clean_lines(lines: DataFrame, positive_price: bool = False) -> DataFrame:
    """Standard cleaning: complete rows, not cancelled, quantity > 0 (and price > 0 if asked).

    Adds the exact decimal amount column used for money sums; :func:`with_line_total` exposes
    it as the ``line_total`` double.
    """
    kept = drop_cancelled(drop_incomplete(lines))
    kept = keep_positive(kept, "quantity", "price") if positive_price else keep_positive(kept, "quantity")
    return with_amount(kept)


def with_line_total(df: DataFrame) -> DataFrame:
    return df.withColumn("line_total", money(F.col(AMOUNT))).drop(AMOUNT)


def outlier_limits_many(df: DataFrame, columns: list[str], low_q: float = OUTLIER_LOW_Q,
                        high_q: float = OUTLIER_HIGH_Q, factor: float = OUTLIER_FACTOR) -> dict[str, dict]:
    """Exact percentile-based limits q_lo − f·d and q_hi + f·d, d = q_hi − q_lo, per column."""
    quantiles = exact_percentiles_many(df, columns, [low_q, high_q])
    limits = {}
    for column in columns:
        lo, hi = quantiles[column][low_q], quantiles[column][high_q]
        if lo is None:
            limits[column] = {"q01": None, "q99": None, "low_limit": None, "up_limit": None}
            continue
        spread = hi - lo
        limits[column] = {"q01": lo, "q99": hi, "low_limit": lo - factor * spread,
                          "up_limit": hi + factor * spread}
    return limits


def outlier_limits(df: DataFrame, column: str, **kwargs) -> dict:
    return outlier_limits_many(df, [column], **kwargs)[column]


def cap_upper(c: str | Column, limit: float | None) -> Column:
    """Replace values above the limit by the limit; NULL stays NULL (unlike ``least``)."""
    c = F.col(c) if isinstance(c, str) else c
    c = c.cast("double")
    if limit is None:
        return c
    return F.when(c > F.lit(limit), F.lit(limit)).otherwise(c)


def cap_lower(c: str | Column, limit: float | None) -> Column:
    """Replace values below the limit by the limit; NULL stays NULL (unlike ``greatest``)."""
    c = F.col(c) if isinstance(c, str) else c
    c = c.cast("double")
    if limit is None:
        return c
    return F.when(c < F.lit(limit), F.lit(limit)).otherwise(c)


def clean_lines_for_prediction(lines: DataFrame, lower: bool = False) -> tuple[DataFrame, dict[str, dict]]:
    """Standard rules plus positive price, then cap quantity and price at their upper limits.

    With ``lower``, values below the lower limits are raised to them as well.

    Returns the capped lines (quantity and price as doubles, ``line_total`` their product) and
    the limits used.
    """
    kept = drop_cancelled(drop_incomplete(lines))
    kept = keep_positive(kept, "quantity", "price")
    limits = outlier_limits_many(kept, ["quantity", "price"])
    capped = (kept.withColumn("quantity", cap_upper("quantity", limits["quantity"]["up_limit"]))
              .withColumn("price", cap_upper("price", limits["price"]["up_limit"])))
    if lower:
        capped = capped.withColumns({c: cap_lower(c, limits[c]["low_limit"]) for c in ("quantity", "price")})
    return capped.withColumn("line_total", F.col("quantity") * F.col("price")), limits
