"""Money arithmetic that is exact to the cent.

Prices are stored as doubles in pounds with at most two decimals. Summing doubles depends on
row order, which changes between runs and can flip ties in rankings, so line amounts are
carried as decimals (pence exact) and only turned into doubles for output.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PRICE_TYPE = "decimal(18,2)"
QUANTITY_TYPE = "decimal(20,0)"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """NaN is a missing value, as in the source systems; Spark would otherwise order it last."""
    c = _col(c)
    return F.nanvl(c, F.lit(None).cast("double"))


def price_decimal(price: str | Column) -> Column:
    return nan_to_null(price).cast(PRICE_TYPE)


def line_amount(quantity: str | Column, price: str | Column) -> Column:
    """quantity × price as an exact decimal; NULL when either is missing or the price is NaN."""
    return _col(quantity).cast(QUANTITY_TYPE) * price_decimal(price)


def money(amount: Column) -> Column:
    """An exact decimal amount as the double written to results."""
    return amount.cast("double")
