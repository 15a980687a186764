"""Top-k reports with a deterministic order and a 1-based rank column."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: list[Column], k: int, rank_col: str = "top_rank") -> DataFrame:
    """The first ``k`` rows by ``order`` (planned as a per-partition top-k, then one small merge).

    ``order`` must end in a unique key so the result is repeatable. The rank is numbered over
    the ``k`` kept rows only.
    """
    limited = df.orderBy(*order).limit(k)
    return limited.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def preview(df: DataFrame, n: int = 5, order_by: list[Column] | None = None) -> DataFrame:
    """The first ``n`` rows; ordered (and so repeatable) when ``order_by`` is given."""
    return (df.orderBy(*order_by) if order_by else df).limit(n)
