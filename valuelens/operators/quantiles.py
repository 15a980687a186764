"""Exact and approximate percentiles of numeric columns.

Exact percentiles interpolate linearly at position p·(n−1) of the n sorted values. Spark's
``percentile`` aggregate keeps every distinct value in one buffer per group, which does not hold
for a column like a customer id on a very large table; here the few values at the wanted positions
are found by :func:`valuelens.operators.selection.values_at`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from valuelens.functions.money import nan_to_null
from valuelens.operators.selection import values_at

# Accuracy of approximate percentiles: rank error at most n / APPROX_ACCURACY.
APPROX_ACCURACY = 10_000


def _lerp(lo: float, hi: float, t: float) -> float:
    """Linear interpolation in the form NumPy uses for its default percentile method."""
    diff = hi - lo
    return hi - diff * (1.0 - t) if t >= 0.5 else lo + diff * t


def exact_percentiles_many(df: DataFrame, columns: list[str], probs: list[float]) -> dict[str, dict[float, float | None]]:
    """Percentiles of several columns in shared passes (NULL and NaN ignored), interpolated at p·(n−1)."""
    each = F.array(*[F.struct(F.lit(c).alias("name"), nan_to_null(F.col(c).cast("double")).alias("v")) for c in columns])
    stacked = df.select(F.inline(each)).filter(F.col("v").isNotNull())
    around = [f(F.lit(p) * (F.col("n") - 1)).cast("long") for p in probs for f in (F.floor, F.ceil)]

    result: dict[str, dict[float, float | None]] = {c: {p: None for p in probs} for c in columns}
    found: dict[str, dict[int, tuple]] = {}
    for row in values_at(stacked, ["name"], "v", lambda g: g.withColumn("at", F.array(*around)), len(around)).collect():
        found.setdefault(row["name"], {})[row["place"]] = (row["value"], row["before"] + row["offset"], row["n"])
    for name, places in found.items():
        for i, p in enumerate(probs):
            (low, position, n), (high, _, _) = places[2 * i], places[2 * i + 1]
            result[name][p] = _lerp(low, high, p * (n - 1) - position)
    return result


def exact_percentiles(df: DataFrame, column: str, probs: list[float]) -> dict[float, float | None]:
    """Percentiles of one column (NULL and NaN ignored), interpolated at p·(n−1)."""
    return exact_percentiles_many(df, [column], probs)[column]


def approx_percentiles(df: DataFrame, columns: list[str], probs: list[float],
                       accuracy: int = APPROX_ACCURACY) -> dict[str, list[float | None]]:
    """Approximate percentiles of several columns in one pass (each result is a column value)."""
    aggs = [F.percentile_approx(nan_to_null(F.col(c).cast("double")), list(probs), accuracy).alias(c)
            for c in columns]
    row = df.agg(*aggs).first()
    return {c: (list(row[c]) if row[c] is not None else [None] * len(probs)) for c in columns}
