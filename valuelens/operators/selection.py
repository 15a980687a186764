"""Exact order statistics, percentiles and quantile scores without sorting a table.

The value at a position of the sorted table is found in two passes. The first draws an approximate
grid of percentiles, from which each wanted position gets a bracket of values that surely holds it.
The second counts the rows outside the brackets and keeps only the distinct values inside; sorting
these few gives the exact value. A score is then a comparison with at most a handful of cut points,
so ranks are never joined to the rows. Each group (a market, a month) has its own cut points, and
a group or value that holds a third of all rows is counted before it is shuffled.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from valuelens.session import materialize

# Brackets span about three steps of this grid; the sketch behind it is ten times finer.
GRID = 1_000
ACCURACY = 10 * GRID
# A table of cut points with at most this many rows is broadcast.
BROADCAST_ROWS = 1_000_000


def present(df: DataFrame, column: str) -> Column:
    """NOT NULL, and not NaN for floating-point columns (NaN counts as a missing value)."""
    test = F.col(column).isNotNull()
    return test & ~F.isnan(column) if dict(df.dtypes)[column] in ("double", "float") else test


def values_at(rows: DataFrame, by: list[str], value: str, at: Callable[[DataFrame], DataFrame], positions: int,
              proxy: str | None = None, small: bool = True) -> DataFrame:
    """The values at given positions (from 0) of each group's rows, sorted by ``value``.

    ``at`` takes a table of the groups with their number of rows ``n`` and adds an array ``at`` of
    ``positions`` positions, null where none is wanted. ``proxy`` is a number that never falls when ``value``
    rises, by default the value itself. ``small`` says that the table of groups can be broadcast.
    Gives ``(by, n, place, value, before, offset)``: ``place`` is the index in ``at``, ``before`` the number of
    smaller values, and ``offset`` how many equal values come before the position.
    """
    proxy = proxy or value
    # One text instead of a thousand literals keeps the plan small.
    steps = F.split(F.lit(",".join(str(i / GRID) for i in range(GRID + 1))), ",").cast("array<double>")
    grid = F.percentile_approx(F.col(proxy).cast("double"), steps, ACCURACY)
    groups = at(rows.groupBy(*by).agg(F.count(F.lit(1)).alias("n"), grid.alias("grid")))
    edges = []
    for i in range(positions):
        position = F.col("at")[i]
        low = F.greatest(F.lit(0), F.floor(position * GRID / F.col("n")) - 1).cast("int")
        high = F.least(F.lit(GRID), F.ceil((position + 1) * GRID / F.col("n")) + 1).cast("int")
        edges += [F.col("grid")[low].alias(f"low_{i}"), F.col("grid")[high].alias(f"high_{i}")]
    groups = groups.select(*by, "n", "at", *edges)
    joined = rows.join(F.broadcast(groups) if small else groups, by)
    number = F.col(proxy).cast("double")
    inside, edge = F.lit(False), F.lit(None).cast("double")
    for i in range(positions):
        inside = inside | F.coalesce((number >= F.col(f"low_{i}")) & (number <= F.col(f"high_{i}")), F.lit(False))
        edge = F.greatest(edge, F.when(F.col(f"high_{i}") < number, F.col(f"high_{i}")))
    # Rows between two brackets are counted behind the last value of the lower one.
    counted = (joined.select(*by, "n", "at", inside.alias("inside"), F.when(inside, number).otherwise(edge).alias("edge"), F.when(inside, F.col(value)).alias("value"))
               .groupBy(*by, "n", "at", "edge", "inside", "value").agg(F.count(F.lit(1)).alias("rows")))
    order = Window.partitionBy(*by).orderBy(F.asc_nulls_first("edge"), F.desc("inside"), "value")
    before = F.coalesce(F.sum("rows").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return (counted.withColumn("before", before).select(*by, "n", "value", "before", "rows", F.posexplode("at").alias("place", "position"))
            .filter((F.col("before") <= F.col("position")) & (F.col("position") < F.col("before") + F.col("rows")))
            .withColumn("offset", F.col("position") - F.col("before")).drop("rows", "position"))


def _number_of(df: DataFrame, column: str) -> Column:
    """A number that never falls when ``column`` rises: six bytes of a text behind what all texts share."""
    if df.schema[column].dataType.typeName() != "string":
        return F.col(column).cast("double")
    ends = df.agg(F.min(column), F.max(column)).first()
    shared = len(os.path.commonprefix([(e or "").encode() for e in ends]))
    digits = F.rpad(F.hex(F.substring(F.col(column).cast("binary"), shared + 1, 6)), 12, "0")
    return F.conv(digits, 16, 10).cast("double")


def with_quantile_buckets(df: DataFrame, buckets: dict[str, str], k: int, groups: list[str] | tuple = (),
                          tie_break: dict[str, str] | None = None) -> DataFrame:
    """Add the quantile bucket 1..k of each column of ``buckets`` (column to new name) within ``groups``.

    With rank r among n values, bucket = max(1, (k(r − 1) + n − 2) div (n − 1)), and 1 when n = 1: right-closed
    quantile bins. Equal values share a bucket, except in columns with a ``tie_break``, a unique column by which
    they are ranked. Missing values get NULL. ``df`` is read several times, so it should be checkpointed.
    """
    groups, tie_break = list(groups), tie_break or {}
    by = groups or ["_vl_all"]
    df = df if groups else df.withColumn("_vl_all", F.lit(0))
    small = not groups or df.select(*groups).distinct().count() <= BROADCAST_ROWS
    columns = F.array(*[F.struct(F.lit(c).alias("measure"), F.when(present(df, c), F.col(c).cast("double")).alias("v")) for c in buckets])
    stacked = df.select(*by, F.inline(columns)).filter("v IS NOT NULL")
    # A key is above bucket b when more than floor(b(n - 1) / k) keys are smaller.
    at = F.array(*[F.floor(F.lit(b) * (F.col("n") - 1) / F.lit(k)).cast("long") for b in range(1, k)])
    # A few rows for each group, read again for each tie-break.
    found = materialize(values_at(stacked, [*by, "measure"], "v", lambda g: g.withColumn("at", at), k - 1, small=small))
    cuts = found.groupBy(*by).agg(*[_cut(c, i, "value").alias(f"_vl_{c}_{i}") for c in buckets for i in range(k - 1)])
    for column, unique in tie_break.items():
        ties = _tie_cuts(df, by, found.filter(F.col("measure") == column), column, unique, k, small)
        cuts = cuts.join(F.broadcast(ties) if small else ties, by, "left")
    scored = df.join(F.broadcast(cuts) if small else cuts, by, "left")
    new = []
    for column, name in buckets.items():
        value, bucket = F.col(column).cast("double"), F.lit(1)
        for i in range(k - 1):
            above = value > F.col(f"_vl_{column}_{i}")
            if column in tie_break:
                above = above | ((value == F.col(f"_vl_{column}_{i}")) & (F.col(tie_break[column]) > F.col(f"_vl_tie_{column}_{i}")))
            bucket = bucket + above.cast("int")
        new.append(F.when(present(df, column), bucket).alias(name))
    return scored.select(*[c for c in df.columns if c != "_vl_all"], *new)


def _cut(measure: str, place: int, column: str) -> Column:
    return F.max(F.when((F.col("measure") == measure) & (F.col("place") == place), F.col(column)))


def _tie_cuts(df: DataFrame, by: list[str], found: DataFrame, column: str, unique: str, k: int, small: bool) -> DataFrame:
    """For each cut point of ``column``, the last of its equal rows that still belongs below the cut."""
    offsets = found.groupBy(*by, F.col("value").alias("v")).agg(
        F.array(*[F.max(F.when(F.col("place") == i, F.col("offset"))) for i in range(k - 1)]).alias("at"))
    offsets = F.broadcast(offsets) if small else offsets
    ties = df.select(*by, F.col(column).cast("double").alias("v"), unique, _number_of(df, unique).alias("number"))
    ties = ties.join(offsets.drop("at"), [*by, "v"], "left_semi")
    last = values_at(ties, [*by, "v"], unique, lambda g: g.join(offsets, [*by, "v"]), k - 1, "number", small)
    return last.groupBy(*by).agg(*[F.max(F.when(F.col("place") == i, F.col("value"))).alias(f"_vl_tie_{column}_{i}") for i in range(k - 1)])
