"""Shared steps of the pair operators: saved tables, connected components and block pairs."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from valuelens.session import checkpoint_dir


def save(df: DataFrame, compression: str = "snappy") -> DataFrame:
    """Write a table into the cluster's shared checkpoint folder and read it back.

    Cuts the lineage: a lost executor costs at most the tasks that read the table. Joins know the
    size of a saved table, so a small one is broadcast without shuffling the other side.
    """
    path = f"{checkpoint_dir(df.sparkSession)}/{uuid.uuid4().hex}"
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def components(edges: DataFrame) -> DataFrame:
    """Connected components of an edge table ``(a, b)`` of longs, as ``(node, component)``.

    The component is its smallest node; nodes without an edge do not appear. Alternates large-star
    and small-star steps (Kiveris and others, 2014), each an aggregate and a join, until the
    edges no longer change. No task gathers the neighbours of a node.
    """
    known = None
    current = save(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    while True:
        both = current.union(current.select("b", "a")).toDF("u", "v")
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").select(F.explode(F.array(F.struct(F.col("u").alias("a"), F.col("m").alias("b")), F.struct(F.col("v").alias("a"), F.col("m").alias("b")))).alias("e"))
        current = save(small.select("e.a", "e.b").where("a <> b").distinct())
        state = current.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == known:
            tops = current.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            return current.toDF("node", "component").union(tops)
        known = state


def block_pairs(df: DataFrame, group: str, key: str, block: int) -> DataFrame:
    """Deal the rows of each group out so that any two of them meet in exactly one task cell.

    A group is cut into blocks of about ``block`` rows by a hash of ``key``; the cell of two blocks
    gets the rows of both. Adds ``left`` and ``right`` (the cell) and ``side`` (the row's own
    block). A group of n rows costs n * n / block rows, never its n * n pairs.
    """
    sizes = df.groupBy(group).agg(F.ceil(F.count("*") / F.lit(block)).cast("int").alias("blocks"))
    own = df.join(sizes, group).withColumn("side", F.pmod(F.xxhash64(key), "blocks").cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    return (own.withColumn("other", other)
            .withColumn("left", F.least("side", "other")).withColumn("right", F.greatest("side", "other"))
            .drop("blocks", "other")
            .repartition(group, "left", "right").sortWithinPartitions(group, "left", "right"))


def runs(batches, *keys: str) -> Iterator[pa.Table]:
    """The rows of each key combination, from record batches that are sorted by the keys."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [batch.column(k).to_numpy(zero_copy_only=False) for k in keys]
        change = np.zeros(batch.num_rows - 1, dtype=bool)
        for c in columns:
            change |= c[1:] != c[:-1]
        cuts = [0, *(np.flatnonzero(change) + 1).tolist(), batch.num_rows]
        for start, stop in zip(cuts, cuts[1:]):
            now = tuple(c[start] for c in columns)
            if held and now != last:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(start, stop - start))
            last = now
    if held:
        yield pa.Table.from_batches(held)


def local_roots(n: int, links: Iterator[tuple[int, np.ndarray]]) -> np.ndarray:
    """The smallest item that each of ``n`` items is linked to; an entry links one item to others."""
    root = np.arange(n)
    for i, others in links:
        met = np.unique(np.append(root[others], root[i]))
        if len(met) > 1:
            root[np.isin(root, met)] = met[0]
    return root
