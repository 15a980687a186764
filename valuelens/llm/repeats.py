"""Find every item of a corpus that lies in a window whose content also starts somewhere else.

Items are words or bytes. Each window is named by its least k-mer (its minimizer), so equal windows
share their node, and the windows of one node at one place form a stretch. A stretch that occurs
twice is repeated as a whole. Only nodes with differing stretches need a closer look: one copy of
each is brought together with the others of its node, and their windows are compared one by one.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from valuelens.llm import graph
from valuelens.llm import text as tx

_PLACE = np.uint64((1 << 28) - 1)
#: Text compared at a time in a task; a single node may exceed it.
CHUNK = 4 << 20
#: Differing stretches of a node that one task compares; windows of larger nodes are counted by Spark.
NODE_STRETCHES = 50_000


@dataclass(frozen=True)
class Units:
    """How texts fall into items, how long a window is and how long the k-mers that name it are.

    ``split`` gives each item's value, the rows' first items, and each item's first and last byte.
    ``shared(pieces, units)`` gives row and place of the windows that occur twice in a column of
    pieces; unless another way is given, windows are compared by their hashes.
    """

    split: Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]
    window: int
    kmer: int
    shared: Callable[[pa.Array, Units], tuple[np.ndarray, np.ndarray]] | None = None


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    starts, ends, first = tx.words(data, offsets)
    return tx.stretch_hashes(tx.byte_sums(data), starts, ends), first, starts, ends


def single_bytes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    place = np.arange(len(data))
    return tx.byte_values(data), offsets, place, place + 1


def _least(values: np.ndarray, size: int) -> np.ndarray:
    """The least of every ``size`` consecutive values."""
    reach = 1
    while 2 * reach <= size:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    return np.minimum(values[:len(values) - (size - reach)], values[size - reach:]) if size > reach else values


def stretches(values: np.ndarray, first: np.ndarray, units: Units) -> tuple[np.ndarray, ...]:
    """For each stretch: its first window, its windows, its node and the hash of its content."""
    none = np.zeros(0, np.int64)
    starts = np.flatnonzero(tx.window_starts(first, len(values), units.window))
    if not len(starts):
        return none, none, none, none
    sums = tx.prefix_sums(values)
    begins = np.arange(len(values) - units.kmer + 1)
    nodes = tx.stretch_hashes(sums, begins, begins + units.kmer)
    place = (_least(nodes & ~_PLACE | begins.astype(np.uint64), units.window - units.kmer + 1)[starts] & _PLACE).astype(np.int64)
    new = np.flatnonzero(np.concatenate(([True], (place[1:] != place[:-1]) | (starts[1:] != starts[:-1] + 1))))
    last = np.append(new[1:], len(starts)) - 1
    content = tx.stretch_hashes(sums, starts[new], starts[last] + units.window)
    return starts[new], last - new + 1, (nodes[place[new]] >> np.uint64(33)).astype(np.int64), content.view(np.int64)


def _places(texts: DataFrame, units: Units) -> DataFrame:
    def describe(batches):
        for part in tx.slices(batches, max_bytes=1 << 20):
            values, first, _, _ = units.split(*tx.buffers(part.column("text")))
            start, windows, node, content = stretches(values, first, units)
            row = np.searchsorted(first, start, side="right") - 1
            yield pa.RecordBatch.from_arrays(
                [pa.array(part.column("text_key").to_numpy()[row]), pa.array((start - first[row]).astype(np.int32)),
                 pa.array(windows.astype(np.int32)), pa.array(node.astype(np.int32)), pa.array(content)],
                ["text_key", "start", "windows", "node", "content"])

    return texts.mapInArrow(describe, "text_key long, start int, windows int, node int, content long")


def _hashed_windows(column: pa.Array, units: Units) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, place and hash of every window of the texts."""
    values, first, _, _ = units.split(*tx.buffers(column))
    at = np.flatnonzero(tx.window_starts(first, len(values), units.window))
    row = np.searchsorted(first, at, side="right") - 1
    return row, at - first[row], tx.stretch_hashes(tx.prefix_sums(values), at, at + units.window)


def _equal_hashes(column: pa.Array, units: Units) -> tuple[np.ndarray, np.ndarray]:
    row, at, hashes = _hashed_windows(column, units)
    twice = tx.repeated(hashes)
    return row[twice], at[twice]


def anchors(values: np.ndarray, first: np.ndarray, units: Units) -> np.ndarray:
    """Where the k-mer that names a stretch lies in it; each row must be one whole stretch."""
    begins = np.arange(len(values) - units.kmer + 1)
    nodes = tx.stretch_hashes(tx.prefix_sums(values), begins, begins + units.kmer) & ~_PLACE | begins.astype(np.uint64)
    ends = first[:-1] + units.window - units.kmer + 1
    least = np.minimum.reduceat(np.append(nodes, ~np.uint64(0)), np.stack((first[:-1], ends), axis=1).ravel())[::2]
    return (least & _PLACE).astype(np.int64) - first[:-1]


def _shared_windows(pieces: DataFrame, units: Units) -> DataFrame:
    """First and last repeated window of each stretch, among the differing ones of its node."""
    names = ["node", "content", "low", "high"]

    def compare(batches):
        def look(held: list[pa.Table]) -> pa.RecordBatch:
            table = pa.concat_tables(held).combine_chunks()
            row, at = (units.shared or _equal_hashes)(table["piece"].chunk(0), units)
            low, high = np.full(table.num_rows, np.iinfo(np.int32).max, np.int32), np.full(table.num_rows, -1, np.int32)
            np.minimum.at(low, row, at.astype(np.int32))
            np.maximum.at(high, row, at.astype(np.int32))
            found = high >= 0
            return pa.RecordBatch.from_arrays([pa.array(table[k].to_numpy()[found]) for k in names[:2]] + [pa.array(low[found]), pa.array(high[found])], names)

        held, size = [], 0
        for run in graph.runs(batches, "node"):
            if size + run.nbytes > CHUNK and held:
                yield look(held)
                held, size = [], 0
            held.append(run)
            size += run.nbytes
        if held:
            yield look(held)

    def hashed(batches):
        for part in tx.slices(batches, "piece", 1 << 18):
            row, at, hashes = _hashed_windows(part.column("piece"), units)
            yield pa.RecordBatch.from_arrays(
                [part.column(k).take(pa.array(row)) for k in names[:2]] + [pa.array(at.astype(np.int32)), pa.array(hashes.view(np.int64))], [*names[:2], "at", "hash"])

    columns = ["node", "content", "piece"]
    usual = pieces.where(F.col("differing") <= NODE_STRETCHES).select(columns).repartition("node").sortWithinPartitions("node")
    found = usual.mapInArrow(compare, "node int, content long, low int, high int")
    large = pieces.where(F.col("differing") > NODE_STRETCHES).select(columns)
    if large.isEmpty():
        return found
    windows = graph.save(large.mapInArrow(hashed, "node int, content long, at int, hash long"))
    twice = windows.groupBy("hash").count().where("count > 1")
    return found.union(windows.join(twice, "hash").groupBy("node", "content").agg(F.min("at"), F.max("at")))


def repeated_items(docs: DataFrame, units: Units) -> DataFrame:
    """``text_key`` and ``cuts``: for each text with repeats, the item ranges they cover.

    ``text_key`` is ``xxhash64(text)``, so copies of a text share their row. ``cuts`` is an array of
    ``(from, to)``, which may overlap.
    """
    texts = docs.where("text is not null").select(F.xxhash64("text").alias("text_key"), "text")
    places = graph.save(_places(texts, units))
    kinds = places.groupBy("node", "content").agg(
        F.count("*").alias("n"), F.min(F.struct("text_key", "start", "windows")).alias("at"))
    kinds = graph.save(kinds.withColumn("differing", F.count("*").over(Window.partitionBy("node"))).where("n > 1 or differing > 1"))

    def cut_out(batches):
        for part in tx.slices(batches):
            data, offsets = tx.buffers(part.column("text"))
            _, first, begins, ends = units.split(data, offsets)
            wanted = part.column("wanted")
            row = np.repeat(np.arange(part.num_rows), wanted.value_lengths().to_numpy())
            about = wanted.flatten()
            start = first[row] + about.field("start").to_numpy()
            stop = start + about.field("windows").to_numpy() + units.window - 2
            inside = stop < first[row + 1]
            raw = data.tobytes()
            pieces = [raw[a:b] for a, b in zip(begins[start[inside]].tolist(), ends[stop[inside]].tolist())]
            keep = pa.array(inside)
            yield pa.RecordBatch.from_arrays(
                [about.field(k).filter(keep) for k in ("node", "content", "differing")] + [pa.array(pieces, pa.binary())], ["node", "content", "differing", "piece"])

    unclear = kinds.where("differing > 1").select(
        "at.text_key", F.struct("at.start", "at.windows", "node", "content", "differing").alias("one"))
    wanted = unclear.groupBy("text_key").agg(F.collect_list("one").alias("wanted"))
    pieces = graph.save(texts.join(wanted, "text_key").select("text", "wanted").mapInArrow(
        cut_out, "node int, content long, differing long, piece binary").dropDuplicates(["node", "content"]))
    partly = _shared_windows(pieces, units)
    whole = kinds.where("n > 1").select("node", "content", F.lit(0).alias("low"), (F.col("at.windows") - 1).alias("high"))
    some = partly.join(kinds.where("n > 1"), ["node", "content"], "left_anti")
    cut = F.struct((F.col("start") + F.col("low")).alias("from"), (F.col("start") + F.col("high") + units.window).alias("to"))
    return places.join(whole.union(some), ["node", "content"]).groupBy("text_key").agg(F.collect_set(cut).alias("cuts"))


def without_repeats(docs: DataFrame, units: Units, describe: Callable, schema: str) -> DataFrame:
    """Apply ``describe(data, split, removed)`` to the texts, where ``removed`` marks the repeated items.

    It returns the arrays of the columns that ``schema`` names after ``doc_id``.
    """
    cuts = graph.save(repeated_items(docs, units))

    def rest(batches):
        names = ["doc_id", *(c.split()[0] for c in schema.split(", "))]
        for part in tx.slices(batches):
            data, offsets = tx.buffers(part.column("text"))
            split = units.split(data, offsets)
            change, found = np.zeros(len(split[0]) + 1, np.int32), part.column("cuts")
            row = np.repeat(np.arange(part.num_rows), np.nan_to_num(found.value_lengths().to_numpy(zero_copy_only=False)).astype(int))
            about = found.flatten()
            np.add.at(change, split[1][row] + about.field("from").to_numpy(), 1)
            np.add.at(change, split[1][row] + about.field("to").to_numpy(), -1)
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), *describe(data, split, np.cumsum(change[:-1]) > 0)], names)

    joined = docs.select("doc_id", "text", F.xxhash64("text").alias("text_key")).join(cuts, "text_key", "left")
    return joined.select("doc_id", "text", "cuts").mapInArrow(rest, f"doc_id long, {schema}")
