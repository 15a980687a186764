"""Self-join of documents on the Jaccard similarity of their word n-grams.

Documents with the same set of word n-grams form one class. Classes that share a MinHash band meet
as candidates; their MinHash values are compared in steps, and a pair is dropped as soon as the
posterior probability that its similarity reaches the threshold falls below a tolerance (BayesLSH,
Satuluri and Parthasarathy, 2012). The survivors are grouped, and inside each group every pair is
compared exactly, so links and counts are exact and no table of pairs is ever built.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from valuelens.llm import graph
from valuelens.llm import text as tx

WORDS = 5
THRESHOLD = 0.8
#: Posterior probability below which a candidate pair is dropped.
TOLERANCE = 1e-4
HASHES, BAND, STEP = 128, 4, 16
#: Rows of one band compared with each other in one task cell, and documents compared exactly.
BAND_BLOCK, EXACT_BLOCK = 16384, 1024

_draw = np.random.default_rng(11)
_SCALE = _draw.integers(0, 1 << 63, HASHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SHIFT = _draw.integers(0, 1 << 63, HASHES, dtype=np.uint64)


def shingles(column: pa.Array, words: int = WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashed word n-grams of all rows, sorted inside each row, and the rows' offsets.

    A text of fewer words than ``words`` has one n-gram, of all its words; a text without words
    has none.
    """
    data, offsets = tx.buffers(column)
    starts, ends, first = tx.words(data, offsets)
    hashes = tx.stretch_hashes(tx.byte_sums(data), starts, ends)
    counts = np.diff(first)
    whole = np.flatnonzero(tx.window_starts(first, len(starts), words))
    found = tx.window_hashes(hashes, words)[whole]
    rows = np.repeat(np.arange(len(counts)), counts)[whole]
    short = np.flatnonzero((counts > 0) & (counts < words))
    if len(short):
        sums = tx.prefix_sums(hashes)
        found = np.concatenate((found, tx.stretch_hashes(sums, first[short], first[short + 1])))
        rows = np.concatenate((rows, short))
    order = np.lexsort((found, rows))
    found, rows = found[order], rows[order]
    new = np.ones(len(found), dtype=bool)
    new[1:] = (found[1:] != found[:-1]) | (rows[1:] != rows[:-1])
    return found[new], np.searchsorted(rows[new], np.arange(len(counts) + 1))


def signatures(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """MinHash values of each non-empty row, as a matrix of 32-bit integers."""
    out = np.empty((len(offsets) - 1, HASHES), np.uint32)
    for k in range(HASHES):
        out[:, k] = np.minimum.reduceat((values * _SCALE[k] + _SHIFT[k]) >> np.uint64(32), offsets[:-1])
    return out


def _needed_matches(threshold: float, tolerance: float) -> list[int]:
    """Least matches after each step that leave P(similarity >= threshold) at the tolerance.

    With a uniform prior the posterior after m matches of n is the binomial tail P(Bin(n+1, t) <= m).
    """
    needed = []
    for n in range(STEP, HASHES + 1, STEP):
        tail, m = 0.0, -1
        while tail < tolerance:
            m += 1
            tail += math.comb(n + 1, m) * threshold**m * (1 - threshold)**(n + 1 - m)
        needed.append(m)
    return needed


def _as_matrix(column: pa.ChunkedArray, dtype, width: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype).reshape(-1, width)


def _document_sets(docs: DataFrame) -> DataFrame:
    def describe(batches):
        for part in tx.slices(batches):
            values, offsets = shingles(part.column("text"))
            blank = np.diff(offsets) == 0
            keys, found = np.zeros(len(blank), np.int64), [None] * len(blank)
            if not blank.all():
                some = np.flatnonzero(~blank)
                at = np.append(offsets[some], len(values))
                keys[some] = tx.mix(np.add.reduceat(tx.mix(values), at[:-1])).view(np.int64)
                for i, x in zip(some.tolist(), signatures(values, at)):
                    found[i] = x.tobytes()
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(keys, mask=blank), pa.array(found, pa.binary())], ["doc_id", "set_key", "signature"])

    return docs.select("doc_id", "text").mapInArrow(describe, "doc_id long, set_key long, signature binary")


def _candidate_links(sets: DataFrame, threshold: float, tolerance: float) -> DataFrame:
    """Edges that connect all candidate pairs which survive the pruning."""
    def bands(batches):
        for batch in batches:
            if batch.num_rows:
                parts = _as_matrix(batch.column("signature"), np.uint64, HASHES // 2).reshape(-1, HASHES // BAND, BAND // 2)
                keys = tx.mix(tx.mix(parts[:, :, 0]) + parts[:, :, 1]) + np.arange(HASHES // BAND, dtype=np.uint64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(tx.mix(keys).reshape(-1).view(np.int64)),
                     pa.array(np.repeat(batch.column("set_key").to_numpy(), HASHES // BAND))], ["band", "set_key"])

    needed = _needed_matches(threshold, tolerance)

    def link(batches):
        for run in graph.runs(batches, "band", "left", "right"):
            found, keys = _as_matrix(run["signature"], np.uint32, HASHES), run["set_key"].to_numpy()
            waiting, ready, links = np.arange(1, len(keys)), [0], []
            while len(waiting):
                if not ready:
                    ready, waiting = [int(waiting[0])], waiting[1:]
                at = ready.pop()
                near, matches = waiting, np.zeros(len(waiting), np.int32)
                for k, least in enumerate(needed):
                    cut = slice(k * STEP, (k + 1) * STEP)
                    matches = matches + (found[near, cut] == found[at, cut]).sum(axis=1)
                    near, matches = near[matches >= least], matches[matches >= least]
                if len(near):
                    links.append((np.full(len(near), keys[at]), keys[near]))
                    ready.extend(near.tolist())
                    waiting = np.setdiff1d(waiting, near, assume_unique=True)
            if links:
                a, b = (np.concatenate(x) for x in zip(*links))
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    members = sets.select("set_key", "signature").mapInArrow(bands, "band long, set_key long")
    shared = members.groupBy("band").agg(
        F.count("*").alias("n"), F.bit_xor(F.xxhash64("set_key")).alias("who"), F.min("set_key").alias("first")).where("n > 1")
    once = shared.groupBy("who", "n", "first").agg(F.min("band").alias("band")).select("band")
    meeting = members.join(once, "band").join(sets, "set_key")
    return graph.block_pairs(meeting, "band", "set_key", BAND_BLOCK).select(
        "band", "left", "right", "set_key", "signature").mapInArrow(link, "a long, b long")


def _exact_links(members: DataFrame, threshold: float) -> DataFrame:
    """Exact link counts inside each candidate group, and a root that each class is linked to."""
    def compare(batches):
        for run in graph.runs(batches, "component", "left", "right"):
            run = run.take(np.unique(run["set_key"].to_numpy(), return_index=True)[1])
            keys, side = run["set_key"].to_numpy(), run["side"].to_numpy()
            copies = run["copies"].to_numpy()
            sets = [np.frombuffer(x, np.uint64) for x in run["shingles"].to_pylist()]
            sizes = np.array([len(x) for x in sets])
            values, ids = np.unique(np.concatenate(sets), return_inverse=True)
            owner = np.repeat(np.arange(len(sets)), sizes)
            order = np.argsort(ids, kind="stable")
            holders, at = owner[order], np.searchsorted(ids[order], np.arange(len(values) + 1))
            begins = np.concatenate(([0], np.cumsum(sizes)))
            within = run["left"][0].as_py() == run["right"][0].as_py()
            links, pairs = np.zeros(len(sets), np.int64), []
            for i in range(len(sets)):
                if not within and side[i] != run["left"][0].as_py():
                    continue
                own = ids[begins[i]:begins[i + 1]]
                counts = at[own + 1] - at[own]
                spread = np.repeat(at[own] - np.concatenate(([0], np.cumsum(counts)[:-1])), counts) + np.arange(counts.sum())
                shared = np.bincount(holders[spread], minlength=len(sets))
                near = shared >= threshold * (sizes + sizes[i] - shared) - 1e-9
                near &= (np.arange(len(sets)) > i) if within else side != side[i]
                near = np.flatnonzero(near)
                links[i] += copies[near].sum()
                links[near] += copies[i]
                pairs.append((i, near))
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys), pa.array(keys[graph.local_roots(len(sets), pairs)]), pa.array(links)], ["a", "b", "links"])

    return graph.block_pairs(members, "component", "set_key", EXACT_BLOCK).select(
        "component", "left", "right", "side", "set_key", "copies", "shingles").mapInArrow(compare, "a long, b long, links long")


def _keys(column: pa.Array) -> tuple[list[np.ndarray], pa.Array]:
    """The n-gram sets of the rows and the key that names each set (null: an empty set)."""
    values, offsets = shingles(column)
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(tx.mix(values))))[offsets]
    return [values[a:b] for a, b in zip(offsets, offsets[1:])], pa.array(tx.mix(np.diff(sums)).view(np.int64), mask=np.diff(offsets) == 0)


def _classify(docs: DataFrame, threshold: float, tolerance: float) -> tuple[DataFrame, DataFrame]:
    """Every row's ``doc_id`` and ``set_key`` (null: no words), and what is known of each set.

    The sets' table has ``set_key``, ``first_id``, ``root`` (names the class) and ``n_links``.
    """
    found = graph.save(_document_sets(docs))
    filled = found.where("set_key is not null")
    sets = graph.save(filled.groupBy("set_key").agg(
        F.min("doc_id").alias("first_id"), F.count("*").alias("copies"), F.first("signature").alias("signature")))
    coarse = graph.components(_candidate_links(sets.select("set_key", "signature"), threshold, tolerance))

    def read_sets(batches):
        for part in tx.slices(batches):
            raw, keys = _keys(part.column("text"))
            same = pc.fill_null(pc.equal(keys, part.column("set_key")), False)
            part = part.drop_columns(["text"]).append_column("shingles", pa.array([x.tobytes() for x in raw], pa.binary()))
            yield part.filter(same)

    wanted = coarse.withColumnRenamed("node", "set_key").join(sets.drop("signature"), "set_key")
    texts = docs.select(F.col("doc_id").alias("first_id"), "text")
    members = texts.join(wanted, "first_id").select("component", "set_key", "copies", "text").mapInArrow(
        read_sets, "component long, set_key long, copies long, shingles binary")
    links = graph.save(_exact_links(graph.save(members), threshold))
    linked = links.groupBy(F.col("a").alias("set_key")).agg(F.sum("links").alias("links"))
    groups = graph.components(links.select("a", "b")).toDF("set_key", "root")
    classes = sets.select("set_key", "first_id", "copies").join(linked, "set_key", "left").join(groups, "set_key", "left")
    return found.select("doc_id", "set_key"), graph.save(classes.select(
        "set_key", "first_id", F.coalesce("root", "set_key").alias("root"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")))


def near_duplicates(docs: DataFrame, threshold: float = THRESHOLD, tolerance: float = TOLERANCE) -> DataFrame:
    """One row for each document: ``doc_id``, ``class_id`` and ``n_links``.

    ``n_links`` is the number of other documents whose n-gram sets have a Jaccard similarity of at
    least ``threshold`` with this one, copies included; ``class_id`` is the smallest ``doc_id``
    that can be reached over such links. Null, empty and blank texts link with nothing. Repeated
    rows count as documents of their own; rows without an id link only with copies. Columns other
    than ``doc_id`` and ``text`` are ignored.
    """
    rows, classes = _classify(docs, threshold, tolerance)
    lowest = classes.groupBy("root").agg(F.min("first_id").alias("class_id"))
    classes = classes.join(lowest, "root").select("set_key", "class_id", "n_links")
    alone = rows.where("set_key is null").select("doc_id", F.col("doc_id").alias("class_id"), F.lit(0).cast("long").alias("n_links"))
    return rows.join(classes, "set_key").select("doc_id", "class_id", "n_links").union(alone)


def without_near_duplicates(docs: DataFrame, threshold: float = THRESHOLD, tolerance: float = TOLERANCE) -> DataFrame:
    """The documents with all their columns, one for each class: the one with the smallest id.

    Texts without words are no duplicates of each other and all stay, as do rows without an id.
    """
    rows, classes = _classify(docs, threshold, tolerance)
    first = classes.groupBy("root").agg(F.min(F.struct("first_id", "set_key")).alias("first")).select(
        F.col("first.first_id").alias("doc_id"), F.col("first.set_key").alias("set_key"), F.lit(True).alias("kept"))
    ids = graph.save(rows.join(first, ["doc_id", "set_key"], "left").groupBy("doc_id").agg(
        F.count("*").alias("n"), F.bool_and(F.col("set_key").isNull() | F.coalesce("kept", F.lit(False))).alias("kept")))
    out = docs.join(ids.where("n > 1 or not kept").select("doc_id"), "doc_id", "left_anti").select(docs.columns)
    several = ids.where("n > 1 and doc_id is not null").select("doc_id")
    if several.isEmpty():
        return out

    def name_sets(batches):
        for part in tx.slices(batches):
            yield pa.RecordBatch.from_arrays([_keys(part.column("text"))[1], part.column("document")], ["set_key", "document"])

    shared = docs.join(several, "doc_id", "left_semi").select("text", F.struct(*docs.columns).alias("document"))
    shared = graph.save(shared.mapInArrow(name_sets, f"set_key long, document {shared.schema['document'].dataType.simpleString()}"))
    chosen = (shared.withColumn("doc_id", F.col("document.doc_id")).join(first, ["doc_id", "set_key"], "left_semi")
              .dropDuplicates(["doc_id", "set_key"]))
    for part in (chosen, shared.where("set_key is null")):
        out = out.union(part.select(*(F.col(f"document.{c}") for c in docs.columns)))
    return out
