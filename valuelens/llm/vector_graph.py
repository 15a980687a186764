"""Near-duplicate embeddings by hierarchical navigable small-world graphs (Malkov and Yashunin, 2016).

Vectors of a label are cut into shards; each shard gets a graph, and every vector of the label is
searched in every shard. A part of the searches is audited against a full comparison, in which every
group of linked vectors counts the same; the beam widens until all but a small share is found, and a
shard with too few audited groups is compared in full. Vectors joined by links found this way form
groups, and inside each group all pairs are compared in double precision, which gives exact counts.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from valuelens.llm import graph
from valuelens.llm import text as tx

THRESHOLD = 0.98
#: Vectors of a graph, and vectors compared with each other in one task cell.
SHARD, EXACT_BLOCK = 8192, 2048
#: Links of a new vector; a vector keeps twice as many at most.
DEGREE = 12
#: First beam width, share of searches audited, share of their links to be found, and groups an audit needs.
BEAM, AUDITED, RECALL, LEAST_GROUPS = 16, 1 / 50, 0.99, 20
#: Searches that advance together.
TOGETHER = 512


def _beam(vectors: np.ndarray, links: np.ndarray, queries: np.ndarray, entry: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The best ``width`` vectors found for each query, best first, with their similarities (-2: none)."""
    ids, near = [], []
    for cut in range(0, len(queries), TOGETHER):
        q, start = queries[cut:cut + TOGETHER], entry[cut:cut + TOGETHER]
        row = np.arange(len(q))
        seen = np.zeros((len(q), len(vectors) + 1), dtype=bool)
        seen[:, -1] = seen[row, start] = True
        best, similar = np.full((len(q), width), -1), np.full((len(q), width), -2.0, np.float32)
        best[:, 0], similar[:, 0] = start, np.einsum("ij,ij->i", vectors[start], q)
        waiting = np.zeros((len(q), width), dtype=bool)
        waiting[:, 0] = True
        while len(active := np.flatnonzero(waiting.any(axis=1))):
            pick = waiting[active].argmax(axis=1)
            waiting[active, pick] = False
            new = links[best[active, pick]]
            fresh = ~seen[active[:, None], new]
            seen[active[:, None], new] = True
            found = np.where(fresh, np.einsum("ijk,ik->ij", vectors[np.minimum(new, len(vectors) - 1)], q[active]), -2.0).astype(np.float32)
            every = np.concatenate((similar[active], found), axis=1)
            order = np.argsort(-every, axis=1, kind="stable")[:, :width]
            similar[active] = np.take_along_axis(every, order, 1)
            best[active] = np.take_along_axis(np.concatenate((best[active], np.where(fresh, new, -1)), axis=1), order, 1)
            waiting[active] = np.take_along_axis(np.concatenate((waiting[active], fresh), axis=1), order, 1)
        ids.append(best)
        near.append(similar)
    return np.concatenate(ids), np.concatenate(near)


class SmallWorld:
    """Layers of links over the same vectors; each layer holds about one in ``DEGREE`` of the one below."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors.astype(np.float32)
        draw = np.random.default_rng(len(vectors))
        level = (-np.log(1 - draw.random(len(vectors))) / np.log(DEGREE)).astype(int)
        self.top, self.layers = int(level.argmax()), []
        for at in range(level.max(), -1, -1):
            members = np.flatnonzero(level >= at)
            order = members[np.argsort(-level[members], kind="stable")]
            order = np.concatenate(([self.top], order[order != self.top]))
            entry = self._descend(self.vectors[order])
            self.layers.append(self._connect(order, entry))

    def _descend(self, queries: np.ndarray) -> np.ndarray:
        entry = np.full(len(queries), self.top)
        for links in self.layers:
            entry = _beam(self.vectors, links, queries, entry, 1)[0][:, 0]
        return entry

    def _connect(self, order: np.ndarray, entry: np.ndarray) -> np.ndarray:
        """Insert the vectors in turn, in batches no larger than what is already linked."""
        n = len(self.vectors)
        links, near = np.full((n, 2 * DEGREE), n), np.full((n, 2 * DEGREE), -2.0, np.float32)
        inserted = np.zeros(n, dtype=bool)
        inserted[order[0]] = True
        done = 1
        while done < len(order):
            batch = order[done:2 * done]
            start = np.where(inserted[entry[done:2 * done]], entry[done:2 * done], self.top)
            found, similar = _beam(self.vectors, links, self.vectors[batch], start, 2 * DEGREE)
            found, similar = found[:, :DEGREE], similar[:, :DEGREE]
            links[batch, :DEGREE], near[batch, :DEGREE] = np.where(found >= 0, found, n), similar
            source, target, value = np.repeat(batch, found.shape[1]), found.ravel(), similar.ravel()
            keep = target >= 0
            source, target, value = source[keep], target[keep], value[keep]
            rank = np.lexsort((-value, target))
            source, target, value = source[rank], target[rank], value[rank]
            place = np.arange(len(target)) - np.searchsorted(target, target)
            first = place < DEGREE
            wide, close = np.full((n, DEGREE), n), np.full((n, DEGREE), -2.0, np.float32)
            wide[target[first], place[first]], close[target[first], place[first]] = source[first], value[first]
            met = np.unique(target)
            every = np.concatenate((near[met], close[met]), axis=1)
            best = np.argsort(-every, axis=1, kind="stable")[:, :2 * DEGREE]
            links[met] = np.take_along_axis(np.concatenate((links[met], wide[met]), axis=1), best, 1)
            near[met] = np.take_along_axis(every, best, 1)
            inserted[batch] = True
            done += len(batch)
        return links

    def search(self, queries: np.ndarray, width: int) -> np.ndarray:
        """Indexes of the nearest vectors found for each query (-1: none)."""
        queries = queries.astype(np.float32)
        return _beam(self.vectors, self.layers[-1], queries, self._descend(queries), width)[0]


def linked(index: np.ndarray, queries: np.ndarray, own: np.ndarray, threshold: float) -> np.ndarray:
    """Roots that join every vector with those it is linked to; queries follow the index.

    ``own`` is each query's place in the index, or -1. The beam widens until the audited queries find
    enough of their links, on average over their groups; a beam as wide as the index compares everything.
    """
    n = len(index)
    audit = np.arange(0, len(queries), int(1 / AUDITED))
    truth = queries[audit] @ index.T >= threshold
    truth[np.flatnonzero(own[audit] >= 0), own[audit][own[audit] >= 0]] = False
    some = np.flatnonzero(truth.any(axis=1))
    groups, group = np.unique(graph.local_roots(n + len(some), ((n + i, np.flatnonzero(truth[k])) for i, k in enumerate(some)))[n:], return_inverse=True)
    width = BEAM if len(groups) >= LEAST_GROUPS else n
    world = SmallWorld(index) if width < n else None
    while True:
        if width >= n:
            near = (np.flatnonzero(row) for cut in range(0, len(queries), TOGETHER) for row in queries[cut:cut + TOGETHER] @ index.T >= threshold)
        else:
            found = world.search(queries, width)
            near = (f[(f >= 0) & (index[f] @ q >= threshold)] for f, q in zip(found, queries))
        root = graph.local_roots(n + len(queries), ((n + i, np.append(x, own[i]) if own[i] >= 0 else x) for i, x in enumerate(near)))
        met = root[n + audit][:, None] == root[None, :n]
        if width >= n:
            return root
        found = (truth & met)[some].sum(axis=1) / truth[some].sum(axis=1)
        if (np.bincount(group, found) / np.bincount(group)).mean() >= RECALL:
            return root
        width *= 4


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    """Unit vectors in double precision from rows of bytes."""
    return np.frombuffer(b"".join(column.to_pylist()), np.float64).reshape(len(column), -1)


def _unit_vectors(table: DataFrame) -> DataFrame:
    def normalise(batches):
        for batch in batches:
            keys, units = [], []
            for x in batch.column("embedding").to_pylist():
                v = np.array([np.nan if c is None else c for c in x] if x else [np.nan], np.float64)
                size = np.abs(v).max()
                v = v / size if np.isfinite(size) and size > 0 else v * np.nan
                units.append((v / np.linalg.norm(v)).tobytes() if np.isfinite(v).all() else None)
            names = ["vec_id", "label", "unit"]
            yield pa.RecordBatch.from_arrays([batch.column("vec_id").cast(pa.int64()), batch.column("label").cast(pa.int64()), pa.array(units, pa.binary())], names)

    return table.select("vec_id", "label", "embedding").mapInArrow(normalise, "vec_id long, label long, unit binary")


def near_duplicates(table: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """One row for each vector: ``vec_id``, ``n_links``, ``component_id`` and ``kept``.

    Vectors are linked when their labels are equal and not null, their lengths are equal and their
    cosine is at least ``threshold``. ``n_links`` counts the other vectors linked directly, copies
    included; ``component_id`` is the smallest ``vec_id`` reachable over links, and ``kept`` marks it.
    Vectors that are null, empty or zero or hold null or non-finite numbers link with nothing. Repeated
    rows are copies of each other; other columns are ignored.
    """
    rows = graph.save(_unit_vectors(table).withColumn(
        "vector_key", F.when(F.col("label").isNotNull() & F.col("unit").isNotNull(), F.xxhash64("label", "unit"))))
    vectors = graph.save(rows.where("vector_key is not null").groupBy("vector_key").agg(
        F.min("vec_id").alias("first_id"), F.count("*").alias("copies"),
        F.first("unit").alias("unit"), F.xxhash64(F.first("label"), F.length(F.first("unit"))).alias("kind")))

    def search(batches):
        for run in graph.runs(batches, "kind", "shard"):
            keys, units, inside = run["vector_key"].to_numpy(), _matrix(run["unit"]), run["own"].to_numpy() == run["shard"].to_numpy()
            own = np.where(inside, np.cumsum(inside) - 1, -1)
            root = linked(units[inside], units, own, threshold)
            names = np.concatenate((keys[inside], keys))
            yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(names[root[inside.sum():]])], ["a", "b"])

    def compare(batches):
        for run in graph.runs(batches, "component", "left", "right"):
            keys, copies, side = run["vector_key"].to_numpy(), run["copies"].to_numpy(), run["side"].to_numpy()
            units, within = _matrix(run["unit"]), run["left"][0].as_py() == run["right"][0].as_py()
            links, pairs = np.zeros(len(keys), np.int64), []
            for i in np.flatnonzero(side == run["left"][0].as_py()):
                near = units @ units[i] >= threshold
                near &= np.arange(len(keys)) > i if within else side != side[i]
                near = np.flatnonzero(near)
                links[i] += copies[near].sum()
                links[near] += copies[i]
                pairs.append((i, near))
            yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(keys[graph.local_roots(len(keys), pairs)]), pa.array(links)], ["a", "b", "links"])

    shards = vectors.groupBy("kind").agg(F.ceil(F.count("*") / F.lit(SHARD)).cast("int").alias("shards"))
    dealt = vectors.join(shards, "kind").withColumn("own", F.pmod("vector_key", "shards").cast("int"))
    dealt = dealt.withColumn("shard", F.explode(F.sequence(F.lit(0), F.col("own"))))
    coarse = graph.components(dealt.select("kind", "shard", "own", "vector_key", "unit").repartition("kind", "shard")
                              .sortWithinPartitions("kind", "shard", "vector_key").mapInArrow(search, "a long, b long"))
    members = vectors.join(coarse.withColumnRenamed("node", "vector_key"), "vector_key")
    exact = graph.save(graph.block_pairs(members, "component", "vector_key", EXACT_BLOCK).select(
        "component", "left", "right", "side", "vector_key", "copies", "unit").mapInArrow(compare, "a long, b long, links long"))
    links = exact.groupBy(F.col("a").alias("vector_key")).agg(F.sum("links").alias("links"))
    groups = graph.components(exact.select("a", "b")).toDF("vector_key", "root")
    known = graph.save(vectors.select("vector_key", "first_id", "copies").join(links, "vector_key", "left").join(groups, "vector_key", "left")
                       .withColumn("root", F.coalesce("root", "vector_key")))
    lowest = known.groupBy("root").agg(F.min("first_id").alias("component_id"))
    known = known.join(lowest, "root").select("vector_key", "component_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    component = F.coalesce("component_id", "vec_id")
    return rows.join(known, "vector_key", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), (F.col("vec_id") == component).alias("kept"))
