"""Links and components of vectors against a comparison of all pairs."""

import numpy as np
import pytest

from valuelens.llm import vector_graph


def made_up_vectors():
    draw = np.random.default_rng(4)
    rows = []
    for group in range(60):
        base = draw.normal(size=16)
        for _ in range(draw.choice([1, 2, 9])):
            noise = draw.normal(size=16) * draw.choice([0, 0.05, 0.15])
            rows.append((len(rows) * 2, (base + noise).tolist(), int(draw.integers(3)) if group % 9 else 1))
    return rows + [(900, None, 1), (901, [0.0] * 16, 1), (902, [None] + [1.0] * 15, 1), (903, [float("inf")] * 16, 1),
                   (904, rows[0][1], None), (905, rows[0][1], None), (906, [], 1), (907, [1.0, 0.0], 1), (908, [2.0, 0.0], 1), rows[5]]


def expected(rows):
    def unit(v):
        v = np.array([np.nan if c is None else c for c in (v or [np.nan])], np.float32).astype(float)
        return v / np.linalg.norm(v) if np.isfinite(v).all() and v.any() else None

    units = [unit(v) for _, v, _ in rows]
    near = [[j for j in range(len(rows)) if j != i and rows[i][2] is not None and rows[i][2] == rows[j][2] and units[i] is not None
             and units[j] is not None and len(units[i]) == len(units[j]) and units[i] @ units[j] >= 0.98] for i in range(len(rows))]
    out = []
    for i in range(len(rows)):
        seen, todo = {i}, [i]
        while todo:
            new = set(near[todo.pop()]) - seen
            seen |= new
            todo += new
        lowest = min(rows[j][0] for j in seen)
        out.append((rows[i][0], len(near[i]), lowest, rows[i][0] == lowest))
    return sorted(out)


@pytest.mark.parametrize("shard, block", [(8192, 2048), (40, 3)])
def test_equals_comparison_of_all_pairs(spark, monkeypatch, shard, block):
    monkeypatch.setattr(vector_graph, "SHARD", shard)
    monkeypatch.setattr(vector_graph, "EXACT_BLOCK", block)
    rows = made_up_vectors()
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    assert sorted(map(tuple, vector_graph.near_duplicates(table).collect())) == expected(rows)


def test_empty_table(spark):
    table = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert vector_graph.near_duplicates(table).collect() == []


def test_graph_finds_nearest_vectors():
    draw = np.random.default_rng(1)
    vectors = draw.normal(size=(3000, 24))
    vectors /= np.linalg.norm(vectors, axis=1)[:, None]
    queries = vectors[::50]
    found = vector_graph.SmallWorld(vectors).search(queries, 64)[:, :10]
    truth = np.argsort(-queries @ vectors.T, axis=1)[:, :10]
    assert np.mean([len(set(a) & set(b)) / 10 for a, b in zip(found, truth)]) >= 0.9


@pytest.mark.parametrize("pairs", [1500, 12])
def test_small_groups_are_found_beside_a_large_one(monkeypatch, pairs):
    draw = np.random.default_rng(2)
    large = draw.normal(size=32) + draw.normal(size=(1000, 32)) * 0.01
    single = draw.normal(size=(pairs, 32))
    vectors = np.concatenate((large, single, single + draw.normal(size=single.shape) * 0.01))
    vectors /= np.linalg.norm(vectors, axis=1)[:, None]
    search = vector_graph.SmallWorld.search

    def misses_small_groups(self, queries, width):
        found = search(self, queries, width)
        return np.where((found < 1000) | (width > vector_graph.BEAM), found, -1)

    monkeypatch.setattr(vector_graph.SmallWorld, "search", misses_small_groups)
    n = len(vectors)
    root = vector_graph.linked(vectors, vectors, np.arange(n), 0.98)[n:]
    assert (root[1000:1000 + pairs] == root[1000 + pairs:]).mean() >= 0.99
