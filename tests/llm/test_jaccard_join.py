"""Near-duplicate classes and link counts against a comparison of all pairs."""

import random

import pytest

from valuelens.llm import graph, jaccard_join


def grams(text):
    words = (text or "").split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def expected(rows):
    sets = [grams(t) for _, t in rows]
    links = [set() for _ in rows]
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and len(a & sets[j]) >= 0.8 * len(a | sets[j]):
                links[i].add(j)
                links[j].add(i)
    out = []
    for i in range(len(rows)):
        seen, todo = {i}, [i]
        while todo:
            new = links[todo.pop()] - seen
            seen |= new
            todo += new
        out.append((rows[i][0], min(rows[j][0] for j in seen), len(links[i])))
    return sorted(out)


def made_up_rows():
    draw = random.Random(5)
    vocabulary = [f"w{i}" for i in range(400)]
    rows = []
    for group in range(25):
        base = draw.choices(vocabulary, k=draw.choice([3, 60, 150, 300]))
        for _ in range(draw.choice([1, 2, 3, 12])):
            words = list(base)
            for _ in range(draw.choice([0, 0, 1, 2, 4])):
                words[draw.randrange(len(words))] = draw.choice(vocabulary)
            rows.append((len(rows) * 3 + 1, " ".join(words)))
    return rows + [(900, None), (901, ""), (902, " \n"), (903, "one two"), (904, "one  two"), (905, "long " * 50000), (1, rows[0][1])]


@pytest.mark.parametrize("block", [1024, 4])
def test_equals_comparison_of_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(jaccard_join, "EXACT_BLOCK", block)
    monkeypatch.setattr(jaccard_join, "BAND_BLOCK", block)
    rows = made_up_rows()
    docs = spark.createDataFrame([(*r, 7) for r in rows], "doc_id long, text string, n_links int")
    found = jaccard_join.near_duplicates(docs).collect()
    assert sorted(tuple(r) for r in found) == expected(rows)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert jaccard_join.near_duplicates(docs).collect() == []


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, j) for j in range(101, 130)] + [(7, 7)]
    found = {r.node: r.component for r in graph.components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(41)}, **{j: 100 for j in range(100, 130)}}
