"""Mixes of invented sources with one very long document among short ones."""

import pytest

from valuelens.llm import source_mix


@pytest.mark.parametrize("largest", [4000, 9000])
def test_short_documents_make_up_for_a_long_one(spark, largest):
    """The targets are met to a short document, whether or not the largest source takes several rounds."""
    short = spark.range(8 * 200).selectExpr("id AS doc_id", "concat('s', id % 8) AS source", "300 + (id * 7919) % 200 AS n")
    long = spark.range(8).selectExpr("5000 + id AS doc_id", "concat('s', id) AS source", "40000 AS n")
    many = spark.range(largest).selectExpr("10000 + id AS doc_id", "'t' AS source", "300 + (id * 7919) % 200 AS n")
    docs = short.union(long).union(many).selectExpr("doc_id", "source", "repeat('a ', cast(n AS int)) AS text")
    mix = source_mix.mix(docs).toPandas()
    assert len(mix) == 1608 + largest and mix.copies.max() <= 2
    taken = (mix["size"] * mix.copies).groupby(mix.source).sum()
    target = mix.groupby("source").target.first()
    assert (abs(taken - target) <= 300).all(), (taken - target).to_dict()
    # Targets: 150% of all words by weights 5, 2, 1 in order of the names, none above twice its source.
    sizes = mix.groupby("source")["size"].sum()
    weights, full = dict(zip(sorted(sizes.index), [5, 2, 1] * 3)), set()
    while True:
        level = (1.5 * sizes.sum() - 2 * sum(sizes[s] for s in full)) / sum(w for s, w in weights.items() if s not in full)
        more = {s for s in sizes.index if s not in full and level * weights[s] > 2 * sizes[s]}
        if not more:
            break
        full |= more
    assert all(abs(target[s] - (2 * sizes[s] if s in full else level * weights[s])) < 1e-3 for s in sizes.index)
