"""Tries of invented conversations against a dictionary of all prefixes."""

import hashlib
import random

import pytest

from valuelens.llm import prefix_trie


def made_up_turns():
    """Invented chats that share first turns; some are equal as a whole, one is long."""
    draw = random.Random(11)
    rows = []
    for conv_id in range(400):
        turns = [(draw.choice(["user", None]), draw.choice(["Hi", "Hé", "", None]) if t < 2 else f"text {draw.randrange(4)}") for t in range(draw.randrange(7))]
        turns = [("user", "Hi")] * 200 if conv_id == 7 else [("", f"start {conv_id}")] if conv_id % 3 == 0 else turns
        rows += [(conv_id, None if t == 0 else t, *turn, [t]) for t, turn in enumerate(turns)]
    return rows


def all_prefixes(conversations):
    members = {}
    for conv_id, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(turns[:d], []).append(conv_id)
    children = {}
    for p in members:
        if p:
            children.setdefault(p[:-1], []).append(p)

    def below(p):
        leaves, saved = int(p not in children), (len(members[p]) - 1) * len(p[-1][1]) if p else 0
        for c in children.get(p, []):
            more = totals[c]
            leaves, saved = leaves + more[0], saved + more[1]
        return leaves, saved

    totals = {}
    for p in sorted(members, key=len, reverse=True):
        totals[p] = below(p)
    for p, found in members.items():
        ends = ",".join(str(c) for c in sorted(found) if len(conversations[c]) == len(p))
        yield (min(found), len(p), min(members[p[:-1]]) if p else None, len(found), len(children.get(p, [])), *totals[p],
               hashlib.sha256(ends.encode()).hexdigest() if ends else None)


@pytest.mark.parametrize("range_bytes", [prefix_trie.RANGE_BYTES, 6000])
def test_nodes(spark, monkeypatch, range_bytes):
    monkeypatch.setattr(prefix_trie, "RANGE_BYTES", range_bytes)
    rows = made_up_turns()
    conversations = {c: () for c in range(400)}
    for conv_id, _, role, text, _ in rows:
        conversations[conv_id] += ((role or "", text or ""),)
    given = spark.createDataFrame(rows + [(None, 1, "user", "lost", [])], "conv_id long, turn long, role string, text string, key array<int>")
    keyed = prefix_trie.keys(given, spark.range(400).toDF("conv_id"))
    nodes = prefix_trie.build(keyed).join(prefix_trie.member_digests(keyed), "node", "left")
    found = nodes.select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256").collect()
    assert sorted(map(tuple, found), key=str) == sorted(all_prefixes(conversations), key=str)


def test_empty_table(spark):
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert prefix_trie.build(prefix_trie.keys(none)).count() == 0


def test_node_layouts_grow():
    """Nodes change from 4 to 16, 48 and 256 places as bytes are added, and keep their order."""
    node, names = prefix_trie.SmallNode(4), []
    order = random.Random(2).sample(range(256), 256)
    for n, byte in enumerate(order, 1):
        node = node.put(byte, prefix_trie.Branch(bytes([byte])))
        names.append(type(node).__name__)
        assert [b for b, _ in node.items()] == sorted(order[:n])
        assert node.get(byte).path == bytes([byte])
    assert names == ["SmallNode"] * 16 + ["IndexNode"] * 32 + ["FullNode"] * 208
