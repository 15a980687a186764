"""Shared beginnings of conversations, from adaptive radix trees over their turn ids.

A turn's id is 16 bytes wide and big-endian: 12 bytes of a hash of role and text, then the number of
code points of the text. A conversation's key is the string of its turns' ids. The distinct keys are
cut into ranges of bounded size; each task builds the radix tree of one range and emits the nodes at
byte depths that end a turn. All figures of a node are sums over the ranges it lies in, so a beginning
that very many conversations share is spread over many tasks.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from hashlib import md5, sha256

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from valuelens.llm.arrow_rows import RowBatches, arrow_schema
from valuelens.llm.graph import save

WIDTH = 16
RANGE_BYTES = 32 << 20
KEY_COST = 400

PARTS = ("node binary, parent binary, depth int, least long, parent_least long, shared boolean, n_convs long, n_children long, "
         "n_leaves long, turn_tokens long, own_tokens long")


class SmallNode:
    """Up to 4 or 16 children: their bytes in ascending order, beside the children themselves."""

    def __init__(self, room: int):
        self.room, self.bytes, self.children = room, bytearray(), []

    def get(self, byte: int):
        at = bisect_left(self.bytes, byte)
        return self.children[at] if at < len(self.bytes) and self.bytes[at] == byte else None

    def put(self, byte: int, child: Branch) -> SmallNode | IndexNode:
        at = bisect_left(self.bytes, byte)
        if at < len(self.bytes) and self.bytes[at] == byte:
            self.children[at] = child
            return self
        if len(self.bytes) == self.room:
            grown = SmallNode(16) if self.room == 4 else IndexNode()
            for b, c in self.items():
                grown.put(b, c)
            return grown.put(byte, child)
        self.bytes.insert(at, byte)
        self.children.insert(at, child)
        return self

    def items(self) -> Iterator[tuple[int, Branch]]:
        return zip(self.bytes, self.children)


class IndexNode:
    """Up to 48 children, found through an index of 256 bytes."""

    def __init__(self):
        self.index, self.children = bytearray(256), []

    def get(self, byte: int):
        place = self.index[byte]
        return self.children[place - 1] if place else None

    def put(self, byte: int, child: Branch) -> IndexNode | FullNode:
        if place := self.index[byte]:
            self.children[place - 1] = child
            return self
        if len(self.children) == 48:
            full = FullNode()
            for b, c in self.items():
                full.put(b, c)
            return full.put(byte, child)
        self.children.append(child)
        self.index[byte] = len(self.children)
        return self

    def items(self) -> Iterator[tuple[int, Branch]]:
        return ((b, self.children[p - 1]) for b, p in enumerate(self.index) if p)


class FullNode:
    """A place for each of the 256 bytes."""

    def __init__(self):
        self.children = [None] * 256

    def get(self, byte: int):
        return self.children[byte]

    def put(self, byte: int, child: Branch) -> FullNode:
        self.children[byte] = child
        return self

    def items(self) -> Iterator[tuple[int, Branch]]:
        return ((b, c) for b, c in enumerate(self.children) if c)


class Branch:
    """A compressed path of bytes, what ends behind it, and the node that leads on."""

    __slots__ = ("path", "value", "node")

    def __init__(self, path: bytes, value=None):
        self.path, self.value, self.node = path, value, SmallNode(4)


def _common(a: bytes, b: bytes) -> int:
    if a == b[:len(a)]:
        return len(a)
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (middle, high) if a[:middle] == b[:middle] else (low, middle - 1)
    return low


def insert(root: Branch, key: bytes, value) -> None:
    """Add a key to the tree below ``root``, whose own path is empty."""
    branch, at = root, 0
    while at < len(key):
        child = branch.node.get(key[at])
        if child is None:
            branch.node = branch.node.put(key[at], Branch(key[at:], value))
            return
        same = _common(child.path, key[at:at + len(child.path)])
        if same < len(child.path):
            upper = Branch(child.path[:same])
            child.path = child.path[same:]
            upper.node = upper.node.put(child.path[0], child)
            branch.node = branch.node.put(key[at], upper)
            child = upper
        branch, at = child, at + same
    branch.value = value


def turn_nodes(root: Branch) -> Iterator[tuple[int, int, int, object, object]]:
    """The nodes at turn ends, parents first: ``(number, parent's number, tokens, digest, value)``.

    ``digest`` is the hash state of the key so far, ``tokens`` the size of its last turn.
    """
    yield 0, -1, 0, md5(), root.value
    count, stack = 1, [(child, 0, b"", md5()) for _, child in root.node.items()]
    while stack:
        branch, parent, left, digest = stack.pop()
        data, size = left + branch.path, len(left) + len(branch.path)
        for end in range(WIDTH, size + 1, WIDTH):
            turn = data[end - WIDTH:end]
            digest = digest.copy()
            digest.update(turn)
            yield count, parent, int.from_bytes(turn[12:], "big"), digest, branch.value if end == size else None
            parent, count = count, count + 1
        left = data[size - size % WIDTH:]
        stack.extend((child, parent, left, digest) for _, child in branch.node.items())


def _prefixes(key: bytes) -> set[bytes]:
    digest, out = md5(), {md5().digest()}
    for at in range(0, len(key), WIDTH):
        digest.update(key[at:at + WIDTH])
        out.add(digest.digest())
    return out


def _figures(keys: list[tuple[bytes, int, int]], before: bytes | None) -> Iterator[tuple]:
    """Rows of ``PARTS`` for one range of ascending keys ``(key, members, least member)``.

    Nodes on the last key of the range before were counted there already; here they count only with
    what is new. A node may go on in a neighbouring range only if it lies on the first or last key.
    """
    root = Branch(b"")
    for key, members, least in keys:
        insert(root, key, (members, least))
    known = set() if before is None else _prefixes(before)
    shared = _prefixes(keys[0][0]) | _prefixes(keys[-1][0])
    no_leaf = md5(before).digest() if before is not None and keys[0][0].startswith(before) else None

    names, parents, depths, own, convs, least, children, leaves, tokens = ([] for _ in range(9))
    for _, parent, size, digest, value in turn_nodes(root):
        names.append(digest.digest())
        parents.append(parent)
        depths.append(depths[parent] + 1 if parent >= 0 else 0)
        own.append(0 if names[-1] in known else size)
        members, smallest = value or (0, None)
        convs.append(members)
        least.append(smallest)
        children.append(0)
        leaves.append(0)
        tokens.append(size)
    inner = set(parents)
    turn_tokens = [0] * len(names)
    for i in range(len(names) - 1, -1, -1):
        leaves[i] += (i not in inner) - (names[i] == no_leaf)
        turn_tokens[i] += convs[i] * tokens[i]
        if (up := parents[i]) >= 0:
            convs[up] += convs[i]
            least[up] = least[i] if least[up] is None else min(least[up], least[i])
            children[up] += names[i] not in known
            leaves[up] += leaves[i]
            turn_tokens[up] += turn_tokens[i]
            own[up] += own[i]
    for i, up in enumerate(parents):
        above = None if up < 0 else names[up]
        yield (names[i], above, depths[i], least[i], None if up < 0 or above in shared else least[up], names[i] in shared,
               convs[i], children[i], leaves[i], turn_tokens[i], own[i])


def _build(schema: pa.Schema):
    def emit(keys, before) -> Iterator[pa.RecordBatch]:
        out = RowBatches(schema)
        for row in _figures(keys, before):
            out.add(row)
            yield from out.take()
        yield from out.rest()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, keys, before = None, [], None
        for batch in batches:
            for now, key, members, least in zip(*(batch.column(c).to_pylist() for c in ("part", "key", "members", "least"))):
                if now != part:
                    if keys:
                        yield from emit(keys, before)
                    part, keys, before = now, [], None
                if members:
                    keys.append((key, members, least))
                else:
                    before = key
        if keys:
            yield from emit(keys, before)
    return run


def keys(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Each conversation's ``key``, and ``node``, the name of the trie node at which it ends.

    ``conversations`` may list further ``conv_id``s, of conversations that may have no turns.

    Turns are taken by number, null first; those of equal number by role, then by a hash of the text.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    content = F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text))
    turn_id = F.concat(F.substring(content, 1, 24), F.lpad(F.hex(F.length(text)), 8, "0"))
    number = F.col("turn").cast("long")
    place = F.struct(number.isNotNull().alias("numbered"), number.alias("turn"), role.alias("role"), turn_id.alias("id"))
    given = turns.where("conv_id IS NOT NULL").select("conv_id", place.alias("t"))
    if conversations is not None:
        given = given.unionByName(conversations.where("conv_id IS NOT NULL").select("conv_id"), allowMissingColumns=True)
    key = F.unhex(F.array_join(F.transform(F.array_sort(F.collect_list("t")), lambda t: t["id"]), ""))
    return given.groupBy("conv_id").agg(key.alias("key")).withColumn("node", F.unhex(F.md5("key")))


def build(keyed: DataFrame) -> DataFrame:
    """The trie over conversations' ``keys``: one row for each distinct sequence of first turns.

    ``node`` and ``parent`` name the nodes, ``conv_id`` is the smallest conversation that starts with
    the node's turns and ``parent_conv_id`` that of its parent (root: null). ``n_convs`` counts those
    conversations, ``n_children`` and ``n_leaves`` the node's children and the childless nodes at or
    below it. ``saved_tokens`` is what storing each turn at or below the node once saves: code points
    times one less than the conversations that share the turn.

    A null role or text counts as empty. Rows without ``conv_id`` belong to no conversation and are
    left out. Conversations without turns end at the root, which is there if any conversation is; an
    empty table gives no rows. Extra columns are ignored. A conversation may have 60 million turns.
    """
    distinct = save(keyed.groupBy("key").agg(F.count("*").alias("members"), F.min("conv_id").alias("least")))
    size = distinct.agg(F.sum(F.length("key") + KEY_COST)).first()[0] or 0
    ranges = save(distinct.repartitionByRange(int(size // RANGE_BYTES) + 1, "key").withColumn("part", F.spark_partition_id()))
    last = ranges.groupBy("part").agg(F.max("key").alias("key"))
    # One row for each range: its last key goes to the range after it.
    passed = last.select(F.lead("part").over(Window.orderBy("part")).alias("part"), "key").where("part IS NOT NULL")
    both = ranges.unionByName(passed.withColumns({"members": F.lit(0).cast("long"), "least": F.lit(0).cast("long")}))
    parts = save(both.repartition("part").sortWithinPartitions("part", "key")
                 .mapInArrow(_build(arrow_schema(PARTS)), PARTS))
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "turn_tokens", "own_tokens")]
    shared = save(parts.where("shared").groupBy("node", "parent", "depth").agg(F.min("least").alias("least"), *sums))
    nodes = parts.where("NOT shared").select("parent_least", *shared.columns).unionByName(shared, allowMissingColumns=True)
    above = shared.select(F.col("node").alias("parent"), F.col("least").alias("shared_least"))
    return nodes.join(above, "parent", "left").select(
        "node", "parent", F.col("least").alias("conv_id"), "depth", F.coalesce("parent_least", "shared_least").alias("parent_conv_id"),
        "n_convs", "n_children", "n_leaves", (F.col("turn_tokens") - F.col("own_tokens")).alias("saved_tokens"))


def _hash_members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    node, digest = None, None
    for batch in batches:
        nodes, hashes = [], []
        for now, conv_id in zip(batch.column("node").to_pylist(), batch.column("conv_id").to_pylist()):
            if now == node:
                digest.update(b",%d" % conv_id)
                continue
            if digest:
                nodes.append(node)
                hashes.append(digest.hexdigest())
            node, digest = now, sha256(b"%d" % conv_id)
        yield pa.RecordBatch.from_arrays([pa.array(nodes, pa.binary()), pa.array(hashes, pa.string())], ["node", "ends_sha256"])
    if digest:
        yield pa.RecordBatch.from_arrays([pa.array([node], pa.binary()), pa.array([digest.hexdigest()])], ["node", "ends_sha256"])


def member_digests(keyed: DataFrame) -> DataFrame:
    """SHA-256 of the ascending, comma-joined ids of the conversations that end at each ``node``.

    Ids pass through the task one by one, however many conversations are equal.
    """
    return (keyed.select("node", "conv_id").repartition("node").sortWithinPartitions("node", "conv_id")
            .mapInArrow(_hash_members, "node binary, ends_sha256 string"))
