"""Language-model scores by context-tree weighting (Willems, Shtarkov and Tjalkens, 1995).

Each byte is eight binary decisions. A decision has a tree of contexts, the bytes before it from none
to ``DEPTH``; every node holds a Krichevsky-Trofimov estimate, and the weights of the depths follow
from how well each predicted the training data. Every context of the training texts is in the tree,
however rare, so the tree grows with the corpus and no task holds it as a whole: contexts that share
their nearest ``STEM`` bytes form a branch, and whole branches are weighed side by side. Only the
shorter contexts, whose number the alphabet bounds, are weighed in one place. Texts are scored in
blocks, each of which receives the chances of its own distinct bytes in context. What blocks and
branches send each other are sorted keys, packed into few rows.

For comparison the scores carry those of a smoothed word-frequency model over the same tokens.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from valuelens.llm import graph
from valuelens.llm import text as tx
from valuelens.models.numeric import log_gamma

DEPTH = 6
#: Contexts with the same bytes nearest to the decision, so many, are weighed in one task.
STEM = 3
#: Bytes of text that are scored together, and distinct bytes in context that are weighed together.
BLOCK, TOGETHER = 64 << 20, 1 << 16
#: Bytes of text that are looked at together.
SLICE = 1 << 19
#: Branches are dealt out to so many tasks or more: eight times the root of the number of full blocks, so that
#: neither a block's share of a branch nor a whole branch grows in proportion to the corpus.
LEAST_BRANCHES = 64
#: A word that makes up one part in this of the training tokens is looked up in each task, at most so many.
FREQUENT = 1 << 21
#: Distinct counts that a task gathers before it merges them.
HELD = 1 << 18

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32
_GAP, _END = 0x20, 0x0A
_STEM_BITS = 8 * (DEPTH + 1 - STEM)
TEXT, GRAM, WORD = 0, 1, 2


def token_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Lower-cased words, each closed by one space, and one line feed at the end of each text.

    Returns these bytes, the texts' offsets in them, the words' hashes and the texts' first words.
    """
    data, offsets = tx.buffers(column)
    data = _LOWER[data]
    starts, ends, first = tx.words(data, offsets)
    hashes = tx.stretch_hashes(tx.byte_sums(data), starts, ends)
    sizes = np.insert(ends - starts + 1, first[1:], 1)
    source = np.insert(starts, first[1:], 0)
    place = np.concatenate(([0], np.cumsum(sizes)))
    out = np.append(data, np.uint8(_GAP))[np.minimum(np.repeat(source - place[:-1], sizes) + np.arange(place[-1]), len(data))]
    out[place[1:] - 1] = _GAP
    at = place[first + np.arange(len(first))]
    out[at[1:] - 1] = _END
    return out, at, hashes, first


def grams(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Each byte (lowest) below the ``DEPTH`` bytes before it, the nearest highest.

    Before a text stand line feeds.
    """
    age = np.arange(len(data)) - np.repeat(offsets[:-1], np.diff(offsets))
    padded = np.concatenate((np.full(DEPTH, _END, np.uint8), data))
    found = data.astype(np.int64)
    early = np.flatnonzero(age < DEPTH)
    for k in range(1, DEPTH + 1):
        before = padded[DEPTH - k:len(padded) - k].astype(np.int64)
        before[early[age[early] < k]] = _END
        found |= before << 8 * (DEPTH + 1 - k)
    return found


def _merged(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys, ascending, and the sums of their counts."""
    keys, n = (np.concatenate(x) for x in zip(*parts))
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
    return keys[first], np.add.reduceat(n[order], first)


class Tally:
    """Counts by ascending key; new ones are gathered and then put between those known."""

    def __init__(self):
        self._known, self._new, self._size = None, [], 0

    def add(self, keys: np.ndarray, n: np.ndarray) -> None:
        self._new.append((keys, n))
        self._size += len(keys)
        if self._size > max(HELD, 0 if self._known is None else len(self._known[0]) // 4):
            self.total()

    def total(self) -> tuple[np.ndarray, np.ndarray]:
        if self._size:
            keys, n = _merged(self._new)
            self._new, self._size = [], 0
            if self._known is None:
                self._known = keys, n
            else:
                known, total = self._known
                at = np.searchsorted(known, keys)
                met = known[np.minimum(at, len(known) - 1)] == keys
                total[at[met]] += n[met]
                self._known = np.insert(known, at[~met], keys[~met]), np.insert(total, at[~met], n[~met])
        return self._known or (np.zeros(0, np.int64), np.zeros(0, np.int64))


def pack(keys: np.ndarray, values: np.ndarray) -> bytes:
    """Ascending keys, as differences, and the values beside them, compressed byte place by byte place."""
    planes = (x.view(np.uint8).reshape(len(x), -1).T.tobytes() for x in (np.diff(keys, prepend=0), values))
    return zstandard.ZstdCompressor(level=1).compress(b"".join(planes))


def unpack(content, kind: type = np.int64) -> tuple[np.ndarray, np.ndarray]:
    """Keys and values from the bytes that :func:`pack` made; the values are of type ``kind``."""
    data = np.frombuffer(zstandard.ZstdDecompressor().decompress(content), np.uint8)
    n = len(data) // (8 + np.dtype(kind).itemsize)
    steps, values = (np.ascontiguousarray(x.reshape(-1, n).T).view(t).ravel() for x, t in ((data[:8 * n], np.int64), (data[8 * n:], kind)))
    return np.cumsum(steps), values


def pieces(keys: np.ndarray, n: np.ndarray, branches: int) -> Iterator[tuple[int, bytes]]:
    """Cut ascending bytes in context into the branches of the tree, each packed."""
    branch = (tx.mix((keys >> _STEM_BITS).astype(np.uint64)) % np.uint64(branches)).astype(np.int64)
    order = np.argsort(branch, kind="stable")
    cuts = np.flatnonzero(np.diff(branch[order], prepend=-1, append=branches))
    for start, stop in zip(cuts, cuts[1:]):
        rows = order[start:stop]
        yield int(branch[rows[0]]), pack(keys[rows], n[rows])


def _pack_texts(part: pa.RecordBatch) -> pa.Buffer:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, part.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
        out.write_batch(part)
    return sink.getvalue()


def count(docs: DataFrame, branches: int) -> DataFrame:
    """The texts in blocks, and what each block holds: distinct bytes in context, and words.

    Rows of kind ``TEXT`` hold documents, packed. Those of kind ``GRAM`` hold the block's share of one
    branch: bytes in context and how often training texts of the block have them, 0 if only held-out
    texts do. Those of kind ``WORD`` say how often the training texts have the word ``key``.
    """
    def gather(batches):
        from pyspark import TaskContext

        block, size, place, found, said = TaskContext.get().partitionId() << 12, 0, 0, Tally(), Tally()

        def rows(kind, branch, content):
            none = len(branch)
            return pa.RecordBatch.from_arrays(
                [pa.array(np.full(none, kind, np.int32)), pa.array(np.full(none, block)), pa.array(branch, pa.int64()), pa.array(content, pa.binary()),
                 pa.nulls(none, pa.int64()), pa.nulls(none, pa.int64())], names)

        def contents():
            for branch, content in pieces(*found.total(), branches):
                yield rows(GRAM, [branch], [content])
            keys, n = said.total()
            none = len(keys)
            yield from pa.table(
                [pa.array(np.full(none, WORD, np.int32)), pa.array(np.full(none, block)), pa.nulls(none, pa.int64()), pa.nulls(none, pa.binary()),
                 pa.array(keys.view(np.int64)), pa.array(n)], names).to_batches(1 << 17)

        names = ["kind", "block", "branch", "content", "key", "n"]
        for part in tx.slices(batches, max_bytes=SLICE):
            yield rows(TEXT, [place], [_pack_texts(part).to_pybytes()])
            data, offsets, hashes, first = token_bytes(part.column("text"))
            learnt = ~part.column("held_out").to_numpy(zero_copy_only=False)
            keys, known = grams(data, offsets), np.repeat(learnt, np.diff(offsets))
            for tally, some, weight in ((found, keys[known], 1), (found, keys[~known], 0), (said, hashes[np.repeat(learnt, np.diff(first))], 1)):
                if len(some):
                    distinct, n = np.unique(some, return_counts=True)
                    tally.add(distinct, n * weight)
            size, place = size + len(data), place + 1
            if size >= BLOCK:
                yield from contents()
                block, size, place, found, said = block + 1, 0, 0, Tally(), Tally()
        if size:
            yield from contents()

    return docs.select("doc_id", "held_out", "text").mapInArrow(
        gather, "kind int, block long, branch long, content binary, key long, n long")


def _log_kt(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log probability of a block of bits under the Krichevsky-Trofimov estimate."""
    out, some = np.zeros_like(zeros), zeros + ones > 0
    a, b = zeros[some], ones[some]
    out[some] = log_gamma(a + 0.5) + log_gamma(b + 0.5) - log_gamma(a + b + 1.0) - np.log(np.pi)
    return out


def decisions(keys: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The binary decisions that make up bytes in context.

    Returns the distinct decisions (a context, and lowest the bits already decided below a leading
    one), how often each fell on 0 and on 1, and for every key its eight decisions and their bits.
    """
    byte, step = keys[:, None] & 255, np.arange(8)
    bit = (byte >> 7 - step) & 1
    found, row = np.unique((keys[:, None] & ~255) | (256 | byte) >> 8 - step, return_inverse=True)
    row, times = row.reshape(bit.shape), np.repeat(n, 8)
    ones = np.bincount(row.ravel(), times * bit.ravel(), len(found))
    return found, np.bincount(row.ravel(), times, len(found)) - ones, ones, row, bit


def climb(nodes: np.ndarray, zeros: np.ndarray, ones: np.ndarray, inner: np.ndarray | None, depths: int) -> tuple[list, tuple]:
    """Weigh ``depths`` depths of contexts from the longest on.

    ``inner`` is the log probability that the longer contexts give to each node's bits (none: there are
    no longer ones). Returns for each depth what :func:`descend` needs, and the same four arrays for
    the next shorter contexts.
    """
    levels = []
    for _ in range(depths):
        own = _log_kt(zeros, ones)
        total = own if inner is None else np.logaddexp(own, inner) - np.log(2)
        weight = np.ones_like(own) if inner is None else np.exp(own - np.log(2) - total)
        nodes, up = np.unique((nodes >> 16 << 8) | (nodes & 255), return_inverse=True)
        levels.append((zeros, ones, weight, up))
        zeros, ones, inner = (np.bincount(up, x, len(nodes)) for x in (zeros, ones, total))
    return levels, (nodes, zeros, ones, inner)


def descend(levels: list, mixed: np.ndarray, left: np.ndarray, chance: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Carry the estimates of the shorter contexts down to the longest.

    ``mixed`` is the weighted estimate so far, ``left`` the weight still to give, and ``chance`` the
    probability of a 1 after the longest context seen in training.
    """
    for zeros, ones, weight, up in reversed(levels):
        estimate = (ones + 0.5) / (zeros + ones + 1.0)
        mixed, left, chance = mixed[up], left[up], chance[up]
        chance = np.where(zeros + ones > 0, mixed + left * estimate, chance)
        mixed, left = mixed + left * weight * estimate, left * (1 - weight)
    return mixed, left, chance


def _stems(keys: np.ndarray) -> Iterator[slice]:
    """Stretches of about ``TOGETHER`` ascending keys that never part contexts with the same stem."""
    first = np.flatnonzero(np.diff(keys >> _STEM_BITS, prepend=-1))
    start = 0
    while start < len(keys):
        later = first[np.searchsorted(first, start + TOGETHER):]
        stop = int(later[0]) if len(later) else len(keys)
        yield slice(start, stop)
        start = stop


def _by_branch(batches) -> Iterator[tuple[int, Iterator[tuple[int, int | None, pa.Buffer]]]]:
    """The rows ``(branch, block, content)`` of each branch, one at a time, from batches sorted by branch."""
    rows = ((branch, block, content.as_buffer()) for batch in batches for branch, block, content in zip(
        batch.column("branch").to_pylist(), batch.column("block").to_pylist(), batch.column("content")))
    return groupby(rows, itemgetter(0))


def chances(counted: DataFrame, kind: type = np.float32) -> DataFrame:
    """log10 probability of each byte in context, as numbers of type ``kind``.

    ``counted`` has rows ``(block, branch, content)`` from :func:`pieces`; the result has a row for each of
    them, whose ``content`` holds the same keys beside their probabilities. A task reads the blocks of
    a branch one after the other and holds only the branch's distinct keys.
    """
    def weigh(batches):
        names = ["branch", "content", "node", "zeros", "ones", "inner"]
        for branch, rows in _by_branch(batches):
            tally = Tally()
            for *_, content in rows:
                tally.add(*unpack(content))
            keys, n = tally.total()
            yield pa.RecordBatch.from_arrays([pa.array([branch]), pa.array([pack(keys, n)]), pa.nulls(1, pa.int64()), *[pa.nulls(1, pa.float64())] * 3], names)
            for part in _stems(keys):
                nodes, zeros, ones, *_ = decisions(keys[part], n[part])
                _, upper = climb(nodes, zeros, ones, None, DEPTH + 1 - STEM)
                none = len(upper[0])
                yield pa.RecordBatch.from_arrays([pa.nulls(none, pa.int64()), pa.nulls(none, pa.binary()), *map(pa.array, upper)], names)

    sort = lambda rows: rows.repartition("branch").sortWithinPartitions("branch", "block")
    trees = graph.save(sort(counted.select("branch", "block", "content")).mapInArrow(
        weigh, "branch long, content binary, node long, zeros double, ones double, inner double"))
    upper = (trees.where("node is not null").groupBy("node").agg(*(F.sum(x).alias(x) for x in ("zeros", "ones", "inner"))).orderBy("node").toArrow())
    nodes, zeros, ones, inner = (upper[x].to_numpy() for x in ("node", "zeros", "ones", "inner"))
    levels, (roots, *_) = climb(nodes, zeros, ones, inner, STEM)
    start = descend(levels, np.zeros(len(roots)), np.ones(len(roots)), np.full(len(roots), 0.5))
    shared = counted.sparkSession.sparkContext.broadcast((nodes, *start))

    def evaluate(batches):
        known, *start = shared.value
        for _, rows in _by_branch(batches):
            _, _, tree = next(rows)  # without a block, so it comes first
            keys, n = unpack(tree)
            logs = np.empty(len(keys), kind)
            for part in _stems(keys):
                nodes, zeros, ones, row, bit = decisions(keys[part], n[part])
                levels, (top, *_) = climb(nodes, zeros, ones, None, DEPTH + 1 - STEM)
                at = np.searchsorted(known, top)
                chance = descend(levels, *(x[at] for x in start))[2][row]
                logs[part] = np.log10(np.where(bit == 1, chance, 1 - chance)).sum(axis=1)
            for _, block, content in rows:
                asked, _ = unpack(content)
                yield pa.RecordBatch.from_arrays([pa.array([block]), pa.array([pack(asked, logs[np.searchsorted(keys, asked)])])], ["block", "content"])

    whole = trees.where("branch is not null").select("branch", F.lit(None).cast("long").alias("block"), "content")
    return sort(whole.unionByName(counted.select("branch", "block", "content"))).mapInArrow(evaluate, "block long, content binary")


def score(docs: DataFrame, held_out: Column) -> DataFrame:
    """Score all texts by a tree that learns from those for which ``held_out`` is false.

    Returns ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score`` (word frequencies), ``score`` and ``bits_per_byte``. Tokens are
    the lower-cased words and one end for each text; scores are log10 probabilities of all tokens.
    A null or empty text has its end only. Repeated rows are scored one by one; without training
    texts every byte is equally likely. Columns other than ``doc_id`` and ``text`` are ignored.
    """
    docs = docs.select("doc_id", "text", F.coalesce(held_out, F.lit(False)).alias("held_out"))
    ends, size = docs.agg(F.count_if(~F.col("held_out")), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    counted = graph.save(count(docs, max(LEAST_BRANCHES, int(8 * (size / BLOCK) ** 0.5))))
    words = graph.save(counted.where(F.col("kind") == WORD).groupBy("key").agg(F.sum("n").alias("n")))
    distinct, tokens = words.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    tokens, distinct = tokens + ends, distinct + (ends > 0)
    common = F.col("n") * FREQUENT >= tokens
    frequent = words.where(common).toArrow()
    order = np.argsort(frequent["key"].to_numpy().view(np.uint64))
    known = frequent["key"].to_numpy().view(np.uint64)[order], frequent["n"].to_numpy()[order]
    shared = docs.sparkSession.sparkContext.broadcast(known)

    def evaluate(batches):
        keys, n = shared.value
        for run in graph.runs(batches, "block"):
            row = run["block"][0].as_py() << 28
            n_texts = int((run["kind"].to_numpy() == TEXT).sum())
            seen, chance = map(np.concatenate, zip(*(unpack(x.as_buffer(), np.float32) for x in run["content"].slice(n_texts))))
            order = np.argsort(seen)
            seen, chance = seen[order], chance[order].astype(np.float64)
            for part in (x for packed in run["content"].slice(0, n_texts) for x in pa.ipc.open_stream(packed.as_buffer())):
                data, offsets, hashes, first = token_bytes(part.column("text"))
                met, place = np.unique(grams(data, offsets), return_inverse=True)
                scores = np.add.reduceat(chance[np.searchsorted(seen, met)][place], offsets[:-1])
                at = np.minimum(np.searchsorted(keys, hashes), max(len(keys) - 1, 0))
                found = keys[at] == hashes if len(keys) else np.zeros(len(hashes), bool)
                gain, known = np.zeros(len(hashes) + 1), np.zeros(len(hashes) + 1, np.int64)
                if len(keys):
                    np.cumsum(np.where(found, np.log10(n[at] + 1.0), 0.0), out=gain[1:])
                np.cumsum(found, out=known[1:])
                rare = pa.ListArray.from_arrays(pa.array((first - known[first]).astype(np.int32)), pa.array(hashes[~found].view(np.int64)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.arange(row, row + part.num_rows)), part.column("doc_id"), part.column("held_out"), pa.array(np.diff(first) + 1),
                     pa.array(np.diff(known[first]) + (ends > 0)), pa.array(np.diff(gain[first]) + np.log10(ends + 1.0)),
                     pa.array(scores), pa.array(np.diff(offsets)), rare],
                    ["row", "doc_id", "held_out", "n_tokens", "n_known", "gain", "score", "n_bytes", "rare"])
                row += part.num_rows

    texts = counted.where(F.col("kind") == TEXT).select("block", "kind", "branch", "content")
    wanted = chances(counted.where(F.col("kind") == GRAM)).withColumn("kind", F.lit(GRAM))
    scored = graph.save(texts.unionByName(wanted, allowMissingColumns=True).repartition("block").sortWithinPartitions("block", "kind", "branch").mapInArrow(
        evaluate, "row long, doc_id long, held_out boolean, n_tokens long, n_known long, gain double, score double, n_bytes long, rare array<long>"))
    rare = (scored.select("row", F.explode("rare").alias("key")).join(words.where(~common), "key")
            .groupBy("row").agg(F.count("*").alias("more"), F.sum(F.log10(F.col("n") + 1.0)).alias("more_gain")))
    more = lambda name: F.coalesce(F.col(name), F.lit(0))
    return scored.drop("rare").join(rare, "row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("n_known") + more("more")).alias("n_known"), F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("gain") + more("more_gain") - F.col("n_tokens") * F.lit(float(np.log10(tokens + distinct + 1)))).alias("base_score"),
        "score", (-F.col("score") / F.col("n_bytes") * F.lit(float(np.log2(10)))).alias("bits_per_byte"))
