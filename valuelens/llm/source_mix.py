"""Mix sources to target weights by balanced sampling (the cube method, Deville and Tille, 2004).

Each source gets a target number of words; each of its documents gets the same inclusion rate. The
whole part of the rate is taken as copies; the fraction is decided by the cube method: fractional
probabilities move along directions that keep the expected words and documents of the source, until
only a few undecided documents are left and are landed nearest to the target.
"""

from __future__ import annotations

import itertools
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from valuelens.llm import text as tx
from valuelens.session import materialize

#: Weights of the sources in code-point order, repeating.
WEIGHTS = (5, 2, 1)
#: Words to take as a share of all words, and the most copies of a document.
SHARE, MOST = 1.5, 2
#: Documents whose probabilities move together in one task.
BLOCK = 4096
#: The smallest documents of a block, of which the landing tries all combinations.
LANDING = 10
#: Most further short documents of a block that are kept to make up for its longest document.
OFFSETS = 400


def word_counts(docs: DataFrame, *keep: str) -> DataFrame:
    """The kept columns and ``size``, the number of words of the text (null: 0)."""
    def count(batches):
        for part in tx.slices(batches):
            first = tx.words(*tx.buffers(part.column("text")))[2]
            yield pa.RecordBatch.from_arrays(
                [*(part.column(k) for k in keep), pa.array(np.diff(first), pa.int64())], [*keep, "size"])

    kinds = ", ".join(f"{k} {docs.schema[k].dataType.simpleString()}" for k in keep)
    return docs.select(*keep, "text").mapInArrow(count, f"{kinds}, size long")


def source_targets(sizes: DataFrame) -> DataFrame:
    """``source``, ``source_size``, ``n_docs`` and ``target``, one row for each source.

    Targets follow the weights but stop at ``MOST`` times the source's words, the rest going to the
    other sources by weight. So each target is min(limit, level * weight); the level follows from
    running sums over the sources in the order in which they reach their limit; it is the highest
    level at which the source at hand stays within its own.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n_docs"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, WEIGHTS)), (place % len(WEIGHTS) + 1).cast("int")).cast("double")
    filling = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    whole = Window.partitionBy()
    return (
        sources.withColumn("weight", weight).withColumn("limit", F.lit(float(MOST)) * F.col("source_size"))
        .withColumn("full", F.coalesce(F.sum("limit").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)))
        .withColumn("open", F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing)))
        .withColumn("level", (SHARE * F.sum("source_size").over(whole) - F.col("full")) / F.col("open"))
        .withColumn("level", F.max(F.when(F.col("level") * F.col("weight") <= F.col("limit"), F.col("level"))).over(whole))
        .select("source", "source_size", "n_docs",
                F.least("limit", F.coalesce(F.col("level") * F.col("weight"), F.col("limit"))).alias("target")))


def flight(chance: np.ndarray, size: np.ndarray, draw: np.random.Generator) -> np.ndarray:
    """Decide all but two documents at most; keeps the sums of chance and of chance * size.

    Undecided documents are taken three at a time. Two constraints leave one free direction for
    three probabilities; moving along it, forwards or backwards with odds that keep each expected
    value, brings at least one of them to 0 or 1.
    """
    chance = chance.copy()
    while True:
        open_ = np.flatnonzero((chance > 0) & (chance < 1))
        if len(open_) < 3:
            return chance
        three = open_[:len(open_) // 3 * 3].reshape(3, -1)
        a, b, c = size[three].astype(float)
        way = np.stack((c - b, a - c, b - a))
        way[:, (a == b) & (b == c)] = [[1.0], [-1.0], [0.0]]
        p = chance[three]
        with np.errstate(divide="ignore", invalid="ignore"):
            up = np.where(way > 0, (1 - p) / way, np.where(way < 0, -p / way, np.inf)).min(axis=0)
            down = np.where(way > 0, p / way, np.where(way < 0, (p - 1) / way, np.inf)).min(axis=0)
        step = np.where(draw.random(len(up)) * (up + down) < down, up, -down)
        p = p + step * way
        chance[three] = np.where(p < 1e-9, 0, np.where(p > 1 - 1e-9, 1, p))


def kept_for_landing(size: np.ndarray) -> np.ndarray:
    """Short documents that stay undecided, so that they can make up for any long one in the landing.

    These are the smallest ones, and further ones until together they are as long as the longest.
    """
    order = np.argsort(np.where(size > 0, size, size.max(initial=0) + 1), kind="stable")
    others = order[LANDING:]
    others = others[size[others] * OFFSETS >= max(size.max(initial=0), 1)]
    enough = np.searchsorted(np.cumsum(size[others]), size.max(initial=0)) + 1
    return np.concatenate([order[:LANDING], others[:enough]])


def land(chance: np.ndarray, size: np.ndarray, draw: np.random.Generator) -> np.ndarray:
    """Decide the last documents so that their words come nearest to what was expected.

    Long documents come first. Each is drawn by its chance unless the shorter ones could then no longer
    meet the expected words; of the smallest ones the best combination is taken.
    """
    chance = chance.copy()
    open_ = np.flatnonzero((chance > 0) & (chance < 1))
    open_ = open_[np.argsort(-size[open_], kind="stable")]
    left, shorter, number = float(chance[open_] @ size[open_]), int(size[open_].sum()), float(chance[open_].sum())
    for i in open_[:-LANDING]:
        shorter -= size[i]
        taken = size[i] <= left and (left > shorter or draw.random() < chance[i])
        chance[i] = taken
        left, number = left - taken * size[i], number - taken
    last = open_[-LANDING:]
    choices = np.array(list(itertools.product((0.0, 1.0), repeat=len(last))))
    miss = abs(choices @ size[last] - left) + 1e-6 * abs(choices.sum(axis=1) - number)
    chance[last] = choices[miss.argmin()]
    return chance


def _move(rows: DataFrame, last: bool) -> DataFrame:
    names = rows.columns

    def decide(key, table):
        order = np.lexsort((table["size"].to_numpy(), table["doc_id"].to_numpy(), table["spread"].to_numpy()))
        table = table.take(order)
        draw = np.random.default_rng([int(key[0].as_py()) & (2**63 - 1), int(key[1].as_py())])
        chance, size = table["chance"].to_numpy().copy(), table["size"].to_numpy()
        moving = np.setdiff1d(np.arange(len(size)), kept_for_landing(size))
        chance[moving] = flight(chance[moving], size[moving], draw)
        if last:
            chance = land(chance, size, draw)
        return table.set_column(names.index("chance"), "chance", pa.array(chance))

    return rows.repartition("source_key", "block").groupBy("source_key", "block").applyInArrow(decide, rows.schema)


def _copies(sizes: DataFrame) -> DataFrame:
    """How often each (source, doc_id) is taken, with its source's size and target."""
    targets = materialize(source_targets(sizes))
    most = targets.agg(F.max("n_docs")).first()[0] or 0
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    waiting = (
        sizes.groupBy("source", "doc_id").agg(F.sum("size").alias("size"))
        .withColumn("source_key", F.xxhash64("source", F.isnull("source")))
        .join(targets.withColumn("source_key", F.xxhash64("source", F.isnull("source"))).drop("source"), "source_key")
        .withColumn("spread", F.xxhash64("doc_id", "size"))
        .withColumn("whole", F.floor(rate)).withColumn("chance", rate - F.floor(rate))
        .withColumn("blocks", F.ceil(F.col("n_docs") / BLOCK)))
    # A round leaves at most this many documents of a block undecided.
    decided, rest = [], LANDING + OFFSETS + 3
    while most > BLOCK:
        moved = materialize(_move(waiting.withColumn("block", F.pmod("spread", "blocks")), last=False))
        done = F.col("chance").isin(0.0, 1.0)
        decided.append(moved.where(done))
        waiting = moved.where(~done).withColumn("blocks", F.ceil(F.col("blocks") * rest / BLOCK))
        most = rest * math.ceil(most / BLOCK)
    out = _move(waiting.withColumn("block", F.lit(0).cast("long")), last=True)
    for more in decided:
        out = out.unionByName(more)
    return out.select("doc_id", "source", "source_size", "target", (F.col("whole") + F.col("chance").cast("long")).alias("copies"))


def _attach(rows: DataFrame, copies: DataFrame) -> DataFrame:
    other = copies.withColumnsRenamed({"doc_id": "_id", "source": "_source"})
    return rows.join(other, rows["doc_id"].eqNullSafe(other["_id"]) & rows["source"].eqNullSafe(other["_source"])).drop("_id", "_source")


def mix(docs: DataFrame) -> DataFrame:
    """How often each document is taken: ``doc_id``, ``source``, ``size``, ``source_size``, ``target``, ``copies``.

    Documents of null sources form a source of their own. A null or blank text has size 0 and adds no
    words; it is taken like the others of its source. Rows that share their id and source are taken
    together. Reruns give the same copies. ``doc_id`` must be an integer; other columns are ignored.
    """
    sizes = materialize(word_counts(docs, "doc_id", "source"))
    return _attach(sizes, _copies(sizes))


def mixed(docs: DataFrame) -> DataFrame:
    """The documents themselves, each as often as the mix takes it, with all their columns."""
    copies = _copies(materialize(word_counts(docs, "doc_id", "source"))).select("doc_id", "source", "copies").where("copies > 0")
    columns = [F.col(f"document.{c}") for c in docs.columns]
    packed = docs.select("doc_id", "source", F.struct(*docs.columns).alias("document"))
    return _attach(packed, copies).select("document", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select(*columns)
