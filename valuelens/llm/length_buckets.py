"""Pack documents into batches of equal padded length with the least padding.

A dynamic program over the histogram of all lengths picks the bucket boundaries that minimise
padding. Inside a bucket, documents fill batches up to a token budget.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from valuelens.llm.source_mix import word_counts
from valuelens.session import materialize

BUCKETS = 16
#: Padded tokens of a batch.
BUDGET = 65536
#: Lengths up to this have a histogram bin each; longer ones share bins of 1/4096 relative width.
FINE = 4096
#: Documents numbered together in one task.
BLOCK = 20000


def best_boundaries(tops: np.ndarray, counts: np.ndarray, buckets: int) -> list[int]:
    """The upper ends of at most ``buckets`` length ranges that need the fewest padded tokens.

    ``tops`` are the ascending longest lengths of the histogram bins. Best last cuts move right with
    the end of the range, so each layer is solved by divide and conquer over them.
    """
    n = len(tops)
    before = np.concatenate(([0], np.cumsum(counts))).astype(float)
    best, cuts = np.concatenate(([0.0], np.full(n, np.inf))), []
    for _ in range(min(buckets, n)):
        cost, cut = best.copy(), np.full(n + 1, -1)
        todo = [(1, n, 0, n - 1)]
        while todo:
            low, high, first, last = todo.pop()
            if low > high:
                continue
            end = (low + high) // 2
            start = np.arange(first, min(last, end - 1) + 1)
            total = best[start] + (before[end] - before[start]) * tops[end - 1]
            k = int(total.argmin())
            if total[k] < cost[end]:
                cost[end], cut[end] = total[k], start[k]
            todo += [(low, end - 1, first, int(start[k])), (end + 1, high, int(start[k]), last)]
        best = cost
        cuts.append(cut)
    out, end = [], n
    for cut in reversed(cuts):
        if end > 0 and cut[end] >= 0:
            out.append(int(tops[end - 1]))
            end = int(cut[end])
    return out[::-1]


def histogram(lengths: DataFrame) -> list[tuple[int, int]]:
    """(longest length, documents) of each bin of ``length``, ascending; some thousand bins at most."""
    scale = F.when(F.col("length") <= FINE, F.col("length")).otherwise(F.lit(FINE) + F.ceil(F.log(F.col("length") / FINE) * FINE))
    rows = lengths.groupBy(scale.alias("bin")).agg(F.max("length"), F.count("*")).collect()
    return sorted((r[1], r[2]) for r in rows)


def pack(docs: DataFrame, buckets: int = BUCKETS, budget: int = BUDGET) -> DataFrame:
    """One row for each document: ``doc_id``, ``length``, ``bucket``, ``padded_length``, ``batch``, ``slot``.

    A length is the number of words and one end token, so null and blank texts have length 1. A
    batch is named by its bucket and number and holds at most ``budget`` padded tokens, or one
    document that is longer. Only the last batch of a bucket may be part full. Repeated rows take a
    slot each; an empty table gives no rows.
    """
    lengths = materialize(word_counts(docs, "doc_id").select("doc_id", (F.col("size") + 1).alias("length")))
    bins = histogram(lengths)
    tops, counts = np.array([b[0] for b in bins], np.int64), np.array([b[1] for b in bins], np.int64)
    ends = best_boundaries(tops, counts, buckets) or [1]
    blocks = max(1, int(counts.sum()) // BLOCK)
    boundaries = F.array(*(F.lit(x).cast("long") for x in ends))
    bucket = sum((F.col("length") > x).cast("int") for x in ends[:-1]) if len(ends) > 1 else F.lit(0)
    rows = (lengths.withColumn("bucket", bucket).withColumn("padded_length", F.element_at(boundaries, F.col("bucket") + 1))
            .withColumn("block", F.pmod(F.xxhash64("doc_id"), F.lit(blocks))))
    before = Window.partitionBy("bucket").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = rows.groupBy("bucket", "block").agg(F.count("*").alias("n")).select(
        "bucket", "block", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    place = F.row_number().over(Window.partitionBy("bucket", "block").orderBy("doc_id", "length")) - 1
    room = F.greatest(F.lit(1).cast("long"), F.floor(F.lit(budget) / F.col("padded_length")))
    return (rows.withColumn("place", place).join(offsets, ["bucket", "block"])
            .withColumn("place", F.col("place") + F.col("offset"))
            .select("doc_id", "length", "bucket", "padded_length",
                    F.floor(F.col("place") / room).alias("batch"), (F.col("place") % room).alias("slot")))
