"""Sets of products that customers often buy together on one invoice."""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from valuelens.operators.cleaning import clean_lines
from valuelens.session import new_run_dir
from valuelens.sources.sinks import write_table

BUNDLE_COLUMNS = "products string, size int, invoices bigint, support double, lift double"
# Sets whose baskets are counted at once; bounds a task's memory.
SETS_AT_ONCE = 2048


def baskets(lines: DataFrame) -> DataFrame:
    """The distinct products of each invoice; codes that do not begin with a digit are charges."""
    products = clean_lines(lines).filter(F.col("stock_code").rlike("^[0-9]"))
    return products.groupBy("invoice").agg(F.collect_set("stock_code").alias("items"))


def _baskets_by_product(items: pa.Array, products: pa.Array) -> np.ndarray:
    """One row of bits for each product: which of these baskets hold it."""
    codes = pc.index_in(items.flatten(), value_set=products)
    known = codes.is_valid()
    holds = np.zeros((len(products), -(-len(items) // 64) * 64), bool)
    holds[codes.filter(known).to_numpy(), pc.list_parent_indices(items).filter(known).to_numpy()] = True
    return np.packbits(holds, axis=1).view(np.uint64)


def count_sets(bought: DataFrame, products: list[str], sets: np.ndarray) -> np.ndarray:
    """How many baskets hold each set; a row of ``sets`` has the positions of its members in ``products``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, held = pa.array(products, pa.string()), np.zeros(len(sets), np.int64)
        for batch in batches:
            bits = _baskets_by_product(batch.column("items"), names)
            for start in range(0, len(sets), SETS_AT_ONCE):
                part = sets[start:start + SETS_AT_ONCE]
                together = bits[part[:, 0]]
                for member in part.T[1:]:
                    together &= bits[member]
                held[start:start + len(part)] += np.bitwise_count(together).sum(axis=1, dtype=np.int64)
        found = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(found, pa.int64()), pa.array(held[found])], ["position", "baskets"])

    counted = bought.select("items").mapInArrow(count, "position bigint, baskets bigint").groupBy("position").agg(F.sum("baskets"))
    total = np.zeros(len(sets), np.int64)
    for position, held in counted.collect():
        total[position] = held
    return total


def wider_sets(sets: list[tuple[int, ...]]) -> list[tuple[int, ...]]:
    """Sets with one more member of which every part is in ``sets`` (ascending tuples in ascending order)."""
    known, beginnings = set(sets), {}
    for members in sets:
        beginnings.setdefault(members[:-1], []).append(members[-1])
    wider = ((*first, a, b) for first, last in beginnings.items() for a, b in combinations(last, 2))
    return [members for members in wider if all(part in known for part in combinations(members, len(members) - 1))]


def product_bundles(lines: DataFrame, one_in: int = 100) -> DataFrame:
    """Every set of two or more products that at least one in ``one_in`` baskets holds.

    ``lift`` compares the share of baskets that hold the set with the share to expect if its products
    were bought independently. Sets are widened by one product at a time, and each size is counted in
    one pass over the baskets. How many sets there can be depends on ``one_in`` and on the length of
    the baskets, not on their number, so the sets of a size are kept on the driver.
    """
    spark = lines.sparkSession
    bought = write_table(baskets(lines), f"{new_run_dir(spark, 'product_bundles')}/baskets")
    n = bought.count()
    single = dict(bought.select(F.explode("items").alias("item")).groupBy("item").count()
                  .filter(F.col("count") * one_in >= n).collect())
    products, found = sorted(single), []
    sets = wider_sets([(position,) for position in range(len(products))])
    while sets:
        held = count_sets(bought, products, np.array(sets)).tolist()
        often = [(members, count) for members, count in zip(sets, held) if count * one_in >= n]
        for members, count in often:
            names = [products[position] for position in members]
            expected = math.prod(single[name] / n for name in names)
            found.append((",".join(names), len(names), count, count / n, count / n / expected))
        sets = wider_sets([members for members, _ in often])
    return spark.createDataFrame(found, BUNDLE_COLUMNS)
