"""Product bundles against a search that widens sets one product at a time, and tables without sales."""

from __future__ import annotations

import math

import numpy as np
import pytest

from tests.frames import duckdb_frame
from valuelens import jobs
from valuelens.plans import bundles, reference
from valuelens.sources import tables


def expected_bundles(lines, one_in=100):
    """Invoices of every product set that at least one in ``one_in`` baskets holds."""
    products = lines[lines.stock_code.str[0].isin(list("0123456789"))]
    n = products.invoice.nunique()
    level = {(code,): set(rows) for code, rows in products.groupby("stock_code").invoice if one_in * rows.nunique() >= n}
    found = dict(level)
    while level:
        wider = {}
        for items, holders in level.items():
            for (other,), more in ((k, v) for k, v in found.items() if len(k) == 1 and k[0] > items[-1]):
                both = holders & more
                if both and one_in * len(both) >= n:
                    wider[*items, other] = both
        found |= wider
        level = wider
    return n, {items: len(holders) for items, holders in found.items()}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_product_bundles(spark, folder):
    from tests.conftest import data_root

    data_dir = str(data_root() / folder)
    n, expected = expected_bundles(duckdb_frame(reference.load("clean_invoice_lines"), data_dir))
    found = {tuple(r.products.split(",")): r for r in jobs.product_bundles(spark, data_dir).collect()}
    assert {items: r.invoices for items, r in found.items()} == {k: v for k, v in expected.items() if len(k) > 1}
    for items, row in found.items():
        alone = math.prod(expected[item,] / n for item in items)
        assert row.size == len(items) and math.isclose(row.support, row.invoices / n) and math.isclose(row.lift, row.invoices / n / alone)


def test_sets_are_counted_over_all_partitions_at_once(spark):
    products = [f"{code:03}" for code in range(80)]
    rows = [[code for number, code in enumerate(products) if basket % (number + 1) == 0] + ["unknown"] for basket in range(1, 301)]
    bought = spark.createDataFrame([(items,) for items in rows], "items array<string>").repartition(3)
    sets = bundles.wider_sets([(number,) for number in range(80)])
    assert len(sets) == 80 * 79 // 2 > bundles.SETS_AT_ONCE
    expected = [sum(products[a] in items and products[b] in items for items in rows) for a, b in sets]
    assert bundles.count_sets(bought, products, np.array(sets)).tolist() == expected


def test_wider_sets_have_only_known_parts():
    assert bundles.wider_sets([(0, 1), (0, 2), (0, 3), (1, 2), (2, 3)]) == [(0, 1, 2), (0, 2, 3)]
