"""Small hand-checked examples: RFM and historical value on a 15-line table, buckets, limits."""

from __future__ import annotations

import datetime as dt
import io

import pandas as pd
import pytest
from pyspark.sql import functions as F

from valuelens.functions.dates import elapsed_days
from valuelens.operators.cleaning import cap_upper, outlier_limits
from valuelens.operators.selection import with_quantile_buckets
from valuelens.operators.segments import value_segment_label
from valuelens.plans.cltv import historical_cltv
from valuelens.plans.rfm import rfm_segments

# Invented invoice lines: cancellations, a negative quantity, a missing description, a missing
# customer and a zero-price line each exercise one cleaning rule.
LINES_CSV = """invoice,description,quantity,invoice_date,price,customer_id
1001,MUG,2,2011-01-01 10:00:00,5.0,1
1001,PEN,1,2011-01-01 10:00:00,10.0,1
1002,MUG,4,2011-03-01 09:00:00,5.0,1
1003,BAG,1,2011-02-01 23:00:00,30.0,2
1004,PEN,5,2011-01-15 12:00:00,10.0,3
1005,PEN,1,2011-02-15 12:00:00,10.0,3
1006,BAG,2,2011-03-10 08:00:00,30.0,3
1007,MUG,2,2011-03-05 18:00:00,5.0,4
1008,BAG,1,2011-01-20 08:00:00,30.0,5
1009,BAG,2,2011-02-20 07:00:00,30.0,5
C1010,MUG,-2,2011-03-20 10:00:00,5.0,1
1011,PEN,-1,2011-03-02 10:00:00,10.0,2
1012,,1,2011-03-03 10:00:00,5.0,4
1013,MUG,1,2011-03-04 10:00:00,5.0,
1014,GIFT,1,2011-03-06 10:00:00,0.0,6
"""


@pytest.fixture(scope="module")
def lines(spark):
    frame = pd.read_csv(io.StringIO(LINES_CSV), dtype={"invoice": str, "customer_id": "Int64"},
                        parse_dates=["invoice_date"])
    frame["quantity"] = frame["quantity"].astype("int64")
    schema = ("invoice string, description string, quantity bigint, invoice_date timestamp_ntz, "
              "price double, customer_id bigint")
    rows = [tuple(None if pd.isna(v) else v for v in r) for r in frame.itertuples(index=False)]
    rows = [(r[0], r[1], int(r[2]), r[3].to_pydatetime(), float(r[4]), None if r[5] is None else int(r[5]))
            for r in rows]
    return spark.createDataFrame(rows, schema)


def test_rfm_segments(lines):
    got = {r["customer_id"]: r for r in rfm_segments(lines).collect()}
    assert sorted(got) == [1, 2, 3, 4, 5]
    expected = {1: (10, 2, 40.0, "333", "need_attention"), 2: (38, 1, 30.0, "112", "hibernating"),
                3: (2, 3, 120.0, "555", "champions"), 4: (6, 1, 10.0, "421", "potential_loyalists"),
                5: (20, 2, 90.0, "244", "at_risk")}
    for cid, (recency, frequency, monetary, code, segment) in expected.items():
        r = got[cid]
        assert (r["recency"], r["frequency"], r["monetary"], r["rfm_score"], r["segment"]) == (
            recency, frequency, monetary, code, segment)


def test_historical_cltv(lines):
    got = {r["customer_id"]: r for r in historical_cltv(lines).collect()}
    expected = {1: (53.3333, "B"), 2: (30.0, "C"), 3: (480.0, "A"), 4: (3.3333, "D"),
                5: (270.0, "A"), 6: (0.0, "D")}
    for cid, (value, segment) in expected.items():
        assert got[cid]["cltv"] == pytest.approx(value, abs=1e-4)
        assert got[cid]["segment"] == segment


def test_quintile_buckets(spark):
    df = spark.createDataFrame([(i,) for i in range(1, 8)], "v long")
    out = with_quantile_buckets(df, {"v": "b"}, 5).orderBy("v")
    assert [r["b"] for r in out.collect()] == [1, 1, 2, 3, 4, 5, 5]


@pytest.mark.parametrize("values,labels", [
    ([1, 2, 2, 2, 3, 4, 5, 6, 7, 100], list("DDDDCBBAAA")),
    ([1, 1, 1, 1, 2], list("DDDDA")),
])
def test_quartile_labels(spark, values, labels):
    df = spark.createDataFrame([(i, float(v)) for i, v in enumerate(values)], "i long, v double")
    out = with_quantile_buckets(df, {"v": "b"}, 4).select("i", value_segment_label("b").alias("s"))
    assert [r["s"] for r in out.orderBy("i").collect()] == labels


def test_outlier_limits_and_cap(spark):
    df = spark.createDataFrame([(float(v),) for v in list(range(1, 101)) + [10000]], "x double")
    limits = outlier_limits(df, "x")
    assert limits["low_limit"] == pytest.approx(-145.0)
    assert limits["up_limit"] == pytest.approx(247.0)
    capped = df.select(cap_upper("x", limits["up_limit"]).alias("x")).collect()
    assert sorted(r["x"] for r in capped)[-2:] == [100.0, 247.0]


def test_elapsed_days_floor(spark):
    df = spark.createDataFrame([(dt.datetime(2020, 1, 1, 23), dt.datetime(2020, 1, 3, 1))],
                               "a timestamp_ntz, b timestamp_ntz")
    row = df.select(elapsed_days("a", "b").alias("f"), elapsed_days("b", "a").alias("r")).first()
    assert (row["f"], row["r"]) == (1, -2)


def test_cap_keeps_null(spark):
    df = spark.createDataFrame([(None,), (5.0,)], "x double")
    assert [r[0] for r in df.select(cap_upper(F.col("x"), 1.0)).collect()] == [None, 1.0]
