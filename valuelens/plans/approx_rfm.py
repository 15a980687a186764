"""RFM scores from approximate quantile edges, with no global sort of the customer table.

Exact scores rank every customer. Here each score needs only the few customers at the bucket
edges: edge values come from one approximate-percentile pass (rank error at most n/10,000), the
exact count of customers below each edge value from a second pass, and, for the frequency
score whose ties are split by customer id, an approximate id percentile among the tied
customers from a third. A score then differs from the exact one by at most 1, only near an edge,
and a larger metric never gets a smaller score.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from valuelens.operators.quantiles import APPROX_ACCURACY
from valuelens.operators.segments import segment_of
from valuelens.plans.rfm import SCORE_BINS, rfm_metrics
from valuelens.session import materialize


def edge_positions(n: int, k: int = SCORE_BINS) -> dict[int, int]:
    """For bucket b = 2..k, the first 1-based position whose bucket is at least b."""
    return {b: math.ceil((b * (n - 1) - n + 2) / k) + 1 for b in range(2, k + 1)}


def _probability(position: int, n: int) -> float:
    return min(1.0, max(0.0, (position - 0.5) / n))


def _tied_rank_bucket(value: Column, edges: dict, edge_values: dict, below: dict) -> Column:
    """1 + number of edges reached, where rank = (customers below the value) + 1."""
    bucket = F.lit(1)
    for b, e in edges.items():
        v_b = edge_values[b]
        if v_b is None:
            continue
        reached = (value > F.lit(v_b)) | ((value == F.lit(v_b)) & F.lit(below[b] + 1 >= e))
        bucket = bucket + F.when(reached, 1).otherwise(0)
    return bucket


def approx_rfm_scores(lines: DataFrame, accuracy: int = APPROX_ACCURACY) -> DataFrame:
    metrics = materialize(rfm_metrics(lines))
    n = metrics.count()
    if n <= 1:
        return metrics.select("customer_id", F.lit(5).alias("recency_score"), F.lit(1).alias("frequency_score"),
                              F.lit(1).alias("monetary_score"), F.lit("new_customers").alias("segment"))
    edges = edge_positions(n)
    probs = [_probability(e, n) for e in edges.values()]
    values = metrics.agg(*[F.percentile_approx(c, probs, accuracy).alias(c)
                           for c in ("recency", "frequency", "monetary")]).first()
    edge_values = {c: dict(zip(edges, values[c])) for c in ("recency", "frequency", "monetary")}
    counts = metrics.agg(*[F.count_if(F.col(c) < F.lit(edge_values[c][b])).alias(f"{c}_lt_{b}")
                           for c in ("recency", "frequency", "monetary") for b in edges],
                         *[F.count_if(F.col("frequency") == F.lit(edge_values["frequency"][b])).alias(f"eq_{b}")
                           for b in edges]).first()
    below = {c: {b: counts[f"{c}_lt_{b}"] for b in edges} for c in ("recency", "frequency", "monetary")}
    # Frequency ties are ordered by customer id: find the id where each edge falls in its tie group.
    id_probs = {}
    for b, e in edges.items():
        within, tied = e - below["frequency"][b], counts[f"eq_{b}"]
        id_probs[b] = None if tied == 0 or within <= 1 or within > tied else _probability(within, tied)
    wanted = {b: p for b, p in id_probs.items() if p is not None}
    id_edges = {}
    if wanted:
        row = metrics.agg(*[F.percentile_approx(
            F.when(F.col("frequency") == F.lit(edge_values["frequency"][b]), F.col("customer_id")),
            p, accuracy).alias(f"id_{b}") for b, p in wanted.items()]).first()
        id_edges = {b: row[f"id_{b}"] for b in wanted}
    freq = F.col("frequency")
    f_bucket = F.lit(1)
    for b, e in edges.items():
        f_b = edge_values["frequency"][b]
        within, tied = e - below["frequency"][b], counts[f"eq_{b}"]
        if within <= 1:
            on_edge = freq == F.lit(f_b)
        elif within > tied:
            on_edge = F.lit(False)
        else:
            on_edge = (freq == F.lit(f_b)) & (F.col("customer_id") >= F.lit(id_edges[b]))
        f_bucket = f_bucket + F.when((freq > F.lit(f_b)) | on_edge, 1).otherwise(0)
    r_bucket = _tied_rank_bucket(F.col("recency"), edges, edge_values["recency"], below["recency"])
    m_bucket = _tied_rank_bucket(F.col("monetary"), edges, edge_values["monetary"], below["monetary"])
    scored = metrics.select("customer_id", (F.lit(SCORE_BINS + 1) - r_bucket).cast("int").alias("recency_score"),
                            f_bucket.cast("int").alias("frequency_score"),
                            m_bucket.cast("int").alias("monetary_score"))
    rf = F.concat(F.col("recency_score").cast("string"), F.col("frequency_score").cast("string"))
    return scored.withColumn("segment", segment_of(rf))
