"""Corpus preparation: quality rules, near duplicates, secrets, source mix and packing, in this order.

Each stage takes all documents that the one before it kept and returns documents again; the last
returns the documents' places in training batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from valuelens.llm import graph, jaccard_join, length_buckets, rule_ledger, secret_scan, source_mix
from valuelens.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that the quality policy rejects."""
    return rule_ledger.accepted(docs)


def keep_one_of_each_class(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates: the one with the smallest id."""
    return jaccard_join.without_near_duplicates(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace secrets in the texts; every document stays."""
    return secret_scan.redact(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out or repeat documents so that the sources meet their target weights."""
    return source_mix.mixed(docs)


def pack_batches(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Give each document a place in a batch of similar lengths."""
    return length_buckets.pack(docs)


STAGES = [
    ("quality rules", keep_good),
    ("near duplicates", keep_one_of_each_class),
    ("secrets", redact_secrets),
    ("source mix", mix_sources),
    ("packing", pack_batches),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents, each result written before the next stage reads it."""
    docs = read_table(spark, folder, "documents")
    for _, stage in STAGES[:-1]:
        docs = graph.save(stage(spark, docs, folder))
    return STAGES[-1][1](spark, docs, folder)
