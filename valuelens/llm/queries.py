"""Each operator applied to a folder of tables, with its production parameters."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from valuelens.llm import (
    context_tree, jaccard_join, length_buckets, repeated_bytes, repeated_passages, rule_ledger, secret_scan, source_mix, token_files,
    vector_graph, web_archive)
from valuelens.session import new_run_dir
from valuelens.sources.tables import read_table


def text_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probability of every document under a model of six sevenths of them."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    return context_tree.score(read_table(spark, folder, "documents"), held_out)


def packed_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Bucket, batch and slot of every document."""
    return length_buckets.pack(read_table(spark, folder, "documents"))


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Words taken from every document when sources are mixed to their target weights."""
    return source_mix.mix(read_table(spark, folder, "documents")).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source", "copies")


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document."""
    return secret_scan.scan(read_table(spark, folder, "documents"))


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate class and number of links of every document."""
    return jaccard_join.near_duplicates(read_table(spark, folder, "documents"))


def quality_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Rule measurements, failure bits and the current policy's verdict for every document."""
    base = F.col("failed").bitwiseAND(F.lit(rule_ledger.mask_of("base"))) != 0
    return rule_ledger.apply_policy(rule_ledger.ledger(read_table(spark, folder, "documents")), "v1").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        base.alias("base_failed"), "kept", "failed", "n_lines", "n_letters", "n_upper")


def token_id_files(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write the token ids of all documents, read them back and give each document's place and checksum."""
    path = new_run_dir(spark, "token_ids")
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    token_files.write(read_table(spark, folder, "documents"), path, tokenizer)
    return token_files.read(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that are left when repeated passages of 35 words are removed."""
    return repeated_passages.remove(read_table(spark, folder, "documents")).drop("kept_text")


def without_repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes of every document that are left when repeated strings of 400 bytes are removed."""
    return repeated_bytes.remove(read_table(spark, folder, "documents")).drop("kept")


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links and component of every embedding."""
    return vector_graph.near_duplicates(read_table(spark, folder, "embeddings"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages as web archives, read these back and tell how each page is stored."""
    path = new_run_dir(spark, "web_archives")
    web_archive.write(read_table(spark, folder, "pages"), path)
    stored = F.col("record_type") == "response"
    return web_archive.read(spark, path).select(
        web_archive.page_id("record_id").alias("page_id"), "payload_bytes",
        F.when(stored, F.sha1("payload")).otherwise(F.regexp_replace("payload_digest", "^sha1:", "")).alias("payload_digest"),
        "record_type", web_archive.page_id("refers_to").alias("refers_to"))
