"""Campaign audiences: segment members, optionally filtered by shopped categories.

Category lists are kept as the exported text (for example ``[KADIN, ERKEK]``) and searched by
case-sensitive substring, so ``COCUK`` also matches inside ``AKTIFCOCUK``; a NULL list never
matches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from valuelens.functions.text import contains_any

# Audience presets: segments that qualify, and category terms of which one must appear.
NEW_BRAND_SEGMENTS = ("champions", "loyal_customers")
NEW_BRAND_TERMS = ("KADIN",)
DISCOUNT_SEGMENTS = ("cant_loose", "hibernating", "new_customers")
DISCOUNT_TERMS = ("ERKEK", "COCUK")
NEW_CUSTOMER_SEGMENT = "new_customers"


def segment_members(rfm: DataFrame, segments: tuple[str, ...], id_col: str = "customer_id") -> DataFrame:
    return rfm.filter(F.col("segment").isin(*segments)).select(id_col)


def audience(customers: DataFrame, rfm: DataFrame, segments: tuple[str, ...],
             terms: tuple[str, ...], category_col: str = "interested_in_categories_12") -> DataFrame:
    """Distinct ``master_id`` of shoppers in ``segments`` whose categories contain a term.

    ``rfm`` is keyed by ``customer_id`` (the shopper's master_id). The segment list is a
    semi-join, so it never multiplies shopper rows.
    """
    members = segment_members(rfm, segments).withColumnRenamed("customer_id", "master_id")
    interested = customers.filter(contains_any(category_col, terms)).select("master_id")
    return interested.join(members, on="master_id", how="left_semi").distinct()


def new_brand_audience(customers: DataFrame, rfm: DataFrame) -> DataFrame:
    return audience(customers, rfm, NEW_BRAND_SEGMENTS, NEW_BRAND_TERMS)


def discount_audience(customers: DataFrame, rfm: DataFrame) -> DataFrame:
    return audience(customers, rfm, DISCOUNT_SEGMENTS, DISCOUNT_TERMS)


def new_customer_ids(rfm: DataFrame) -> DataFrame:
    """Ids of customers in the new_customers segment, as ``new_customer_id``."""
    return (rfm.filter(F.col("segment") == NEW_CUSTOMER_SEGMENT)
            .select(F.col("customer_id").alias("new_customer_id")))
