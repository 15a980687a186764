"""Score codes and the named RFM segments.

The segment depends only on the recency and frequency scores. The rules below are regular
expressions on the two-digit RF code, tried in this order; together they cover each of the 25
codes exactly once. The spellings ``at_risk`` and ``cant_loose`` are kept as the segment names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# RF code pattern -> segment, in rule order.
SEGMENT_RULES = (
    ("[1-2][1-2]", "hibernating"),
    ("[1-2][3-4]", "at_risk"),
    ("[1-2]5", "cant_loose"),
    ("3[1-2]", "about_to_sleep"),
    ("33", "need_attention"),
    ("[3-4][4-5]", "loyal_customers"),
    ("41", "promising"),
    ("51", "new_customers"),
    ("[4-5][2-3]", "potential_loyalists"),
    ("5[4-5]", "champions"),
)

# Labels of the four value quartiles, lowest first.
VALUE_SEGMENT_LABELS = ("D", "C", "B", "A")


def score_codes(df: DataFrame, recency: str = "recency_score", frequency: str = "frequency_score",
                monetary: str = "monetary_score") -> DataFrame:
    """Add the two-digit ``rf_score`` and three-digit ``rfm_score`` codes."""
    rf = F.concat(F.col(recency).cast("string"), F.col(frequency).cast("string"))
    return df.withColumn("rf_score", rf).withColumn(
        "rfm_score", F.concat(rf, F.col(monetary).cast("string")))


def segment_of(rf_code: str | Column, rules=SEGMENT_RULES) -> Column:
    """Map an RF code to its segment; a code no rule matches is passed through unchanged."""
    code = F.col(rf_code) if isinstance(rf_code, str) else rf_code
    expr = None
    for pattern, label in rules:
        cond = code.rlike(f"^{pattern}$")
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(code)


def value_segment_label(bucket: str | Column, labels=VALUE_SEGMENT_LABELS) -> Column:
    b = F.col(bucket) if isinstance(bucket, str) else bucket
    return F.element_at(F.array(*[F.lit(x) for x in labels]), b)
