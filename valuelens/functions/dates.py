"""Date and time helpers on ``timestamp_ntz`` columns (wall-clock time, no zone)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000

# Text forms a date column may take in the shopper exports: a day, or a day with a time.
DATE_TEXT_FORMATS = ("yyyy-MM-dd HH:mm:ss", "yyyy-MM-dd")


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ntz_literal(value: dt.datetime | dt.date) -> Column:
    """A ``timestamp_ntz`` literal that is independent of the session time zone."""
    if not isinstance(value, dt.datetime):
        value = dt.datetime(value.year, value.month, value.day)
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def elapsed_days(start: str | Column, end: str | Column) -> Column:
    """Whole 24-hour periods from start to end, rounded down (so negative spans round away).

    ``datediff`` counts midnights instead, which gives 2 for 26 hours spanning two midnights.
    """
    micros = F.timestamp_diff("MICROSECOND", _col(start), _col(end))
    return F.floor(micros / F.lit(MICROS_PER_DAY)).cast("long")


def days_to_weeks(days: str | Column) -> Column:
    """Whole days divided by 7, not rounded."""
    return _col(days).cast("double") / F.lit(7.0)


def start_of_month(ts: str | Column) -> Column:
    return F.date_trunc("MONTH", _col(ts)).cast("timestamp_ntz")


def parse_date_text(text: str | Column, formats: tuple[str, ...] = DATE_TEXT_FORMATS) -> Column:
    """Parse text in one of the given strict forms to ``timestamp_ntz``; NULL when none fits.

    ``try_to_timestamp`` only decides validity; the value itself comes from
    ``to_timestamp_ntz`` so that the result never passes through the session time zone.
    """
    text = _col(text)
    parsed = None
    for fmt in formats:
        branch = F.when(F.try_to_timestamp(text, F.lit(fmt)).isNotNull(),
                        F.to_timestamp_ntz(text, F.lit(fmt)))
        parsed = branch if parsed is None else F.coalesce(parsed, branch)
    return parsed
