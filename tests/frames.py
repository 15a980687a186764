"""Comparison of a Spark result with an expected pandas frame, by key, with float tolerance."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import numpy as np
import pandas as pd

TABLES = ("invoice_lines", "customer_channels", "contacts", "source_files")


def duckdb_frame(sql: str, data_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    for table in TABLES:
        con.sql(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{data_dir}/{table}.parquet')")
    return con.sql(sql).df()


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float) and math.isnan(value):
        return None
    if isinstance(value, (np.floating,)):
        return None if np.isnan(value) else float(value)
    if isinstance(value, (np.integer,)):
        return int(value)
    if isinstance(value, pd.Timestamp):
        return value.to_pydatetime()
    if value is pd.NaT:
        return None
    if isinstance(value, dt.date) and not isinstance(value, dt.datetime):
        return dt.datetime(value.year, value.month, value.day)
    return value


def _same(a, b, rel: float, abs_tol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (float, int)) and isinstance(b, (float, int)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    return a == b


def rows_of(frame: pd.DataFrame, columns: list[str]) -> list[tuple]:
    frame = frame[columns].astype(object).where(frame[columns].notna(), None)
    return [tuple(_norm(v) for v in row) for row in frame.itertuples(index=False, name=None)]


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, key: list[str] | None,
                     rel: float = 1e-9, abs_tol: float = 1e-9) -> None:
    """Same columns, same rows (matched by key, or as sorted multisets without a key)."""
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    columns = list(expected.columns)
    got, want = rows_of(actual, columns), rows_of(expected, columns)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    if key:
        idx = [columns.index(k) for k in key]
        got_by = {tuple(r[i] for i in idx): r for r in got}
        want_by = {tuple(r[i] for i in idx): r for r in want}
        assert len(got_by) == len(got), "key not unique in result"
        missing = set(want_by) - set(got_by)
        assert not missing, f"missing keys, e.g. {sorted(missing, key=str)[:3]}"
        pairs = [(got_by[k], want_by[k]) for k in want_by]
    else:
        order = lambda r: tuple((x is None, str(x) if not isinstance(x, (int, float)) else round(float(x), 6)) for x in r)
        pairs = list(zip(sorted(got, key=order), sorted(want, key=order)))
    bad = []
    for g, w in pairs:
        for c, a, b in zip(columns, g, w):
            if not _same(a, b, rel, abs_tol):
                bad.append((c, g, w))
                break
    assert not bad, f"{len(bad)} rows differ, e.g. {bad[:2]}"
