"""Vectorised primitives on Arrow string columns: slices of bounded size, words and hashes.

Texts stay UTF-8 bytes in Arrow's own buffers; words are runs of bytes other than space, tab, line
feed, vertical tab, form feed and carriage return. Null texts count as empty.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 << 20

SPACE = np.zeros(256, dtype=bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True

_POWER = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_BYTE = np.random.default_rng(7).integers(1, 1 << 63, size=256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_tables = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def slices(batches, column: str = "text", max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds at most ``max_bytes`` of text, or a single row."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends, start = np.cumsum(sizes), 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + max_bytes, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all rows in one array, and the offsets of the rows in it."""
    filled = pc.fill_null(column, pa.scalar(b"", pa.binary()).cast(column.type))
    width = np.int64 if pa.types.is_large_string(filled.type) else np.int32
    _, offsets, data = filled.buffers()
    if len(filled) == 0 or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(filled) + 1, np.int64)
    at = np.frombuffer(offsets, width)[filled.offset:filled.offset + len(filled) + 1].astype(np.int64)
    return np.frombuffer(data, np.uint8)[at[0]:at[-1]], at - at[0]


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of each word, and for each row (and the end) the index of its first word."""
    inside = np.zeros(len(data) + 1, dtype=bool)
    np.logical_not(SPACE[data], out=inside[:-1])
    begins = inside[:-1].copy()
    begins[1:] &= ~inside[:-2]
    cuts = offsets[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    begins[cuts] = inside[cuts]
    ends = inside[:-1] & ~inside[1:]
    ends[cuts - 1] = inside[cuts - 1]
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(ends) + 1, np.searchsorted(starts, offsets)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of SplitMix64)."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values = values ^ (values >> np.uint64(27))
    values = values * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_tables[0]) < n:
        size = max(n, SLICE_BYTES)
        for k, factor in enumerate((_POWER, _INVERSE)):
            table = np.full(size, factor, np.uint64)
            table[0] = 1
            _tables[k] = np.multiply.accumulate(table)
    return _tables[0][:n], _tables[1][:n]


def prefix_sums(values: np.ndarray) -> np.ndarray:
    """Prefix sums of a polynomial over 64-bit values, from which any stretch can be hashed."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _powers(len(values))[0], out=sums[1:])
    return sums


def byte_values(data: np.ndarray) -> np.ndarray:
    """A fixed random 64-bit value for each byte."""
    return _BYTE[data]


def byte_sums(data: np.ndarray) -> np.ndarray:
    return prefix_sums(_BYTE[data])


def stretch_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the stretches [start, end); equal content gives equal hashes anywhere."""
    return mix((sums[ends] - sums[starts]) * _powers(len(sums))[1][starts])


def window_hashes(values: np.ndarray, size: int) -> np.ndarray:
    """Hashes of every run of ``size`` consecutive values; entry i is the run that starts at i."""
    if len(values) < size:
        return np.zeros(0, np.uint64)
    starts = np.arange(len(values) - size + 1)
    return stretch_hashes(prefix_sums(values), starts, starts + size)


def window_starts(row_first: np.ndarray, total: int, size: int) -> np.ndarray:
    """Which of the ``total`` items start a run of ``size`` items that stays inside its row."""
    left = np.repeat(row_first[1:], np.diff(row_first)) - np.arange(total)
    return left >= size


def repeated(keys: np.ndarray) -> np.ndarray:
    """True for each key that occurs more than once."""
    order = np.argsort(keys)
    ordered = keys[order]
    same = ordered[1:] == ordered[:-1]
    found = np.zeros(len(keys), dtype=bool)
    found[order[1:][same]] = True
    found[order[:-1][same]] = True
    return found


def covered(starts: np.ndarray, size: int, total: int) -> np.ndarray:
    """True for each of ``total`` items inside a run of ``size`` items from one of the starts."""
    change = np.zeros(total + 1, np.int32)
    np.add.at(change, starts, 1)
    np.add.at(change, np.minimum(starts + size, total), -1)
    return np.cumsum(change[:-1]) > 0
