"""Remove byte strings that repeat in the corpus, found by sorting suffixes.

Stretches of text are dealt out by a k-mer that equal strings share. Those that differ are sorted by
linear suffix grouping, both from this k-mer on and backwards from it: neighbours in these orders show
how far two stretches agree, byte by byte.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from valuelens.llm import repeats, suffix_order
from valuelens.llm import text as tx

WINDOW, KMER = 400, 64


def _sorted_windows(pieces: pa.Array, units: repeats.Units) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = tx.buffers(pieces)
    values, first, _, _ = units.split(data, offsets)
    return suffix_order.repeated_windows(pieces.to_pylist(), repeats.anchors(values, first, units), units.window)


def remove(docs: DataFrame, window: int = WINDOW, kmer: int = KMER) -> DataFrame:
    """One row for each document: ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans``, ``kept``, ``kept_sha256``.

    A byte of the UTF-8 text goes if a string of ``window`` bytes covers it that also starts anywhere
    else, in the same or another document; all copies go. ``n_spans`` counts the removed runs and
    ``kept`` holds the other bytes, which may end inside a character. Null, empty and shorter texts
    lose nothing. Other columns than ``doc_id`` and ``text`` are ignored.
    """
    def describe(data: np.ndarray, split: tuple, removed: np.ndarray) -> list[pa.Array]:
        first = split[1]
        gone = np.concatenate(([0], np.cumsum(removed)))
        begins = removed.copy()
        begins[1:] &= ~removed[:-1]
        inner = first[1:-1][first[1:-1] < len(data)]
        begins[inner] = removed[inner]
        runs = np.concatenate(([0], np.cumsum(begins)))
        kept = [data[a:b][~removed[a:b]].tobytes() for a, b in zip(first, first[1:])]
        return [pa.array(np.diff(first)), pa.array(np.diff(gone[first])), pa.array(np.diff(runs[first])), pa.array(kept, pa.binary()),
                pa.array([hashlib.sha256(t).hexdigest() for t in kept])]

    return repeats.without_repeats(docs, repeats.Units(repeats.single_bytes, window, kmer, _sorted_windows), describe,
                                   "n_bytes long, n_removed long, n_spans long, kept binary, kept_sha256 string")
