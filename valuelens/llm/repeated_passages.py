"""Remove passages of words that repeat in the corpus, by a compacted de Bruijn graph.

Nodes are word k-mers, sampled so that every window of ``WINDOW`` words has one of its own; the text
around a node is an edge through it. A node whose edges all read the same does not branch and compacts
into one path, repeated as a whole when two texts take it. At branching nodes the words at the source
places are compared, which gives the exact ends of each repeat.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from valuelens.llm import repeats

WINDOW, KMER = 35, 8


def remove(docs: DataFrame, window: int = WINDOW, kmer: int = KMER) -> DataFrame:
    """One row for each document: ``doc_id``, ``n_words``, ``n_removed``, ``kept_text``, ``kept_sha256``.

    A word goes if a window of ``window`` words covers it whose words also start anywhere else, in
    the same or another document; all copies go. Kept words are joined by one space. Null, empty and
    shorter texts lose nothing. Other columns than ``doc_id`` and ``text`` are ignored.
    """
    def describe(data: np.ndarray, split: tuple, removed: np.ndarray) -> list[pa.Array]:
        _, first, starts, ends = split
        raw, gone = data.tobytes(), np.concatenate(([0], np.cumsum(removed)))
        texts = []
        for a, b in zip(first, first[1:]):
            own = np.flatnonzero(~removed[a:b]) + a
            texts.append(b" ".join([raw[s:e] for s, e in zip(starts[own].tolist(), ends[own].tolist())]))
        return [pa.array(np.diff(first)), pa.array(np.diff(gone[first])), pa.array(texts, pa.binary()).cast(pa.string()),
                pa.array([hashlib.sha256(t).hexdigest() for t in texts])]

    return repeats.without_repeats(docs, repeats.Units(repeats.words, window, kmer), describe,
                                   "n_words long, n_removed long, kept_text string, kept_sha256 string")
