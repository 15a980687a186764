"""Quality rules as a bitmask ledger: every rule runs once, policies are applied afterwards.

``ledger`` measures each text and stores one failure bit per rule together with the measurements.
A policy is a set of rules; ``apply_policy`` turns the stored bits into verdicts without reading a
text again, and ``ablation`` counts what each rule of a policy decides alone.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from valuelens.llm import text as tx

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

#: Rule name -> test on the measurements; the position in this table is the rule's bit.
RULES = {
    "too_few_words": lambda m: m["n_words"] < MIN_WORDS,
    "repeated_phrases": lambda m: 100 * m["n_repeat_words"] > MAX_REPEAT_PERCENT * m["n_words"],
    "symbol_heavy": lambda m: 3 * m["n_symbols"] > m["n_words"],
    "upper_case": lambda m: 2 * m["n_upper"] > m["n_letters"],
    "repeated_lines": lambda m: 2 * m["n_dup_lines"] > m["n_lines"],
    "odd_word_length": lambda m: (m["word_chars"] < 2 * m["n_words"]) | (m["word_chars"] > 20 * m["n_words"]),
    "few_letters": lambda m: 2 * m["n_letters"] < m["word_chars"],
}
BITS = {name: 1 << k for k, name in enumerate(RULES)}

#: Versioned policies: the rules that reject a document.
POLICIES = {
    "base": ("too_few_words", "repeated_phrases"),
    "v1": tuple(RULES),
}

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_letters", "n_upper")

_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
_UPPER = np.isin(np.arange(256), np.arange(ord("A"), ord("Z") + 1))
_LETTER = _UPPER | np.isin(np.arange(256), np.arange(ord("a"), ord("z") + 1)) | (np.arange(256) >= 0xC0)
_POINT = (np.arange(256) & 0xC0) != 0x80


def mask_of(policy: str) -> int:
    """The bits of a policy's rules."""
    return sum(BITS[name] for name in POLICIES[policy])


def measure(column: pa.Array) -> dict[str, np.ndarray]:
    """Measurements of each text, as arrays of 64-bit integers."""
    data, offsets = tx.buffers(column)
    starts, ends, first = tx.words(data, offsets)
    rows = len(offsets) - 1

    def per_row(flags: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate(([0], np.cumsum(flags, dtype=np.int64)))[offsets])

    sums = tx.byte_sums(data)
    row_of_word = np.repeat(np.arange(rows, dtype=np.uint64), np.diff(first))
    whole = np.flatnonzero(tx.window_starts(first, len(starts), 3))
    runs = tx.window_hashes(tx.stretch_hashes(sums, starts, ends), 3)[whole]
    twice = whole[tx.repeated(tx.mix(runs + row_of_word[whole]))]
    repeat = np.concatenate(([0], np.cumsum(tx.covered(twice, 3, len(starts)))))

    breaks = np.flatnonzero(data == 0x0A)
    line_start = np.sort(np.concatenate((offsets[:-1], breaks + 1)))
    line_end = np.sort(np.concatenate((breaks, offsets[1:])))
    row_of_line = np.sort(np.concatenate((np.arange(rows), np.searchsorted(offsets, breaks, side="right") - 1)))
    has_word = np.searchsorted(starts, line_end) > np.searchsorted(starts, line_start)
    lines = tx.mix(tx.stretch_hashes(sums, line_start, line_end) + row_of_line.astype(np.uint64))[has_word]
    row_of_line = row_of_line[has_word]
    _, earliest = np.unique(lines, return_index=True)
    n_lines = np.bincount(row_of_line, minlength=rows)
    return {
        "n_words": np.diff(first),
        "word_chars": per_row(_POINT[data] & ~tx.SPACE[data]),
        "n_symbols": per_row(_SYMBOL[data]),
        "n_dup_lines": n_lines - np.bincount(row_of_line[earliest], minlength=rows),
        "n_repeat_words": np.diff(repeat[first]),
        "n_lines": n_lines,
        "n_letters": per_row(_LETTER[data]),
        "n_upper": per_row(_UPPER[data]),
    }


def failures(measures: dict[str, np.ndarray]) -> np.ndarray:
    """One integer for each text whose bits say which rules it fails."""
    return sum(np.where(rule(measures), BITS[name], 0) for name, rule in RULES.items()).astype(np.int64)


def ledger(docs: DataFrame) -> DataFrame:
    """``doc_id``, the failure bits ``failed`` and all measurements, one row for each input row.

    Null texts count as empty and so fail ``too_few_words``. Repeated rows are measured one by one;
    columns other than ``doc_id`` and ``text`` are ignored.
    """
    def evaluate(batches):
        for part in tx.slices(batches):
            found = measure(part.column("text"))
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(failures(found)), *(pa.array(found[k].astype(np.int64)) for k in MEASURES)],
                ["doc_id", "failed", *MEASURES])

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, failed long, " + ", ".join(f"{k} long" for k in MEASURES)
    return docs.select("doc_id", "text").mapInArrow(evaluate, schema)


def apply_policy(entries: DataFrame, policy: str) -> DataFrame:
    """Add ``kept``: whether a ledger entry fails none of the policy's rules."""
    return entries.withColumn("kept", F.col("failed").bitwiseAND(F.lit(mask_of(policy))) == 0)


def accepted(docs: DataFrame, policy: str = "v1") -> DataFrame:
    """The documents that pass a policy, with all their columns and in one pass over the texts."""
    mask = mask_of(policy)

    def select(batches):
        for part in tx.slices(batches):
            yield part.filter(pa.array(failures(measure(part.column("text"))) & mask == 0))

    return docs.mapInArrow(select, docs.schema)


def ablation(entries: DataFrame, policy: str) -> DataFrame:
    """For each rule of a policy: how many documents fail it, and how many only it rejects.

    Dropping the rule from the policy would keep exactly the ``only`` documents. Computed by bitwise
    tests in one aggregate over the stored ledger.
    """
    hit = F.col("failed").bitwiseAND(F.lit(mask_of(policy)))
    counts = [
        c for name in POLICIES[policy] for c in (
            F.count_if(hit.bitwiseAND(F.lit(BITS[name])) != 0).alias(f"{name}.failed"),
            F.count_if(hit == BITS[name]).alias(f"{name}.only"))
    ]
    rows = F.array(*(
        F.struct(F.lit(name).alias("rule"), F.col(f"`{name}.failed`").alias("n_failed"), F.col(f"`{name}.only`").alias("n_only"))
        for name in POLICIES[policy]))
    return entries.agg(*counts).select(F.inline(rows))
