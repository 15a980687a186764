"""Cheapest repair of conversations, so that an optional system turn is followed by user and assistant in turn.

A turn can be kept, given the role that is due (cost 2) or deleted (3), and an empty turn of the role
that is due can be inserted (2). Blank turns and repeats of an earlier turn must go; a turn that stays
but does not end in ``.``, ``!`` or ``?`` costs 1 more. Of the cheapest repairs the one whose edit
letters come first in ASCII order is taken.

The costs of finishing from each state are computed backwards and held only at every n-th of n * n
turns; walking forward, the blocks between are computed anew. A conversation thus costs nine bytes of
memory a turn, however long its texts: they are sent behind the short facts on which the edits rest.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from valuelens.llm.arrow_rows import RowBatches, arrow_schema

BLANKS = " \t\n\x0b\f\r"
FAULTS = (None, "truncated", "duplicate", "blank")
TRUNCATED, DUPLICATE, BLANK = 1, 2, 3

# Where a conversation can stand: nothing yet, or after a turn of one of the roles.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
DUE = {NOTHING: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
FOLLOWS = {(NOTHING, SYSTEM), (NOTHING, USER), (SYSTEM, USER), (USER, ASSISTANT), (ASSISTANT, USER)}
NAMES = {USER: "user", ASSISTANT: "assistant"}

EDITS = "conv_id {id}, step long, edit string, cost long, turn long, role string, text string, fault string, illegal boolean, gap long"
REPORT = ("conv_id {id}, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
          "audit string, repaired_sha256 string")


def _with_inserts(costs: list[float]) -> tuple[float, ...]:
    for _ in range(3):
        costs = [min(costs[s], 2 + costs[DUE[s]]) for s in range(4)]
    return tuple(costs)


FINISHED = _with_inserts([0, float("inf"), float("inf"), 0])


def _through(fact: int, state: int) -> Iterator[tuple[str, int, int]]:
    """Ways to pass a turn, in order of their letters: edit, cost and the state behind it."""
    role, fault = divmod(fact, 4)
    yield "D", 3, state
    if fault < DUPLICATE:
        if (state, role) in FOLLOWS:
            yield "K", fault, role
        yield "R", 2 + fault, DUE[state]


@lru_cache(None)
def _before(fact: int, after: tuple) -> tuple:
    """Costs of finishing from each state before a turn, less the smallest, from those behind it.

    The costs differ by a few units at most, so few different arguments ever occur.
    """
    costs = _with_inserts([min(cost + after[to] for _, cost, to in _through(fact, s)) for s in range(4)])
    return tuple(c - min(costs) for c in costs)


@lru_cache(None)
def _choose(fact: int, state: int, after: tuple) -> tuple[tuple, int]:
    """The edits ``(letter, cost, role)`` up to and including a turn, and the state behind it."""
    passed = [min(cost + after[to] for _, cost, to in _through(fact, s)) for s in range(4)]
    costs, edits = _with_inserts(passed), []
    while True:
        ways = {edit: (cost, to) for edit, cost, to in _through(fact, state) if cost + after[to] == costs[state]}
        if "D" not in ways and 2 + costs[DUE[state]] == costs[state]:
            state = DUE[state]
            edits.append(("I", 2, NAMES[state]))
            continue
        edit = min(ways)
        cost, to = ways[edit]
        edits.append((edit, cost, NAMES[to] if edit == "R" else None))
        return tuple(edits), to


def cheapest_edits(facts: bytes) -> Iterator[tuple]:
    """The edits at each turn, then those behind the last one.

    A turn's fact is four times its role (0: any other) plus the index of its fault.
    """
    n = len(facts)
    block = isqrt(n) + 1
    held, costs = {n: FINISHED}, FINISHED
    for i in range(n - 1, -1, -1):
        costs = _before(facts[i], costs)
        if i % block == 0:
            held[i] = costs
    state = NOTHING
    for start in range(0, n, block):
        stop = min(n, start + block)
        after = [held[stop]]
        for i in range(stop - 1, start, -1):
            after.append(_before(facts[i], after[-1]))
        for i in range(start, stop):
            edits, state = _choose(facts[i], state, after.pop())
            yield edits
    tail = []
    while FINISHED[state]:
        state = DUE[state]
        tail.append(("I", 2, NAMES[state]))
    yield tuple(tail)


def _mark_repeats(facts: bytearray, contents: list[np.ndarray]) -> bytes:
    marked = np.frombuffer(bytes(facts), np.uint8).copy()
    again = np.ones(len(marked), dtype=bool)
    again[np.unique(np.concatenate(contents), return_index=True)[1]] = False
    again &= marked % 4 != BLANK
    marked[again] = marked[again] // 4 * 4 + DUPLICATE
    return marked.tobytes()


def _repair(schema: pa.Schema):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, conversation, edits = RowBatches(schema), (), None

        def finish() -> None:
            for k, (edit, cost, role) in enumerate(next(edits)):
                out.add((conversation[0], step + k, edit, cost, None, role, "", None, False, 0))

        for batch in batches:
            ids, texts = batch.column("conv_id").to_pylist(), batch.column("is_text").to_pylist()
            turns, roles, bodies = (batch.column(c).to_pylist() for c in ("turn", "role", "text"))
            codes = batch.column("fact").to_pylist()
            hashes = batch.column("content").to_numpy()
            for i, conv_id in enumerate(ids):
                if (conv_id,) != conversation:
                    if edits:
                        finish()
                    conversation, edits, facts, contents = (conv_id,), None, bytearray(), []
                if not texts[i]:
                    facts.append(codes[i])
                    if len(facts) == 1 or i == 0:
                        begin = i
                    if i + 1 == len(ids) or texts[i + 1] or ids[i + 1] != conv_id:
                        contents.append(hashes[begin:i + 1].copy())
                    continue
                if edits is None:
                    facts = _mark_repeats(facts, contents)
                    edits, at, step, last_role, last_turn = cheapest_edits(facts), 0, 0, None, None
                role, fault = divmod(facts[at], 4)
                illegal = last_role is not None and (last_role == NOTHING or (last_role, role) not in FOLLOWS)
                turn = turns[i]
                gap = max(0, turn - last_turn - 1) if turn is not None and last_turn is not None else 0
                at, last_role, last_turn = at + 1, role, turn
                for edit, cost, name in next(edits):
                    if edit == "I":
                        out.add((conv_id, step, edit, cost, None, name, "", None, False, 0))
                    else:
                        out.add((conv_id, step, edit, cost, turn, name or roles[i], bodies[i], FAULTS[fault], illegal, gap), len(bodies[i]))
                    step += 1
                yield from out.take()
        if edits:
            finish()
        yield from out.rest()
    return run


def repair(turns: DataFrame) -> DataFrame:
    """The edits that repair each conversation of ``(conv_id, turn, role, text)``, one row each, in order of ``step``.

    ``edit`` is K (kept), R (role changed), D (deleted) or I (inserted); the rows other than D are the
    repaired conversation. ``role`` and ``text`` are those after the edit. ``fault`` is the first of
    blank, duplicate and truncated that applies to the turn; ``illegal`` says that its role may not
    follow the turn before it as given, and ``gap`` how many turn numbers are missing before it.

    Turns are taken by number, null first; those of equal number by role and then by a hash of the
    text, so that equal rows are neighbours. A null role or text counts as empty, and an empty role
    can't be kept. Rows without ``conv_id`` form one conversation. An empty table gives no rows, and
    extra columns are ignored. Texts are handled one at a time and never cut.
    """
    text, role = F.coalesce("text", F.lit("")), F.coalesce("role", F.lit(""))
    words = F.rtrim(text, F.lit(BLANKS))
    initial = F.substring(role, 1, 1)
    fault = F.when(words == "", BLANK).when(~F.right(words, F.lit(1)).isin(".", "!", "?"), TRUNCATED).otherwise(0)
    known = F.when(initial == "s", SYSTEM).when(initial == "u", USER).when(initial == "a", ASSISTANT).otherwise(NOTHING)
    facts = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), role.alias("role"), text.alias("text"),
                         (known * 4 + fault).alias("fact"), F.xxhash64(role, text).alias("content"))
    twice = (facts.withColumn("is_text", F.explode(F.array(F.lit(False), F.lit(True))))
             .withColumn("text", F.when(F.col("is_text"), F.col("text"))))
    order = ["conv_id", "is_text", F.asc_nulls_first("turn"), "role", "content"]
    schema = EDITS.format(id=turns.schema["conv_id"].dataType.simpleString())
    return twice.repartition("conv_id").sortWithinPartitions(*order).mapInArrow(_repair(arrow_schema(schema)), schema)


def _report(schema: pa.Schema):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, conversation, audit = RowBatches(schema), (), []

        def finish() -> None:
            out.add((*conversation, gaps, faults["blank"], faults["duplicate"], faults["truncated"], illegal, cost,
                     "".join(audit), digest.hexdigest()), len(audit))

        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                conv_id, _, edit, price, role, text, fault, broken, gap = row
                if (conv_id,) != conversation:
                    if conversation:
                        finish()
                        yield from out.take()
                    conversation, audit, digest, between = (conv_id,), [], sha256(), b""
                    gaps = illegal = cost = 0
                    faults = dict.fromkeys(FAULTS, 0)
                audit.append(edit)
                gaps, illegal, cost = gaps + gap, illegal + broken, cost + price
                faults[fault] += 1
                if edit != "D":
                    digest.update(between + f"{role}:{text}".encode())
                    between = b"\n"
        if conversation:
            finish()
        yield from out.rest()
    return run


def report(edits: DataFrame) -> DataFrame:
    """One row for each conversation of ``repair``'s edits: counts of its faults, cost, letters of the
    edits and SHA-256 of the repaired ``role:text`` lines. An empty table gives no rows."""
    schema = REPORT.format(id=edits.schema["conv_id"].dataType.simpleString())
    return (edits.select("conv_id", "step", "edit", "cost", "role", "text", "fault", "illegal", "gap")
            .repartition("conv_id").sortWithinPartitions("conv_id", "step").mapInArrow(_report(arrow_schema(schema)), schema))
