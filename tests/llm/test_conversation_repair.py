"""Repaired conversations against a search through all edits."""

import hashlib
import heapq
import random
import re

from valuelens.llm import conversation_repair

LEGAL = re.compile(r"(s?(ua)+)?")
BLANKS = " \t\n\x0b\f\r"


def faults_of(rows):
    seen, out = set(), []
    for role, text in rows:
        words = text.rstrip(BLANKS)
        out.append("blank" if not words else "duplicate" if (role, text) in seen else "truncated" if words[-1] not in ".!?" else None)
        seen.add((role, text))
    return out


def cheapest(rows, faults):
    """Shortest path over (rows used, roles so far); entries are compared by cost, then by letters."""
    heap, done = [(0, "", 0, "", ())], set()
    while heap:
        cost, audit, i, roles, kept = heapq.heappop(heap)
        if i == len(rows) and LEGAL.fullmatch(roles):
            return cost, audit, "\n".join(kept)
        state = (i, roles[-1:], bool(LEGAL.fullmatch(roles)))
        if state in done or not re.fullmatch(r"s?(ua)*u?", roles):
            continue
        done.add(state)
        for name in ("user", "assistant"):
            heapq.heappush(heap, (cost + 2, audit + "I", i, roles + name[0], (*kept, name + ":")))
        if i < len(rows):
            role, text = rows[i]
            heapq.heappush(heap, (cost + 3, audit + "D", i + 1, roles, kept))
            if faults[i] not in ("blank", "duplicate"):
                extra = faults[i] == "truncated"
                heapq.heappush(heap, (cost + extra, audit + "K", i + 1, roles + (role[:1] or "?"), (*kept, f"{role}:{text}")))
                for name in ("user", "assistant"):
                    heapq.heappush(heap, (cost + extra + 2, audit + "R", i + 1, roles + name[0], (*kept, f"{name}:{text}")))


def made_up_turns():
    """Invented chats with missing, repeated, cut and misnamed turns."""
    draw = random.Random(5)
    rows = []
    for conv_id in range(150):
        for turn in range(draw.choice([1, 2, 3, 5, 9])):
            role = draw.choice(["system", "user", "user", "assistant", "assistant", "tool", "", None])
            text = draw.choice(["Yes.", "No!", f"Turn {turn}.", "Why \n", " \t", "", None, f"Cut {draw.random()}", "é?\r\n"])
            rows.append((conv_id, draw.choice([turn, turn, turn, turn + 3, None]), role, text, [1]))
    return rows


def test_edits_are_the_cheapest(spark):
    rows = made_up_turns()
    given = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, step array<int>")
    edits = conversation_repair.repair(given)
    inputs, turns = {}, {}
    for e in sorted(edits.where("edit <> 'I'").collect(), key=lambda e: e.step):
        turns.setdefault(e.conv_id, []).append(e.turn)
    # The order of turns with the same number is the operator's own: by role, then by a hash of the text.
    hashes = {(r.role, r.text): r.h for r in given.selectExpr("coalesce(role, '') role", "coalesce(text, '') text", "xxhash64(coalesce(role, ''), coalesce(text, '')) h").collect()}
    for conv_id, turn, role, text, _ in rows:
        inputs.setdefault(conv_id, []).append((turn, role or "", text or ""))
    found = {r.conv_id: r for r in conversation_repair.report(edits).collect()}
    assert found.keys() == inputs.keys()
    for conv_id, given in inputs.items():
        given.sort(key=lambda r: (r[0] is not None, r[0] or 0, r[1], hashes[r[1:]]))
        assert turns[conv_id] == [r[0] for r in given]
        pairs = [r[1:] for r in given]
        faults = faults_of(pairs)
        cost, audit, text = cheapest(pairs, faults)
        numbers = {r[0] for r in given} - {None}
        roles = [r[:1] for r, _ in pairs]
        row = found[conv_id]
        assert (row.cost, row.audit, row.repaired_sha256) == (cost, audit, hashlib.sha256(text.encode()).hexdigest())
        assert (row.blank, row.duplicate, row.truncated) == tuple(faults.count(f) for f in ("blank", "duplicate", "truncated"))
        assert row.gaps == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)
        assert row.illegal == sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:]))


def test_long_conversation_and_empty_table(spark):
    rows = spark.range(5000).selectExpr("7L conv_id", "id turn", "if(id % 2 = 0, 'user', 'assistant') role", "concat('Turn ', id, '.') text")
    row = conversation_repair.report(conversation_repair.repair(rows.where("turn <> 1001"))).first()
    assert row.cost == 2 and row.audit == "K" * 1001 + "I" + "K" * 3998 and row.gaps == 1
    assert conversation_repair.report(conversation_repair.repair(rows.limit(0))).count() == 0
