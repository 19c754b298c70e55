"""Repaired conversations against a search of all audits. All turns are made up."""

import hashlib
import heapq
import random
import re

import pytest

from bloomcart.llm import conversations

SCHEMA = "conv_id long, turn long, role string, text string, slice int"
ROLES = ["system", "user", "assistant", "user", "assistant", "tool", None]
TEXTS = ["Yes.", "No!", "Why?", "cut off", "", " \n", None, "Well. ", "x"]


def plain_report(rows):
    """The report of one conversation, given in order, with its audit found by a search in order of cost and letters."""
    rows = [(turn, " " if role is None else role, " " if text is None else text) for turn, role, text in rows]
    faults, seen = [], set()
    for _, role, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]", text)
        faults.append("blank" if not words else "duplicate" if (role, text) in seen else "truncated" if words[-1] not in ".!?" else None)
        seen.add((role, text))
    queue, done = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, at, said, out = heapq.heappop(queue)
        if at == len(rows) and re.fullmatch("(s?(ua)+)?", said):
            break
        state = at, said[-1:]
        if state in done:
            continue
        done.add(state)
        free = "assistant" if said[-1:] == "u" else "user"
        ways = [(5, "I", at, free, "")]
        if at < len(rows):
            _, role, text = rows[at]
            ways.append((2, "D", at + 1, None, None))
            if faults[at] not in ("blank", "duplicate"):
                stay = 5 * (faults[at] == "truncated")
                ways += [(stay, "K", at + 1, role, text), (1 + stay, "R", at + 1, free, text)]
        for extra, letter, to, role, text in ways:
            now = said + (role or "")[:1] if role is not None else said
            if re.fullmatch("s?(ua)*u?", now):
                heapq.heappush(queue, (cost + extra, audit + letter, to, now, out if role is None else (*out, f"{role}:{text}")))
    turns = [turn for turn, _, _ in rows if turn is not None]
    initials = [role[:1] for _, role, _ in rows]
    return (max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0, *(faults.count(f) for f in ("blank", "duplicate", "truncated")),
            sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])), cost, audit,
            hashlib.sha256("\n".join(out).encode()).hexdigest())


def made_up(rng, n, conv_id, distinct=False):
    turns = sorted(rng.sample(range(3 * n), n))
    return [(conv_id, turn, rng.choice(ROLES), f"{turn} " * distinct + (rng.choice(TEXTS) or ""), 1) for turn in turns]


@pytest.mark.parametrize("slice_rows", [3, 4096])
def test_reports_equal_a_search(spark, monkeypatch, slice_rows):
    monkeypatch.setattr(conversations, "SLICE_ROWS", slice_rows)
    rng = random.Random(slice_rows)
    groups = {i: made_up(rng, rng.randrange(1, 12), i, i % 2 == 0) for i in range(150)} | {None: made_up(rng, 9, None), -7: made_up(rng, 200, -7, True)}
    groups[500] = [(500, None, "user", "Hi.", 1)] * 2 + [(500, 3, "assistant", "Hello.", 1), (500, 5, "assistant", "Hello.", 1)]
    rows = [row for group in groups.values() for row in group]
    rng.shuffle(rows)
    found = {row.conv_id: tuple(row)[1:] for row in conversations.repair_reports(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == {conv_id: plain_report([row[1:4] for row in group]) for conv_id, group in groups.items()}


def test_cheap_insertions_and_empty_table(spark, monkeypatch):
    monkeypatch.setattr(conversations, "INSERT", 1)
    table = spark.createDataFrame([(1, 0, "system", "Be kind.", 1), (1, 1, "assistant", "I am.", 1)], SCHEMA)
    repaired = [(r.edit, r.turn, r.new_role, r.text) for r in conversations.repair_conversations(table).collect()]
    assert repaired == [("K", 0, "system", "Be kind."), ("I", None, "user", ""), ("K", 1, "assistant", "I am.")]
    assert conversations.repair_reports(table.limit(0)).collect() == []
