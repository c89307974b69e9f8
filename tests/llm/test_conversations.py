"""Conversation repair against a search through all states, turn by turn."""

import hashlib
import random
from collections import defaultdict

import pytest

from thetaforge.llm import conversations

FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}


def plain_repair(turns):
    """(cost, letters, repaired lines) by dynamic programming over whole edit strings."""
    inserted = lambda ways: [
        (cost + 5, letters + "I", lines + [("user:" if new == "u" else "assistant:")], new)
        for cost, letters, lines, state in ways
        for new in FOLLOWS[state]
        if new != "s"
    ]

    def best(ways):
        kept = {}
        for way in sorted(ways, key=lambda w: (w[0], w[1])):
            kept.setdefault(way[3], way)
        return list(kept.values())

    def with_inserts(ways):
        for _ in range(3):
            ways = best(ways + inserted(ways))
        return ways

    ways = with_inserts([(0, "", [], "")])
    for role, text, fault in turns:
        new = []
        for cost, letters, lines, state in ways:
            new.append((cost + 2, letters + "D", lines, state))
            if fault in ("blank", "duplicate"):
                continue
            extra = 5 if fault == "truncated" else 0
            if role[:1] and role[:1] in FOLLOWS[state]:
                new.append((cost + extra, letters + "K", lines + [f"{role}:{text}"], role[0]))
            for other in ("user", "assistant"):
                if other[0] in FOLLOWS[state]:
                    new.append((cost + 1 + extra, letters + "R", lines + [f"{other}:{text}"], other[0]))
        ways = with_inserts(best(new))
    return min((cost, letters, lines) for cost, letters, lines, state in ways if state in ("", "a"))


def plain_audit(rows):
    rows = [(t, " " if r is None else r, " " if x is None else x) for t, r, x in rows]
    rows.sort(key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    seen, turns = set(), []
    for _, role, text in rows:
        trimmed = text.rstrip(conversations.SPACES)
        fault = "blank" if not trimmed else "duplicate" if (role, text) in seen else "" if trimmed[-1] in ".!?" else "truncated"
        seen.add((role, text))
        turns.append((role, text, fault))
    numbers = {t for t, _, _ in rows if t is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
    cost, letters, lines = plain_repair(turns)
    count = lambda fault: sum(t[2] == fault for t in turns)
    return (gaps, count("blank"), count("duplicate"), count("truncated"), illegal, cost, letters, hashlib.sha256("\n".join(lines).encode()).hexdigest())


def made_up_turns():
    """Short invented turns with every fault; not real chats."""
    rng = random.Random(5)
    rows = [(0, None, None, None), (1, 3, "user", "Hi."), (2, 1, "system", "Be kind."), (3, 2, "", " "), (3, 2, "tool", "ok!")]
    for conv in range(10, 200):
        for turn in range(rng.choice([1, 3, 6, 12, 40])):
            role = rng.choice(["user", "assistant"] * 4 + ["system", "tool", None])
            text = rng.choice(["Yes.", "No!\n", "Well", " \t", "", None, f"Point {turn}.", f"Point {turn}?", f"Half {turn}"])
            rows += [(conv, rng.choice([turn] * 9 + [None, turn + 2]), role, text)] * rng.choice([1] * 9 + [2])
    return rows


@pytest.mark.parametrize("segment", [1, 3, conversations.SEGMENT])
def test_audit_equals_plain_search(spark, segment, monkeypatch):
    monkeypatch.setattr(conversations.repair, "__defaults__", (segment,))
    rows = made_up_turns()
    by_conversation = defaultdict(list)
    for conv, *row in rows:
        by_conversation[conv].append(row)
    turns = spark.createDataFrame([(*r, 1) for r in rows], "conv_id long, turn long, role string, text string, place int")
    turns = turns.union(spark.sql("select null, 1, 'user', 'Lost.', 1"))
    every = spark.createDataFrame([(c,) for c in [*by_conversation, 9999, None]], "conv_id long")
    found = {r.conv_id: tuple(r)[1:] for r in conversations.audit(every, turns).collect()}
    assert found.pop(9999) == (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())
    assert found == {c: plain_audit(r) for c, r in by_conversation.items()}


def test_repaired_turns(spark):
    rows = [(1, 0, "user", "Made-up question?"), (1, 1, "user", ""), (1, 2, "user", "Made-up answer."), (1, 3, "assistant", "Cut sh")]
    turns = conversations.find_faults(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    found = conversations.repair(turns).orderBy("step").collect()
    assert [(r.edit, r.turn, r.role, r.text, r.cost) for r in found] == [
        ("K", 0, "user", "Made-up question?", 0),
        ("D", 1, "user", "", 2),
        ("R", 2, "assistant", "Made-up answer.", 1),
        ("D", 3, "assistant", "Cut sh", 2),
    ]


def test_no_turns(spark):
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert conversations.audit(none, none).collect() == []
