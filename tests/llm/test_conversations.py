"""Repairs found by interval parsing against a search over all edits, on made-up conversations."""

from __future__ import annotations

import hashlib
import heapq
import random
import re

from certwatch.llm import conversations

NEXT = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("a", "u"): "u", ("u", "a"): "a"}


def plain_repair(rows: list[tuple]) -> tuple:
    """Counts of blank, duplicate, truncated and illegal rows, cost, audit and repaired lines, cheapest first."""
    seen, faults = set(), []
    for _, role, text in rows:
        last = re.findall(r"[^\x20\x09-\x0D]", text)[-1:]
        faults.append("blank" if not last else "duplicate" if (role, text) in seen else "truncated" if last[0] not in ".!?" else "")
        seen.add((role, text))
    waiting, done = [(0, "", 0, "", ())], set()
    while waiting:
        cost, audit, at, state, lines = heapq.heappop(waiting)
        if at == len(rows) and state in ("", "a"):
            break
        if (at, state) in done:
            continue
        done.add((at, state))
        steps = [(3, "I", 0, role, "") for role in ("user", "assistant")]
        if at < len(rows):
            _, role, text = rows[at]
            steps.append((4, "D", 1, None, None))
            if faults[at] in ("", "truncated"):
                extra = 3 * (faults[at] == "truncated")
                steps += [(extra, "K", 1, role, text), *((3 + extra, "R", 1, other, text) for other in ("user", "assistant"))]
        for price, edit, taken, role, text in steps:
            if role is None:
                heapq.heappush(waiting, (cost + price, audit + edit, at + taken, state, lines))
            elif (state, role[:1]) in NEXT:
                heapq.heappush(waiting, (cost + price, audit + edit, at + taken, NEXT[state, role[:1]], (*lines, (role, text))))
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:], strict=False))
    return (*(faults.count(fault) for fault in conversations.FAULTS), illegal, cost, audit), lines


def made_conversations() -> dict:
    """Invented turns: lost, repeated, empty and cut ones, odd roles, missing turn numbers, and one long conversation."""
    rng, made = random.Random(7), {}
    for conversation in range(150):
        size = 3000 if conversation == 9 else rng.randint(1, 9)
        rows = []
        for turn in range(size):
            role = rng.choice(["user", "assistant", "system", "tool", "", None]) if rng.random() < 0.2 else ("user", "assistant")[turn % 2]
            text = rng.choice([f"Said {turn}.", f"said {turn}", f"What {turn}?\n ", "Yes.", "", "\t", None])
            rows += [(None if rng.random() < 0.05 else turn, role, text)] * rng.choice([0, 1, 1, 1, 1, 2])
        if rows:
            made[conversation or None] = rows
    return made


def test_repairs_are_the_cheapest(spark, monkeypatch):
    monkeypatch.setattr(conversations, "SPAN", 100)
    monkeypatch.setattr(conversations, "ROWS", 30)
    made = made_conversations()
    turns = spark.createDataFrame([(k, *row, "x") for k, rows in made.items() for row in rows], "conv_id long, turn int, role string, text string, found string").repartition(3)
    found = {r.conv_id: r for r in conversations.repair_report(turns).collect()}
    lines = {}
    for r in conversations.repair_conversations(turns).collect():
        lines.setdefault(r.conv_id, []).append((r.place, r.role, r.text))
    assert set(found) == set(made)
    for k, rows in made.items():
        filled = lambda value: " " if value is None else value
        rows = sorted(((turn, filled(role), filled(text)) for turn, role, text in rows), key=lambda row: (row[0] is not None, row[0] or 0, *row[1:]))
        expected, repaired = plain_repair(rows)
        known = {turn for turn, _, _ in rows} - {None}
        result = found[k]
        assert (result.blank, result.duplicate, result.truncated, result.illegal, result.cost, result.audit) == expected
        assert result.gaps == (max(known) - min(known) + 1 - len(known) if known else 0)
        assert sorted(lines.get(k, [])) == [(place, *line) for place, line in enumerate(repaired)]
        assert result.repaired_sha256 == hashlib.sha256("\n".join(f"{role}:{text}" for role, text in repaired).encode()).hexdigest()


def test_empty_table(spark):
    turns = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    assert conversations.repair_report(turns).collect() == conversations.repair_conversations(turns).collect() == []
