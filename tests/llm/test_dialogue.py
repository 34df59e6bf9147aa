"""Repaired conversations against a plain search over all edits. All turns are made up for the test."""

from __future__ import annotations

import random
from functools import cache
from itertools import groupby

from starledger.llm import dialogue

SPACE = " \t\n\x0b\x0c\r"
FOLLOWS = {"": {"s": "s", "u": "u"}, "s": {"u": "u"}, "u": {"a": "a"}, "a": {"u": "u"}}
NAMES = {"u": "user", "a": "assistant"}


def plain_repair(turns: list[tuple[str, str, str]]) -> tuple[int, str, list[str]]:
    """Cost, audit and repaired lines of ``fault, role, text`` turns: the least of every way to go on."""

    @cache
    def best(i: int, state: str, inserted: int) -> tuple[int, str, tuple]:
        ways = [(0, "", ())] if i == len(turns) and state in ("", "a") else []
        if inserted < 2:
            for new in set(FOLLOWS[state]) - {"s"}:
                cost, audit, lines = best(i, new, inserted + 1)
                ways.append((cost + 2, "I" + audit, (f"{NAMES[new]}:", *lines)))
        if i < len(turns):
            fault, role, text = turns[i]
            cost, audit, lines = best(i + 1, state, 0)
            ways.append((cost + 3, "D" + audit, lines))
            if fault not in ("blank", "duplicate"):
                for new in FOLLOWS[state]:
                    cost, audit, lines = best(i + 1, new, 0)
                    cost += fault == "truncated"
                    if role[:1] == new:
                        ways.append((cost, "K" + audit, (f"{role}:{text}", *lines)))
                    elif new != "s":
                        ways.append((cost + 2, "R" + audit, (f"{NAMES[new]}:{text}", *lines)))
        return min(ways, default=(10**6, "", ()))

    cost, audit, lines = best(0, "", 0)
    return cost, audit, list(lines)


def plain(rows: list[tuple]) -> dict:
    """What a conversation's ``turn, role, text`` rows should give."""
    rows = sorted(((t, " " if r is None else r, " " if x is None else x) for t, r, x in rows), key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    seen, turns, numbers = set(), [], [t for t, _, _ in rows if t is not None]
    for _, role, text in rows:
        shown = text.rstrip(SPACE)
        fault = "blank" if not shown else "duplicate" if (role, text) in seen else "" if shown[-1] in ".!?" else "truncated"
        seen.add((role, text))
        turns.append((fault, role, text))
    cost, audit, lines = plain_repair(turns)
    pairs = [a[1][:1] + b[1][:1] for a, b in zip(turns, turns[1:], strict=False)]
    counts = {kind: sum(t[0] == kind for t in turns) for kind in ("blank", "duplicate", "truncated")}
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    return counts | {"gaps": gaps, "illegal": sum(p not in ("su", "ua", "au") for p in pairs), "cost": cost, "audit": audit, "lines": lines}


def check(spark, conversations: dict[int, list[tuple]]) -> None:
    rows = [(c, *turn, "x") for c, turns in conversations.items() for turn in turns]
    random.Random(0).shuffle(rows)
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, place string").repartition(5)
    report, repaired = dialogue.repair_conversations(table)
    ordered = sorted(repaired.collect(), key=lambda r: (r["conv_id"], r["place"], r["step"]))
    lines = {c: [f"{r['role']}:{r['text']}" for r in turns] for c, turns in groupby(ordered, key=lambda r: r["conv_id"])}
    got = {r["conv_id"]: r.asDict() for r in report.collect()}
    assert len(got) == len(conversations)
    for c, turns in conversations.items():
        expected = plain(turns)
        assert lines.get(c, []) == expected.pop("lines"), turns
        assert {k: got[c][k] for k in expected} == expected, turns


def test_edits_are_the_cheapest(spark):
    rng, made_up = random.Random(4), {}
    texts = ["Hello.", "Hello.", "Why?\n", "no end", "", " \t", None, "So!", "é", "a", "b.", "c?", "d!"]
    for c in range(1500):
        alternating = rng.random() < 0.5
        turns = []
        for i in range(rng.randint(1, 11)):
            role = ["user", "assistant"][i % 2] if alternating and rng.random() < 0.8 else rng.choice(["system", "user", "assistant", "tool", "", None])
            turns.append((rng.choice([i, i, i, i * 2, None]), role, rng.choice(texts) if rng.random() < 0.5 else f"{rng.random()}."))
        made_up[c] = turns
    check(spark, made_up)


def test_repeated_rows_and_long_conversations(spark, monkeypatch):
    # Pieces of four turns, so that a conversation spans many.
    monkeypatch.setattr(dialogue, "PIECE_BITS", 2)
    rng = random.Random(9)
    long = [(i, rng.choice(["user", "assistant", "system"]), f"{i % 40}{rng.choice('.!?x')}") for i in range(300)]
    check(spark, {1: [(0, "user", "Hi.")] * 50, 2: long, 3: [(None, None, None)] * 20, 4: [(3, "user", "Hi."), (3, "assistant", "Hi.")] * 3})


def test_empty_table(spark):
    report, repaired = dialogue.repair_conversations(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))
    assert report.count() == repaired.count() == 0
