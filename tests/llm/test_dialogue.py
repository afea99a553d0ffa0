"""Conversation repair against an exhaustive search; all turns are made up for the test."""

from __future__ import annotations

import hashlib
import heapq
import re

import numpy as np
import pytest

from tallyframe.llm import dialogue

SCHEMA = "conv_id long, turn long, role string, text string, cost string"


def _cheapest(rows):
    """Faults, cost, edits and turns of the cheapest repair, by uniform-cost search."""
    seen, faults = set(), []
    for role, text in rows:
        said = re.findall(r"[^\x20\x09-\x0D]", text)
        faults.append("blank" if not said else "duplicate" if (role, text) in seen else "truncated" if said[-1] not in ".!?" else None)
        seen.add((role, text))
    after = {"empty": "asked", "opened": "asked", "asked": "paired", "paired": "asked"}
    heap, done = [(0, "", 0, "empty", ())], set()
    while heap:
        cost, edits, read, place, made = heapq.heappop(heap)
        if read == len(rows) and place in ("empty", "paired"):
            return faults, cost, edits, made
        if (read, place) in done:
            continue
        done.add((read, place))
        wanted = "assistant" if place == "asked" else "user"
        heapq.heappush(heap, (cost + 2, edits + "I", read, after[place], (*made, (wanted, ""))))
        if read == len(rows):
            continue
        role, text = rows[read]
        heapq.heappush(heap, (cost + 3, edits + "D", read + 1, place, made))
        if faults[read] in ("blank", "duplicate"):
            continue
        stays = cost + (faults[read] == "truncated")
        if role[:1] == "s" and place == "empty":
            heapq.heappush(heap, (stays, edits + "K", read + 1, "opened", (*made, (role, text))))
        if role[:1] == wanted[0]:
            heapq.heappush(heap, (stays, edits + "K", read + 1, after[place], (*made, (role, text))))
        heapq.heappush(heap, (stays + 2, edits + "R", read + 1, after[place], (*made, (wanted, text))))


@pytest.fixture(scope="module")
def conversations():
    """Random conversations with every fault, stray roles, nulls and gaps; one is long."""
    draw = np.random.default_rng(3)
    roles = ["user", "assistant", "system", "tool", "", None]
    texts = ["Yes.", "No!", "Why?", "It broke off", "", " \n", None, "A. ", "Ü"]
    out = {}
    for name in range(120):
        size = 3000 if name == 7 else int(draw.integers(1, 9))
        turns = np.sort(draw.choice(size * 2, size, replace=False))
        made = [(int(t), roles[draw.choice(6, p=[0.4, 0.35, 0.1, 0.05, 0.05, 0.05])], texts[draw.integers(9)]) for t in turns]
        if size > 20:  # texts of its own, or nearly all turns would be repeated ones
            made = [(t, r, x and f"{k} {x}") for k, (t, r, x) in enumerate(made)]
        out[name] = made
    out[3][0] = (None, "user", "Hello.")
    return out


def test_repairs_equal_exhaustive_search(spark, conversations):
    rows = [(name, turn, role, text, "other") for name, turns in conversations.items() for turn, role, text in turns]
    rows.append((None, None, None, None, None))
    turns = spark.createDataFrame(rows, SCHEMA).repartition(5)
    names = spark.createDataFrame([(n,) for n in [*conversations, 999, None, 7]], "conv_id long")
    found = {r["conv_id"]: tuple(r)[1:] for r in dialogue.conversation_repairs(turns, names).collect()}
    assert len(found) == len(conversations) + 2
    nothing = hashlib.sha256(b"").hexdigest()
    assert found[999] == (0, 0, 0, 0, 0, 0, "", nothing)
    assert found[None] == (0, 1, 0, 0, 0, 3, "D", nothing)
    for name, said in conversations.items():
        filled = [(" " if role is None else role, " " if text is None else text) for _, role, text in said]
        faults, cost, edits, made = _cheapest(filled)
        places = [turn for turn, _, _ in said if turn is not None]
        gaps = max(places) - min(places) + 1 - len(places) if places else 0
        first = [role[:1] for role, _ in filled]
        illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(first, first[1:]))
        digest = hashlib.sha256("\n".join(f"{role}:{text}" for role, text in made).encode()).hexdigest()
        assert found[name] == (gaps, *(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, edits, digest), name


def test_repaired_turns_and_repeated_rows(spark):
    rows = [(1, 0, "assistant", "Hi."), (1, 1, "user", "Bye."), (1, 1, "user", "Bye."), (2, 5, "system", "Be kind.")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    parsed = dialogue.parse_conversations(turns)
    assert {r["conv_id"]: r["audit"] for r in parsed.collect()} == {1: "IKKDI", 2: "D"}
    made = sorted(tuple(r) for r in dialogue.repaired_turns(turns, parsed).collect())
    assert made == [(1, 0, "user", ""), (1, 1, "assistant", "Hi."), (1, 2, "user", "Bye."), (1, 3, "assistant", "")]


def test_no_conversations(spark):
    turns = spark.createDataFrame([], SCHEMA)
    assert dialogue.conversation_repairs(turns, turns).collect() == []
