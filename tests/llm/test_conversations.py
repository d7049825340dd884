"""Conversation repair against a search of all edits, on conversations made up for the tests."""

import hashlib
import random
import re
from heapq import heappop, heappush

import pytest

from marketstream.llm import conversations

NEXT = {"": "su", "s": "u", "u": "a", "a": "u"}


def searched(turns: list[tuple[str, str, str]]) -> tuple[int, str, list[str]]:
    """The cheapest edits by trying all of them in order of cost and audit; turns are (role, text, fault)."""
    seen, queue = set(), [(0, "", 0, "", [])]
    while True:
        cost, audit, i, state, made = heappop(queue)
        if i == len(turns) and state in ("", "a"):
            return cost, audit, made
        if (i, state) in seen:
            continue
        seen.add((i, state))
        for to in NEXT[state].replace("s", ""):
            heappush(queue, (cost + 2, audit + "I", i, to, [*made, {"u": "user:", "a": "assistant:"}[to]]))
        if i < len(turns):
            role, text, fault = turns[i]
            heappush(queue, (cost + 3, audit + "D", i + 1, state, made))
            if fault not in ("blank", "duplicate"):
                for to in NEXT[state]:
                    if role[:1] == to:
                        heappush(queue, (cost + (fault == "truncated"), audit + "K", i + 1, to, [*made, f"{role}:{text}"]))
                    elif to != "s":
                        heappush(queue, (cost + 2 + (fault == "truncated"), audit + "R", i + 1, to, [*made, {"u": "user:", "a": "assistant:"}[to] + text]))


def expected(rows: list[tuple]) -> tuple:
    rows = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or "", r[2] or ""))
    turns, seen = [], set()
    for _, role, text in rows:
        role, text = role or "", text or ""
        said = re.sub(r"[\x20\x09-\x0D]", "", text)
        fault = "blank" if not said else "duplicate" if (role, text) in seen else "truncated" if said[-1] not in ".!?" else None
        seen.add((role, text))
        turns.append((role, text, fault))
    numbers = {r[0] for r in rows} - {None}
    faults = [f for *_, f in turns]
    illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
    cost, audit, made = searched(turns)
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    return gaps, *map(faults.count, ("blank", "duplicate", "truncated")), illegal, cost, audit, hashlib.sha256("\n".join(made).encode()).hexdigest()


@pytest.mark.parametrize("segment", [24, 3])
def test_repairs_are_the_cheapest(spark, monkeypatch, segment):
    monkeypatch.setattr(conversations, "SEGMENT", segment)
    rng = random.Random(segment)
    roles, texts = ["user", "assistant", "system", "tool", None, ""], ["Yes.", "No", " \n", None, "é!", "What? ", "..a", "One.", "Two.", "Three."]
    rows = []
    for conv in range(300):
        n = rng.choice([1, 2, 5, 8, 15])
        for turn in range(n):
            role = roles[turn % 2] if rng.random() < 0.7 else rng.choice(roles)
            text = f"Said {turn}." if rng.random() < 0.6 else rng.choice(texts)
            rows += [(conv, None if rng.random() < 0.05 else turn + 10 * (turn > 6), role, text)] * rng.choice([1, 1, 1, 1, 2])
    damaged = spark.createDataFrame(rows, "conv_id int, turn int, role string, text string")
    got = {r.conv_id: tuple(r)[1:] for r in conversations.summarize_repairs(conversations.repair_conversations(damaged)).collect()}
    own: dict[int, list] = {}
    for conv, *turn in rows:
        own.setdefault(conv, []).append(tuple(turn))
    assert got == {conv: expected(turns) for conv, turns in own.items()}


def test_one_long_conversation_and_an_empty_table(spark):
    """Turns without numbers stay in order of their text, in segments of bounded length."""
    turns = [(None, None if i % 2 else 7, "user", f"text {i:05}.") for i in range(3000)]
    df = spark.createDataFrame(turns, "conv_id string, turn long, role string, text string")
    repaired = conversations.repair_conversations(df)
    assert max(len(r.faults) for r in repaired.select("faults").collect()) <= conversations.SEGMENT
    [found] = conversations.summarize_repairs(repaired).collect()
    assert (found.conv_id, found.gaps, found.cost, found.audit) == (None, 0, 3000 * 2 // 2, "KR" * 1500)
    assert conversations.summarize_repairs(conversations.repair_conversations(df.limit(0))).count() == 0
