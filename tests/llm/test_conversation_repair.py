"""Conversation repair against a plain search over all edits, on made-up turns."""

from __future__ import annotations

import random
from functools import lru_cache

import pytest

from rostra.llm.conversation_repair import repair, repair_conversations

SCHEMA = "conv_id bigint, turn bigint, role string, text string, turns string, found int"


def plain_repair(turns: list[tuple[str, str]]) -> tuple[int, str]:
    """Cost and letters of the cheapest edits, the least letters among equals."""
    fault, seen = [], set()
    for turn in turns:
        words = turn[1].split()
        fault.append("lost" if not words or turn in seen else "cut" if words[-1][-1] not in ".!?" else "")
        seen.add(turn)

    @lru_cache(None)
    def best(i: int, heard: str, inserted: int) -> tuple[int, str]:
        ways = []
        if i == len(turns) and heard in ("", "a"):
            ways.append((0, ""))

        def way(cost, letter, rest):
            ways.append((cost + rest[0], letter + rest[1]))

        hears = "a" if heard == "u" else "u"
        if inserted < 3:
            way(3, "I", best(i, hears, inserted + 1))
        if i < len(turns):
            way(4, "D", best(i + 1, heard, 0))
            more = 3 if fault[i] == "cut" else 0
            if fault[i] != "lost":
                way(3 + more, "R", best(i + 1, hears, 0))
                own = turns[i][0][:1]
                if own == hears or (own == "s" and heard == ""):
                    way(more, "K", best(i + 1, own, 0))
        return min(ways, default=(10**9, ""))

    return best(0, "", 0)


def made_up_turns(rnd: random.Random, size: int) -> list[tuple[str, str]]:
    return [
        (rnd.choice(["system", "user", "user", "assistant", "assistant", "tool", ""]), rnd.choice(["Yes.", "No", "Why?", "", " \n", "Go on!", "Well."]))
        for _ in range(size)
    ]


def test_repairs_are_the_first_of_the_cheapest():
    rnd = random.Random(3)
    conversations = [made_up_turns(rnd, rnd.randint(1, 9)) for _ in range(600)] + [made_up_turns(rnd, 150)]
    found = repair([[{"turn": i, "role": r, "text": t} for i, (r, t) in enumerate(turns)] for turns in conversations])
    for turns, row in zip(conversations, found.to_pylist()):
        assert (row["cost"], row["audit"]) == plain_repair(turns), turns
        letters = "".join(t["role"][:1] for t in row["repaired"])
        assert letters.removeprefix("s") == "ua" * (len(letters) // 2)
        kept = [t for t, edit in zip(turns, row["audit"].replace("I", "")) if edit != "D"]
        assert [t["text"] for t in row["repaired"] if t["text"]] == [text for _, text in kept]


def test_faults_are_counted_and_odd_rows_are_repaired(spark):
    rows = [
        # Missing numbers, a repeated turn and one without an end.
        (1, 2, "user", "Hello."), (1, 5, "assistant", "Hi."), (1, 5, "assistant", "Hi."), (1, 6, "user", "and"),
        # Nothing but nulls: one blank turn without a number.
        (2, None, None, None),
        # A turn without a number comes first.
        (3, 1, "assistant", "Fine!"), (3, None, "user", "How?"),
        (4, 0, "system", "x"), (None, 0, "user", "Lost."),
    ]
    turns = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA).repartition(3)
    found = {r.conv_id: r for r in repair_conversations(turns).collect()}
    assert set(found) == {1, 2, 3, 4, None}
    numbers = lambda r: (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit)
    assert numbers(found[1]) == (2, 0, 1, 1, 1, 8, "KKDD")
    assert numbers(found[2]) == (0, 1, 0, 0, 0, 4, "D") and found[2].repaired == []
    assert numbers(found[3]) == (0, 0, 0, 0, 0, 0, "KK")
    assert numbers(found[4]) == (0, 0, 0, 1, 0, 4, "D")
    assert found[None].audit == "KI" and [tuple(t) for t in found[None].repaired] == [("user", "Lost."), ("assistant", "")]
    assert repair_conversations(turns.limit(0)).collect() == []


@pytest.mark.parametrize("size", [1, 400])
def test_long_conversations_are_repaired_whole(size):
    turns = [{"turn": i, "role": "user", "text": f"Say {i}."} for i in range(size)]
    row = repair([turns])[0].as_py()
    assert row["cost"] == 3 * (size // 2 if size > 1 else 1)
    assert len(row["repaired"]) % 2 == 0
