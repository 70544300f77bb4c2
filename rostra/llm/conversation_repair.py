"""Least-cost repair of damaged conversations by an auction for shortest paths.

A sound conversation is an optional system turn and then user and assistant in
turn, ending with the assistant. Repairing one means to keep, delete, insert or
re-role turns; every edit has a whole-number price. The edits form a lattice
whose nodes say how many turns are used up and whom the repaired conversation
heard last, and the cheapest repair is a shortest path through it.

Paths are found by an auction. Every node has a price, a lower bound of what is
left to pay from there. A path grows to the neighbour with the best offer while
its end can pay for it, and shrinks back, raising the price of its end, while it
can't. Paths start from the last column first, so each one ends as soon as it
meets a node whose price is final. With all prices final, an arc is part of a
cheapest repair exactly when it costs the difference of its ends; following such
arcs by the least letter gives the first of all cheapest repairs.

All conversations of a slice bid side by side in numpy.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rostra.llm.blocks import by_slices

EDITS = "DIKR"  # delete, insert, keep, re-role: the order of letters breaks ties
DELETE_COST, INSERT_COST, REROLE_COST, TRUNCATED_COST = 4, 3, 3, 3
NEVER = 1 << 40
SPACE = " \t\n\x0b\x0c\r"
LEGAL_PAIRS = {"su", "ua", "au"}

# Whom the repaired conversation heard last, and whom it hears next.
NOBODY, SYSTEM, USER, ASSISTANT = range(4)
NEXT = np.array([USER, USER, ASSISTANT, USER])
# State after keeping a turn, by its role's initial; -1 where it is out of place.
INITIALS = "sua"
KEPT = np.array([[SYSTEM, USER, -1, -1], [-1, USER, -1, -1], [-1, -1, ASSISTANT, -1], [-1, USER, -1, -1]])

FINE, BLANK, DUPLICATE, TRUNCATED = range(4)

RESULT = pa.struct(
    [(name, pa.int64()) for name in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
    + [("audit", pa.string()), ("repaired", pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())])))]
)


def faults(turns: list[dict]) -> list[int]:
    """The first fault of every turn."""
    seen, found = set(), []
    for turn in turns:
        said = turn["role"], turn["text"]
        words = turn["text"].strip(SPACE)
        if not words:
            found.append(BLANK)
        elif said in seen:
            found.append(DUPLICATE)
        else:
            found.append(FINE if words[-1] in ".!?" else TRUNCATED)
        seen.add(said)
    return found


def lattice(fault: np.ndarray, initial: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the four edits lead from every node, and what they cost.

    ``last`` marks the column behind each conversation's final turn, where only
    insertions are left. Nodes are numbered column by column, state by state.
    """
    column = 4 * np.arange(len(fault))[:, None]
    kept = KEPT[:, initial].T
    target = np.stack(
        [column + 4 + np.arange(4), column + NEXT + np.zeros((len(fault), 1), int), column + 4 + kept, column + 4 + NEXT], axis=2
    )
    extra = np.where(fault == TRUNCATED, TRUNCATED_COST, 0)[:, None]
    lost = ((fault == BLANK) | (fault == DUPLICATE) | last)[:, None]
    cost = np.stack(
        [
            np.where(last[:, None], NEVER, DELETE_COST) + np.zeros(4, int),
            np.full(kept.shape, INSERT_COST),
            np.where(lost | (kept < 0), NEVER, extra),
            np.where(lost, NEVER, REROLE_COST + extra) + np.zeros(4, int),
        ],
        axis=2,
    )
    target = np.where(cost < NEVER, target, 0)
    return target.reshape(-1, 4), cost.reshape(-1, 4)


def bid(origin: np.ndarray, target: np.ndarray, cost: np.ndarray, price: np.ndarray, final: np.ndarray) -> None:
    """Run one path from every origin until it meets a final price."""
    origin = origin[~final[origin]]
    start, end, came = origin, origin, np.empty(len(price), np.int64)
    while len(end):
        offers = cost[end] + price[target[end]]
        best = offers.argmin(axis=1)
        low = offers[np.arange(len(end)), best]
        shrink = low > price[end]
        price[end[shrink]] = low[shrink]
        step = target[end, best]
        came[step[~shrink]] = end[~shrink]
        back = np.where(end == start, end, came[end])
        end = np.where(shrink, back, step)
        running = shrink | ~final[end]
        start, end = start[running], end[running]
    final[origin] = True


def final_prices(target: np.ndarray, cost: np.ndarray, ends: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """What is left to pay from every node; ``ends`` are the conversations' last columns."""
    price, final = np.zeros(len(target), np.int64), np.zeros(len(target), bool)
    final[np.concatenate([4 * ends + NOBODY, 4 * ends + ASSISTANT])] = True
    for back in range(int(sizes.max(initial=0)) + 1):
        column = ends[sizes >= back] - back
        nodes = 4 * column[:, None] + np.arange(4)
        if back:  # no path is cheaper than from the best node one column on
            price[nodes] = price[nodes + 4].min(axis=1, keepdims=True)
        for state in range(4):
            bid(nodes[:, state], target, cost, price, final)
    return price


def first_cheapest(
    target: np.ndarray, cost: np.ndarray, price: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> list[np.ndarray]:
    """The edits of each conversation's first cheapest repair, as indexes into ``EDITS``."""
    at, who = 4 * starts, np.arange(len(starts))
    steps, owners = [], []
    while True:
        open_ = (at != 4 * ends[who] + NOBODY) & (at != 4 * ends[who] + ASSISTANT)
        at, who = at[open_], who[open_]
        if not len(at):
            break
        edit = (cost[at] + price[target[at]] == price[at][:, None]).argmax(axis=1)
        steps.append(edit)
        owners.append(who)
        at = target[at, edit]
    if not steps:
        return [np.array([], int)] * len(starts)
    owner = np.concatenate(owners)
    order = np.argsort(owner, kind="stable")
    return np.split(np.concatenate(steps)[order], np.searchsorted(owner[order], np.arange(1, len(starts))))


def apply_edits(turns: list[dict], edits: np.ndarray) -> list[dict]:
    """The repaired conversation."""
    rest, repaired = iter(turns), []
    for edit in edits.tolist():
        letter = EDITS[edit]
        turn = {"text": ""} if letter == "I" else next(rest)
        if letter == "D":
            continue
        user_spoke = bool(repaired) and repaired[-1]["role"][:1] == "u"
        role = turn["role"] if letter == "K" else "assistant" if user_spoke else "user"
        repaired.append({"role": role, "text": turn["text"]})
    return repaired


def repair(conversations: list[list[dict]]) -> pa.Array:
    """Faults and first cheapest repair of conversations, given by turns in order."""
    conversations = [
        [{"turn": t["turn"], "role": t["role"] or "", "text": t["text"] or ""} for t in turns] for turns in conversations
    ]
    found = [faults(turns) for turns in conversations]
    sizes = np.array(list(map(len, conversations)))
    ends = np.cumsum(sizes + 1) - 1
    last = np.zeros(int(ends[-1]) + 1, bool)
    last[ends] = True
    fault, initial = np.zeros(len(last), np.int64), np.full(len(last), len(INITIALS))
    fault[~last] = [f for own in found for f in own]
    places = {letter: i for i, letter in enumerate(INITIALS)}
    initial[~last] = [places.get(t["role"][:1], len(INITIALS)) for turns in conversations for t in turns]
    target, cost = lattice(fault, initial, last)
    price = final_prices(target, cost, ends, sizes)
    audits = first_cheapest(target, cost, price, ends - sizes, ends)
    rows = []
    for turns, own, edits, total in zip(conversations, found, audits, price[4 * (ends - sizes)].tolist()):
        numbers = {t["turn"] for t in turns} - {None}
        letters = [t["role"][:1] for t in turns]
        rows.append(
            {
                "gaps": max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
                "blank": own.count(BLANK),
                "duplicate": own.count(DUPLICATE),
                "truncated": own.count(TRUNCATED),
                "illegal": sum(a + b not in LEGAL_PAIRS for a, b in zip(letters, letters[1:])),
                "cost": total,
                "audit": "".join(EDITS[e] for e in edits.tolist()),
                "repaired": apply_edits(turns, edits),
            }
        )
    return pa.array(rows, RESULT)


def repair_conversations(conversations: DataFrame) -> DataFrame:
    """Faults and cheapest repair of every conversation.

    ``conversations`` has ``conv_id``, ``turn``, ``role`` and ``text``; other
    columns are ignored. Turns are taken by number, null first, and by role and
    text where numbers are equal; null roles and texts are empty. Returns
    ``conv_id`` and

    - ``gaps``: turn numbers missing between the first and the last;
    - ``blank``, ``duplicate`` (role and text seen before) and ``truncated`` (no
      full stop, exclamation or question mark at the end): turns by first fault;
    - ``illegal``: neighbours whose roles do not follow each other;
    - ``cost`` and ``audit``, the edits' letters, of the cheapest repair;
    - ``repaired``: its turns with ``role`` and ``text``.

    A conversation is one row of the result, so its turns meet in one task.
    """

    @F.arrow_udf(
        "struct<gaps:bigint,blank:bigint,duplicate:bigint,truncated:bigint,illegal:bigint,cost:bigint,"
        "audit:string,repaired:array<struct<role:string,text:string>>>"
    )
    def solve(turns: pa.Array) -> pa.Array:
        return by_slices(turns, repair, RESULT)

    turn = F.struct(F.col("turn").cast("bigint").alias("turn"), F.col("role").alias("role"), F.col("text").alias("text"))
    return (
        conversations.groupBy("conv_id")
        .agg(F.sort_array(F.collect_list(turn)).alias("turns"))
        .select("conv_id", solve("turns").alias("found"))
        .select("conv_id", "found.*")
    )
