"""Comparing the lines of many hash buckets at once, against plain sets."""

from __future__ import annotations

import random
import time
from collections.abc import Callable

import numpy as np
import pyarrow as pa

from rostra.llm import line_dedup
from rostra.llm.crowds import whole_units


def shingle_set(line: str) -> set[str]:
    size = line_dedup.SHINGLE
    return {line[i : i + size] for i in range(max(1, len(line) - size + 1))}


def similarity(one: str, other: str) -> float:
    a, b = shingle_set(one), shingle_set(other)
    return len(a & b) / len(a | b)


def made_up_lines(chance: random.Random, groups: int) -> list[str]:
    """Made-up lines: groups of near copies of some random letters."""
    lines = []
    for _ in range(groups):
        base = "".join(chance.choices("abcdé 𝄞", k=chance.choice([3, 8, 40, 300])))
        for _ in range(chance.choice([1, 2, 30])):
            at = chance.randrange(len(base))
            lines.append(chance.choice([base, base[:at] + "x" + base[at + 1 :], base + " end"]))
    return lines


def rows_of_units(lines: list[str], chance: random.Random) -> pa.Table:
    """Two units: one compares a block with itself, one compares two blocks."""
    keys = line_dedup.band_keys(lines)
    unit = lambda band, a, b: {"band": band, "key": 7, "a": a, "b": b}
    rows = [
        {"id": i, "block": 0 if u["a"] == u["b"] else chance.randrange(2), "unit": u, "bands": keys[i].tolist(), "line": line}
        for u in (unit(0, 0, 0), unit(0, 0, 1))
        for i, line in enumerate(lines)
    ]
    kind = pa.struct([(name, pa.int32()) for name in ("band", "key", "a", "b")])
    return pa.Table.from_pylist(
        rows,
        pa.schema(
            [("id", pa.int64()), ("block", pa.int32()), ("unit", kind), ("bands", pa.list_(pa.int32())), ("line", pa.string())]
        ),
    )


def components(size: int, links: set[tuple[int, int]]) -> list[int]:
    root = list(range(size))
    for a, b in links:
        low, high = sorted((root[a], root[b]))
        root = [low if r == high else r for r in root]
    return root


def test_links_connect_exactly_the_similar_lines():
    chance = random.Random(5)
    for groups in (1, 4, 12):
        lines = made_up_lines(chance, groups)
        batches = rows_of_units(lines, chance).to_batches(max_chunksize=17)
        links = set()
        for batch in line_dedup.verified_links(iter(batches), 0.8):
            links |= set(zip(*(column.to_pylist() for column in batch.columns)))
        wanted = {(i, j) for i in range(len(lines)) for j in range(i) if similarity(lines[i], lines[j]) >= 0.8}
        assert all(similarity(lines[a], lines[b]) >= 0.8 for a, b in links)
        assert components(len(lines), links) == components(len(lines), wanted)


def test_pairs_meet_in_their_first_common_band_only():
    unit = pa.array([{"band": 1, "key": 7, "a": 0, "b": 0}] * 3 + [{"band": 1, "key": 8, "a": 0, "b": 1}] * 3)
    keys = [[1, 7] + [9] * 6, [2, 7] + [9] * 6, [1, 7] + [9] * 6]
    rows = pa.table({"unit": unit, "bands": keys + [[k, 8] + [9] * 6 for k in (1, 2, 3)], "block": [0, 0, 0, 0, 0, 1]})
    met = [pair for part in line_dedup.new_pairs(rows, np.array([0, 3])) for pair in zip(*map(np.ndarray.tolist, part))]
    assert met == [(1, 0), (2, 1), (5, 3), (5, 4)]


def test_units_may_span_batches():
    unit = pa.array([{"band": 0, "key": k} for k in (1, 1, 1, 2, 3, 3)])
    batches = pa.table({"unit": unit, "id": range(6)}).to_batches(max_chunksize=2)
    found = [
        part.tolist() for rows, starts in whole_units(iter(batches)) for part in np.split(rows["id"].to_numpy(), starts) if len(part)
    ]
    assert found == [[0, 1, 2], [3], [4, 5]]


def test_similar_lines_share_a_band():
    chance = random.Random(9)
    found = []
    for _ in range(400):
        line = "".join(chance.choices("abcdefgh ", k=200))
        at = chance.randrange(8, 192)
        near = line[:at] + "#" + line[at + 1 :]
        one, other = line_dedup.band_keys([line, near])
        found.append((one == other).any())
        assert similarity(line, near) >= 0.9
    assert np.mean(found) > 0.99


def test_shingle_sets_take_little_more_than_sorting():
    chance = random.Random(3)
    lines = ["".join(chance.choices("abcdefgh ", k=400)) for _ in range(2000)]
    hashes = line_dedup.shingles(lines)[0]

    def cpu_seconds(work: Callable[[], object]) -> float:
        began = time.process_time()
        work()
        return time.process_time() - began

    built = min(cpu_seconds(lambda: line_dedup.ShingleSets(lines)) for _ in range(3))
    assert built < 5 * min(cpu_seconds(lambda: np.unique(hashes, return_inverse=True)) for _ in range(3))
