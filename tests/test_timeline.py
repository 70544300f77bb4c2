"""Records over time against the plain rules."""

from __future__ import annotations

from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from helpers import norm
from plain import TRACKED, as_id, as_list, canonical, clean, diff
from rostra.operators import timeline
from rostra.plans import history

LISTS = set(TRACKED) - {"division", "contact"}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request, data_root):
    """A table folder, and its records by export and ID."""
    folder = str(data_root / request.param)
    exports: dict[int, dict[int, dict]] = defaultdict(dict)
    for row in pq.read_table(f"{folder}/export_rows.parquet").to_pylist():
        exports[row["export_id"]]
        if (i := as_id(row["id"])) is not None:
            exports[row["export_id"]][i] = row
    return folder, dict(sorted(exports.items()))


def values(row):
    return tuple(norm(as_list(row[c]) if c in LISTS else clean(row[c])) for c in TRACKED)


def same(a, b):
    return all(canonical(a[c]) == canonical(b[c]) for c in TRACKED)


def test_changes_equal_the_diffs_of_neighbours(spark, case):
    folder, exports = case
    rows = [r for records in exports.values() for r in records.values()]
    wanted = {}
    for old, new in zip(exports, list(exports)[1:]):
        wanted |= {(new, i): change for i, change in diff(rows, old, new).items()}
    found = history._history_diff(timeline_rows(spark, folder)).collect()
    assert {(r.export_id, r.id): (r.change_type, [tuple(c) for c in r.changes]) for r in found} == wanted
    some = timeline.changes(timeline_rows(spark, folder), [5, 9]).collect()
    assert Counter(r.pair_id for r in some) == {e: sum(k[0] == e for k in wanted) for e in (5, 9)}


def timeline_rows(spark, folder):
    return spark.read.parquet(f"{folder}/export_rows.parquet")


def test_versions_rebuild_every_export(spark, case):
    folder, exports = case
    order, found = list(exports), history.record_versions(spark, folder).collect()
    for number, export in enumerate(order):
        held = {r.id: r for r in found if r.from_export_id <= export <= r.to_export_id}
        assert sum(r.from_export_id <= export <= r.to_export_id for r in found) == len(held)
        assert set(held) == set(exports[export])
        for i, r in held.items():
            first = exports[r.from_export_id][i]
            assert tuple(map(norm, r[4:])) == values(first) and same(first, exports[export][i])
            assert r.is_current == (r.to_export_id == order[-1])
            # A version starts only where something changed.
            if r.from_export_id == export and number:
                before = exports[order[number - 1]].get(i)
                assert before is None or not same(before, first)


def test_reassigned_and_reused_ids(spark, case):
    folder, exports = case
    pairs, reused = {}, {}
    for (_, old), (export, new) in zip(exports.items(), list(exports.items())[1:]):
        by_org = defaultdict(list)
        for i in new.keys() - old.keys():
            by_org[canonical(new[i]["org_name"])].append(i)
        for i in old.keys() - new.keys():
            org = canonical(old[i]["org_name"])
            for j in by_org[org] if org != ("L", ()) else []:
                pairs[export, i, j] = sum(canonical(old[i][c]) == canonical(new[j][c]) for c in TRACKED)
        for i in old.keys() & new.keys():
            if canonical(old[i]["org_name"]) != canonical(new[i]["org_name"]):
                reused[export, i] = tuple(v for both in zip(values(old[i]), values(new[i])) for v in both)
    assert pairs and reused
    assert {tuple(r[:3]): r.n_equal for r in history.reassigned_ids(spark, folder).collect()} == pairs
    assert {tuple(r[:2]): tuple(map(norm, r[2:])) for r in history.reused_id_pairs(spark, folder).collect()} == reused


def test_statuses_over_time(spark, case):
    folder, exports = case
    order, stays = list(exports), defaultdict(list)
    for i in set().union(*exports.values()):
        said = [", ".join(sorted(set(as_list(exports[e][i]["status"])))) if i in exports[e] else None for e in order] + [None]
        start = 0
        for n, status in enumerate(said[:-1]):
            if status is None or said[n + 1] == status:
                start = n + 1 if status is None else start
                continue
            outcome = "open" if n == len(order) - 1 else "removed" if said[n + 1] is None else "changed"
            stays[status, outcome, said[n + 1]].append(n + 1 - start)
            start = n + 1
    found = {tuple(r[:3]): (r.n_stays, norm(r.mean_exports)) for r in history.status_transitions(spark, folder).collect()}
    assert found == {k: (len(v), norm(sum(v) / len(v))) for k, v in stays.items()}


def made_up_exports(spark, rows):
    """Made-up lines: export, line, ID, organization and status."""
    return spark.createDataFrame(rows, "export_id bigint, line_no bigint, id string, org_name string, status string")


def test_a_removed_record_returns_as_a_new_version(spark):
    raw = made_up_exports(
        spark,
        [
            (1, 1, "7", "['A']", "Open"), (2, 1, "7", '["A"]', " Open "), (2, 1, "7", '["A"]', " Open "),
            (3, 1, "8", "['B']", "Open"), (4, 1, "7", "['A']", "Open"), (4, 2, "8", "['B']", "Open"), (5, 9, "7", "['A']", "Done"),
        ],
    )
    found = sorted(tuple(r) for r in timeline.versions(raw).select("id", "from_export_id", "to_export_id", "is_current").collect())
    assert found == [(7, 1, 2, False), (7, 4, 4, False), (7, 5, 5, True), (8, 3, 4, False)]
    happened = sorted((r.pair_id, r.id, r.change_type) for r in timeline.changes(raw).collect())
    assert happened == [(3, 7, "removed"), (3, 8, "new"), (4, 7, "new"), (5, 7, "changed"), (5, 8, "removed")]


@pytest.mark.parametrize("job", [timeline.versions, timeline.changes, timeline.reassigned_ids, timeline.status_stays])
def test_an_id_on_two_lines_fails_and_no_lines_give_nothing(spark, job):
    twice = made_up_exports(spark, [(1, 1, "7", "A", "x"), (1, 2, "7.0", "A", "x"), (2, 1, "8", "A", "x")])
    with pytest.raises(Exception, match="two different lines"):
        job(twice).collect()
    assert job(twice.where("id = 'none'")).collect() == []


def test_all_changes_share_one_exchange_of_the_lines(spark, data_root):
    raw = spark.read.parquet(str(data_root / "sf0.01" / "export_rows.parquet"))
    plan = timeline.changes(raw)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
