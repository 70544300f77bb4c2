"""Snapshot diff, warnings, gate and the stored diff document."""

from __future__ import annotations

import re

import pyarrow.parquet as pq
import pytest

from plain import diff as plain_diff
from rostra.operators import diff as d
from rostra.plans import diffs
from rostra.sources import diff_document

RAW_SCHEMA = (
    "export_id bigint, line_no bigint, id string, org_name string, org_type string, programs string, "
    "partnership_type string, status string, investments string, science_fields string, division string, "
    "contact string"
)


def raw_rows(spark, rows):
    """Made-up export lines: (export_id, line_no, id, org_name, status, contact)."""
    full = [
        (e, ln, i, org, "['University']", "[]", "['Research']", st, "[]", "['Hydrology']", "Flood Ops", c)
        for e, ln, i, org, st, c in rows
    ]
    return spark.createDataFrame(full, RAW_SCHEMA)


def run(spark, raw, old=1, new=2):
    return d.diff_pairs(raw, d.pair_table(spark, [(new, old, new)]))


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_matches_plain_rules(spark, data_root, tables):
    path = str(data_root / tables)
    rows = pq.read_table(f"{path}/export_rows.parquet").to_pylist()
    want = plain_diff(rows, 11, 12)
    got = {
        r.id: (r.change_type, [(c.field, c.old, c.new) for c in r.changes])
        for r in diffs.diff_rows(spark, path).collect()
    }
    assert got == want


def test_padding_order_and_quotes_do_not_count(spark):
    raw = raw_rows(spark, [
        (1, 1, "1", "['A', 'B']", "['Active']", "Smith, J@X"),
        (2, 1, "1", '[" B ", "A"]', '["Active"]', "  Smith, J@X "),
    ])
    assert run(spark, raw).count() == 0


def test_lines_are_sent_once_and_unsorted(spark):
    raw = raw_rows(spark, [(1, 1, "1", "['A']", "[]", "c"), (2, 1, "1", "['B']", "[]", "c"), (3, 1, "1", "['A']", "[]", "c")])
    found = d.diff_pairs(raw, d.pair_table(spark, [(2, 1, 2), (3, 2, 3)]))
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
    assert "Sort" not in plan.split("Exchange hashpartitioning")[1]
    assert sorted((r.pair_id, r.is_collision) for r in found.collect()) == [(2, True), (3, True)]


def test_more_lines_are_compared_by_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(d, "LINES_PER_TASK", 2)
    raw = raw_rows(spark, [(e, i, str(i), f"['{e}']", "[]", "c") for e in (1, 2, 3) for i in range(50)])
    found = run(spark, raw)
    assert re.search(r"hashpartitioning\(id#\d+L?, 50\)", found._jdf.queryExecution().executedPlan().toString())
    assert found.count() == 50


def test_new_removed_changed_and_collision(spark):
    raw = raw_rows(spark, [
        (1, 1, "1", "['A']", "['Active']", "c"),
        (1, 2, "2", "['B']", "['Active']", "c"),
        (1, 3, "3", "", "['Active']", "c"),
        (2, 1, "1", "['A']", "['Done']", "d"),
        (2, 2, "3", "['C']", "['Active']", "c"),
        (2, 3, "4", "['D']", "['Active']", "c"),
    ])
    out = {r.id: r for r in run(spark, raw).collect()}
    assert {i: r.change_type for i, r in out.items()} == {1: "changed", 2: "removed", 3: "changed", 4: "new"}
    assert [(c.field, c.old, c.new) for c in out[1].changes] == [
        ("status", "['Active']", "['Done']"),
        ("contact", "c", "d"),
    ]
    # Filling in a blank organization is a collision.
    assert out[3].is_collision and not out[1].is_collision
    w = {(r.kind, r.id) for r in d.warnings(run(spark, raw)).collect()}
    assert w == {("orphan", 2), ("collision", 3)}


def test_repeated_item_is_a_change_and_repeat_lines_count_once(spark):
    raw = raw_rows(spark, [
        (1, 1, "1", "['A']", "['Active']", "c"),
        (1, 1, "1", "['A']", "['Active']", "c"),
        (2, 1, "1", "['A', 'A']", "['Active']", "c"),
    ])
    out = run(spark, raw).collect()
    assert [(r.id, r.change_type) for r in out] == [(1, "changed")]


def test_duplicate_id_fails(spark):
    raw = raw_rows(spark, [
        (1, 1, "1", "['A']", "['Active']", "c"),
        (1, 2, "1", "['B']", "['Active']", "c"),
        (2, 1, "1", "['A']", "['Active']", "c"),
    ])
    with pytest.raises(Exception, match="two different lines"):
        run(spark, raw).collect()


def test_self_diff_empty_and_swap(spark, sf001):
    assert diffs.diff_summary(spark, sf001, 12, 12).first().is_empty
    a = diffs.diff_summary(spark, sf001, 11, 12).first()
    b = diffs.diff_summary(spark, sf001, 12, 11).first()
    assert (a.n_new, a.n_removed, a.n_updated) == (b.n_removed, b.n_new, b.n_updated)


def test_diff_document_round_trip_and_gate(spark, sf001, out_dir):
    run_ = diffs.run_diff(spark, spark.read.parquet(f"{sf001}/export_rows.parquet"), 11, 12, out_dir)
    doc = diff_document.read_document(spark, f"{out_dir}/document")
    diff_rows = run_.diff
    by_section = {s: {r.id for r in doc.where(f"section = '{s}'").collect()} for s in ["new_ids", "removed_ids", "changed_rows"]}
    for section, kind in [("new_ids", "new"), ("removed_ids", "removed"), ("changed_rows", "changed")]:
        assert by_section[section] == {r.id for r in diff_rows.where(f"change_type = '{kind}'").collect()}
    warns = {(r.kind, r.id) for r in doc.where("section = 'warnings'").collect()}
    assert warns == {(r.kind, r.id) for r in run_.warnings.collect()}
    n = run_.n_collisions()
    if n:
        with pytest.raises(diffs.PublishBlocked):
            run_.enforce_gate()
    assert diff_document.read_document(spark, f"{out_dir}/missing").count() == 0


def test_whole_document_with_missing_keys(spark, out_dir, tmp_path):
    # A made-up stored document: one object, some keys absent.
    p = tmp_path / "doc.json"
    p.write_text('{"new_ids": [3, 4],\n "warnings": [{"kind": "orphan", "id": 9, "message": "m"}]}')
    got = sorted((r.section, r.id, r.kind) for r in diff_document.read_document(spark, str(p), multi_line=True).collect())
    assert got == [("new_ids", 3, None), ("new_ids", 4, None), ("warnings", 9, "orphan")]
