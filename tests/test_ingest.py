"""Typing export lines, validation and explode operators."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from plain import as_id, as_list, clean
from rostra.operators import ingest
from rostra.plans import records
from rostra.sources import storage, tables


@pytest.fixture(scope="module")
def odd_dir(data_root):
    return str(data_root / "odd")


def test_clean_records_match_plain_rules(spark, odd_dir):
    raw = pq.read_table(f"{odd_dir}/export_rows.parquet").to_pylist()
    want = sorted(
        (
            r["export_id"],
            r["line_no"],
            as_id(r["id"]),
            tuple(as_list(r["org_name"])),
            tuple(as_list(r["science_fields"])),
            clean(r["division"]),
            clean(r["contact"]),
        )
        for r in raw
    )
    got = sorted(
        (r.export_id, r.line_no, r.id, tuple(r.orgs), tuple(r.fields), r.division, r.contact)
        for r in records.export_records(spark, odd_dir, None).collect()
    )
    assert got == want


def test_snapshot_ingest_keeps_every_line(spark, odd_dir, out_dir):
    out = records.snapshot_ingest(spark, odd_dir, out_dir)
    assert out.columns == ingest.RECORD_COLUMNS
    assert out.count() == tables.export_rows(spark, odd_dir).count()


def test_validation_reasons(spark):
    # Made-up lines: a repeat, an ID on two lines, a missing and a bad ID.
    rows = [
        (1, 1, "10"), (1, 1, "10"), (1, 2, "11"), (1, 3, "11"), (1, 4, None), (1, 5, "TBD"),
        (2, 1, "11"), (2, 2, "12"),
    ]
    raw = spark.createDataFrame(rows, "export_id bigint, line_no bigint, id string")
    got = sorted(tuple(r) for r in ingest.quarantine(ingest.label_lines(raw)).collect())
    assert got == [
        (1, 1, "10", "repeated_line"),
        (1, 2, "11", "duplicate_id"),
        (1, 3, "11", "duplicate_id"),
        (1, 4, None, "null_id"),
        (1, 5, "TBD", "null_id"),
    ]


def test_only_lines_of_repeated_ids_are_brought_together(spark, out_dir):
    # Made-up lines: one ID on two lines, one on a single line.
    rows = [(1, 1, "10", "x"), (1, 2, "10", "y"), (1, 3, "11", "z")]
    raw = spark.createDataFrame(rows, "export_id bigint, line_no bigint, id string, challenges string")
    repeated = storage.materialize(spark, ingest.repeated_ids(raw), f"{out_dir}/repeated")
    assert [tuple(r) for r in repeated.collect()] == [(1, 10, True)]
    valid = ingest.valid_lines(ingest.label_lines(raw, repeated))
    assert [r.challenges for r in valid.collect()] == ["z"]
    once = ingest.label_lines(raw, repeated)._jdf.queryExecution().executedPlan().toString()
    assert once.count("Exchange hashpartitioning") == 1  # of the lines found again


def test_explode_column_keeps_empty_records(spark):
    df = spark.createDataFrame(
        [(1, 1, 1, ["a", "b", "a"]), (1, 2, 2, [])], "export_id bigint, line_no bigint, id bigint, fields array<string>"
    )
    got = [tuple(r) for r in ingest.explode_column(df).orderBy("line_no", "pos").collect()]
    assert sorted(got, key=repr) == sorted(
        [(1, 1, 1, "a", 0), (1, 1, 1, "b", 1), (1, 1, 1, "a", 2), (1, 2, 2, None, None)], key=repr
    )


def test_explode_dimensions_cross_product_and_unknown_column(spark):
    df = spark.createDataFrame(
        [(1, 1, 1, "D", ["p1", "p2"], ["k"]), (1, 2, 2, None, ["p"], ["k"]), (1, 3, 3, "", ["p"], [])],
        "export_id bigint, line_no bigint, id bigint, division string, programs array<string>, kinds array<string>",
    )
    out = ingest.explode_dimensions(df, ["division", "programs", "kinds"], ["division", "program", "kind"])
    assert sorted((r.line_no, r.program) for r in out.collect()) == [(1, "p1"), (1, "p2")]
    with pytest.raises(ValueError):
        ingest.explode_dimensions(df, ["nope"])


def test_preview_default_and_n(spark, sf001):
    five = records.preview(spark, sf001).collect()
    assert [r.rank for r in five] == [1, 2, 3, 4, 5]
    assert [r.line_no for r in five] == sorted(r.line_no for r in five)
    assert len(records.preview(spark, sf001, n=3).collect()) == 3
