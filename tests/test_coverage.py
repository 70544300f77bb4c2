"""Taxonomy lookup, enrichment and coverage figures."""

from __future__ import annotations

from pyspark.sql import functions as F

from rostra.operators import coverage as cov
from rostra.operators import taxonomy as tax
from rostra.plans import coverage

TAX = "line_no bigint, category string, field string"


def test_lookup_last_wins_and_trims(spark):
    # Made-up taxonomy lines: a repeat, padding and null lines.
    t = spark.createDataFrame(
        [(2, "C1", "F1"), (3, " C1", "F2 "), (4, "C2", "F1"), (5, None, "F3"), (6, "C3", None)], TAX
    )
    assert dict(tax.lookup(t).collect()) == {"F1": "C2", "F2": "C1"}
    assert [tuple(r) for r in tax.catalog(t).orderBy("line_no").collect()] == [
        (2, "C1", "F1"), (3, "C1", "F2"), (4, "C2", "F1"),
    ]


def test_markers_are_names_in_the_taxonomy(spark):
    # Made up: fields and categories that look like missing values.
    t = spark.createDataFrame([(2, "None", " NA "), (3, " ", "x")], TAX)
    assert dict(tax.lookup(t).collect()) == {"NA": "None", "x": ""}
    assert [tuple(r) for r in tax.catalog(t).collect()] == [(2, "None", "NA")]


def test_equal_categories_keep_sheet_order(spark):
    # Made up: both categories weigh the same, with gaps between other counts.
    rows = [(i, c, f"{c}{i}", n) for i, (c, n) in enumerate([("B", 0), ("B", 7), ("A", 7), ("A", 0), ("B", 0), ("A", 0), ("B", 1), ("A", 1)])]
    for seed in range(3):
        c = spark.createDataFrame(rows, "line_no bigint, category string, field string, n_mentions bigint").orderBy(F.rand(seed))
        assert {r.category: r.category_rank for r in cov.coverage_rank(c).collect()} == {"B": 1, "A": 2}


def test_enrich(spark):
    t = spark.createDataFrame([(2, "C1", "f1"), (3, "C2", "f2"), (4, "C1", "f3")], TAX)
    r = spark.createDataFrame(
        [(12, 1, 1, ["f1", "f3"]), (12, 2, 2, ["f2", "x", "f1"]), (12, 3, 3, []), (12, 3, 3, [])],
        "export_id bigint, line_no bigint, id bigint, fields array<string>",
    )
    got = sorted((x.line_no, x.categories, x.n_uncategorized) for x in tax.enrich(r, tax.lookup(t)).collect())
    assert got == [(1, ["C1"], 0), (2, ["C2", "Uncategorized", "C1"], 1), (3, None, 0), (3, None, 0)]


def test_gap_weights(spark):
    c = spark.createDataFrame([(1, "C", "a", 10), (2, "C", "b", 30), (3, "C", "c", 0)], "line_no bigint, category string, field string, n_mentions bigint")
    w = {r.field: (r.weight, r.weight_in_category) for r in cov.gap_weights(c).collect()}
    assert w["a"] == (10.0, 10.0) and w["b"] == (30.0, 30.0)
    assert abs(w["c"][0] - 3.6) < 1e-9
    ranks = {r.line_no: r.field_rank for r in cov.coverage_rank(c).collect()}
    assert ranks == {2: 1, 1: 2, 3: 3}


def test_tree_keeps_sheet_order_and_duplicates(spark, sf001):
    cv = coverage.coverage_treemap(spark, sf001)
    tree = coverage.coverage_tree(spark, sf001).orderBy("cat_ord").collect()
    assert [r.cat_ord for r in tree] == list(range(len(tree)))
    assert sum(len(r.subfields) for r in tree) == cv.count()
    summary = coverage.coverage_summary(spark, sf001).first()
    assert summary.n_entries == cv.count() and summary.n_gaps == cv.where("is_gap").count()


def test_coverage_by_export_sums(spark, sf001):
    by = coverage.coverage_by_export(spark, sf001)
    twelve = by.where("export_id = 12").agg(F.sum("n_mentions")).first()[0]
    assert twelve == coverage.coverage_summary(spark, sf001).first().n_mentions


def test_count_labels(spark):
    c = spark.createDataFrame([(1, "A", "a", 1), (2, "B", "b", 5), (3, "B", "c", 0)], "line_no bigint, category string, field string, n_mentions bigint")
    got = {r.category: r.label for r in cov.count_labels(c).collect()}
    assert got == {"A": "1 partnership", "B": "5 partnerships · 1 gap", None: "2/3"}


def test_unknown_fields_keep_order_and_repeats(spark):
    t = spark.createDataFrame([(2, "C1", "f1"), (3, "C2", "f2")], TAX)
    r = spark.createDataFrame(
        [(12, 1, 1, ["x", "f1", "x", "y"]), (12, 1, 1, ["x", "f1", "x", "y"]), (12, 2, 2, ["f2"]), (12, 3, 3, [])],
        "export_id bigint, line_no bigint, id bigint, fields array<string>",
    )
    got = sorted((x.line_no, x.unknown_fields) for x in tax.uncategorized(r, tax.lookup(t)).collect())
    assert got == [(1, ["x", "x", "y"]), (1, ["x", "x", "y"])]
