"""Rollups: children sum to their parent, shares to one."""

from __future__ import annotations

from pyspark.sql import functions as F

from rostra.plans import hierarchy


def test_children_sum_to_parents(spark, sf001):
    t = hierarchy.hierarchy_treemap(spark, sf001)
    total = t.where("depth = 0").first()
    assert abs(total.share - 1.0) < 1e-12
    assert t.where("depth = 1").agg(F.sum("n")).first()[0] == total.n
    by_div = t.where("depth = 2").groupBy("division").agg(F.sum("n").alias("s"))
    parents = t.where("depth = 1").select("division", "n")
    assert by_div.join(parents, "division").where("s != n").count() == 0


def test_amount_rollup_totals(spark, sf001):
    r = hierarchy.contract_amount_rollup(spark, sf001)
    top = r.where("depth = 0").first()
    assert r.where("depth = 1").agg(F.sum("amount_total")).first()[0] == top.amount_total


def test_attribute_mixed_marker(spark, sf001):
    a = hierarchy.hierarchy_attribute(spark, sf001)
    assert a.where("depth = 0").count() == 1
    vals = {r.shared_engagement for r in a.collect()}
    assert "(?)" in vals
