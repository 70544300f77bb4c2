"""Graph operators: weights, types, scaling, numbering and invariants."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from rostra.operators import graph as g
from rostra.operators import ordering
from rostra.plans import graphs

REC = "export_id bigint, line_no bigint, division string, orgs array<string>, org_types array<string>"


def recs(spark, rows):
    return spark.createDataFrame([(12, *r) for r in rows], REC)


def test_types_multiply_weights_but_not_records(spark):
    # One made-up record with two organizations and two types.
    r = recs(spark, [(1, "D", ["A", "B"], ["t1", "t2"])])
    w = sorted(tuple(x) for x in g.edge_weights(r).collect())
    assert w == [("D", "A", 2, 1), ("D", "B", 2, 1)]
    assert sorted(tuple(x) for x in g.org_type_lookup(r).collect()) == [("A", "t1"), ("B", "t1")]
    assert g.bipartite_facts(r).count() == 4


def test_untyped_organization_is_other_and_uncounted(spark):
    r = recs(spark, [(1, "D", ["A"], []), (2, "D", ["B"], ["t"]), (3, None, ["C"], ["x"])])
    assert dict(g.org_type_lookup(r).collect()) == {"A": "Other", "B": "t"}
    assert dict(g.org_type_counts(r).collect()) == {"t": 1}


def test_repeat_lines_count_as_records(spark):
    r = recs(spark, [(1, "D", ["A", "A"], ["t"]), (1, "D", ["A", "A"], ["t"])])
    assert [tuple(x) for x in g.edge_weights(r).collect()] == [("D", "A", 4, 2)]


def test_sizes_and_widths(spark):
    edges = spark.createDataFrame([("D1", "A", 1), ("D2", "B", 2), ("D3", "C", 4)], "division string, org string, weight bigint")
    widths = {r.org: r.width for r in g.edge_width(edges).collect()}
    assert widths == {"A": 1.0, "B": 3.33, "C": 8.0}
    types = spark.createDataFrame([], "org string, org_type string")
    sizes = {(r.node_type, r.name): r.size for r in g.bipartite_nodes(edges, types).collect()}
    assert sizes[("organization", "A")] == 8 and sizes[("organization", "B")] == 14 and sizes[("organization", "C")] == 28


def test_degrees_sum_to_twice_the_weights(spark, sf001):
    edges = graphs.edge_weights(spark, sf001)
    nodes = graphs.bipartite_nodes(spark, sf001)
    total_w = edges.agg(F.sum("weight")).first()[0]
    assert nodes.agg(F.sum("degree")).first()[0] == 2 * total_w
    idx = graphs.edge_index(spark, sf001)
    assert idx.count() == 2 * edges.count()
    flipped = idx.select(F.col("b_type").alias("a_type"), F.col("b").alias("a"), F.col("a_type").alias("b_type"), F.col("a").alias("b"), "weight")
    assert flipped.exceptAll(idx).count() == 0


def test_top_lists_sorted_with_name_ties(spark, sf001):
    top = graphs.top_orgs(spark, sf001).collect()
    assert [r.rank for r in top] == list(range(1, len(top) + 1))
    keys = [(-r.connections, r.name) for r in top]
    assert keys == sorted(keys)


def test_edge_details_are_numbered_densely(spark, sf001):
    det = graphs.edge_details(spark, sf001)
    w = Window.partitionBy("division", "org").orderBy("seq")
    bad = det.withColumn("rn", F.row_number().over(w) - 1).where("rn != seq").count()
    assert bad == 0


def test_global_sequence_matches_a_window(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5003).alias("k"))
    got = ordering.global_sequence(df, ["k"]).select("k", "seq")
    want = df.select("k", (F.row_number().over(Window.orderBy("k")) - 1).alias("seq"))
    assert got.exceptAll(want).count() == 0 and got.count() == 5000


def test_sequence_within_a_hot_group(spark):
    df = spark.range(0, 3000).select(F.when(F.col("id") % 3 == 0, "hot").otherwise(F.col("id").cast("string")).alias("g"), "id")
    got = ordering.sequence_within(df, ["g"], ["id"]).select("g", "id", "seq")
    want = df.select("g", "id", (F.row_number().over(Window.partitionBy("g").orderBy("id")) - 1).alias("seq"))
    assert got.exceptAll(want).count() == 0


def test_tripartite_shapes(spark, sf001):
    edges = graphs.tripartite_edges(spark, sf001)
    nodes = graphs.tripartite_network(spark, sf001)
    # Each node's degree is its distinct neighbours; edges are distinct.
    assert edges.count() == edges.distinct().count()
    assert nodes.agg(F.sum("degree")).first()[0] == 2 * edges.count()
    cats = graphs.field_category(spark, sf001)
    assert cats.count() == nodes.where("node_type = 'field'").count()
    adj = graphs.adjacency(spark, sf001)
    n_sym = adj.select(F.size("neighbors").alias("n")).agg(F.sum("n")).first()[0]
    assert n_sym == 2 * (edges.count() + graphs.edge_weights(spark, sf001).count())


def test_neighborhood_two_hops(spark):
    edges = spark.createDataFrame(
        [("field_staff", "f1", "s1"), ("field_staff", "f2", "s1"), ("staff_division", "s1", "d1"), ("field_staff", "f3", "s2")],
        "layer string, src string, dst string",
    )
    got = {(r.node_type, r.name): (r.fields, r.staff, r.divisions) for r in g.node_neighborhood(edges).collect()}
    assert got[("field", "f1")] == ([], ["s1"], ["d1"])
    assert got[("field", "f3")] == ([], ["s2"], [])
    assert got[("division", "d1")] == (["f1", "f2"], ["s1"], [])
    assert got[("staff", "s1")] == (["f1", "f2"], [], ["d1"])


def test_ordinals_dense_per_layer(spark, sf001):
    o = graphs.node_ordinals(spark, sf001)
    per = o.groupBy("graph", "node_type").agg(F.count("*").alias("n"), F.max("ordinal").alias("m"), F.count_distinct("ordinal").alias("d"))
    for r in per.collect():
        assert r.m == r.n - 1 and r.d == r.n
    ids = graphs.edge_ids(spark, sf001)
    for graph in ["tripartite", "bipartite"]:
        nums = sorted(int(r.edge_id[1:]) for r in ids.where(f"graph = '{graph}'").collect())
        assert nums == list(range(len(nums)))


def test_field_takes_its_own_category_and_first_seen_is_kept(spark):
    lookup = spark.createDataFrame([("f1", "c1"), ("f2", "c2")], "field string, category string")
    r = spark.createDataFrame(
        [(12, 1, "s", "d", ["f1", "f2"]), (12, 2, "s", "d", ["f2", "zz"])],
        "export_id bigint, line_no bigint, contact string, division string, fields array<string>",
    )
    cats = {x.field: (x.category, x.first_seen_category) for x in g.field_category(g.tripartite_facts(r, lookup)).collect()}
    assert cats == {"f1": ("c1", "c1"), "f2": ("c2", "c1"), "zz": ("Uncategorized", "c2")}
