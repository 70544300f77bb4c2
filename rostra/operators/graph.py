"""Relationship graphs of one export.

Bipartite graph: divisions and partner organizations, with edges weighted by
how many (organization, organization type) pairings of records link them.
Tripartite graph: science fields, staff contacts and divisions, with
unweighted field–staff and staff–division edges.

Nodes are keyed by ``(node_type, name)`` so equal names in different layers
stay different nodes. Edge weights, degrees and type lookups are aggregated
straight from record rows (one exploded row per distinct organization of a
record, never the full organization × type product), so the shuffles carry
at most one row per record and partner; hot divisions are absorbed by
map-side partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rostra.functions.text import join_list, join_text
from rostra.operators.ordering import global_sequence, sequence_within
from rostra.operators.taxonomy import UNCATEGORIZED

DIVISION = "division"
ORGANIZATION = "organization"
FIELD = "field"
STAFF = "staff"
OTHER_TYPE = "Other"
TOP_K = 5

# Display scaling: node sizes run from SIZE_MIN to SIZE_MIN + SIZE_SPAN,
# edge widths from 1 to 1 + WIDTH_SPAN.
SIZE_MIN = 8
SIZE_SPAN = 20
WIDTH_SPAN = 7

NODE_TYPE = "struct<node_type:string,name:string>"


# ---------------------------------------------------------------- bipartite


def _linked(records: DataFrame) -> DataFrame:
    return records.where(F.col("division").isNotNull() & (F.size("orgs") > 0))


def bipartite_facts(records: DataFrame) -> DataFrame:
    """One row per (organization item, type item) of each record.

    Records with a null division or no organization give no rows; with no
    types, one row per organization with a null type.
    """
    orgs = _linked(records).select(
        "export_id", "line_no", "division", "org_types", F.posexplode("orgs").alias("org_pos", "org")
    )
    return orgs.select(
        "export_id",
        "line_no",
        "division",
        "org",
        "org_pos",
        F.posexplode_outer("org_types").alias("type_pos", "org_type"),
    ).select("export_id", "line_no", "division", "org", "org_type", "org_pos", "type_pos")


def _record_org(records: DataFrame) -> DataFrame:
    """One row per record and distinct organization, with its fact-row count."""
    per = _linked(records).select(
        "line_no", "division", "orgs", "org_types", F.explode(F.array_distinct("orgs")).alias("org")
    )
    n_types = F.greatest(F.lit(1), F.size("org_types"))
    hits = F.size(F.filter("orgs", lambda x: x == F.col("org")))
    return per.select("line_no", "division", "org", "org_types", (hits * n_types).alias("n_facts"))


def edge_weights(records: DataFrame) -> DataFrame:
    """``(division, org, weight, n_records)`` per linked pair.

    ``weight`` counts fact rows (a record with two types adds 2 to each of
    its edges); ``n_records`` counts the record rows behind the edge.
    """
    return _record_org(records).groupBy("division", "org").agg(
        F.sum("n_facts").cast("bigint").alias("weight"),
        F.count(F.lit(1)).alias("n_records"),
    )


def org_type_lookup(records: DataFrame) -> DataFrame:
    """One type per organization: its first recorded type, else ``Other``.

    The first fact row with a type is the earliest record line that lists
    both the organization and a type, and its type is that line's first.
    """
    ro = _record_org(records)
    first = F.min(F.when(F.size("org_types") > 0, F.struct("line_no", F.col("org_types")[0].alias("t"))))
    return ro.groupBy("org").agg(first.alias("_f")).select(
        "org", F.coalesce(F.col("_f.t"), F.lit(OTHER_TYPE)).alias("org_type")
    )


def org_type_counts(records: DataFrame) -> DataFrame:
    """Fact rows per non-null organization type (pairings, not organizations)."""
    return (
        _linked(records)
        .select(F.size("orgs").alias("n_orgs"), F.explode("org_types").alias("org_type"))
        .groupBy("org_type")
        .agg(F.sum("n_orgs").cast("bigint").alias("n"))
    )


def edge_width(edges: DataFrame) -> DataFrame:
    """Display width ``1 + 7 (w − 1) / max(W − 1, 1)``, rounded half up to 0.01.

    The rounding is done in integer hundredths, so it is exact.
    """
    top = edges.agg(F.max("weight")).scalar()
    d = F.greatest(top - 1, F.lit(1))
    hundredths = F.lit(100) + F.floor((F.lit(2 * 100 * WIDTH_SPAN) * (F.col("weight") - 1) + d) / (2 * d))
    return edges.select("division", "org", "weight", (hundredths / 100.0).alias("width"))


def node_degrees(edges: DataFrame) -> DataFrame:
    """``(node_type, name, degree)``: summed edge weight on both sides."""
    div = edges.groupBy("division").agg(F.sum("weight").alias("degree")).select(
        F.lit(DIVISION).alias("node_type"), F.col("division").alias("name"), "degree"
    )
    org = edges.groupBy("org").agg(F.sum("weight").alias("degree")).select(
        F.lit(ORGANIZATION).alias("node_type"), F.col("org").alias("name"), "degree"
    )
    return div.unionByName(org)


def bipartite_nodes(edges: DataFrame, org_types: DataFrame) -> DataFrame:
    """Division and organization nodes with type, degree and display size.

    ``size = floor(8 + 20 (degree − 1) / (M − 1))`` with ``M`` the largest
    degree over both layers, or 8 when ``M ≤ 1``.
    """
    nodes = node_degrees(edges)
    top = nodes.agg(F.max("degree")).scalar()
    size = F.when(top <= 1, F.lit(SIZE_MIN)).otherwise(
        F.lit(SIZE_MIN) + F.floor(F.lit(SIZE_SPAN) * (F.col("degree") - 1) / (top - 1))
    )
    typed = nodes.join(
        org_types.select(F.lit(ORGANIZATION).alias("node_type"), F.col("org").alias("name"), "org_type"),
        ["node_type", "name"],
        "left",
    )
    return typed.select("node_type", "name", "org_type", F.col("degree").cast("bigint"), size.cast("int").alias("size"))


def edge_index(edges: DataFrame) -> DataFrame:
    """Every edge from both ends: ``(a_type, a, b_type, b, weight)``."""
    both = F.array(
        F.struct(F.lit(DIVISION).alias("a_type"), F.col("division").alias("a"),
                 F.lit(ORGANIZATION).alias("b_type"), F.col("org").alias("b")),
        F.struct(F.lit(ORGANIZATION).alias("a_type"), F.col("org").alias("a"),
                 F.lit(DIVISION).alias("b_type"), F.col("division").alias("b")),
    )
    return edges.select(F.explode(both).alias("e"), "weight").select("e.*", "weight")


def partner_table(edges: DataFrame, org_types: DataFrame) -> DataFrame:
    """Each node's partners with the partner's type and the edge weight."""
    idx = edge_index(edges)
    types = org_types.select(
        F.lit(ORGANIZATION).alias("b_type"), F.col("org").alias("b"), F.col("org_type").alias("partner_org_type")
    )
    return idx.join(types, ["b_type", "b"], "left").select(
        F.col("a_type").alias("node_type"),
        F.col("a").alias("name"),
        F.col("b_type").alias("partner_type"),
        F.col("b").alias("partner"),
        "partner_org_type",
        "weight",
    )


def dominant_division(edges: DataFrame) -> DataFrame:
    """Node labels: degree and, for organizations, the heaviest division.

    Ties between equally heavy divisions go to the smaller name.
    """
    heavy = edges.groupBy("org").agg(
        F.min(F.struct((-F.col("weight")).alias("w"), F.col("division").alias("d"))).alias("_m")
    ).select(F.lit(ORGANIZATION).alias("node_type"), F.col("org").alias("name"), F.col("_m.d").alias("dominant_division"))
    return node_degrees(edges).join(heavy, ["node_type", "name"], "left").select(
        "node_type", "name", F.col("degree").cast("bigint"), "dominant_division"
    )


def top_k(scores: DataFrame, k: int = TOP_K) -> DataFrame:
    """The ``k`` highest ``connections``, ties by name, ranked from 1."""
    best = scores.orderBy(F.desc("connections"), F.asc("name")).limit(k)
    # The window runs over the k rows kept by the limit.
    rank = F.row_number().over(Window.orderBy(F.desc("connections"), F.asc("name")))
    return best.select(rank.cast("int").alias("rank"), "name", F.col("connections").cast("bigint"))


def top_orgs(edges: DataFrame, k: int = TOP_K) -> DataFrame:
    return top_k(edges.groupBy(F.col("org").alias("name")).agg(F.sum("weight").alias("connections")), k)


def top_divisions(edges: DataFrame, k: int = TOP_K) -> DataFrame:
    return top_k(edges.groupBy(F.col("division").alias("name")).agg(F.sum("weight").alias("connections")), k)


def edge_details(records: DataFrame) -> DataFrame:
    """The detail list behind each edge: one row per fact row, numbered.

    ``seq`` orders a pair's rows by (line, organization position, type
    position); numbering is spread over many tasks even for a hot pair.
    """
    rows = bipartite_facts(records).where((F.col("division") != "") & (F.col("org") != ""))
    places = rows.select("line_no", "division", "org", "org_pos", "type_pos")
    numbered = sequence_within(places, ["division", "org"], ["line_no", "org_pos", "type_pos"])
    # Copies of a line agree, so its text is joined back once, after numbering.
    detail = records.dropDuplicates(["line_no"]).select(
        "line_no",
        join_text("contact").alias("contact"),
        join_list("programs").alias("programs"),
        join_list("statuses").alias("status"),
        join_list("fields").alias("fields"),
    )
    return numbered.join(detail, "line_no").select(
        "division", "org", "seq", "line_no", "contact", "programs", "status", "fields"
    )


# --------------------------------------------------------------- tripartite


def tripartite_facts(records: DataFrame, lookup_df: DataFrame) -> DataFrame:
    """One row per field item of records that have a contact and a division.

    Each field carries its own taxonomy category, or ``Uncategorized``;
    ``first_category`` is the category of the line's first field, which is
    the first entry of the line's category list. Categories come from joins
    with the lookup.
    """
    lookup = lookup_df.select("field", "category")
    first = lookup.select(F.col("field").alias("first_field"), F.col("category").alias("_first_cat"))
    exploded = records.where(F.col("contact").isNotNull() & F.col("division").isNotNull()).select(
        "export_id", "line_no", "contact", "division",
        F.col("fields")[0].alias("first_field"),
        F.posexplode("fields").alias("pos", "field"),
    )
    unknown = F.lit(UNCATEGORIZED)
    return (
        exploded.join(lookup, "field", "left")
        .join(first, "first_field", "left")
        .select(
            "export_id", "line_no", "contact", "division", "field", "pos",
            F.coalesce("category", unknown).alias("category"),
            F.coalesce("_first_cat", unknown).alias("first_category"),
        )
    )


def tripartite_edges(facts: DataFrame) -> DataFrame:
    """Distinct field–staff and staff–division links, with first-seen order.

    Both layers come from one pass over the facts: each fact row yields its
    field–staff and its staff–division pair, and one aggregation keeps the
    distinct pairs with ``first_line``/``first_pos``, the first fact row of
    each edge.
    """
    pos = F.struct("line_no", "pos")
    both = F.array(
        F.struct(F.lit("field_staff").alias("layer"), F.col("field").alias("src"), F.col("contact").alias("dst"), pos.alias("at")),
        F.struct(F.lit("staff_division").alias("layer"), F.col("contact").alias("src"), F.col("division").alias("dst"), pos.alias("at")),
    )
    pairs = facts.select(F.explode(both).alias("e")).select("e.*")
    return pairs.groupBy("layer", "src", "dst").agg(F.min("at").alias("_first")).select(
        "layer", "src", "dst", F.col("_first.line_no").alias("first_line"), F.col("_first.pos").alias("first_pos")
    )


def _typed_tripartite(edges: DataFrame) -> DataFrame:
    """Tripartite edges as typed endpoints ``(src_type, src, dst_type, dst)``."""
    return edges.select(
        F.when(F.col("layer") == "field_staff", F.lit(FIELD)).otherwise(F.lit(STAFF)).alias("src_type"),
        "src",
        F.when(F.col("layer") == "field_staff", F.lit(STAFF)).otherwise(F.lit(DIVISION)).alias("dst_type"),
        "dst",
    )


def _typed_bipartite(edges: DataFrame) -> DataFrame:
    return edges.select(
        F.lit(DIVISION).alias("src_type"), F.col("division").alias("src"),
        F.lit(ORGANIZATION).alias("dst_type"), F.col("org").alias("dst"),
    )


def _both_ways(typed: DataFrame) -> DataFrame:
    ends = F.array(
        F.struct(F.col("src_type").alias("node_type"), F.col("src").alias("name"),
                 F.col("dst_type").alias("nb_type"), F.col("dst").alias("nb")),
        F.struct(F.col("dst_type").alias("node_type"), F.col("dst").alias("name"),
                 F.col("src_type").alias("nb_type"), F.col("src").alias("nb")),
    )
    return typed.select(F.explode(ends).alias("e")).select("e.*")


def field_category(facts: DataFrame) -> DataFrame:
    """Each field node's taxonomy category and its first-seen category."""
    return facts.groupBy("field").agg(
        F.first("category").alias("category"),
        F.min(F.struct("line_no", "first_category")).alias("_fs"),
    ).select("field", "category", F.col("_fs.first_category").alias("first_seen_category"))


def fields_by_category(field_cats: DataFrame) -> DataFrame:
    return field_cats.groupBy("category").agg(F.array_sort(F.collect_list("field")).alias("fields"))


def tripartite_nodes(facts: DataFrame, edges: DataFrame) -> DataFrame:
    """Field, staff and division nodes with category and distinct-neighbour degree."""
    deg = _both_ways(_typed_tripartite(edges)).groupBy("node_type", "name").agg(
        F.count(F.lit(1)).alias("degree")
    )
    cats = facts.groupBy("field").agg(F.first("category").alias("category")).select(
        F.lit(FIELD).alias("node_type"), F.col("field").alias("name"), "category"
    )
    return deg.join(cats, ["node_type", "name"], "left").select(
        "node_type", "name", "category", F.col("degree").cast("bigint")
    )


def adjacency(tri_edges: DataFrame | None, bi_edges: DataFrame | None) -> DataFrame:
    """Sorted distinct neighbours of every node of both graphs.

    Edges are distinct already, so each neighbour appears once; the list of
    a hub is as long as its distinct neighbours, which is the result itself.
    """
    parts = []
    if tri_edges is not None:
        parts.append(_both_ways(_typed_tripartite(tri_edges)).withColumn("graph", F.lit("tripartite")))
    if bi_edges is not None:
        parts.append(_both_ways(_typed_bipartite(bi_edges)).withColumn("graph", F.lit("bipartite")))
    sym = parts[0]
    for p in parts[1:]:
        sym = sym.unionByName(p)
    return sym.groupBy("graph", "node_type", "name").agg(
        F.array_sort(
            F.collect_list(F.struct(F.col("nb_type").alias("node_type"), F.col("nb").alias("name")))
        ).cast(f"array<{NODE_TYPE}>").alias("neighbors")
    )


def node_neighborhood(edges: DataFrame) -> DataFrame:
    """Fields, staff and divisions reached from each tripartite node.

    Staff reach their fields and divisions directly; fields and divisions
    reach staff directly and the other end through those staff. A staff member
    passes on one list instead of all pairs, and equal lists are folded before
    they are merged, so a contact with many fields and divisions costs no more
    than the result holds.
    """
    fs = edges.where(F.col("layer") == "field_staff").select(F.col("src").alias("field"), F.col("dst").alias("staff"))
    sd = edges.where(F.col("layer") == "staff_division").select(F.col("src").alias("staff"), F.col("dst").alias("division"))
    empty = F.array().cast("array<string>")

    def known(c):
        return F.coalesce(c, empty)

    def sorted_list(c):
        return F.array_sort(F.collect_list(c))

    fields = fs.groupBy("staff").agg(sorted_list("field").alias("fields"))
    divisions = sd.groupBy("staff").agg(sorted_list("division").alias("divisions"))

    def through_staff(links: DataFrame, node: str, lists: DataFrame, far: str) -> DataFrame:
        merged = F.array_sort(F.array_distinct(F.flatten(F.collect_set(far))))
        return links.join(lists, "staff", "left").groupBy(F.col(node).alias("name")).agg(
            sorted_list("staff").alias("staff"), merged.alias(far)
        )

    staff = fields.join(divisions, "staff", "full").select(
        F.lit(STAFF).alias("node_type"), F.col("staff").alias("name"),
        known("fields").alias("fields"), empty.alias("staff"), known("divisions").alias("divisions"),
    )
    field = through_staff(fs, "field", divisions, "divisions").select(
        F.lit(FIELD).alias("node_type"), "name", empty.alias("fields"), "staff", known("divisions").alias("divisions")
    )
    division = through_staff(sd, "division", fields, "fields").select(
        F.lit(DIVISION).alias("node_type"), "name", known("fields").alias("fields"), "staff", empty.alias("divisions")
    )
    return staff.unionByName(field).unionByName(division)


def top_staff(edges: DataFrame, k: int = TOP_K) -> DataFrame:
    """Staff with the most distinct fields and divisions."""
    scores = edges.select(
        F.when(F.col("layer") == "field_staff", F.col("dst")).otherwise(F.col("src")).alias("name")
    ).groupBy("name").agg(F.count(F.lit(1)).alias("connections"))
    return top_k(scores, k)


def top_fields(edges: DataFrame, k: int = TOP_K) -> DataFrame:
    """Fields linked to the most distinct staff."""
    scores = edges.where(F.col("layer") == "field_staff").groupBy(F.col("src").alias("name")).agg(
        F.count(F.lit(1)).alias("connections")
    )
    return top_k(scores, k)


# ------------------------------------------------------------ numbering


def node_ordinals(tri_nodes: DataFrame, bi_nodes: DataFrame) -> DataFrame:
    """0-based node positions within each graph layer.

    Names sort by code point; tripartite fields sort by (category, name) and
    carry ``group_ordinal``, their category's position among field
    categories.
    """
    tri = tri_nodes.select(
        F.lit("tripartite").alias("graph"), "node_type", "name",
        F.when(F.col("node_type") == FIELD, F.col("category")).otherwise(F.lit("")).alias("_k"),
        F.when(F.col("node_type") == FIELD, F.col("category")).alias("_cat"),
    )
    bi = bi_nodes.select(
        F.lit("bipartite").alias("graph"), "node_type", "name", F.lit("").alias("_k"),
        F.lit(None).cast("string").alias("_cat"),
    )
    nodes = tri.unionByName(bi)
    numbered = sequence_within(nodes, ["graph", "node_type"], ["_k", "name"], "ordinal")
    cats = nodes.where(F.col("_cat").isNotNull()).select("_cat").distinct()
    # Categories of field nodes come from the taxonomy: a bounded list.
    cat_pos = global_sequence(cats, ["_cat"], "group_ordinal")
    return numbered.join(cat_pos, "_cat", "left").select(
        "graph", "node_type", "name", F.col("ordinal").cast("bigint"), F.col("group_ordinal").cast("int")
    )


def edge_ids(tri_edges: DataFrame, bi_edges: DataFrame) -> DataFrame:
    """Edge identifiers ``e0, e1, ...`` per graph in drawing order.

    Tripartite: field–staff edges first, then staff–division edges, each in
    first-seen order, numbered on across both. Bipartite: (division, org)
    order.
    """
    layer_rank = F.when(F.col("layer") == "field_staff", F.lit(0)).otherwise(F.lit(1))
    tri = global_sequence(
        tri_edges.withColumn("_layer_rank", layer_rank),
        ["_layer_rank", "first_line", "first_pos", "src", "dst"],
    ).select(F.lit("tripartite").alias("graph"), "layer", "src", "dst", "seq")
    bi = global_sequence(
        bi_edges.select(F.lit("division_org").alias("layer"), F.col("division").alias("src"), F.col("org").alias("dst")),
        ["src", "dst"],
    ).select(F.lit("bipartite").alias("graph"), "layer", "src", "dst", "seq")
    return tri.unionByName(bi).select(
        "graph", "layer", "src", "dst", F.concat(F.lit("e"), F.col("seq").cast("string")).alias("edge_id")
    )


# ------------------------------------------------------------ over time


def graph_elements(tri_edges: DataFrame, bi_edges: DataFrame) -> DataFrame:
    """All nodes and edges of both graphs as rows, in one pass over the edges.

    Returns ``graph, element, layer, src, dst, weight``; a node repeats for each
    of its edges. ``weight`` is null but for edges of the bipartite graph.
    """
    tri = _typed_tripartite(tri_edges).select(
        F.lit("tripartite").alias("graph"),
        F.concat_ws("_", "src_type", "dst_type").alias("layer"),
        "src_type", "src", "dst_type", "dst",
        F.lit(None).cast("bigint").alias("weight"),
    )
    bi = bi_edges.select(
        F.lit("bipartite").alias("graph"),
        F.lit("division_org").alias("layer"),
        F.lit(DIVISION).alias("src_type"), F.col("division").alias("src"),
        F.lit(ORGANIZATION).alias("dst_type"), F.col("org").alias("dst"),
        "weight",
    )

    def element(kind, layer, src, dst, weight):
        return F.struct(
            F.lit(kind).alias("element"), F.col(layer).alias("layer"), F.col(src).alias("src"), dst.alias("dst"), weight.alias("weight")
        )

    none, no_weight = F.lit(None).cast("string"), F.lit(None).cast("bigint")
    parts = F.array(
        element("edge", "layer", "src", F.col("dst"), F.col("weight")),
        element("node", "src_type", "src", none, no_weight),
        element("node", "dst_type", "dst", none, no_weight),
    )
    return tri.unionByName(bi).select("graph", F.explode(parts).alias("e")).select("graph", "e.*")


def network_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """What changed between the :func:`graph_elements` of two exports.

    One row per node and edge in either, with ``change`` ``new``, ``removed``,
    ``changed`` (another weight) or ``same``. Weights are 0 where a weighted edge
    is absent. Both sides meet in one aggregation.
    """
    both = old.withColumn("is_new", F.lit(False)).unionByName(new.withColumn("is_new", F.lit(True)))
    found = both.groupBy("graph", "element", "layer", "src", "dst").agg(
        F.bool_or(~F.col("is_new")).alias("in_old"),
        F.bool_or("is_new").alias("in_new"),
        F.max(F.when(~F.col("is_new"), F.col("weight"))).alias("old"),
        F.max(F.when(F.col("is_new"), F.col("weight"))).alias("new"),
    )
    weighted = F.coalesce("old", "new").isNotNull()

    def weight(side: str):
        return F.when(weighted, F.coalesce(side, F.lit(0)))

    change = (
        F.when(~F.col("in_old"), "new")
        .when(~F.col("in_new"), "removed")
        .when(F.col("old") != F.col("new"), "changed")
        .otherwise("same")
    )
    return found.select(
        "graph", "element", "layer", "src", "dst", weight("old").alias("old_weight"), weight("new").alias("new_weight"), change.alias("change")
    )
