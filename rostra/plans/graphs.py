"""Jobs that build the two relationship graphs of one export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rostra.operators import graph as g
from rostra.operators import partners
from rostra.plans import duckdb_sql as sql
from rostra.plans.coverage import taxonomy_lookup
from rostra.plans.records import DEFAULT_EXPORT, export_records
from rostra.sources import storage

_BIPARTITE_COLUMNS = ["export_id", "line_no", "division", "orgs", "org_types"]


def _records(spark: SparkSession, base_dir: str, export_id: int, cols: list[str] | None = None) -> DataFrame:
    r = export_records(spark, base_dir, export_id)
    return r.select(*cols) if cols else r


# ---------------------------------------------------------------- bipartite


def bipartite_facts(spark: SparkSession, base_dir: str, export_id: int = DEFAULT_EXPORT) -> DataFrame:
    return g.bipartite_facts(_records(spark, base_dir, export_id, _BIPARTITE_COLUMNS))


def edge_weights(spark: SparkSession, base_dir: str, export_id: int = DEFAULT_EXPORT) -> DataFrame:
    return g.edge_weights(_records(spark, base_dir, export_id, _BIPARTITE_COLUMNS))


def org_type_lookup(spark: SparkSession, base_dir: str, export_id: int = DEFAULT_EXPORT) -> DataFrame:
    return g.org_type_lookup(_records(spark, base_dir, export_id, _BIPARTITE_COLUMNS))


def edge_width(spark: SparkSession, base_dir: str, export_id: int = DEFAULT_EXPORT) -> DataFrame:
    return g.edge_width(edge_weights(spark, base_dir, export_id))


def edge_index(spark: SparkSession, base_dir: str, export_id: int = DEFAULT_EXPORT) -> DataFrame:
    return g.edge_index(edge_weights(spark, base_dir, export_id))


def edge_details(spark: SparkSession, base_dir: str, export_id: int = DEFAULT_EXPORT) -> DataFrame:
    return g.edge_details(_records(spark, base_dir, export_id))


def org_type_counts(spark: SparkSession, base_dir: str, export_id: int = DEFAULT_EXPORT) -> DataFrame:
    return g.org_type_counts(_records(spark, base_dir, export_id, _BIPARTITE_COLUMNS))


def partner_table(spark: SparkSession, base_dir: str, export_id: int = DEFAULT_EXPORT) -> DataFrame:
    r = _records(spark, base_dir, export_id, _BIPARTITE_COLUMNS)
    return g.partner_table(g.edge_weights(r), g.org_type_lookup(r))


def dominant_division(spark: SparkSession, base_dir: str, export_id: int = DEFAULT_EXPORT) -> DataFrame:
    return g.dominant_division(edge_weights(spark, base_dir, export_id))


def top_orgs(spark: SparkSession, base_dir: str, export_id: int = DEFAULT_EXPORT) -> DataFrame:
    return g.top_orgs(edge_weights(spark, base_dir, export_id))


def top_divisions(spark: SparkSession, base_dir: str, export_id: int = DEFAULT_EXPORT) -> DataFrame:
    return g.top_divisions(edge_weights(spark, base_dir, export_id))


def bipartite_nodes(spark: SparkSession, base_dir: str, export_id: int = DEFAULT_EXPORT) -> DataFrame:
    r = _records(spark, base_dir, export_id, _BIPARTITE_COLUMNS)
    return g.bipartite_nodes(g.edge_weights(r), g.org_type_lookup(r))


def bipartite_network(
    spark: SparkSession, base_dir: str, export_id: int = DEFAULT_EXPORT, out_dir: str | None = None
) -> DataFrame:
    """Build the division–organization graph and write all its tables.

    Edge weights are computed once and written; nodes, widths, details, top
    lists and type counts are derived from the written edges (or the
    records) and written beside them. Returns the node table.
    """
    out = out_dir or storage.work_dir(spark, "bipartite_network")
    r = _records(spark, base_dir, export_id)
    edges = storage.materialize(spark, g.edge_weights(r), f"{out}/edge_weights")
    types = storage.materialize(spark, g.org_type_lookup(r), f"{out}/org_types")
    outcomes = storage.write_all(
        spark,
        {
            f"{out}/edges": g.edge_width(edges),
            f"{out}/edge_details": g.edge_details(r),
            f"{out}/top_orgs": g.top_orgs(edges),
            f"{out}/top_divisions": g.top_divisions(edges),
            f"{out}/org_type_counts": g.org_type_counts(r),
            f"{out}/nodes": g.bipartite_nodes(edges, types),
        },
    )
    failed = [p for p, (status, _) in outcomes.items() if status != "ok"]
    if failed:
        raise RuntimeError(f"bipartite tables not written: {failed}")
    return spark.read.parquet(f"{out}/nodes")


# --------------------------------------------------------------- tripartite


def tripartite_facts_full(spark: SparkSession, base_dir: str, export_id: int = DEFAULT_EXPORT) -> DataFrame:
    r = _records(spark, base_dir, export_id, ["export_id", "line_no", "contact", "division", "fields"])
    return g.tripartite_facts(r, taxonomy_lookup(spark, base_dir))


def tripartite_facts(spark: SparkSession, base_dir: str, export_id: int = DEFAULT_EXPORT) -> DataFrame:
    return tripartite_facts_full(spark, base_dir, export_id).select(
        "export_id", "line_no", "contact", "division", "field", "category"
    )


def tripartite_edges_full(spark: SparkSession, base_dir: str, export_id: int = DEFAULT_EXPORT) -> DataFrame:
    return g.tripartite_edges(tripartite_facts_full(spark, base_dir, export_id))


def tripartite_edges(spark: SparkSession, base_dir: str, export_id: int = DEFAULT_EXPORT) -> DataFrame:
    return tripartite_edges_full(spark, base_dir, export_id).select("layer", "src", "dst")


def field_category(spark: SparkSession, base_dir: str, export_id: int = DEFAULT_EXPORT) -> DataFrame:
    return g.field_category(tripartite_facts_full(spark, base_dir, export_id))


def fields_by_category(spark: SparkSession, base_dir: str, export_id: int = DEFAULT_EXPORT) -> DataFrame:
    return g.fields_by_category(field_category(spark, base_dir, export_id))


def tripartite_nodes(spark: SparkSession, base_dir: str, export_id: int = DEFAULT_EXPORT) -> DataFrame:
    facts = tripartite_facts_full(spark, base_dir, export_id)
    return g.tripartite_nodes(facts, g.tripartite_edges(facts))


def tripartite_network(
    spark: SparkSession, base_dir: str, export_id: int = DEFAULT_EXPORT, out_dir: str | None = None
) -> DataFrame:
    """Build the field–staff–division graph, writing edges and adjacency.

    Returns the node table.
    """
    out = out_dir or storage.work_dir(spark, "tripartite_network")
    facts = tripartite_facts_full(spark, base_dir, export_id)
    edges = storage.materialize(spark, g.tripartite_edges(facts), f"{out}/edges")
    storage.write_parquet(g.adjacency(edges, None), f"{out}/adjacency")
    return storage.materialize(spark, g.tripartite_nodes(facts, edges), f"{out}/nodes")


def adjacency(spark: SparkSession, base_dir: str, export_id: int = DEFAULT_EXPORT) -> DataFrame:
    return g.adjacency(tripartite_edges(spark, base_dir, export_id), edge_weights(spark, base_dir, export_id))


def node_neighborhood(spark: SparkSession, base_dir: str, export_id: int = DEFAULT_EXPORT) -> DataFrame:
    return g.node_neighborhood(tripartite_edges(spark, base_dir, export_id))


def network_changes(spark: SparkSession, base_dir: str, old: int = DEFAULT_EXPORT - 1, new: int = DEFAULT_EXPORT) -> DataFrame:
    """New, removed and changed nodes and edges of both graphs between two exports."""
    lookup = taxonomy_lookup(spark, base_dir)

    def elements(export_id: int) -> DataFrame:
        r = _records(spark, base_dir, export_id)
        return g.graph_elements(g.tripartite_edges(g.tripartite_facts(r, lookup)), g.edge_weights(r))

    return g.network_changes(elements(old), elements(new))


def division_overlap(spark: SparkSession, base_dir: str, export_id: int = DEFAULT_EXPORT) -> DataFrame:
    """Divisions that work with the same partner organizations."""
    return partners.division_overlap(edge_weights(spark, base_dir, export_id))


def single_contact_partners(spark: SparkSession, base_dir: str, export_id: int = DEFAULT_EXPORT) -> DataFrame:
    """Organizations and fields that only one staff member looks after."""
    return partners.single_contacts(_records(spark, base_dir, export_id, ["line_no", "orgs", "fields", "contact"]))


def top_staff(spark: SparkSession, base_dir: str, export_id: int = DEFAULT_EXPORT) -> DataFrame:
    return g.top_staff(tripartite_edges(spark, base_dir, export_id))


def top_fields(spark: SparkSession, base_dir: str, export_id: int = DEFAULT_EXPORT) -> DataFrame:
    return g.top_fields(tripartite_edges(spark, base_dir, export_id))


def node_ordinals(spark: SparkSession, base_dir: str, export_id: int = DEFAULT_EXPORT) -> DataFrame:
    return g.node_ordinals(tripartite_nodes(spark, base_dir, export_id), bipartite_nodes(spark, base_dir, export_id))


def edge_ids(spark: SparkSession, base_dir: str, export_id: int = DEFAULT_EXPORT) -> DataFrame:
    return g.edge_ids(tripartite_edges_full(spark, base_dir, export_id), edge_weights(spark, base_dir, export_id))


# DuckDB SQL stating what some of the jobs above return, over the same tables.

_BI_FACTS = f"""(
SELECT r.rid, r.line_no, r.division, r.orgs[o.i + 1] AS org, o.i AS org_pos,
       CASE WHEN len(r.org_types) > 0 THEN r.org_types[t.j + 1] END AS org_type,
       CASE WHEN len(r.org_types) > 0 THEN t.j END AS type_pos
FROM (SELECT row_number() OVER () AS rid, * FROM {sql.records()}) r,
     range(len(r.orgs)) o(i),
     range(greatest(len(r.org_types), 1)) t(j)
WHERE r.division IS NOT NULL)"""

EDGE_WEIGHTS_SQL = f"""
SELECT division, org, count(*) AS weight, count(DISTINCT rid) AS n_records
FROM {_BI_FACTS} GROUP BY division, org"""

ORG_TYPE_COUNTS_SQL = f"""
SELECT org_type, count(*) AS n FROM {_BI_FACTS} WHERE org_type IS NOT NULL GROUP BY org_type"""

ORG_TYPE_LOOKUP_SQL = f"""
SELECT org, coalesce(arg_min(org_type, line_no * 1000000 + org_pos * 1000 + type_pos)
                     FILTER (WHERE org_type IS NOT NULL), 'Other') AS org_type
FROM {_BI_FACTS} GROUP BY org"""


def _top(key: str) -> str:
    return f"""
SELECT CAST(row_number() OVER (ORDER BY connections DESC, name) AS INTEGER) AS rank, name, connections
FROM (SELECT {key} AS name, sum(weight)::BIGINT AS connections FROM ({EDGE_WEIGHTS_SQL}) GROUP BY {key})
ORDER BY connections DESC, name LIMIT 5"""


TOP_ORGS_SQL = _top("org")

TOP_DIVISIONS_SQL = _top("division")

EDGE_WIDTH_SQL = f"""
WITH e AS ({EDGE_WEIGHTS_SQL}), m AS (SELECT greatest(max(weight) - 1, 1) AS d FROM e)
SELECT division, org, weight, (100 + floor((1400 * (weight - 1) + d) / (2 * d))) / 100.0 AS width
FROM e, m"""

_TRI_FACTS = f"""(
SELECT contact, division, unnest(fields) AS field
FROM {sql.records()} WHERE contact IS NOT NULL AND division IS NOT NULL)"""

TRIPARTITE_EDGES_SQL = f"""
SELECT DISTINCT 'field_staff' AS layer, field AS src, contact AS dst FROM {_TRI_FACTS}
UNION ALL
SELECT DISTINCT 'staff_division' AS layer, contact AS src, division AS dst FROM {_TRI_FACTS}"""

TOP_STAFF_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY connections DESC, name) AS INTEGER) AS rank, name, connections
FROM (SELECT CASE WHEN layer = 'field_staff' THEN dst ELSE src END AS name, count(*) AS connections
      FROM ({TRIPARTITE_EDGES_SQL}) GROUP BY 1)
ORDER BY connections DESC, name LIMIT 5"""

TOP_FIELDS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY connections DESC, name) AS INTEGER) AS rank, name, connections
FROM (SELECT src AS name, count(*) AS connections
      FROM ({TRIPARTITE_EDGES_SQL}) WHERE layer = 'field_staff' GROUP BY 1)
ORDER BY connections DESC, name LIMIT 5"""

EDGE_INDEX_SQL = f"""
WITH e AS ({EDGE_WEIGHTS_SQL})
SELECT 'division' AS a_type, division AS a, 'organization' AS b_type, org AS b, weight FROM e
UNION ALL
SELECT 'organization', org, 'division', division, weight FROM e"""

PARTNER_TABLE_SQL = f"""
SELECT i.a_type AS node_type, i.a AS name, i.b_type AS partner_type, i.b AS partner,
       CASE WHEN i.b_type = 'organization' THEN t.org_type END AS partner_org_type, i.weight
FROM ({EDGE_INDEX_SQL}) i LEFT JOIN ({ORG_TYPE_LOOKUP_SQL}) t ON i.b = t.org"""

_DEGREES = f"""(
SELECT 'division' AS node_type, division AS name, sum(weight)::BIGINT AS degree FROM ({EDGE_WEIGHTS_SQL}) GROUP BY division
UNION ALL
SELECT 'organization', org, sum(weight)::BIGINT FROM ({EDGE_WEIGHTS_SQL}) GROUP BY org)"""

DOMINANT_DIVISION_SQL = f"""
SELECT n.node_type, n.name, n.degree,
       CASE WHEN n.node_type = 'organization' THEN
         (SELECT division FROM ({EDGE_WEIGHTS_SQL}) e WHERE e.org = n.name ORDER BY weight DESC, division LIMIT 1)
       END AS dominant_division
FROM {_DEGREES} n"""

BIPARTITE_NODES_SQL = f"""
WITH n AS {_DEGREES}, m AS (SELECT max(degree) AS top FROM n)
SELECT n.node_type, n.name, CASE WHEN n.node_type = 'organization' THEN t.org_type END AS org_type, n.degree,
       CAST(CASE WHEN m.top <= 1 THEN 8 ELSE 8 + floor(20 * (n.degree - 1) / (m.top - 1)) END AS INTEGER) AS size
FROM n CROSS JOIN m LEFT JOIN ({ORG_TYPE_LOOKUP_SQL}) t ON n.node_type = 'organization' AND n.name = t.org"""

_TRI_FACTS_POS = f"""(
SELECT r.line_no, r.contact, r.division, r.fields[p.i + 1] AS field, p.i AS pos, r.fields[1] AS first_field
FROM {sql.records()} r, range(len(r.fields)) p(i)
WHERE r.contact IS NOT NULL AND r.division IS NOT NULL)"""

FIELD_CATEGORY_SQL = f"""
WITH f AS {_TRI_FACTS_POS}, l AS {sql.lookup()}
SELECT f.field, coalesce(any_value(l.category), 'Uncategorized') AS category,
       arg_min(coalesce(lf.category, 'Uncategorized'), f.line_no) AS first_seen_category
FROM f LEFT JOIN l ON f.field = l.field LEFT JOIN l lf ON f.first_field = lf.field
GROUP BY f.field"""

FIELDS_BY_CATEGORY_SQL = f"""
SELECT category, list_sort(list(field)) AS fields
FROM ({FIELD_CATEGORY_SQL}) GROUP BY category"""

TRIPARTITE_NODES_SQL = f"""
WITH e AS ({TRIPARTITE_EDGES_SQL}),
     ends AS (
       SELECT CASE WHEN layer = 'field_staff' THEN 'field' ELSE 'staff' END AS node_type, src AS name FROM e
       UNION ALL
       SELECT CASE WHEN layer = 'field_staff' THEN 'staff' ELSE 'division' END, dst FROM e)
SELECT ends.node_type, ends.name, CASE WHEN ends.node_type = 'field' THEN c.category END AS category,
       count(*) AS degree
FROM ends LEFT JOIN ({FIELD_CATEGORY_SQL}) c ON ends.node_type = 'field' AND ends.name = c.field
GROUP BY ALL"""

EDGE_DETAILS_SQL = f"""
SELECT division, org,
       row_number() OVER (PARTITION BY division, org ORDER BY line_no, org_pos, type_pos) - 1 AS seq,
       line_no, contact, programs, status, fields
FROM (
  SELECT f.*, coalesce(r.contact, '') AS contact,
         array_to_string(r.programs, ', ') AS programs,
         array_to_string(r.statuses, ', ') AS status,
         array_to_string(r.fields, ', ') AS fields
  FROM {_BI_FACTS} f JOIN (SELECT row_number() OVER () AS rid, * FROM {sql.records()}) r USING (rid)
  WHERE f.division <> '' AND f.org <> '')"""

NODE_ORDINALS_SQL = f"""
WITH t AS ({TRIPARTITE_NODES_SQL}), b AS ({BIPARTITE_NODES_SQL}),
     cats AS (SELECT category, row_number() OVER (ORDER BY category) - 1 AS g
              FROM (SELECT DISTINCT category FROM t WHERE node_type = 'field'))
SELECT 'tripartite' AS graph, t.node_type, t.name,
       row_number() OVER (PARTITION BY t.node_type ORDER BY coalesce(t.category, ''), t.name) - 1 AS ordinal,
       CAST(cats.g AS INTEGER) AS group_ordinal
FROM t LEFT JOIN cats ON t.node_type = 'field' AND t.category = cats.category
UNION ALL
SELECT 'bipartite', node_type, name, row_number() OVER (PARTITION BY node_type ORDER BY name) - 1, NULL
FROM b"""

EDGE_IDS_SQL = f"""
WITH f AS {_TRI_FACTS_POS},
     e AS (
       SELECT 'field_staff' AS layer, field AS src, contact AS dst, 0 AS lr, min(line_no * 100000 + pos) AS first_at
       FROM f GROUP BY field, contact
       UNION ALL
       SELECT 'staff_division', contact, division, 1, min(line_no * 100000 + pos) FROM f GROUP BY contact, division)
SELECT 'tripartite' AS graph, layer, src, dst,
       'e' || CAST(row_number() OVER (ORDER BY lr, first_at, src, dst) - 1 AS VARCHAR) AS edge_id
FROM e
UNION ALL
SELECT 'bipartite', 'division_org', division, org,
       'e' || CAST(row_number() OVER (ORDER BY division, org) - 1 AS VARCHAR)
FROM ({EDGE_WEIGHTS_SQL})"""

BIPARTITE_FACTS_SQL = f"""
SELECT r.export_id, r.line_no, r.division, r.orgs[o.i + 1] AS org,
       CASE WHEN len(r.org_types) > 0 THEN r.org_types[t.j + 1] END AS org_type,
       CAST(o.i AS INTEGER) AS org_pos,
       CAST(CASE WHEN len(r.org_types) > 0 THEN t.j END AS INTEGER) AS type_pos
FROM {sql.records()} r, range(len(r.orgs)) o(i), range(greatest(len(r.org_types), 1)) t(j)
WHERE r.division IS NOT NULL"""

TRIPARTITE_FACTS_SQL = f"""
SELECT r.export_id, r.line_no, r.contact, r.division, r.fields[p.i + 1] AS field,
       coalesce(l.category, 'Uncategorized') AS category
FROM {sql.records()} r JOIN range(len(r.fields)) p(i) ON true
     LEFT JOIN {sql.lookup()} l ON l.field = r.fields[p.i + 1]
WHERE r.contact IS NOT NULL AND r.division IS NOT NULL"""


def node_degree(spark: SparkSession, base_dir: str, export_id: int = DEFAULT_EXPORT) -> DataFrame:
    """Each bipartite node's degree: the summed weight of its edges."""
    return g.node_degrees(edge_weights(spark, base_dir, export_id))

NODE_DEGREE_SQL = f"SELECT node_type, name, degree FROM {_DEGREES}"
