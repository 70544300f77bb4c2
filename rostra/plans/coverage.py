"""Jobs for the taxonomy and its coverage by one export's records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rostra.operators import coverage as cov
from rostra.operators import taxonomy as tax
from rostra.plans import duckdb_sql as sql
from rostra.plans.records import DEFAULT_EXPORT, export_records
from rostra.sources import storage, tables


def taxonomy_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Field-to-category lookup; a field listed twice takes its later line."""
    return tax.lookup(tables.taxonomy_rows(spark, base_dir)).select("field", "category")


def taxonomy_catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    """The cleaned, ordered taxonomy catalog with duplicates kept."""
    return tax.catalog(tables.taxonomy_rows(spark, base_dir))


def taxonomy_enrich(
    spark: SparkSession, base_dir: str, export_id: int = DEFAULT_EXPORT
) -> DataFrame:
    """One export's records with the distinct categories of their fields."""
    records = export_records(spark, base_dir, export_id).select("export_id", "line_no", "id", "fields")
    out = tax.enrich(records, taxonomy_lookup(spark, base_dir))
    return out.select("export_id", "line_no", "id", "fields", "categories", "n_uncategorized")


def taxonomy_additions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Categories that science fields missing from the taxonomy are listed with."""
    records = export_records(spark, base_dir, None).select("id", "fields")
    return tax.additions(records, taxonomy_lookup(spark, base_dir), storage.work_dir(spark, "taxonomy_additions"))


def uncategorized_records(spark: SparkSession, base_dir: str, export_id: int = DEFAULT_EXPORT) -> DataFrame:
    """Records listing a field the taxonomy does not know."""
    records = export_records(spark, base_dir, export_id)
    return tax.uncategorized(records, taxonomy_lookup(spark, base_dir))


def field_counts(spark: SparkSession, base_dir: str, export_id: int = DEFAULT_EXPORT) -> DataFrame:
    """Mentions of each field item in one export, known or not."""
    return cov.field_counts(export_records(spark, base_dir, export_id))


def coverage_treemap(spark: SparkSession, base_dir: str, export_id: int = DEFAULT_EXPORT) -> DataFrame:
    """Mentions per catalog line of one export; zero marks a gap."""
    records = export_records(spark, base_dir, export_id)
    return cov.coverage(records, taxonomy_catalog(spark, base_dir))


def coverage_tree(spark: SparkSession, base_dir: str, export_id: int = DEFAULT_EXPORT) -> DataFrame:
    return cov.coverage_tree(coverage_treemap(spark, base_dir, export_id))


def category_totals(spark: SparkSession, base_dir: str, export_id: int = DEFAULT_EXPORT) -> DataFrame:
    return cov.category_totals(coverage_treemap(spark, base_dir, export_id))


def coverage_summary(spark: SparkSession, base_dir: str, export_id: int = DEFAULT_EXPORT) -> DataFrame:
    return cov.coverage_summary(coverage_treemap(spark, base_dir, export_id))


def gap_weights(spark: SparkSession, base_dir: str, export_id: int = DEFAULT_EXPORT) -> DataFrame:
    return cov.gap_weights(coverage_treemap(spark, base_dir, export_id)).drop("n_mentions")


def coverage_intensity(spark: SparkSession, base_dir: str, export_id: int = DEFAULT_EXPORT) -> DataFrame:
    return cov.coverage_intensity(coverage_treemap(spark, base_dir, export_id))


def coverage_rank(spark: SparkSession, base_dir: str, export_id: int = DEFAULT_EXPORT) -> DataFrame:
    return cov.coverage_rank(coverage_treemap(spark, base_dir, export_id))


def count_labels(spark: SparkSession, base_dir: str, export_id: int = DEFAULT_EXPORT) -> DataFrame:
    return cov.count_labels(coverage_treemap(spark, base_dir, export_id))


def coverage_by_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """Coverage of every export, to follow gaps opening and closing."""
    records = export_records(spark, base_dir, None).select("export_id", "fields")
    return cov.coverage_by_export(records, taxonomy_catalog(spark, base_dir))


# DuckDB SQL stating what the jobs above return, over the same tables.

TAXONOMY_LOOKUP_SQL = f"SELECT field, category FROM {sql.lookup()}"

TAXONOMY_CATALOG_SQL = f"SELECT line_no, category, field FROM {sql.catalog()}"

FIELD_COUNTS_SQL = f"""
SELECT field, count(*) AS n
FROM (SELECT unnest(fields) AS field FROM {sql.records()})
GROUP BY field"""

COVERAGE_TREEMAP_SQL = f"""
WITH c AS {sql.catalog()},
     n AS (SELECT field, count(*) AS n FROM (SELECT unnest(fields) AS field FROM {sql.records()}) GROUP BY field)
SELECT c.line_no, c.category, c.field, coalesce(n.n, 0)::BIGINT AS n_mentions, coalesce(n.n, 0) = 0 AS is_gap
FROM c LEFT JOIN n USING (field)"""

CATEGORY_TOTALS_SQL = f"""
SELECT category, sum(n_mentions)::BIGINT AS total, count(*) AS n_entries,
       count(*) FILTER (WHERE n_mentions = 0) AS n_gaps
FROM ({COVERAGE_TREEMAP_SQL})
GROUP BY category"""

COVERAGE_SUMMARY_SQL = f"""
SELECT coalesce(sum(n_mentions), 0)::BIGINT AS n_mentions, count(DISTINCT category) AS n_categories,
       count(*) AS n_entries, count(*) FILTER (WHERE n_mentions > 0) AS n_covered,
       count(*) FILTER (WHERE n_mentions = 0) AS n_gaps, max(n_mentions) AS max_count
FROM ({COVERAGE_TREEMAP_SQL})"""

COVERAGE_BY_EXPORT_SQL = f"""
WITH c AS {sql.catalog()},
     e AS (SELECT DISTINCT export_id FROM export_rows),
     n AS (SELECT export_id, field, count(*) AS n
           FROM (SELECT export_id, unnest(fields) AS field FROM {sql.records("true")})
           GROUP BY export_id, field)
SELECT e.export_id, c.line_no, c.category, c.field, coalesce(n.n, 0)::BIGINT AS n_mentions,
       coalesce(n.n, 0) = 0 AS is_gap
FROM e CROSS JOIN c LEFT JOIN n ON n.export_id = e.export_id AND n.field = c.field"""

GAP_WEIGHTS_SQL = f"""
WITH c AS ({COVERAGE_TREEMAP_SQL}),
     m AS (SELECT coalesce(avg(n_mentions) FILTER (WHERE n_mentions > 0), 0) AS m FROM c),
     mc AS (SELECT category, coalesce(avg(n_mentions) FILTER (WHERE n_mentions > 0), 0) AS m FROM c GROUP BY category),
     w AS (
       SELECT c.line_no, c.category, c.field,
              CASE WHEN n_mentions > 0 THEN n_mentions::DOUBLE ELSE greatest(1.0, 0.18 * m.m) END AS weight,
              CASE WHEN n_mentions > 0 THEN n_mentions::DOUBLE ELSE greatest(1.0, 0.18 * mc.m) END AS weight_in_category
       FROM c CROSS JOIN m JOIN mc USING (category))
SELECT line_no, category, field, weight, weight_in_category,
       sum(weight) OVER (PARTITION BY category) AS category_weight
FROM w"""

COVERAGE_INTENSITY_SQL = f"""
WITH c AS ({COVERAGE_TREEMAP_SQL}),
     t AS (SELECT *, sum(n_mentions) OVER (PARTITION BY category) AS total FROM c)
SELECT line_no, category,
       CASE WHEN n_mentions > 0 THEN n_mentions / greatest(1, max(n_mentions) OVER ()) END AS field_intensity,
       0.55 + 0.45 * total / greatest(1, max(total) OVER ()) AS category_intensity
FROM t"""

COVERAGE_RANK_SQL = f"""
WITH w AS ({GAP_WEIGHTS_SQL}),
     cats AS (SELECT category, any_value(category_weight) AS cw, min(line_no) AS first_line FROM w GROUP BY category),
     cr AS (SELECT category, row_number() OVER (ORDER BY cw DESC, first_line) AS category_rank FROM cats)
SELECT w.line_no, w.category, CAST(cr.category_rank AS INTEGER) AS category_rank,
       CAST(row_number() OVER (PARTITION BY w.category ORDER BY w.weight DESC, w.line_no) AS INTEGER) AS field_rank
FROM w JOIN cr USING (category)"""

COUNT_LABELS_SQL = f"""
WITH t AS ({CATEGORY_TOTALS_SQL}), s AS ({COVERAGE_SUMMARY_SQL})
SELECT category,
       total || ' partnership' || CASE WHEN total <> 1 THEN 's' ELSE '' END
       || CASE WHEN n_gaps > 0 THEN ' · ' || n_gaps || ' gap' || CASE WHEN n_gaps <> 1 THEN 's' ELSE '' END ELSE '' END
       AS label
FROM t
UNION ALL
SELECT NULL, n_covered || '/' || n_entries FROM s"""

_ITEMS = f"""(
SELECT r.rid, r.export_id, r.line_no, r.id, p.i AS pos, r.fields[p.i + 1] AS field, l.category
FROM (SELECT row_number() OVER () AS rid, * FROM {sql.records()}) r
     JOIN range(len(r.fields)) p(i) ON true
     LEFT JOIN {sql.lookup()} l ON l.field = r.fields[p.i + 1])"""

UNCATEGORIZED_RECORDS_SQL = f"""
SELECT export_id, line_no, id, list(field ORDER BY pos) AS unknown_fields
FROM {_ITEMS} WHERE category IS NULL
GROUP BY rid, export_id, line_no, id"""

TAXONOMY_ENRICH_SQL = f"""
WITH firsts AS (
  SELECT rid, coalesce(category, 'Uncategorized') AS c, min(pos) AS first_pos
  FROM {_ITEMS} GROUP BY rid, coalesce(category, 'Uncategorized')),
     per AS (
  SELECT rid, list(c ORDER BY first_pos) AS categories FROM firsts GROUP BY rid),
     unknown AS (
  SELECT rid, count(*) FILTER (WHERE category IS NULL) AS n_uncategorized FROM {_ITEMS} GROUP BY rid),
     r AS (SELECT row_number() OVER () AS rid, * FROM {sql.records()})
SELECT r.export_id, r.line_no, r.id, r.fields, per.categories, coalesce(unknown.n_uncategorized, 0) AS n_uncategorized
FROM r LEFT JOIN per USING (rid) LEFT JOIN unknown USING (rid)"""
