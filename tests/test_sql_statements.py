"""Every job with a DuckDB statement of its result matches it."""

from __future__ import annotations

import pytest

from helpers import duck_rows, duck_with_tables, rows_of
from rostra.plans import coverage, diffs, graphs, hierarchy, history, records

CASES = {
    "taxonomy_lookup": (coverage.taxonomy_lookup, coverage.TAXONOMY_LOOKUP_SQL),
    "taxonomy_catalog": (coverage.taxonomy_catalog, coverage.TAXONOMY_CATALOG_SQL),
    "field_counts": (coverage.field_counts, coverage.FIELD_COUNTS_SQL),
    "coverage_treemap": (coverage.coverage_treemap, coverage.COVERAGE_TREEMAP_SQL),
    "category_totals": (coverage.category_totals, coverage.CATEGORY_TOTALS_SQL),
    "coverage_summary": (coverage.coverage_summary, coverage.COVERAGE_SUMMARY_SQL),
    "coverage_by_export": (coverage.coverage_by_export, coverage.COVERAGE_BY_EXPORT_SQL),
    "edge_weights": (graphs.edge_weights, graphs.EDGE_WEIGHTS_SQL),
    "org_type_counts": (graphs.org_type_counts, graphs.ORG_TYPE_COUNTS_SQL),
    "org_type_lookup": (graphs.org_type_lookup, graphs.ORG_TYPE_LOOKUP_SQL),
    "top_orgs": (graphs.top_orgs, graphs.TOP_ORGS_SQL),
    "top_divisions": (graphs.top_divisions, graphs.TOP_DIVISIONS_SQL),
    "edge_width": (graphs.edge_width, graphs.EDGE_WIDTH_SQL),
    "tripartite_edges": (graphs.tripartite_edges, graphs.TRIPARTITE_EDGES_SQL),
    "edge_index": (graphs.edge_index, graphs.EDGE_INDEX_SQL),
    "partner_table": (graphs.partner_table, graphs.PARTNER_TABLE_SQL),
    "dominant_division": (graphs.dominant_division, graphs.DOMINANT_DIVISION_SQL),
    "node_degree": (graphs.node_degree, graphs.NODE_DEGREE_SQL),
    "bipartite_nodes": (graphs.bipartite_nodes, graphs.BIPARTITE_NODES_SQL),
    "field_category": (graphs.field_category, graphs.FIELD_CATEGORY_SQL),
    "fields_by_category": (graphs.fields_by_category, graphs.FIELDS_BY_CATEGORY_SQL),
    "tripartite_nodes": (graphs.tripartite_nodes, graphs.TRIPARTITE_NODES_SQL),
    "edge_details": (graphs.edge_details, graphs.EDGE_DETAILS_SQL),
    "node_ordinals": (graphs.node_ordinals, graphs.NODE_ORDINALS_SQL),
    "edge_ids": (graphs.edge_ids, graphs.EDGE_IDS_SQL),
    "gap_weights": (coverage.gap_weights, coverage.GAP_WEIGHTS_SQL),
    "coverage_intensity": (coverage.coverage_intensity, coverage.COVERAGE_INTENSITY_SQL),
    "coverage_rank": (coverage.coverage_rank, coverage.COVERAGE_RANK_SQL),
    "count_labels": (coverage.count_labels, coverage.COUNT_LABELS_SQL),
    "top_staff": (graphs.top_staff, graphs.TOP_STAFF_SQL),
    "top_fields": (graphs.top_fields, graphs.TOP_FIELDS_SQL),
    "shared_ids": (diffs.shared_ids, diffs.SHARED_IDS_SQL),
    "diff_summary": (diffs.diff_summary, diffs.DIFF_SUMMARY_SQL),
    "publish_gate": (lambda spark, d: diffs.publish_gate(spark, d), diffs.PUBLISH_GATE_SQL),
    "new_ids": (diffs.new_ids, diffs.NEW_IDS_SQL),
    "removed_ids": (diffs.removed_ids, diffs.REMOVED_IDS_SQL),
    "field_change_frequency": (history.field_change_frequency, history.FIELD_CHANGE_FREQUENCY_SQL),
    "changes_by_division": (history.changes_by_division, history.CHANGES_BY_DIVISION_SQL),
    "record_lifecycle": (history.record_lifecycle, history.RECORD_LIFECYCLE_SQL),
    "preview": (records.preview, records.PREVIEW_SQL),
    "export_validation": (lambda spark, d: records.export_validation(spark, d, None), records.EXPORT_VALIDATION_SQL),
    "validation_counts": (records.validation_counts, records.VALIDATION_COUNTS_SQL),
    "short_name": (records.short_names, records.SHORT_NAME_SQL),
    "staff_search": (records.staff_search, records.STAFF_SEARCH_SQL),
    "explode_column": (records.explode_column, records.EXPLODE_COLUMN_SQL),
    "explode_dimensions": (records.explode_dimensions, records.EXPLODE_DIMENSIONS_SQL),
    "join_list": (records.join_list_view, records.JOIN_LIST_SQL),
    "canonical_value": (records.canonical_value, records.CANONICAL_VALUE_SQL),
    "uncategorized_records": (coverage.uncategorized_records, coverage.UNCATEGORIZED_RECORDS_SQL),
    "hierarchy_rollup": (hierarchy.hierarchy_rollup, hierarchy.HIERARCHY_ROLLUP_SQL),
    "taxonomy_enrich": (coverage.taxonomy_enrich, coverage.TAXONOMY_ENRICH_SQL),
    "bipartite_facts": (graphs.bipartite_facts, graphs.BIPARTITE_FACTS_SQL),
    "tripartite_facts": (graphs.tripartite_facts, graphs.TRIPARTITE_FACTS_SQL),
    "hierarchy_attribute": (hierarchy.hierarchy_attribute, hierarchy.HIERARCHY_ATTRIBUTE_SQL),
    "run_stamp": (history.run_stamp, history.RUN_STAMP_SQL),
    "hierarchy_treemap": (hierarchy.hierarchy_treemap, hierarchy.HIERARCHY_TREEMAP_SQL),
    "contract_amount_rollup": (hierarchy.contract_amount_rollup, hierarchy.CONTRACT_AMOUNT_ROLLUP_SQL),
}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables_dir(request, data_root):
    return str(data_root / request.param)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, tables_dir, name):
    job, sql = CASES[name]
    got = rows_of(job(spark, tables_dir))
    want = duck_rows(duck_with_tables(tables_dir), sql)
    assert len(got) == len(want)
    assert got == want
