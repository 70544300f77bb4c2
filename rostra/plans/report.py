"""Build every report dataset of the latest upload in one run.

The latest upload's export is cleaned and enriched once and written as a
table; every dataset is then planned from that table (and from the small
taxonomy), written as its own Parquet table and counted. A dataset that
fails is recorded as ``failed`` and the run goes on; without a taxonomy the
coverage and tripartite datasets are ``skipped``, and the adjacency lists hold
the bipartite graph alone.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rostra.operators import coverage as cov
from rostra.operators import diff as d
from rostra.operators import graph as g
from rostra.operators import ingest
from rostra.operators import taxonomy as tax
from rostra.sources import storage, tables

log = logging.getLogger(__name__)

MANIFEST_SCHEMA = "dataset string, status string, n_rows bigint"

COVERAGE_DATASETS = ["coverage", "coverage_tree", "category_totals", "coverage_summary"]
TRIPARTITE_DATASETS = ["tripartite_nodes", "tripartite_edges"]


def latest_export_id(uploads: DataFrame) -> int | None:
    """The export of the upload that landed last."""
    row = uploads.select(
        "export_id", F.row_number().over(Window.orderBy(F.desc("landed_at"), F.desc("upload_id"))).alias("r")
    ).where("r = 1").first()
    return None if row is None else int(row["export_id"])


def _datasets(
    records: DataFrame, taxonomy_rows: DataFrame | None, folder: str
) -> dict[str, Callable[[], DataFrame] | None]:
    def shared(name: str, df: DataFrame) -> DataFrame:
        """``df`` written once for all datasets that need it, or as it is if that fails."""
        try:
            return storage.materialize(df.sparkSession, df, f"{folder}/{name}")
        except Exception:
            log.exception("could not write %s; its datasets will try by themselves", name)
            return df

    bi = records.select("export_id", "line_no", "division", "orgs", "org_types")
    edges = shared("edges", g.edge_weights(bi))
    plans: dict[str, Callable[[], DataFrame] | None] = {
        "bipartite_nodes": lambda: g.bipartite_nodes(edges, g.org_type_lookup(bi)),
        "bipartite_edges": lambda: g.edge_width(edges),
        "edge_details": lambda: g.edge_details(records),
        "top_orgs": lambda: g.top_orgs(edges),
        "top_divisions": lambda: g.top_divisions(edges),
        "org_type_counts": lambda: g.org_type_counts(bi),
        "adjacency": lambda: g.adjacency(None, edges),
    }
    if taxonomy_rows is None:
        plans.update({name: None for name in COVERAGE_DATASETS + TRIPARTITE_DATASETS})
        return plans
    catalog = tax.catalog(taxonomy_rows)
    lookup = tax.lookup(taxonomy_rows)
    coverage = shared("coverage", cov.coverage(records, catalog))
    facts = g.tripartite_facts(records, lookup)
    tri_edges = shared("tripartite_edges", g.tripartite_edges(facts))
    plans.update(
        {
            "coverage": lambda: coverage,
            "coverage_tree": lambda: cov.coverage_tree(coverage),
            "category_totals": lambda: cov.category_totals(coverage),
            "coverage_summary": lambda: cov.coverage_summary(coverage),
            "tripartite_nodes": lambda: g.tripartite_nodes(facts, tri_edges),
            "tripartite_edges": lambda: tri_edges.select("layer", "src", "dst"),
            "adjacency": lambda: g.adjacency(tri_edges, edges),
        }
    )
    return plans


def publish(
    spark: SparkSession,
    export_rows: DataFrame,
    uploads: DataFrame,
    taxonomy_rows: DataFrame | None,
    out_dir: str,
) -> DataFrame:
    """Write every dataset of the latest upload's export; return the manifest."""
    export_id = latest_export_id(uploads)
    raw = export_rows.where(F.col("export_id") == F.lit(export_id)) if export_id is not None else export_rows.limit(0)
    records = ingest.clean_records(raw)
    if taxonomy_rows is not None:
        records = tax.enrich(records, tax.lookup(taxonomy_rows))
    records = storage.materialize(spark, records, f"{out_dir}/records")
    planned: dict[str, DataFrame | None] = {}
    manifest = []
    for name, plan in _datasets(records, taxonomy_rows, f"{out_dir}/shared").items():
        try:
            planned[f"{out_dir}/datasets/{name}"] = None if plan is None else plan()
        except Exception:
            manifest.append((name, "failed", None))
    outcomes = storage.write_all(spark, planned)
    for path, (status, n_rows) in outcomes.items():
        manifest.append((path.rsplit("/", 1)[1], status, n_rows))
    return spark.createDataFrame(manifest, MANIFEST_SCHEMA)


def report_publish(
    spark: SparkSession, base_dir: str, out_dir: str | None = None, taxonomy_dir: str | None = None
) -> DataFrame:
    """Publish the report datasets of the latest upload found in ``base_dir``.

    The taxonomy is read from ``taxonomy_dir`` (default ``base_dir``); when it
    holds no taxonomy table the taxonomy datasets are skipped.
    """
    out = out_dir or storage.work_dir(spark, "report_publish")
    tax_dir = taxonomy_dir or base_dir
    taxonomy = storage.if_exists(lambda: tables.taxonomy_rows(spark, tax_dir))
    return publish(
        spark, tables.export_rows(spark, base_dir), tables.uploads(spark, base_dir), taxonomy, out
    )


def gated_publish(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the upload cycle: diff every upload, then publish what no collision blocks.

    All diffs are written first, blocked uploads included. A published upload
    replaces the live report, so the report of the last one is what stays: its
    datasets are written under its upload ID, once. Returns per upload whether it
    was published and which report is live after it; a blocked upload is a row
    with ``published`` false, a failure is an error.
    """
    out = out_dir or storage.work_dir(spark, "gated_publish")
    raw, ups = tables.export_rows(spark, base_dir), tables.uploads(spark, base_dir)
    pairs = d.upload_pairs(ups)
    based = pairs.where(F.col("old_export").isNotNull())
    diff = d.diff_pairs(raw, based).withColumnRenamed("pair_id", "upload_id")
    run = based.select(F.col("pair_id").alias("upload_id"))
    diff = storage.replace_partitions(
        diff.select("upload_id", "id", "change_type", "changes", "is_collision"), f"{out}/diffs", "upload_id", run, "change_type"
    )
    collisions = diff.groupBy("upload_id").agg(F.count_if("is_collision").alias("n"))
    so_far = Window.orderBy("landed_at", "upload_id").rowsBetween(Window.unboundedPreceding, 0)  # the upload log

    def live(column: str) -> Column:
        return F.last(F.when(F.col("published"), F.col(column)), ignorenulls=True).over(so_far)

    decided = (
        ups.select("upload_id", "export_id", "landed_at")
        .join(collisions, "upload_id", "left")
        .withColumn("n_collisions", F.coalesce("n", F.lit(0)))
        .withColumn("published", F.col("n_collisions") == 0)
        .withColumn("live_upload_id", live("upload_id"))
        .withColumn("live_export_id", live("export_id"))
    )
    decided = spark.createDataFrame(decided.collect(), decided.schema)  # one row per upload
    current = decided.orderBy(F.desc("landed_at"), F.desc("upload_id")).first()
    taxonomy = tables.taxonomy_rows(spark, base_dir)
    if current and current.live_upload_id is not None:
        report = f"{out}/reports/upload-{current.live_upload_id}"
        if storage.if_exists(lambda: spark.read.parquet(f"{report}/manifest")) is None:
            # A fresh folder per attempt; the manifest names it once all datasets are there.
            attempt = f"{report}/{uuid.uuid4().hex}"
            manifest = publish(spark, raw, ups.where(F.col("upload_id") == current.live_upload_id), taxonomy, attempt)
            if manifest.where("status = 'failed'").isEmpty():  # else the next run tries again
                storage.write_parquet(manifest.withColumn("folder", F.lit(attempt)), f"{report}/manifest")
    reported = decided.select(F.col("live_export_id").alias("export_id")).distinct()
    lines = raw.join(reported, "export_id", "left_semi")
    mentions = (
        cov.coverage_by_export(ingest.clean_records(lines), tax.catalog(taxonomy))
        .groupBy(F.col("export_id").alias("live_export_id"))
        .agg(F.sum("n_mentions").alias("live_mentions"))
    )
    return decided.join(mentions, "live_export_id", "left").select(
        "upload_id", "export_id", "n_collisions", "published", "live_upload_id", "live_export_id", "live_mentions"
    )
