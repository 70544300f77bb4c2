"""Jobs over the whole export history and the upload log.

Jobs over successive exports read each record's lines in order (see
:mod:`rostra.operators.timeline`), so the history costs one shuffle of the record
table however many exports it holds. Uploads may bring exports in any order and
more than once; their diffs are made pair by pair.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rostra.functions.stamps import day_stamp, long_stamp, short_revision
from rostra.operators import changelog
from rostra.operators import diff as d
from rostra.operators import ingest, timeline
from rostra.plans import duckdb_sql as sql
from rostra.sources import storage, tables


def _history_pairs(raw: DataFrame, new_exports: list[int] | None = None) -> DataFrame:
    pairs = d.consecutive_pairs(raw)
    return pairs if new_exports is None else pairs.where(F.col("new_export").isin(list(new_exports)))


def _history_diff(raw: DataFrame, new_exports: list[int] | None = None) -> DataFrame:
    return timeline.changes(raw, new_exports).withColumnRenamed("pair_id", "export_id")


def history_changelog(
    spark: SparkSession,
    base_dir: str,
    out_dir: str | None = None,
    exports: list[int] | None = None,
) -> DataFrame:
    """Every export diffed against the one before it, written by export.

    The changelog table is partitioned by ``export_id`` and written with
    dynamic partition overwrite, so re-running some ``exports`` replaces
    just their rows.
    """
    out = out_dir or storage.work_dir(spark, "history_changelog")
    raw = tables.export_rows(spark, base_dir)
    diff = _history_diff(raw, exports).select("export_id", "id", "change_type", "changes")
    run = _history_pairs(raw, exports).select(F.col("new_export").alias("export_id"))
    return storage.replace_partitions(diff, f"{out}/changelog", "export_id", run, "change_type")


def record_lifecycle(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per ID: first and last export, presence count and change counts."""
    raw = tables.export_rows(spark, base_dir)
    records = ingest.clean_records(raw.select("export_id", "line_no", "id"))
    last_export = raw.agg(F.max("export_id")).scalar()
    seen = (
        records.where(F.col("id").isNotNull())
        .groupBy("id")
        .agg(
            F.min("export_id").alias("first_export"),
            F.max("export_id").alias("last_export"),
            F.count_distinct("export_id").alias("n_exports"),
        )
    )
    changes = _history_diff(raw).groupBy("id").agg(
        F.count_if(F.col("change_type") == "new").alias("n_new"),
        F.count_if(F.col("change_type") == "changed").alias("n_changed"),
        F.count_if(F.col("change_type") == "removed").alias("n_removed"),
        F.count_if(F.col("is_collision")).alias("n_collisions"),
    )
    zero = F.lit(0).cast("bigint")
    return seen.join(changes, "id", "left").select(
        "id",
        "first_export",
        "last_export",
        "n_exports",
        *[F.coalesce(c, zero).alias(c) for c in ["n_new", "n_changed", "n_removed", "n_collisions"]],
        (F.col("last_export") == last_export).alias("present_at_end"),
    )


def field_change_frequency(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many IDs changed each tracked field at each export."""
    diff = _history_diff(tables.export_rows(spark, base_dir))
    return (
        diff.select("export_id", F.explode("changes.field").alias("field"))
        .groupBy("export_id", "field")
        .agg(F.count(F.lit(1)).alias("n_changes"))
    )


def changes_by_division(spark: SparkSession, base_dir: str) -> DataFrame:
    """New, removed and changed records per export and division.

    A removed record counts under its division in the export before.
    """
    diff = _history_diff(tables.export_rows(spark, base_dir))
    division = F.when(F.col("change_type") == "removed", F.col("division_old")).otherwise(F.col("division_new"))
    return diff.withColumn("division", division).groupBy("export_id", "division").agg(
        F.count_if(F.col("change_type") == "new").alias("n_new"),
        F.count_if(F.col("change_type") == "removed").alias("n_removed"),
        F.count_if(F.col("change_type") == "changed").alias("n_changed"),
    )


def warning_history(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every ID warning over the history, written partitioned by export."""
    out = out_dir or storage.work_dir(spark, "warning_history")
    raw = tables.export_rows(spark, base_dir)
    diff = _history_diff(raw).withColumnRenamed("export_id", "pair_id")
    warns = d.warnings(diff).withColumnRenamed("pair_id", "export_id")
    run = _history_pairs(raw).select(F.col("new_export").alias("export_id"))
    return storage.replace_partitions(
        warns.select("export_id", "kind", "id", "message"), f"{out}/warnings", "export_id", run, "kind"
    )


def record_versions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every state of every record and the exports over which it held.

    The versions that hold at an export are exactly its records, so any past
    export can be rebuilt from this table.
    """
    return timeline.versions(tables.export_rows(spark, base_dir))


def reused_id_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each ID collision of the history, the record before and after."""
    return timeline.reused_ids(tables.export_rows(spark, base_dir))


def reassigned_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each removed ID, the new IDs that may carry its partnership on."""
    return timeline.reassigned_ids(tables.export_rows(spark, base_dir))


def status_transitions(spark: SparkSession, base_dir: str) -> DataFrame:
    """How long partnerships stay in each status and what follows."""
    return timeline.status_stays(tables.export_rows(spark, base_dir))


def _upload_diff(spark: SparkSession, base_dir: str):
    ups = tables.uploads(spark, base_dir)
    pairs = d.upload_pairs(ups)
    return ups, pairs, d.diff_pairs(tables.export_rows(spark, base_dir), pairs)


def changelog_entry(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """One changelog entry per upload whose diff reports something.

    Each upload is diffed against the export of the upload that landed
    before it; the first upload has no baseline. Entries are appended to a
    changelog table keyed by upload, so re-running replaces an upload's entry.
    """
    out = out_dir or storage.work_dir(spark, "changelog_entry")
    ups, pairs, diff = _upload_diff(spark, base_dir)
    based = pairs.where(F.col("old_export").isNotNull())
    entries = changelog.entries(d.summary(diff, based), ups)
    entries = entries.select(
        "upload_id", "export_id", "title", "labels", "n_new", "n_removed", "n_updated", "short_revision"
    )
    run = based.select(F.col("pair_id").alias("upload_id"))
    return storage.replace_partitions(entries, f"{out}/changelog", "upload_id", run, "title")


def run_stamp(spark: SparkSession, base_dir: str) -> DataFrame:
    """Date texts and short revision for each upload."""
    ups = tables.uploads(spark, base_dir)
    return ups.select(
        "upload_id",
        long_stamp("landed_at").alias("long_stamp"),
        day_stamp("landed_at").alias("day"),
        short_revision("revision").alias("short_revision"),
    )


MERGED_COLUMNS = ["id"] + [name for name, _ in ingest.LIST_COLUMNS] + ["division", "contact"]


def merge_uploads(spark: SparkSession, export_rows: DataFrame, uploads: DataFrame, out_dir: str) -> DataFrame:
    """Merge the uploads that the current record table has not seen yet.

    The table in ``out_dir`` is kept by the upload it was last merged with and by
    all uploads up to there (``merged_log``). Uploads are merged in landing order.
    The last one decides which IDs are there and all their values; the upload at
    which an ID was last new or changed comes from the diffs of the new uploads or
    else from the table as it was. An upload that is listed late, behind later
    ones, is merged in its place: merging starts again from the last table that
    holds just the uploads before it. Merging uploads again changes nothing.
    """
    path = f"{out_dir}/current"
    columns = [*MERGED_COLUMNS, "last_changed_upload_id"]
    order = Window.orderBy("landed_at", "upload_id")
    log = uploads.select("upload_id", "export_id", "landed_at").withColumn("step", F.row_number().over(order))
    upto = F.collect_list("upload_id").over(order.rowsBetween(Window.unboundedPreceding, 0))  # the upload log
    log = log.withColumn("merged_log", F.xxhash64(upto))
    table = storage.if_exists(lambda: spark.read.parquet(path))
    seen = 0
    if table is not None:
        merged = table.select(F.col("merged_upload_id").alias("upload_id"), "merged_log").distinct()
        seen = log.join(merged, ["upload_id", "merged_log"]).agg(F.max("step")).first()[0] or 0
    last = log.orderBy(F.desc("step")).first()  # one row of the upload log
    if last is None:
        return ingest.clean_records(export_rows.limit(0)).select(*MERGED_COLUMNS, F.lit(0).cast("bigint").alias(columns[-1]))
    if last.step > seen:
        new = log.where(F.col("step") >= seen)
        pairs = d.upload_pairs(new)
        pairs = pairs.where(F.col("old_export").isNotNull()) if seen else pairs
        touched = d.diff_pairs(export_rows, pairs).where(F.col("change_type").isin("new", "changed"))
        changed = (
            touched.join(log.select(F.col("upload_id").alias("pair_id"), "step"), "pair_id")
            .groupBy("id")
            .agg(F.max_by("pair_id", "step").alias("changed_at"))
        )
        records = ingest.clean_records(export_rows.where(F.col("export_id") == last.export_id))
        values = records.where(F.col("id").isNotNull()).select(*MERGED_COLUMNS).dropDuplicates(["id"])
        merged = values.join(changed, "id", "left")
        if seen:
            before = log.where(F.col("step") == seen).first().upload_id
            kept = table.where(F.col("merged_upload_id") == before).select("id", F.col("last_changed_upload_id").alias("kept_at"))
            merged = merged.join(kept, "id", "left")
        else:
            merged = merged.withColumn("kept_at", F.lit(None).cast("bigint"))
        merged = merged.select(
            *MERGED_COLUMNS,
            F.coalesce("changed_at", "kept_at").alias("last_changed_upload_id"),
            F.lit(last.merged_log).alias("merged_log"),
            F.lit(last.upload_id).cast("bigint").alias("merged_upload_id"),
        )
        run = merged.sparkSession.range(1).select(F.lit(last.upload_id).cast("bigint").alias("merged_upload_id"))
        table = storage.replace_partitions(merged, path, "merged_upload_id", run, "id")
    return table.where((F.col("merged_upload_id") == last.upload_id) & F.col("id").isNotNull()).select(*columns)


def latest_snapshot_merge(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The current record table after merging every upload in landing order."""
    out = out_dir or storage.work_dir(spark, "latest_snapshot_merge")
    return merge_uploads(spark, tables.export_rows(spark, base_dir), tables.uploads(spark, base_dir), out)


def stream_snapshot_diff(
    spark: SparkSession, base_dir: str, out_dir: str | None = None, max_files_per_trigger: int = 1
) -> DataFrame:
    """Run the streaming upload diff over the upload log in ``base_dir``.

    The upload table is read as a file stream; see
    :mod:`rostra.streaming.snapshot_stream`. Returns one summary row per
    upload that has a baseline.
    """
    from rostra.streaming.snapshot_stream import file_glob, run_stream

    out = out_dir or storage.work_dir(spark, "stream_snapshot_diff")
    uploads_path = file_glob(f"{base_dir.rstrip('/')}/uploads.parquet")
    return run_stream(spark, uploads_path, tables.export_rows(spark, base_dir), out, max_files_per_trigger)


# DuckDB SQL stating what run_stamp returns, over the same tables.

RUN_STAMP_SQL = """
SELECT upload_id,
       strftime(timezone('UTC', landed_at), '%B %d, %Y at %H:%M UTC') AS long_stamp,
       strftime(timezone('UTC', landed_at), '%Y-%m-%d') AS day,
       left(revision, 7) AS short_revision
FROM uploads"""

_HISTORY = sql.diff(sql.CONSECUTIVE_PAIRS)

FIELD_CHANGE_FREQUENCY_SQL = f"""
SELECT pair AS export_id, field, count(*) AS n_changes
FROM ({" UNION ALL ".join(f"SELECT pair, '{c}' AS field FROM {_HISTORY} WHERE d_{c}" for c in sql.TRACKED)})
GROUP BY pair, field"""

CHANGES_BY_DIVISION_SQL = f"""
SELECT pair AS export_id, CASE WHEN change_type = 'removed' THEN division_old ELSE division_new END AS division,
       count(*) FILTER (WHERE change_type = 'new') AS n_new,
       count(*) FILTER (WHERE change_type = 'removed') AS n_removed,
       count(*) FILTER (WHERE change_type = 'changed') AS n_changed
FROM {_HISTORY} WHERE change_type IS NOT NULL
GROUP BY ALL"""

RECORD_LIFECYCLE_SQL = f"""
WITH seen AS (
  SELECT id, min(export_id) AS first_export, max(export_id) AS last_export, count(DISTINCT export_id) AS n_exports
  FROM (SELECT export_id, {sql.as_id('id')} AS id FROM export_rows) WHERE id IS NOT NULL GROUP BY id),
     ch AS (
  SELECT id, count(*) FILTER (WHERE change_type = 'new') AS n_new,
         count(*) FILTER (WHERE change_type = 'changed') AS n_changed,
         count(*) FILTER (WHERE change_type = 'removed') AS n_removed,
         count(*) FILTER (WHERE change_type = 'changed' AND d_org_name) AS n_collisions
  FROM {_HISTORY} WHERE change_type IS NOT NULL GROUP BY id)
SELECT s.id, s.first_export, s.last_export, s.n_exports,
       coalesce(ch.n_new, 0) AS n_new, coalesce(ch.n_changed, 0) AS n_changed,
       coalesce(ch.n_removed, 0) AS n_removed, coalesce(ch.n_collisions, 0) AS n_collisions,
       s.last_export = (SELECT max(export_id) FROM export_rows) AS present_at_end
FROM seen s LEFT JOIN ch USING (id)"""
