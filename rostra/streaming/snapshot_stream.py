"""Streaming snapshot diff: diff every upload against the one that landed before.

Uploads are read as a file stream (one row per upload, fixed schema). Each
micro-batch is handled by ``foreachBatch``:

1. the batch's uploads are paired with their baselines, using the table of
   uploads already handled for the upload that landed just before a batch's
   first one, so a baseline is the previous upload even if that one was
   blocked (a re-uploaded export diffs against itself, a late export against
   the one that landed before it);
2. all of the batch's pairs are diffed in one job (one shuffle, see
   :func:`rostra.operators.diff.diff_pairs`);
3. change rows, then per-upload summaries (with the ``blocked`` gate), then
   the handled-uploads table are written, each partitioned by ``upload_id``
   with dynamic partition overwrite.

A removal is an absence from a whole snapshot, which per-key streaming state
cannot see; so the baseline is kept as a table of handled uploads and each
upload's complete export is read from the record table. Because every write
replaces exactly the partitions of the uploads in the batch, a batch that is
replayed after a failure, or an upload that arrives twice, rewrites the same
rows: restarts neither lose nor duplicate anything.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from rostra.operators import diff as d
from rostra.sources import storage

UPLOAD_SCHEMA = (
    "upload_id bigint, export_id bigint, file_name string, exported_at timestamp, "
    "landed_at timestamp, revision string, uploaded_by string"
)

HANDLED_SCHEMA = "upload_id bigint, export_id bigint, landed_at timestamp"
SUMMARY_SCHEMA = (
    "upload_id bigint, export_id bigint, baseline_export_id bigint, n_new bigint, "
    "n_removed bigint, n_changed bigint, n_collisions bigint, blocked boolean"
)


def file_glob(path: str) -> str:
    """A glob matching exactly one file: the file stream source reads
    directories or globs, not a bare file path."""
    head, last = path[:-1], path[-1]
    return f"{head}[{last}]"


def uploads_stream(spark: SparkSession, path: str, max_files_per_trigger: int = 1) -> DataFrame:
    """Uploads arriving as Parquet files under ``path`` (a folder or glob)."""
    return (
        spark.readStream.schema(UPLOAD_SCHEMA)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(path)
    )


class SnapshotDiffSink:
    """The ``foreachBatch`` handler; its tables live under ``out_dir``."""

    def __init__(self, spark: SparkSession, export_rows: DataFrame, out_dir: str):
        self.spark = spark
        self.export_rows = export_rows
        self.out_dir = out_dir

    def _path(self, name: str) -> str:
        return f"{self.out_dir}/{name}"

    def handled(self) -> DataFrame:
        """Uploads already handled: ``(upload_id, export_id, landed_at)``."""
        return read_or_empty(self.spark, self._path("handled"), HANDLED_SCHEMA)

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        batch = batch.select("upload_id", "export_id", "landed_at").dropDuplicates(["upload_id"])
        known = self.handled().join(batch.select("upload_id"), "upload_id", "left_anti")
        if batch.isEmpty():
            return
        # The new uploads, and those that follow one of them: their baseline is new.
        order = Window.orderBy("landed_at", "upload_id")
        follows = known.unionByName(batch).select(
            F.col("upload_id").alias("pair_id"), F.lag("upload_id").over(order).alias("previous")
        )
        ids = batch.select(F.col("upload_id").alias("new_id"))
        run = follows.join(ids, F.col("new_id").isin(F.col("pair_id"), F.col("previous")), "left_semi")
        pairs = d.upload_pairs(known.unionByName(batch)).join(run.select("pair_id"), "pair_id")
        # A fresh folder per attempt, so a replayed batch never meets leftovers.
        pairs = storage.materialize(self.spark, pairs, self._path(f"scratch/{epoch_id}-{uuid.uuid4().hex}/pairs"))
        based = pairs.where(F.col("old_export").isNotNull())
        # Read only the exports this batch compares: a handful of ids, so a
        # literal filter lets the scan skip every other export's files.
        ids = [
            r[0]
            for r in based.select(F.col("old_export").alias("e"))
            .union(based.select(F.col("new_export").alias("e")))
            .distinct()
            .collect()
        ]
        rows = self.export_rows.where(F.col("export_id").isin(ids))
        diff = d.diff_pairs(rows, based)
        run = based.select(F.col("pair_id").alias("upload_id"))
        changes = diff.withColumnRenamed("pair_id", "upload_id").select(
            "upload_id", "id", "change_type", "changes", "is_collision"
        )
        diff = storage.replace_partitions(changes, self._path("changes"), "upload_id", run, "change_type").join(
            run, "upload_id", "left_semi"
        )
        counts = diff.groupBy("upload_id").agg(
            F.count_if(F.col("change_type") == "new").alias("n_new"),
            F.count_if(F.col("change_type") == "removed").alias("n_removed"),
            F.count_if(F.col("change_type") == "changed").alias("n_changed"),
            F.count_if(F.col("is_collision")).alias("n_collisions"),
        )
        zero = F.lit(0).cast("bigint")
        summary = based.select(
            F.col("pair_id").alias("upload_id"),
            F.col("new_export").alias("export_id"),
            F.col("old_export").alias("baseline_export_id"),
        ).join(counts, "upload_id", "left").select(
            "upload_id",
            "export_id",
            "baseline_export_id",
            *[F.coalesce(c, zero).alias(c) for c in ["n_new", "n_removed", "n_changed", "n_collisions"]],
        ).withColumn("blocked", F.col("n_collisions") > 0)
        storage.write_parquet(summary, self._path("summary"), partition_by=["upload_id"], dynamic=True)
        storage.write_parquet(
            batch.select("upload_id", "export_id", "landed_at"),
            self._path("handled"),
            partition_by=["upload_id"],
            dynamic=True,
        )


def run_stream(
    spark: SparkSession,
    uploads_path: str,
    export_rows: DataFrame,
    out_dir: str,
    max_files_per_trigger: int = 1,
    timeout_s: float | None = None,
) -> DataFrame:
    """Process every upload available under ``uploads_path`` and stop.

    Uses the ``availableNow`` trigger with a checkpoint in ``out_dir``, so a
    later call picks up only uploads that arrived since, and a call after a
    crash replays at most the unfinished batch. Returns the summary table.
    """
    sink = SnapshotDiffSink(spark, export_rows, out_dir)
    query = (
        uploads_stream(spark, uploads_path, max_files_per_trigger)
        .writeStream.foreachBatch(sink)
        .option("checkpointLocation", f"{out_dir}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination(timeout_s)
    if query.isActive:
        query.stop()
        raise TimeoutError("stream did not finish in time")
    return read_summary(spark, out_dir)


def read_summary(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_or_empty(spark, f"{out_dir}/summary", SUMMARY_SCHEMA)


def read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The table at ``path``; without rows if it isn't there yet."""
    empty = spark.createDataFrame([], schema)
    found = storage.if_exists(lambda: spark.read.schema(schema).parquet(path))
    return empty if found is None else found.select(*empty.columns)
