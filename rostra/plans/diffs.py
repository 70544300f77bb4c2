"""Jobs that diff two exports: the diff itself, warnings, gate and views."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rostra.functions.text import display_value
from rostra.operators import diff as d
from rostra.plans import duckdb_sql as sql
from rostra.plans.records import export_lines
from rostra.sources import diff_document, storage, tables

DEFAULT_OLD = 11
DEFAULT_NEW = 12


class PublishBlocked(Exception):
    """Publishing is blocked by ID collisions; the diff was still written.

    Raised on purpose to stop a report run, distinct from any failure of
    the job itself.
    """

    def __init__(self, n_collisions: int):
        super().__init__(f"{n_collisions} ID collision(s) block publishing")
        self.n_collisions = n_collisions


def _pair_lines(spark: SparkSession, base_dir: str, old: int, new: int):
    raw = tables.export_rows(spark, base_dir).where(F.col("export_id").isin(old, new))
    return raw, d.pair_table(spark, [(new, old, new)])


def diff_rows(spark: SparkSession, base_dir: str, old: int = DEFAULT_OLD, new: int = DEFAULT_NEW) -> DataFrame:
    """The full diff table of one pair, with warning helper columns."""
    raw, pairs = _pair_lines(spark, base_dir, old, new)
    return d.diff_pairs(raw, pairs)


def id_warnings(spark: SparkSession, base_dir: str, old: int = DEFAULT_OLD, new: int = DEFAULT_NEW) -> DataFrame:
    """Orphan and collision warnings between two exports."""
    return d.warnings(diff_rows(spark, base_dir, old, new)).drop("pair_id")


def shared_ids(spark: SparkSession, base_dir: str, old: int = DEFAULT_OLD, new: int = DEFAULT_NEW) -> DataFrame:
    """Distinct IDs present in both exports."""
    raw, pairs = _pair_lines(spark, base_dir, old, new)
    return d.shared_ids(raw, pairs).select("id")


def diff_summary(spark: SparkSession, base_dir: str, old: int = DEFAULT_OLD, new: int = DEFAULT_NEW) -> DataFrame:
    """One row of diff counts and flags."""
    raw, pairs = _pair_lines(spark, base_dir, old, new)
    return d.summary(d.diff_pairs(raw, pairs), pairs).drop("pair_id")


def changed_rows(spark: SparkSession, base_dir: str, old: int = DEFAULT_OLD, new: int = DEFAULT_NEW) -> DataFrame:
    """Review rows for changed records."""
    return d.changed_rows(diff_rows(spark, base_dir, old, new)).drop("pair_id")


def display_values(spark: SparkSession, base_dir: str, old: int = DEFAULT_OLD, new: int = DEFAULT_NEW) -> DataFrame:
    """Each field change with readable old and new values."""
    changes = diff_rows(spark, base_dir, old, new).select("id", F.inline("changes"))
    return changes.select(
        "id",
        "field",
        display_value("old").alias("old_display"),
        display_value("new").alias("new_display"),
    )


@dataclass
class DiffRun:
    """What a diff run left behind: its folder, its rows and its gate."""

    out_dir: str
    diff: DataFrame
    warnings: DataFrame
    gate: DataFrame

    def n_collisions(self) -> int:
        return int(self.gate.first()["n_collisions"])

    def enforce_gate(self) -> None:
        """Raise :class:`PublishBlocked` when any collision was found."""
        n = self.n_collisions()
        if n > 0:
            raise PublishBlocked(n)


def run_diff(
    spark: SparkSession,
    raw: DataFrame,
    old: int,
    new: int,
    out_dir: str,
) -> DiffRun:
    """Diff two exports, write the diff table and document, then decide the gate.

    The diff is computed once and written as Parquet (``diff``), the document
    is written from that table (``document``) and the gate is decided only
    from what was written, so a blocked run still leaves its diff behind. The
    decision is stored beside them (``gate``) for publishing to obey.
    """
    pairs = d.pair_table(spark, [(new, old, new)])
    raw = raw.where(F.col("export_id").isin(old, new))
    diff = storage.materialize(spark, d.diff_pairs(raw, pairs), f"{out_dir}/diff")
    warns = d.warnings(diff)
    diff_document.write_document(diff, warns, f"{out_dir}/document")
    gate = diff.agg(F.count_if(F.col("is_collision")).alias("n_collisions")).select(
        "n_collisions", (F.col("n_collisions") > 0).alias("blocked")
    )
    gate = storage.materialize(spark, gate, f"{out_dir}/gate")
    return DiffRun(out_dir, diff, warns, gate)


def snapshot_diff(
    spark: SparkSession, base_dir: str, old: int = DEFAULT_OLD, new: int = DEFAULT_NEW, out_dir: str | None = None
) -> DataFrame:
    """Diff two exports, writing the diff and its document; returns the diff rows."""
    out = out_dir or storage.work_dir(spark, "snapshot_diff")
    run = run_diff(spark, tables.export_rows(spark, base_dir), old, new, out)
    return run.diff.select("id", "change_type", "changes")


def publish_gate(
    spark: SparkSession, base_dir: str, old: int = DEFAULT_OLD, new: int = DEFAULT_NEW, out_dir: str | None = None
) -> DataFrame:
    """Write the diff, then decide whether collisions block publishing."""
    out = out_dir or storage.work_dir(spark, "publish_gate")
    return run_diff(spark, tables.export_rows(spark, base_dir), old, new, out).gate


def diff_json_scan(
    spark: SparkSession, base_dir: str, old: int = DEFAULT_OLD, new: int = DEFAULT_NEW, out_dir: str | None = None
) -> DataFrame:
    """Write the diff document of two exports and read it back as rows."""
    out = out_dir or storage.work_dir(spark, "diff_json_scan")
    run_diff(spark, export_lines(spark, base_dir), old, new, out)
    return diff_document.read_document(spark, f"{out}/document")


# DuckDB SQL stating what shared_ids returns, over the same tables.

SHARED_IDS_SQL = f"""
SELECT DISTINCT a.id FROM {sql.records("export_id = 11")} a
JOIN {sql.records("export_id = 12")} b ON a.id = b.id"""


def new_ids(spark: SparkSession, base_dir: str, old: int = DEFAULT_OLD, new: int = DEFAULT_NEW) -> DataFrame:
    """Distinct IDs found only in the new export."""
    return diff_rows(spark, base_dir, old, new).where(F.col("change_type") == "new").select("id")


def removed_ids(spark: SparkSession, base_dir: str, old: int = DEFAULT_OLD, new: int = DEFAULT_NEW) -> DataFrame:
    """Distinct IDs found only in the old export."""
    return diff_rows(spark, base_dir, old, new).where(F.col("change_type") == "removed").select("id")


def field_changes(spark: SparkSession, base_dir: str, old: int = DEFAULT_OLD, new: int = DEFAULT_NEW) -> DataFrame:
    """One flat row per changed tracked field of a shared ID."""
    return diff_rows(spark, base_dir, old, new).select("id", F.inline("changes")).select("id", "field", "old", "new")


def collision_warnings(spark: SparkSession, base_dir: str, old: int = DEFAULT_OLD, new: int = DEFAULT_NEW) -> DataFrame:
    """Shared IDs whose organization changed: possible ID reuse."""
    return id_warnings(spark, base_dir, old, new).where(F.col("kind") == "collision")


def orphan_warnings(spark: SparkSession, base_dir: str, old: int = DEFAULT_OLD, new: int = DEFAULT_NEW) -> DataFrame:
    """Removed IDs: deleted partnerships, or IDs that were reassigned."""
    return id_warnings(spark, base_dir, old, new).where(F.col("kind") == "orphan")

_PAIR_11_12 = sql.diff("SELECT 12 AS v, 11 AS u")

DIFF_SUMMARY_SQL = f"""
SELECT count(*) FILTER (WHERE change_type = 'new') AS n_new,
       count(*) FILTER (WHERE change_type = 'removed') AS n_removed,
       count(*) FILTER (WHERE change_type = 'changed') AS n_updated,
       count(*) FILTER (WHERE change_type = 'removed') AS n_orphans,
       count(*) FILTER (WHERE d_org_name) AS n_collisions,
       count(*) FILTER (WHERE change_type IS NOT NULL) = 0 AS is_empty,
       count(*) FILTER (WHERE change_type = 'removed' OR d_org_name) > 0 AS has_warnings
FROM {_PAIR_11_12}"""

PUBLISH_GATE_SQL = f"""
SELECT count(*) FILTER (WHERE d_org_name) AS n_collisions, count(*) FILTER (WHERE d_org_name) > 0 AS blocked
FROM {_PAIR_11_12}"""

NEW_IDS_SQL = f"SELECT id FROM {_PAIR_11_12} WHERE change_type = 'new'"

REMOVED_IDS_SQL = f"SELECT id FROM {_PAIR_11_12} WHERE change_type = 'removed'"


def diff_json_sink(
    spark: SparkSession, base_dir: str, old: int = DEFAULT_OLD, new: int = DEFAULT_NEW, out_dir: str | None = None
) -> DataFrame:
    """Write the diff document of two exports; return its fragments as written.

    Each returned row is one JSON line of the document, with exactly one of
    ``new_ids``, ``removed_ids``, ``changed_rows`` or ``warnings`` set.
    """
    out = out_dir or storage.work_dir(spark, "diff_json_sink")
    run_diff(spark, export_lines(spark, base_dir), old, new, out)
    return spark.read.schema(diff_document.DOCUMENT_SCHEMA).json(f"{out}/document")
