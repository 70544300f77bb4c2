"""Jobs over the raw export table: typing, validation and per-record views.

Each job takes a Spark session and the folder holding the record tables
(``export_rows``, ``taxonomy_rows``, ``uploads`` as Parquet), plus its
parameters, and returns a DataFrame. Jobs whose task is to persist a table
write it under the session's checkpoint folder and return what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rostra.functions.text import canonical_of, join_list, join_text, short_name, with_parsed
from rostra.operators import ingest
from rostra.operators.diff import TRACKED_COLUMNS
from rostra.plans import duckdb_sql as sql
from rostra.sources import storage, tables

DEFAULT_EXPORT = 12


def export_lines(spark: SparkSession, base_dir: str, export_id: int | None = None) -> DataFrame:
    """Raw lines of one export (or of all); the filter reaches the Parquet scan."""
    raw = tables.export_rows(spark, base_dir)
    return raw if export_id is None else raw.where(F.col("export_id") == export_id)


def export_records(spark: SparkSession, base_dir: str, export_id: int | None = DEFAULT_EXPORT) -> DataFrame:
    """Typed record rows of one export (or of all when ``export_id`` is None)."""
    return ingest.clean_records(export_lines(spark, base_dir, export_id))


def snapshot_ingest(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Type every raw line of every export and write the clean table.

    The table is partitioned by ``export_id`` so later jobs read only the
    exports they compare; exact repeat lines are kept.
    """
    out = out_dir or storage.work_dir(spark, "snapshot_ingest")
    records = ingest.clean_records(tables.export_rows(spark, base_dir))
    return storage.materialize(spark, records, f"{out}/records", partition_by=["export_id"], dynamic=True).select(
        *ingest.RECORD_COLUMNS
    )


def export_validation(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Quarantine lines without a usable ID, repeat copies and duplicated IDs.

    Writes three tables: ``valid`` (typed records of the lines that passed),
    ``quarantine`` (each rejected line with its reason) and ``counts`` (per
    export and reason); returns the quarantine table.
    """
    out = out_dir or storage.work_dir(spark, "export_validation")
    raw = tables.export_rows(spark, base_dir)
    repeated = storage.materialize(spark, ingest.repeated_ids(raw), f"{out}/repeated_ids")
    labeled = ingest.label_lines(raw, repeated)
    storage.write_parquet(
        ingest.clean_records(ingest.valid_lines(labeled)), f"{out}/valid", partition_by=["export_id"], dynamic=True
    )
    rejected = storage.materialize(spark, ingest.quarantine(labeled), f"{out}/quarantine")
    storage.write_parquet(ingest.quarantine_counts(rejected), f"{out}/counts")
    return rejected


def validation_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quarantined lines per export and reason, as validation reports them."""
    return ingest.quarantine_counts(ingest.label_lines(tables.export_rows(spark, base_dir)))


def quarantine_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of every export's lines quarantined for each reason."""
    return ingest.quarantine_trend(ingest.label_lines(tables.export_rows(spark, base_dir)))


def export_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """How full and how new every column of every export is."""
    return ingest.export_profile(tables.export_rows(spark, base_dir))


def canonical_value(spark: SparkSession, base_dir: str) -> DataFrame:
    """Comparison form of every tracked cell of every line."""
    raw = tables.export_rows(spark, base_dir)
    parsed = with_parsed(raw, {c: c for c in TRACKED_COLUMNS}, numbers=True)
    per_column = F.explode(
        F.array(
            *[F.struct(F.lit(c).alias("column"), canonical_of(c).alias("cv")) for c in TRACKED_COLUMNS]
        )
    ).alias("e")
    return parsed.select("export_id", "line_no", per_column).select(
        "export_id",
        "line_no",
        F.col("e.column").alias("column"),
        F.col("e.cv.is_list").alias("is_list"),
        F.col("e.cv.items").alias("items"),
        F.col("e.cv.text").alias("text"),
    )


def explode_column(
    spark: SparkSession, base_dir: str, export_id: int = DEFAULT_EXPORT, column: str = "fields"
) -> DataFrame:
    """One row per item of a list column of one export's records."""
    return ingest.explode_column(export_records(spark, base_dir, export_id), column)


def explode_dimensions(
    spark: SparkSession,
    base_dir: str,
    export_id: int = DEFAULT_EXPORT,
    columns: tuple[str, ...] = ("division", "programs", "kinds"),
    names: tuple[str, ...] = ("division", "program", "kind"),
) -> DataFrame:
    """One export's records expanded over several dimension columns."""
    records = export_records(spark, base_dir, export_id)
    out = ingest.explode_dimensions(records, list(columns), list(names))
    return out.select("export_id", "line_no", "id", *names)


def join_list_view(spark: SparkSession, base_dir: str, export_id: int = DEFAULT_EXPORT) -> DataFrame:
    """Record cells shown as plain comma-separated text for detail tables."""
    r = export_records(spark, base_dir, export_id)
    return r.select(
        "export_id",
        "line_no",
        join_text("contact").alias("contact"),
        join_list("programs").alias("programs"),
        join_list("statuses").alias("status"),
        join_list("fields").alias("fields"),
    )


def short_names(spark: SparkSession, base_dir: str, export_id: int = DEFAULT_EXPORT) -> DataFrame:
    """Distinct contacts of one export with their ``Last, F.`` label."""
    r = export_records(spark, base_dir, export_id)
    return (
        r.where(F.col("contact").isNotNull())
        .select("contact")
        .distinct()
        .select("contact", short_name("contact").alias("short_name"))
    )


def staff_search(
    spark: SparkSession, base_dir: str, export_id: int = DEFAULT_EXPORT, q: str = "okafor"
) -> DataFrame:
    """Records whose contact contains ``q``, ignoring case (accents matter)."""
    r = export_records(spark, base_dir, export_id)
    hit = F.lower(F.col("contact")).contains(q.lower())
    return r.where(F.col("contact").isNotNull() & hit).select(
        "export_id", "line_no", "id", "contact", "division", "orgs"
    )


def preview(spark: SparkSession, base_dir: str, export_id: int = DEFAULT_EXPORT, n: int = 5) -> DataFrame:
    """The first ``n`` records of an export in file order."""
    return ingest.preview(export_records(spark, base_dir, export_id), n)


# DuckDB SQL stating what some of the jobs above return, over the same tables.

PREVIEW_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY line_no) AS INTEGER) AS rank, line_no, id, orgs, division, contact
FROM {sql.records()} ORDER BY line_no LIMIT 5"""

_HEAD = "split_part(contact, '@', 1)"

SHORT_NAME_SQL = f"""
SELECT contact,
       CASE WHEN strpos({_HEAD}, ', ') > 0
            THEN substring({_HEAD}, 1, strpos({_HEAD}, ', ') - 1) || ', '
                 || substring(trim(substring({_HEAD}, strpos({_HEAD}, ', ') + 2), {sql.WS}), 1, 1) || '.'
            ELSE trim({_HEAD}, {sql.WS}) END AS short_name
FROM (SELECT DISTINCT contact FROM {sql.records()} WHERE contact IS NOT NULL)"""

STAFF_SEARCH_SQL = f"""
SELECT export_id, line_no, id, contact, division, orgs
FROM {sql.records()} WHERE contact IS NOT NULL AND contains(lower(contact), 'okafor')"""

EXPLODE_COLUMN_SQL = f"""
SELECT r.export_id, r.line_no, r.id, r.fields[p.i + 1] AS item, CAST(p.i AS INTEGER) AS pos
FROM {sql.records()} r, range(len(r.fields)) p(i)
UNION ALL
SELECT export_id, line_no, id, NULL AS item, NULL AS pos FROM {sql.records()} WHERE len(fields) = 0"""

EXPORT_VALIDATION_SQL = f"""
WITH t AS (SELECT export_id, line_no, id, {sql.as_id('id')} AS i FROM export_rows),
     c AS (SELECT *, row_number() OVER (PARTITION BY export_id, line_no) AS copy,
                  count(DISTINCT line_no) OVER (PARTITION BY export_id, i) AS n_lines
           FROM t),
     q AS (SELECT export_id, line_no, id AS raw_id,
                  CASE WHEN i IS NULL THEN 'null_id' WHEN copy > 1 THEN 'repeated_line'
                       WHEN n_lines > 1 THEN 'duplicate_id' END AS reason
           FROM c)
SELECT * FROM q WHERE reason IS NOT NULL"""

VALIDATION_COUNTS_SQL = f"""
SELECT export_id, reason, count(*) AS n_lines FROM ({EXPORT_VALIDATION_SQL}) GROUP BY export_id, reason"""

EXPLODE_DIMENSIONS_SQL = f"""
SELECT r.export_id, r.line_no, r.id, r.division, r.programs[p.i + 1] AS program, r.kinds[k.j + 1] AS kind
FROM {sql.records()} r, range(len(r.programs)) p(i), range(len(r.kinds)) k(j)
WHERE r.division IS NOT NULL"""

JOIN_LIST_SQL = f"""
SELECT export_id, line_no,
       CASE WHEN contact IS NULL OR contact = 'nan' THEN '' ELSE contact END AS contact,
       array_to_string(programs, ', ') AS programs,
       array_to_string(statuses, ', ') AS status,
       array_to_string(fields, ', ') AS fields
FROM {sql.records()}"""


def _canonical_column(c: str) -> str:
    t = sql.clean(c)
    it = sql.items(t)
    is_list = f"({t} IS NULL OR {t} = '' OR {it} IS NOT NULL)"
    return (
        f"""SELECT export_id, line_no, '{c}' AS "column", {is_list} AS is_list, """
        f"CASE WHEN {is_list} THEN list_sort(coalesce({it}, []::VARCHAR[])) END AS items, "
        f"CASE WHEN NOT {is_list} THEN {t} END AS text FROM export_rows"
    )


CANONICAL_VALUE_SQL = "\nUNION ALL\n".join(_canonical_column(c) for c in sql.TRACKED)
