"""Hierarchy rollups of one export's records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rostra.functions.text import parse_amount
from rostra.operators import hierarchy as h
from rostra.operators import ingest
from rostra.operators.common import require_columns
from rostra.plans import duckdb_sql as sql
from rostra.plans.records import DEFAULT_EXPORT, export_records


def hierarchy_treemap(
    spark: SparkSession,
    base_dir: str,
    export_id: int = DEFAULT_EXPORT,
    path: tuple[str, ...] = ("division", "kinds", "statuses"),
    names: tuple[str, ...] = ("division", "kind", "status"),
) -> DataFrame:
    """Record counts at every node of a dimension path, with shares of the total.

    A record counts in full in every leaf it reaches.
    """
    records = export_records(spark, base_dir, export_id)
    expanded = ingest.explode_dimensions(records, list(path), list(names))
    return h.count_rollup(expanded, list(names))


def hierarchy_attribute(
    spark: SparkSession, base_dir: str, export_id: int = DEFAULT_EXPORT
) -> DataFrame:
    """Engagement level shared by each (division, status) node, and mean amount."""
    records = export_records(spark, base_dir, export_id).withColumn(
        "_amount", parse_amount("contract_amount")
    )
    expanded = ingest.explode_dimensions(records, ["division", "statuses"], ["division", "status"])
    out = h.rollup(
        expanded,
        ["division", "status"],
        [
            F.count(F.lit(1)).alias("n"),
            h.shared_value("engagement_level").alias("shared_engagement"),
            # The exact decimal sum divided by the count, in double.
            F.when(F.count("_amount") > 0, F.sum("_amount").cast("double") / F.count("_amount")).alias(
                "mean_amount"
            ),
        ],
    )
    return out.select("depth", "division", "status", "n", "shared_engagement", "mean_amount")


def contract_amount_rollup(
    spark: SparkSession, base_dir: str, export_id: int = DEFAULT_EXPORT
) -> DataFrame:
    """Contract amounts summed up division and program, with row counts."""
    records = export_records(spark, base_dir, export_id).withColumn(
        "_amount", parse_amount("contract_amount")
    )
    expanded = ingest.explode_dimensions(records, ["division", "programs"], ["division", "program"])
    out = h.rollup(
        expanded,
        ["division", "program"],
        [
            F.coalesce(F.sum("_amount"), F.lit(0)).cast("decimal(18,2)").alias("amount_total"),
            F.count(F.lit(1)).alias("n_rows"),
        ],
    )
    return out.select("depth", "division", "program", "amount_total", "n_rows")


def hierarchy_rollup(
    spark: SparkSession,
    base_dir: str,
    export_id: int = DEFAULT_EXPORT,
    path: tuple[str, ...] = ("org_types", "investments"),
    values: str | None = "contract_amount",
    color: str = "engagement_level",
) -> DataFrame:
    """Sum any measure up any path of columns.

    Returns ``depth``, ``level_1``, ``level_2``, ..., ``value``, ``share`` of the
    total and ``attribute``: the ``color`` text that all rows of a node share, or
    ``(?)``; for a numeric column its mean, weighted by the measure. Text measures
    are read as amounts; without ``values`` every expanded row counts one.
    Unknown columns are an error, and nothing expanded gives no rows.
    """
    records = export_records(spark, base_dir, export_id)
    require_columns(records, [*path, color, *([values] if values else [])], "hierarchy_rollup")
    kinds = dict(records.dtypes)
    if values is None:
        measure = F.lit(1)
    else:
        measure = parse_amount(values) if kinds[values] == "string" else F.col(values)
    levels = [f"level_{i + 1}" for i in range(len(path))]
    rows = records.select(*dict.fromkeys(path), measure.alias("_measure"), F.col(color).alias("_color"))
    expanded = ingest.explode_dimensions(rows, list(path), levels)
    if kinds[color] == "string":
        attribute = h.shared_value("_color")
    else:
        weight = F.when(F.col("_color").isNotNull(), F.col("_measure").cast("double"))
        attribute = F.try_divide(F.sum(F.col("_color") * weight), F.sum(weight)).cast("string")
    value = F.coalesce(F.sum("_measure"), F.lit(0)).cast("decimal(18,2)")
    nodes = h.rollup(expanded, levels, [value.alias("value"), attribute.alias("attribute"), F.count(F.lit(1)).alias("n")])
    return h.with_share(nodes.where("n > 0"), "value").select("depth", *levels, "value", "share", "attribute")


# DuckDB SQL stating what the rollups return, over the same tables.

HIERARCHY_TREEMAP_SQL = f"""
WITH x AS (
  SELECT r.division, r.kinds[k.i + 1] AS kind, r.statuses[s.j + 1] AS status
  FROM {sql.records()} r, range(len(r.kinds)) k(i), range(len(r.statuses)) s(j)
  WHERE r.division IS NOT NULL)
SELECT CAST(3 - grouping(division) - grouping(kind) - grouping(status) AS INTEGER) AS depth,
       division, kind, status, count(*) AS n, count(*) / (SELECT count(*) FROM x) AS share
FROM x GROUP BY ROLLUP (division, kind, status)"""

CONTRACT_AMOUNT_ROLLUP_SQL = f"""
WITH x AS (
  SELECT r.division, r.programs[p.i + 1] AS program,
         try_cast(regexp_replace(r.contract_amount, '[$,]', '', 'g') AS DECIMAL(38,6)) AS amount
  FROM {sql.records()} r, range(len(r.programs)) p(i)
  WHERE r.division IS NOT NULL)
SELECT CAST(2 - grouping(division) - grouping(program) AS INTEGER) AS depth, division, program,
       CAST(coalesce(sum(amount), 0) AS DECIMAL(18,2)) AS amount_total, count(*) AS n_rows
FROM x GROUP BY ROLLUP (division, program)"""

HIERARCHY_ATTRIBUTE_SQL = f"""
WITH x AS (
  SELECT r.division, r.statuses[s.j + 1] AS status, r.engagement_level AS e,
         try_cast(regexp_replace(r.contract_amount, '[$,]', '', 'g') AS DECIMAL(38,6)) AS amount
  FROM {sql.records()} r, range(len(r.statuses)) s(j)
  WHERE r.division IS NOT NULL)
SELECT CAST(2 - grouping(division) - grouping(status) AS INTEGER) AS depth, division, status, count(*) AS n,
       CASE WHEN count(e) = 0 THEN NULL WHEN count(e) = count(*) AND min(e) = max(e) THEN min(e) ELSE '(?)' END
         AS shared_engagement,
       CASE WHEN count(amount) > 0 THEN CAST(sum(amount) AS DOUBLE) / count(amount) END AS mean_amount
FROM x GROUP BY ROLLUP (division, status)"""


HIERARCHY_ROLLUP_SQL = f"""
WITH x AS (
  SELECT r.org_types[t.i + 1] AS level_1, r.investments[k.j + 1] AS level_2, r.engagement_level AS e,
         try_cast(regexp_replace(r.contract_amount, '[$,]', '', 'g') AS DECIMAL(38,6)) AS amount
  FROM {sql.records()} r, range(len(r.org_types)) t(i), range(len(r.investments)) k(j)),
n AS (
  SELECT CAST(2 - grouping(level_1) - grouping(level_2) AS INTEGER) AS depth, level_1, level_2,
         CAST(coalesce(sum(amount), 0) AS DECIMAL(18,2)) AS value,
         CASE WHEN count(e) = 0 THEN NULL WHEN count(e) = count(*) AND min(e) = max(e) THEN min(e) ELSE '(?)' END
           AS attribute
  FROM x GROUP BY ROLLUP (level_1, level_2) HAVING count(*) > 0)
SELECT depth, level_1, level_2, value,
       CAST(value AS DOUBLE) / nullif(CAST((SELECT value FROM n WHERE depth = 0) AS DOUBLE), 0) AS share, attribute
FROM n"""
