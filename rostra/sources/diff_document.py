"""The stored diff document: writing it and reading it back.

A diff document has four keys, ``new_ids``, ``removed_ids``, ``changed_rows``
and ``warnings``, each holding a list. It is stored as JSON lines where every
line is a fragment holding one entry under its key, so that tasks write in
parallel and a reader can split the files. A reader merges fragments by
concatenating the lists, which means a single whole document (one object
with all four keys, optionally pretty-printed with ``multi_line=True``)
reads the same way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rostra.operators.diff import CHANGE_TYPE
from rostra.sources.storage import if_exists

WARNING_TYPE = "struct<kind:string,id:bigint,message:string>"
CHANGED_ROW_TYPE = f"struct<id:bigint,changes:{CHANGE_TYPE}>"
DOCUMENT_SCHEMA = (
    f"new_ids array<bigint>, removed_ids array<bigint>, "
    f"changed_rows array<{CHANGED_ROW_TYPE}>, warnings array<{WARNING_TYPE}>"
)
ROWS_SCHEMA = f"section string, id bigint, kind string, changes {CHANGE_TYPE}"


def document_fragments(diff: DataFrame, warnings: DataFrame) -> DataFrame:
    """One fragment row per entry: exactly one of the four keys is set."""
    null = {
        "new_ids": F.lit(None).cast("array<bigint>"),
        "removed_ids": F.lit(None).cast("array<bigint>"),
        "changed_rows": F.lit(None).cast(f"array<{CHANGED_ROW_TYPE}>"),
        "warnings": F.lit(None).cast(f"array<{WARNING_TYPE}>"),
    }

    def frag(df: DataFrame, key: str, value) -> DataFrame:
        cols = {**null, key: F.array(value)}
        return df.select(*[cols[k].alias(k) for k in null])

    parts = [
        frag(diff.where(F.col("change_type") == "new"), "new_ids", F.col("id")),
        frag(diff.where(F.col("change_type") == "removed"), "removed_ids", F.col("id")),
        frag(
            diff.where(F.col("change_type") == "changed"),
            "changed_rows",
            F.struct(F.col("id"), F.col("changes")),
        ),
        frag(warnings, "warnings", F.struct("kind", "id", "message")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def write_document(diff: DataFrame, warnings: DataFrame, path: str) -> None:
    """Write the diff document of one pair as JSON-line fragments."""
    document_fragments(diff, warnings).write.mode("errorifexists").option(
        "ignoreNullFields", True
    ).json(path)


def read_document(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    """A stored diff as rows ``(section, id, kind, changes)``.

    Keys missing from the document read as empty lists, and a missing
    document gives an empty diff.
    """
    doc = if_exists(lambda: spark.read.schema(DOCUMENT_SCHEMA).option("multiLine", multi_line).json(path))
    if doc is None:
        return spark.createDataFrame([], ROWS_SCHEMA)
    no_changes = F.lit(None).cast(CHANGE_TYPE)
    no_kind = F.lit(None).cast("string")

    def section(key: str, id_col, kind, changes) -> DataFrame:
        return doc.select(F.explode(F.coalesce(F.col(key), F.array())).alias("e")).select(
            F.lit(key).alias("section"), id_col.alias("id"), kind.alias("kind"), changes.alias("changes")
        )

    e = F.col("e")
    return (
        section("new_ids", e, no_kind, no_changes)
        .unionByName(section("removed_ids", e, no_kind, no_changes))
        .unionByName(section("changed_rows", e["id"], no_kind, e["changes"]))
        .unionByName(section("warnings", e["id"], e["kind"], no_changes))
    )
