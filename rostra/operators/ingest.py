"""Typing raw export lines into record rows, validating and exploding them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rostra.functions.text import clean_text, key_sql, list_of, parsed_refs, to_id, with_parsed
from rostra.operators.common import require_columns

# Why a line is quarantined.
REASONS = ["null_id", "repeated_line", "duplicate_id"]

# List-valued record columns and the raw export column each is parsed from.
LIST_COLUMNS = [
    ("orgs", "org_name"),
    ("org_types", "org_type"),
    ("programs", "programs"),
    ("kinds", "partnership_type"),
    ("statuses", "status"),
    ("investments", "investments"),
    ("fields", "science_fields"),
]

# Text record columns, kept under their raw names.
TEXT_COLUMNS = [
    "division",
    "contact",
    "org_department",
    "activity_description",
    "partner_contact_info",
    "engagement_level",
    "contract_ref",
    "contract_amount",
    "contract_amount_v2",
    "product_link",
    "secondary_product_link",
    "plan_alignment",
    "challenges",
    "opportunities",
    "modified",
    "modified_by",
]

RECORD_COLUMNS = (
    ["export_id", "line_no", "id"] + [name for name, _ in LIST_COLUMNS] + TEXT_COLUMNS
)


def _with_all_columns(raw: DataFrame) -> DataFrame:
    """Add the raw text columns that ``raw`` lacks, as nulls."""
    needed = ["id"] + [src for _, src in LIST_COLUMNS] + TEXT_COLUMNS
    missing = [c for c in needed if c not in raw.columns]
    return raw.select("*", *[F.lit(None).cast("string").alias(c) for c in missing]) if missing else raw


def clean_records(raw: DataFrame) -> DataFrame:
    """One typed record row per raw export line, exact repeats kept.

    Text cells lose null markers and surrounding white space, ``id`` becomes
    a bigint (null unless integral) and the seven list columns become arrays.
    Raw columns that are absent read as null. This is a pure projection: it
    runs inside the scan's stage with no shuffle.
    """
    require_columns(raw, ["export_id", "line_no"], "clean_records")
    parsed = with_parsed(_with_all_columns(raw), {f"_{name}": src for name, src in LIST_COLUMNS})
    cols = [
        F.col("export_id").cast("bigint").alias("export_id"),
        F.col("line_no").cast("bigint").alias("line_no"),
        to_id("id").alias("id"),
    ]
    cols += [list_of(f"_{name}").alias(name) for name, _ in LIST_COLUMNS]
    cols += [clean_text(name).alias(name) for name in TEXT_COLUMNS]
    return parsed.select(*cols)


def repeated_ids(raw: DataFrame) -> DataFrame:
    """The IDs found more than once in an export, and whether on lines of different numbers."""
    return (
        raw.select("export_id", "line_no", to_id("id").alias("_id"))
        .where(F.col("_id").isNotNull())
        .groupBy(F.col("export_id").alias("_export"), F.col("_id").alias("_repeated"))
        .agg(F.count("*").alias("_n"), (F.min("line_no") != F.max("line_no")).alias("_lines_differ"))
        .where("_n > 1")
        .drop("_n")
    )


def label_lines(raw: DataFrame, repeated: DataFrame | None = None) -> DataFrame:
    """Raw lines with ``id`` typed and a quarantine ``reason`` (null if valid).

    Reasons, first that applies: ``null_id`` (no usable ID), ``repeated_line``
    (a copy beyond the first of an exact repeat) and ``duplicate_id`` (an ID
    on two or more line numbers of one export). Copies are counted per line, and
    IDs on several lines are found by an aggregate, so a placeholder ID on very
    many lines makes no long task.

    Only lines whose ID is found again are brought together; the others pass as they
    are read. ``repeated`` takes the stored :func:`repeated_ids`: as Spark then knows
    how few they are, it sends them to the lines and not the lines to them.
    """
    repeated = repeated_ids(raw) if repeated is None else repeated
    typed = raw.withColumn("_id", to_id("id"))
    same = F.col("export_id").eqNullSafe(F.col("_export")) & (F.col("_id") == F.col("_repeated"))
    by_line = Window.partitionBy("export_id", "line_no", "_id").orderBy("id")
    again = F.when(F.col("_copy") > 1, F.lit("repeated_line")).when(
        F.col("_lines_differ") & F.col("export_id").isNotNull(), F.lit("duplicate_id")
    )
    once = typed.join(repeated, same, "left_anti").withColumn("reason", F.when(F.col("_id").isNull(), F.lit("null_id")))
    several = typed.join(repeated, same).withColumn("_copy", F.row_number().over(by_line)).withColumn("reason", again)
    return once.select(*raw.columns, "reason").unionByName(several.select(*raw.columns, "reason"))


def quarantine(labeled: DataFrame) -> DataFrame:
    """The quarantined lines of :func:`label_lines`, with the ID as given."""
    return labeled.where(F.col("reason").isNotNull()).select(
        "export_id", "line_no", F.col("id").alias("raw_id"), "reason"
    )


def valid_lines(labeled: DataFrame) -> DataFrame:
    """The raw lines that passed validation, unchanged."""
    return labeled.where(F.col("reason").isNull()).drop("reason")


def quarantine_counts(labeled: DataFrame) -> DataFrame:
    """Quarantined lines per export and reason."""
    return (
        labeled.where(F.col("reason").isNotNull())
        .groupBy("export_id", "reason")
        .agg(F.count(F.lit(1)).alias("n_lines"))
    )


def explode_column(records: DataFrame, column: str = "fields") -> DataFrame:
    """One row per item of a list column, with its 0-based ``pos``.

    A record whose list is empty keeps one row with null ``item`` and ``pos``.
    """
    require_columns(records, [column], "explode_column")
    return records.select(
        "export_id", "line_no", "id", F.posexplode_outer(column).alias("pos", "item")
    ).select("export_id", "line_no", "id", "item", "pos")


def explode_dimensions(records: DataFrame, columns: list[str], names: list[str] | None = None) -> DataFrame:
    """Records expanded to every combination of the given dimensions' values.

    A list column contributes each of its items (repeats kept) and a text
    column its one value; combinations with a null are dropped, so an empty
    list or a null text value removes the record. Empty strings are values.
    ``names`` renames the dimension columns in the output.
    """
    require_columns(records, columns, "explode_dimensions")
    names = names or columns
    types = dict(records.dtypes)
    out = records
    for src, dst in zip(columns, names):
        tmp = f"_dim_{dst}"
        if types[src].startswith("array"):
            out = out.withColumn(tmp, F.explode(src))
        else:
            out = out.withColumn(tmp, F.col(src))
        out = out.where(F.col(tmp).isNotNull())
    keep = [c for c in out.columns if not c.startswith("_dim_") and c not in names]
    return out.select(*keep, *[F.col(f"_dim_{n}").alias(n) for n in names])


def preview(records: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` records with the smallest line numbers, ranked from 1."""
    top = records.orderBy("line_no").limit(n)
    return top.select(
        F.row_number().over(Window.orderBy("line_no")).cast("int").alias("rank"),
        "line_no",
        "id",
        "orgs",
        "division",
        "contact",
    )


def quarantine_trend(labeled: DataFrame) -> DataFrame:
    """Share of quarantined lines per export and reason, next to the export before.

    Every reason has a row for every export, also where no line was quarantined.
    """
    counts = labeled.groupBy("export_id").agg(
        F.count("*").alias("n_lines"), *[F.count_if(F.col("reason") == r).alias(r) for r in REASONS]
    )
    per_reason = F.explode(F.array(*[F.struct(F.lit(r).alias("reason"), F.col(r).alias("n")) for r in REASONS]))
    share = F.col("n_quarantined") / F.col("n_lines")
    before = Window.partitionBy("reason").orderBy("export_id")  # one row per export
    return (
        counts.select("export_id", "n_lines", per_reason.alias("r"))
        .select("export_id", "r.reason", "n_lines", F.col("r.n").alias("n_quarantined"))
        .withColumn("share", share)
        .withColumn("previous_share", F.lag("share").over(before))
    )


def export_profile(raw: DataFrame) -> DataFrame:
    """Each text column of each export: how full, how varied and how new its cells are.

    Cells are taken in comparison form. ``n_unseen`` counts the distinct forms that
    the same column lacks in the export before. Forms are told apart by two
    independent hashes, so no long text is shuffled.
    """
    columns = [c for c, kind in raw.dtypes if kind == "string"]
    # One row per cell, so that one small expression parses them all.
    cells = F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("cell")) for c in columns]))
    parsed = with_parsed(raw.select("export_id", cells.alias("c")).select("export_id", "c.*"), {"_cell": "cell"}, numbers=True)
    form = F.expr(key_sql(*parsed_refs("_cell")))
    kind = F.when(~form["l"], "text").when(F.size(form["i"]) > 0, "list").otherwise("empty")
    hashed = F.struct("column", kind.alias("kind"), F.xxhash64(form).alias("x"), F.xxhash64(F.lit(1), form).alias("y"))
    found = parsed.select("export_id", hashed.alias("f")).groupBy("export_id", "f").agg(F.count("*").alias("n"))
    exports = found.select("export_id").distinct().withColumn("before", F.lag("export_id").over(Window.orderBy("export_id")))
    seen = F.lag("export_id").over(Window.partitionBy("f").orderBy("export_id"))
    filled = (F.col("n_lines") - F.col("n_empty")) / F.col("n_lines")
    value = F.col("f.kind") != "empty"
    return (
        found.withColumn("seen", seen)
        .join(exports, "export_id")
        .groupBy("export_id", "before", F.col("f.column").alias("column"))
        .agg(
            F.sum("n").alias("n_lines"),
            F.coalesce(F.sum(F.when(~value, F.col("n"))), F.lit(0)).alias("n_empty"),
            F.coalesce(F.sum(F.when(F.col("f.kind") == "list", F.col("n"))), F.lit(0)).alias("n_lists"),
            F.count_if(value).alias("n_distinct"),
            F.count_if(value & ~F.coalesce(F.col("seen") == F.col("before"), F.lit(False))).alias("n_unseen"),
        )
        .withColumn("filled", filled)
        .withColumn("previous_filled", F.lag("filled").over(Window.partitionBy("column").orderBy("export_id")))
        .select(
            "export_id", "column", "n_lines", "n_empty", "n_lists", "n_distinct",
            F.when(F.col("before").isNotNull(), F.col("n_unseen")).alias("n_unseen"), "filled", "previous_filled",
        )
    )
