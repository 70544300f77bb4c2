"""Snapshot diff: new, removed and changed records between exports.

The diff works on raw export lines, because the comparison form has to tell a
list literal from plain text. Any number of (old export, new export) pairs are
diffed at once: lines are dealt out by ID in one shuffle, each is tagged with the
pairs it takes part in (through a join with the small pair table), and a single
aggregation keyed by ``(pair_id, id)`` then does three jobs: it collapses exact
repeat lines, checks that no ID sits on two lines of one export, and brings
the old and new side of every ID together. Every diff output is a
projection or an aggregate of that one table.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rostra.functions.text import key_sql, parsed_refs, ref, render_sql, to_id, with_parsed
from rostra.operators.common import require_columns

# Raw columns compared between snapshots, in reporting order.
TRACKED_COLUMNS = [
    "org_name",
    "org_type",
    "programs",
    "partnership_type",
    "status",
    "investments",
    "science_fields",
    "division",
    "contact",
]

# The column whose change under one ID signals possible ID reuse.
IDENTITY_COLUMN = "org_name"

# Lines that one task compares. It sorts their cells, which takes a few KB for each.
LINES_PER_TASK = 100_000

CHANGE_TYPE = "array<struct<field:string,old:string,new:string>>"


def pair_table(spark: SparkSession, pairs: list[tuple[int, int | None, int]]) -> DataFrame:
    """``(pair_id, old_export, new_export)`` rows from literal pairs, as an inline table."""
    def lit(v):
        return "CAST(NULL AS BIGINT)" if v is None else f"CAST({int(v)} AS BIGINT)"

    rows = ", ".join(f"({lit(p)}, {lit(o)}, {lit(n)})" for p, o, n in pairs)
    if not rows:
        return spark.createDataFrame([], "pair_id bigint, old_export bigint, new_export bigint")
    return spark.sql(f"SELECT * FROM VALUES {rows} AS pairs(pair_id, old_export, new_export)")


def consecutive_pairs(raw: DataFrame) -> DataFrame:
    """Each export paired with the export before it; ``pair_id`` is the later one.

    The window runs over the distinct export IDs only, a table as long as
    the number of exports.
    """
    exports = raw.select("export_id").distinct()
    prev = F.lag("export_id").over(Window.orderBy("export_id"))
    return (
        exports.select(F.col("export_id").alias("new_export"), prev.alias("old_export"))
        .where(F.col("old_export").isNotNull())
        .select(F.col("new_export").alias("pair_id"), "old_export", "new_export")
    )


def upload_pairs(uploads: DataFrame) -> DataFrame:
    """Each upload paired with the upload that landed before it.

    ``old_export`` is null for the first upload, which has no baseline.
    """
    order = Window.orderBy("landed_at", "upload_id")
    return uploads.select(
        F.col("upload_id").alias("pair_id"),
        F.lag("export_id").over(order).alias("old_export"),
        F.col("export_id").alias("new_export"),
        F.col("landed_at"),
    )


def _sides(pairs: DataFrame) -> DataFrame:
    """Which exports the pairs read, and on which side: one small row each."""
    old, new = (
        pairs.select("pair_id", F.col(f"{side}_export").alias("export_id"), F.lit(side == "old").alias("is_old"))
        for side in ("old", "new")
    )
    return F.broadcast(old.unionByName(new).where(F.col("export_id").isNotNull()))


def paired_lines(raw: DataFrame, pairs: DataFrame) -> DataFrame:
    """One row per ``(pair_id, id)`` with the raw cells of both sides.

    ``before`` and ``line`` are structs of the tracked cells in the old and in the
    new export, null when the ID is absent from that side. ``dup`` marks an ID
    found on two line numbers of one export. Lines without a usable ID are dropped.

    Every line is dealt out by its ID once, as it was written, and meets its pairs
    behind that exchange. So nothing is sorted before it, and a line that several
    pairs compare is not sent several times. The compared lines are counted first, as
    their number decides how many tasks share them.
    """
    require_columns(raw, ["export_id", "line_no", "id"], "paired_lines")
    tracked = [c for c in TRACKED_COLUMNS if c in raw.columns]
    sides = _sides(pairs)
    compared = raw.select("export_id").join(sides, "export_id", "left_semi").count()
    tasks = max(raw.sparkSession.sparkContext.defaultParallelism, ceil(compared / LINES_PER_TASK))
    lines = (
        raw.select("export_id", "line_no", to_id("id").alias("id"), F.struct(*map(ref, tracked)).alias("cells"))
        .where(F.col("id").isNotNull())
        .join(sides, "export_id", "left_semi")
        .repartition(tasks, "id")
    )
    old, new = F.col("is_old"), ~F.col("is_old")
    agg = lines.join(sides, "export_id").groupBy("pair_id", "id").agg(
        F.min(F.when(old, F.col("line_no"))).alias("old_first_line"),
        F.max(F.when(old, F.col("line_no"))).alias("old_last_line"),
        F.min(F.when(new, F.col("line_no"))).alias("new_first_line"),
        F.max(F.when(new, F.col("line_no"))).alias("new_last_line"),
        # Every candidate in a group is an exact copy of one line (two
        # different lines fail the dup check), so any of them will do.
        F.first(F.when(old, F.col("cells")), ignorenulls=True).alias("before"),
        F.first(F.when(new, F.col("cells")), ignorenulls=True).alias("line"),
    )
    differ = [F.coalesce(F.col(f"{s}_first_line") != F.col(f"{s}_last_line"), F.lit(False)) for s in ("old", "new")]
    return agg.select(
        "pair_id",
        "id",
        F.col("old_first_line").isNotNull().alias("in_old"),
        F.col("new_first_line").isNotNull().alias("in_new"),
        (differ[0] | differ[1]).alias("dup"),
        "before",
        "line",
    )


def _fail_on_dup(message: str):
    return F.when(
        F.col("dup"),
        F.raise_error(F.concat(F.lit(message), F.col("id").cast("string"))),
    )


def _side(side: str, c: str) -> tuple[str, str]:
    return f"{side}.t_{c}", f"{side}.i_{c}"


def diff_pairs(raw: DataFrame, pairs: DataFrame) -> DataFrame:
    """Diff rows for every pair: one row per new, removed or changed ID.

    Columns: ``pair_id, id, change_type, changes`` plus helpers for warnings
    and grouping: ``is_collision``, ``org_old``/``org_new`` (rendered identity
    values, set on collisions) and ``division_old``/``division_new`` (cleaned
    divisions). The query fails with a duplicate-ID error when a compared
    export has an ID on two lines. Only changed cells are rendered.
    """
    return compare_lines(paired_lines(raw, pairs))


def edited(c: str) -> Column:
    """Whether a raw cell of ``line`` differs at all from that of ``before``."""
    return ~F.col("line")[c].eqNullSafe(F.col("before")[c])


def compare_lines(lines: DataFrame) -> DataFrame:
    """The diff rows of :func:`diff_pairs` from the columns of :func:`paired_lines`.

    Most cells read the same on both sides; only the others are parsed and compared.
    """
    tracked = lines.schema["line"].dataType.names
    both = F.col("in_old") & F.col("in_new")
    differs = F.col("dup") | ~both
    for c in tracked:
        differs |= edited(c)
    shown = lines.where(differs).select("*", *[(both & edited(c)).alias(f"edited_{c}") for c in tracked])
    cells = {f"{side}_{c}": f"{side}.{ref(c)}" for side in ("before", "line") for c in tracked}
    needed = {name: f"edited_{name.split('_', 1)[1]}" for name in cells if not name.endswith("_division")}
    parsed = with_parsed(shown, cells, needed, numbers=True)

    def side(name: str) -> Column:
        values = []
        for c in tracked:
            text, items = parsed_refs(f"{name}_{c}")
            values += [F.expr(text).alias(f"t_{c}"), F.expr(items).alias(f"i_{c}")]
        return F.struct(*values)

    # Behind a generated row Spark keeps the parsed cells; otherwise it would parse
    # them again wherever a comparison or a filter uses them.
    sided = F.explode(F.array(F.struct(side("before").alias("old"), side("line").alias("new"))))
    flags = ["pair_id", "id", "in_old", "in_new", "dup"]
    return compare_sides(parsed.select(*flags, sided.alias("c")).select(*flags, "c.old", "c.new"), tracked)


def compare_sides(sided: DataFrame, tracked: list[str]) -> DataFrame:
    """The diff rows of :func:`diff_pairs` from both sides of every ID.

    ``old`` and ``new`` hold, per tracked column ``c``, the cleaned text ``t_c`` and
    the list-literal items ``i_c`` (null when the text is not a list literal). Cells
    that are known to be equal are null on both sides.
    """
    both = "(in_old AND in_new)"
    flagged = sided.select(
        "*",
        *[
            F.expr(f"{both} AND {key_sql(*_side('old', c))} != {key_sql(*_side('new', c))}").alias(f"d_{c}")
            for c in tracked
        ],
    )
    any_change = " OR ".join(f"d_{c}" for c in tracked) or "false"
    change_type = F.expr(
        "CASE WHEN in_old AND NOT in_new THEN 'removed' WHEN in_new AND NOT in_old THEN 'new' "
        f"WHEN {any_change} THEN 'changed' END"
    )
    kept = flagged.withColumn("change_type", change_type).where(
        _fail_on_dup("an ID appears on two different lines of one export: ").otherwise(
            F.col("change_type").isNotNull()
        )
    )
    entries = ", ".join(
        f"CASE WHEN d_{c} THEN named_struct('field', '{c}', 'old', {render_sql(*_side('old', c))}, "
        f"'new', {render_sql(*_side('new', c))}) END"
        for c in tracked
    )
    changes = (
        f"CAST(CASE WHEN {both} THEN filter(array({entries}), x -> x IS NOT NULL) "
        f"ELSE array() END AS {CHANGE_TYPE})"
        if tracked
        else f"CAST(array() AS {CHANGE_TYPE})"
    )
    ident = IDENTITY_COLUMN in tracked
    none = F.lit(None).cast("string")

    def ident_side(side: str):
        if not ident:
            return none
        return F.expr(f"CASE WHEN d_{IDENTITY_COLUMN} THEN {render_sql(*_side(side, IDENTITY_COLUMN))} END")

    division = "division" in tracked
    return kept.select(
        "pair_id",
        "id",
        "change_type",
        F.expr(changes).alias("changes"),
        (F.col(f"d_{IDENTITY_COLUMN}") if ident else F.lit(False)).alias("is_collision"),
        ident_side("old").alias("org_old"),
        ident_side("new").alias("org_new"),
        (F.col("old.t_division") if division else none).alias("division_old"),
        (F.col("new.t_division") if division else none).alias("division_new"),
    )


def shared_ids(raw: DataFrame, pairs: DataFrame) -> DataFrame:
    """IDs present on both sides of each pair."""
    return (
        raw.select("export_id", to_id("id").alias("id"))
        .where(F.col("id").isNotNull())
        .join(_sides(pairs), "export_id")
        .groupBy("pair_id", "id")
        .agg(F.bool_or("is_old").alias("in_old"), F.bool_or(~F.col("is_old")).alias("in_new"))
        .where(F.col("in_old") & F.col("in_new"))
        .select("pair_id", "id")
    )


def warnings(diff: DataFrame) -> DataFrame:
    """ID warnings of a diff: ``orphan`` per removed ID, ``collision`` per renamed one."""
    orphan = diff.where(F.col("change_type") == "removed").select(
        "pair_id",
        F.lit("orphan").alias("kind"),
        "id",
        F.format_string(
            "ID %d is missing from the new export; the partnership was deleted or its ID reassigned.",
            F.col("id"),
        ).alias("message"),
    )
    collision = diff.where(F.col("is_collision")).select(
        "pair_id",
        F.lit("collision").alias("kind"),
        "id",
        F.format_string(
            "ID %d: organization changed from %s to %s; check for ID reuse.",
            F.col("id"),
            F.col("org_old"),
            F.col("org_new"),
        ).alias("message"),
    )
    return orphan.unionByName(collision)


def summary(diff: DataFrame, pairs: DataFrame) -> DataFrame:
    """Per pair counts: new, removed, updated, orphans, collisions and flags.

    Pairs whose diff is empty still get a row of zeros, through a join with
    the (small) pair table.
    """
    counts = diff.groupBy("pair_id").agg(
        F.count_if(F.col("change_type") == "new").alias("n_new"),
        F.count_if(F.col("change_type") == "removed").alias("n_removed"),
        F.count_if(F.col("change_type") == "changed").alias("n_updated"),
        F.count_if(F.col("is_collision")).alias("n_collisions"),
    )
    zero = F.lit(0).cast("bigint")
    out = pairs.select("pair_id").join(counts, "pair_id", "left").select(
        "pair_id",
        *[F.coalesce(F.col(c), zero).alias(c) for c in ["n_new", "n_removed", "n_updated", "n_collisions"]],
    )
    return out.select(
        "pair_id",
        "n_new",
        "n_removed",
        "n_updated",
        F.col("n_removed").alias("n_orphans"),
        "n_collisions",
        ((F.col("n_new") + F.col("n_removed") + F.col("n_updated")) == 0).alias("is_empty"),
        ((F.col("n_removed") + F.col("n_collisions")) > 0).alias("has_warnings"),
    )


def changed_rows(diff: DataFrame) -> DataFrame:
    """One review row per changed ID, with a label and a changed-field count."""
    changed = diff.where(F.col("change_type") == "changed")
    org = F.filter("changes", lambda x: x["field"] == IDENTITY_COLUMN)
    n = F.size("changes").cast("int")
    return changed.select(
        "pair_id",
        "id",
        F.coalesce(
            F.try_element_at(org, F.lit(1))["old"],
            F.concat(F.lit("ID "), F.col("id").cast("string")),
        ).alias("label"),
        n.alias("n_fields"),
        F.when(n == 1, F.lit("1 field changed"))
        .otherwise(F.concat(n.cast("string"), F.lit(" fields changed")))
        .alias("fields_label"),
        "changes",
    )
