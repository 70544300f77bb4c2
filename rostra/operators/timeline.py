"""Records over time: every line of a record next to the line before it.

The whole history costs one exchange. Raw lines are dealt out by record ID and
sorted by export, so each line meets its predecessor as its neighbour. Most cells
repeat the export before letter by letter; only those that don't are parsed and
compared. Changes, versions, statuses and reassigned IDs are all read from this
one order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rostra.functions.text import key_sql, list_of, parsed_refs, ref, to_id, with_parsed
from rostra.operators.diff import IDENTITY_COLUMN, TRACKED_COLUMNS, compare_lines, edited
from rostra.operators.ingest import LIST_COLUMNS
from rostra.operators.skew import join_spread

# Clean name of each tracked column, and which of them are lists.
LISTS = {source: name for name, source in LIST_COLUMNS}
CLEAN_NAMES = {c: LISTS.get(c, c) for c in TRACKED_COLUMNS}


def export_steps(raw: DataFrame) -> DataFrame:
    """Each export's place in time (``step``, from 1) and the export after it."""
    found = [r.export_id for r in raw.select("export_id").distinct().orderBy("export_id").collect()]  # one per export
    rows = [(e, i, after) for i, (e, after) in enumerate(zip(found, [*found[1:], None]), 1)]
    return raw.sparkSession.createDataFrame(rows, "export_id bigint, step int, next_export bigint")


def record_lines(raw: DataFrame, exports: list[int] | None = None) -> DataFrame:
    """One row per record and export that has it, next to its row before.

    ``line`` holds the raw tracked cells. ``before`` holds those of the export just
    before, and is null when that export lacks the record. ``last_seen`` is the
    last earlier export with the record, however long ago. ``gone`` says that there
    is a next export and that it lacks the record. With ``exports``, only what
    concerns these and the exports before them is read.

    Exact repeat lines count once, lines without a usable ID don't count, and an ID
    on two different lines of one export is an error.
    """
    steps = export_steps(raw)
    if exports is not None:
        steps = steps.where(F.col("export_id").isin(exports) | F.col("next_export").isin(exports))
    tracked = [c for c in TRACKED_COLUMNS if c in raw.columns]
    by_id = Window.partitionBy("id").orderBy("step", "line_no")
    lines = (
        raw.select("export_id", "line_no", to_id("id").alias("id"), F.struct(*map(ref, tracked)).alias("line"))
        .where(F.col("id").isNotNull())
        .join(steps, "export_id")
        .withColumn("step_above", F.lag("step").over(by_id))
        .withColumn("line_above", F.lag("line_no").over(by_id))
    )
    repeat = F.coalesce(F.col("step_above") == F.col("step"), F.lit(False))
    failed = F.raise_error(F.concat(F.lit("an ID appears on two different lines of one export: "), F.col("id").cast("string")))
    once = lines.where(F.when(repeat & (F.col("line_above") != F.col("line_no")), failed).otherwise(~repeat))
    follows = F.lag("step").over(by_id) == F.col("step") - 1
    stays = F.coalesce(F.lead("step").over(by_id) == F.col("step") + 1, F.lit(False))
    return once.select(
        "id",
        "export_id",
        "line_no",
        "step",
        "next_export",
        "line",
        F.when(follows, F.lag("line").over(by_id)).alias("before"),
        F.lag("export_id").over(by_id).alias("last_seen"),
        (F.col("next_export").isNotNull() & ~stays).alias("gone"),
    )


def _tracked(lines: DataFrame) -> list[str]:
    return lines.schema["line"].dataType.names


def _with_changes(lines: DataFrame, columns: list[str]) -> DataFrame:
    """Add ``changed_<column>``: whether the comparison forms before and now differ."""
    lines = lines.select("*", *[(F.col("before").isNotNull() & edited(c)).alias(f"edited_{c}") for c in columns])
    cells = {f"{side}_{c}": f"{side}.{ref(c)}" for side in ("before", "line") for c in columns}
    parsed = with_parsed(lines, cells, {f"{side}_{c}": f"edited_{c}" for side in ("before", "line") for c in columns}, numbers=True)

    def key(side: str, c: str) -> str:
        return key_sql(*parsed_refs(f"{side}_{c}"))

    changed = [F.expr(f"edited_{c} AND {key('before', c)} != {key('line', c)}").alias(f"changed_{c}") for c in columns]
    kept = [ref(c) for c in lines.columns if not c.startswith("edited_")]
    # As a generated row, the flags are worked out once however often they are used.
    return parsed.select(*kept, F.explode(F.array(F.struct(*changed))).alias("flags")).select(*kept, "flags.*")


def clean_cells(side: str, columns: list[str]) -> list[Column]:
    """The typed values of a struct of raw tracked cells, parsed by :func:`parse_sides`."""
    return [
        (list_of(f"{side}_{c}") if c in LISTS else F.col(f"{side}_{c}__t")).alias(CLEAN_NAMES[c]) for c in columns
    ]


def parse_sides(lines: DataFrame, sides: list[str], columns: list[str]) -> DataFrame:
    """Parse the raw cells of the given structs for :func:`clean_cells`."""
    return with_parsed(lines, {f"{side}_{c}": f"{side}.{ref(c)}" for side in sides for c in columns})


def changes(raw: DataFrame, exports: list[int] | None = None) -> DataFrame:
    """Every record change over all exports, in the columns of a pairwise diff.

    ``pair_id`` is the export that brought the change. The first export is only a
    baseline. With ``exports``, only their changes are returned.
    """
    lines = record_lines(raw, exports)
    arrives = F.col("step") > 1
    edits = F.lit(False)
    for c in _tracked(lines):
        edits |= edited(c)
    nothing = F.lit(None).cast(lines.schema["line"].dataType)
    yes, no = F.lit(True), F.lit(False)
    own = F.struct(
        F.col("export_id").alias("pair_id"), F.col("before").isNotNull().alias("in_old"), yes.alias("in_new"),
        F.col("before").alias("before"), F.col("line").alias("line"),
    )
    leaves = F.struct(
        F.col("next_export").alias("pair_id"), yes.alias("in_old"), no.alias("in_new"), F.col("line").alias("before"), nothing.alias("line")
    )
    events = lines.select(
        "id",
        F.explode(F.array_compact(F.array(F.when(arrives & (F.col("before").isNull() | edits), own), F.when(F.col("gone"), leaves)))).alias("e"),
    ).select("id", "e.*", no.alias("dup"))
    return compare_lines(events if exports is None else events.where(F.col("pair_id").isin(exports)))


def versions(raw: DataFrame) -> DataFrame:
    """Every state of every record with the exports over which it held.

    A version ends with a change in comparison form, a removal or the latest
    export. Its values are those of its first export.
    """
    lines = record_lines(raw)
    tracked = _tracked(lines)
    changed = F.lit(False)
    for c in tracked:
        changed |= F.col(f"changed_{c}")
    over = Window.partitionBy("id").orderBy("step")
    whole = Window.partitionBy("id")
    starts = (
        _with_changes(lines, tracked)
        .withColumn("final", F.max("export_id").over(whole))
        .where(F.col("before").isNull() | changed)
        .withColumn("until", F.coalesce(F.lead("last_seen").over(over), "final"))
    )
    latest = raw.agg(F.max("export_id")).scalar()
    return parse_sides(starts, ["line"], tracked).select(
        "id",
        F.col("export_id").alias("from_export_id"),
        F.col("until").alias("to_export_id"),
        (F.col("until") == latest).alias("is_current"),
        *clean_cells("line", tracked),
    )


def reused_ids(raw: DataFrame) -> DataFrame:
    """Both states of every record whose organization changed under its ID."""
    lines = record_lines(raw)
    tracked = _tracked(lines)
    found = _with_changes(lines, [IDENTITY_COLUMN]).where(F.col(f"changed_{IDENTITY_COLUMN}"))
    old, new = (clean_cells(side, tracked) for side in ("before", "line"))
    names = [CLEAN_NAMES[c] for c in tracked]
    pairs = [c.alias(f"{age}_{name}") for name, o, n in zip(names, old, new) for age, c in (("old", o), ("new", n))]
    return parse_sides(found, ["before", "line"], tracked).select("export_id", "id", *pairs)


def reassigned_ids(raw: DataFrame) -> DataFrame:
    """Removed and new IDs of the same export that name the same organization.

    ``n_equal`` counts the tracked columns, the organization included, that are
    equal in comparison form. Records without an organization pair with nothing.
    """
    lines = record_lines(raw)
    tracked = _tracked(lines)
    left = lines.where("gone").select(F.col("next_export").alias("export_id"), F.col("id").alias("old_id"), F.col("line").alias("old"))
    came = lines.where((F.col("step") > 1) & F.col("before").isNull()).select("export_id", F.col("id").alias("new_id"), F.col("line").alias("new"))

    def keyed(rows: DataFrame, side: str) -> DataFrame:
        parsed = with_parsed(rows, {c: f"{side}.{ref(c)}" for c in tracked}, numbers=True)
        keys = [F.expr(key_sql(*parsed_refs(c))).alias(c) for c in tracked]
        named = parsed.select("export_id", f"{side}_id", F.struct(*keys).alias(side)).withColumn("org", F.col(side)[IDENTITY_COLUMN])
        return named.where(~F.col("org.l") | (F.size("org.i") > 0))

    equal = sum((F.when(F.col("old")[c] == F.col("new")[c], 1).otherwise(0) for c in tracked), F.lit(0))
    return join_spread(keyed(left, "old"), keyed(came, "new"), ["export_id", "org"]).select(
        "export_id", "old_id", "new_id", equal.cast("int").alias("n_equal")
    )


def status_stays(raw: DataFrame, column: str = "status") -> DataFrame:
    """How long records stay in each status and where they go from there.

    A stay is a run of successive exports in which a record has one status: its
    distinct items, sorted and joined. Returns per ``status``, ``outcome``
    (``open``, ``removed`` or ``changed``) and ``next_status`` the number of stays
    and their mean length in exports.
    """
    parsed = with_parsed(record_lines(raw), {"_now": f"line.{ref(column)}"})
    over = Window.partitionBy("id").orderBy("step")
    status = F.array_join(F.array_sort(F.array_distinct(list_of("_now"))), ", ")
    lines = parsed.select("id", "step", "next_export", "gone", F.col("before").isNull().alias("opens"), status.alias("status"))
    entered = lines.withColumn("opens", F.col("opens") | (F.lag("status").over(over) != F.col("status")))
    # A line ends a stay if the next one opens another or there is none.
    stays = (
        entered.withColumn("began", F.max(F.when(F.col("opens"), F.col("step"))).over(over.rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("next_status", F.lead("status").over(over))
        .withColumn("ends", F.coalesce(F.lead("opens").over(over), F.lit(True)))
        .where("ends")
    )
    outcome = F.when(F.col("next_export").isNull(), "open").when(F.col("gone"), "removed").otherwise("changed")
    return (
        stays.withColumn("outcome", outcome)
        .withColumn("next_status", F.when(F.col("outcome") == "changed", F.col("next_status")))
        .groupBy("status", "outcome", "next_status")
        .agg(F.count("*").alias("n_stays"), F.avg(F.col("step") - F.col("began") + 1).alias("mean_exports"))
    )
