"""Credential scan that links the parts of multipart credentials.

Three patterns report secrets by themselves. A credential is often spread over
several places, though: an account name, a key and the server it opens. Such
parts are weak evidence alone, so they are reported only when complementary
parts stand in the same scope, a stretch of ``SCOPE`` characters. Parts and
their partners meet in an interval join: positions are put into cells as wide
as the scope, each cell keeps the first and last position per kind of part, and
a candidate compares itself with its own and the two neighbouring cells. No
pairs of parts are listed, so a text full of keys costs no more than its
length.

Everything runs in built-in expressions. Positions count code points and ends
are exclusive. Documents are known by id and text hash, so repeated rows get
equal results; null texts are empty.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rostra.sources.storage import materialize, work_dir

SCOPE = 200

# kind: (pattern, part it plays, shortest whole match, shortest group 2 or None)
REPORTED = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        "secret",
        1,
        6,
    ),
    "access": (r"AKIA[A-Z0-9]+", "identifier", 20, None),
    "hex": (r"[0-9a-f]{24,}", "secret", 24, None),
}
# Weak parts: reported only next to the parts that make them a credential.
LINKED = {
    "account": (
        r"""(?i)\b(user(?:name)?|login|account|client_id)["']?\x20*[:=]\x20*["']?([A-Za-z0-9@_.-]+)""",
        "identifier",
        1,
        3,
    ),
    "key": (r"(?<![A-Za-z0-9+/])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/=])", "secret", 40, None),
    "endpoint": (r"""(?:https?|jdbc:[a-z]+|postgres|mysql|mongodb|redis)://[^\s"'<>|]+""", "endpoint", 8, None),
}
# What must be in scope of a weak part of each role.
PARTNERS = {"identifier": ["secret"], "secret": ["identifier"], "endpoint": ["identifier", "secret"]}
KINDS = [*REPORTED, *LINKED]
SPAN = "struct<start:int,kind:int,stop:int>"


def spans(text: Column, kind: str) -> Column:
    """Leftmost non-overlapping matches of one kind as an array of spans.

    The text between the matches gives their positions: a match starts after
    all earlier gaps and matches.
    """
    pattern, _, shortest, shortest_value = (REPORTED | LINKED)[kind]
    regex = F.lit(pattern)
    parts = F.arrays_zip(
        F.split(text, pattern).alias("gap"),
        F.regexp_extract_all(text, regex, F.lit(0)).alias("whole"),
        F.regexp_extract_all(text, regex, F.lit(2 if shortest_value else 0)).alias("value"),
    )
    none = F.array().cast(f"array<{SPAN}>")

    def length(part: Column) -> Column:
        return F.char_length(part["gap"]) + F.coalesce(F.char_length(part["whole"]), F.lit(0))

    def step(state: Column, part: Column) -> Column:
        start = state["at"] + F.char_length(part["gap"])
        stop = state["at"] + length(part)
        good = (stop - start >= shortest) & (F.char_length(part["value"]) >= (shortest_value or 1))
        span = F.struct(start.alias("start"), F.lit(KINDS.index(kind)).alias("kind"), stop.alias("stop"))
        found = F.when(good, F.array_append(state["found"], span)).otherwise(state["found"])
        return F.struct(stop.alias("at"), found.alias("found"))

    def block(state: Column, own: Column) -> Column:
        first = F.struct(state["at"].alias("at"), none.alias("found"))
        inside = F.aggregate(own, first, step)
        return F.struct(inside["at"].alias("at"), F.array_append(state["found"], inside["found"]).alias("found"))

    def locate(parts: Column) -> Column:
        # Every append copies its list, so long lists grow in blocks of about the square root.
        width = F.ceil(F.sqrt(F.size(parts))).cast("int")
        blocks = F.transform(F.sequence(F.lit(1), F.size(parts), width), lambda i: F.slice(parts, i, width))
        start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<array<{SPAN}>>").alias("found"))
        return F.aggregate(blocks, start, block, lambda s: F.flatten(s["found"]))

    # Inside a transform the matches are found once, however often they are used.
    found = F.get(F.transform(F.array(parts), locate), F.lit(0))
    return F.when(text.rlike(pattern), found).otherwise(none)


def show(found: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined, by start and then kind."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(
        F.transform(
            F.array_sort(found), lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["stop"])
        ),
        ",",
    )


def find_credentials(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: its id, ``reported`` and ``linked`` spans.

    ``reported`` holds the spans that are secrets by themselves, ``linked`` the
    weak parts with their partners in scope. A span has ``start``, ``kind``
    (index in ``KINDS``) and ``stop``.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col(text_col), F.lit(""))
    found = materialize(
        spark,
        docs.select(
            F.col(id_col).alias("doc"),
            F.xxhash64(text_col).alias("text_key"),
            F.concat(*[spans(text, kind) for kind in REPORTED]).alias("reported"),
            F.concat(*[spans(text, kind) for kind in LINKED]).alias("weak"),
        ),
        f"{work_dir(spark, 'credentials')}/parts",
    )
    roles = F.array(*[F.lit(role) for _, role, _, _ in (REPORTED | LINKED).values()])
    cell = F.floor(F.col("span.start") / SCOPE)
    parts = (
        found.where(F.size("weak") > 0)
        .dropDuplicates(["doc", "text_key"])
        .select("doc", "text_key", F.explode(F.concat("reported", "weak")).alias("span"))
        .select("doc", "text_key", "span", F.get(roles, F.col("span.kind")).alias("role"), cell.alias("cell"))
    )
    held = parts.groupBy(
        F.col("doc").alias("held_doc"), F.col("text_key").alias("held_key"), F.col("cell").alias("held_cell"), F.col("role").alias("held_role")
    ).agg(F.min("span.start").alias("first"), F.max("span.start").alias("last"))
    partners = F.create_map(*[x for r, p in PARTNERS.items() for x in (F.lit(r), F.array(*map(F.lit, p)))])
    start = F.col("span.start")
    linked = (
        parts.where(F.col("span.kind") >= len(REPORTED))
        .withColumn("near", F.explode(F.array(*[F.col("cell") + i for i in (-1, 0, 1)])))
        .join(
            held,
            F.col("doc").eqNullSafe(F.col("held_doc"))
            & (F.col("text_key") == F.col("held_key"))
            & (F.col("near") == F.col("held_cell"))
            & F.array_contains(partners[F.col("role")], F.col("held_role"))
            & (F.least(F.abs(start - F.col("first")), F.abs(start - F.col("last"))) <= SCOPE),
        )
        .groupBy("doc", "text_key", "span", "role")
        .agg(F.count_distinct("held_role").alias("n"))
        .where(F.col("n") == F.size(partners[F.col("role")]))
        .groupBy(F.col("doc").alias("linked_doc"), F.col("text_key").alias("linked_key"))
        .agg(F.collect_list("span").alias("linked"))
    )
    return found.join(
        linked,
        F.col("doc").eqNullSafe(F.col("linked_doc")) & (F.col("text_key") == F.col("linked_key")),
        "left",
    ).select(
        F.col("doc").alias(id_col),
        "reported",
        F.coalesce("linked", F.array().cast(f"array<{SPAN}>")).alias("linked"),
    )
