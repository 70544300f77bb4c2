"""Names typed in different ways: partner organizations and science fields.

Match keys fold what typing changes (case, white space, punctuation) and keep
what tells names apart (letters, accents, digits).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rostra.functions.text import WHITESPACE, clean_sql, json_sql, list_of, strip_ws, with_parsed
from rostra.operators import taxonomy
from rostra.sources import storage

_FOLDED = "[\\p{P}" + "".join(f"\\x{{{ord(c):x}}}" for c in WHITESPACE) + "]+"
LEAST_SIMILARITY = 0.6
CLOSE = 0.85  # a name typed a little differently is this similar
MARKS = 2
PIECE = 3


def match_key(name: Column | str) -> Column:
    """A name in lower case without white space and punctuation."""
    return F.lower(F.regexp_replace(name, _FOLDED, ""))


def organization_names(raw: DataFrame) -> DataFrame:
    """Every distinct item of ``org_name`` with its ``match_key`` and mentions.

    Exact repeat lines and repeated items count; names without a letter, digit or
    symbol are left out.
    """
    items = with_parsed(raw, {"_org": "org_name"}).select("export_id", F.explode(list_of("_org")).alias("name"))
    return (
        items.groupBy("name")
        .agg(
            F.count("*").alias("n_mentions"),
            F.min("export_id").alias("first_export_id"),
            F.max("export_id").alias("last_export_id"),
        )
        .select(match_key("name").alias("match_key"), "*")
        .where("match_key != ''")
    )


def variants(names: DataFrame) -> DataFrame:
    """The names that share their ``match_key`` with another name."""
    shared = names.groupBy("match_key").agg(F.count("*").alias("n")).where("n > 1").select("match_key")
    return names.join(shared, "match_key").select("match_key", "name", "n_mentions", "first_export_id", "last_export_id")


def pieces(key: Column | str) -> Column:
    """The distinct three-character pieces of a key; a shorter key is one piece."""
    starts = F.sequence(F.lit(1), F.greatest(F.char_length(key) - (PIECE - 1), F.lit(1)))
    return F.array_distinct(F.transform(starts, lambda i: F.substring(key, i, F.lit(PIECE))))


def _marks(pieces: str) -> list[Column]:
    """A set of pieces as ``MARKS`` numbers with one bit per piece; pieces may share a bit."""
    bit = f"pmod(xxhash64(x), {64 * MARKS})"
    return [
        F.expr(f"aggregate({pieces}, 0L, (a, x) -> a | CASE WHEN {bit} div 64 = {i} THEN shiftleft(1L, CAST({bit} % 64 AS INT)) ELSE 0L END)")
        for i in range(MARKS)
    ]


def similar_keys(asked: DataFrame, known: DataFrame, least: float = LEAST_SIMILARITY) -> DataFrame:
    """Pairs of keys whose pieces overlap by ``least`` or more: ``key``, ``other``, ``similarity``.

    Both tables have distinct ``key``. Two sets can only be that similar if they
    share one of their rarest pieces, so keys meet on those alone. Where they meet,
    their marks tell most unlike pairs at once and the pieces of the others are
    compared, so that only similar pairs leave the join. A pair is returned once for
    each rare piece it shares.
    """
    cut = {"key": asked.select("key"), "other": known.select(F.col("key").alias("other"))}
    seen = known.select(F.explode(pieces("key")).alias("piece")).groupBy("piece").agg(F.count("*").alias("n"))

    def rarest(name: str) -> DataFrame:
        """The pieces of each key of which a similar key must have one."""
        size = F.size("ranked")
        needed = size - F.ceil(size * F.lit(least) - F.lit(1e-9)).cast("int") + 1
        return (
            cut[name]
            .select(name, F.explode(pieces(name)).alias("piece"))
            .join(seen, "piece", "left")
            .groupBy(name)
            .agg(F.array_sort(F.collect_list(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "piece"))).alias("ranked"))
            .select(name, size.alias(f"{name}_size"), F.slice("ranked.piece", F.lit(1), needed).alias("rare"), *[m.alias(f"{name}_{i}") for i, m in enumerate(_marks("ranked.piece"))])
            .select("*", F.explode("rare").alias("piece"))
            .drop("rare")
        )

    def lacks(one: str, two: str) -> Column:
        """At least so many pieces of one key are not in the other."""
        return sum((F.bit_count(F.col(f"{one}_{i}").bitwiseAND(F.bitwise_not(f"{two}_{i}"))) for i in range(MARKS)), F.lit(0))

    shared = (F.col("key_size") + F.col("other_size")) * F.lit(least / (1 + least)) - 1e-6
    alike = (lacks("key", "other") <= F.col("key_size") - shared) & (lacks("other", "key") <= F.col("other_size") - shared)
    common = F.size(F.array_intersect(pieces("key"), pieces("other")))
    return (
        rarest("other")
        .join(rarest("key"), "piece")
        .where(alike)
        # As a generated row it isn't worked out for the pairs that the marks tell apart.
        .select("key", "other", "key_size", "other_size", F.explode(F.array(common)).alias("common"))
        .select("key", "other", (F.col("common") / (F.col("key_size") + F.col("other_size") - F.col("common"))).alias("similarity"))
        .where(F.col("similarity") >= least)
    )


def most_similar(asked: DataFrame, known: DataFrame, least: float = LEAST_SIMILARITY) -> DataFrame:
    """For each asked ``key`` its most similar known one: ``key``, ``similarity``, ``spelled``.

    ``known`` has a name (``spelled``) for each key; ties go to the first one. Most
    names differ little from a known one and are found among very similar keys, which
    few keys are. Only the rest is compared with all that are similar enough.
    """
    spark = asked.sparkSession
    folder = storage.work_dir(spark, "most_similar")
    asked, known = (storage.materialize(spark, df, f"{folder}/{name}") for name, df in (("asked", asked), ("known", known)))
    found = None
    for bound in sorted({max(least, CLOSE), least}, reverse=True):
        best = (
            similar_keys(asked, known, bound)
            .distinct()
            .join(known.withColumnRenamed("key", "other"), "other")
            .groupBy("key")
            .agg(F.min(F.struct((-F.col("similarity")).alias("s"), "spelled")).alias("best"))
            .select("key", (-F.col("best.s")).alias("similarity"), "best.spelled")
        )
        best = storage.materialize(spark, best, f"{folder}/best-{bound}")
        asked = asked.join(best, "key", "left_anti")
        found = best if found is None else found.unionByName(best)
    return found


def match_partners(office_rows: DataFrame, names: DataFrame, least: float = LEAST_SIMILARITY) -> DataFrame:
    """Each partner name of the office lists with the record list's name for it.

    ``names`` are the record list's :func:`organization_names`. ``match`` is
    ``same`` (exactly this name), ``spelling`` (equal match key), ``similar`` or
    ``missing``; ties go to the first name in code point order.
    """
    parsed = with_parsed(office_rows, {"_org": "org_name"})
    listed = (
        parsed.select(F.expr(clean_sql("office")).alias("office"), F.explode(list_of("_org")).alias("name"))
        .groupBy("name")
        .agg(F.array_sort(F.collect_set("office")).alias("offices"))
        .select("name", "offices", match_key("name").alias("key"))
        .where("key != ''")
    )
    same = names.select("name", F.lit(True).alias("is_same"))
    by_key = names.groupBy(F.col("match_key").alias("key")).agg(F.min("name").alias("spelled"))
    found = listed.join(same, "name", "left").join(by_key, "key", "left")
    open_keys = found.where("is_same is null and spelled is null").select("key").distinct()
    near = most_similar(open_keys, by_key, least).withColumnRenamed("spelled", "best")
    match = (
        F.when(F.col("is_same"), "same").when(F.col("spelled").isNotNull(), "spelling").when(F.col("best").isNotNull(), "similar").otherwise("missing")
    )
    return found.join(near, "key", "left").select(
        "name",
        "offices",
        match.alias("match"),
        F.when(F.col("is_same"), F.col("name")).otherwise(F.coalesce("spelled", "best")).alias("org"),
        F.when(F.col("is_same") | F.col("spelled").isNotNull(), 1.0).otherwise(F.col("similarity")).alias("similarity"),
    )


def field_aliases(raw: DataFrame, taxonomy_rows: DataFrame) -> DataFrame:
    """Field items unknown to the taxonomy that match one of its fields but for case or padding.

    Items and fields are compared as written. ``difference`` is ``white space`` if
    trimming alone makes them equal, else ``case``.
    """
    text = clean_sql("science_fields")
    written = f"CASE WHEN {text} != '' THEN coalesce({json_sql(text)}, array(science_fields)) END"
    items = (
        raw.select("export_id", F.explode(F.expr(written)).alias("item"))
        .groupBy("item")
        .agg(F.count("*").alias("n_mentions"), F.max("export_id").alias("last_export_id"))
    )
    entries = taxonomy.catalog(taxonomy_rows).select("line_no")
    fields = taxonomy_rows.join(entries, "line_no").select("field").distinct()
    unknown = items.join(fields.withColumnRenamed("field", "item"), "item", "left_anti")
    return (
        unknown.withColumn("folded", F.lower(strip_ws("item")))
        .join(fields.withColumn("folded", F.lower(strip_ws("field"))), "folded")
        .select(
            "item",
            "field",
            F.when(strip_ws("item") == strip_ws("field"), "white space").otherwise("case").alias("difference"),
            "n_mentions",
            "last_export_id",
        )
    )
