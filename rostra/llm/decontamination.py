"""Benchmark decontamination as a prefix-filtered set join, all in built-in expressions.

Benchmark items are cut into windows of consecutive words. A document contains
a window only if it contains each of the window's shingles, so it is enough to
look for the rarest one: shingles are counted over the corpus, each window is
joined on the shingle that occurs least, positions that leave no room for the
rest of the window are dropped, and the remaining words are compared exactly.

The windows are sent to every task in parts of at most ``WINDOWS_AT_ONCE``; a
larger benchmark takes more passes over the documents, each with bounded
memory.

Documents are known by their id together with a hash of their text: rows that
repeat both get the same result, and equal ids with different texts are judged
apart. Null texts have no words.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rostra.sources.storage import materialize, work_dir

# What separates words: ASCII other than digits and letters.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
SHINGLE = 5
WINDOWS_AT_ONCE = 100_000


def words(text: Column) -> Column:
    """Lower-cased words (A-Z only) of a text."""
    lowered = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.array_remove(F.split(lowered, BETWEEN_WORDS), "")


def item_windows(items: DataFrame, id_col: str, text_col: str, size: int) -> DataFrame:
    """Distinct windows of ``size`` words with the items they come from.

    An item with fewer words is one window; one without words has none.
    """
    cut = items.select(F.coalesce(F.col(id_col).cast("string"), F.lit("")).alias("item"), words(F.col(text_col)).alias("w"))
    starts = F.sequence(F.lit(1), F.greatest(F.size("w") - size + 1, F.lit(1)))
    return (
        cut.where(F.size("w") > 0)
        .select("item", F.explode(F.transform(starts, lambda i: F.slice("w", i, size))).alias("window"))
        .groupBy("window")
        .agg(F.collect_set("item").alias("items"))
    )


def shingle_at(all_words: str, start: Column, size: int) -> Column:
    """Hash of ``size`` words from a 0-based position."""
    return F.xxhash64(F.lit(size), *[F.get(all_words, start + i) for i in range(size)])


def window_hits(docs: DataFrame, windows: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Occurrences of windows: ``doc``, ``text_key``, ``start``, ``stop`` (in words), ``items``."""
    spark = docs.sparkSession
    folder = work_dir(spark, "decontamination")
    windows = materialize(spark, windows, f"{folder}/windows")
    length = F.size("window")
    shingled = windows.withColumn("k", F.least(length, F.lit(SHINGLE)))
    sizes = [r.k for r in shingled.select("k").distinct().collect()]  # between 1 and SHINGLE
    cut = docs.select(
        F.col(id_col).alias("doc"), F.xxhash64(text_col).alias("text_key"), words(F.col(text_col)).alias("w")
    )
    # One shingle of each size in use starts at every word. The outer form keeps
    # Spark from cutting the words once more just to skip texts without any.
    inside = (
        cut.select("doc", "text_key", "w", F.posexplode_outer("w").alias("at", "word"))
        .where(F.col("at").isNotNull())
        .withColumn(
            "shingle",
            F.explode(
                F.array(*[F.when(F.col("at") + k <= F.size("w"), shingle_at("w", F.col("at"), k)) for k in sizes])
            ),
        )
        if sizes
        else None
    )
    # Every shingle of every window, with its place inside the window.
    k = F.col("k")
    places = F.transform(
        F.sequence(F.lit(0), length - k),
        lambda i: F.struct(
            F.coalesce(*[F.when(k == n, shingle_at("window", i, n)) for n in sizes] or [F.lit(0)]).alias("shingle"),
            i.alias("offset"),
        ),
    )
    passes = -(-windows.count() // WINDOWS_AT_ONCE)
    hits = None
    for part in range(passes):
        own = (
            shingled.where(F.pmod(F.xxhash64("window"), F.lit(passes)) == part)
            .select("window", "items", F.explode(places).alias("p"))
            .select("window", "items", "p.shingle", "p.offset")
        )
        counts = (
            inside.select("shingle")
            .join(F.broadcast(own.select("shingle").distinct()), "shingle")
            .groupBy("shingle")
            .agg(F.count("*").alias("n"))
        )
        counts = materialize(spark, counts, f"{folder}/counts-{part}")
        # A window with a shingle that no document has cannot occur: no count, no join.
        rarest = (
            own.join(counts, "shingle", "left")
            .groupBy("window")
            .agg(
                F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "shingle", "offset")).alias("rare"),
                F.first("items").alias("items"),
            )
            .where("rare.n > 0")
            .select("window", "items", "rare.shingle", "rare.offset")
        )
        start = F.col("at") - F.col("offset")
        found = (
            inside.join(F.broadcast(rarest), "shingle")
            .where((start >= 0) & (start + F.size("window") <= F.size("w")))
            .where(F.slice("w", F.greatest(start, F.lit(0)) + 1, F.size("window")) == F.col("window"))
            .select("doc", "text_key", start.alias("start"), (start + F.size("window")).alias("stop"), "items")
        )
        hits = found if hits is None else hits.union(found)
    if hits is None:
        hits = cut.where(F.lit(False)).select(
            "doc", "text_key", F.lit(0).alias("start"), F.lit(0).alias("stop"), F.array(F.lit("")).alias("items")
        )
    return materialize(spark, hits, f"{folder}/hits")


def contamination(
    docs: DataFrame,
    items: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    window: int = 10,
) -> DataFrame:
    """Per document: its id, ``n_words``, ``n_hit``, ``items`` and ``contaminated``.

    ``n_hit`` counts the words inside any occurrence of an item's window, and
    ``items`` lists the ids of those items as sorted strings. Items with a null
    id are listed as an empty string.
    """
    hits = window_hits(docs, item_windows(items, item_col, text_col, window), id_col, text_col)
    earlier = (
        Window.partitionBy("doc", "text_key")
        .orderBy("start", "stop")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # Words of each occurrence that no earlier one has covered.
    covered = F.greatest(F.col("start"), F.coalesce(F.max("stop").over(earlier), F.lit(0)))
    new = hits.select("doc", "text_key", F.greatest(F.col("stop") - covered, F.lit(0)).alias("new"))
    n_hit = new.groupBy("doc", "text_key").agg(F.sum("new").alias("n_hit"))
    named = (
        hits.select("doc", "text_key", F.explode("items").alias("item"))
        .groupBy("doc", "text_key")
        .agg(F.array_sort(F.collect_set("item")).alias("items"))
    )
    n_words = F.coalesce(F.size(F.array_remove(F.split(text_col, BETWEEN_WORDS), "")), F.lit(0))
    rows = docs.select(
        F.col(id_col).alias("doc"), F.xxhash64(text_col).alias("text_key"), n_words.cast("bigint").alias("n_words")
    ).alias("r")

    def same(other: str) -> Column:
        return F.col("r.doc").eqNullSafe(F.col(f"{other}.doc")) & (F.col("r.text_key") == F.col(f"{other}.text_key"))

    return (
        rows.join(n_hit.alias("h"), same("h"), "left")
        .join(named.alias("i"), same("i"), "left")
        .select(
            F.col("r.doc").alias(id_col),
            "n_words",
            F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
            F.coalesce("items", F.array().cast("array<string>")).alias("items"),
            F.col("n_hit").isNotNull().alias("contaminated"),
        )
    )


def drop_contaminated(
    docs: DataFrame,
    items: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    window: int = 10,
) -> DataFrame:
    """The documents, all columns kept, in which no window of an item occurs."""
    hits = window_hits(docs, item_windows(items, item_col, text_col, window), id_col, text_col)
    bad = hits.select("doc", "text_key").distinct()
    return docs.join(
        bad,
        docs[id_col].eqNullSafe(bad["doc"]) & (F.xxhash64(docs[text_col]) == bad["text_key"]),
        "left_anti",
    )
