"""SimHash near-duplicates by meet-in-the-middle ball hashing.

A document's fingerprint is the majority vote over the hashes of its word
shingles. Two fingerprints within ``2 r`` bits have a common variant within
``r`` bits of both, so every distinct fingerprint emits all its variants within
half the radius and the variants are grouped. A group holds only fingerprints
around one variant, at most one ball, whatever the data: each is linked to the
group's smallest one after their distance is verified.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rostra.llm.blocks import by_slices
from rostra.llm.components import connected_components
from rostra.sources.storage import materialize, work_dir

BITS = 64
HASH_SEED = 42


def fingerprint_of(text: str | None, shingle: int) -> int:
    """SimHash of one text as a signed 64-bit integer; zero without words."""
    words = (text or "").encode().lower().split()  # on bytes, both touch ASCII only
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = (ends - list(map(len, words)) - 1).tolist()
    ends = (ends - 1)[min(shingle, len(words)) - 1 :].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], HASH_SEED) for a, b in zip(starts, ends)], np.uint64)
    votes = sum(
        np.unpackbits(hashes[i : i + 65536].view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
        for i in range(0, len(hashes), 65536)
    )
    return int(np.packbits(2 * votes > len(hashes)).view(np.int64)[0])


def fingerprint(text: Column | str, shingle: int = 3) -> Column:
    """SimHash of a text column as ``bigint``.

    ASCII letters are lower-cased and words are cut at ASCII white space; a
    text shorter than a shingle counts as one. Null and wordless texts have
    fingerprint zero.
    """

    def batch(texts: list[str | None]) -> pa.Array:
        return pa.array([fingerprint_of(t, shingle) for t in texts], pa.int64())

    @F.arrow_udf("bigint")
    def compute(column: pa.Array) -> pa.Array:
        return by_slices(column, batch, pa.int64())

    return compute(text)


def ball(value: Column, radius: int) -> Column:
    """All 64-bit values within ``radius`` bits of ``value``, as an array."""
    masks = [0] + [
        sum(1 << b for b in bits) for r in range(1, radius + 1) for bits in combinations(range(BITS), r)
    ]
    signed = [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]
    return F.transform(F.lit(np.array(signed, np.int64)), lambda mask: value.bitwiseXOR(mask))


def near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle: int = 3,
    max_distance: int = 2,
) -> DataFrame:
    """One row per input row: its id, ``fingerprint`` and ``component_id``.

    Documents link when their fingerprints differ in at most ``max_distance``
    bits (an even number); ``component_id`` is the smallest id reachable over
    links. Equal fingerprints always link, those of empty texts included. Rows
    with a null id keep a fingerprint and join the component of their
    fingerprint without lending it their id. Other columns are ignored.
    """
    if max_distance < 0 or max_distance % 2:
        raise ValueError("max_distance must be even: both sides search half of it")
    spark, radius = docs.sparkSession, max_distance // 2
    folder = work_dir(spark, "simhash")
    prints = materialize(
        spark,
        docs.select(F.col(id_col).alias("id"), fingerprint(F.col(text_col), shingle).alias("fingerprint")),
        f"{folder}/fingerprints",
    )
    distinct = materialize(
        spark, prints.groupBy("fingerprint").agg(F.min("id").alias("first")), f"{folder}/distinct"
    )
    # Few variants meet in the task that makes them, so they are dealt out before they are grouped.
    meeting = (
        distinct.select("fingerprint", F.explode(ball(F.col("fingerprint"), radius)).alias("variant"))
        .repartition("variant")
        .groupBy("variant")
        .agg(F.min("fingerprint").alias("head"), F.count("*").alias("n"))
        .where("n > 1")
    )
    links = (
        meeting.select("head", F.explode(ball(F.col("variant"), radius)).alias("fingerprint"))
        .where("fingerprint <> head")
        .distinct()
        .join(distinct, "fingerprint")
        .where(F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("head"))) <= max_distance)
    )
    linked = connected_components(links, "fingerprint", "head")
    classes = distinct.join(linked, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("class")
    )
    smallest = classes.groupBy("class").agg(F.min("first").alias("component_id"))
    named = classes.join(smallest, "class").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select(
        F.col("id").alias(id_col), "fingerprint", "component_id"
    )


def keep_one_of_each(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle: int = 3,
    max_distance: int = 2,
) -> DataFrame:
    """The document with the smallest id of each near-duplicate component, all columns kept.

    Of rows that repeat an id one stays; rows with a null id are dropped.
    """
    found = near_duplicates(docs, id_col, text_col, shingle, max_distance)
    # Only ids that go or repeat are joined back, so most texts need no grouping.
    special = materialize(
        docs.sparkSession,
        found.where(F.col(id_col).isNotNull())
        .groupBy(id_col)
        .agg(F.bool_or(F.col(id_col) == F.col("component_id")).alias("stays"), F.count("*").alias("n"))
        .where("n > 1 OR NOT stays")
        .select(id_col, "stays"),
        f"{work_dir(docs.sparkSession, 'simhash')}/special",
    )
    rows = docs.where(F.col(id_col).isNotNull())
    single = rows.join(special, id_col, "left_anti")
    repeated = rows.join(special.where("stays"), id_col, "left_semi")
    return single.unionByName(repeated.dropDuplicates([id_col]))
