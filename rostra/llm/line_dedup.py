"""Fuzzy line deduplication over a whole corpus.

Lines are compared by their sets of character shingles. Equal lines are folded
first. Each distinct line gets a MinHash signature from a single hash of its
shingles, one minimum per bin, and lines that agree in all bins of a band become
candidates. A pair is looked at in the first band it shares only; the exact
Jaccard similarity of the shingle sets then decides, inside a unit of work that
skips pairs already hanging together. Distributed union-find joins the links,
and the first line (by document id and line number) of each component is kept.

With 8 bands of 4 bins, a pair with similarity 0.8 becomes a candidate with
probability 0.985, one with 0.9 with probability above 0.9999.

Blank lines separate paragraphs: they are never duplicates. Lines shorter than
a shingle equal only themselves. Null texts have no lines. Documents with a null
id take part: their lines go if another document has them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rostra.functions.text import ref
from rostra.llm.blocks import SLICE_BYTES, by_slices, row_bytes
from rostra.llm.components import connected_components
from rostra.llm.crowds import comparison_units, gather_units, matrix, parts, runs, whole_units
from rostra.sources.storage import materialize, work_dir

SHINGLE = 8
BANDS, ROWS = 8, 4
BIN_BITS = 5  # 32 bins, one per band and row
LEAST_SIMILARITY = 0.8
BLOCK = 256
PAIRS = 500_000  # compared at a time
SIGNED_BYTES = 250_000  # of text, signed at a time
EMPTY = np.uint32(0xFFFFFFFF)
MIX = np.uint64(0x9E3779B97F4A7C15)


def window_hashes(lines: list[str], kind: type) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all windows over the joined lines, the line each one starts in, and those that reach into the next.

    A line shorter than a shingle is padded to one.
    """
    sizes = np.array([max(len(line), SHINGLE) for line in lines])
    padded = "".join(line if len(line) >= SHINGLE else line.ljust(SHINGLE, "\n") for line in lines)
    value = np.frombuffer(padded.encode("utf-32-le"), np.uint32).astype(kind)
    value += kind(1)
    bits = value.itemsize * 8
    base, span = int(MIX) % (1 << bits), 1
    while span < SHINGLE:  # from hashes of n characters to hashes of 2n
        ahead = value[span:]
        value = value[:-span] * kind(base)
        value += ahead
        base, span = base * base % (1 << bits), 2 * span
    value ^= value >> kind(bits // 2 - 1)
    value *= kind(int(MIX) % (1 << bits))
    owner = np.repeat(np.arange(len(lines), dtype=np.int32), sizes)[: len(value)]
    across = (np.cumsum(sizes)[:-1, None] - np.arange(1, SHINGLE)).ravel()
    return value, owner, across


def shingles(lines: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all shingles of the lines, and the line each one belongs to."""
    hashes, owner, across = window_hashes(lines, np.uint64)
    whole = np.ones(len(owner), dtype=bool)
    whole[across] = False
    return hashes[whole], owner[whole]


def band_keys(lines: list[str]) -> np.ndarray:
    """One 32-bit key per line and band."""
    bins = 1 << BIN_BITS
    hashes, owner, across = window_hashes(lines, np.uint32)
    place = owner * np.int64(bins)
    place += hashes >> np.uint32(32 - BIN_BITS)
    hashes <<= np.uint32(BIN_BITS)
    hashes[across] = EMPTY
    least = np.full(len(lines) * bins, EMPTY)
    np.minimum.at(least, place, hashes)
    least = least.reshape(-1, bins)
    # Empty bins borrow from the next full one, marked by the distance.
    gaps = np.flatnonzero((least == EMPTY).any(axis=1))
    own = least[gaps]
    filled = own.copy()
    for distance in range(1, bins):
        open_bins = filled == EMPTY
        if not open_bins.any():
            break
        lent = np.roll(own, -distance, axis=1)
        filled = np.where(open_bins & (lent != EMPTY), lent + np.uint32(distance * 0x9E3779B1 & 0xFFFFFFFF), filled)
    least[gaps] = filled
    keys = np.zeros((len(lines), BANDS), np.uint64)
    for row in range(ROWS):
        keys = (keys ^ least[:, row::ROWS]) * MIX
        keys ^= keys >> np.uint64(29)
    return (keys >> np.uint64(32)).astype(np.uint32).view(np.int32)


def bands(line: Column) -> Column:
    """Band keys of a text column as ``array<int>``."""
    kind = pa.list_(pa.int32())

    def work(lines: list[str | None]) -> pa.Array:
        keys = band_keys(lines)
        return pa.ListArray.from_arrays(pa.array(np.arange(len(lines) + 1, dtype=np.int32) * BANDS), pa.array(keys.ravel()))

    @F.arrow_udf("array<int>")
    def compute(column: pa.Array) -> pa.Array:
        return by_slices(column, work, kind, SIGNED_BYTES)

    return compute(line)


def new_pairs(rows: pa.Table, starts: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of rows that meet in their unit and in no earlier band, as later and earlier positions."""
    keys, side = matrix(rows, "bands"), rows["block"].to_numpy()
    band, a, b = (pc.struct_field(rows["unit"], name).to_numpy() for name in ("band", "a", "b"))
    first = np.repeat(starts, np.diff(np.append(starts, len(rows))))
    before = np.arange(len(rows)) - first
    for part in parts(before, PAIRS):
        later = np.repeat(np.arange(part.start, part.stop), before[part])
        earlier = runs(first[part], before[part])
        meet = (a[later] == b[later]) | (side[later] != side[earlier])
        for other in range(BANDS - 1):
            meet &= (keys[later, other] != keys[earlier, other]) | (band[later] <= other)
        yield later[meet], earlier[meet]


def first_meetings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows that have a partner in their unit whom they met in no earlier band."""
    for rows, starts in whole_units(batches):
        kept = np.zeros(len(rows), dtype=bool)
        for later, earlier in new_pairs(rows, starts) if len(rows) else ():
            kept[later] = kept[earlier] = True
        yield from rows.filter(pa.array(kept)).to_batches()


class ShingleSets:
    """The shingle sets of some lines, laid out in one sorted array."""

    def __init__(self, lines: list[str]) -> None:
        hashes, owner = shingles(lines)
        known, code = np.unique(hashes, return_inverse=True)
        self.codes = len(known)
        # Sorted by hand: np.unique hashes plain integers, which takes many times longer here.
        members = np.sort(owner * np.int64(self.codes) + code)
        self.members = members[np.append(True, members[1:] != members[:-1])]
        self.cuts = np.searchsorted(self.members, np.arange(len(lines) + 1) * self.codes)
        self.sizes = np.diff(self.cuts)

    def similar(self, one: np.ndarray, other: np.ndarray, least: float) -> np.ndarray:
        """Which pairs of lines have a Jaccard similarity of at least ``least``."""
        swap = self.sizes[one] > self.sizes[other]
        small, large = np.where(swap, other, one), np.where(swap, one, other)
        result = self.sizes[small] >= least * self.sizes[large]
        open_pairs = np.flatnonzero(result)
        for part in parts(self.sizes[small[open_pairs]], PAIRS):
            pairs = open_pairs[part]
            s, t = small[pairs], large[pairs]
            size = self.sizes[s]
            wanted = self.members[runs(self.cuts[s], size)] + np.repeat((t - s) * self.codes, size)
            place = np.minimum(np.searchsorted(self.members, wanted), len(self.members) - 1)
            common = np.add.reduceat(self.members[place] == wanted, np.cumsum(size) - size, dtype=np.int64)
            result[pairs] = common >= least * (size + self.sizes[t] - common)
        return result


def merge_groups(group: np.ndarray, one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Group numbers after the groups of all linked pairs are joined."""
    while (group[one] != group[other]).any():
        low = np.minimum(group[one], group[other])
        np.minimum.at(group, group[one], low)
        np.minimum.at(group, group[other], low)
        while (group[group] != group).any():
            group = group[group]
    return group


def similar_pairs(rows: pa.Table, starts: np.ndarray, least: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs that link all similar rows of each unit.

    Every row is compared with one partner first, then with ever more at a time.
    Rows that already hang together are not compared again, so a group of near
    copies takes about one comparison per line.
    """
    sets, group = ShingleSets(rows["line"].to_pylist()), np.arange(len(rows))
    for later, earlier in new_pairs(rows, starts):
        at_once = 1
        while len(later):
            turn = np.arange(len(later)) - np.searchsorted(later, later)
            now = turn < at_once
            one, other = later[now], earlier[now]
            near = sets.similar(one, other, least)
            yield one[near], other[near]
            group = merge_groups(group, one[near], other[near])
            rest = ~now & (group[later] != group[earlier])
            later, earlier, at_once = later[rest], earlier[rest], at_once * 4


def verified_links(batches: Iterator[pa.RecordBatch], least: float) -> Iterator[pa.RecordBatch]:
    """Links between lines of a unit whose shingle sets are similar enough."""
    for rows, starts in whole_units(batches):
        if not len(rows):
            continue
        ends = np.append(starts[1:], len(rows))
        size = np.add.reduceat(row_bytes(rows["line"].combine_chunks()), starts)
        for part in parts(size, SLICE_BYTES):
            begin, end = starts[part][0], ends[part][-1]
            some = rows.slice(begin, end - begin)
            ids = some["id"].to_numpy()
            for one, other in similar_pairs(some, starts[part] - begin, least):
                yield pa.RecordBatch.from_arrays([pa.array(ids[one]), pa.array(ids[other])], ["id", "near"])


def split_lines(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``doc``, ``text_key``, ``line_no`` (from 0) and ``line`` of all lines that are not blank."""
    # The hash is taken before the lines are dealt out, or each would carry the whole text.
    cut = docs.select(
        F.col(id_col).alias("doc"), F.xxhash64(text_col).alias("text_key"), F.split(text_col, "\n").alias("lines")
    )
    # The outer form keeps Spark from splitting texts once more just to skip nulls.
    return cut.select("doc", "text_key", F.posexplode_outer("lines").alias("line_no", "line")).where(
        F.col("line").rlike(r"\S")
    )


def line_classes(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least_similarity: float = LEAST_SIMILARITY
) -> DataFrame:
    """Every non-blank line with the line kept for it.

    Returns ``doc``, ``text_key`` (hash of the document's text), ``line_no``,
    ``kept_doc`` and ``kept_line_no``. Rows that repeat a document's id and text
    hold the same lines, which are listed for each.
    """
    spark = docs.sparkSession
    folder = work_dir(spark, "line-dedup")
    # Two independent hashes stand for the line's text.
    same = F.struct(F.xxhash64("line").alias("x"), F.xxhash64(F.lit(1), "line").alias("y"))
    lines = split_lines(docs, id_col, text_col).withColumn("same", same)
    place = F.struct(F.col("doc").isNull().alias("nameless"), "doc", "line_no", "text_key")
    distinct = materialize(
        spark,
        lines.select("same", place.alias("first"), bands(F.col("line")).alias("bands"))
        .groupBy("same")
        .agg(F.min("first").alias("first"), F.first("bands").alias("bands"))
        .select(F.monotonically_increasing_id().alias("id"), "same", "first", "bands"),
        f"{folder}/distinct",
    )
    entries = distinct.select(F.posexplode("bands").alias("band", "key"), "id")
    candidates = materialize(
        spark,
        gather_units(
            comparison_units(entries, ["band", "key"], BLOCK).join(distinct.select("id", "bands"), "id")
        ).mapInArrow(
            first_meetings,
            "id bigint, block int, unit struct<band:int,key:int,a:int,b:int>, bands array<int>",
        ),
        f"{folder}/candidates",
    )
    wanted = candidates.select("id").distinct().join(distinct.select("id", "first"), "id").select("id", "first.*")
    own, asked = split_lines(docs, id_col, text_col).alias("own"), wanted.alias("asked")
    same_line = (F.col("own.text_key") == F.col("asked.text_key")) & (F.col("own.line_no") == F.col("asked.line_no"))
    texts = (
        own.join(asked, same_line & F.col("own.doc").eqNullSafe(F.col("asked.doc")))
        .groupBy("id")
        .agg(F.first("line").alias("line"))
    )
    links = gather_units(candidates.join(texts, "id")).mapInArrow(
        lambda batches: verified_links(batches, least_similarity), "id bigint, near bigint"
    )
    linked = connected_components(links, "id", "near")
    # Only linked lines can be kept by another one, so only they are grouped.
    members = linked.join(distinct.select("id", "first"), F.col("id") == F.col("node")).select("id", "component", "first")
    best = members.groupBy("component").agg(F.min("first").alias("best"))
    named = distinct.join(members.join(best, "component").select("id", "best"), "id", "left").select(
        "same", F.coalesce("best", "first").alias("kept")
    )
    return (
        lines.select("doc", "text_key", "line_no", "same")
        .join(named, "same")
        .select("doc", "text_key", "line_no", F.col("kept.doc").alias("kept_doc"), F.col("kept.line_no").alias("kept_line_no"))
    )


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents without the lines that are kept elsewhere.

    Other columns stay. Documents that lose all their lines are dropped; those
    that had none to begin with stay as they are.
    """
    classes = line_classes(docs, id_col, text_col)
    moved = ~F.col("doc").eqNullSafe(F.col("kept_doc")) | (F.col("line_no") != F.col("kept_line_no"))
    gone = classes.where(moved).groupBy("doc", "text_key").agg(F.collect_set("line_no").alias("gone")).alias("g")
    # The document's own columns stay in a struct, so their names can't clash with these.
    rows = docs.select(
        F.struct(*map(ref, docs.columns)).alias("row"), F.col(id_col).alias("doc"), F.xxhash64(text_col).alias("text_key")
    ).alias("r")
    same = F.col("r.doc").eqNullSafe(F.col("g.doc")) & (F.col("r.text_key") == F.col("g.text_key"))
    text = F.col("row")[text_col]
    numbered = F.transform(F.split(text, "\n"), lambda line, i: F.struct(i.alias("i"), line.alias("line")))
    left = F.transform(F.filter(numbered, lambda x: ~F.array_contains("gone", x["i"])), lambda x: x["line"])
    kept = F.when(F.col("gone").isNull(), text).otherwise(F.array_join(left, "\n"))
    return (
        rows.join(gone, same, "left")
        .select("row", "gone", kept.alias("kept"))
        .where(F.col("gone").isNull() | F.col("kept").rlike(r"\S"))
        .select(*[(F.col("kept") if c == text_col else F.col("row")[c]).alias(c) for c in docs.columns])
    )
