"""Removal of repeated byte strings, found in sorted suffixes.

Every byte covered by a string of ``length`` bytes that also starts in a
document with a smaller id is removed. The suffixes of a large corpus can't be
sorted in one place, so they are dealt out by content first:

1. Each window of ``length`` bytes has an anchor, the 16-byte string inside it
   with the lowest hash. Equal windows have equal anchors, so anchors that occur
   in one document only can't belong to a repeat.
2. The text around the remaining anchors is sent to the anchor's bucket. All
   places where a string repeats meet in one bucket.
3. A bucket sorts the suffixes of its distinct pieces and takes their
   Burrows-Wheeler transform. Breadth-first backward extension then derives the
   borders between suffixes by increasing common prefix: intervals of suffixes
   that start alike are extended by one byte to the left per step, and each new
   interval marks where it ends. After ``length`` steps the suffixes that are
   still unseparated share at least ``length`` bytes, and no longer common prefix
   is ever computed.
4. The smallest document id of each such group decides which windows go.

Documents are known by id and a hash of their text. Those with a null id are
left alone and lend no text to others; null texts are empty.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rostra.llm.blocks import slices
from rostra.llm.crowds import gather_units, units

LENGTH = 50
ANCHOR = 16  # between 8 and 16; shorter ones are shared by chance too often
# Text whose suffixes are sorted together; only a single anchor's may be longer.
SORTED_BYTES = 1 << 20
BUCKETS_PER_PARTITION = 4
DEALT_BYTES = 4_000_000  # text whose anchors are dealt out together; less makes smaller, more numerous pieces
M1, M2, M3 = (np.uint64(m) for m in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9))


def words_at(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on as one big-endian number."""
    padded = np.append(data, np.zeros(8, np.uint8))
    return np.ndarray(len(data), ">u8", padded, strides=(1,)).astype(np.uint64)


def anchors(data: np.ndarray, ends: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Anchors of the texts that end at ``ends`` in ``data``.

    Returns for each anchor its hash, position, the text it is in and the first
    and last start of the windows it stands for.
    """
    if len(data) < length:
        return (np.array([], np.uint64), *[np.array([], np.int64)] * 4)
    value = words_at(data)
    rest = np.append(value[8:], np.zeros(8, np.uint64)) >> np.uint64(8 * (16 - ANCHOR))
    value = (value * M1) ^ ((rest * M2) >> np.uint64(7))
    value *= M3
    value ^= value >> np.uint64(32)
    # Hash above, position below: the minimum of a window names its anchor.
    bits = np.uint64(max(1, int(len(data)).bit_length()))
    low = ((value * M1) >> bits << bits) | np.arange(len(data), dtype=np.uint64)
    reach, width = 1, length - ANCHOR + 1
    while reach < width:
        step = min(reach, width - reach)
        low = np.minimum(low[:-step], low[step:])
        reach += step
    at = (low & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    starts = np.arange(len(at))
    sizes = np.diff(np.append(0, ends))
    room = np.repeat(ends, sizes)[: len(at)] - starts >= length
    starts, at = starts[room], at[room]
    new = np.flatnonzero(np.append(True, at[1:] != at[:-1])[: len(at)])
    at, first = at[new], starts[new]
    last = starts[np.append(new[1:], len(starts)) - 1] if len(new) else first
    return value[at], at, np.searchsorted(ends, at, side="right"), first, last


def text_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Bounded slices of batches, with the bytes of all their texts and where each text ends."""
    for batch in batches:
        start = 0
        for part in slices(batch["text"], DEALT_BYTES):
            rows = batch.slice(start, len(part))
            start += len(part)
            texts = pc.fill_null(part, "").cast(pa.binary()).to_pylist()
            yield rows, np.frombuffer(b"".join(texts), np.uint8), np.cumsum(list(map(len, texts)))


def packed(bucket: np.ndarray, columns: dict[str, np.ndarray]) -> pa.RecordBatch:
    """One row per bucket with its part of every column as compressed bytes."""
    order = np.argsort(bucket, kind="stable")
    bucket = bucket[order]
    cuts = np.flatnonzero(np.append(True, bucket[1:] != bucket[:-1])[: len(bucket)])
    ends = np.append(cuts[1:], len(bucket))
    unit = pa.StructArray.from_arrays([pa.array(bucket[cuts], pa.int32())], ["bucket"])
    press = zstandard.ZstdCompressor().compress
    blobs = [
        pa.array([press(c[order[a:b]].tobytes()) for a, b in zip(cuts, ends)], pa.binary()) for c in columns.values()
    ]
    return pa.RecordBatch.from_arrays([unit, *blobs], ["unit", *columns])


def unpacked(rows: pa.Table, column: str, kind: type) -> np.ndarray:
    return np.frombuffer(unpressed(rows, column), kind)


def unpressed(rows: pa.Table, column: str) -> bytes:
    return b"".join(map(zstandard.ZstdDecompressor().decompress, rows[column].to_pylist()))


def deal_anchors(batches: Iterator[pa.RecordBatch], buckets: int, length: int) -> Iterator[pa.RecordBatch]:
    """Send every anchor to its bucket."""
    for rows, data, ends in text_slices(batches):
        value, at, text, _, _ = anchors(data, ends, length)
        yield packed(
            (value % np.uint64(buckets)).astype(np.int32),
            {
                "key": (value >> np.uint64(32)).astype(np.uint32),
                "doc": rows["doc"].to_numpy()[text],
                "at": (at - np.append(0, ends)[text]).astype(np.int32),
            },
        )


def shared_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per document, the places of anchors that other documents have too."""
    for ended in units(batches):
        for rows in ended:
            key, doc, at = unpacked(rows, "key", np.uint32), unpacked(rows, "doc", np.int64), unpacked(rows, "at", np.int32)
            order = np.argsort(key, kind="stable")
            starts = np.flatnonzero(np.append(True, key[order][1:] != key[order][:-1]))
            least, most = (f.reduceat(doc[order], starts) for f in (np.minimum, np.maximum))
            shared = order[np.repeat(least != most, np.diff(np.append(starts, len(key))))]
            shared = shared[np.argsort(doc[shared], kind="stable")]
            doc, at = doc[shared], at[shared]
            cuts = np.flatnonzero(np.append(True, doc[1:] != doc[:-1])[: len(doc)])
            places = pa.ListArray.from_arrays(pa.array(np.append(cuts, len(doc)), pa.int32()), pa.array(at))
            yield pa.RecordBatch.from_arrays([pa.array(doc[cuts]), places], ["doc", "places"])


def deal_pieces(batches: Iterator[pa.RecordBatch], buckets: int, length: int) -> Iterator[pa.RecordBatch]:
    """Send the text around shared anchors to their buckets."""
    for rows, data, ends in text_slices(batches):
        value, at, text, first, last = anchors(data, ends, length)
        begins = np.append(0, ends)
        flat = rows["places"].flatten().to_numpy().astype(np.int64)
        wanted = np.zeros(len(data) + 1, dtype=bool)
        places = flat + np.repeat(begins[:-1], pc.list_value_length(rows["places"]).to_numpy(zero_copy_only=False))
        wanted[places[places < len(data)]] = True
        keep = wanted[at]
        value, text, first, last = value[keep], text[keep], first[keep], last[keep]
        pieces = np.array([data[a : b + length].tobytes() for a, b in zip(first.tolist(), last.tolist())] + [None], object)[:-1]
        bucket = (value % np.uint64(buckets)).astype(np.int32)
        order = np.argsort(bucket, kind="stable")
        numbers = {
            "key": (value >> np.uint64(32)).astype(np.uint32),
            "doc": rows["doc"].to_numpy()[text],
            "text_key": rows["text_key"].to_numpy()[text],
            "start": (first - begins[text]).astype(np.int32),
            "size": (last - first + length).astype(np.int32),
        }
        sent = packed(bucket, numbers)
        cuts = np.append(np.flatnonzero(np.append(True, np.diff(bucket[order]) != 0)[: len(order)]), len(order))
        press = zstandard.ZstdCompressor().compress
        texts = [press(b"".join(pieces[order[a:b]])) for a, b in zip(cuts, cuts[1:])]
        yield sent.append_column("piece", pa.array(texts, pa.binary()))


def sorted_rotations(data: np.ndarray, length: int) -> np.ndarray:
    """Positions of the text, read as a circle, by the next ``length`` bytes at least.

    Ranks by a few bytes give ranks by twice as many. Rank pairs and positions
    of up to ``SORTED_BYTES`` share one number, which sorts fastest.
    """
    n, known = len(data), 5
    bits, places = np.uint64(max(1, (n - 1).bit_length())), np.arange(n, dtype=np.uint64)
    around = words_at(np.append(data, np.resize(data, 8)))[:n] >> np.uint64(24)
    while True:
        if 3 * int(bits) <= 64:
            ranked = np.sort(around << bits | places)
            order = (ranked & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
            ranked >>= bits
        else:
            order = np.argsort(around)
            ranked = around[order]
        if known >= length:
            return order
        rank = np.empty(n, np.uint64)
        rank[order] = np.cumsum(np.append(False, ranked[1:] != ranked[:-1]))
        around = rank << bits | np.roll(rank, -known)
        known *= 2


def common_prefix_groups(data: np.ndarray, length: int) -> np.ndarray:
    """For each position, the number of the group that shares its next ``length`` bytes.

    The text is read as a circle.
    """
    n = len(data)
    order = sorted_rotations(data, length)
    before = data[order - 1]  # the Burrows-Wheeler transform
    back = np.empty(n, np.int32)  # where a suffix goes when its previous byte is put in front
    back[np.argsort(before, kind="stable")] = np.arange(n, dtype=np.int32)
    head = data[order]
    border = np.zeros(n + 1, dtype=bool)
    border[[0, n]] = True
    rows, interval = np.arange(n, dtype=np.int32), np.zeros(n, np.int32)
    owner, reached = np.empty(n, np.int32), np.zeros(n, dtype=bool)
    for depth in range(length):
        target = back[rows]
        owner[target] = interval
        reached[target] = True
        place = np.flatnonzero(reached).astype(np.int32)
        reached[place] = False
        own, first = owner[place], head[place]
        apart = np.ones(len(place), dtype=bool)
        apart[1:] = (own[1:] != own[:-1]) | (place[1:] != place[:-1] + 1) | (first[1:] != first[:-1])
        starts = np.flatnonzero(apart)
        sizes = np.diff(np.append(starts, len(place)))
        ends = place[starts] + sizes
        new = ~border[ends]
        # The last interval of a first byte ends at a border of its own making, too.
        new |= (ends == n) & (depth == 0)
        border[ends] = True
        kept = np.repeat(new, sizes)
        rows, interval = place[kept], np.repeat(np.arange(len(starts), dtype=np.int32), sizes)[kept]
        if not len(rows):
            break
    group = np.empty(n, np.int64)
    group[order] = np.cumsum(border[:-1]) - 1
    return group


def repeated_windows(
    pieces: list[bytes], docs: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows that also start in a smaller document: piece, first and last window."""
    number: dict[bytes, int] = {}
    which = np.array([number.setdefault(p, len(number)) for p in pieces])
    sizes = np.array(list(map(len, number)))
    data = np.frombuffer(b"".join(number), np.uint8)
    least = np.full(len(number), np.iinfo(np.int64).max)
    np.minimum.at(least, which, docs)
    group = common_prefix_groups(data, length)
    begins = np.cumsum(sizes) - sizes
    room = sizes - length + 1
    # All windows of the distinct pieces, one after the other.
    opening = np.cumsum(room) - room
    window = np.arange(room.sum()) + np.repeat(begins - opening, room)
    smallest = np.full(len(data), np.iinfo(np.int64).max)
    np.minimum.at(smallest, group[window], np.repeat(least, room))
    smallest = smallest[group[window]]
    # Back to every occurrence of every piece.
    count = room[which]
    place = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    piece = np.repeat(np.arange(len(which)), count)
    gone = np.flatnonzero(smallest[place + opening[which][piece]] < docs[piece])
    piece, place = piece[gone], place[gone]
    cuts = np.flatnonzero(np.append(True, (piece[1:] != piece[:-1]) | (place[1:] != place[:-1] + 1))[: len(piece)])
    return piece[cuts], place[cuts], place[np.append(cuts[1:], len(place)) - 1] if len(cuts) else cuts


def equal_surroundings(
    key: np.ndarray, doc: np.ndarray, text: bytes, begins: np.ndarray, size: np.ndarray, order: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Per piece, whether all pieces of its anchor are equal, and the smallest document with the anchor.

    ``order`` sorts the pieces by ``key``, their anchor.
    """
    starts = np.flatnonzero(np.append(True, key[order][1:] != key[order][:-1])[: len(key)])
    counts = np.diff(np.append(starts, len(key)))
    cuts = pa.array(np.append(begins, len(text)), pa.int64())
    pieces = pa.Array.from_buffers(pa.large_binary(), len(size), [None, cuts.buffers()[1], pa.py_buffer(text)])
    same = pieces.dictionary_encode().indices.to_numpy()[order]
    alike, least = np.empty(len(key), bool), np.empty(len(key), np.int64)
    alike[order] = np.repeat(np.minimum.reduceat(same, starts) == np.maximum.reduceat(same, starts), counts)
    least[order] = np.repeat(np.minimum.reduceat(doc[order], starts), counts)
    return alike, least


def removed(doc: np.ndarray, text_key: np.ndarray, start: np.ndarray, stop: np.ndarray) -> pa.RecordBatch:
    """Byte ranges to remove as a batch."""
    columns = [pa.array(doc), pa.array(text_key), pa.array(start, pa.int32()), pa.array(stop, pa.int32())]
    return pa.RecordBatch.from_arrays(columns, ["doc", "text_key", "start", "stop"])


def repeats(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Byte ranges to remove: ``doc``, ``text_key``, ``start``, ``stop``."""
    for ended in units(batches):
        for rows in ended:
            key, size = unpacked(rows, "key", np.uint32), unpacked(rows, "size", np.int32).astype(np.int64)
            doc, text_key = unpacked(rows, "doc", np.int64), unpacked(rows, "text_key", np.int64)
            start, text = unpacked(rows, "start", np.int32), unpressed(rows, "piece")
            begins = np.cumsum(size) - size
            order = np.argsort(key, kind="stable")
            alike, least = equal_surroundings(key, doc, text, begins, size, order)
            # In equal surroundings the smallest document alone decides about all windows.
            again = alike & (doc > least)
            yield removed(doc[again], text_key[again], start[again], start[again] + size[again])
            order = order[~alike[order]]
            if not len(order):
                continue
            # Anchors are sorted together up to a bound, but never torn apart.
            filled = np.cumsum(size[order])
            new_key = np.append(True, key[order][1:] != key[order][:-1])
            opened = np.maximum.accumulate(np.where(new_key, filled - size[order], 0)) // SORTED_BYTES
            cuts = np.append(np.flatnonzero(np.append(True, opened[1:] != opened[:-1])), len(order))
            for a, b in zip(cuts, cuts[1:]):
                own = order[a:b]
                pieces = [text[i : i + n] for i, n in zip(begins[own].tolist(), size[own].tolist())]
                piece, first, last = repeated_windows(pieces, doc[own], length)
                piece = own[piece]
                yield removed(doc[piece], text_key[piece], start[piece] + first, start[piece] + last + length)


def cut_out(texts: pa.Array, ranges: pa.Array) -> pa.Array:
    """Merge the byte ranges of each text and remove them."""
    rows = []
    for text, found in zip(texts, ranges):
        data = (text.as_py() or "").encode()
        merged: list[list[int]] = []
        for r in sorted((r["start"], r["stop"]) for r in found.as_py() or []):
            if merged and r[0] <= merged[-1][1]:
                merged[-1][1] = max(merged[-1][1], r[1])
            else:
                merged.append(list(r))
        edges = [0, *(edge for r in merged for edge in r), len(data)]
        kept = b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2]))
        rows.append({"n_bytes": len(data), "removed": merged, "kept": kept})
    return pa.array(
        rows, pa.struct([("n_bytes", pa.int64()), ("removed", pa.list_(pa.list_(pa.int32()))), ("kept", pa.binary())])
    )


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = LENGTH) -> DataFrame:
    """Per row: its id, ``n_bytes``, ``removed`` ([start, end) byte ranges) and ``kept`` (the other bytes)."""
    if length < 2 * ANCHOR:
        raise ValueError(f"length must be at least {2 * ANCHOR}")
    spark = docs.sparkSession
    buckets = BUCKETS_PER_PARTITION * int(spark.conf.get("spark.sql.shuffle.partitions"))
    known = F.col(id_col).isNotNull() & F.col(text_col).isNotNull()
    texts = docs.where(known).select(
        F.col(id_col).cast("bigint").alias("doc"), F.xxhash64(text_col).alias("text_key"), F.col(text_col).alias("text")
    )
    unit = "unit struct<bucket:int>"
    shared = gather_units(
        texts.select("doc", "text").mapInArrow(
            lambda batches: deal_anchors(batches, buckets, length), f"{unit}, key binary, doc binary, at binary"
        )
    ).mapInArrow(shared_anchors, "doc bigint, places array<int>")
    places = shared.groupBy("doc").agg(F.flatten(F.collect_list("places")).alias("places"))
    pieces = texts.join(places, "doc").select("doc", "text_key", "text", "places").mapInArrow(
        lambda batches: deal_pieces(batches, buckets, length),
        f"{unit}, key binary, doc binary, text_key binary, start binary, size binary, piece binary",
    )
    found = gather_units(pieces).mapInArrow(
        lambda batches: repeats(batches, length), "doc bigint, text_key bigint, start int, stop int"
    )
    # Both joins need the texts by document, so Spark deals them out once.
    ranges = found.groupBy("doc").agg(F.collect_list(F.struct("text_key", "start", "stop")).alias("ranges"))
    own = F.filter("ranges", lambda r: r["text_key"] == F.col("text_key"))
    cut = F.arrow_udf(cut_out, "struct<n_bytes:bigint,removed:array<array<int>>,kept:binary>")
    result = texts.join(ranges, "doc", "left").select("doc", cut("text", own).alias("c"))
    apart = docs.where(~known).select(F.col(id_col).cast("bigint").alias("doc"), F.col(text_col).alias("text"))
    none = F.lit(None).cast("array<struct<text_key:bigint,start:int,stop:int>>")
    return result.union(apart.select("doc", cut("text", none).alias("c"))).select(
        F.col("doc").alias(id_col), "c.n_bytes", "c.removed", "c.kept"
    )
