"""Comparing all members of hash buckets without a big task.

Members of a bucket are dealt into blocks of bounded size, and every pair of
blocks is a unit of work of its own. A crowded bucket thus becomes many small
units on many tasks, and all its pairs are still compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def comparison_units(entries: DataFrame, bucket: list[str], block_size: int) -> DataFrame:
    """Deal ``entries`` (the ``bucket`` columns and ``id``) into units of work.

    Returns ``id``, ``block`` and ``unit``, a struct of the bucket and the two
    blocks ``a`` and ``b`` that meet there; they are equal in units that compare
    a block with itself. Buckets with one member are left out.
    """
    crowded = (
        entries.groupBy(*bucket)
        .agg(F.count("*").alias("members"))
        .where("members > 1")
        .select(*bucket, F.ceil(F.col("members") / block_size).cast("int").alias("blocks"))
    )
    return (
        entries.join(crowded, bucket)
        .withColumn("block", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select(
            "id",
            "block",
            F.struct(*bucket, F.least("block", "other").alias("a"), F.greatest("block", "other").alias("b")).alias("unit"),
        )
    )


def gather_units(rows: DataFrame) -> DataFrame:
    """Bring the rows of each unit together, one unit after the other."""
    return rows.repartition("unit").sortWithinPartitions("unit")


def whole_units(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Per batch, the rows of all units that end in it and where each unit starts; units may span batches."""
    rest: pa.Table | None = None
    for batch in batches:
        rows = pa.Table.from_batches([batch])
        if rest is not None:
            rows = pa.concat_tables([rest, rows])
        if not len(rows):
            continue
        keys = np.stack([f.to_numpy() for f in rows["unit"].combine_chunks().flatten()], axis=1)
        starts = np.flatnonzero(np.append(True, (keys[1:] != keys[:-1]).any(axis=1)))
        yield rows.slice(0, starts[-1]).combine_chunks(), starts[:-1]
        rest = rows.slice(starts[-1]).combine_chunks()
    if rest is not None:
        yield rest, np.array([0])


def units(batches: Iterator[pa.RecordBatch]) -> Iterator[list[pa.Table]]:
    """Per batch, the tables of all units that end in it."""
    for rows, starts in whole_units(batches):
        ends = [*starts[1:], len(rows)]
        yield [rows.slice(a, b - a).combine_chunks() for a, b in zip(starts, ends)]


def matrix(rows: pa.Table, column: str) -> np.ndarray:
    """A column of equally long arrays as a numpy matrix."""
    return np.concatenate([c.flatten().to_numpy() for c in rows[column].chunks]).reshape(len(rows), -1)


def runs(firsts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers ``first``, ``first + 1``, ... of every run, one run after the other."""
    return np.arange(sizes.sum()) + np.repeat(firsts - (np.cumsum(sizes) - sizes), sizes)


def parts(sizes: np.ndarray, most: int) -> Iterator[slice]:
    """Consecutive slices of items with a total size of at most ``most``, or one item."""
    ends, start = np.cumsum(sizes), 0
    while start < len(sizes):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + most, side="right")))
        yield slice(start, stop)
        start = stop
