"""Bounded work units inside Arrow batches.

An Arrow batch holds a fixed number of rows, so with long texts its Python
objects can take gigabytes. The helpers here walk a batch in slices whose
total size is bounded; a single row is never cut.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1_000_000


def row_bytes(column: pa.Array) -> np.ndarray:
    """Size of every row in bytes: texts by length, lists and structs with all they hold."""
    kind = column.type
    if pa.types.is_list(kind):
        size = pc.fill_null(pc.list_value_length(column), 0).to_numpy(zero_copy_only=False).astype(np.int64)
        before = np.append(0, np.cumsum(row_bytes(column.flatten())))
        ends = np.cumsum(size)
        return before[ends] - before[ends - size] + 8
    if pa.types.is_struct(kind):
        return sum((row_bytes(field) for field in column.flatten()), np.zeros(len(column), np.int64))
    if pa.types.is_string(kind) or pa.types.is_binary(kind):
        return pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    return np.full(len(column), 8)


def slices(column: pa.Array, most: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Consecutive slices of a column of at most ``most`` bytes, or one row."""
    ends = np.cumsum(row_bytes(column))
    start = 0
    while start < len(column):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + most, side="right")))
        yield column.slice(start, stop - start)
        start = stop


def by_slices(
    column: pa.Array, work: Callable[[list], pa.Array], kind: pa.DataType, most: int = SLICE_BYTES
) -> pa.Array:
    """Apply ``work`` to the values slice by slice and join its arrays.

    A worker process outlives its task, and Arrow keeps freed memory for later use.
    So what the batch before and the slices of this one left goes back to the system.
    """
    pool = pa.default_memory_pool()
    pool.release_unused()
    done = [work(part.to_pylist()) for part in slices(column, most)]
    joined = pa.concat_arrays(done) if done else pa.array([], kind)
    del done
    pool.release_unused()
    return joined
