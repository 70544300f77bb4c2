"""Work units inside Arrow batches."""

from __future__ import annotations

import resource
from pathlib import Path

import pyarrow as pa

from rostra.llm.blocks import by_slices


def resident_bytes() -> int:
    """Memory that this process holds now."""
    return int(Path("/proc/self/statm").read_text().split()[1]) * resource.getpagesize()


def test_a_finished_batch_leaves_no_memory_behind():
    pa.default_memory_pool().release_unused()
    before = resident_bytes()
    large = by_slices(pa.array(["x" * 1000] * 50_000), lambda texts: pa.array([t * 4 for t in texts]), pa.string())
    assert len(large) == 50_000 and large.nbytes > 200_000_000
    del large
    assert by_slices(pa.array(["y", None]), pa.array, pa.string()).to_pylist() == ["y", None]
    assert resident_bytes() - before < 50_000_000
