"""rostra: Spark jobs for partnership record snapshots.

Typed records from raw export lines, snapshot diffs with ID watchdog and
publish gate, taxonomy coverage, hierarchy rollups, relationship graphs, the
export history and a restartable upload stream. See the README for the jobs.
"""

__version__ = "0.1.0"
