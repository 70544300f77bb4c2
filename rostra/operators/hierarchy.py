"""Roll measures up a path of dimensions.

One ``rollup`` aggregates every prefix of the path in a single pass: Spark
expands each row once per level and combines partial aggregates map-side,
so a dominant path value does not concentrate work in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rostra.operators.common import require_columns

MIXED = "(?)"


def rollup(expanded: DataFrame, path: list[str], measures: list[Column]) -> DataFrame:
    """Aggregate ``measures`` at every prefix of ``path``, with a ``depth``.

    Depth 0 is the total; depth ``d`` groups by the first ``d`` path columns
    and leaves the rest null. ``expanded`` must hold no nulls in path columns
    (see :func:`rostra.operators.ingest.explode_dimensions`), so a null in
    the output always means "not grouped at this level".
    """
    require_columns(expanded, path, "rollup")
    flags = [F.grouping(c).alias(f"_g{i}") for i, c in enumerate(path)]
    out = expanded.rollup(*path).agg(*measures, *flags)
    depth = F.lit(len(path))
    for i in range(len(path)):
        depth = depth - F.col(f"_g{i}")
    return out.withColumn("depth", depth.cast("int")).drop(*[f"_g{i}" for i in range(len(path))])


def count_rollup(expanded: DataFrame, path: list[str]) -> DataFrame:
    """Row counts at every level with each node's share of the total."""
    return with_share(rollup(expanded, path, [F.count(F.lit(1)).alias("n")]), "n").select("depth", *path, "n", "share")


def with_share(nodes: DataFrame, value: str) -> DataFrame:
    """Add each node's ``share`` of the total, which is the row at depth 0."""
    total = nodes.where("depth = 0").select(F.col(value).cast("double").alias("_total"))
    share = F.when(F.col("_total") != 0, F.col(value).cast("double") / F.col("_total"))
    return nodes.crossJoin(F.broadcast(total)).withColumn("share", share).drop("_total")  # one row


def shared_value(c: str) -> Column:
    """The value all rows share (null counts as a value), else ``(?)``."""
    n_set = F.count(c)
    same = (n_set == 0) | ((n_set == F.count(F.lit(1))) & (F.min(c) == F.max(c)))
    return F.when(same, F.min(c)).otherwise(F.lit(MIXED))
