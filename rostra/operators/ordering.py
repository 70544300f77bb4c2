"""Dense 0-based numbering of rows in a sort order, without a single-task window.

A window with no partition key, or with a hot key, sorts all its rows in one
task. Here the rows are range-partitioned on the sort key instead, so every
task sorts one slice; each row's position inside its slice comes from
``monotonically_increasing_id`` (slice index in the upper bits, position in
the lower 33) and the slice sizes, one number per slice, give the offsets.
The result is deterministic when the sort key is a total order, or when rows
that tie are identical. The input and the numbered slices are each
checkpointed once (to the session's checkpoint folder), so the sampling for
the range bounds, the slice counts and the final join do not recompute the
input, and a lost executor cannot renumber rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rostra.sources.storage import checkpoint_root

_POS_BITS = 33


def global_sequence(df: DataFrame, order: list[Column | str], seq_col: str = "seq") -> DataFrame:
    """Add ``seq_col``: each row's 0-based position in ``order`` over all rows."""
    spark = df.sparkSession
    checkpoint_root(spark)
    n_parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (
        df.checkpoint()
        .repartitionByRange(n_parts, *order)
        .sortWithinPartitions(*order)
        .withColumn("_mid", F.monotonically_increasing_id())
        .withColumn("_slice", F.shiftright("_mid", _POS_BITS))
        .withColumn("_pos", F.col("_mid").bitwiseAND(F.lit((1 << _POS_BITS) - 1)))
        .checkpoint()
    )
    sizes = ranged.groupBy("_slice").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    # One row per slice: bounded by the partition count.
    offsets = sizes.select("_slice", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    return (
        ranged.join(F.broadcast(offsets), "_slice")
        .withColumn(seq_col, F.col("_off") + F.col("_pos"))
        .drop("_mid", "_slice", "_pos", "_off")
    )


def sequence_within(
    df: DataFrame, groups: list[str], order: list[Column | str], seq_col: str = "seq"
) -> DataFrame:
    """Add ``seq_col``: 0-based position in ``order`` within each group.

    Rows are numbered once in ``(groups, order)`` order across all rows, and
    each group's first number is subtracted, so a group holding a third of
    all rows is still spread over many tasks.
    """
    numbered = global_sequence(df, [*groups, *order], "_g")
    starts = numbered.groupBy(*groups).agg(F.min("_g").alias("_start"))
    return (
        numbered.join(starts, groups)
        .withColumn(seq_col, F.col("_g") - F.col("_start"))
        .drop("_g", "_start")
    )
