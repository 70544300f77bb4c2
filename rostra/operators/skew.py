"""Joins that spread frequent keys over many tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows of one key that meet the other side together.
PART = 1000


def join_spread(left: DataFrame, right: DataFrame, keys: list[str], part: int = PART) -> DataFrame:
    """Inner join on ``keys`` that splits each frequent key of ``left`` into parts.

    A key with many rows on both sides gives their product in one task. Here its
    left rows are dealt into parts of about ``part`` rows, and its right rows visit
    every part. Null keys match nothing.
    """
    parts = left.groupBy(*keys).agg(F.ceil(F.count("*") / part).cast("int").alias("_parts"))
    dealt = left.join(parts, keys).withColumn("_part", F.pmod(F.xxhash64(*left.columns), "_parts").cast("int"))
    visiting = right.join(parts, keys).withColumn("_part", F.explode(F.sequence(F.lit(0), F.col("_parts") - 1)))
    return dealt.drop("_parts").join(visiting.drop("_parts"), [*keys, "_part"]).drop("_part")
