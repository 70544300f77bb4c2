"""Connected components of a link table, as a chain of Spark joins.

Distributed union-find by alternating star contraction: every node's larger
neighbours are tied to its smallest neighbour, then its smaller ones are, until
each component is one star around its smallest node. Each round writes its
links to the shared checkpoint folder, so lineage stays short and a lost
executor costs one round at most. Minimums are combined before the shuffle,
and the joins back to the links can be split by Spark when one node has many.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rostra.sources.storage import materialize, work_dir


def connected_components(links: DataFrame, src: str, dst: str) -> DataFrame:
    """``node`` and ``component`` (the smallest reachable node) of every linked node.

    Links are undirected; repeated links, loops and null ends are ignored.
    Nodes without a link do not appear.
    """
    spark = links.sparkSession
    folder = work_dir(spark, "components")

    def state(tree: DataFrame) -> tuple:
        return tree.agg(F.count("*"), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))).first()[:2]

    tree = materialize(
        spark,
        links.select(F.greatest(src, dst).alias("hi"), F.least(src, dst).alias("lo"))
        .where(F.col(src).isNotNull() & F.col(dst).isNotNull() & (F.col("hi") > F.col("lo")))
        .distinct(),
        f"{folder}/links",
    )
    before, now, step = None, state(tree), 0
    while now != before:
        both = tree.select(F.col("hi").alias("node"), F.col("lo").alias("near")).union(
            tree.select(F.col("lo").alias("node"), F.col("hi").alias("near"))
        )
        least = both.groupBy("node").agg(F.min("near").alias("least"))
        large = (
            both.where(F.col("near") > F.col("node"))
            .join(least, "node")
            .select(F.col("near").alias("hi"), F.least("least", "node").alias("lo"))
            .distinct()
        )
        large = materialize(spark, large, f"{folder}/large-{step}")
        least = large.groupBy("hi").agg(F.min("lo").alias("least"))
        small = (
            large.join(least, "hi")
            .where(F.col("lo") > F.col("least"))
            .select(F.col("lo").alias("hi"), F.col("least").alias("lo"))
            .union(least.select("hi", "least"))
            .distinct()
        )
        tree = materialize(spark, small, f"{folder}/small-{step}")
        before, now, step = now, state(tree), step + 1
    return tree.select(F.col("hi").alias("node"), F.col("lo").alias("component")).union(
        tree.select(F.col("lo").alias("node"), F.col("lo").alias("component")).distinct()
    )
