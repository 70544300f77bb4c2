"""Exact search for the largest inner products by branch and bound on ball trees.

Vectors are dealt into shards of bounded size by a hash of their id. A shard
builds a ball tree: every node is a ball around the vectors below it, and no
inner product with one of them can exceed a bound given by centre and radius.
Queries open nodes in the order of that bound and leave out all nodes that
can't reach their k-th best score so far.

Each query first searches the shard it belongs to. The k-th score found there
goes with it to all other shards, which thus leave out most of their nodes from
the start and report only what can still enter the result.

Queries pass through a shard's task batch by batch, so memory is bounded by one
shard and one batch. Every query meets every shard, so shards are made as large
as a task can hold.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rostra.llm.crowds import matrix
from rostra.sources.storage import materialize, work_dir

SHARD = 16_384  # vectors per shard, expected number
LEAF = 128
BLOCK = 1024  # queries that walk the tree together
LOWEST = np.iinfo(np.int64).min


class BallTree:
    """Balls around halves of halves of a set of whole-number vectors."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.arange(len(ids))
        exact = vectors.astype(np.float64)
        self.children: list[tuple[int, int] | None] = []
        self.rows: list[np.ndarray] = []
        centres, radii, open_ = [], [], [order]
        while len(self.rows) < len(open_):  # breadth first
            rows = open_[len(self.rows)]
            own = exact[rows]
            centre = own.mean(axis=0)
            centres.append(centre)
            radii.append(np.sqrt(((own - centre) ** 2).sum(axis=1).max()))
            self.rows.append(rows)
            if len(rows) <= LEAF:
                self.children.append(None)
                continue
            widest = own[:, own.var(axis=0).argmax()]
            halves = np.argpartition(widest, len(rows) // 2)
            self.children.append((len(open_), len(open_) + 1))
            open_ += [rows[halves[: len(rows) // 2]], rows[halves[len(rows) // 2 :]]]
        self.centres, self.radii = np.array(centres), np.array(radii)
        self.ids = ids
        # Products of floats are exact and fast as long as no sum needs over 53 bits.
        self.peak = float(np.abs(exact).max(initial=0))
        self.vectors, self.exact = vectors, exact

    def products(self, queries: np.ndarray, rows: np.ndarray) -> np.ndarray:
        if self.peak * float(np.abs(queries).max(initial=0)) * queries.shape[1] < 1 << 53:
            return (queries.astype(np.float64) @ self.exact[rows].T).astype(np.int64)
        return queries @ self.vectors[rows].T

    def search(self, asked: np.ndarray, queries: np.ndarray, least: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
        """Query rows, ids and scores of the ``k`` best for each query.

        ``least`` is the score that each query must reach, and is raised in
        place as better ones are found. Vectors with the query's own id don't count.
        """
        norms = np.sqrt((queries.astype(np.float64) ** 2).sum(axis=1))
        reach = norms[:, None] * self.radii
        bounds = queries.astype(np.float64) @ self.centres.T + reach
        # Room for rounding, so that no node is left out by a hair.
        bounds += 1e-9 * (reach + norms[:, None] * np.sqrt((self.centres**2).sum(axis=1))) + 1e-6
        best = (np.array([], np.int64),) * 3
        nodes = [(-bounds[:, 0].max(), 0, np.arange(len(queries)))]
        while nodes:
            _, node, rows = heapq.heappop(nodes)
            rows = rows[bounds[rows, node] >= least[rows]]
            if not len(rows):
                continue
            if self.children[node]:
                for child in self.children[node]:
                    heapq.heappush(nodes, (-bounds[rows, child].max(), child, rows))
                continue
            found = self.products(queries[rows], self.rows[node])
            hit, at = np.nonzero((found >= least[rows][:, None]) & (self.ids[self.rows[node]] != asked[rows][:, None]))
            new = rows[hit], self.ids[self.rows[node]][at], found[hit, at]
            best = first_k(*map(np.concatenate, zip(best, new)), k)
            full = np.flatnonzero(np.bincount(best[0], minlength=len(queries)) == k)
            kth = np.searchsorted(best[0], full, side="right") - 1
            least[full] = np.maximum(least[full], best[2][kth])
        return best


def first_k(query: np.ndarray, ids: np.ndarray, score: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """The ``k`` highest scores of each query in order, ties to the smaller id."""
    order = np.lexsort((ids, -score, query))
    query, ids, score = query[order], ids[order], score[order]
    rank = np.arange(len(query)) - np.searchsorted(query, query)
    return query[rank < k], ids[rank < k], score[rank < k]


def search_shards(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    """Build a tree from each shard's vectors, then let its queries through."""
    shard, parts, tree = None, [], None
    for batch in batches:
        if not len(batch):
            continue
        rows = pa.Table.from_batches([batch])
        keys = np.stack([f.to_numpy(zero_copy_only=False) for f in [*batch["shard"].flatten(), batch["asks"]]], axis=1)
        cuts = np.flatnonzero(np.append(True, (keys[1:] != keys[:-1]).any(axis=1))).tolist()
        for a, b in zip(cuts, [*cuts[1:], len(rows)]):
            own, (size, number, asks) = rows.slice(a, b - a), keys[a].tolist()
            if (size, number) != shard:
                shard, parts, tree = (size, number), [], None
            ids, vectors = own["id"].to_numpy(), matrix(own, "vector")
            if not asks:
                parts.append((ids, vectors))
                continue
            if not parts:
                continue  # queries of a shard without vectors
            tree = tree or BallTree(*map(np.concatenate, zip(*parts)))
            least = own["least"].to_numpy().copy()
            for i in range(0, len(ids), BLOCK):
                asked = ids[i : i + BLOCK]
                query, found, score = tree.search(asked, vectors[i : i + BLOCK], least[i : i + BLOCK], k)
                yield pa.RecordBatch.from_arrays([pa.array(asked[query]), pa.array(found), pa.array(score)], ["query_id", "id", "score"])


def largest_products(vectors: DataFrame, queries: DataFrame, k: int = 5, shard_size: int = SHARD) -> DataFrame:
    """The ``k`` vectors with the largest inner products for each query.

    Both tables have ``id`` (bigint) and ``vector`` (``array<bigint>``). Returns
    ``query_id``, ``rank`` (from 1), ``id`` and ``score``; ties go to the smaller
    id, and a query with fewer than ``k`` candidates gets them all. Vectors that
    share the query's id are its own and don't count. A query meets vectors of
    its own size only. Rows with a null id or vector, an empty vector or a null
    component take no part. Inner products must fit a long.
    """
    spark = vectors.sparkSession
    folder = work_dir(spark, "vector-search")
    usable = F.col("id").isNotNull() & (F.size("vector") > 0) & F.forall("vector", lambda x: x.isNotNull())
    vectors = materialize(spark, vectors.select("id", "vector").where(usable), f"{folder}/vectors")
    shards = max(1, -(-vectors.count() // shard_size))
    home = F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int")

    def placed(rows: DataFrame, number, asks: bool, least) -> DataFrame:
        shard = F.struct(F.size("vector").alias("size"), number.alias("number"))
        return rows.select(shard.alias("shard"), F.lit(asks).alias("asks"), "id", "vector", least.alias("least"))

    def search(asked: DataFrame) -> DataFrame:
        return (
            placed(vectors, home, False, F.lit(LOWEST))
            .union(asked)
            .repartition("shard")
            .sortWithinPartitions("shard", "asks")
            .mapInArrow(lambda batches: search_shards(batches, k), "query_id bigint, id bigint, score bigint")
        )

    queries = queries.select("id", "vector").where(usable)
    near = materialize(spark, search(placed(queries, home, True, F.lit(LOWEST))), f"{folder}/near")
    kth = near.groupBy(F.col("query_id").alias("id")).agg(
        F.when(F.count("*") >= k, F.min("score")).otherwise(LOWEST).alias("least")
    )
    others = F.explode(F.filter(F.sequence(F.lit(0), F.lit(shards - 1)), lambda s: s != home))
    travelling = queries.join(kth, "id", "left").select("id", "vector", F.coalesce("least", F.lit(LOWEST)).alias("least"), others.alias("number"))
    found = near.union(search(placed(travelling, F.col("number"), True, F.col("least")))) if shards > 1 else near
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")
