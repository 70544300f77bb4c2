"""Near-duplicate vectors by random-hyperplane hashing and exact cosines.

Each of several tables hashes a vector to the signs of its products with
random planes; vectors that share a bucket in any table are compared by cosine
in double precision. Exact copies are folded into one vector with a count
first. A bucket is compared in pairs of blocks of bounded size. A pair counts in the first table where it meets, so links are counted in
place and no list of pairs is ever written.

With the default 20 planes and 60 tables a pair at cosine 0.95 meets with
probability 0.9995, closer pairs almost surely.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rostra.llm.components import connected_components
from rostra.llm.crowds import comparison_units, gather_units, matrix, units
from rostra.sources.storage import materialize, work_dir

PLANES = 20
TABLES = 60
BLOCK = 512
SEED = 7


def signatures(vector: Column, planes: int, tables: int) -> Column:
    """One bucket number per table for an ``array<float>`` or ``array<double>`` column."""

    @F.arrow_udf("array<int>")
    def compute(column: pa.Array) -> pa.Array:
        values, ends = column.values.to_numpy(zero_copy_only=False), column.offsets.to_numpy()
        sizes = np.diff(ends)
        out = np.zeros((len(column), tables), np.int32)
        for size in np.unique(sizes):
            random = np.random.default_rng((SEED, int(size))).standard_normal((int(size), tables * planes))
            rows = np.flatnonzero(sizes == size)
            matrix = values[ends[rows][:, None] + np.arange(size)].astype(np.float64)
            signs = (matrix @ random > 0).reshape(len(rows), tables, planes)
            out[rows] = signs @ (1 << np.arange(planes, dtype=np.int32))
        return pa.ListArray.from_arrays(
            pa.array(np.arange(len(column) + 1, dtype=np.int32) * tables), pa.array(out.ravel())
        )

    return compute(vector)


def unit_links(
    table: int, first: bool, ids: np.ndarray, side: np.ndarray, copies: np.ndarray, vectors: np.ndarray,
    buckets: np.ndarray, least: float,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Links inside one unit of work: ids, their link counts and the smallest id they hang together with."""
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    link = unit @ unit.T >= least
    # Within one block all pairs count; between two blocks only those across.
    link &= ~np.eye(len(ids), dtype=bool) if first else side[:, None] != side[None, :]
    a, b = np.nonzero(link)
    if table and len(a):
        for i in range(0, len(a), 100_000):
            x, y = a[i : i + 100_000], b[i : i + 100_000]
            seen = (buckets[x, :table] == buckets[y, :table]).any(axis=1)
            link[x[seen], y[seen]] = False
    counts = link @ copies
    label = np.arange(len(ids))  # ids ascend, so the lowest position is the smallest id
    while True:
        near = np.minimum(label, np.where(link, label[None, :], len(ids)).min(axis=1))
        if (near == label).all():
            break
        label = near
    linked = counts > 0
    return ids[linked], counts[linked], ids[label][linked]


def link_units(batches: Iterator[pa.RecordBatch], least: float) -> Iterator[pa.RecordBatch]:
    """Compare the rows of each unit."""

    def solve(rows: pa.Table) -> tuple:
        rows = rows.take(np.argsort(rows["id"].to_numpy(), kind="stable"))
        unit = rows["unit"][0].as_py()
        return unit_links(
            unit["table"], unit["a"] == unit["b"], rows["id"].to_numpy(), rows["block"].to_numpy(),
            rows["copies"].to_numpy(), matrix(rows, "vector").astype(np.float64), matrix(rows, "buckets"), least,
        )

    for ended in units(batches):
        found = [solve(rows) for rows in ended]
        columns = [np.concatenate([f[i] for f in found]) if found else np.array([], np.int64) for i in range(3)]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["id", "n", "root"])


def near_duplicates(
    vectors: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    least_cosine: float = 0.95,
    planes: int = PLANES,
    tables: int = TABLES,
) -> DataFrame:
    """One row per input row: id, ``n_links``, ``component_id`` and ``kept``.

    Vectors of equal size link when their cosine is at least ``least_cosine``.
    ``n_links`` counts the other rows linked directly, ``component_id`` is the
    smallest id reachable over links and ``kept`` marks the row that bears it.
    Null, empty and zero vectors and those with null or non-finite components
    link with nothing. Rows that repeat id and vector count as copies. Other
    columns are ignored.
    """
    spark = vectors.sparkSession
    folder = work_dir(spark, "embeddings")
    vector = F.col(vector_col)
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
    usable = F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False)) & F.col(id_col).isNotNull()
    rows = materialize(
        spark,
        vectors.select(
            F.col(id_col).alias("id"),
            F.when(usable, vector).alias("vector"),
            # Two independent hashes stand for the whole vector.
            F.when(usable, F.struct(F.xxhash64(vector).alias("x"), F.xxhash64(F.lit(1), vector).alias("y"))).alias("same"),
        ),
        f"{folder}/rows",
    )
    copies = materialize(
        spark,
        rows.where("vector is not null")
        .groupBy("same")
        .agg(F.min("id").cast("bigint").alias("first"), F.count("*").alias("copies"), F.first("vector").alias("vector")),
        f"{folder}/copies",
    )
    distinct = materialize(
        spark,
        copies.select(
            # Rows may share an id with different vectors, so each vector gets a number of its own.
            F.monotonically_increasing_id().alias("id"), "same", "first", "copies", "vector",
            signatures(F.col("vector"), planes, tables).alias("buckets"),
        ),
        f"{folder}/distinct",
    )
    entries = distinct.select(F.posexplode("buckets").alias("table", "bucket"), "id", F.size("vector").alias("size"))
    found = materialize(
        spark,
        gather_units(
            comparison_units(entries, ["table", "bucket", "size"], BLOCK).join(
                distinct.select("id", "copies", "vector", "buckets"), "id"
            )
        ).mapInArrow(lambda batches: link_units(batches, least_cosine), "id bigint, n bigint, root bigint"),
        f"{folder}/found",
    )
    links = found.groupBy("id").agg(F.sum("n").alias("others"))
    linked = connected_components(found, "id", "root")
    named = (
        distinct.select("id", "same", "first", "copies")
        .join(links, "id", "left")
        .join(linked, F.col("id") == F.col("node"), "left")
        .withColumn("class", F.coalesce("component", "id"))
    )
    smallest = named.groupBy("class").agg(F.min("first").alias("smallest"))
    named = named.join(smallest, "class").select(
        "same", (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("links"), "smallest"
    )
    return (
        rows.select("id", "same")
        .join(named, "same", "left")
        .select(
            F.col("id").alias(id_col),
            F.coalesce("links", F.lit(0)).alias("n_links"),
            F.coalesce("smallest", "id").alias("component_id"),
            F.coalesce(F.coalesce("smallest", "id") == F.col("id"), F.lit(True)).alias("kept"),
        )
    )
