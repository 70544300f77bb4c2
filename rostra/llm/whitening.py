"""Whitening of embeddings from an exact covariance by polarisation.

The covariance of two dimensions follows from variances alone: the variance of
their sum is both variances plus twice the covariance. So one pass adds up the
squares of every dimension and of every sum of two dimensions. Entries are whole
numbers on a fixed grid and are centred on the whole number next to their mean
before squaring; the rest of the mean is a known fraction, so the squared centred
values come out exact however many rows there are. The covariances are assembled
into one matrix, as large as the number of dimensions squared, and its
eigenvectors give the whitened components.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rostra.llm.crowds import matrix
from rostra.sources.storage import materialize, work_dir

COMPONENTS = 32
ROWS_AT_ONCE = 2048
EXACT = "decimal(38,0)"


@dataclass
class Whitening:
    """Mean and whitening directions of a set of whole-number vectors."""

    rows: int
    sums: list[int]
    directions: np.ndarray  # one column per component, scaled to unit variance
    explained: list[float | None]
    identity_error: float

    @property
    def base(self) -> np.ndarray:
        """The whole part of the mean."""
        return np.array([s // self.rows for s in self.sums], np.int64)

    @property
    def rest(self) -> np.ndarray:
        """What the mean has beyond its whole part, times the number of rows."""
        return np.array([s % self.rows for s in self.sums], np.int64)


def exact_squares(values: np.ndarray) -> np.ndarray:
    """Sum of squares of each column, exact whatever its size."""
    peak = int(np.abs(values).max(initial=0))
    if peak * peak * max(1, len(values)) >= 1 << 63:
        values = values.astype(object)
    return (values * values).sum(axis=0)


def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """The vectors of all batches as matrices of a bounded number of rows."""
    for batch in batches:
        for start in range(0, len(batch), ROWS_AT_ONCE):
            yield matrix(pa.Table.from_batches([batch.slice(start, ROWS_AT_ONCE)]), "vector")


def table(a: np.ndarray, b: np.ndarray, total: np.ndarray) -> pa.RecordBatch:
    columns = [pa.array(a, pa.int32()), pa.array(b, pa.int32()), pa.array([str(t) for t in total], pa.string())]
    return pa.RecordBatch.from_arrays(columns, ["a", "b", "total"])


def sums(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Sum of every dimension."""
    total = np.zeros(size, object)
    for part in parts(batches):
        total += part.sum(axis=0).astype(object)
    yield table(np.arange(size), np.arange(size), total)


def squares(batches: Iterator[pa.RecordBatch], base: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Sum of squares of every dimension (``a`` = ``b``) and of every sum of two."""
    size = len(base)
    first, second = np.triu_indices(size)
    total = np.zeros(len(first), object)
    for part in parts(batches):
        centred = part - base
        found = []
        for a in range(size):
            values = centred[:, a : a + 1] + centred[:, a:]
            values[:, 0] = centred[:, a]
            found.append(exact_squares(values))
        total += np.concatenate(found).astype(object)
    yield table(first, second, total)


def fit(vectors: DataFrame, rows: int, size: int, components: int = COMPONENTS) -> Whitening:
    """Learn the whitening of ``rows`` vectors of ``size`` whole numbers.

    ``vectors`` has ``vector`` (``array<bigint>`` without nulls). Components come
    by falling variance.
    """

    def total(work) -> list:
        """What ``work`` adds up over all rows: a row per dimension or pair of them."""
        found = vectors.select("vector").mapInArrow(work, "a int, b int, total string")
        return found.groupBy("a", "b").agg(F.sum(F.col("total").cast(EXACT)).alias("total")).collect()

    means = [int(t) for _, _, t in sorted(total(lambda batches: sums(batches, size)))]
    model = Whitening(rows, means, np.zeros((size, 0)), [], 0.0)
    base, rest = model.base, model.rest.tolist()
    # The variance of values v with whole-centred squares q and rest r is (n q - r^2) / n^2.
    spread = np.zeros((size, size), object)
    for a, b, q in total(lambda batches: squares(batches, base)):
        r = rest[a] if a == b else rest[a] + rest[b]
        spread[a, b] = spread[b, a] = rows * int(q) - r * r
    own = np.diag(spread)
    doubled = spread - own[:, None] - own[None, :]
    np.fill_diagonal(doubled, 2 * own)
    covariance = np.array([[float(v) for v in row] for row in doubled]) / (2 * float(rows) ** 2)

    value, vector = np.linalg.eigh(covariance)
    value, vector = value[::-1][:components], vector[:, ::-1][:, :components]
    trace = float(np.trace(covariance))
    varies = value > trace * size * np.finfo(float).eps
    model.directions = np.where(varies, vector / np.sqrt(np.where(varies, value, 1)), np.nan)
    model.explained = (value / trace).tolist() if trace else [None] * len(value)
    able = model.directions[:, varies]
    error = np.abs(able.T @ covariance @ able - np.eye(able.shape[1]))
    model.identity_error = float(error.max(initial=0))
    return model


def project(vector: Column, model: Whitening) -> Column:
    """``deviation`` and ``whitened`` of an ``array<bigint>`` column."""
    base, rest = model.base, model.rest

    @F.arrow_udf(f"struct<deviation:{EXACT},whitened:array<double>>")
    def compute(column: pa.Array) -> pa.Array:
        centred = column.flatten().to_numpy().reshape(len(column), -1) - base
        deviation = exact_squares((centred * model.rows - rest).T)
        values = (centred - rest / model.rows) @ model.directions
        flat = pa.array(values.ravel(), pa.float64(), from_pandas=True)
        ends = pa.array(np.arange(len(column) + 1, dtype=np.int32) * values.shape[1])
        return pa.StructArray.from_arrays(
            [pa.array([str(d) for d in deviation], pa.string()).cast(pa.decimal128(38, 0)), pa.ListArray.from_arrays(ends, flat)],
            ["deviation", "whitened"],
        )

    return compute(vector)


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Whitened components of whole-number vectors, fitted on all of them.

    ``vectors`` has ``id`` and ``vector`` (``array<bigint>``). Rows whose vector is
    null, empty or holds a null are left out, and so are vectors of another size
    than most have (the smaller size if two are as frequent). Returns a row per
    remaining row and component:

    - ``component``, from 1 by falling variance, ``whitened`` and ``explained``
      (share of the variance); ``whitened`` is null where a component has no
      variance, ``explained`` where no component has any;
    - ``n`` rows fitted and ``deviation``, the row's exact squared distance from
      the mean times ``n`` squared;
    - ``identity_error``: how far the covariance of the whitened components is
      from the identity, as its largest absolute difference.
    """
    spark = vectors.sparkSession
    usable = (F.size("vector") > 0) & F.forall("vector", lambda x: x.isNotNull())
    rows = materialize(spark, vectors.select("id", "vector").where(usable), f"{work_dir(spark, 'whitening')}/vectors")
    common = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    if common is None:
        model = Whitening(0, [], np.zeros((0, 0)), [], 0.0)
    else:
        rows = rows.where(F.size("vector") == common["size"])
        model = fit(rows, common["count"], common["size"], components)
    explained = F.array(*map(F.lit, model.explained)).cast("array<double>")
    return (
        rows.select("id", project(F.col("vector"), model).alias("p"))
        .select("id", F.col("p.deviation").alias("deviation"), F.posexplode("p.whitened").alias("at", "whitened"))
        .select(
            "id",
            (F.col("at") + 1).alias("component"),
            F.lit(model.rows).cast("bigint").alias("n"),
            "deviation",
            "whitened",
            F.get(explained, F.col("at")).alias("explained"),
            F.lit(model.identity_error).alias("identity_error"),
        )
    )
