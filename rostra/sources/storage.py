"""Where jobs write their tables, and small write helpers.

Jobs that persist results write under the shared folder that the cluster
names in ``spark.checkpoint.dir``, so that every executor (and a restarted
driver) sees the same files. Nothing here deletes data.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rostra.functions.text import ref

log = logging.getLogger(__name__)


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    ``spark.checkpoint.dir`` or the folder given to ``setCheckpointDir``. Without
    either, a local session uses ``checkpoints`` in its warehouse; on a cluster that
    may be a folder no executor shares, so it is an error.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root and not sc.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    if not root:
        sc.setCheckpointDir(spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/checkpoints")
        root = sc.getCheckpointDir()
    return root.rstrip("/")


def if_exists(read: Callable[[], DataFrame]) -> DataFrame | None:
    """What ``read`` returns, or None when its path does not exist.

    Spark itself looks the path up, so every spelling and file system counts.
    """
    try:
        return read()
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def work_dir(spark: SparkSession, job: str, run_id: str | None = None) -> str:
    """A fresh folder for one run of ``job`` under the checkpoint root."""
    return f"{checkpoint_root(spark)}/rostra/{job}/{run_id or uuid.uuid4().hex}"


def write_parquet(
    df: DataFrame, path: str, partition_by: list[str] | None = None, dynamic: bool = False
) -> None:
    """Write a new table at ``path``; an existing one is an error.

    With ``dynamic`` (for tables partitioned by the unit a job re-runs, such
    as an export or an upload), a re-run replaces exactly the partitions it
    writes again and leaves every other partition alone.
    """
    if dynamic:
        if not partition_by:
            raise ValueError("dynamic partition overwrite needs partition columns")
        w = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    else:
        w = df.write.mode("errorifexists")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def materialize(spark: SparkSession, df: DataFrame, path: str, **kw) -> DataFrame:
    """Write ``df`` and read it back, cutting its lineage at a shared table."""
    write_parquet(df, path, **kw)
    # With its own schema a table without rows reads back as well.
    return spark.read.schema(df.schema).parquet(path).select(*map(ref, df.columns))


def replace_partitions(df: DataFrame, path: str, key: str, run: DataFrame, never_null: str) -> DataFrame:
    """Write the rows of the ``key`` values in ``run`` and return the whole table.

    The partition of every such value is replaced, also when it has no rows
    now: each holds a marker row without ``never_null``, which reading skips.
    """
    markers = run.select(F.col(key)).distinct()
    for name, kind in df.dtypes:
        if name != key:
            markers = markers.withColumn(name, F.lit(None).cast(kind))
    write_parquet(df.unionByName(markers), path, partition_by=[key], dynamic=True)
    table = df.sparkSession.read.schema(df.schema).parquet(path).select(*map(ref, df.columns))
    return table.where(F.col(never_null).isNotNull())


def write_all(
    spark: SparkSession, tables: dict[str, "DataFrame | None"], max_workers: int = 4
) -> dict[str, tuple[str, int | None]]:
    """Write independent tables concurrently; report each one's outcome.

    ``tables`` maps an output path to a DataFrame, or to None for a table
    that is skipped. Spark runs jobs submitted from several threads side by
    side, so small tables do not wait for each other. Returns, per path,
    ``("ok", rows written)``, ``("skipped", None)`` or ``("failed", None)``;
    one failing table does not stop the others.
    """
    from concurrent.futures import ThreadPoolExecutor

    def one(item):
        path, df = item
        if df is None:
            return path, ("skipped", None)
        try:
            write_parquet(df, path)
            return path, ("ok", spark.read.parquet(path).count())
        except Exception:
            log.exception("could not write %s", path)
            return path, ("failed", None)

    with ThreadPoolExecutor(max_workers=max_workers) as pool:
        return dict(pool.map(one, tables.items()))
