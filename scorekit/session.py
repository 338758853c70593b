"""Session helpers: shared scratch folders and persistence."""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession


def _conf(spark: SparkSession, key: str) -> str | None:
    value = spark.conf.get(key, None)
    if value:
        return value
    return spark.sparkContext.getConf().get(key, None)


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set (HDFS, S3, ...), because executors can be
    lost and everything they write must outlive them.  In a local session
    without the setting a fresh folder is made and registered, so tests and
    single-machine runs work unchanged.
    """
    base = _conf(spark, "spark.checkpoint.dir")
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a shared folder")
        base = tempfile.mkdtemp(prefix="scorekit-")
        spark.sparkContext.setCheckpointDir(base)
        spark.conf.set("spark.checkpoint.dir", base)
    return base.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique path under the shared folder for one run's output."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` usable, honouring a configured folder."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_dir(spark))


def persist(df: DataFrame) -> DataFrame:
    """Cache in memory, spilling to disk; lost blocks are recomputed."""
    return df.persist(StorageLevel.MEMORY_AND_DISK)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Reliable checkpoint into the shared folder (survives executor loss).

    Later plans start from the checkpoint files, so they stay small: Spark
    no longer re-analyses (and matches against its cache) the long chain of
    projections that produced the data.
    """
    ensure_checkpoint_dir(df.sparkSession)
    cached = persist(df)
    # writing the checkpoint re-reads its input; the cache spares a recompute
    out = cached.checkpoint(eager=True)
    cached.unpersist()
    return out


SMALL_TABLE_ROWS = 100_000


def materialize_small(df: DataFrame, max_rows: int = SMALL_TABLE_ROWS) -> DataFrame:
    """Materialise a result whose size is bounded by its groups (per-feature
    statistics, cut tables, bins).

    Up to ``max_rows`` rows it becomes a local relation, which makes every
    later plan that reads it tiny and lets Spark broadcast it by size;
    beyond that it is checkpointed to the shared folder instead.
    """
    rows = df.limit(max_rows + 1).collect()
    if len(rows) <= max_rows:
        return df.sparkSession.createDataFrame(rows, df.schema)
    return cut_lineage(df)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers (pandas UDFs, map and
    apply functions), once per application.  Where the package is already
    installed on the executors the shipped copy is the same code."""
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    root = os.path.dirname(os.path.abspath(__file__))
    folder = tempfile.mkdtemp(prefix="scorekit-code-")
    path = os.path.join(folder, "scorekit.zip")
    with zipfile.ZipFile(path, "w", zipfile.ZIP_DEFLATED) as z:
        for base, _, files in os.walk(root):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(base, name)
                    z.write(full, os.path.join("scorekit", os.path.relpath(full, root)))
    sc.addPyFile(path)
    _SHIPPED.add(app)
