"""Session settings every job relies on.

Timestamps are rendered into hash keys and truncated to calendar days, both of which
depend on the session time zone, so every job pins the zone to UTC before it builds a
plan. Spark resolves the zone of each expression when the DataFrame is analysed, so a
plan built under UTC keeps computing in UTC.

Shared scratch space (tables of intermediate results, checkpoints, staged files) lives
under the folder named by ``spark.checkpoint.dir``. A cluster names that folder; only
a local session without one gets a private temporary folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

UTC = "UTC"


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC and return the session."""
    if spark.conf.get("spark.sql.session.timeZone", None) != UTC:
        spark.conf.set("spark.sql.session.timeZone", UTC)
    return spark


def work_root(spark: SparkSession) -> str:
    """The shared work folder: ``spark.checkpoint.dir``.

    When the setting is absent and the session runs in local mode, a private
    folder is created and registered as the checkpoint folder, so later calls in the
    same session agree. A cluster session without the setting is an error: a
    machine-local folder would not be visible to the executors.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="salesmart-")
        spark.conf.set("spark.checkpoint.dir", root)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder path under the work root for one run of one job."""
    return f"{work_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def is_local_path(path: str) -> bool:
    """True for a plain local path or a ``file:`` URI."""
    return path.startswith("/") or path.startswith("file:")


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme, leaving an OS path."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path


def ensure_dir(path: str) -> None:
    """Create a local folder if the path is local; remote stores need no folders."""
    if is_local_path(path):
        os.makedirs(local_path(path), exist_ok=True)


def materialize(df, purpose: str = "stage"):
    """Write ``df`` once as Parquet under the shared work folder and read it back.

    This cuts lineage like a reliable checkpoint, but in one job (a checkpoint of an
    unpersisted plan computes it twice) and as a columnar file that later reads prune
    and filter. The folder is left in place: DataFrames returned to the caller read it.
    """
    spark = df.sparkSession
    path = scratch_path(spark, f"materialized/{purpose}")
    df.write.mode("errorifexists").parquet(path, compression="zstd")
    return spark.read.parquet(path)
