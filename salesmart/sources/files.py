"""Listing and landing source files.

``list_files`` lists a tree with Spark's ``binaryFile`` source without reading file
contents; Spark's listing already skips hidden files (names starting with ``.`` or
``_``), and empty files are dropped. ``land_files`` copies the listed files to a raw
root on the executors, one task per group of files, streaming bytes through
``pyarrow.fs`` so any Arrow-supported filesystem works; targets are overwritten and
nothing is ever deleted. ``compare_trees`` checks copies byte for byte, also on the
executors, by streamed SHA-256 digests.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.session import materialize, work_root

CHUNK = 8 << 20
COPY_TASKS = 64


def strip_scheme(col):
    """Column: the path of a URI column."""
    return F.regexp_replace(col, r"^[a-zA-Z][a-zA-Z0-9+.-]*:(//[^/]*)?", "")


def root_path(root: str) -> str:
    """The path of a folder given as a path or URI, without a last slash."""
    return re.sub(r"^[a-zA-Z][a-zA-Z0-9+.-]*:(//[^/]*)?", "", root).rstrip("/")


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """Every non-empty, non-hidden file under ``root`` at any depth.

    Returns (rel_path, length); rel_path uses forward slashes relative to ``root``.
    """
    base = root_path(root)
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
             .load(root).select("path", "length"))
    rel = F.substring(strip_scheme(F.col("path")), len(base) + 2, 1 << 30)
    return files.filter(F.col("length") > 0).select(rel.alias("rel_path"),
                                                    F.col("length").cast("long"))


def arrow_fs(root: str):
    """An Arrow filesystem and the path inside it, for a local path or any URI.

    Spark's names for S3 (``s3a``, ``s3n``) are read as Arrow's ``s3``.
    """
    from pyarrow import fs
    root = re.sub(r"^s3[an]://", "s3://", root)
    if root.startswith("file:"):
        return fs.LocalFileSystem(), root_path(root) or "/"
    if "://" in root:
        return fs.FileSystem.from_uri(root)
    return fs.LocalFileSystem(), root


def _copy_batches(src_root: str, dst_root: str):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        src_fs, src_base = arrow_fs(src_root)
        dst_fs, dst_base = arrow_fs(dst_root)
        for pdf in batches:
            sizes, digests = [], []
            for rel in pdf["rel_path"]:
                target = f"{dst_base.rstrip('/')}/{rel}"
                dst_fs.create_dir(target.rsplit("/", 1)[0], recursive=True)
                n, digest = 0, hashlib.sha256()
                with src_fs.open_input_stream(f"{src_base.rstrip('/')}/{rel}") as i, \
                        dst_fs.open_output_stream(target) as o:
                    while chunk := i.read(CHUNK):
                        o.write(chunk)
                        digest.update(chunk)
                        n += len(chunk)
                sizes.append(n)
                digests.append(digest.hexdigest())
            yield pd.DataFrame({"rel_path": pdf["rel_path"],
                                "copied": pd.Series(sizes, dtype="int64"),
                                "sha256": pd.Series(digests, dtype="str")})
    return run


def land_files(manifest: DataFrame, src_root: str, dst_root: str,
               tasks: int = COPY_TASKS) -> DataFrame:
    """Copy every manifest file from ``src_root`` to ``dst_root``, same relative path.

    Runs on the executors and returns (rel_path, copied, sha256), the bytes copied and
    their digest, once the copy is done.
    Existing targets are overwritten; other files under ``dst_root`` are left alone.
    """
    work_root(manifest.sparkSession)
    copied = (manifest.select("rel_path").repartition(tasks, "rel_path")
              .mapInPandas(_copy_batches(src_root, dst_root), "rel_path string, copied long, sha256 string"))
    return materialize(copied, "landed")


def digest_files(spark: SparkSession, root: str, tasks: int = COPY_TASKS) -> DataFrame:
    """(rel_path, sha256) of every file under ``root``, read on the executors."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        fs, base = arrow_fs(root)
        for pdf in batches:
            digests = [_digest(fs, f"{base.rstrip('/')}/{rel}") for rel in pdf["rel_path"]]
            yield pd.DataFrame({"rel_path": pdf["rel_path"], "sha256": pd.Series(digests, dtype="str")})

    return (list_files(spark, root).select("rel_path").repartition(tasks, "rel_path")
            .mapInPandas(run, "rel_path string, sha256 string"))


def _digest(fs, path: str) -> str | None:
    try:
        h = hashlib.sha256()
        with fs.open_input_stream(path) as f:
            while chunk := f.read(CHUNK):
                h.update(chunk)
        return h.hexdigest()
    except (FileNotFoundError, OSError):
        return None


def _compare_batches(src_root: str, dst_root: str):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        src_fs, src_base = arrow_fs(src_root)
        dst_fs, dst_base = arrow_fs(dst_root)
        for pdf in batches:
            same = []
            for rel in pdf["rel_path"]:
                a = _digest(dst_fs, f"{dst_base.rstrip('/')}/{rel}")
                b = _digest(src_fs, f"{src_base.rstrip('/')}/{rel}")
                same.append(a is not None and a == b)
            yield pd.DataFrame({"rel_path": pdf["rel_path"], "same_as_source": same})
    return run


def compare_trees(spark: SparkSession, src_root: str, dst_root: str,
                  tasks: int = COPY_TASKS) -> DataFrame:
    """Every file under ``dst_root`` with whether a byte-identical source file exists."""
    return (list_files(spark, dst_root).select("rel_path").repartition(tasks, "rel_path")
            .mapInPandas(_compare_batches(src_root, dst_root),
                         "rel_path string, same_as_source boolean"))
