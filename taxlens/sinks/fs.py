"""Small file-system helpers over Hadoop's FileSystem API.

They list and test paths on whatever store the session is configured for
(local disk, HDFS, object stores), so the publishing code does not depend on
the local machine.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark._jsc.hadoopConfiguration()), hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_and_path(spark, path)
    return bool(fs.exists(p))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of `path` (empty when it does not exist)."""
    fs, p = _fs_and_path(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()]


def make_dir(spark: SparkSession, path: str) -> None:
    """Create a folder unless it exists."""
    fs, p = _fs_and_path(spark, path)
    fs.mkdirs(p)
