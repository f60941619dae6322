"""History tables written one partition per run, resumable after a stop.

Each write commits a new version of the table (`version-N/<column>=<key>/`)
holding only the run keys it wrote; Spark's job commit writes `_SUCCESS` last,
so a failed write leaves no visible version. A reader takes each run key from
the newest committed version holding it. Rewriting a key therefore replaces
only that key's rows, a restarted backfill skips the keys already committed
and redoes the rest, and nothing is ever deleted or overwritten in place.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from taxlens.sinks import fs
from taxlens.sinks.snapshots import atomic_publish, committed_versions, version_path


def resolve_keys(spark: SparkSession, target: str, column: str) -> dict[str, int]:
    """The newest committed version holding each run key."""
    prefix = f"{column}="
    found: dict[str, int] = {}
    for version in reversed(committed_versions(spark, target)):
        for name in fs.list_dirs(spark, version_path(target, version)):
            if name.startswith(prefix):
                found.setdefault(name[len(prefix):], version)
    return found


def completed_keys(spark: SparkSession, target: str, column: str) -> set[str]:
    return set(resolve_keys(spark, target, column))


def write_runs(df: DataFrame, target: str, column: str, keys: Iterable[str] = ()) -> int:
    """Commit the rows of `df` as a new version holding the run keys present in it, and `keys`, even if they have no row."""
    version = atomic_publish(df, target, partition_by=[column])
    for key in keys:
        fs.make_dir(df.sparkSession, f"{version_path(target, version)}/{column}={key}")
    return version


def read_runs(
    spark: SparkSession, target: str, column: str, keys: Iterable[str] | None, schema: T.StructType
) -> DataFrame:
    """The rows of the listed run keys (all keys when `keys` is None), in schema order.

    Keys are read from their newest versions, one read per version involved.
    """
    found = resolve_keys(spark, target, column)
    wanted = list(found) if keys is None else [k for k in keys if k in found]
    by_version: dict[int, list[str]] = defaultdict(list)
    for key in wanted:
        by_version[found[key]].append(key)
    parts = []
    for version, version_keys in sorted(by_version.items()):
        base = version_path(target, version)
        paths = [f"{base}/{column}={k}" for k in version_keys]
        parts.append(spark.read.option("basePath", base).schema(schema).parquet(*paths).select(*schema.fieldNames()))
    if not parts:
        return spark.createDataFrame([], schema)
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def read_partitioned(spark: SparkSession, target: str, column: str, schema: T.StructType) -> DataFrame:
    """Every current row of a run-partitioned table (the partition column must be in `schema`)."""
    if column not in schema.fieldNames():
        raise ValueError(f"{column} must be part of the schema")
    return read_runs(spark, target, column, None, schema).withColumn(column, F.col(column))
