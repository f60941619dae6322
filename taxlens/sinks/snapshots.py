"""Publishing report snapshots so that a failed load keeps the old contents.

A snapshot table is a folder of immutable versions, `version-000001`,
`version-000002`, ... Each publish writes a new version; Spark's job commit
writes `_SUCCESS` only after every task has committed, so a version without it
is an aborted load and readers never see it. Readers take the newest committed
version. Nothing is overwritten in place, so a job may read the current version
of a table and publish the next one (an UPDATE of a table from itself).

Checks such as NOT NULL columns run inside the write itself (`raise_error`), so
a violating load fails before it is committed, without a second pass.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from taxlens.functions.columns import conform_types
from taxlens.session import scratch_dir
from taxlens.sinks import fs

_VERSION = re.compile(r"^version-(\d+)$")


class PublishError(RuntimeError):
    """A snapshot could not be published; the previous version stays current."""


def list_versions(spark: SparkSession, target: str) -> list[int]:
    out = []
    for name in fs.list_dirs(spark, target):
        m = _VERSION.match(name)
        if m:
            out.append(int(m.group(1)))
    return sorted(out)


def version_path(target: str, version: int) -> str:
    return f"{target.rstrip('/')}/version-{version:06d}"


def committed_versions(spark: SparkSession, target: str) -> list[int]:
    return [v for v in list_versions(spark, target) if fs.exists(spark, f"{version_path(target, v)}/_SUCCESS")]


def current_version(spark: SparkSession, target: str) -> int | None:
    done = committed_versions(spark, target)
    return done[-1] if done else None


def read_snapshot(spark: SparkSession, target: str, schema: T.StructType | None = None) -> DataFrame:
    """The newest committed version of a snapshot table."""
    version = current_version(spark, target)
    if version is None:
        raise PublishError(f"no committed snapshot under {target}")
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(version_path(target, version))


def snapshot_schema(spark: SparkSession, target: str) -> T.StructType | None:
    version = current_version(spark, target)
    if version is None:
        return None
    return spark.read.parquet(version_path(target, version)).schema


def _checked(df: DataFrame, not_null: Iterable[str]) -> DataFrame:
    checks: dict[str, Column] = {}
    for c in not_null:
        checks[c] = F.when(
            F.col(c).isNull(), F.raise_error(F.lit(f"NULL in NOT NULL column {c}"))
        ).otherwise(F.col(c))
    return df.withColumns(checks) if checks else df


def atomic_publish(
    df: DataFrame,
    target: str,
    not_null: Iterable[str] = (),
    partition_by: Iterable[str] = (),
) -> int:
    """Write `df` as the next version of `target`; return the version number.

    If the write fails, or a NOT NULL column holds a NULL, the new version is
    never committed and the previous one stays current; the error is raised as
    `PublishError`.
    """
    spark = df.sparkSession
    existing = list_versions(spark, target)
    version = (existing[-1] + 1) if existing else 1
    path = version_path(target, version)
    writer = _checked(df, not_null).write.mode("errorifexists")
    parts = list(partition_by)
    if parts:
        writer = writer.partitionBy(*parts)
    try:
        writer.parquet(path)
    except Exception as exc:
        raise PublishError(f"publishing {target} failed; version {version} was not committed") from exc
    return version


def replace_snapshot(df: DataFrame, target: str, not_null: Iterable[str] = ()) -> int:
    """Truncate-and-load semantics: the table holds exactly `df`'s rows afterwards."""
    return atomic_publish(df, target, not_null=not_null)


def insert_select(df: DataFrame, target: str, not_null: Iterable[str] = ()) -> int:
    """Reload an existing table from a query, keeping the table's column definition.

    The rows are projected and cast to the current version's columns, so the
    stored schema never drifts; a table without a version takes `df`'s schema.
    """
    spark = df.sparkSession
    schema = snapshot_schema(spark, target)
    out = df if schema is None else conform_types(df, schema)
    return atomic_publish(out, target, not_null=not_null)


def merge_by_key(batch: DataFrame, target: str, keys: Sequence[str]) -> int:
    """Publish the next version: the rows of `batch`, and the current ones whose key it does not hold.

    `batch` holds at most one row per key, and no NULL in one. Merging it again changes nothing.
    """
    spark = batch.sparkSession
    if current_version(spark, target) is not None:
        kept = read_snapshot(spark, target, batch.schema).join(batch.select(*keys), list(keys), "left_anti")
        batch = batch.unionByName(kept)
    return atomic_publish(batch, target)


def keyed_update(
    target: DataFrame, changes: DataFrame, key: str, columns: Iterable[str], unmatched: dict | None = None
) -> DataFrame:
    """UPDATE ... FROM: replace `columns` on rows whose key matches, inserting nothing.

    `changes` must hold at most one row per key (aggregate it first); rows of
    `target` with a NULL key keep their values, and so do rows whose key has no
    change unless `unmatched` gives the value such rows take. The row count and
    every other column are unchanged.
    """
    columns = list(columns)
    unmatched = unmatched or {}
    marked = changes.select(
        F.col(key), *[F.col(c).alias(f"__new_{c}") for c in columns], F.lit(True).alias("__matched")
    )
    joined = target.join(marked, key, "left")

    def updated(c: str):
        keep = F.col(c) if c not in unmatched else F.when(F.col(key).isNull(), F.col(c)).otherwise(F.lit(unmatched[c]))
        return F.when(F.col("__matched"), F.col(f"__new_{c}")).otherwise(keep)

    out = joined.withColumns({c: updated(c) for c in columns})
    return out.select(*target.columns)


def publish_report(df: DataFrame, target: str | None = None, publish=replace_snapshot, ordered: bool = False) -> DataFrame:
    """Publish a report and return its rows; by default to a new table in the work folder.

    The rows come from the stored version. As a stored table keeps no order, an `ordered` report is first stored with
    the place of each row, then published and returned from there, so it is computed only once.
    """
    spark = df.sparkSession
    target = target or scratch_dir(spark, "report")
    if ordered:
        folder = scratch_dir(spark, "ordered")
        df.withColumn("__place", F.monotonically_increasing_id()).write.parquet(folder)
        placed = spark.read.parquet(folder)
        publish(placed.drop("__place"), target)
        return placed.orderBy("__place").select(*df.columns)
    version = publish(df, target)
    return spark.read.schema(df.schema).parquet(version_path(target, version))
