"""Sorts and set operations."""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxlens.functions.columns import null_if_sentinel

# What one task sorts or hashes at once: some tens of MB of narrow rows.
ROWS_PER_TASK = 250_000


def order_by_measure(df: DataFrame, measure: str, tie_break: str = "nopd") -> DataFrame:
    """Full sort on a measure, descending with NULLs last, then the id ascending."""
    return df.orderBy(F.col(measure).desc_nulls_last(), F.col(tie_break).asc_nulls_last())


def union_outcomes(*branches: DataFrame) -> DataFrame:
    """Distinct union of tagged branches (a plain union would keep duplicates)."""
    return reduce(DataFrame.unionByName, branches).distinct()


def union_registries(
    registries: Sequence[DataFrame],
    active_value: str = "Y",
    tag: str | None = None,
) -> DataFrame:
    """Active devices of several registries with the axes put the right way round.

    The registries store latitude in `longitude` and the reverse; the exact
    placeholder '0.00' becomes NULL. With `tag`, each row keeps the index of its
    registry in that column and the caller de-duplicates; without it the result
    is the distinct (nopd, iphost, latitude, longitude).
    """
    parts = []
    for i, reg in enumerate(registries):
        cols = [
            F.col("nopd"),
            F.col("iphost"),
            null_if_sentinel("longitude").alias("latitude"),
            null_if_sentinel("latitude").alias("longitude"),
        ]
        if tag:
            cols.append(F.lit(i).alias(tag))
        parts.append(reg.where(F.col("active") == active_value).select(*cols))
    out = reduce(DataFrame.unionByName, parts)
    return out if tag else out.distinct()


def tasks_for(rows: int) -> int:
    """The number of tasks that so many rows need, so that a task's memory does not grow with the table."""
    return max(1, math.ceil(rows / ROWS_PER_TASK))


def deal_by_key(df: DataFrame, key: str, rows: int) -> DataFrame:
    """Deal about `rows` rows by `key` to as many tasks as they need."""
    return df.repartition(tasks_for(rows), key)
