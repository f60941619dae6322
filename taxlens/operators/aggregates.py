"""Aggregation patterns of the jobs.

Every aggregate here is a built-in Spark aggregate, planned as a partial
(map-side) aggregate before the shuffle, so a key that holds a large share of
the rows is combined inside each task before it is exchanged.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taxlens.functions.columns import zero_fill


def distinct_keys(df: DataFrame, *keys: str) -> DataFrame:
    """GROUP BY with no aggregate: the distinct key values."""
    return df.select(*keys).distinct()


def period_totals(df: DataFrame, keys: Sequence[str], value: str, where: Column | None = None, name: str = "total") -> DataFrame:
    """Filtered sum of `value` by `keys` (NULL values skipped, NULL when all are NULL)."""
    src = df if where is None else df.where(where)
    return src.groupBy(*keys).agg(F.sum(value).alias(name))


def pivot_periods(
    df: DataFrame,
    keys: Sequence[str],
    slots: Mapping[str, Column],
    value: str,
    zero: bool = True,
    dtype: str | None = None,
) -> DataFrame:
    """Turn months (or any slot conditions) into columns with one conditional aggregate.

    `slots` maps an output column to the condition selecting its rows. One scan
    and one exchange serve every slot, where a join per slot would read the
    source once per slot.
    """
    aggs = []
    for name, cond in slots.items():
        total = F.sum(F.when(cond, F.col(value)))
        aggs.append((zero_fill(total, dtype) if zero else total).alias(name))
    return df.groupBy(*keys).agg(*aggs)


def latest_activity(summary: DataFrame, key: str = "nopd", ts: str = "lastupdate_today", name: str = "last_activity") -> DataFrame:
    """Latest timestamp per key."""
    return summary.groupBy(key).agg(F.max(ts).alias(name))


def count_matches(col: str) -> Column:
    """COUNT of a column from the optional side of a left join: unmatched rows count 0."""
    return F.count(F.col(col))


def grouped_sums(df: DataFrame, keys: Sequence[str], measures: Mapping[str, str], zero: bool = True) -> DataFrame:
    """Several sums over a composite key (NULL keys group together), 0 when nothing."""
    aggs = [(zero_fill(F.sum(src)) if zero else F.sum(src)).alias(out) for out, src in measures.items()]
    return df.groupBy(*keys).agg(*aggs)


def distinct_then_project(df: DataFrame, keys: Sequence[str], columns: Sequence[str | Column]) -> DataFrame:
    """De-duplicate on `keys`, then keep only `columns` (identical output rows may remain)."""
    return df.select(*keys).distinct().select(*columns)


def distinct_rows_with_count(df: DataFrame, name: str = "copies") -> DataFrame:
    """Each distinct row once (NULLs equal) with the number of its copies."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias(name))
