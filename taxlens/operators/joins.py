"""Join patterns of the jobs.

All are equi-joins on an outlet or taxpayer id. No join is forced to broadcast:
adaptive execution broadcasts a side only when its measured size is below the
session's threshold and otherwise keeps a sort-merge join, splitting skewed
partitions. Facts are aggregated before they are joined, so that a hot key
reaches the join as one row.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def left_lookup(df: DataFrame, lookups: Sequence[tuple[DataFrame, str]]) -> DataFrame:
    """Chain optional lookups; a lookup key present several times fans the row out."""
    for dim, key in lookups:
        df = df.join(dim, key, "left")
    return df


def inner_lookup(df: DataFrame, other: DataFrame, key: str) -> DataFrame:
    """Required match that also supplies columns (not a semi-join: matches multiply)."""
    return df.join(other, key, "inner")


def join_aggregate(df: DataFrame, facts: DataFrame, key: str, aggs: Sequence[Column]) -> DataFrame:
    """Left-join `df` to `facts` grouped by `key` (one row per key reaches the join)."""
    return df.join(facts.groupBy(key).agg(*aggs), key, "left")


def spine_join(keys: DataFrame, parts: Sequence[DataFrame], key: str | Sequence[str]) -> DataFrame:
    """Attach per-part columns to the list of all keys; keys missing from a part get NULLs."""
    out = keys
    for part in parts:
        out = out.join(part, key, "left")
    return out


def align_periods(
    df: DataFrame,
    facts: DataFrame,
    key: str,
    periods: Sequence[int],
    measures: Sequence[str],
    period_col: str = "period",
    suffixes: Sequence[str] | None = None,
) -> DataFrame:
    """Put several months of `facts` side by side without aggregating.

    One filtered, renamed left join per period: repeated fact rows of a key in a
    period multiply the output rows, as several joined shards would.
    """
    suffixes = list(suffixes or [str(i + 1) for i in range(len(periods))])
    out = df
    for period, suffix in zip(periods, suffixes):
        part = facts.where(F.col(period_col) == period).select(
            F.col(key), *[F.col(m).alias(f"{m}{suffix}") for m in measures]
        )
        out = out.join(part, key, "left")
    return out


def join_twice(df: DataFrame, other: DataFrame, key: str, suffixes: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Join one table under two names; a key with k matches gives k*k rows."""
    out = df
    for suffix in suffixes:
        part = other.select(F.col(key), *[F.col(c).alias(f"{c}{suffix}") for c in columns])
        out = out.join(part, key, "left")
    return out


def join_facts(
    df: DataFrame,
    facts: Mapping[str, tuple[DataFrame, Mapping[str, Column]]],
    key: str,
    fan_out: bool = True,
) -> DataFrame:
    """Combine several one-to-many facts on one key without multiplying rows.

    Each fact is aggregated by `key` first (its row count lands in `n_<name>`),
    then left-joined. With `fan_out=True` every measure is scaled by the row
    counts of the other facts (`max(n, 1)`), which equals aggregating after
    joining all facts to each other; with `fan_out=False` each fact row counts once.
    """
    out = df
    for name, (fact, aggs) in facts.items():
        grouped = fact.groupBy(key).agg(
            F.count(F.lit(1)).alias(f"n_{name}"), *[a.alias(f"{name}_{m}") for m, a in aggs.items()]
        )
        out = out.join(grouped, key, "left")
    if not fan_out:
        return out
    scaled = {}
    names = list(facts)
    for name in names:
        factor = None
        for other in names:
            if other == name:
                continue
            f = F.greatest(F.coalesce(F.col(f"n_{other}"), F.lit(0)), F.lit(1))
            factor = f if factor is None else factor * f
        if factor is None:
            continue
        for m in facts[name][1]:
            scaled[f"{name}_{m}"] = F.col(f"{name}_{m}") * factor
    return out.withColumns(scaled) if scaled else out


def new_keys_only(df: DataFrame, existing: DataFrame, key: str) -> DataFrame:
    """Rows whose key is not yet in `existing`."""
    return df.join(existing.select(key).distinct(), key, "left_anti")


def key_flags(df: DataFrame, key: str, flags: Mapping[str, DataFrame]) -> DataFrame:
    """Mark each row with whether its key occurs in each of several tables."""
    out = df
    for name, other in flags.items():
        marks = other.select(key).where(F.col(key).isNotNull()).distinct().withColumn(name, F.lit(True))
        out = out.join(marks, key, "left").withColumn(name, F.coalesce(F.col(name), F.lit(False)))
    return out
