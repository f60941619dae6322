"""Projections, filters and predicates used across the jobs."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taxlens.functions.columns import upper_contains
from taxlens.functions.periods import TaxMonth

# Text in a business name that marks the outlet as closed, matched without regard to case.
CLOSED_MARKER = "TUTUP"
# Rollout stages at which an outlet is monitored: installed, connected, auto-debit.
MONITORED_STAGES = (4, 5, 6)


def project_columns(
    df: DataFrame, columns: Iterable[str | Column], constants: Mapping[str, object] | None = None
) -> DataFrame:
    """Select and rename columns (`"*"` keeps all), then add constants.

    A constant given as `(value, type)` is cast, so `(None, "string")` adds a typed NULL.
    """
    exprs = [F.col(c) if isinstance(c, str) else c for c in columns]
    for name, value in (constants or {}).items():
        if isinstance(value, tuple):
            exprs.append(F.lit(value[0]).cast(value[1]).alias(name))
        else:
            exprs.append(F.lit(value).alias(name))
    return df.select(*exprs)


def require_key(df: DataFrame, *keys: str) -> DataFrame:
    """Drop rows where any of `keys` is NULL."""
    cond = None
    for k in keys:
        c = F.col(k).isNotNull()
        cond = c if cond is None else cond & c
    return df.where(cond)


def match_code(df: DataFrame, col: str, value, negate: bool = False) -> DataFrame:
    """Rows whose code equals (or, negated, differs from) `value`; NULL matches neither."""
    c = F.col(col)
    return df.where(c != F.lit(value) if negate else c == F.lit(value))


def in_tax_period(df: DataFrame, month: TaxMonth, month_col: str = "masapajak", year_col: str = "tahunpajak") -> DataFrame:
    """Ledger rows of one tax month, matched on the exact two-digit and four-digit text."""
    return df.where((F.col(month_col) == month.mm) & (F.col(year_col) == month.yyyy))


def monitored_only(df: DataFrame, stages: Iterable[int] = MONITORED_STAGES, col: str = "status_live") -> DataFrame:
    """Outlets at a monitored rollout stage."""
    return df.where(F.col(col).isin(list(stages)))


def is_open(col: str = "nama_objek_usaha", marker: str = CLOSED_MARKER) -> Column:
    """An outlet is open when its name is known and, upper-cased, lacks the closed marker."""
    return F.col(col).isNotNull() & ~upper_contains(col, marker.upper())


def exclude_closed(df: DataFrame, col: str = "nama_objek_usaha", marker: str = CLOSED_MARKER) -> DataFrame:
    """Drop closed outlets and outlets without a name; every other row is kept as it is."""
    return df.where(is_open(col, marker))


def all_nonzero(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Keep rows whose listed measures all differ from zero (negatives stay)."""
    cond = None
    for c in columns:
        term = F.col(c) != 0
        cond = term if cond is None else cond & term
    return df.where(cond)


def known_offline(outlets: DataFrame, locations: DataFrame, key: str = "nopd", status: str = "status") -> DataFrame:
    """Outlets paired with each location row of theirs whose status is known and not online.

    The inequality on the optional side drops unmatched outlets, so this is an
    inner join; it is written as one.
    """
    offline = locations.where(F.col(status).isNotNull() & (F.col(status) != 1))
    return outlets.join(offline, key, "inner")
