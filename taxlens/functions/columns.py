"""Scalar column expressions shared by the jobs.

All are built-in Spark expressions, so they stay inside whole-stage code
generation; none is a Python UDF.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from taxlens.functions.periods import as_of_literal

# Business-type codes and the labels the offline report prints for them.
BUSINESS_TYPE_LABELS = {"R": "RESTO", "H": "HIBURAN", "T": "HOTEL", "P": "PARKIR"}
# Rollout stages of an outlet and how its tax is collected at that stage.
COLLECTION_METHOD_LABELS = {4: "TERPASANG", 5: "TERKONEKSI", 6: "AUTODEBET"}
# Placeholder the registries and agents use for an unknown coordinate.
COORDINATE_PLACEHOLDER = "0.00"
# Device address printed when an outlet has no active device.
NO_DEVICE_ADDRESS = "N/A"
# Activity at or after this many days before the run time counts as online.
FRESH_DAYS = 2
# An agent that never reported a heartbeat is taken to have last reported this long ago.
DEFAULT_LAST_STATUS_DAYS = 30


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def zero_fill(col, dtype: str | None = None) -> Column:
    """A missing measure becomes 0 (of the column's own type when `dtype` is given)."""
    zero = F.lit(0) if dtype is None else F.lit(0).cast(dtype)
    out = F.coalesce(_col(col), zero)
    return out if dtype is None else out.cast(dtype)


def first_available(*cols, default=None) -> Column:
    """The first non-NULL value in priority order, else `default`."""
    parts = [_col(c) for c in cols]
    if default is not None:
        parts.append(F.lit(default))
    return F.coalesce(*parts)


def null_if_sentinel(col, sentinel: str = COORDINATE_PLACEHOLDER) -> Column:
    """Exactly `sentinel` becomes NULL; text such as '0.0' is left as it is."""
    return F.nullif(_col(col), F.lit(sentinel))


def swap_coordinates(df: DataFrame, lat: str = "latitude", lon: str = "longitude") -> DataFrame:
    """Swap the two axes in one projection (two withColumn calls would lose a value)."""
    others = [c for c in df.columns if c not in (lat, lon)]
    return df.select(*others, F.col(lon).alias(lat), F.col(lat).alias(lon))


def decode_labels(col, mapping: Mapping, default=None) -> Column:
    """Simple CASE: exact matches map to labels, anything else (NULL included) to `default`."""
    c = _col(col)
    expr = None
    for code, label in mapping.items():
        expr = F.when(c == F.lit(code), F.lit(label)) if expr is None else expr.when(c == F.lit(code), F.lit(label))
    return expr.otherwise(F.lit(default)) if default is not None else expr


def days_before(ts, days: int) -> Column:
    """`ts` minus whole days, keeping the time of day (a timestamp, not a date)."""
    return _col(ts) - F.make_dt_interval(F.lit(days))


def freshness_flag(ts, as_of, days: int = FRESH_DAYS) -> Column:
    """1 when `ts` is at or after `as_of` minus `days` (later and future times too), else 0.

    A NULL time is stale.
    """
    cutoff = days_before(as_of_literal(as_of), days)
    return F.when(_col(ts) >= cutoff, F.lit(1)).otherwise(F.lit(0))


def last_availability(seen, status, as_of) -> Column:
    """Reported time, else the run time when online, else NULL."""
    return F.coalesce(_col(seen), F.when(_col(status) == 1, as_of_literal(as_of)))


def audit_stamps(df: DataFrame, as_of) -> DataFrame:
    """`created_at` and `updated_at`, both the run time."""
    stamp = as_of_literal(as_of)
    return df.withColumns({"created_at": stamp, "updated_at": stamp})


def conform_types(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the schema's columns in order, each cast to its declared type."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


# Collation under which text compares without regard to case or trailing spaces,
# as the source databases usually compare codes and ids.
LENIENT_COLLATION = "UTF8_LCASE_RTRIM"


def lenient_keys(df: DataFrame, columns, collation: str = LENIENT_COLLATION) -> DataFrame:
    """Give text columns a case- and trailing-space-insensitive collation.

    Joins, groupings, DISTINCT and comparisons on these columns then treat
    'SD01', 'sd01' and 'SD01 ' as equal, inside Spark's own operators. The
    jobs compare exactly unless a caller applies this to their inputs.
    """
    return df.withColumns({c: F.collate(F.col(c), collation) for c in columns})


def digits_only(col) -> Column:
    return _col(col).rlike(r"^[0-9]+\z")


def tax_period(month_text, year_text) -> Column:
    """yyyyMM from the ledger's text month and year, or NULL when unreadable.

    Both must be non-NULL and made only of digits, and the month must be 1..12;
    '3' and '03' both mean March.
    """
    m, y = _col(month_text), _col(year_text)
    month = m.try_cast("int")
    year = y.try_cast("int")
    readable = digits_only(m) & digits_only(y) & month.between(1, 12) & year.isNotNull()
    return F.when(readable, F.try_add(F.try_multiply(year, F.lit(100)), month))


def upper_contains(col, marker: str) -> Column:
    return F.upper(_col(col)).contains(marker)
