"""Helpers that compare a Spark result with DuckDB's answer to the reference SQL."""

from __future__ import annotations

import math
from collections import Counter
from datetime import date, datetime
from decimal import Decimal

import duckdb

TABLES = (
    "outlets", "taxpayers", "agents", "registry_resto", "registry_parking", "registry_entertainment",
    "outlet_summary", "debits", "adjustments", "payments", "outlet_changes", "device_updates", "published_locations",
)


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return float(f"{value:.9g}")
    if isinstance(value, bool):
        return value
    if isinstance(value, (int, Decimal)):
        d = Decimal(value)
        return "0" if d == 0 else format(d.normalize(), "f")
    if isinstance(value, datetime):
        return value.replace(tzinfo=None).isoformat()
    if isinstance(value, date):
        return value.isoformat()
    return value


def normalized(rows) -> list[tuple]:
    return [tuple(norm(v) for v in r) for r in rows]


def rows_of(df) -> list[tuple]:
    return [tuple(norm(v) for v in r) for r in df.collect()]


def duck_rows(con, sql: str) -> list[tuple]:
    return [tuple(norm(v) for v in r) for r in con.execute(sql).fetchall()]


def assert_same_rows(spark_rows: list[tuple], duck_rows_: list[tuple], ordered: bool = False) -> None:
    if ordered:
        assert spark_rows == duck_rows_
        return
    a, b = Counter(spark_rows), Counter(duck_rows_)
    only_spark = list((a - b).elements())[:5]
    only_duck = list((b - a).elements())[:5]
    assert a == b, f"rows differ: spark-only {only_spark} duckdb-only {only_duck} (sizes {len(spark_rows)} vs {len(duck_rows_)})"
