"""Reading the raw extracts.

Each logical table is one Parquet dataset under a data folder, read with its
declared schema so that types never depend on what a writer inferred.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from taxlens.functions.periods import TaxMonth
from taxlens.schemas import INPUT_SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One raw extract with its declared schema and column order.

    The dataset may be a single file or a folder partitioned by some of its
    columns (such as `period`); partition columns are put back in their
    declared place, and filters on them prune the folders read.
    """
    return _declared(spark, name, table_path(data_dir, name))


def _declared(spark: SparkSession, name: str, path: str) -> DataFrame:
    schema = INPUT_SCHEMAS[name]
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def read_tables(spark: SparkSession, locations: dict[str, str] | str, names: Iterable[str] | None = None) -> dict[str, DataFrame]:
    """Several extracts, one DataFrame per logical name.

    `locations` is either one data folder holding every table, or a mapping from
    logical name to the path of that table (tables may live in different stores).
    """
    if isinstance(locations, str):
        names = list(names or INPUT_SCHEMAS)
        return {n: read_table(spark, locations, n) for n in names}
    return {n: _declared(spark, n, p) for n, p in locations.items()}


class MissingPeriodError(RuntimeError):
    """A closed tax month that a job needs has no rows at all."""


def check_periods_present(df: DataFrame, periods: Iterable[int], column: str = "period") -> None:
    """Raise when one of `periods` has no row in `df`.

    Only the distinct period values of the pruned scan reach the driver, at most
    one per requested month.
    """
    wanted = sorted(set(periods))
    if not wanted:
        return
    found = {
        r[0] for r in df.where(F.col(column).isin(wanted)).select(column).distinct().collect()
    }
    missing = [p for p in wanted if p not in found]
    if missing:
        raise MissingPeriodError(f"no rows for tax month(s) {missing}")


def read_periods(
    source: DataFrame,
    as_of,
    offsets: Iterable[int] = (0, 1, 2),
    allow_missing: bool = False,
    slot_column: str | None = "slot",
) -> DataFrame:
    """Rows of chosen tax months relative to the run month, tagged with their offset.

    Offset 0 is the open month M, n is M-n (year rollover included). The filter is
    a literal IN-list on `period`, so a period-partitioned source is pruned to
    exactly these months. A closed month (offset > 0) without rows fails the
    read unless `allow_missing`; the open month may be empty.
    """
    offsets = list(offsets)
    month = TaxMonth.of(as_of)
    by_period = {month.shift(-n).period: n for n in offsets}
    out = source.where(F.col("period").isin(list(by_period)))
    if not allow_missing:
        check_periods_present(out, [p for p, n in by_period.items() if n > 0])
    if slot_column:
        slot = None
        for p, n in by_period.items():
            slot = F.when(F.col("period") == p, F.lit(n)) if slot is None else slot.when(F.col("period") == p, F.lit(n))
        out = out.withColumn(slot_column, slot.cast("int"))
    return out


def read_shards(
    spark: SparkSession,
    name: str,
    shards: Mapping[int, str],
    as_of,
    offsets: Iterable[int] = (0, 1, 2),
    allow_missing: bool = False,
    slot_column: str | None = "slot",
) -> DataFrame:
    """Monthly shards stored apart, one folder per tax month without a period column.

    `shards` maps a yyyyMM period to its folder. The chosen months (offsets
    from the run month, as in `read_periods`) are read with the table's
    declared schema, tagged with their period (and slot), and combined; only
    the chosen folders are read. A closed month without a shard fails the read
    unless `allow_missing`.
    """
    schema = INPUT_SCHEMAS[name]
    stored = T.StructType([f for f in schema.fields if f.name != "period"])
    month = TaxMonth.of(as_of)
    parts = []
    for n in offsets:
        period = month.shift(-n).period
        path = shards.get(period)
        if path is None:
            if n > 0 and not allow_missing:
                raise MissingPeriodError(f"no shard for tax month {period}")
            continue
        part = spark.read.schema(stored).parquet(path).withColumn("period", F.lit(period))
        if slot_column:
            part = part.withColumn(slot_column, F.lit(n))
        parts.append(part.select(*schema.fieldNames(), *([slot_column] if slot_column else [])))
    if not parts:
        out_schema = T.StructType(schema.fields + ([T.StructField(slot_column, T.IntegerType())] if slot_column else []))
        return spark.createDataFrame([], out_schema)
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
