"""Data-quality checks over the raw extracts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxlens.operators.aggregates import distinct_rows_with_count
from taxlens.session import scratch_dir
from taxlens.sinks.snapshots import atomic_publish
from taxlens.sources.tables import read_table

# Each column that refers to an outlet or taxpayer: (table, column, master table, master key).
REFERENCES = [
    ("agents", "nopd", "outlets", "nopd"),
    ("registry_resto", "nopd", "outlets", "nopd"),
    ("registry_parking", "nopd", "outlets", "nopd"),
    ("registry_entertainment", "nopd", "outlets", "nopd"),
    ("outlet_summary", "nopd", "outlets", "nopd"),
    ("debits", "nop", "outlets", "nopd"),
    ("adjustments", "nopd", "outlets", "nopd"),
    ("payments", "nopd", "outlets", "nopd"),
    ("outlets", "npwpd", "taxpayers", "npwpd"),
]


def orphan_stats(ref: DataFrame, column: str, master: DataFrame, key: str, name: str) -> DataFrame:
    """Rows and distinct values of `column` that match no master key, and NULL rows.

    Values are counted first (a map-side aggregate), so a value held by a large
    share of the rows reaches the join as one row.
    """
    counts = ref.groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("rows"))
    keys = master.select(F.col(key).alias("value")).where(F.col("value").isNotNull()).distinct()
    marked = counts.join(keys.withColumn("known", F.lit(True)), "value", "left")
    orphan = F.col("value").isNotNull() & F.col("known").isNull()
    return marked.agg(
        F.coalesce(F.sum(F.when(orphan, F.col("rows"))), F.lit(0)).cast("bigint").alias("orphan_rows"),
        F.count(F.when(orphan, F.lit(1))).cast("bigint").alias("orphan_keys"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("rows"))), F.lit(0)).cast("bigint").alias("null_rows"),
    ).select(F.lit(name).alias("ref_column"), "orphan_rows", "orphan_keys", "null_rows")


def orphan_references(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per referring column: orphan rows, orphan values and NULL rows."""
    parts = [
        orphan_stats(tables[t], c, tables[m], k, f"{t}.{c}") for t, c, m, k in REFERENCES
    ]
    return reduce(DataFrame.unionByName, parts)


def orphan_references_job(spark: SparkSession, data_dir: str) -> DataFrame:
    names = {t for t, _, m, _ in REFERENCES} | {m for _, _, m, _ in REFERENCES}
    return orphan_references({n: read_table(spark, data_dir, n) for n in names})


def outlet_rule_rows(outlets: DataFrame) -> DataFrame:
    """Each distinct outlet row with its copy count and the rules it breaks.

    Rules: `name_missing` (no business name), `stage_missing` (no rollout
    stage), `key_conflict` (the id has at least two distinct rows) and
    `row_repeated` (the row has an identical copy).
    """
    variants = distinct_rows_with_count(outlets, "copies")
    per_key = variants.groupBy("nopd").agg(F.count(F.lit(1)).alias("variants"))
    flagged = variants.join(per_key, variants["nopd"].eqNullSafe(per_key["nopd"])).drop(per_key["nopd"])
    rules = F.array(
        F.when(F.col("nama_objek_usaha").isNull(), F.lit("name_missing")),
        F.when(F.col("status_live").isNull(), F.lit("stage_missing")),
        F.when(F.col("variants") >= 2, F.lit("key_conflict")),
        F.when(F.col("copies") >= 2, F.lit("row_repeated")),
    )
    return flagged.withColumn("rules", F.filter(rules, lambda r: r.isNotNull()))


def quarantine_outlets(outlets: DataFrame) -> DataFrame:
    """One row per outlet id and broken rule, with how many of the id's rows break it."""
    rows = outlet_rule_rows(outlets).select("nopd", "copies", F.explode("rules").alias("rule"))
    return rows.groupBy("nopd", "rule").agg(F.sum("copies").cast("bigint").alias("copies"))


def quarantined_outlet_rows(outlets: DataFrame) -> DataFrame:
    """The failing outlet rows themselves (every copy), with the rules each breaks."""
    flagged = outlet_rule_rows(outlets).where(F.size("rules") > 0)
    return flagged.select(
        *outlets.columns, "rules", F.explode(F.array_repeat(F.lit(1), F.col("copies").cast("int"))).alias("_copy")
    ).drop("_copy")


def write_outlet_quarantine(outlets: DataFrame, target: str) -> int:
    """Publish the failing outlet rows as the next version of the quarantine table."""
    return atomic_publish(quarantined_outlet_rows(outlets), target)


def quarantine_outlets_job(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Publish the failing outlet rows to `target` (by default a new table in the work folder); return the rules broken per outlet."""
    outlets = read_table(spark, data_dir, "outlets")
    write_outlet_quarantine(outlets, target or scratch_dir(spark, "outlet-quarantine"))
    return quarantine_outlets(outlets)
