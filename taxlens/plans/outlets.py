"""Outlet master selections shared by the reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxlens.functions.columns import BUSINESS_TYPE_LABELS, COLLECTION_METHOD_LABELS, decode_labels
from taxlens.operators.filters import exclude_closed, monitored_only
from taxlens.sources.tables import read_table


def open_outlets(outlets: DataFrame) -> DataFrame:
    """Outlet rows not marked closed, unchanged and with their multiplicity.

    The closed marker is matched case-insensitively anywhere in the name, so
    '(TUTUP)', 'tutup', 'Tutup Sementara' and 'Tutupan' all drop the row; rows
    without a name are dropped too. This is the starting set of the collection
    and progress reports.
    """
    return exclude_closed(outlets)


def monitored_outlets(outlets: DataFrame) -> DataFrame:
    """Open outlets at rollout stage 4, 5 or 6, with business type and collection method spelled out."""
    return monitored_only(open_outlets(outlets)).withColumns(
        {
            "jenis_usaha": decode_labels("kode_jenis_usaha", BUSINESS_TYPE_LABELS),
            "jenis_penarikan": decode_labels("status_live", COLLECTION_METHOD_LABELS),
        }
    )


def open_outlets_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return open_outlets(read_table(spark, data_dir, "outlets"))


def monitored_outlets_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return monitored_outlets(read_table(spark, data_dir, "outlets"))


def outlet_master_dedup(outlets: DataFrame, changes: DataFrame | None = None) -> DataFrame:
    """One current row per outlet id, for joins that must not fan out.

    With the change log, the row that equals the outlet's newest version is kept (of versions with the same
    time, the one loaded last). Where none does, or without a log, the row kept for an id is, in order:
    the variant delivered most often, one with a known name, one with a known
    rollout stage, the higher stage, then the greatest remaining values. The
    choice is a `max` over a struct that sorts by those preferences, a partial
    aggregate, so an id with very many rows is combined inside each task. The
    result carries how many distinct variants the id had.
    """
    cols = [c for c in outlets.columns if c != "nopd"]
    row = F.struct(*[F.col(c) for c in cols])
    variants = outlets.groupBy(*outlets.columns).agg(F.count(F.lit(1)).alias("copies"))
    is_current = F.lit(False)
    if changes is not None:
        newest = changes.groupBy("nopd").agg(F.max(F.struct("changed_at", "change_id", row.alias("row")))["row"].alias("newest"))
        variants = variants.join(newest, "nopd", "left")
        is_current = row.eqNullSafe(F.col("newest"))
    preference = F.struct(
        is_current.alias("is_current"),
        F.col("copies"),
        F.col("nama_objek_usaha").isNotNull().alias("has_name"),
        F.col("status_live").isNotNull().alias("has_stage"),
        F.coalesce(F.col("status_live"), F.lit(-1)).alias("stage"),
        row.alias("row"),
    )
    best = variants.groupBy("nopd").agg(
        F.max(preference).alias("best"), F.count(F.lit(1)).cast("bigint").alias("variants")
    )
    return best.select("nopd", *[F.col(f"best.row.{c}").alias(c) for c in cols], "variants")


def outlet_master_dedup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return outlet_master_dedup(read_table(spark, data_dir, "outlets"), read_table(spark, data_dir, "outlet_changes"))
