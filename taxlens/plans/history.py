"""Validity periods of the outlet master, from its change log.

Each row of the log is a full version of one outlet from `changed_at` on. Versions that
change nothing are folded into the one before, so past months can be reported by the
office, owner and stage of that time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from taxlens.functions.periods import is_calendar_month, period_of
from taxlens.schemas import INPUT_SCHEMAS
from taxlens.sources.tables import read_table

ATTRIBUTES = [c for c in INPUT_SCHEMAS["outlets"].fieldNames() if c != "nopd"]


def _with_neighbour(rows: DataFrame, name: str, value: Column, following: bool) -> DataFrame:
    """`rows` with `name`: the (non-NULL) `value` of the outlet's next or previous row, NULL at the end.

    Rows are ordered inside their months, and the months are then linked, so no task
    sorts all versions of an outlet that changes very often.
    """
    rows = rows.withColumns({"_month": F.trunc("valid_from", "month"), "_value": value})
    step, edge = (F.lead, F.min_by) if following else (F.lag, F.max_by)
    edges = rows.groupBy("nopd", "_month").agg(edge("_value", "valid_from").alias("_edge"))
    beyond = edges.select("nopd", "_month", step("_edge").over(Window.partitionBy("nopd").orderBy("_month")).alias("_beyond"))
    inside = step("_value").over(Window.partitionBy("nopd", "_month").orderBy("valid_from"))
    return (
        rows.withColumn("_inside", inside).join(beyond, ["nopd", "_month"])
        .withColumn(name, F.coalesce("_inside", "_beyond")).drop("_month", "_value", "_inside", "_beyond")
    )


def outlet_history(changes: DataFrame) -> DataFrame:
    """One row per outlet and stretch of unchanged attributes, with `valid_from` and `valid_to`.

    Of versions with the same time, the one loaded last (highest `change_id`) counts.
    `valid_to` is the start of the next stretch, NULL for the current one. Rows without an
    outlet id or a time belong to no history and are left out.
    """
    version = F.struct(*ATTRIBUTES)
    versions = (
        changes.where("nopd IS NOT NULL AND changed_at IS NOT NULL")
        .groupBy("nopd", F.col("changed_at").alias("valid_from"))
        .agg(F.max(F.struct("change_id", version.alias("version"))).alias("last"))
        .select("nopd", "valid_from", F.col("last.version").alias("version"))
    )
    compared = _with_neighbour(versions, "before", F.col("version"), following=False)
    stretches = compared.where(~F.col("version").eqNullSafe(F.col("before"))).drop("before")
    dated = _with_neighbour(stretches, "valid_to", F.col("valid_from"), following=True)
    return dated.select("nopd", "version.*", "valid_from", "valid_to")


def outlet_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return outlet_history(read_table(spark, data_dir, "outlet_changes"))


def historical_office_totals(summary: DataFrame, changes: DataFrame) -> DataFrame:
    """Turnover and tax per month, office and rollout stage, with each outlet where it was at the end of that month.

    Months before an outlet's first version take that version; outlets without any are left out. The summary is
    totalled per outlet and month, and the change log reduced to one version per outlet and month, before the two meet on one
    time line per outlet. So no task sees more rows of an outlet than there are months.
    """
    due = (
        summary.where(is_calendar_month(F.col("period")) & F.col("nopd").isNotNull()).distinct()
        .groupBy("nopd", "period").agg(F.sum("sum_omset").alias("omset"), F.sum("sum_pajak").alias("pajak"))
        .withColumn("counted", F.lit(True))
    )
    place = F.struct("kode_sudin", "status_live").alias("place")
    moves = (
        changes.where("nopd IS NOT NULL AND changed_at IS NOT NULL")
        .groupBy("nopd", period_of(F.col("changed_at")).alias("period"))
        .agg(
            F.max(F.struct("changed_at", "change_id", place))["place"].alias("last"),
            F.min(F.struct("changed_at", -F.col("change_id"), place))["place"].alias("first"),
        )
    )
    outlet = Window.partitionBy("nopd").orderBy("period")
    until_now = outlet.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    whole = outlet.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    known = F.coalesce(F.last("last", ignorenulls=True).over(until_now), F.first("first", ignorenulls=True).over(whole))
    placed = due.unionByName(moves, allowMissingColumns=True).withColumn("place", known).where("counted AND place IS NOT NULL")
    return placed.groupBy("period", "place.kode_sudin", "place.status_live").agg(
        F.count("*").alias("outlets"), *[F.coalesce(F.sum(c), F.lit(0)).cast("decimal(28,2)").alias(c) for c in ("omset", "pajak")]
    )


def historical_office_totals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return historical_office_totals(read_table(spark, data_dir, "outlet_summary"), read_table(spark, data_dir, "outlet_changes"))
