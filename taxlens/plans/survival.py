"""How long outlets stay online before they go offline."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from taxlens.functions.columns import FRESH_DAYS, days_before
from taxlens.functions.periods import DEFAULT_AS_OF, as_of_literal
from taxlens.plans.outlets import monitored_outlets, outlet_master_dedup
from taxlens.sources.tables import read_table


def online_spells(updates: DataFrame, as_of=DEFAULT_AS_OF, gap_days: int = FRESH_DAYS) -> DataFrame:
    """Stretches of activity before `as_of` without a gap of more than `gap_days` days: nopd, first, last and whether it `ended`.

    The last stretch of an outlet is still open while its last activity is within `gap_days` days of `as_of`. Activity is
    reduced to the first and last of each day, as no gap lies inside a day.
    """
    days = (
        updates.where((F.col("active_at") < as_of_literal(as_of)) & F.col("nopd").isNotNull())
        .groupBy("nopd", F.to_date("active_at").alias("day")).agg(F.min("active_at").alias("first"), F.max("active_at").alias("last"))
    )
    outlet = Window.partitionBy("nopd").orderBy("day")
    starts = F.coalesce(F.lag("last").over(outlet) < days_before("first", gap_days), F.lit(False))
    spells = (
        days.withColumn("starts", starts.cast("int")).withColumn("spell", F.sum("starts").over(outlet))
        .groupBy("nopd", "spell").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    )
    followed = F.lead("spell").over(Window.partitionBy("nopd").orderBy("spell")).isNotNull()
    return spells.withColumn("ended", followed | (F.col("last") < days_before(as_of_literal(as_of), gap_days))).drop("spell")


def offline_survival(outlets: DataFrame, changes: DataFrame, updates: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Survival curve of online spells per business type: the share of spells that outlast each length in days.

    A spell still open counts among those at risk up to its present length, so it neither shortens the curve nor
    drops out of it. One row per type and length at which a spell ended.
    """
    kinds = outlet_master_dedup(outlets, changes).join(monitored_outlets(outlets).select("nopd").distinct(), "nopd", "left_semi")
    spells = online_spells(updates, as_of).join(kinds.select("nopd", "kode_jenis_usaha"), "nopd")
    length = F.timestamp_diff("DAY", F.col("first"), F.col("last")).cast("int")
    lengths = spells.groupBy("kode_jenis_usaha", length.alias("days")).agg(F.count("*").alias("spells"), F.count_if("ended").alias("ended"))
    kind = Window.partitionBy("kode_jenis_usaha")
    at_risk = lengths.withColumn("at_risk", F.sum("spells").over(kind.orderBy(F.col("days").desc()))).where("ended > 0")
    left = F.product(1 - F.col("ended") / F.col("at_risk")).over(kind.orderBy("days").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return at_risk.select("kode_jenis_usaha", "days", "at_risk", "ended", left.alias("survival"))


def offline_survival_job(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return offline_survival(*(read_table(spark, data_dir, t) for t in ("outlets", "outlet_changes", "device_updates")), as_of)
