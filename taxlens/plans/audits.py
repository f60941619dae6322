"""Outlets whose declared turnover moved away from what their device measured."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from taxlens.functions.periods import DEFAULT_AS_OF, TaxMonth, is_calendar_month, period_of
from taxlens.sources.tables import read_table

#: Months on each side of a shift, at least.
_SIDE = 2


def declared_turnover_shifts(summary: DataFrame, updates: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """For each outlet, the month that best divides its ratios of declared to measured turnover into two levels.

    Months before that of `as_of` count where both turnovers are above 0. The cut leaves the least squared distance of
    the logarithmic ratios from the mean of their part; of equal cuts the earliest counts. Outlets with fewer
    than four months, or always the same ratio, are left out. Both tables are totalled per outlet and month before
    they meet, so an outlet has one row a month from there on.
    """
    before = F.col("period") < TaxMonth.of(as_of).period
    declared = (
        summary.where(is_calendar_month(F.col("period")) & before & F.col("nopd").isNotNull()).distinct()
        .groupBy("nopd", "period").agg(F.sum("sum_omset").alias("declared")).where("declared > 0")
    )
    measured = (
        updates.select("update_id", "nopd", "omset", period_of(F.col("active_at")).alias("period")).where(before & F.col("nopd").isNotNull())
        .distinct().groupBy("nopd", "period").agg(F.sum("omset").alias("measured")).where("measured > 0")
    )
    ratio = F.log(F.col("declared").cast("double") / F.col("measured").cast("double"))
    outlet = Window.partitionBy("nopd")
    so_far = outlet.orderBy("period").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    months = (
        declared.join(measured, ["nopd", "period"]).withColumn("ratio", ratio)
        .withColumns({"months": F.count("*").over(outlet), "mean": F.avg("ratio").over(outlet), "spread": F.max("ratio").over(outlet) - F.min("ratio").over(outlet)})
        .where((F.col("months") >= 2 * _SIDE) & (F.col("spread") > 1e-12))
        .withColumns({
            "earlier": F.count("*").over(so_far),
            "excess": F.sum(F.col("ratio") - F.col("mean")).over(so_far),
            "shift_from": F.lead("period").over(outlet.orderBy("period")),
        })
        .withColumn("later", F.col("months") - F.col("earlier"))
    )
    # The more the parts' means explain, the less squared distance is left.
    explained = F.col("excess") ** 2 * F.col("months") / (F.col("earlier") * F.col("later"))
    cuts = months.where((F.col("earlier") >= _SIDE) & (F.col("later") >= _SIDE)).withColumn("explained", explained)
    best = cuts.withColumn("most", F.max("explained").over(outlet)).where(F.col("explained") >= F.col("most") * (1 - 1e-9) - 1e-18)
    cut = F.struct(
        "shift_from",
        F.exp(F.col("mean") + F.col("excess") / F.col("earlier")).alias("ratio_before"),
        F.exp(F.col("mean") - F.col("excess") / F.col("later")).alias("ratio_after"),
        F.col("months").cast("int").alias("months"),
    )
    return best.groupBy("nopd").agg(F.min_by(cut, "shift_from").alias("cut")).select("nopd", "cut.*")


def declared_turnover_shifts_job(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return declared_turnover_shifts(read_table(spark, data_dir, "outlet_summary"), read_table(spark, data_dir, "device_updates"), as_of)
