"""Forecast of each open outlet's full open-month turnover.

The open month is partly over at the run time. An outlet's turnover so far,
scaled to the whole month, is its run rate; its average over all closed
months, the recent ones weighing more, is its usual level. The remaining share of the month is expected at a
blend of the two, weighted by how much of the month has elapsed:

    expected = share * run_rate + (1 - share) * usual        (usual missing -> run_rate)
    forecast = so_far + (1 - share) * expected

Outlets without any open-month row get `so_far = 0` and the usual level for
the remaining share. Everything is a per-outlet aggregate joined on `nopd`.
"""

from __future__ import annotations

import calendar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxlens.functions.periods import DEFAULT_AS_OF, TaxMonth, parse_as_of
from taxlens.plans.outlets import open_outlets
from taxlens.sources.tables import read_table

MONEY = "decimal(28,2)"
HALF_LIFE_MONTHS = 6


def elapsed_share(as_of) -> float:
    """Share of the run month elapsed at the run time (0 at its first instant)."""
    ts = parse_as_of(as_of)
    days = calendar.monthrange(ts.year, ts.month)[1]
    start = ts.replace(day=1, hour=0, minute=0, second=0, microsecond=0)
    return (ts - start).total_seconds() / (days * 86400)


def live_month_turnover_forecast(outlets: DataFrame, summary: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    month = TaxMonth.of(as_of)
    share = elapsed_share(as_of)
    rows = summary.where(F.col("nopd").isNotNull() & (F.col("period") <= month.period)).distinct()
    per_month = rows.groupBy("nopd", "period").agg(F.sum("sum_omset").alias("omset"))
    # Half the weight for every half year of age.
    age = F.lit(month.period // 100 * 12 + month.period % 100) - F.floor(F.col("period") / 100) * 12 - F.col("period") % 100
    weight = F.when((F.col("period") < month.period) & F.col("omset").isNotNull(), F.pow(F.lit(0.5), age / HALF_LIFE_MONTHS))
    per_outlet = per_month.groupBy("nopd").agg(
        F.sum(F.when(F.col("period") == month.period, F.col("omset"))).alias("so_far"),
        (F.sum(weight * F.col("omset").cast("double")) / F.sum(weight)).alias("usual"),
    )
    members = open_outlets(outlets).select("nopd").distinct()
    joined = members.join(per_outlet, "nopd", "left")
    so_far = F.coalesce(F.col("so_far"), F.lit(0)).cast("double")
    run_rate = F.when(F.col("so_far").isNotNull() & (F.lit(share) > 0), so_far / F.lit(share))
    usual = F.col("usual").cast("double")
    expected = F.coalesce(F.lit(share) * run_rate + F.lit(1 - share) * usual, F.when(F.col("so_far").isNull(), usual), run_rate, usual, F.lit(0.0))
    forecast = so_far + F.lit(1 - share) * expected
    return joined.select(
        "nopd",
        F.lit(month.period).alias("period"),
        F.lit(share).alias("elapsed_share"),
        so_far.cast(MONEY).alias("omset_so_far"),
        usual.cast(MONEY).alias("usual_omset"),
        run_rate.cast(MONEY).alias("run_rate_omset"),
        forecast.cast(MONEY).alias("forecast_omset"),
    )


def live_month_turnover_forecast_job(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return live_month_turnover_forecast(read_table(spark, data_dir, "outlets"), read_table(spark, data_dir, "outlet_summary"), as_of)
