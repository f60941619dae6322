"""Which payment settled which tax month.

Dues and payments of an outlet are laid end to end, each as an interval of the running total of its kind.
A payment settles the months whose intervals it overlaps, so nothing is matched step by step.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from taxlens.functions.periods import is_calendar_month, next_month_start
from taxlens.sources.tables import read_table

MONEY = "decimal(28,2)"
#: More than any running total.
MOST = "9" * 26


def _once(rows: DataFrame, *keys: str) -> DataFrame:
    """Each distinct row once.

    Rows are dealt by `keys` and sorted by them, then by the other columns in turn. Steps that follow by
    these keys need neither another shuffle nor another sort.
    """
    columns = [*keys, *[c for c in rows.columns if c not in keys]]
    copy = F.row_number().over(Window.partitionBy(*columns).orderBy(columns[-1]))
    return rows.repartition(*keys).withColumn("copy", copy).where("copy = 1").drop("copy")


def _day_totals(payments: DataFrame) -> DataFrame:
    """`day_start` and `day_end` of each outlet's day with payments, its interval of the outlet's running total."""
    day_end = F.sum("paid").over(Window.partitionBy("nopd").orderBy("day"))
    days = payments.groupBy("nopd", "day").agg(F.sum("amount").alias("paid")).withColumn("day_end", day_end.cast(MONEY))
    return days.select("nopd", "day", (F.col("day_end") - F.col("paid")).cast(MONEY).alias("day_start"), "day_end")


def _running_total(payments: DataFrame, days: DataFrame) -> DataFrame:
    """Payments with their day's columns, and `start` and `end`, their own interval of the outlet's running total.

    Summed inside each day, so no task sorts all payments of an outlet that pays very often.
    """
    so_far = Window.partitionBy("nopd", "day").orderBy("paid_at", "payment_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    inside = payments.withColumn("so_far", F.sum("amount").over(so_far))
    end = (F.col("day_start") + F.col("so_far")).cast(MONEY)
    return inside.join(days, ["nopd", "day"]).withColumn("end", end).withColumn("start", (end - F.col("amount")).cast(MONEY))


def _shared(start: str, end: str, other_start: str, other_end: str) -> tuple[Column, Column, Column]:
    """Whether two intervals overlap, and where what they share starts and ends."""
    overlap = (F.col(start) < F.col(other_end)) & (F.col(end) > F.col(other_start))
    return overlap, F.greatest(start, other_start), F.least(end, other_end)


def payment_allocation(summary: DataFrame, payments: DataFrame) -> DataFrame:
    """One row per tax month and payment that meet, oldest months first, with the amount settled and the days late.

    What no payment reached of a month has no payment, and what is left of a payment no month; so
    the amounts add up to every due and to every payment. Only positive dues and payments count, each summary row and
    payment once; rows without an outlet id or a payment time are left out.
    """
    rows = _once(summary.where("nopd IS NOT NULL"), "nopd", "period")
    due = rows.groupBy("nopd", "period").agg(F.sum("sum_pajak").alias("due")).where("due > 0")
    end = F.sum("due").over(Window.partitionBy("nopd").orderBy("period")).cast(MONEY)
    months = due.withColumn("end", end).select("nopd", "period", (F.col("end") - F.col("due")).cast(MONEY).alias("start"), "end")
    # What is paid beyond the last month belongs to no month.
    next_period = F.lead("period").over(Window.partitionBy("nopd").orderBy("period"))
    month = F.struct("period", "start", "end")
    beyond = F.struct(F.lit(None).cast("int").alias("period"), F.col("end").alias("start"), F.lit(MOST).cast(MONEY).alias("end"))
    owed = months.withColumn("next_period", next_period).select(
        "nopd", F.inline(F.when(F.col("next_period").isNull(), F.array(month, beyond)).otherwise(F.array(month)))
    )

    payments = payments.withColumn("day", F.to_date("paid_at")).where("nopd IS NOT NULL AND day IS NOT NULL AND setoran_pajak > 0")
    payments = _once(payments.select("nopd", "day", "paid_at", "payment_id", F.col("setoran_pajak").alias("amount")), "nopd", "day")
    days = _day_totals(payments)
    # Months meet whole days first, and each day takes its own to its payments: so payments are not moved again.
    overlap, part_start, part_end = _shared("day_start", "day_end", "start", "end")
    met_days = days.join(owed.withColumnRenamed("nopd", "owing"), (F.col("nopd") == F.col("owing")) & overlap, "left").select(
        "nopd", "day", "day_start", "period", part_start.alias("part_start"), part_end.alias("part_end")
    )
    overlap, start, end = _shared("start", "end", "part_start", "part_end")
    settled = _running_total(payments, met_days).where(overlap).select("nopd", "period", "payment_id", "paid_at", (end - start).cast(MONEY).alias("amount"))
    next_day = F.lead("day").over(Window.partitionBy("nopd").orderBy("day"))
    received = days.withColumn("next_day", next_day).where("next_day IS NULL").select("nopd", F.col("day_end").alias("received"))
    left_open = (
        months.join(received, "nopd", "left").withColumn("received", F.coalesce("received", F.lit(0).cast(MONEY))).where("end > received")
        .select("nopd", "period", (F.col("end") - F.greatest("start", "received")).cast(MONEY).alias("amount"))
    )
    late = F.when(is_calendar_month(F.col("period")), F.greatest(F.datediff("paid_at", next_month_start(F.col("period"))), F.lit(0)))
    return settled.unionByName(left_open, allowMissingColumns=True).select(
        "nopd", "period", "payment_id", "paid_at", "amount", F.when(F.col("paid_at").isNotNull(), late).alias("days_late")
    )


def payment_allocation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return payment_allocation(read_table(spark, data_dir, "outlet_summary"), read_table(spark, data_dir, "payments"))
