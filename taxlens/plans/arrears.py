"""Arrears and debit recovery: where tax due is not being collected.

`tax_arrears` compares each open outlet's tax due (from the summary, each
distinct row once) with the tax it paid for the same month (each payment once)
over the closed months before the run month, and reports outlets with a
shortfall: how many months, how much in total, the latest such month and the
run of consecutive shortfall months ending at M-1.

`failed_debit_recovery` measures, per tax month, how many outlets had a failed
auto-debit and how many of them had a success booked at or after their first
failure in that month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from taxlens.functions.periods import DEFAULT_AS_OF, TaxMonth, period_index
from taxlens.plans.autodebit import SUCCESS, clean_ledger
from taxlens.plans.outlets import open_outlets
from taxlens.sources.tables import read_table

MONEY = "decimal(28,2)"


def tax_arrears(outlets: DataFrame, summary: DataFrame, payments: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Open outlets that paid less than the tax due in some closed month."""
    run = TaxMonth.of(as_of)
    members = open_outlets(outlets).select("nopd").distinct()
    due = (
        summary.where(F.col("nopd").isNotNull() & (F.col("period") < run.period))
        .distinct()
        .groupBy("nopd", "period")
        .agg(F.sum("sum_pajak").alias("tax_due"))
        .where(F.col("tax_due") > 0)
    )
    paid = (
        payments.distinct()
        .where(F.col("nopd").isNotNull() & F.col("period").isNotNull() & (F.col("period") < run.period))
        .groupBy("nopd", "period")
        .agg(F.sum("setoran_pajak").alias("tax_paid"))
    )
    short = (
        due.join(members, "nopd")
        .join(paid, ["nopd", "period"], "left")
        .withColumn("shortfall", F.col("tax_due") - F.coalesce(F.col("tax_paid"), F.lit(0)))
        .where(F.col("shortfall") > 0)
    )
    idx = period_index(F.col("period"))
    islands = short.withColumn("island", idx - F.row_number().over(Window.partitionBy("nopd").orderBy("period")))
    runs = islands.groupBy("nopd", "island").agg(
        F.count(F.lit(1)).alias("length"), F.max("period").alias("run_end"),
        F.sum("shortfall").alias("shortfall"), F.count(F.lit(1)).alias("months"),
    )
    previous = run.shift(-1).period
    out = runs.groupBy("nopd").agg(
        F.sum("months").alias("months_in_arrears"),
        F.sum("shortfall").alias("total_shortfall"),
        F.max("run_end").alias("latest_month"),
        F.max(F.when(F.col("run_end") == previous, F.col("length"))).alias("current_streak"),
    )
    return out.select(
        "nopd",
        F.col("months_in_arrears").cast("bigint"),
        F.col("total_shortfall").cast(MONEY),
        F.col("latest_month").cast("int"),
        F.coalesce(F.col("current_streak"), F.lit(0)).cast("int").alias("current_streak"),
    )


def tax_arrears_job(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return tax_arrears(
        read_table(spark, data_dir, "outlets"),
        read_table(spark, data_dir, "outlet_summary"),
        read_table(spark, data_dir, "payments"),
        as_of,
    )


def failed_debit_recovery(debits: DataFrame) -> DataFrame:
    """Per tax month: outlets with a failed debit, and those with a success at or after their first failure.

    Attempts are reduced to one row per (outlet, month) with the first failure
    time and the last success time before the per-month rollup.
    """
    clean = clean_ledger(debits, ["nop", "status", "period", "trx_time"]).where(F.col("status").isNotNull())
    per_outlet = clean.groupBy("nop", "period").agg(
        F.min(F.when(F.col("status") != SUCCESS, F.col("trx_time"))).alias("first_failure"),
        F.max(F.when(F.col("status") == SUCCESS, F.col("trx_time"))).alias("last_success"),
        F.count(F.when(F.col("status") != SUCCESS, F.lit(1))).alias("failures"),
    ).where(F.col("first_failure").isNotNull())
    recovered = F.col("last_success").isNotNull() & (F.col("last_success") >= F.col("first_failure"))
    out = per_outlet.groupBy("period").agg(
        F.count(F.lit(1)).alias("failing_outlets"),
        F.sum("failures").alias("failed_attempts"),
        F.count(F.when(recovered, F.lit(1))).alias("recovered_outlets"),
    )
    return out.select(
        F.col("period").cast("int"),
        F.col("failing_outlets").cast("bigint"),
        F.col("failed_attempts").cast("bigint"),
        F.col("recovered_outlets").cast("bigint"),
        (F.col("recovered_outlets") / F.col("failing_outlets")).cast("double").alias("recovery_rate"),
    )


def failed_debit_recovery_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return failed_debit_recovery(read_table(spark, data_dir, "debits"))
