"""Tax accounts: what each taxpayer owed and paid month by month, over all its outlets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from taxlens.sources.tables import read_table

MONEY = "decimal(30,2)"


def taxpayer_account_statement(outlets: DataFrame, summary: DataFrame, payments: DataFrame) -> DataFrame:
    """One row per taxpayer and month with tax due or paid: opening balance, due, paid, closing balance.

    Tax is due for the month of the summary and paid in the month of the payment's time.
    An outlet listed under several taxpayers counts for each. A negative balance is
    overpaid tax. Amounts are totalled per outlet and month before they meet the
    taxpayers, so the running balance orders one row per taxpayer and month.
    """
    owned = outlets.where("npwpd IS NOT NULL AND nopd IS NOT NULL").select("npwpd", "nopd").distinct()
    due = summary.where("nopd IS NOT NULL").distinct().groupBy("nopd", "period").agg(F.sum("sum_pajak").alias("due"))
    paid = (
        payments.where("nopd IS NOT NULL AND paid_at IS NOT NULL")
        .select("payment_id", "nopd", "setoran_pajak", "paid_at").distinct()
        .groupBy("nopd", (F.year("paid_at") * 100 + F.month("paid_at")).alias("period"))
        .agg(F.sum("setoran_pajak").alias("paid"))
    )
    months = (
        due.unionByName(paid, allowMissingColumns=True).join(owned, "nopd").groupBy("npwpd", "period")
        .agg(*[F.coalesce(F.sum(c), F.lit(0)).cast(MONEY).alias(c) for c in ("due", "paid")])
    )
    so_far = Window.partitionBy("npwpd").orderBy("period").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    closing = F.sum(F.col("due") - F.col("paid")).over(so_far)
    return months.withColumn("closing", closing).select(
        "npwpd", F.col("period").cast("int"), (F.col("closing") - F.col("due") + F.col("paid")).cast(MONEY).alias("opening"),
        "due", "paid", F.col("closing").cast(MONEY),
    )


def taxpayer_account_statement_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return taxpayer_account_statement(*[read_table(spark, data_dir, n) for n in ("outlets", "outlet_summary", "payments")])
