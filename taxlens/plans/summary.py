"""Reports over the monthly activity summary (one row per outlet and tax month, dirty).

The summary can hold exact repeats and conflicting rows for one (outlet,
month). Reports say which they want: every row, or each distinct row once.
Per-outlet totals are always formed before any join to the outlet master, so
joins see one row per outlet and month.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from taxlens.functions.columns import conform_types
from taxlens.functions.periods import DEFAULT_AS_OF, TaxMonth, period_index
from taxlens.operators.aggregates import distinct_rows_with_count
from taxlens.plans.outlets import open_outlets
from taxlens.schemas import CLEAN_SUMMARY, INPUT_SCHEMAS
from taxlens.session import scratch_dir
from taxlens.sinks.partitions import read_partitioned, write_runs
from taxlens.sinks.snapshots import atomic_publish
from taxlens.sources.tables import read_periods, read_table

MONEY = "decimal(28,2)"


def _members(outlets: DataFrame) -> DataFrame:
    """Distinct (district, outlet) pairs of open outlets; a NULL district is one district."""
    return open_outlets(outlets).select("kode_sudin", "nopd").distinct()


def _distinct_rows(summary: DataFrame) -> DataFrame:
    return summary.where(F.col("nopd").isNotNull()).distinct()


def summary_totals_by_key(summary: DataFrame) -> DataFrame:
    """Rows, distinct rows and totals per (outlet, month); NULL outlets form one group per month.

    Distinct rows are counted by first collapsing identical rows with their
    copy count, then summing copies back into the totals.
    """
    variants = distinct_rows_with_count(summary, "copies")
    out = variants.groupBy("nopd", "period").agg(
        F.sum("copies").alias("n_rows"),
        F.count(F.lit(1)).alias("n_distinct"),
        F.coalesce(F.sum(F.col("sum_trx") * F.col("copies")), F.lit(0)).alias("sum_trx"),
        F.coalesce(F.sum(F.col("sum_omset") * F.col("copies")), F.lit(0)).alias("sum_omset"),
        F.coalesce(F.sum(F.col("sum_pajak") * F.col("copies")), F.lit(0)).alias("sum_pajak"),
        F.max("lastupdate_today").alias("last_update"),
    )
    return out.select(
        "nopd",
        F.col("period").cast("int"),
        F.col("n_rows").cast("bigint"),
        F.col("n_distinct").cast("bigint"),
        F.col("sum_trx").cast("bigint"),
        F.col("sum_omset").cast(MONEY),
        F.col("sum_pajak").cast(MONEY),
        "last_update",
    )


def summary_totals_by_key_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return summary_totals_by_key(read_table(spark, data_dir, "outlet_summary"))


def turnover_month_over_month(summary: DataFrame) -> DataFrame:
    """Each outlet's monthly turnover beside the previous calendar month's, with change and growth.

    A lag over one outlet's months gives the previous row; it is the previous
    calendar month only when its month number is one less.
    """
    monthly = _distinct_rows(summary).groupBy("nopd", "period").agg(F.sum("sum_omset").alias("omset"))
    w = Window.partitionBy("nopd").orderBy("period")
    idx = period_index(F.col("period"))
    prev = F.when(F.lag(idx).over(w) == idx - 1, F.lag("omset").over(w))
    out = monthly.withColumn("prev_omset", prev).withColumn("omset_change", F.col("omset") - F.col("prev_omset"))
    growth = F.when(
        F.col("prev_omset") != 0, F.col("omset_change").cast("double") / F.col("prev_omset").cast("double")
    )
    return out.select(
        "nopd",
        F.col("period").cast("int"),
        F.col("omset").cast(MONEY),
        F.col("prev_omset").cast(MONEY),
        F.col("omset_change").cast("decimal(29,2)"),
        growth.alias("growth"),
    )


def turnover_month_over_month_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return turnover_month_over_month(read_table(spark, data_dir, "outlet_summary"))


def _payments_once(payments: DataFrame) -> DataFrame:
    """Each payment once: redelivered payments are identical rows, so distinct rows are one per id."""
    return payments.distinct()


def tax_payment_gap(summary: DataFrame, payments: DataFrame) -> DataFrame:
    """Tax due from the summary against tax paid, per outlet and tax month, each row and payment once."""
    due = _distinct_rows(summary).groupBy("nopd", "period").agg(F.sum("sum_pajak").alias("tax_due"))
    paid = (
        _payments_once(payments)
        .where(F.col("nopd").isNotNull() & F.col("period").isNotNull())
        .groupBy("nopd", "period")
        .agg(F.sum("setoran_pajak").alias("tax_paid"), F.count(F.lit(1)).alias("payments"))
    )
    joined = due.join(paid, ["nopd", "period"], "full")
    tax_due = F.coalesce(F.col("tax_due"), F.lit(0)).cast(MONEY)
    tax_paid = F.coalesce(F.col("tax_paid"), F.lit(0)).cast(MONEY)
    return joined.select(
        "nopd",
        F.col("period").cast("int"),
        tax_due.alias("tax_due"),
        tax_paid.alias("tax_paid"),
        (tax_due - tax_paid).cast("decimal(29,2)").alias("gap"),
        F.coalesce(F.col("payments"), F.lit(0)).cast("bigint").alias("payments"),
    )


def tax_payment_gap_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return tax_payment_gap(read_table(spark, data_dir, "outlet_summary"), read_table(spark, data_dir, "payments"))


def top_outlets_by_turnover(outlets: DataFrame, summary: DataFrame, as_of=DEFAULT_AS_OF, k: int = 10) -> DataFrame:
    """The `k` open outlets with the highest last-month turnover in each district office.

    The rank filter lets Spark keep only the top `k` per district inside each
    task before the exchange (a partial window group limit), so a district
    holding a large share of outlets sends `k` rows per task, not all of them.
    """
    report = TaxMonth.of(as_of).shift(-1)
    month_rows = _distinct_rows(summary.where(F.col("period") == report.period))
    turnover = month_rows.groupBy("nopd").agg(F.sum("sum_omset").alias("omset")).where(F.col("omset").isNotNull())
    ranked = _members(outlets).join(turnover, "nopd").withColumn(
        "rank_no",
        F.row_number().over(Window.partitionBy("kode_sudin").orderBy(F.col("omset").desc(), F.col("nopd").asc())),
    )
    return ranked.where(F.col("rank_no") <= k).select(
        "kode_sudin", F.col("rank_no").cast("int"), "nopd", F.col("omset").cast(MONEY)
    )


def top_outlets_by_turnover_job(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return top_outlets_by_turnover(read_table(spark, data_dir, "outlets"), read_table(spark, data_dir, "outlet_summary"), as_of)


def district_monthly_totals(outlets: DataFrame, summary: DataFrame, payments: DataFrame) -> DataFrame:
    """Reporting outlets, turnover, tax due and tax paid per district office and month.

    Summary and payments are totalled per (outlet, month) first, then joined to
    the (district, outlet) members, so each join sees one row per key.
    """
    members = _members(outlets)
    per_outlet = _distinct_rows(summary).groupBy("nopd", "period").agg(
        F.sum("sum_omset").alias("omset"), F.sum("sum_pajak").alias("pajak")
    )
    reported = members.join(per_outlet, "nopd").groupBy("kode_sudin", "period").agg(
        F.count(F.lit(1)).alias("reporting_outlets"), F.sum("omset").alias("omset"), F.sum("pajak").alias("pajak")
    )
    paid_per_outlet = (
        _payments_once(payments)
        .where(F.col("nopd").isNotNull() & F.col("period").isNotNull())
        .groupBy("nopd", "period")
        .agg(F.sum("setoran_pajak").alias("paid"))
    )
    paid = members.join(paid_per_outlet, "nopd").groupBy("kode_sudin", "period").agg(F.sum("paid").alias("paid"))
    cond = reported["kode_sudin"].eqNullSafe(paid["kode_sudin"]) & (reported["period"] == paid["period"])
    joined = reported.join(paid, cond, "left")
    return joined.select(
        reported["kode_sudin"],
        reported["period"].cast("int").alias("period"),
        F.col("reporting_outlets").cast("bigint"),
        F.coalesce(F.col("omset"), F.lit(0)).cast(MONEY).alias("omset"),
        F.coalesce(F.col("pajak"), F.lit(0)).cast(MONEY).alias("pajak"),
        F.coalesce(F.col("paid"), F.lit(0)).cast(MONEY).alias("paid"),
    )


def district_monthly_totals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return district_monthly_totals(
        read_table(spark, data_dir, "outlets"),
        read_table(spark, data_dir, "outlet_summary"),
        read_table(spark, data_dir, "payments"),
    )


# Rank accuracy of the quantile sketch: relative rank error is about 1/accuracy.
QUANTILE_ACCURACY = 10000


def approx_turnover_quantiles_by_district(outlets: DataFrame, summary: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median and 90th percentile of monthly outlet turnover per district and month.

    `percentile_approx` keeps a bounded, mergeable summary per group, so a
    large district needs no sort of all its values.
    """
    values = _distinct_rows(summary).where(F.col("sum_omset").isNotNull()).select("nopd", "period", "sum_omset")
    joined = values.join(_members(outlets), "nopd")
    out = joined.groupBy("kode_sudin", "period").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("sum_omset", [0.5, 0.9], accuracy).alias("q"),
    )
    return out.select(
        "kode_sudin",
        F.col("period").cast("int"),
        F.col("n").cast("bigint"),
        F.col("q")[0].cast("decimal(18,2)").alias("p50"),
        F.col("q")[1].cast("decimal(18,2)").alias("p90"),
    )


def approx_turnover_quantiles_by_district_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_turnover_quantiles_by_district(read_table(spark, data_dir, "outlets"), read_table(spark, data_dir, "outlet_summary"))


def read_summary_periods_job(
    spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, offsets: Iterable[int] = (0, 1, 2), allow_missing: bool = False
) -> DataFrame:
    """Summary rows of the chosen months relative to the run month, tagged with their offset."""
    return read_periods(read_table(spark, data_dir, "outlet_summary"), as_of, offsets, allow_missing)


# ---------------------------------------------------------------- ingest


def clean_summary(summary: DataFrame) -> DataFrame:
    """Each distinct row with an outlet id once, flagged when its (outlet, month) has conflicting rows.

    Distinct rows are counted per key with a partial aggregate and joined back,
    rather than with a window, so a key holding many rows is never gathered
    into one task.
    """
    rows = _distinct_rows(conform_types(summary, INPUT_SCHEMAS["outlet_summary"]))
    variants = rows.groupBy("nopd", "period").agg((F.count(F.lit(1)) > 1).alias("conflict"))
    return rows.join(variants, ["nopd", "period"]).select(*INPUT_SCHEMAS["outlet_summary"].fieldNames(), "conflict")


def ingest_outlet_summary(summary: DataFrame, target: str | None = None, quarantine: str | None = None) -> DataFrame:
    """Store summary extracts by tax month: exact repeats once, conflicts flagged, rows without an id set aside.

    Rows are stored with the declared summary schema; each load commits a new
    version holding the months it contains, so reloading one month's extract
    replaces that month only.
    """
    clean = clean_summary(summary)
    if target:
        write_runs(clean, target, "period")
    if quarantine:
        atomic_publish(summary.where(F.col("nopd").isNull()), quarantine)
    return clean


def read_ingested_summary(spark: SparkSession, target: str) -> DataFrame:
    """The ingested summary: each month from its newest load."""
    return read_partitioned(spark, target, "period", CLEAN_SUMMARY)


def ingest_outlet_summary_job(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Store the summary under `target`/summary and rows without an outlet id under `target`/quarantine; return the stored summary."""
    target = target or scratch_dir(spark, "outlet-summary")
    ingest_outlet_summary(read_table(spark, data_dir, "outlet_summary"), f"{target}/summary", f"{target}/quarantine")
    return read_ingested_summary(spark, f"{target}/summary")
