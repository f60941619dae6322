"""Collection reconciliation: last month's turnover against manual adjustments and tax paid.

For a run in month M the report month is L = M-1 (December of the prior year
in January). Each open outlet group (id, name, district) gets one row per
ordered pair of distinct (transactions, turnover) values in its L summary, or
one row without any. The published report is defined as joining summary,
adjustments, summary again and payments to the outlet before aggregating, so
the facts multiply each other; that result is computed in closed form
(`fan_out=True`) from per-outlet aggregates, and `fan_out=False` counts every
adjustment and payment once, however often it was delivered. No fact table is ever joined row-to-row
to another.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from taxlens.functions.columns import audit_stamps, conform_types, zero_fill
from taxlens.functions.periods import DEFAULT_AS_OF, TaxMonth, month_range, month_start, period_index, period_of_index
from taxlens.operators.joins import join_facts, join_twice
from taxlens.operators.sets import order_by_measure
from taxlens.plans.outlets import open_outlets
from taxlens.schemas import COLLECTION, with_leading
from taxlens.sinks.partitions import completed_keys, read_runs, write_runs
from taxlens.sinks.snapshots import publish_report
from taxlens.sources.tables import read_periods, read_table

def _outlet_groups(outlets: DataFrame, extra: list[Column] | None = None) -> DataFrame:
    """Open outlet rows grouped on (id, name, district), with how many rows each group has."""
    rows = open_outlets(outlets).select("nopd", F.col("nama_objek_usaha").alias("nama_objek_pajak"), "kode_sudin")
    if extra:
        rows = rows.select("*", *extra)
    return rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("outlet_rows"))


def _summary_values(summary: DataFrame, keys: list[str]) -> DataFrame:
    """Distinct (transactions, turnover) values per key with how many summary rows hold each (NULLs equal)."""
    return summary.where(F.col("nopd").isNotNull()).groupBy(*keys, "sum_trx", "sum_omset").agg(
        F.count(F.lit(1)).alias("copies")
    )


def _each_once(rows: DataFrame, key: str, amount: str) -> DataFrame:
    """The rows without repeated deliveries, which are equal in `key` and everything else."""
    return rows.select(key, "nopd", "period", amount).distinct()


def _measures(df: DataFrame, fan_out: bool) -> DataFrame:
    n_adj = F.coalesce(F.col("n_adj"), F.lit(0))
    n_pay = F.coalesce(F.col("n_pay"), F.lit(0))
    if fan_out:
        weight = F.col("outlet_rows") * F.coalesce(F.col("copies1"), F.lit(1)) * F.coalesce(F.col("copies3"), F.lit(1))
        trx2 = weight * n_adj * F.greatest(n_pay, F.lit(1))
        omset2 = weight * F.col("adj_amount")
        setoran = weight * F.col("pay_amount")
    else:
        trx2, omset2, setoran = n_adj, F.col("adj_amount"), F.col("pay_amount")
    return df.withColumns(
        {
            "trx1": zero_fill(F.col("sum_trx1"), "bigint"),
            "omset1": zero_fill(F.col("sum_omset1"), "decimal(18,2)"),
            "trx2": trx2.cast("bigint"),
            "omset2": zero_fill(omset2, "decimal(38,2)"),
            "trx3": zero_fill(F.col("sum_trx3"), "bigint"),
            "omset3": zero_fill(F.col("sum_omset3"), "decimal(18,2)"),
            "setoran": zero_fill(setoran, "decimal(38,2)"),
        }
    )


def collection_reconciliation(
    outlets: DataFrame,
    summary: DataFrame,
    adjustments: DataFrame,
    payments: DataFrame,
    as_of=DEFAULT_AS_OF,
    fan_out: bool = True,
    allow_missing: bool = False,
) -> DataFrame:
    """The collection report for one run time, sorted by the raw slot-3 turnover.

    `fan_out=True` gives the report's multiplied totals: with A
    adjustment rows, R payment rows, d outlet rows in the group and m1, m3 summary
    rows behind the two values, `trx2 = d*m1*m3*A*max(R,1)`, `omset2` likewise
    with the adjustment sum, and `setoran = d*m1*m3*sum(payments)*max(A,1)`.
    `fan_out=False` gives true totals. Payments are not filtered by period.
    A report month without any summary row fails the run unless `allow_missing`.
    """
    report = TaxMonth.of(as_of).shift(-1)
    month_rows = read_periods(summary, as_of, offsets=(1,), allow_missing=allow_missing, slot_column=None)
    values = _summary_values(month_rows, ["nopd"])
    groups = _outlet_groups(outlets)
    paired = join_twice(groups, values, "nopd", ("1", "3"), ["sum_trx", "sum_omset", "copies"])
    adjusted = adjustments.where((F.col("period") == report.period) & F.col("nopd").isNotNull())
    paid = payments.where(F.col("nopd").isNotNull())
    if not fan_out:
        adjusted, paid = _each_once(adjusted, "adjust_id", "amount_adjust"), _each_once(paid, "payment_id", "setoran_pajak")
    joined = join_facts(
        paired,
        {
            "adj": (adjusted, {"amount": F.sum("amount_adjust")}),
            "pay": (paid, {"amount": F.sum("setoran_pajak")}),
        },
        "nopd",
        fan_out=fan_out,
    )
    out = _measures(joined, fan_out).withColumns(
        {"masapajak": F.lit(report.month), "tahunpajak": F.lit(report.year)}
    )
    out = audit_stamps(out, as_of)
    return conform_types(order_by_measure(out, "sum_omset3"), COLLECTION)


def collection_runs(
    outlets: DataFrame, summary: DataFrame, adjustments: DataFrame, payments: DataFrame, runs: list[TaxMonth]
) -> DataFrame:
    """True-total collection rows for several run months in one job, keyed by `run_period`.

    Summary values and adjustments of month p serve run p+1; outlet groups are
    repeated once per run (a bounded list of months); payments, which carry no
    period filter, are aggregated once per outlet and shared by every run.
    """
    run_periods = [r.period for r in runs]
    report_periods = [r.shift(-1).period for r in runs]
    next_run = period_of_index(period_index(F.col("period")) + 1)
    month_rows = summary.where(F.col("period").isin(report_periods)).withColumn("run_period", next_run)
    values = _summary_values(month_rows, ["nopd", "run_period"])
    groups = _outlet_groups(outlets, [F.explode(F.array(*[F.lit(p) for p in run_periods])).alias("run_period")])
    paired = groups
    for suffix in ("1", "3"):
        paired = paired.join(
            values.select(
                "nopd", "run_period", *[F.col(c).alias(f"{c}{suffix}") for c in ("sum_trx", "sum_omset", "copies")]
            ),
            ["nopd", "run_period"],
            "left",
        )
    adj = (
        _each_once(adjustments.where(F.col("period").isin(report_periods) & F.col("nopd").isNotNull()), "adjust_id", "amount_adjust")
        .withColumn("run_period", next_run)
        .groupBy("nopd", "run_period")
        .agg(F.count(F.lit(1)).alias("n_adj"), F.sum("amount_adjust").alias("adj_amount"))
    )
    pay = _each_once(payments.where(F.col("nopd").isNotNull()), "payment_id", "setoran_pajak").groupBy("nopd").agg(
        F.count(F.lit(1)).alias("n_pay"), F.sum("setoran_pajak").alias("pay_amount")
    )
    joined = paired.join(adj, ["nopd", "run_period"], "left").join(pay, "nopd", "left")
    label = period_of_index(period_index(F.col("run_period")) - 1)
    stamp = month_start(F.col("run_period"))
    out = _measures(joined, fan_out=False).withColumns(
        {
            "masapajak": (label % 100).cast("int"),
            "tahunpajak": F.floor(label / 100).cast("int"),
            "created_at": stamp,
            "updated_at": stamp,
        }
    )
    return conform_types(out, with_leading("run_period", "int", COLLECTION))


def collection_reconciliation_history(
    outlets: DataFrame, summary: DataFrame, adjustments: DataFrame, payments: DataFrame, first: int, last: int, target: str
) -> DataFrame:
    """True-total collection rows for every run month from `first` to `last`, one partition per month.

    Completed months are skipped on restart; the pending ones are computed in one job.
    """
    spark = outlets.sparkSession
    runs = month_range(first, last)
    done = completed_keys(spark, target, "run_period")
    pending = [r for r in runs if str(r.period) not in done]
    if pending:
        write_runs(collection_runs(outlets, summary, adjustments, payments, pending), target, "run_period")
    schema = with_leading("run_period", "int", COLLECTION)
    return read_runs(spark, target, "run_period", [str(r.period) for r in runs], schema)


def _inputs(spark: SparkSession, data_dir: str):
    return [read_table(spark, data_dir, n) for n in ("outlets", "outlet_summary", "adjustments", "payments")]


def collection_reconciliation_job(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, target: str | None = None) -> DataFrame:
    return publish_report(collection_reconciliation(*_inputs(spark, data_dir), as_of=as_of), target, ordered=True)


def collection_reconciliation_true_totals_job(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, target: str | None = None) -> DataFrame:
    return publish_report(collection_reconciliation(*_inputs(spark, data_dir), as_of=as_of, fan_out=False, allow_missing=True), target, ordered=True)


def collection_reconciliation_history_job(
    spark: SparkSession, data_dir: str, first: int = 202302, last: int = 202406, target: str | None = None
) -> DataFrame:
    from taxlens.session import scratch_dir

    target = target or scratch_dir(spark, "collection_history")
    return collection_reconciliation_history(*_inputs(spark, data_dir), first=first, last=last, target=target)
