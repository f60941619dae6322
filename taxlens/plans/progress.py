"""Turnover progress: transactions, turnover and tax over two closed months and the open one.

For a run in month M, slots 1, 2 and 3 are M-2, M-1 and M. Every open outlet
row is combined with its summary row of each slot, or none; repeated rows
multiply and nothing is aggregated, as joining three monthly shards would.
Rows are labelled with M-1 although slot 3 is M.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxlens.functions.columns import audit_stamps, conform_types, zero_fill
from taxlens.functions.periods import DEFAULT_AS_OF, TaxMonth, month_range, month_start, period_index, period_of_index
from taxlens.operators.joins import align_periods
from taxlens.operators.sets import order_by_measure
from taxlens.plans.outlets import open_outlets
from taxlens.schemas import PROGRESS, with_leading
from taxlens.sinks.partitions import completed_keys, read_runs, write_runs
from taxlens.sinks.snapshots import publish_report
from taxlens.sources.tables import check_periods_present, read_periods, read_table

MEASURES = ("sum_trx", "sum_omset", "sum_pajak")
_OUT = {"sum_trx": "trx", "sum_omset": "omset", "sum_pajak": "pajak"}
_TYPES = {"sum_trx": "bigint", "sum_omset": "decimal(18,2)", "sum_pajak": "decimal(18,2)"}


def _measure_columns(raw_sort: str) -> dict:
    cols = {}
    for slot in (1, 2, 3):
        for m in MEASURES:
            cols[f"{_OUT[m]}{slot}"] = zero_fill(F.col(f"{m}{slot}"), _TYPES[m])
    cols["__sort"] = F.col(raw_sort)
    return cols


def turnover_progress(outlets: DataFrame, summary: DataFrame, as_of=DEFAULT_AS_OF, allow_missing: bool = False) -> DataFrame:
    """The progress report for one run time, sorted by slot 3's raw transactions.

    Only the three needed months are read (a literal IN-list on `period`), and
    a closed month without any summary row fails the run.
    """
    month = TaxMonth.of(as_of)
    slots = [month.shift(-2).period, month.shift(-1).period, month.period]
    needed = read_periods(summary, as_of, offsets=(2, 1, 0), allow_missing=allow_missing, slot_column=None)
    base = open_outlets(outlets).select("nopd", F.col("nama_objek_usaha").alias("nama_objek_pajak"), "kode_sudin")
    joined = align_periods(base, needed, "nopd", slots, MEASURES)
    label = month.shift(-1)
    out = joined.withColumns(_measure_columns("sum_trx3")).withColumns(
        {"masapajak": F.lit(label.month), "tahunpajak": F.lit(label.year)}
    )
    out = audit_stamps(out, as_of)
    return conform_types(order_by_measure(out, "__sort"), PROGRESS)


def progress_runs(outlets: DataFrame, summary: DataFrame, runs: Sequence[TaxMonth]) -> DataFrame:
    """Progress rows of several run months in one job, keyed by `run_period`.

    Each summary row is routed to the (run, slot) pairs it serves: a row of
    period p is slot 3 of run p, slot 2 of run p+1 and slot 1 of run p+2. Open
    outlet rows are repeated once per run (a bounded list of months), and one
    left join per slot on (nopd, run_period) reproduces the per-run joins. The
    summary is scanned once for the whole range. Rows carry the run's
    first instant as their stamps.
    """
    run_periods = [r.period for r in runs]
    needed = sorted({r.shift(-k).period for r in runs for k in (0, 1, 2)})
    facts = summary.where(F.col("period").isin(needed))
    base = open_outlets(outlets).select(
        "nopd", F.col("nama_objek_usaha").alias("nama_objek_pajak"), "kode_sudin"
    ).withColumn("run_period", F.explode(F.array(*[F.lit(p) for p in run_periods])))
    out = base
    for slot, lag in ((1, 2), (2, 1), (3, 0)):
        part = facts.select(
            "nopd",
            period_of_index(period_index(F.col("period")) + lag).alias("run_period"),
            *[F.col(m).alias(f"{m}{slot}") for m in MEASURES],
        ).where(F.col("run_period").isin(run_periods))
        out = out.join(part, ["nopd", "run_period"], "left")
    label_index = period_index(F.col("run_period")) - 1
    label = period_of_index(label_index)
    stamp = month_start(F.col("run_period"))
    out = out.withColumns(_measure_columns("sum_trx3")).withColumns(
        {
            "masapajak": (label % 100).cast("int"),
            "tahunpajak": F.floor(label / 100).cast("int"),
            "created_at": stamp,
            "updated_at": stamp,
        }
    )
    return conform_types(out, with_leading("run_period", "int", PROGRESS))


def turnover_progress_backfill(
    outlets: DataFrame, summary: DataFrame, first: int, last: int, target: str
) -> DataFrame:
    """Rebuild the progress snapshot of every run month from `first` to `last` (yyyyMM).

    Each run month is its own partition of `target`. Months already written are
    skipped, so a restart after a stop finishes the range without losing or
    repeating a month; the pending months are computed in one job. A closed
    month that a pending run needs and that has no summary row fails the run.
    Returns the stored rows of the whole range.
    """
    spark = outlets.sparkSession
    runs = month_range(first, last)
    done = completed_keys(spark, target, "run_period")
    pending = [r for r in runs if str(r.period) not in done]
    if pending:
        closed = sorted({r.shift(-k).period for r in pending for k in (1, 2)})
        check_periods_present(summary, closed)
        write_runs(progress_runs(outlets, summary, pending), target, "run_period")
    schema = with_leading("run_period", "int", PROGRESS)
    return read_runs(spark, target, "run_period", [str(r.period) for r in runs], schema)


def turnover_progress_job(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, target: str | None = None) -> DataFrame:
    return publish_report(turnover_progress(read_table(spark, data_dir, "outlets"), read_table(spark, data_dir, "outlet_summary"), as_of), target, ordered=True)


def turnover_progress_backfill_job(
    spark: SparkSession, data_dir: str, first: int = 202303, last: int = 202406, target: str | None = None
) -> DataFrame:
    from taxlens.session import scratch_dir

    target = target or scratch_dir(spark, "turnover_progress_backfill")
    return turnover_progress_backfill(
        read_table(spark, data_dir, "outlets"), read_table(spark, data_dir, "outlet_summary"), first, last, target
    )
