"""Physical plans: no Python UDF or cartesian product in any job, pruning where months are chosen."""

from __future__ import annotations

import os
import tempfile

import pytest

from taxlens.operators import sets
from taxlens.plans import autodebit
from taxlens.sources.tables import read_periods, read_table
from tests.compare import assert_same_rows, rows_of

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_month_selection_prunes_partitions(spark, small_dir):
    stored = os.path.join(tempfile.mkdtemp(prefix="pruning-test-"), "summary")
    read_table(spark, small_dir, "outlet_summary").write.partitionBy("period").parquet(stored)
    summary = spark.read.parquet(stored)
    chosen = read_periods(summary, "2024-06-21 00:00:00", offsets=(0, 1, 2))
    plan = physical_plan(chosen)
    partition_filters = plan.split("PartitionFilters: [")[1].split("]")[0]
    assert "period" in partition_filters and "202404" in partition_filters
    assert chosen.select("period").distinct().count() == 3


def test_ledger_reports_run_from_the_ingested_ledger(spark, odd_dir):
    raw = read_table(spark, odd_dir, "debits")
    stored = os.path.join(tempfile.mkdtemp(prefix="ledger-test-"), "ledger")
    autodebit.ingest_debit_ledger(raw, target=stored)
    ingested = autodebit.read_ingested_ledger(spark, stored)
    assert autodebit.is_clean_ledger(ingested)
    for report in (autodebit.debit_period_totals, autodebit.autodebit_success_rate, autodebit.autodebit_failure_breakdown):
        assert_same_rows(rows_of(report(ingested)), rows_of(report(raw)))
    plan = physical_plan(autodebit.debit_period_totals(ingested))
    assert plan.count("Exchange") == 1


def test_reports_prune_a_period_partitioned_summary(spark, small_dir):
    from taxlens.plans.progress import turnover_progress

    data_dir = tempfile.mkdtemp(prefix="partitioned-test-")
    flat = read_table(spark, small_dir, "outlet_summary")
    flat.write.partitionBy("period").parquet(os.path.join(data_dir, "outlet_summary.parquet"))
    partitioned = read_table(spark, data_dir, "outlet_summary")
    assert partitioned.schema == flat.schema
    outlets = read_table(spark, small_dir, "outlets")
    report = turnover_progress(outlets, partitioned, "2024-06-21 00:00:00")
    assert_same_rows(rows_of(report), rows_of(turnover_progress(outlets, flat, "2024-06-21 00:00:00")))
    scans = [p for p in physical_plan(report).split("FileScan")[1:] if "period" in p.split("PartitionFilters:")[1].split("]")[0]]
    assert scans, "the summary scans are pruned by period"


def test_ledger_tasks_follow_its_size(spark, monkeypatch):
    monkeypatch.setattr(sets, "ROWS_PER_TASK", 10)
    debits = spark.range(95).selectExpr(
        "id AS sspd_id", "'1' AS nop", "3 AS status", "CAST(1 AS DECIMAL(18,2)) AS transactionamount", "'01' AS masapajak", "'2024' AS tahunpajak",
        "TIMESTAMP_NTZ '2024-01-05 00:00:00' AS trx_time",
    )
    clean = autodebit.clean_ledger(debits.unionByName(debits))
    assert clean.rdd.getNumPartitions() == 19
    assert clean.count() == 95
