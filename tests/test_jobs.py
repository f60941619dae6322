"""Job-level guarantees: nightly publishing, history reruns and month-scoped reloads."""

from __future__ import annotations

import os
import tempfile
from datetime import datetime

from pyspark.sql import functions as F

from taxlens.plans.autodebit import clean_ledger, ingest_debit_ledger_job, ledger_quarantine
from taxlens.plans.nightly import SNAPSHOTS, nightly_snapshot_run
from taxlens.plans.offline import HISTORY, offline_for, offline_history_append
from taxlens.plans.quality import quarantine_outlets_job, quarantined_outlet_rows
from taxlens.plans.summary import clean_summary, ingest_outlet_summary, ingest_outlet_summary_job, read_ingested_summary
from taxlens.sinks.partitions import read_runs
from taxlens.sinks.snapshots import committed_versions, read_snapshot
from taxlens.sources.tables import read_table
from tests.compare import assert_same_rows, rows_of


def test_nightly_run_publishes_every_snapshot_as_a_new_version(spark, small_dir):
    warehouse = os.path.join(tempfile.mkdtemp(prefix="warehouse-test-"), "lake")
    first = {r.job: r for r in nightly_snapshot_run(spark, small_dir, warehouse).collect()}
    assert set(first) == set(SNAPSHOTS)
    assert all(r.version == 1 for r in first.values())
    second = {r.job: r for r in nightly_snapshot_run(spark, small_dir, warehouse, refresh_locations=True).collect()}
    assert second["autodebit"].version == 2 and second["locations"].version == 3
    for job, table in SNAPSHOTS.items():
        stored = read_snapshot(spark, os.path.join(warehouse, table))
        assert stored.count() == second[job].row_count
    assert committed_versions(spark, os.path.join(warehouse, SNAPSHOTS["locations"])) == [1, 2, 3]


def test_history_rerun_replaces_only_its_own_run(spark, small_dir):
    target = os.path.join(tempfile.mkdtemp(prefix="history-test-"), "offline")
    days = [datetime(2024, 6, 18), datetime(2024, 6, 19), datetime(2024, 6, 20)]
    offline_history_append(spark, small_dir, days[:2], target)
    got = offline_history_append(spark, small_dir, days[1:], target)
    everything = read_runs(spark, target, "run_time", None, HISTORY)
    assert {r.run_at for r in everything.select("run_at").distinct().collect()} == set(days)
    for day in days:
        stored = rows_of(everything.where(F.col("run_at") == day).drop("run_at"))
        assert_same_rows(stored, rows_of(offline_for(spark, small_dir, day)))
    assert got.select("run_at").distinct().count() == 2


def test_summary_reload_replaces_one_month_only(spark, small_dir):
    summary = read_table(spark, small_dir, "outlet_summary")
    target = os.path.join(tempfile.mkdtemp(prefix="summary-test-"), "summary")
    ingest_outlet_summary(summary, target=target)
    before = read_ingested_summary(spark, target)
    kept = rows_of(before.where(F.col("period") != 202405))
    original = before.where(F.col("period") == 202405).agg(F.sum("sum_omset")).first()[0]
    # A corrected extract of one month: the same rows with turnover doubled.
    corrected = summary.where(F.col("period") == 202405).withColumn("sum_omset", F.col("sum_omset") * 2)
    ingest_outlet_summary(corrected.select(*summary.columns), target=target)
    after = read_ingested_summary(spark, target)
    assert_same_rows(rows_of(after.where(F.col("period") != 202405)), kept)
    doubled = after.where(F.col("period") == 202405).agg(F.sum("sum_omset")).first()[0]
    assert doubled == 2 * original


def test_ledger_quarantine_reasons(spark):
    from decimal import Decimal

    from taxlens.plans.autodebit import clean_ledger, ledger_quarantine
    from taxlens.schemas import INPUT_SCHEMAS

    booked = datetime(2024, 1, 5)
    rows = [
        (1, None, 3, Decimal("1.00"), "01", "2024", booked),
        (2, None, 3, Decimal("1.00"), "1x", "2024", booked),
        (3, "1", 3, Decimal("1.00"), "13", "2024", booked),
        (4, "1", 3, Decimal("1.00"), None, "2024", booked),
        (5, "1", 3, Decimal("1.00"), "1", "2024", booked),
        (5, "1", 3, Decimal("1.00"), "1", "2024", booked),
    ]
    debits = spark.createDataFrame(rows, INPUT_SCHEMAS["debits"])
    reasons = sorted((r.sspd_id, r.reason) for r in ledger_quarantine(debits).collect())
    assert reasons == [(1, "nop_missing"), (2, "nop_missing"), (3, "period_invalid"), (4, "period_invalid")]
    clean = clean_ledger(debits).collect()
    assert [(r.sspd_id, r.period, r.is_late) for r in clean] == [(5, 202401, False)]


def test_quarantined_outlet_rows_keep_every_copy(spark, odd_dir):
    from taxlens.plans.quality import quarantine_outlets, quarantined_outlet_rows

    outlets = read_table(spark, odd_dir, "outlets")
    failing = quarantined_outlet_rows(outlets)
    per_rule = {(r.nopd, r.rule): r.copies for r in quarantine_outlets(outlets).collect()}
    exploded = failing.select("nopd", F.explode("rules").alias("rule")).groupBy("nopd", "rule").count().collect()
    assert {(r.nopd, r.rule): r["count"] for r in exploded} == per_rule
    clean = outlets.exceptAll(failing.drop("rules"))
    assert clean.count() == outlets.count() - failing.count()


def test_nightly_run_also_replaces_database_tables(spark, small_dir):
    import uuid

    derby = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}
    url = f"jdbc:derby:memory:n{uuid.uuid4().hex[:10]};create=true"
    warehouse = os.path.join(tempfile.mkdtemp(prefix="warehouse-db-test-"), "lake")
    first = nightly_snapshot_run(spark, small_dir, warehouse)
    tables = {"offline": "OFFLINE_REPORT", "progress": "TURNOVER_PROGRESS"}
    for job, table in tables.items():
        read_snapshot(spark, os.path.join(warehouse, SNAPSHOTS[job])).limit(0).write.jdbc(url, table, properties=derby)
    manifest = {r.job: r.row_count for r in first.collect()}
    nightly_snapshot_run(spark, small_dir, warehouse, database={"url": url, "properties": derby, "tables": tables})
    for job, table in tables.items():
        assert spark.read.jdbc(url, table, properties=derby).count() == manifest[job]


def test_nightly_command_line(spark, small_dir, capsys):
    from taxlens.plans.nightly import main

    warehouse = os.path.join(tempfile.mkdtemp(prefix="warehouse-cli-test-"), "lake")
    main(["--data-dir", small_dir, "--warehouse", warehouse, "--as-of", "2024-06-20 00:00:00"])
    printed = capsys.readouterr().out
    assert "turnover_progress" in printed and "2024-06-20 00:00:00" in printed
    assert committed_versions(spark, os.path.join(warehouse, SNAPSHOTS["offline"])) == [1]


def test_ledger_ingest_stores_the_ledger_and_what_it_sets_aside(spark, odd_dir):
    target = tempfile.mkdtemp(prefix="ledger-ingest-test-")
    debits = read_table(spark, odd_dir, "debits")
    got = ingest_debit_ledger_job(spark, odd_dir, target)
    assert_same_rows(rows_of(got), rows_of(clean_ledger(debits)))
    assert_same_rows(rows_of(read_snapshot(spark, f"{target}/quarantine")), rows_of(ledger_quarantine(debits)))


def test_summary_ingest_stores_the_summary_and_rows_without_an_outlet(spark, odd_dir):
    target = tempfile.mkdtemp(prefix="summary-ingest-test-")
    summary = read_table(spark, odd_dir, "outlet_summary")
    got = ingest_outlet_summary_job(spark, odd_dir, target)
    assert_same_rows(rows_of(got), rows_of(clean_summary(summary)))
    assert_same_rows(rows_of(read_snapshot(spark, f"{target}/quarantine")), rows_of(summary.where("nopd IS NULL")))


def test_outlet_quarantine_holds_the_failing_rows(spark, odd_dir):
    target = tempfile.mkdtemp(prefix="outlet-quarantine-test-")
    quarantine_outlets_job(spark, odd_dir, target)
    stored, failing = read_snapshot(spark, target), quarantined_outlet_rows(read_table(spark, odd_dir, "outlets"))
    rules = F.concat_ws(",", "rules")
    assert_same_rows(rows_of(stored.withColumn("rules", rules)), rows_of(failing.withColumn("rules", rules)))
