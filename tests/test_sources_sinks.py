"""Sources, sinks and restartable jobs: round trips, failed loads and resumes.

Outlet ids, names and amounts below are made up for the tests.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections import Counter
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from taxlens.operators.graph import connected_components
from taxlens.plans.autodebit import debit_period_totals, ingest_debit_ledger, read_ingested_ledger
from taxlens.plans.locations import new_outlet_locations_job, outlet_locations_job
from taxlens.plans.payments import upsert_payments
from taxlens.plans.progress import turnover_progress, turnover_progress_backfill
from taxlens.schemas import INPUT_SCHEMAS, LOCATIONS
from taxlens.sinks.partitions import completed_keys
from taxlens.sinks.snapshots import PublishError, atomic_publish, insert_select, keyed_update, merge_by_key, read_snapshot
from taxlens.sources.tables import MissingPeriodError, read_periods, read_table
from tests.compare import assert_same_rows, rows_of

DERBY = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}


def scratch() -> str:
    return tempfile.mkdtemp(prefix="taxlens-test-")


def outlet_rows():
    return [
        ("000000000001", "000000000009", "Kafe Nol", " Jl. Spasi ", "SD01", "R", 4),
        ("000000000001", "000000000009", "Kafe Nol", " Jl. Spasi ", "SD01", "R", 4),
        ("000000000002", None, "KAFE ÑAMA", None, None, "x", None),
        ("000000000003", "000000000010", None, "Jl. Tiga", "SD02", "P", 0),
        ("000000000004", "000000000010", "Parkir Empat", "Jl. Empat", "SD03", "P", 6),
    ]


def test_atomic_publish_keeps_previous_version_on_not_null_failure(spark):
    target = os.path.join(scratch(), "locations")
    ok = spark.createDataFrame([("1", datetime(2024, 1, 1))], "nopd string, last_status timestamp_ntz")
    atomic_publish(ok, target, not_null=["last_status"])
    broken = spark.createDataFrame([("2", None)], "nopd string, last_status timestamp_ntz")
    with pytest.raises(PublishError):
        atomic_publish(broken, target, not_null=["last_status"])
    assert [r.nopd for r in read_snapshot(spark, target).collect()] == ["1"]
    atomic_publish(ok.withColumn("nopd", F.lit("3")), target, not_null=["last_status"])
    assert [r.nopd for r in read_snapshot(spark, target).collect()] == ["3"]


def test_insert_select_keeps_the_column_definition(spark):
    target = os.path.join(scratch(), "t")
    atomic_publish(spark.createDataFrame([("1", 1)], "nopd string, status int"), target)
    insert_select(spark.createDataFrame([(2, "x", 7)], "status bigint, extra string, nopd int"), target)
    got = read_snapshot(spark, target)
    assert got.schema.simpleString() == "struct<nopd:string,status:int>"
    assert [tuple(r) for r in got.collect()] == [("7", 2)]


def test_keyed_update_replaces_matches_only(spark):
    target = spark.createDataFrame([("1", 0, "a"), ("1", 0, "b"), ("2", 1, "c"), (None, 1, "d")], "nopd string, status int, other string")
    changes = spark.createDataFrame([("1", 1), ("3", 1)], "nopd string, status int")
    got = sorted((tuple(r) for r in keyed_update(target, changes, "nopd", ["status"]).collect()), key=str)
    assert got == sorted([("1", 1, "a"), ("1", 1, "b"), ("2", 1, "c"), (None, 1, "d")], key=str)


def test_read_periods_prunes_and_fails_on_absent_closed_month(spark, small_dir):
    summary = read_table(spark, small_dir, "outlet_summary")
    got = read_periods(summary, "2024-06-21 00:00:00", offsets=(0, 1))
    assert {r.period for r in got.select("period").distinct().collect()} == {202406, 202405}
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "In(period" in plan
    with pytest.raises(MissingPeriodError):
        read_periods(summary, "2023-02-10 00:00:00", offsets=(0, 1, 2))
    assert read_periods(summary, "2023-02-10 00:00:00", offsets=(0, 1, 2), allow_missing=True).count() > 0


def test_backfill_resumes_without_losing_or_repeating_months(spark, small_dir):
    outlets = read_table(spark, small_dir, "outlets")
    summary = read_table(spark, small_dir, "outlet_summary")
    target = os.path.join(scratch(), "progress")
    turnover_progress_backfill(outlets, summary, 202401, 202402, target)
    assert completed_keys(spark, target, "run_period") == {"202401", "202402"}
    full = turnover_progress_backfill(outlets, summary, 202401, 202404, target)
    assert completed_keys(spark, target, "run_period") == {"202401", "202402", "202403", "202404"}
    for month in (202401, 202404):
        one = rows_of(turnover_progress(outlets, summary, f"{month // 100}-{month % 100:02d}-01 00:00:00"))
        stored = rows_of(full.where(F.col("run_period") == month).drop("run_period"))
        assert_same_rows(stored, one)


def test_payment_merge_is_idempotent(spark):
    target = os.path.join(scratch(), "payments")
    schema = INPUT_SCHEMAS["payments"]
    first = spark.createDataFrame(
        [(1, "1", 202401, Decimal("5.00"), datetime(2024, 1, 2)), (1, "1", 202401, Decimal("5.00"), datetime(2024, 1, 2)),
         (2, None, None, None, datetime(2024, 1, 3))], schema)
    second = spark.createDataFrame([(2, "2", 202401, Decimal("6.00"), datetime(2024, 1, 3)), (3, "3", 202402, Decimal("7.00"), datetime(2024, 2, 1))], schema)
    once = rows_of(upsert_payments(spark, [first, second], target))
    twice = rows_of(upsert_payments(spark, [second], target))
    assert_same_rows(once, twice)
    assert sorted(r[0] for r in once) == ["1", "2", "3"]
    assert [r[1] for r in once if r[0] == "2"] == ["2"]


def test_connected_components_on_a_long_chain(spark):
    n = 40
    nodes = spark.createDataFrame([(f"n{i:03d}",) for i in range(n)] + [("z999",)], "node string")
    edges = spark.createDataFrame([(f"n{i + 1:03d}", f"n{i:03d}") for i in range(n - 1) if i % 2 == 0], "u string, v string")
    more = spark.createDataFrame([(f"n{i:03d}", f"n{i + 1:03d}") for i in range(n - 1) if i % 2 == 1], "u string, v string")
    labels = {r.node: r.label for r in connected_components(nodes, [edges, more]).collect()}
    assert all(labels[f"n{i:03d}"] == "n000" for i in range(n))
    assert labels["z999"] == "z999"


def test_component_labels_keep_a_true_size_estimate(spark, capsys):
    """Each round joins the labels of the last one, which must not multiply their estimated size."""
    edges = spark.createDataFrame([(i, i + 1) for i in range(60)], "u long, v long")
    labels = connected_components(spark.range(61).toDF("node"), [edges])
    labels.explain("cost")
    plan = capsys.readouterr().out
    assert "sizeInBytes=" in plan and "EiB" not in plan and "E+" not in plan
    assert {r.label for r in labels.collect()} == {0}


def test_merge_by_key_replaces_and_adds(spark):
    target = os.path.join(scratch(), "merged")
    schema = "k long, v string"
    merge_by_key(spark.createDataFrame([(i, "a") for i in range(50)], schema), target, ["k"])
    batch = spark.createDataFrame([(5, "b"), (1000, "c")], schema)
    for _ in range(2):
        merge_by_key(batch, target, ["k"])
        rows = [tuple(r) for r in read_snapshot(spark, target).collect()]
        assert sorted(rows) == sorted([*((i, "a") for i in range(50) if i != 5), (5, "b"), (1000, "c")])


def test_a_second_ledger_delivery_keeps_the_first(spark):
    target = os.path.join(scratch(), "ledger")
    row = lambda i, month: (i, "1", 3, Decimal(1), month, "2024", datetime(2024, 3, 5))
    first = spark.createDataFrame([*(row(i, "03") for i in range(10)), row(20, "02")], INPUT_SCHEMAS["debits"])
    second = spark.createDataFrame([row(11, "3"), row(4, "03"), row(30, "04")], INPUT_SCHEMAS["debits"])
    for delivery in (first, second, second, first):
        ingest_debit_ledger(delivery, target)
    stored = sorted((r.period, r.sspd_id) for r in read_ingested_ledger(spark, target).collect())
    assert stored == [(202402, 20), *((202403, i) for i in range(10)), (202403, 11), (202404, 30)]


def test_new_locations_leave_the_published_ones_alone(spark, odd_dir):
    before = read_table(spark, odd_dir, "published_locations").select(*LOCATIONS.fieldNames())
    after = rows_of(new_outlet_locations_job(spark, odd_dir))
    added = Counter(after) - Counter(rows_of(before))
    assert len(after) == before.count() + sum(added.values())
    known = {r[0] for r in rows_of(before)}
    expected = [r for r in rows_of(outlet_locations_job(spark, odd_dir)) if r[0] not in known]
    assert added == Counter(expected) and added


def test_monthly_shards_read_like_a_partitioned_table(spark, small_dir):
    from taxlens.sources.tables import read_shards

    summary = read_table(spark, small_dir, "outlet_summary")
    root = scratch()
    shards = {}
    for period in (202404, 202405, 202406):
        path = os.path.join(root, f"summary_{period}")
        summary.where(F.col("period") == period).drop("period").write.parquet(path)
        shards[period] = path
    got = read_shards(spark, "outlet_summary", shards, "2024-06-21 00:00:00")
    want = read_periods(summary, "2024-06-21 00:00:00", offsets=(0, 1, 2))
    assert_same_rows(rows_of(got), rows_of(want))
    assert got.columns == want.columns
    del shards[202405]
    with pytest.raises(MissingPeriodError):
        read_shards(spark, "outlet_summary", shards, "2024-06-21 00:00:00")
    assert read_shards(spark, "outlet_summary", shards, "2024-06-21 00:00:00", allow_missing=True).count() > 0
