"""Streaming jobs give the batch result, across restarts and redeliveries.

The ledger and summary rows are made up for the tests.
"""

from __future__ import annotations

import tempfile
from datetime import datetime
from decimal import Decimal

from taxlens.operators import sets
from taxlens.plans.autodebit import debit_period_totals
from taxlens.plans.locations import latest_activity
from taxlens.schemas import INPUT_SCHEMAS
from taxlens.streaming.activity import run_activity_freshness
from taxlens.streaming.offline_alerts import STATE_SCHEMA, follow_activity, run_offline_alerts
from tests.compare import assert_same_rows, rows_of


def _ledger_batches(spark):
    def row(i, nop, status, amount, mm, yyyy, booked):
        return (i, nop, status, None if amount is None else Decimal(amount), mm, yyyy, booked)

    first = [
        row(1, "100000000001", 3, "10.00", "01", "2024", datetime(2024, 1, 20)),
        row(2, "100000000001", 1, "5.00", "01", "2024", datetime(2024, 1, 21)),
        row(3, "100000000002", 3, None, "1", "2024", datetime(2024, 1, 22)),
        row(4, None, 3, "7.00", "01", "2024", datetime(2024, 1, 22)),
    ]
    second = [
        row(1, "100000000001", 3, "10.00", "01", "2024", datetime(2024, 1, 20)),
        row(5, "100000000001", 3, "2.50", "01", "2024", datetime(2024, 3, 2)),
        row(6, "100000000002", None, "1.00", "02", "2024", datetime(2024, 2, 3)),
        row(7, "100000000002", 9, "-1.00", "13", "2024", datetime(2024, 2, 3)),
    ]
    third = [row(2, "100000000001", 1, "5.00", "01", "2024", datetime(2024, 1, 21))]
    schema = INPUT_SCHEMAS["debits"]
    return [spark.createDataFrame(b, schema) for b in (first, second, third)]


def test_activity_stream_matches_latest_activity(spark):
    work = tempfile.mkdtemp(prefix="activity-stream-test-")
    schema = INPUT_SCHEMAS["outlet_summary"]
    late = (datetime(2024, 6, 20, 9), datetime(2024, 6, 18, 23, 59, 59), None)
    rows = [
        ("100000000001", 202406, 1, Decimal("1.00"), Decimal("0.10"), late[0]),
        ("100000000001", 202406, 1, Decimal("1.00"), Decimal("0.10"), late[1]),
        ("100000000002", 202406, 1, Decimal("1.00"), Decimal("0.10"), late[1]),
        ("100000000003", 202406, 1, Decimal("1.00"), Decimal("0.10"), late[2]),
        (None, 202406, 1, Decimal("1.00"), Decimal("0.10"), late[0]),
        ("100000000004", 202405, 1, Decimal("1.00"), Decimal("0.10"), late[0]),
    ]
    # The newer row arrives after the older one for outlet ...001.
    spark.createDataFrame(rows[1:], schema).coalesce(1).write.parquet(f"{work}/landing/b0")
    spark.createDataFrame(rows[:1], schema).coalesce(1).write.parquet(f"{work}/landing/b1")
    as_of = "2024-06-21 00:00:00"
    got = run_activity_freshness(spark, f"{work}/landing/*", f"{work}/latest", f"{work}/ckpt", as_of)
    want = latest_activity(spark.createDataFrame(rows, schema), as_of)
    assert_same_rows(rows_of(got), rows_of(want))
    assert {r.nopd: r.fresh for r in got.collect()} == {"100000000001": 1, "100000000002": 0, "100000000003": 0}


OUTLETS = [("1", None, "Kafe A", None, "SD01", "R", 4), ("2", None, "Kafe B", None, "SD01", "R", 5), ("3", None, "Kafe C", None, "SD01", "R", 6),
           ("4", None, "Kafe D", None, "SD01", "R", 3)]


def _alerts(spark, batches, stops=(None,)):
    """(outlet, event, day of June) of all alerts after landing `batches` of (outlet, day of activity, day of arrival)."""
    work = tempfile.mkdtemp(prefix="alerts-test-")
    outlets = spark.createDataFrame(OUTLETS, INPUT_SCHEMAS["outlets"])
    day = lambda d: None if d is None else datetime(2024, 6, d)
    landed = 0
    for stop in stops:
        for rows in batches[landed:stop]:
            updates = [(landed * 100 + k, nopd, day(at), 1, Decimal(1), 0, day(received)) for k, (nopd, at, received) in enumerate(rows)]
            spark.createDataFrame(updates, INPUT_SCHEMAS["device_updates"]).coalesce(1).write.parquet(f"{work}/landing/b{landed}")
            landed += 1
        got = run_offline_alerts(spark, f"{work}/landing/*", outlets, f"{work}/alerts", f"{work}/ckpt", files_per_batch=1)
    return sorted((r.nopd, r.event_time.day, r.event) for r in got.collect())


def test_offline_alerts_raise_on_gaps_and_silence(spark):
    batches = [
        [("1", 1, 1), ("2", 3, 3), ("4", 1, 1)],  # outlet 4 is not monitored
        [("1", 2, 2), (None, 9, 9), ("1", None, 9)],  # only the clock moves on
        [("1", 9, 10), ("3", 10, 10), ("3", 10, 10)],
        [("3", 11, 11), ("1", 10, 11)],
    ]
    expected = [("1", 4, "OFFLINE"), ("1", 9, "ONLINE"), ("2", 5, "OFFLINE")]
    assert _alerts(spark, batches) == expected
    assert _alerts(spark, batches, stops=(1, 3, 3, None)) == expected  # restarts, one of them without news


def test_late_activity_clears_its_alert(spark):
    batches = [[("1", 1, 1), ("1", 2, 2)], [("2", 9, 9)], [("1", 4, 9), ("1", 6, 9), ("1", 8, 9)]]
    assert _alerts(spark, batches) == [("1", 4, "OFFLINE"), ("1", 4, "ONLINE")]
    # Late news of an outlet that is silent again: cleared, and raised anew for the later silence.
    assert _alerts(spark, [*batches[:2], [("1", 5, 9)]]) == [("1", 4, "OFFLINE"), ("1", 5, "ONLINE"), ("1", 7, "OFFLINE")]


def test_a_gap_within_one_delivery_is_an_alert_of_the_past(spark):
    assert _alerts(spark, [[("1", 1, 1), ("1", 8, 8), ("1", 9, 9)]]) == [("1", 3, "OFFLINE"), ("1", 8, "ONLINE")]


def test_alert_tasks_follow_the_number_of_updates(spark, monkeypatch):
    monkeypatch.setattr(sets, "ROWS_PER_TASK", 10)
    at = "TIMESTAMP_NTZ '2024-01-05 00:00:00'"
    updates = spark.range(95).selectExpr("CAST(id AS STRING) AS nopd", f"{at} AS active_at", f"{at} AS received_at")
    after, events = follow_activity(spark.createDataFrame([], STATE_SCHEMA), updates)
    assert after.rdd.getNumPartitions() == 10
    assert (after.count(), events.count()) == (95, 0)
