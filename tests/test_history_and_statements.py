"""Outlet histories and tax accounts, on rows whose results are worked out by hand."""

from datetime import datetime
from decimal import Decimal

from taxlens.plans.history import outlet_history
from taxlens.plans.statements import taxpayer_account_statement
from taxlens.schemas import INPUT_SCHEMAS


def at(month: int, day: int = 1) -> datetime:
    return datetime(2024, month, day)


def change(change_id: int, office: str | None, when: datetime, stage: int = 4) -> tuple:
    return change_id, "001", "900", "Cafe", None, office, "R", stage, when


def history(spark, rows):
    found = outlet_history(spark.createDataFrame(rows, INPUT_SCHEMAS["outlet_changes"])).orderBy("valid_from").collect()
    return [(r.kode_sudin, r.valid_from, r.valid_to) for r in found]


def test_stretches_join_versions_that_change_nothing(spark):
    rows = [
        change(9, "SD01", at(1)), change(2, "SD01", at(1, 20)), change(3, "SD01", at(4)),  # one stretch over months
        change(4, None, at(5)), change(5, None, at(5, 2)),  # NULLs are equal
        change(6, "SD02", at(6)), change(7, "SD01", at(6)),  # the later load counts, and SD01 returns
    ]
    expected = [("SD01", at(1), at(5)), (None, at(5), at(6)), ("SD01", at(6), None)]
    assert history(spark, rows) == expected
    assert history(spark, rows[::-1] + rows) == expected


def test_history_of_nothing_is_empty(spark):
    assert history(spark, []) == []


def test_balance_is_carried_over_months_and_outlets(spark):
    outlets = spark.createDataFrame(
        [("001", "900", "A", None, None, "R", 4), ("001", "900", "B", None, None, "R", 4), ("002", "900", None, None, None, "R", 4),
         ("003", None, "C", None, None, "R", 4)], INPUT_SCHEMAS["outlets"])
    row = ("001", 202401, 1, Decimal(100), Decimal(10), None)
    summary = spark.createDataFrame(
        [row, row, ("002", 202401, 1, None, Decimal(5), None), ("002", 202404, 1, None, None, None), ("003", 202401, 1, None, Decimal(7), None)],
        INPUT_SCHEMAS["outlet_summary"])
    payment = (1, "001", 202401, Decimal(20), at(3))
    payments = spark.createDataFrame([payment, payment, (2, None, 202401, Decimal(9), at(3))], INPUT_SCHEMAS["payments"])
    got = [tuple(r) for r in taxpayer_account_statement(outlets, summary, payments).orderBy("period").collect()]
    assert got == [("900", 202401, 0, 15, 0, 15), ("900", 202403, 15, 0, 20, -5), ("900", 202404, -5, 0, 0, -5)]
