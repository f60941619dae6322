"""Worked cases on small tables built by the tests, including NULLs, boundaries and repeated keys.

All outlet ids, names and amounts below are made up for the tests.
"""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

import pytest

from taxlens.plans.autodebit import autodebit_streaks
from taxlens.plans.collection import collection_reconciliation
from taxlens.plans.locations import outlet_locations, refresh_status
from taxlens.plans.offline import offline_report
from taxlens.plans.progress import turnover_progress
from taxlens.schemas import INPUT_SCHEMAS, REGISTRY_TABLES
from taxlens.sources.tables import MissingPeriodError

AS_OF = "2020-02-10 12:00:00"


def frame(spark, name, rows):
    return spark.createDataFrame(rows, INPUT_SCHEMAS[name])


def d(x) -> Decimal:
    return Decimal(str(x)).quantize(Decimal("0.01"))


# ---------------------------------------------------------------- auto-debit streaks

MONTHS = {"nov": ("11", "2019"), "dec": ("12", "2019"), "jan": ("01", "2020")}


def ledger(spark, entries):
    rows = []
    for i, (nop, month, status, amount) in enumerate(entries):
        mm, yyyy = MONTHS[month]
        rows.append((i, nop, status, None if amount is None else d(amount), mm, yyyy, datetime(2020, 1, 5)))
    return frame(spark, "debits", rows)


def streak_rows(df):
    return sorted(
        (r.nopd, r.status, float(r.autodebet_1), float(r.autodebet_2), float(r.autodebet_3)) for r in df.collect()
    )


STREAK_CASES = [
    ("streak", [("nov", 3, 100), ("nov", 3, 50), ("dec", 3, 200), ("jan", 3, 300)], [(3, 150, 200, 300)], [(3, 150, 200, 300)]),
    ("gap", [("nov", 3, 10), ("jan", 3, 30)], [], []),
    ("nets_to_zero", [("nov", 3, 10), ("nov", 3, -10), ("dec", 3, 1), ("jan", 3, 1)], [], []),
    ("negative", [("nov", 3, -1), ("dec", 3, 2), ("jan", 3, 3)], [(3, -1, 2, 3)], [(3, -1, 2, 3)]),
    ("null_status", [("nov", None, 1), ("dec", None, 1), ("jan", None, 1)], [], []),
    (
        "both_outcomes",
        [("nov", 3, 1), ("nov", 1, 4), ("dec", 3, 2), ("dec", 1, 5), ("jan", 3, 3), ("jan", 1, 6)],
        [(3, 1, 2, 3), (4, 4, 5, 6)],
        [(3, 1, 2, 3), (4, 4, 5, 6)],
    ),
    (
        "two_failure_codes",
        [("nov", 1, 10), ("nov", 2, 20), ("dec", 1, 5), ("dec", 2, 6), ("jan", 9, 7)],
        [(4, 10, 11, 7), (4, 20, 11, 7)],
        [(4, 30, 11, 7)],
    ),
    ("equal_failure_totals", [("nov", 1, 10), ("nov", 2, 10), ("dec", 1, 5), ("jan", 1, 7)], [(4, 10, 5, 7)], [(4, 20, 5, 7)]),
]


@pytest.mark.parametrize("case,entries,default,merged", STREAK_CASES, ids=[c[0] for c in STREAK_CASES])
def test_streak_cases(spark, case, entries, default, merged):
    debits = ledger(spark, [("000000000001", m, s, a) for m, s, a in entries])
    for merge, expected in ((False, default), (True, merged)):
        got = streak_rows(autodebit_streaks(debits, AS_OF, merge_failures=merge))
        assert got == sorted(("000000000001", *map(float, e)) for e in expected)


def test_streak_labels_and_exact_month_text(spark):
    entries = [("000000000002", "nov", 3, 1), ("000000000002", "dec", 3, 1), ("000000000002", "jan", 3, 1)]
    debits = ledger(spark, entries)
    unpadded = frame(spark, "debits", [(99, "000000000002", 3, d(5), "1", "2020", datetime(2020, 1, 5))])
    rows = autodebit_streaks(debits.unionByName(unpadded), AS_OF).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r.masapajak, r.tahunpajak, float(r.autodebet_3)) == ("01", "2020", 1.0)
    assert r.created_at == datetime(2020, 2, 10, 12) == r.updated_at


# ---------------------------------------------------------------- locations and offline


def base_tables(spark, *, outlet=None, agent=None, devices=(), activity=()):
    nopd = "100000000001"
    outlet = outlet or (nopd, "900000000001", "Cafe Satu", "Jl. Contoh 1", "SD01", "R", 4)
    outlets = frame(spark, "outlets", [outlet])
    agents = frame(spark, "agents", [] if agent is False else [agent or (nopd, None, None, None, None, None)])
    regs = [frame(spark, name, [x[:5] for x in devices if x[5] == i]) for i, name in enumerate(REGISTRY_TABLES)]
    summary = frame(spark, "outlet_summary", [(nopd, 202002, 1, d(1), d(0.1), ts) for ts in activity])
    taxpayers = frame(spark, "taxpayers", [("900000000001", "Pemilik Satu")])
    return outlets, regs, agents, summary, taxpayers


def locate(spark, **kw):
    outlets, regs, agents, summary, _ = base_tables(spark, **kw)
    return outlet_locations(outlets, regs, agents, summary, AS_OF)


def test_location_base_case(spark):
    outlets, regs, agents, summary, taxpayers = base_tables(spark)
    locs = outlet_locations(outlets, regs, agents, summary, AS_OF)
    (row,) = locs.collect()
    assert (row.latitude, row.longitude, row.status, row.ipaddress) == ("0.00", "0.00", 0, "N/A")
    assert row.last_status == datetime(2020, 1, 11, 12)
    assert row.keterangan is None
    (off,) = offline_report(outlets, locs, taxpayers, agents, summary, AS_OF).collect()
    assert (off.status, off.jenis_penarikan, off.jenis_usaha) == ("OFFLINE", "TERPASANG", "RESTO")
    assert off.last_availability is None and off.last_reliable is None
    assert off.nama_wajib_pajak == "Pemilik Satu"


@pytest.mark.parametrize(
    "change",
    [
        {"agent": False},
        {"outlet": ("100000000001", "900000000001", "Cafe Satu", "Jl. Contoh 1", "SD01", "R", 3)},
        {"outlet": ("100000000001", "900000000001", None, "Jl. Contoh 1", "SD01", "R", 4)},
        {"outlet": ("100000000001", "900000000001", "Cafe tutup", "Jl. Contoh 1", "SD01", "R", 4)},
    ],
)
def test_outlets_left_out_of_locations(spark, change):
    assert locate(spark, **change).count() == 0


def test_device_coordinates_are_swapped_and_agent_placeholder_wins(spark):
    device = ("100000000001", "10.0.0.1", "-6.2", "106.8", "Y", 0)
    (row,) = locate(spark, devices=[device]).collect()
    assert (row.latitude, row.longitude, row.ipaddress) == ("-6.2", "106.8", "10.0.0.1")
    agent = ("100000000001", "0.00", None, None, None, None)
    (row,) = locate(spark, agent=agent, devices=[device]).collect()
    assert (row.latitude, row.longitude) == ("0.00", "106.8")


def test_devices_deduplicate_across_registries_but_not_across_addresses(spark):
    same = [("100000000001", "10.0.0.1", "-6.2", "106.8", "Y", 0), ("100000000001", "10.0.0.1", "-6.2", "106.8", "Y", 1)]
    assert locate(spark, devices=same).count() == 1
    two = [("100000000001", "10.0.0.1", "-6.2", "106.8", "Y", 0), ("100000000001", "10.0.0.2", "-6.2", "106.8", "Y", 0)]
    assert locate(spark, devices=two).count() == 2
    inactive = [("100000000001", "10.0.0.1", "-6.2", "106.8", "y", 0), ("100000000001", "10.0.0.2", "0.00", "0.0", "Y", 2)]
    (row,) = locate(spark, devices=inactive).collect()
    assert (row.ipaddress, row.latitude, row.longitude) == ("10.0.0.2", "0.00", "0.0")


def test_coordinate_variants_give_two_locations_but_one_offline_row(spark):
    devs = [("100000000001", "10.0.0.1", "-6.2", "106.8", "Y", 0), ("100000000001", "10.0.0.1", "-6.3", "106.9", "Y", 0)]
    outlets, regs, agents, summary, taxpayers = base_tables(spark, devices=devs)
    locs = outlet_locations(outlets, regs, agents, summary, AS_OF)
    assert locs.count() == 2
    assert offline_report(outlets, locs, taxpayers, agents, summary, AS_OF).count() == 1


@pytest.mark.parametrize(
    "seen,status,offline_rows,last_reliable",
    [
        (datetime(2020, 2, 8, 12), 1, 0, None),
        (datetime(2020, 2, 8, 11, 59, 59), 0, 1, datetime(2020, 2, 8, 11, 59, 59)),
        (datetime(2020, 3, 1), 1, 0, None),
    ],
)
def test_freshness_boundary(spark, seen, status, offline_rows, last_reliable):
    outlets, regs, agents, summary, taxpayers = base_tables(spark, activity=[seen])
    locs = outlet_locations(outlets, regs, agents, summary, AS_OF)
    assert locs.collect()[0].status == status
    off = offline_report(outlets, locs, taxpayers, agents, summary, AS_OF).collect()
    assert len(off) == offline_rows
    if off:
        assert off[0].last_reliable == last_reliable


def test_agent_last_data_has_priority_over_activity(spark):
    agent = ("100000000001", None, None, None, None, datetime(2020, 1, 1))
    outlets, regs, agents, summary, taxpayers = base_tables(spark, agent=agent, activity=[datetime(2020, 2, 8, 11, 59, 59)])
    locs = outlet_locations(outlets, regs, agents, summary, AS_OF)
    (off,) = offline_report(outlets, locs, taxpayers, agents, summary, AS_OF).collect()
    assert off.last_reliable == datetime(2020, 1, 1)


@pytest.mark.parametrize("reported,after_locations,after_refresh,listed", [(1, 1, 0, False), (2, 2, 0, True)])
def test_agent_status_and_refresh(spark, reported, after_locations, after_refresh, listed):
    agent = ("100000000001", None, None, reported, None, None)
    outlets, regs, agents, summary, taxpayers = base_tables(spark, agent=agent)
    locs = outlet_locations(outlets, regs, agents, summary, AS_OF)
    assert locs.collect()[0].status == after_locations
    assert refresh_status(locs, summary, AS_OF).collect()[0].status == after_refresh
    assert (offline_report(outlets, locs, taxpayers, agents, summary, AS_OF).count() == 1) == listed


def test_one_fresh_and_one_stale_activity_row_is_online(spark):
    outlets, regs, agents, summary, _ = base_tables(spark, activity=[datetime(2020, 2, 9), datetime(2020, 1, 1)])
    locs = outlet_locations(outlets, regs, agents, summary, AS_OF)
    assert locs.collect()[0].status == 1
    assert refresh_status(locs, summary, AS_OF).collect()[0].status == 1


def test_refresh_keeps_rows_with_null_id_and_every_other_column(spark):
    outlets, regs, agents, summary, _ = base_tables(spark)
    locs = outlet_locations(outlets, regs, agents, summary, AS_OF)
    orphan = locs.limit(1).selectExpr("CAST(NULL AS STRING) AS nopd", *[c for c in locs.columns if c != "nopd"])
    orphan = orphan.withColumn("status", orphan["status"] * 0 + 1)
    table = locs.unionByName(orphan)
    refreshed = refresh_status(table, summary, AS_OF)
    assert refreshed.count() == 2
    by_id = {r.nopd: r for r in refreshed.collect()}
    assert by_id[None].status == 1
    before = {r.nopd: r.asDict() for r in table.collect()}
    for key, row in by_id.items():
        a, b = dict(before[key]), row.asDict()
        a.pop("status"), b.pop("status")
        assert a == b


# ---------------------------------------------------------------- collection


def collection_tables(spark, summary_rows, adjustments, payments, outlet_copies=1):
    nopd = "100000000001"
    outlets = frame(spark, "outlets", [(nopd, "900000000001", "Cafe Satu", "Jl. Contoh 1", "SD01", "R", 2)] * outlet_copies)
    summary = frame(spark, "outlet_summary", [(nopd, 202001, t, d(o), d(0), None) for t, o in summary_rows])
    adj = frame(spark, "adjustments", [(i, nopd, 202001, None if a is None else d(a), None) for i, a in enumerate(adjustments)])
    pay = frame(spark, "payments", [(i, nopd, 201912, d(p), datetime(2020, 1, 20)) for i, p in enumerate(payments)])
    return outlets, summary, adj, pay


@pytest.mark.parametrize(
    "adjustments,payments,default,true_totals",
    [
        ([], [], (0, 0, 0), (0, 0, 0)),
        ([10, 20], [], (2, 30, 0), (2, 30, 0)),
        ([None], [100], (1, 0, 100), (1, 0, 100)),
        ([10, 20], [100, 200, 300], (6, 90, 1200), (2, 30, 600)),
    ],
)
def test_collection_fan_out(spark, adjustments, payments, default, true_totals):
    tables = collection_tables(spark, [(5, 500)], adjustments, payments)
    for fan_out, expected in ((True, default), (False, true_totals)):
        (row,) = collection_reconciliation(*tables, as_of=AS_OF, fan_out=fan_out).collect()
        assert (row.trx2, float(row.omset2), float(row.setoran)) == tuple(map(float, expected))
        assert (row.trx1, float(row.omset1), row.masapajak, row.tahunpajak) == (5, 500.0, 1, 2020)


def test_collection_repeated_summary_row(spark):
    tables = collection_tables(spark, [(5, 500), (5, 500)], [10], [100])
    (row,) = collection_reconciliation(*tables, as_of=AS_OF).collect()
    assert (row.trx2, float(row.omset2), float(row.setoran)) == (4, 40.0, 400.0)
    (row,) = collection_reconciliation(*tables, as_of=AS_OF, fan_out=False).collect()
    assert (row.trx2, float(row.omset2), float(row.setoran)) == (1, 10.0, 100.0)


def test_collection_true_totals_count_redeliveries_once(spark):
    outlets, summary, adjustments, payments = collection_tables(spark, [(5, 500)], [10, 20], [100])
    tables = outlets, summary, adjustments.union(adjustments), payments.union(payments)
    (row,) = collection_reconciliation(*tables, as_of=AS_OF, fan_out=False).collect()
    assert (row.trx2, float(row.omset2), float(row.setoran)) == (2, 30.0, 100.0)


def test_collection_two_summary_values_give_four_rows(spark):
    tables = collection_tables(spark, [(5, 500), (6, 600)], [], [])
    assert collection_reconciliation(*tables, as_of=AS_OF).count() == 4


def test_collection_in_january_reports_december(spark):
    outlets, _, adj, pay = collection_tables(spark, [], [], [])
    summary = frame(spark, "outlet_summary", [("100000000001", 201912, 1, d(1), d(0), None)])
    (row,) = collection_reconciliation(outlets, summary, adj, pay, as_of="2020-01-15 00:00:00").collect()
    assert (row.masapajak, row.tahunpajak, row.trx1) == (12, 2019, 1)


def test_collection_fails_without_report_month(spark):
    outlets, _, adj, pay = collection_tables(spark, [], [], [])
    summary = frame(spark, "outlet_summary", [("100000000001", 201911, 1, d(1), d(0), None)])
    with pytest.raises(MissingPeriodError):
        collection_reconciliation(outlets, summary, adj, pay, as_of=AS_OF)


# ---------------------------------------------------------------- progress


def test_progress_slots_zero_fill_and_order(spark):
    outlets = frame(
        spark,
        "outlets",
        [
            ("100000000001", None, "Cafe Satu", None, "SD01", "R", 4),
            ("100000000002", None, "Cafe Dua", None, "SD02", "R", 4),
            ("100000000003", None, "Cafe Tiga", None, "SD02", "R", 4),
        ],
    )
    summary = frame(
        spark,
        "outlet_summary",
        [
            ("100000000001", 201912, 1, d(100), d(10), None),
            ("100000000001", 202001, 2, d(200), d(20), None),
            ("100000000001", 202002, 3, d(300), d(30), None),
            ("100000000002", 202001, 2, d(200), d(20), None),
            ("100000000003", 202002, 0, d(0), d(0), None),
        ],
    )
    rows = turnover_progress(outlets, summary, AS_OF).collect()
    assert [r.nopd for r in rows] == ["100000000001", "100000000003", "100000000002"]
    first = rows[0]
    got = [first.trx1, first.omset1, first.pajak1, first.trx2, first.omset2, first.pajak2, first.trx3, first.omset3, first.pajak3]
    assert [float(x) for x in got] == [1, 100, 10, 2, 200, 20, 3, 300, 30]
    assert (rows[2].trx1, rows[2].trx2, rows[2].trx3) == (0, 2, 0)
    assert (first.masapajak, first.tahunpajak) == (1, 2020)


def test_progress_repeated_rows_multiply(spark):
    outlets = frame(spark, "outlets", [("100000000001", None, "Cafe Satu", None, "SD01", "R", 4)])
    summary = frame(
        spark,
        "outlet_summary",
        [
            ("100000000001", 201912, 1, d(1), d(1), None),
            ("100000000001", 201912, 2, d(1), d(1), None),
            ("100000000001", 202001, 1, d(1), d(1), None),
            ("100000000001", 202001, 2, d(1), d(1), None),
            ("100000000001", 202002, 1, d(1), d(1), None),
        ],
    )
    assert turnover_progress(outlets, summary, AS_OF).count() == 4


def test_progress_fails_on_missing_closed_month(spark):
    outlets = frame(spark, "outlets", [("100000000001", None, "Cafe Satu", None, "SD01", "R", 4)])
    summary = frame(spark, "outlet_summary", [("100000000001", 202001, 1, d(1), d(1), None)])
    with pytest.raises(MissingPeriodError):
        turnover_progress(outlets, summary, AS_OF)
    assert turnover_progress(outlets, summary, AS_OF, allow_missing=True).count() == 1
