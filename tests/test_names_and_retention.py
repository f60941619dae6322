"""Similar names and shared paying outlets against plain computations."""

from __future__ import annotations

import random
import re
import tempfile
import unicodedata
from collections import defaultdict
from datetime import datetime
from decimal import Decimal

from taxlens.plans.names import similar_taxpayer_names
from taxlens.plans.retention import add_paying_outlets, paying_outlet_retention, paying_outlet_retention_job
from taxlens.schemas import INPUT_SCHEMAS
from taxlens.sinks.snapshots import read_snapshot
from taxlens.sources.tables import read_table


def one_edit_apart(a: str, b: str) -> bool:
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    same = next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a[same + (len(a) >= len(b)) :] == b[same + (len(b) >= len(a)) :]


def plain_pairs(rows):
    names = defaultdict(set)
    for npwpd, name in rows:
        plain = "".join(c for c in (name or "").lower() if unicodedata.category(c)[0] == "L" or unicodedata.category(c) == "Nd")
        if plain:
            names[npwpd].add(plain)
    out = set()
    for a in names:
        for b in names:
            if a < b:
                if names[a] & names[b]:
                    out.add((a, b, 0))
                elif any(one_edit_apart(x, y) for x in names[a] for y in names[b]):
                    out.add((a, b, 1))
    return out


def test_similar_names_equal_a_comparison_of_all_pairs(spark):
    rng = random.Random(4)
    # Names made up for the test: short alphabets make many of them alike.
    rows = [(f"{k:03d}", "".join(rng.choice("aé😀1 ") for _ in range(rng.randint(0, 7)))) for k in range(120)]
    long = "pt maju " * 60
    rows += [("200", "PT. Maju-Jaya"), ("201", "pt maju jaya"), ("202", "PT MAJU JAYAA"), ("203", None), ("204", "..."), ("200", "Lain"), ("205", "LAIM"),
             ("206", long), ("207", long + "x"), ("208", "y" + long[:-2]), ("206", long)]
    got = similar_taxpayer_names(spark.createDataFrame(rows, INPUT_SCHEMAS["taxpayers"])).collect()
    assert len(got) == len({r[:2] for r in map(tuple, got)})
    assert {tuple(r) for r in got} == plain_pairs(rows)
    assert similar_taxpayer_names(spark.createDataFrame([], INPUT_SCHEMAS["taxpayers"])).collect() == []


def test_similar_names_in_the_extract(spark, odd_dir):
    taxpayers = read_table(spark, odd_dir, "taxpayers")
    expected = plain_pairs([tuple(r) for r in taxpayers.collect()])
    assert {tuple(r) for r in similar_taxpayer_names(taxpayers).collect()} == expected


def test_retention_is_within_its_error(spark, odd_dir):
    paying = defaultdict(set)
    for r in read_table(spark, odd_dir, "debits").where("status = 3 AND nop IS NOT NULL").collect():
        if re.fullmatch("[0-9]+", r.masapajak or "") and re.fullmatch("[0-9]+", r.tahunpajak or "") and 1 <= int(r.masapajak) <= 12:
            paying[int(r.tahunpajak) * 100 + int(r.masapajak)].add(r.nop)
    got = {(r.period_from, r.period_to): r.retained for r in paying_outlet_retention_job(spark, odd_dir).collect()}
    assert set(got) == {(a, b) for a in paying for b in paying if a < b}
    for (a, b), estimate in got.items():
        assert 0 <= estimate and abs(estimate - len(paying[a] & paying[b])) <= 0.05 * len(paying[a] | paying[b])


def test_retention_of_many_outlets_from_summaries_of_several_deliveries(spark):
    target = f"{tempfile.mkdtemp(prefix='taxlens-test-')}/paying"
    ledger = lambda first, last, month: spark.range(first, last).selectExpr(
        "id AS sspd_id", "cast(id AS string) AS nop", "3 AS status", "1.0 AS transactionamount", f"'{month}' AS masapajak", "'2024' AS tahunpajak", "timestamp_ntz'2024-05-01' AS trx_time"
    )
    assert add_paying_outlets(ledger(0, 200_000, "01"), target) == 1
    add_paying_outlets(ledger(150_000, 400_000, "2"), target)
    add_paying_outlets(ledger(100_000, 300_000, "01"), target)  # late rows of a month stored before
    rows = paying_outlet_retention(read_snapshot(spark, target)).collect()
    assert [(r.period_from, r.period_to) for r in rows] == [(202401, 202402)]
    assert abs(rows[0].retained - 150_000) < 0.03 * 400_000


def test_no_payment_gives_no_pair(spark):
    target = f"{tempfile.mkdtemp(prefix='taxlens-test-')}/paying"
    failed = [(1, "1", 1, Decimal(1), "01", "2024", datetime(2024, 1, 5)), (2, None, 3, Decimal(1), "01", "2024", datetime(2024, 1, 5))]
    add_paying_outlets(spark.createDataFrame(failed, INPUT_SCHEMAS["debits"]), target)
    assert paying_outlet_retention(read_snapshot(spark, target)).collect() == []
