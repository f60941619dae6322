"""A ledger in which one outlet holds a third of all rows (generated; ids and amounts are made up).

Reports must give exact results and combine the hot outlet inside each task
before any exchange.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from decimal import Decimal

from pyspark.sql import functions as F

from taxlens.plans.autodebit import autodebit_streaks, debit_period_totals
from taxlens.schemas import INPUT_SCHEMAS

HOT = "400000000000"


def skewed_ledger(spark, n=30000):
    """A third of the attempts belong to one outlet; every 50th attempt is delivered twice."""
    ids = spark.range(n)
    nop = F.when(F.col("id") % 3 == 0, F.lit(HOT)).otherwise(F.format_string("1%011d", (F.col("id") % 400).cast("int")))
    month = (F.col("id") % 4 + 3).cast("int")
    base = ids.select(
        F.col("id").alias("sspd_id"),
        nop.alias("nop"),
        F.when(F.col("id") % 7 == 0, F.lit(1)).otherwise(F.lit(3)).alias("status"),
        ((F.col("id") % 97) + 1).cast("decimal(18,2)").alias("transactionamount"),
        F.lpad(month.cast("string"), 2, "0").alias("masapajak"),
        F.lit("2024").alias("tahunpajak"),
        F.make_timestamp_ntz(F.lit(2024), month, F.lit(20), F.lit(0), F.lit(0), F.lit(0)).alias("trx_time"),
    )
    ledger = base.unionByName(base.where(F.col("sspd_id") % 50 == 0))
    return ledger.select(*[F.col(f.name).cast(f.dataType) for f in INPUT_SCHEMAS["debits"].fields])


def test_hot_outlet_totals_are_exact_and_combined_before_the_exchange(spark):
    ledger = skewed_ledger(spark)
    rows = ledger.collect()
    attempts = {r.sspd_id: r for r in rows}
    assert Counter(r.nop for r in attempts.values())[HOT] * 3 >= len(attempts) - 3
    want = defaultdict(lambda: [0, Decimal(0)])
    for r in attempts.values():
        key = (r.nop, 2024 * 100 + int(r.masapajak), 3 if r.status == 3 else 4)
        want[key][0] += 1
        want[key][1] += r.transactionamount
    got = {(r.nopd, r.period, r.outcome): [r.attempts, r.amount] for r in debit_period_totals(ledger).collect()}
    assert got == {k: v for k, v in want.items()}
    plan = debit_period_totals(ledger)._jdf.queryExecution().executedPlan().toString()
    assert "partial_count" in plan or "partial_sum" in plan


def test_hot_outlet_streak(spark):
    ledger = skewed_ledger(spark)
    rows = {(r.nopd, r.status): r for r in autodebit_streaks(ledger, "2024-06-21 00:00:00").collect()}
    hot = rows[(HOT, 3)]
    attempts = {r.sspd_id: r for r in ledger.collect()}
    expected = [Decimal(0)] * 3
    for r in ledger.collect():
        if r.nop == HOT and r.status == 3 and r.masapajak in ("03", "04", "05"):
            expected[int(r.masapajak) - 3] += r.transactionamount
    assert [hot.autodebet_1, hot.autodebet_2, hot.autodebet_3] == expected
    assert len(attempts) < ledger.count()
