"""Payments against the tax months they settle (generated; ids and amounts are made up)."""

import random
import re
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from decimal import Decimal

from taxlens.plans.allocation import payment_allocation
from taxlens.schemas import INPUT_SCHEMAS


def one_by_one(summary, payments):
    """(nopd, period, payment_id, paid_at, amount): each payment in turn settles the oldest month that is still open."""
    dues, paid, out = defaultdict(lambda: defaultdict(Decimal)), defaultdict(list), []
    for nopd, period, _, _, tax, _ in set(summary):
        if nopd is not None:
            dues[nopd][period] += tax or 0
    for key, nopd, _, amount, paid_at in set(payments):
        if None not in (nopd, amount, paid_at) and amount > 0:
            paid[nopd].append((paid_at, key, amount))
    for nopd in dues.keys() | paid.keys():
        months = [[period, due] for period, due in sorted(dues[nopd].items()) if due > 0]
        for paid_at, key, left in sorted(paid[nopd]):
            while left:
                period, due = months[0] if months else (None, left)
                part = min(due, left)
                out.append((nopd, period, key, paid_at, part))
                left -= part
                if months:
                    months[0][1] -= part
                    if not months[0][1]:
                        months.pop(0)
        out += [(nopd, period, None, None, due) for period, due in months]
    return Counter(out)


def tables(spark):
    """One outlet holds a fifth of the payments; rows come twice, and some lack an outlet, an amount or a time."""
    rng = random.Random(7)
    money = lambda most: Decimal(rng.randint(-most // 10, most)) / 100
    start = datetime(2023, 1, 1)
    nopd = lambda k: None if k % 41 == 0 else "hot" if k % 5 == 0 else f"outlet {k % 60}"
    summary = [(nopd(k), 202301 + k % 12, k, money(999), None if k % 37 == 0 else money(90_000), start) for k in range(900)]
    payments = [
        (k, nopd(k + 3), 202301, None if k % 43 == 0 else money(60_000), None if k % 47 == 0 else start + timedelta(hours=12 * rng.randint(0, 200)))
        for k in range(1500)
    ]
    payments += [(9000, "no dues", 202301, Decimal(5), start), (9001, "no dues", 202301, Decimal(7), start)]
    summary, payments = summary + [("no payments", 202302, 1, Decimal(1), Decimal(3), start)] + summary[:90], payments + payments[::9]
    frames = [spark.createDataFrame(rows, INPUT_SCHEMAS[name]) for rows, name in ((summary, "outlet_summary"), (payments, "payments"))]
    return summary, payments, frames


def test_amounts_equal_settling_one_payment_after_the_other(spark):
    summary, payments, frames = tables(spark)
    got = payment_allocation(*frames)
    assert Counter(tuple(r)[:5] for r in got.collect()) == one_by_one(summary, payments)
    assert payment_allocation(*[f.limit(0) for f in frames]).collect() == []


def test_payments_and_summary_rows_are_shuffled_once(spark):
    _, _, frames = tables(spark)
    plan = payment_allocation(*frames)._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    )
    shuffles = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]\nArguments: (.*)", plan)
    for column, keys in (("payment_id", ("nopd", "day")), ("sum_trx", ("nopd", "period"))):
        dealt = {re.sub(r"#\d+L?", "", how).partition("),")[0] for columns, how in shuffles if column in columns}
        assert [d.partition("(")[2].split(", ")[:2] for d in dealt] == [[*keys]]
