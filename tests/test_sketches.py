"""Approximate reports stay within their stated error of the exact answer."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from taxlens.plans.autodebit import approx_active_outlets_per_month, debit_heavy_hitters, ledger_rows
from taxlens.plans.summary import approx_turnover_quantiles_by_district
from taxlens.sources.tables import read_table
from tests.compare import duck


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_active_outlets_within_five_percent(spark, request, which):
    d = request.getfixturevalue(which)
    debits = read_table(spark, d, "debits")
    got = {r.period: r.paying_outlets for r in approx_active_outlets_per_month(debits).collect()}
    exact = {
        r.period: r.n
        for r in ledger_rows(debits)
        .where(F.col("nop").isNotNull() & (F.col("status") == 3) & F.col("period").isNotNull())
        .groupBy("period")
        .agg(F.countDistinct("nop").alias("n"))
        .collect()
    }
    assert set(got) == set(exact)
    for period, n in exact.items():
        assert abs(got[period] - n) <= 0.05 * n


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_quantiles_within_one_percent_rank(spark, request, which):
    d = request.getfixturevalue(which)
    got = approx_turnover_quantiles_by_district(read_table(spark, d, "outlets"), read_table(spark, d, "outlet_summary"))
    con = duck(d)
    values = con.execute(
        """
        WITH m AS (SELECT DISTINCT kode_sudin, nopd FROM outlets
                   WHERE nama_objek_usaha IS NOT NULL AND upper(nama_objek_usaha) NOT LIKE '%TUTUP%'),
             v AS (SELECT DISTINCT * FROM outlet_summary WHERE nopd IS NOT NULL AND sum_omset IS NOT NULL)
        SELECT m.kode_sudin, v.period, list(v.sum_omset ORDER BY v.sum_omset)
        FROM v JOIN m ON m.nopd = v.nopd GROUP BY ALL
        """
    ).fetchall()
    exact = {(k, p): vals for k, p, vals in values}
    rows = got.collect()
    assert {(r.kode_sudin, r.period) for r in rows} == set(exact)
    for r in rows:
        vals = exact[(r.kode_sudin, r.period)]
        n = len(vals)
        assert r.n == n
        slack = max(1, math.ceil(0.01 * n))
        for q, value in ((0.5, r.p50), (0.9, r.p90)):
            target = math.ceil(q * n)
            lo = sum(1 for v in vals if v < value) + 1
            hi = sum(1 for v in vals if v <= value)
            assert lo <= hi, "the estimate must be one of the values"
            assert lo - slack <= target <= hi + slack


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_heavy_hitters(spark, request, which):
    d = request.getfixturevalue(which)
    debits = read_table(spark, d, "debits")
    got = {r.nopd: r for r in debit_heavy_hitters(debits).collect()}
    rows = debits.where(F.col("nop").isNotNull())
    n = rows.count()
    exact = {r.nop: r["count"] for r in rows.groupBy("nop").count().collect()}
    for nop, c in exact.items():
        if c >= 0.01 * n:
            assert nop in got
        if c < 0.009 * n:
            assert nop not in got
    for nop, r in got.items():
        assert abs(r.est_rows - exact[nop]) <= 0.01 * exact[nop]
        assert abs(r.share - r.est_rows / n) < 1e-12
