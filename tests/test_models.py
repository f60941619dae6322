"""Forecast and risk scores: checked against a brute-force computation and held-out data."""

from __future__ import annotations

import os

import pandas as pd
from pyspark.sql import functions as F

from taxlens.plans.forecast import elapsed_share, live_month_turnover_forecast
from taxlens.plans.locations import read_registries
from taxlens.plans.outlets import monitored_outlets
from taxlens.plans.risk import evaluate_risk_model, offline_risk_scores, outlet_month_panel
from taxlens.sources.tables import read_table
from tests.conftest import data_root

AS_OF = "2024-06-21 00:00:00"


def test_forecast_matches_a_pandas_computation(spark, odd_dir):
    outlets = read_table(spark, odd_dir, "outlets")
    summary = read_table(spark, odd_dir, "outlet_summary")
    got = {r.nopd: r for r in live_month_turnover_forecast(outlets, summary, AS_OF).collect()}

    o = outlets.toPandas()
    open_ids = set(o[o.nama_objek_usaha.notna() & ~o.nama_objek_usaha.fillna("").str.upper().str.contains("TUTUP")].nopd)
    s = summary.toPandas().drop_duplicates()
    s = s[s.nopd.notna() & (s.period <= 202406)]
    monthly = s.groupby(["nopd", "period"], dropna=False).sum_omset.apply(lambda x: x.dropna().sum() if x.notna().any() else None)
    share = elapsed_share(AS_OF)
    assert abs(share - 20 / 30) < 1e-12
    assert set(got) == open_ids
    for nopd in open_ids:
        m = monthly[nopd] if nopd in monthly.index.get_level_values(0) else pd.Series(dtype=object)
        so_far = float(m.get(202406, 0) or 0)
        closed = [(0.5 ** ((2024 * 12 + 6 - p // 100 * 12 - p % 100) / 6), float(v)) for p, v in m.items() if p != 202406 and v is not None]
        usual = sum(w * v for w, v in closed) / sum(w for w, _ in closed) if closed else None
        run_rate = so_far / share
        if m.get(202406) is None:
            expected = usual or 0
        else:
            expected = share * run_rate + (1 - share) * usual if usual is not None else run_rate
        want = so_far + (1 - share) * expected
        assert abs(float(got[nopd].forecast_omset) - want) <= 0.01 + 1e-9 * abs(want)


def test_risk_model_is_no_worse_than_the_base_rate_on_a_held_out_month(spark):
    d = os.path.join(data_root(), "sf0.01")
    outlets, summary, agents = (read_table(spark, d, n) for n in ("outlets", "outlet_summary", "agents"))
    panel = outlet_month_panel(outlets, summary, read_registries(spark, d), agents, 202405).cache()
    result = evaluate_risk_model(panel, 2024 * 12 + 4 - 1)
    assert result["rows"] > 0
    assert result["log_loss"] <= result["base_log_loss"] + 0.01
    scores = offline_risk_scores(outlets, summary, read_registries(spark, d), agents, AS_OF)
    bounds = scores.agg(F.min("risk"), F.max("risk"), F.count("*"), F.countDistinct("nopd")).first()
    assert 0.0 <= bounds[0] <= bounds[1] <= 1.0
    assert bounds[2] == bounds[3] > 0
    panel.unpersist()


def test_every_monitored_outlet_gets_a_risk_score(spark):
    d = os.path.join(data_root(), "sf0.01")
    outlets, summary, agents = (read_table(spark, d, n) for n in ("outlets", "outlet_summary", "agents"))
    monitored = {r.nopd for r in monitored_outlets(outlets).select("nopd").distinct().collect()}
    never, since_april = sorted(monitored)[:2]
    summary = summary.where((F.col("nopd") != never) & ((F.col("nopd") != since_april) | (F.col("period") < 202404)))
    scores = {r.nopd: r for r in offline_risk_scores(outlets, summary, read_registries(spark, d), agents, AS_OF).collect()}
    assert set(scores) == monitored
    for nopd in (never, since_april):
        assert (scores[nopd].missing, scores[nopd].prev_missing, scores[nopd].log_omset, scores[nopd].growth) == (1, 1, 0, 0)
