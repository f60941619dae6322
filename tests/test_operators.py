"""Operators and column functions on small rows built by the tests (ids and values are made up)."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import functions as F

from taxlens.functions.columns import (
    days_before,
    decode_labels,
    first_available,
    freshness_flag,
    last_availability,
    null_if_sentinel,
    swap_coordinates,
    tax_period,
    zero_fill,
)
from taxlens.functions.periods import TaxMonth, month_range, period_labels, trailing_periods
from taxlens.operators.aggregates import (
    count_matches,
    distinct_keys,
    distinct_then_project,
    grouped_sums,
    latest_activity,
    period_totals,
    pivot_periods,
)
from taxlens.operators.filters import (
    all_nonzero,
    exclude_closed,
    in_tax_period,
    match_code,
    monitored_only,
    project_columns,
    require_key,
)
from taxlens.operators.joins import join_aggregate, join_facts, join_twice, new_keys_only, spine_join
from taxlens.operators.sets import order_by_measure, union_outcomes
from taxlens.plans.outlets import outlet_master_dedup
from taxlens.schemas import INPUT_SCHEMAS


def test_column_functions(spark):
    df = spark.createDataFrame(
        [("0.00", "0.0", None, 3, datetime(2024, 6, 19, 0, 0)), ("-6.2", None, 5, None, datetime(2024, 6, 18, 23, 59, 59))],
        "a string, b string, n int, s int, ts timestamp_ntz",
    )
    out = df.select(
        null_if_sentinel("a").alias("a"),
        null_if_sentinel("b").alias("b"),
        zero_fill("n").alias("n"),
        first_available("n", "s", default=-1).alias("first"),
        decode_labels("s", {3: "THREE"}).alias("label"),
        decode_labels("s", {3: "THREE"}, default="OTHER").alias("label2"),
        freshness_flag("ts", "2024-06-21 00:00:00").alias("fresh"),
        days_before("ts", 30).alias("earlier"),
        last_availability(F.lit(None).cast("timestamp_ntz"), F.col("s") - 2, "2024-06-21 00:00:00").alias("seen"),
    ).collect()
    assert [tuple(r) for r in out] == [
        (None, "0.0", 0, 3, "THREE", "THREE", 1, datetime(2024, 5, 20), datetime(2024, 6, 21)),
        ("-6.2", None, 5, 5, None, "OTHER", 0, datetime(2024, 5, 19, 23, 59, 59), None),
    ]
    swapped = swap_coordinates(spark.createDataFrame([("k", "lat", "lon")], "k string, latitude string, longitude string"))
    assert swapped.first().asDict() == {"k": "k", "latitude": "lon", "longitude": "lat"}


def test_tax_period_reading(spark):
    rows = [("03", "2024"), ("3", "2024"), ("13", "2024"), ("0", "2024"), (" 3", "2024"), ("03", None), ("03", "20x4"), (None, "2024")]
    got = [r[0] for r in spark.createDataFrame(rows, "m string, y string").select(tax_period("m", "y")).collect()]
    assert got == [202403, 202403, None, None, None, None, None, None]


def test_period_helpers(spark):
    assert TaxMonth.of("2024-01-15 10:00:00").shift(-1) == TaxMonth(2023, 12)
    assert [m.period for m in month_range(202311, 202402)] == [202311, 202312, 202401, 202402]
    row = spark.range(1).select(
        *trailing_periods(F.lit(date(2024, 2, 20)), (1, 2)),
        *period_labels(F.lit(date(2024, 2, 20))),
    ).first()
    assert tuple(row) == (date(2024, 1, 1), date(2023, 12, 1), "02", "2024", 202402)


def test_filters(spark):
    outlets = spark.createDataFrame(
        [
            ("1", None, "Cafe (TUTUP)", None, None, "R", 4),
            ("2", None, "Tutupan Jaya", None, None, "R", 5),
            ("3", None, None, None, None, "R", 6),
            ("4", None, "Cafe Buka", None, None, "R", 3),
            ("5", None, "Cafe Ñ ", None, None, "R", 6),
        ],
        INPUT_SCHEMAS["outlets"],
    )
    assert [r.nopd for r in exclude_closed(outlets).collect()] == ["4", "5"]
    assert [r.nopd for r in monitored_only(exclude_closed(outlets)).collect()] == ["5"]
    assert [r.nopd for r in require_key(outlets, "nama_objek_usaha").collect()] == ["1", "2", "4", "5"]
    assert [r.nopd for r in match_code(outlets, "status_live", 4).collect()] == ["1"]
    assert [r.nopd for r in match_code(outlets, "status_live", 4, negate=True).collect()] == ["2", "3", "4", "5"]
    projected = project_columns(outlets.limit(1), ["nopd"], {"keterangan": (None, "string"), "flag": 1})
    assert projected.schema.simpleString() == "struct<nopd:string,keterangan:string,flag:int>"
    ledger = spark.createDataFrame([("1", "03", "2024", 1), ("2", "3", "2024", 0)], "nop string, masapajak string, tahunpajak string, v int")
    assert [r.nop for r in in_tax_period(ledger, TaxMonth(2024, 3)).collect()] == ["1"]
    assert [r.nop for r in all_nonzero(ledger, ["v"]).collect()] == ["1"]


def test_aggregates_and_sets(spark):
    df = spark.createDataFrame(
        [("a", 1, Decimal("1.00"), datetime(2024, 1, 1)), ("a", 2, None, datetime(2024, 1, 3)), (None, 1, Decimal("5.00"), None), ("b", 2, Decimal("-1.00"), None)],
        "k string, p int, v decimal(18,2), ts timestamp_ntz",
    )
    assert sorted(r.k or "" for r in distinct_keys(df, "k").collect()) == ["", "a", "b"]
    totals = {r.k: r.total for r in period_totals(df, ["k"], "v", F.col("p") == 1).collect()}
    assert totals == {"a": Decimal("1.00"), None: Decimal("5.00")}
    wide = {r.k: (r.s1, r.s2) for r in pivot_periods(df, ["k"], {"s1": F.col("p") == 1, "s2": F.col("p") == 2}, "v").collect()}
    assert wide == {"a": (Decimal("1.00"), 0), None: (Decimal("5.00"), 0), "b": (0, Decimal("-1.00"))}
    assert {r.k: r.last_activity for r in latest_activity(df, "k", "ts").collect()}["a"] == datetime(2024, 1, 3)
    sums = {r.k: r.total for r in grouped_sums(df, ["k"], {"total": "v"}).collect()}
    assert sums == {"a": Decimal("1.00"), None: Decimal("5.00"), "b": Decimal("-1.00")}
    assert distinct_then_project(df, ["k", "p"], ["k"]).count() == 4
    sorted_keys = [r.k for r in order_by_measure(df.withColumn("nopd", F.col("k")), "v").collect()]
    assert sorted_keys == [None, "a", "b", "a"]
    merged = union_outcomes(df.select("k"), df.select("k"))
    assert merged.count() == 3


def test_joins(spark):
    base = spark.createDataFrame([("a",), ("b",), ("c",)], "k string")
    facts = spark.createDataFrame([("a", 1), ("a", 2), ("b", 3)], "k string, v int")
    other = spark.createDataFrame([("a", 10), ("a", 20), ("a", 30)], "k string, w int")
    agg = {r.k: (r.n, r.total) for r in join_aggregate(base, facts, "k", [count_matches("v").alias("n"), F.sum("v").alias("total")]).collect()}
    assert agg == {"a": (2, 3), "b": (1, 3), "c": (None, None)}
    assert spine_join(base, [facts, other], "k").count() == 2 * 3 + 1 + 1
    assert join_twice(base, facts, "k", ("1", "2"), ["v"]).count() == 4 + 1 + 1
    assert [r.k for r in new_keys_only(base, facts, "k").collect()] == ["c"]
    fan = {
        r.k: (r.n_f, r.f_total, r.n_o, r.o_total)
        for r in join_facts(base, {"f": (facts, {"total": F.sum("v")}), "o": (other, {"total": F.sum("w")})}, "k").collect()
    }
    assert fan["a"] == (2, 3 * 3, 3, 60 * 2)
    once = {r.k: (r.f_total, r.o_total) for r in join_facts(base, {"f": (facts, {"total": F.sum("v")}), "o": (other, {"total": F.sum("w")})}, "k", fan_out=False).collect()}
    assert once["a"] == (3, 60)


def test_outlet_master_dedup_picks_one_input_row_per_id(spark, odd_dir):
    from taxlens.sources.tables import read_table

    outlets = read_table(spark, odd_dir, "outlets")
    best = outlet_master_dedup(outlets)
    rows = best.collect()
    assert len(rows) == len({r.nopd for r in rows}) == outlets.select("nopd").distinct().count()
    inputs = {tuple(r) for r in outlets.collect()}
    variants = {r.nopd: r["count"] for r in outlets.distinct().groupBy("nopd").count().collect()}
    for r in rows:
        assert tuple(r)[:-1] in inputs
        assert r.variants == variants[r.nopd]


def test_lenient_keys_compare_without_case_or_trailing_spaces(spark):
    from taxlens.functions.columns import lenient_keys
    from taxlens.plans.outlets import monitored_outlets

    outlets = spark.createDataFrame(
        [("1", None, "Kafe", None, "SD01", "r ", 4), ("2", None, "Kafe", None, "sd01 ", "R", 5)], INPUT_SCHEMAS["outlets"]
    )
    assert outlets.select("kode_sudin").distinct().count() == 2
    lenient = lenient_keys(outlets, ["kode_sudin", "kode_jenis_usaha"])
    assert lenient.select("kode_sudin").distinct().count() == 1
    labels = sorted(r.jenis_usaha for r in monitored_outlets(lenient).collect())
    assert labels == ["RESTO", "RESTO"]
    assert sorted(r.jenis_usaha or "" for r in monitored_outlets(outlets).collect()) == ["", "RESTO"]
