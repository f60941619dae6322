"""The collection report's closed-form totals equal a brute-force enumeration of its definition.

Random small inputs (made up for the test): outlet rows with repeated ids and
names, report-month summary rows with repeated values and NULLs, adjustments
with NULL amounts, and payments.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from decimal import Decimal
from itertools import product

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from taxlens.plans.collection import collection_reconciliation
from taxlens.schemas import INPUT_SCHEMAS

AS_OF = "2024-02-10 00:00:00"
IDS = ["1", "2"]
money = st.one_of(st.none(), st.integers(-3, 5).map(lambda x: Decimal(x).quantize(Decimal("0.01"))))

inputs = st.fixed_dictionaries(
    {
        "outlets": st.lists(st.tuples(st.sampled_from(IDS), st.sampled_from(["Kafe A", "Kafe B"])), min_size=1, max_size=4),
        "summary": st.lists(
            st.tuples(st.sampled_from(IDS), st.one_of(st.none(), st.integers(0, 2)), money), min_size=1, max_size=5
        ),
        "adjustments": st.lists(st.tuples(st.sampled_from(IDS + [None]), money), max_size=4),
        "payments": st.lists(st.tuples(st.sampled_from(IDS + [None]), money), max_size=4),
    }
)


def brute_force(data):
    groups = defaultdict(lambda: [0, Decimal(0), Decimal(0)])
    for nopd, name in data["outlets"]:
        # With no match an optional side contributes one all-NULL row.
        s = [(t, o) for i, t, o in data["summary"] if i == nopd] or [None]
        a_rows = [(True, amt) for i, amt in data["adjustments"] if i == nopd] or [(False, None)]
        p_rows = [(True, amt) for i, amt in data["payments"] if i == nopd] or [(False, None)]
        for s1, (a_seen, a_amt), s3, (_, p_amt) in product(s, a_rows, s, p_rows):
            v1 = s1 if s1 is not None else (None, None)
            v3 = s3 if s3 is not None else (None, None)
            key = (nopd, name, "SD01", v1, v3)
            groups[key][0] += 1 if a_seen else 0
            groups[key][1] += a_amt or 0
            groups[key][2] += p_amt or 0
    return {k: (v[0], v[1], v[2]) for k, v in groups.items()}


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(data=inputs)
def test_closed_form_matches_enumeration(spark, data):
    outlets = spark.createDataFrame([(i, None, n, None, "SD01", "R", 4) for i, n in data["outlets"]], INPUT_SCHEMAS["outlets"])
    summary = spark.createDataFrame(
        [(i, 202401, t, o, Decimal("0.00"), None) for i, t, o in data["summary"]], INPUT_SCHEMAS["outlet_summary"]
    )
    adjustments = spark.createDataFrame(
        [(k, i, 202401, amt, None) for k, (i, amt) in enumerate(data["adjustments"])], INPUT_SCHEMAS["adjustments"]
    )
    payments = spark.createDataFrame(
        [(k, i, 202312, amt, None) for k, (i, amt) in enumerate(data["payments"])], INPUT_SCHEMAS["payments"]
    )
    rows = collection_reconciliation(outlets, summary, adjustments, payments, as_of=AS_OF).collect()
    got = Counter(
        (r.nopd, r.nama_objek_pajak, r.kode_sudin, r.trx1, r.omset1, r.trx3, r.omset3, r.trx2, r.omset2, r.setoran)
        for r in rows
    )
    want = Counter(
        (nopd, name, kode, *_zero(v1), *_zero(v3), trx2, omset2, setoran)
        for (nopd, name, kode, v1, v3), (trx2, omset2, setoran) in brute_force(data).items()
    )
    assert got == want


def _zero(value):
    t, o = value
    return (t if t is not None else 0, o if o is not None else Decimal("0.00"))
