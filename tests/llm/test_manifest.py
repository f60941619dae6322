"""The dataset manifest against a plain recursive computation."""

import hashlib

import pytest
from pyspark.sql import functions as F

from taxlens.llm import manifest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, received_text string, root string, steps string, tree string"


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row, text):
    values = (row[0], row[3], row[2], row[4], text)
    return sha(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def tree(digests):
    """The root over a list of digests, and for each of them the siblings by level."""
    steps = [[] for _ in digests]
    members = [[k] for k in range(len(digests))]
    while len(digests) > 1:
        runs = [range(at, min(at + 8, len(digests))) for at in range(0, len(digests), 8)]
        for run in runs:
            for own in run:
                for k in members[own]:
                    steps[k].append(([digests[j] for j in run if j < own], [digests[j] for j in run if j > own]))
        members = [[k for own in run for k in members[own]] for run in runs]
        digests = [sha(*(digests[j] for j in run)) for run in runs]
    return digests[0], steps


def expected(rows):
    groups = {}
    for row in sorted(rows, key=lambda r: (r[2] is not None, (r[2] or "").encode(), r[0])):
        groups.setdefault(row[2], []).append(row)
    trees = [tree([leaf(r, r[1]) for r in group]) for group in groups.values()]
    root, tops = tree([t[0] for t in trees])
    out = {}
    for group, (subroot, steps), top in zip(groups.values(), trees, tops, strict=True):
        for row, own in zip(group, steps, strict=True):
            path, folded = own + top, leaf(row, row[5])
            for left, right in path:
                folded = sha(*left, folded, *right)
            beside = sha(*(d for left, right in path for d in left + right))
            out[row[0]] = (leaf(row, row[1]), subroot, root, beside, folded, folded == root)
    return out


@pytest.mark.parametrize("sizes", [{"en": 1}, {"en": 8, "é": 9, None: 1, "": 2}, {"en": 150, "de": 64, "z": 65}, {f"l{k}": 1 + k % 3 for k in range(20)}])
def test_digests_and_proofs(spark, sizes):
    rows = []
    for lang, n in sizes.items():
        for _ in range(n):
            k = len(rows)
            text = [None, "", "Üben Sie", f"Text {k}"][k % 4]
            # Made up: every fifth text arrives changed.
            rows.append((k * 7919 % 1009, text, lang, None if k % 3 else "s", k, text and text.lower() if k % 5 == 0 else text, "r", "s", "t"))
    got = manifest.audit_received(spark.createDataFrame(rows, SCHEMA).repartition(4)).collect()
    assert {r.doc_id: tuple(r)[1:] for r in got} == expected(rows)
    assert len(got) == len(rows)


def test_repeated_rows_and_empty_tables(spark):
    rows = [(1, "a", "en", None, 1, "a", "", "", "")] * 20 + [(None, None, None, None, None, None, None, None, None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    got = manifest.audit_received(docs).collect()
    assert len(got) == 21 and all(r.verified for r in got)
    assert manifest.audit_received(docs.limit(0)).collect() == []


def test_the_root_does_not_depend_on_the_layout_and_shows_a_lost_row(spark):
    docs = spark.createDataFrame([(k, f"text {k}", "en", "s", 1, "", "", "", "") for k in range(70)], SCHEMA)
    root = lambda rows: {r.root for r in manifest.build_manifest(rows).select("root").collect()}
    first = root(docs.repartition(1))
    assert len(first) == 1 and root(docs.repartition(7)) == first
    assert root(docs.where(F.col("doc_id") != 33)) != first
