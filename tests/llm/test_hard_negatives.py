"""Hard negatives against a plain search, and Strassen's products against plain ones."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from taxlens.llm import hard_negatives


@pytest.mark.parametrize("shape", [(1, 1, 1), (40, 33, 70), (129, 64, 65), (100, 0, 3), (0, 5, 4), (200, 150, 170)])
@pytest.mark.parametrize("most", [5, 2**20, 2**28])
def test_strassen_products_are_exact(shape, most):
    rng = np.random.default_rng(5)
    a, b = rng.integers(-most, most, shape[:2]), rng.integers(-most, most, shape[1:])
    assert (hard_negatives.strassen(a, b) == a @ b).all()


def plain(rows, is_anchor):
    able = {}
    for key, label, vector in rows:
        if None not in (key, label, vector) and None not in vector:
            able[key] = min(able.get(key, (label, vector)), (label, vector))
    score = lambda a, b: sum(x * y for x, y in zip(able[a][1], able[b][1]))
    out = []
    for a in filter(is_anchor, able):
        ranked = sorted((-score(a, b), b) for b in able if b != a)
        for p, positive in [r for r in ranked if able[r[1]][0] == able[a][0]][:5]:
            window = [(n, b) for n, b in ranked if able[b][0] != able[a][0] and 50 * -p <= 100 * -n <= 95 * -p]
            out += [(a, positive, k + 1, b, -p, -n) for k, (n, b) in enumerate(window[:3])]
    return sorted(out)


def test_hard_negatives_equal_a_plain_search(spark):
    rng = random.Random(2)
    rows = [(k, k % 4, [rng.randint(-3, 9) for _ in range(5)]) for k in range(250)]
    rows += [(300, None, [1]), (301, 1, None), (302, 1, [1, None]), (303, 9, [5, 5]), (304, 1, []), rows[4], (5, 0, [9, 9]), (None, 1, [1])]
    rows += [(400 + k, 2, [4, 4, 4, 4, 4]) for k in range(40)]  # ties
    vectors = spark.createDataFrame([(*r, "clash", "clash") for r in rows], "vec_id long, label int, vector array<int>, tile string, anchor string")
    got = hard_negatives.mine_hard_negatives(vectors, F.col("vec_id") % 5 == 0, tile_rows=60, piece=(7, 16))
    assert sorted(tuple(r) for r in got.collect()) == plain(rows, lambda k: k % 5 == 0)
    assert hard_negatives.mine_hard_negatives(vectors.limit(0), F.col("vec_id") % 5 == 0).collect() == []
    assert hard_negatives.mine_hard_negatives(vectors, F.lit(False)).collect() == []


def test_positives_are_sought_among_the_same_label_only(monkeypatch):
    rng = np.random.default_rng(3)
    table = pa.table({"vec_id": range(400), "label": [k % 8 for k in range(400)], "vector": rng.integers(-9, 9, (400, 6)).tolist()})
    multiplied = []
    strassen = hard_negatives.strassen
    monkeypatch.setattr(hard_negatives, "strassen", lambda a, b: multiplied.append(len(a) * b.shape[1]) or strassen(a, b))
    found = hard_negatives._find_positives(6, (16, 32), 5)(table, table.slice(0, 80))
    assert found.num_rows == 80 * 5
    assert sum(multiplied) == 80 * 50


def test_windows_below_zero_and_scores_on_their_edges(spark):
    rows = [(0, 0, [10, 0]), (5, 0, [10, 0]), (10, 0, [-10, 0]), (1, 1, [5, 0]), (2, 1, [4, 9]), (3, 1, [9, 5]), (4, 1, [10, 5]), (6, 1, [-5, 0]), (7, 1, [-8, 0])]
    vectors = spark.createDataFrame(rows, "vec_id long, label int, vector array<int>")
    got = hard_negatives.mine_hard_negatives(vectors, F.col("vec_id") % 5 == 0, low=50, high=90)
    want = [(a, p, k + 1, n, 100, s) for a, p in ((0, 5), (5, 0)) for k, (n, s) in enumerate([(3, 90), (1, 50)])]
    assert sorted(tuple(r) for r in got.collect()) == want


def test_unusable_embeddings_take_no_part(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 0.5], 1), (1, [1.0, 0.5], 1), (2, [0.9, 0.2], 2), (3, [nan, 1.0], 2), (4, [inf, 1.0], 2), (5, [None, 1.0], 2), (6, None, 2)]
    got = hard_negatives.hard_negatives_report(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")).collect()
    assert [tuple(r) for r in got] == [(0, 1, 1, 2, 256 * 256 + 128 * 128, 230 * 256 + 51 * 128)]


def test_products_that_could_overflow_are_refused(spark):
    rows = [(k, k % 2, [2**40, 1]) for k in range(4)]
    with pytest.raises(Exception, match="too large"):
        hard_negatives.mine_hard_negatives(spark.createDataFrame(rows, "vec_id long, label int, vector array<long>"), F.lit(True)).collect()
