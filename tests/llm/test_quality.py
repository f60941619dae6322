"""The quality classifier: figures, trees and accuracy on held-out documents."""

import numpy as np
from pyspark.sql import functions as F

from taxlens.llm import quality
from taxlens.llm.arrays import text_bytes

import pyarrow as pa


def test_figures_of_small_texts():
    data, offsets = text_bytes(pa.array(["Ab c!", None, "one one\none one\nTwo", "é"]))
    got = quality.statistics(data, offsets)
    assert got[0, :2].tolist() == [0.4, 0.2] and not got[1].any()
    words, lines = got[:, 14], got[:, 17]
    assert words.tolist() == [1, 0, 0.4, 1] and np.allclose(lines, [1, 0, 2 / 3, 1])


def test_trees_learn_a_rule_of_two_figures():
    rng = np.random.default_rng(1)
    figures = rng.normal(size=(3000, 4))
    labels = ((figures[:, 0] > 0.3) ^ (figures[:, 2] > -0.2)).astype(float)
    model = quality.boost(figures[:2000], labels[:2000])
    assert ((model.chance(figures[2000:]) > 0.5) == labels[2000:]).mean() > 0.97
    # The flat arrays lead each row to the leaf that a plain walk finds.
    margin = model.bias
    for features, cuts, values in zip(model.features, model.cuts, model.values, strict=True):
        node = 0
        while node < len(features):
            node = 2 * node + 1 + (figures[7, features[node]] > cuts[node])
        margin += values[node - len(features)]
    assert np.isclose(model.chance(figures[7:8])[0], 1 / (1 + np.exp(-margin)))


def test_quality_on_held_out_rows(spark, small_dir):
    medium = small_dir.replace("sf0.001", "sf0.1")
    labels = spark.read.parquet(f"{medium}/labels.parquet").select("doc_id", "quality")
    rows = quality.quality_report(spark, medium).where("held_out").join(labels, "doc_id").collect()
    good, bad = [r.predicted for r in rows if r.quality == 1], [r.predicted for r in rows if r.quality == 0]
    assert sum(good) > 0.97 * len(good) and sum(bad) < 0.2 * len(bad)


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, "x"), (1, "", "x"), (None, "a " * 300_000, "x"), (2, "!!!", None)], "doc_id long, text string, quality_score string")
    labels = spark.createDataFrame([(1, 1), (1, 0), (None, 1), (7, 1), (2, None)], "doc_id long, quality int")
    model = quality.train(docs, labels)
    got = quality.score_quality(docs, model)
    assert got.columns == docs.columns and all(0 <= r.quality_score <= 1 for r in got.collect())
    assert quality.score_quality(docs.limit(0), model).collect() == []
    unlearnt = quality.train(docs, labels.limit(0))
    assert {r.quality_score for r in quality.score_quality(docs, unlearnt).collect()} == {0.5}
