"""Groups of linked documents: right labels, at a cost for the driver that does not grow with the links."""

import re
import time

from pyspark.sql import functions as F

from taxlens.llm import jaccard_join
from taxlens.llm.blocks import prepare
from taxlens.llm.components import whole_groups


def test_a_long_chain_is_one_group_and_its_size_estimate_stays_short(spark):
    links = spark.range(299).select(F.col("id").alias("u"), (F.col("id") + 1).alias("v"))
    prepare(links)
    groups = whole_groups(links)
    assert sorted(map(tuple, groups.collect())) == [(i, 0) for i in range(300)]
    assert groups._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() < 2**40


def test_near_duplicates_need_no_table_built_by_the_driver(spark):
    # Texts made up for the test: documents 0 and 1 differ in their last word only.
    words = " ".join(f"w{i}" for i in range(60))
    docs = spark.createDataFrame([(0, f"{words} a"), (1, f"{words} b"), (2, "something else that nobody wrote")], "doc_id long, text string")
    found = jaccard_join.near_duplicates(docs)
    execution = found._jdf.queryExecution()
    assert execution.executedPlan().execute().count() == 3
    assert "BroadcastExchange" not in execution.executedPlan().toString()
    assert {r.doc_id: r.component_id for r in found.collect()} == {0: 0, 1: 0, 2: 2}


def test_near_duplicates_free_their_shuffle_files_step_by_step(spark, monkeypatch):
    # Texts made up for the test: each document shares all but its last word with nine others.
    docs = spark.range(100).selectExpr("id AS doc_id", "concat_ws(' ', transform(sequence(1, 40), i -> concat(id % 10, 'w', i)), id) AS text")

    def shuffles():
        files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles().mkString("\n")
        return set(re.findall(r"/shuffle_(\d+)_", files))

    # Steps that are still referred to keep their files from being collected as garbage.
    steps, checkpoint = [], type(docs).checkpoint
    monkeypatch.setattr(type(docs), "checkpoint", lambda self: steps.append(self) or checkpoint(self))
    before = shuffles()
    found = jaccard_join.near_duplicates(docs)
    deadline = time.time() + 10  # files are removed in the background, and a task that was no longer needed may leave some
    while len(shuffles() - before) >= len(steps) and time.time() < deadline:
        time.sleep(0.2)
    assert len(shuffles() - before) < len(steps)
    assert {r.doc_id: r.component_id for r in found.collect()} == {i: i % 10 for i in range(100)}
