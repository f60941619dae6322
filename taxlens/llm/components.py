"""Groups of documents connected by links.

The driver's memory must not grow with the number of joins or steps. So every join is a
merge join: Spark would broadcast small sides, each of which the driver builds first, in a
thread of its own. And labels are stored and read back after each step, which gives the planner their
true size. A checkpoint would keep the estimate of the joins behind it, a number many
times as long after every step.
"""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxlens.session import scratch_dir


def merge_join(left: DataFrame, right: DataFrame, on: str | list[str], how: str = "inner") -> DataFrame:
    """An equi-join for which the driver builds no table, however small a side is."""
    return left.join(right.hint("merge"), on, how)


def _stored(df: DataFrame, folder: str) -> DataFrame:
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def _both_ways(links: DataFrame) -> DataFrame:
    return links.select("u", "v").unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))


def _lowest_neighbour(edges: DataFrame) -> DataFrame:
    return edges.groupBy(F.col("u").alias("node")).agg(F.min("v").alias("beside")).select("node", F.least("node", "beside").alias("label"))


def _pass_on(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Each node with the least label among itself, its neighbours and the node that its label names; `old` is the one before."""
    beside = merge_join(edges, labels.toDF("v", "label"), "v").groupBy(F.col("u").alias("node")).agg(F.min("label").alias("beside"))
    jump = labels.toDF("label", "jump")
    return merge_join(merge_join(labels, beside, "node"), jump, "label").select("node", F.col("label").alias("old"), F.least("label", "beside", "jump").alias("label"))


def partial_groups(links: DataFrame) -> DataFrame:
    """node and label of all nodes in `links` (u, v): equal labels mean one group, but a group may still have several labels."""
    edges = _both_ways(links)
    return _pass_on(edges, _lowest_neighbour(edges)).select("node", "label")


def whole_groups(links: DataFrame) -> DataFrame:
    """node and label of all nodes in `links` (u, v); the label is the smallest node that can be reached."""
    work = scratch_dir(links.sparkSession, "groups")
    edges = _stored(_both_ways(links).distinct(), f"{work}/edges")
    labels = _lowest_neighbour(edges)
    for step in itertools.count():
        # One pass a job: a second one would hold the plan of the first three times.
        passed = _stored(_pass_on(edges, labels), f"{work}/labels-{step}")
        labels = passed.select("node", "label")
        if passed.where("label < old").isEmpty():
            return labels
