"""Connected components of a large undirected graph, as iterated DataFrame joins.

Edges come from grouping: all nodes sharing a value are linked to the group's
smallest node (a star), never to each other, so a value shared by a third of
all nodes yields as many edges as members, not their square.

Components are found by min-label propagation with pointer jumping: each round
every node takes the smallest label among itself and its neighbours, then the
label of its label. Labels only decrease and converge to the smallest node of
the component; pointer jumping halves chain lengths, so long chains need few
rounds. Each round's labels are stored in the work folder and read back, which
cuts the lineage and gives the planner their true size. A checkpoint would keep
the estimate of the joins behind it, a number twice as long after every round.
Every join is a merge join: stored ids look small enough to broadcast when the
table that the driver would have to build of them is many times larger.
"""

from __future__ import annotations

import itertools
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxlens.session import scratch_dir


def _stored(df: DataFrame, folder: str) -> DataFrame:
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def star_edges(members: DataFrame, node: str, value: str) -> DataFrame:
    """Link every node to the smallest node sharing its non-NULL `value`."""
    rows = members.select(F.col(node).alias("u"), F.col(value).alias("g")).where(
        F.col("u").isNotNull() & F.col("g").isNotNull()
    ).distinct()
    hubs = rows.groupBy("g").agg(F.min("u").alias("hub"))
    return rows.join(hubs.hint("merge"), "g").where(F.col("u") != F.col("hub")).select("u", F.col("hub").alias("v"))


def connected_components(nodes: DataFrame, edge_sets: Sequence[DataFrame]) -> DataFrame:
    """Label every node with the smallest node of its component.

    `nodes` has one column `node`; each edge set has columns `u`, `v`.
    Returns `node`, `label`.
    """
    spark = nodes.sparkSession
    work = scratch_dir(spark, "components")
    edges = None
    for e in edge_sets:
        both = e.select("u", "v").unionByName(e.select(F.col("v").alias("u"), F.col("u").alias("v")))
        edges = both if edges is None else edges.unionByName(both)
    edges = _stored(edges.distinct(), f"{work}/edges")
    labels = nodes.select(F.col("node"), F.col("node").alias("label")).distinct()
    for turn in itertools.count():
        neighbour_min = edges.join(labels.select(F.col("node").alias("v"), "label").hint("merge"), "v").groupBy(
            F.col("u").alias("node")
        ).agg(F.min("label").alias("nlabel"))
        stepped = labels.join(neighbour_min.hint("merge"), "node", "left").select(
            "node",
            F.col("label").alias("old"),
            F.least(F.col("label"), F.coalesce(F.col("nlabel"), F.col("label"))).alias("label"),
        )
        jumps = stepped.select(F.col("node").alias("label"), F.col("label").alias("jump"))
        jumped = stepped.join(jumps.hint("merge"), "label", "left").select(
            "node", "old", F.least(F.col("label"), F.coalesce(F.col("jump"), F.col("label"))).alias("label")
        )
        jumped = _stored(jumped, f"{work}/labels-{turn}")
        labels = jumped.select("node", "label")
        if jumped.where(F.col("label") != F.col("old")).isEmpty():
            return labels
