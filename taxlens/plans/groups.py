"""Outlets linked through a shared owner or a shared device address.

Two outlets belong together when an outlet row of each names the same
taxpayer, or an active device of each has the same address; chains of such
links form one group. This finds owners running many outlets and devices
registered to several outlets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxlens.operators.graph import connected_components, star_edges
from taxlens.operators.sets import union_registries
from taxlens.plans.locations import read_registries
from taxlens.sources.tables import read_table


def shared_device_groups(outlets: DataFrame, registries: list[DataFrame]) -> DataFrame:
    """One row per outlet in a group of two or more, with the group's smallest id and size."""
    devices = union_registries(registries)
    edges = [star_edges(outlets, "nopd", "npwpd"), star_edges(devices, "nopd", "iphost")]
    both = edges[0].unionByName(edges[1])
    # An outlet without a link is in no group.
    nodes = both.select(F.col("u").alias("node")).unionByName(both.select(F.col("v").alias("node"))).distinct()
    labels = connected_components(nodes, edges)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("group_size"))
    return labels.join(sizes.hint("merge"), "label").where(F.col("group_size") >= 2).select(
        F.col("node").alias("nopd"), F.col("label").alias("group_id"), F.col("group_size").cast("bigint")
    )


def shared_device_groups_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return shared_device_groups(read_table(spark, data_dir, "outlets"), read_registries(spark, data_dir))
