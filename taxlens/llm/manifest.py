"""A Merkle manifest of a dataset: one digest that stands for every row, and a proof for each.

Rows are the leaves of one hash tree per group (here: language), and the roots of these trees
are the leaves of a last one. Nodes are labelled with the interval of leaf ranks they cover. A node's
parent is the one on the next level whose interval contains its own; the two are joined on the
interval's place among those of its level, so a key has no more rows than a parent has children,
however many rows share a group. What a parent covers outside a node's own interval are its siblings.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from taxlens.session import scratch_dir

#: Children of a node, but for the last one of a level, which may have fewer.
FAN_OUT = 8
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def row_digest(values: Sequence[Column]) -> Column:
    """SHA-256 of a row: each value as its length in bytes, a colon and its text, and `-` for NULL."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def fold(digest: Column, steps: Column) -> Column:
    """The root that a leaf digest leads to with the siblings of its proof."""
    return F.aggregate(steps, digest, lambda own, s: F.sha2(F.concat(s["left"], own, s["right"]), 256))


def _stored(rows: DataFrame, folder: str) -> DataFrame:
    rows.write.parquet(folder)
    return rows.sparkSession.read.parquet(folder)


def _ranked(leaves: DataFrame, order: Sequence[str], folder: str) -> DataFrame:
    """Leaves with `first` and `last`, both their rank in their tree, and the tree's `size`.

    Sorted over all tasks by ranges of values; each task counts its own rows, and only these counts are summed up.
    """
    ordered = leaves.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    # The id holds the number of the task above 33 bits for the row inside it.
    placed = _stored(ordered.withColumn("at", F.monotonically_increasing_id()), folder).withColumn("task", F.shiftright("at", 33))
    tree = Window.partitionBy("tree")
    runs = (
        placed.groupBy("tree", "task")
        .agg(F.count("*").alias("rows"), F.min("at").alias("start"))
        .withColumn("before", F.sum("rows").over(tree.orderBy("task")) - F.col("rows"))
        .select("tree", "task", (F.col("before") - F.col("start")).alias("shift"), F.sum("rows").over(tree).alias("size"))
    )
    rank = F.col("at") + F.col("shift")
    return placed.join(runs, ["tree", "task"]).withColumn("first", rank).withColumn("last", rank).drop("at", "task", "shift")


def _levels(leaves: DataFrame, folder: str) -> list[DataFrame]:
    """The nodes above the leaves, level by level up to the roots, with the labels and digests of their children."""
    widest = leaves.agg(F.max("size")).first()[0] or 0
    levels, below, width = [], leaves, 1
    while width < widest:
        children = F.array_sort(F.collect_list(F.struct("first", "last", "digest")))
        nodes = (
            below.where(F.col("size") > width)
            .groupBy("tree", "size", F.floor(F.col("first") / (width * FAN_OUT)).alias("place"))
            .agg(children.alias("children"))
            .select(
                "tree", "size", "children",
                F.col("children")[0]["first"].alias("first"),
                F.element_at("children", -1)["last"].alias("last"),
                F.sha2(F.array_join(F.transform("children", lambda c: c["digest"]), ""), 256).alias("digest"),
            )
        )
        width *= FAN_OUT
        below = _stored(nodes, f"{folder}/{width}")
        levels.append(below)
    return levels


def _with_proofs(leaves: DataFrame, levels: list[DataFrame]) -> DataFrame:
    """Leaves with the `root` of their tree and the `steps` to it: the siblings left and right of each node on the way."""
    no_steps = F.array().cast("array<struct<left:string,right:string>>")
    above = None
    for height, nodes in reversed([*enumerate([leaves, *levels])]):
        if above is None:
            nodes = nodes.withColumn("steps", no_steps).withColumn("root", F.col("digest"))
        else:
            width = FAN_OUT ** (height + 1)
            bucket = lambda rows: F.floor(rows["first"] / width)
            inside = (nodes["first"] >= above["first"]) & (nodes["last"] <= above["last"])
            beside = lambda test: F.array_join(F.transform(F.filter(above["children"], test), lambda c: c["digest"]), "")
            step = F.struct(
                beside(lambda c: c["last"] < nodes["first"]).alias("left"), beside(lambda c: c["first"] > nodes["last"]).alias("right")
            )
            # A node without a parent is the root of its tree.
            nodes = nodes.join(above, (nodes["tree"] == above["tree"]) & (bucket(nodes) == bucket(above)) & inside, "left").select(
                *(nodes[c] for c in nodes.columns),
                F.when(above["root"].isNull(), no_steps).otherwise(F.concat(F.array(step), above["steps"])).alias("steps"),
                F.coalesce(above["root"], nodes["digest"]).alias("root"),
            )
        above = nodes
    return above


def build_manifest(docs: DataFrame, group: str = "lang", key: str = "doc_id", fields: Sequence[str] = FIELDS, keep: Sequence[str] = ()) -> DataFrame:
    """One row per row of `docs`: `key`, `group`, the columns in `keep`, and leaf, subroot, root and steps.

    `leaf` is the digest of `fields`, `subroot` the root of the row's group, `root` that of the dataset, and
    `steps` the proof: array of (left, right), the digests beside the path from leaf to root. Leaves ascend by
    `key`, NULL first; rows that share a key are leaves of their own, in the order of their digests. Groups ascend by
    the bytes of their name, and rows with a NULL group form the first one. An empty table has no rows and no root.
    """
    folder = scratch_dir(docs.sparkSession, "manifest")
    entry = F.struct(*(F.col(c) for c in dict.fromkeys([key, group, *keep])))
    # The mark keeps a NULL group apart from an empty name, and before it.
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    rows = docs.select(entry.alias("entry"), F.col(key).alias("key"), tree.alias("tree"), row_digest([F.col(c) for c in fields]).alias("digest"))
    # Texts are read and hashed once; what follows handles digests.
    leaves = _ranked(_stored(rows, f"{folder}/digests"), ["key", "digest"], f"{folder}/leaves").drop("key")
    levels = _levels(leaves, f"{folder}/nodes")

    tops = [nodes.where(F.col("size") <= FAN_OUT**height).select("tree", "digest") for height, nodes in enumerate([leaves, *levels])]
    subroots = tops[0]
    for nodes in tops[1:]:
        subroots = subroots.unionByName(nodes)
    subroots = subroots.select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest")
    heads = _ranked(subroots, ["name"], f"{folder}/groups")
    # Written, so that its size is known when the rows are joined with it.
    heads = _stored(_with_proofs(heads, _levels(heads, f"{folder}/group-nodes")).select(
        F.col("name").alias("tree"), F.col("root").alias("top"), F.col("steps").alias("top_steps")
    ), f"{folder}/heads")
    return _with_proofs(leaves, levels).join(heads, "tree").select(
        "entry.*", F.col("digest").alias("leaf"), F.col("root").alias("subroot"), F.col("top").alias("root"), F.concat("steps", "top_steps").alias("steps")
    )


def audit_received(docs: DataFrame) -> DataFrame:
    """Whether each document arrived as it was sent: `docs` with the columns in FIELDS and `received_text`.

    The manifest is that of the documents as sent. Each row as received is hashed anew and folded with its proof.
    """
    received = row_digest([F.col("received_text" if c == "text" else c) for c in FIELDS])
    rows = build_manifest(docs.select(*FIELDS, received.alias("received")), keep=["received"])
    beside = F.array_join(F.transform("steps", lambda s: F.concat(s["left"], s["right"])), "")
    return rows.select(
        "doc_id", "leaf", "subroot", "root", F.sha2(beside, 256).alias("proof_sha256"), fold(F.col("received"), F.col("steps")).alias("folded_root")
    ).withColumn("verified", F.col("folded_root") == F.col("root"))
