"""Length buckets and token-budget batches with the least padding.

The lengths of all documents form one histogram. A dynamic programme over it
chooses the bucket boundaries that pad the fewest tokens when every document is
padded to the boundary of its bucket. Inside a bucket, documents fill batches of a
fixed token budget.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def best_boundaries(edges: Sequence[int], counts: Sequence[int], buckets: int) -> list[int]:
    """At most `buckets` of the ascending `edges`, the last included, that minimise the padding of `counts` documents."""
    edges, total = [int(e) for e in edges], [0, *accumulate(int(c) for c in counts)]
    n = len(edges)
    if n == 0:
        return []
    # Padding differs from the padded size by a constant, the sum of the lengths.
    best = [edge * t for edge, t in zip(edges, total[1:], strict=True)]
    choices = []
    for _ in range(min(buckets, n) - 1):
        before, best, chosen = [0, *best], [], []
        # The last bucket up to an edge begins at the i with the least before[i] - edge * total[i]. That i lies on
        # the lower hull of the points (total, before), and further on for each longer edge.
        hull, least = [], 0
        for j, edge in enumerate(edges):
            while len(hull) > least + 1:
                a, b = hull[-2:]
                if (before[j] - before[b]) * (total[b] - total[a]) > (before[b] - before[a]) * (total[j] - total[b]):
                    break
                hull.pop()
            hull.append(j)
            while least + 1 < len(hull) and before[hull[least + 1]] - edge * total[hull[least + 1]] < before[hull[least]] - edge * total[hull[least]]:
                least += 1
            chosen.append(hull[least])
            best.append(before[hull[least]] + edge * (total[j + 1] - total[hull[least]]))
        choices.append(chosen)
    at, picked = n, []
    for chosen in reversed(choices):
        picked.append(int(edges[at - 1]))
        at = int(chosen[at - 1])
        if at == 0:
            break
    else:
        picked.append(int(edges[at - 1]))
    return picked[::-1]


def pack_documents(
    docs: DataFrame, length: Column | None = None, buckets: int = 16, batch_tokens: int = 262_144, slice_rows: int = 50_000
) -> DataFrame:
    """One row per document: doc_id, n_tokens, padded_to, batch and place.

    `length` counts the tokens of a document; by default one per UTF-8 byte, as
    byte-level models read text. An empty or NULL text takes one place. `padded_to`
    names the bucket, `batch` numbers its batches from 0, and `place` counts inside the
    batch. A batch holds batch_tokens // padded_to documents, one at least, so a document
    above the budget forms a batch of its own.

    Documents are numbered inside slices of about `slice_rows` rows, whose offsets are
    then added up, so a bucket of any size is numbered by many tasks.
    """
    tokens = F.greatest(F.coalesce(F.octet_length("text") if length is None else length, F.lit(0)).cast("long"), F.lit(1))
    sized = docs.select("doc_id", tokens.alias("n_tokens"))
    histogram = sized.groupBy(F.col("n_tokens").alias("edge")).agg(F.count("*").alias("n")).orderBy("edge").collect()
    boundaries = best_boundaries([r.edge for r in histogram], [r.n for r in histogram], buckets)
    padded = F.lit(None).cast("long")
    for boundary in reversed(boundaries):
        padded = F.when(F.col("n_tokens") <= boundary, F.lit(boundary).cast("long")).otherwise(padded)
    slices = 1 + sum(r.n for r in histogram) // slice_rows
    placed = sized.withColumn("padded_to", padded).withColumn("_slice", F.pmod(F.xxhash64("doc_id", "n_tokens"), F.lit(slices)))
    sizes = placed.groupBy("padded_to", "_slice").agg(F.count("*").alias("_n"))
    before = Window.partitionBy("padded_to").orderBy("_slice")
    offsets = sizes.select("padded_to", "_slice", (F.sum("_n").over(before) - F.col("_n")).alias("_before"))
    inside = Window.partitionBy("padded_to", "_slice").orderBy("doc_id", "n_tokens")
    number = F.col("_before") + F.col("_in_slice") - 1
    room = F.greatest(F.floor(F.lit(batch_tokens) / F.col("padded_to")), F.lit(1))
    return (
        placed.withColumn("_in_slice", F.row_number().over(inside))
        .join(offsets, ["padded_to", "_slice"])
        .select("doc_id", "n_tokens", "padded_to", F.floor(number / room).alias("batch"), (number % room).alias("place"))
    )


def packing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bucket, batch and place of every document."""
    return pack_documents(spark.read.parquet(f"{data_dir}/documents.parquet"))
