"""Bounded, repeatable training samples."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def is_held_out(doc_id: Column) -> Column:
    """Whether a document is kept for measuring a classifier: a third of all ids."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))


def per_class(rows: DataFrame, label: str, most: int, slices: int = 16) -> DataFrame:
    """At most `most` rows of each value of `label`, chosen by a hash of the doc_id.

    Each slice of a label picks its own first rows, so the task that picks among them reads
    `slices` * `most` rows at most, however many rows share the label.
    """
    order = F.xxhash64("doc_id"), F.col("doc_id")
    for keys in ([label, F.pmod(order[0], F.lit(slices))], [label]):
        place = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
        rows = rows.withColumn("_n", place).where(F.col("_n") <= most).drop("_n")
    return rows
