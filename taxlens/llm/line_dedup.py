"""Removal of lines that other documents already hold.

Lines are compared by a key: white space stripped at both ends and A-Z in lower
case. A key of `min_chars` code points or more that occurs in `min_docs`
documents or more keeps its lines only in the smallest document id holding it.
Only hashes of lines are shuffled by key; texts move once, to meet the positions
that they lose.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_SPACES = " \t\n\x0b\x0c\r"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def _key(line: Column) -> Column:
    stripped = F.btrim(line, F.lit(_SPACES))
    # lower() is much faster, and the same on pure ASCII.
    return F.when(F.octet_length(stripped) == F.char_length(stripped), F.lower(stripped)).otherwise(
        F.translate(stripped, _UPPER, _UPPER.lower())
    )


def drop_repeated_lines(docs: DataFrame, min_chars: int = 10, min_docs: int = 2) -> DataFrame:
    """`docs` (doc_id, text, any other columns) with the repeated lines gone from `text`.

    Adds `n_lines` (before dropping) and `n_dropped`; input columns of these names
    are replaced. A NULL or empty text is one empty line. Copies of a line inside the
    document that keeps it all stay. Rows that share a doc_id count as one document.
    A row without a doc_id neither loses lines nor makes others lose them.
    """
    lines = F.split(F.coalesce("text", F.lit("")), "\n", -1)
    # With the id, this tells apart rows that share an id but not a text.
    base = docs.drop("n_lines", "n_dropped").withColumn("_row", F.xxhash64("text"))
    keyed = (
        base.where(F.col("doc_id").isNotNull())
        .select("doc_id", "_row", F.posexplode(lines).alias("_pos", "_line"))
        .select("doc_id", "_row", "_pos", _key(F.col("_line")).alias("_key"))
        .where(F.char_length("_key") >= min_chars)
        .select("doc_id", "_row", "_pos", F.xxhash64("_key").alias("_h1"), F.hash("_key").alias("_h2"))
    )
    holders = keyed.groupBy("_h1", "_h2")
    if min_docs <= 2:
        shared = holders.agg(F.min("doc_id").alias("_first"), F.max("doc_id").alias("_last")).where("_first < _last")
    else:
        shared = (
            keyed.select("_h1", "_h2", "doc_id").distinct().groupBy("_h1", "_h2")
            .agg(F.min("doc_id").alias("_first"), F.count("*").alias("_docs"))
            .where(F.col("_docs") >= min_docs)
        )
    lost = (
        keyed.join(shared.select("_h1", "_h2", "_first"), ["_h1", "_h2"])
        .where(F.col("doc_id") > F.col("_first"))
        .groupBy("doc_id", "_row")
        .agg(F.collect_set("_pos").alias("_lost"))
    )
    parts = base.join(lost, ["doc_id", "_row"], "left").withColumn("_lines", lines)
    stay = F.array_except(F.sequence(F.lit(0), F.size("_lines") - 1), F.col("_lost"))
    kept = F.array_join(F.transform(stay, lambda i: F.get("_lines", i)), "\n")
    others = [c for c in docs.columns if c not in ("text", "n_lines", "n_dropped")]
    return parts.select(
        *others,
        F.when(F.col("_lost").isNull(), F.col("text")).otherwise(kept).alias("text"),
        F.size("_lines").cast("long").alias("n_lines"),
        F.coalesce(F.size("_lost"), F.lit(0)).cast("long").alias("n_dropped"),
    ).select(*docs.drop("n_lines", "n_dropped").columns, "n_lines", "n_dropped")


def line_dedup_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: lines before, lines dropped and the SHA-256 of the text that stays."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return drop_repeated_lines(docs).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256")
    )
