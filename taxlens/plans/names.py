"""Taxpayers registered under different ids with the same name, or names one typing error apart."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxlens.sources.tables import read_table


def _name_pairs(names: DataFrame) -> DataFrame:
    """Pairs of different names that one insertion, deletion or replacement turns into one another.

    Two such names become equal when at most one character is left out of each. So every name is listed
    under itself and under all it can become by losing one character, and only names that meet there are compared.
    A list holds no more names than there are ways to put one character into a text, however many names there are.
    """
    place = F.sequence(F.lit(0), F.char_length("name"))
    # Leaving out the character after the last one leaves the name as it is.
    shorter = F.transform(place, lambda k: F.xxhash64(F.concat(F.substr("name", F.lit(1), k), F.substr("name", k + 2))))
    lists = names.select("name", F.explode(F.array_distinct(shorter)).alias("key")).groupBy("key").agg(F.collect_set("name").alias("names"))
    pairs = (
        lists.where(F.size("names") > 1).select("names", F.explode("names").alias("name_a"))
        .select("name_a", F.explode(F.filter("names", lambda n: n > F.col("name_a"))).alias("name_b")).distinct()
    )
    return pairs.where(F.levenshtein("name_a", "name_b", 1) == 1)


def similar_taxpayer_names(taxpayers: DataFrame) -> DataFrame:
    """One row per pair of taxpayer ids with names at most one character apart: npwpd_a < npwpd_b, and edits (0 or 1).

    Names are compared in lower case and by their letters and digits alone; names without any are ignored. An id
    with several names counts with the closest one.
    """
    plain = F.regexp_replace(F.lower("nama_wajib_pajak"), r"[^\p{L}\p{Nd}]", "")
    holders = taxpayers.where("npwpd IS NOT NULL").select("npwpd", plain.alias("name")).where("name != ''").distinct()
    a, b = (holders.select(F.col("npwpd").alias(f"npwpd_{x}"), F.col("name").alias(f"name_{x}")) for x in "ab")
    same = a.join(b, F.col("name_a") == F.col("name_b")).where("npwpd_a < npwpd_b").select("npwpd_a", "npwpd_b", F.lit(0).alias("edits"))
    close = (
        _name_pairs(holders.select("name").distinct()).join(a, "name_a").join(b, "name_b").where("npwpd_a != npwpd_b")
        .select(F.least("npwpd_a", "npwpd_b").alias("npwpd_a"), F.greatest("npwpd_a", "npwpd_b").alias("npwpd_b"), F.lit(1).alias("edits"))
    )
    return same.unionByName(close).groupBy("npwpd_a", "npwpd_b").agg(F.min("edits").alias("edits"))


def similar_taxpayer_names_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return similar_taxpayer_names(read_table(spark, data_dir, "taxpayers"))
