"""How many outlets that paid in one month also paid in another, from one small summary per month.

A summary is a theta sketch of the outlets that paid: a sample of their hashes, of bounded size. Sketches of the same
month merge, and those of two months intersect, so the ledger is never read again for a month once summarised.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxlens.plans.autodebit import SUCCESS, ledger_rows
from taxlens.session import scratch_dir
from taxlens.sinks.snapshots import atomic_publish, list_versions, read_snapshot
from taxlens.sources.tables import read_table

#: A sketch keeps 2**15 hashes, 256 KB; shared outlets are then off by about 0.6 % of the outlets of both months (one standard error).
_SKETCH_BITS = 15


def paying_outlets(debits: DataFrame) -> DataFrame:
    """One sketch per tax month of the outlets with a successful debit; amounts and repeated rows play no part."""
    rows = ledger_rows(debits).where((F.col("status") == SUCCESS) & F.col("nop").isNotNull() & F.col("period").isNotNull())
    return rows.groupBy("period").agg(F.theta_sketch_agg("nop", _SKETCH_BITS).alias("outlets"))


def add_paying_outlets(debits: DataFrame, target: str) -> int:
    """Add ledger rows, new months or late ones of months stored before, to the summaries at `target`; returns the version."""
    summaries = paying_outlets(debits)
    if list_versions(debits.sparkSession, target):
        both = read_snapshot(debits.sparkSession, target).unionByName(summaries)
        summaries = both.groupBy("period").agg(F.theta_union_agg("outlets", _SKETCH_BITS).alias("outlets"))
    return atomic_publish(summaries, target)


def paying_outlet_retention(summaries: DataFrame) -> DataFrame:
    """Estimated outlets paying in both months, for each pair of months with an earlier `period_from`."""
    # One number per month; the sketches stay where they are.
    periods = [r.period for r in summaries.select("period").collect()]
    later = F.filter(F.lit(periods).cast("array<int>"), lambda p: p > F.col("period_from"))
    pairs = summaries.select(F.col("period").alias("period_from"), F.col("outlets").alias("earlier")).withColumn("period_to", F.explode(later))
    shared = F.theta_sketch_estimate(F.theta_intersection("earlier", "outlets")).cast("double")
    return pairs.join(summaries.withColumnRenamed("period", "period_to"), "period_to").select("period_from", "period_to", shared.alias("retained"))


def paying_outlet_retention_job(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Add the ledger to the summaries at `target` and answer every pair of months from them."""
    target = target or scratch_dir(spark, "paying-outlets")
    add_paying_outlets(read_table(spark, data_dir, "debits"), target)
    return paying_outlet_retention(read_snapshot(spark, target))
