"""Merge of payment extracts into the payment table.

The payment table is a snapshot table with one row per `payment_id`. A merge publishes its next version, in which
the batch's rows replace those with the same id. Redelivered payments are identical rows, so a batch is first reduced to
one row per id; merging the same batch again, or resuming after a stop,
leaves the same rows.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from taxlens.functions.columns import conform_types
from taxlens.schemas import INPUT_SCHEMAS
from taxlens.session import scratch_dir
from taxlens.sinks.snapshots import merge_by_key, read_snapshot
from taxlens.sources.tables import read_table

PAYMENT_TABLE = INPUT_SCHEMAS["payments"]


def upsert_payments(spark: SparkSession, batches: Iterable[DataFrame], target: str) -> DataFrame:
    """Merge each batch into the payment table at `target`, in order; returns the current table."""
    for batch in batches:
        incoming = conform_types(batch, PAYMENT_TABLE).dropDuplicates(["payment_id"])
        merge_by_key(incoming, target, ["payment_id"])
    return read_snapshot(spark, target, PAYMENT_TABLE)


def upsert_payments_job(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Merge the payment extract into a fresh table, then merge it again: the rerun changes nothing."""
    target = target or scratch_dir(spark, "payments")
    payments = read_table(spark, data_dir, "payments")
    upsert_payments(spark, [payments], target)
    return upsert_payments(spark, [payments], target)
