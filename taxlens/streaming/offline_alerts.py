"""Alerts when a monitored outlet stops showing activity, and clears when it returns.

Device updates stream in, each with the time of an outlet's activity and the time it arrived. A table keeps the latest
known activity of each outlet and whether an alert is open; every micro-batch publishes its next version together with the
events it gives rise to:

* a gap of more than `silence` days between two activity times raises OFFLINE at its end and ONLINE at the next activity;
* an outlet whose latest activity lies more than `silence` days before the newest arrival raises OFFLINE;
* newer activity clears an open alert, however late it arrives.

Activity older than what is known already changes nothing. State and events are committed at once and carry the number of the
micro-batch, so a batch replayed after a failure is not counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from taxlens.functions.columns import FRESH_DAYS
from taxlens.operators.sets import deal_by_key
from taxlens.plans.outlets import monitored_outlets
from taxlens.schemas import INPUT_SCHEMAS
from taxlens.sinks import fs
from taxlens.sinks.snapshots import atomic_publish, committed_versions, current_version, version_path
from taxlens.streaming.keyed_table import file_limit

ALERT_SCHEMA = "nopd string, event string, event_time timestamp_ntz, last_activity timestamp_ntz"
STATE_SCHEMA = "nopd string, last_activity timestamp_ntz, alerted boolean, clock timestamp_ntz, batch long"


def follow_activity(state: DataFrame, updates: DataFrame, batch: int = 0, silence_days: int = FRESH_DAYS) -> tuple[DataFrame, DataFrame]:
    """The state and the events after a batch of `updates` (nopd, active_at, received_at).

    `state` has the columns of STATE_SCHEMA. Rows without an outlet or activity time only move the clock.
    """
    silence = F.make_dt_interval(F.lit(silence_days))
    arrived, n_updates = updates.agg(F.max("received_at"), F.count(F.lit(1))).first()
    before, n_known = state.agg(F.max("clock"), F.count(F.lit(1))).first()
    times = [t for t in (arrived, before) if t is not None]
    clock = F.lit(max(times, default=None)).cast("timestamp_ntz")
    known = state.select("nopd", F.col("last_activity").alias("known"))
    dated = updates.where("nopd IS NOT NULL AND active_at IS NOT NULL").select("nopd", "active_at")
    # One row per outlet and day: no gap lies inside a day. The hash join holds the known outlets of a task, and sorts no updates.
    news = (
        deal_by_key(dated, "nopd", n_updates).join(known.hint("shuffle_hash"), "nopd", "left").where("known IS NULL OR active_at > known")
        .groupBy("nopd", F.to_date("active_at")).agg(F.min("active_at").alias("first"), F.max("active_at").alias("last"))
        .select("nopd", "first", "last", F.lit(None).cast("boolean").alias("alerted"))
    )
    kept = state.select("nopd", F.col("last_activity").alias("first"), F.col("last_activity").alias("last"), "alerted")
    outlet = Window.partitionBy("nopd").orderBy("last")
    rows = deal_by_key(kept.unionByName(news), "nopd", n_updates + n_known).select(
        "*", F.lag("last").over(outlet).alias("before"), F.lag("alerted").over(outlet).alias("was_alerted"), F.lead("last").over(outlet).isNull().alias("newest")
    )
    is_news = F.col("alerted").isNull()
    returned = is_news & F.coalesce("was_alerted", F.lit(False))
    gap = is_news & ~returned & (F.col("first") > F.col("before") + silence)
    silent = F.col("newest") & (F.col("last") + silence < clock)
    event = lambda test, name, at, last: F.when(test, F.struct(F.lit(name).alias("event"), at.alias("event_time"), last.alias("last_activity")))
    events = F.array_compact(F.array(
        event(gap, "OFFLINE", F.col("before") + silence, F.col("before")),
        event(gap | returned, "ONLINE", F.col("first"), F.col("first")),
        event(silent & ~F.coalesce("alerted", F.lit(False)), "OFFLINE", F.col("last") + silence, F.col("last")),
    ))
    after = rows.where("newest").select(
        "nopd", F.col("last").alias("last_activity"), F.coalesce(silent, F.lit(False)).alias("alerted"), clock.alias("clock"), F.lit(batch).cast("long").alias("batch")
    )
    return after, rows.select("nopd", F.inline(events))


def _read_part(spark: SparkSession, target: str, versions: list[int], part: str, schema: str) -> DataFrame:
    """Rows of one part of the table's versions; a version without any has no folder for it."""
    folders = [f"{version_path(target, v)}/part={part}" for v in versions]
    folders = [f for f in folders if fs.exists(spark, f)]
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def alert_writer(outlets: DataFrame, target: str, silence_days: int = FRESH_DAYS):
    """A `foreachBatch` function that follows the activity of monitored outlets in the table at `target`."""

    def write(updates: DataFrame, batch: int) -> None:
        spark = updates.sparkSession
        version = current_version(spark, target)
        state = _read_part(spark, target, [] if version is None else [version], "state", STATE_SCHEMA)
        done = state.agg(F.max("batch")).first()[0]
        if done is not None and done >= batch:
            return
        monitored = monitored_outlets(outlets).select("nopd").distinct()
        after, events = follow_activity(state, updates.join(monitored.hint("shuffle_hash"), "nopd", "left_semi"), batch, silence_days)
        both = after.withColumn("part", F.lit("state")).unionByName(events.withColumn("part", F.lit("event")), allowMissingColumns=True)
        atomic_publish(both, target, partition_by=["part"])

    return write


def run_offline_alerts(
    spark: SparkSession, source: str, outlets: DataFrame, target: str, checkpoint: str, files_per_batch: int | None = None
) -> DataFrame:
    """Process the device updates under `source` that have arrived; return every alert event so far."""
    query = (
        spark.readStream.schema(INPUT_SCHEMAS["device_updates"]).options(**file_limit(files_per_batch)).parquet(source)
        .writeStream.foreachBatch(alert_writer(outlets, target)).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    )
    query.awaitTermination()
    return _read_part(spark, target, committed_versions(spark, target), "event", ALERT_SCHEMA)
