"""Offline report: monitored open outlets whose location status is known and not online.

Each outlet is paired with its location rows whose status is set and not 1,
then given its latest open-month activity, owner name and agent times, all
optional. Rows are de-duplicated on the raw columns before the labels are
applied, so identical labelled rows may remain.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxlens.functions.columns import (
    BUSINESS_TYPE_LABELS,
    COLLECTION_METHOD_LABELS,
    audit_stamps,
    conform_types,
    decode_labels,
    first_available,
)
from taxlens.functions.periods import DEFAULT_AS_OF, as_of_literal, parse_as_of
from taxlens.operators.aggregates import distinct_then_project
from taxlens.operators.filters import exclude_closed, known_offline, monitored_only
from taxlens.operators.joins import left_lookup
from taxlens.plans.locations import _location_inputs, latest_activity, outlet_locations, refresh_status
from taxlens.schemas import OFFLINE, with_leading
from taxlens.sinks.partitions import read_runs, write_runs
from taxlens.sinks.snapshots import publish_report
from taxlens.sources.tables import read_table

OFFLINE_LABEL = "OFFLINE"

# The raw columns the report is de-duplicated on.
_DISTINCT_ON = [
    "nopd", "npwpd", "nama_objek_usaha", "nama_wajib_pajak", "alamat", "kode_sudin", "kode_jenis_usaha",
    "status_live", "ipaddress", "keterangan", "location_status", "agent_last_status", "location_last_status",
    "agent_last_data", "last_activity",
]


def offline_report(
    outlets: DataFrame,
    locations: DataFrame,
    taxpayers: DataFrame,
    agents: DataFrame,
    summary: DataFrame,
    as_of=DEFAULT_AS_OF,
    activity: DataFrame | None = None,
) -> DataFrame:
    """The labelled offline list for one run time.

    Lookups on the outlet id come first so they share one exchange on `nopd`;
    the taxpayer lookup on `npwpd` comes last. `activity` may pass in the
    run's `latest_activity` shared with the locations job.
    """
    # The report removes repeats at its end; removing them here keeps the joins small.
    base = monitored_only(exclude_closed(outlets)).distinct()
    location = locations.select(
        "nopd",
        "ipaddress",
        "keterangan",
        F.col("status").alias("location_status"),
        F.col("last_status").alias("location_last_status"),
    ).distinct()
    offline = known_offline(base, location, status="location_status")
    agent = agents.select(
        "nopd", F.col("last_status").alias("agent_last_status"), F.col("last_data").alias("agent_last_data")
    ).distinct()
    owner = taxpayers.select("npwpd", "nama_wajib_pajak").distinct()
    latest = (activity if activity is not None else latest_activity(summary, as_of)).select("nopd", "last_activity")
    joined = left_lookup(offline, [(latest, "nopd"), (agent, "nopd"), (owner, "npwpd")])
    out = distinct_then_project(
        joined,
        _DISTINCT_ON,
        [
            "nopd",
            "npwpd",
            "nama_objek_usaha",
            "nama_wajib_pajak",
            "alamat",
            "kode_sudin",
            decode_labels("kode_jenis_usaha", BUSINESS_TYPE_LABELS).alias("jenis_usaha"),
            decode_labels("status_live", COLLECTION_METHOD_LABELS).alias("jenis_penarikan"),
            "ipaddress",
            "keterangan",
            F.lit(OFFLINE_LABEL).alias("status"),
            F.col("agent_last_status").alias("last_availability"),
            first_available("agent_last_data", "last_activity").alias("last_reliable"),
        ],
    )
    return conform_types(audit_stamps(out, as_of), OFFLINE)


def _offline_inputs(spark: SparkSession, data_dir: str):
    outlets, registries, agents, summary = _location_inputs(spark, data_dir)
    return outlets, registries, agents, summary, read_table(spark, data_dir, "taxpayers")


def offline_for(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, refreshed: bool = False) -> DataFrame:
    outlets, registries, agents, summary, taxpayers = _offline_inputs(spark, data_dir)
    activity = latest_activity(summary, as_of)
    locations = outlet_locations(outlets, registries, agents, summary, as_of, activity)
    if refreshed:
        locations = refresh_status(locations, summary, as_of, activity)
    return offline_report(outlets, locations, taxpayers, agents, summary, as_of, activity)


def offline_report_job(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, target: str | None = None) -> DataFrame:
    return publish_report(offline_for(spark, data_dir, as_of), target)


def offline_report_after_refresh_job(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, target: str | None = None) -> DataFrame:
    """The offline report over locations whose online flags were refreshed from activity alone."""
    return publish_report(offline_for(spark, data_dir, as_of, refreshed=True), target)


def district_offline_summary(report: DataFrame) -> DataFrame:
    """Offline outlets and report rows per district office and business type."""
    return report.groupBy("kode_sudin", "jenis_usaha").agg(
        F.countDistinct("nopd").cast("bigint").alias("offline_outlets"),
        F.count(F.lit(1)).cast("bigint").alias("report_rows"),
    )


def district_offline_summary_job(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return district_offline_summary(offline_for(spark, data_dir, as_of))


# ---------------------------------------------------------------- history


def run_key(as_of) -> str:
    return parse_as_of(as_of).strftime("%Y%m%dT%H%M%S")


HISTORY = with_leading("run_at", "timestamp_ntz", OFFLINE)


def offline_history_append(spark: SparkSession, data_dir: str, run_times: Sequence, target: str) -> DataFrame:
    """Keep every run's offline list in a history table partitioned by run time.

    Each run replaces only its own partition (`run_time=<yyyyMMddTHHmmss>`), so
    rerunning a time, or restarting after a stop, stores each run exactly once.
    Returns the history rows of the given run times.
    """
    keys = []
    for t in run_times:
        report = offline_for(spark, data_dir, t).withColumn("run_at", as_of_literal(t))
        key = run_key(t)
        keys.append(key)
        write_runs(report.withColumn("run_time", F.lit(key)).select("run_time", *HISTORY.fieldNames()), target, "run_time", [key])
    return read_runs(spark, target, "run_time", keys, HISTORY)


DEFAULT_HISTORY_RUNS = [datetime(2024, 6, day) for day in range(14, 21)]


def offline_history_append_job(spark: SparkSession, data_dir: str, run_times: Sequence | None = None, target: str | None = None) -> DataFrame:
    from taxlens.session import scratch_dir

    target = target or scratch_dir(spark, "offline_history")
    return offline_history_append(spark, data_dir, run_times or DEFAULT_HISTORY_RUNS, target)
