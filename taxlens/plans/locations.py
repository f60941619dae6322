"""Outlet locations and online status.

The locations table lists every monitored open outlet that has a monitoring
agent, with its best-known coordinates, device address and an online flag.
Coordinates come from the agent, else from an active registry device, else
the placeholder; the flag is the agent's reported status, else whether the
outlet showed activity in the open month within the last two days. Every join
is on the outlet id, so each input is exchanged once by `nopd` and the joins
reuse that partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxlens.functions.columns import (
    COORDINATE_PLACEHOLDER,
    DEFAULT_LAST_STATUS_DAYS,
    NO_DEVICE_ADDRESS,
    conform_types,
    days_before,
    first_available,
    freshness_flag,
)
from taxlens.functions.periods import DEFAULT_AS_OF, TaxMonth, as_of_literal
from taxlens.operators.aggregates import latest_activity as latest_per_key
from taxlens.operators.filters import exclude_closed, monitored_only
from taxlens.operators.joins import inner_lookup, key_flags, left_lookup, new_keys_only
from taxlens.operators.sets import union_registries
from taxlens.plans.outlets import monitored_outlets
from taxlens.schemas import ACTIVITY, LOCATIONS, REGISTRY_TABLES
from taxlens.sinks.snapshots import insert_select, keyed_update, list_versions, publish_report, read_snapshot
from taxlens.session import scratch_dir
from taxlens.sources.tables import read_table


def read_registries(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in REGISTRY_TABLES]


# ---------------------------------------------------------------- devices


def active_devices(registries: Sequence[DataFrame]) -> DataFrame:
    """Distinct active devices over all registries, axes put right, with how many registries list each."""
    tagged = union_registries(registries, tag="registry")
    return tagged.groupBy("nopd", "iphost", "latitude", "longitude").agg(
        F.countDistinct("registry").cast("int").alias("registries")
    )


def active_devices_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return active_devices(read_registries(spark, data_dir))


def multi_device_outlets(registries: Sequence[DataFrame]) -> DataFrame:
    """Outlets with at least two distinct active device addresses."""
    devices = union_registries(registries)
    out = devices.groupBy("nopd").agg(
        F.countDistinct("iphost").alias("devices"), F.count(F.lit(1)).alias("device_rows")
    )
    return out.where(F.col("devices") >= 2).select(
        "nopd", F.col("devices").cast("bigint"), F.col("device_rows").cast("bigint")
    )


def multi_device_outlets_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return multi_device_outlets(read_registries(spark, data_dir))


# ---------------------------------------------------------------- activity


def open_month_activity(summary: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Latest activity time per outlet over the open month's summary rows."""
    month = TaxMonth.of(as_of)
    rows = summary.where((F.col("period") == month.period) & F.col("nopd").isNotNull())
    return latest_per_key(rows, "nopd", "lastupdate_today", "last_activity")


def latest_activity(summary: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Latest open-month activity per outlet and whether it is recent enough to count as online."""
    act = open_month_activity(summary, as_of)
    return conform_types(act.withColumn("fresh", freshness_flag("last_activity", as_of)), ACTIVITY)


def latest_activity_job(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return latest_activity(read_table(spark, data_dir, "outlet_summary"), as_of)


# ---------------------------------------------------------------- locations


def outlet_locations(
    outlets: DataFrame,
    registries: Sequence[DataFrame],
    agents: DataFrame,
    summary: DataFrame,
    as_of=DEFAULT_AS_OF,
    activity: DataFrame | None = None,
) -> DataFrame:
    """The locations table for one run time.

    Monitored open outlets are paired with every agent row of theirs (outlets
    without one drop out) and with every distinct active device, or none.
    Each coordinate is the agent's (an agent's placeholder included), else the
    device's, else the placeholder. Repeated outlet or agent rows repeat rows.
    `activity` may pass in `latest_activity(summary, as_of)` when a caller
    shares it with other reports of the same run.
    """
    base = monitored_only(exclude_closed(outlets)).select(
        "nopd", "npwpd", "nama_objek_usaha", "alamat", "kode_sudin", "status_live"
    )
    agent = agents.select(
        "nopd",
        F.col("latitude").alias("agent_latitude"),
        F.col("longitude").alias("agent_longitude"),
        "status_agent",
        F.col("last_status").alias("agent_last_status"),
    )
    devices = union_registries(registries).select(
        "nopd", "iphost", F.col("latitude").alias("device_latitude"), F.col("longitude").alias("device_longitude")
    )
    activity = (activity if activity is not None else latest_activity(summary, as_of)).select("nopd", "fresh")
    joined = left_lookup(inner_lookup(base, agent, "nopd"), [(devices, "nopd"), (activity, "nopd")])
    out = joined.select(
        "nopd",
        "npwpd",
        "nama_objek_usaha",
        "alamat",
        first_available("agent_latitude", "device_latitude", default=COORDINATE_PLACEHOLDER).alias("latitude"),
        first_available("agent_longitude", "device_longitude", default=COORDINATE_PLACEHOLDER).alias("longitude"),
        "kode_sudin",
        first_available("status_agent", "fresh", default=0).alias("status"),
        "status_live",
        first_available("iphost", default=NO_DEVICE_ADDRESS).alias("ipaddress"),
        F.coalesce(F.col("agent_last_status"), days_before(as_of_literal(as_of), DEFAULT_LAST_STATUS_DAYS)).alias(
            "last_status"
        ),
        F.lit(None).cast("string").alias("keterangan"),
    )
    return conform_types(out, LOCATIONS)


def refresh_status(
    locations: DataFrame, summary: DataFrame, as_of=DEFAULT_AS_OF, activity: DataFrame | None = None
) -> DataFrame:
    """Recompute every location row's online flag from open-month activity alone.

    An UPDATE ... FROM keyed on `nopd`: each row gets 1 when its outlet's
    latest open-month activity is within the last two days, else 0 (also when
    the outlet has no activity); the agent's reported status plays no part.
    Rows with a NULL id keep their flag; the row count and all other columns
    stay as they are. One join of the table with the per-outlet activity.
    """
    activity = (activity if activity is not None else latest_activity(summary, as_of)).select("nopd", "fresh")
    changes = activity.select("nopd", F.col("fresh").alias("status"))
    return keyed_update(locations, changes, "nopd", ["status"], unmatched={"status": 0})


def new_outlet_locations(current: DataFrame | None, candidates: DataFrame) -> DataFrame:
    """Incremental mode: location rows only for outlets not yet in the published table."""
    if current is None:
        return candidates
    return new_keys_only(candidates, current.where(F.col("nopd").isNotNull()), "nopd")


def publish_locations(locations: DataFrame, target: str) -> int:
    """Reload the locations table, keeping its column definition; a NULL `last_status` fails the load."""
    return insert_select(locations, target, not_null=["last_status"])


def refresh_published_locations(spark: SparkSession, summary: DataFrame, target: str, as_of=DEFAULT_AS_OF) -> int:
    """Read the current locations version and publish the refreshed one as the next version.

    The table is never overwritten while it is read: the update becomes a new
    version, and a failure leaves the current version in place.
    """
    current = read_snapshot(spark, target, LOCATIONS)
    return publish_locations(refresh_status(current, summary, as_of), target)


def append_new_locations(spark: SparkSession, candidates: DataFrame, target: str) -> int:
    """Publish the current rows plus rows for outlets the table does not hold yet."""
    current = read_snapshot(spark, target, LOCATIONS) if list_versions(spark, target) else None
    added = new_outlet_locations(current, candidates)
    combined = added if current is None else current.unionByName(added)
    return publish_locations(combined, target)


def _location_inputs(spark: SparkSession, data_dir: str):
    return (
        read_table(spark, data_dir, "outlets"),
        read_registries(spark, data_dir),
        read_table(spark, data_dir, "agents"),
        read_table(spark, data_dir, "outlet_summary"),
    )


def outlet_locations_job(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, target: str | None = None) -> DataFrame:
    return publish_report(outlet_locations(*_location_inputs(spark, data_dir), as_of), target, publish_locations)


def refresh_location_status_job(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, target: str | None = None) -> DataFrame:
    """Publish the locations for `as_of`, then their next version with the online flags refreshed from activity alone."""
    outlets, registries, agents, summary = _location_inputs(spark, data_dir)
    activity = latest_activity(summary, as_of)
    locations = outlet_locations(outlets, registries, agents, summary, as_of, activity)
    target = target or scratch_dir(spark, "locations")
    current = publish_report(locations, target, publish_locations)
    return publish_report(refresh_status(current, summary, as_of, activity), target, publish_locations)


def new_outlet_locations_job(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, target: str | None = None) -> DataFrame:
    """Add the outlets that the published locations lack, and return the table as it then stands.

    A `target` without a version starts with the published locations of the extracts, as they are.
    """
    target = target or scratch_dir(spark, "locations")
    if not list_versions(spark, target):
        publish_locations(conform_types(read_table(spark, data_dir, "published_locations"), LOCATIONS), target)
    append_new_locations(spark, outlet_locations(*_location_inputs(spark, data_dir), as_of), target)
    return read_snapshot(spark, target, LOCATIONS)


# ---------------------------------------------------------------- checks on agents and devices


def agent_status_conflicts(agents: DataFrame, summary: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Outlets an agent reports online while the open month shows no recent activity."""
    per_outlet = agents.where(F.col("nopd").isNotNull()).groupBy("nopd").agg(
        F.max((F.col("status_agent") == 1).cast("int")).alias("reports_online"),
        F.max("last_status").alias("agent_last_status"),
    )
    activity = latest_activity(summary, as_of)
    joined = per_outlet.where(F.col("reports_online") == 1).join(activity, "nopd", "left")
    stale = F.col("fresh").isNull() | (F.col("fresh") == 0)
    return joined.where(stale).select("nopd", "last_activity", "agent_last_status")


def agent_status_conflicts_job(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return agent_status_conflicts(
        read_table(spark, data_dir, "agents"), read_table(spark, data_dir, "outlet_summary"), as_of
    )


def device_coverage_by_sector(outlets: DataFrame, agents: DataFrame, registries: Sequence[DataFrame]) -> DataFrame:
    """How many monitored open outlets per business type have an agent, an active device, or both."""
    members = monitored_outlets(outlets).select("kode_jenis_usaha", "nopd").distinct()
    flagged = key_flags(members, "nopd", {"has_agent": agents, "has_device": union_registries(registries)})
    out = flagged.groupBy("kode_jenis_usaha").agg(
        F.count(F.lit(1)).alias("outlets"),
        F.count(F.when(F.col("has_agent"), F.lit(1))).alias("with_agent"),
        F.count(F.when(F.col("has_device"), F.lit(1))).alias("with_device"),
        F.count(F.when(F.col("has_agent") & F.col("has_device"), F.lit(1))).alias("with_both"),
    )
    return out.select("kode_jenis_usaha", *[F.col(c).cast("bigint") for c in ("outlets", "with_agent", "with_device", "with_both")])


def device_coverage_by_sector_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return device_coverage_by_sector(
        read_table(spark, data_dir, "outlets"), read_table(spark, data_dir, "agents"), read_registries(spark, data_dir)
    )
