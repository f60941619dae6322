"""The nightly run: every snapshot job for one run time, in order, each published atomically.

Order: auto-debit streaks, locations, offline report (over the locations
version just published), collection reconciliation and turnover progress.
Each snapshot table under the warehouse folder is a versioned table (see
`taxlens.sinks.snapshots`); a job that fails leaves its previous version
current and stops the run, so later jobs never read a half-built input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from taxlens.functions.periods import DEFAULT_AS_OF, as_of_text
from taxlens.plans.autodebit import autodebit_streaks
from taxlens.plans.collection import collection_reconciliation
from taxlens.plans.locations import outlet_locations, publish_locations, read_registries, refresh_status
from taxlens.plans.offline import offline_report
from taxlens.plans.progress import turnover_progress
from taxlens.schemas import LOCATIONS
from taxlens.sinks.snapshots import read_snapshot, replace_snapshot
from taxlens.sources.jdbc import replace_database_table
from taxlens.sources.tables import read_table

# Snapshot table (folder under the warehouse) each job publishes.
SNAPSHOTS = {
    "autodebit": "autodebit_streaks",
    "locations": "outlet_locations",
    "offline": "offline_report",
    "collection": "collection_reconciliation",
    "progress": "turnover_progress",
}


def nightly_snapshot_run(
    spark: SparkSession,
    data_dir: str,
    warehouse: str,
    as_of=DEFAULT_AS_OF,
    refresh_locations: bool = False,
    database: dict | None = None,
) -> DataFrame:
    """Run and publish every snapshot; return one manifest row per published table.

    With `refresh_locations`, the locations table gets its online flags
    recomputed from activity alone (as a new version) before the offline report.
    With `database` (`{"url": ..., "properties": {...}, "tables": {job: table}}`),
    each published snapshot is also loaded into its existing database table in
    one transaction per table, so the table keeps its old rows if the load fails.
    """
    t = {n: read_table(spark, data_dir, n) for n in ("debits", "outlets", "agents", "outlet_summary", "taxpayers", "adjustments", "payments")}
    registries = read_registries(spark, data_dir)
    root = warehouse.rstrip("/")
    published = []

    def path(job: str) -> str:
        return f"{root}/{SNAPSHOTS[job]}"

    published.append(("autodebit", replace_snapshot(autodebit_streaks(t["debits"], as_of), path("autodebit"))))
    locations = outlet_locations(t["outlets"], registries, t["agents"], t["outlet_summary"], as_of)
    published.append(("locations", publish_locations(locations, path("locations"))))
    if refresh_locations:
        current = read_snapshot(spark, path("locations"), LOCATIONS)
        published.append(("locations", publish_locations(refresh_status(current, t["outlet_summary"], as_of), path("locations"))))
    current_locations = read_snapshot(spark, path("locations"), LOCATIONS)
    offline = offline_report(t["outlets"], current_locations, t["taxpayers"], t["agents"], t["outlet_summary"], as_of)
    published.append(("offline", replace_snapshot(offline, path("offline"))))
    collection = collection_reconciliation(t["outlets"], t["outlet_summary"], t["adjustments"], t["payments"], as_of)
    published.append(("collection", replace_snapshot(collection, path("collection"))))
    progress = turnover_progress(t["outlets"], t["outlet_summary"], as_of)
    published.append(("progress", replace_snapshot(progress, path("progress"))))

    if database:
        for job, table in database["tables"].items():
            snapshot = read_snapshot(spark, path(job))
            replace_database_table(snapshot, database["url"], table, database.get("properties"))

    manifest = []
    for job, version in published:
        rows = read_snapshot(spark, path(job)).count()
        manifest.append((job, SNAPSHOTS[job], int(version), int(rows), as_of_text(as_of)[:19]))
    return spark.createDataFrame(
        manifest, "job string, snapshot string, version int, row_count bigint, as_of string"
    ).selectExpr("job", "snapshot", "version", "row_count", "CAST(as_of AS TIMESTAMP_NTZ) AS as_of")


def nightly_snapshot_run_job(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, warehouse: str | None = None) -> DataFrame:
    from taxlens.session import scratch_dir

    return nightly_snapshot_run(spark, data_dir, warehouse or scratch_dir(spark, "warehouse"), as_of)


def main(argv: list[str] | None = None) -> None:
    """Command-line entry for `spark-submit`: run and publish every snapshot for one run time."""
    import argparse

    parser = argparse.ArgumentParser(description="Run the nightly snapshot jobs for one run time.")
    parser.add_argument("--data-dir", required=True, help="folder holding one <table>.parquet per extract")
    parser.add_argument("--warehouse", required=True, help="folder holding the snapshot tables")
    parser.add_argument("--as-of", default=DEFAULT_AS_OF, help="run time, YYYY-MM-DD HH:MM:SS (local, zone-less)")
    parser.add_argument("--refresh-locations", action="store_true", help="recompute online flags from activity alone")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("taxlens-nightly").getOrCreate()
    nightly_snapshot_run(spark, args.data_dir, args.warehouse, args.as_of, args.refresh_locations).show(truncate=False)


if __name__ == "__main__":
    main()
