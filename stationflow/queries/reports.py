"""Queries that parse, resolve and ingest the delivered reports."""

from pyspark.sql import DataFrame, SparkSession

from stationflow.operators import catalog, inventory, reports, resolution
from stationflow.operators.ingest import Ingest, ingest
from stationflow.plans import ingestion, publishing
from stationflow.runtime import materialize
from stationflow.schemas import PLACES
from stationflow.sources.snapshot import Snapshot
from stationflow.sources.workspace import Workspace

# Lookup tables that ingestion requires in the workspace.
_LOOKUP_TABLES = ("station_catalog", "payload_log")


def report_blocks(spark: SparkSession, folder: str) -> DataFrame:
    """Split each report file into data blocks, a station block and a footer, and summarize each block."""
    files = Snapshot(spark, folder).restore("report_files").reports()
    return reports.summarize_blocks(reports.split_blocks(files))


def report_stations(spark: SparkSession, folder: str) -> DataFrame:
    """Parse each report's station table, flagging duplicate names within a report."""
    return reports.get_listed_stations(
        reports.parse_station_lines(
            reports.split_blocks(Snapshot(spark, folder).reports())
        )
    )


def report_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Parse each report's temperature blocks into typed measurements, without resolving station names to IDs."""
    return reports.extract_measurements(
        reports.parse_blocks(reports.split_blocks(Snapshot(spark, folder).reports()))
    )


def block_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Check whether each temperature block covers the period requested by its task."""
    snapshot = Snapshot(spark, folder)
    return reports.compute_block_coverage(
        reports.parse_blocks(reports.split_blocks(snapshot.reports())),
        snapshot.payloads(),
    )


def resolve_stations(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve each report's stations to catalog IDs by payload, unique name or location."""
    return _load_listed_and_resolved(spark, folder)[1]


def ambiguous_stations(spark: SparkSession, folder: str) -> DataFrame:
    """Return names that match multiple catalog stations in reports without a payload.

    Includes the number of candidates remaining after matching on location.
    """
    snapshot = Snapshot(spark, folder)
    listed, resolved = _load_listed_and_resolved(spark, folder)
    return resolution.find_ambiguous_names(
        listed, resolved, snapshot["payload_log"], snapshot["station_catalog"]
    )


def task_series(spark: SparkSession, folder: str) -> DataFrame:
    """Return all catalog series for the stations in each delivered task."""
    return catalog.get_task_series(
        resolve_stations(spark, folder), Snapshot(spark, folder)["series_catalog"]
    )


def station_position_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Return stations whose reported coordinates or elevation differ from the catalog."""
    return resolution.compute_position_drift(*_load_listed_and_resolved(spark, folder))


def export_station_list(spark: SparkSession, folder: str) -> DataFrame:
    """Export the stations resolved in any report to CSV, and read the export back."""
    export = Workspace.scratch(spark).station_list
    export.overwrite(resolution.station_list(resolve_stations(spark, folder)))
    return export.read()


def orphan_tasks(spark: SparkSession, folder: str) -> DataFrame:
    """Return delivered tasks with resolved stations but no payload, and write them as a text list."""
    snapshot = Snapshot(spark, folder)
    orphans = materialize(
        resolution.orphan_tasks(
            resolve_stations(spark, folder), snapshot["payload_log"]
        )
    )
    Workspace.scratch(spark).orphan_tasks.overwrite(orphans)
    return orphans


def undelivered_stations(spark: SparkSession, folder: str) -> DataFrame:
    """Return requested stations with no values ingested from a delivered report, with the reason."""
    snapshot = Snapshot(spark, folder)
    return _ingest(snapshot).undelivered_stations(snapshot["station_catalog"])


def ingest_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the quarantine table of rejected or suspect files, blocks and lines, with reasons."""
    quarantine = Workspace.scratch(spark).temperatures.quarantine
    quarantine.overwrite(_ingest(Snapshot(spark, folder)).rejects())
    return quarantine.read()


def report_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Return each delivered file's ingested row count and issue counts by reason, to identify reports to re-request."""
    return _ingest(Snapshot(spark, folder)).file_summaries()


def ingest_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Run the full ingestion job on a report folder, storing temperatures with resolved station IDs."""
    workspace = Snapshot(spark, folder).restore(*_LOOKUP_TABLES, "report_files")
    payload_log_path = workspace.payload_log.seed.path
    station_catalog_path = workspace.stations.seed.path
    return ingestion.ingest_folder(
        spark,
        workspace.report_folder,
        payload_log_path,
        station_catalog_path,
        workspace.root,
    )


def ingest_rain_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest precipitation reports; only the header keyword and label differ from temperature ingestion."""
    snapshot = Snapshot(spark, folder)
    workspace = snapshot.restore(*_LOOKUP_TABLES)
    ingestion.ingest_reports(
        workspace, snapshot.reports(), reports.RAIN_KEYWORDS
    ).release()
    return workspace.store(reports.RAIN_KEYWORDS.values()).observations.read()


def ingest_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest reports directly from ZIP archives, tolerating corrupt archives and duplicate downloads."""
    workspace = Snapshot(spark, folder).restore(*_LOOKUP_TABLES, "report_archives")
    ingestion.ingest_archives(workspace, workspace.archives()).release()
    return workspace.temperatures.observations.read()


def unpack_ledger_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the archive for each task in the legacy ledger, and report missing or corrupt archives."""
    return ingestion.unpack_legacy_archives(
        Snapshot(spark, folder).restore("legacy_ledger", "report_archives")
    )


def reingest_into_store(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest into the existing store and report whether each task's rows were replaced, added or kept."""
    snapshot = Snapshot(spark, folder)
    workspace = snapshot.restore(*_LOOKUP_TABLES, "observations")
    previous_observations = workspace.temperatures.observations.read()
    reported_tasks = ingestion.ingest_reports(
        workspace, snapshot.reports()
    ).reported_tasks()
    return inventory.task_changes(
        previous_observations,
        workspace.temperatures.observations.read(),
        reported_tasks,
    )


def ingest_and_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest reports, export stations and audit the store, returning seven summary counts."""
    return ingestion.ingest_and_audit(
        Snapshot(spark, folder).restore(*_LOOKUP_TABLES, "report_files", "observations")
    )


def ingest_all_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest plain and zipped reports in one run, then summarize the stored data per task."""
    workspace = Snapshot(spark, folder).restore(
        *_LOOKUP_TABLES, "report_files", "report_archives", "observations"
    )
    return ingestion.ingest_and_audit_deliveries(workspace)


def invalidate_orphan_tasks(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest reports, mark tasks without a payload as failed, and preview what a purge would delete."""
    snapshot = Snapshot(spark, folder)
    workspace = snapshot.restore(*_LOOKUP_TABLES, "task_notes", "observations")
    ingestion.ingest_reports(workspace, snapshot.reports()).release()
    return ingestion.review_orphans(workspace, invalidate=True)


def enrich_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich the saved station catalog with place names from the reports, and load it with those columns."""
    workspace = Snapshot(spark, folder).restore(
        *_LOOKUP_TABLES, "series_catalog", "report_files"
    )
    ingestion.enrich_stations(workspace)
    return workspace.catalog(station_columns=PLACES)


def publish_daily_dataset(spark: SparkSession, folder: str) -> DataFrame:
    """Publish daily temperature and rainfall from reports and both stores, excluding failed tasks and superseded values."""
    table_names = (
        *_LOOKUP_TABLES,
        "task_notes",
        "report_files",
        "observations",
        "rain_observations",
    )
    return publishing.publish_daily_dataset(
        Snapshot(spark, folder).restore(*table_names)
    )


def _load_listed_and_resolved(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, DataFrame]:
    snapshot = Snapshot(spark, folder)
    listed = materialize(report_stations(spark, folder))
    return listed, resolution.resolve_stations(
        listed, snapshot.payloads(), snapshot["station_catalog"]
    )


def _ingest(snapshot: Snapshot) -> Ingest:
    return ingest(snapshot.reports(), snapshot.payloads(), snapshot["station_catalog"])
