"""Queries that replay a snapshot through the streaming jobs and return each job's output table."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from stationflow.climate.daily import unpivot_daily
from stationflow.operators.inventory import monitor_overview
from stationflow.operators.payloads import with_joined_lists
from stationflow.plans import ingestion, maintenance
from stationflow.runtime import LISTING_SETTINGS, session_settings
from stationflow.sources.snapshot import Snapshot
from stationflow.sources.workspace import Workspace
from stationflow.streaming import intake, monitors


def stream_ingest_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the report directory as a file stream and return the observation store."""
    workspace = Snapshot(spark, folder).restore(
        "station_catalog", "payload_log", "report_files"
    )
    with session_settings(spark, LISTING_SETTINGS):
        intake.ingest_arriving_reports(workspace).awaitTermination()
    return workspace.temperatures.observations.read()


def stream_record_replies(spark: SparkSession, folder: str) -> DataFrame:
    """Update the ledger and payload log from the service reply stream and return the payload log."""
    snapshot = Snapshot(spark, folder)
    workspace = snapshot.restore("request_ledger", "payload_log")
    intake.start_reply_stream(
        workspace, snapshot.stream("service_replies")
    ).awaitTermination()
    return with_joined_lists(workspace.payloads())


def stream_duplicate_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Detect duplicate measurements in the observation stream and flag those with conflicting values."""
    snapshot = Snapshot(spark, folder)
    workspace = Workspace.scratch(spark)
    monitors.track_duplicates(
        workspace, snapshot.stream("observations")
    ).awaitTermination()
    return workspace.duplicate_alerts.read()


def stream_daily_extremes(spark: SparkSession, folder: str) -> DataFrame:
    """Build the daily temperature table from a stream with late, duplicate and out-of-order observations."""
    snapshot = Snapshot(spark, folder)
    workspace = Workspace.scratch(spark)
    monitors.track_daily_extremes(
        workspace, snapshot.stream("observations")
    ).awaitTermination()
    return workspace.daily.read()


def stream_series_progress(spark: SparkSession, folder: str) -> DataFrame:
    """Track the time range and latest value of each series in the observation stream."""
    snapshot = Snapshot(spark, folder)
    workspace = Workspace.scratch(spark)
    monitors.track_series_progress(
        workspace, snapshot.stream("observations")
    ).awaitTermination()
    return workspace.series_progress.read()


def stream_store_monitors(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the monitor tables after syncing them with the store through an ingest, rerun, purge and compaction."""
    snapshot = Snapshot(spark, folder)
    workspace = snapshot.restore("station_catalog", "payload_log", "observations")
    store = workspace.temperatures.observations

    def ingest() -> None:
        ingestion.ingest_reports(workspace, snapshot.reports()).release()

    monitors.start_store_monitor(workspace).awaitTermination()
    purge = partial(maintenance.purge_failed_tasks, store, snapshot["task_notes"])
    for operation in (ingest, ingest, purge, partial(maintenance.compact_store, store)):
        operation()
        monitors.start_store_monitor(workspace).awaitTermination()
    daily_df = unpivot_daily(workspace.daily.read())
    return monitor_overview(
        workspace.series_progress.read(), workspace.duplicate_alerts.read(), daily_df
    )


def stream_delivery_delays(spark: SparkSession, folder: str) -> DataFrame:
    """Detect late and missing deliveries by matching the request stream to the file arrival streams."""
    snapshot = Snapshot(spark, folder)
    workspace = Workspace.scratch(spark)
    streams = [
        snapshot.stream(name)
        for name in ("payload_log", "report_files", "report_archives")
    ]
    monitors.track_delivery_delays(workspace, *streams).awaitTermination()
    return workspace.delivery_delays.read()


def stream_reply_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Count accepted, refused and broken requests per sender and hour from the service reply stream."""
    snapshot = Snapshot(spark, folder)
    workspace = Workspace.scratch(spark)
    monitors.track_reply_rates(
        workspace, snapshot.stream("service_replies")
    ).awaitTermination()
    return workspace.reply_rates.read()
