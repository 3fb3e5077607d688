"""Streaming queries that maintain the live tables.

For append-only sources, each table is a streaming aggregation whose updated rows are upserted into the workspace.
The store also has deletes, which an aggregation cannot retract, so `start_store_monitor` recomputes the changed keys.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from stationflow.climate.daily import compute_daily_extremes
from stationflow.operators import audit, inventory, tracking
from stationflow.operators.payloads import parse_payloads
from stationflow.operators.replies import compute_hourly_reply_rates
from stationflow.plans.changes import apply_changes
from stationflow.runtime import materialize, run_concurrently
from stationflow.schemas import STATION_YEAR_KEY
from stationflow.sources.dataset import Dataset
from stationflow.sources.workspace import Workspace
from stationflow.streaming.runner import start_stream


def start_store_monitor(
    workspace: Workspace, interval: str | None = None
) -> StreamingQuery:
    """Keep the daily, duplicate alert and series progress tables in sync with the stored temperatures.

    The stream follows the store's committed writes. Replaced and purged rows drop out of the results, and a
    rerun or a compaction does not rewrite any live table.
    """
    store = workspace.temperatures.observations
    monitor_log = workspace.monitor_log
    sync_changes = partial(
        apply_changes,
        store,
        monitor_log,
        STATION_YEAR_KEY,
        partial(_refresh_live_tables, workspace),
    )
    # The store's initial files do not count as a write, so they do not trigger a micro-batch.
    if store.pinned().as_of == 0:
        sync_changes()
    return start_stream(
        store.watch(),
        lambda _: sync_changes(),
        workspace.progress_folder("store"),
        interval,
    )


def _refresh_live_tables(
    workspace: Workspace, changed: DataFrame, rows: DataFrame
) -> None:
    """Recompute the live tables for the `changed` station-year keys from their current `rows`."""

    def refresh_progress() -> None:
        workspace.yearly_progress.replace_pieces(
            changed, inventory.series_progress(rows, "year")
        )
        station_ids = changed.select("id").distinct()
        table = workspace.series_progress
        updated = materialize(
            inventory.overall_progress(
                workspace.yearly_progress.read().join(station_ids, "id")
            )
        )
        table.replace(
            table.read().join(station_ids, "id").unionByName(updated), updated
        )

    run_concurrently(
        workspace.spark,
        lambda: workspace.daily.replace_pieces(changed, compute_daily_extremes(rows)),
        lambda: workspace.duplicate_alerts.replace_pieces(
            changed, audit.duplicate_alerts(rows)
        ),
        refresh_progress,
    )


def track_daily_extremes(
    workspace: Workspace, observations: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Maintain the daily temperature table. Every row updates its day, however late it arrives."""
    checkpoint_path = workspace.progress_folder("daily")
    return start_stream(
        compute_daily_extremes(observations),
        workspace.daily.upsert,
        checkpoint_path,
        interval,
    )


def track_duplicates(
    workspace: Workspace, observations: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Maintain alerts for measurements delivered more than once, regardless of the time between deliveries."""
    alerts = audit.duplicate_alerts(observations)
    checkpoint_path = workspace.progress_folder("duplicate_alerts")
    return start_stream(
        alerts, workspace.duplicate_alerts.upsert, checkpoint_path, interval
    )


def track_series_progress(
    workspace: Workspace, observations: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Maintain the time range and latest value of each series."""
    series = inventory.series_progress(observations)
    checkpoint_path = workspace.progress_folder("series_progress")
    return start_stream(
        series, workspace.series_progress.upsert, checkpoint_path, interval
    )


def track_reply_rates(
    workspace: Workspace, replies: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Maintain reply counts per sender and hour. A reply that is logged twice is counted once."""
    checkpoint_path = workspace.progress_folder("reply_rates")
    return start_stream(
        compute_hourly_reply_rates(replies),
        workspace.reply_rates.upsert,
        checkpoint_path,
        interval,
    )


def track_delivery_delays(
    workspace: Workspace,
    payload_log: DataFrame,
    report_files: DataFrame,
    archives: DataFrame,
    interval: str | None = None,
) -> StreamingQuery:
    """Match the request stream to the delivery streams. A missing task is updated when its file arrives."""
    delays = tracking.delivery_delays(
        parse_payloads(payload_log), report_files, archives
    )
    checkpoint_path = workspace.progress_folder("delivery_delays")
    return start_stream(
        delays, workspace.delivery_delays.upsert, checkpoint_path, interval
    )
