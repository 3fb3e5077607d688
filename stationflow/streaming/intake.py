"""Streaming ingestion of reports and service replies, using the same steps as the batch jobs."""

from collections.abc import Callable, Mapping
from functools import lru_cache, partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from stationflow.functions.text import (
    ARCHIVE_ENDING,
    REPORT_ENDING,
    parse_delivery_task,
)
from stationflow.operators.reports import TEMPERATURE_KEYWORDS
from stationflow.plans import backfill, ingestion
from stationflow.runtime import materialize
from stationflow.sources import deliveries
from stationflow.sources.streams import FILES_PER_BATCH
from stationflow.sources.workspace import Workspace
from stationflow.streaming.runner import start_stream


def ingest_arriving_reports(
    workspace: Workspace,
    keywords: Mapping[str, str] = TEMPERATURE_KEYWORDS,
    files_per_batch: int = FILES_PER_BATCH,
    interval: str | None = None,
) -> StreamingQuery:
    """Watch the report folder and ingest new files.

    Reports are independent, so the stream is stateless. The payload log and the catalog are reloaded
    whenever they change, so requests recorded after the stream started are picked up.
    """
    folder = workspace.report_folder
    resolved_stations = workspace.store(keywords.values()).resolved_stations
    append_skipped_files = _make_skipped_file_appender(folder, REPORT_ENDING)
    read_lookups = _make_cached_lookup_reader(workspace)

    def ingest_batch(batch: DataFrame) -> None:
        files = append_skipped_files(batch).select("file_name", "content")
        if resolved_stations.exists():
            files = files.union(
                deliveries.read_named_files(
                    _find_previously_ingested_files(files, resolved_stations.read()),
                    folder,
                )
            )
        ingestion.ingest_reports(
            workspace, deliveries.decode_report_files(files), keywords, read_lookups()
        ).release()

    file_stream = deliveries.read_file_stream(
        workspace.spark, folder, REPORT_ENDING, files_per_batch
    )
    return start_stream(
        file_stream,
        ingest_batch,
        _ingest_checkpoint_path(workspace, "reports", keywords),
        interval,
    )


def ingest_arriving_archives(
    workspace: Workspace,
    keywords: Mapping[str, str] = TEMPERATURE_KEYWORDS,
    files_per_batch: int = FILES_PER_BATCH,
    interval: str | None = None,
) -> StreamingQuery:
    """Ingest new archives as they arrive, keeping each report's latest download regardless of arrival order."""
    folder = workspace.archive_folder
    archived_copies = workspace.store(keywords.values()).archived_copies
    append_skipped_files = _make_skipped_file_appender(folder, ARCHIVE_ENDING)
    read_lookups = _make_cached_lookup_reader(workspace)

    def ingest_batch(batch: DataFrame) -> None:
        ingestion.ingest_archives(
            workspace,
            append_skipped_files(batch),
            keywords,
            archived_copies.read(),
            read_lookups(),
        ).release()

    file_stream = deliveries.read_file_stream(
        workspace.spark, folder, ARCHIVE_ENDING, files_per_batch
    )
    return start_stream(
        file_stream,
        ingest_batch,
        _ingest_checkpoint_path(workspace, "archives", keywords),
        interval,
    )


def start_reply_stream(
    workspace: Workspace, replies: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Record streamed replies in the payload log and the ledger. These two tables are the only state."""
    record_batch = partial(backfill.record_replies, workspace)
    return start_stream(
        replies, record_batch, workspace.progress_folder("replies"), interval
    )


def _make_cached_lookup_reader(
    workspace: Workspace,
) -> Callable[[], tuple[DataFrame, DataFrame]]:
    """Return a cached reader of the current payloads and stations. Each is reparsed only when its stamp changes."""
    load_payloads = lru_cache(maxsize=1)(
        lambda stamp: materialize(workspace.payloads())
    )
    load_stations = lru_cache(maxsize=1)(
        lambda stamp: materialize(workspace.stations.require())
    )
    return lambda: (
        load_payloads(workspace.payload_log.stamp()),
        load_stations(workspace.stations.stamp()),
    )


def _make_skipped_file_appender(
    folder: str, suffix: str
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that adds empty and hidden files, which file streams skip, to each run's first batch."""
    is_first_batch = True

    def append_skipped_files(batch: DataFrame) -> DataFrame:
        nonlocal is_first_batch
        files = (
            deliveries.with_skipped_files(batch, folder, suffix)
            if is_first_batch
            else batch
        )
        is_first_batch = False
        return files

    return append_skipped_files


def _find_previously_ingested_files(
    files: DataFrame, resolved_stations: DataFrame
) -> DataFrame:
    """Find previously ingested files of the same tasks. A task is overwritten in full, so they must be reread."""
    new_files = materialize(
        files.select(
            "file_name", parse_delivery_task("file_name", REPORT_ENDING).alias("task")
        )
    )
    return materialize(
        resolved_stations.join(new_files, "task", "left_semi")
        .select("file_name")
        .subtract(new_files.select("file_name"))
    )


def _ingest_checkpoint_path(
    workspace: Workspace, delivery_type: str, keywords: Mapping[str, str]
) -> str:
    """Return a per-store checkpoint path, so the rain stream does not skip files already read for temperatures."""
    return workspace.progress_folder(
        f"{delivery_type}-{workspace.store(keywords.values()).name}"
    )
