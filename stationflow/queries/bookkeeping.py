"""Request tracking queries over the ledgers, payload log, task notes and service replies."""

from pyspark.sql import DataFrame, SparkSession

from stationflow.operators import ledger, notes, replies, tracking
from stationflow.operators.payloads import with_joined_lists
from stationflow.plans import backfill, risk
from stationflow.queries.planning import DAILY_BACKFILL, SENDER_EMAIL
from stationflow.sources.snapshot import Snapshot
from stationflow.sources.workspace import Workspace


def read_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the JSON payload log into a typed table."""
    return with_joined_lists(Snapshot(spark, folder).restore("payload_log").payloads())


def flatten_legacy_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Flatten the legacy nested JSON ledger into rows of station, aggregation code, section and task."""
    return ledger.flatten_legacy(
        Snapshot(spark, folder).restore("legacy_ledger").legacy_ledger.read()
    )


def failed_task_mentions(spark: SparkSession, folder: str) -> DataFrame:
    """Extract every mention of a failed task from pasted text, the service log and manually maintained lists."""
    lines = notes.with_line_numbers(
        Snapshot(spark, folder).restore("task_notes").notes()
    )
    return notes.extract_failure_mentions(lines).select(
        "file_name", "line_no", "source", "task"
    )


def record_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Record the accepted batches in the payload log and the ledger, then read back the ledger."""
    snapshot = Snapshot(spark, folder)
    workspace = snapshot.restore("request_ledger", "payload_log")
    backfill.record_replies(workspace, snapshot["service_replies"])
    return workspace.ledger.read()


def upsert_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the latest accepted request per task into the payload log, then read back the log."""
    snapshot = Snapshot(spark, folder)
    workspace = snapshot.restore("payload_log")
    backfill.record_payloads(
        workspace, replies.filter_accepted_replies(snapshot["service_replies"])
    )
    return with_joined_lists(workspace.payloads())


def rebuild_lost_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Repair the payload log from the ledger and return the payloads that were missing."""
    workspace = Snapshot(spark, folder).restore("request_ledger", "payload_log")
    return with_joined_lists(backfill.rebuild_payloads(workspace, SENDER_EMAIL))


def migrate_legacy_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Migrate the legacy ledger into the current one so that its work items are not requested again."""
    snapshot = Snapshot(spark, folder)
    workspace = snapshot.restore(
        "station_catalog", "series_catalog", "request_ledger", "legacy_ledger"
    )
    return backfill.migrate_legacy_ledger(workspace, DAILY_BACKFILL)


def ledger_payload_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    """Find mismatches between the ledger and the payload log, which are written separately."""
    snapshot = Snapshot(spark, folder)
    return ledger.find_payload_mismatches(
        snapshot["request_ledger"], snapshot.payloads()
    )


def task_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each submitted task's estimated size against the batch cap and the service limit."""
    return ledger.classify_task_sizes(Snapshot(spark, folder)["request_ledger"])


def repeated_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Count the days in each series that were requested by more than one valid task."""
    return tracking.find_overlapping_requests(Snapshot(spark, folder).valid_requests())


def batch_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the outcome of each submitted batch: accepted, forbidden, exhausted (no retries left) or unfinished."""
    return replies.summarize_batch_outcomes(Snapshot(spark, folder)["service_replies"])


def task_status(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each task has failed, is awaiting delivery, is awaiting ingestion or is stored."""
    snapshot = Snapshot(spark, folder)
    return tracking.task_status(
        snapshot["request_ledger"],
        snapshot["payload_log"],
        tracking.list_deliveries(snapshot["report_files"], snapshot["report_archives"]),
        snapshot["observations"],
        notes.get_failed_tasks(snapshot["task_notes"]),
    )


def task_failure_model(spark: SparkSession, folder: str) -> DataFrame:
    """Train and save the request failure model, and return the predicted risk of every submitted task."""
    snapshot = Snapshot(spark, folder)
    return risk.train_failure_model(
        Workspace.scratch(spark), snapshot["request_ledger"], snapshot["task_notes"]
    )
