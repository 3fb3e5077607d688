"""Jobs that plan backfill requests and record the submitted ones."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, parse_json, to_variant_object

from stationflow.functions.requests import MAX_BATCH_ROWS
from stationflow.operators import (
    catalog,
    ledger,
    packing,
    payloads,
    planning,
    replies,
    tracking,
)
from stationflow.operators.planning import Backfill
from stationflow.runtime import materialize, run_concurrently
from stationflow.sources.workspace import Workspace

Packer = Callable[[DataFrame, int], DataFrame]


def get_outstanding_items(
    workspace: Workspace, backfill: Backfill, resume: bool = True
) -> DataFrame:
    """Return the backfill's work items. With `resume`, exclude those already covered by a valid request."""
    items = planning.build_work_items(workspace.catalog(), backfill)
    return (
        planning.filter_pending_items(items, workspace.valid_requests())
        if resume
        else items
    )


def build_refill_items(
    workspace: Workspace, backfill: Backfill, observations: DataFrame
) -> DataFrame:
    """Build non-overlapping work items to re-request days that were requested and ingested but have no value.

    Deferred gaps, such as those covered by a pending refill, are written to `deferred_holes`.
    """
    stations = workspace.stations.require()
    ledger_rows = workspace.ledger.read()
    gaps = materialize(
        tracking.classify_gaps(
            stations, backfill, ledger_rows, workspace.valid_requests(), observations
        )
    )
    workspace.deferred_holes.overwrite(gaps.filter("reason IS NOT NULL"))
    return planning.build_range_items(gaps.filter("reason IS NULL"), stations, backfill)


def plan_requests(
    workspace: Workspace,
    backfill: Backfill,
    email: str | Sequence[str],
    max_rows: int = MAX_BATCH_ROWS,
    resume: bool = True,
    packer: Packer = packing.pack_first_fit,
) -> DataFrame:
    """Plan the outstanding requests, write their payloads to the outbox and return them. Nothing is sent.

    Items too large for any request are written to `oversize_items` instead.
    """
    return write_requests_to_outbox(
        workspace,
        get_outstanding_items(workspace, backfill, resume),
        email,
        max_rows,
        packer,
    )


def write_requests_to_outbox(
    workspace: Workspace,
    items: DataFrame,
    email: str | Sequence[str],
    max_rows: int = MAX_BATCH_ROWS,
    packer: Packer = packing.pack_first_fit,
) -> DataFrame:
    """Pack work items into requests and overwrite the outbox with one JSON line per request.

    Each line contains the `payload` to send and the `batch_items` to pass back with the service's reply.
    """
    packed = packer(items, max_rows)
    requests = packing.build_batch_requests(packed, email)
    outbox = requests.withColumns(
        {
            "payload": parse_json(payloads.payload_json()),
            "batch_items": to_variant_object("batch_items"),
        }
    )
    run_concurrently(
        workspace.spark,
        lambda: workspace.outbox.overwrite(outbox),
        lambda: workspace.oversize_items.overwrite(packed.filter("oversize")),
    )
    return requests


def record_replies(workspace: Workspace, service_replies: DataFrame) -> None:
    """Record the accepted batches in the payload log and the ledger, creating either if it is missing.

    The ledger is written last because it prevents work from being requested again. Both writes are
    idempotent, so rerunning after an interruption between them completes both.
    """
    accepted_replies = materialize(replies.filter_accepted_replies(service_replies))
    record_payloads(workspace, accepted_replies)
    append_ledger_items(workspace, accepted_replies)


def record_payloads(workspace: Workspace, accepted_replies: DataFrame) -> None:
    """Upsert the payload from each task's latest accepted reply into the payload log."""
    latest_payloads = replies.extract_accepted_payloads(accepted_replies)
    workspace.payload_log.upsert(
        payloads.find_newer_entries(latest_payloads, workspace.payload_log.read())
    )


def append_ledger_items(workspace: Workspace, accepted_replies: DataFrame) -> None:
    """Append the items in `accepted_replies` to the ledger, skipping those already recorded."""
    workspace.ledger.append(
        ledger.find_unrecorded_rows(
            replies.extract_accepted_items(accepted_replies), workspace.ledger.read()
        )
    )


def rebuild_payloads(workspace: Workspace, email: str) -> DataFrame:
    """Rebuild missing payloads from the ledger, append them to the payload log with `email` and return them."""
    rebuilt = materialize(
        ledger.rebuild_missing_payloads(
            workspace.ledger.read(), workspace.payload_log.read()
        )
    )
    entries = rebuilt.withColumn("email", lit(email)).select(
        "task", payloads.payload_json().alias("payload")
    )
    workspace.payload_log.append(entries)
    return rebuilt


def migrate_legacy_ledger(workspace: Workspace, backfill: Backfill) -> DataFrame:
    """Append the legacy ledger's requests to the current ledger and return the rows added.

    Requests that match no work item are written to `unmatched_legacy`.
    """
    legacy_requests = ledger.flatten_legacy(workspace.legacy_ledger.read())
    matched = materialize(
        ledger.match_legacy(legacy_requests, workspace.catalog(), backfill)
    )
    new_rows = materialize(
        ledger.find_unmigrated_rows(matched, workspace.ledger.read())
    )
    run_concurrently(
        workspace.spark,
        lambda: workspace.ledger.append(new_rows),
        lambda: workspace.unmatched_legacy.overwrite(matched.filter("v IS NULL")),
    )
    return new_rows


def refresh_series(workspace: Workspace, new_series: DataFrame) -> DataFrame:
    """Overwrite the series catalog with `new_series` and return the added, removed and changed series."""
    old_series = workspace.series.read()
    workspace.series.overwrite(new_series)
    return catalog.diff_series(old_series, workspace.series.read())
