"""Queries that plan the backfill of temperature and precipitation from 1989 to 2020."""

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, size

from stationflow.functions import descriptors
from stationflow.functions.times import format_iso_timestamp
from stationflow.operators import packing, planning, replies, tracking
from stationflow.operators.planning import Backfill
from stationflow.plans import backfill, risk
from stationflow.sources.snapshot import Snapshot
from stationflow.sources.workspace import Workspace

DAILY_BACKFILL = Backfill(
    variables=(descriptors.PRECIPITATION, descriptors.TEMPERATURE),
    codes=(descriptors.ACCUMULATION, descriptors.MAXIMUM, descriptors.MINIMUM),
    periods=descriptors.DAILY,
    first_date=date(1989, 1, 1),
    last_date=date(2021, 1, 1),
)
HOURLY_BACKFILL = replace(DAILY_BACKFILL, periods=descriptors.HOURLY)
SUBDAILY_BACKFILL = replace(
    DAILY_BACKFILL, periods=(descriptors.HOURLY, descriptors.QUARTER_HOURLY)
)

SENDER_EMAIL = "archivio@raccolta.example"


def plan_work_items(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily backfill work items per series and timeline section, with date ranges and expected row counts."""
    return planning.build_work_items(Snapshot(spark, folder).catalog(), DAILY_BACKFILL)


def resume_request_queue(spark: SparkSession, folder: str) -> DataFrame:
    """Return work items with no valid request in the CSV ledger, ranked by descending row count."""
    requests = (
        Snapshot(spark, folder).restore("request_ledger", "task_notes").valid_requests()
    )
    return planning.build_request_queue(
        planning.filter_pending_items(plan_work_items(spark, folder), requests)
    )


def pack_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Batch the queue using first-fit bin packing, enforcing the size limit and unique station names per batch."""
    return packing.pack_first_fit(
        planning.build_request_queue(_load_pending_items(spark, folder))
    ).drop("oversize")


def pack_batches_relaxed(spark: SparkSession, folder: str) -> DataFrame:
    """Batch the queue in parallel shards under the same constraints, at the cost of a few extra requests."""
    return packing.pack_sharded(_load_pending_items(spark, folder)).drop(
        "oversize", "batch_pos"
    )


def plan_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Run the full planning job on the catalogs and ledger, and return the pending payloads in send order."""
    return _format_requests(
        backfill.plan_requests(
            _restore_planning_workspace(spark, folder), DAILY_BACKFILL, SENDER_EMAIL
        )
    )


def replan_after_stop(spark: SparkSession, folder: str) -> DataFrame:
    """Resume an interrupted download: append accepted batches to the ledger, then plan the remaining requests."""
    workspace = _restore_planning_workspace(spark, folder)
    backfill.append_ledger_items(
        workspace,
        replies.filter_accepted_replies(Snapshot(spark, folder)["service_replies"]),
    )
    return _format_requests(
        backfill.plan_requests(workspace, DAILY_BACKFILL, SENDER_EMAIL)
    )


def plan_hourly_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Plan an hourly backfill from scratch, flagging items that exceed the request size limit as oversize."""
    items = planning.build_work_items(
        Snapshot(spark, folder).catalog(), HOURLY_BACKFILL
    )
    return packing.pack_first_fit(planning.build_request_queue(items))


def split_oversize_items(spark: SparkSession, folder: str) -> DataFrame:
    """Split hourly and 15-minute work items into chunks that each fit in one request."""
    chunks = planning.split_items(
        planning.build_work_items(Snapshot(spark, folder).catalog(), SUBDAILY_BACKFILL)
    )
    return chunks.select(
        *planning.ITEM_KEY,
        "item_from",
        "item_to",
        "piece_no",
        "agg_period",
        "from_date",
        "to_date",
        "row_count",
    )


def plan_subdaily_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Plan hourly and 15-minute requests for days not covered by a valid request, split to fit the size limit."""
    snapshot = Snapshot(spark, folder)
    stations = snapshot["station_catalog"]
    series = snapshot["series_catalog"]
    items = tracking.build_uncovered_items(
        stations, series, SUBDAILY_BACKFILL, snapshot.valid_requests()
    )
    return _format_requests(
        backfill.write_requests_to_outbox(
            Workspace.scratch(spark), planning.split_items(items), SENDER_EMAIL
        )
    )


def plan_refill_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Plan refill requests for days that were requested and ingested but have no value."""
    snapshot = Snapshot(spark, folder)
    workspace = snapshot.restore("station_catalog", "request_ledger", "task_notes")
    items = backfill.build_refill_items(
        workspace, DAILY_BACKFILL, snapshot["observations"]
    )
    return _format_requests(
        backfill.write_requests_to_outbox(workspace, items, SENDER_EMAIL)
    )


def planned_request_risks(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each planned request's failure probability with a model trained on past requests."""
    snapshot = Snapshot(spark, folder)
    workspace = Workspace.scratch(spark)
    risk.train_failure_model(
        workspace, snapshot["request_ledger"], snapshot["task_notes"]
    )
    requests = packing.build_batch_requests(
        packing.pack_first_fit(_load_pending_items(spark, folder)), SENDER_EMAIL
    )
    return risk.score_requests(workspace, requests).select(
        *packing.BATCH_KEY, "send_order", "est_rows", "risk"
    )


def backfill_progress(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize pending daily backfill work by network, descriptor and section, with subtotals."""
    snapshot = Snapshot(spark, folder)
    return planning.summarize_backfill_progress(
        snapshot.catalog(), DAILY_BACKFILL, snapshot.valid_requests()
    )


def uncovered_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Return planned date ranges with no valid request, including those missed when resuming by section number."""
    return tracking.find_uncovered_ranges(
        plan_work_items(spark, folder), Snapshot(spark, folder).valid_requests()
    )


def _load_pending_items(spark: SparkSession, folder: str) -> DataFrame:
    return planning.filter_pending_items(
        plan_work_items(spark, folder), Snapshot(spark, folder).valid_requests()
    )


def _restore_planning_workspace(spark: SparkSession, folder: str) -> Workspace:
    return Snapshot(spark, folder).restore(
        "station_catalog", "series_catalog", "request_ledger", "task_notes"
    )


def _format_requests(requests: DataFrame) -> DataFrame:
    """Select the request output columns, formatting timestamps and the station list as strings."""
    return requests.select(
        *packing.BATCH_KEY,
        "send_order",
        format_iso_timestamp("begin_ts").alias("begin_datetime"),
        format_iso_timestamp("end_ts").alias("end_datetime"),
        array_join("stations", ",").alias("stations"),
        size("batch_items").alias("n_items"),
        "est_rows",
        "email",
        "fmt",
    )
