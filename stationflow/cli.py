"""Command-line interface with a subcommand for each workspace job, plus `query` for the predefined queries."""

import inspect
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from stationflow import schemas
from stationflow.functions.descriptors import DAILY, T_MAX, T_MIN
from stationflow.functions.requests import MAX_BATCH_ROWS
from stationflow.operators import packing, tracking
from stationflow.operators.planning import DEFAULT_SECTION_DAYS, Backfill, split_items
from stationflow.operators.reports import TEMPERATURE_KEYWORDS
from stationflow.plans import backfill, ingestion, maintenance, publishing
from stationflow.queries import (
    bookkeeping,
    catalogs,
    climate,
    planning,
    rainfall,
    reports,
    store,
    streams,
)
from stationflow.runtime import build_session
from stationflow.sources.snapshot import WORKSPACE_TABLES, Snapshot
from stationflow.sources.streams import parquet_stream
from stationflow.sources.workspace import Workspace
from stationflow.streaming import intake, monitors
from stationflow.streaming.runner import await_all

Query = Callable[[SparkSession, str], DataFrame]


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand and show the first rows of its result, or write the full result to `--output`."""
    args = _build_parser().parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session(settings=dict(args.conf))
    result_df = args.run(Workspace(spark, args.folder), args)
    if result_df is not None and args.output:
        result_df.write.parquet(args.output)
    elif result_df is not None:
        result_df.show(truncate=40)


def get_named_queries() -> dict[str, Query]:
    """Return the predefined queries, keyed by function name."""
    return {
        name: function
        for module in (
            catalogs,
            planning,
            bookkeeping,
            reports,
            store,
            climate,
            rainfall,
            streams,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _plan(workspace: Workspace, args: Namespace) -> DataFrame:
    """Write pending requests to the outbox."""
    backfill_spec = _build_backfill(args)
    if args.resume == "dates":
        stations_df = workspace.stations.require()
        series_df = workspace.series.require()
        uncovered_df = tracking.build_uncovered_items(
            stations_df, series_df, backfill_spec, workspace.valid_requests()
        )
        items_df = split_items(uncovered_df, args.max_rows)
    elif args.resume == "values":
        items_df = backfill.build_refill_items(
            workspace, backfill_spec, workspace.temperatures.observations.require()
        )
    else:
        items_df = backfill.get_outstanding_items(
            workspace, backfill_spec, resume=args.resume == "sections"
        )
    pack_fn = packing.pack_sharded if args.sharded else packing.pack_first_fit
    return backfill.write_requests_to_outbox(
        workspace, items_df, args.email, args.max_rows, pack_fn
    )


def _record(workspace: Workspace, args: Namespace) -> None:
    """Stream new service replies from a Parquet directory into the payload log and the ledger."""
    replies_df = parquet_stream(workspace.spark, args.replies, schemas.REPLIES)
    intake.start_reply_stream(workspace, replies_df, args.every).awaitTermination()


def _ingest(workspace: Workspace, args: Namespace) -> DataFrame:
    """Ingest all delivered reports, or all archives, and summarize each file."""
    if args.archives:
        return ingestion.ingest_archives(
            workspace, workspace.archives(), dict(args.keywords)
        ).file_summaries()
    return ingestion.ingest_reports(
        workspace, workspace.reports(), dict(args.keywords)
    ).file_summaries()


def _watch(workspace: Workspace, args: Namespace) -> None:
    """Incrementally ingest the reports or archives that have arrived since the last watch run."""
    start = (
        intake.ingest_arriving_archives
        if args.archives
        else intake.ingest_arriving_reports
    )
    start(workspace, dict(args.keywords), interval=args.every).awaitTermination()


def _monitor(workspace: Workspace, args: Namespace) -> None:
    """Update the daily table, duplicate alerts and series progress from the store or from new fragments."""
    if args.fragments is None:
        monitors.start_store_monitor(workspace, args.every).awaitTermination()
        return
    observations_df = parquet_stream(
        workspace.spark, args.fragments, schemas.OBSERVATIONS
    )
    trackers = (
        monitors.track_daily_extremes,
        monitors.track_duplicates,
        monitors.track_series_progress,
    )
    await_all([tracker(workspace, observations_df, args.every) for tracker in trackers])


def _audit(workspace: Workspace, args: Namespace) -> DataFrame:
    """Ingest all reports, export the station list and audit the store."""
    return (
        ingestion.ingest_and_audit_deliveries
        if args.with_archives
        else ingestion.ingest_and_audit
    )(workspace)


def _failures(workspace: Workspace, args: Namespace) -> DataFrame:
    """Show the failed tasks and the temperature observations that a purge would delete."""
    return ingestion.review_orphans(workspace, args.add_orphans)


def _enrich(workspace: Workspace, args: Namespace) -> None:
    """Add the town, province, region, country and basin from the reports to the station catalog."""
    ingestion.enrich_stations(workspace, args.keep)


def _publish(workspace: Workspace, args: Namespace) -> DataFrame:
    """Ingest, purge and merge temperature and rainfall observations, then write the daily dataset."""
    return publishing.publish_daily_dataset(workspace)


def _refresh(workspace: Workspace, args: Namespace) -> DataFrame:
    """Overwrite the saved catalogs with newer JSON downloads and list the changed series."""
    if args.stations:
        workspace.stations.overwrite(
            workspace.stations.format.load(workspace.spark.read, [args.stations])
        )
    return backfill.refresh_series(
        workspace, workspace.series.format.load(workspace.spark.read, [args.series])
    )


def _repair(workspace: Workspace, args: Namespace) -> DataFrame:
    """Rebuild missing payloads from the ledger."""
    return backfill.rebuild_payloads(workspace, args.email)


def _migrate(workspace: Workspace, args: Namespace) -> DataFrame:
    """Migrate the legacy ledger into the current ledger."""
    return backfill.migrate_legacy_ledger(workspace, _build_backfill(args))


def _purge(workspace: Workspace, args: Namespace) -> DataFrame:
    """Delete the stored observations of failed tasks."""
    return maintenance.purge_failed_tasks(
        workspace.store(args.store).observations, workspace.notes()
    )


def _compact(workspace: Workspace, args: Namespace) -> DataFrame:
    """Compact the stored observations, partitioning by variable and year."""
    return maintenance.compact_store(workspace.store(args.store).observations)


def _merge(workspace: Workspace, args: Namespace) -> None:
    """Update the merged table, keeping one value per station, variable and interval."""
    maintenance.merge_observations(workspace.store(args.store), workspace.payloads())


def _export(workspace: Workspace, args: Namespace) -> None:
    """Save the workspace as a snapshot of Parquet tables."""
    Snapshot(workspace.spark, args.snapshot).save(workspace)


def _restore(workspace: Workspace, args: Namespace) -> None:
    """Restore the workspace from a snapshot."""
    Snapshot(workspace.spark, args.snapshot).restore(
        *WORKSPACE_TABLES, root=workspace.root
    )


def _query(workspace: Workspace, args: Namespace) -> DataFrame:
    """Run a predefined query on a snapshot."""
    return get_named_queries()[args.name](workspace.spark, args.folder)


def _build_backfill(args: Namespace) -> Backfill:
    return Backfill(
        args.variables,
        args.codes,
        args.periods,
        args.first_date,
        args.last_date,
        args.section_days,
    )


def _assignment(text: str) -> tuple[str, str]:
    name, _, value = text.partition("=")
    if not name or not value:
        raise ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return name, value


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="stationflow",
        description="Plan, ingest and audit a backfill of station data.",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, folder_metavar: str = "WORKSPACE"
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.add_argument("folder", metavar=folder_metavar)
        subparser.add_argument(
            "--output", help="new folder for the whole result, as Parquet"
        )
        subparser.add_argument(
            "--conf",
            action="append",
            type=_assignment,
            default=[],
            help="a Spark NAME=VALUE",
        )
        subparser.set_defaults(run=handler)
        return subparser

    plan = add_command("plan", _plan)
    migrate = add_command("migrate", _migrate)
    for subparser in (plan, migrate):
        subparser.add_argument(
            "--variables",
            nargs="+",
            required=True,
            help="B12101 is temperature, B13011 rain",
        )
        subparser.add_argument(
            "--codes",
            nargs="+",
            type=int,
            required=True,
            help="1 total, 2 maximum, 3 minimum",
        )
        subparser.add_argument(
            "--periods", nargs="+", type=int, default=[DAILY], help="in seconds"
        )
        subparser.add_argument("--first-date", type=date.fromisoformat, required=True)
        subparser.add_argument("--last-date", type=date.fromisoformat, required=True)
        subparser.add_argument("--section-days", type=int, default=DEFAULT_SECTION_DAYS)
    plan.add_argument(
        "--email", nargs="+", required=True, help="several addresses take turns"
    )
    plan.add_argument("--max-rows", type=int, default=MAX_BATCH_ROWS)
    plan.add_argument(
        "--sharded", action="store_true", help="pack in parallel within each group"
    )
    plan.add_argument(
        "--resume",
        choices=("sections", "dates", "values", "off"),
        default="sections",
        help="skip the sections or the dates already requested, or ask again for the days stored without a value",
    )

    record = add_command("record", _record)
    monitor = add_command("monitor", _monitor)
    record.add_argument("replies", help="folder to which Parquet files are only added")
    monitor.add_argument(
        "fragments",
        nargs="?",
        help="in place of the store: a folder that only gains Parquet files",
    )
    ingest = add_command("ingest", _ingest)
    watch = add_command("watch", _watch)
    for subparser in (ingest, watch):
        subparser.add_argument(
            "--archives",
            action="store_true",
            help="read the ZIP archives instead of the reports",
        )
        subparser.add_argument(
            "--keywords",
            nargs="+",
            type=_assignment,
            default=TEMPERATURE_KEYWORDS,
            metavar="WORD=VARIABLE",
        )
    for subparser in (record, monitor, watch):
        subparser.add_argument(
            "--every", help='keep running at this interval, such as "5 minutes"'
        )

    refresh = add_command("refresh", _refresh)
    refresh.add_argument("--series", required=True)
    refresh.add_argument("--stations")
    add_command("repair", _repair).add_argument("--email", required=True)
    add_command("audit", _audit).add_argument(
        "--with-archives", action="store_true", help="read the ZIP archives too"
    )
    failures = add_command("failures", _failures)
    failures.add_argument(
        "--add-orphans",
        action="store_true",
        help="first list the tasks without a payload as failed",
    )
    add_command("enrich", _enrich).add_argument(
        "--keep", default="", help='further catalog columns, as in "owner string"'
    )
    add_command("publish", _publish)
    for subparser in (
        add_command("purge", _purge),
        add_command("compact", _compact),
        add_command("merge", _merge),
    ):
        subparser.add_argument(
            "--store",
            nargs="+",
            default=[T_MIN, T_MAX],
            help="the store's variables, such as RAIN",
        )
    add_command("export", _export).add_argument("snapshot")
    add_command("restore", _restore).add_argument("snapshot")
    add_command("query", _query, "SNAPSHOT").add_argument(
        "name", choices=get_named_queries(), metavar="NAME"
    )
    return parser
