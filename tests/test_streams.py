"""Compare streaming output with batch SQL, using shuffled input splits, a restart per split and one injected failure."""

from collections.abc import Callable
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import StreamingQuery

from stationflow import schemas
from stationflow.operators.payloads import with_joined_lists
from stationflow.queries import (
    bookkeeping_sql,
    climate_sql,
    planning_sql,
    reports_sql,
    streams_sql,
)
from stationflow.sources.dataset import Dataset
from stationflow.sources.deliveries import write_files
from stationflow.sources.snapshot import TABLE_SCHEMAS, Snapshot
from stationflow.sources.streams import parquet_stream
from stationflow.streaming import intake, monitors
from tests.builders import make_arrow_table, make_df
from tests.comparison import assert_same_table, run_sql
from tests.odd_tables import make_edge_case_tables

TABLES = make_edge_case_tables()


def get_table_split(name: str, split_index: int) -> list[tuple]:
    return Random(name).sample(TABLES[name], len(TABLES[name]))[split_index::2]


def fragments(folder: Path, *table_names: str) -> Callable[[int], None]:
    def write_split(index: int) -> None:
        for name in table_names:
            (folder / name).mkdir(exist_ok=True)
            pq.write_table(
                make_arrow_table(TABLE_SCHEMAS[name], get_table_split(name, index)),
                folder / name / f"{index}.parquet",
            )

    return write_split


@pytest.fixture
def play(stop_before_commit) -> Callable:
    def run_with_recovery(
        write_split: Callable[[int], None],
        start_query: Callable[[], StreamingQuery],
        failing_sink: Dataset,
    ) -> None:
        write_split(0)
        start_query().awaitTermination()
        write_split(1)
        stop_before_commit(failing_sink)
        with pytest.raises(StreamingQueryException, match="stopped at"):
            start_query().awaitTermination()
        start_query().awaitTermination()

    return run_with_recovery


@pytest.mark.parametrize(
    ("target", "track", "inputs", "sql"),
    [
        (
            "daily",
            monitors.track_daily_extremes,
            ["observations"],
            climate_sql.DAILY_EXTREMES,
        ),
        (
            "duplicate_alerts",
            monitors.track_duplicates,
            ["observations"],
            streams_sql.DUPLICATE_ALERTS,
        ),
        (
            "series_progress",
            monitors.track_series_progress,
            ["observations"],
            streams_sql.SERIES_PROGRESS,
        ),
        (
            "reply_rates",
            monitors.track_reply_rates,
            ["service_replies"],
            streams_sql.HOURLY_REPLY_RATES,
        ),
        (
            "delivery_delays",
            monitors.track_delivery_delays,
            ["payload_log", "report_files", "report_archives"],
            streams_sql.DELIVERY_DELAYS,
        ),
    ],
    ids=["daily", "duplicates", "progress", "rates", "delays"],
)
def test_streaming_tables_match_batch_results(
    workspace, tmp_path, odd_snapshot, play, target, track, inputs, sql
):
    def start_query() -> StreamingQuery:
        streams = [
            parquet_stream(workspace.spark, str(tmp_path / name), TABLE_SCHEMAS[name])
            for name in inputs
        ]
        return track(workspace, *streams)

    play(fragments(tmp_path, *inputs), start_query, getattr(workspace, target))
    assert_same_table(getattr(workspace, target).read(), run_sql(sql, odd_snapshot))
    assert list(tmp_path.glob("progress/*/state/*/*/*.changelog"))


def test_reply_ingestion_is_independent_of_arrival_order(
    spark, tmp_path, odd_snapshot, play
):
    workspace = Snapshot(spark, odd_snapshot).restore("request_ledger", "payload_log")

    def start_query() -> StreamingQuery:
        replies = parquet_stream(
            spark, str(tmp_path / "service_replies"), schemas.REPLIES
        )
        return intake.start_reply_stream(workspace, replies)

    play(fragments(tmp_path, "service_replies"), start_query, workspace.ledger)
    assert_same_table(
        workspace.ledger.read(), run_sql(planning_sql.RECORDED_LEDGER, odd_snapshot)
    )
    assert_same_table(
        with_joined_lists(workspace.payloads()),
        run_sql(bookkeeping_sql.UPSERTED_PAYLOADS, odd_snapshot),
    )


def test_report_ingestion_is_independent_of_batching(spark, odd_snapshot, play):
    workspace = Snapshot(spark, odd_snapshot).restore("station_catalog", "payload_log")
    store = workspace.temperatures

    def write_split(index: int) -> None:
        write_files(
            make_df(schemas.REPORT_FILES, get_table_split("report_files", index)),
            workspace.report_folder,
        )

    play(
        write_split,
        lambda: intake.ingest_arriving_reports(workspace, files_per_batch=9),
        store.resolved_stations,
    )
    assert_same_table(
        store.observations.read(),
        run_sql(reports_sql.INGESTED_TEMPERATURES, odd_snapshot),
    )
    assert_same_table(
        store.resolved_stations.read(),
        run_sql(reports_sql.RESOLVED_STATIONS, odd_snapshot),
    )
    assert_same_table(
        store.quarantine.read(), run_sql(reports_sql.INGEST_REJECTS, odd_snapshot)
    )
