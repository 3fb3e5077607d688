"""Test the jobs that ingest plain and zipped deliveries, using files that simulate a user's downloads."""

import json
import os
from pathlib import Path

import pytest

from stationflow import schemas
from stationflow.climate.daily import compute_daily_extremes
from stationflow.runtime import materialize
from stationflow.sources import deliveries
from stationflow.streaming import intake
from tests.builders import (
    make_data_block,
    make_payload,
    make_report,
    make_station_line,
    make_df,
    write_inputs,
    make_zip,
)
from tests.comparison import assert_same_rows, to_sorted_rows


def make_beta_report(*values: object) -> str:
    return make_report([make_data_block("Beta", values)], [make_station_line("Beta")])


@pytest.fixture
def root(tmp_path: Path) -> Path:
    write_inputs(tmp_path)
    (tmp_path / "archives").mkdir()
    return tmp_path


@pytest.mark.parametrize("content", ["", "text"])
def test_file_names_resembling_encoded_names_are_not_decoded(spark, tmp_path, content):
    downloaded_names = ["encoded%a.csv", "encoded%%41.csv", "encoded%%5F%.csv"]
    written_names = ["encoded%b.csv", "_%41.csv"]
    for name in downloaded_names:
        (tmp_path / name).write_text(content)
    files = make_df(
        "file_name string, content string", [(name, content) for name in written_names]
    )
    deliveries.write_files(files, str(tmp_path))
    actual = deliveries.read_reports(spark, str(tmp_path)).select(
        "file_name", "content"
    )
    assert_same_rows(
        actual, [(name, content) for name in downloaded_names + written_names]
    )


def test_keeps_latest_download_when_files_arrive_out_of_order(
    workspace, root, monkeypatch
):
    listing_calls = []
    original_fn = deliveries.with_skipped_files
    monkeypatch.setattr(
        deliveries,
        "with_skipped_files",
        lambda *args: listing_calls.append(args) or original_fn(*args),
    )

    def write_and_ingest(*mtimes: int) -> list[tuple]:
        for mtime in mtimes:
            (root / f"archives/{mtime}.zip").write_bytes(
                make_zip({"export-t.csv": make_beta_report(mtime)})
            )
            os.utime(root / f"archives/{mtime}.zip", (mtime, mtime))
        intake.ingest_arriving_archives(workspace, files_per_batch=1).awaitTermination()
        return to_sorted_rows(
            workspace.temperatures.observations.read().select("value")
        )

    assert write_and_ingest(20, 30) == write_and_ingest(10) == [(30.0,)]
    assert len(listing_calls) == 2


def test_stream_caches_payload_and_station_lookups_until_they_change(workspace, root):
    read_lookups = intake._make_cached_lookup_reader(workspace)
    payloads, stations = read_lookups()
    assert read_lookups()[0] is payloads
    workspace.payload_log.upsert(
        make_df(schemas.PAYLOAD_LOG, [("recorded", make_payload(["b"]))])
    )
    assert to_sorted_rows(read_lookups()[0].select("task")) == [
        ("asked",),
        ("recorded",),
    ]
    (root / "payloads.json").write_text("{}")
    assert to_sorted_rows(read_lookups()[0].select("task")) == [("recorded",)]
    assert materialize(read_lookups()[1]) is stations
