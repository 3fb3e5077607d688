"""End-to-end CLI tests covering a backfill from the initial plan to backup."""

import json

import pyarrow.parquet as pq
import pytest

from stationflow import schemas
from stationflow.cli import main
from stationflow.sources.workspace import Workspace
from tests.builders import (
    SENDER,
    make_arrow_table,
    make_data_block,
    january,
    make_observation,
    make_reply,
    make_report,
    make_station_line,
    task_id,
    write_inputs,
    make_zip,
)
from tests.comparison import assert_same_rows, to_sorted_rows

SELECTION_ARGS = "--variables B12101 --codes 2 --first-date 2020-01-01 --last-date 2020-01-03".split()
PLAN_ARGS = [*SELECTION_ARGS, "--email", SENDER]


def test_backfill_end_to_end(workspace, tmp_path, tmp_path_factory):
    def run_cli(
        command: str, *options: object, folder: object = tmp_path
    ) -> list[dict]:
        output = tmp_path_factory.mktemp("result") / "rows"
        main([command, str(folder), *map(str, options), "--output", str(output)])
        return pq.read_table(output).to_pylist() if output.exists() else []

    write_inputs(tmp_path)
    [request] = run_cli("plan", *PLAN_ARGS)
    assert request["stations"] == ["a", "b"]

    replies_dir = tmp_path_factory.mktemp("replies")
    pq.write_table(
        make_arrow_table(
            schemas.REPLIES, [make_reply(1, task_id(1), request["batch_items"])]
        ),
        replies_dir / "1.parquet",
    )
    run_cli("record", replies_dir)
    assert run_cli("plan", *PLAN_ARGS, "--resume", "dates", "--sharded") == []
    assert (
        run_cli("repair", "--email", SENDER)
        == run_cli("migrate", *SELECTION_ARGS)
        == []
    )

    blocks = [
        make_data_block("Alfa", [1, "", 3, 4]),
        make_data_block("Beta", [5, 6, "NaN", 8]),
    ]
    text = make_report(blocks, [make_station_line("Alfa"), make_station_line("Beta")])
    (tmp_path / f"reports/export-{task_id(1)}.csv").write_text(text)
    run_cli("watch")
    assert {row["measure"]: row["n"] for row in run_cli("audit")}["stored_rows"] == 8
    gap_items = [
        item
        for request in run_cli("plan", *PLAN_ARGS, "--resume", "values")
        for item in request["batch_items"]
    ]
    assert [(item["id"], item["from_date"]) for item in gap_items] == [
        ("a", january(2)),
        ("b", january(3)),
    ]

    assert [row["rows_removed"] for row in run_cli("purge")] == [0, 0]
    assert sum(row["n_rows"] for row in run_cli("compact")) == 8
    run_cli("merge")
    assert workspace.temperatures.merged.read().count() == 8

    snapshot_dir = tmp_path_factory.mktemp("snapshot")
    restore_dir = tmp_path_factory.mktemp("copy")
    run_cli("export", snapshot_dir)
    assert {
        row["status"] for row in run_cli("query", "task_status", folder=snapshot_dir)
    } == {"stored", "waiting"}
    assert [
        row["n_rows"]
        for row in run_cli("query", "stream_series_progress", folder=snapshot_dir)
    ] == [4, 4]
    run_cli("restore", snapshot_dir, folder=restore_dir)
    assert_same_rows(
        Workspace(workspace.spark, str(restore_dir)).ledger.read(),
        workspace.ledger.read(),
    )
    assert (restore_dir / f"reports/export-{task_id(1)}.csv").read_text() == text


@pytest.mark.parametrize("command", ["ingest", "watch"])
def test_archives_can_be_reingested_with_different_keywords(
    workspace, tmp_path, command
):
    write_inputs(tmp_path)
    (tmp_path / "archives").mkdir()
    text = make_report(
        [make_data_block("Alfa", [2], "Neve"), make_data_block("Alfa", [3], "Vento")],
        [make_station_line("Alfa")],
    )
    (tmp_path / "archives/a.zip").write_bytes(make_zip({"export-t.csv": text}))
    for keyword, variable, value in (("Neve", "SNOW", 2.0), ("Vento", "WIND", 3.0)):
        main(
            [
                command,
                str(tmp_path),
                "--archives",
                "--keywords",
                f"{keyword}={variable}",
            ]
        )
        assert to_sorted_rows(
            workspace.store([variable]).observations.read().select("value")
        ) == [(value,)]


def test_monitor_streams_from_fragment_directory(workspace, tmp_path, tmp_path_factory):
    fragments_dir = tmp_path_factory.mktemp("fragments")
    rows = [make_observation("a", january(1), value) for value in (1.0, 2.0)]
    pq.write_table(
        make_arrow_table(schemas.OBSERVATIONS, rows), fragments_dir / "1.parquet"
    )
    main(["monitor", str(tmp_path), str(fragments_dir)])
    assert to_sorted_rows(workspace.daily.read()) == [
        ("a", january(1), None, 2.0, None)
    ]
    assert to_sorted_rows(workspace.duplicate_alerts.read().select("conflict")) == [
        (True,)
    ]
    assert to_sorted_rows(workspace.series_progress.read().select("n_rows")) == [(2,)]


def test_refresh_updates_series_and_station_catalogs(workspace, tmp_path, capsys):
    write_inputs(tmp_path)
    series_path = tmp_path / "new_series.json"
    stations_path = tmp_path / "new_stations.json"
    series_path.write_text(json.dumps([{"station": "c", "variable": "v"}]))
    stations_path.write_text(json.dumps([{"id": "c"}]))
    main(
        [
            "refresh",
            str(tmp_path),
            "--series",
            str(series_path),
            "--stations",
            str(stations_path),
        ]
    )
    assert "added" in capsys.readouterr().out
    assert to_sorted_rows(workspace.catalog().select("id", "v")) == [("c", "v")]


@pytest.mark.parametrize(
    "arguments", [[], ["query", ".", "nonsense"], ["ingest", ".", "--keywords", "Neve"]]
)
def test_invalid_arguments_are_rejected(arguments):
    with pytest.raises(SystemExit):
        main(arguments)
