"""Tests of file formats, versioned datasets and workspace files written by external tools."""

import json
import math
from dataclasses import replace
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit, raise_error, when

from stationflow import schemas
from stationflow.operators import ledger, notes
from stationflow.sources import deliveries, formats
from stationflow.sources.dataset import Dataset
from stationflow.sources.formats import Csv, JsonArrays, JsonLines, JsonObjects, Parquet
from stationflow.sources.snapshot import Snapshot
from tests.builders import (
    DAILY_MAX,
    make_arrow_table,
    make_work_item,
    january,
    make_observation,
    make_payload,
    make_df,
    task_id,
)
from tests.comparison import assert_same_rows, to_sorted_rows

TEXTS = [
    None,
    "",
    " a ",
    '"',
    'a,"b"',
    "\\",
    '\\"',
    "#",
    "a\nb",
    "a\r\nb\r",
    "\t",
    "\ufeff",
    "null",
    "text",
    "è🌡",
]
NUMBERS = [None, math.nan, math.inf, -math.inf, 0.1, -1e-300]
TYPED_SCHEMA = "text string, number double, day date"
TYPED_ROWS = [(text, number, date(1, 1, 1)) for text in TEXTS for number in NUMBERS] + [
    (None, None, None)
] * 2

KEYED_SCHEMA = "key string, n int"


@pytest.fixture
def dataset(spark, tmp_path) -> Dataset:
    return Dataset(
        spark, str(tmp_path / "a folder"), Parquet(KEYED_SCHEMA), key=("key",)
    )


@pytest.mark.parametrize("layout", [Csv, JsonArrays, JsonLines, Parquet])
def test_rows_round_trip_in_every_format(spark, tmp_path, layout):
    dataset = Dataset(spark, str(tmp_path), layout(TYPED_SCHEMA))
    dataset.overwrite(make_df(TYPED_SCHEMA, []))
    assert dataset.read().isEmpty()
    dataset.append(make_df(TYPED_SCHEMA, TYPED_ROWS))
    dataset.append(make_df(TYPED_SCHEMA, []))
    assert_same_rows(dataset.read(), TYPED_ROWS, tolerance=0)


def test_json_objects_are_split_into_valid_json_files(
    spark, tmp_path, monkeypatch, settings
):
    monkeypatch.setattr(formats, "JSON_FILE_BYTES", 1)
    settings("spark.sql.execution.arrow.maxRecordsPerBatch", "5")
    payload_log = {text: {"station": [text]} for text in TEXTS[1:]}
    layout = JsonObjects(schemas.PAYLOAD_LOG)
    folder = tmp_path / "log"
    entries = make_df(
        schemas.PAYLOAD_LOG,
        [(task, json.dumps(entry)) for task, entry in payload_log.items()],
    )
    layout.save(entries.coalesce(1), str(folder))

    documents = [json.loads(path.read_bytes()) for path in folder.glob("part-*")]
    assert len(documents) > 1
    assert {
        task: entry for document in documents for task, entry in document.items()
    } == payload_log
    assert {
        task: json.loads(text)
        for task, text in layout.load(spark.read, [str(folder)]).collect()
    } == payload_log


def test_delivered_files_round_trip_special_names_and_binary_content(spark, tmp_path):
    names = [
        "a (1).zip",
        "_a.zip",
        ".a.zip",
        ".zip",
        "a:b%41+[c]{d}*?\\.zip",
        "è" * 120 + ".zip",
    ]
    files = [(name, name.encode() + b"\xff\r\n") for name in names] + [
        ("empty:1.zip", b"")
    ]
    folder = str(tmp_path / "a folder")
    deliveries.write_files(
        make_df("file_name string, content binary", [*files, ("other.ZIP", b"")]),
        folder,
    )
    assert_same_rows(deliveries.read_archives(spark, folder).drop("received_at"), files)


def test_workspace_bootstraps_from_external_files(workspace, tmp_path):
    station = {
        "id": "a",
        "name": "Alfa",
        "network": "net",
        "lon": 1,
        "lat": 2,
        "height": 3,
        "owner": "ignored",
    }
    series = {
        "station": "a",
        "variable": DAILY_MAX,
        "begin": "2020-01-01T00:00:00",
        "end": "2020-01-09T00:00:00",
    }
    (tmp_path / "station_infos.json").write_text(json.dumps([station], indent=2))
    (tmp_path / "series_infos.json").write_text(json.dumps([series]))
    (tmp_path / "payloads.json").write_text(f'{{"t": {make_payload(["a"])}}}')
    (tmp_path / "requests.json").write_text('{"a": {"2": {"0": "t", "1": null}}}')
    header = "name,id,v,from,to,count,timeline_section,agg_period,task_id"
    (tmp_path / "requests.csv").write_text(
        f'{header}\r\nAlfa,a,"{DAILY_MAX}",2020-01-01,2020-01-02,2,0,86400,t\r\n'
    )
    (tmp_path / "fragments").mkdir()
    observation = make_observation("a", january(1), 1.5)
    pq.write_table(
        make_arrow_table(schemas.OBSERVATIONS.replace("_ts", ""), [observation]),
        tmp_path / "fragments/t.parquet",
    )
    (tmp_path / "fragments/t.csv").write_text("not a fragment")

    work_item = make_work_item("Alfa", "a", january(1), january(2))
    workspace.ledger.append(make_df(schemas.LEDGER, [("later", *work_item)]))
    assert to_sorted_rows(workspace.ledger.read()) == [
        ("later", *work_item),
        ("t", *work_item),
    ]
    assert to_sorted_rows(workspace.catalog().select("name", "height", "end_date")) == [
        ("Alfa", 3.0, january(9))
    ]
    assert to_sorted_rows(
        workspace.payloads().select("task", "variables", "stations")
    ) == [("t", [DAILY_MAX], ["a"])]
    assert to_sorted_rows(ledger.flatten_legacy(workspace.legacy_ledger.read())) == [
        ("a", 2, 0, "t")
    ]
    assert to_sorted_rows(workspace.temperatures.observations.read()) == [observation]
    assert workspace.store(["RAIN"]).observations.read().isEmpty()


def test_ledgers_and_notes_are_optional_but_payload_log_and_catalog_are_required(
    workspace, tmp_path
):
    assert (
        workspace.valid_requests().isEmpty()
        and workspace.legacy_ledger.read().isEmpty()
    )
    (tmp_path / "requests.csv").touch()
    assert workspace.ledger.read().isEmpty()
    for read in (workspace.payloads, workspace.catalog):
        with pytest.raises(FileNotFoundError):
            read()


def test_notes_are_read_when_one_source_is_missing(workspace, tmp_path):
    (tmp_path / "invalid").mkdir()
    (tmp_path / "invalid/list.txt").write_bytes(b"task\r\nlisted\r\n\r\n")
    (tmp_path / "invalid_tasks.txt").write_text(f"see {task_id(1)}!")
    mentions = notes.extract_failure_mentions(workspace.notes()).select(
        "source", "task"
    )
    assert to_sorted_rows(mentions) == [("list", "listed"), ("pasted", task_id(1))]


def test_snapshot_restore_does_not_overwrite_existing_workspace(
    spark, odd_snapshot, tmp_path
):
    (tmp_path / "reports").mkdir()
    with pytest.raises(FileExistsError):
        Snapshot(spark, odd_snapshot).restore("report_files", root=str(tmp_path))


def test_each_csv_file_is_parsed_with_its_own_header(spark, tmp_path):
    (tmp_path / "one.csv").write_text("key,n\n1,2\n")
    (tmp_path / "two 2.csv").write_text('\ufeffn,"key"\r\n1,2\r\n')
    assert to_sorted_rows(
        Csv(KEYED_SCHEMA).load(spark.read, [str(tmp_path)]).select("key", "n")
    ) == [("1", 2), ("2", 1)]


def test_read_reports_preserves_external_file_names(spark, tmp_path):
    files = {
        "export-a%41.csv": "1",
        "export-a+b.csv": "2",
        "_xport-hid.csv": "3",
        ".xport.csv": "4",
        "e%20.csv": "",
    }
    for name, content in files.items():
        (tmp_path / name).write_text(content)
    assert_same_rows(
        deliveries.read_reports(spark, str(tmp_path)).drop("received_at"), files.items()
    )


def test_writes_apply_in_order_with_snapshot_isolation(dataset):
    dataset.append(make_df(KEYED_SCHEMA, [("a", 1), ("a", 1), ("b", 1), ("c", 1)]))
    initial_df = dataset.read()
    dataset.upsert(make_df(KEYED_SCHEMA, [("a", 2), ("d", 2)]))
    dataset.replace(
        make_df("key string", [("b",), ("d",), ("d",)]),
        make_df(KEYED_SCHEMA, [("d", 3)]),
    )
    dataset.append(make_df(KEYED_SCHEMA, [("a", 4)]))
    assert to_sorted_rows(dataset.read()) == [("a", 2), ("a", 4), ("c", 1), ("d", 3)]
    assert initial_df.count() == 4


def test_replace_records_only_existing_keys(spark, dataset):
    dataset.overwrite(make_df(KEYED_SCHEMA, [("old", 1), ("other", 1)]))
    dataset.replace(
        make_df("key string", [("old",), ("new",)]), make_df(KEYED_SCHEMA, [("new", 2)])
    )
    assert to_sorted_rows(spark.read.parquet(f"{dataset.root}/keys/version=2")) == [
        ("old",)
    ]


def test_replace_does_not_scan_existing_data_files(dataset):
    dataset.replace(
        make_df("key string", [("a",), ("b",)]),
        make_df(KEYED_SCHEMA, [("a", 1), ("b", 1)]),
    )
    original_files = {
        path: path.read_bytes()
        for path in Path(dataset.root).glob("rows/version=1/*.parquet")
    }
    for path in original_files:
        # Deliberately corrupt the data files so that any scan of them fails.
        path.write_bytes(b"unreadable")
    dataset.replace(make_df("key string", [("a",)]), make_df(KEYED_SCHEMA, [("a", 2)]))
    for path, content in original_files.items():
        path.write_bytes(content)
    assert original_files and to_sorted_rows(dataset.read()) == [("a", 2), ("b", 1)]


@pytest.mark.parametrize("write", [Dataset.overwrite, Dataset.append, Dataset.upsert])
def test_failed_write_leaves_dataset_unchanged(spark, dataset, write):
    dataset.overwrite(make_df(KEYED_SCHEMA, [("a", 1)]))
    failing_col = when(col("id") < 3, 2).otherwise(raise_error("stopped"))
    with pytest.raises(Exception, match="stopped"):
        write(
            dataset,
            spark.range(0, 4, 1, 4).select(
                lit("a").alias("key"), failing_col.alias("n")
            ),
        )
    assert to_sorted_rows(dataset.read()) == [("a", 1)]
    dataset.upsert(make_df(KEYED_SCHEMA, [("a", 3)]))
    assert to_sorted_rows(dataset.read()) == [("a", 3)]


def test_dataset_auto_compacts_and_lists_unused_paths(dataset):
    dataset = replace(dataset, max_changes=2)
    for n in range(3):
        dataset.upsert(make_df(KEYED_SCHEMA, [("a", n), (str(n), n)]))
    assert to_sorted_rows(dataset.read()) == [("0", 0), ("1", 1), ("2", 2), ("a", 2)]
    expected_unused = [
        "1.full",
        "2.upsert",
        "3.upsert",
        "version=1",
        "version=2",
        "version=3",
    ]
    assert [
        path.rpartition("/")[2] for path in dataset.unused_paths()
    ] == expected_unused


def versions_read(dataset: Dataset) -> set[str]:
    return {
        path.split("/")[-2].removeprefix("version=")
        for path in dataset.read().inputFiles()
        if "/rows/" in path
    }


def replace_keys(dataset: Dataset, keys: str, n: int) -> None:
    df = make_df(KEYED_SCHEMA, [(key, n) for key in keys])
    dataset.replace(df, df)


def test_read_skips_fully_superseded_version(dataset):
    replace_keys(dataset, "ab", 1)
    replace_keys(dataset, "ac", 2)
    pinned_dataset = dataset.pinned()
    replace_keys(dataset, "b", 3)
    assert versions_read(dataset) == {"2", "3"} and to_sorted_rows(dataset.read()) == [
        ("a", 2),
        ("b", 3),
        ("c", 2),
    ]
    assert to_sorted_rows(pinned_dataset.read()) == [("a", 2), ("b", 1), ("c", 2)]
    unused_paths = [path.removeprefix(dataset.root) for path in dataset.unused_paths()]
    assert unused_paths == ["/indexed/1", "/index/version=1", "/rows/version=1"]


def test_uncommitted_replace_does_not_supersede_any_version(
    dataset, stop_before_commit
):
    replace_keys(dataset, "a", 1)
    stop_before_commit(dataset)
    with pytest.raises(InterruptedError):
        replace_keys(dataset, "a", 2)
    replace_keys(dataset, "b", 3)
    assert to_sorted_rows(dataset.read()) == [("a", 1), ("b", 3)]
