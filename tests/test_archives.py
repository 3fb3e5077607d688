"""Test zipped report ingestion against sequential extraction, using synthetic and deliberately corrupted archives."""

import io
import json
import tracemalloc
import zipfile
from datetime import datetime
from random import Random

from stationflow import schemas
from stationflow.operators import archives
from stationflow.queries import reports, reports_sql
from tests.builders import make_df, write_snapshot, make_zip
from tests.comparison import (
    assert_same_rows,
    assert_same_table,
    to_sorted_rows,
    run_sql,
)
from tests.odd_tables import make_edge_case_tables

TABLES = make_edge_case_tables()


def read_zip_members(content: bytes) -> dict[str, bytes] | None:
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as archive:
            return {
                name: archive.read(name)
                for name in archive.namelist()
                if not name.endswith("/")
            }
    except zipfile.BadZipFile:
        return None


def test_zipping_a_report_does_not_change_its_rows(spark, odd_snapshot, tmp_path):
    latest_reports = {}
    for file_name, received_at, content in sorted(
        TABLES["report_archives"], key=lambda row: (row[1], row[0])
    ):
        for name, data in (read_zip_members(content) or {}).items():
            if file_name.endswith(".zip") and "/" not in name:
                latest_reports[name] = (
                    name,
                    received_at,
                    data.decode(errors="replace"),
                )
    unzipped_snapshot = write_snapshot(
        tmp_path, **TABLES | {"report_files": latest_reports.values()}
    )
    expected = run_sql(reports_sql.INGESTED_TEMPERATURES, unzipped_snapshot)
    assert expected.num_rows > 0
    assert_same_table(reports.ingest_archives(spark, odd_snapshot), expected)


def test_corrupt_archives_do_not_fail_job_or_return_wrong_bytes():
    rng = Random(0)
    text = b"some report\n" * 20
    files = []
    for compression in (
        zipfile.ZIP_STORED,
        zipfile.ZIP_DEFLATED,
        zipfile.ZIP_BZIP2,
        zipfile.ZIP_LZMA,
    ):
        valid_zip = make_zip({"é.csv": text}, compression)
        for trial in range(1000):
            corrupt_zip = bytearray(valid_zip)
            corrupt_zip[rng.randrange(len(valid_zip))] = rng.randrange(256)
            files.append(
                (f"{compression}-{trial}.zip", datetime(2024, 1, 1), bytes(corrupt_zip))
            )
    members = archives.unpack_archives(
        make_df(schemas.REPORT_ARCHIVES, files)
    ).collect()
    assert len(members) == len(files)
    assert {member.content for member in members} == {None, text}


def test_latest_report_breaks_ties_by_greatest_archive_name_then_last_member():
    now = datetime(2024, 1, 1)
    copies = [
        ("a.zip", now, 5, "r.csv", b"1"),
        ("b.zip", now, 0, "r.csv", b"2"),
        ("b.zip", now, 1, "r.csv", b"3\xff"),
    ]
    copies = [(*metadata, 0, content) for *metadata, content in copies]
    assert to_sorted_rows(
        archives.extract_latest_reports(make_df(schemas.ARCHIVE_MEMBERS, copies))
    ) == [("r.csv", "3\ufffd")]


def test_archive_over_one_gib_is_unpacked_in_bounded_memory():
    buffer, mebibyte = io.BytesIO(), bytes(2**20)
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED, compresslevel=1) as archive:
        archive.writestr("r.csv", "report")
        with archive.open("filler.bin", "w") as member:
            for _ in range(1025):
                member.write(mebibyte)
    files = make_df(
        schemas.REPORT_ARCHIVES,
        [("export-t.zip", datetime(2024, 1, 1), buffer.getvalue())],
    )
    assert to_sorted_rows(
        archives.unpack_archives(files, reports_only=True).select("content")
    ) == [(b"report",)]

    tracemalloc.start()
    n_bytes = sum(
        len(chunk[-1])
        for chunk in archives._iter_member_chunks(buffer.getvalue(), reports_only=False)
    )
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert n_bytes == 1025 * 2**20 + 6 and peak_bytes < 8 * archives.CHUNK_BYTES


def test_chunked_report_is_reassembled_and_counted_once(monkeypatch):
    monkeypatch.setattr(archives, "CHUNK_BYTES", 3)
    texts = {"long.csv": "èéèéèé and so on", "short.csv": "abc", "empty.csv": ""}
    files = make_df(
        schemas.REPORT_ARCHIVES,
        [("export-t.zip", datetime(2024, 1, 1), make_zip(texts))],
    )
    members = archives.unpack_archives(files)
    assert_same_rows(archives.extract_latest_reports(members), texts.items())
    assert to_sorted_rows(
        archives.get_unpack_status(make_df("task string", [("t",)]), members)
    ) == [("t", "unpacked", 3, 3, 25)]


def test_only_requested_archives_are_loaded(workspace, tmp_path, settings):
    (tmp_path / "archives").mkdir()
    files = {"wanted.zip": b"small", "empty.zip": b"", "_hidden.zip": b"too"}
    for name, content in (files | {"other.zip": bytes(2000)}).items():
        (tmp_path / "archives" / name).write_bytes(content)
    # Loading a file larger than this limit fails.
    settings("spark.sql.sources.binaryFile.maxLength", "1000")
    requested_names = make_df(
        "file_name string", [(name,) for name in [*files, "wanted.zip", "missing.zip"]]
    )
    assert_same_rows(
        workspace.named_archives(requested_names).drop("received_at"), files.items()
    )


def test_deduplicates_by_arrival_time_without_joining_arrivals_to_content(workspace):
    early = datetime(2024, 1, 1)
    late = datetime(2024, 1, 2)
    workspace.arrivals.overwrite(
        make_df(schemas.ARRIVALS, [("a.zip", late), ("b.zip", early)])
    )
    copies = [
        ("a.zip", early, 0, "r.csv", 0, b"new"),
        ("b.zip", late, 0, "r.csv", 0, b"old"),
    ]
    members = workspace.with_arrival_times(
        make_df(schemas.ARCHIVE_MEMBERS, copies), "archive"
    )
    assert to_sorted_rows(archives.extract_latest_reports(members)) == [
        ("r.csv", "new")
    ]
    assert (
        members.inputFiles()
        and not members.select("member_name", "content").inputFiles()
    )
