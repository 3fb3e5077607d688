"""Extract reports from ZIP archives."""

import io
import lzma
import zipfile
import zlib
from collections.abc import Iterator
from functools import partial
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, lit, struct

from stationflow.functions.text import (
    ARCHIVE_ENDING,
    REPORT_ENDING,
    parse_delivery_task,
    build_delivery_name,
)
from stationflow.operators.joins import broadcast_if_small, skew_join

_UNPACKED_SCHEMA = (
    "archive string, received_at timestamp, readable boolean, "
    "member_no int, member_name string, n_bytes bigint, chunk_no int, content binary"
)
_MEMBER_ORDER_COLUMNS = ("received_at", "archive", "member_no")

# Members are decompressed and returned to Spark in chunks of about this many bytes.
CHUNK_BYTES = 32 * 1024 * 1024

# Exceptions the standard library raises for truncated, corrupt, encrypted or unsupported archives.
_UNPACK_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)


def unpack_archives(archives: DataFrame, reports_only: bool = False) -> DataFrame:
    """Extract the non-directory members of every .zip file in `archives`, each in chunks numbered from 0.

    An empty archive produces one row with null member columns. So does an archive with any unreadable part,
    with `readable` set to false, because a partially corrupt download is not trusted. With `reports_only`,
    members other than top-level .csv files are validated but not returned.
    """
    zip_files = archives.filter(col("file_name").endswith(ARCHIVE_ENDING)).select(
        "file_name", "received_at", "content"
    )
    return zip_files.mapInArrow(
        lambda batches: _unpack_batches(batches, reports_only), _UNPACKED_SCHEMA
    )


def _unpack_batches(
    batches: Iterator[pa.RecordBatch], reports_only: bool
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows, buffered_bytes = [], 0
        for index, content in enumerate(batch["content"]):
            for chunk in _iter_member_chunks(content.as_py(), reports_only):
                rows.append((index, *chunk))
                buffered_bytes += len(chunk[-1] or b"")
                if buffered_bytes >= CHUNK_BYTES:
                    yield _to_record_batch(batch, rows)
                    rows, buffered_bytes = [], 0
        if rows:
            yield _to_record_batch(batch, rows)


def _iter_member_chunks(content: bytes, reports_only: bool) -> Iterator[tuple]:
    archive = _open_if_valid(content)
    entries = (
        [entry for entry in archive.infolist() if not entry.is_dir()] if archive else []
    )
    members = [
        (index, entry)
        for index, entry in enumerate(entries)
        if _is_report(entry.filename) or not reports_only
    ]
    if not members:
        yield archive is not None, None, None, None, None, None
    for member_no, entry in members:
        with archive.open(entry) as member:
            chunks = chain(
                [member.read(CHUNK_BYTES)], iter(partial(member.read, CHUNK_BYTES), b"")
            )
            for chunk_no, data in enumerate(chunks):
                yield True, member_no, entry.filename, len(data), chunk_no, data


def _open_if_valid(content: bytes) -> zipfile.ZipFile | None:
    """Open the archive and read every member in full to verify its checksum. Return None on failure."""
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
        for entry in archive.infolist():
            with archive.open(entry) as member:
                while member.read(CHUNK_BYTES):
                    pass
    except _UNPACK_ERRORS:
        return None
    return archive


def _is_report(member_name: str) -> bool:
    return member_name.endswith(REPORT_ENDING) and "/" not in member_name


def _to_record_batch(archives: pa.RecordBatch, rows: list[tuple]) -> pa.RecordBatch:
    indices, readable, member_numbers, names, sizes, chunk_numbers, contents = map(
        list, zip(*rows)
    )
    return pa.record_batch(
        {
            "archive": archives["file_name"].take(indices),
            "received_at": archives["received_at"].take(indices),
            "readable": pa.array(readable, pa.bool_()),
            "member_no": pa.array(member_numbers, pa.int32()),
            "member_name": pa.array(names, pa.string()),
            "n_bytes": pa.array(sizes, pa.int64()),
            "chunk_no": pa.array(chunk_numbers, pa.int32()),
            "content": pa.array(contents, pa.binary()),
        }
    )


def get_latest_copies(
    members: DataFrame, previous: DataFrame | None = None
) -> DataFrame:
    """Locate the latest copy of each report in `members`, also considering the result of a `previous` call.

    Copies are ordered by received time, with ties broken by archive name and then by position within the archive.
    """
    copies = _filter_report_members(members).select(
        "member_name", *_MEMBER_ORDER_COLUMNS
    )
    copies = (
        copies
        if previous is None
        else copies.unionByName(previous.join(copies, "member_name", "left_semi"))
    )
    return (
        copies.groupBy("member_name")
        .agg(F.max(struct(*_MEMBER_ORDER_COLUMNS)).alias("place"))
        .select("member_name", "place.*")
    )


def extract_latest_reports(
    members: DataFrame, previous: DataFrame | None = None
) -> DataFrame:
    """Return `file_name` and UTF-8 `content` for the members selected by `get_latest_copies`.

    Invalid bytes become U+FFFD. Few copies are superseded or span multiple chunks, so the other texts are rarely
    shuffled. Each report is parsed as a single value, so one that exceeds Spark's 2 GiB value limit fails the job.
    """
    reports = _filter_report_members(members)
    join_keys = ["archive", "member_no"]
    latest = get_latest_copies(members, previous).select(
        "member_name", struct(*_MEMBER_ORDER_COLUMNS).alias("latest")
    )
    superseded_or_chunked = (
        skew_join(reports, latest, "member_name")
        .withColumn("superseded", struct(*_MEMBER_ORDER_COLUMNS) < col("latest"))
        .filter("superseded OR chunk_no > 0")
    )
    flagged = reports.join(
        broadcast_if_small(
            superseded_or_chunked.select(*join_keys, "superseded").distinct()
        ),
        join_keys,
        "left",
    )
    merged_content = expr(
        "aggregate(sort_array(collect_set((chunk_no, content))), X'', (text, c) -> text || c.content)"
    )
    reassembled = (
        flagged.filter("NOT superseded")
        .groupBy("member_name")
        .agg(merged_content.alias("content"))
    )
    latest_reports = (
        flagged.filter("superseded IS NULL")
        .select("member_name", "content")
        .union(reassembled)
    )
    return latest_reports.selectExpr(
        "member_name AS file_name", "make_valid_utf8(string(content)) AS content"
    )


def _filter_report_members(members: DataFrame) -> DataFrame:
    return members.filter(
        col("member_name").endswith(REPORT_ENDING) & ~col("member_name").contains("/")
    )


def find_archive_rejects(members: DataFrame) -> DataFrame:
    """Return a reject record with reason `bad_archive` for each unreadable archive."""
    return members.filter("NOT readable").select(
        col("archive").alias("file_name"),
        lit(0).alias("block_no"),
        lit(0).alias("line_no"),
        parse_delivery_task("archive", ARCHIVE_ENDING).alias("task"),
        lit("bad_archive").alias("reason"),
        lit(None).cast("string").alias("raw"),
    )


def get_archive_names(tasks: DataFrame) -> DataFrame:
    """Return the expected archive `file_name` for each task."""
    return tasks.select(build_delivery_name("task", ARCHIVE_ENDING).alias("file_name"))


def get_unpack_status(tasks: DataFrame, members: DataFrame) -> DataFrame:
    """Return each distinct task's archive status (missing, unreadable or unpacked) and content statistics."""
    is_first_chunk = col("chunk_no") == 0
    archive_stats = members.groupBy("archive", "readable").agg(
        count_if(is_first_chunk).cast("int").alias("n_members"),
        count_if(is_first_chunk & col("member_name").endswith(REPORT_ENDING))
        .cast("int")
        .alias("n_reports"),
        expr("coalesce(sum(n_bytes), 0) AS n_bytes"),
    )
    expected = tasks.select(
        "task", build_delivery_name("task", ARCHIVE_ENDING).alias("archive")
    )
    return expected.join(archive_stats, "archive", "left").selectExpr(
        "task",
        "CASE WHEN readable THEN 'unpacked' WHEN NOT readable THEN 'unreadable' ELSE 'missing' END AS status",
        *[
            f"if(readable, {name}, NULL) AS {name}"
            for name in ("n_members", "n_reports", "n_bytes")
        ],
    )
