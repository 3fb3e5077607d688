"""Read and write directories of delivered files (reports or archives), with one whole file per row.

Spark ignores files whose names start with a dot or an underscore and cannot open some others, so `write_files`
percent-encodes such names and marks them with a prefix. All other names are read literally, including prefixed
names in which nothing needed encoding.
"""

import re
import uuid
from collections.abc import Callable, Iterator
from contextlib import suppress
from urllib.parse import unquote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    lit,
    make_valid_utf8,
    regexp_extract,
    replace,
    substring_index,
    try_url_decode,
    when,
)

from stationflow.functions.text import ARCHIVE_ENDING, REPORT_ENDING
from stationflow.runtime import WHOLE_FILE_SETTINGS, session_settings, rebalance_scan
from stationflow.schemas import ARRIVALS
from stationflow.sources import filesystem
from stationflow.sources.streams import FILES_PER_BATCH, MAX_FILE_AGE

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_FILES_PER_TASK = 500
_ENCODED_PREFIX = "encoded%"
_UNSAFE_CHARACTER_PATTERN = r"\A[._]|[:/\\*?\[\]{}\x00-\x1f]"
_NEEDS_ENCODING_PATTERN = rf"\A{_ENCODED_PREFIX}|{_UNSAFE_CHARACTER_PATTERN}"
_ENCODED_NAME_PATTERN = rf"(?s)\A{_ENCODED_PREFIX}(?!.*%(?![0-7][0-9A-F]))(.*)"


def read_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Read the .csv files in `folder` as `file_name`, `received_at` and UTF-8 `content`."""
    return decode_report_files(_read_files(spark, folder, REPORT_ENDING))


def read_archives(
    spark: SparkSession,
    folder: str,
    file_filter: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Read the .zip files in `folder` as `file_name`, `received_at` and binary `content`.

    If given, `file_filter` receives the file names and timestamps, and only the files it returns are loaded.
    """
    files_df = _read_files(spark, folder, ARCHIVE_ENDING)
    if file_filter is None:
        return files_df
    selected_df = file_filter(files_df.drop("content"))
    # Repartition explicitly: the metadata is so small that Spark would assign all of it to one task.
    return read_named_files(
        selected_df.repartition(files_df.rdd.getNumPartitions() or 1, "file_name"),
        folder,
    )


def read_named_files(names_df: DataFrame, folder: str) -> DataFrame:
    """Add the binary `content` of each `file_name` without listing `folder`. Rows for missing files are dropped."""
    uri = filesystem.qualified_uri(names_df.sparkSession, folder)

    def read_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow_fs, path = _resolve_arrow_filesystem(uri)
        for row in (
            batch.slice(index, 1) for batch in batches for index in range(len(batch))
        ):
            name = row["file_name"][0].as_py()
            for stored_name in dict.fromkeys([name, _encode_file_name(name)]):
                with suppress(FileNotFoundError), arrow_fs.open_input_file(
                    f"{path}/{stored_name}"
                ) as file:
                    yield row.append_column("content", pa.array([file.read()]))
                    break

    return names_df.mapInArrow(
        read_batches, names_df.withColumn("content", lit(b"")).schema.toNullable()
    )


def read_file_stream(
    spark: SparkSession,
    folder: str,
    suffix: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream files ending in `suffix`, skipping empty and hidden ones. Files must appear atomically, e.g. by rename."""
    reader = spark.readStream.format("binaryFile").schema(_BINARY_FILE_SCHEMA)
    reader = reader.options(maxFilesPerTrigger=files_per_batch, maxFileAge=MAX_FILE_AGE)
    return _select_file_columns(
        reader.load(folder, pathGlobFilter=_name_pattern(suffix))
    )


def with_skipped_files(files_df: DataFrame, folder: str, suffix: str) -> DataFrame:
    """Add the empty and hidden files in `folder`, which Spark silently skips. This requires a directory listing."""
    spark = files_df.sparkSession
    arrow_fs, path = _resolve_arrow_filesystem(filesystem.qualified_uri(spark, folder))
    skipped_mtimes = {
        _decode_file_name(entry.base_name): entry.mtime
        for entry in arrow_fs.get_file_info(fs.FileSelector(path))
        if entry.is_file and (entry.size == 0 or entry.base_name.startswith((".", "_")))
    }
    names = [name for name in skipped_mtimes if name.endswith(suffix)]
    if not names:
        return files_df
    listing = {
        "file_name": names,
        "received_at": pa.array(
            map(skipped_mtimes.get, names), pa.timestamp("us", "UTC")
        ),
    }
    skipped_df = spark.createDataFrame(pa.table(listing), ARRIVALS).coalesce(
        len(names) // _FILES_PER_TASK + 1
    )
    return files_df.unionByName(read_named_files(skipped_df, folder))


def decode_file_name(stored_name: Column) -> Column:
    """Recover the original file name from its name on disk."""
    decoded = percent_decode(regexp_extract(stored_name, _ENCODED_NAME_PATTERN, 1))
    return when(decoded.rlike(_NEEDS_ENCODING_PATTERN), decoded).otherwise(stored_name)


def percent_decode(text: Column) -> Column:
    """Decode percent escapes, returning null if any is malformed. Plus signs are preserved."""
    return try_url_decode(replace(text, lit("+"), lit("%2B")))


def decode_report_files(files_df: DataFrame) -> DataFrame:
    """Rebalance files across partitions and decode `content` as UTF-8 for parsing. Invalid bytes become U+FFFD."""
    return rebalance_scan(files_df).withColumn(
        "content", make_valid_utf8(col("content").cast("string"))
    )


def write_files(files_df: DataFrame, folder: str, steps: Column | None = None) -> None:
    """Write each row's `content` to its `file_name` in a shared directory, from the executors.

    Each file is written to a temporary path and then renamed, so a failed or retried task exposes no partial file.
    `steps` optionally overrides `file_name` with an array of path segments (subdirectories, then the file name).
    """
    uri = filesystem.qualified_uri(files_df.sparkSession, folder)
    arrow_fs, path = _resolve_arrow_filesystem(uri)
    arrow_fs.create_dir(path)

    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow_fs, path = _resolve_arrow_filesystem(uri)
        temp_path = f"{path}/.{uuid.uuid4().hex}.part"
        for batch in batches:
            for segments, content in zip(batch["steps"].to_pylist(), batch["content"]):
                *parents, name = path, *map(_encode_file_name, segments)
                if len(parents) > 1:
                    arrow_fs.create_dir("/".join(parents))
                with arrow_fs.open_output_stream(temp_path) as stream:
                    stream.write(content.as_buffer())
                arrow_fs.move(temp_path, "/".join([*parents, name]))
            yield batch.select(["steps"])

    steps = array("file_name") if steps is None else steps
    contents_df = files_df.select(steps.alias("steps"), col("content").cast("binary"))
    with session_settings(files_df.sparkSession, WHOLE_FILE_SETTINGS):
        contents_df.mapInArrow(write_batches, "steps array<string>").write.format(
            "noop"
        ).mode("append").save()


def _read_files(spark: SparkSession, folder: str, suffix: str) -> DataFrame:
    raw_df = spark.read.format("binaryFile").load(
        folder, pathGlobFilter=_name_pattern(suffix)
    )
    return with_skipped_files(_select_file_columns(raw_df), folder, suffix)


def _select_file_columns(raw_df: DataFrame) -> DataFrame:
    name = decode_file_name(substring_index("path", "/", -1)).alias("file_name")
    return raw_df.filter("length > 0").select(
        name, col("modificationTime").alias("received_at"), "content"
    )


def _encode_file_name(file_name: str) -> str:
    if not re.search(_NEEDS_ENCODING_PATTERN, file_name):
        return file_name
    return _ENCODED_PREFIX + re.sub(
        f"%|{_UNSAFE_CHARACTER_PATTERN}",
        lambda match: f"%{ord(match[0]):02X}",
        file_name,
    )


def _decode_file_name(stored_name: str) -> str:
    decoded = (
        unquote(match[1])
        if (match := re.match(_ENCODED_NAME_PATTERN, stored_name))
        else ""
    )
    return decoded if re.search(_NEEDS_ENCODING_PATTERN, decoded) else stored_name


def _name_pattern(suffix: str) -> str:
    """Build a glob for stored names ending in `suffix`. If the suffix is the whole name, its dot is encoded."""
    return f"{{*{suffix},{_encode_file_name(suffix)}}}"


def _resolve_arrow_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark URI to an Arrow filesystem and path. Only the S3 scheme differs between the two."""
    return fs.FileSystem.from_uri(re.sub(r"\As3[an]:", "s3:", uri))
