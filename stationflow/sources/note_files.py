"""Read and write the manually maintained task notes: two named text files and a folder of task lists.

Each file may also be a folder of `.txt` part files, ordered by name.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_compact,
    array_join,
    col,
    collect_list,
    concat,
    explode,
    lit,
    lpad,
    monotonically_increasing_id,
    pmod,
    regexp_replace,
    shiftright,
    sort_array,
    split,
    struct,
    xxhash64,
)

from stationflow.operators.notes import LIST_FOLDER, LOG_FILE, PASTED_FILE, with_source
from stationflow.runtime import LISTING_SETTINGS, session_settings
from stationflow.sources import filesystem
from stationflow.sources.deliveries import decode_file_name, percent_decode, write_files
from stationflow.sources.formats import no_rows

# Part files written by this module hold at most 2**PART_BITS lines.
PART_BITS = 16


def read_note_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read all note lines as `file_name`, `line_text` and `place`, the sort key within a file.

    Lines end with LF or CRLF. A missing source is treated as empty and does not affect the others.
    """
    source_dfs = []
    for source in (PASTED_FILE, LOG_FILE, LIST_FOLDER):
        if filesystem.exists(spark, path := f"{folder}/{source}"):
            with session_settings(spark, LISTING_SETTINGS):
                lines_df = spark.read.text(
                    path, lineSep="\n", pathGlobFilter="*.txt", recursiveFileLookup=True
                )
            name = (
                _extract_list_name(filesystem.qualified_uri(spark, path))
                if source == LIST_FOLDER
                else lit(source)
            )
            sort_key = struct(
                "_metadata.file_path",
                "_metadata.file_block_start",
                monotonically_increasing_id(),
            )
            source_dfs.append(
                lines_df.select(name, regexp_replace("value", r"\r\z", ""), sort_key)
            )
    if not source_dfs:
        return no_rows(spark, "file_name string, line_text string, place bigint")
    return reduce(DataFrame.union, source_dfs).toDF("file_name", "line_text", "place")


def write_notes(notes_df: DataFrame, folder: str) -> None:
    """Write lines in `line_id` order, in the layout `read_note_lines` expects. `folder` must not contain notes yet."""
    part_number = shiftright("line_id", PART_BITS) + (1 << 63 - PART_BITS)
    _write_parts(
        with_source(notes_df).withColumn("part", _part_name(part_number)), folder
    )


def overwrite_task_list(tasks_df: DataFrame, folder: str, file_name: str) -> None:
    """Overwrite a task list with one task per line, truncating stale part files from a previous, longer list."""
    spark = tasks_df.sparkSession
    path = f"{folder}/{file_name}"
    part = _part_name(pmod(xxhash64("task"), lit((tasks_df.count() >> PART_BITS) + 1)))
    lines_df = tasks_df.select(
        col("task").alias("line_id"), col("task").alias("line_text"), part.alias("part")
    )
    if filesystem.is_file(spark, path):
        lines_df = lines_df.withColumn("part", lit(None).cast("string"))
        old_parts = [None]
    else:
        old_parts = filesystem.list_child_names(spark, path)
    old_parts_df = spark.range(1, numPartitions=1).select(
        explode(lit(old_parts).cast("array<string>")).alias("part")
    )
    _write_parts(
        lines_df.unionByName(old_parts_df, allowMissingColumns=True).withColumn(
            "file_name", lit(file_name)
        ),
        folder,
    )


def _write_parts(lines_df: DataFrame, folder: str) -> None:
    sorted_lines = sort_array(
        collect_list(struct("line_id", concat("line_text", lit("\r\n")).alias("line")))
    )
    # Spark strips a leading byte order mark (BOM) on read, so double it when it is part of the content.
    content = regexp_replace(
        array_join(sorted_lines["line"], ""), r"\A\uFEFF", "$0$0"
    ).alias("content")
    parts_df = lines_df.groupBy("file_name", "part").agg(content)
    write_files(
        parts_df,
        folder,
        steps=array_compact(array_append(split("file_name", "/"), col("part"))),
    )


def _part_name(part_number: Column) -> Column:
    return concat(lpad(F.hex(part_number), 16, "0"), lit(".txt"))


def _extract_list_name(list_folder_uri: str) -> Column:
    """Derive a line's task list name from the path segment directly under the list folder."""
    depth = len([segment for segment in list_folder_uri.split("/") if segment])
    stored_name = percent_decode(split("_metadata.file_path", "/+")[depth])
    return concat(lit(f"{LIST_FOLDER}/"), decode_file_name(stored_name))
