"""Extract failed task ids from manually maintained text files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    bool_or,
    col,
    count,
    explode,
    expr,
    lit,
    regexp_extract_all,
    when,
)

from stationflow.operators.joins import skew_join
from stationflow.operators.numbering import with_row_numbers

# Sources: free text pasted from error messages, the service's log, and a folder of lists with one task per line.
PASTED_FILE = "invalid_tasks.txt"
LOG_FILE = "completed_tasks.txt"
LIST_FOLDER = "invalid"
LIST_HEADER = "task"

# The list of tasks that were delivered without a recorded payload.
ORPHAN_LIST = f"{LIST_FOLDER}/no_pl.txt"

# Patterns for a task id anywhere in free text, and for the service's log message for a failed request.
TASK_ID_PATTERN = "[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}"
LOGGED_FAILURE_PATTERN = "Errore nella richiesta #([0-9a-z-]+)"


def with_source(notes: DataFrame) -> DataFrame:
    """Add each line's `source` (pasted, log or list) based on `file_name`, and drop lines from other files."""
    file_name = col("file_name")
    source = (
        when(file_name == PASTED_FILE, "pasted")
        .when(file_name == LOG_FILE, "log")
        .when(file_name.rlike(rf"\A{LIST_FOLDER}/[^/]+\.txt\z"), "list")
    )
    return notes.withColumn("source", source).filter("source IS NOT NULL")


def with_line_numbers(lines: DataFrame) -> DataFrame:
    """Add `line_no`, the 1-based line number within each file, ordered by `place`."""
    numbered = with_row_numbers(lines, ["file_name", "place"], "serial")
    file_offsets = numbered.groupBy("file_name").agg(
        F.min("serial").alias("first_serial")
    )
    line_no = expr("serial - first_serial + 1 AS line_no")
    return skew_join(numbered, file_offsets, "file_name").select(
        *lines.columns, line_no
    )


def extract_failure_mentions(notes: DataFrame) -> DataFrame:
    """Return one row per mention of a failed task, with the input columns plus `source` and `task`."""
    line, source = col("line_text"), col("source")
    task_ids = (
        when(source == "pasted", regexp_extract_all(line, lit(TASK_ID_PATTERN), 0))
        .when(source == "log", regexp_extract_all(line, lit(LOGGED_FAILURE_PATTERN), 1))
        .when(~line.isin("", LIST_HEADER), array(line))
    )
    return with_source(notes).withColumn("task", explode(task_ids))


def get_failed_tasks(notes: DataFrame) -> DataFrame:
    """Return the distinct tasks reported as failed by any source."""
    return extract_failure_mentions(notes).select("task").distinct()


def get_invalid_tasks(notes: DataFrame) -> DataFrame:
    """Return the distinct tasks whose work must be requested again, based only on `PASTED_FILE`."""
    return get_failed_tasks(notes.filter(col("file_name") == PASTED_FILE))


def summarize_failure_impact(notes: DataFrame, observations: DataFrame) -> DataFrame:
    """Count mentions and stored rows per failed task. `newly_failed` marks tasks found only in the orphan list."""
    in_orphan_list = col("file_name") == ORPHAN_LIST
    mentions_by_task = extract_failure_mentions(notes).groupBy("task")
    failed_tasks = mentions_by_task.agg(
        count("*").alias("n_mentions"),
        bool_or(in_orphan_list).alias("orphan"),
        bool_and(in_orphan_list).alias("newly_failed"),
    )
    row_counts = observations.groupBy("task").agg(count("*").alias("rows_at_stake"))
    return failed_tasks.join(row_counts, "task", "left").fillna({"rows_at_stake": 0})
