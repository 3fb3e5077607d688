"""Parse delivered reports.

A report is a title line followed by blocks separated by blank lines: data blocks, a station block and a footer.
The service limits report length, so each report fits in one row and each block's measurements in one array. The array
is exploded only after the block is validated and its station resolved, to avoid shuffling individual measurements.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    col,
    count,
    expr,
    get,
    inline_outer,
    isnull,
    lit,
    posexplode,
    posexplode_outer,
    transform,
    when,
)

from stationflow.functions import report_text
from stationflow.functions.descriptors import RAIN, T_MAX, T_MIN
from stationflow.functions.text import REPORT_ENDING, parse_delivery_task
from stationflow.functions.times import utc_date

# Mappings from data block header keywords to variables.
TEMPERATURE_KEYWORDS = {"minima": T_MIN, "massima": T_MAX}
RAIN_KEYWORDS = {"Pioggia": RAIN}

# A data block starts with the station's name and a header.
_FIRST_MEASUREMENT_LINE = 3


def split_blocks(reports: DataFrame) -> DataFrame:
    """Split each .csv file into one row per block, with columns file_name, block_no, task, role and text.

    `role` is data, stations or footer, depending on the block's position. A file with fewer than two blocks
    produces a single row with the role unreadable instead.
    """
    files = reports.filter(col("file_name").endswith(REPORT_ENDING)).select(
        "file_name", report_text.blocks_of("content").alias("blocks")
    )
    # The outer explode keeps empty files and stops Spark from inferring a filter that would split every file again.
    blocks = files.selectExpr(
        "file_name",
        "size(blocks) AS n_blocks",
        "if(size(blocks) >= 2, blocks, NULL) AS blocks",
    ).select(
        "file_name", "n_blocks", posexplode_outer("blocks").alias("block_no", "text")
    )
    role = expr("""CASE WHEN block_no IS NULL THEN 'unreadable'
                WHEN block_no = n_blocks - 1 THEN 'footer'
                WHEN block_no = n_blocks - 2 THEN 'stations'
                ELSE 'data' END""")
    return blocks.select(
        "file_name",
        expr("coalesce(block_no, 0) AS block_no"),
        parse_delivery_task("file_name", REPORT_ENDING).alias("task"),
        role.alias("role"),
        "text",
    )


def summarize_blocks(blocks: DataFrame) -> DataFrame:
    """Return the role, line count and first line of each block in the readable reports."""
    n_lines = expr(r"octet_length(text) - octet_length(replace(text, '\n')) + 1")
    return (
        blocks.filter("role != 'unreadable'")
        .withColumns({"n_lines": n_lines, "first_line": report_text.first_line("text")})
        .drop("text")
    )


def parse_station_lines(blocks: DataFrame) -> DataFrame:
    """Parse each line after a station block's header into typed fields, keeping the `raw` text.

    The fields are null unless the line is `valid`. `name_repeated` flags names that appear on multiple valid
    lines of a report, regardless of network. Data blocks identify stations only by name, so these cannot be resolved.
    """
    lines = (
        blocks.filter("role = 'stations'")
        .select(
            "file_name",
            "block_no",
            "task",
            posexplode(report_text.split_lines("text")).alias("index", "raw"),
        )
        .filter("index > 0")
        .withColumns(
            {
                "line_no": col("index") + 1,
                "valid": report_text.is_station_line(col("raw")),
            }
        )
        .withColumn("fields", when(col("valid"), report_text.parse_csv_fields("raw")))
    )
    fields = {
        name: get("fields", index)
        for index, name in enumerate(report_text.STATION_FIELDS)
    }
    fields |= {
        name: fields[name].try_cast("double")
        for name in report_text.NUMERIC_STATION_FIELDS
    }
    is_duplicate_name = count("name").over(Window.partitionBy("file_name", "name")) > 1
    return (
        lines.withColumns(fields)
        .drop("index", "fields")
        .withColumn("name_repeated", is_duplicate_name)
    )


def get_listed_stations(station_lines: DataFrame) -> DataFrame:
    """Return the stations as listed in the reports, using the valid rows from `parse_station_lines`."""
    return station_lines.filter("valid").select(
        "file_name", "line_no", "task", *report_text.STATION_FIELDS, "name_repeated"
    )


def parse_blocks(
    blocks: DataFrame, keywords: Mapping[str, str] = TEMPERATURE_KEYWORDS
) -> DataFrame:
    """Parse the data blocks; other blocks pass through, and only station blocks keep their text.

    Adds the station `name` and `variable` to each data block; `variable` is null if the header contains none of the
    `keywords`. For blocks with a variable, valid lines are parsed into `measurements` and invalid lines are kept in
    `bad_lines`, alongside the summary columns `n_rows`, `n_values`, `first_start` and `last_stop`.
    """
    is_data = col("role") == "data"
    data_lines = expr(f"slice(lines, {_FIRST_MEASUREMENT_LINE}, size(lines))")
    parsed = transform(
        transform(data_lines, report_text.measurement_fields),
        lambda fields, index: report_text.parse_measurement(
            fields, index + _FIRST_MEASUREMENT_LINE
        ),
    )
    bad_lines = expr(
        f"""CASE WHEN size(lines) - size(measurements) >= {_FIRST_MEASUREMENT_LINE} THEN transform(
                array_except(sequence({_FIRST_MEASUREMENT_LINE}, size(lines)), measurements.line_no),
                line_no -> struct(line_no AS line_no, lines[line_no - 1] AS raw)) END"""
    )
    return (
        blocks.withColumns(
            {
                "name": when(is_data, report_text.first_line("text")),
                "variable": when(
                    is_data, report_text.detect_block_variable("text", keywords)
                ),
            }
        )
        .withColumn(
            "lines",
            when(isnull("variable"), array()).otherwise(
                report_text.split_lines("text")
            ),
        )
        .withColumn(
            "measurements",
            F.filter(
                parsed, lambda row: row.start_ts.isNotNull() & row.stop_ts.isNotNull()
            ),
        )
        .withColumns(
            {
                "text": expr("if(role = 'stations', text, NULL)"),
                "bad_lines": bad_lines,
                "n_rows": expr("bigint(size(measurements))"),
                "n_values": expr("bigint(size(array_compact(measurements.value)))"),
                "first_start": array_min("measurements.start_ts"),
                "last_stop": array_max("measurements.stop_ts"),
            }
        )
        .drop("lines")
    )


def extract_measurements(parsed_blocks: DataFrame) -> DataFrame:
    """Explode parsed blocks into one row per valid data line. Stations are still identified by name."""
    exploded = parsed_blocks.select(
        "file_name",
        "block_no",
        "task",
        "name",
        "variable",
        inline_outer("measurements"),
    )
    return exploded.filter("line_no IS NOT NULL").select(
        "file_name",
        "block_no",
        "line_no",
        "task",
        "name",
        "variable",
        "start_ts",
        "stop_ts",
        "value",
    )


def with_requested_dates(df: DataFrame, payloads: DataFrame) -> DataFrame:
    """Add `has_payload` and the UTC start and end dates requested for each row's task."""
    requested_ranges = payloads.select(
        "task",
        lit(True).alias("has_payload"),
        utc_date("begin_ts").alias("requested_from"),
        utc_date("end_ts").alias("requested_to"),
    )
    return df.join(requested_ranges, "task", "left").fillna({"has_payload": False})


def coverage_status() -> Column:
    """Classify a parsed block as no_payload, empty, short or covered, using the `with_requested_dates` columns.

    Only the block's start and end dates are compared, so gaps within the block are not detected.
    """
    is_short = (utc_date("first_start") > col("requested_from")) | (
        utc_date("last_stop") < col("requested_to")
    )
    return (
        when(~col("has_payload"), "no_payload")
        .when(col("n_rows") == 0, "empty")
        .when(is_short, "short")
        .otherwise("covered")
    )


def compute_block_coverage(parsed_blocks: DataFrame, payloads: DataFrame) -> DataFrame:
    """Return the time range of each data block that has a variable, and whether it covers the requested dates."""
    status = coverage_status().alias("verdict")
    return with_requested_dates(
        parsed_blocks.filter("variable IS NOT NULL"), payloads
    ).select(
        "file_name",
        "block_no",
        "task",
        "name",
        "n_rows",
        "first_start",
        "last_stop",
        status,
    )
