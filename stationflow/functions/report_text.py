"""Parsing of report text into blocks, measurement lines and station lines."""

import re
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    concat,
    create_map,
    get,
    instr,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    replace,
    split,
    struct,
    substr,
    substring,
    substring_index,
    transform,
    try_element_at,
    when,
)

from stationflow.functions.numbers import NUMBER_PATTERN
from stationflow.functions.times import CLOCK_PATTERN, DATE_PATTERN

# The fields of a station line, in file order.
STATION_FIELDS = (
    "name",
    "network",
    "town",
    "province",
    "region",
    "country",
    "elevation",
    "lon",
    "lat",
    "basin",
)
NUMERIC_STATION_FIELDS = ("elevation", "lon", "lat")

_TIMESTAMP_PATTERN = rf"{DATE_PATTERN} {CLOCK_PATTERN}[+-]\d\d:\d\d"
_TEXT_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|(?!")[^,]*+)'


def _build_field_pattern(pattern: str) -> str:
    return f'(?:{pattern}|"(?:{pattern})")'


_NUMBER_FIELD_PATTERN = _build_field_pattern(f"{NUMBER_PATTERN}|")
_VALUE_FIELD_PATTERN = _build_field_pattern(f"{NUMBER_PATTERN}|NaN|")
_MEASUREMENT_LINE_PATTERN = rf"\A{_build_field_pattern(_TIMESTAMP_PATTERN)},{_build_field_pattern(_TIMESTAMP_PATTERN)}(?:\z|,{_VALUE_FIELD_PATTERN}(?:\z|,))"
_STATION_LINE_PATTERN = r"\A{}\z".format(
    ",".join(
        _NUMBER_FIELD_PATTERN if name in NUMERIC_STATION_FIELDS else _TEXT_FIELD_PATTERN
        for name in STATION_FIELDS
    )
)


def blocks_of(content: Column | str) -> Column:
    """Split a report into blocks on empty lines, skipping the title line and normalising line endings to LF."""
    line_feed = lit("\n")
    text = replace(replace(content, lit("\r\n"), line_feed), lit("\r"), line_feed)
    body = substr(text, instr(concat(text, line_feed), "\n"))
    return split(btrim(body, line_feed), r"\n\n++")


def split_lines(block: Column | str) -> Column:
    """Split a block into lines."""
    return split(block, "\n")


def first_line(block: Column | str) -> Column:
    """Return the first line of a block; in a data block this is the station name."""
    return substring_index(block, "\n", 1)


def detect_block_variable(block: Column | str, keywords: Mapping[str, str]) -> Column:
    """Return the variable whose keyword occurs first in the block's second line, or null if none matches."""
    if not keywords or "" in keywords:
        raise ValueError(
            "keywords must map at least one non-empty header keyword to a variable"
        )
    keyword_pattern = "|".join(
        re.escape(keyword) for keyword in sorted(keywords, key=len, reverse=True)
    )
    matched_keyword = regexp_extract(
        block, rf"\A[^\n]*+\n[^\n]*?({keyword_pattern})", 1
    )
    variable_map = create_map(
        *[lit(text) for pair in keywords.items() for text in pair]
    )
    return try_element_at(variable_map, matched_keyword)


def measurement_fields(line: Column) -> Column:
    """Split a data line into start, stop and any further fields as unquoted strings; null if it is malformed."""
    # A well-formed line has no embedded commas or quotes in its first three fields.
    return when(
        line.rlike(_MEASUREMENT_LINE_PATTERN), split(replace(line, lit('"')), ",", 4)
    )


def parse_measurement(fields: Column, line_no: Column) -> Column:
    """Build a struct of line_no, start_ts, stop_ts and value. Invalid timestamps, such as 30 February, become null."""
    value = get(fields, 2)
    return struct(
        line_no.alias("line_no"),
        fields[0].try_cast("timestamp").alias("start_ts"),
        fields[1].try_cast("timestamp").alias("stop_ts"),
        when(value != "", value.try_cast("double")).alias("value"),
    )


def is_station_line(line: Column) -> Column:
    """Return true for a CSV record with exactly the ten station fields, whose numeric fields are empty or numbers."""
    return line.rlike(_STATION_LINE_PATTERN)


def parse_csv_fields(line: Column | str) -> Column:
    """Parse a well-formed CSV record into unquoted, untrimmed fields; empty fields become null."""

    def unquote(field: Column) -> Column:
        unescaped = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
        return (
            when(field.isin("", '""'), None)
            .when(field.startswith('"'), unescaped)
            .otherwise(field)
        )

    fields = regexp_extract_all(
        concat(line, lit(",")), lit(rf"\G({_TEXT_FIELD_PATTERN}),"), 1
    )
    return transform(fields, unquote)
