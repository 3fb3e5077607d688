"""Test column expressions against hand-computed expected values."""

import math
from datetime import date, datetime

import pytest
from pyspark.sql import Column
from pyspark.sql.functions import array, col, explode, lit, size

from stationflow.functions import (
    day_masks,
    descriptors,
    numbers,
    report_text,
    requests,
    text,
    times,
)
from tests.builders import DAILY_MAX, january, make_df
from tests.comparison import to_arrow_table, to_sorted_rows


def assert_expression_results(expression: Column, data_type: str, cases: dict) -> None:
    """Assert that the expression maps each key of `cases`, supplied as column `x`, to its expected value."""
    results = to_arrow_table(
        make_df(f"x {data_type}", [(x,) for x in cases]).select(expression)
    )
    assert dict(zip(cases, results.column(0).to_pylist())) == cases


def test_parse_descriptor_uses_leftmost_match():
    fields = descriptors.parse_descriptor(col("x")).values()
    cases = {
        DAILY_MAX: ["2", "86400", "103", "2000", "-", "-", "B12101"],
        "254,0,0/103,2000,-,-/B12101 ": ["4", "0", "103", "2000", "-", "-", "B12101 "],
        "1,0,99999999999/a,b,c,d/e/": ["1", None, "a", "b", "c", "d/e", ""],
        "n/a": [None] * 7,
        None: [None] * 7,
    }
    assert_expression_results(
        array(*[field.cast("string") for field in fields]), "string", cases
    )


def test_parse_catalog_date_requires_valid_timestamp_in_exact_format():
    invalid_inputs = [
        "2021-02-29T00:00:00",
        "2020-01-01T24:00:00",
        "2020-01-01",
        " 2020-01-01T00:00:00",
        "",
        None,
    ]
    cases = {
        "2020-02-29T23:59:59": date(2020, 2, 29),
        "2020-03-08T02:30:00": date(2020, 3, 8),
    }
    assert_expression_results(
        times.parse_catalog_date(col("x")),
        "string",
        cases | dict.fromkeys(invalid_inputs),
    )


def test_station_day_starts_one_hour_before_utc_day():
    cases = {
        datetime(2020, 6, 30, 22, 59, 59, 999_999): date(2020, 6, 30),
        datetime(2020, 6, 30, 23): date(2020, 7, 1),
        datetime(1969, 12, 31, 22, 59, 59, 1): date(1969, 12, 31),
    }
    assert_expression_results(times.station_date("x"), "timestamp", cases)


def test_request_period_covers_date_range_with_one_hour_padding():
    period = array(
        times.format_iso_timestamp(requests.request_begin("x")),
        times.format_iso_timestamp(requests.request_end("x")),
    )
    assert_expression_results(
        period,
        "date",
        {date(1989, 1, 1): ["1988-12-31T23:00:00Z", "1989-01-02T00:00:00Z"]},
    )


def test_estimate_row_count_rounds_down_without_overflow():
    row_count = requests.estimate_row_count(lit(january(3)), "x", lit(7))
    assert_expression_results(
        row_count,
        "date",
        {january(3): 12342, january(1): -12343, date(2120, 1, 2): 36524 * 86400 // 7},
    )


def test_normalize_station_name_only_lowercases_and_trims():
    assert_expression_results(
        text.normalize_station_name("x"),
        "string",
        {"\u00a0\tCITTÀ  Alta\u2003 ": "città  alta", " ": "", None: None},
    )


def test_parse_delivery_task_strips_prefix_and_extension():
    cases = {"export-a (1).csv": "a (1)", "1234567a.csv.csv": "a.csv", "a.csv": ""}
    assert_expression_results(text.parse_delivery_task("x", ".csv"), "string", cases)


def test_extracts_only_strings_from_well_formed_json_objects():
    invalid_inputs = [
        '{"a": 1}',
        '{"a": ["b"]}',
        '[{"a": "b"}]',
        '{"a": "b"} c',
        '{"a": "b"}, {}',
        "{'a': 'b'}",
        "",
        None,
    ]
    cases = {' {"z": {}, "a": "\\u00e8"}\n': "è", '{"a": "1"}': "1"}
    cases |= {'{"a": "x", "m": {"k": 1, "k": 2}}': "x"}
    invalid_inputs = [
        *invalid_inputs,
        '{"a": "x"}] junk',
        '{"a": "x"}, {"a": "y"}] junk',
        '{"a": "x", "m": tru}',
    ]
    assert_expression_results(
        text.extract_json_string(text.parse_json_object("x", "a")["a"]),
        "string",
        cases | dict.fromkeys(invalid_inputs),
    )


def test_truncate_to_whole_rounds_toward_zero():
    assert_expression_results(
        numbers.truncate_to_whole(col("x")),
        "double",
        {54.9: 54, -0.9: 0, 1e300: 1e300, math.inf: None, math.nan: None},
    )


def test_csv_fields_are_unquoted_but_not_trimmed():
    cases = {
        'a,"b,""c""", d ,,"",e"f': ["a", 'b,"c"', " d ", None, None, 'e"f'],
        "": [None],
    }
    assert_expression_results(report_text.parse_csv_fields("x"), "string", cases)


def test_long_quoted_field_does_not_cause_stack_overflow():
    line = '"{}",,,,,,,,,'.format('a""' * 100_000)
    assert_expression_results(
        report_text.is_station_line(col("x"))
        & (size(report_text.parse_csv_fields("x")) == 10),
        "string",
        {line: True},
    )


def test_detect_block_variable_uses_first_keyword_in_header():
    variable = report_text.detect_block_variable(
        "x", {"minima": "LOW", "mm (1+1)": "RAIN"}
    )
    cases = {
        "A\nmm (1+1) minima": "RAIN",
        "A\nminima mm (1+1)": "LOW",
        "minima": None,
        "A\nMinima\nminima": None,
    }
    assert_expression_results(variable, "string", cases)
    with pytest.raises(ValueError):
        report_text.detect_block_variable("x", {})


def test_split_timestamp_round_trips():
    timestamps = [
        (datetime(2020, 2, 29, 23),),
        (datetime(1969, 12, 31, 22, 59, 59, 7),),
        (datetime(2020, 3, 8, 6),),
    ]
    parts = make_df("x timestamp", timestamps).withColumns(
        day_masks.split_timestamp("x")
    )
    assert to_sorted_rows(parts.select(day_masks.timestamp_from_parts())) == sorted(
        timestamps
    )


def test_day_masks_encode_observed_and_duplicate_days():
    days = make_df("day_no int", [(1,), (31,), (31,), (5,), (5,), (5,)])
    masks = [
        day_masks.observed_days_mask(),
        day_masks.observed_days_mask(col("day_no") < 9),
        day_masks.duplicate_days_mask(),
    ]
    decoded_days = days.select(explode(array(*masks)).alias("mask")).select(
        day_masks.decode_day_mask(col("mask"))
    )
    assert [row[0] for row in decoded_days.collect()] == [[1, 5, 31], [1, 5], [5, 31]]
