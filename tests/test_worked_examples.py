"""Test audit and climate queries on small inputs with hand-computed expected results."""

import math
from datetime import date, datetime

from stationflow.queries import bookkeeping, catalogs, climate, store
from tests.builders import (
    DAILY_MAX,
    DAILY_MIN,
    DAY,
    HOUR,
    SENDER,
    make_work_item,
    january,
    make_observation,
    make_payload,
    write_snapshot,
)
from tests.comparison import to_sorted_rows

ALFA = make_work_item("Alfa", "a", january(1), january(2))


def test_counts_catalog_errors(spark, tmp_path):
    start = "2020-01-01T00:00:00"
    end = "2020-02-01T00:00:00"
    stations = [("a", "Alfa", "net", 1, 2, 3.0), ("b", "", "net", 0, 0, math.nan)]
    series = [
        ("a", DAILY_MAX, start, end),
        ("a", DAILY_MAX, end, start),
        ("x", "cut", start, "2020-02-30T00:00:00"),
    ]
    folder = write_snapshot(tmp_path, station_catalog=stations, series_catalog=series)
    assert to_sorted_rows(catalogs.catalog_faults(spark, folder)) == [
        ("a", "repeated_series", 2),
        ("a", "reversed", 1),
        *[
            ("b", error, 1)
            for error in ("bad_position", "no_height", "no_name", "no_series")
        ],
        *[
            ("x", error, 1)
            for error in ("bad_descriptor", "bad_time", "unknown_station")
        ],
    ]


def test_finds_duplicate_station_names(spark, tmp_path):
    stations = [
        ("a", "Alfa", "net", 1, 2, 3.1),
        ("b", "Alfa", "net", 1, 2, 3.9),
        ("c", "Alfa", "net", 1, 2, 4.0),
        ("d", " ALFA", "other", 1, 2, 3.1),
        ("e", "Alfà", "net", 1, 2, 3.1),
    ]
    folder = write_snapshot(tmp_path, station_catalog=stations)
    assert to_sorted_rows(catalogs.namesake_stations(spark, folder)) == [
        ("alfa", 4, 2, 2, 3, 2)
    ]


def test_summarizes_batch_outcomes(spark, tmp_path):
    # The response bodies are synthetic, and one is intentionally malformed.
    responses = [
        (1, 500, '{"detail": "busy"}'),
        (1, 200, '{"task": "t", "m": {"k": 1, "k": 2}}'),
        (2, 403, '{"details": "no"}'),
        (3, 200, '{"task": "u"}] junk'),
        *[(4, None, None)] * 5,
    ]
    timestamps = [datetime(2024, 4, 1) + n * HOUR for n in range(len(responses))]
    replies = [
        (n, batch, 1, timestamps[n], SENDER, status, body, [ALFA])
        for n, (batch, status, body) in enumerate(responses)
    ]
    assert to_sorted_rows(
        bookkeeping.batch_outcomes(
            spark, write_snapshot(tmp_path, service_replies=replies * 2)
        )
    ) == [
        (1, 2, "accepted", "t", "busy", timestamps[0], timestamps[1]),
        (2, 1, "forbidden", None, "no", timestamps[2], timestamps[2]),
        (3, 1, "unfinished", None, None, timestamps[3], timestamps[3]),
        (4, 5, "exhausted", None, None, timestamps[4], timestamps[8]),
    ]


def test_finds_ledger_payload_mismatches(spark, tmp_path):
    ledger = [(task, *ALFA) for task in ("agrees", "differs", "unlogged")]
    payload_log = [
        ("agrees", make_payload(["a", "a", None], variable=[DAILY_MAX])),
        ("differs", make_payload(["a", "b"], last=january(3), variable=DAILY_MIN)),
        ("unsent", make_payload(["a"])),
    ]
    folder = write_snapshot(tmp_path, request_ledger=ledger, payload_log=payload_log)
    assert to_sorted_rows(bookkeeping.ledger_payload_mismatches(spark, folder)) == [
        *[("differs", mismatch) for mismatch in ("period", "stations", "variables")],
        ("unlogged", "no_payload"),
        ("unsent", "no_ledger"),
    ]


def test_missing_values_are_gaps_only_between_valid_observations(spark, tmp_path):
    values = {1: None, 2: 1.0, 3: 1.0, 4: math.nan, 6: 1.0, 7: None}
    rows = [make_observation("a", january(day), value) for day, value in values.items()]
    gap = ("a", "T_MAX", datetime(2020, 1, 3, 23), datetime(2020, 1, 5, 23), 2 * 86400)
    assert to_sorted_rows(
        store.observation_gaps(spark, write_snapshot(tmp_path, observations=rows * 2))
    ) == [gap]


def test_hot_spell_spans_year_boundary_but_not_missing_day(spark, tmp_path):
    values = {date(2019, 6, 1) + n * DAY: 10.0 for n in range(400)}
    values |= {date(2019, 12, 31): 20.0, january(1): 25.0, january(2): 10.1}
    values |= {
        january(10): 30.0,
        january(11): 30.0,
        january(12): None,
        january(13): 30.0,
    }
    folder = write_snapshot(
        tmp_path,
        observations=[make_observation("a", *reading) for reading in values.items()],
    )
    assert to_sorted_rows(climate.hot_spells(spark, folder)) == [
        ("a", date(2019, 12, 31), january(2), 3, 10.0, 25.0)
    ]


def test_computes_quality_flags(spark, tmp_path):
    maxima = [1.0, 13.1, 1.0, 13.0, 1.0, 99.0, *[4.0] * 5]
    rows = [
        make_observation("a", january(day), value)
        for day, value in enumerate(maxima, start=1)
    ]
    folder = write_snapshot(
        tmp_path, observations=[*rows, make_observation("a", january(1), 2.0, "T_MIN")]
    )
    assert to_sorted_rows(climate.quality_flags(spark, folder)) == [
        ("a", january(1), "T_MAX", "inverted", 1.0),
        ("a", january(1), "T_MIN", "inverted", 2.0),
        ("a", january(2), "T_MAX", "spike", 13.1),
        ("a", january(6), "T_MAX", "out_of_range", None),
        *[("a", january(day), "T_MAX", "stuck", 4.0) for day in range(7, 12)],
    ]
