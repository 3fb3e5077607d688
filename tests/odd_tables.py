"""Synthetic tables for a small backfill, each populated with edge cases and deliberately malformed rows."""

import json
import math
from datetime import date, datetime, timedelta
from random import Random

from tests.builders import (
    DAILY_MAX,
    DAILY_MIN,
    DAILY_RAIN,
    DAY,
    HOUR,
    HOURLY_MAX,
    make_data_block,
    make_work_item,
    make_observation,
    make_payload,
    make_report,
    make_station_line,
    task_id,
    make_zip,
)

NAN, INF = math.nan, math.inf

# The first eight stations are within a few kilometres of each other and have long time series.
STATIONS = [
    ("a1", "Alfa", "net", 11_250_000, 44_500_000, 54.2),
    ("a2", "Alfa", "net", 11_250_000, 44_500_000, 54.7),
    ("a3", "Alfa", "net", 11_255_000, 44_500_000, 104.9),
    ("a4", "\u00a0ALFA\t", "net", 11_300_000, 44_520_000, 300.0),
    ("b1", 'Beta, "alta"', "net", 11_200_000, 44_450_000, -0.5),
    ("b2", " Città ", "other", 11_262_000, 44_500_000, 154.0),
    ("B3", "#1 back\\slash\\", None, 11_100_000, 44_400_000, 900.0),
    ("é4", "Gamma 🌡", "", 11_350_000, 44_600_000, None),
    ("c1", "two\nlines", "net", 179_999_000, -16_000_000, 10.0),
    ("c2", "two\r\nlines\r", "*", -179_999_000, -16_000_000, 20.0),
    ("c3", "", "net", 0, 90_000_000, 0.0),
    ("c4", None, "net", 120_000_000, 89_999_000, 0.9),
    ("c5", None, "net", 0, 0, NAN),
    ("c6", "name", "net", None, 44_000_000, INF),
    ("c7", "Delta", "net", -(2**62), 91_000_000, 1e12),
    ("c,8", "Delta", "net", 8_000_019, -1, -INF),
]
IDS = [station[0] for station in STATIONS] + ["unknown"]
TASKS = [task_id(number) for number in range(24)]

DESCRIPTORS = [
    DAILY_MAX,
    DAILY_MIN,
    DAILY_RAIN,
    HOURLY_MAX,
    "3,0,900/103,2000,-,-/B12101",
]
EDGE_CASE_DESCRIPTORS = [
    None,
    "",
    "2,0,86400/103",
    f" {DAILY_MAX}",
    f"{DAILY_MAX} ",
    f"25{DAILY_MIN}",
    "2,0,99999999999/103,2000,-,-/B12101",
    "2,0,0/a/b,c,d,e/f/",
]
DATES = [
    date(1960, 5, 1),
    date(1989, 1, 1),
    date(2003, 12, 29),
    date(2018, 12, 25),
    date(2019, 2, 28),
]
DATES += [date(2020, 1, 1), date(2020, 1, 31), date(2021, 1, 1), date(2024, 2, 29)]
EDGE_CASE_TIMESTAMPS = [
    None,
    "",
    "2019-02-30T00:00:00",
    "2019-01-01T24:00:00",
    "2019-01-01 00:00:00",
    "2019-01-01T00:00:00Z",
]

REPLY_BODIES = [
    None,
    "",
    "<html>",
    "[]",
    "null",
    '[{"task": "x"}]',
    '{"task": 7}',
    '{"task": ""}',
    "{'task': 'x'}",
]
REPLY_BODIES += [
    '{"task": "x"} more',
    '{"detail": "no"}',
    '{"detail": 1, "details": "n\\u00f2"}',
    '{"Task": "x"}',
]

_SPAN = "2020-01-02 00:00:00+01:00,2020-01-03 00:00:00+01:00"
EDGE_CASE_VALUES = [
    "",
    "NaN",
    "nan",
    "n.d.",
    " 1",
    "1 ",
    "1e2",
    "+.5",
    "-5.",
    "1d",
    "0x1",
    "Infinity",
]
EDGE_CASE_VALUES += ['"2.5"', '"1,5"', "3,x"]
EDGE_CASE_DATA_LINES = [
    " ",
    ",",
    _SPAN,
    '"2020-01-01 00:00:00-03:30","2020-01-02 00:00:00+00:00",1',
    "2020-02-30 00:00:00+01:00,2020-03-01 00:00:00+01:00,1",
    "2020-01-01 24:00:00+01:00,2020-01-02 23:59:60+01:00,1",
    "2020-01-01 00:00:00,2020-01-02 00:00:00Z,1",
    *[f"{_SPAN},{value}" for value in EDGE_CASE_VALUES],
]
EDGE_CASE_STATION_LINES = [
    "short,net",
    " ",
    ",,,,,,,,,",
    make_station_line("Eta") + ",",
    make_station_line("Zeta", elevation="NaN"),
]


def make_edge_case_tables(seed: int = 1) -> dict[str, list[tuple]]:
    rng = Random(seed)
    reports = _make_reports(rng)
    return {
        "station_catalog": STATIONS,
        "series_catalog": _make_series(rng),
        "series_refresh": _make_series(rng),
        "request_ledger": _with_duplicates(
            rng, [(rng.choice(TASKS), *_make_random_work_item(rng)) for _ in range(150)]
        ),
        "legacy_ledger": _make_legacy_ledger(rng),
        "payload_log": _make_payload_log(rng),
        "task_notes": _make_notes(),
        "service_replies": _make_replies(rng),
        "report_files": reports,
        "report_archives": _make_archives(reports),
        "observations": _make_observations(rng),
        "rain_observations": _make_rain_observations(rng),
    }


def _with_duplicates(rng: Random, rows: list[tuple]) -> list[tuple]:
    rows = rows + rng.choices(rows, k=len(rows) // 5)
    return rng.sample(rows, len(rows))


def _make_series(rng: Random) -> list[tuple]:
    timestamps = [f"{day}T12:30:00" for day in DATES] * 3 + EDGE_CASE_TIMESTAMPS
    descriptors = DESCRIPTORS * 4 + EDGE_CASE_DESCRIPTORS
    rows = [
        (rng.choice(IDS[1:]), rng.choice(descriptors), *rng.choices(timestamps, k=2))
        for _ in range(400)
    ]
    return _with_duplicates(rng, rows)


def _make_random_work_item(rng: Random) -> tuple:
    station, name, *_ = rng.choice(STATIONS)
    from_date, to_date = sorted(rng.choices(DATES, k=2), reverse=rng.random() < 0.1)
    return make_work_item(
        name, station, from_date, to_date, rng.choice(DESCRIPTORS), rng.randrange(4)
    )


def _make_legacy_ledger(rng: Random) -> list[tuple]:
    values = [*TASKS[:8], None, "", False, 0, True, 7, "false", ["x"], {}]

    def make_requests() -> dict:
        return {
            code: {part: rng.choice(values) for part in rng.sample(range(4), 3)}
            for code in (2, 3)
        }

    return [(station, json.dumps(make_requests())) for station in IDS] + [
        ("none", "{}"),
        ("hollow", '{"2": {}}'),
    ]


def _make_payload_log(rng: Random) -> list[tuple]:
    def make_entry() -> str:
        stations = rng.choices([*IDS, *IDS[:8], None], k=rng.choice([0, 12, 20]))
        variable = rng.choice(
            [
                DAILY_MAX,
                [DAILY_MAX],
                [DAILY_MIN, None, DAILY_MAX, DAILY_MIN],
                [],
                '["x"]',
            ]
        )
        time_kwargs = rng.choice(
            [{}, *[{"request_time": f"2024-01-0{day}T08:00:00Z"} for day in (1, 2, 3)]]
        )
        return make_payload(stations, variable=variable, **time_kwargs)

    return [(task, make_entry()) for task in [*TASKS[2:16], 'a "quoted" task', ""]]


def _make_notes() -> list[tuple]:
    files = {
        "invalid_tasks.txt": [
            "",
            f"f{TASKS[1]}{TASKS[2]}0 {TASKS[1]}",
            TASKS[10].upper(),
            TASKS[4][:-1],
        ],
        "completed_tasks.txt": [
            f"Errore nella richiesta #{TASKS[5]}. Errore nella richiesta #xY",
            f"OK {TASKS[6]}",
        ],
        "invalid/a.txt": [
            "\ufefftask",
            "task",
            "",
            TASKS[7],
            f" {TASKS[8]}",
            f"{TASKS[9]}\r",
            "Task",
        ],
        "invalid/b.csv": [TASKS[11]],
    }
    lines = [(name, line) for name, lines in files.items() for line in lines]
    return [(line_id, *line) for line_id, line in enumerate(lines + lines)]


def _make_replies(rng: Random) -> list[tuple]:
    def make_attempt(reply_id: int) -> tuple:
        sent_at = datetime(2024, 4, 1) + rng.randrange(6) * timedelta(
            minutes=25, microseconds=250
        )
        body = rng.choice(
            [json.dumps({"task": rng.choice(TASKS[10:])}), rng.choice(REPLY_BODIES)]
        )
        status = rng.choice([200, 200, 200, 403, 500, None])
        items = [
            _make_random_work_item(rng) for _ in range(rng.randint(1, 3))
        ] * rng.randint(1, 2)
        return (
            reply_id,
            rng.randrange(40),
            1,
            sent_at,
            rng.choice("aAb") + "@x.example",
            status,
            body,
            items,
        )

    return _with_duplicates(rng, [make_attempt(reply_id) for reply_id in range(120)])


def _make_reports(rng: Random) -> list[tuple]:
    def make_report_text() -> str:
        sampled_stations = rng.sample([*STATIONS[:8], *STATIONS[-2:]], 5)
        station_lines = [
            make_station_line(
                name,
                network or "",
                rng.choice([54.9, "", "1e999"]),
                round(lon / 1e6 % 360, 6),
                lat / 1e6,
            )
            for _, name, network, lon, lat, _ in sampled_stations
        ]
        measures = ["minima", "massima", "massima o minima", "Pioggia", "MINIMA"]
        blocks = [
            make_data_block(
                name,
                rng.choices([1.5, -2, ""], k=rng.choice([0, 2, 4, 4, 4])),
                rng.choice(measures),
            )
            + rng.sample(EDGE_CASE_DATA_LINES, rng.choice([0, 5]))
            for _, name, *_ in rng.choices(sampled_stations, k=8)
        ]
        report = make_report(
            [*blocks, ["minima"]],
            station_lines + rng.sample(EDGE_CASE_STATION_LINES, 2),
        )
        return report.replace("\n\n", "\n" * rng.choice([2, 4])).replace(
            "\n", rng.choice(["\n", "\r\n", "\r"])
        )

    names = [f"export-{task}.csv" for task in TASKS[5:]] + [
        f"export-{TASKS[6]} (1).csv",
        f"export-{TASKS[0]}.CSV",
    ]
    names += [
        "_hidden-1.csv",
        ".hidden-2.csv",
        "export-a:b%41+[c]{d}*é?.csv",
        "export-.csv",
    ]
    names += [f"second-{task}.csv" for task in (TASKS[7], TASKS[20])]
    stubs = ["", "\ufeffTitle", "Title\n\nOne\n", "\na\n\nb"]
    malformed_reports = {
        f"export-{task}.csv": stub for task, stub in zip(TASKS[1:], stubs)
    }
    contents = {name: make_report_text() for name in names} | malformed_reports
    return [
        (name, datetime(2024, 1, 3, rng.choice([7, 8, 9]), 0, 0, 5), text)
        for name, text in contents.items()
    ]


def _make_archives(reports: list[tuple]) -> list[tuple]:
    valid_archives = [
        (name[:-3] + "zip", received_at, make_zip({name: text}))
        for name, received_at, text in reports[:6]
    ]
    (first_name, received_at, _), (second_name, _, text) = reports[:2]
    return [
        *valid_archives,
        (
            "again.zip",
            received_at + DAY,
            make_zip(
                {
                    first_name: text.encode() + b"\xff",
                    f"old/{second_name}": "",
                    "old/": "",
                }
            ),
        ),
        ("earlier.zip", received_at - DAY, make_zip({second_name: "stale"})),
        ("upper.ZIP", received_at + DAY, make_zip({second_name: "ignored"})),
        (f"export-{TASKS[0]}.zip", received_at, b""),
        (f"export-{TASKS[1]}.zip", received_at, valid_archives[0][2][:-30]),
        (f"export-{TASKS[2]}.zip", received_at, make_zip({})),
        (
            f"export-{TASKS[3]}.zip",
            received_at,
            make_zip({"a/": "", "a/b.csv": "12", "c.CSV": "345"}),
        ),
    ]


def _make_observations(rng: Random) -> list[tuple]:
    days = [date(2017, 11, 20) + index * DAY for index in range(1200)]
    base_temps = [
        rng.gauss(12, 3) - 10 * math.cos(2 * math.pi * day.timetuple().tm_yday / 365)
        for day in days
    ]
    edge_values = [None, NAN, -999.9, INF, 60.0, -60.0, 0.0, -0.0, 40.0]
    rows = []
    for station in IDS[1:8] + ["c5", "unknown"]:
        for variable, offset in (("T_MIN", -3), ("T_MAX", 3)):
            for day, base_temp in zip(days, base_temps):
                value = (
                    7.5
                    if 12 <= day.day < 14 + day.month // 3
                    else round(base_temp + offset + rng.gauss(0, 1), 1)
                )
                if rng.random() > 0.02:
                    value = rng.choice(edge_values) if rng.random() < 0.02 else value
                    rows.append(
                        make_observation(
                            station, day, value, variable, rng.choice(TASKS[:18])
                        )
                    )
    for station, start, _, _, variable, _ in rng.sample(rows, 400):
        start += rng.choice(
            [0 * HOUR, 0 * HOUR, HOUR, -timedelta(microseconds=1), -18_000 * DAY]
        )
        stop = start + rng.choice(
            [DAY, DAY, HOUR, 40 * DAY, 0 * HOUR, -timedelta(seconds=1.5)]
        )
        rows.append(
            (station, start, stop, rng.choice(edge_values), variable, rng.choice(TASKS))
        )
    return _with_duplicates(
        rng, rows + [("a1", *row[1:]) for row in rows if row[0] == "a2"]
    )


def _make_rain_observations(rng: Random) -> list[tuple]:
    """Generate daily, hourly and 15-minute rows for the same weeks, some missing, invalid, shifted or revised."""
    rows = []
    series_start = datetime(2019, 12, 10, 23)
    for station in ("a1", "unknown"):
        for period, invalid_rate, rain_probability in (
            (DAY, 0.6, 0.5),
            (HOUR, 0.02, 0.2),
            (HOUR / 4, 0.004, 0.05),
        ):
            for start in (
                series_start + step * period for step in range(45 * DAY // period)
            ):
                value = (
                    rng.choice([0.2, 1.0, 7.3])
                    if rng.random() < rain_probability
                    else 0.0
                )
                value = (
                    rng.choice([None, NAN, -999.9, 2000.1, INF])
                    if rng.random() < invalid_rate
                    else value
                )
                rows.append(
                    (
                        station,
                        start,
                        start + period,
                        value,
                        "RAIN",
                        rng.choice(TASKS[12:18]),
                    )
                )
    for station, start, stop, *_ in rng.sample(rows, 200) + rows[:20]:
        shift = rng.choice(
            [0 * HOUR, 0 * HOUR, HOUR, HOUR / 6, timedelta(microseconds=1)]
        )
        stop = rng.choice([stop + shift, stop + shift, start + shift])
        rows.append(
            (
                station,
                start + shift,
                stop,
                rng.choice([None, 0.4, 2000.0]),
                "RAIN",
                rng.choice(TASKS),
            )
        )
    return _with_duplicates(rng, rows)
