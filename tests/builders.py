"""Builders for small test inputs. All names, addresses, tasks and values are synthetic."""

import io
import json
import zipfile
from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stationflow.sources.snapshot import TABLE_SCHEMAS

DAY = timedelta(days=1)
HOUR = timedelta(hours=1)

DAILY_MAX = "2,0,86400/103,2000,-,-/B12101"
DAILY_MIN = "3,0,86400/103,2000,-,-/B12101"
HOURLY_MAX = "2,0,3600/103,2000,-,-/B12101"
DAILY_RAIN = "1,0,86400/1,-,-,-/B13011"

SENDER = "someone@sender.example"


def make_arrow_table(schema: str, rows: Iterable[Sequence]) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def make_df(schema: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from the rows, treating naive datetimes as UTC."""
    return SparkSession.active().createDataFrame(make_arrow_table(schema, rows), schema)


def write_snapshot(folder: Path, **tables: Iterable[Sequence]) -> str:
    """Write a snapshot with the given rows, leaving all other tables empty."""
    folder.mkdir(exist_ok=True)
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def write_inputs(root: Path) -> None:
    """Seed a workspace with two stations, their January daily maximum series, one payload and no reports."""
    location = {"network": "net", "lon": 11_250_000, "lat": 44_500_000, "height": 54}
    stations = [
        {"id": "a", "name": "Alfa", **location},
        {"id": "b", "name": "Beta", **location},
    ]
    series = [
        {
            "station": station,
            "variable": DAILY_MAX,
            "begin": "2020-01-01T00:00:00",
            "end": f"{last}T00:00:00",
        }
        for station, last in (("a", january(10)), ("b", january(31)))
    ]
    (root / "station_infos.json").write_text(json.dumps(stations))
    (root / "series_infos.json").write_text(json.dumps(series))
    (root / "payloads.json").write_text(f'{{"asked": {make_payload(["a"])}}}')
    (root / "reports").mkdir()


def task_id(number: int) -> str:
    return f"{number % 16:x}0000000-0000-4000-8000-{number:012x}"


def january(day: int) -> date:
    return date(2020, 1, day)


def make_work_item(
    name: str | None,
    station: str,
    first: date,
    last: date,
    variable: str = DAILY_MAX,
    section: int = 0,
) -> tuple:
    """Build a work item row, parsing its period from the variable descriptor."""
    period = int(variable.split(",")[2].split("/")[0])
    return (
        name,
        station,
        variable,
        first,
        last,
        ((last - first).days + 1) * 86400 // period,
        section,
        period,
    )


def make_payload(
    stations: Sequence[str | None],
    first: date = january(1),
    last: date = january(2),
    **overrides,
) -> str:
    """Build the JSON request payload for the days from `first` to `last`."""
    defaults = {
        "email": SENDER,
        "begin_datetime": f"{first - DAY}T23:00:00Z",
        "end_datetime": f"{last + DAY}T00:00:00Z",
        "variable": DAILY_MAX,
        "station": stations,
        "fmt": "csv",
    }
    return json.dumps(defaults | overrides)


def make_reply(
    reply_id: int,
    task: str,
    items: Sequence[tuple],
    sent_at: datetime = datetime(2024, 4, 1),
) -> tuple:
    """Build a reply row for an accepted batch."""
    return (
        reply_id,
        reply_id,
        1,
        sent_at,
        SENDER,
        200,
        json.dumps({"task": task}),
        items,
    )


def make_observation(
    station: str,
    day: date,
    value: float | None,
    variable: str = "T_MAX",
    task: str = "t",
) -> tuple:
    """Build an observation row covering one full day in station time."""
    start = datetime(day.year, day.month, day.day) - HOUR
    return station, start, start + DAY, value, variable, task


def make_data_block(
    name: str,
    values: Iterable[object],
    measure: str = "massima",
    first: date = january(1),
) -> list[str]:
    """Build the lines of a report data block with one value per day."""
    daily_values = [(first + index * DAY, value) for index, value in enumerate(values)]
    lines = [
        f"{day} 00:00:00+01:00,{day + DAY} 00:00:00+01:00,{value}"
        for day, value in daily_values
    ]
    return [name, f"from,to,{measure}", *lines]


def make_station_line(
    name: str,
    network: str = "net",
    elevation: object = 54.9,
    lon: object = 11.25,
    lat: object = 44.5,
):
    escaped_name = (
        '"{}"'.format(name.replace('"', '""')) if set(name) & set('",') else name
    )
    return f'{escaped_name},{network},"Borgo, alto",PR,Regione,Italia,{elevation},{lon},{lat},Fiume'


def make_report(blocks: Sequence[Sequence[str]], station_lines: Sequence[str]) -> str:
    """Build the text of a report from data blocks and station lines."""
    sections = [["Title"], *blocks, ["station header", *station_lines], ["Footer"]]
    return "\n\n".join("\n".join(lines) for lines in sections) + "\n"


def make_zip(
    members: Mapping[str, str | bytes], compression: int = zipfile.ZIP_DEFLATED
) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, content in members.items():
            archive.writestr(zipfile.ZipInfo(name), content, compression)
    return buffer.getvalue()
