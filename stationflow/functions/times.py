"""Conversions between timestamps, dates and strings."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    datediff,
    expr,
    floor,
    lit,
    make_date,
    month,
    pmod,
    timestamp_add,
    timestamp_micros,
    timestamp_seconds,
    translate,
    unix_date,
    unix_micros,
    unix_seconds,
    when,
    year,
)

HOUR_SECONDS = 3600
DAY_SECONDS = 86400
MICROS_PER_SECOND = 1_000_000

# Stations use standard time (UTC+1) all year, with no daylight saving time.
STATION_OFFSET_SECONDS = HOUR_SECONDS

DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
CLOCK_PATTERN = r"\d\d:\d\d:\d\d"


def utc_date(timestamp: Column | str) -> Column:
    """Return the calendar date of a timestamp in UTC."""
    return _date_at_offset(timestamp, 0)


def station_date(timestamp: Column | str) -> Column:
    """Return the calendar date of a timestamp in station time."""
    return _date_at_offset(timestamp, STATION_OFFSET_SECONDS)


def _date_at_offset(timestamp: Column | str, offset_seconds: int) -> Column:
    epoch_days = floor((unix_seconds(timestamp) + offset_seconds) / DAY_SECONDS)
    return date_from_unix_date(epoch_days.cast("int"))


def utc_midnight(date: Column | str, offset_seconds: int = 0) -> Column:
    """Return the timestamp at the start of `date` in UTC, shifted by `offset_seconds`."""
    return timestamp_seconds(
        unix_date(date).cast("bigint") * DAY_SECONDS + offset_seconds
    )


def day_count(first_day: Column | str, last_day: Column | str) -> Column:
    """Count the days from `first_day` to `last_day`, inclusive."""
    return datediff(last_day, first_day).cast("bigint") + 1


def month_number(date: Column | str) -> Column:
    """Return a month index that increases by one with each calendar month."""
    return year(date) * 12 + month(date) - 1


def month_start(number: Column) -> Column:
    """Convert a `month_number` index to the first day of that month."""
    return make_date(floor(number / 12).cast("int"), pmod(number, lit(12)) + 1, lit(1))


def seconds_between(start: Column | str, stop: Column | str) -> Column:
    """Return the whole seconds from `start` to `stop`, rounded toward negative infinity."""
    return unix_seconds(timestamp_micros(unix_micros(stop) - unix_micros(start)))


def format_iso_timestamp(timestamp: Column | str) -> Column:
    """An instant as text such as 1988-12-31T23:00:00Z; a fraction of a second appears only if there is one."""
    epoch = expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    utc_string = timestamp_add("MICROSECOND", unix_micros(timestamp), epoch).cast(
        "string"
    )
    return concat(translate(utc_string, " ", "T"), lit("Z"))


def parse_catalog_date(text: Column) -> Column:
    """Parse the date from a catalog timestamp; null unless it is a valid timestamp in yyyy-MM-ddTHH:mm:ss format."""
    is_well_formed = text.rlike(rf"\A{DATE_PATTERN}T{CLOCK_PATTERN}\z")
    return when(is_well_formed, text.try_cast("timestamp_ntz").cast("date"))
