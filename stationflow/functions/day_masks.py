"""Bitmasks for sets of days, which let partial aggregation reduce a month of rows to one before the shuffle.

A timestamp is split, in station time, into the columns `month`, `day_no` and `clock`. Rows are grouped by month,
or by month and clock, and their days are encoded as an integer in which bit n represents day n. Distinct counts
and set differences over days or timestamps can then be computed exactly with bitwise operations.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    call_function,
    col,
    date_add,
    datediff,
    dayofmonth,
    expr,
    getbit,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    timestamp_micros,
    trunc,
    unix_micros,
    when,
)

from stationflow.functions.times import (
    DAY_SECONDS,
    MICROS_PER_SECOND,
    STATION_OFFSET_SECONDS,
    station_date,
    utc_midnight,
)

LAST_DAY_NO = 31


def split_timestamp(timestamp: Column | str) -> dict[str, Column]:
    """Split a timestamp into `month` (its first day), `day_no` and `clock` (microseconds since midnight)."""
    day = station_date(timestamp)
    micros_of_day = pmod(
        unix_micros(timestamp) + STATION_OFFSET_SECONDS * MICROS_PER_SECOND,
        lit(DAY_SECONDS * MICROS_PER_SECOND),
    )
    return {
        "month": trunc(day, "month"),
        "day_no": dayofmonth(day),
        "clock": micros_of_day,
    }


def date_in_month(day_no: Column) -> Column:
    """Return the date of day `day_no` in `month`."""
    return date_add("month", day_no - 1)


def timestamp_from_parts() -> Column:
    """Rebuild a timestamp from the columns produced by `split_timestamp`."""
    midnight = utc_midnight(date_in_month(col("day_no")), -STATION_OFFSET_SECONDS)
    return timestamp_micros(unix_micros(midnight) + col("clock"))


def observed_days_mask(condition: Column | None = None) -> Column:
    """Aggregate rows into a bitmask of their days, optionally counting only rows that match `condition`."""
    bit = expr("shiftleft(1L, day_no)")
    return bit_or(bit if condition is None else when(condition, bit).otherwise(0))


def duplicate_days_mask() -> Column:
    """Aggregate rows into a bitmask of the days with more than one row."""
    bit_exprs = [
        f"if(count(*) FILTER (WHERE day_no = {n}) > 1, {1 << n}L, 0)"
        for n in range(1, LAST_DAY_NO + 1)
    ]
    return expr(" | ".join(bit_exprs))


def date_range_mask(first_day: Column | str, last_day: Column | str) -> Column:
    """Build the bitmask of the days from `first_day` to `last_day`, inclusive. The range must overlap `month`."""
    low_bit = greatest(datediff(first_day, "month") + 1, lit(1))
    high_bit = least(datediff(last_day, "month") + 1, lit(LAST_DAY_NO))
    one = lit(1).cast("bigint")
    return call_function("shiftleft", one, high_bit + 1) - call_function(
        "shiftleft", one, low_bit
    )


def has_day(mask: Column | str, day_no: Column | str = "day_no") -> Column:
    """Return true if the bit for `day_no` is set in `mask`."""
    return getbit(mask, day_no) == 1


def decode_day_mask(mask: Column) -> Column:
    """Decode a bitmask into a sorted array of day numbers."""
    return F.filter(
        sequence(lit(1), lit(LAST_DAY_NO)), lambda day_no: has_day(mask, day_no)
    )
