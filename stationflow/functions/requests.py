"""Row count estimates and time ranges for requests to the export service."""

from pyspark.sql import Column
from pyspark.sql.functions import call_function, pmod

from stationflow.functions.times import (
    DAY_SECONDS,
    STATION_OFFSET_SECONDS,
    day_count,
    utc_midnight,
)

# The service rejects requests above its row limit. Row counts are estimates, so batches leave a safety margin.
SERVICE_ROW_LIMIT = 25_000
MAX_BATCH_ROWS = 18_000

REPORT_FORMAT = "csv"


def estimate_row_count(
    first_day: Column | str,
    last_day: Column | str,
    period: Column | str,
    n_series: Column | int = 1,
) -> Column:
    """Estimate the row count for `n_series` series that each span `first_day` to `last_day`, rounded down."""
    seconds = day_count(first_day, last_day) * DAY_SECONDS * n_series
    return call_function("div", seconds - pmod(seconds, period), period)


def request_begin(first_day: Column | str) -> Column:
    """Return a request's start timestamp: midnight in station time at the start of `first_day`."""
    return utc_midnight(first_day, -STATION_OFFSET_SECONDS)


def request_end(last_day: Column | str) -> Column:
    """Return a request's end timestamp: midnight UTC at the end of `last_day`."""
    return utc_midnight(last_day, DAY_SECONDS)
