"""Schemas of the stored tables. Readers always pass an explicit schema to avoid schema inference."""

STATIONS = (
    "id string, name string, network string, lon bigint, lat bigint, height double"
)
SERIES = "station string, variable string, begin_time string, end_time string"

# Station location fields that appear in the reports but not in the service's catalog.
PLACES = "town string, province string, region string, country string, basin string"

WORK_ITEMS = (
    "name string, id string, v string, from_date date, to_date date, "
    "row_count bigint, timeline_section int, agg_period int"
)
LEDGER = f"task_id string, {WORK_ITEMS}"
DEFERRED_GAPS = "id string, v string, from_date date, to_date date, reason string"
LEGACY_LEDGER = "id string, requests string"
LEGACY_REQUESTS = "id string, agg_code int, part int, task string"
PAYLOAD_LOG = "task string, payload string"
OUTBOX = "send_order bigint, payload variant, batch_items variant"
TASK_NOTES = "line_id bigint, file_name string, line_text string"
REPLIES = (
    "reply_id bigint, batch_id bigint, attempt int, sent_at timestamp, email string, "
    f"status_code int, body string, batch_items array<struct<{WORK_ITEMS}>>"
)

REPORT_FILES = "file_name string, received_at timestamp, content string"
REPORT_ARCHIVES = "file_name string, received_at timestamp, content binary"
ARRIVALS = "file_name string, received_at timestamp"
ARCHIVED_COPIES = (
    "archive string, received_at timestamp, member_no int, member_name string"
)
ARCHIVE_MEMBERS = f"{ARCHIVED_COPIES}, chunk_no int, content binary"

OBSERVATIONS = "id string, start_ts timestamp, stop_ts timestamp, value double, variable string, task string"
RESOLVED_STATIONS = (
    "file_name string, id string, task string, name string, network string, "
    "lon bigint, lat bigint, height double, method string"
)
REJECTS = "file_name string, block_no int, line_no int, task string, reason string, raw string"
STATION_LIST = "id string, name string, network string, lon bigint, lat bigint, elevation double, task string"

MERGED = (
    "id string, variable string, start_ts timestamp, stop_ts timestamp, "
    "value double, task string, n_copies bigint, n_values bigint, year int"
)
CHANGE_LOG = "id string, variable string, year int, task string, checksum decimal(38), request_ts timestamp, store_version int"
DAILY = "id string, day date, t_min double, t_max double, t_mean double"
DAILY_RAIN = "id string, day date, rain_mm double, period_s int"
PUBLISHED = "id string, day date, name string, network string, t_min double, t_max double, rain_mm double"

DUPLICATE_ALERTS = "id string, start_ts timestamp, variable string, n_rows bigint, low double, high double, conflict boolean"
SERIES_PROGRESS = (
    "id string, variable string, n_rows bigint, n_values bigint, first_start timestamp, "
    "last_stop timestamp, latest_start timestamp, latest_value double"
)
YEARLY_PROGRESS = f"{SERIES_PROGRESS}, year int"
DELIVERY_DELAYS = "task string, request_ts timestamp, received_at timestamp, delay_seconds bigint, status string"
REPLY_RATES = (
    "email string, hour_start timestamp, n_replies bigint, n_accepted bigint, n_refused bigint, "
    "n_broken bigint, items_accepted bigint"
)

# A series is keyed by its descriptor in the catalog and the ledger, and by its variable in the store.
CATALOG_SERIES_KEY = ["id", "v"]
STORED_SERIES_KEY = ["id", "variable"]

# Tables derived from the store are refreshed incrementally in one-year partitions.
SERIES_YEAR_KEY = [*STORED_SERIES_KEY, "year"]
STATION_YEAR_KEY = ["id", "year"]

# Observations with the same MEASUREMENT_KEY are duplicates; those with the same SLOT_KEY can be merged.
MEASUREMENT_KEY = ["id", "start_ts", "variable"]
SLOT_KEY = ["id", "variable", "start_ts", "stop_ts"]


def column_types(schema: str) -> dict[str, str]:
    """Parse a flat DDL schema into an ordered mapping of column names to types."""
    return dict(field.split() for field in schema.split(", "))


WORK_ITEM_COLUMNS = list(column_types(WORK_ITEMS))
LEDGER_COLUMNS = list(column_types(LEDGER))
OBSERVATION_COLUMNS = list(column_types(OBSERVATIONS))
