"""DuckDB SQL for the final output of the streaming queries that have no batch equivalent."""

from stationflow.queries.bookkeeping_sql import PAYLOADS
from stationflow.queries.climate_sql import DAILY_VALUES
from stationflow.queries.planning_sql import PARSED_REPLIES, override_tables
from stationflow.queries.reports_sql import PURGED_TEMPERATURES
from stationflow.queries.store_sql import DATED_ROWS

DUPLICATE_ALERTS = f"""
SELECT id, start_ts, variable, count(*) AS n_rows, min(number) AS low, max(number) AS high,
       coalesce(min(number) < max(number), false) AS conflict
FROM ({DATED_ROWS}) GROUP BY id, start_ts, variable HAVING count(*) > 1 AND count(value) > 0
"""

SERIES_PROGRESS = f"""
SELECT id, variable, count(*) AS n_rows, count(number) AS n_values, min(start_ts) AS first_start,
       max(stop_ts) AS last_stop, max(start_ts) FILTER (number IS NOT NULL) AS latest_start,
       last(number ORDER BY start_ts, stop_ts, number) FILTER (number IS NOT NULL) AS latest_value
FROM ({DATED_ROWS}) GROUP BY id, variable
"""

_OVERVIEW = f"""
SELECT id, variable, n_rows, latest_start, latest_value, coalesce(n_alerts, 0) AS n_alerts,
       coalesce(n_conflicts, 0) AS n_conflicts, coalesce(n_days, 0) AS n_days, lowest, highest
FROM ({SERIES_PROGRESS}) LEFT JOIN (
    SELECT id, variable, count(*) AS n_alerts, count(*) FILTER (conflict) AS n_conflicts
    FROM ({DUPLICATE_ALERTS}) GROUP BY ALL
) USING (id, variable) LEFT JOIN (
    SELECT id, variable, count(*) AS n_days, min(value) AS lowest, max(value) AS highest
    FROM ({DAILY_VALUES}) GROUP BY ALL
) USING (id, variable)
"""

MONITOR_OVERVIEW = override_tables(_OVERVIEW, observations=PURGED_TEMPERATURES)

DELIVERY_DELAYS = f"""
SELECT *, floor(epoch(received_at - request_ts))::BIGINT AS delay_seconds,
       CASE WHEN received_at IS NULL THEN 'missing' WHEN delay_seconds > 86400 THEN 'late' ELSE 'on_time' END
           AS status
FROM (
    SELECT task, request_ts, make_timestamp(epoch_us(least(f.received_at, a.received_at))) AS received_at
    FROM ({PAYLOADS})
    LEFT JOIN report_files f ON f.file_name = 'export-' || task || '.csv'
    LEFT JOIN report_archives a ON a.file_name = 'export-' || task || '.zip'
    WHERE request_ts IS NOT NULL
)
"""

HOURLY_REPLY_RATES = f"""
SELECT email, date_trunc('hour', sent_at) AS hour_start, count(*) AS n_replies, count(task) AS n_accepted,
       count(*) FILTER (status_code != 200) AS n_refused, n_replies - n_accepted - n_refused AS n_broken,
       sum(if(task IS NULL, 0, len(batch_items)))::BIGINT AS items_accepted
FROM ({PARSED_REPLIES}) GROUP BY email, hour_start
"""
