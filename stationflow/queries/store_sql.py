"""DuckDB SQL equivalents of the store queries. Timestamps are returned in UTC."""

from stationflow.queries.bookkeeping_sql import PAYLOADS
from stationflow.queries.catalogs_sql import STATION_SERIES
from stationflow.queries.planning_sql import (
    FAILURE_MENTIONS,
    explode_days_sql,
    range_items_sql,
    batch_requests_sql,
    consecutive_ranges_sql,
)

STORED_ROWS = """
SELECT id, make_timestamp(epoch_us(start_ts)) AS start_ts, make_timestamp(epoch_us(stop_ts)) AS stop_ts,
       value, variable, task
FROM observations
"""

# Stored rows plus `day` (the date in station time) and `number` (the value, with NaN replaced by null).
DATED_ROWS = f"""
SELECT *, (start_ts + INTERVAL 1 HOUR)::DATE AS day, CASE WHEN NOT isnan(value) THEN value END AS number
FROM ({STORED_ROWS})
"""

DUPLICATE_OBSERVATIONS = f"""
SELECT * FROM ({STORED_ROWS}) QUALIFY count(*) OVER (PARTITION BY id, start_ts, variable) > 1 AND value IS NOT NULL
"""

EARLIEST_VALUES = f"""
SELECT * FROM ({STORED_ROWS}) WHERE value IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY start_ts, stop_ts, value, variable, task) = 1
"""

OBSERVATION_GAPS = f"""
SELECT id, variable, reach AS gap_start, start_ts AS gap_end,
       (epoch_us(start_ts) - epoch_us(reach)) // 1000000 AS gap_seconds
FROM (
    SELECT *, max(stop_ts) OVER (
        PARTITION BY id, variable ORDER BY start_ts ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach
    FROM ({DATED_ROWS}) WHERE number IS NOT NULL AND stop_ts > start_ts
) WHERE start_ts > reach
"""

SERIES_INVENTORY = f"""
SELECT *, EXISTS (
    FROM ({STATION_SERIES}) c WHERE c.id = s.id AND c.variable = 'B12101' AND c.agg_period = s.period_s
                                AND c.agg_code = if(s.variable = 'T_MAX', 2, 3)
) AS in_catalog
FROM (
    SELECT id, variable, floor(epoch(stop_ts - start_ts))::BIGINT AS period_s, min(start_ts) AS first_start,
           max(stop_ts) AS last_stop, count(*) AS n_rows, count(DISTINCT start_ts) AS n_slots,
           count(DISTINCT start_ts) FILTER (number IS NOT NULL) AS n_valued, count(DISTINCT task) AS n_tasks
    FROM ({DATED_ROWS}) GROUP BY ALL
) s
"""

NETWORK_AVAILABILITY = f"""
SELECT grouping(net, yr, measure)::INT AS summed, coalesce(net, '*') AS network, coalesce(yr, -1)::INT AS year,
       coalesce(measure, '*') AS variable, count(DISTINCT id) AS n_stations,
       count(DISTINCT (id, day)) AS n_station_days
FROM (
    SELECT id, day, year(day) AS yr, variable AS measure, coalesce(network, '') AS net
    FROM ({DATED_ROWS}) LEFT JOIN station_catalog USING (id) WHERE number IS NOT NULL
) GROUP BY CUBE (net, yr, measure) HAVING count(*) > 0
"""

_INGESTED_ITEMS = """
SELECT *, if(v LIKE '2,%', 'T_MAX', 'T_MIN') AS variable FROM request_ledger
WHERE v[:2] IN ('2,', '3,') AND ends_with(v, '/B12101') AND task_id IN (SELECT task FROM observations)
"""

DELIVERY_COMPLETENESS = f"""
SELECT task_id, i.id, v, from_date, to_date, row_count, count(DISTINCT start_ts) AS delivered,
       count(DISTINCT start_ts) FILTER (number IS NOT NULL) AS valued, greatest(row_count - valued, 0) AS missing
FROM ({_INGESTED_ITEMS}) i LEFT JOIN ({DATED_ROWS}) o
    ON o.task = task_id AND o.id = i.id AND o.variable = i.variable AND day BETWEEN from_date AND to_date
GROUP BY task_id, i.id, v, from_date, to_date, row_count
"""

_UNFILLED_DAYS = f"""
SELECT id, unnest(list(DISTINCT v)) AS v, day FROM (
    SELECT id, variable, day, v FROM ({explode_days_sql(f"{_INGESTED_ITEMS} AND agg_period = 86400")})
    UNION ALL
    SELECT id, variable, day, NULL FROM ({DATED_ROWS})
    WHERE number IS NOT NULL AND stop_ts = start_ts + INTERVAL 24 HOURS
) GROUP BY id, variable, day HAVING count(v) = count(*)
"""

REFILL_RANGES = consecutive_ranges_sql(_UNFILLED_DAYS, "count(*) AS row_count")

_PENDING_ITEMS = f"""
FROM request_ledger WHERE task_id NOT IN (
    SELECT task FROM observations UNION SELECT task FROM ({FAILURE_MENTIONS}) WHERE source = 'pasted')
"""

_SELECTED_DAYS = f"""
FROM ({_UNFILLED_DAYS}) h ANTI JOIN ({_PENDING_ITEMS}) p
    ON h.id = p.id AND h.v = p.v AND day BETWEEN p.from_date AND p.to_date
WHERE regexp_full_match(h.v, '[23],0,86400/([^,]+,){{3}}[^,]+/B12101')
"""
REFILL_REQUESTS = batch_requests_sql(
    range_items_sql(consecutive_ranges_sql(_SELECTED_DAYS, "86400 AS agg_period"))
)

MERGED_OBSERVATIONS = f"""
SELECT id, variable, start_ts, stop_ts, number AS value, task, count(*) OVER slot AS n_copies,
       count(DISTINCT number) OVER slot AS n_values
FROM ({DATED_ROWS}) LEFT JOIN ({PAYLOADS}) USING (task)
WINDOW slot AS (PARTITION BY id, variable, start_ts, stop_ts)
QUALIFY row_number() OVER (slot ORDER BY number IS NULL, request_ts DESC NULLS LAST, task DESC, number DESC) = 1
"""

PURGE_LOSSES = f"""
SELECT id, variable, count(*) FILTER (failed) AS rows_removed, count(*) FILTER (NOT failed) AS rows_kept,
       count(DISTINCT start_ts) FILTER (number IS NOT NULL)
           - count(DISTINCT start_ts) FILTER (number IS NOT NULL AND NOT failed) AS slots_lost
FROM (SELECT *, task IN (SELECT task FROM ({FAILURE_MENTIONS})) AS failed FROM ({DATED_ROWS}))
GROUP BY id, variable
"""

YEARLY_CONTENTS = f"""
SELECT variable, year(start_ts)::INT AS year, count(*) AS n_rows, count(value) AS n_values,
       count(DISTINCT id) AS n_stations, count(DISTINCT task) AS n_tasks, min(start_ts) AS first_start,
       max(stop_ts) AS last_stop
FROM ({STORED_ROWS}) GROUP BY ALL
"""
