"""DuckDB SQL equivalents of the precipitation queries that can be expressed in SQL."""

from stationflow.queries.planning_sql import override_tables
from stationflow.queries.store_sql import MERGED_OBSERVATIONS

_READINGS = f"""
SELECT id, start_ts, stop_ts, value, period_s, (start_ts + INTERVAL 1 HOUR)::DATE AS day
FROM ({override_tables(MERGED_OBSERVATIONS, observations="FROM rain_observations")})
JOIN (VALUES (86400), (3600), (900)) periods(period_s) ON epoch(stop_ts - start_ts) = period_s
WHERE value BETWEEN 0 AND 2000 AND (period_s = 86400 OR epoch_us(start_ts) % (period_s::BIGINT * 1000000) = 0)
"""

DAILY_RAIN = f"""
SELECT id, day, round(if(period_s = 86400, first(value ORDER BY start_ts), sum(value)), 6) AS rain_mm, period_s
FROM ({_READINGS}) GROUP BY id, day, period_s HAVING period_s = 86400 OR count(*) = 86400 // period_s
QUALIFY period_s = max(period_s) OVER (PARTITION BY id, day)
"""

MONTHLY_RAIN = f"""
SELECT id, date_trunc('month', day)::DATE AS month, count(*)::INT AS n_days, round(sum(rain_mm), 6) AS total_mm,
       (count(*) FILTER (rain_mm >= 1))::INT AS wet_days, max(rain_mm) AS max_day_mm,
       first(day ORDER BY rain_mm DESC, day) AS wettest_day, n_days = day(last_day(min(day))) AS complete
FROM ({DAILY_RAIN}) GROUP BY 1, 2
"""

STORMS = f"""
WITH readings AS MATERIALIZED ({_READINGS} AND period_s < 86400), wet AS (
    SELECT *, coalesce(start_ts >= lag(stop_ts) OVER gauge + INTERVAL 6 HOURS, true) AS opens,
           sum(value) OVER (gauge RANGE BETWEEN CURRENT ROW AND INTERVAL 59 MINUTES FOLLOWING) AS hour_mm
    FROM readings WHERE value > 0 WINDOW gauge AS (PARTITION BY id, period_s ORDER BY start_ts)
), storms AS (
    SELECT id, period_s, min(start_ts) AS event_start, max(stop_ts) AS event_end, round(sum(value), 6) AS total_mm,
           round(max(hour_mm), 6) AS peak_hour_mm
    FROM (SELECT *, sum(opens::INT) OVER (PARTITION BY id, period_s ORDER BY start_ts) AS storm FROM wet)
    GROUP BY id, period_s, storm
)
SELECT s.*, sum(r.period_s) = epoch(any_value(event_end - event_start)) + 12 * 3600 AS complete
FROM storms s JOIN readings r ON s.id = r.id AND s.period_s = r.period_s
    AND start_ts >= event_start - INTERVAL 6 HOURS AND stop_ts <= event_end + INTERVAL 6 HOURS
GROUP BY ALL
"""
