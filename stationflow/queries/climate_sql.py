"""DuckDB reference SQL for the climate queries that can be expressed in SQL."""

from stationflow.queries.catalogs_sql import POSITIONED_STATIONS, STATION_DISTANCES
from stationflow.queries.store_sql import DATED_ROWS

DAILY_EXTREMES = f"""
SELECT id, day, min(number) FILTER (variable = 'T_MIN') AS t_min, max(number) FILTER (variable = 'T_MAX') AS t_max,
       (t_min + t_max) / 2 AS t_mean
FROM ({DATED_ROWS}) WHERE number BETWEEN -60 AND 60 GROUP BY id, day
"""

DAILY_VALUES = f"""
SELECT id, day, variable, if(variable = 'T_MIN', min(number), max(number)) AS value
FROM ({DATED_ROWS}) WHERE number BETWEEN -60 AND 60 GROUP BY id, day, variable
"""

MONTHLY_SUMMARIES = f"""
SELECT id, date_trunc('month', day)::DATE AS month, count(t_min)::INT AS n_min, count(t_max)::INT AS n_max,
       count(t_mean)::INT AS n_mean, round(avg(t_min), 9) AS mean_min, round(avg(t_max), 9) AS mean_max,
       round(avg(t_mean), 9) AS mean_temp, min(t_min) AS lowest, max(t_max) AS highest,
       count(t_mean) >= 25 AS complete
FROM ({DAILY_EXTREMES}) GROUP BY ALL
"""

MONTHLY_ANOMALIES = f"""
WITH months AS (SELECT *, month(month) AS season FROM ({MONTHLY_SUMMARIES}) WHERE complete), normals AS (
    SELECT id, season, avg(mean_temp) AS usual, count(*)::INT AS n_years FROM months
    WHERE year(month) BETWEEN 1991 AND 2020 GROUP BY id, season HAVING count(*) >= 2
)
SELECT id, month, mean_temp, round(usual, 9) AS normal, n_years, round(mean_temp - usual, 9) AS anomaly
FROM months JOIN normals USING (id, season)
"""

ANNUAL_INDICES = f"""
SELECT id, year(day)::INT AS year, count(t_min)::INT AS n_min, count(t_max)::INT AS n_max,
       count(*) FILTER (t_min < 0)::INT AS frost_days, count(*) FILTER (t_max < 0)::INT AS ice_days,
       count(*) FILTER (t_max > 25)::INT AS summer_days, count(*) FILTER (t_min > 20)::INT AS tropical_nights,
       min(t_min) AS lowest, first(day ORDER BY t_min, day) FILTER (t_min IS NOT NULL) AS lowest_day,
       max(t_max) AS highest, first(day ORDER BY t_max DESC, day) FILTER (t_max IS NOT NULL) AS highest_day
FROM ({DAILY_EXTREMES}) GROUP BY ALL
"""

HOT_SPELLS = f"""
WITH maxima AS (FROM ({DAILY_EXTREMES}) WHERE t_max IS NOT NULL), thresholds AS (
    SELECT id, list(t_max ORDER BY t_max)[(9 * count(*) + 9) // 10] AS threshold
    FROM maxima GROUP BY id HAVING count(*) >= 365
)
SELECT id, min(day) AS first_day, max(day) AS last_day, count(*)::INT AS n_days, threshold, max(t_max) AS peak
FROM (
    SELECT *, day - row_number() OVER (PARTITION BY id ORDER BY day)::INT AS run
    FROM maxima JOIN thresholds USING (id) WHERE t_max > threshold
) GROUP BY id, threshold, run HAVING count(*) >= 3
"""


def _grid_cells_sql(cell_size: int) -> str:
    return f"""
    SELECT id, height, (floor(lon / {cell_size}) * {cell_size})::BIGINT AS cell_lon,
           (floor(lat / {cell_size}) * {cell_size})::BIGINT AS cell_lat
    FROM ({POSITIONED_STATIONS})"""


GRIDDED_MEANS = f"""
SELECT cell_lon, cell_lat, day, count(*) AS n_stations, round(avg(t_mean), 9) AS mean_temp,
       min(t_min) AS lowest, max(t_max) AS highest
FROM ({DAILY_EXTREMES}) JOIN ({_grid_cells_sql(500_000)}) USING (id) WHERE t_mean IS NOT NULL GROUP BY ALL
"""

QUALITY_FLAGS = f"""
WITH days AS ({DAILY_VALUES})
SELECT DISTINCT id, day, variable, 'out_of_range' AS flag, days.value
FROM ({DATED_ROWS}) o LEFT JOIN days USING (id, day, variable) WHERE isnan(o.value) OR abs(number) > 60
UNION ALL
SELECT id, day, variable, 'inverted', value FROM days JOIN ({DAILY_EXTREMES}) USING (id, day) WHERE t_min > t_max
UNION ALL
SELECT d.id, d.day, d.variable, 'spike', d.value FROM days d
JOIN days a ON a.id = d.id AND a.variable = d.variable AND a.day = d.day - 1
JOIN days b ON b.id = d.id AND b.variable = d.variable AND b.day = d.day + 1
WHERE round(d.value - greatest(a.value, b.value), 6) > 12 OR round(least(a.value, b.value) - d.value, 6) > 12
UNION ALL
SELECT id, day, variable, 'stuck', value
FROM (SELECT *, day - row_number() OVER (PARTITION BY id, variable, value ORDER BY day)::INT AS run FROM days)
QUALIFY count(*) OVER (PARTITION BY id, variable, value, run) >= 5
"""

NEIGHBOUR_OUTLIERS = f"""
WITH days AS ({DAILY_VALUES}), near AS MATERIALIZED (
    FROM ({STATION_DISTANCES}) WHERE distance_m <= 30000 AND isfinite(height) AND isfinite(neighbour_height)
    AND id IN (SELECT id FROM observations) AND neighbour_id IN (SELECT id FROM observations)
), medians AS (
    SELECT own.id, own.day, own.variable, own.value, count(*)::INT AS n_neighbours,
           quantile_disc(other.value + 0.0065::DOUBLE * (neighbour_height - height), 0.5) AS middle
    FROM days own JOIN near USING (id)
    JOIN days other ON other.id = neighbour_id AND other.day = own.day AND other.variable = own.variable
    GROUP BY ALL
)
SELECT id, day, variable, value, n_neighbours, round(middle, 6) AS expected, round(value - middle, 6) AS residual
FROM medians WHERE n_neighbours >= 3 AND abs(residual) > 10
"""

DUPLICATE_MONTHS = f"""
SELECT id, variable, month, min(id) OVER same AS first_id, count(*) OVER same AS n_ids
FROM (
    SELECT id, variable, date_trunc('month', day)::DATE AS month, list((day, value) ORDER BY day) AS readings
    FROM ({DAILY_VALUES}) GROUP BY ALL HAVING count(*) >= 25 AND min(value) < max(value)
) WINDOW same AS (PARTITION BY variable, month, readings) QUALIFY n_ids > 1
"""

STATION_TRENDS = f"""
WITH timed AS (SELECT *, year(month) - 2000 + (month(month) - 1) / 12 AS t FROM ({MONTHLY_ANOMALIES})), fits AS (
    SELECT id, regr_slope(anomaly, t) AS slope, regr_intercept(anomaly, t) AS intercept FROM timed GROUP BY id
)
SELECT id, count(*)::INT AS n_months, min(month) AS first_month, max(month) AS last_month,
       round(slope * 10, 9) AS per_decade, round(sqrt(avg(pow(anomaly - intercept - slope * t, 2))), 9) AS rmse
FROM timed JOIN fits USING (id) GROUP BY id, slope HAVING count(*) >= 36
"""

LAPSE_RATES = f"""
SELECT cell_lon, cell_lat, month, count(*) AS n_stations,
       round(regr_intercept(mean_temp, height / 1000), 9) AS sea_level_temp,
       round(regr_slope(mean_temp, height / 1000), 9) AS per_km
FROM ({MONTHLY_SUMMARIES}) JOIN ({_grid_cells_sql(2_000_000)}) USING (id) WHERE complete AND isfinite(height)
GROUP BY ALL HAVING count(*) >= 3 AND max(height) - min(height) >= 10
"""

# Fit the sine term first, then fit the cosine term to the residuals.
SEASONAL_CYCLES = f"""
WITH angles AS (
    SELECT *, 2 * pi() * (day - DATE '1970-01-01') / 365.2425 AS w FROM ({DAILY_VALUES})
    QUALIFY count(*) OVER (PARTITION BY id, variable) >= 365
), overlap AS (
    SELECT *, sin(w) - cos(w) * regr_slope(sin(w), cos(w)) OVER (PARTITION BY id, variable) AS own FROM angles
), sines AS (
    SELECT *, regr_slope(value, own) OVER (PARTITION BY id, variable) AS s FROM overlap
), fitted AS (
    SELECT *, regr_slope(value - s * sin(w), cos(w)) OVER (PARTITION BY id, variable) AS c,
           regr_intercept(value - s * sin(w), cos(w)) OVER (PARTITION BY id, variable) AS base
    FROM sines
), errors AS (
    SELECT *, abs(value - base - c * cos(w) - s * sin(w)) AS miss,
           sqrt(avg(miss * miss) OVER (PARTITION BY id, variable)) AS usual
    FROM fitted
)
SELECT id, variable, count(*)::INT AS n_days, round(max(base), 9) AS level, round(max(c), 9) AS cos_coef,
       round(max(s), 9) AS sin_coef, round(max(usual), 9) AS rmse,
       count(*) FILTER (miss > 3 * usual AND miss > 0.001)::INT AS n_outliers
FROM errors GROUP BY id, variable
"""
