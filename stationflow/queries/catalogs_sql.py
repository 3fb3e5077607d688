"""DuckDB reference SQL for the catalog queries."""

_DESCRIPTOR = "([0-9]),0,([0-9]+)/([^,]+),([^,]+),([^,]+),([^,]+)/(.*)"

NAME_KEY = r"regexp_replace(lower(name), '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')"


def _parse_date_sql(column: str) -> str:
    pattern = r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d"
    return f"CASE WHEN regexp_full_match({column}, '{pattern}') THEN try_cast(left({column}, 10) AS DATE) END"


def _decode_series_sql(table: str) -> str:
    return f"""
    SELECT station AS id, variable AS v, try_cast(p.code AS INT) AS agg_code,
           try_cast(p.period AS INT) AS agg_period, p.l1, p.l2, p.l3, p.l4, p.measure AS variable,
           {_parse_date_sql("begin_time")} AS begin_date, {_parse_date_sql("end_time")} AS end_date
    FROM (SELECT *, CASE WHEN regexp_matches(variable, '{_DESCRIPTOR}') THEN regexp_extract(
              variable, '{_DESCRIPTOR}', ['code', 'period', 'l1', 'l2', 'l3', 'l4', 'measure']) END AS p
          FROM {table})"""


STATION_SERIES = f"SELECT * FROM station_catalog JOIN ({_decode_series_sql('series_catalog')}) USING (id)"

SERIES_CHANGES = f"""
WITH saved AS (
    SELECT id, v, true AS present, min(begin_date) AS b, max(end_date) AS e
    FROM ({_decode_series_sql("series_catalog")}) WHERE v IS NOT NULL GROUP BY id, v
), fresh AS (
    SELECT id, v, true AS present, min(begin_date) AS b, max(end_date) AS e
    FROM ({_decode_series_sql("series_refresh")}) WHERE v IS NOT NULL GROUP BY id, v
)
SELECT id AS station, v,
       CASE WHEN saved.present IS NULL THEN 'added' WHEN fresh.present IS NULL THEN 'removed'
            ELSE 'changed' END AS change,
       saved.b AS old_begin, saved.e AS old_end, fresh.b AS new_begin, fresh.e AS new_end
FROM saved FULL JOIN fresh USING (id, v)
WHERE saved.present IS NULL OR fresh.present IS NULL
   OR saved.b IS DISTINCT FROM fresh.b OR saved.e IS DISTINCT FROM fresh.e
"""

COARSEST_EXTREME_SERIES = f"""
SELECT id, agg_code, name, network, lon, lat, height, agg_period, v, begin_date, end_date
FROM ({STATION_SERIES}) WHERE variable = 'B12101' AND agg_code IN (2, 3)
QUALIFY row_number() OVER (PARTITION BY id, agg_code ORDER BY
    agg_period DESC NULLS LAST, v DESC, begin_date DESC NULLS LAST, end_date DESC NULLS LAST) = 1
"""

POSITIONED_STATIONS = """
SELECT * FROM station_catalog
WHERE lon BETWEEN -180000000 AND 180000000 AND lat BETWEEN -90000000 AND 90000000 AND (lon != 0 OR lat != 0)
"""

CATALOG_ERRORS = f"""
WITH series AS (SELECT *, count(v) OVER (PARTITION BY id, v) AS copies FROM ({_decode_series_sql("series_catalog")}))
SELECT id, fault, count(*) AS n_rows FROM (
    SELECT id, 'no_name' AS fault FROM station_catalog WHERE coalesce(name, '') = ''
    UNION ALL SELECT id, 'no_network' FROM station_catalog WHERE coalesce(network, '') = ''
    UNION ALL SELECT id, 'no_height' FROM station_catalog WHERE height IS NULL OR NOT isfinite(height)
    UNION ALL SELECT id, 'bad_position' FROM station_catalog ANTI JOIN ({POSITIONED_STATIONS}) USING (id)
    UNION ALL SELECT id, 'no_series' FROM station_catalog ANTI JOIN series USING (id)
    UNION ALL SELECT id, 'unknown_station' FROM series ANTI JOIN station_catalog USING (id)
    UNION ALL SELECT id, 'bad_descriptor' FROM series WHERE agg_code IS NULL
    UNION ALL SELECT id, 'bad_time' FROM series WHERE begin_date IS NULL OR end_date IS NULL
    UNION ALL SELECT id, 'reversed' FROM series WHERE end_date < begin_date
    UNION ALL SELECT id, 'repeated_series' FROM series WHERE copies > 1
) GROUP BY id, fault
"""

DUPLICATE_STATION_NAMES = f"""
WITH named AS (
    SELECT *, {NAME_KEY} AS name_key,
        EXISTS (FROM station_catalog o WHERE o.id != s.id AND o.name = s.name AND o.network = s.network)
            AS ambiguous,
        EXISTS (FROM station_catalog o WHERE o.id != s.id AND o.name = s.name AND o.network = s.network
                AND o.lon = s.lon AND o.lat = s.lat AND isfinite(o.height) AND trunc(o.height) = trunc(s.height))
            AS inseparable
    FROM station_catalog s WHERE name IS NOT NULL
)
SELECT name_key, count(*) AS n_stations, count(DISTINCT name) AS n_spellings,
       count(DISTINCT network) AS n_networks, count(*) FILTER (ambiguous) AS n_ambiguous,
       count(*) FILTER (inseparable) AS n_inseparable
FROM named GROUP BY name_key HAVING count(*) > 1
"""

STATION_DISTANCES = f"""
WITH placed AS (SELECT id, height, radians(lon / 1e6) AS x, radians(lat / 1e6) AS y FROM ({POSITIONED_STATIONS}))
SELECT a.id, b.id AS neighbour_id, a.height, b.height AS neighbour_height,
       round(2 * 6371000 * asin(least(1, sqrt(
           pow(sin((b.y - a.y) / 2), 2) + cos(a.y) * cos(b.y) * pow(sin((b.x - a.x) / 2), 2)))))::BIGINT
           AS distance_m
FROM placed a JOIN placed b ON a.id != b.id AND b.y BETWEEN a.y - 0.02 AND a.y + 0.02
"""

NEAREST_STATIONS = f"""
SELECT id, row_number() OVER (PARTITION BY id ORDER BY distance_m, neighbour_id)::INT AS rank,
       neighbour_id, distance_m
FROM ({STATION_DISTANCES}) WHERE distance_m <= 30000 QUALIFY rank <= 5
"""

STATION_SITES = f"""
WITH RECURSIVE links AS MATERIALIZED (
    SELECT id, neighbour_id FROM ({STATION_DISTANCES})
    WHERE distance_m <= 1000 AND abs(trunc(height) - trunc(neighbour_height)) <= 50
), reached(id, other) AS (
    SELECT id, id FROM station_catalog
    UNION SELECT reached.id, links.neighbour_id FROM reached JOIN links ON links.id = reached.other
)
SELECT id, site_id, count(*) OVER (PARTITION BY site_id) AS n_stations
FROM (SELECT id, min(other) AS site_id FROM reached GROUP BY id)
"""
