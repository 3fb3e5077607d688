"""DuckDB SQL equivalents of the report queries. Timestamps are in UTC."""

from stationflow.operators.ingest import REASONS
from stationflow.queries.bookkeeping_sql import PAYLOADS
from stationflow.queries.catalogs_sql import STATION_SERIES
from stationflow.queries.climate_sql import DAILY_EXTREMES
from stationflow.queries.planning_sql import FAILURE_MENTIONS, override_tables
from stationflow.queries.rainfall_sql import DAILY_RAIN
from stationflow.queries.store_sql import MERGED_OBSERVATIONS, STORED_ROWS

_NUMBER_PATTERN = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"
_TEMPERATURE_VARIABLE_EXPR = """CASE regexp_extract(lines[2], 'minima|massima')
                  WHEN 'minima' THEN 'T_MIN' WHEN 'massima' THEN 'T_MAX' END"""
_RAIN_VARIABLE_EXPR = "CASE WHEN contains(lines[2], 'Pioggia') THEN 'RAIN' END"

_FILES = "SELECT *, file_name[8:-5] AS task FROM report_files WHERE ends_with(file_name, '.csv')"

_BLOCKS = rf"""
WITH numbered AS (
    SELECT file_name, task, unnest(lines) AS line, generate_subscripts(lines, 1) AS n
    FROM (SELECT *, regexp_split_to_array(content, '\r\n|\r|\n')[2:] AS lines FROM ({_FILES}))
), runs AS (
    SELECT *, n - row_number() OVER (PARTITION BY file_name ORDER BY n) AS run FROM numbered WHERE line != ''
)
SELECT file_name, (row_number() OVER (PARTITION BY file_name ORDER BY run) - 1)::INT AS block_no, task,
       CASE row_number() OVER (PARTITION BY file_name ORDER BY run DESC)
           WHEN 1 THEN 'footer' WHEN 2 THEN 'stations' ELSE 'data' END AS role,
       list(line ORDER BY n) AS lines
FROM runs GROUP BY file_name, task, run QUALIFY count(*) OVER (PARTITION BY file_name) >= 2
"""


def _csv_records_sql(blocks: str) -> str:
    """Build SQL that explodes `blocks` into lines, with the text in `raw` and the parsed CSV fields in `f`."""
    return f"""
    SELECT *, [nullif(if(starts_with(x, '"'), replace(x[2:-2], '""', '"'), x), '')
               FOR x IN regexp_extract_all(raw || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS f
    FROM (SELECT * EXCLUDE (lines), unnest(lines) AS raw, generate_subscripts(lines, 1)::INT AS line_no
          FROM ({blocks}))"""


def _parse_timestamp_sql(expr: str) -> str:
    pattern = r"\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d[+-]\d\d:[0-5]\d"
    parsed = f"make_timestamp(epoch_us(try_cast({expr} AS TIMESTAMPTZ)))"
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') THEN {parsed} END"


def _with_ingest_ctes(
    query: str, variable_expr: str = _TEMPERATURE_VARIABLE_EXPR
) -> str:
    """Wrap `query` with a CTE for each ingestion stage."""
    return f"""
    WITH blocks AS ({_BLOCKS}), payloads AS ({PAYLOADS}),
    station_lines AS (
        SELECT *, len(f) = 10 AND list_bool_and(
            [x IS NULL OR regexp_full_match(x, '{_NUMBER_PATTERN}') FOR x IN f[7:9]]) AS well_formed
        FROM ({_csv_records_sql("FROM blocks WHERE role = 'stations'")}) WHERE line_no > 1
    ), listed AS (
        SELECT file_name, line_no, task, f[1] AS name, f[2] AS network, f[3] AS town, f[4] AS province,
               f[5] AS region, f[6] AS country, try_cast(f[7] AS DOUBLE) AS elevation,
               try_cast(f[8] AS DOUBLE) AS lon, try_cast(f[9] AS DOUBLE) AS lat, f[10] AS basin,
               count(f[1]) OVER (PARTITION BY file_name, f[1]) > 1 AS name_repeated
        FROM station_lines WHERE well_formed
    ), resolved AS (
        SELECT file_name, id, task, name, network, s.lon, s.lat, height,
               CASE WHEN p.task IS NOT NULL THEN 'payload'
                    WHEN count(*) OVER (PARTITION BY file_name, name) = 1 THEN 'name' ELSE 'location' END AS method
        FROM listed l JOIN station_catalog s USING (network, name) LEFT JOIN payloads p USING (task)
        WHERE NOT name_repeated
        QUALIFY CASE method WHEN 'payload' THEN list_contains(p.stations, id) WHEN 'name' THEN true
                ELSE s.lon = floor(l.lon * 1e6) AND s.lat = floor(l.lat * 1e6)
                     AND isfinite(height) AND trunc(height) = trunc(elevation) END
    ), data_blocks AS (
        SELECT *, lines[1] AS name, {variable_expr} AS variable FROM blocks WHERE role = 'data'
    ), data_lines AS (
        SELECT *, {_parse_timestamp_sql("f[1]")} AS start_ts, {_parse_timestamp_sql("f[2]")} AS stop_ts, try_cast(f[3] AS DOUBLE) AS value,
               start_ts IS NOT NULL AND stop_ts IS NOT NULL
                   AND (f[3] IS NULL OR regexp_full_match(f[3], 'NaN|{_NUMBER_PATTERN}')) AS well_formed
        FROM ({_csv_records_sql("FROM data_blocks WHERE variable IS NOT NULL")}) WHERE line_no > 2
    ), coverage AS (
        SELECT file_name, block_no, task, name, coalesce(n, 0) AS n_rows, first_start, last_stop,
               CASE WHEN p.task IS NULL THEN 'no_payload' WHEN n IS NULL THEN 'empty'
                    WHEN first_start::DATE > begin_ts::DATE OR last_stop::DATE < end_ts::DATE THEN 'short'
                    ELSE 'covered' END AS verdict
        FROM data_blocks LEFT JOIN payloads p USING (task) LEFT JOIN (
            SELECT file_name, block_no, count(*) AS n, min(start_ts) AS first_start, max(stop_ts) AS last_stop
            FROM data_lines WHERE well_formed GROUP BY file_name, block_no
        ) USING (file_name, block_no) WHERE variable IS NOT NULL
    ), filed_rows AS (
        SELECT file_name, id, start_ts, stop_ts, value, variable, task
        FROM data_lines JOIN resolved USING (file_name, task, name)
        ANTI JOIN (FROM coverage WHERE verdict = 'short') USING (file_name, block_no) WHERE well_formed
    ), ingested AS (SELECT * EXCLUDE (file_name) FROM filed_rows)
    SELECT * FROM ({query})"""


REPORT_BLOCKS = f"SELECT * EXCLUDE (lines), len(lines)::INT AS n_lines, lines[1] AS first_line FROM ({_BLOCKS})"
REPORT_STATIONS = _with_ingest_ctes("FROM listed")
BLOCK_COVERAGE = _with_ingest_ctes("FROM coverage")
RESOLVED_STATIONS = _with_ingest_ctes("FROM resolved")
INGESTED_TEMPERATURES = _with_ingest_ctes("FROM ingested")
INGESTED_RAIN = _with_ingest_ctes("FROM ingested", _RAIN_VARIABLE_EXPR)

REPORT_ROWS = _with_ingest_ctes("""
SELECT file_name, block_no, line_no, task, name, variable, start_ts, stop_ts, value
FROM data_lines WHERE well_formed
""")

STATION_LIST = _with_ingest_ctes("""
SELECT id, name, network, lon, lat, height AS elevation, min(task) AS task FROM resolved GROUP BY ALL
""")

ORPHAN_TASKS = _with_ingest_ctes("""
SELECT task, count(DISTINCT id) AS n_stations FROM resolved ANTI JOIN payloads USING (task) GROUP BY task
""")

AMBIGUOUS_NAMES = _with_ingest_ctes("""
SELECT file_name, name, task, network, count(*) AS n_candidates, count(r.method) AS n_resolved
FROM listed ANTI JOIN payloads USING (task) JOIN station_catalog USING (network, name)
LEFT JOIN (SELECT file_name, id, method FROM resolved) r USING (file_name, id)
WHERE NOT name_repeated GROUP BY ALL HAVING count(*) > 1
""")

TASK_SERIES = _with_ingest_ctes(f"""
SELECT task, id, c.name, c.network, begin_date, end_date, agg_period, agg_code, c.lon, c.lat
FROM (SELECT DISTINCT task, id FROM resolved) JOIN ({STATION_SERIES}) c USING (id)
""")

POSITION_DRIFT = _with_ingest_ctes("""
SELECT id, count(*) AS n_reports, count(*) FILTER (greatest(x, y, z) > 0) AS n_drifted,
       max(x) AS max_lon_offset, max(y) AS max_lat_offset, max(z) AS max_height_offset
FROM (
    SELECT id, abs(try_cast(round(l.lon * 1e6) AS BIGINT) - r.lon) AS x,
           abs(try_cast(round(l.lat * 1e6) AS BIGINT) - r.lat) AS y,
           try_cast(abs(trunc(elevation) - trunc(height)) AS BIGINT) AS z
    FROM resolved r JOIN listed l USING (file_name, name)
) GROUP BY id HAVING n_drifted > 0
""")

_REJECTS = f"""
SELECT file_name, 0 AS block_no, 0 AS line_no, task, 'bad_file' AS reason, NULL::VARCHAR AS raw
FROM ({_FILES}) ANTI JOIN blocks USING (file_name)
UNION ALL SELECT file_name, block_no, line_no, task, 'bad_station', raw FROM station_lines WHERE NOT well_formed
UNION ALL SELECT file_name, block_no, line_no, task, 'repeated_name', raw
FROM station_lines SEMI JOIN (FROM listed WHERE name_repeated) USING (file_name, line_no)
UNION ALL SELECT file_name, block_no, line_no, task, 'bad_row', raw FROM data_lines WHERE NOT well_formed
UNION ALL SELECT file_name, block_no, 1, task,
    CASE WHEN variable IS NULL THEN 'unknown_variable' WHEN verdict = 'short' THEN 'short_period'
         WHEN n_ids IS NULL THEN 'unresolved_station' WHEN n_ids > 1 THEN 'several_ids' END AS reason, name
FROM data_blocks LEFT JOIN coverage USING (file_name, block_no, task, name)
LEFT JOIN (SELECT file_name, name, count(*) AS n_ids FROM resolved GROUP BY ALL) USING (file_name, name)
WHERE reason IS NOT NULL
"""

INGEST_REJECTS = _with_ingest_ctes(_REJECTS)

FILE_SUMMARIES = _with_ingest_ctes(f"""
SELECT file_name, task, coalesce(n, 0) AS ingested_rows,
       {", ".join(f"count(*) FILTER (reason = '{reason}') AS {reason}" for reason in REASONS)}
FROM ({_FILES}) LEFT JOIN (SELECT file_name, count(*) AS n FROM filed_rows GROUP BY ALL) USING (file_name)
LEFT JOIN ({_REJECTS}) USING (file_name, task) GROUP BY ALL
""")

UNDELIVERED_STATIONS = _with_ingest_ctes(f"""
SELECT file_name, id, task,
       CASE WHEN id NOT IN (SELECT id FROM station_catalog) THEN 'not_in_catalog'
            WHEN method IS NULL THEN 'unresolved' WHEN n_values IS NULL THEN 'no_rows'
            ELSE 'only_nulls' END AS reason
FROM (SELECT file_name, task, unnest(list_distinct(stations)) AS id FROM ({_FILES}) JOIN payloads USING (task))
LEFT JOIN resolved USING (file_name, task, id)
LEFT JOIN (SELECT file_name, id, count(value) AS n_values FROM filed_rows GROUP BY ALL) USING (file_name, id)
WHERE coalesce(n_values, 0) = 0
""")

_UPDATED_STORE = (
    f"FROM ingested UNION ALL FROM ({STORED_ROWS}) ANTI JOIN blocks USING (task)"
)

STORE_CHANGES_BY_TASK = _with_ingest_ctes(f"""
SELECT task, CASE WHEN reported IS NULL THEN 'kept' WHEN n_old IS NULL THEN 'added' ELSE 'replaced' END AS action,
       coalesce(n_old, 0) AS rows_before, coalesce(n_new, 0) AS rows_after, coalesce(n_values, 0) AS values_after,
       first_start, last_stop
FROM (SELECT task, count(*) AS n_old FROM observations GROUP BY task)
FULL JOIN (SELECT DISTINCT task, true AS reported FROM blocks) USING (task)
LEFT JOIN (
    SELECT task, count(*) AS n_new, count(value) AS n_values, min(start_ts) AS first_start,
           max(stop_ts) AS last_stop
    FROM ({_UPDATED_STORE}) GROUP BY task
) USING (task)
""")

READING_RUN_COUNTS = _with_ingest_ctes(f"""
WITH store AS ({_UPDATED_STORE})
SELECT 'reports' AS measure, count(DISTINCT file_name) AS n FROM blocks
UNION ALL SELECT 'ingested_rows', count(*) FROM ingested
UNION ALL SELECT 'stored_rows', count(*) FROM store
UNION ALL SELECT 'exported_stations', count(DISTINCT id) FROM resolved
UNION ALL SELECT 'orphan_tasks', count(DISTINCT task) FROM resolved ANTI JOIN payloads USING (task)
UNION ALL SELECT 'duplicate_rows', count(value)
    FROM (FROM store QUALIFY count(*) OVER (PARTITION BY id, start_ts, variable) > 1)
UNION ALL SELECT 'stations_with_data', count(DISTINCT id) FROM store WHERE value IS NOT NULL
""")

ENRICHED_CATALOG = _with_ingest_ctes(f"""
FROM ({STATION_SERIES}) LEFT JOIN (
    SELECT id, town, province, region, country, basin
    FROM resolved JOIN listed USING (file_name, name) JOIN report_files USING (file_name)
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY received_at DESC, file_name DESC) = 1
) USING (id)
""")

_NOTES_WITH_ORPHANS = f"""
SELECT line_id, file_name, line_text FROM task_notes WHERE file_name != 'invalid/no_pl.txt'
UNION ALL SELECT 0, 'invalid/no_pl.txt', task FROM ({ORPHAN_TASKS})
"""

FAILURE_IMPACT = f"""
SELECT task, count(*) AS n_mentions, bool_or(file_name = 'invalid/no_pl.txt') AS orphan,
       bool_and(file_name = 'invalid/no_pl.txt') AS newly_failed, coalesce(max(rows_after), 0) AS rows_at_stake
FROM ({override_tables(FAILURE_MENTIONS, task_notes=_NOTES_WITH_ORPHANS)}) LEFT JOIN ({STORE_CHANGES_BY_TASK}) USING (task)
GROUP BY task
"""

_PURGED_STORE = f"FROM ({_UPDATED_STORE}) ANTI JOIN ({FAILURE_MENTIONS}) USING (task)"
PURGED_TEMPERATURES = _with_ingest_ctes(_PURGED_STORE)
_PURGED_RAIN = override_tables(
    _with_ingest_ctes(_PURGED_STORE, _RAIN_VARIABLE_EXPR),
    observations="FROM rain_observations",
)
_MERGED_TEMPERATURES = override_tables(
    MERGED_OBSERVATIONS, observations=PURGED_TEMPERATURES
)

PUBLISHED_DAYS = f"""
SELECT id, day, name, network, t_min, t_max, rain_mm
FROM ({override_tables(DAILY_EXTREMES, observations=_MERGED_TEMPERATURES)})
FULL JOIN ({override_tables(DAILY_RAIN, rain_observations=_PURGED_RAIN)}) USING (id, day)
LEFT JOIN station_catalog USING (id)
"""
