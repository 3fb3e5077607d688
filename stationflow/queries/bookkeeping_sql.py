"""DuckDB reference SQL for the bookkeeping queries. All timestamps are in UTC."""

from stationflow.queries.planning_sql import (
    ACCEPTED_REPLIES,
    DAILY_WORK_ITEMS,
    FAILURE_MENTIONS,
    PARSED_REPLIES,
    VALID_REQUESTS,
    explode_days_sql,
)

PAYLOADS = """
SELECT task, payload ->> 'email' AS email,
       strptime(payload ->> 'begin_datetime', '%Y-%m-%dT%H:%M:%SZ') AS begin_ts,
       strptime(payload ->> 'end_datetime', '%Y-%m-%dT%H:%M:%SZ') AS end_ts,
       list_sort(list_distinct(CASE json_type(payload, '$.variable')
           WHEN 'ARRAY' THEN payload ->> '$.variable[*]' ELSE [payload ->> 'variable'] END)) AS variables,
       list_filter(payload ->> '$.station[*]', lambda id: id IS NOT NULL) AS stations,
       payload ->> 'fmt' AS fmt, strptime(payload ->> 'request_time', '%Y-%m-%dT%H:%M:%SZ') AS request_ts
FROM payload_log
"""

FORMATTED_PAYLOADS = f"""
SELECT * REPLACE (
    coalesce(array_to_string(variables, '|'), '') AS variables,
    coalesce(array_to_string(stations, ','), '') AS stations)
FROM ({PAYLOADS})
"""

UPSERTED_PAYLOADS = f"""
WITH latest AS (
    SELECT task, email,
           list_min([item.from_date FOR item IN batch_items]) - INTERVAL 1 HOUR AS begin_ts,
           list_max([item.to_date FOR item IN batch_items]) + INTERVAL 1 DAY AS end_ts,
           array_to_string(list_sort(list_distinct([item.v FOR item IN batch_items])), '|') AS variables,
           array_to_string([item.id FOR item IN batch_items], ',') AS stations, 'csv' AS fmt,
           sent_at AS request_ts
    FROM ({ACCEPTED_REPLIES})
    QUALIFY row_number() OVER (PARTITION BY task ORDER BY sent_at DESC, reply_id DESC) = 1
)
SELECT * FROM latest UNION ALL SELECT * FROM ({FORMATTED_PAYLOADS}) ANTI JOIN latest USING (task)
"""

LEGACY_REQUESTS = """
SELECT l.id, codes.key::INT AS agg_code, parts.key::INT AS part, parts.value ->> '$' AS task
FROM legacy_ledger l, json_each(l.requests) codes, json_each(codes.value) parts
WHERE parts.type = 'VARCHAR' AND (parts.value ->> '$') != ''
"""

MIGRATED_LEDGER_ROWS = f"""
SELECT DISTINCT * FROM (
    SELECT l.task AS task_id, i.* FROM ({LEGACY_REQUESTS}) l JOIN ({DAILY_WORK_ITEMS}) i
    ON i.id = l.id AND i.timeline_section = l.part AND i.v LIKE '%' || l.agg_code || ',0,86400/%/B12101'
) ANTI JOIN request_ledger USING (task_id, id, v, timeline_section)
"""

_LEDGER_PAYLOADS = """
SELECT task_id AS task, min(from_date) - INTERVAL 1 HOUR AS begin_ts, max(to_date) + INTERVAL 1 DAY AS end_ts,
       list_sort(list(DISTINCT v)) AS variables, list_sort(list(DISTINCT id)) AS stations
FROM request_ledger GROUP BY task_id
"""

REBUILT_PAYLOADS = f"""
SELECT task, begin_ts, end_ts, array_to_string(variables, '|') AS variables,
       array_to_string(stations, ',') AS stations, 'csv' AS fmt
FROM ({_LEDGER_PAYLOADS}) ANTI JOIN payload_log USING (task)
"""

LEDGER_PAYLOAD_MISMATCHES = f"""
WITH sent AS ({_LEDGER_PAYLOADS}), logged AS ({PAYLOADS})
SELECT task, 'no_payload' AS problem FROM sent ANTI JOIN logged USING (task)
UNION ALL SELECT task, 'no_ledger' FROM logged ANTI JOIN sent USING (task)
UNION ALL SELECT task, 'stations' FROM sent JOIN logged USING (task)
    WHERE sent.stations != list_sort(list_distinct(logged.stations))
UNION ALL SELECT task, 'variables' FROM sent JOIN logged USING (task) WHERE sent.variables != logged.variables
UNION ALL SELECT task, 'period' FROM sent JOIN logged USING (task)
    WHERE sent.begin_ts != logged.begin_ts OR sent.end_ts != logged.end_ts
"""

TASK_SIZES = """
SELECT task_id, count(*) AS n_items, sum(row_count)::BIGINT AS item_rows,
       floor((max(to_date) - min(from_date) + 1) * 86400 * count(*) / min(agg_period))::BIGINT AS est_rows,
       CASE WHEN est_rows > 25000 THEN 'over_limit' WHEN est_rows > 18000 THEN 'over_cap' ELSE 'ok' END
           AS size_class
FROM (SELECT DISTINCT * FROM request_ledger) GROUP BY task_id
"""

REPEATED_REQUESTS = f"""
SELECT id, v, count(*) AS requested_days, count(*) FILTER (depth > 1) AS repeated_days,
       sum(depth - 1)::BIGINT AS surplus_days, max(depth) AS max_depth
FROM (SELECT id, v, count(DISTINCT task_id) AS depth FROM ({explode_days_sql(VALID_REQUESTS)}) GROUP BY id, v, day)
GROUP BY id, v HAVING max(depth) > 1
"""

BATCH_OUTCOMES = f"""
SELECT batch_id, count(*) AS n_attempts,
       CASE WHEN count(r.task) > 0 THEN 'accepted' WHEN bool_or(status_code = 403) THEN 'forbidden'
            WHEN count(*) >= 5 THEN 'exhausted' ELSE 'unfinished' END AS outcome,
       last(r.task ORDER BY sent_at, reply_id) FILTER (r.task IS NOT NULL) AS task,
       last(detail ORDER BY sent_at, reply_id) FILTER (status_code != 200) AS last_detail,
       min(sent_at) AS first_sent, max(sent_at) AS last_sent
FROM ({PARSED_REPLIES}) r GROUP BY batch_id
"""

TASK_STATUS = f"""
WITH items AS (SELECT task_id AS task, count(*) AS n FROM (SELECT DISTINCT * FROM request_ledger) GROUP BY 1),
stored_tasks AS (SELECT task, count(*) AS n FROM observations GROUP BY task),
files AS (
    SELECT file_name[8:-5] AS task FROM report_files WHERE ends_with(file_name, '.csv')
    UNION SELECT file_name[8:-5] FROM report_archives WHERE ends_with(file_name, '.zip')
)
SELECT task, coalesce(items.n, 0) AS n_items, payload IS NOT NULL AS has_payload,
       files.task IS NOT NULL AS has_file, coalesce(stored_tasks.n, 0) AS stored_rows,
       CASE WHEN task IN (SELECT task FROM ({FAILURE_MENTIONS})) THEN 'failed' WHEN stored_rows > 0 THEN 'stored'
            WHEN has_file THEN 'delivered' ELSE 'waiting' END AS status
FROM items FULL JOIN payload_log USING (task) FULL JOIN stored_tasks USING (task) FULL JOIN files USING (task)
"""
