"""DuckDB SQL equivalents of the planning queries and the request ledger they resume from."""

from stationflow.queries.catalogs_sql import NAME_KEY, STATION_SERIES


def explode_days_sql(ranges: str) -> str:
    """Build SQL that explodes `ranges` into one row per `day` between from_date and to_date, inclusive."""
    return f"SELECT *, from_date + unnest(range(to_date - from_date + 1))::INT AS day FROM ({ranges})"


def override_tables(query: str, **overrides: str) -> str:
    """Shadow tables in `query` with CTEs. The override queries themselves still read the original tables."""
    staging_ctes = ", ".join(
        f"new_{name} AS MATERIALIZED ({subquery})"
        for name, subquery in overrides.items()
    )
    alias_ctes = ", ".join(f"{name} AS (FROM new_{name})" for name in overrides)
    return f"WITH {staging_ctes} FROM (WITH {alias_ctes} FROM ({query}))"


def consecutive_ranges_sql(days: str, *agg_exprs: str) -> str:
    """Build SQL that groups distinct `days` into consecutive date ranges per id and v (gaps and islands)."""
    return f"""
    SELECT id, v, min(day) AS from_date, max(day) AS to_date, {", ".join(agg_exprs)}
    FROM (SELECT *, day - row_number() OVER (PARTITION BY id, v ORDER BY day)::INT AS run FROM ({days}))
    GROUP BY id, v, run"""


def _split_into_sections_sql(ranges: str) -> str:
    """Build SQL that splits `ranges` (begin_date to end_date) into one work item per timeline section."""
    return f"""
    SELECT name, id, v, greatest(begin_date, opens) AS from_date, least(end_date, closes) AS to_date,
           (to_date - from_date + 1) * 86400 // agg_period AS row_count, timeline_section, agg_period
    FROM ({ranges}) JOIN (VALUES
        (0, DATE '1989-01-01', DATE '2003-12-29'),
        (1, DATE '2003-12-29', DATE '2018-12-25'),
        (2, DATE '2018-12-25', DATE '2021-01-01')
    ) sections(timeline_section, opens, closes) ON begin_date <= closes AND end_date >= opens
    WHERE begin_date <= end_date"""


def _work_items_sql(periods: str) -> str:
    predicate = f"variable IN ('B13011', 'B12101') AND agg_code IN (1, 2, 3) AND agg_period IN ({periods})"
    return _split_into_sections_sql(
        f"SELECT * FROM ({STATION_SERIES}) WHERE {predicate}"
    )


def _json_string_sql(field: str) -> str:
    json_expr = "try_cast(body AS JSON)"
    return f"CASE WHEN json_type({json_expr}, '$.{field}') = 'VARCHAR' THEN {json_expr} ->> '$.{field}' END"


def _valid_requests_sql(ledger: str) -> str:
    invalid_tasks = f"SELECT task FROM ({FAILURE_MENTIONS}) WHERE source = 'pasted'"
    return f"SELECT * FROM ({ledger}) WHERE task_id NOT IN ({invalid_tasks})"


def _pending_items_sql(ledger: str) -> str:
    return f"SELECT * FROM ({DAILY_WORK_ITEMS}) ANTI JOIN ({_valid_requests_sql(ledger)}) USING (id, v, timeline_section)"


def _request_queue_sql(items: str) -> str:
    order_by = "row_count DESC, timeline_section DESC, id, v, from_date"
    return (
        f"SELECT row_number() OVER (ORDER BY {order_by}) AS queue_pos, * FROM ({items})"
    )


def _pack_items_sql(items: str) -> str:
    """Build a recursive CTE for first-fit bin packing.

    Each iteration assigns one item per group; `batches` accumulates each batch's date range and station names.
    """
    return f"""
    WITH RECURSIVE queue AS MATERIALIZED ({_request_queue_sql(items)}), turns AS MATERIALIZED (
        SELECT *, {NAME_KEY} AS name_key, dense_rank() OVER (ORDER BY timeline_section, agg_period, v) AS lot,
               row_number() OVER (PARTITION BY timeline_section, agg_period, v ORDER BY queue_pos) AS turn
        FROM queue WHERE row_count <= 18000
    ), steps(lot, turn, queue_pos, batch_no, batch_pos, batches) AS (
        SELECT DISTINCT lot, 0::BIGINT, NULL::BIGINT, NULL::INT, NULL::INT,
               []::STRUCT(opens DATE, closes DATE, members VARCHAR[])[]
        FROM turns
        UNION ALL
        SELECT lot, turn, queue_pos, slot - 1, coalesce(len(batches[slot].members), 0),
               batches[:slot - 1] || [{{
                   opens: least(batches[slot].opens, from_date), closes: greatest(batches[slot].closes, to_date),
                   members: list_append(batches[slot].members, name_key)
               }}] || batches[slot + 1:]
        FROM (
            SELECT t.*, s.batches, coalesce(list_position(list_transform(s.batches, lambda b:
                       NOT coalesce(list_contains(b.members, t.name_key), false)
                       AND (greatest(b.closes, t.to_date) - least(b.opens, t.from_date) + 1)
                           * 86400 * (len(b.members) + 1) // t.agg_period <= 18000
                   ), true), len(s.batches) + 1) AS slot
            FROM steps s JOIN turns t ON t.lot = s.lot AND t.turn = s.turn + 1
        )
    )
    SELECT queue.*, row_count > 18000 AS oversize, batch_no, batch_pos FROM queue LEFT JOIN steps USING (queue_pos)
    """


def _split_items_sql(items: str) -> str:
    return f"""
    SELECT name, id, v, timeline_section, item_from, item_to, piece_no, agg_period,
           item_from + piece_no * days AS from_date, least(from_date + days - 1, item_to) AS to_date,
           (to_date - from_date + 1) * 86400 // agg_period AS row_count
    FROM (
        SELECT name, id, v, timeline_section, agg_period, from_date AS item_from, to_date AS item_to, days,
               unnest(range((to_date - from_date) // days + 1))::INT AS piece_no
        FROM (SELECT DISTINCT *, if(agg_period = 3600, 750, 187) AS days FROM ({items}))
    )"""


def _uncovered_days_sql(items: str) -> str:
    return f"SELECT id, v, day FROM ({explode_days_sql(items)}) EXCEPT SELECT id, v, day FROM ({explode_days_sql(VALID_REQUESTS)})"


def range_items_sql(ranges: str) -> str:
    """Build SQL that converts `ranges` (id, v, agg_period, from_date, to_date) into non-overlapping work items."""
    return f"""
    SELECT name, id, v, min(day) AS from_date, max(day) AS to_date, count(*) * 86400 // agg_period AS row_count,
           ((day - DATE '1989-01-01') // 5475)::INT AS timeline_section, agg_period
    FROM (
        SELECT id, v, agg_period, from_date AS run,
               unnest(generate_series(from_date, to_date, INTERVAL 1 DAY))::DATE AS day
        FROM ({ranges})
    ) JOIN station_catalog USING (id)
    WHERE day BETWEEN DATE '1989-01-01' AND DATE '2021-01-01' GROUP BY name, id, v, agg_period, run, timeline_section"""


def batch_requests_sql(items: str) -> str:
    """Build SQL that packs work `items` into batches and returns one request per batch."""
    return f"""
    SELECT timeline_section, agg_period, v, batch_no, row_number() OVER (ORDER BY min(queue_pos)) AS send_order,
           strftime(min(from_date) - INTERVAL 1 HOUR, '%Y-%m-%dT%H:%M:%SZ') AS begin_datetime,
           strftime(max(to_date) + INTERVAL 1 DAY, '%Y-%m-%dT%H:%M:%SZ') AS end_datetime,
           string_agg(id, ',' ORDER BY batch_pos) AS stations, count(*)::INT AS n_items,
           (max(to_date) - min(from_date) + 1) * 86400 * count(*) // agg_period AS est_rows,
           'archivio@raccolta.example' AS email, 'csv' AS fmt
    FROM ({_pack_items_sql(items)}) GROUP BY timeline_section, agg_period, v, batch_no"""


FAILURE_MENTIONS = r"""
WITH lines AS (SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY line_id) AS line_no FROM task_notes)
SELECT file_name, line_no, 'pasted' AS source,
       unnest(regexp_extract_all(line_text, '[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}')) AS task
FROM lines WHERE file_name = 'invalid_tasks.txt'
UNION ALL
SELECT file_name, line_no, 'log', unnest(regexp_extract_all(line_text, 'Errore nella richiesta #([0-9a-z-]+)', 1))
FROM lines WHERE file_name = 'completed_tasks.txt'
UNION ALL
SELECT file_name, line_no, 'list', line_text
FROM lines WHERE regexp_full_match(file_name, 'invalid/[^/]+\.txt') AND line_text NOT IN ('', 'task')
"""

PARSED_REPLIES = f"""
SELECT DISTINCT * REPLACE (make_timestamp(epoch_us(sent_at)) AS sent_at),
       CASE WHEN status_code = 200 THEN nullif({_json_string_sql("task")}, '') END AS task,
       coalesce({_json_string_sql("detail")}, {_json_string_sql("details")}) AS detail
FROM service_replies
"""

ACCEPTED_REPLIES = f"SELECT * FROM ({PARSED_REPLIES}) WHERE task IS NOT NULL"

RECORDED_LEDGER = f"""
SELECT * FROM request_ledger UNION ALL (
    SELECT task, unnest(batch_items, recursive := true) FROM ({ACCEPTED_REPLIES})
    EXCEPT SELECT * FROM request_ledger
)
"""

DAILY_WORK_ITEMS = _work_items_sql("86400")
VALID_REQUESTS = _valid_requests_sql("FROM request_ledger")
PENDING_ITEMS = _pending_items_sql("FROM request_ledger")
REQUEST_QUEUE = _request_queue_sql(PENDING_ITEMS)
PACKED_QUEUE = f"SELECT * EXCLUDE (oversize) FROM ({_pack_items_sql(PENDING_ITEMS)})"
PACKED_HOURLY_ITEMS = _pack_items_sql(_work_items_sql("3600"))
PLANNED_REQUESTS = batch_requests_sql(PENDING_ITEMS)
RESUMED_REQUESTS = batch_requests_sql(_pending_items_sql(RECORDED_LEDGER))

_SUBDAILY_ITEMS = _work_items_sql("3600, 900")
_UNCOVERED_SUBDAILY_RANGES = consecutive_ranges_sql(
    _uncovered_days_sql(_SUBDAILY_ITEMS),
    "regexp_extract(v, '[0-9],0,([0-9]+)/', 1)::INT AS agg_period",
)
SUBDAILY_SPLIT_ITEMS = (
    f"SELECT * EXCLUDE (name) FROM ({_split_items_sql(_SUBDAILY_ITEMS)})"
)
SUBDAILY_REQUESTS = batch_requests_sql(
    _split_items_sql(range_items_sql(_UNCOVERED_SUBDAILY_RANGES))
)

BACKFILL_PROGRESS = f"""
SELECT (3 - grouping(net) - grouping(i.v) - grouping(i.timeline_section))::INT AS level,
       coalesce(net, '*') AS network, coalesce(i.v, '*') AS v, coalesce(i.timeline_section, -1) AS timeline_section,
       count(*) AS n_items, count(*) FILTER (pending) AS n_pending, count(DISTINCT id) AS n_stations,
       sum(row_count)::BIGINT AS planned_rows, sum(if(pending, row_count, 0))::BIGINT AS pending_rows
FROM (
    SELECT w.*, coalesce(s.network, '') AS net, NOT EXISTS (
        FROM ({VALID_REQUESTS}) r WHERE r.id = w.id AND r.v = w.v AND r.timeline_section = w.timeline_section
    ) AS pending
    FROM ({DAILY_WORK_ITEMS}) w JOIN station_catalog s ON s.id = w.id
) i GROUP BY ROLLUP (net, i.v, i.timeline_section) HAVING count(*) > 0
"""

_UNCOVERED_DAYS = f"""
SELECT * FROM ({_uncovered_days_sql(DAILY_WORK_ITEMS)})
LEFT JOIN (SELECT DISTINCT id, v, day, true AS queued FROM ({explode_days_sql(PENDING_ITEMS)})) USING (id, v, day)
"""

UNCOVERED_RANGES = consecutive_ranges_sql(
    _UNCOVERED_DAYS, "count(*)::INT AS n_days", "bool_or(queued IS NULL) AS overlooked"
)
