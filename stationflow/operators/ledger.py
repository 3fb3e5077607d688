"""Operations on the request ledger, which has one row per task and submitted work item."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_set,
    count,
    explode,
    expr,
    from_json,
    inline,
    lit,
    sort_array,
    when,
)

from stationflow.functions.descriptors import TEMPERATURE
from stationflow.functions.labels import matching_labels
from stationflow.functions.requests import (
    MAX_BATCH_ROWS,
    REPORT_FORMAT,
    SERVICE_ROW_LIMIT,
    estimate_row_count,
    request_begin,
    request_end,
)
from stationflow.functions.text import extract_json_string
from stationflow.operators.joins import skew_join
from stationflow.operators.planning import ITEM_KEY, Backfill, build_work_items
from stationflow.schemas import LEDGER_COLUMNS


def exclude_tasks(ledger: DataFrame, tasks: DataFrame) -> DataFrame:
    """Return the ledger rows whose task is not in `tasks`, which should be distinct."""
    return skew_join(
        ledger, tasks.select(col("task").alias("task_id")), "task_id", "left_anti"
    )


def find_unrecorded_rows(candidates: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return the distinct `candidates` not yet in the ledger, comparing all columns with null-safe equality.

    Only ledger rows that belong to the candidates' tasks are shuffled for the comparison.
    """
    recorded = skew_join(
        ledger, candidates.select("task_id").distinct(), "task_id", "left_semi"
    )
    return candidates.select(*LEDGER_COLUMNS).subtract(
        recorded.select(*LEDGER_COLUMNS).distinct()
    )


def compute_task_totals(ledger: DataFrame) -> DataFrame:
    """Aggregate each task's distinct rows into item count, total item rows, date range, period and estimated size."""
    totals = (
        ledger.distinct()
        .groupBy("task_id")
        .agg(
            count("*").alias("n_items"),
            F.sum("row_count").alias("item_rows"),
            F.min("from_date").alias("from_date"),
            F.max("to_date").alias("to_date"),
            F.min("agg_period").alias("agg_period"),
        )
    )
    return totals.withColumn(
        "est_rows",
        estimate_row_count("from_date", "to_date", "agg_period", col("n_items")),
    )


def classify_task_sizes(
    ledger: DataFrame,
    max_rows: int = MAX_BATCH_ROWS,
    service_limit: int = SERVICE_ROW_LIMIT,
) -> DataFrame:
    """Classify each task's estimated row count as ok, over_cap or over_limit."""
    size = col("est_rows")
    size_class = (
        when(size > service_limit, "over_limit")
        .when(size > max_rows, "over_cap")
        .otherwise("ok")
    )
    return compute_task_totals(ledger).select(
        "task_id", "n_items", "item_rows", size, size_class.alias("size_class")
    )


def rebuild_missing_payloads(ledger: DataFrame, payload_log: DataFrame) -> DataFrame:
    """Rebuild payloads from the ledger for tasks missing from the payload log. Their sender is unknown."""
    per_series = ledger.groupBy("task_id", "id", "v").agg(
        F.min("from_date").alias("from_date"), F.max("to_date").alias("to_date")
    )
    return (
        exclude_tasks(per_series, payload_log)
        .groupBy(col("task_id").alias("task"))
        .agg(
            request_begin(F.min("from_date")).alias("begin_ts"),
            request_end(F.max("to_date")).alias("end_ts"),
            sort_array(collect_set("v")).alias("variables"),
            sort_array(collect_set("id")).alias("stations"),
        )
        .withColumn("fmt", lit(REPORT_FORMAT))
    )


def find_payload_mismatches(ledger: DataFrame, payloads: DataFrame) -> DataFrame:
    """Find tasks missing from the ledger or payload log, or whose stations, variables or period differ between them.

    Both sides are exploded into individual stations and descriptors to avoid collecting per-task lists.
    """
    sent = ledger.select(
        col("task_id").alias("task"),
        lit(True).alias("in_ledger"),
        request_begin("from_date").alias("begin_ts"),
        request_end("to_date").alias("end_ts"),
        expr("stack(2, 'station', id, 'variable', v) AS (kind, member)"),
    )
    # The last element is a sentinel that preserves payloads whose lists are both empty.
    members = expr(
        """concat(transform(stations, id -> struct('station' AS kind, id AS member)),
                  transform(variables, v -> struct('variable' AS kind, v AS member)),
                  array(struct('payload' AS kind, '' AS member)))"""
    )
    logged = payloads.select(
        "task", lit(False).alias("in_ledger"), "begin_ts", "end_ts", inline(members)
    )
    per_member = (
        sent.unionByName(logged)
        .groupBy("task", "kind", "member")
        .agg(
            expr("bool_or(in_ledger) AS in_ledger"),
            expr("bool_or(NOT in_ledger) AS in_log"),
            expr("min(begin_ts) FILTER (WHERE in_ledger) AS sent_begin"),
            expr("max(end_ts) FILTER (WHERE in_ledger) AS sent_end"),
            expr("min(begin_ts) FILTER (WHERE NOT in_ledger) AS logged_begin"),
            expr("max(end_ts) FILTER (WHERE NOT in_ledger) AS logged_end"),
        )
    )
    differences = matching_labels(
        stations=expr("bool_or(kind = 'station' AND in_ledger != in_log)"),
        variables=expr("bool_or(kind = 'variable' AND in_ledger != in_log)"),
        period=expr(
            "NOT (min(sent_begin) <=> min(logged_begin) AND max(sent_end) <=> max(logged_end))"
        ),
    )
    mismatches = (
        when(~bool_or("in_log"), lit(["no_payload"]))
        .when(~bool_or("in_ledger"), lit(["no_ledger"]))
        .otherwise(differences)
    )
    per_task = per_member.groupBy("task").agg(mismatches.alias("problems"))
    return per_task.select("task", explode("problems").alias("problem"))


def flatten_legacy(legacy_ledger: DataFrame) -> DataFrame:
    """Flatten the legacy ledger's nested {code: {part: task}} into rows. Only non-empty JSON strings count as tasks."""
    by_code = from_json("requests", "map<string,map<string,variant>>")
    return (
        legacy_ledger.select("id", explode(by_code).alias("agg_code", "parts"))
        .select("id", "agg_code", explode("parts").alias("part", "task"))
        .select(
            "id",
            col("agg_code").cast("int"),
            col("part").cast("int"),
            extract_json_string(col("task")).alias("task"),
        )
        .filter("task != ''")
    )


def match_legacy(
    legacy_requests: DataFrame, catalog: DataFrame, backfill: Backfill
) -> DataFrame:
    """Left-join flattened legacy requests to temperature work items on station, aggregation code and section.

    Unmatched requests are kept with a null `v`.
    """
    items = build_work_items(
        catalog.filter(col("variable") == TEMPERATURE), backfill, keep=["agg_code"]
    )
    return skew_join(
        legacy_requests.withColumn("timeline_section", col("part")),
        items.distinct(),
        ["id", "agg_code", "timeline_section"],
        "left",
    )


def find_unmigrated_rows(matched: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return ledger rows for matched legacy requests whose task, series and section are not yet in the ledger."""
    join_keys = ["task_id", *ITEM_KEY]
    candidates = matched.filter("v IS NOT NULL").withColumnRenamed("task", "task_id")
    return skew_join(
        candidates, ledger.select(*join_keys).distinct(), join_keys, "left_anti"
    ).select(*LEDGER_COLUMNS)
