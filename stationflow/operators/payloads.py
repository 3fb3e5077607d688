"""Operators for the payload log, which records the request sent to the service for each task.

A log *entry* holds a task and its payload as a JSON string. A *payload* is the parsed, typed form of an entry.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    coalesce,
    col,
    explode,
    expr,
    from_json,
    isnotnull,
    sort_array,
    struct,
    to_json,
    try_variant_get,
    when,
)

from stationflow.functions.text import extract_json_string
from stationflow.functions.times import format_iso_timestamp

_ENTRY_SCHEMA = (
    "email string, begin_datetime string, end_datetime string, variable variant, "
    "station array<string>, fmt string, request_time string, reply_id bigint"
)


def parse_payloads(entries: DataFrame) -> DataFrame:
    """Parse log entries into typed payloads.

    `variables` is a sorted, deduplicated array, even for a single descriptor; `stations` keeps its order.
    `reply_id` is set for entries recorded from a service reply.
    """
    variable = col("entry.variable")
    descriptors = coalesce(
        try_variant_get(variable, "$", "array<string>"),
        array(extract_json_string(variable)),
    )
    return entries.select(
        "task", from_json("payload", _ENTRY_SCHEMA).alias("entry")
    ).select(
        "task",
        "entry.email",
        expr("try_cast(entry.begin_datetime AS timestamp) AS begin_ts"),
        expr("try_cast(entry.end_datetime AS timestamp) AS end_ts"),
        sort_array(array_distinct(array_compact(descriptors))).alias("variables"),
        expr("array_compact(coalesce(entry.station, array())) AS stations"),
        "entry.fmt",
        expr("try_cast(entry.request_time AS timestamp) AS request_ts"),
        "entry.reply_id",
    )


def payload_json(**extra_fields: Column) -> Column:
    """Serialize a typed payload to the service's JSON format. A single descriptor becomes a string, not an array."""
    variable = expr(
        "if(size(variables) = 1, cast(variables[0] AS variant), cast(variables AS variant))"
    )
    return to_json(
        struct(
            "email",
            format_iso_timestamp("begin_ts").alias("begin_datetime"),
            format_iso_timestamp("end_ts").alias("end_datetime"),
            variable.alias("variable"),
            col("stations").alias("station"),
            "fmt",
            *[value.alias(name) for name, value in extra_fields.items()],
        )
    )


def find_newer_entries(payloads: DataFrame, payload_log: DataFrame) -> DataFrame:
    """Return the entries to upsert into `payload_log` for reply `payloads` that are new or supersede a task's entry.

    A reply supersedes an entry only if that entry came from an earlier reply or did not come from a reply.
    This makes recording replies idempotent and order-independent.
    """
    existing_versions = parse_payloads(
        payload_log.join(payloads, "task", "left_semi")
    ).select(
        "task",
        when(isnotnull("reply_id"), struct("request_ts", "reply_id")).alias("recorded"),
    )
    entry_json = payload_json(
        request_time=format_iso_timestamp("request_ts"), reply_id=col("reply_id")
    )
    return (
        payloads.join(existing_versions, "task", "left")
        .filter("recorded IS NULL OR struct(request_ts, reply_id) > recorded")
        .select("task", entry_json.alias("payload"))
    )


def explode_requested_stations(payloads: DataFrame) -> DataFrame:
    """Return one row per `task` and distinct station `id` in its payload."""
    return payloads.select("task", explode(array_distinct("stations")).alias("id"))


def with_joined_lists(payloads: DataFrame) -> DataFrame:
    """Format payloads for display, joining descriptors with | (they contain commas) and stations with commas."""
    display_cols = {
        "variables": array_join("variables", "|"),
        "stations": array_join("stations", ","),
    }
    return payloads.withColumns(display_cols).drop("reply_id")
