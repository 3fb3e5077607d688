"""Parse and summarize service replies, one per batch submission attempt. Rows sharing a `reply_id` are duplicates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_max,
    array_min,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    inline,
    isnotnull,
    lit,
    max_by,
    size,
    sort_array,
    struct,
    timestamp_seconds,
    unix_seconds,
    when,
)

from stationflow.functions.numbers import floor_to_multiple
from stationflow.functions.requests import REPORT_FORMAT, request_begin, request_end
from stationflow.functions.text import parse_json_object, extract_json_string
from stationflow.functions.times import HOUR_SECONDS

HTTP_OK = 200
HTTP_FORBIDDEN = 403
MAX_ATTEMPTS = 5


def parse_replies(replies: DataFrame) -> DataFrame:
    """Add the assigned `task` and the error `detail` parsed from each reply body; either may be null.

    Status 200 alone does not mean a task was assigned, because maintenance pages also return it.
    """
    json_keys = ("task", "detail", "details")
    task, detail, details = (
        extract_json_string(col("answer")[key]) for key in json_keys
    )
    accepted_task = when((col("status_code") == HTTP_OK) & (task != ""), task)
    parsed_replies = replies.withColumn("answer", parse_json_object("body", *json_keys))
    return parsed_replies.withColumns(
        {"task": accepted_task, "detail": coalesce(detail, details)}
    ).drop("answer")


def filter_accepted_replies(replies: DataFrame) -> DataFrame:
    """Return the replies that assign a task, with `task` replacing the status and body columns."""
    # Use explode because a filter would be pushed down and parse the body a second time.
    accepted_task = explode(array_compact(array("task"))).alias("task")
    return parse_replies(replies.filter(col("status_code") == HTTP_OK)).select(
        "reply_id", "sent_at", "email", "batch_items", accepted_task
    )


def extract_accepted_items(accepted_replies: DataFrame) -> DataFrame:
    """Explode accepted replies into ledger rows, one per batch item."""
    return accepted_replies.select(col("task").alias("task_id"), inline("batch_items"))


def extract_accepted_payloads(accepted_replies: DataFrame) -> DataFrame:
    """Return the typed payload of the latest accepted reply for each task."""
    payload = struct(
        "email",
        request_begin(array_min("batch_items.from_date")).alias("begin_ts"),
        request_end(array_max("batch_items.to_date")).alias("end_ts"),
        sort_array(array_distinct("batch_items.v")).alias("variables"),
        col("batch_items.id").alias("stations"),
        lit(REPORT_FORMAT).alias("fmt"),
        col("sent_at").alias("request_ts"),
        "reply_id",
    )
    latest_payload = max_by(payload, struct("sent_at", "reply_id"))
    return (
        accepted_replies.groupBy("task")
        .agg(latest_payload.alias("latest"))
        .select("task", "latest.*")
    )


def summarize_batch_outcomes(
    replies: DataFrame, max_attempts: int = MAX_ATTEMPTS
) -> DataFrame:
    """Return each batch's outcome (accepted, forbidden, exhausted or unfinished) and its latest error detail."""
    attempts = parse_replies(replies).select(
        "batch_id", "reply_id", "sent_at", "status_code", "task", "detail"
    )
    sort_key = struct("sent_at", "reply_id")
    status = col("status_code")
    outcome = (
        when(count("task") > 0, "accepted")
        .when(bool_or(status == HTTP_FORBIDDEN), "forbidden")
        .when(count("*") >= max_attempts, "exhausted")
        .otherwise("unfinished")
    )
    return (
        attempts.distinct()
        .groupBy("batch_id")
        .agg(
            count("*").alias("n_attempts"),
            outcome.alias("outcome"),
            max_by("task", when(isnotnull("task"), sort_key)).alias("task"),
            max_by("detail", when(status != HTTP_OK, sort_key)).alias("last_detail"),
            F.min("sent_at").alias("first_sent"),
            F.max("sent_at").alias("last_sent"),
        )
    )


def compute_hourly_reply_rates(replies: DataFrame) -> DataFrame:
    """Count accepted, refused and broken replies per sender and UTC hour. Supports batch and streaming input."""
    attempts = (
        parse_replies(replies)
        .select(
            "reply_id",
            "email",
            timestamp_seconds(
                floor_to_multiple(unix_seconds("sent_at"), HOUR_SECONDS)
            ).alias("hour_start"),
            isnotnull("task").alias("accepted"),
            coalesce(col("status_code") != HTTP_OK, lit(False)).alias("refused"),
            size("batch_items").alias("n_items"),
        )
        .dropDuplicates(["reply_id"])
    )
    return attempts.groupBy("email", "hour_start").agg(
        count("*").alias("n_replies"),
        count_if("accepted").alias("n_accepted"),
        count_if("refused").alias("n_refused"),
        expr("count_if(NOT accepted AND NOT refused) AS n_broken"),
        expr("sum(if(accepted, n_items, 0)) AS items_accepted"),
    )
