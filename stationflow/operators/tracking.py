"""Reconcile planned work with the ledger and the observation store to find gaps and duplicate requests."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    explode,
    expr,
    greatest,
    isnull,
    least,
    lit,
    sequence,
    transform,
    unix_micros,
    when,
)

from stationflow.functions.day_masks import (
    split_timestamp,
    observed_days_mask,
    date_range_mask,
)
from stationflow.functions.descriptors import DAILY, parse_descriptor, stored_variable
from stationflow.functions.numbers import is_number
from stationflow.functions.text import (
    ARCHIVE_ENDING,
    REPORT_ENDING,
    parse_delivery_task,
    build_delivery_name,
)
from stationflow.functions.times import (
    DAY_SECONDS,
    MICROS_PER_SECOND,
    day_count,
    month_number,
    month_start,
    seconds_between,
)
from stationflow.operators.catalog import join_station_series
from stationflow.operators.intervals import (
    masks_to_ranges,
    merge_adjacent,
    overlay_ranges,
)
from stationflow.operators.joins import never_broadcast, skew_join
from stationflow.operators.planning import (
    Backfill,
    filter_pending_items,
    build_range_items,
    build_work_items,
)
from stationflow.runtime import materialize
from stationflow.schemas import CATALOG_SERIES_KEY, STORED_SERIES_KEY


def find_uncovered_ranges(items: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the planned date ranges not covered by any ledger row in `requests`.

    Resuming a backfill compares section numbers, not dates. `overlooked` flags ranges it would not fully fetch.
    """
    segments = overlay_ranges(
        CATALOG_SERIES_KEY,
        wanted=items,
        requested=requests,
        queued=filter_pending_items(items, requests),
    )
    return merge_adjacent(
        segments.filter("wanted > 0 AND requested = 0"),
        CATALOG_SERIES_KEY,
        expr("int(sum(n_days)) AS n_days"),
        expr("bool_or(queued = 0) AS overlooked"),
    )


def build_uncovered_items(
    stations: DataFrame, series: DataFrame, backfill: Backfill, requests: DataFrame
) -> DataFrame:
    """Build work items for the days not covered by any ledger row in `requests`, to resume a backfill by date."""
    ranges = find_uncovered_ranges(
        build_work_items(join_station_series(stations, series), backfill), requests
    )
    return build_range_items(ranges, stations, backfill)


def find_overlapping_requests(requests: DataFrame) -> DataFrame:
    """Return the series with days requested by multiple tasks. Depth is the number of tasks that requested a day."""
    task_ranges = overlay_ranges(
        [*CATALOG_SERIES_KEY, "task_id"], n_rows=requests
    ).filter("n_rows > 0")
    totals = (
        overlay_ranges(CATALOG_SERIES_KEY, depth=task_ranges)
        .filter("depth > 0")
        .groupBy(*CATALOG_SERIES_KEY)
        .agg(
            expr("sum(n_days) AS requested_days"),
            expr("sum(n_days) FILTER (WHERE depth > 1) AS repeated_days"),
            expr("sum(n_days * (depth - 1)) AS surplus_days"),
            expr("max(depth) AS max_depth"),
        )
    )
    return totals.filter("max_depth > 1")


def _ingested_temperature_items(
    ledger: DataFrame, observations: DataFrame
) -> DataFrame:
    """Return the min/max temperature ledger rows of ingested tasks, with a `variable` column added."""
    ingested_tasks = observations.select(col("task").alias("task_id")).distinct()
    temperature_items = ledger.withColumn("variable", stored_variable(col("v"))).filter(
        "variable IS NOT NULL"
    )
    return skew_join(temperature_items, ingested_tasks, "task_id", "left_semi")


def compute_delivery_completeness(
    ledger: DataFrame, observations: DataFrame
) -> DataFrame:
    """Count each ingested temperature item's start times that were delivered, have a numeric value, or are missing.

    The join key includes the month, so each item is matched only against observations in the months it spans.
    """
    item_cols = ["task_id", "id", "v", "from_date", "to_date", "row_count"]
    join_keys = ["task_id", *STORED_SERIES_KEY, "month"]
    items = materialize(
        _ingested_temperature_items(ledger, observations)
        .select(*item_cols, "variable")
        .distinct()
    )
    months = transform(
        sequence(month_number("from_date"), month_number("to_date")), month_start
    )
    item_months = items.filter("from_date <= to_date").withColumn(
        "month", explode(months)
    )
    observed_masks = (
        observations.withColumns(
            {"task_id": col("task"), **split_timestamp("start_ts")}
        )
        .groupBy(*join_keys, "clock")
        .agg(
            observed_days_mask().alias("delivered"),
            observed_days_mask(is_number("value")).alias("valued"),
        )
    )

    def count_in_item_range(mask_col: str) -> Column:
        n_days = bit_count(
            col(mask_col).bitwiseAND(date_range_mask("from_date", "to_date"))
        )
        return coalesce(F.sum(n_days), lit(0)).alias(mask_col)

    return (
        skew_join(observed_masks, never_broadcast(item_months), join_keys)
        .unionByName(items, allowMissingColumns=True)
        .groupBy(*item_cols)
        .agg(count_in_item_range("delivered"), count_in_item_range("valued"))
        .withColumn("missing", expr("greatest(row_count - valued, 0)"))
    )


def find_refill_ranges(ledger: DataFrame, observations: DataFrame) -> DataFrame:
    """Return the date ranges covered by an ingested daily request for which no task stored a numeric value."""
    expected = _ingested_temperature_items(
        ledger.filter(col("agg_period") == DAILY), observations
    )
    is_daily = (
        unix_micros("stop_ts") - unix_micros("start_ts") == DAILY * MICROS_PER_SECOND
    )
    masks = (
        observations.filter(is_number("value") & is_daily)
        .withColumns(split_timestamp("start_ts"))
        .groupBy(*STORED_SERIES_KEY, "month")
        .agg(observed_days_mask().alias("days"))
    )
    descriptors = expected.select(*STORED_SERIES_KEY, "v").distinct()
    filled = masks_to_ranges(
        skew_join(masks, descriptors, STORED_SERIES_KEY), CATALOG_SERIES_KEY
    )
    gaps = overlay_ranges(CATALOG_SERIES_KEY, expected=expected, filled=filled).filter(
        "expected > 0 AND filled = 0"
    )
    return merge_adjacent(gaps, CATALOG_SERIES_KEY).withColumn(
        "row_count", day_count("from_date", "to_date")
    )


def classify_gaps(
    stations: DataFrame,
    backfill: Backfill,
    ledger: DataFrame,
    requests: DataFrame,
    observations: DataFrame,
) -> DataFrame:
    """Split the gaps from `find_refill_ranges` by deferral `reason`, which is null for gaps to request now.

    The reasons are not_selected, unknown_station, off_timeline and pending. A gap is pending when it is covered
    by a valid ledger row in `requests` whose task has not been ingested yet.
    """
    gaps = materialize(find_refill_ranges(ledger, observations))
    ingested_tasks = observations.select(col("task").alias("task_id")).distinct()
    clipped_from = greatest("from_date", lit(backfill.first_date))
    clipped_to = least("to_date", lit(backfill.last_date))
    segments = overlay_ranges(
        CATALOG_SERIES_KEY,
        hole=gaps,
        on_timeline=gaps.withColumns(
            {"from_date": clipped_from, "to_date": clipped_to}
        ).filter(lit(backfill.n_sections > 0)),
        pending=skew_join(requests, ingested_tasks, "task_id", "left_anti"),
    )
    reason = (
        when(~backfill.selects().eqNullSafe(True), "not_selected")
        .when(isnull("in_catalog"), "unknown_station")
        .when(col("on_timeline") == 0, "off_timeline")
        .when(col("pending") > 0, "pending")
    )
    gap_segments = skew_join(
        segments.filter("hole > 0"),
        stations.selectExpr("id", "true AS in_catalog"),
        "id",
        "left",
    )
    classified = gap_segments.withColumns(parse_descriptor(col("v"))).withColumn(
        "reason", reason
    )
    return merge_adjacent(classified, [*CATALOG_SERIES_KEY, "reason"])


def list_deliveries(report_files: DataFrame, archives: DataFrame) -> DataFrame:
    """Return the `task` and `received_at` of every delivered report and archive, regardless of file contents.

    `as_named` is true if the file name still has the prefix assigned by the service.
    """

    def extract_deliveries(files: DataFrame, suffix: str) -> DataFrame:
        file_name = col("file_name")
        task = parse_delivery_task("file_name", suffix)
        has_original_name = (file_name == build_delivery_name(task, suffix)).alias(
            "as_named"
        )
        return files.filter(file_name.endswith(suffix)).select(
            task.alias("task"), "received_at", has_original_name
        )

    return extract_deliveries(report_files, REPORT_ENDING).union(
        extract_deliveries(archives, ARCHIVE_ENDING)
    )


def delivery_delays(
    payloads: DataFrame,
    report_files: DataFrame,
    archives: DataFrame,
    late_after_seconds: int = DAY_SECONDS,
) -> DataFrame:
    """Compute each timestamped request's delay until first delivery and classify it as on_time, late or missing.

    Requests and deliveries are unioned and aggregated instead of joined, so this also works on streams
    without a bound on how far apart the two may arrive.
    """
    deliveries = list_deliveries(report_files, archives).filter("as_named")
    task_times = (
        payloads.select("task", "request_ts")
        .unionByName(deliveries, allowMissingColumns=True)
        .groupBy("task")
        .agg(
            F.max("request_ts").alias("request_ts"),
            F.min("received_at").alias("received_at"),
        )
    )
    delay = seconds_between("request_ts", "received_at")
    status = (
        when(delay.isNull(), "missing")
        .when(delay > late_after_seconds, "late")
        .otherwise("on_time")
    )
    return task_times.filter("request_ts IS NOT NULL").withColumns(
        {"delay_seconds": delay, "status": status}
    )


def task_status(
    ledger: DataFrame,
    payload_log: DataFrame,
    deliveries: DataFrame,
    observations: DataFrame,
    failed_tasks: DataFrame,
) -> DataFrame:
    """Return the status of every known task: failed, stored, delivered or waiting.

    Per-task row counts from each input are unioned and aggregated once to avoid four outer joins.
    """
    sources = {
        "item": ledger.distinct().select(col("task_id").alias("task")),
        "payload": payload_log,
        "file": deliveries,
        "row": observations,
        "failure": failed_tasks,
    }
    source_counts = [
        df.groupBy("task").count().withColumn("trace", lit(kind))
        for kind, df in sources.items()
    ]
    totals = (
        reduce(DataFrame.union, source_counts)
        .groupBy("task")
        .agg(
            *[
                expr(f"sum(if(trace = '{kind}', count, 0)) AS n_{kind}s")
                for kind in sources
            ]
        )
    )
    return totals.filter("n_items + n_payloads + n_files + n_rows > 0").selectExpr(
        "task",
        "n_items",
        "n_payloads > 0 AS has_payload",
        "n_files > 0 AS has_file",
        "n_rows AS stored_rows",
        """CASE WHEN n_failures > 0 THEN 'failed' WHEN n_rows > 0 THEN 'stored'
                WHEN n_files > 0 THEN 'delivered' ELSE 'waiting' END AS status""",
    )
