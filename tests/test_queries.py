"""Tests of the named queries against their DuckDB reference SQL on sample, edge-case and empty tables."""

from functools import partial

import pyarrow as pa
import pytest

from stationflow.cli import get_named_queries
from stationflow.queries import (
    bookkeeping,
    bookkeeping_sql,
    catalogs,
    catalogs_sql,
    climate,
    climate_sql,
    planning,
    planning_sql,
    rainfall,
    rainfall_sql,
    reports,
    reports_sql,
    store,
    store_sql,
    streams,
    streams_sql,
)
from stationflow.runtime import run_concurrently
from tests.comparison import assert_same_table, to_sorted_rows, run_sql

REFERENCE_SQL = {
    catalogs.load_catalog: catalogs_sql.STATION_SERIES,
    catalogs.refresh_catalog: catalogs_sql.SERIES_CHANGES,
    catalogs.coarsest_extreme_series: catalogs_sql.COARSEST_EXTREME_SERIES,
    catalogs.catalog_faults: catalogs_sql.CATALOG_ERRORS,
    catalogs.namesake_stations: catalogs_sql.DUPLICATE_STATION_NAMES,
    catalogs.nearest_stations: catalogs_sql.NEAREST_STATIONS,
    catalogs.station_sites: catalogs_sql.STATION_SITES,
    planning.plan_work_items: planning_sql.DAILY_WORK_ITEMS,
    planning.resume_request_queue: planning_sql.REQUEST_QUEUE,
    planning.pack_batches: planning_sql.PACKED_QUEUE,
    planning.plan_requests: planning_sql.PLANNED_REQUESTS,
    planning.replan_after_stop: planning_sql.RESUMED_REQUESTS,
    planning.plan_hourly_batches: planning_sql.PACKED_HOURLY_ITEMS,
    planning.split_oversize_items: planning_sql.SUBDAILY_SPLIT_ITEMS,
    planning.plan_subdaily_requests: planning_sql.SUBDAILY_REQUESTS,
    planning.plan_refill_requests: store_sql.REFILL_REQUESTS,
    planning.backfill_progress: planning_sql.BACKFILL_PROGRESS,
    planning.uncovered_ranges: planning_sql.UNCOVERED_RANGES,
    bookkeeping.read_payloads: bookkeeping_sql.FORMATTED_PAYLOADS,
    bookkeeping.flatten_legacy_ledger: bookkeeping_sql.LEGACY_REQUESTS,
    bookkeeping.failed_task_mentions: planning_sql.FAILURE_MENTIONS,
    bookkeeping.record_requests: planning_sql.RECORDED_LEDGER,
    bookkeeping.upsert_payloads: bookkeeping_sql.UPSERTED_PAYLOADS,
    bookkeeping.rebuild_lost_payloads: bookkeeping_sql.REBUILT_PAYLOADS,
    bookkeeping.migrate_legacy_ledger: bookkeeping_sql.MIGRATED_LEDGER_ROWS,
    bookkeeping.ledger_payload_mismatches: bookkeeping_sql.LEDGER_PAYLOAD_MISMATCHES,
    bookkeeping.task_sizes: bookkeeping_sql.TASK_SIZES,
    bookkeeping.repeated_requests: bookkeeping_sql.REPEATED_REQUESTS,
    bookkeeping.batch_outcomes: bookkeeping_sql.BATCH_OUTCOMES,
    bookkeeping.task_status: bookkeeping_sql.TASK_STATUS,
    reports.report_blocks: reports_sql.REPORT_BLOCKS,
    reports.report_stations: reports_sql.REPORT_STATIONS,
    reports.report_rows: reports_sql.REPORT_ROWS,
    reports.block_coverage: reports_sql.BLOCK_COVERAGE,
    reports.resolve_stations: reports_sql.RESOLVED_STATIONS,
    reports.ambiguous_stations: reports_sql.AMBIGUOUS_NAMES,
    reports.task_series: reports_sql.TASK_SERIES,
    reports.station_position_drift: reports_sql.POSITION_DRIFT,
    reports.export_station_list: reports_sql.STATION_LIST,
    reports.orphan_tasks: reports_sql.ORPHAN_TASKS,
    reports.undelivered_stations: reports_sql.UNDELIVERED_STATIONS,
    reports.ingest_rejects: reports_sql.INGEST_REJECTS,
    reports.report_quality: reports_sql.FILE_SUMMARIES,
    reports.ingest_reports: reports_sql.INGESTED_TEMPERATURES,
    reports.ingest_rain_reports: reports_sql.INGESTED_RAIN,
    reports.reingest_into_store: reports_sql.STORE_CHANGES_BY_TASK,
    reports.ingest_and_audit: reports_sql.READING_RUN_COUNTS,
    reports.invalidate_orphan_tasks: reports_sql.FAILURE_IMPACT,
    reports.enrich_catalog: reports_sql.ENRICHED_CATALOG,
    reports.publish_daily_dataset: reports_sql.PUBLISHED_DAYS,
    store.duplicate_observations: store_sql.DUPLICATE_OBSERVATIONS,
    store.stations_with_data: store_sql.EARLIEST_VALUES,
    store.observation_gaps: store_sql.OBSERVATION_GAPS,
    store.series_inventory: store_sql.SERIES_INVENTORY,
    store.network_availability: store_sql.NETWORK_AVAILABILITY,
    store.delivery_completeness: store_sql.DELIVERY_COMPLETENESS,
    store.gap_refill_items: store_sql.REFILL_RANGES,
    store.merge_observations: store_sql.MERGED_OBSERVATIONS,
    store.purge_failed_tasks: store_sql.PURGE_LOSSES,
    store.compact_store: store_sql.YEARLY_CONTENTS,
    climate.daily_extremes: climate_sql.DAILY_EXTREMES,
    climate.monthly_summaries: climate_sql.MONTHLY_SUMMARIES,
    climate.monthly_anomalies: climate_sql.MONTHLY_ANOMALIES,
    climate.annual_indices: climate_sql.ANNUAL_INDICES,
    climate.hot_spells: climate_sql.HOT_SPELLS,
    climate.gridded_means: climate_sql.GRIDDED_MEANS,
    climate.quality_flags: climate_sql.QUALITY_FLAGS,
    climate.neighbour_check: climate_sql.NEIGHBOUR_OUTLIERS,
    climate.copied_series: climate_sql.DUPLICATE_MONTHS,
    climate.station_trends: climate_sql.STATION_TRENDS,
    climate.lapse_rates: climate_sql.LAPSE_RATES,
    climate.seasonal_cycle_fit: climate_sql.SEASONAL_CYCLES,
    rainfall.daily_rain_totals: rainfall_sql.DAILY_RAIN,
    rainfall.monthly_rain_totals: rainfall_sql.MONTHLY_RAIN,
    rainfall.rain_events: rainfall_sql.STORMS,
    streams.stream_ingest_reports: reports_sql.INGESTED_TEMPERATURES,
    streams.stream_record_replies: bookkeeping_sql.UPSERTED_PAYLOADS,
    streams.stream_duplicate_alerts: streams_sql.DUPLICATE_ALERTS,
    streams.stream_daily_extremes: climate_sql.DAILY_EXTREMES,
    streams.stream_series_progress: streams_sql.SERIES_PROGRESS,
    streams.stream_store_monitors: streams_sql.MONITOR_OVERVIEW,
    streams.stream_delivery_delays: streams_sql.DELIVERY_DELAYS,
    streams.stream_reply_rates: streams_sql.HOURLY_REPLY_RATES,
}

# Other test modules check these queries against brute-force results or held-out values.
QUERIES_WITHOUT_SQL = [
    planning.pack_batches_relaxed,
    planning.planned_request_risks,
    bookkeeping.task_failure_model,
    reports.ingest_archives,
    reports.unpack_ledger_archives,
    reports.ingest_all_deliveries,
    store.approx_value_quantiles,
    store.approx_store_counts,
    climate.network_mean_series,
    climate.homogeneous_segments,
    climate.homogenize_series,
    climate.fill_daily_gaps,
    climate.climate_clusters,
    rainfall.rain_return_levels,
    rainfall.drought_index,
]


def name_of(query) -> str:
    return query.__name__


def test_all_named_queries_are_covered():
    assert {*REFERENCE_SQL, *QUERIES_WITHOUT_SQL} == set(get_named_queries().values())


@pytest.mark.parametrize("query", REFERENCE_SQL, ids=name_of)
def test_query_matches_reference_sql(
    spark, samples_if_any, odd_snapshot, empty_snapshot, subtests, query
):
    folders = {"odd": odd_snapshot, "empty": empty_snapshot}
    folders |= {"sample": str(samples_if_any / "sf0.01")} if samples_if_any else {}

    def run_query(folder: str) -> pa.Table:
        return query(spark, folder).toArrow()

    results = dict(
        zip(
            folders,
            run_concurrently(
                spark, *[partial(run_query, folder) for folder in folders.values()]
            ),
        )
    )
    assert results["odd"].num_rows > 0
    for snapshot_name, folder in folders.items():
        with subtests.test(snapshot_name):
            assert_same_table(
                results[snapshot_name], run_sql(REFERENCE_SQL[query], folder)
            )


@pytest.mark.parametrize("query", QUERIES_WITHOUT_SQL, ids=name_of)
def test_empty_input_returns_no_rows_or_zero_totals(spark, empty_snapshot, query):
    expected = [(-1, 0, 0, 0, 0)] if query is store.approx_store_counts else []
    assert to_sorted_rows(query(spark, empty_snapshot)) == expected
