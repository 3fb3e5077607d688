"""Queries that audit and maintain the observation store."""

from pyspark.sql import DataFrame, SparkSession

from stationflow.operators import audit, inventory, tracking
from stationflow.plans import maintenance
from stationflow.sources.snapshot import Snapshot


def duplicate_observations(spark: SparkSession, folder: str) -> DataFrame:
    """Return stored values with a duplicate (station, start time, variable) key."""
    return audit.duplicate_observations(Snapshot(spark, folder)["observations"])


def stations_with_data(spark: SparkSession, folder: str) -> DataFrame:
    """Return the earliest stored value for each station that has data."""
    return audit.stations_with_data(Snapshot(spark, folder)["observations"])


def observation_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find gaps within each stored series, which ingestion misses because it only checks a block's start and end."""
    return audit.observation_gaps(Snapshot(spark, folder)["observations"])


def series_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize stored data by station, variable and resolution, flagging whether each series is in the catalog."""
    snapshot = Snapshot(spark, folder)
    return inventory.series_inventory(snapshot["observations"], snapshot.catalog())


def network_availability(spark: SparkSession, folder: str) -> DataFrame:
    """Count stations and station-days with data by network, year and variable, with all subtotals."""
    snapshot = Snapshot(spark, folder)
    return inventory.network_availability(
        snapshot["observations"], snapshot["station_catalog"]
    )


def approx_value_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate quantiles per network, variable and calendar month, for use as data quality thresholds."""
    snapshot = Snapshot(spark, folder)
    return inventory.value_quantiles(
        snapshot["observations"], snapshot["station_catalog"]
    )


def approx_store_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate station, task and measurement counts per year as a low-cost check of coverage and duplication."""
    return inventory.estimated_counts(Snapshot(spark, folder)["observations"])


def delivery_completeness(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each requested temperature item's expected row count with the rows stored by its task."""
    snapshot = Snapshot(spark, folder)
    return tracking.compute_delivery_completeness(
        snapshot["request_ledger"], snapshot["observations"]
    )


def gap_refill_items(spark: SparkSession, folder: str) -> DataFrame:
    """Return date ranges to re-request for days that were requested and ingested but have no value."""
    snapshot = Snapshot(spark, folder)
    return tracking.find_refill_ranges(
        snapshot["request_ledger"], snapshot["observations"]
    )


def merge_observations(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate by station, variable and interval, preferring the latest request; write the result and read it back."""
    snapshot = Snapshot(spark, folder)
    return maintenance.merge_observations(
        snapshot.restore("observations").temperatures, snapshot.payloads()
    )


def purge_failed_tasks(spark: SparkSession, folder: str) -> DataFrame:
    """Delete the stored rows of tasks marked as failed, and summarize the deletions per series."""
    snapshot = Snapshot(spark, folder)
    observations_table = snapshot.restore("observations").temperatures.observations
    return maintenance.purge_failed_tasks(observations_table, snapshot["task_notes"])


def compact_store(spark: SparkSession, folder: str) -> DataFrame:
    """Compact the store into partitions by variable and year, verify the data is unchanged, and summarize each partition."""
    return maintenance.compact_store(
        Snapshot(spark, folder).restore("observations").temperatures.observations
    )
