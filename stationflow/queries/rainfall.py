"""Queries over stored precipitation observations."""

from pyspark.sql import DataFrame, SparkSession

from stationflow.climate import rain, rain_extremes
from stationflow.operators.merging import merge_slots
from stationflow.plans import publishing
from stationflow.sources.snapshot import Snapshot


def daily_rain_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Write daily totals per station from the rain store without double counting, and read them back."""
    snapshot = Snapshot(spark, folder)
    return publishing.write_daily_rain(
        snapshot.restore("rain_observations"), snapshot.payloads()
    )


def monthly_rain_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly rainfall totals and wet-day counts per station, flagging complete months."""
    return rain.monthly_totals(daily_rain_totals(spark, folder))


def rain_events(spark: SparkSession, folder: str) -> DataFrame:
    """Group hourly and 15-minute readings into storm events, with total and peak hourly rainfall."""
    return rain.storms(_load_merged_rain(spark, folder))


def rain_return_levels(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the 10-, 50- and 100-year return levels of 1-, 3- and 5-day rainfall per station."""
    return rain_extremes.compute_return_levels(
        rain.daily_totals(_load_merged_rain(spark, folder))
    )


def drought_index(spark: SparkSession, folder: str) -> DataFrame:
    """Score each station's three-month rainfall totals against the same months in its other years."""
    return rain_extremes.compute_drought_probabilities(
        rain.monthly_totals(rain.daily_totals(_load_merged_rain(spark, folder)))
    )


def _load_merged_rain(spark: SparkSession, folder: str) -> DataFrame:
    snapshot = Snapshot(spark, folder)
    return merge_slots(snapshot["rain_observations"], snapshot.payloads())
