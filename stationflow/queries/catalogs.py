"""Queries over the station and series catalogs."""

from pyspark.sql import DataFrame, SparkSession

from stationflow.operators import catalog
from stationflow.plans import backfill
from stationflow.sources.snapshot import Snapshot
from stationflow.spatial import nearest, sites


def load_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Read both catalogs from JSON, decode each series' descriptor and join it to its station."""
    return (
        Snapshot(spark, folder).restore("station_catalog", "series_catalog").catalog()
    )


def refresh_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Overwrite the series catalog with the newer download and return the added, removed and changed series."""
    snapshot = Snapshot(spark, folder)
    return backfill.refresh_series(
        snapshot.restore("series_catalog"), snapshot["series_refresh"]
    )


def coarsest_extreme_series(spark: SparkSession, folder: str) -> DataFrame:
    """Select each station's maximum and minimum temperature series with the longest aggregation period."""
    snapshot = Snapshot(spark, folder)
    return catalog.select_coarsest_extreme_series(
        snapshot["station_catalog"], snapshot["series_catalog"]
    )


def catalog_faults(spark: SparkSession, folder: str) -> DataFrame:
    """Count the errors in both catalogs that silently prevent stations from being planned or resolved."""
    snapshot = Snapshot(spark, folder)
    return catalog.count_catalog_errors(
        snapshot["station_catalog"], snapshot["series_catalog"]
    )


def namesake_stations(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate station names and count the stations that cannot be distinguished in a report."""
    return catalog.find_duplicate_station_names(
        Snapshot(spark, folder)["station_catalog"]
    )


def nearest_stations(spark: SparkSession, folder: str) -> DataFrame:
    """Find each station's five nearest neighbours within 30 km, for use as fallbacks and in cross-checks."""
    return nearest.nearest_stations(Snapshot(spark, folder)["station_catalog"])


def station_sites(spark: SparkSession, folder: str) -> DataFrame:
    """Group stations into physical sites: connected components of stations within 1 km and 50 m of elevation."""
    return sites.assign_station_sites(Snapshot(spark, folder)["station_catalog"])
