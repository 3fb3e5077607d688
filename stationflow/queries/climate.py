"""Queries that derive daily, monthly and annual climate products from the stored temperatures."""

from pyspark.sql import DataFrame, SparkSession

from stationflow.climate import (
    clusters,
    daily,
    fits,
    gap_filling,
    homogeneity,
    network_means,
    quality,
    summaries,
)
from stationflow.sources.snapshot import Snapshot
from stationflow.sources.workspace import Workspace


def daily_extremes(spark: SparkSession, folder: str) -> DataFrame:
    """Write the minimum, maximum and mean temperature per station and day, then read back the table."""
    table = Workspace.scratch(spark).daily
    table.overwrite(_load_daily_extremes(spark, folder))
    return table.read()


def monthly_summaries(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate temperatures by station and month, flagging the months that meet the completeness threshold."""
    return summaries.compute_monthly_summaries(_load_daily_extremes(spark, folder))


def monthly_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each station's 1991-2020 monthly normals and the anomaly of every complete month."""
    return summaries.compute_monthly_anomalies(
        summaries.compute_monthly_means(_load_daily_extremes(spark, folder))
    )


def annual_indices(spark: SparkSession, folder: str) -> DataFrame:
    """Count frost days, ice days, summer days and tropical nights per station and year, with the annual extremes."""
    return summaries.compute_annual_indices(_load_daily_extremes(spark, folder))


def hot_spells(spark: SparkSession, folder: str) -> DataFrame:
    """Find periods of three or more consecutive days above the station's 90th percentile of daily maxima."""
    return summaries.find_hot_spells(_load_daily_by_station(spark, folder))


def gridded_means(spark: SparkSession, folder: str) -> DataFrame:
    """Average the daily station temperatures onto a half-degree grid."""
    return summaries.compute_gridded_means(
        _load_daily_extremes(spark, folder), _load_stations(spark, folder)
    )


def quality_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Flag station-days with out-of-range values, inverted extremes, spikes or a stuck sensor."""
    return quality.compute_quality_flags(Snapshot(spark, folder)["observations"])


def neighbour_check(spark: SparkSession, folder: str) -> DataFrame:
    """Find daily temperatures more than ten degrees from the median of the stations within 30 km."""
    return quality.find_spatial_outliers(
        _load_daily_arrays(spark, folder), _load_stations(spark, folder)
    )


def copied_series(spark: SparkSession, folder: str) -> DataFrame:
    """Find months of data that are duplicated across station ids."""
    return quality.find_duplicate_series(_load_daily_by_station(spark, folder))


def station_trends(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the temperature trend per decade for every station with at least three years of anomalies."""
    return fits.fit_station_trends(monthly_anomalies(spark, folder))


def lapse_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the lapse rate (temperature change with elevation) per two-degree grid cell and month."""
    return fits.fit_lapse_rates(
        summaries.compute_monthly_means(_load_daily_extremes(spark, folder)),
        _load_stations(spark, folder),
    )


def seasonal_cycle_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Fit each series' annual temperature cycle and count the outlier days."""
    return fits.fit_seasonal_cycles(
        daily.unpivot_daily(_load_daily_by_station(spark, folder))
    )


def network_mean_series(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each network's monthly mean temperature, adjusted for stations opening and closing."""
    monthly_means = summaries.compute_monthly_means(_load_daily_extremes(spark, folder))
    return network_means.compute_network_means(
        monthly_means, _load_stations(spark, folder)
    )


def homogeneous_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Split each station's series at breakpoints relative to its neighbours, such as a relocation or sensor change."""
    return homogeneity.find_homogeneous_segments(
        monthly_anomalies(spark, folder), _load_stations(spark, folder)
    )


def homogenize_series(spark: SparkSession, folder: str) -> DataFrame:
    """Homogenize the daily table by correcting shifts relative to neighbours until no breakpoints remain."""
    return homogeneity.homogenize(
        _load_daily_extremes(spark, folder), _load_stations(spark, folder)
    )


def fill_daily_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Impute the missing days of every long series, and predict held-out days to validate the model."""
    return gap_filling.fill_daily_gaps(
        _load_daily_arrays(spark, folder), _load_stations(spark, folder)
    )


def climate_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster the stations into four climate types by their annual cycle of minimum and maximum temperature."""
    return clusters.cluster_stations(_load_daily_by_station(spark, folder))


def _load_daily_extremes(spark: SparkSession, folder: str) -> DataFrame:
    return daily.compute_daily_extremes(Snapshot(spark, folder)["observations"])


def _load_daily_by_station(spark: SparkSession, folder: str) -> DataFrame:
    return daily.compute_daily_by_station(Snapshot(spark, folder)["observations"])


def _load_daily_arrays(spark: SparkSession, folder: str) -> DataFrame:
    return daily.build_daily_strips(Snapshot(spark, folder)["observations"])


def _load_stations(spark: SparkSession, folder: str) -> DataFrame:
    return Snapshot(spark, folder)["station_catalog"]
