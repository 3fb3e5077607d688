"""Monthly, yearly and gridded summaries of the daily table."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    expr,
    isnotnull,
    month,
    row_number,
    struct,
    trunc,
    unix_date,
    when,
    year,
)

from stationflow.functions.geo import has_position
from stationflow.functions.numbers import floor_to_multiple

# Round averages so that they do not depend on the order in which partial sums are merged.
DECIMALS = 9

COMPLETE_MONTH_DAYS = 25
NORMAL_YEARS = (1991, 2020)
MIN_NORMAL_YEARS = 2

# Standard day-count climate indices, with thresholds in degrees Celsius.
DAY_COUNTS = {
    "frost_days": "t_min < 0",
    "ice_days": "t_max < 0",
    "summer_days": "t_max > 25",
    "tropical_nights": "t_min > 20",
}

HALF_DEGREE = 500_000


def _rounded_mean(col_name: str) -> Column:
    return F.round(avg(col_name), DECIMALS)


def _count_non_null_days(col_name: str) -> Column:
    return count(col_name).cast("int")


def compute_monthly_summaries(daily_df: DataFrame) -> DataFrame:
    """Compute counts, means and extremes per station and month; `complete` months have enough days with a mean."""
    return daily_df.groupBy("id", trunc("day", "month").alias("month")).agg(
        _count_non_null_days("t_min").alias("n_min"),
        _count_non_null_days("t_max").alias("n_max"),
        _count_non_null_days("t_mean").alias("n_mean"),
        _rounded_mean("t_min").alias("mean_min"),
        _rounded_mean("t_max").alias("mean_max"),
        _rounded_mean("t_mean").alias("mean_temp"),
        F.min("t_min").alias("lowest"),
        F.max("t_max").alias("highest"),
        (count("t_mean") >= COMPLETE_MONTH_DAYS).alias("complete"),
    )


def compute_monthly_means(daily_df: DataFrame) -> DataFrame:
    """Compute `mean_temp` for each station's complete months."""
    return (
        compute_monthly_summaries(daily_df)
        .filter("complete")
        .select("id", "month", "mean_temp")
    )


def compute_monthly_anomalies(
    means_df: DataFrame, normal_years: tuple[int, int] = NORMAL_YEARS
) -> DataFrame:
    """Compute each month's anomaly relative to the station's climate `normal` for that calendar month.

    The normal is the average of `n_years` monthly means within `normal_years`. Months without a normal are dropped.
    """
    month_window = Window.partitionBy("id", month("month"))
    baseline_temp = when(year("month").between(*normal_years), col("mean_temp"))
    normals_df = means_df.withColumns(
        {
            "normal": avg(baseline_temp).over(month_window),
            "n_years": count(baseline_temp).over(month_window).cast("int"),
        }
    )
    return normals_df.filter(col("n_years") >= MIN_NORMAL_YEARS).withColumns(
        {
            "normal": F.round("normal", DECIMALS),
            "anomaly": F.round(expr("mean_temp - normal"), DECIMALS),
        }
    )


def compute_annual_indices(daily_df: DataFrame) -> DataFrame:
    """Compute the `DAY_COUNTS` and both extremes per station and year, with the first day each extreme occurred."""
    coldest = F.min(when(isnotnull("t_min"), struct("t_min", "day")))
    hottest = F.min(when(isnotnull("t_max"), struct(-col("t_max"), "day")))
    return daily_df.groupBy("id", year("day").alias("year")).agg(
        _count_non_null_days("t_min").alias("n_min"),
        _count_non_null_days("t_max").alias("n_max"),
        *[
            expr(f"int(count_if({condition})) AS {name}")
            for name, condition in DAY_COUNTS.items()
        ],
        F.min("t_min").alias("lowest"),
        coldest["day"].alias("lowest_day"),
        F.max("t_max").alias("highest"),
        hottest["day"].alias("highest_day"),
    )


def find_hot_spells(
    daily_df: DataFrame,
    percentile: int = 90,
    min_days: int = 3,
    min_record_days: int = 365,
) -> DataFrame:
    """Find runs of at least `min_days` consecutive days whose maximum exceeds the station's own `percentile`."""
    rank_window = Window.partitionBy("id").orderBy("t_max")
    station_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    percentile_value = expr(f"if(place = (n * {percentile} + 99) div 100, t_max, NULL)")
    hot_days_df = (
        daily_df.select("id", "day", "t_max")
        .filter("t_max IS NOT NULL")
        .withColumns(
            {
                "place": row_number().over(rank_window),
                "n": count("*").over(station_window),
            }
        )
        .withColumn("threshold", F.max(percentile_value).over(station_window))
        .filter(f"n >= {min_record_days} AND t_max > threshold")
    )
    run_id = unix_date("day") - row_number().over(
        Window.partitionBy("id").orderBy("day")
    )
    spells_df = (
        hot_days_df.withColumn("run", run_id)
        .groupBy("id", "run")
        .agg(
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            _count_non_null_days("t_max").alias("n_days"),
            F.max("threshold").alias("threshold"),
            F.max("t_max").alias("peak"),
        )
    )
    return spells_df.filter(col("n_days") >= min_days).drop("run")


def assign_grid_cells(stations_df: DataFrame, cell_size: int) -> DataFrame:
    """Assign each station with valid coordinates the south-west corner of its grid cell, in catalog units."""
    corner_cols = [
        floor_to_multiple(col(axis), cell_size).alias(f"cell_{axis}")
        for axis in ("lon", "lat")
    ]
    return stations_df.filter(has_position()).select("id", "height", *corner_cols)


def compute_gridded_means(
    daily_df: DataFrame, stations_df: DataFrame, cell_size: int = HALF_DEGREE
) -> DataFrame:
    """Compute the unweighted mean and the extremes per grid cell and day, over stations with a daily mean."""
    return (
        daily_df.filter("t_mean IS NOT NULL")
        .join(assign_grid_cells(stations_df, cell_size), "id")
        .groupBy("cell_lon", "cell_lat", "day")
        .agg(
            count("*").alias("n_stations"),
            _rounded_mean("t_mean").alias("mean_temp"),
            F.min("t_min").alias("lowest"),
            F.max("t_max").alias("highest"),
        )
    )
