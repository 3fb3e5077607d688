"""Small least-squares regressions per station or grid cell, solved in closed form from aggregated sums."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    cos,
    count,
    count_if,
    covar_pop,
    expr,
    regr_intercept,
    regr_slope,
    sin,
    sqrt,
    unix_date,
)

from stationflow.climate.summaries import DECIMALS, assign_grid_cells
from stationflow.functions.numbers import is_finite
from stationflow.functions.times import month_number
from stationflow.schemas import STORED_SERIES_KEY

MIN_TREND_MONTHS = 36
MIN_CYCLE_DAYS = 365
DAYS_PER_YEAR = 365.2425

# A day is an outlier if its absolute residual exceeds both this multiple of the RMSE and the rounding noise floor.
OUTLIER_RMSES = 3
NEGLIGIBLE_RESIDUAL = 0.001

TWO_DEGREES = 2_000_000
MIN_LAPSE_STATIONS = 3
MIN_LAPSE_RELIEF_M = 10


def fit_station_trends(
    anomalies: DataFrame, min_months: int = MIN_TREND_MONTHS
) -> DataFrame:
    """Fit a linear trend to each station's monthly anomalies and return its slope per decade and RMSE."""
    station_window = Window.partitionBy("id")
    centred = anomalies.withColumn("time", month_number("month") / 12).withColumns(
        {
            "slope": regr_slope("anomaly", "time").over(station_window),
            "time": col("time") - avg("time").over(station_window),
            "anomaly": col("anomaly") - avg("anomaly").over(station_window),
        }
    )
    trends = centred.groupBy("id").agg(
        count("*").cast("int").alias("n_months"),
        F.min("month").alias("first_month"),
        F.max("month").alias("last_month"),
        F.round(F.max("slope") * 10, DECIMALS).alias("per_decade"),
        F.round(expr("sqrt(avg(pow(anomaly - slope * time, 2)))"), DECIMALS).alias(
            "rmse"
        ),
    )
    return trends.filter(col("n_months") >= min_months)


def fit_lapse_rates(
    monthly_means: DataFrame, stations: DataFrame, cell_size: int = TWO_DEGREES
) -> DataFrame:
    """Regress mean temperature on elevation for each grid cell and month with enough stations and elevation range."""
    height_km = col("height") / 1000
    fits = (
        monthly_means.join(
            assign_grid_cells(stations.filter(is_finite("height")), cell_size), "id"
        )
        .groupBy("cell_lon", "cell_lat", "month")
        .agg(
            count("*").alias("n_stations"),
            F.round(regr_intercept("mean_temp", height_km), DECIMALS).alias(
                "sea_level_temp"
            ),
            F.round(regr_slope("mean_temp", height_km), DECIMALS).alias("per_km"),
            (F.max("height") - F.min("height")).alias("relief"),
        )
    )
    return fits.filter(
        f"n_stations >= {MIN_LAPSE_STATIONS} AND relief >= {MIN_LAPSE_RELIEF_M}"
    ).drop("relief")


def fit_seasonal_cycles(values: DataFrame, min_days: int = MIN_CYCLE_DAYS) -> DataFrame:
    """Fit an annual harmonic to each series with at least `min_days`; return coefficients, RMSE and outlier count."""
    angle = unix_date("day") * (2 * math.pi) / DAYS_PER_YEAR
    points = values.select(
        *STORED_SERIES_KEY,
        cos(angle).alias("c"),
        sin(angle).alias("s"),
        col("value").alias("v"),
    )
    series_window = Window.partitionBy(*STORED_SERIES_KEY)
    residuals = (
        points.join(
            _fit_harmonics(points).filter(col("n_days") >= min_days), STORED_SERIES_KEY
        )
        .withColumn("residual", expr("abs(v - level - cos_coef * c - sin_coef * s)"))
        .withColumn("rmse", sqrt(avg(expr("residual * residual")).over(series_window)))
    )
    is_outlier = expr(
        f"residual > greatest({OUTLIER_RMSES} * rmse, {NEGLIGIBLE_RESIDUAL})"
    )
    return residuals.groupBy(*STORED_SERIES_KEY, "n_days").agg(
        *[
            F.round(F.max(name), DECIMALS).alias(name)
            for name in ("level", "cos_coef", "sin_coef", "rmse")
        ],
        count_if(is_outlier).cast("int").alias("n_outliers"),
    )


def _fit_harmonics(points: DataFrame) -> DataFrame:
    """Regress `v` on the cosine `c` and sine `s` for each series, returning `level`, `cos_coef` and `sin_coef`."""
    moments = points.groupBy(*STORED_SERIES_KEY).agg(
        count("*").cast("int").alias("n_days"),
        *[avg(term).alias(term) for term in "csv"],
        *[covar_pop(*pair).alias(pair) for pair in ("cc", "cs", "ss", "cv", "sv")],
    )
    return moments.selectExpr(
        *STORED_SERIES_KEY,
        "n_days",
        "try_divide(cv * ss - sv * cs, cc * ss - cs * cs) AS cos_coef",
        "try_divide(sv * cc - cv * cs, cc * ss - cs * cs) AS sin_coef",
        "v - cos_coef * c - sin_coef * s AS level",
    )
