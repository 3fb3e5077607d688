"""Rainfall return levels and drought probabilities, from distributions fitted per station.

Spark aggregates the daily totals to one value per year, so only small samples are passed to the pandas UDFs.
"""

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    collect_list,
    count,
    create_map,
    explode,
    inline,
    lit,
    month,
    nullif,
    pandas_udf,
    size,
    sort_array,
    struct,
    unix_date,
    when,
    year,
)

from stationflow.climate.distributions import fit_gamma, fit_gumbel, gamma_cdf
from stationflow.climate.rain import DECIMALS
from stationflow.functions.times import month_number

MIN_YEARS = 10

DURATION_DAYS = (1, 3, 5)
RETURN_PERIOD_YEARS = (10, 50, 100)
MIN_YEAR_DAYS = 330

DROUGHT_MONTHS = 3
MIN_DROUGHT_DAYS = 80

# Samples with a max/min ratio at or below this value vary too little for a meaningful gamma fit.
MIN_SPREAD = 1.01


def compute_return_levels(daily_df: DataFrame) -> DataFrame:
    """Compute the 10-, 50- and 100-year return levels of 1-, 3- and 5-day rainfall using a Gumbel fit.

    The fit uses the annual maxima of nearly complete years. A multi-day window belongs to the year in which it ends.
    """
    depth_entries = []
    for days in DURATION_DAYS:
        window = (
            Window.partitionBy("id").orderBy(unix_date("day")).rangeBetween(1 - days, 0)
        )
        depth_entries += [
            lit(days),
            when(
                count("*").over(window) == days,
                F.round(F.sum("rain_mm").over(window), DECIMALS),
            ),
        ]
    fit_udf = pandas_udf(_fit_gumbel_batch, "location_mm double, scale_mm double")
    fitted_df = (
        daily_df.select(
            "id", year("day").alias("year"), create_map(*depth_entries).alias("depths")
        )
        .select("id", "year", explode("depths").alias("duration_days", "depth"))
        .groupBy("id", "duration_days", "year")
        .agg(when(count("*") >= MIN_YEAR_DAYS, F.max("depth")).alias("maximum"))
        .groupBy("id", "duration_days")
        .agg(sort_array(collect_list("maximum")).alias("maxima"))
        .where(f"size(maxima) >= {MIN_YEARS} AND array_min(maxima) < array_max(maxima)")
        .select(
            "id",
            "duration_days",
            size("maxima").alias("n_years"),
            fit_udf("maxima").alias("fit"),
        )
        .select("id", "duration_days", "n_years", "fit.*")
    )
    variates = {
        f"level_{years}": -math.log(-math.log(1 - 1 / years))
        for years in RETURN_PERIOD_YEARS
    }
    return fitted_df.withColumns(
        {name: col("location_mm") + col("scale_mm") * y for name, y in variates.items()}
    )


def compute_drought_probabilities(monthly_df: DataFrame) -> DataFrame:
    """Compute the cumulative `probability` of the rainfall in the three months ending with each `month`.

    Low values indicate drought. The same three months across all years are modelled as a probability of zero
    rainfall plus a gamma distribution for the nonzero amounts. The standard normal quantile of `probability` is
    the standardised precipitation index (SPI).
    """
    window = (
        Window.partitionBy("id")
        .orderBy(month_number("month"))
        .rangeBetween(1 - DROUGHT_MONTHS, 0)
    )
    n_days = F.sum("n_days").over(window)
    nonzero_rate = nullif("mm_per_day", lit(0.0))
    rate = when(
        n_days >= MIN_DROUGHT_DAYS, F.sum("total_mm").over(window) / n_days
    ).alias("mm_per_day")
    can_be_fitted = (count(nonzero_rate) >= MIN_YEARS) & (
        F.max(nonzero_rate) > MIN_SPREAD * F.min(nonzero_rate)
    )
    return (
        monthly_df.select("id", "month", rate)
        .where("mm_per_day IS NOT NULL")
        .groupBy("id", month("month"))
        .agg(
            sort_array(collect_list(struct("month", "mm_per_day"))).alias("years"),
            can_be_fitted.alias("fits"),
        )
        .where("fits")
        .withColumn(
            "probability",
            pandas_udf(_compute_cumulative_probabilities, "array<double>")(
                "years.mm_per_day"
            ),
        )
        .select(
            "id",
            size("years").alias("n_years"),
            inline(arrays_zip("years", "probability")),
        )
        .select("id", "years.*", "n_years", "probability")
    )


def _fit_gumbel_batch(samples: pd.Series) -> pd.DataFrame:
    return pd.DataFrame(map(fit_gumbel, samples), columns=["location_mm", "scale_mm"])


def _compute_cumulative_probabilities(samples: pd.Series) -> pd.Series:
    def compute_cdf(amounts: np.ndarray) -> list[float]:
        (shape, scale), p_zero = fit_gamma(amounts[amounts > 0]), np.mean(amounts == 0)
        return [
            p_zero + (1 - p_zero) * gamma_cdf(shape, amount / scale)
            for amount in amounts
        ]

    return samples.map(compute_cdf)
