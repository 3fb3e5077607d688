"""Data quality checks for daily temperatures."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    expr,
    getbit,
    lead,
    least,
    lit,
    posexplode,
    sort_array,
    struct,
    trunc,
    when,
)

from stationflow.climate.daily import (
    STRIP_CELLS,
    cell_day,
    cell_variable,
    unpivot_daily,
    assign_strip_cells,
    collect_strip_values,
)
from stationflow.climate.summaries import COMPLETE_MONTH_DAYS
from stationflow.functions.labels import matching_labels
from stationflow.functions.numbers import is_finite, is_plausible
from stationflow.operators.joins import skew_join
from stationflow.runtime import materialize
from stationflow.spatial.areas import find_median_outliers, tile_stations
from stationflow.spatial.nearest import NEIGHBOUR_RADIUS_M

SPIKE_CELSIUS = 12
STUCK_DAYS = 5

NEIGHBOUR_TOLERANCE_CELSIUS = 10
MIN_NEIGHBOURS = 3

# Standard atmosphere lapse rate: the temperature drop per metre of elevation.
LAPSE_CELSIUS_PER_M = 0.0065

# Round differences before comparing them, so that floating-point error cannot push them over a threshold.
DECIMALS = 6


def compute_quality_flags(observations_df: DataFrame) -> DataFrame:
    """Return one row per station, day, variable and `flag`, with the daily value if present.

    - out_of_range: at least one of the day's observations is NaN or implausible;
    - inverted: the minimum exceeds the maximum;
    - spike: the value is far above, or far below, those of both adjacent days;
    - stuck: the value is constant for several consecutive days.
    """
    plausible = is_plausible("value")
    cell = col("cell")
    strips_df = (
        assign_strip_cells(observations_df.filter("value IS NOT NULL"))
        .withColumns(
            {"implausible": ~plausible, "value": when(plausible, col("value"))}
        )
        .groupBy("id", "strip")
        .agg(
            collect_strip_values(),
            expr("bit_or(shiftleft(bigint(implausible), cell)) AS implausible_cells"),
        )
    )
    checks = {
        "out_of_range": getbit("implausible_cells", cell) == 1,
        "inverted": expr("values[cell - cell % 2] > values[cell - cell % 2 + 1]"),
        "spike": _is_spike(),
        "stuck": _is_stuck(),
    }
    return (
        strips_df.withColumn("stretch", _concat_adjacent_strips())
        .select("*", posexplode("values").alias("cell", "value"))
        .filter(reduce(or_, checks.values()))
        .withColumn("flag", explode(matching_labels(**checks)))
        .select(
            "id",
            cell_day(cell).alias("day"),
            cell_variable(cell).alias("variable"),
            "flag",
            "value",
        )
    )


def _concat_adjacent_strips() -> Column:
    """Concatenate the values of the previous, current and next strips so that checks can cross strip boundaries."""
    station_window = Window.partitionBy("id").orderBy("strip")

    def get_adjacent_values(offset: int) -> Column:
        strip, values = (
            lead(name, offset).over(station_window) for name in ("strip", "values")
        )
        return when(strip == col("strip") + offset, values).otherwise(
            array_repeat(lit(None), STRIP_CELLS)
        )

    return concat(get_adjacent_values(-1), "values", get_adjacent_values(1))


def _value_at_offset(days: int) -> Column:
    return col("stretch")[col("cell") + (STRIP_CELLS + 2 * days)]


def _is_spike() -> Column:
    prev_diff, next_diff = (col("value") - _value_at_offset(days) for days in (-1, 1))
    # The product check requires both differences to have the same sign, and skips the costly rounding for most rows.
    return (prev_diff * next_diff > SPIKE_CELSIUS**2) & (
        F.round(least(F.abs(prev_diff), F.abs(next_diff)), DECIMALS) > SPIKE_CELSIUS
    )


def _is_stuck() -> Column:
    value = col("value")

    def count_equal_days(direction: int) -> Column:
        run_lengths = [
            when(~value.eqNullSafe(_value_at_offset(direction * n)), n - 1)
            for n in range(1, STUCK_DAYS)
        ]
        return coalesce(*run_lengths, lit(STUCK_DAYS - 1))

    return value.isNotNull() & (
        count_equal_days(-1) + 1 + count_equal_days(1) >= STUCK_DAYS
    )


def find_spatial_outliers(
    strips_df: DataFrame, stations_df: DataFrame, radius_m: int = NEIGHBOUR_RADIUS_M
) -> DataFrame:
    """Find daily values far from the elevation-adjusted median of all stations within `radius_m` on the same day."""
    tiling = tile_stations(stations_df.filter(is_finite("height")), radius_m)
    candidates_df = find_median_outliers(
        strips_df,
        tiling,
        LAPSE_CELSIUS_PER_M,
        NEIGHBOUR_TOLERANCE_CELSIUS,
        MIN_NEIGHBOURS,
    )
    cell, median = col("cell"), col("median")
    value = col("values")[cell]
    residuals_df = candidates_df.select(
        "*", posexplode("medians").alias("cell", "median")
    ).select(
        "id",
        cell_day(cell).alias("day"),
        cell_variable(cell).alias("variable"),
        value.alias("value"),
        col("n_neighbours")[cell].alias("n_neighbours"),
        F.round(median, DECIMALS).alias("expected"),
        F.round(value - median, DECIMALS).alias("residual"),
    )
    return residuals_df.filter(F.abs("residual") > NEIGHBOUR_TOLERANCE_CELSIUS)


def find_duplicate_series(daily_df: DataFrame) -> DataFrame:
    """Find months with identical daily values across stations, e.g. when one report name resolved to several ids.

    Sparse and constant months are excluded because they are not evidence of duplication. Months are grouped by
    their values rather than compared pairwise; `first_id` and `n_ids` are each group's lowest id and size.
    """
    group_keys = ["variable", "month", "readings"]
    monthly_df = materialize(
        unpivot_daily(daily_df)
        .groupBy("id", "variable", trunc("day", "month").alias("month"))
        .agg(sort_array(collect_list(struct("day", "value"))).alias("readings"))
        .filter(
            f"size(readings) >= {COMPLETE_MONTH_DAYS} AND array_min(readings.value) < array_max(readings.value)"
        )
    )
    groups_df = monthly_df.groupBy(*group_keys).agg(
        F.min("id").alias("first_id"), count("*").alias("n_ids")
    )
    return skew_join(monthly_df, groups_df.filter("n_ids > 1"), group_keys).select(
        "id", "variable", "month", "first_id", "n_ids"
    )
