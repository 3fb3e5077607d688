"""Build the daily table, from which all other temperature products are derived.

Observations are grouped into 16-day buckets called *strips* rather than by day, which reduces shuffled rows and
streaming state keys about 30-fold. Each strip has the station `id`, a `strip` index counted from the Unix epoch,
and a `values` array of interleaved daily minima and maxima, with nulls for missing values.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    expr,
    floor,
    lit,
    pmod,
    shiftright,
    unix_date,
)

from stationflow.functions.descriptors import T_MAX, T_MIN
from stationflow.functions.numbers import is_plausible
from stationflow.functions.times import station_date

STRIP_DAYS = 16
STRIP_VARIABLES = (T_MIN, T_MAX)
STRIP_CELLS = STRIP_DAYS * len(STRIP_VARIABLES)


def compute_daily_extremes(observations: DataFrame) -> DataFrame:
    """Compute the lowest minimum, highest maximum and their mean per station and day, for batch or streaming input.

    Implausible values are ignored. Each row is assigned to its start date in station time, so
    sub-daily and duplicate rows are aggregated into the same daily record.
    """
    return _explode_strips(build_daily_strips(observations))


def compute_daily_by_station(observations: DataFrame) -> DataFrame:
    """Compute daily extremes partitioned by station, so per-station windows and aggregations need no extra shuffle."""
    return _explode_strips(build_daily_strips(observations).repartition("id"))


def unpivot_daily(daily: DataFrame, *extra_cols: str) -> DataFrame:
    """Unpivot the daily table to long format: `id`, `day`, any `extra_cols`, `variable` and a non-null `value`."""
    unpivot_expr = f"inline(array(('{T_MIN}' AS variable, t_min AS value), ('{T_MAX}' AS variable, t_max AS value)))"
    return daily.selectExpr("id", "day", *extra_cols, unpivot_expr).filter(
        "value IS NOT NULL"
    )


def build_daily_strips(observations: DataFrame) -> DataFrame:
    """Aggregate plausible observations into strips of daily extremes."""
    cells = assign_strip_cells(observations.filter(is_plausible("value")))
    return cells.groupBy("id", "strip").agg(collect_strip_values())


def collect_strip_values() -> Column:
    """Return an aggregate expression that builds a strip's `values` array from the `cell` and `value` columns."""
    agg_exprs = [
        f"{agg}(value) FILTER (WHERE cell = {i})"
        for i, agg in enumerate(["min", "max"] * STRIP_DAYS)
    ]
    return expr(f"array({', '.join(agg_exprs)})").alias("values")


def assign_strip_cells(observations: DataFrame) -> DataFrame:
    """Return each temperature observation's `id`, `value`, `strip` and `cell` (its index in the strip's `values`)."""
    day = unix_date(station_date("start_ts"))
    variable = col("variable")
    return observations.filter(variable.isin(*STRIP_VARIABLES)).select(
        "id",
        "value",
        floor(day / STRIP_DAYS).cast("int").alias("strip"),
        (2 * pmod(day, lit(STRIP_DAYS)) + (variable == T_MAX).cast("int")).alias(
            "cell"
        ),
    )


def cell_day(cell: Column) -> Column:
    """Return the date for an index into a strip's `values`."""
    return date_from_unix_date(col("strip") * STRIP_DAYS + shiftright(cell, 1))


def cell_variable(cell: Column) -> Column:
    """Return the variable for an index into a strip's `values`."""
    return lit(list(STRIP_VARIABLES))[cell % 2]


def _explode_strips(strips: DataFrame) -> DataFrame:
    cell, values = col("cell"), col("values")
    return (
        strips.withColumn("cell", expr(f"explode(sequence(0, {STRIP_CELLS - 1}, 2))"))
        .select(
            "id",
            cell_day(cell).alias("day"),
            values[cell].alias("t_min"),
            values[cell + 1].alias("t_max"),
        )
        .filter("t_min IS NOT NULL OR t_max IS NOT NULL")
        .withColumn("t_mean", expr("(t_min + t_max) / 2"))
    )
