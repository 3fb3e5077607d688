"""K-nearest-neighbour search over stations."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    expr,
    least,
    lit,
    posexplode,
    sequence,
    sort_array,
    struct,
)

from stationflow.functions.geo import (
    AXES,
    to_cartesian,
    explode_grid_indices,
    has_position,
    length,
    chord_to_arc_metres,
)
from stationflow.operators.joins import never_broadcast, skew_join
from stationflow.runtime import materialize

NEIGHBOUR_COUNT = 5
NEIGHBOUR_RADIUS_M = 30_000

# Distances are rounded before ranking, so pad the search radius by this much to include all ties.
_ROUNDING_TOLERANCE_M = 1.01

_LOCATION_COLUMNS = ["lon", "lat"]
_CELL_COLUMNS = ["level", *[f"cell_{axis}" for axis in AXES]]


def nearest_stations(
    stations_df: DataFrame,
    count: int = NEIGHBOUR_COUNT,
    radius_m: int = NEIGHBOUR_RADIUS_M,
) -> DataFrame:
    """Return the `count` nearest neighbours within `radius_m` of each station that has coordinates.

    Neighbours are ranked by distance in whole metres, then by id. The result is exact without generating all
    pairs within the radius. Co-located stations share one search. Each location derives its search radius from
    grid cell counts, then searches a grid with cells of about that size, so the cost per station is no higher
    in dense areas than in sparse ones.
    """
    count_with_self = count + 1
    positioned_df = stations_df.filter(has_position()).select("id", *_LOCATION_COLUMNS)
    # Among co-located stations, only those with the lowest ids can rank as nearest neighbours.
    eligible_df = materialize(
        _top_n_per_location(positioned_df, ["id"], count_with_self).withColumns(
            to_cartesian()
        )
    )
    gridded_df = _assign_grid_cells(eligible_df, radius_m)

    neighbours_df = gridded_df.select(
        *_CELL_COLUMNS,
        col("id").alias("neighbour_id"),
        *[col(axis).alias(f"other_{axis}") for axis in AXES],
    )
    distance = chord_to_arc_metres(
        length([col(axis) - col(f"other_{axis}") for axis in AXES])
    )
    candidates_df = (
        skew_join(
            _cells_to_search(gridded_df, count_with_self, radius_m),
            never_broadcast(neighbours_df),
            _CELL_COLUMNS,
        )
        .select(*_LOCATION_COLUMNS, distance.alias("distance_m"), "neighbour_id")
        .filter(col("distance_m") <= radius_m)
    )
    nearest_by_location_df = (
        _top_n_per_location(
            candidates_df, ["distance_m", "neighbour_id"], count_with_self
        )
        .groupBy(*_LOCATION_COLUMNS)
        .agg(
            sort_array(collect_list(struct("distance_m", "neighbour_id"))).alias(
                "around"
            )
        )
    )
    without_self = F.slice(
        F.filter("around", lambda candidate: candidate.neighbour_id != col("id")),
        1,
        count,
    )
    return (
        skew_join(positioned_df, nearest_by_location_df, _LOCATION_COLUMNS)
        .select("id", posexplode(without_self).alias("index", "other"))
        .selectExpr("id", "index + 1 AS rank", "other.neighbour_id", "other.distance_m")
    )


def _top_n_per_location(df: DataFrame, order_by: list[str], n: int) -> DataFrame:
    """Return the first `n` rows per location, ranked by `order_by`.

    Spark also applies this limit before the shuffle, so a skewed location does not overload one task.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*_LOCATION_COLUMNS).orderBy(*order_by)
    )
    return df.withColumn("place", row_number).filter(col("place") <= n).drop("place")


def _assign_grid_cells(points_df: DataFrame, radius_m: int) -> DataFrame:
    """Assign each point to a cell at every grid `level`, where cells are 2^level metres wide."""
    max_level = math.ceil(math.log2(radius_m + _ROUNDING_TOLERANCE_M))
    return points_df.withColumn(
        "level", explode(sequence(lit(1), lit(max_level)))
    ).withColumns(
        {f"cell_{axis}": expr(f"floor({axis} / pow(2, level))") for axis in AXES}
    )


def _cells_to_search(
    gridded_df: DataFrame, min_stations: int, radius_m: int
) -> DataFrame:
    """Return up to 27 cells per location, at one grid level, that are guaranteed to contain its nearest stations.

    If a cell containing the location has at least `min_stations` stations, the search radius is capped at the
    distance to the farthest corner of their bounding box.
    """
    bounds_df = gridded_df.groupBy(*_CELL_COLUMNS).agg(
        F.count("*").alias("n_stations"),
        *[F.min(axis).alias(f"low_{axis}") for axis in AXES],
        *[F.max(axis).alias(f"high_{axis}") for axis in AXES],
    )
    far_corner_distance = length(
        [expr(f"greatest({axis} - low_{axis}, high_{axis} - {axis})") for axis in AXES]
    )
    locations_df = (
        skew_join(
            gridded_df,
            never_broadcast(bounds_df.filter(col("n_stations") >= min_stations)),
            _CELL_COLUMNS,
            "left",
        )
        .groupBy(*_LOCATION_COLUMNS, *AXES)
        .agg(
            (
                least(F.min(far_corner_distance), lit(radius_m)) + _ROUNDING_TOLERANCE_M
            ).alias("reach")
        )
        .withColumn("level", expr("int(ceil(log2(reach)))"))
    )
    search_radius = col("reach")
    side = F.pow(2, "level")
    for axis in AXES:
        locations_df = locations_df.withColumn(
            f"cell_{axis}",
            explode_grid_indices(
                col(axis) - search_radius, col(axis) + search_radius, side
            ),
        )
    return locations_df
