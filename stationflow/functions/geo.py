"""Geographic coordinates and distances.

Positions are converted to Earth-centred Cartesian coordinates (x, y, z) in metres. A cubic grid over these points
needs no special cases at the poles or the antimeridian. Chord distance never exceeds great-circle distance, so a
search by chord distance has no false negatives.
"""

from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql.functions import (
    asin,
    coalesce,
    col,
    cos,
    explode,
    floor,
    least,
    lit,
    radians,
    sequence,
    sin,
    sqrt,
)

EARTH_RADIUS_M = 6_371_000

# The catalog stores longitude and latitude in microdegrees.
UNITS_PER_DEGREE = 1_000_000

AXES = ("x", "y", "z")


def has_position() -> Column:
    """Return true if `lon` and `lat` are in range and are not the placeholder (0, 0); never null."""
    lon, lat = col("lon"), col("lat")
    max_lon = 180 * UNITS_PER_DEGREE
    max_lat = 90 * UNITS_PER_DEGREE
    is_valid = (
        lon.between(-max_lon, max_lon)
        & lat.between(-max_lat, max_lat)
        & ((lon != 0) | (lat != 0))
    )
    return coalesce(is_valid, lit(False))


def to_cartesian() -> dict[str, Column]:
    """Convert `lon` and `lat` to Cartesian x, y and z columns."""
    lon = radians(col("lon") / UNITS_PER_DEGREE)
    lat = radians(col("lat") / UNITS_PER_DEGREE)
    xy_radius = cos(lat) * EARTH_RADIUS_M
    return {
        "x": xy_radius * cos(lon),
        "y": xy_radius * sin(lon),
        "z": sin(lat) * EARTH_RADIUS_M,
    }


def length(components: Sequence[Column]) -> Column:
    """Return the Euclidean norm of a vector."""
    return sqrt(reduce(add, [component * component for component in components]))


def chord_to_arc_metres(chord: Column) -> Column:
    """Convert a chord length to a great-circle distance, rounded to the nearest metre."""
    diameter = 2 * EARTH_RADIUS_M
    return floor(asin(least(chord / diameter, lit(1.0))) * diameter + 0.5)


def explode_grid_indices(
    low: Column, high: Column, cell_size: Column | float
) -> Column:
    """Generate one row per index of the grid cells that overlap the interval [`low`, `high`] along one axis."""
    return explode(sequence(floor(low / cell_size), floor(high / cell_size)))
