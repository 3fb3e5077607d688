"""Resolve catalog ids for stations that reports identify only by name, network and location."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    expr,
    floor,
    lit,
    max_by,
    struct,
    try_subtract,
    when,
)

from stationflow.functions.geo import UNITS_PER_DEGREE
from stationflow.functions.numbers import is_finite, truncate_to_whole
from stationflow.operators.joins import skew_join
from stationflow.operators.payloads import explode_requested_stations
from stationflow.schemas import RESOLVED_STATIONS, column_types
from stationflow.schemas import PLACES, column_types

_STATION_JOIN_KEY = ["network", "name"]
_LOCATION_COLUMNS = ["lon", "lat", "level"]


def resolve_stations(
    listed_stations: DataFrame,
    payloads: DataFrame,
    stations: DataFrame,
    units_per_degree: int = UNITS_PER_DEGREE,
) -> DataFrame:
    """Return one row per report and matched catalog station, with the `method` that produced the match.

    Network and name must match exactly, and names duplicated within a report are excluded. The methods are:

    - payload: if the task has a payload, the match must be one of the requested stations;
    - name: without a payload, a unique match is accepted;
    - location: among multiple matches, those with the reported coordinates and whole-metre height are accepted.

    Each method uses its full join key, so a common name never fans out to every station that shares it.
    """
    resolvable = listed_stations.filter("NOT name_repeated")
    by_payload = resolvable.select("file_name", "task", *_STATION_JOIN_KEY).join(
        skew_join(explode_requested_stations(payloads), stations, "id"),
        ["task", *_STATION_JOIN_KEY],
    )

    without_payload = resolvable.join(payloads, "task", "left_anti")
    duplicate_keys = _find_duplicate_join_keys(stations)
    by_name = skew_join(
        without_payload.select("file_name", "task", *_STATION_JOIN_KEY),
        skew_join(stations, duplicate_keys, _STATION_JOIN_KEY, "left_anti"),
        _STATION_JOIN_KEY,
    )

    def to_catalog_units(col_name: str) -> Column:
        return when(
            is_finite(col_name), floor(col(col_name) * float(units_per_degree))
        ).alias(col_name)

    level = truncate_to_whole(col("elevation")).alias("level")
    by_location = skew_join(
        without_payload.select(
            "file_name",
            "task",
            *_STATION_JOIN_KEY,
            to_catalog_units("lon"),
            to_catalog_units("lat"),
            level,
        ),
        skew_join(stations, duplicate_keys, _STATION_JOIN_KEY, "left_semi").withColumn(
            "level", truncate_to_whole(col("height"))
        ),
        [*_STATION_JOIN_KEY, *_LOCATION_COLUMNS],
    )

    def with_method(method: str, matches: DataFrame) -> DataFrame:
        return matches.withColumn("method", lit(method)).select(
            *column_types(RESOLVED_STATIONS)
        )

    return (
        with_method("payload", by_payload)
        .union(with_method("name", by_name))
        .union(with_method("location", by_location))
    )


def find_candidate_stations(
    listed_stations: DataFrame, stations: DataFrame
) -> DataFrame:
    """Return the catalog stations matching `listed_stations` on network and name. No others affect resolution."""
    return stations.join(
        listed_stations.select(*_STATION_JOIN_KEY).distinct(),
        _STATION_JOIN_KEY,
        "left_semi",
    )


def _find_duplicate_join_keys(stations: DataFrame) -> DataFrame:
    """Return each (network, name) key shared by multiple stations, with its station count."""
    return (
        stations.groupBy(*_STATION_JOIN_KEY)
        .agg(count("*").alias("n_candidates"))
        .filter("n_candidates > 1")
    )


def find_ambiguous_names(
    listed_stations: DataFrame,
    resolved_stations: DataFrame,
    payloads: DataFrame,
    stations: DataFrame,
) -> DataFrame:
    """Find names that match multiple stations in reports without a payload, with the count resolved by location."""
    without_payload = listed_stations.filter("NOT name_repeated").join(
        payloads, "task", "left_anti"
    )
    return (
        skew_join(
            without_payload, _find_duplicate_join_keys(stations), _STATION_JOIN_KEY
        )
        .join(count_ids_per_name(resolved_stations), ["file_name", "name"], "left")
        .selectExpr(
            "file_name",
            "name",
            "task",
            "network",
            "n_candidates",
            "coalesce(n_ids, 0) AS n_resolved",
        )
    )


def count_ids_per_name(resolved_stations: DataFrame) -> DataFrame:
    """Count the resolved ids per report and station name as `n_ids`."""
    return resolved_stations.groupBy("file_name", "name").agg(count("*").alias("n_ids"))


def station_list(resolved_stations: DataFrame) -> DataFrame:
    """Return the distinct resolved stations, each with its height as `elevation` and its minimum `task`."""
    return resolved_stations.groupBy(
        "id", "name", "network", "lon", "lat", col("height").alias("elevation")
    ).agg(F.min("task").alias("task"))


def orphan_tasks(resolved_stations: DataFrame, payloads: DataFrame) -> DataFrame:
    """Return tasks with resolved stations but no payload. These need review, as their dates were never validated."""
    without_payload = resolved_stations.join(payloads, "task", "left_anti")
    return without_payload.groupBy("task").agg(count_distinct("id").alias("n_stations"))


def compute_position_drift(
    listed_stations: DataFrame, resolved_stations: DataFrame
) -> DataFrame:
    """Return stations whose position in any report differs from the catalog, with the maximum offsets.

    Offsets are in catalog units and whole metres, and are null if either value is null or non-finite.
    """

    def to_catalog_units(col_name: str) -> Column:
        return F.round(col(col_name) * float(UNITS_PER_DEGREE)).try_cast("bigint")

    reported_positions = listed_stations.select(
        "file_name",
        "name",
        to_catalog_units("lon").alias("reported_lon"),
        to_catalog_units("lat").alias("reported_lat"),
        truncate_to_whole(col("elevation")).alias("reported_level"),
    )
    offsets = skew_join(
        resolved_stations, reported_positions, ["file_name", "name"]
    ).select(
        "id",
        F.abs(try_subtract("reported_lon", "lon")).alias("lon"),
        F.abs(try_subtract("reported_lat", "lat")).alias("lat"),
        F.abs(col("reported_level") - truncate_to_whole(col("height")))
        .try_cast("bigint")
        .alias("height"),
    )
    drift = offsets.groupBy("id").agg(
        count("*").alias("n_reports"),
        expr("count_if(greatest(lon, lat, height) > 0) AS n_drifted"),
        *[F.max(name).alias(f"max_{name}_offset") for name in ("lon", "lat", "height")],
    )
    return drift.filter("n_drifted > 0")


def get_latest_places(
    resolved_stations: DataFrame, station_lines: DataFrame, files: DataFrame
) -> DataFrame:
    """Return the place from the latest received file for each resolved `id`, breaking ties by greatest file name."""
    place_cols = list(column_types(PLACES))
    return (
        resolved_stations.select("file_name", "name", "id")
        .join(
            station_lines.select("file_name", "name", *place_cols),
            ["file_name", "name"],
        )
        .join(files.select("file_name", "received_at"), "file_name")
        .groupBy("id")
        .agg(
            max_by(struct(*place_cols), struct("received_at", "file_name")).alias(
                "place"
            )
        )
        .select("id", "place.*")
    )
