"""Compare each station's values with those of all its neighbours at the same time step.

The input consists of strips: one row per station `id` and integer time bucket `strip`, with a fixed-length
`values` array. Two values share a time step if they have the same array index in the same time bucket.

Data is partitioned into spatial tiles and time blocks. Each task processes one tile and block, plus the halo
of stations just outside the tile. Dense tiles are subdivided, and the more stations a resulting tile has,
the shorter its time blocks. Station pairs exist only as small masks within a task and are never shuffled.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import array, col, explode, expr, floor, lit, shiftright

from stationflow.functions.geo import (
    AXES,
    EARTH_RADIUS_M,
    to_cartesian,
    explode_grid_indices,
    has_position,
)
from stationflow.operators.joins import broadcast_if_small, skew_join
from stationflow.operators.matrices import as_arrays, as_matrix
from stationflow.runtime import ScratchTable, materialize

# Tile widths as multiples of the radius. At the first width, each value is replicated to about two tiles on average.
# A tile with more than TILE_STATIONS stations is halved along each axis. Splitting stops at the last width, because
# smaller tiles would all need nearly the same neighbours.
TILE_RADII = (8, 4, 2, 1)
TILE_STATIONS = 500

# Per-task sizing: target number of values, maximum values per station, and maximum station pairs per mask.
TASK_VALUES = 1_000_000
MAX_STATION_VALUES = 512
MASK_PAIRS = 1_000_000

_CELL_COLUMNS = [f"tile_{axis}" for axis in AXES]
_TILE_COLUMNS = ["side", *_CELL_COLUMNS]
_STRIP_SCHEMA = "strip int, values array<double>"
_MEANS_SCHEMA = "n_neighbours array<int>, means array<double>"


@dataclass(frozen=True)
class Tiling:
    """Tile assignments. `members` holds each tile's own stations (`at_home`) and its halo within `radius_m`."""

    members: DataFrame
    radius_m: int

    def around(self, stations: DataFrame) -> Self:
        """Filter to the tiles that include any of `stations`, either inside the tile or in its halo."""
        tiles_df = (
            stations.select("id")
            .join(self.members, "id")
            .select(*_TILE_COLUMNS)
            .distinct()
        )
        return replace(
            self, members=skew_join(self.members, tiles_df, _TILE_COLUMNS)
        ).stored()

    def stored(self) -> Self:
        """Materialize the tiling for use in a loop, hinting shuffle hash joins so no iteration leaks a broadcast."""
        return replace(
            self, members=ScratchTable(self.members).rows.hint("shuffle_hash")
        )


def tile_stations(stations: DataFrame, radius_m: int) -> Tiling:
    """Assign stations with coordinates to tiles for neighbour comparisons within `radius_m`."""
    side, halo_m = col("side"), radius_m + 1
    points_df = (
        stations.filter(has_position())
        .withColumns(to_cartesian())
        .select("id", "height", *AXES)
    )
    members_df = points_df.withColumn(
        "side", explode(lit([multiple * radius_m for multiple in TILE_RADII]))
    )
    home_cell = [
        floor(col(axis) / side).alias(cell) for axis, cell in zip(AXES, _CELL_COLUMNS)
    ]
    tiles_df = _select_leaf_tiles(
        members_df.groupBy("side", *home_cell).count(), radius_m
    )

    for axis, cell in zip(AXES, _CELL_COLUMNS):
        members_df = members_df.withColumn(
            cell, explode_grid_indices(col(axis) - halo_m, col(axis) + halo_m, side)
        )
    members_df = members_df.withColumn(
        "at_home", array(*home_cell) == array(*_CELL_COLUMNS)
    )
    members_df = materialize(
        skew_join(members_df, tiles_df, _TILE_COLUMNS, "left_semi")
    )
    block_sizes_df = members_df.groupBy(*_TILE_COLUMNS).agg(
        expr(f"least({MAX_STATION_VALUES}, {TASK_VALUES} div count(*)) AS block_values")
    )
    return Tiling(
        broadcast_if_small(skew_join(members_df, block_sizes_df, _TILE_COLUMNS)),
        radius_m,
    )


def _select_leaf_tiles(counts_df: DataFrame, radius_m: int) -> DataFrame:
    """Select the widest non-empty tiles that need no further splitting. Each station falls in exactly one."""
    side = col("side")
    needs_split = (col("count") > TILE_STATIONS) & (side > TILE_RADII[-1] * radius_m)
    split_df = counts_df.filter(needs_split).select(
        array(*_TILE_COLUMNS).alias("parent"), lit(True).alias("is_part")
    )
    tiles_df = counts_df.filter(~needs_split).withColumn(
        "parent", array(2 * side, *[shiftright(cell, 1) for cell in _CELL_COLUMNS])
    )
    return tiles_df.join(split_df, "parent", "left").filter(
        col("is_part") | (side == TILE_RADII[0] * radius_m)
    )[_TILE_COLUMNS]


def neighbour_means(strips_df: DataFrame, tiling: Tiling) -> DataFrame:
    """Add the `n_neighbours` and `means` arrays, keeping only strips with at least one neighbour value."""
    return _apply_by_area(strips_df, tiling, _compute_area_means, _MEANS_SCHEMA)


def derived_neighbour_means(
    records: GroupedData, derive: Callable[[pa.Table], pa.Table], tiling: Tiling
) -> DataFrame:
    """Compute `neighbour_means` over the strips that `derive` builds from `records`, which are grouped by `id`.

    Strips are assigned to tiles in the task that builds them, so they are shuffled only once, directly to their tiles.
    """

    def build_tiled_strips(rows: pa.Table, tiles: pa.Table) -> pa.Table:
        if not len(rows) or not len(tiles):
            return pa.table({})
        strips = derive(rows)
        tile_indices, strip_indices = np.divmod(
            np.arange(len(tiles) * len(strips)), len(strips)
        )
        tiled_strips = tiles.take(tile_indices).append_column(
            "strip", strips["strip"].take(strip_indices)
        )
        return tiled_strips.append_column(
            "values", strips["values"].take(strip_indices)
        )

    schema = ", ".join([*map(" ".join, tiling.members.dtypes), _STRIP_SCHEMA])
    tiled_df = records.cogroup(tiling.members.groupBy("id")).applyInArrow(
        build_tiled_strips, schema
    )
    return _apply_to_tiled_strips(
        tiled_df, tiling.radius_m, _compute_area_means, _MEANS_SCHEMA
    )


def local_maxima(strips_df: DataFrame, tiling: Tiling) -> DataFrame:
    """Add a `maxima` array with the maximum over the station and its neighbours at each time step."""
    return _apply_by_area(
        strips_df, tiling, _compute_area_maxima, "maxima array<double>"
    )


def find_median_outliers(
    strips_df: DataFrame,
    tiling: Tiling,
    lapse_rate: float,
    tolerance: float,
    min_neighbours: int,
) -> DataFrame:
    """Return strips with a value that differs from the lower median of its neighbours by at least `tolerance`.

    Adds the `n_neighbours` and `medians` arrays; `medians` is null for non-outliers. Neighbour values are first
    adjusted to the station's height using `lapse_rate` (per metre), so all tiled stations must have a height.
    """
    return _apply_by_area(
        strips_df,
        tiling,
        lambda area: _find_area_outliers(area, lapse_rate, tolerance, min_neighbours),
        "n_neighbours array<int>, medians array<double>",
    )


class _AreaMatrix:
    """The strips of one tile and time block as a station-by-time matrix, `values`, with NaN for missing data."""

    def __init__(self, rows: pa.Table, radius_m: int) -> None:
        self.rows = rows
        self.station_of = (
            rows["id"].combine_chunks().dictionary_encode().indices.to_numpy()
        )
        _, self.strip_of = np.unique(rows["strip"].to_numpy(), return_inverse=True)
        strips = as_matrix(rows["values"])
        self.shape = (
            self.station_of.max() + 1,
            self.strip_of.max() + 1,
            strips.shape[1],
        )
        grid = np.full(self.shape, np.nan)
        grid[self.station_of, self.strip_of] = strips
        self.values = grid.reshape(len(grid), -1)

        _, first_row_indices = np.unique(self.station_of, return_index=True)
        self.points = np.column_stack(
            [rows[axis].to_numpy()[first_row_indices] for axis in AXES]
        )
        self.heights = rows["height"].to_numpy()[first_row_indices]
        self.at_home = rows["at_home"].to_numpy()[first_row_indices]
        # Chord length below which the great-circle distance rounds to at most the radius.
        self.reach = (
            2 * EARTH_RADIUS_M * math.sin((radius_m + 0.5) / (2 * EARTH_RADIUS_M))
        )

    def neighbourhoods(
        self,
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """Split the tile's own stations into spatial clusters and yield (members, core, fringe, mask) for each.

        `core` stations are within the radius of every member. `mask` marks which `fringe` stations are within
        the radius of each member. A station counts as being within its own radius.
        """
        all_stations = np.arange(len(self.points))
        stack = (
            [(all_stations[self.at_home], all_stations[:0], all_stations)]
            if self.at_home.any()
            else []
        )
        while stack:
            members, core, fringe = stack.pop()
            coords = self.points[members]
            extent = np.ptp(coords, axis=0)
            bounding_radius = np.linalg.norm(extent) / 2
            centre_distances = np.linalg.norm(
                self.points[fringe] - (coords.min(axis=0) + extent / 2), axis=1
            )
            is_core = centre_distances + bounding_radius < self.reach
            core = np.concatenate([core, fringe[is_core]])
            fringe = fringe[
                ~is_core & (centre_distances - bounding_radius < self.reach)
            ]
            if len(members) * len(fringe) <= MASK_PAIRS:
                yield members, core, fringe, np.linalg.norm(
                    coords[:, None] - self.points[fringe], axis=2
                ) < self.reach
            else:
                sorted_members = members[np.argsort(coords[:, extent.argmax()])]
                stack += [
                    (half, core, fringe) for half in np.array_split(sorted_members, 2)
                ]

    def result(self, wanted: np.ndarray, **matrices: np.ndarray) -> pa.Table:
        """Return the strips with any true entry in the `wanted` mask, adding an array column for each of `matrices`."""
        row_mask = self._by_strip(wanted).any(axis=1)
        table = self.rows.select(["id", "strip", "values"]).filter(row_mask)
        for name, matrix in matrices.items():
            table = table.append_column(
                name, as_arrays(self._by_strip(matrix)[row_mask])
            )
        return table

    def _by_strip(self, matrix: np.ndarray) -> np.ndarray:
        return matrix.reshape(self.shape)[self.station_of, self.strip_of]


def _apply_by_area(
    strips_df: DataFrame,
    tiling: Tiling,
    compare: Callable[[_AreaMatrix], pa.Table],
    extra_schema: str,
) -> DataFrame:
    return _apply_to_tiled_strips(
        strips_df.join(tiling.members, "id"), tiling.radius_m, compare, extra_schema
    )


def _apply_to_tiled_strips(
    tiled_df: DataFrame,
    radius_m: int,
    compare: Callable[[_AreaMatrix], pa.Table],
    extra_schema: str,
) -> DataFrame:
    return (
        tiled_df.withColumn(
            "block", expr("floor(strip / greatest(block_values div size(values), 1))")
        )
        .groupBy(*_TILE_COLUMNS, "block")
        .applyInArrow(
            lambda rows: compare(_AreaMatrix(rows, radius_m)),
            f"id string, {_STRIP_SCHEMA}, {extra_schema}",
        )
    )


def _compute_area_means(area: _AreaMatrix) -> pa.Table:
    # Stack values and non-NaN indicators so a single matrix product yields both sums and counts.
    terms = np.hstack([np.nan_to_num(area.values), ~np.isnan(area.values)])
    totals = np.zeros_like(terms)
    for members, core, fringe, mask in area.neighbourhoods():
        totals[members] = (
            terms[core].sum(axis=0) + mask @ terms[fringe] - terms[members]
        )
    sums, counts = np.hsplit(totals, 2)
    means = sums / np.where(counts > 0, counts, np.nan)
    return area.result(counts > 0, n_neighbours=counts.astype(np.int32), means=means)


def _compute_area_maxima(area: _AreaMatrix) -> pa.Table:
    values = np.nan_to_num(area.values, nan=-np.inf)
    maxima = np.full(area.values.shape, np.nan)
    for members, core, fringe, mask in area.neighbourhoods():
        for time_step, step_values in enumerate(values.T):
            core_max = step_values[core].max(initial=-np.inf)
            maxima[members, time_step] = np.where(
                mask, step_values[fringe], -np.inf
            ).max(axis=1, initial=core_max)
    return area.result(
        np.isfinite(maxima), maxima=np.where(np.isfinite(maxima), maxima, np.nan)
    )


def _find_area_outliers(
    area: _AreaMatrix, lapse_rate: float, tolerance: float, min_neighbours: int
) -> pa.Table:
    sea_level_values = area.values + lapse_rate * area.heights[:, None]
    counts = np.zeros(area.values.shape, np.int32)
    medians = np.full(area.values.shape, np.nan)
    for members, core, fringe, mask in area.neighbourhoods():
        lower_bound, upper_bound = _median_bounds(
            sea_level_values[core], sea_level_values[fringe], min_neighbours
        )
        member_values = sea_level_values[members]
        is_candidate = (member_values - lower_bound >= tolerance) | (
            upper_bound - member_values >= tolerance
        )
        for index in np.flatnonzero(is_candidate.any(axis=1)):
            station = members[index]
            times = np.flatnonzero(is_candidate[index])
            neighbours = np.concatenate([core, fringe[mask[index]]])
            height_correction = lapse_rate * (
                area.heights[neighbours] - area.heights[station]
            )
            adjusted = (
                area.values[np.ix_(neighbours, times)] + height_correction[:, None]
            )
            adjusted[neighbours == station] = np.nan
            counts[station, times] = _count_non_nan(adjusted)
            medians[station, times] = _values_at_rank(
                np.sort(adjusted, axis=0), (counts[station, times] - 1) // 2
            )
    is_outlier = (counts >= min_neighbours) & (
        np.abs(area.values - medians) >= tolerance
    )
    return area.result(
        is_outlier, n_neighbours=counts, medians=np.where(is_outlier, medians, np.nan)
    )


def _median_bounds(
    core: np.ndarray, fringe: np.ndarray, min_neighbours: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return lower and upper bounds on any member's neighbour median at each time step.

    Values close to both bounds can skip the exact median. The bounds hold because half of a member's neighbours
    lie on each side of the median, and its neighbours include every core station except itself.
    """
    sorted_values = np.sort(np.vstack([core, fringe]), axis=0)
    rank = (np.maximum(_count_non_nan(core) - 1, min_neighbours) - 1) // 2
    return _values_at_rank(sorted_values, rank), _values_at_rank(
        sorted_values, _count_non_nan(sorted_values) - 1 - rank
    )


def _count_non_nan(values: np.ndarray) -> np.ndarray:
    return (~np.isnan(values)).sum(axis=0)


def _values_at_rank(sorted_values: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    return sorted_values[
        np.clip(ranks, 0, len(sorted_values) - 1), np.arange(sorted_values.shape[1])
    ]
