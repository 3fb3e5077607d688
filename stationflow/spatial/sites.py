"""Cluster catalog entries into sites: connected components of nearby stations that represent one physical place.

Position and height are bucketed into grid cells small enough that all stations in a cell are linked. Each cell
becomes one graph node, so a single link between two cells is enough to connect them.
"""

import math
from dataclasses import dataclass
from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, floor, least, struct

from stationflow.functions.geo import (
    AXES,
    to_cartesian,
    explode_grid_indices,
    has_position,
    length,
    chord_to_arc_metres,
)
from stationflow.functions.numbers import truncate_to_whole
from stationflow.operators.components import connected_components
from stationflow.operators.joins import skew_join
from stationflow.runtime import materialize

LINK_DISTANCE_M = 1000
LINK_HEIGHT_M = 50

# Two bounding boxes are compared point by point only if one of them has at most this many points.
MAX_BRUTE_FORCE_POINTS = 16

_DIMENSIONS = (*AXES, "level")


@dataclass(frozen=True)
class _LinkThresholds:
    """Maximum distance and height difference at which two points are linked."""

    distance_m: int
    height_m: int

    def cell(self, depth: int) -> Column:
        """Return the grid cell of `point`. Each `depth` level halves the cell size in every dimension."""
        cell_sizes = [self.distance_m / math.sqrt(3)] * len(AXES) + [self.height_m + 1]
        return array(
            *[
                floor(col(f"point.{dim}") / size * 2**depth)
                for dim, size in zip(_DIMENSIONS, cell_sizes)
            ]
        )

    def holds(self, left: str, right: str) -> Column:
        """Check whether the points in the two named columns are within the thresholds."""
        return self._spans(
            [expr(f"abs({left}.{dim} - {right}.{dim})") for dim in _DIMENSIONS]
        )

    def may_hold(self) -> Column:
        """Check whether bounding boxes `a` and `b` are close enough that their points could be linked."""
        gaps = [
            f"greatest(a.low.{dim} - b.high.{dim}, b.low.{dim} - a.high.{dim}, 0)"
            for dim in _DIMENSIONS
        ]
        return self._spans([expr(gap) for gap in gaps])

    def _spans(self, offsets: list[Column]) -> Column:
        *axis_offsets, height_offset = offsets
        return (height_offset <= self.height_m) & (
            chord_to_arc_metres(length(axis_offsets)) <= self.distance_m
        )


def assign_station_sites(
    stations: DataFrame,
    distance_m: int = LINK_DISTANCE_M,
    height_m: int = LINK_HEIGHT_M,
) -> DataFrame:
    """Assign each station a `site_id` (the minimum station id in its site) and the site's station count.

    Two stations are linked if they lie within `distance_m` and their whole-metre heights within `height_m`.
    A station without a position or height forms its own site.
    """
    thresholds = _LinkThresholds(distance_m, height_m)
    coordinates = {**to_cartesian(), "level": truncate_to_whole(col("height"))}
    positioned = (
        stations.filter(has_position())
        .select(
            "id",
            struct(*[value.alias(dim) for dim, value in coordinates.items()]).alias(
                "point"
            ),
        )
        .filter("point.level IS NOT NULL")
        .withColumn("cell", thresholds.cell(0))
    )
    nodes = positioned.groupBy("cell").agg(F.min("id").alias("node"))
    members = materialize(
        skew_join(positioned, nodes, "cell").select("id", "node", "point")
    )
    components = connected_components(
        _find_linked_cells(members.select("node", "point").distinct(), thresholds)
    )

    labels = skew_join(members, components, "node", "left")
    sites = stations.join(labels, "id", "left").selectExpr(
        "id", "coalesce(component, node, id) AS site_id"
    )
    site_sizes = sites.groupBy("site_id").agg(F.count("*").alias("n_stations"))
    return skew_join(sites, site_sizes, "site_id").select("id", "site_id", "n_stations")


def _find_linked_cells(points: DataFrame, thresholds: _LinkThresholds) -> DataFrame:
    """Return the pairs of cells that have at least one link between them.

    Two dense boxes are never compared point by point. One sample point from each is tested; if those are not
    linked, both boxes are subdivided and the sub-boxes still within range are checked in the next iteration.
    """
    edge_columns = [col("a.node").alias("one"), col("b.node").alias("other")]
    is_dense = least("a.size", "b.size") > MAX_BRUTE_FORCE_POINTS
    pairs = _find_adjacent_boxes(
        _build_bounding_boxes(points, thresholds, 0), thresholds
    )
    edges = []
    for depth in count():
        pairs = materialize(
            pairs.filter(thresholds.may_hold()).select(*edge_columns, "a", "b")
        )
        point_pairs = _expand_box_pairs(
            pairs.filter(~is_dense), points.select(thresholds.cell(depth), "point")
        )
        sample_edges = pairs.filter(
            is_dense & thresholds.holds("a.sample", "b.sample")
        ).select("one", "other")
        edges.append(
            point_pairs.filter(thresholds.holds("a", "b"))
            .select("one", "other")
            .union(sample_edges)
        )

        if pairs.filter(is_dense).isEmpty():
            return reduce(DataFrame.union, edges)
        unresolved_pairs = skew_join(
            pairs.filter(is_dense), edges[-1].distinct(), ["one", "other"], "left_anti"
        )
        sub_boxes = _build_bounding_boxes(points, thresholds, depth + 1).selectExpr(
            "transform(box.cell, n -> shiftright(n, 1))", "box"
        )
        pairs = _expand_box_pairs(unresolved_pairs, sub_boxes)


def _build_bounding_boxes(
    points: DataFrame, thresholds: _LinkThresholds, depth: int
) -> DataFrame:
    """Build one `box` per non-empty cell, with its point count, min and max corners and a sample point."""
    boxes = points.groupBy("node", thresholds.cell(depth).alias("cell")).agg(
        F.count("*").alias("size"),
        struct(*[F.min(f"point.{dim}").alias(dim) for dim in _DIMENSIONS]).alias("low"),
        struct(*[F.max(f"point.{dim}").alias(dim) for dim in _DIMENSIONS]).alias(
            "high"
        ),
        F.min("point").alias("sample"),
    )
    return boxes.select(struct("*").alias("box"))


def _find_adjacent_boxes(boxes: DataFrame, thresholds: _LinkThresholds) -> DataFrame:
    """Find candidate box pairs `a` and `b` by self-joining on a coarse grid with few cells per block."""
    radii = dict(
        zip(
            _DIMENSIONS,
            [thresholds.distance_m + 1] * len(AXES) + [thresholds.height_m + 1],
        )
    )
    left = boxes.withColumnRenamed("box", "a")
    right = boxes.withColumnRenamed("box", "b")
    for dim, radius in radii.items():
        # A box is narrower than the search radius, so a linked box's low corner is at most two radii below.
        low = col(f"a.low.{dim}") - 2 * radius
        high = col(f"a.high.{dim}") + radius
        block_size = 4 * radius
        left = left.withColumn(dim, explode_grid_indices(low, high, block_size))
        right = right.withColumn(dim, floor(col(f"b.low.{dim}") / block_size))
    return left.join(right, list(_DIMENSIONS)).filter("a.node < b.node")


def _expand_box_pairs(pairs: DataFrame, contents: DataFrame) -> DataFrame:
    """Expand boxes `a` and `b` into the cross product of their contents, given as (cell, content) rows."""
    for side in ("a", "b"):
        keyed = pairs.withColumn("cell", col(f"{side}.cell")).drop(side)
        pairs = skew_join(keyed, contents.toDF("cell", side), "cell")
    return pairs
