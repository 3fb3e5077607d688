"""Finds all near-duplicate embeddings with a subspace similarity join based on the pigeonhole principle.

Two unit vectors with a cosine similarity of at least t have a squared distance of at most 2 - 2t. If their
coordinates are split into n equal blocks, the squared distance in at least one block is at most (2 - 2t) / n. A
random rotation first spreads the variance evenly, so unrelated vectors rarely meet this bound. A low-dimensional
range join on each block generates candidate pairs, which are then verified on the full vectors.

Spark partitions each label's vectors into overlapping cells by the signs of a block's coordinates, and each task
self-joins one cell using a k-d tree. A pair is counted only in the first block and cell in which it matches, so tasks
can return link counts instead of pairs. Identical vectors are deduplicated before the join. A cell that is still
oversized, e.g. because of many near-duplicates, is split into tiles that are compared pairwise.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, field
from statistics import NormalDist

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    isnotnull,
    least,
    lit,
    log,
    pmod,
    posexplode,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from stationflow.llm.arrays import union_pairs
from stationflow.llm.vectors import to_float64_matrix, is_valid_vector, l2_normalize
from stationflow.operators.components import connected_components
from stationflow.operators.joins import broadcast_if_small, skew_join
from stationflow.operators.matrices import as_arrays
from stationflow.runtime import materialize

BLOCK_DIMS = 8
LEAF_ROWS = 96

# Rotated coordinates are quantized to integer multiples of 1 / GRID. Their distances then have no rounding error,
# so all tasks agree on the block in which a pair is counted.
GRID = 1 << 20

_CELL_KEYS = ["label", "dims", "block", "cell"]
_LINKS_SCHEMA = (
    "digest struct<high: long, low: long>, vec_id long, n_links long, reaches long"
)


def find_near_duplicates(
    embeddings: DataFrame,
    threshold: float = 0.98,
    cell_rows: int = 20_000,
    seed: int = 0,
) -> DataFrame:
    """Link and cluster vectors with the same `label` and a cosine similarity of at least `threshold`.

    Returns one row per input row with `vec_id`, `n_links` (number of other rows linked directly), `component_id` (the
    smallest vec_id in the connected component) and `kept` (whether vec_id equals component_id). The result is exact
    regardless of the rotation `seed` and of `cell_rows`, the target number of rows per task.

    A row has no links if its vec_id or label is null, or if its vector is null, empty, zero or contains a null or
    non-finite value. Vectors of different lengths are never linked. Duplicate rows are linked to each other.
    """
    if not 0 < threshold < 1:
        raise ValueError("threshold must lie between 0 and 1")
    join = _SubspaceJoin(threshold, seed)
    is_valid = is_valid_vector("embedding") & isnotnull("label") & isnotnull("vec_id")
    digest = struct(
        xxhash64("label", "embedding").alias("high"),
        xxhash64("embedding", "label").alias("low"),
    )
    df = embeddings.select(col("vec_id").cast("long"), "label", "embedding")
    df = df.withColumn("digest", when(is_valid, digest))
    distinct = df.dropna(subset="digest").groupBy("label", "embedding", "digest")
    distinct = materialize(
        distinct.agg(F.min("vec_id").alias("vec_id"), count("*").alias("copies"))
    )

    tile_pairs = _assign_tile_pairs(
        _assign_cells(distinct, join, cell_rows), cell_rows
    ).groupBy(*_CELL_KEYS, "low_tile", "high_tile")
    links = materialize(
        tile_pairs.applyInArrow(lambda table: join.links(table), _LINKS_SCHEMA)
    )
    duplicate_links = distinct.select(
        "digest", "vec_id", (col("copies") - 1).alias("n_links")
    )
    link_counts = duplicate_links.union(links.drop("reaches")).groupBy("digest")
    link_counts = link_counts.agg(
        F.min("vec_id").alias("node"), F.sum("n_links").alias("n_links")
    )
    link_counts = link_counts.join(
        connected_components(links.select("vec_id", "reaches")), "node", "left"
    )

    component = coalesce("component", "node", "vec_id")
    return skew_join(
        df.select("vec_id", "digest"), link_counts, "digest", "left"
    ).select(
        "vec_id",
        coalesce("n_links", lit(0)).alias("n_links"),
        component.alias("component_id"),
        component.eqNullSafe(col("vec_id")).alias("kept"),
    )


@dataclass(frozen=True)
class _SubspaceJoin:
    """Executor-side steps of the subspace join."""

    threshold: float
    seed: int
    _rotations: dict[int, np.ndarray] = field(default_factory=dict)

    def with_sides(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Append the per-block `must` and `may` bitmasks from `_sides` to each row."""
        for batch in batches:
            lengths = pc.list_value_length(batch["embedding"])
            for dims in lengths.unique():
                rows = batch.filter(pc.equal(lengths, dims))
                must_bits, may_bits = self._sides(
                    self._blocks(l2_normalize(to_float64_matrix(rows["embedding"]))),
                    dims.as_py(),
                )
                yield rows.append_column("must", as_arrays(must_bits)).append_column(
                    "may", as_arrays(may_bits)
                )

    def links(self, table: pa.Table) -> pa.Table:
        """Return the link count and local component root of each vector that has links within the cell."""
        table = table.sort_by([("tile", "ascending"), ("vec_id", "ascending")])
        dims, block, cell, cut_bits = (
            table[name][0].as_py() for name in ("dims", "block", "cell", "cut_bits")
        )
        unit_vectors = l2_normalize(to_float64_matrix(table["embedding"]))
        copies = table["copies"].to_numpy()
        blocks = self._blocks(unit_vectors)
        radius = self._radius(dims)
        min_cells = self._sides(blocks, dims)[0][:, block] & cut_bits
        tiles = table["tile"].to_numpy()
        low_tile_idx, high_tile_idx = (
            np.flatnonzero(tiles == table[name][0].as_py())
            for name in ("low_tile", "high_tile")
        )

        n_links = np.zeros(len(table), np.int64)
        roots = np.arange(len(table))
        for left_idx, right_idx, is_match in _range_join(
            np.ascontiguousarray(blocks[:, block]), low_tile_idx, high_tile_idx, radius
        ):
            is_match &= min_cells[left_idx, None] | min_cells[right_idx] == cell
            for prev_block in range(block):
                is_match &= ~_is_within_radius(
                    blocks[left_idx, prev_block], blocks[right_idx, prev_block], radius
                )
            if is_match.any():
                is_match &= (
                    unit_vectors[left_idx] @ unit_vectors[right_idx].T >= self.threshold
                )
                n_links[left_idx] += is_match @ copies[right_idx]
                n_links[right_idx] += copies[left_idx] @ is_match
                match_rows, match_cols = np.nonzero(is_match)
                union_pairs(roots, left_idx[match_rows], right_idx[match_cols])

        digests = table["digest"].cast(
            pa.struct({"high": pa.int64(), "low": pa.int64()})
        )
        columns = {
            "digest": digests,
            "vec_id": table["vec_id"],
            "n_links": n_links,
            "reaches": table["vec_id"].take(roots),
        }
        return pa.table(columns).filter(n_links > 0)

    def _blocks(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Rotate and quantize the vectors into an array indexed by (vector, block, coordinate)."""
        dims = unit_vectors.shape[1]
        if dims not in self._rotations:
            gaussian = np.random.default_rng(self.seed).normal(
                size=(_n_blocks(dims) * BLOCK_DIMS, dims)
            )
            self._rotations[dims] = np.rint(np.linalg.qr(gaussian).Q.T * GRID)
        return np.rint(
            np.rint(unit_vectors * GRID) @ self._rotations[dims] / GRID
        ).reshape(len(unit_vectors), -1, BLOCK_DIMS)

    def _radius(self, dims: int) -> int:
        """Return the per-block search radius, padded by the worst-case quantization error."""
        max_error = 2 * math.sqrt(BLOCK_DIMS) * (math.sqrt(dims) + 1)
        return math.ceil(
            GRID * math.sqrt((2 - 2 * self.threshold) / _n_blocks(dims)) + max_error
        )

    def _sides(self, blocks: np.ndarray, dims: int) -> tuple[np.ndarray, np.ndarray]:
        """Return two bitmasks per block: the coordinates that must be, and that may be, on the positive side of 0.

        The two sides overlap by the radius, so vectors within the radius always share a side.
        """
        margin = self._radius(dims) / 2
        bits = 1 << np.arange(BLOCK_DIMS)
        return (blocks > margin) @ bits, (blocks > -margin) @ bits


def _n_blocks(dims: int) -> int:
    return math.ceil(dims / BLOCK_DIMS)


def _assign_cells(vectors: DataFrame, join: _SubspaceJoin, cell_rows: int) -> DataFrame:
    """Explode each vector into one row per `block` and `cell` it is in. Larger labels split on more coordinates."""
    fraction_per_split = NormalDist().cdf(
        math.sqrt((2 - 2 * join.threshold) * BLOCK_DIMS) / 2
    )
    n_splits = least(
        ceil(log(cell_rows / col("count")) / math.log(fraction_per_split)),
        lit(BLOCK_DIMS),
    )
    large_labels = vectors.groupBy("label").count().filter(col("count") > cell_rows)
    split_masks = large_labels.select(
        "label", (F.pow(2, n_splits).cast("long") - 1).alias("cut_bits")
    )

    schema = vectors.selectExpr(
        "*", "array(0L) AS must", "array(0L) AS may"
    ).schema.toNullable()
    with_masks = vectors.mapInArrow(join.with_sides, schema).join(
        broadcast_if_small(split_masks), "label", "left"
    )
    blocks = with_masks.fillna({"cut_bits": 0}).select(
        "*", posexplode("must").alias("block", "lowest")
    )
    cells = expr(
        "filter(sequence(0, cut_bits), c -> (lowest & cut_bits & ~c) = 0 AND (c & ~may[block]) = 0)"
    )
    return blocks.select(
        *vectors.columns,
        size("embedding").alias("dims"),
        "cut_bits",
        "block",
        explode(cells).alias("cell"),
    )


def _assign_tile_pairs(members: DataFrame, cell_rows: int) -> DataFrame:
    """Assign each cell member to a `tile` and replicate it for every tile pair that includes that tile."""
    tile_counts = members.groupBy(_CELL_KEYS).agg(
        F.round(count("*") / cell_rows).cast("long").alias("n_tiles")
    )
    tiled = members.join(
        broadcast_if_small(tile_counts.filter("n_tiles > 1")), _CELL_KEYS, "left"
    ).fillna({"n_tiles": 1})
    tiled = tiled.withColumn("tile", pmod(xxhash64("digest"), "n_tiles"))
    paired = tiled.withColumn("partner", explode(sequence(lit(0), col("n_tiles") - 1)))
    pair_columns = {
        "low_tile": least("tile", "partner"),
        "high_tile": greatest("tile", "partner"),
    }
    return paired.withColumns(pair_columns).drop("n_tiles", "partner")


def _range_join(
    points: np.ndarray, left_idx: np.ndarray, right_idx: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield (left indices, right indices, match mask) for pairs within the radius with left index < right index.

    The left points are recursively split at the median of their widest dimension, and each half prunes the right
    points to those within the radius of its bounding box.
    """
    if not len(left_idx) or not len(right_idx):
        return
    left_points = points[left_idx]
    box_min = left_points.min(axis=0)
    box_max = left_points.max(axis=0)
    deltas = points[right_idx]
    deltas -= deltas.clip(box_min, box_max)
    right_idx = right_idx[np.einsum("ij,ij->i", deltas, deltas) <= radius**2]
    if len(left_idx) > LEAF_ROWS:
        for half in np.array_split(
            left_idx[np.argsort(left_points[:, np.argmax(box_max - box_min)])], 2
        ):
            yield from _range_join(points, half, right_idx, radius)
    elif (
        is_match := _is_within_radius(left_points, points[right_idx], radius)
        & (left_idx[:, None] < right_idx)
    ).any():
        row_mask = is_match.any(axis=1)
        col_mask = is_match.any(axis=0)
        yield left_idx[row_mask], right_idx[col_mask], is_match[row_mask][:, col_mask]


def _is_within_radius(left: np.ndarray, right: np.ndarray, radius: int) -> np.ndarray:
    left_sq_norms = np.einsum("ij,ij->i", left, left)
    right_sq_norms = np.einsum("ij,ij->i", right, right)
    return 2 * left @ right.T >= (left_sq_norms - radius**2)[:, None] + right_sq_norms
