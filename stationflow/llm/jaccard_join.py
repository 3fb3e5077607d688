"""Clusters documents with similar sets of word n-grams, using an exact similarity join on PartEnum signatures.

1. Count the signatures of all documents. Each signature that occurs more than once maps to a candidate group
   identified by one of its documents, so the many signatures shared by near-duplicates yield only a few groups.
2. Apply prefix filtering. A similar document can lack only a bounded number of a document's signatures, so the two
   must share one of its rarest, and it is assigned to those groups only. Most documents have enough unique
   signatures to need no group.
3. Compare the sets within each group exactly, and merge the resulting links into connected components.

A task returns at most one link per input document, never all pairs. A group too large for one task is first linked
within random tiles, which resolves a large cluster of duplicates in linear time. Any member still outside the
group's largest component is then compared with all other members.
"""

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    try_divide,
    when,
    xxhash64,
)

from stationflow.llm import partenum, shards
from stationflow.llm.arrays import (
    ArrowArray,
    to_list_array,
    lengths_to_offsets,
    lengths_to_row_indices,
    find_indices,
    concat_ranges,
    run_offsets,
    union_pairs,
)
from stationflow.llm.parcels import (
    ROUTING_SCHEMA,
    combine_key_parts,
    pack_parcels,
    build_short_keys,
    unpack_parcels,
)
from stationflow.llm.words import WordSpans, rolling_hashes, encode_utf8
from stationflow.operators.components import connected_components
from stationflow.operators.joins import broadcast_if_small, skew_join
from stationflow.runtime import ScratchTable, materialize

# Fixed per-member overhead added to its shingle count. This also bounds the number of members in a tile.
MEMBER_WEIGHT = 300
MATRIX_CELLS = 1 << 22

_SIGNATURES_SCHEMA = (
    f"{ROUTING_SCHEMA}, key array<int>, count array<int>, first_rank array<smallint>"
)
_SHARED_SIGNATURES_SCHEMA = (
    f"{ROUTING_SCHEMA}, key array<int>, count array<int>, group array<long>"
)
_CANDIDATES_SCHEMA = "doc_id long, n_shingles long, groups array<long>, text string"


def find_similar_documents(
    documents: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    shard_bytes: int = 8 * shards.MIB,
    tile_shingles: int = 400_000,
) -> DataFrame:
    """Link and cluster documents whose shingle sets have a Jaccard similarity of at least `threshold`.

    A shingle is `shingle_words` consecutive ASCII-lowercased words, or all words of a shorter text. Returns one row
    per input row with `doc_id`, `n_shingles`, `component_id` (the smallest doc_id in the connected component) and
    `kept` (whether doc_id equals component_id). There are no false negatives; shingles are compared by 64-bit hash.

    Null or blank texts have no shingles and no links, and long texts are not truncated. Rows with the same doc_id
    share a component. A row with a null doc_id has no component and is kept.
    """
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "shingle_words must be positive, and threshold above 0 and at most 1"
        )
    sharded, n_shards = shards.assign_shards(
        documents.select(col("doc_id").cast("long"), "text"), shard_bytes
    )
    join = _JaccardJoin(
        shingle_words,
        Fraction(threshold).limit_denominator(1_000_000),
        n_shards,
        tile_shingles,
    )
    group_by = partial(shards.grouped, n_groups=n_shards)
    corpus = group_by(sharded, "shard")

    signatures = corpus.applyInArrow(
        lambda shard: join.signatures(shard), _SIGNATURES_SCHEMA
    )
    shared_signatures = group_by(
        group_by(signatures, "bucket").applyInArrow(
            _find_shared_signatures, _SHARED_SIGNATURES_SCHEMA
        ),
        "shard",
    )
    with_groups = corpus.cogroup(shared_signatures).applyInArrow(
        lambda shard, parcels: join.candidates(shard, parcels), _CANDIDATES_SCHEMA
    )
    # Assign tiles by a persisted row ID, because any number of rows may share a doc_id.
    candidates = ScratchTable(
        with_groups.withColumn("number", monotonically_increasing_id())
    )
    weight = (col("n_shingles") + MEMBER_WEIGHT).alias("weight")
    members = candidates.rows.select(
        explode("groups").alias("group"), "number", "doc_id", "text", weight
    )
    clustered = _with_component(
        candidates.rows.select("doc_id", "n_shingles"),
        _find_connected_components(members, join),
    )
    result = materialize(clustered.withColumn("kept", expr("doc_id <=> component_id")))
    candidates.drop()
    return result


def drop_similar(
    documents: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Drop the near-duplicates identified by `find_similar_documents`, preserving all input columns."""
    duplicate_ids = (
        find_similar_documents(documents, shingle_words, threshold)
        .filter("NOT kept")
        .select("doc_id")
    )
    return documents.join(broadcast_if_small(duplicate_ids), "doc_id", "left_anti").to(
        documents.schema
    )


@dataclass(frozen=True)
class _JaccardJoin:
    """Executor-side steps of the Jaccard similarity join."""

    shingle_words: int
    threshold: Fraction
    n_buckets: int
    tile_weight: int

    def signatures(self, shard: pa.Table) -> pa.Table:
        """Return a shard's distinct signatures, each with its count and the in-shard rank of its first document."""
        _, signatures, keys = self._sign(shard)
        ranks = np.unique(shard["doc_id"].fill_null(0).to_numpy(), return_inverse=True)[
            1
        ]
        order = np.argsort(keys)
        keys = keys[order]
        ranks = np.repeat(ranks[signatures.owners], signatures.lengths)[order]
        offsets = run_offsets(keys)
        keys = keys[offsets[:-1]]
        return pack_parcels(
            shard["shard"][0].as_py(),
            keys >> 32,
            key=keys.astype(np.int32),
            count=np.diff(offsets).astype(np.int32),
            first_rank=np.minimum.reduceat(ranks, offsets[:-1]).astype(np.int16),
        )

    def candidates(self, shard: pa.Table, shared_parcels: pa.Table) -> pa.Table:
        """Return each document in a shard with the groups of its rarest signatures; `text` is null if it has none."""
        (sizes, signatures, keys), shared = self._sign(shard), unpack_parcels(
            shared_parcels
        )
        shared_idx = find_indices(keys, combine_key_parts(shared.bucket, shared.key))
        sig_set_idx = lengths_to_row_indices(signatures.lengths)
        prefix_lengths = (
            signatures.max_unshared
            + 1
            - np.bincount(sig_set_idx[shared_idx < 0], minlength=len(signatures.owners))
        )

        # Prefix filtering requires the same signature order for all documents: by count, then by key.
        positions = np.flatnonzero(
            (shared_idx >= 0) & (prefix_lengths[sig_set_idx] > 0)
        )
        positions = positions[
            np.lexsort(
                (
                    keys[positions],
                    shared.count[shared_idx[positions]],
                    sig_set_idx[positions],
                )
            )
        ]
        positions = positions[
            concat_ranges(0, np.diff(run_offsets(sig_set_idx[positions])))
            < prefix_lengths[sig_set_idx[positions]]
        ]

        doc_idx = signatures.owners[sig_set_idx[positions]]
        groups = shared.group[shared_idx[positions]]
        order = np.lexsort((groups, doc_idx))
        distinct_idx = order[run_offsets(doc_idx[order], groups[order])[:-1]]
        n_groups = np.bincount(doc_idx[distinct_idx], minlength=len(shard))
        return pa.table(
            {
                "doc_id": shard["doc_id"],
                "n_shingles": sizes,
                "groups": to_list_array(
                    groups[distinct_idx], lengths_to_offsets(n_groups)
                ),
                "text": pc.if_else(n_groups > 0, shard["text"], None),
            }
        )

    def links(self, members: pa.Table) -> pa.Table:
        """Compare all pairs of sets within each tile, and link each member to its component root in that tile."""
        members = members.sort_by(
            [(name, "ascending") for name in ("group", "tile", "doc_id")]
        )
        shingles, sizes = self._shingles(members["text"])
        offsets = lengths_to_offsets(sizes)
        roots = np.arange(len(members))
        numerator, denominator = self.threshold.as_integer_ratio()
        for start, end in pairwise(
            run_offsets(members["group"].to_numpy(), members["tile"].to_numpy())
        ):
            local_sizes = sizes[start:end]
            local_roots = np.arange(end - start)
            intersections = _compute_intersection_sizes(
                shingles[offsets[start] : offsets[end]], local_sizes
            )
            for chunk in np.array_split(
                np.arange(end - start),
                math.ceil(intersections.size * 16 / MATRIX_CELLS),
            ):
                unions = local_sizes[chunk, None] + local_sizes - intersections[chunk]
                match_rows, match_cols = np.nonzero(
                    np.int64(denominator) * intersections[chunk] >= numerator * unions
                )
                union_pairs(local_roots, chunk[match_rows], match_cols)
            roots[start:end] = start + local_roots
        doc_ids = members["doc_id"].to_numpy()
        return pa.table({"doc_id": doc_ids, "reaches": doc_ids[roots]}).filter(
            doc_ids != doc_ids[roots]
        )

    def _sign(
        self, shard: pa.Table
    ) -> tuple[np.ndarray, partenum.Signatures, np.ndarray]:
        """Return every row's shingle count, plus the signatures and signature keys of rows with a doc_id."""
        shingles, sizes = self._shingles(shard["text"])
        has_id = shard["doc_id"].is_valid().to_numpy()
        signatures = partenum.compute_signatures(
            shingles[np.repeat(has_id, sizes)], sizes * has_id, self.threshold
        )
        return sizes, signatures, build_short_keys(signatures.hashes, self.n_buckets)

    def _shingles(self, texts: ArrowArray) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct shingle hashes concatenated into one array, and the count per text."""
        words = WordSpans.of([text.lower() for text in encode_utf8(texts)])
        padding = self.shingle_words - 1
        counts = words.counts
        starts = lengths_to_offsets(counts + padding)
        padded = np.zeros(starts[-1], np.uint64)
        padded[concat_ranges(starts[:-1], counts)] = words.hashes()

        counts = np.maximum(counts - padding, counts > 0)
        hashes = rolling_hashes(padded, self.shingle_words)[
            concat_ranges(starts[:-1], counts)
        ]
        doc_idx = lengths_to_row_indices(counts)
        for start, end in pairwise(lengths_to_offsets(counts).tolist()):
            hashes[start:end].sort()
        distinct_idx = run_offsets(doc_idx, hashes)[:-1]
        return hashes[distinct_idx], np.bincount(
            doc_idx[distinct_idx], minlength=len(counts)
        )


def _find_shared_signatures(parcels: pa.Table) -> pa.Table:
    """Return the signatures in a bucket that occur more than once, with their corpus-wide count and group."""
    entries = unpack_parcels(parcels)
    key_idx = find_indices(entries.key, entries.key)
    counts = np.bincount(key_idx, entries.count)[key_idx]
    groups = entries.shard << 16 | entries.first_rank.view(np.uint16)
    np.minimum.at(groups, key_idx, groups.copy())
    is_shared = counts > 1
    return pack_parcels(
        entries.shard[is_shared],
        entries.bucket[is_shared],
        key=entries.key[is_shared],
        count=np.minimum(counts[is_shared], np.iinfo(np.int32).max).astype(np.int32),
        group=groups[key_idx[is_shared]],
    )


def _compute_intersection_sizes(elements: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Compute the intersection size of each pair of different sets, using incidence matrix products."""
    element_idx = find_indices(elements, elements)
    is_shared = np.bincount(element_idx) > 1
    rows = lengths_to_row_indices(sizes)[is_shared[element_idx]]
    columns = lengths_to_offsets(is_shared)[element_idx[is_shared[element_idx]]]
    intersections = np.zeros((len(sizes), len(sizes)), np.int32)
    n_columns = is_shared.sum()
    chunk_size = max(MATRIX_CELLS // len(sizes), 1)
    for start in range(0, n_columns, chunk_size):
        incidence = np.zeros(
            (len(sizes), min(chunk_size, n_columns - start)), np.float32
        )
        in_chunk = (start <= columns) & (columns < start + chunk_size)
        incidence[rows[in_chunk], columns[in_chunk] - start] = 1
        np.add(
            intersections, incidence @ incidence.T, out=intersections, casting="unsafe"
        )
    return intersections


def _find_connected_components(members: DataFrame, join: _JaccardJoin) -> DataFrame:
    """Compute the connected components of all links within the candidate groups."""
    group_stats = materialize(
        members.groupBy("group").agg(
            F.sum("weight").alias("weight"), count("*").alias("size")
        )
    )
    oversized_groups = group_stats.select(
        "group", _n_tiles("weight", "size", join).alias("n_tiles")
    ).filter("n_tiles > 1")
    oversized_groups = broadcast_if_small(oversized_groups)

    # Assign each member of an oversized group to two random tiles, so that duplicates are connected across tiles.
    random_tiles = array(
        _assign_tile("n_tiles", seed=0),
        _assign_tile("n_tiles", seed=1) + col("n_tiles"),
    )
    tiled = members.join(oversized_groups, "group", "left").withColumn(
        "tiles", when(isnull("n_tiles"), array(lit(0))).otherwise(random_tiles)
    )
    components = connected_components(
        _find_links(tiled, group_stats.agg(F.sum("weight")).first()[0], join)
    )
    if oversized_groups.isEmpty():
        return components
    return _link_remaining_members(
        members.join(oversized_groups, "group"), components, join
    )


def _link_remaining_members(
    members: DataFrame, components: DataFrame, join: _JaccardJoin
) -> DataFrame:
    """Finalize components by comparing members outside an oversized group's largest component with the full group."""
    table = ScratchTable(_with_component(members, components))
    component_stats = table.rows.groupBy("group", "n_tiles", "component_id").agg(
        F.sum("weight").alias("weight"), count("*").alias("size")
    )
    group_stats = component_stats.groupBy("group", "n_tiles").agg(
        F.max(struct("weight", "component_id", "size")).alias("largest"),
        F.sum("weight").alias("weight"),
        F.sum("size").alias("size"),
    )
    n_outer_tiles = _n_tiles(
        expr("weight - largest.weight"), expr("size - largest.size"), join
    )
    unresolved_groups = broadcast_if_small(
        group_stats.filter("size > largest.size").select(
            "group",
            col("largest.component_id").alias("largest"),
            n_outer_tiles.alias("n_outer"),
            (2 * n_outer_tiles * col("weight")).alias("work"),
        )
    )
    if total_weight := unresolved_groups.agg(F.sum("work")).first()[0]:
        tiled = table.rows.join(unresolved_groups, "group").withColumns(
            {
                "own": _assign_tile("n_tiles", seed=0),
                "own_outer": _assign_tile("n_outer", seed=1),
            }
        )
        member_tiles = expr(
            "transform(sequence(0, n_outer - 1), tile -> tile * n_tiles + own)"
        )
        outer_tiles = expr(
            "sequence(own_outer * n_tiles, (own_outer + 1) * n_tiles - 1)"
        )
        tiles = when(expr("component_id = largest"), member_tiles).otherwise(
            array_union(member_tiles, outer_tiles)
        )
        components = connected_components(
            components.union(
                _find_links(tiled.withColumn("tiles", tiles), total_weight, join)
            )
        )
    table.drop()
    return components


def _find_links(
    members: DataFrame, total_weight: int | None, join: _JaccardJoin
) -> DataFrame:
    """Replicate members to each of their `tiles` and find the links in each, batching small tiles into one task."""
    n_batches = (total_weight or 0) // join.tile_weight + 1
    exploded = members.select("group", explode("tiles").alias("tile"), "doc_id", "text")
    batches = exploded.withColumn(
        "batch", pmod(xxhash64("group", "tile"), lit(n_batches))
    ).groupBy("batch")
    return batches.applyInArrow(
        lambda batch: join.links(batch), "doc_id long, reaches long"
    )


def _n_tiles(weight: Column | str, size: Column | str, join: _JaccardJoin) -> Column:
    return least(
        ceil(try_divide(weight, lit(join.tile_weight))), ceil(try_divide(size, lit(2)))
    )


def _assign_tile(n_tiles_col: str, seed: int) -> Column:
    return pmod(xxhash64("number", "group", lit(seed)), n_tiles_col)


def _with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    joined = skew_join(df, components.toDF("doc_id", "component_id"), "doc_id", "left")
    return joined.withColumn("component_id", coalesce("component_id", "doc_id"))
