"""Approximate maximum inner product search, using one pruned proximity graph per shard.

Rows are hash-partitioned by id and vector into evenly sized shards, so dense clusters and duplicates do not cause skew.
Queries are replicated to every shard in bounded blocks. Beam search retrieves candidates, which are rescored exactly.
"""

import math
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    isnotnull,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from stationflow.llm import proximity_graph, shards
from stationflow.llm.arrays import (
    to_list_array,
    flatten,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
)
from stationflow.llm.proximity_graph import BATCH_ROWS, ENTRY_NODES, PruningConfig
from stationflow.llm.vectors import to_float64_matrix, is_valid_vector, l2_normalize
from stationflow.operators.matrices import as_arrays, as_matrix
from stationflow.runtime import materialize

_RESULTS_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


@dataclass(frozen=True)
class GraphIndex:
    """A sharded graph index for approximate nearest neighbour search.

    `nodes` has one row per distinct vector in each `shard`, with its shard-local node id, `vec_ids` and `neighbours`.
    """

    nodes: DataFrame

    @classmethod
    def build(
        cls,
        embeddings: DataFrame,
        shard_rows: int = 8192,
        pruning: PruningConfig = PruningConfig(),
    ) -> Self:
        """Build the index. Larger shards make searches cheaper, but need wider beams and longer-running tasks.

        Rows are skipped if their vec_id is null, or if their vector is null, empty or zero or has a null or
        non-finite component. Duplicate rows are indexed once.
        """
        vectors, n_shards = _assign_partitions(embeddings, "shard", shard_rows)
        groups = shards.grouped(vectors, "shard", n_shards, "dims")
        embedding_type = vectors.schema["embedding"].dataType.simpleString()
        schema = f"dims int, shard long, node int, vec_ids array<long>, embedding {embedding_type}, neighbours array<int>"
        return cls(
            materialize(
                groups.applyInArrow(lambda shard: _index(shard, pruning), schema)
            )
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load an index written by `save`."""
        return cls(spark.read.parquet(path))

    def save(self, path: str) -> None:
        """Write the index to a new directory as Parquet."""
        self.nodes.write.parquet(path)

    def search(
        self,
        queries: DataFrame,
        k: int,
        beam_width: int = 112,
        block_rows: int = 50_000,
    ) -> DataFrame:
        """Find the approximate top `k` neighbours of each (vec_id, embedding) query, excluding its own id.

        Returns `query_id`, a 1-based `rank`, `vec_id` and `score`, the inner product in double precision. Ties are
        broken by ascending vec_id. Queries are filtered and deduplicated as in `build`, and are compared only with
        vectors of the same dimension.
        """
        queries, n_blocks = _assign_partitions(queries, "block", block_rows)
        n_shards = (self.nodes.agg(F.max("shard")).first()[0] or 0) + 1
        queries = queries.withColumn("shard", _explode_partition_ids(n_shards))
        nodes = self.nodes.withColumn("block", _explode_partition_ids(n_blocks))

        def group_by_block_and_shard(df: DataFrame) -> GroupedData:
            keyed = df.withColumn("meeting", col("block") * n_shards + col("shard"))
            return shards.grouped(keyed, "meeting", n_blocks * n_shards, "dims")

        cogrouped = group_by_block_and_shard(nodes).cogroup(
            group_by_block_and_shard(queries)
        )
        width = max(beam_width, 2 * k)
        candidates = cogrouped.applyInArrow(
            lambda shard, block: _search_shard(shard, block, k, width),
            from_arrow_schema(_RESULTS_SCHEMA),
        )
        rank = row_number().over(
            Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
        )
        return candidates.select(
            "query_id", rank.alias("rank"), "vec_id", "score"
        ).where(col("rank") <= k)


def _assign_partitions(
    embeddings: DataFrame, partition_col: str, partition_rows: int
) -> tuple[DataFrame, int]:
    """Return the distinct valid rows with a hash partition id in `partition_col`, and the number of partitions."""
    valid_df = embeddings.where(is_valid_vector("embedding") & isnotnull("vec_id"))
    valid_df = valid_df.select(
        col("vec_id").cast("long"), "embedding", size("embedding").alias("dims")
    )
    n_partitions = max(math.ceil(valid_df.count() / partition_rows), 1)
    return (
        valid_df.distinct().withColumn(
            partition_col, pmod(xxhash64("vec_id", "embedding"), lit(n_partitions))
        ),
        n_partitions,
    )


def _explode_partition_ids(n_partitions: int) -> Column:
    return explode(sequence(lit(0).cast("long"), lit(n_partitions - 1)))


def _insertion_order(vectors: np.ndarray) -> np.ndarray:
    """Return indices in insertion order: a few random entry points, then the rest by descending norm.

    The graph links vectors by cosine similarity. This order makes its first edges point to vectors with larger
    norms, which score higher.
    """
    shuffled = np.random.default_rng(0).permutation(len(vectors))
    entry_points, remaining = np.split(shuffled, [ENTRY_NODES // 2])
    norms = np.linalg.norm(vectors[remaining] / np.abs(vectors).max(), axis=1)
    return np.concatenate(
        [entry_points, remaining[np.argsort(-norms.round(4), kind="stable")]]
    )


def _index(shard: pa.Table, pruning: PruningConfig) -> pa.Table:
    """Build the graph nodes for one shard. The result is independent of the input row order."""
    vectors, first_indices, inverse_indices = np.unique(
        to_float64_matrix(shard["embedding"]),
        axis=0,
        return_index=True,
        return_inverse=True,
    )
    order = _insertion_order(vectors)
    node_vec_pairs = np.unique(
        np.column_stack(
            [np.argsort(order)[inverse_indices], shard["vec_id"].to_numpy()]
        ),
        axis=0,
    )
    node_rows = shard.take(first_indices[order])
    return pa.table(
        {
            "dims": node_rows["dims"],
            "shard": node_rows["shard"],
            "node": np.arange(len(vectors), dtype=np.int32),
            "vec_ids": to_list_array(
                node_vec_pairs[:, 1], run_offsets(node_vec_pairs[:, 0])
            ),
            "embedding": as_arrays(as_matrix(node_rows["embedding"])),
            "neighbours": as_arrays(
                proximity_graph.build(
                    l2_normalize(vectors[order]).astype(np.float32), pruning
                )
            ),
        }
    )


def _search_shard(
    nodes: pa.Table, queries: pa.Table, k: int, beam_width: int
) -> pa.Table:
    """Return one shard's scored candidates for the top `k` of each query in a block."""
    if not len(nodes) or not len(queries):
        return _RESULTS_SCHEMA.empty_table()
    nodes = nodes.sort_by("node")
    vectors = to_float64_matrix(nodes["embedding"])
    graph = as_matrix(nodes["neighbours"])
    points = (vectors / np.abs(vectors).max()).astype(np.float32)
    ids, n_ids = flatten(pc.list_slice(nodes["vec_ids"], 0, k + 1))
    id_offsets = lengths_to_offsets(n_ids)

    results = []
    for batch in queries.sort_by("vec_id").combine_chunks().to_batches(BATCH_ROWS):
        query_vectors = to_float64_matrix(batch["embedding"])
        beams = proximity_graph.beam_search(
            points, graph, l2_normalize(query_vectors).astype(np.float32), beam_width
        )
        scores = np.stack(
            [
                (vectors[beam] * query).sum(axis=1)
                for beam, query in zip(beams, query_vectors)
            ]
        )
        top_indices = np.lexsort((ids[id_offsets[beams]], -scores))[:, : k + 1]
        beams, scores = np.take_along_axis(beams, top_indices, 1), np.take_along_axis(
            scores, top_indices, 1
        )

        counts = n_ids[beams]
        query_ids = np.repeat(batch["vec_id"].to_numpy(), counts.sum(axis=1))
        vec_ids = ids[concat_ranges(id_offsets[beams].ravel(), counts.ravel())]
        candidates = pa.table(
            [query_ids, vec_ids, np.repeat(scores.ravel(), counts.ravel())],
            schema=_RESULTS_SCHEMA,
        )
        results.append(candidates.filter(query_ids != vec_ids))
    return pa.concat_tables(results)
