"""Tests for embedding near-duplicate detection and nearest-neighbour search against brute-force references."""

import math

import numpy as np
import pytest

from stationflow.llm import proximity_graph
from stationflow.llm.embedding_dedup import find_near_duplicates
from stationflow.llm.neighbours import GraphIndex
from stationflow.llm.vectors import l2_normalize
from tests.builders import make_df
from tests.comparison import assert_same_rows, to_sorted_rows
from tests.llm import brute_force
from tests.llm.corpora import EMBEDDING_SCHEMA, make_df_with_conflicting_columns

INVALID_EMBEDDINGS = [
    None,
    [],
    [0.0, -0.0],
    [1.0, None],
    [1.0, math.nan],
    [math.inf, 1.0],
    [1.0, -math.inf],
]


def make_pairs_near_threshold(threshold: float, n_pairs: int, dims: int) -> np.ndarray:
    """Generate vector pairs with varying norms and cosine similarities just above or below the threshold."""
    rng = np.random.default_rng(dims)
    anchors = l2_normalize(rng.normal(size=(n_pairs, dims)))
    directions = rng.normal(size=(n_pairs, dims))
    orthogonal = l2_normalize(
        directions - anchors * (anchors * directions).sum(axis=1, keepdims=True)
    )
    cosines = threshold + rng.uniform(-1e-4, 1e-4, (n_pairs, 1))
    return np.vstack(
        [
            anchors,
            (cosines * anchors + np.sqrt(1 - cosines**2) * orthogonal)
            * rng.lognormal(0, 9, (n_pairs, 1)),
        ]
    )


@pytest.mark.parametrize(
    ("dims", "threshold", "cell_rows"),
    [(64, 0.98, 20_000), (64, 0.98, 50), (13, 0.9, 100)],
)
def test_near_duplicates_at_threshold_and_in_dense_cluster_match_brute_force(
    dims, threshold, cell_rows
):
    rng = np.random.default_rng(0)
    cluster = 1 + rng.normal(size=(300, dims)) * math.sqrt(1 - threshold)
    vectors = rng.permutation(
        np.vstack(
            [
                make_pairs_near_threshold(threshold, 300, dims),
                cluster,
                cluster[[0] * 40],
            ]
        )
    )
    rows = [
        (i - 9, vector, int(i % 7 == 0)) for i, vector in enumerate(vectors.tolist())
    ]
    actual = find_near_duplicates(make_df(EMBEDDING_SCHEMA, rows), threshold, cell_rows)
    assert_same_rows(actual, brute_force.embedding_duplicates(rows, threshold))


def test_invalid_rows_and_mismatched_labels_or_dimensions_have_no_duplicates():
    unmatched = [(vector, 1) for vector in INVALID_EMBEDDINGS * 2] + [
        ([1.0, 0.0], None)
    ] * 2
    unmatched += [([1.0, 0.0, 0.0], 1), ([1.0, 0.0], 2)]
    rows = [(10 + i, *row) for i, row in enumerate(unmatched)] + [(None, [1.0, 0.0], 1)]
    duplicates = [
        (3, [1.0, 0.0], 1),
        (3, [1.0, 0.0], 1),
        (2, [1e30, -0.0], 1),
        (4, [1e-40, 1e-41], 1),
        (5, [1.0, -0.0], 1),
    ]
    expected = [(row[0], 0, row[0], True) for row in rows] + [
        (row[0], 4, 2, row[0] == 2) for row in duplicates
    ]
    assert_same_rows(
        find_near_duplicates(
            make_df_with_conflicting_columns(EMBEDDING_SCHEMA, rows + duplicates)
        ),
        expected,
    )


@pytest.mark.parametrize("spread_of_lengths", [0, 0.4])
def test_recall_across_shards_with_dense_cluster(spread_of_lengths):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(6000, 64))
    vectors[::3] = vectors[0] + 0.1 * vectors[::3]
    vectors = l2_normalize(vectors) * rng.lognormal(0, spread_of_lengths, (6000, 1))
    rows = [(i, vector, 0) for i, vector in enumerate(vectors.tolist())]
    embeddings = make_df(EMBEDDING_SCHEMA, rows)

    index = GraphIndex.build(embeddings, shard_rows=2500)
    actual = to_sorted_rows(
        index.search(embeddings.filter("vec_id % 50 = 0"), 20, block_rows=70)
    )
    expected = {
        (query_id, vec_id): score
        for query_id, _, vec_id, score in brute_force.nearest_neighbours(
            rows, range(0, 6000, 50), 20
        )
    }
    hits = [
        (score, expected[query_id, vec_id])
        for query_id, _, vec_id, score in actual
        if (query_id, vec_id) in expected
    ]
    assert len(actual) == len(expected) and len(hits) >= 0.95 * len(expected)
    assert all(math.isclose(*scores, rel_tol=1e-12) for scores in hits)


@pytest.mark.parametrize("k", [3, 100])
def test_saved_index_handles_ties_duplicates_and_invalid_rows(spark, tmp_path, k):
    vectors = [[1.0, 1.0]] * 30 + [
        [2.0, 0.0],
        [0.0, 2.0],
        [-1.0, 0.5],
        [1.0, 2.0, 3.0],
        [3.0, 2.0, 1.0],
        [5.0],
    ]
    vectors += INVALID_EMBEDDINGS
    rows = [(i * 17 % 43, vector, None) for i, vector in enumerate(vectors)] * 2 + [
        (None, [9.0, 9.0], 1)
    ]
    embeddings = make_df_with_conflicting_columns(EMBEDDING_SCHEMA, rows)
    GraphIndex.build(embeddings, shard_rows=40).save(str(tmp_path / "index"))
    actual = GraphIndex.load(spark, str(tmp_path / "index")).search(embeddings, k)
    assert_same_rows(actual, brute_force.nearest_neighbours(rows, range(43), k))


def test_index_spreads_rows_with_same_id_across_shards_and_drops_duplicates():
    rows = [
        (7, vector, 0)
        for vector in np.random.default_rng(2).normal(size=(400, 4)).tolist()
    ]
    nodes = GraphIndex.build(
        make_df(EMBEDDING_SCHEMA, rows + rows[:1] * 200), shard_rows=100
    ).nodes
    shard_sizes = [count for _, count in to_sorted_rows(nodes.groupBy("shard").count())]
    assert sum(shard_sizes) == 400 and max(shard_sizes) <= 100


def test_relaxed_pruning_keeps_more_edges_than_strict_pruning():
    points = l2_normalize(np.random.default_rng(0).normal(size=(500, 3))).astype(
        np.float32
    )
    graphs = [
        proximity_graph.build(points, proximity_graph.PruningConfig(relaxation=factor))
        for factor in (1, 1.2, 100)
    ]
    strict, relaxed, unpruned = (
        (graph != proximity_graph.NO_NODE).sum() for graph in graphs
    )
    assert strict < relaxed < unpruned
    assert not any((graph == np.arange(500)[:, None]).any() for graph in graphs)


@pytest.mark.parametrize("rows", [[], [(1, None, 1)], [(1, [1.0], 1)]])
def test_empty_and_single_row_inputs_have_no_matches(rows):
    embeddings = make_df(EMBEDDING_SCHEMA, rows)
    assert to_sorted_rows(find_near_duplicates(embeddings)) == [(1, 0, 1, True)] * len(
        rows
    )
    assert to_sorted_rows(GraphIndex.build(embeddings).search(embeddings, 5)) == []
