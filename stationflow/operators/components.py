"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The algorithm needs a roughly
logarithmic number of iterations even for long chains, and never collects a node's neighbours in one place.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, count, greatest, least

from stationflow.operators.joins import skew_join
from stationflow.runtime import materialize


def connected_components(edges: DataFrame, *, native: bool = False) -> DataFrame:
    """Map each `node` of a two-column edge list to `component`, the smallest node connected to it.

    The smallest node of each component has no output row. With `native`, no Python runs on the executors, at the
    cost of a few extra iterations.
    """
    src, dst = edges.columns
    graph = edges.select(greatest(src, dst).alias("high"), least(src, dst).alias("low"))
    graph = graph.filter("high != low").distinct()
    graph = materialize(
        graph
        if native
        else graph.mapInArrow(_compute_local_components, graph.schema.toNullable())
    )
    while not _has_converged(graph):
        graph = materialize(_small_star(_large_star(graph)))
    return graph.toDF("node", "component")


def _compute_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Link each node to the smallest reachable node in its batch using union-find, saving the first iterations."""
    for batch in batches:
        parents = {}
        for edge in zip(batch["high"].to_pylist(), batch["low"].to_pylist()):
            low, high = sorted(_find_root(parents, endpoint) for endpoint in edge)
            if low != high:
                parents[high] = low
        nodes = list(parents)
        yield pa.record_batch(
            [nodes, [_find_root(parents, node) for node in nodes]], batch.schema
        )


def _find_root[T](parents: dict[T, T], node: T) -> T:
    while node in parents:
        grandparent = parents.get(parents[node], parents[node])
        parents[node] = grandparent
        node = grandparent
    return node


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of that node and its neighbours."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("high", "low")
    return skew_join(edges, min_neighbours, "low", "left").selectExpr(
        "high", "coalesce(least, low) AS low"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined = skew_join(edges, _min_neighbours(edges), "high")
    return joined.selectExpr(
        "if(low = least, high, low) AS high", "least AS low"
    ).distinct()


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    degrees = (
        edges.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
        .groupBy("node")
        .agg(count("*").alias("degree"), bool_or("is_high").alias("has_lesser"))
    )
    return degrees.filter("has_lesser AND degree > 1").isEmpty()
