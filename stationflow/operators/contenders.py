"""Map-side prefiltering for aggregations that select a whole row, which make Spark sort each task's entire input."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

# Approximate maximum number of candidate rows a task buffers before flushing them downstream.
MAX_BUFFERED_ROWS = 500_000


def prefilter_min_rank(df: DataFrame, keys: Sequence[str], rank: Column) -> DataFrame:
    """Keep rows that may have the minimum `rank` (a bigint) for their `keys`. Nulls rank first and ties are kept.

    Each partition is filtered locally without a shuffle, so a final aggregation over the result is still required.
    """

    def filter_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, n_buffered = [], 0
        for batch in batches:
            buffer.append(_filter_min_rank(pa.Table.from_batches([batch]), keys))
            n_buffered += len(buffer[-1])
            if n_buffered > MAX_BUFFERED_ROWS:
                buffer = [_filter_min_rank(pa.concat_tables(buffer), keys)]
                if len(buffer[0]) > MAX_BUFFERED_ROWS // 2:
                    yield from buffer.pop().to_batches()
                n_buffered = sum(map(len, buffer))
        if buffer:
            yield from _filter_min_rank(
                pa.concat_tables(buffer), keys
            ).combine_chunks().to_batches()

    ranked = df.withColumn("rank", rank)
    return ranked.mapInArrow(filter_partition, ranked.schema).drop("rank")


def _filter_min_rank(table: pa.Table, keys: Sequence[str]) -> pa.Table:
    groups = np.zeros(len(table), np.int64)
    for key in keys:
        groups = _dictionary_encode(
            pa.array(
                groups * len(table) + _dictionary_encode(table[key].combine_chunks())
            )
        )
    limits = np.iinfo(np.int64)
    ranks = table["rank"].fill_null(limits.min).to_numpy()
    min_ranks = np.full(len(table), limits.max)
    np.minimum.at(min_ranks, groups, ranks)
    return table.filter(ranks == min_ranks[groups])


def _dictionary_encode(values: pa.Array) -> np.ndarray:
    return (
        values.dictionary_encode(null_encoding="encode")
        .indices.to_numpy()
        .astype(np.int64)
    )
