"""A compact shuffle format for workloads with one key per word.

To compare keys across the corpus, each shard pre-aggregates its keys and partitions them into buckets by value; the
buckets return their results in the same format. This limits skew, as a bucket receives even a hot key only once or
twice per shard. All entries for a (shard, bucket) pair are batched into a single row of arrays, called a parcel,
because one row per key would take several times as much space.
"""

from types import SimpleNamespace

import numpy as np
import pyarrow as pa

from stationflow.llm.arrays import to_list_array, flatten, run_offsets

ROUTING_SCHEMA = "shard long, bucket long"


def assign_buckets(hashes: np.ndarray, n_buckets: int) -> np.ndarray:
    """Range-partition 64-bit hashes into buckets, so that sorted hashes yield sorted bucket ids."""
    return ((hashes >> 32) * np.uint64(n_buckets) >> 32).view(np.int64)


def build_short_keys(hashes: np.ndarray, n_buckets: int) -> np.ndarray:
    """Build keys from each hash's bucket id and low 32 bits. A parcel only needs to store the low bits per key.

    Bucket size stays constant as the corpus grows, and so does the small per-key collision probability.
    """
    return combine_key_parts(assign_buckets(hashes, n_buckets), hashes)


def combine_key_parts(buckets: np.ndarray, low_bits: np.ndarray) -> np.ndarray:
    """Combine bucket ids (high 32 bits) and hash bits (low 32 bits) into short keys."""
    return buckets << 32 | low_bits.astype(np.uint32)


def pack_parcels(
    shard: np.ndarray | int, bucket: np.ndarray | int, **columns: np.ndarray
) -> pa.Table:
    """Pack `columns` into one row per (shard, bucket). The input must already be grouped by shard and bucket."""
    shard, bucket = np.broadcast_arrays(shard, bucket)
    offsets = run_offsets(shard, bucket)
    list_columns = {
        name: to_list_array(values, offsets) for name, values in columns.items()
    }
    return pa.table(
        {"shard": shard[offsets[:-1]], "bucket": bucket[offsets[:-1]], **list_columns}
    )


def unpack_parcels(parcels: pa.Table) -> SimpleNamespace:
    """Flatten parcels into one NumPy array per column, preserving entry order."""
    columns = {}
    for field in parcels.schema:
        if pa.types.is_list(field.type):
            columns[field.name], lengths = flatten(parcels[field.name])
    routing_columns = {
        name: np.repeat(parcels[name].to_numpy(), lengths)
        for name in ("shard", "bucket")
    }
    return SimpleNamespace(**routing_columns, **columns)
