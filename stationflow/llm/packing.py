"""Build training sequences by power-of-two decomposition, following Pouransari et al., "Dataset Decomposition" (2024).

Each document is split into as many full-length sequences as fit, and the remainder by the binary representation of
its length. Sequences are bucketed by length, so batches need no padding and no cross-document attention.
"""

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, make_valid_utf8, xxhash64

from stationflow.llm import shards
from stationflow.llm.arrays import (
    lengths_to_offsets,
    lengths_to_row_indices,
    concat_ranges,
)
from stationflow.llm.tokenizing import Encoder, TokenizerFile

# A sequence_id packs the bucket, shard and serial number, in that order. The last two each use this many bits.
ID_BITS = 29

_SEQUENCES_SCHEMA = "doc_id long, start long, length long, token_ids binary, doc_tokens long, sequence_id long"


def pack_sequences(
    documents: DataFrame,
    tokenizer: TokenizerFile,
    max_length: int = 1024,
    eos_token_id: int = 0,
    shard_bytes: int = 20 * shards.MIB,
) -> DataFrame:
    """Tokenize each document, append `eos_token_id` and split it into sequences that cover every token exactly once.

    Returns one row per sequence with `doc_id`, `start` (token offset in the document), `length` (a power of two),
    `token_ids` (little-endian uint32), `doc_tokens` (including EOS) and a unique `sequence_id`. Sorting by that id
    orders the buckets longest first, with documents shuffled within each. It is deterministic for a given table.

    Null or empty text yields one sequence containing only EOS, and long texts are not truncated. Duplicate rows and
    rows with a null doc_id are packed like any other.
    """
    if max_length < 1 or max_length.bit_count() != 1:
        raise ValueError("max_length must be a power of two")
    sharded, n_shards = shards.assign_shards(
        documents.select(col("doc_id").cast("long"), "text"), shard_bytes
    )
    sharded = sharded.withColumns(
        {"text": make_valid_utf8("text"), "order": xxhash64("text", "doc_id")}
    )
    groups = shards.grouped(sharded, "shard", n_shards)
    return groups.applyInArrow(
        lambda shard: _pack_shard(shard, tokenizer, max_length, eos_token_id),
        _SEQUENCES_SCHEMA,
    )


def write_buckets(sequences: DataFrame, folder: str) -> None:
    """Write the sequences to a new directory as Parquet, with one `length=<n>` partition per bucket."""
    sequences.write.partitionBy("length").parquet(folder)


def _pack_shard(
    shard: pa.Table, tokenizer: TokenizerFile, max_length: int, eos_token_id: int
) -> pa.Table:
    token_ids, counts = Encoder(tokenizer).encode(shard["text"])
    token_ids = np.insert(token_ids, np.cumsum(counts), eos_token_id).astype(
        "<u4", copy=False
    )
    counts = counts + 1
    # Python workers are reused, so Arrow would otherwise retain the memory used for tokenization until they exit.
    pa.default_memory_pool().release_unused()
    order = np.argsort(shard["order"].to_numpy())
    doc_ids = shard["doc_id"].take(order)
    doc_offsets = lengths_to_offsets(counts)[order]
    doc_lengths = counts[order]

    buckets, n_packed = [], np.zeros_like(doc_lengths)
    for bucket in range(max_length.bit_length()):
        length = max_length >> bucket
        n_sequences = (doc_lengths - n_packed) // length
        if n_sequences.any():
            doc_indices = lengths_to_row_indices(n_sequences)
            starts = n_packed[doc_indices] + concat_ranges(0, n_sequences) * length
            first_id = (bucket << ID_BITS | shard["shard"][0].as_py()) << ID_BITS
            sequences = {
                "doc_id": doc_ids.take(doc_indices),
                "start": starts,
                "length": np.full(len(doc_indices), length),
                "token_ids": _to_binary_array(
                    sliding_window_view(token_ids, length)[
                        doc_offsets[doc_indices] + starts
                    ]
                ),
                "doc_tokens": doc_lengths[doc_indices],
                "sequence_id": first_id + np.arange(len(doc_indices)),
            }
            buckets.append(pa.table(sequences))
        n_packed += n_sequences * length
    return pa.concat_tables(buckets)


def _to_binary_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow binary array holding the raw bytes of each row."""
    rows = pa.Array.from_buffers(
        pa.binary(matrix[0].nbytes), len(matrix), [None, pa.py_buffer(matrix)]
    )
    return rows.cast(pa.binary())
