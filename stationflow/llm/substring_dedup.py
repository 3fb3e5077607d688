"""Remove substrings that already occur in an earlier document, using fixed-size blocks as anchors.

1. Index each document by non-overlapping blocks of half a window, and probe the index with the rolling hash at each
   word position. Every window contains a complete block of its document, so every duplicate produces a hit.
2. Extend each hit left and right by comparing its surrounding windows with those of the other hits. Windows are
   compared by fingerprint, against all others at once, so the per-document cost is the same whether a passage is
   shared by two documents or by millions.
3. Merge overlapping or adjacent matching windows into maximal duplicate spans, and remove those spans.

The text is shuffled once and reused by all three steps. The only additional shuffle data is four bytes per word, plus
a fingerprint for each word near a hit.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stationflow.llm import shards
from stationflow.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    lengths_to_row_indices,
    find_indices,
    run_offsets,
)
from stationflow.llm.parcels import (
    ROUTING_SCHEMA,
    assign_buckets,
    combine_key_parts,
    pack_parcels,
    build_short_keys,
    unpack_parcels,
)
from stationflow.llm.words import WordSpans, rolling_hashes, mix64, encode_utf8

_PROBES_SCHEMA = f"{ROUTING_SCHEMA}, key array<int>"
_WINDOWS_SCHEMA = f"{ROUTING_SCHEMA}, fingerprint array<long>, first_doc array<long>, in_several array<boolean>"
_REPEATS_SCHEMA = f"{ROUTING_SCHEMA}, fingerprint array<long>, first_doc array<long>"
_DEDUPLICATED_SCHEMA = "text string, n_words long, n_removed long, repeats array<struct<start: long, length: long, first_doc: long>>"


def remove_duplicate_substrings(
    documents: DataFrame, window: int = 50, shard_bytes: int = 8 * shards.MIB
) -> DataFrame:
    """Remove every sequence of `window` consecutive words that also occurs in a document with a smaller doc_id.

    Returns each row with all its columns, the deduplicated `text`, the original `n_words`, `n_removed`, and
    `repeats`: the `start` and `length` in words of each removed span, and the `first_doc` containing its first window.
    Windows are matched against the original input, and whitespace in the remaining text is preserved.

    Null, empty and short texts are unchanged, and long ones are searched in full. Duplicates within one doc_id, such
    as duplicate rows, are ignored. A row with a null doc_id is unchanged and causes no removals from other rows.
    """
    if window < 1:
        raise ValueError("window must be at least one word")
    rows = documents.select(
        col("doc_id").cast("long"),
        "text",
        struct("*").dropFields("text").alias("others"),
    )
    rows, n_shards = shards.assign_shards(rows, shard_bytes)
    group_by = partial(shards.grouped, n_groups=n_shards)
    deduplicator = _SubstringDeduplicator(window, n_shards)
    corpus = group_by(rows, "shard")
    schema = StructType(
        [rows.schema["others"], *StructType.fromDDL(_DEDUPLICATED_SCHEMA)]
    )
    arrow_schema = to_arrow_schema(schema)

    probes = corpus.applyInArrow(
        lambda shard: deduplicator.probes(shard), _PROBES_SCHEMA
    )
    hits = group_by(
        group_by(probes, "bucket").applyInArrow(_find_probe_hits, _PROBES_SCHEMA),
        "shard",
    )
    windows = corpus.cogroup(hits).applyInArrow(
        lambda shard, parcels: deduplicator.extend(shard, parcels), _WINDOWS_SCHEMA
    )
    duplicates = group_by(
        group_by(windows, "bucket").applyInArrow(
            _find_duplicate_windows, _REPEATS_SCHEMA
        ),
        "shard",
    )
    deduped = corpus.cogroup(duplicates).applyInArrow(
        lambda shard, parcels: deduplicator.cut(shard, parcels).cast(arrow_schema),
        schema,
    )

    added_cols = ["n_words", "n_removed", "repeats"]
    input_cols = documents.drop(*added_cols).columns
    return deduped.select(
        *[
            name if name == "text" else deduped["others"][name].alias(name)
            for name in input_cols
        ],
        *added_cols,
    )


class _Shard:
    """Word spans and word hashes for the documents in one shard."""

    def __init__(self, rows: pa.Table) -> None:
        self.number = rows["shard"][0].as_py()
        self.texts = encode_utf8(rows["text"])
        self.words = WordSpans.of(self.texts)
        self.hashes = self.words.hashes()
        self.owners = lengths_to_row_indices(self.words.counts)
        self.doc_ids = rows["doc_id"].fill_null(0).to_numpy()
        self._ends = np.where(
            rows["doc_id"].is_valid().to_numpy(), self.words.offsets[1:], 0
        )

    def starts(self, length: int) -> np.ndarray:
        """Return the start positions where `length` consecutive words fit within a document with a non-null id."""
        return np.flatnonzero(
            np.arange(length, len(self.owners) + length) <= self._ends[self.owners]
        )


@dataclass(frozen=True)
class _SubstringDeduplicator:
    """The three deduplication passes over a shard. The lowest bit of a probe key flags an indexed block."""

    window: int
    n_buckets: int

    @property
    def block(self) -> int:
        return (self.window + 1) // 2

    def probes(self, rows: pa.Table) -> pa.Table:
        """Build a probe key per word. Keep the last two of equal keys, enough to detect a duplicate and any block."""
        shard = _Shard(rows)
        starts = shard.starts(self.block)
        is_block = (
            starts - shard.words.offsets[shard.owners[starts]]
        ) % self.block == 0
        keys = np.sort(self._keys(shard)[starts] | is_block)
        keys = np.delete(keys, np.flatnonzero(keys[:-2] >> 1 == keys[2:] >> 1))
        return pack_parcels(shard.number, keys >> 32, key=keys.astype(np.int32))

    def extend(self, rows: pa.Table, hit_parcels: pa.Table) -> pa.Table:
        """Return the distinct windows that contain a hit, each with its smallest doc_id in the shard.

        A second hash selects the bucket, so all 64 fingerprint bits distinguish windows within it. Since bucket size
        is constant, the collision probability per window stays below 1e-12 regardless of corpus size.
        """
        shard = _Shard(rows)
        hits = unpack_parcels(hit_parcels)
        cumulative_hits = lengths_to_offsets(
            find_indices(self._keys(shard), combine_key_parts(hits.bucket, hits.key))
            >= 0
        )
        starts = shard.starts(self.window)
        starts = starts[
            cumulative_hits[starts + (self.window - self.block + 1)]
            > cumulative_hits[starts]
        ]

        fingerprints = rolling_hashes(shard.hashes, self.window)[starts]
        doc_ids = shard.doc_ids[shard.owners[starts]]
        bucket_hashes = rolling_hashes(mix64(shard.hashes), self.window)[starts]
        order = np.argsort(bucket_hashes)
        bucket_hashes = bucket_hashes[order]
        fingerprints = fingerprints[order]
        doc_ids = doc_ids[order]
        group_starts = run_offsets(bucket_hashes, fingerprints)[:-1]
        first_docs = np.minimum.reduceat(doc_ids, group_starts)
        return pack_parcels(
            shard.number,
            assign_buckets(bucket_hashes[group_starts], self.n_buckets),
            fingerprint=fingerprints[group_starts].view(np.int64),
            first_doc=first_docs,
            in_several=np.maximum.reduceat(doc_ids, group_starts) > first_docs,
        )

    def cut(self, rows: pa.Table, duplicate_parcels: pa.Table) -> pa.Table:
        """Return the shard's rows with duplicate spans removed."""
        shard = _Shard(rows)
        words, texts = shard.words, shard.texts
        starts, ends, first_docs = self._maximal_repeats(shard, duplicate_parcels)
        row_indices = shard.owners[starts]
        offsets = np.searchsorted(row_indices, np.arange(len(rows) + 1))

        # Each removed span includes its trailing whitespace.
        byte_starts = words.starts[starts] - words.text_starts[row_indices]
        byte_ends = (
            np.append(words.starts, len(words.data))[ends]
            - words.text_starts[row_indices]
        )
        for row in np.unique(row_indices):
            row_spans = slice(offsets[row], offsets[row + 1])
            texts[row] = b"".join(
                texts[row][a:b]
                for a, b in zip(
                    [0, *byte_ends[row_spans]], [*byte_starts[row_spans], None]
                )
            )

        spans = pa.StructArray.from_arrays(
            [starts - words.offsets[row_indices], ends - starts, first_docs],
            ["start", "length", "first_doc"],
        )
        return pa.table(
            {
                "others": rows["others"],
                "text": pa.array(
                    texts, pa.binary(), mask=rows["text"].is_null().to_numpy()
                ).view(pa.string()),
                "n_words": words.counts,
                "n_removed": np.diff(lengths_to_offsets(ends - starts)[offsets]),
                "repeats": to_list_array(spans, offsets),
            }
        )

    def _keys(self, shard: _Shard) -> np.ndarray:
        return (
            build_short_keys(rolling_hashes(shard.hashes, self.block), self.n_buckets)
            & ~1
        )

    def _maximal_repeats(
        self, shard: _Shard, parcels: pa.Table
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Merge duplicate windows into spans and return each span's start word, exclusive end and first doc_id."""
        duplicates = unpack_parcels(parcels)
        starts = shard.starts(self.window)
        match_indices = find_indices(
            rolling_hashes(shard.hashes, self.window)[starts].view(np.int64),
            duplicates.fingerprint,
        )
        starts = starts[match_indices >= 0]
        first_docs = duplicates.first_doc[match_indices[match_indices >= 0]]
        is_later_doc = shard.doc_ids[shard.owners[starts]] > first_docs
        starts = starts[is_later_doc]
        first_docs = first_docs[is_later_doc]

        cumulative_gaps = np.cumsum(np.diff(starts, prepend=0) > self.window)
        offsets = run_offsets(cumulative_gaps, shard.owners[starts])
        return (
            starts[offsets[:-1]],
            starts[offsets[1:] - 1] + self.window,
            first_docs[offsets[:-1]],
        )


def _find_probe_hits(parcels: pa.Table) -> pa.Table:
    """Return the probes in one bucket that match an indexed block occurring more than once."""
    probes = unpack_parcels(parcels)
    keys = probes.key & ~1
    block_indices = find_indices(keys, keys[probes.key & 1 == 1])
    hits = np.flatnonzero(block_indices >= 0)
    hits = hits[np.bincount(block_indices[hits])[block_indices[hits]] > 1]
    return pack_parcels(probes.shard[hits], probes.bucket[hits], key=keys[hits])


def _find_duplicate_windows(parcels: pa.Table) -> pa.Table:
    """Return the windows in one bucket that occur in their shard under a doc_id above their corpus-wide minimum."""
    windows = unpack_parcels(parcels)
    group_indices = find_indices(windows.fingerprint, windows.fingerprint)
    first_docs = windows.first_doc.copy()
    np.minimum.at(first_docs, group_indices, windows.first_doc)
    first_docs = first_docs[group_indices]
    is_duplicate = windows.in_several | (windows.first_doc > first_docs)
    return pack_parcels(
        windows.shard[is_duplicate],
        windows.bucket[is_duplicate],
        fingerprint=windows.fingerprint[is_duplicate],
        first_doc=first_docs[is_duplicate],
    )
