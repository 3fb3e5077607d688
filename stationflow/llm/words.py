"""Vectorized word splitting and 64-bit hashing of words and word n-grams."""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import regexp_replace

from stationflow.llm.arrays import ArrowArray, lengths_to_offsets, concat_ranges

# Words are delimited by ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Constants of the SplitMix64 generator.
_GOLDEN, _FIRST, _SECOND = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)


def collapse_whitespace(text: Column) -> Column:
    """Replace each run of whitespace with a single space."""
    return regexp_replace(text, r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")


def encode_utf8(texts: ArrowArray) -> list[bytes]:
    """Return the UTF-8 bytes of each text, treating null as empty."""
    return [text or b"" for text in texts.cast(pa.large_binary()).to_pylist()]


def to_code_points(text: str) -> np.ndarray:
    """Return the Unicode code point of each character."""
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit mixing function in which every output bit depends on all input bits."""
    values = values.view(np.uint64) + _GOLDEN
    for shift, multiplier in ((30, _FIRST), (27, _SECOND)):
        values ^= values >> shift
        values *= multiplier
    values ^= values >> 31
    return values


def rolling_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash the window of `length` values starting at each position. Results are undefined where fewer remain.

    Each iteration combines two windows into one of up to twice their length.
    """
    window_size = 1
    while window_size < length:
        step = min(window_size, length - window_size)
        combined = hashes * _GOLDEN
        combined ^= combined >> 32
        combined[:-step] += hashes[step:]
        combined *= _FIRST
        combined ^= combined >> 29
        hashes, window_size = combined, window_size + step
    return hashes


@dataclass(frozen=True)
class WordSpans:
    """Word boundaries: word i is `data[starts[i]:ends[i]]`, and text t contains words `offsets[t]:offsets[t + 1]`."""

    data: bytes
    text_starts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: list[bytes]) -> Self:
        """Split the texts into words on ASCII whitespace."""
        data = b" ".join([b"", *texts, b" " * 8])
        byte_values = np.frombuffer(data, np.uint8)
        in_word = (byte_values != 0x20) & ((byte_values < 0x09) | (byte_values > 0x0D))
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        text_starts = (
            lengths_to_offsets(np.array([len(text) + 1 for text in texts], np.int64))
            + 1
        )
        return cls(
            data,
            text_starts,
            boundaries[0::2],
            boundaries[1::2],
            np.searchsorted(boundaries[0::2], text_starts),
        )

    @property
    def counts(self) -> np.ndarray:
        """The word count of each text."""
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Hash each word, reading it in 8-byte chunks."""
        n_chunks = (self.ends - self.starts + 7) >> 3
        chunk_starts = np.repeat(self.starts, n_chunks) + (
            concat_ranges(0, n_chunks) << 3
        )
        remaining_bytes = np.repeat(self.ends, n_chunks) - chunk_starts
        chunks = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))[
            chunk_starts
        ]
        chunks <<= (np.maximum(8 - remaining_bytes, 0) << 3).view(np.uint64)
        prefix_sums = lengths_to_offsets(
            mix64(mix64(chunks) + remaining_bytes.view(np.uint64)).view(np.int64)
        )
        return np.diff(prefix_sums[lengths_to_offsets(n_chunks)]).view(np.uint64)
