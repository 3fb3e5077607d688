"""PartEnum set signatures, following Arasu, Ganti and Kaushik, "Efficient Exact Set-Similarity Joins" (2006).

Sets are grouped into bands by size. Within a band, a Jaccard threshold bounds the Hamming distance between similar
sets by some k. The element domain is split into more than k / 2 partitions, so some partition contains at most one
difference. Each partition is split again into three parts, and every subset of two parts yields a signature: the hash
of the set's elements in those parts. One of these subsets excludes the difference, so the sets share its signature.
"""

from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate, combinations

import numpy as np

from stationflow.llm.arrays import (
    lengths_to_offsets,
    lengths_to_row_indices,
    concat_ranges,
)
from stationflow.llm.words import mix64

PARTS = 3
SUBSETS = list(combinations(range(PARTS), PARTS - 1))

# A ratio of 0.5 would suffice. A higher one makes similar sets share many signatures, so each set can drop its
# most frequent ones, which come from empty parts and boilerplate.
PARTITIONS_PER_DIFFERENCE = 0.6
SPARE_PARTITIONS = 4

# Minimum set size of each band, growing by a factor of about 1.5 per band.
BAND_STARTS = np.array(
    list(accumulate(range(60), lambda start, _: start * 3 // 2 + 1, initial=1))
)


@dataclass(frozen=True)
class Signatures:
    """Signature groups: one for a set's own size band and one for each lower band that may contain a similar set.

    Group i belongs to set `owners[i]` and spans the next `lengths[i]` entries of `hashes`. At most
    `max_unshared[i]` of these are missing from a similar set.
    """

    hashes: np.ndarray
    owners: np.ndarray
    lengths: np.ndarray
    max_unshared: np.ndarray


def compute_signatures(
    elements: np.ndarray, sizes: np.ndarray, threshold: Fraction
) -> Signatures:
    """Compute signatures for sets of 64-bit hashes concatenated in `elements`. Empty sets have no signatures."""
    numerator, denominator = threshold.as_integer_ratio()
    lowest_bands = _get_size_band(-(-sizes * numerator // denominator))
    n_bands = np.where(sizes > 0, _get_size_band(sizes) - lowest_bands + 1, 0)
    set_indices = lengths_to_row_indices(n_bands)
    bands = concat_ranges(lowest_bands, n_bands)
    set_sizes = sizes[set_indices]
    band_max_sizes = BAND_STARTS[bands + 1] - 1

    band_max_distances = band_max_sizes * (denominator - numerator) // numerator
    n_partitions = (
        np.ceil(band_max_distances * PARTITIONS_PER_DIFFERENCE).astype(np.int64)
        + SPARE_PARTITIONS
    )
    set_elements = elements[
        concat_ranges(lengths_to_offsets(sizes)[set_indices], set_sizes)
    ]
    part_sums = _part_sums(set_elements, set_sizes, n_partitions * PARTS).reshape(
        -1, PARTS
    )
    subset_sums = np.stack(
        [sum(part_sums[:, part] for part in subset) for subset in SUBSETS], axis=1
    )
    lengths = n_partitions * len(SUBSETS)
    hashes = mix64(subset_sums.ravel() + mix64(concat_ranges(bands << 48, lengths)))

    # The first difference in a partition changes all but one of its signatures; a second can change the last one.
    max_match_sizes = np.where(
        set_sizes > band_max_sizes, band_max_sizes, set_sizes * denominator // numerator
    )
    max_distances = (
        (set_sizes + max_match_sizes)
        * (denominator - numerator)
        // (denominator + numerator)
    )
    return Signatures(
        hashes,
        set_indices,
        lengths,
        max_distances + (PARTS - 2) * np.minimum(max_distances, n_partitions),
    )


def _get_size_band(sizes: np.ndarray) -> np.ndarray:
    return np.searchsorted(BAND_STARTS, sizes, side="right") - 1


def _part_sums(
    elements: np.ndarray, sizes: np.ndarray, n_parts: np.ndarray
) -> np.ndarray:
    """Sum each set's elements within each of `n_parts` equal-width hash ranges, concatenating the sums in set order."""
    offsets = lengths_to_offsets(n_parts)
    part_indices = np.repeat(offsets[:-1], sizes) + (
        (elements >> 33).view(np.int64) * np.repeat(n_parts, sizes) >> 31
    )
    sums = np.zeros(offsets[-1], np.uint64)
    np.add.at(sums, part_indices, elements)
    return sums
