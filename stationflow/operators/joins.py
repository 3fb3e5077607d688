"""Join helpers for skewed keys and for inputs whose size Spark estimates incorrectly."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    coalesce,
    col,
    expr,
    lit,
    octet_length,
    xxhash64,
)

from stationflow.runtime import materialize

MAX_BROADCAST_BYTES = 64 * 1024 * 1024

# Approximate size of one value in a broadcast hash table, excluding string contents.
_VALUE_BYTES = 24

# Maximum Bloom filter size in 64-bit words. The false positive rate climbs beyond a few million keys.
SIEVE_WORDS = 1 << 20


def skew_join(
    rows: DataFrame, lookup: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join so that adaptive query execution (AQE) can always split a hot key across tasks.

    Spark splits a skewed join partition only if both sides come directly from a shuffle. The lookup has
    usually just been aggregated by the join key, so Spark would reuse that partitioning and leave the hot
    key in one task. Also joining on a hash of the key forces a separate shuffle of the lookup. A lookup
    that Spark measures as small enough is still broadcast instead.
    """
    keys = [on] if isinstance(on, str) else list(on)
    key_hash = xxhash64(*keys)
    joined = rows.withColumn("key_hash", key_hash).join(
        lookup.withColumn("key_hash", key_hash), [*keys, "key_hash"], how
    )
    return joined.drop("key_hash")


def broadcast_if_small(lookup: DataFrame, fallback_hint: str = "merge") -> DataFrame:
    """Materialize a flat `lookup` and mark it for broadcast if it is small; otherwise apply `fallback_hint`.

    AQE would choose the same strategy, but only after needlessly shuffling the large side.
    """
    lookup = materialize(lookup)
    return broadcast(lookup) if _is_small(lookup) else lookup.hint(fallback_hint)


def sparse_join(
    rows: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run an inner, left_semi or left join that avoids shuffling the many `rows` with no match in the flat `lookup`.

    The lookup is materialized first and broadcast if it is small. Otherwise a bounded-size Bloom filter of its keys
    is broadcast, and only the rows that pass the filter are shuffled for the exact join.
    """
    lookup = materialize(lookup)
    if _is_small(lookup):
        return rows.join(broadcast(lookup), list(on), how)
    candidates, unmatched = split_by_possible_match(rows, lookup, on)
    joined = skew_join(candidates, lookup.hint("shuffle_hash"), on, how)
    return (
        joined.unionByName(unmatched, allowMissingColumns=True)
        if how == "left"
        else joined
    )


def split_by_possible_match(
    rows: DataFrame, lookup: DataFrame, on: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split `rows` into possible matches and definite non-matches using a Bloom filter of the `lookup` keys.

    The join keys must have the same types on both sides.
    """
    key_hash = f"xxhash64({', '.join(on)})"
    word_index = expr(f"pmod(shiftright({key_hash}, 18), {SIEVE_WORDS})")
    mask = expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright({key_hash}, {shift}) & 63))"
            for shift in (0, 6, 12)
        )
    )
    bloom_filter = materialize(
        lookup.groupBy(word_index.alias("sieve_word")).agg(
            bit_or(mask).alias("sieve_bits")
        )
    )
    probed = rows.withColumn("sieve_word", word_index).join(
        broadcast(bloom_filter), "sieve_word", "left"
    )
    might_match = col("sieve_bits").bitwiseAND(mask).eqNullSafe(mask)
    return probed.filter(might_match).select(*rows.columns), probed.filter(
        ~might_match
    ).select(*rows.columns)


def _is_small(lookup: DataFrame) -> bool:
    string_sizes = [
        coalesce(octet_length(name), lit(0))
        for name, dtype in lookup.dtypes
        if dtype == "string"
    ]
    row_bytes = sum(string_sizes, lit(_VALUE_BYTES * len(lookup.columns)))
    return (lookup.agg(F.sum(row_bytes)).first()[0] or 0) <= MAX_BROADCAST_BYTES


def never_broadcast(side: DataFrame) -> DataFrame:
    """Add a sort-merge join hint so that both join inputs are shuffled.

    Spark estimates an exploded table at its pre-explode size, and would otherwise broadcast it.
    """
    return side.hint("merge")
