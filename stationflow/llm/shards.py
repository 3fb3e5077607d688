"""Split a corpus into evenly sized shards that each fit in one task.

A document's shard is either derived from its id and text or checkpointed. Assignments are therefore stable across
passes and task retries, and a large source or group of duplicates is spread over all shards.
"""

import math

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    xxhash64,
)

from stationflow.operators.joins import broadcast_if_small
from stationflow.runtime import materialize

MIB = 1 << 20

# Split a small corpus into more shards than memory requires, so that it still runs in parallel.
MIN_SHARDS = 16
MIN_SHARD_BYTES = MIB // 4

# Approximate per-row memory overhead in a task, expressed as equivalent bytes of text.
ROW_BYTES = 128

# Scale the task count beyond the session's shuffle partitions to keep at most this many shards or buckets per task.
# Above MAX_TASKS the shuffle blocks would be tiny, so the count is capped and each task processes more instead.
SHARDS_PER_TASK = 16
MAX_TASKS = 50_000


def assign_shards(documents: DataFrame, shard_bytes: int) -> tuple[DataFrame, int]:
    """Return the documents with a `shard` id, targeting `shard_bytes` of text per shard, and the shard count.

    Hashing cannot separate rows with the same id and text. If such duplicates would overflow a shard, they are
    distributed by row position and checkpointed, since positions may change when a task is retried.
    """
    keyed = documents.withColumn("shard", xxhash64("doc_id", "text"))
    row_bytes = coalesce(octet_length("text"), lit(0)).cast("long") + ROW_BYTES
    sizes = keyed.groupBy("shard").agg(
        F.sum(row_bytes).alias("in_all"), F.max(row_bytes).alias("in_one")
    )
    is_hot_key = col("in_all") - col("in_one") > shard_bytes
    n_bytes, has_hot_keys = sizes.agg(
        coalesce(F.sum("in_all"), lit(1)), bool_or(is_hot_key)
    ).first()
    if has_hot_keys:
        hot_keys = broadcast_if_small(sizes.filter(is_hot_key).select("shard"))
        position_hash = xxhash64(monotonically_increasing_id())
        redistributed = materialize(
            keyed.join(hot_keys, "shard", "left_semi").withColumn(
                "shard", position_hash
            )
        )
        keyed = keyed.join(hot_keys, "shard", "left_anti").unionByName(redistributed)

    n_shards = max(
        math.ceil(n_bytes / shard_bytes), min(MIN_SHARDS, n_bytes // MIN_SHARD_BYTES)
    )
    return keyed.withColumn("shard", pmod("shard", lit(n_shards))), n_shards


def grouped(
    rows: DataFrame, group_col: str, n_groups: int, *subgroup_cols: str
) -> GroupedData:
    """Group rows by the shard or bucket id in `group_col`, assigning the `n_groups` groups to tasks round-robin.

    Hash partitioning would give some tasks several times their share, and would not add tasks as the corpus grows.
    `subgroup_cols` subdivide each group within its task.
    """
    n_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_tasks = min(
        n_groups,
        max(n_partitions, min(math.ceil(n_groups / SHARDS_PER_TASK), MAX_TASKS)),
    )
    assigned = rows.withColumn("task", (col(group_col) % n_tasks).cast("int"))
    return assigned.repartitionById(n_tasks, "task").groupBy(
        "task", group_col, *subgroup_cols
    )
