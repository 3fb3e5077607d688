"""Session configuration, the shared scratch directory and fault-tolerant materialization of intermediate results."""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import partial
from weakref import WeakSet

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from stationflow.sources import filesystem

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"

# With at least this many splits per core, uneven split sizes balance out without repartitioning.
BALANCED_SPLITS_PER_CORE = 8

# Cap listing parallelism: by default, a stream launches one task per new file just to look up its size.
LISTING_SETTINGS = {"spark.sql.sources.parallelPartitionDiscovery.parallelism": "64"}

# Most reports are only a few kilobytes, so pack hundreds of them into each task.
SMALL_FILE_SETTINGS = {"spark.sql.files.openCostInBytes": "256k"}

# When each row holds a whole file, a row limit does not bound the size of the batches sent to Python workers.
WHOLE_FILE_SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}

# These settings only affect performance and housekeeping, never results.
RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Split skewed join partitions, and prefer hash joins to sort-merge joins when build-side partitions are small.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Spark's default timestamp encoding (INT96) is slower and has no statistics for data skipping.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # One ingest overflows the default codegen cache, so a stream would recompile its classes for every micro-batch.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    **LISTING_SETTINGS,
    **SMALL_FILE_SETTINGS,
}

_CHECKPOINTS: WeakSet[DataFrame] = WeakSet()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session with the recommended settings; `settings` override them."""
    builder = SparkSession.builder.appName("stationflow")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, which is shared by all executors.

    It is located under `spark.checkpoint.dir`, which may only be left unset in local mode.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get(CHECKPOINT_DIR_SETTING, None)
        if configured_dir is None and not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_SETTING} to a folder that all executors share."
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="stationflow-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Compute `rows` once into a reliable checkpoint, which survives executor loss and truncates the lineage."""
    if rows not in _CHECKPOINTS:
        get_checkpoint_dir(rows.sparkSession)
        rows = rows.checkpoint()
        _CHECKPOINTS.add(rows)
    return rows


def materialize_all(*dfs: DataFrame) -> list[DataFrame]:
    """Materialize independent DataFrames concurrently."""
    return run_concurrently(
        dfs[0].sparkSession, *[partial(materialize, df) for df in dfs]
    )


class ScratchTable:
    """A Parquet-backed alternative to `materialize`, for wide `rows` that benefit from column or partition pruning."""

    def __init__(self, rows: DataFrame, *partition_by: str) -> None:
        spark = rows.sparkSession
        self._folder = new_scratch_path(spark, "table")
        rows.write.partitionBy(*partition_by).parquet(self._folder)
        self.rows = (
            spark.read.schema(rows.schema).parquet(self._folder).select(*rows.columns)
        )

    def drop(self) -> None:
        """Delete this table's scratch directory. Its rows cannot be read afterwards."""
        hadoop_fs, table_path = filesystem.resolve_hadoop_path(
            self.rows.sparkSession, self._folder
        )
        hadoop_fs.delete(table_path, True)


def rebalance_scan(df: DataFrame) -> DataFrame:
    """Repartition a scan of expensive rows if it has so few splits that the largest would become a straggler."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    n_splits = df.rdd.getNumPartitions()
    return (
        df
        if n_splits >= BALANCED_SPLITS_PER_CORE * n_cores
        else df.repartition(n_cores)
    )


def run_concurrently[T](spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply `settings`, skipping any that are already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
