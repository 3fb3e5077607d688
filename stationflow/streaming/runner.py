"""Helpers for starting and awaiting checkpointed streaming queries."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from stationflow.runtime import session_settings

# Without a watermark, state grows with the number of keys, so keep it on disk and use changelog checkpointing.
STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def start_stream(
    df: DataFrame,
    write_batch: Callable[[DataFrame], None],
    checkpoint_path: str,
    interval: str | None,
) -> StreamingQuery:
    """Start a query that calls `write_batch` with the new or updated rows of each micro-batch.

    With an `interval` such as "1 minute", the query runs until it is stopped. Without one, it processes the
    available data and terminates. Either way it resumes from the checkpoint at `checkpoint_path`.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = df.writeStream.outputMode("update").foreachBatch(
        lambda batch, _: write_batch(batch)
    )
    with session_settings(df.sparkSession, STATE_STORE_CONFIG):
        return (
            writer.option("checkpointLocation", checkpoint_path)
            .trigger(**trigger)
            .start()
        )


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        while queries:
            queries = [
                query for query in queries if not query.awaitTermination(timeout=1)
            ]
    finally:
        for query in queries:
            query.stop()
