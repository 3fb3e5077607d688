"""Structured Streaming source for folders of Parquet files."""

from pyspark.sql import DataFrame, SparkSession

FILES_PER_BATCH = 10_000

# By default, Spark ignores files over a week older than the newest it has seen. A backfill must not skip them.
MAX_FILE_AGE = "36500d"


def parquet_stream(
    spark: SparkSession,
    folder: str,
    schema: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Return a streaming DataFrame over all existing and newly arriving Parquet files in `folder`."""
    reader = spark.readStream.schema(schema)
    return reader.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge=MAX_FILE_AGE
    ).parquet(folder)
