"""Cached token counting, so that each distinct text is encoded once across duplicates and reruns.

The cache is an append-only directory of Parquet files. It has one subdirectory per tokenizer version, storing the
SHA-256 digest and token count of each normalized text. Normalization only removes whitespace differences that do not
affect tokenization. The cache is safe for concurrent jobs.
"""

import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    lit,
    make_valid_utf8,
    octet_length,
    sha2,
    unhex,
    xxhash64,
)

from stationflow.llm.tokenizing import Encoder, TokenizerFile
from stationflow.llm.words import collapse_whitespace
from stationflow.operators.joins import skew_join
from stationflow.runtime import ScratchTable, materialize
from stationflow.sources import filesystem
from stationflow.sources.formats import no_rows

_COUNTS_SCHEMA = "digest binary, n_tokens long"


def count_tokens(
    documents: DataFrame, tokenizer: TokenizerFile, cache_folder: str
) -> DataFrame:
    """Return `doc_id`, `n_bytes` (UTF-8) and `n_tokens` for each row, adding missing counts to the cache.

    Null texts count as empty and long texts are not truncated. Duplicate rows and null doc_ids are counted as usual.
    """
    spark = documents.sparkSession
    folder = f"{cache_folder}/{tokenizer.version}"
    text = make_valid_utf8(coalesce("text", lit("")))
    normalized = collapse_whitespace(text) if tokenizer.ignores_spacing else text
    rows = documents.select(
        "doc_id",
        coalesce(octet_length("text"), lit(0)).cast("long").alias("n_bytes"),
        unhex(sha2(normalized, 256)).alias("digest"),
        xxhash64("doc_id").alias("holder"),
        text.alias("text"),
    )
    digests = materialize(rows.drop("text"))

    # Pick one representative document per digest, so heavily duplicated texts are not hot keys when fetching misses.
    distinct_digests = digests.groupBy("digest").agg(F.min("holder").alias("holder"))
    cache_misses = ScratchTable(
        distinct_digests.join(_read_cached_counts(spark, folder), "digest", "left_anti")
    )
    if not cache_misses.rows.isEmpty():
        texts = rows.join(
            cache_misses.rows, ["digest", "holder"], "left_semi"
        ).dropDuplicates(["digest", "holder"])
        counts = texts.select("digest", "text").mapInArrow(
            lambda batches: _count_batch_tokens(batches, tokenizer), _COUNTS_SCHEMA
        )
        counts.write.parquet(f"{folder}/{uuid.uuid4().hex}")
    cache_misses.drop()

    # Deduplicate by digest, since concurrent jobs may have cached the same text.
    counts = (
        _read_cached_counts(spark, folder)
        .groupBy("digest")
        .agg(F.min("n_tokens").alias("n_tokens"))
    )
    return skew_join(digests, counts, "digest").select("doc_id", "n_bytes", "n_tokens")


def _read_cached_counts(spark: SparkSession, folder: str) -> DataFrame:
    if not filesystem.exists(spark, folder):
        return no_rows(spark, _COUNTS_SCHEMA)
    return spark.read.schema(_COUNTS_SCHEMA).parquet(folder, recursiveFileLookup=True)


def _count_batch_tokens(
    batches: Iterator[pa.RecordBatch], tokenizer: TokenizerFile
) -> Iterator[pa.RecordBatch]:
    encoder = None
    for batch in batches:
        encoder = encoder or Encoder(tokenizer)
        yield pa.record_batch(
            {"digest": batch["digest"], "n_tokens": encoder.count(batch["text"])}
        )
