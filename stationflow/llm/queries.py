"""Queries that run each corpus operator with its production settings on the full input tables.

`folder` contains `documents`, `labels`, `embeddings` and `pages`, each stored as `<name>.parquet`.
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    crc32,
    get,
    inline,
    lit,
    sha2,
    struct,
    trim,
)

from stationflow.llm import (
    embedding_dedup,
    jaccard_join,
    packing,
    substring_dedup,
    token_counts,
    url_filter,
)
from stationflow.llm.language_id import LanguageModel
from stationflow.llm.mixing import Mix, with_word_count
from stationflow.llm.neighbours import GraphIndex
from stationflow.llm.quality import QualityModel, extract_text_features
from stationflow.llm.tokenizing import TokenizerFile
from stationflow.llm.words import collapse_whitespace
from stationflow.operators.numbering import with_row_numbers
from stationflow.runtime import materialize, new_scratch_path

# URL filter rules as (action, host, path).
URL_RULES = (
    (url_filter.ALLOW, "com", "/"),
    (url_filter.BLOCK, "example.com", "/en/"),
    (url_filter.ALLOW, "www.example.com", "/en/"),
    (url_filter.BLOCK, "net", "/es/"),
    (url_filter.BLOCK, "net", "/fr/"),
)

QUERY_ID_STEP = 20
N_NEIGHBOURS = 20

SOURCE_WEIGHTS = (5, 2, 1)
MIX_SCALE = 1.5
MAX_COPIES = 2

MIN_QUALITY = 0.3

COUNTING_TOKENIZER = "word_bpe_49k.json"
TOKEN_LIMIT = 2048
TRAINING_TOKENIZER = "byte_bpe_50k.json"
SEQUENCE_LENGTH = 1024


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each vector's link count and connected component, linking same-label vectors at cosine >= 0.98."""
    return embedding_dedup.find_near_duplicates(
        read_table(spark, folder, "embeddings"), threshold=0.98
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Mark each page as allowed or blocked by the rule matching its URL, falling back to its aliases."""
    rules_array = array(*[struct(*map(lit, rule)) for rule in URL_RULES])
    rules = spark.range(1, numPartitions=1).select(
        inline(rules_array).alias("action", "host", "path")
    )
    return url_filter.apply_url_rules(read_table(spark, folder, "pages"), rules)


def nearest_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Find the approximate top 20 neighbours by inner product for each vector whose id is a multiple of 20."""
    embeddings = read_table(spark, folder, "embeddings")
    return GraphIndex.build(embeddings).search(
        embeddings.filter(col("vec_id") % QUERY_ID_STEP == 0), N_NEIGHBOURS
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove passages of 50+ words seen in earlier documents; return word counts and a hash of the remaining text."""
    deduplicated = substring_dedup.remove_duplicate_substrings(
        read_table(spark, folder, "documents").select("doc_id", "text"), window=50
    )
    normalized_text = trim(collapse_whitespace(coalesce("text", lit(""))))
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words sampled per document under `build_weighted_mix`, with its source's size and target."""
    sizes = compute_document_sizes(read_table(spark, folder, "documents"))
    sampled_words = (col("copies") * col("size")).alias("taken")
    mixed = build_weighted_mix(sizes).with_copies(sizes)
    return mixed.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words,
        "source",
        "rate",
        "copies",
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    documents = read_table(spark, folder, "documents").select(
        "doc_id", "text", "lang", _is_held_out(4, fold=2)
    )
    model = LanguageModel.fit(documents.filter("NOT held_out"))
    return model.predict(documents).select("doc_id", "held_out", "lang_pred", "score")


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's connected component, linking pairs with Jaccard similarity >= 0.9 on 3-word shingles."""
    return jaccard_join.find_similar_documents(
        read_table(spark, folder, "documents"), shingle_words=3, threshold=0.9
    )


def document_tokens(
    spark: SparkSession, folder: str, tokenizer_folder: str | None = None
) -> DataFrame:
    """Count each document's bytes and tokens using a fresh cache, and flag documents over the token limit."""
    tokenizer = read_tokenizer(COUNTING_TOKENIZER, tokenizer_folder)
    cache_path = new_scratch_path(spark, "token-counts")
    counts = token_counts.count_tokens(
        read_table(spark, folder, "documents"), tokenizer, cache_path
    )
    return counts.withColumn("over_limit", col("n_tokens") > TOKEN_LIMIT)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's quality, holding out a fifth of the documents from training."""
    features = extract_text_features("text").alias("statistics")
    features_df = materialize(
        read_table(spark, folder, "documents").select(
            "doc_id", _is_held_out(5, fold=0), features
        )
    )
    model = QualityModel.fit(
        features_df.join(read_training_labels(spark, folder), "doc_id")
    )
    scored = features_df.select(
        "doc_id", "held_out", model.score("statistics").alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= MIN_QUALITY).cast("int"))


def packed_sequences(
    spark: SparkSession, folder: str, tokenizer_folder: str | None = None
) -> DataFrame:
    """Return the sequence metadata and checksums from `build_training_sequences`, without the token ids."""
    return build_training_sequences(
        read_table(spark, folder, "documents"), tokenizer_folder
    ).drop("token_ids")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table `name` from `folder`."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def read_tokenizer(name: str, tokenizer_folder: str | None = None) -> TokenizerFile:
    """Read a tokenizer file from `tokenizer_folder`, which defaults to the TOKENIZER_DIR environment variable."""
    return TokenizerFile.read(
        Path(tokenizer_folder or os.environ["TOKENIZER_DIR"], name)
    )


def read_training_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Read the `doc_id` and quality `label` of each labelled document in the training split."""
    return (
        read_table(spark, folder, "labels")
        .filter(~_is_held_out(5, fold=0))
        .selectExpr("doc_id", "quality AS label")
    )


def compute_document_sizes(documents: DataFrame) -> DataFrame:
    """Materialize each document's `doc_id`, `source` and `size` in words, for reuse across the mixing steps."""
    return materialize(with_word_count(documents).select("doc_id", "source", "size"))


def build_weighted_mix(sizes: DataFrame) -> Mix:
    """Plan a mix of 150% of the total word count, cycling weights 5, 2, 1 over sources sorted by name, nulls last."""
    sources = with_row_numbers(
        sizes.select("source").distinct(), [asc_nulls_last("source")], "number"
    )
    weight = get(
        lit(list(SOURCE_WEIGHTS)),
        ((col("number") - 1) % len(SOURCE_WEIGHTS)).cast("int"),
    )
    return Mix.plan(
        sizes, sources.select("source", weight.alias("weight")), MIX_SCALE, MAX_COPIES
    )


def build_training_sequences(
    documents: DataFrame, tokenizer_folder: str | None = None
) -> DataFrame:
    """Split documents into sequences of up to 1024 tokens. Each holds a single document chunk, so `offset` is 0."""
    sequences = packing.pack_sequences(
        documents, read_tokenizer(TRAINING_TOKENIZER, tokenizer_folder), SEQUENCE_LENGTH
    )
    checksum = crc32("token_ids").alias("ids_crc32")
    offset = lit(0).cast("long").alias("offset")
    return sequences.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        offset,
        "token_ids",
    )


def _is_held_out(n_folds: int, fold: int) -> Column:
    """Flag documents in the given fold, assigned by the CRC32 of doc_id as a string. Null ids are never held out."""
    return (
        (crc32(col("doc_id").cast("string").cast("binary")) % n_folds)
        .eqNullSafe(fold)
        .alias("held_out")
    )
