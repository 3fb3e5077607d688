"""Build training sequences from raw documents: quality filter, near and substring deduplication, mixing and packing.

Each stage takes (spark, docs, sf_dir), where `sf_dir` contains the `documents` and `labels` tables. All but the last
preserve their input columns. Handling of nulls, empty text and duplicate rows is left to each underlying operator.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, struct, when

from stationflow.llm import jaccard_join, queries, substring_dedup
from stationflow.llm.quality import QualityModel, extract_text_features
from stationflow.runtime import ScratchTable


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the labelled documents and keep all documents that meet the minimum score."""
    features = docs.select("doc_id", extract_text_features("text").alias("statistics"))
    model = QualityModel.fit(
        features.join(queries.read_training_labels(spark, sf_dir), "doc_id")
    )
    return docs.filter(
        model.score(extract_text_features("text")) >= queries.MIN_QUALITY
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate group (Jaccard similarity >= 0.8 on five-word shingles)."""
    return jaccard_join.drop_similar(docs, shingle_words=5, threshold=0.8)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of 50 or more words that appear in an earlier document, and update `n_chars`."""
    nested_docs = docs.select(
        "doc_id", "text", struct("*").dropFields("text").alias("row")
    )
    deduped = substring_dedup.remove_duplicate_substrings(nested_docs, window=50)
    columns = {
        name: deduped["text"] if name == "text" else deduped["row"][name]
        for name in docs.columns
    }
    if "n_chars" in columns:
        columns["n_chars"] = when(deduped["n_removed"] > 0, length("text")).otherwise(
            columns["n_chars"]
        )
    return deduped.select(*[column.alias(name) for name, column in columns.items()])


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents to match the target source weights. Copies keep their original doc_id."""
    return queries.build_weighted_mix(queries.compute_document_sizes(docs)).apply(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row into sequences of token ids whose lengths are powers of two."""
    return queries.build_training_sequences(docs)


STAGES = [
    ("quality_filter", filter_quality),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("source_mix", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each output to shared storage for the next stage."""
    docs = queries.read_table(spark, sf_dir, "documents")
    previous_output = None
    for _, stage in STAGES:
        stage_output = ScratchTable(stage(spark, docs, sf_dir))
        if previous_output:
            previous_output.drop()
        docs = stage_output.rows
        previous_output = stage_output
    return docs
