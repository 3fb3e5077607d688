"""Tests for the predefined corpus queries and the pipeline on sample, edge-case and empty tables."""

import zlib
from functools import partial

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

import corpus_pipeline
from stationflow.llm import queries, queries_sql
from stationflow.runtime import materialize, run_concurrently
from tests.comparison import assert_same_table, to_sorted_rows, run_sql
from tests.llm import brute_force
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_TEXTS,
    apply_random_edits,
    generate_low_quality_text,
    generate_prose,
    write_tables,
)

REFERENCE_SQL = {
    queries.embedding_duplicates: queries_sql.EMBEDDING_DUPLICATES_SQL,
    queries.repeated_passages: queries_sql.REPEATED_PASSAGES_SQL,
    queries.similar_documents: queries_sql.SIMILAR_DOCUMENTS_SQL,
}

LEADING_COLUMNS = {
    queries.url_verdicts: "page_id:bigint,host:string,path:string,rule:string,verdict:string",
    queries.nearest_neighbours: "query_id:bigint,rank:int,vec_id:bigint,score:double",
    queries.source_mix: "doc_id:bigint,size:bigint,source_size:bigint,target:double,taken:bigint",
    queries.document_languages: "doc_id:bigint,held_out:boolean,lang_pred:string,score:double",
    queries.document_tokens: "doc_id:bigint,n_bytes:bigint,n_tokens:bigint,over_limit:boolean",
    queries.document_quality: "doc_id:bigint,held_out:boolean,score:double,predicted:int",
    queries.packed_sequences: "doc_id:bigint,start:bigint,length:bigint,ids_crc32:bigint,doc_tokens:bigint",
    corpus_pipeline.run: "doc_id:bigint,start:bigint,length:bigint,ids_crc32:bigint,doc_tokens:bigint",
}

CLEAN = range(60)
JUNK = range(60, 90)
COPY = 90
NEAR_COPY = 91
BORROWER = 92


def name_of(query) -> str:
    return query.__name__


@pytest.fixture(scope="module")
def odd_corpus(tmp_path_factory) -> str:
    texts = [generate_prose(seed, 150 + seed) for seed in CLEAN] + [
        generate_low_quality_text(seed, 100 + seed) for seed in JUNK
    ]
    passage = " ".join(texts[2].split()[:60])
    texts += [
        texts[0],
        apply_random_edits(texts[1], 1, 2),
        f"{generate_prose('own', 100)} {passage}",
        *EDGE_CASE_TEXTS,
    ]
    vectors = [
        [1.0, 0.0],
        [1.0, 0.15],
        [1.0, 0.3],
        [0.0, 1.0],
        [0.0, 0.0],
        None,
        [1.0, None],
        [1.0, float("nan")],
    ]
    sources = ["b", None, "a", "B"]
    return write_tables(
        tmp_path_factory.mktemp("corpus"),
        documents=[
            (i, text, [None, "aa"][i % 2], sources[i % 4], len(text or ""))
            for i, text in enumerate(texts)
        ],
        labels=[
            (i, int(i in CLEAN) if i % 11 else None, None) for i in [*CLEAN, *JUNK, 999]
        ],
        embeddings=[
            (10 * i, vector, [1, 1, None][i % 3])
            for i, vector in enumerate(vectors * 2)
        ],
        pages=[(1, None, None), (2, "http://a.example.com/en/", "")],
    )


@pytest.fixture(scope="module")
def empty_corpus(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("no_corpus"))


@pytest.fixture(scope="module")
def sample(samples) -> str:
    return str(samples / "sf0.01")


def join_query_result(query, spark, folder: str, table_name: str) -> pd.DataFrame:
    """Run a query and join its result with the given input table."""
    return (
        query(spark, folder)
        .toPandas()
        .merge(pd.read_parquet(f"{folder}/{table_name}.parquet"))
    )


def in_fold(doc_ids: pd.Series, n_folds: int, fold: int) -> list[bool]:
    return [zlib.crc32(str(doc_id).encode()) % n_folds == fold for doc_id in doc_ids]


@pytest.mark.parametrize("tables", ["sample", "odd_corpus"])
@pytest.mark.parametrize("query", REFERENCE_SQL, ids=name_of)
def test_query_matches_reference_sql(spark, request, query, tables):
    folder = request.getfixturevalue(tables)
    assert_same_table(query(spark, folder), run_sql(REFERENCE_SQL[query], folder))


@pytest.mark.parametrize("query", LEADING_COLUMNS, ids=name_of)
def test_edge_case_and_empty_inputs_produce_same_schema(
    spark, odd_corpus, empty_corpus, query
):
    edge_case_df, empty_df = run_concurrently(
        spark, *[partial(query, spark, folder) for folder in (odd_corpus, empty_corpus)]
    )
    assert (
        edge_case_df.schema.simpleString().startswith(
            f"struct<{LEADING_COLUMNS[query]}"
        )
        and edge_case_df.dtypes == empty_df.dtypes
    )
    assert edge_case_df.collect() and not empty_df.collect()


def test_language_accuracy_on_held_out_fold(spark, sample):
    result = join_query_result(queries.document_languages, spark, sample, "documents")
    assert result["held_out"].tolist() == in_fold(result["doc_id"], 4, 2)
    assert (result["lang"] == result["lang_pred"])[result["held_out"]].mean() >= 0.98


def test_quality_accuracy_on_held_out_fold(spark, sample):
    result = join_query_result(queries.document_quality, spark, sample, "labels")
    assert result["held_out"].tolist() == in_fold(result["doc_id"], 5, 0)
    assert (result["quality"] == result["predicted"])[result["held_out"]].mean() >= 0.98
    assert not any(
        in_fold(queries.read_training_labels(spark, sample).toPandas()["doc_id"], 5, 0)
    )


def test_nearest_neighbour_recall(spark, sample):
    embeddings = to_sorted_rows(queries.read_table(spark, sample, "embeddings"))
    expected = {
        row[:3]
        for row in brute_force.nearest_neighbours(
            embeddings, range(0, len(embeddings), 20), 20
        )
    }
    actual = {
        row[:3] for row in to_sorted_rows(queries.nearest_neighbours(spark, sample))
    }
    assert len(expected & actual) >= 0.98 * len(expected)


def test_source_weights_are_assigned_in_code_point_order(spark, tmp_path):
    sources = ["b", None, "a", "B", "é"]
    documents = [(i, "word " * 10, None, sources[i % 5], 50) for i in range(50)]
    mixed_df = queries.source_mix(spark, write_tables(tmp_path, documents=documents))
    totals_df = mixed_df.groupBy("source", "source_size", "target").agg(F.sum("taken"))
    expected = {None: 140, "B": 200, "a": 140, "b": 70, "é": 200}
    assert to_sorted_rows(totals_df) == [
        (source, 100, target, target) for source, target in expected.items()
    ]


def test_packed_token_id_checksums_match_reference(spark, odd_corpus, tokenizer_folder):
    tokenizer = Tokenizer.from_file(str(tokenizer_folder / queries.TRAINING_TOKENIZER))
    for chunk in join_query_result(
        queries.packed_sequences, spark, odd_corpus, "documents"
    ).itertuples():
        token_ids = np.array(
            [*tokenizer.encode(chunk.text or "", add_special_tokens=False).ids, 0],
            "<u4",
        )
        assert (chunk.ids_crc32, chunk.offset) == (
            zlib.crc32(token_ids[chunk.start : chunk.start + chunk.length]),
            0,
        )


def test_each_pipeline_stage_produces_expected_output(spark, odd_corpus):
    docs = queries.read_table(spark, odd_corpus, "documents").withColumns(
        {name: lit(1) for name in CONFLICTING_COLUMN_NAMES}
    )
    results = [docs.toPandas()]
    for _, stage in corpus_pipeline.STAGES:
        assert docs.columns == results[0].columns.tolist()
        docs = materialize(stage(spark, docs, odd_corpus))
        results.append(docs.toPandas())
    raw, filtered, doc_deduped, substring_deduped, mixed, packed = (
        result.set_index("doc_id").sort_index().loc[:BORROWER] for result in results
    )

    assert filtered.equals(raw.drop(JUNK))
    assert doc_deduped.equals(filtered.drop([COPY, NEAR_COPY]))
    assert substring_deduped.drop(BORROWER).equals(doc_deduped.drop(BORROWER))
    assert substring_deduped.loc[BORROWER, ["text", "n_chars"]].tolist() == [
        f"{generate_prose('own', 100)} ",
        len(generate_prose("own", 100)) + 1,
    ]
    assert mixed.equals(substring_deduped.loc[mixed.index]) and 1.3 * len(
        substring_deduped
    ) < len(mixed) < 1.7 * len(substring_deduped)
    assert packed[packed["start"] == 0].index.tolist() == mixed.index.tolist()
