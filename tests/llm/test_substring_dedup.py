"""Tests for substring deduplication against a brute-force reference."""

import random
from datetime import datetime

import pytest
from pyspark.sql import DataFrame

from stationflow.llm.substring_dedup import remove_duplicate_substrings
from tests.builders import make_df
from tests.comparison import assert_same_rows, to_sorted_rows
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    TEXT_SCHEMA,
    make_df_with_conflicting_columns,
    apply_random_edits,
    assign_doc_ids,
    generate_prose,
)


def normalize_dedup_result(deduped_df: DataFrame) -> list[tuple]:
    rows = to_sorted_rows(deduped_df.select("doc_id", "n_words", "n_removed", "text"))
    return [
        (*numeric_fields, " ".join(brute_force.split_words(text)))
        for *numeric_fields, text in rows
    ]


def test_removes_duplicates_at_any_block_offset_unless_shorter_than_window():
    documents = []
    for offset in range(27):
        for length in (49, 50, 51):
            passage = generate_prose((offset, length), length)
            documents.append(
                (len(documents), f"{'early ' * offset}{passage} end{offset}")
            )
            documents.append((len(documents), f"late{offset} {passage} close"))
    deduped_df = remove_duplicate_substrings(
        make_df(TEXT_SCHEMA, documents), shard_bytes=10_000
    )
    assert [
        n_removed
        for _, n_removed in to_sorted_rows(deduped_df.select("doc_id", "n_removed"))
    ] == [0, 0, 0, 50, 0, 51] * 27


def test_duplicates_edits_shared_passages_and_edge_cases_match_brute_force():
    original = generate_prose("original", 400)
    passage = generate_prose("passage", 70)
    long_text = generate_prose("long", 60_000)
    texts = (
        [original] * 30
        + [apply_random_edits(original, seed, 4) for seed in range(20)]
        + [original.upper()]
    )
    texts += [
        f"{generate_prose(seed, seed)}\n{passage}\t{generate_prose(-seed, 20)}"
        for seed in range(60)
    ]
    texts += [
        long_text,
        long_text[-600:],
        f"{generate_prose('twice', 60)} " * 2,
        "same " * 200,
        "same " * 49,
        "same " * 80,
        *EDGE_CASE_TEXTS,
    ]
    documents = (
        assign_doc_ids(texts)
        + [
            (None, original),
            (None, generate_prose("free", 60)),
            (1, generate_prose("free", 60)),
        ]
        * 2
    )
    deduped_df = remove_duplicate_substrings(
        make_df_with_conflicting_columns(TEXT_SCHEMA, documents), shard_bytes=100_000
    )
    assert_same_rows(
        normalize_dedup_result(deduped_df),
        brute_force.remove_duplicate_passages(documents, 50),
    )


@pytest.mark.parametrize("window", [1, 2, 7, 10])
def test_overlapping_duplicates_from_two_word_vocabulary_match_brute_force(window):
    rng = random.Random(window)
    documents = assign_doc_ids(
        " ".join(rng.choices("ab", k=rng.randrange(30))) for _ in range(60)
    )
    deduped_df = remove_duplicate_substrings(
        make_df(TEXT_SCHEMA, documents), window, shard_bytes=2000
    )
    assert_same_rows(
        normalize_dedup_result(deduped_df),
        brute_force.remove_duplicate_passages(documents, window),
    )


def test_duplicate_rows_are_handled_consistently_across_shards():
    early_passage = generate_prose("early", 60)
    late_passage = generate_prose("late", 60)
    documents = [(1, early_passage), (3, late_passage)] + [
        (2, f"{early_passage} own {late_passage}")
    ] * 100
    deduped_df = remove_duplicate_substrings(
        make_df(TEXT_SCHEMA, documents), shard_bytes=10_000
    )
    assert_same_rows(
        normalize_dedup_result(deduped_df),
        brute_force.remove_duplicate_passages(documents, 50),
    )


def test_preserves_whitespace_and_extra_columns():
    seen_at = datetime(2024, 5, 1, 12)
    rows = [
        (seen_at, 1, " a b\tc d\n"),
        (None, 2, "x\n\na  b c d\ny\t b c d "),
        (seen_at, 3, None),
        (seen_at, 4, "a b c"),
    ]
    deduped_df = remove_duplicate_substrings(
        make_df("`seen.at` timestamp, doc_id int, text string", rows), window=3
    )
    assert deduped_df.columns == [
        "seen.at",
        "doc_id",
        "text",
        "n_words",
        "n_removed",
        "repeats",
    ]
    spans = [
        {"start": start, "length": length, "first_doc": 1}
        for start, length in ((1, 4), (6, 3), (0, 3))
    ]
    assert to_sorted_rows(deduped_df) == [
        (None, 2, "x\n\ny\t ", 9, 7, spans[:2]),
        (seen_at, 1, " a b\tc d\n", 4, 0, []),
        (seen_at, 3, None, 0, 0, []),
        (seen_at, 4, "", 3, 3, spans[2:]),
    ]


@pytest.mark.parametrize("documents", [[], [(1, None), (2, "")]])
def test_input_without_words_yields_zero_counts(documents):
    assert normalize_dedup_result(
        remove_duplicate_substrings(make_df(TEXT_SCHEMA, documents))
    ) == [(doc_id, 0, 0, "") for doc_id, _ in documents]
