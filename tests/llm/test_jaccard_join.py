"""Tests for the Jaccard similarity join against a brute-force reference, and for the PartEnum signature guarantee."""

import random
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from stationflow.llm import partenum
from stationflow.llm.jaccard_join import drop_similar, find_similar_documents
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


@given(
    st.integers(1, 3000), st.integers(30, 100), st.floats(0, 1), st.integers(0, 1000)
)
def test_sets_at_threshold_share_a_signature_and_respect_max_unshared(
    n_union, threshold_percent, split_ratio, seed
):
    threshold = Fraction(threshold_percent, 100)
    n_different = int(n_union * (1 - threshold))
    elements = np.random.default_rng(seed).integers(0, 2**64, n_union, np.uint64)
    sets = [
        elements[int(n_different * split_ratio) :],
        elements[: n_union - n_different + int(n_different * split_ratio)],
    ]
    signatures = partenum.compute_signatures(
        np.concatenate(sets), np.array([len(members) for members in sets]), threshold
    )

    signature_groups = list(
        zip(
            signatures.owners,
            np.split(signatures.hashes, np.cumsum(signatures.lengths)),
            signatures.max_unshared,
        )
    )
    assert any(
        len(set(left_hashes) - set(right_hashes))
        <= min(left_bound, right_bound, len(left_hashes) - 1)
        for left_id, left_hashes, left_bound in signature_groups
        for right_id, right_hashes, right_bound in signature_groups
        if left_id < right_id
    )


def test_threshold_is_inclusive_and_grouping_is_transitive():
    def make_text(start: int, stop: int) -> str:
        return " ".join(f"w{i}" for i in range(start, stop))

    documents = [
        (5, make_text(0, 10)),
        (4, make_text(0, 9).upper()),
        (3, make_text(0, 11)),
        (2, make_text(0, 8)),
        (1, "É"),
        (0, "é"),
    ]
    actual = find_similar_documents(
        make_df(TEXT_SCHEMA, documents), shingle_words=1, threshold=0.9
    )
    assert to_sorted_rows(actual.drop("kept")) == [
        (0, 1, 0),
        (1, 1, 1),
        (2, 8, 2),
        (3, 11, 3),
        (4, 9, 3),
        (5, 10, 3),
    ]


@pytest.mark.parametrize(
    ("shingle_words", "threshold"), [(3, 0.9), (5, 0.8), (1, 0.5), (2, 1.0)]
)
def test_near_duplicates_of_varying_length_and_edge_cases_match_brute_force(
    shingle_words, threshold
):
    originals = [
        generate_prose(size, size)
        for size in [*range(1, 40), *range(40, 400, 13), 20_000]
    ]
    texts = [
        apply_random_edits(text, n, round(n * len(text) / 900))
        for text in originals
        for n in range(5)
    ]
    texts += [
        f"{generate_prose('boilerplate', 60)} {generate_prose(seed, seed % 12)}"
        for seed in range(60)
    ]
    documents = (
        assign_doc_ids(texts + EDGE_CASE_TEXTS * 2)
        + [(None, originals[50]), (7, originals[45])] * 2
    )
    actual = find_similar_documents(
        make_df_with_conflicting_columns(TEXT_SCHEMA, documents),
        shingle_words,
        threshold,
        shard_bytes=200_000,
    )
    assert_same_rows(
        actual, brute_force.similar_documents(documents, shingle_words, threshold)
    )


def test_large_candidate_groups_match_brute_force():
    rng = random.Random(0)
    common_prefix = generate_prose("common", 30)
    rarely_matching_texts = [
        f"{common_prefix} {' '.join(rng.sample('abcdefghijklmnopqrstuvwxyz', 7))}"
        for _ in range(150)
    ]
    documents = assign_doc_ids(
        rarely_matching_texts + [generate_prose("copied", 30)] * 100
    )
    expected = brute_force.similar_documents(documents, 1, 0.9)
    assert 100 < len({component for _, _, component, _ in expected}) < 150
    actual = find_similar_documents(
        make_df(TEXT_SCHEMA, documents), 1, 0.9, shard_bytes=20_000, tile_shingles=5000
    )
    assert_same_rows(actual, expected)


def test_skewed_doc_ids_match_brute_force():
    original = generate_prose("original", 200)
    texts = [
        original,
        apply_random_edits(original, 1, 1),
        *(generate_prose(seed, 30) for seed in range(100)),
    ]
    documents = assign_doc_ids(texts) + [(5000, original)] * 150 + [(5000, texts[-1])]
    actual = find_similar_documents(
        make_df(TEXT_SCHEMA, documents), 3, 0.9, shard_bytes=20_000, tile_shingles=5000
    )
    assert_same_rows(actual, brute_force.similar_documents(documents, 3, 0.9))


def test_drop_similar_keeps_lowest_id_per_group_and_preserves_columns():
    rows = [
        ("x", 2, "a b c"),
        ("y", 1, "A  b c"),
        (None, 3, None),
        ("z", 4, None),
        ("z", None, "a b c"),
    ]
    assert_same_rows(
        drop_similar(make_df("kept string, doc_id int, text string", rows)), rows[1:]
    )


def test_empty_input_returns_no_rows():
    assert to_sorted_rows(find_similar_documents(make_df(TEXT_SCHEMA, []))) == []
