"""Tests for encoding, cached token counts and packing against full-text output from the tokenizer libraries."""

import json
from collections import defaultdict
from collections.abc import Callable
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.dataset as ds
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from stationflow.llm.packing import pack_sequences, write_buckets
from stationflow.llm.token_counts import count_tokens
from stationflow.llm.tokenizing import Encoder, TokenizerFile
from tests.builders import make_df
from tests.comparison import assert_same_rows, to_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    TEXT_SCHEMA,
    make_df_with_conflicting_columns,
    assign_doc_ids,
    generate_prose,
)

BYTES = "byte_bpe_50k.json"
WORDS = "word_bpe_49k.json"
PIECES = "piece_bpe_32k.model"

FRAGMENTS = [
    *" \t\n\r\x0b\x0c\x1c\x1f\x00\x85\xa0\u1680\u180e\u2003\u2028\u202f\u3000\ufeff\u0301aBΣé語1.'👧",
    *["  ", " ", " ", "s", "ll", "the", "<|endoftext|>", "<|startoftext|>"],
]

DOCUMENTS = [
    *assign_doc_ids(
        [
            *EDGE_CASE_TEXTS,
            generate_prose("long", 30_000, "bb"),
            *(generate_prose(size, size, "dd") for size in range(0, 300, 7)),
        ]
    ),
    *[(None, "no id"), (5, "a  repeated\nrow"), (6, "a repeated row")] * 2,
]


@cache
def plain_encoding(path: Path) -> Callable[[str | None], list[int]]:
    if path.suffix == ".model":
        processor = SentencePieceProcessor(model_file=str(path))
        return lambda text: processor.encode(text or "")
    tokenizer = Tokenizer.from_file(str(path))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@cache
def encoder_of(path: Path) -> Encoder:
    return Encoder(TokenizerFile.read(path))


def assert_token_ids_match_reference(path: Path, texts: list[str | None]) -> None:
    token_ids, counts = encoder_of(path).encode(pa.array(texts, pa.string()))
    expected = list(map(plain_encoding(path), texts))
    assert counts.tolist() == list(map(len, expected)) and token_ids.tolist() == sum(
        expected, []
    )


@pytest.mark.parametrize("name", [BYTES, WORDS, PIECES])
@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.none()
        | st.text()
        | st.lists(st.sampled_from(FRAGMENTS), min_size=8).map("".join)
    )
)
def test_distinct_word_encoding_matches_full_text_encoding(
    tokenizer_folder, name, texts
):
    assert_token_ids_match_reference(tokenizer_folder / name, texts)


@pytest.mark.parametrize("change", [{"add_prefix_space": True}, {"use_regex": False}])
def test_falls_back_to_full_text_when_word_splitting_is_unsupported(
    tokenizer_folder, tmp_path, change
):
    config = json.loads((tokenizer_folder / BYTES).read_bytes())
    config["pre_tokenizer"] |= change
    (tmp_path / BYTES).write_text(json.dumps(config))
    assert_token_ids_match_reference(tmp_path / BYTES, EDGE_CASE_TEXTS)


@pytest.mark.parametrize("name", [BYTES, WORDS, PIECES])
def test_token_counts_for_edge_case_long_and_duplicate_rows(
    tokenizer_folder, tmp_path, name
):
    counts = count_tokens(
        make_df_with_conflicting_columns(TEXT_SCHEMA, DOCUMENTS),
        TokenizerFile.read(tokenizer_folder / name),
        str(tmp_path),
    )
    encode = plain_encoding(tokenizer_folder / name)
    assert_same_rows(
        counts,
        [
            (doc_id, len((text or "").encode()), len(encode(text)))
            for doc_id, text in DOCUMENTS
        ],
    )


def test_encodes_only_distinct_cache_misses_per_tokenizer(tokenizer_folder, tmp_path):
    def run_and_get_cache_size(name: str, *texts: str) -> int:
        path = tokenizer_folder / name
        counts = count_tokens(
            make_df(TEXT_SCHEMA, enumerate(texts)),
            TokenizerFile.read(path),
            str(tmp_path),
        )
        assert [n_tokens for _, _, n_tokens in to_sorted_rows(counts)] == [
            len(plain_encoding(path)(text)) for text in texts
        ]
        return ds.dataset(tmp_path).count_rows()

    assert run_and_get_cache_size(WORDS) == 0
    assert run_and_get_cache_size(WORDS, "a b", "a b", "a \n b", "c") == 2
    assert run_and_get_cache_size(WORDS, "c", "a\tb") == 2
    assert run_and_get_cache_size(WORDS, "c", "d e f") == 3
    assert run_and_get_cache_size(BYTES, "a b", "a \n b") == 5


@pytest.mark.parametrize("max_length", [1, 16, 1024])
def test_packed_sequences_reconstruct_every_document(tokenizer_folder, max_length):
    path = tokenizer_folder / BYTES
    documents = DOCUMENTS if max_length > 1 else DOCUMENTS[:5]
    packed_df = pack_sequences(
        make_df_with_conflicting_columns(TEXT_SCHEMA, documents),
        TokenizerFile.read(path),
        max_length,
        7,
        90_000,
    )
    sequences = packed_df.toArrow().sort_by("sequence_id").to_pylist()
    assert len({row["sequence_id"] for row in sequences}) == len(sequences)
    assert [row["length"] for row in sequences] == sorted(
        (row["length"] for row in sequences), reverse=True
    )

    chunks_by_doc = defaultdict(list)
    for row in sequences:
        chunks_by_doc[row["doc_id"]].append(
            (row["start"], row["length"], row["doc_tokens"], row["token_ids"])
        )
    for doc_id, text in set(documents):
        token_ids, unique_chunks = plain_encoding(path)(text) + [7], sorted(
            set(chunks_by_doc[doc_id])
        )
        remainder_lengths = [
            1 << bit
            for bit in reversed(range(10))
            if len(token_ids) % max_length >> bit & 1
        ]
        lengths = [max_length] * (len(token_ids) // max_length) + remainder_lengths
        assert [chunk[:3] for chunk in unique_chunks] == [
            (end - n, n, len(token_ids)) for end, n in zip(np.cumsum(lengths), lengths)
        ]
        assert (
            np.frombuffer(b"".join(chunk[3] for chunk in unique_chunks), "<u4").tolist()
            == token_ids
        )
        assert len(chunks_by_doc[doc_id]) == len(unique_chunks) * documents.count(
            (doc_id, text)
        )


def test_packing_ignores_input_partitioning_and_partitions_output_by_length(
    spark, tokenizer_folder, tmp_path
):
    documents = make_df(TEXT_SCHEMA, DOCUMENTS)
    tokenizer = TokenizerFile.read(tokenizer_folder / BYTES)
    packed_df = pack_sequences(documents, tokenizer, 64)
    write_buckets(
        pack_sequences(documents.repartition(5), tokenizer, 64), str(tmp_path / "out")
    )
    assert {path.name for path in tmp_path.glob("out/length=*")} == {
        f"length={2**bit}" for bit in range(7)
    }
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "out")).select(packed_df.columns), packed_df
    )
    assert to_sorted_rows(pack_sequences(make_df(TEXT_SCHEMA, []), tokenizer)) == []
    with pytest.raises(ValueError, match="power of two"):
        pack_sequences(documents, tokenizer, 1000)
