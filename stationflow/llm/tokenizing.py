"""Batch tokenization from a tokenizer file: .json for the tokenizers library, .model for sentencepiece.

Most words in a batch are duplicates. If the tokenizer config guarantees that tokens never cross word boundaries, each
distinct word is encoded only once, which produces the same ids several times faster. All other tokenizers encode
the full texts.
"""

import hashlib
import json
import os
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import batched
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers

from stationflow.llm.arrays import (
    ArrowArray,
    to_list_array,
    flatten,
    lengths_to_offsets,
)

# Tokenizer pipeline steps whose output is unaffected by splitting the text after any word.
WHITESPACE_NORMALIZER = {
    "type": "Replace",
    "pattern": {"Regex": r"\s+"},
    "content": " ",
}
WORDWISE_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "NFD"},
    {"type": "Lowercase"},
    WHITESPACE_NORMALIZER,
]
WORDWISE_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}

TEXTS_PER_CALL = 64
WORDS_PER_TEXT = 200


@dataclass(frozen=True)
class TokenizerFile:
    """The contents of a tokenizer file, serialized with the tasks so that executors need no local copy."""

    content: bytes
    is_json: bool

    @classmethod
    def read(cls, path: str | Path) -> Self:
        """Read a tokenizer file from the machine that submits the job."""
        path = Path(path)
        if path.suffix not in (".json", ".model"):
            raise ValueError(f"{path} is neither a .json nor a .model file")
        return cls(path.read_bytes(), path.suffix == ".json")

    @property
    def version(self) -> str:
        """A digest of the file contents and the tokenizer library version."""
        library_version = (tokenizers if self.is_json else sentencepiece).__version__
        return hashlib.sha256(
            library_version.encode() + b"\0" + self.content
        ).hexdigest()

    @property
    def ignores_spacing(self) -> bool:
        """True if any run of whitespace produces the same ids as a single space."""
        properties = _TokenizerProperties(self)
        return (
            properties.is_wordwise and WHITESPACE_NORMALIZER in properties.normalizers
        )


class Encoder:
    """A loaded tokenizer that adds no special tokens, never truncates or pads, and treats null as an empty text."""

    def __init__(self, file: TokenizerFile) -> None:
        self._layout = _TokenizerProperties(file)
        if file.is_json:
            # Disable parallelism by default, since Spark allocates one core per task.
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            self._library = tokenizers.Tokenizer.from_buffer(file.content)
            self._library.no_truncation()
            self._library.no_padding()
        else:
            self._library = sentencepiece.SentencePieceProcessor(
                model_proto=file.content
            )

    def encode(self, texts: ArrowArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count of each text."""
        ids, segment_indices, counts = self._encode_distinct(texts)
        return flatten(ids.take(segment_indices))[0], counts

    def count(self, texts: ArrowArray) -> np.ndarray:
        """Return the token count of each text."""
        return self._encode_distinct(texts)[2]

    def _encode_distinct(
        self, texts: ArrowArray
    ) -> tuple[pa.ListArray, np.ndarray, np.ndarray]:
        """Return ids per distinct segment (word or text), the texts' segment indices, and token counts per text."""
        data, text_offsets = _to_byte_buffers(texts)
        is_boundary = (
            _word_end_mask(data)
            if self._layout.is_wordwise
            else np.zeros(len(data) + 1, bool)
        )
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        segments = _to_string_array(data, boundaries).dictionary_encode()
        ids = (self._encode_joined if self._layout.is_lossless else self._encode_each)(
            segments.dictionary
        )
        token_offsets = lengths_to_offsets(
            pc.list_value_length(ids).take(segments.indices).to_numpy()
        )
        return (
            ids,
            segments.indices.to_numpy(),
            np.diff(token_offsets[np.searchsorted(boundaries, text_offsets)]),
        )

    def _encode_joined(self, words: pa.Array) -> pa.ListArray:
        """Encode concatenated words to reduce tokenizer calls, then split the ids per word by token byte length."""
        data, offsets = _to_byte_buffers(words)
        is_text_start = ~_word_end_mask(data)[offsets]
        is_text_start[::WORDS_PER_TEXT] = True
        ids = flatten(
            self._encode_each(_to_string_array(data, offsets[is_text_start]))
        )[0]
        return to_list_array(
            ids,
            np.searchsorted(lengths_to_offsets(self._layout.token_bytes[ids]), offsets),
        )

    def _encode_each(self, texts: pa.Array) -> pa.ListArray:
        list_type = pa.list_(pa.uint32())
        ids = [
            pa.array(self._call(batch), list_type)
            for batch in batched(texts.to_pylist(), TEXTS_PER_CALL)
        ]
        return pa.chunked_array(ids, list_type).combine_chunks()

    def _call(self, texts: Sequence[str]) -> Iterable[list[int]]:
        if isinstance(self._library, tokenizers.Tokenizer):
            return [
                encoding.ids
                for encoding in self._library.encode_batch_fast(
                    texts, add_special_tokens=False
                )
            ]
        return self._library.encode(list(texts), num_threads=1)


class _TokenizerProperties:
    """Tokenization guarantees derived from the config in a tokenizer file."""

    def __init__(self, file: TokenizerFile) -> None:
        self._settings = json.loads(file.content) if file.is_json else {}
        self.normalizers = self._steps("normalizer", "normalizers")
        self._splitters = self._steps("pre_tokenizer", "pretokenizers")

    @cached_property
    def is_wordwise(self) -> bool:
        """True if splitting a text at the end of a word does not change its token ids."""
        return (
            all(step in WORDWISE_NORMALIZERS for step in self.normalizers)
            and any(
                step == WORDWISE_SPLIT or step.get("use_regex")
                for step in self._splitters
            )
            and all(
                step == WORDWISE_SPLIT or _is_byte_level_without_prefix_space(step)
                for step in self._splitters
            )
            and all(
                _respects_word_boundaries(token)
                for token in self._settings.get("added_tokens", [])
            )
            and not self._settings["model"].get("dropout")
        )

    @cached_property
    def is_lossless(self) -> bool:
        """True if `is_wordwise` holds and the tokens reproduce the input bytes exactly."""
        model = self._settings.get("model", {})
        return (
            self.is_wordwise
            and not self.normalizers
            and [step["type"] for step in self._splitters] == ["ByteLevel"]
            and model.get("type") == "BPE"
            and not (
                model.get("continuing_subword_prefix")
                or model.get("end_of_word_suffix")
            )
            and all(
                char in model["vocab"]
                for char in tokenizers.pre_tokenizers.ByteLevel.alphabet()
            )
        )

    @cached_property
    def token_bytes(self) -> np.ndarray:
        """The byte length of each token of a lossless tokenizer, indexed by token id."""
        lengths = {
            token_id: len(token)
            for token, token_id in self._settings["model"]["vocab"].items()
        }
        lengths |= {
            token["id"]: len(token["content"].encode())
            for token in self._settings.get("added_tokens", [])
        }
        return np.bincount(list(lengths), list(lengths.values())).astype(np.int32)

    def _steps(self, stage: str, sequence_key: str) -> list[dict]:
        step = self._settings.get(stage)
        return step.get(sequence_key, [step]) if step else []


def _is_byte_level_without_prefix_space(pre_tokenizer: dict) -> bool:
    return (
        pre_tokenizer["type"] == "ByteLevel" and not pre_tokenizer["add_prefix_space"]
    )


def _respects_word_boundaries(token: dict) -> bool:
    return not (
        token["lstrip"]
        or token["rstrip"]
        or token["single_word"]
        or any(map(str.isspace, token["content"]))
    )


def _word_end_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of the UTF-8 byte offsets where ASCII whitespace follows a non-whitespace character.

    All non-ASCII whitespace has lead byte C2 or E1 to E3, so offsets after characters with those bytes are excluded.
    """
    is_word_end = np.zeros(len(data) + 1, bool)
    is_word_end[1:-1] = (
        (data[1:] == 0x20) | ((data[1:] >= 0x09) & (data[1:] <= 0x0D))
    ) & (data[:-1] > 0x20)
    is_word_end[2:-1] &= data[:-2] != 0xC2
    is_word_end[3:-1] &= (data[:-3] < 0xE1) | (data[:-3] > 0xE3)
    return is_word_end


def _to_byte_buffers(texts: ArrowArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets."""
    texts = (
        pa.chunked_array([texts] if isinstance(texts, pa.Array) else texts)
        .fill_null("")
        .combine_chunks()
    )
    joined = pc.binary_join(
        to_list_array(texts.cast(pa.string()), np.array([0, len(texts)])), ""
    )[0]
    return np.frombuffer(joined.as_buffer(), np.uint8), lengths_to_offsets(
        pc.binary_length(texts).to_numpy()
    )


def _to_string_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )
