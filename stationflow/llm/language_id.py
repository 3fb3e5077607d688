"""Identifies languages by kernel ridge regression on a string kernel.

The blended-spectrum presence kernel of two texts is the number of distinct character n-grams (of all lengths up to
MAX_GRAM) that they share, divided by the geometric mean of their distinct n-gram counts. The Nystrom method represents
each text by its kernel values against a few landmark texts, and a one-vs-rest ridge regression is fitted on these
features. The normal equations are aggregated on the executors, so only their partial sums are collected.

N-grams are hashed into a fixed number of slots (feature hashing). The landmarks and regression coefficients can then
be combined into one weight matrix, so scoring a batch of texts takes a single matrix multiplication.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    arrow_udf,
    col,
    isnotnull,
    lit,
    make_valid_utf8,
    map_from_arrays,
    pmod,
    row_number,
    when,
    xxhash64,
)

from stationflow.llm.words import to_code_points
from stationflow.runtime import materialize

UNDETERMINED = "und"

MAX_GRAM = 4
SLOT_BITS = 15
BATCH_ROWS = 32
FIT_TASKS = 16

# An odd number near 2^32 divided by the golden ratio, for multiplicative hashing.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class LanguageModel:
    """Linear language classifier. `weights` has one row per hash slot and one column per entry in `languages`."""

    languages: tuple[str, ...]
    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        max_examples: int = 8000,
        n_landmarks: int = 256,
        ridge: float = 0.01,
    ) -> Self:
        """Train on the full `text` and the `lang` label of up to roughly `max_examples` rows.

        Examples and landmarks are sampled by text hash, with an equal quota per language; duplicate rows count once.
        Rows with a null language or no letters are ignored. If no rows remain, the model has no languages.
        """
        valid_examples = examples.filter(isnotnull("lang") & _has_letter())
        valid_examples = valid_examples.select(
            "lang",
            make_valid_utf8("text").alias("text"),
            xxhash64("text").alias("draw"),
        )
        cutoffs = _compute_sample_cutoffs(
            valid_examples, max_examples, max_languages=n_landmarks
        )
        languages = tuple(cutoffs)
        if not languages:
            return cls((), np.zeros((1 << SLOT_BITS, 0), np.float32))

        cutoff = map_from_arrays(lit(list(cutoffs)), lit(list(cutoffs.values())))[
            col("lang")
        ]
        sample = materialize(valid_examples.filter(col("draw") <= cutoff).distinct())
        rank = row_number().over(Window.partitionBy("lang").orderBy("draw"))
        landmark_texts = (
            sample.withColumn("rank", rank)
            .filter(col("rank") <= n_landmarks // len(languages))
            .select("text")
        )
        landmarks = sorted(
            bytes(row.slots)
            for row in landmark_texts.mapInArrow(
                _pack_features, "slots binary"
            ).collect()
        )

        partitions = sample.groupBy(pmod("draw", lit(FIT_TASKS)).alias("part"))
        partial_sums = partitions.applyInArrow(
            lambda partition: _build_normal_equations(partition, landmarks, languages),
            "sums binary",
        )
        equations = sum(
            np.frombuffer(buffer)
            for buffer in sorted(bytes(row.sums) for row in partial_sums.collect())
        )
        return cls(
            languages,
            _solve_weights(equations.reshape(len(landmarks), -1), landmarks, ridge),
        )

    def predict(self, documents: DataFrame) -> DataFrame:
        """Add `lang_pred` and `score` columns, based only on each row's full `text`.

        The score, from 0 to 1, is the language's share of all positive regression outputs; ties are broken by
        language name. Returns "und" with score 0 if the text is null or has no letters, or the model has no languages.
        """

        @arrow_udf("lang_pred string, score double")
        def classify(texts: pa.Array) -> pa.Array:
            labels = np.full(len(texts), UNDETERMINED, object)
            scores = np.zeros(len(texts))
            if self.languages and texts.null_count < len(texts):
                outputs = np.vstack(
                    [
                        features @ self.weights
                        for features in _hash_ngram_features(texts.drop_null())
                    ]
                )
                clipped = np.maximum(
                    outputs.astype(np.float64), np.finfo(np.float32).tiny
                )
                is_valid = texts.is_valid().to_numpy(zero_copy_only=False)
                labels[is_valid] = np.array(self.languages, object)[
                    outputs.argmax(axis=1)
                ]
                scores[is_valid] = clipped.max(axis=1) / clipped.sum(axis=1)
            return pa.StructArray.from_arrays(
                [pa.array(labels, pa.string()), scores], ["lang_pred", "score"]
            )

        prediction = classify(when(_has_letter(), make_valid_utf8("text")))
        return documents.withColumns(
            {"lang_pred": prediction["lang_pred"], "score": prediction["score"]}
        )


def _has_letter() -> Column:
    return col("text").rlike(r"\p{L}")


def _compute_sample_cutoffs(
    examples: DataFrame, max_examples: int, max_languages: int
) -> dict[str, int]:
    """Return the `draw` hash cutoff that fills each language's quota of distinct texts, ordered by language."""
    summary = examples.groupBy("lang").agg(approx_count_distinct("draw"), F.min("draw"))
    language_stats = summary.orderBy("lang").limit(max_languages + 1).collect()
    if len(language_stats) > max_languages:
        raise ValueError(
            f"{max_languages} landmarks are too few to give each language one"
        )
    return {
        lang: max(
            min_hash,
            min((max_examples << 64) // (len(language_stats) * n_texts), 2**64 - 1)
            - 2**63,
        )
        for lang, n_texts, min_hash in language_stats
    }


def _hash_ngram_features(texts: pa.Array | pa.ChunkedArray) -> Iterator[np.ndarray]:
    """Yield a binary feature matrix per batch, marking the hash slots of each lowercased text's n-grams."""
    for start in range(0, len(texts), BATCH_ROWS):
        batch = texts[start : start + BATCH_ROWS].to_pylist()
        features = np.zeros((len(batch), 1 << SLOT_BITS), np.float32)
        for row, text in zip(features, batch):
            code_points = to_code_points(f" {text.lower()} ")
            hashes = np.ones_like(code_points)
            for offset in range(MAX_GRAM):
                hashes = (
                    hashes[: len(code_points) - offset] + code_points[offset:]
                ) * _HASH_MULTIPLIER
                row[(hashes >> (32 - SLOT_BITS)).astype(np.intp)] = 1
        yield features


def _normalize_rows(features: np.ndarray) -> np.ndarray:
    """L2-normalize binary feature rows so that their inner products equal the kernel values."""
    return features / np.sqrt(features.sum(axis=1, keepdims=True, dtype=np.float32))


def _pack_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for features in (
        features
        for batch in batches
        for features in _hash_ngram_features(batch["text"])
    ):
        yield pa.record_batch(
            {"slots": [bits.tobytes() for bits in np.packbits(features > 0, axis=1)]}
        )


def _unpack_landmarks(landmarks: list[bytes]) -> np.ndarray:
    return _normalize_rows(
        np.unpackbits(np.frombuffer(b"".join(landmarks), np.uint8)).reshape(
            len(landmarks), -1
        )
    )


def _build_normal_equations(
    examples: pa.Table, landmarks: list[bytes], languages: tuple[str, ...]
) -> pa.Table:
    """Compute [K'K | K'Y], where K is the example-landmark kernel matrix and Y holds one-hot language labels."""
    examples, basis = examples.sort_by("draw"), _unpack_landmarks(landmarks)
    kernel = np.vstack(
        [
            _normalize_rows(features) @ basis.T
            for features in _hash_ngram_features(examples["text"])
        ]
    ).astype(np.float64)
    targets = np.array(
        [
            [lang == language for language in languages]
            for lang in examples["lang"].to_pylist()
        ]
    )
    return pa.table({"sums": [(kernel.T @ np.hstack([kernel, targets])).tobytes()]})


def _solve_weights(
    equations: np.ndarray, landmarks: list[bytes], ridge: float
) -> np.ndarray:
    """Solve for the slot weights, dropping directions with tiny eigenvalues (e.g. from near-duplicate landmarks)."""
    basis = _unpack_landmarks(landmarks)
    eigenvalues, eigenvectors = np.linalg.eigh((basis @ basis.T).astype(np.float64))
    above_cutoff = eigenvalues > 1e-5 * eigenvalues.max()
    projection = eigenvectors[:, above_cutoff] / np.sqrt(eigenvalues[above_cutoff])
    gram, moments = np.hsplit(equations, [len(landmarks)])
    coefficients = np.linalg.solve(
        projection.T @ gram @ projection + ridge * np.eye(above_cutoff.sum()),
        projection.T @ moments,
    )
    return basis.T @ (projection @ coefficients).astype(np.float32)
