"""Score document quality using regularised quadratic discriminant analysis on text features.

Good and bad documents are each modelled as a Gaussian. Their means and covariances come from one aggregation over all
labelled rows; each covariance is shrunk towards the pooled covariance and its diagonal (Friedman, "Regularized
Discriminant Analysis", 1989). The score is the posterior probability of the good class, computed from the log odds.
"""

import math
import unicodedata
from collections import Counter
from dataclasses import dataclass
from itertools import combinations_with_replacement, pairwise
from operator import eq
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, expr, make_valid_utf8

from stationflow.llm.arrays import flatten
from stationflow.llm.words import to_code_points
from stationflow.operators.matrices import as_arrays

FEATURE_NAMES = (
    "log_words",
    "log_word_length",
    "capitals",
    "digits",
    "sentence_marks",
    "other_punctuation",
    "symbols",
    "repeated_words",
    "repeated_word_pairs",
    "doubled_words",
    "commonest_word",
)

# Character classes, looked up by Unicode category or its first letter. Unmapped characters count as letters.
_LETTER, _SPACE, _CAPITAL, _DIGIT, _SENTENCE_MARK, _PUNCTUATION, _SYMBOL = range(7)
_CHAR_CLASSES = {
    "Lu": _CAPITAL,
    "N": _DIGIT,
    "P": _PUNCTUATION,
    "S": _SYMBOL,
    "C": _SYMBOL,
}
_SENTENCE_MARKS = ".,"
_CHAR_TABLE_SIZE = 0x3000

# Variance floor for every feature, including those that are constant across all labelled documents.
MIN_VARIANCE = 1e-4


def extract_text_features(text: Column | str) -> Column:
    """Compute a feature array over the full text, in FEATURE_NAMES order. Null and blank texts yield zeros."""
    char_classes = np.array(
        [*map(_classify_char, map(chr, range(_CHAR_TABLE_SIZE))), _LETTER], np.uint8
    )

    # Use the same UDF type as the scoring UDF so that Spark runs both in one Python worker.
    @arrow_udf("array<double>")
    def extract_features(texts: pa.Array) -> pa.Array:
        rows = [_compute_features(text.as_py() or "", char_classes) for text in texts]
        return as_arrays(np.array(rows, np.float64).reshape(-1, len(FEATURE_NAMES)))

    return extract_features(make_valid_utf8(text))


@dataclass(frozen=True)
class Gaussian:
    """Gaussian model of one document class. `whitening` is the inverse of the Cholesky factor of its covariance."""

    log_prior: float
    mean: np.ndarray
    whitening: np.ndarray

    def log_weight(self, features: np.ndarray) -> np.ndarray:
        """Return the log prior plus the log density for each row, up to a constant."""
        mahalanobis = np.square((features - self.mean) @ self.whitening.T).sum(axis=1)
        return self.log_prior + np.log(np.diag(self.whitening)).sum() - mahalanobis / 2


@dataclass(frozen=True)
class QualityModel:
    """A fitted binary quality classifier with one Gaussian per class."""

    bad: Gaussian
    good: Gaussian

    @classmethod
    def fit(
        cls, examples: DataFrame, pooling: float = 0.5, shrinkage: float = 0.1
    ) -> Self:
        """Fit on rows with `statistics` and a `label` of 0 or 1. Rows with null or other labels are ignored.

        In each class covariance, `pooling` weights the pooled covariance and `shrinkage` weights the pooled variances.
        If a class has no examples, all documents get the same score: the Laplace-smoothed fraction of good examples.
        """
        counts, means, empirical_covs = _compute_class_moments(examples)
        pooled_cov = np.tensordot(counts, empirical_covs, 1) / max(counts.sum(), 1)
        if not counts.all():
            means[:], empirical_covs[:] = means[counts.argmax()], pooled_cov
        covariances = (1 - pooling - shrinkage) * empirical_covs + pooling * pooled_cov
        covariances += np.diag(shrinkage * np.diag(pooled_cov) + MIN_VARIANCE)
        log_priors = np.log((counts + 1) / (counts.sum() + 2))
        return cls(
            *map(
                Gaussian,
                log_priors,
                means,
                np.linalg.inv(np.linalg.cholesky(covariances)),
            )
        )

    def score(self, features: Column | str) -> Column:
        """Return the probability that a document is good, given its features from `extract_text_features`."""

        @arrow_udf("double")
        def compute_posterior(rows: pa.Array) -> pa.Array:
            matrix = flatten(rows)[0].reshape(-1, len(FEATURE_NAMES))
            log_odds = self.good.log_weight(matrix) - self.bad.log_weight(matrix)
            return pa.array(np.exp(-np.logaddexp(0, -log_odds)))

        return compute_posterior(features)


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Add a quality `score` column that depends only on each row's full `text`.

    Null and blank texts are scored as having no words. Duplicate rows get the same score.
    """
    return documents.withColumn("score", model.score(extract_text_features("text")))


def _classify_char(character: str) -> int:
    if character.isspace():
        return _SPACE
    if character in _SENTENCE_MARKS:
        return _SENTENCE_MARK
    category = unicodedata.category(character)
    return _CHAR_CLASSES.get(category, _CHAR_CLASSES.get(category[0], _LETTER))


def _compute_features(text: str, char_classes: np.ndarray) -> list[float]:
    """Compute one text's features, transforming sizes (log) and ratios (arcsine square root) to be more Gaussian."""
    words = text.split()
    if not words:
        return [0.0] * len(FEATURE_NAMES)
    char_counts = np.bincount(
        char_classes.take(to_code_points(text), mode="clip"), minlength=_SYMBOL + 1
    ).tolist()
    n_words = len(words)
    n_non_space = len(text) - char_counts[_SPACE]
    word_counts = Counter(words)
    repeat_counts = [
        n_words - len(word_counts),
        n_words - 1 - len(set(pairwise(words))),
        sum(map(eq, words, words[1:])),
        max(word_counts.values()) - 1,
    ]
    ratios = [count / n_non_space for count in char_counts[_CAPITAL:]] + [
        count / n_words for count in repeat_counts
    ]
    return [
        math.log1p(n_words),
        math.log(n_non_space / n_words),
        *(math.asin(math.sqrt(ratio)) for ratio in ratios),
    ]


def _compute_class_moments(
    examples: DataFrame,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Compute the example count, mean vector and covariance matrix for each label."""
    n_features = len(FEATURE_NAMES)
    pairs = list(combinations_with_replacement(range(n_features), 2))
    mean_exprs = [f"avg(statistics[{i}])" for i in range(n_features)]
    product_exprs = [f"avg(statistics[{i}] * statistics[{j}])" for i, j in pairs]
    moments = [
        expr(f"array({', '.join(exprs)})") for exprs in (mean_exprs, product_exprs)
    ]
    labelled = examples.select(col("label").try_cast("double"), "statistics").filter(
        "label IN (0, 1)"
    )
    rows = labelled.groupBy("label").agg(F.count("*"), *moments).collect()

    counts = np.zeros(2)
    means = np.zeros((2, n_features))
    covariances = np.zeros((2, n_features, n_features))
    upper_indices = np.triu_indices(n_features)
    for label, count, mean, mean_products in rows:
        label = int(label)
        counts[label], means[label] = count, mean
        covariances[label][upper_indices] = covariances[label].T[upper_indices] = (
            mean_products
        )
        covariances[label] -= np.outer(mean, mean)
    return counts, means, covariances
