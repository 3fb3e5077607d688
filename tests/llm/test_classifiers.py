"""Tests for the language and quality models: held-out accuracy, reference formulas and edge cases."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import col

from stationflow.llm import quality
from stationflow.llm.language_id import LanguageModel
from stationflow.llm.quality import QualityModel, score_quality, extract_text_features
from tests.builders import make_df
from tests.comparison import to_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    TEXT_SCHEMA,
    make_df_with_conflicting_columns,
    generate_low_quality_text,
    generate_prose,
)

LANGUAGE_EXAMPLE_SCHEMA = "lang string, text string"
QUALITY_EXAMPLE_SCHEMA = "label int, text string"


@pytest.fixture(scope="module")
def languages() -> LanguageModel:
    """Fit a language identification model on an imbalanced sample dominated by one language."""
    examples = [
        (lang, generate_prose(seed, 40, lang))
        for lang in SYLLABLES
        for seed in range(900 if lang == "aa" else 20)
    ]
    examples += [
        (None, generate_prose(0, 40)),
        ("none", None),
        ("none", "123"),
        *examples[:5],
    ]
    return LanguageModel.fit(
        make_df_with_conflicting_columns(LANGUAGE_EXAMPLE_SCHEMA, examples),
        max_examples=200,
        n_landmarks=32,
    )


def fit_quality_model(examples: list[tuple]) -> QualityModel:
    return QualityModel.fit(
        make_df(QUALITY_EXAMPLE_SCHEMA, examples).withColumn(
            "statistics", extract_text_features("text")
        )
    )


def test_predicts_language_of_held_out_texts(languages):
    held_out = [
        (lang, generate_prose(-n_words, n_words, lang).title())
        for lang in SYLLABLES
        for n_words in [*range(6, 60), 50_000]
    ]
    predictions = to_sorted_rows(
        languages.predict(make_df(LANGUAGE_EXAMPLE_SCHEMA, held_out)).select(
            "lang", "lang_pred", "score"
        )
    )
    assert all(
        lang == lang_pred and 0.5 < score <= 1 for lang, lang_pred, score in predictions
    )


def test_uses_full_text_and_marks_texts_without_letters_undetermined(languages):
    texts = [". " * 100_000 + generate_prose(0, 30, "dd"), *EDGE_CASE_TEXTS]
    predictions = languages.predict(
        make_df_with_conflicting_columns(TEXT_SCHEMA, enumerate(texts))
    )
    rows = to_sorted_rows(predictions.select("doc_id", "lang_pred", "score"))
    assert rows[0][1] == "dd" and predictions.columns.count("score") == 1
    for (_, lang, score), text in zip(rows, texts, strict=True):
        has_letter = any(map(str.isalpha, text or ""))
        assert (
            (lang in SYLLABLES and 0 < score <= 1)
            if has_letter
            else (lang, score) == ("und", 0)
        )


def test_matches_exact_kernel_ridge_regression_when_all_examples_are_landmarks():
    def extract_ngrams(text: str) -> set[str]:
        return {
            f" {text} "[start : start + n]
            for n in range(1, 5)
            for start in range(len(text) + 3 - n)
        }

    def kernel(left_texts: list[str], right_texts: list[str]) -> np.ndarray:
        right_ngrams = list(map(extract_ngrams, right_texts))
        return np.array(
            [
                [len(a & b) / math.sqrt(len(a) * len(b)) for b in right_ngrams]
                for a in map(extract_ngrams, left_texts)
            ]
        )

    examples = [
        (lang, generate_prose(seed, 6, lang))
        for lang in ("aa", "cc")
        for seed in range(5)
    ]
    train_texts = [text for _, text in examples]
    mixed_texts = [
        f"{generate_prose(9, n)} {generate_prose(9, 8 - n, 'cc')}" for n in (1, 2, 6, 7)
    ]
    targets = np.repeat(np.eye(2), 5, axis=0)
    outputs = (
        kernel(mixed_texts, train_texts)
        @ np.linalg.solve(kernel(train_texts, train_texts) + 0.3 * np.eye(10), targets)
    ).clip(0)

    model = LanguageModel.fit(make_df(LANGUAGE_EXAMPLE_SCHEMA, examples), ridge=0.3)
    _, _, predicted_langs, scores = zip(
        *to_sorted_rows(model.predict(make_df(TEXT_SCHEMA, enumerate(mixed_texts))))
    )
    assert predicted_langs == ("cc", "cc", "aa", "aa")
    assert scores == pytest.approx(outputs.max(axis=1) / outputs.sum(axis=1), abs=0.02)


@pytest.mark.parametrize(
    ("examples", "expected"), [([], ("und", 0)), ([("xx", "a")] * 3, ("xx", 1))]
)
def test_handles_zero_or_one_training_language(examples, expected):
    model = LanguageModel.fit(make_df(LANGUAGE_EXAMPLE_SCHEMA, examples))
    assert to_sorted_rows(
        model.predict(make_df(TEXT_SCHEMA, [(1, "text")])).select("lang_pred", "score")
    ) == [expected]
    assert to_sorted_rows(model.predict(make_df(TEXT_SCHEMA, []))) == []


def test_scores_quality_of_held_out_edge_case_and_long_texts():
    def make_examples(seeds: range) -> list[tuple]:
        return [
            row
            for seed in seeds
            for row in (
                (1, generate_prose(seed, 20 + seed)),
                (0, generate_low_quality_text(seed, 20 + seed)),
            )
        ]

    model = fit_quality_model(
        [
            *make_examples(range(0, 200, 2)),
            (None, generate_low_quality_text(1, 50)),
            (7, generate_low_quality_text(2, 50)),
            (1, None),
        ]
    )
    held_out = [
        *make_examples(range(1, 200, 2)),
        (0, f"{generate_prose(0, 200)} {generate_low_quality_text(0, 30_000)}"),
    ]
    scored = to_sorted_rows(
        score_quality(make_df(QUALITY_EXAMPLE_SCHEMA, held_out), model).select(
            "label", "score"
        )
    )
    assert all(label == round(score) for label, score in scored)

    edge_case_rows = to_sorted_rows(
        score_quality(
            make_df_with_conflicting_columns(
                TEXT_SCHEMA, list(enumerate(EDGE_CASE_TEXTS)) * 2
            ),
            model,
        ).select("doc_id", "score")
    )
    assert (
        all(0 <= score <= 1 for _, score in edge_case_rows)
        and edge_case_rows[::2] == edge_case_rows[1::2]
    )
    assert len({score for _, score in edge_case_rows[:6]}) == 1


def test_text_features_match_hand_computed_values():
    (features,) = (
        make_df(TEXT_SCHEMA, [(1, "Go go go go, 42 $!")])
        .select(extract_text_features("text"))
        .first()
    )
    ratios = [1 / 13, 2 / 13, 1 / 13, 1 / 13, 1 / 13, 1 / 6, 0, 1 / 6, 1 / 6]
    assert features == pytest.approx(
        [math.log(7), math.log(13 / 6), *np.arcsin(np.sqrt(ratios))]
    )


def test_scores_match_gaussian_posterior_with_covariance_shrinkage():
    rng = np.random.default_rng(0)
    n_features = len(quality.FEATURE_NAMES)
    classes = [
        rng.normal(size=(n, n_features)) @ rng.normal(size=(n_features, n_features))
        for n in (30, 70)
    ]
    class_covs = [np.cov(points.T, bias=True) for points in classes]
    pooled_cov = 0.3 * class_covs[0] + 0.7 * class_covs[1]
    points = np.vstack(classes)
    weights = []
    for class_points, covariance in zip(classes, class_covs):
        covariance = (
            0.5 * covariance
            + 0.2 * pooled_cov
            + np.diag(0.3 * np.diag(pooled_cov) + quality.MIN_VARIANCE)
        )
        centred = points - class_points.mean(axis=0)
        mahalanobis_sq = np.einsum(
            "ij,jk,ik->i", centred, np.linalg.inv(covariance), centred
        )
        weights.append(
            (len(class_points) + 1)
            * np.exp(-mahalanobis_sq / 2)
            / math.sqrt(np.linalg.det(covariance))
        )

    df = make_df("number int, statistics array<double>", enumerate(points.tolist()))
    model = QualityModel.fit(
        df.withColumn("label", (col("number") >= 30).cast("int")),
        pooling=0.2,
        shrinkage=0.3,
    )
    scores = [
        score
        for _, score in to_sorted_rows(df.select("number", model.score("statistics")))
    ]
    assert scores == pytest.approx(weights[1] / sum(weights))


@pytest.mark.parametrize(
    ("labels", "score"), [([], 1 / 2), ([1, 1], 3 / 4), ([0, None], 1 / 3)]
)
def test_scores_are_constant_when_a_training_class_is_missing(labels, score):
    model = fit_quality_model(
        [(label, generate_prose(seed, 30)) for seed, label in enumerate(labels)]
    )
    scores = to_sorted_rows(
        score_quality(make_df(TEXT_SCHEMA, enumerate(EDGE_CASE_TEXTS)), model).select(
            "score"
        )
    )
    assert [actual for (actual,) in scores] == pytest.approx(
        [score] * len(EDGE_CASE_TEXTS)
    )
    assert to_sorted_rows(score_quality(make_df(TEXT_SCHEMA, []), model)) == []
