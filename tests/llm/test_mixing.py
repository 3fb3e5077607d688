"""Tests for source mixing: hand-computed targets, exponentially tilted sampling rates and rounding."""

import random
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import DataFrame

from stationflow.llm.mixing import Mix, with_word_count
from tests.builders import make_df
from tests.comparison import assert_same_rows, to_sorted_rows
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    TEXT_SCHEMA,
    make_df_with_conflicting_columns,
    generate_prose,
)

SIZE_SCHEMA = "doc_id long, source string, size long"
WEIGHT_SCHEMA = "source string, weight double"


def run_mixing(sizes_df: DataFrame, weights: dict, **options) -> pd.DataFrame:
    copies_df = Mix.plan(
        sizes_df, make_df(WEIGHT_SCHEMA, weights.items()), **options
    ).with_copies(sizes_df)
    return copies_df.toPandas().sort_values("doc_id", ignore_index=True)


def test_excess_from_capped_sources_is_redistributed_until_all_are_within_limits():
    sizes = {"a": 100, "b": 220, None: 500, "": 180, "unweighted": 200, "wordless": 0}
    rows = [
        (doc_id, source, size // 10)
        for source, size in sizes.items()
        for doc_id in range(10)
    ]
    result = run_mixing(
        make_df(SIZE_SCHEMA, rows),
        {"a": 5, "b": 2, None: 1.5, "": 0.5, "wordless": 5, "absent": 9},
        scale=1.0,
    )
    result["taken"] = result["copies"] * result["size"]
    by_source = (
        result.fillna({"source": "null"})
        .groupby("source")
        .agg({"target": "max", "taken": "sum"})
    )
    # Of the 1200-word budget, "a" is capped at 200. "b" would then get 500 but is capped at 440, leaving 560 for the other two.
    targets = {"a": 200, "b": 440, "null": 420, "": 140, "unweighted": 0, "wordless": 0}
    assert by_source["target"].to_dict() == pytest.approx(targets)
    assert by_source["taken"].to_dict() == targets | {"null": 400, "": 144}


def test_tilted_sampling_rates_meet_targets_and_are_deterministic():
    rng = random.Random(0)
    sources = rng.choices(["hot", "up", "nearly full", "rare"], [6, 2, 1, 1], k=6000)
    rows = [
        (doc_id, source, int(rng.lognormvariate(5, 1.5)))
        for doc_id, source in enumerate(sources)
    ]
    totals = Counter()
    for _, source, size in rows:
        totals[source] += size
    targets = {
        source: totals[source] * rate
        for source, rate in zip(sorted(totals), [0.6, 2.999, 0.001, 1.7])
    }
    options = {"scale": sum(targets.values()) / totals.total(), "max_copies": 3}

    result = run_mixing(make_df(SIZE_SCHEMA, rows), targets, **options)
    for source, group in result[result["size"] > 0].groupby("source"):
        assert (group["rate"] * group["size"]).sum() == pytest.approx(
            targets[source], rel=1e-5
        )
        assert (
            abs((group["copies"] * group["size"]).sum() - targets[source])
            <= group["size"].max() / 2
        )
        unclipped = group[group["rate"].between(1e-100, 3, inclusive="neither")]
        assert np.ptp(np.log(unclipped["rate"]) / unclipped["size"]) < 1e-12
    assert (result["copies"] - result["rate"]).abs().max() < 1 and result[
        "copies"
    ].max() == 3
    assert result["copies"].mean() == pytest.approx(result["rate"].mean(), rel=0.02)
    assert run_mixing(
        make_df(SIZE_SCHEMA, rows).repartition(7), targets, **options
    ).equals(result)


def test_upsampling_duplicates_entire_rows():
    rows = [
        (doc_id, text, "twice")
        for doc_id, text in enumerate([*EDGE_CASE_TEXTS, generate_prose(0, 50_000)])
    ]
    rows += [(None, "no id", "twice")] * 2 + [(99, "left out", "never")]
    documents = make_df_with_conflicting_columns(f"{TEXT_SCHEMA}, source string", rows)
    sizes_df = with_word_count(documents)
    assert_same_rows(
        sizes_df.select("doc_id", "size"),
        [(row[0], len(brute_force.split_words(row[1]))) for row in rows],
    )

    mixed_df = Mix.plan(
        sizes_df, make_df(WEIGHT_SCHEMA, [("twice", 1.0), ("never", None)]), scale=5
    ).apply(documents)
    assert mixed_df.columns == documents.columns and to_sorted_rows(
        mixed_df.select("size").distinct()
    ) == [("clash",)]
    rows_with_words = [row for row in rows[:-1] if brute_force.split_words(row[1])]
    assert_same_rows(mixed_df.select("doc_id", "text", "source"), rows_with_words * 2)


@pytest.mark.parametrize("rows", [[], [(1, "a", 0), (2, None, None)]])
def test_input_without_words_yields_zero_copies(rows):
    assert run_mixing(make_df(SIZE_SCHEMA, rows), {"a": 1.0})["copies"].tolist() == [
        0
    ] * len(rows)
