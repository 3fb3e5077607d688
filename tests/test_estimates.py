"""Test approximate aggregates against exact results, and the request failure model on held-out tasks."""

from bisect import bisect_left, bisect_right
from random import Random
from statistics import fmean

import pytest

from stationflow import schemas
from stationflow.operators import packing
from stationflow.plans import risk
from stationflow.queries import bookkeeping, planning, planning_sql, store
from stationflow.queries.store_sql import DATED_ROWS
from tests.builders import DAY, SENDER, make_work_item, january, make_df, task_id
from tests.comparison import assert_same_rows, to_sorted_rows, run_sql

SORTED_VALUES_SQL = f"""
SELECT network, variable, month(day), list(number ORDER BY number) FROM ({DATED_ROWS}) JOIN station_catalog USING (id)
WHERE network IS NOT NULL AND number BETWEEN -60 AND 60 GROUP BY ALL
"""
EXACT_COUNTS_SQL = f"""
SELECT coalesce(year(start_ts), -1), count(*), count(DISTINCT id), count(DISTINCT task),
       count(DISTINCT (id, start_ts, variable))
FROM ({DATED_ROWS}) GROUP BY ROLLUP (year(start_ts))
"""
TASK_LABELS_SQL = f"""
SELECT DISTINCT task_id, task_id IN (SELECT task FROM ({planning_sql.FAILURE_MENTIONS})), task_id[1] BETWEEN '0' AND '3'
FROM request_ledger
"""


@pytest.fixture(params=["odd", "sample"])
def folder(request, odd_snapshot, samples) -> str:
    return odd_snapshot if request.param == "odd" else str(samples / "sf0.1")


def test_approx_quantiles_are_group_values_within_one_percent_rank_error(spark, folder):
    estimates = to_sorted_rows(store.approx_value_quantiles(spark, folder))
    groups = to_sorted_rows(run_sql(SORTED_VALUES_SQL, folder))
    for estimate, (*key, values) in zip(estimates, groups, strict=True):
        assert estimate[:4] == (*key, len(values))
        for quantile, value in zip((0.05, 0.5, 0.95), estimate[4:]):
            lower_rank = bisect_left(values, value)
            upper_rank = bisect_right(values, value)
            assert (
                lower_rank < upper_rank
                and lower_rank / len(values) <= quantile + 0.01
                and upper_rank / len(values) >= quantile - 0.01
            )


def test_approx_distinct_counts_are_within_five_percent(spark, folder):
    estimates = to_sorted_rows(store.approx_store_counts(spark, folder))
    counts = to_sorted_rows(run_sql(EXACT_COUNTS_SQL, folder))
    for estimated, exact in zip(estimates, counts, strict=True):
        assert estimated[:2] == exact[:2]
        assert estimated[2:] == pytest.approx(exact[2:], rel=0.05)


def held_out_auc(tasks: list[tuple]) -> float:
    positive_scores, negative_scores = (
        [row[3] for row in tasks if row[2] and row[1] == label]
        for label in (True, False)
    )
    return fmean(
        (pos > neg) + (pos == neg) / 2
        for pos in positive_scores
        for neg in negative_scores
    )


def test_every_sent_task_has_label_and_risk_score(spark, odd_snapshot):
    tasks = to_sorted_rows(bookkeeping.task_failure_model(spark, odd_snapshot))
    assert_same_rows(
        [task[:3] for task in tasks], run_sql(TASK_LABELS_SQL, odd_snapshot)
    )
    assert all(0 <= task[3] <= 1 for task in tasks)


def test_risk_scores_meet_auc_threshold_on_held_out_sample_tasks(spark, samples):
    assert (
        held_out_auc(
            to_sorted_rows(
                bookkeeping.task_failure_model(spark, str(samples / "sf0.1"))
            )
        )
        >= 0.7
    )


def test_saved_model_predicts_higher_risk_for_large_requests(workspace):
    rng, ledger, failures = Random(6), [], []
    for number in range(400):
        days = rng.randrange(30_000)
        ledger += [
            (
                task_id(number),
                *make_work_item("Alfa", "a", january(1) - days * DAY, january(1)),
            )
        ] * rng.randint(1, 2)
        failures += [task_id(number)] * (rng.random() < (days / 30_000) ** 3)

    def train(failed_tasks: list[str]) -> list[tuple]:
        notes = make_df(
            schemas.TASK_NOTES,
            [(n, "invalid_tasks.txt", task) for n, task in enumerate(failed_tasks)],
        )
        return to_sorted_rows(
            risk.train_failure_model(workspace, make_df(schemas.LEDGER, ledger), notes)
        )

    tasks = train(failures)
    assert held_out_auc(tasks) >= 0.8
    without_held_out_failures = train(
        [task for task in failures if task[0] not in "0123"]
    )
    assert [task[3] for task in without_held_out_failures] == [
        task[3] for task in tasks
    ]

    items = [
        make_work_item("Alfa", "a", january(1) - days * DAY, january(1))
        for days in (17_000, 10)
    ]
    requests = packing.build_batch_requests(
        packing.pack_first_fit(make_df(schemas.WORK_ITEMS, items)), SENDER
    )
    (_, large_request_risk), (_, small_request_risk) = to_sorted_rows(
        risk.score_requests(workspace, requests).select("send_order", "risk")
    )
    assert large_request_risk > small_request_risk


def test_every_planned_request_has_risk_score(spark, odd_snapshot):
    scored = planning.planned_request_risks(spark, odd_snapshot)
    planned = run_sql(planning_sql.PLANNED_REQUESTS, odd_snapshot)
    assert_same_rows(
        scored.filter("risk BETWEEN 0 AND 1").drop("risk"),
        planned.select(scored.columns[:-1]),
    )
