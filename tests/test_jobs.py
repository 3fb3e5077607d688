"""End-to-end tests of workspace jobs: outputs, idempotent reruns and recovery from interruptions."""

import json
from datetime import date
from pathlib import Path

import pytest

from stationflow import schemas
from stationflow.operators.planning import Backfill
from stationflow.operators.reports import RAIN_KEYWORDS
from stationflow.plans import backfill
from tests.builders import (
    DAILY_MAX,
    SENDER,
    make_data_block,
    make_work_item,
    january,
    make_observation,
    make_payload,
    make_reply,
    make_report,
    make_station_line,
    make_df,
    task_id,
    write_inputs,
)
from tests.comparison import assert_same_rows, to_sorted_rows

JANUARY_BACKFILL = Backfill("B12101", 2, 86400, january(1), january(31))
ALFA = make_work_item("Alfa", "a", january(1), january(10))
BETA_ITEM = make_work_item("Beta", "b", january(1), january(31))


@pytest.fixture
def root(tmp_path: Path) -> Path:
    write_inputs(tmp_path)
    return tmp_path


def write_report_file(
    root: Path, task: str, values: list, measure: str = "massima"
) -> None:
    text = make_report(
        [make_data_block("Alfa", values, measure)], [make_station_line("Alfa")]
    )
    (root / "reports" / f"export-{task}.csv").write_text(text)


def test_plan_requests_writes_payloads_and_separates_oversize_items(workspace, root):
    backfill.plan_requests(workspace, JANUARY_BACKFILL, SENDER, max_rows=30)
    lines = [
        line
        for path in root.glob("outbox/rows/*/part-*")
        for line in path.read_text().splitlines()
    ]
    expected = json.loads(make_payload(["a"], january(1), january(10)))
    items = json.loads(
        json.dumps([dict(zip(schemas.WORK_ITEM_COLUMNS, ALFA))], default=str)
    )
    assert [json.loads(line) for line in lines] == [
        {"send_order": 1, "payload": expected, "batch_items": items}
    ]
    assert to_sorted_rows(workspace.oversize_items.read()) == [BETA_ITEM]


def test_recorded_items_are_replanned_only_if_resume_disabled_or_task_invalid(
    workspace, root
):
    def plan_station_batches(resume: bool = True) -> list[tuple]:
        return to_sorted_rows(
            backfill.plan_requests(
                workspace, JANUARY_BACKFILL, SENDER, resume=resume
            ).select("stations")
        )

    backfill.record_replies(
        workspace,
        make_df(schemas.REPLIES, [make_reply(1, task_id(1), [BETA_ITEM, ALFA])]),
    )
    assert plan_station_batches() == []
    assert plan_station_batches(resume=False) == [(["b", "a"],)]
    (root / "invalid_tasks.txt").write_text(f"failed: {task_id(1)}")
    assert plan_station_batches() == [(["b", "a"],)]


def test_record_replies_recovers_from_partial_write_without_duplicates(
    workspace, stop_before_commit
):
    replies = make_df(
        schemas.REPLIES, [make_reply(1, "t", [ALFA, ALFA, (None, *BETA_ITEM[1:])])] * 2
    )
    stop_before_commit(workspace.ledger)
    with pytest.raises(InterruptedError):
        backfill.record_replies(workspace, replies)
    assert workspace.ledger.read().isEmpty()

    for _ in range(2):
        backfill.record_replies(workspace, replies)
    assert_same_rows(
        workspace.ledger.read(), [("t", *ALFA), ("t", None, *BETA_ITEM[1:])]
    )
    assert to_sorted_rows(workspace.payloads().select("task", "stations")) == [
        ("t", ["a", "a", "b"])
    ]


def test_ledger_migration_and_payload_rebuild_are_idempotent(workspace, root):
    (root / "requests.json").write_text('{"a": {"2": {"0": "old", "1": "astray"}}}')
    assert to_sorted_rows(
        backfill.migrate_legacy_ledger(workspace, JANUARY_BACKFILL)
    ) == [("old", *ALFA)]
    assert to_sorted_rows(workspace.unmatched_legacy.read()) == [("a", 2, 1, "astray")]
    assert backfill.migrate_legacy_ledger(workspace, JANUARY_BACKFILL).isEmpty()

    original_log = to_sorted_rows(workspace.payload_log.read())
    assert to_sorted_rows(
        backfill.rebuild_payloads(workspace, SENDER).select("task", "stations")
    ) == [("old", ["a"])]
    assert backfill.rebuild_payloads(workspace, SENDER).isEmpty()
    assert (
        to_sorted_rows(workspace.payload_log.read().filter("task != 'old'"))
        == original_log
    )


def test_interrupted_refresh_preserves_existing_catalog(
    workspace, root, stop_before_commit
):
    old_series = to_sorted_rows(workspace.series.read())
    new_series = [("a", DAILY_MAX, "2020-01-01T09:00:00", None)]
    stop_before_commit(workspace.series)
    with pytest.raises(InterruptedError):
        backfill.refresh_series(workspace, make_df(schemas.SERIES, new_series))
    assert to_sorted_rows(workspace.series.read()) == old_series

    changes = backfill.refresh_series(workspace, make_df(schemas.SERIES, new_series))
    assert to_sorted_rows(changes.select("station", "change")) == [
        ("a", "changed"),
        ("b", "removed"),
    ]
    assert to_sorted_rows(workspace.series.read()) == new_series


def test_refill_is_replanned_only_if_task_invalid(workspace, tmp_path):
    write_inputs(tmp_path)
    workspace.ledger.append(make_df(schemas.LEDGER, [("t", *ALFA)]))
    observations = make_df(
        schemas.OBSERVATIONS, [make_observation("a", january(1), 1.0)]
    )
    refill_item = make_work_item("Alfa", "a", january(2), january(10))
    assert to_sorted_rows(
        backfill.build_refill_items(workspace, JANUARY_BACKFILL, observations)
    ) == [refill_item]
    backfill.record_replies(
        workspace, make_df(schemas.REPLIES, [make_reply(1, task_id(1), [refill_item])])
    )
    assert (
        to_sorted_rows(
            backfill.build_refill_items(workspace, JANUARY_BACKFILL, observations)
        )
        == []
    )
    assert to_sorted_rows(workspace.deferred_holes.read()) == [
        ("a", DAILY_MAX, january(2), january(10), "pending")
    ]
    (tmp_path / "invalid_tasks.txt").write_text(task_id(1))
    assert to_sorted_rows(
        backfill.build_refill_items(workspace, JANUARY_BACKFILL, observations)
    ) == [refill_item]
