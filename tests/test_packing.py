"""Tests of batch packing against a brute-force first-fit implementation that tries every batch for every item."""

from collections import defaultdict, namedtuple
from datetime import datetime
from random import Random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from stationflow import schemas
from stationflow.operators import packing
from stationflow.operators.first_fit import Batch, FirstFitPacker
from stationflow.queries import planning, planning_sql
from tests.builders import (
    DAILY_MAX,
    DAILY_MIN,
    DAY,
    HOURLY_MAX,
    make_work_item,
    january,
    make_df,
)
from tests.comparison import assert_same_rows, to_sorted_rows, run_sql

Item = namedtuple("Item", schemas.WORK_ITEM_COLUMNS)


def get_group_key(item: Item) -> tuple:
    return item.timeline_section, item.agg_period, item.v


def is_valid(batch: list[Item], max_rows: int) -> bool:
    names = [item.name.lower().strip() for item in batch if item.name is not None]
    n_days = (
        max(item.to_date for item in batch) - min(item.from_date for item in batch)
    ).days + 1
    return (
        len(set(names)) == len(names)
        and n_days * 86400 * len(batch) // batch[0].agg_period <= max_rows
    )


def reference_first_fit(items: list[tuple], max_rows: int) -> list[tuple]:
    groups, packed_rows = defaultdict(list), []
    for item in sorted(
        map(Item._make, items), key=lambda x: (-x.row_count, x.id.encode(), x.from_date)
    ):
        if item.row_count > max_rows:
            packed_rows.append((*item, True, None, None))
            continue
        batches = groups[get_group_key(item)]
        batch_no = next(
            (
                n
                for n, batch in enumerate(batches)
                if is_valid([*batch, item], max_rows)
            ),
            len(batches),
        )
        if batch_no == len(batches):
            batches.append([])
        packed_rows.append((*item, False, batch_no, len(batches[batch_no])))
        batches[batch_no].append(item)
    return packed_rows


def assert_nearly_as_good_as_first_fit(
    packed_rows: list[tuple], items: list[tuple], max_rows: int
) -> None:
    assert_same_rows([row[:-1] for row in packed_rows], items)
    groups = defaultdict(lambda: defaultdict(list))
    reference_batch_nos = defaultdict(set)
    for *fields, batch_no in packed_rows:
        groups[get_group_key(Item(*fields))][batch_no].append(Item(*fields))
    for *fields, _, batch_no, _ in reference_first_fit(items, max_rows):
        reference_batch_nos[get_group_key(Item(*fields))].add(batch_no)
    for group_key, batches in groups.items():
        assert sorted(batches) == list(range(len(batches)))
        assert all(is_valid(batch, max_rows) for batch in batches.values())
        assert len(batches) <= 1.1 * len(reference_batch_nos[group_key]) + 2


def make_skewed_queue(size: int) -> list[tuple]:
    """Build a queue where about a third of the items share a normalized name and some are exact duplicates."""
    rng, items = Random(size), []
    for index in range(size):
        name = rng.choice(
            ["Centro", " CENTRO", None, *[f"Name {rng.randrange(size // 2)}"] * 3]
        )
        from_date = january(rng.choice([1, 1, 5, 20]))
        items.append(
            make_work_item(
                name,
                f"s{index}",
                from_date,
                from_date + rng.choice([0, 4, 9, 9, 9]) * DAY,
            )
        )
    return items + items[:1] * (size // 10)


def test_batch_size_is_date_span_times_item_count():
    day_ranges = {
        "Big": (1, 31),
        "Alfa": (1, 10),
        "ALFA": (1, 10),
        "Beta": (1, 8),
        "Gamma": (8, 14),
        "Delta": (3, 6),
    }
    items = [
        make_work_item(name, f"s{n}", january(start), january(end))
        for n, (name, (start, end)) in enumerate(day_ranges.items())
    ]
    items.append(make_work_item("Eps", "s6", january(1), january(2), DAILY_MIN))
    packed_df = packing.pack_first_fit(make_df(schemas.WORK_ITEMS, items), max_rows=30)
    requests = packing.build_batch_requests(packed_df, ["one", "two"])

    assert to_sorted_rows(packed_df.filter("oversize").select("id", "batch_no")) == [
        ("s0", None)
    ]
    begin_ts = datetime(2019, 12, 31, 23)
    assert to_sorted_rows(
        requests.select(
            "send_order", "v", "stations", "est_rows", "begin_ts", "end_ts", "email"
        )
    ) == [
        (1, DAILY_MAX, ["s1", "s3", "s5"], 30, begin_ts, datetime(2020, 1, 11), "one"),
        (2, DAILY_MAX, ["s2", "s4"], 28, begin_ts, datetime(2020, 1, 15), "two"),
        (3, DAILY_MIN, ["s6"], 2, begin_ts, datetime(2020, 1, 3), "one"),
    ]


@given(
    st.lists(
        st.tuples(
            st.sampled_from([None, "a", "a", "b", "c"]),
            st.integers(0, 12),
            st.integers(0, 9),
        )
    )
)
def test_pruned_search_finds_first_batch_that_fits(entries):
    packer = FirstFitPacker(max_load=24)
    expected_batches = []
    for name, start, length in sorted(entries, key=lambda entry: -entry[2]):
        item = Item(
            *make_work_item(name, "s", january(1 + start), january(1 + start + length))
        )
        index = next(
            (
                n
                for n, batch in enumerate(expected_batches)
                if is_valid([*batch, item], 24)
            ),
            len(expected_batches),
        )
        assert packer.find(name, (start, start + length)) == index
        if index == len(expected_batches):
            packer.batches.append(Batch(0, index, start, start + length))
            expected_batches.append([])
        packer.add(index, name, (start, start + length))
        expected_batches[index].append(item)


@pytest.mark.parametrize("wave_size", [1000, 45])
def test_first_fit_matches_reference_regardless_of_wave_size(wave_size):
    items = make_skewed_queue(200) + [
        make_work_item("Ora", f"h{n}", january(1), january(n), HOURLY_MAX)
        for n in (1, 2, 3, 9)
    ]
    packed_df = packing.pack_first_fit(
        make_df(schemas.WORK_ITEMS, items), 100, wave_size
    )
    assert_same_rows(packed_df, reference_first_fit(items, 100))


def test_first_fit_matches_reference_when_name_skew_keeps_batches_open():
    rng = Random(7)
    names = [rng.choice(["Centro"] * 8 + [None, f"Name {n}"]) for n in range(100)]
    items = [
        make_work_item(name, f"s{n}", january(1), january(rng.choice([9, 10])))
        for n, name in enumerate(names)
    ]
    items += [
        make_work_item("Centro", f"s{n}", january(1), january(10), DAILY_MIN)
        for n in range(30)
    ]
    packed_df = packing.pack_first_fit(
        make_df(schemas.WORK_ITEMS, items), 30, wave_size=20
    )
    assert_same_rows(packed_df, reference_first_fit(items, 30))


def test_sharded_packing_adds_few_batches_and_is_order_independent():
    items = make_skewed_queue(900)

    def pack(rows: list[tuple]) -> list[tuple]:
        return to_sorted_rows(
            packing.pack_sharded(make_df(schemas.WORK_ITEMS, rows), 30, 200).drop(
                "oversize", "batch_pos"
            )
        )

    packed_rows = pack(items)
    assert_nearly_as_good_as_first_fit(packed_rows, items, 30)
    assert pack(items[::-1]) == packed_rows


def test_sharded_packing_does_not_overpartition_small_items():
    items = [
        make_work_item(f"Name {n}", f"s{n}", january(1), january(1)) for n in range(300)
    ]
    packed_df = packing.pack_sharded(
        make_df(schemas.WORK_ITEMS, items), max_rows=100, shard_size=10
    )
    assert to_sorted_rows(packed_df.groupBy("batch_no").count()) == [
        (0, 100),
        (1, 100),
        (2, 100),
    ]


def test_pack_batches_relaxed_packs_all_pending_items(spark, odd_snapshot):
    queue = to_sorted_rows(run_sql(planning_sql.PENDING_ITEMS, odd_snapshot))
    assert_nearly_as_good_as_first_fit(
        to_sorted_rows(planning.pack_batches_relaxed(spark, odd_snapshot)),
        queue,
        18_000,
    )
