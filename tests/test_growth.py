"""Tests that query plans, broadcasts, shuffles, key lists and Arrow batches do not grow faster than the input."""

import re
from datetime import date

import pytest
from pyspark.sql import DataFrame

from stationflow import schemas
from stationflow.climate import daily, gap_filling, homogeneity
from stationflow.operators import joins
from stationflow.sources import dataset, deliveries
from stationflow.sources.formats import Parquet
from stationflow.streaming import monitors
from tests.builders import DAY, january, make_observation, make_df
from tests.comparison import assert_same_rows, to_sorted_rows


def get_query_plan(df: DataFrame, capsys, mode: str = "simple") -> str:
    df.explain(mode=mode)
    return capsys.readouterr().out


def test_homogenize_iterations_do_not_inflate_size_estimates(capsys):
    stations = make_df(
        schemas.STATIONS,
        [(name, name, "net", 11_000_000, 44_000_000, 1.0) for name in "abc"],
    )
    days = [date(2000, 1, 1) + offset * DAY for offset in range(1461)]
    rows = [
        (name, day, *[4.0 * (name == "a" and day.year < 2002)] * 3)
        for name in "abc"
        for day in days
    ]
    homogenized_df = homogeneity.homogenize(make_df(schemas.DAILY, rows), stations)
    assert not homogenized_df.filter("adjustment != 0").isEmpty()
    plan = get_query_plan(homogenized_df, capsys, "cost")
    assert not re.findall(r"sizeInBytes=[\d.]+E", plan) and "Broadcast" not in plan


def test_live_tables_track_changed_keys_by_year_not_day(workspace, monkeypatch):
    store = workspace.temperatures.observations
    for n_days in (20, 10):
        rows = [
            make_observation("a", january(1 + offset), 1.0) for offset in range(n_days)
        ]
        store.overwrite(
            make_df(
                schemas.OBSERVATIONS,
                [*rows, make_observation("a", date(2019, 12, 31), 2.0)] * 2,
            )
        )
        monitors.start_store_monitor(workspace).awaitTermination()
    monkeypatch.setattr(dataset, "SHORT_LIST_BYTES", 0)
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    for live_table in (workspace.daily, workspace.duplicate_alerts):
        assert live_table.read().count() == 11
        assert to_sorted_rows(
            workspace.spark.read.parquet(f"{live_table.root}/keys").drop("version")
        ) == [("a", 2020)]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_sparse_join_is_exact_with_undersized_prefilter(spark, monkeypatch, how):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "SIEVE_WORDS", 2)
    df = spark.range(600).selectExpr("nullif(id % 300, 7) AS key", "id AS n")
    lookup_df = spark.range(80).selectExpr("nullif(id % 50 * 7, 7) AS key", "id AS m")
    assert_same_rows(
        joins.sparse_join(df, lookup_df, ["key"], how), df.join(lookup_df, "key", how)
    )


def test_replace_does_not_broadcast_key_index(spark, tmp_path, capsys, monkeypatch):
    plans, original_save = {}, Parquet.save

    def explain_and_save(layout: Parquet, df: DataFrame, folder: str) -> None:
        if "/keys/" in folder:
            plans[folder] = get_query_plan(df, capsys)
        original_save(layout, df, folder)

    monkeypatch.setattr(Parquet, "save", explain_and_save)
    target = dataset.Dataset(spark, str(tmp_path), Parquet("id bigint"), ("id",))
    for keys in (spark.range(50), spark.range(49, 52)):
        target.replace(keys, keys)
    [plan] = plans.values()
    assert (
        "FileScan" not in plan.partition("BroadcastExchange")[2]
        and target.read().count() == 52
    )


def test_gap_filling_assigns_anomalies_to_tiles_without_join(capsys, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    stations = make_df(
        schemas.STATIONS,
        [(name, name, "net", 11_000_000, 44_000_000, 1.0) for name in "abd"],
    )
    rows = [
        make_observation(name, january(1) + n * DAY, n % 7.0)
        for name in "abc"
        for n in range(400)
        if n != 5
    ]
    filled_df = gap_filling.fill_daily_gaps(
        daily.build_daily_strips(make_df(schemas.OBSERVATIONS, rows)), stations
    )
    assert "Join" not in get_query_plan(filled_df, capsys)
    assert to_sorted_rows(filled_df.filter("kind = 'gap'").select("id", "day")) == [
        (name, january(6)) for name in "abc"
    ]


def test_write_files_limits_arrow_batch_size(spark, tmp_path, monkeypatch):
    files = spark.range(0, 24, 1, 1).selectExpr(
        "id || '.csv' AS file_name", "repeat('x', 1000000) || id AS content"
    )
    original_map_in_arrow = type(files).mapInArrow

    def check_batch_size(batch):
        if batch.nbytes > 8_000_000:
            raise MemoryError(f"A batch of {batch.nbytes} bytes")
        return batch

    def map_with_size_check(df, func, schema):
        return original_map_in_arrow(
            df, lambda batches: func(map(check_batch_size, batches)), schema
        )

    monkeypatch.setattr(type(files), "mapInArrow", map_with_size_check)
    deliveries.write_files(files, str(tmp_path))
    assert len(list(tmp_path.glob("*.csv"))) == 24
