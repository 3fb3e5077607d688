"""Tests of scalability properties that small results cannot show: pruning, shuffles, skew and shared storage."""

import re
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import DataFrame

from stationflow import runtime
from stationflow.operators import joins
from stationflow.queries import bookkeeping, catalogs, climate, planning, reports, store


@pytest.fixture
def plan_of(capsys):
    def get_query_plan(df: DataFrame) -> str:
        df.explain()
        return capsys.readouterr().out

    return get_query_plan


@pytest.mark.parametrize(
    "query",
    [
        catalogs.load_catalog,
        catalogs.nearest_stations,
        catalogs.station_sites,
        planning.plan_work_items,
        planning.resume_request_queue,
        planning.uncovered_ranges,
        bookkeeping.repeated_requests,
        reports.report_rows,
        reports.resolve_stations,
        store.duplicate_observations,
        store.delivery_completeness,
        climate.quality_flags,
    ],
    ids=lambda query: query.__name__,
)
def test_plan_has_no_cross_join_single_partition_or_python_udf(
    spark, odd_snapshot, plan_of, query
):
    assert not re.findall(
        "Cartesian|NestedLoop|SinglePartition|Python|InArrow",
        plan_of(query(spark, odd_snapshot)),
    )


@pytest.mark.parametrize(
    ("query", "most"), [(store.stations_with_data, 1), (climate.hot_spells, 2)]
)
def test_shuffle_count_is_within_limit(spark, odd_snapshot, plan_of, query, most):
    assert plan_of(query(spark, odd_snapshot)).count("Exchange") <= most


def test_scans_use_column_pruning_and_predicate_pushdown(spark, odd_snapshot, plan_of):
    read_schemas = re.findall(
        "ReadSchema: (.*)", plan_of(bookkeeping.task_status(spark, odd_snapshot))
    )
    assert read_schemas and not re.findall(
        "content|payload|value", " ".join(read_schemas)
    )
    assert "PushedFilters: [IsNotNull(value)]" in plan_of(
        store.stations_with_data(spark, odd_snapshot)
    )


@pytest.mark.parametrize(
    ("length", "join"), [(10, "BroadcastHashJoin"), (1000, "SortMergeJoin")]
)
def test_broadcast_depends_on_measured_lookup_size(
    spark, plan_of, monkeypatch, length, join
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 1000)
    lookup_df = spark.range(3).selectExpr("id", f"repeat('x', {length}) AS text")
    assert join in plan_of(
        spark.range(5).join(joins.broadcast_if_small(lookup_df), "id")
    )


def test_intermediate_results_are_written_to_shared_checkpoint_dir(spark):
    checkpoint_dir = Path(urlparse(runtime.get_checkpoint_dir(spark)).path)
    assert checkpoint_dir.parent == Path(spark.conf.get(runtime.CHECKPOINT_DIR_SETTING))
    existing_paths = set(checkpoint_dir.iterdir())
    checkpoint = runtime.materialize(spark.range(3))
    scratch = runtime.ScratchTable(spark.range(3))
    assert (
        checkpoint.count() == scratch.rows.count() == 3
        and len(set(checkpoint_dir.iterdir()) - existing_paths) == 2
    )
    scratch.drop()
    assert len(set(checkpoint_dir.iterdir()) - existing_paths) == 1


def test_cluster_does_not_fall_back_to_local_checkpoint_dir():
    cluster_session = SimpleNamespace(
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
        conf={},
    )
    with pytest.raises(RuntimeError, match=runtime.CHECKPOINT_DIR_SETTING):
        runtime.get_checkpoint_dir(cluster_session)
