"""Tests that retrying Spark tasks that fail midway (e.g. on executor loss) neither loses nor duplicates data."""

import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame

from stationflow.operators import packing, planning
from stationflow.queries import planning_sql
from stationflow.queries.planning import HOURLY_BACKFILL
from stationflow.sources.deliveries import read_reports, write_files
from stationflow.sources.snapshot import Snapshot
from tests.comparison import assert_same_rows, assert_same_table, run_sql


@pytest.fixture
def tables(spark, odd_snapshot, settings) -> Snapshot:
    settings("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    return Snapshot(spark, odd_snapshot)


def fail_first_attempt(df: DataFrame) -> DataFrame:
    """Return the rows unchanged, but fail each task's first attempt after it yields one batch."""

    def inject_failure(batches):
        for batch in batches:
            yield batch
            if TaskContext.get().attemptNumber() == 0:
                raise ConnectionError("made-up loss of an executor")

    return df.mapInArrow(inject_failure, df.schema)


def test_packing_tolerates_task_retries(tables):
    items = fail_first_attempt(
        planning.build_work_items(tables.catalog(), HOURLY_BACKFILL)
    )
    packed_df = fail_first_attempt(
        packing.pack_first_fit(fail_first_attempt(planning.build_request_queue(items)))
    )
    assert_same_table(
        packed_df, run_sql(planning_sql.PACKED_HOURLY_ITEMS, tables.folder)
    )


def test_write_files_tolerates_task_retries(tables, tmp_path):
    files = tables.reports().filter("endswith(file_name, '.csv')")
    write_files(fail_first_attempt(files), str(tmp_path))
    assert_same_rows(
        read_reports(tables.spark, str(tmp_path)).drop("received_at"), files
    )
