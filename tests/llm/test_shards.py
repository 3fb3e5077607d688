"""Tests for shard distribution across tasks and the number of text shuffles."""

import pyarrow as pa
import pytest
from pyspark import TaskContext

from stationflow.llm import shards
from stationflow.llm.substring_dedup import remove_duplicate_substrings
from tests.builders import make_df
from tests.comparison import assert_same_rows, to_sorted_rows
from tests.llm.corpora import TEXT_SCHEMA, assign_doc_ids, generate_prose


@pytest.mark.parametrize(
    ("n_shards", "expected"), [(1, [1]), (3, [1] * 3), (8, [2] * 4), (96, [16] * 6)]
)
def test_partitions_are_balanced_and_scale_with_shard_count(spark, n_shards, expected):
    grouped_shards = shards.grouped(
        spark.range(n_shards).toDF("shard"), "shard", n_shards
    )
    partition_ids = grouped_shards.applyInArrow(
        lambda _: pa.table({"partition": [TaskContext.get().partitionId()]}),
        "partition long",
    )
    assert [
        count for _, count in to_sorted_rows(partition_ids.groupBy("partition").count())
    ] == expected


@pytest.mark.parametrize(
    "repeated", [(7, generate_prose("repeated", 20)), (None, None)]
)
def test_heavily_duplicated_row_does_not_skew_shards(repeated):
    documents = (
        assign_doc_ids(generate_prose(seed, 20) for seed in range(2000))
        + [repeated] * 1000
    )
    sharded_df, n_shards = shards.assign_shards(
        make_df(TEXT_SCHEMA, documents), shard_bytes=50_000
    )
    assert_same_rows(sharded_df.select("doc_id", "text"), documents)
    assert n_shards >= 10
    assert (
        max(count for _, count in to_sorted_rows(sharded_df.groupBy("shard").count()))
        < 1.3 * len(documents) / n_shards
    )


def test_three_dedup_passes_reuse_one_text_shuffle(spark, tmp_path, capsys):
    make_df(
        TEXT_SCHEMA, assign_doc_ids(generate_prose(seed % 5, 80) for seed in range(20))
    ).write.parquet(str(tmp_path / "texts"))
    deduped_df = remove_duplicate_substrings(
        spark.read.parquet(str(tmp_path / "texts")), shard_bytes=2000
    )
    deduped_df.collect()
    deduped_df.explain()
    final_plan = capsys.readouterr().out.partition("== Initial Plan ==")[0]
    assert final_plan.count("FileScan") == 1 and final_plan.count("- Exchange") == 5
