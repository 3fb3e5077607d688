"""Assign consecutive row numbers across a table without shuffling it into a single partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    monotonically_increasing_id,
    spark_partition_id,
)

from stationflow.runtime import materialize


def with_row_numbers(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Prepend `output_col`, a 1-based row number ordered by `order_by`. Ties get consecutive numbers.

    Rows are range-partitioned and numbered within each partition; only one count per partition is collected,
    to offset these local numbers. Both steps are checkpointed so that a retried task sees the same rows in
    the same order.
    """
    # A unique id lets the range partitioner split even a run of identical rows.
    with_ids = materialize(df).withColumn("_serial", monotonically_increasing_id())
    ordered = materialize(
        with_ids.orderBy(*order_by, "_serial").withColumns(
            {
                "_partition": spark_partition_id(),
                "_serial": monotonically_increasing_id(),
            }
        )
    )
    partition_stats = (
        ordered.groupBy("_partition").agg(count("*"), F.min("_serial")).collect()
    )

    offsets = [0] * (
        max((partition_id for partition_id, _, _ in partition_stats), default=0) + 1
    )
    next_number = 1
    for partition_id, n_rows, first_row_id in sorted(partition_stats):
        offsets[partition_id] = next_number - first_row_id
        next_number += n_rows
    partition_offset = expr(
        "array({})[_partition]".format(", ".join(f"{offset}L" for offset in offsets))
    )
    return ordered.select(
        (col("_serial") + partition_offset).alias(output_col), *df.columns
    )
