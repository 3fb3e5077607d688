"""Date range operations that avoid exploding ranges into individual days.

A range runs from `from_date` to `to_date` inclusive; a reversed range is empty. Ranges are aggregated to a
net delta per day before any window function is applied, so each key has at most one row per calendar day
regardless of how many ranges it has.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    date_sub,
    expr,
    inline,
    lead,
    lit,
    transform,
    unix_date,
)

from stationflow.functions.day_masks import date_in_month, decode_day_mask
from stationflow.functions.times import day_count


def overlay_ranges(keys: Sequence[str], **layers: DataFrame) -> DataFrame:
    """Split each key's timeline into segments with a constant number of covering ranges in every layer.

    Each segment has `from_date`, `to_date`, `n_days` and a column named after each layer that counts the
    layer's ranges covering the segment.
    """

    def to_deltas(layer: str, ranges: DataFrame) -> DataFrame:
        boundaries = expr(
            "stack(2, from_date, 1, date_add(to_date, 1), -1) AS (day, step)"
        )
        deltas = [
            (col("step") if name == layer else lit(0)).alias(name) for name in layers
        ]
        return (
            ranges.filter("from_date <= to_date")
            .select(*keys, boundaries)
            .select(*keys, "day", *deltas)
        )

    net_deltas = (
        reduce(
            DataFrame.union,
            [to_deltas(layer, ranges) for layer, ranges in layers.items()],
        )
        .groupBy(*keys, "day")
        .agg(*[F.sum(name).alias(name) for name in layers])
        .filter(" OR ".join(f"{name} != 0" for name in layers))
    )
    window = Window.partitionBy(*keys).orderBy("day")
    segments = net_deltas.select(
        *keys,
        col("day").alias("from_date"),
        date_sub(lead("day").over(window), 1).alias("to_date"),
        *[F.sum(name).over(window).alias(name) for name in layers],
    )
    return segments.filter("to_date IS NOT NULL").withColumn(
        "n_days", day_count("from_date", "to_date")
    )


def merge_adjacent(
    ranges: DataFrame, keys: Sequence[str], *aggregations: Column
) -> DataFrame:
    """Merge each key's disjoint ranges into maximal runs of consecutive days, computing `aggregations` per run."""
    # Gaps and islands: the end date minus the cumulative day count is constant within a run, so it identifies the run.
    cumulative_days = F.sum(day_count("from_date", "to_date")).over(
        Window.partitionBy(*keys).orderBy("from_date")
    )
    return (
        ranges.withColumn("run", unix_date("to_date") - cumulative_days)
        .groupBy(*keys, "run")
        .agg(
            F.min("from_date").alias("from_date"),
            F.max("to_date").alias("to_date"),
            *aggregations,
        )
        .drop("run")
    )


def masks_to_ranges(masks: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Convert the `days` bitmask of each key and `month` into ranges of consecutive days."""
    boundaries = {
        "from_date": "days & ~shiftleft(days, 1)",
        "to_date": "days & ~shiftright(days, 1)",
    }
    dates = {
        name: transform(decode_day_mask(expr(mask)), date_in_month)
        for name, mask in boundaries.items()
    }
    return masks.withColumns(dates).select(*keys, inline(arrays_zip(*boundaries)))
