"""Detect and correct level shifts in a station's record caused by relocation or sensor replacement."""

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    avg,
    col,
    collect_list,
    count,
    expr,
    inline,
    lag,
    lit,
    pandas_udf,
    sort_array,
    struct,
)

from stationflow.climate.summaries import (
    compute_monthly_anomalies,
    compute_monthly_means,
)
from stationflow.functions.times import month_number, month_start
from stationflow.runtime import ScratchTable
from stationflow.spatial.areas import (
    Tiling,
    local_maxima,
    neighbour_means,
    tile_stations,
)

COMPARISON_RADIUS_M = 100_000
MIN_SEGMENT_MONTHS = 12
MIN_SHIFT_CELSIUS = 0.8
DECIMALS = 6

# A breakpoint causes spurious steps at neighbouring stations, at most half as large if they have another reference
# station. Each iteration therefore accepts only new breakpoints above this fraction of the largest nearby step.
STRONG_BREAK_SHARE = 0.55

# Corrections are refined until no breakpoint has a residual step larger than this.
CONVERGENCE_TOLERANCE_CELSIUS = 0.1

# One iteration may overshoot, but this many in a row with no new breakpoint or lower error means non-convergence.
STALLED_PASSES = 5


def find_homogeneous_segments(
    anomalies: DataFrame, stations: DataFrame, radius_m: int = COMPARISON_RADIUS_M
) -> DataFrame:
    """Split each station's monthly differences from its neighbours into segments with a constant mean."""
    return (
        _compute_neighbour_differences(anomalies, tile_stations(stations, radius_m))
        .groupBy("id", "segment")
        .agg(
            F.min("month").alias("first_month"),
            F.max("month").alias("last_month"),
            count("*").cast("int").alias("n_months"),
            F.round(avg("difference"), DECIMALS).alias("mean_difference"),
        )
        .drop("segment")
    )


def homogenize(
    daily: DataFrame, stations: DataFrame, radius_m: int = COMPARISON_RADIUS_M
) -> DataFrame:
    """Shift each station's historical daily values by `adjustment` degrees to align them with its latest segment.

    Each iteration detects breakpoints in the monthly means and corrects the strongest in each neighbourhood, until
    none remain. Raises RuntimeError if progress stalls first. Known breakpoints are also re-estimated against the
    corrected neighbours. Converged neighbourhoods are left unchanged, and each iteration recomputes only the tiles
    around the stations corrected in the previous one.

    The daily table is scanned only twice, regardless of the number of iterations. Stations without neighbours, or
    with too short a record to detect a breakpoint, are not adjusted.
    """
    # A checkpoint would inherit its plan's size estimate, a product over all joins whose digit count multiplies
    # every iteration until it exhausts memory. Materializing to Parquet resets the estimate to the actual size.
    means = ScratchTable(compute_monthly_means(daily)).rows
    tiling = tile_stations(
        stations.join(means.select("id").distinct(), "id"), radius_m
    ).stored()
    breaks = means.selectExpr("id", "month", "mean_temp AS shift").limit(0)
    n_known, best_sse, n_stalled = 0, math.inf, 0
    steps = ScratchTable(_steps_left(means, breaks, tiling)).rows
    while True:
        step_stats = steps.selectExpr(
            "count(*)",
            "count(shift)",
            "coalesce(max(abs(step)), 0)",
            "sum(step * step)",
        )
        n_steps, n_breaks, max_step, sse = step_stats.first()
        if n_steps == n_breaks and max_step <= CONVERGENCE_TOLERANCE_CELSIUS:
            break
        if n_breaks > n_known or sse < best_sse:
            n_known = max(n_breaks, n_known)
            best_sse = sse
            n_stalled = 0
        elif (n_stalled := n_stalled + 1) == STALLED_PASSES:
            raise RuntimeError(
                f"Homogenizing has stalled with a step of {max_step:.2f} degrees left"
            )
        previous_breaks = breaks
        breaks = ScratchTable(_corrected_breaks(steps, tiling)).rows
        changed_breaks = (
            previous_breaks.union(breaks)
            .groupBy("id", "month", "shift")
            .count()
            .where("count = 1")
        )
        steps = ScratchTable(
            _recompute_steps(steps, means, breaks, tiling.around(changed_breaks))
        ).rows

    adjusted_cols = {
        name: col(name) + col("adjustment") for name in ("t_min", "t_max", "t_mean")
    }
    return _with_adjustment(daily, breaks, "day").withColumns(adjusted_cols)


def find_segment_bounds(differences: np.ndarray) -> Iterator[tuple[int, int]]:
    """Run binary segmentation and yield the (start, stop) indices of each final segment, in order."""
    pending = [(0, len(differences))]
    while pending:
        start, stop = pending.pop()
        split = _find_best_split(differences[start:stop])
        if split is None:
            yield start, stop
        else:
            pending += [(start + split, stop), (start, start + split)]


def _find_best_split(values: np.ndarray) -> int | None:
    """Return the first split that maximizes between-segment variance, or None if the input or shift is too small."""
    n_before = np.arange(MIN_SEGMENT_MONTHS, len(values) - MIN_SEGMENT_MONTHS + 1)
    if len(n_before) == 0:
        return None
    n_after = len(values) - n_before
    sums = np.cumsum(values)
    shifts = sums[n_before - 1] / n_before - (sums[-1] - sums[n_before - 1]) / n_after
    best_idx = np.argmax(
        np.round(n_before * n_after / len(values) * shifts**2, DECIMALS)
    )
    return (
        int(n_before[best_idx]) if abs(shifts[best_idx]) > MIN_SHIFT_CELSIUS else None
    )


def _label_segments(difference_arrays: pd.Series) -> pd.Series:
    def assign_labels(differences: np.ndarray) -> np.ndarray:
        return np.concatenate(
            [
                np.full(stop - start, start)
                for start, stop in find_segment_bounds(differences)
            ]
        )

    return difference_arrays.map(assign_labels)


def _compute_neighbour_differences(anomalies: DataFrame, tiling: Tiling) -> DataFrame:
    """Compute each month's `difference` from the mean anomaly of `n_neighbours` stations and assign its `segment`."""
    strips = anomalies.select(
        "id", month_number("month").alias("strip"), array("anomaly").alias("values")
    )
    difference_struct = expr(
        "struct(strip, values[0] - means[0] AS difference, n_neighbours[0] AS n_neighbours)"
    )
    return (
        neighbour_means(strips, tiling)
        .groupBy("id")
        .agg(sort_array(collect_list(difference_struct)).alias("record"))
        .withColumn(
            "segment", pandas_udf(_label_segments, "array<bigint>")("record.difference")
        )
        .select("id", inline(arrays_zip("segment", "record")))
        .select(
            "id", month_start(col("record.strip")).alias("month"), "segment", "record.*"
        )
    )


def _steps(differences: DataFrame, breaks: DataFrame) -> DataFrame:
    """Compute the `step` in the mean difference at each known or new breakpoint. Only known ones have a `shift`."""
    station_window = Window.partitionBy("id").orderBy("month")
    segments = (
        _with_breaks(differences, breaks)
        .groupBy(
            "id",
            "segment",
            expr("size(filter(breaks, b -> b.month <= month)) AS n_passed"),
        )
        .agg(
            F.min("month").alias("month"),
            expr("max(get(filter(breaks, b -> b.month = month), 0).shift) AS shift"),
            avg("difference").alias("level"),
            avg("n_neighbours").alias("n_neighbours"),
        )
    )
    return segments.withColumn(
        "step", col("level") - lag("level").over(station_window)
    ).where("step IS NOT NULL")


def _steps_left(means: DataFrame, breaks: DataFrame, tiling: Tiling) -> DataFrame:
    """Correct monthly `means` for `breaks` and return residual steps for stations whose home tile is in `tiling`."""
    corrected = _with_adjustment(means, breaks, "month").withColumn(
        "mean_temp", expr("mean_temp + adjustment")
    )
    return _steps(
        _compute_neighbour_differences(compute_monthly_anomalies(corrected), tiling),
        breaks,
    )


def _recompute_steps(
    steps: DataFrame, means: DataFrame, breaks: DataFrame, tiling: Tiling
) -> DataFrame:
    """Recompute `steps` for stations whose home tile is in `tiling`, keeping all other rows unchanged."""
    stations = tiling.members.select("id", "at_home")
    unchanged_steps = steps.join(stations.where("at_home"), "id", "left_anti")
    return unchanged_steps.unionByName(
        _steps_left(means.join(stations, "id", "left_semi"), breaks, tiling)
    )


def _corrected_breaks(steps: DataFrame, tiling: Tiling) -> DataFrame:
    """Return known breakpoints and strong new ones, each with the `shift` to apply to earlier months.

    Each correction is damped to slightly less than its step, since the neighbours may be adjusted too. If two
    stations are each other's only neighbour, the breakpoint cannot be attributed to either, so each gets half.
    """
    max_steps = steps.groupBy("id").agg(
        lit(0).alias("strip"), array(F.max(F.abs("step"))).alias("values")
    )
    local_max = col("maxima")[0]
    thresholds = local_maxima(max_steps, tiling).select(
        "id",
        (local_max * STRONG_BREAK_SHARE).alias("echo"),
        (local_max <= CONVERGENCE_TOLERANCE_CELSIUS).alias("settled"),
    )
    accepted = steps.join(thresholds, "id").where(
        f"shift IS NOT NULL OR abs(step) > echo OR echo <= {MIN_SHIFT_CELSIUS}"
    )
    shift = expr(
        "coalesce(shift, 0) + if(settled, 0, step * n_neighbours / (n_neighbours + 1))"
    )
    return accepted.select("id", "month", F.round(shift, DECIMALS).alias("shift"))


def _with_adjustment(rows: DataFrame, breaks: DataFrame, date_col: str) -> DataFrame:
    """Add an `adjustment` column: the sum of the shifts of the station's breakpoints after `date_col`."""
    adjustment = expr(
        f"coalesce(aggregate(breaks, 0D, (total, b) -> total + if({date_col} < b.month, b.shift, 0)), 0)"
    )
    return (
        _with_breaks(rows, breaks).withColumn("adjustment", adjustment).drop("breaks")
    )


def _with_breaks(rows: DataFrame, breaks: DataFrame) -> DataFrame:
    station_breaks = breaks.groupBy("id").agg(
        sort_array(collect_list(struct("month", "shift"))).alias("breaks")
    )
    return rows.join(station_breaks.hint("shuffle_hash"), "id", "left")
