"""Test climate products with no SQL equivalent using brute-force references, injected faults and held-out values."""

import math
from collections import defaultdict
from datetime import date
from random import Random
from statistics import fmean

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, dayofmonth, expr, when

from stationflow import schemas
from stationflow.climate import (
    clusters,
    gap_filling,
    homogeneity,
    network_means,
    summaries,
)
from stationflow.climate.daily import build_daily_strips
from stationflow.functions.times import station_date
from stationflow.queries import climate, climate_sql
from stationflow.sources.snapshot import Snapshot
from tests.brute_force import neighbours
from tests.builders import DAY, make_observation, make_df, write_snapshot
from tests.comparison import assert_same_rows, to_sorted_rows, run_sql

# Two stations in the valley fixture have a constant bias until their relocation date.
PLANTED_SHIFTS = {"v0": (date(2017, 1, 1), 2.5), "v3": (date(2018, 7, 1), -1.4)}


@pytest.fixture(scope="module")
def valley(tmp_path_factory) -> str:
    """Write a snapshot of six neighbouring stations and a remote one that share six years of synthetic weather."""
    rng, anomaly, rows = Random(4), 0.0, []
    stations = [
        (f"v{n}", "Name", "net", 11_000_000 + 50_000 * n, 44_000_000, 100.0 * n)
        for n in range(6)
    ]
    stations.append(("remote", "Name", "net", 30_000_000, 44_000_000, 0.0))
    for day in (date(2015, 1, 1) + index * DAY for index in range(6 * 365)):
        anomaly = 0.7 * anomaly + rng.gauss(0, 2)
        for station, *_, elevation in stations:
            break_date, shift = PLANTED_SHIFTS.get(station, (day, 0))
            mean = (
                12
                - 10 * math.cos(day.timetuple().tm_yday / 58)
                + anomaly
                - elevation / 150
                + shift * (day < break_date)
            )
            for variable, offset in (("T_MIN", -4), ("T_MAX", 4)):
                if rng.random() > 0.02:
                    rows.append(
                        make_observation(
                            station,
                            day,
                            round(mean + offset + rng.gauss(0, 0.5), 1),
                            variable,
                        )
                    )
    return write_snapshot(
        tmp_path_factory.mktemp("valley"), station_catalog=stations, observations=rows
    )


@pytest.fixture(params=["valley", "odd", "sample"])
def folder(request, valley, odd_snapshot, samples) -> str:
    return {"valley": valley, "odd": odd_snapshot, "sample": str(samples / "sf0.01")}[
        request.param
    ]


def least_squares_levels(means: list[tuple], stations: list[tuple]) -> list[tuple]:
    """Solve jointly for monthly levels and station offsets. The minimum-norm offsets average zero per group."""
    network_by_station = {station[0]: station[2] for station in stations}
    means_pdf = pd.DataFrame(means, columns=["id", "month", "mean"])
    rows = []
    for network, values in means_pdf.groupby(means_pdf["id"].map(network_by_station)):
        station_dummies = pd.get_dummies(values["id"], dtype=float)
        design_matrix = station_dummies - station_dummies.groupby(
            values["month"]
        ).transform("mean")
        offsets = np.linalg.pinv(design_matrix, rcond=1e-10) @ values["mean"]
        levels = (
            (values["mean"] - station_dummies @ offsets)
            .groupby(values["month"])
            .agg(["size", "mean"])
        )
        rows += [
            (network, month, size, level + 273.15)
            for month, size, level in levels.itertuples()
        ]
    return rows


def test_network_levels_match_least_squares_solution(spark, folder):
    means = run_sql(
        f"SELECT id, month, mean_temp FROM ({climate_sql.MONTHLY_SUMMARIES}) WHERE complete",
        folder,
    )
    expected = least_squares_levels(
        to_sorted_rows(means), to_sorted_rows(run_sql("FROM station_catalog", folder))
    )
    assert_same_rows(
        climate.network_mean_series(spark, folder), expected, tolerance=1e-6
    )


def test_network_levels_handle_long_chains_and_disconnected_components():
    rng = Random(5)
    months = {f"s{n}": [n, n + 1] for n in range(60)} | {
        "lone": [70],
        "x": [80, 81],
        "y": [80, 81],
        "z": [81, 82],
    }
    means = [
        (name, date(1930 + n, 1, 1), rng.gauss(9, 5))
        for name, year_offsets in months.items()
        for n in year_offsets
    ]
    stations = [(name, None, "net", None, None, None) for name in months]
    levels = network_means.compute_network_means(
        make_df("id string, month date, mean_temp double", means),
        make_df(schemas.STATIONS, stations),
    )
    assert_same_rows(levels, least_squares_levels(means, stations), tolerance=1e-6)


def segment_recursively(series: list[tuple]) -> list[list[tuple]]:
    def shift_at(split: int) -> float:
        return fmean(value for _, value in series[:split]) - fmean(
            value for _, value in series[split:]
        )

    def score_split(split: int) -> float:
        return round(
            split * (len(series) - split) / len(series) * shift_at(split) ** 2, 6
        )

    best_split = max(range(12, len(series) - 11), key=score_split, default=None)
    if best_split is None or abs(shift_at(best_split)) <= 0.8:
        return [series]
    return segment_recursively(series[:best_split]) + segment_recursively(
        series[best_split:]
    )


def test_segments_match_brute_force_binary_segmentation(spark, folder):
    anomalies = {
        (row[0], row[1]): row[-1]
        for row in to_sorted_rows(run_sql(climate_sql.MONTHLY_ANOMALIES, folder))
    }
    neighbour_ids = neighbours(
        to_sorted_rows(run_sql("FROM station_catalog", folder)), 100_000
    )
    series_by_station = defaultdict(list)
    for (station, month), anomaly in anomalies.items():
        if neighbour_anomalies := [
            anomalies[other, month]
            for other in neighbour_ids.get(station, [])
            if (other, month) in anomalies
        ]:
            series_by_station[station].append(
                (month, anomaly - fmean(neighbour_anomalies))
            )
    expected = [
        (
            station,
            segment[0][0],
            segment[-1][0],
            len(segment),
            fmean(difference for _, difference in segment),
        )
        for station, series in series_by_station.items()
        for segment in segment_recursively(series)
    ]
    assert_same_rows(
        climate.homogeneous_segments(spark, folder), expected, tolerance=1e-6
    )


def test_homogenize_removes_only_injected_shifts(spark, valley):
    corrected = climate.homogenize_series(spark, valley)
    for station, day, adjustment in to_sorted_rows(
        corrected.select("id", "day", "adjustment")
    ):
        break_date, shift = PLANTED_SHIFTS.get(station, (day, 0))
        assert adjustment == (pytest.approx(-shift, abs=0.2) if day < break_date else 0)
    restored = corrected.selectExpr(
        "id", "day", *[f"{name} - adjustment" for name in ("t_min", "t_max", "t_mean")]
    )
    assert_same_rows(restored, run_sql(climate_sql.DAILY_EXTREMES, valley))


def test_homogenize_leaves_no_breakpoints(spark, folder):
    anomalies = summaries.compute_monthly_anomalies(
        summaries.compute_monthly_means(climate.homogenize_series(spark, folder))
    )
    segments = homogeneity.find_homogeneous_segments(
        anomalies, Snapshot(spark, folder)["station_catalog"]
    )
    assert to_sorted_rows(
        segments.groupBy("id").count().select("count").distinct()
    ) == [(1,)]


def make_distant_regions(shifts: list[float], lon_step: int = 10_000_000) -> tuple:
    """Build daily rows and stations for distant regions, each with one of five stations shifted before 2018."""
    days = [date(2015, 1, 1) + index * DAY for index in range(6 * 365)]
    rows = []
    stations = []
    for region, shift in enumerate(shifts):
        for n in range(5):
            stations.append(
                (
                    f"{region}-{n}",
                    "Name",
                    "net",
                    lon_step * region + 50_000 * n,
                    44_000_000,
                    0.0,
                )
            )
            rows += [
                (f"{region}-{n}", day, *[10 + shift * (n == 0 and day.year < 2018)] * 3)
                for day in days
            ]
    return make_df(schemas.DAILY, rows), make_df(schemas.STATIONS, stations)


def test_large_shift_does_not_delay_corrections_in_other_regions(monkeypatch):
    shifts = [40.0, -9.0, 2.5]
    pass_results = []
    original_fn = homogeneity._corrected_breaks
    monkeypatch.setattr(
        homogeneity,
        "_corrected_breaks",
        lambda *args: pass_results.append(original_fn(*args)) or pass_results[-1],
    )
    adjusted = homogeneity.homogenize(*make_distant_regions(shifts)).where(
        "adjustment != 0"
    )
    expected = [(f"{region}-0", -shift) for region, shift in enumerate(shifts)]
    assert_same_rows(
        adjusted.select("id", "adjustment").distinct(),
        expected,
        homogeneity.CONVERGENCE_TOLERANCE_CELSIUS,
    )
    assert to_sorted_rows(pass_results[0].select("id")) == [
        ("0-0",),
        ("1-0",),
        ("2-0",),
    ]


def test_later_passes_process_only_corrected_regions(monkeypatch):
    regions_by_pass = []
    original_fn = homogeneity._steps_left

    def record_regions(means, *args):
        regions_by_pass.append(
            {station[0] for (station,) in to_sorted_rows(means.select("id").distinct())}
        )
        return original_fn(means, *args)

    monkeypatch.setattr(homogeneity, "_steps_left", record_regions)
    # Place the regions several tiles apart.
    homogeneity.homogenize(*make_distant_regions([9.0, 1.0, 0.0], lon_step=40_000_000))
    assert regions_by_pass[:2] == [{"0", "1", "2"}, {"0", "1"}] and regions_by_pass[
        -1
    ] == {"0"}


def test_homogenize_raises_when_convergence_stalls(monkeypatch):
    monkeypatch.setattr(homogeneity, "STALLED_PASSES", 1)
    monkeypatch.setattr(
        homogeneity,
        "_corrected_breaks",
        lambda steps, _: steps["id", "month", "shift"].limit(0),
    )
    with pytest.raises(RuntimeError, match="stalled"):
        homogeneity.homogenize(*make_distant_regions([3.0]))


def test_imputation_fills_all_gaps_and_beats_monthly_mean_on_held_out_days(
    spark, folder
):
    series = defaultdict(dict)
    expected = []
    baseline_errors = []
    for station, day, variable, value in to_sorted_rows(
        run_sql(climate_sql.DAILY_VALUES, folder)
    ):
        series[station, variable][day] = value
    for key, values in (
        (key, values) for key, values in series.items() if len(values) >= 365
    ):
        training_values = pd.Series(
            {day: value for day, value in values.items() if day.day != 15}
        )
        monthly_means = training_values.groupby(lambda day: day.month).mean()
        for day in pd.date_range(min(values), max(values)).date:
            if day not in values:
                expected.append((*key, day, "gap", None))
            elif day.day == 15:
                expected.append((*key, day, "test", values[day]))
                baseline_errors.append(
                    abs(
                        values[day]
                        - monthly_means.get(day.month, training_values.mean())
                    )
                )

    filled = to_sorted_rows(climate.fill_daily_gaps(spark, folder))
    assert_same_rows([row[:-1] for row in filled], expected)
    assert all(-60 <= row[-1] <= 60 for row in filled)
    errors = [
        abs(estimate - actual) for *_, actual, estimate in filled if actual is not None
    ]
    assert fmean(errors) <= 0.75 * fmean(baseline_errors)


def test_short_series_improves_neighbour_estimates_but_is_not_imputed(spark, valley):
    tables = Snapshot(spark, valley)
    overlap = [date(2016, 1, 1), date(2016, 12, 20)]
    is_target = col("id") == "v1"
    is_short_series = (col("id") == "v2") & station_date("start_ts").between(*overlap)

    def compute_station_mae(df) -> dict[str, float]:
        filled = gap_filling.fill_daily_gaps(
            build_daily_strips(df), tables["station_catalog"]
        )
        overlap_df = filled.where(col("day").between(*overlap))
        return dict(
            to_sorted_rows(
                overlap_df.groupBy("id").agg(expr("avg(abs(estimate - actual))"))
            )
        )

    baseline_mae, mae_with_neighbour = (
        compute_station_mae(tables["observations"].where(condition))
        for condition in (is_target, is_target | is_short_series)
    )
    assert (
        list(mae_with_neighbour) == ["v1"]
        and mae_with_neighbour["v1"] < 0.9 * baseline_mae["v1"]
    )


def test_held_out_values_do_not_leak_into_same_station_estimates(spark, valley):
    tables = Snapshot(spark, valley)
    is_held_out = (col("id") == "v1") & (dayofmonth(station_date("start_ts")) == 15)
    perturbed_df = tables["observations"].withColumn(
        "value", when(is_held_out, 55.0).otherwise(col("value"))
    )
    original_estimates, perturbed_estimates = (
        gap_filling.fill_daily_gaps(build_daily_strips(df), tables["station_catalog"])
        .where("id = 'v1'")
        .drop("actual")
        for df in (tables["observations"], perturbed_df)
    )
    assert_same_rows(perturbed_estimates, original_estimates)


def test_clusters_converge_and_are_no_worse_than_temperature_quartiles(spark, folder):
    daily_pdf = run_sql(
        f"SELECT *, month(day) AS month FROM ({climate_sql.DAILY_EXTREMES})", folder
    ).to_pandas()
    profiles = daily_pdf.pivot_table(["t_min", "t_max"], "id", "month").dropna()
    assignments = (
        climate.climate_clusters(spark, folder).toPandas().set_index("id").sort_index()
    )
    assert list(assignments.index) == list(profiles.index)

    centroids = profiles.groupby(assignments["cluster"]).mean()
    assert (
        list(centroids.index) == [0, 1, 2, 3]
        and centroids.mean(axis=1).is_monotonic_increasing
    )
    distances = np.linalg.norm(
        profiles.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert np.allclose(assignments["profile_mean"], profiles.mean(axis=1))
    assert np.allclose(
        assignments["distance"],
        distances[np.arange(len(assignments)), assignments["cluster"]],
    )
    assert (assignments["distance"] <= distances.min(axis=1) + 0.01).all()
    quartiles = np.array_split(
        profiles.to_numpy()[
            np.argsort(assignments["profile_mean"].to_numpy(), kind="stable")
        ],
        4,
    )
    assert (assignments["distance"] ** 2).sum() <= sum(
        ((group - group.mean(axis=0)) ** 2).sum() for group in quartiles
    ) + 1e-6


@pytest.mark.parametrize(
    ("levels", "expected"),
    [
        ([5] * 6 + [9], [0] * 6 + [1]),
        ([1] * 9 + [2, 3, 4], [0] * 9 + [1, 2, 3]),
        ([7], [0]),
    ],
)
def test_identical_profiles_share_a_cluster_and_no_cluster_is_empty(levels, expected):
    daily_rows = [
        (f"s{n:02}", date(2020, month, 1), t, t, t)
        for n, t in enumerate(levels)
        for month in range(1, 13)
    ]
    assignments = clusters.cluster_stations(make_df(schemas.DAILY, daily_rows))
    assert [
        cluster for _, cluster in to_sorted_rows(assignments.select("id", "cluster"))
    ] == expected
