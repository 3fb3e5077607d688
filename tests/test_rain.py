"""Tests of precipitation totals against hand-computed values, maximum likelihood fits and return levels."""

import math
from collections import defaultdict
from datetime import date, datetime
from itertools import product

import numpy as np
import pytest

from stationflow import schemas
from stationflow.climate import distributions, rain_extremes
from stationflow.queries import rainfall
from tests.builders import DAY, HOUR, january, make_observation, make_df, write_snapshot
from tests.comparison import assert_same_rows, to_sorted_rows

PERTURBATION_FACTORS = [
    factors for factors in product([0.9999, 1, 1.0001], repeat=2) if factors != (1, 1)
]


def make_rain_readings(start: datetime, values: list, period=HOUR) -> list[tuple]:
    return [
        ("a", start + n * period, start + (n + 1) * period, value, "RAIN", "t")
        for n, value in enumerate(values)
    ]


def test_duplicate_and_mixed_resolution_readings_are_not_double_counted(
    spark, tmp_path
):
    daily = [
        make_observation("a", january(1), value, "RAIN", task)
        for value, task in [(5.0, "t"), (5.0, "t"), (6.0, "u")]
    ]
    same_day_hourly = make_rain_readings(datetime(2019, 12, 31, 23), [1.0] * 24)
    duplicated_day = make_rain_readings(datetime(2020, 1, 1, 23), [0.25] * 24) * 2
    incomplete_day = make_rain_readings(datetime(2020, 1, 2, 23), [9.0] * 23 + [-999.9])
    drizzle = make_rain_readings(datetime(2020, 1, 3, 23), [0.01] * 96, HOUR / 4)
    folder = write_snapshot(
        tmp_path,
        rain_observations=daily
        + same_day_hourly
        + duplicated_day
        + incomplete_day
        + drizzle,
    )
    assert to_sorted_rows(rainfall.daily_rain_totals(spark, folder)) == [
        ("a", january(1), 6.0, 86400),
        ("a", january(2), 6.0, 3600),
        ("a", january(4), 0.96, 900),
    ]
    expected_month = ("a", january(1), 3, 12.96, 2, 6.0, january(1), False)
    assert to_sorted_rows(rainfall.monthly_rain_totals(spark, folder)) == [
        expected_month
    ]


@pytest.mark.parametrize("shape", [0.3, 4.0, 200.0])
def test_fitted_parameters_locally_maximize_likelihood(shape):
    values = np.random.default_rng(0).gamma(shape, 7.0, 12)

    def gumbel_loglik(location: float, scale: float) -> float:
        return sum(
            -math.log(scale) - z - math.exp(-z) for z in (values - location) / scale
        )

    def gamma_loglik(k: float, scale: float) -> float:
        return sum(
            (k - 1) * math.log(x) - x / scale - k * math.log(scale) - math.lgamma(k)
            for x in values
        )

    for loglik, params in (
        (gumbel_loglik, distributions.fit_gumbel(values)),
        (gamma_loglik, distributions.fit_gamma(values)),
    ):
        assert all(
            loglik(*np.multiply(params, factors)) < loglik(*params)
            for factors in PERTURBATION_FACTORS
        )


@pytest.mark.parametrize("x", [0.0, 1e-9, 0.7, 5.0, 900.0])
def test_gamma_cdf_matches_closed_forms(x):
    assert distributions.gamma_cdf(0.5, x) == pytest.approx(
        math.erf(math.sqrt(x)), abs=1e-10
    )
    assert distributions.gamma_cdf(2, x) == pytest.approx(
        1 - (1 + x) * math.exp(-x), abs=1e-10
    )


@pytest.fixture(scope="module")
def record() -> dict[date, float]:
    """Generate 14 years of synthetic daily rainfall with missing days, an incomplete year and a summer without rain."""
    rng = np.random.default_rng(1)
    days = [date(2000, 1, 1) + n * DAY for n in range(5114) if rng.random() > 0.02]
    days = [day for day in days if not (day.year == 2003 and day.month > 9)]
    return {
        day: round(rng.gamma(0.3, 9), 1)
        * (not (day.year == 2005 and 5 < day.month < 10))
        for day in days
    }


def make_daily_rain_df(rain_by_day: dict[date, float]):
    rows = [("a", day, mm, 86400) for day, mm in rain_by_day.items()] + [
        ("stuck", day, 1.0, 86400) for day in rain_by_day
    ]
    return make_df(
        schemas.DAILY_RAIN, rows + [("short", *row[1:]) for row in rows[:3000]]
    )


def test_return_levels_use_annual_maxima_of_complete_years(record):
    expected = []
    for window_days in (1, 3, 5):
        annual_maxima = defaultdict(float)
        for day in (day for day in record if day.year != 2003):
            if None not in (
                window := [record.get(day - lag * DAY) for lag in range(window_days)]
            ):
                annual_maxima[day.year] = max(annual_maxima[day.year], sum(window))
        location, scale = distributions.fit_gumbel(
            np.array(list(annual_maxima.values()))
        )
        levels = [
            location - scale * math.log(-math.log(1 - 1 / return_period))
            for return_period in (10, 50, 100)
        ]
        expected.append(("a", window_days, 13, location, scale, *levels))
    assert_same_rows(
        rain_extremes.compute_return_levels(make_daily_rain_df(record)), expected
    )
