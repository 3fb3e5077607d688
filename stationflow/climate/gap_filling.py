"""Impute missing daily temperatures from the seasonal cycle, neighbouring stations and surrounding days.

A small linear model is fitted per series, inside the task that holds the station's strips.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from stationflow.climate.daily import STRIP_CELLS, STRIP_DAYS, STRIP_VARIABLES
from stationflow.climate.fits import DAYS_PER_YEAR, MIN_CYCLE_DAYS
from stationflow.functions.numbers import PLAUSIBLE_CELSIUS
from stationflow.operators.matrices import as_arrays, as_matrix
from stationflow.spatial.areas import derived_neighbour_means, tile_stations

REGION_RADIUS_M = 40_000

# Values on this day of the month are held out from their own station's model to measure its error.
HOLDOUT_DAY = 15

# Clip departures from the seasonal cycle to this magnitude so that a faulty reading cannot skew a model.
MAX_DEPARTURE_CELSIUS = 15

# Per-day decay factors for two exponentially weighted means of the surrounding days:
# the first captures short-term weather, the second the station's persistent offset.
DAILY_DECAYS = (0.2, 0.85)
WINDOW_RADIUS_DAYS = 30

# Use neighbour features only if a series overlaps with its neighbours on at least this many days.
MIN_OVERLAP_DAYS = 60

DECIMALS = 3

_ESTIMATES_SCHEMA = (
    "id string, variable string, day date, kind string, actual double, estimate double"
)


def fill_daily_gaps(
    strips: DataFrame, stations: DataFrame, radius_m: int = REGION_RADIUS_M
) -> DataFrame:
    """Estimate missing days (kind "gap") and holdout days (kind "test") for series with enough observations.

    The `estimate` is the seasonal cycle plus a predicted departure from it. The model is trained on all other days,
    using the neighbours' mean departure that day and the station's and neighbours' departures on surrounding days
    as features. Test rows include the `actual` value. Short series get no estimates but still serve as neighbours.
    """
    station_groups = strips.groupBy("id")
    # Exclude stations without data: they would inflate station density, and smaller tiles replicate each strip more.
    tiling = tile_stations(
        stations.join(strips.select("id").distinct(), "id"), radius_m
    )
    regional_means = derived_neighbour_means(
        station_groups, lambda rows: _StationSeries(rows).departure_strips(), tiling
    )
    return station_groups.cogroup(
        regional_means.select("id", "strip", "means").groupBy("id")
    ).applyInArrow(
        lambda rows, neighbour_strips: _StationSeries(rows).estimates(neighbour_strips),
        _ESTIMATES_SCHEMA,
    )


class _StationSeries:
    """One station's strips as (variable, day) matrices over consecutive days, with NaN for missing values."""

    def __init__(self, rows: pa.Table) -> None:
        self.id = rows["id"][0]
        strip_indices = rows["strip"].to_numpy()
        self.strips = np.arange(
            strip_indices.min(), strip_indices.max() + 1, dtype=np.int32
        )
        self.days = (
            np.arange(len(self.strips) * STRIP_DAYS) + self.strips[0] * STRIP_DAYS
        )
        self.dates = self.days.astype("datetime64[D]")
        self.withheld = (self.dates - self.dates.astype("datetime64[M]")).astype(
            int
        ) + 1 == HOLDOUT_DAY

        self.values = self._by_day(rows, "values")
        self.cycles = np.array(
            [
                _fit_seasonal_cycle(self.days, self._visible(values))
                for values in self.values
            ]
        )
        self.departures = np.clip(
            self.values - self.cycles, -MAX_DEPARTURE_CELSIUS, MAX_DEPARTURE_CELSIUS
        )

    def departure_strips(self) -> pa.Table:
        """Return the seasonal departures as strips. Empty strips are kept because gaps also need neighbour means."""
        values = as_arrays(self.departures.T.reshape(len(self.strips), -1))
        return pa.table(
            {
                "id": pa.repeat(self.id, len(self.strips)),
                "strip": self.strips,
                "values": values,
            }
        )

    def estimates(self, neighbour_strips: pa.Table) -> pa.Table:
        """Return the gap and test estimates, given strips of the neighbours' mean departures."""
        predicted = [
            _predict_departures(self._visible(departures), regional)
            for departures, regional in zip(
                self.departures, self._by_day(neighbour_strips, "means")
            )
        ]
        estimates = np.clip(
            self.cycles + predicted, -PLAUSIBLE_CELSIUS, PLAUSIBLE_CELSIUS
        ).round(DECIMALS)
        is_observed = ~np.isnan(self.values)
        running_count = is_observed.cumsum(axis=1)
        is_gap = (
            ~is_observed & (running_count > 0) & (running_count < running_count[:, -1:])
        )
        has_enough_days = running_count[:, -1:] >= MIN_CYCLE_DAYS
        variable_idx, day_idx = np.nonzero(
            has_enough_days & (is_gap | (is_observed & self.withheld))
        )
        return pa.table(
            {
                "id": pa.repeat(self.id, len(day_idx)),
                "variable": pa.array(STRIP_VARIABLES).take(variable_idx),
                "day": self.dates[day_idx],
                "kind": pa.array(
                    np.where(is_gap[variable_idx, day_idx], "gap", "test"), pa.string()
                ),
                "actual": pa.array(
                    self.values[variable_idx, day_idx], from_pandas=True
                ),
                "estimate": estimates[variable_idx, day_idx],
            }
        )

    def _visible(self, series: np.ndarray) -> np.ndarray:
        return np.where(self.withheld, np.nan, series)

    def _by_day(self, rows: pa.Table, column: str) -> np.ndarray:
        grid = np.full((len(self.strips), STRIP_CELLS), np.nan)
        if len(rows):
            grid[rows["strip"].to_numpy() - self.strips[0]] = as_matrix(rows[column])
        return grid.reshape(-1, len(STRIP_VARIABLES)).T


def _fit_seasonal_cycle(days: np.ndarray, values: np.ndarray) -> np.ndarray:
    angle = 2 * np.pi * days / DAYS_PER_YEAR
    return _fit_predict_ridge(
        [
            np.ones(len(days)),
            np.cos(angle),
            np.sin(angle),
            np.cos(2 * angle),
            np.sin(2 * angle),
        ],
        values,
    )


def _predict_departures(
    departures: np.ndarray, regional_means: np.ndarray
) -> np.ndarray:
    """Predict each day's departure from the surrounding days, adding neighbour features where available."""
    temporal_features = _leave_one_out_means(departures)
    baseline_pred = _fit_predict_ridge(temporal_features, departures)
    overlap = np.where(np.isnan(departures), np.nan, regional_means)
    if np.count_nonzero(~np.isnan(overlap)) < MIN_OVERLAP_DAYS:
        return baseline_pred
    regional_pred = _fit_predict_ridge(
        [regional_means, *temporal_features, *_leave_one_out_means(overlap)], departures
    )
    return np.where(np.isnan(regional_means), baseline_pred, regional_pred)


def _leave_one_out_means(values: np.ndarray) -> list[np.ndarray]:
    """Compute exponentially weighted means around each day, excluding that day. They decay to zero in long gaps."""
    distances = np.abs(np.arange(-WINDOW_RADIUS_DAYS, WINDOW_RADIUS_DAYS + 1))
    means = []
    for decay in DAILY_DECAYS:
        weights = np.where(distances > 0, decay ** (distances - 1.0), 0)
        weighted_sum, total_weight = (
            np.convolve(terms, weights)[WINDOW_RADIUS_DAYS:-WINDOW_RADIUS_DAYS]
            for terms in (np.nan_to_num(values), ~np.isnan(values))
        )
        means.append(weighted_sum / (total_weight + decay))
    return means


def _fit_predict_ridge(features: list[np.ndarray], target: np.ndarray) -> np.ndarray:
    """Fit a ridge regression on the days without NaNs and return predictions for all days."""
    design_matrix = np.column_stack(features)
    train_mask = ~np.isnan(design_matrix.sum(axis=1) + target)
    x_train = design_matrix[train_mask]
    return design_matrix @ np.linalg.solve(
        x_train.T @ x_train + np.eye(len(features)), x_train.T @ target[train_mask]
    )
