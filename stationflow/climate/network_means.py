"""Monthly mean temperature per network, corrected for stations opening and closing.

Each monthly mean is modelled as a monthly level plus a station offset (two-way fixed effects). The optimal offsets
are determined by the levels, so they can be eliminated, leaving one normal equation per month whose coefficients
are sums over stations. Spark aggregates these sums, so the size of each network's linear system depends on the
number of months, not the number of stations. The solution is exact and requires no iteration.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, date_from_unix_date, struct, unix_date

ZERO_CELSIUS_IN_KELVIN = 273.15

# `coupling` is the weight that stations contribute to a pair of months. The other sums are per month and are
# stored on the diagonal, where `month` equals `other_month`.
_SUMS = ("coupling", "n_stations", "departure", "share_of_means")
_SUMS_SCHEMA = "network string, month int, other_month int, " + ", ".join(
    f"{name} double" for name in _SUMS
)


def compute_network_means(means_df: DataFrame, stations_df: DataFrame) -> DataFrame:
    """Compute the least-squares temperature level, in kelvin, for each network and month.

    Offsets are constrained to average zero within each group of stations connected by shared months.
    """
    station_series_df = (
        means_df.groupBy("id")
        .agg(
            collect_list(struct(unix_date("month").alias("month"), "mean_temp")).alias(
                "record"
            )
        )
        .join(stations_df.where("network IS NOT NULL"), "id")
        .select("network", "record.month", "record.mean_temp")
    )
    return (
        station_series_df.mapInPandas(_compute_partial_sums, _SUMS_SCHEMA)
        .groupBy("network", "month", "other_month")
        .agg(*[F.sum(name).alias(name) for name in _SUMS])
        .groupBy("network")
        .applyInPandas(
            _solve_levels,
            "network string, month int, n_stations bigint, level_k double",
        )
        .withColumn("month", date_from_unix_date("month"))
    )


def _compute_partial_sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Yield each station batch's partial sums for the normal equations of its networks."""
    for batch in batches:
        for network, network_pdf in batch.groupby("network"):
            lengths = network_pdf["month"].map(len).to_numpy()
            station_idx = np.repeat(np.arange(len(network_pdf)), lengths)
            months, month_idx = np.unique(
                np.concatenate(network_pdf["month"].to_list()), return_inverse=True
            )
            values = np.concatenate(network_pdf["mean_temp"].to_list())
            station_mean = (np.bincount(station_idx, values) / lengths)[station_idx]

            incidence = np.zeros((len(network_pdf), len(months)))
            incidence[station_idx, month_idx] = 1
            coupling = (incidence / lengths[:, None]).T @ incidence
            row_idx, col_idx = np.nonzero(np.triu(coupling))
            monthly_sums = {
                "n_stations": incidence.sum(axis=0),
                "departure": np.bincount(month_idx, values - station_mean),
                "share_of_means": np.bincount(
                    month_idx, station_mean / lengths[station_idx]
                ),
            }
            yield pd.DataFrame(
                {
                    "network": network,
                    "month": months[row_idx],
                    "other_month": months[col_idx],
                    "coupling": coupling[row_idx, col_idx],
                    **{
                        name: sums[row_idx] * (row_idx == col_idx)
                        for name, sums in monthly_sums.items()
                    },
                }
            )


def _solve_levels(sums: pd.DataFrame) -> pd.DataFrame:
    months_pdf = sums[sums["month"] == sums["other_month"]].sort_values("month")
    row_idx, col_idx = (
        np.searchsorted(months_pdf["month"], sums[name])
        for name in ("month", "other_month")
    )
    coupling = np.zeros((len(months_pdf), len(months_pdf)))
    coupling[row_idx, col_idx] = coupling[col_idx, row_idx] = sums["coupling"]
    normal_matrix = np.diag(months_pdf["n_stations"]) - coupling
    departure = months_pdf["departure"].to_numpy()
    share_of_means = months_pdf["share_of_means"].to_numpy()

    levels = np.empty(len(months_pdf))
    for component in _find_connected_components(coupling > 0):
        # The levels are only determined up to a constant. The offsets average zero when the weighted sum of levels
        # equals the sum of station means; adding this constraint to every equation makes the system nonsingular.
        weights = coupling[component, component]
        levels[component] = np.linalg.solve(
            normal_matrix[np.ix_(component, component)] + weights,
            departure[component] + share_of_means[component].sum(),
        )
    return months_pdf[["network", "month"]].assign(
        n_stations=months_pdf["n_stations"].astype("int64"),
        level_k=levels + ZERO_CELSIUS_IN_KELVIN,
    )


def _find_connected_components(adjacency: np.ndarray) -> Iterator[np.ndarray]:
    unvisited = np.ones(len(adjacency), dtype=bool)
    while unvisited.any():
        component = np.zeros_like(unvisited)
        frontier = adjacency[unvisited.argmax()]
        while frontier.any():
            component |= frontier
            frontier = adjacency[frontier].any(axis=0) & ~component
        unvisited &= ~component
        yield np.flatnonzero(component)
