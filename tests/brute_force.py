"""Brute-force reference implementations used to verify the grid-based spatial searches."""

from collections.abc import Sequence

import numpy as np


def filter_positioned_stations(stations: Sequence[tuple]) -> list[tuple]:
    def has_position(lon: int | None, lat: int | None) -> bool:
        return (
            None not in (lon, lat)
            and (lon, lat) != (0, 0)
            and abs(lon) <= 180e6
            and abs(lat) <= 90e6
        )

    return [station for station in stations if has_position(*station[3:5])]


def pairwise_distances(stations: Sequence[tuple]) -> np.ndarray:
    """Return the haversine distance matrix of positioned stations, rounded to whole metres."""
    lon, lat = np.radians(np.array([station[3:5] for station in stations]).T / 1e6)
    lon_term = (
        np.cos(lat) * np.cos(lat[:, None]) * np.sin((lon - lon[:, None]) / 2) ** 2
    )
    haversine = np.sin((lat - lat[:, None]) / 2) ** 2 + lon_term
    return np.floor(
        2 * 6_371_000 * np.arcsin(np.sqrt(haversine.clip(0, 1))) + 0.5
    ).astype(int)


def neighbours(stations: Sequence[tuple], radius_m: int) -> dict[str, list[str]]:
    """Map each positioned station's id to the ids of the other stations within the radius."""
    positioned = filter_positioned_stations(stations)
    return {
        station[0]: [
            other[0]
            for other, distance_m in zip(positioned, row)
            if distance_m <= radius_m and other is not station
        ]
        for station, row in zip(positioned, pairwise_distances(positioned))
    }
