"""Tests of grid-based spatial searches against brute force on dense clusters, a long chain, a pole and the antimeridian."""

from random import Random
from statistics import fmean, median_low

import pytest

from stationflow import schemas
from stationflow.operators.components import connected_components
from stationflow.queries import catalogs, catalogs_sql
from stationflow.spatial import areas
from tests.brute_force import neighbours
from tests.builders import make_df, write_snapshot
from tests.comparison import (
    assert_same_rows,
    assert_same_table,
    to_sorted_rows,
    run_sql,
)


def make_dense_stations() -> list[tuple]:
    rng = Random(2)

    def sample_coords(count: int, lon: int, lat: int, spread: int) -> list[tuple]:
        return [
            (lon + rng.randint(0, spread), lat + rng.randint(0, spread))
            for _ in range(count)
        ]

    # The clusters on the equator are about 1 km apart, so only some are connected, and only through a few stations.
    coords = [
        coord
        for step in range(6)
        for coord in sample_coords(25, 9_000 * step + 40 * step**2, 1, 300)
    ]
    flat_points = [
        (*coord, 10.0)
        for coord in coords + [(5_000_000, 8_900 * step) for step in range(60)]
    ]
    coords = sample_coords(100, 11_000_000, 44_000_000, 0) + sample_coords(
        60, 11_000_000, 44_000_000, 20
    )
    coords += sample_coords(150, 10_500_000, 43_500_000, 2_500_000)
    coords += [
        (lon * sign, lat)
        for sign in (1, -1)
        for lon, lat in sample_coords(8, 179_990_000, -16_000_000, 10_000)
    ]
    coords += [
        (rng.randint(-180_000_000, 180_000_000), 90_000_000 - rng.randint(0, 20_000))
        for _ in range(15)
    ]
    hilly_points = [(*coord, rng.choice([0.0, 50.9, 51.0, 400.0])) for coord in coords]
    return [
        (f"s{rng.getrandbits(40)}", "Name", "net", *point)
        for point in flat_points + hilly_points
    ]


STATIONS = make_dense_stations()


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (catalogs.nearest_stations, catalogs_sql.NEAREST_STATIONS),
        (catalogs.station_sites, catalogs_sql.STATION_SITES),
    ],
    ids=["nearest", "sites"],
)
def test_spatial_queries_match_reference_sql_on_dense_clusters(
    spark, tmp_path, query, sql
):
    folder = write_snapshot(tmp_path, station_catalog=STATIONS)
    assert_same_table(query(spark, folder), run_sql(sql, folder))


def test_connected_components_merges_chains_across_tasks(settings):
    settings("spark.sql.execution.arrow.maxRecordsPerBatch", "2")
    chain = Random(0).sample(range(40), 40)
    edges = [*zip(chain, chain[1:]), (50, 51), (51, 50), (52, 52)]
    components = connected_components(make_df("a bigint, b bigint", edges))
    assert to_sorted_rows(components) == [
        *[(node, 0) for node in range(1, 40)],
        (51, 50),
    ]


@pytest.mark.parametrize("tight", [False, True], ids=["roomy tasks", "tight tasks"])
def test_neighbour_means_and_medians_match_brute_force(monkeypatch, tight):
    if tight:
        monkeypatch.setattr(areas, "TASK_VALUES", 100)
        monkeypatch.setattr(areas, "MASK_PAIRS", 200)
        monkeypatch.setattr(areas, "TILE_STATIONS", 20)
    rng = Random(3)
    heights = {station[0]: station[5] for station in STATIONS}
    strips = {
        (station, strip): [
            rng.choice([None, rng.gauss(0, 2), rng.gauss(0, 9)]) for _ in range(2)
        ]
        for station in heights
        for strip in rng.sample([-1, 0, 1], 2)
    }
    expected_means = []
    expected_outliers = []
    neighbours_by_station = neighbours(STATIONS, 30_000)
    for (station, strip), values in strips.items():
        for cell, value in enumerate(values):
            readings = {
                neighbour: strips.get((neighbour, strip), [None] * 2)[cell]
                for neighbour in neighbours_by_station[station]
            }
            readings = {
                neighbour: reading
                for neighbour, reading in readings.items()
                if reading is not None
            }
            if readings:
                expected_means.append(
                    (station, strip, cell, len(readings), fmean(readings.values()))
                )
            if len(readings) >= 3 and value is not None:
                median = median_low(
                    readings[neighbour] + 0.01 * (heights[neighbour] - heights[station])
                    for neighbour in readings
                )
                expected_outliers += [(station, strip, cell, len(readings), median)] * (
                    abs(value - median) >= 10
                )

    def explode_cells(df, column: str):
        exploded_df = df.selectExpr(
            "*", f"posexplode({column}) AS (cell, found)"
        ).where("found IS NOT NULL")
        return exploded_df.selectExpr(
            "id", "strip", "cell", "n_neighbours[cell]", "found"
        )

    strips_df = make_df(
        "id string, strip int, values array<double>",
        [(*key, values) for key, values in strips.items()],
    )
    tiling = areas.tile_stations(make_df(schemas.STATIONS, STATIONS), 30_000)
    assert_same_rows(
        explode_cells(areas.neighbour_means(strips_df, tiling), "means"), expected_means
    )
    assert_same_rows(
        explode_cells(
            areas.find_median_outliers(strips_df, tiling, 0.01, 10, 3), "medians"
        ),
        expected_outliers,
    )


def test_skewed_tile_is_split_spatially(monkeypatch):
    monkeypatch.setattr(areas, "TILE_STATIONS", 30)
    rng = Random(5)
    coords = [
        (rng.randint(100_000, 2_000_000), rng.randint(100_000, 2_000_000))
        for _ in range(1000)
    ]
    coords += [
        (rng.randint(10_000_000, 90_000_000), rng.randint(0, 60_000_000))
        for _ in range(2000)
    ]
    stations = make_df(
        schemas.STATIONS,
        [(str(n), "Name", "net", *coord, 0.0) for n, coord in enumerate(coords)],
    )
    members = areas.tile_stations(stations, 30_000).members.toPandas()
    assert sorted(members[members.at_home].id) == sorted(map(str, range(3000)))
    assert members.groupby(areas._TILE_COLUMNS).size().max() < 300
