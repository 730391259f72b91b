"""Compare spatial grid lookups with brute force, including dense, polar and antimeridian points."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from docktide.operators.components import connected_components
from docktide.operators.proximity import StationGrid, walking_zones
from tests.builders import table
from tests.comparing import rows_of

POSITIONS_SCHEMA = "network_id bigint, station_id bigint, lat double, lon double"


@pytest.fixture(scope="module")
def places():
    rng = np.random.default_rng(5)
    points = np.concatenate(
        [
            rng.normal((48.85, 2.35), 0.012, (90, 2)),
            rng.normal((48.85, 2.35), 0.002, (60, 2)),
            np.tile((48.9, 2.3), (30, 1)),
            rng.normal((0.5, 180.0), 0.003, (12, 2)),
            rng.uniform((89.995, -180), (90, 180), (12, 2)),
        ]
    )
    points[:, 1] = (points[:, 1] + 180) % 360 - 180
    return rng.permutation(points)


@pytest.fixture(scope="module")
def distances(places):
    lat, lon = np.radians(places).T
    lon_term = (
        np.outer(np.cos(lat), np.cos(lat))
        * np.sin(np.subtract.outer(lon, lon) / 2) ** 2
    )
    return (
        2
        * 6_371_000
        * np.arcsin(np.sqrt(np.sin(np.subtract.outer(lat, lat) / 2) ** 2 + lon_term))
    )


@pytest.fixture(scope="module")
def grid(spark, places):
    rows = [
        (1, station_id, *coords) for station_id, coords in enumerate(places.tolist())
    ]
    return StationGrid(table(spark, POSITIONS_SCHEMA, rows), radius_m=500, crowd=20)


def test_walking_zones_match_brute_force(grid, distances):
    adjacency = distances <= 500
    reachability = np.linalg.matrix_power(adjacency, len(adjacency))
    expected = [
        (1, station_id, zone.argmax(), zone.sum(), adjacency[station_id].sum() - 1)
        for station_id, zone in enumerate(reachability)
    ]
    assert rows_of(walking_zones(grid)) == expected


def test_nearest_station_matches_brute_force(grid, distances):
    stations_df = grid.positions.drop("lat", "lon")
    origins_df = stations_df.filter("station_id % 3 = 0")
    targets_df = stations_df.filter("station_id % 3 > 0")
    nearest_df = grid.nearest(origins_df, targets_df, ["network_id"]).select(
        "station_id", "other.station_id"
    )

    target_distances = np.where(np.arange(len(distances)) % 3 > 0, distances, np.inf)
    origin_rows = list(enumerate(target_distances))[::3]
    assert rows_of(nearest_df) == [
        (n, row.argmin()) for n, row in origin_rows if row.min() <= 500
    ]


def test_colocated_stations_avoid_pairwise_links(spark):
    colocated_df = spark.range(20_000).selectExpr(
        "1L AS network_id", "id AS station_id", "48.85D AS lat", "2.35D AS lon"
    )
    links_df = StationGrid(colocated_df, radius_m=500).links()
    assert rows_of(links_df.groupBy("other_id", "stations").count()) == [
        (0, 20_000, 20_000)
    ]


def test_each_long_chain_forms_one_connected_component(spark):
    edges_df = spark.range(3000).selectExpr(
        "1L AS network_id", "id AS station_id", "id + 1 AS other_id"
    )
    components = connected_components(edges_df.filter("station_id != 999")).groupBy(
        "component"
    )
    assert rows_of(
        components.agg(F.min("station_id"), F.count("*")).drop("component")
    ) == [
        (0, 1000),
        (1000, 2001),
    ]
