"""Test that rebalancing respects distance, supply and demand, and exhausts all feasible pairs."""

import numpy as np
import pandas as pd
import pytest

from docktide.models.rebalancing import (
    RebalancingPolicy,
    forecast_imbalances,
    match_moves,
)
from docktide.plans.forecasting import plan_rebalancing_moves
from docktide.sources.schemas import READINGS_SCHEMA
from tests import builders as b
from tests import messy
from tests.builders import HOUR, NOON
from tests.comparing import rows_of

IMBALANCES_SCHEMA = """network_id bigint, station_id bigint, target_hour timestamp,
                lat double, lon double, predicted_bikes double, surplus bigint"""


def build_constant_readings(
    station_id, bikes, silent_hours=0, **overrides
) -> list[dict]:
    lags = range(silent_hours + 1, silent_hours + 30)
    return [
        b.reading(station_id, NOON - lag * HOUR, bikes, **overrides) for lag in lags
    ]


def test_moves_only_connect_nearby_active_imbalanced_stations(spark, tmp_path):
    rows = (
        build_constant_readings(1, 20)
        + build_constant_readings(2, 0, lat=48.851)
        + build_constant_readings(3, 10)
        + build_constant_readings(None, 0)
    )
    rows += build_constant_readings(4, 0, is_renting=0) + build_constant_readings(
        5, 20, silent_hours=48
    )
    rows += (
        build_constant_readings(6, 20, lat=49.0)
        + build_constant_readings(7, 0, lat=49.1)
        + build_constant_readings(8, 0, lat=None)
    )
    messy.write_table_slices(
        {"processed_readings": b.arrow_table(READINGS_SCHEMA, rows)}, tmp_path
    )
    moves_df = plan_rebalancing_moves(
        spark, str(tmp_path), RebalancingPolicy(shifts=2, margin=0.33)
    )
    assert rows_of(
        moves_df.select("target_hour", "from_station_id", "to_station_id", "bikes")
    ) == [
        (NOON + 6 * HOUR, 1, 2, 6),
        (NOON + 12 * HOUR, 1, 2, 6),
    ]


def test_imbalances_include_only_active_stations_near_empty_or_full(spark):
    rows = (
        build_constant_readings(1, 20)
        + build_constant_readings(2, 0)
        + build_constant_readings(3, 10)
    )
    rows += build_constant_readings(4, 0, is_renting=0) + build_constant_readings(
        5, 20, silent_hours=48
    )
    imbalances_df = forecast_imbalances(
        b.readings(spark, rows), NOON, RebalancingPolicy(shifts=1, margin=0.33)
    )
    target_hour = NOON + 6 * HOUR
    assert rows_of(imbalances_df.select("station_id", "target_hour", "surplus")) == [
        (1, target_hour, 6),
        (2, target_hour, -6),
    ]


@pytest.mark.parametrize("spread", [0.01, 0.1])
def test_moves_respect_distance_and_surplus_and_exhaust_feasible_pairs(spark, spread):
    rng = np.random.default_rng(2)
    stations = pd.DataFrame(
        {
            "network_id": np.arange(600) % 2,
            "station_id": np.arange(600),
            "target_hour": NOON,
            "lat": rng.normal(48.85, spread, 600),
            "lon": rng.normal(2.35, spread, 600),
            "surplus": rng.choice([-7, -3, -1, 1, 2, 8], 600),
        }
    )
    imbalances_df = b.table(spark, IMBALANCES_SCHEMA, stations.to_dict("records"))
    moves = match_moves(imbalances_df, 2000).toArrow().to_pandas()

    assert (moves.bikes > 0).all() and (moves.distance_m <= 2000).all()
    for id_col, sign in (("from_station_id", 1), ("to_station_id", -1)):
        assert (moves[id_col] % 2 == moves.network_id).all()
        bikes_moved = moves.groupby(id_col).bikes.sum()
        assert (bikes_moved <= sign * stations.surplus[bikes_moved.index]).all()

    outflow, inflow = (
        moves.groupby(id_col).bikes.sum()
        for id_col in ("from_station_id", "to_station_id")
    )
    remaining_surplus = stations.surplus.sub(outflow, fill_value=0).add(
        inflow, fill_value=0
    )
    pairs = stations[remaining_surplus > 0].merge(
        stations[remaining_surplus < 0], on="network_id"
    )
    dlat = pairs.lat_x - pairs.lat_y
    dlon = pairs.lon_x - pairs.lon_y
    distance_m = 111_195 * np.hypot(
        dlat, dlon * np.cos(np.radians(pairs.lat_x - dlat / 2))
    )
    assert (distance_m > 1999).all()


def test_entire_surplus_is_matched_between_two_dense_locations(spark):
    rows = [
        (1, n, NOON, 48.85 + 0.02 * (n % 2), 2.35, 0.0, 3 - 6 * (n % 2))
        for n in range(2000)
    ]
    moves_df = match_moves(b.table(spark, IMBALANCES_SCHEMA, rows), 3000)
    assert rows_of(moves_df.selectExpr("count(*)", "sum(bikes)")) == [(1000, 3000)]
