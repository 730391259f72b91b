"""Planning of bike moves from stations with a forecast surplus to nearby ones with a shortage."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta
from math import sqrt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docktide.functions import geo
from docktide.functions.measures import has_occupancy, places
from docktide.models.day_ahead import forecast_hours_from
from docktide.operators.hourly_values import station_hours
from docktide.operators.ordering import max_row_per_key
from docktide.operators.proximity import StationGrid, station_positions
from docktide.session import checkpoint, materialize
from docktide.sources.schemas import STATION_KEY
from docktide.sources.tables import union_all

SHIFT_KEY = ["network_id", "target_hour"]
STATION_SHIFT_KEY = [*STATION_KEY, "target_hour"]


@dataclass(frozen=True)
class RebalancingPolicy:
    """Rebalancing thresholds, as fractions of station capacity, and the maximum move distance.

    Vans work in ``shifts`` of ``shift_hours``. A station forecast to be within ``alarm`` of full or
    empty at the end of a shift is rebalanced to ``margin`` from that limit. Stations that have not
    reported within ``silence`` are excluded. Shifts are planned independently, since riders undo a
    move within hours.
    """

    shifts: int = 4
    shift_hours: int = 6
    alarm: float = 0.15
    margin: float = 0.3
    max_distance_m: float = 3000.0
    silence: timedelta = timedelta(hours=24)


def forecast_imbalances(
    readings: DataFrame, now: datetime, policy: RebalancingPolicy
) -> DataFrame:
    """Forecast the ``surplus`` per ``target_hour`` of in-service stations that need rebalancing.

    A shortage of bikes is a negative surplus.
    """
    history = readings.filter(F.col("hour_match") < now)
    recent = history.filter(
        (F.col("hour_match") >= now - policy.silence) & has_occupancy()
    )
    status = recent.withColumns(
        {"places": places(), "open": F.expr("is_installed = 1 AND is_renting = 1")}
    )
    latest = max_row_per_key(
        status, STATION_KEY, ["hour_match", "snapshot_id", "places", "open"]
    )
    shift_ends = [shift * policy.shift_hours for shift in range(1, policy.shifts + 1)]
    forecast = forecast_hours_from(station_hours(history), now, shift_ends[-1] + 1)
    shift_forecast = forecast.withColumnRenamed("hour_match", "target_hour").filter(
        F.col("target_hour").isin([now + timedelta(hours=end) for end in shift_ends])
    )

    capacity = F.col("places")
    bikes = F.least("predicted_bikes", "places")
    surplus = F.when(
        bikes >= (1 - policy.alarm) * capacity,
        F.floor(bikes - (1 - policy.margin) * capacity),
    ).when(bikes <= policy.alarm * capacity, -F.floor(policy.margin * capacity - bikes))
    return (
        shift_forecast.join(
            latest.filter("open").select(*STATION_KEY, "places"), STATION_KEY
        )
        .withColumn("surplus", surplus)
        .filter("surplus != 0")
        .join(station_positions(history), STATION_KEY)
        .select(*STATION_SHIFT_KEY, "lat", "lon", "predicted_bikes", "surplus")
    )


def match_moves(imbalances: DataFrame, max_distance_m: float) -> DataFrame:
    """Greedily match surpluses to shortages, nearby ones first, until no pair in range remains.

    Bikes are first matched within increasingly large cubic grid cells, up to a diagonal of
    ``max_distance_m``. Each remaining source (surplus) is then iteratively assigned to the cell of
    its nearest destination (shortage). Moves never exceed a station's surplus or shortage, and
    dense areas never require a cross join.
    """
    max_side_m = max_distance_m / sqrt(3)
    remaining = checkpoint(imbalances.withColumns(geo.cartesian_coordinates()))
    planned_moves = []

    def run_matching_pass(
        stations: DataFrame, order_by: Sequence[Column | str]
    ) -> DataFrame:
        moves = _match_within_groups(
            stations, [*SHIFT_KEY, *geo.CELL_COLUMNS], order_by
        )
        distance = geo.great_circle_m(
            "giver.lat", "giver.lon", "taker.lat", "taker.lon"
        )
        feasible = moves.withColumn("distance_m", distance).filter(
            distance <= max_distance_m
        )
        planned_moves.append(materialize(feasible))
        return materialize(
            _apply_moves(stations.select(remaining.columns), planned_moves[-1])
        )

    for side_m in (max_side_m / 4, max_side_m / 2, max_side_m):
        remaining = run_matching_pass(remaining.withColumns(geo.grid_cell(side_m)), [])
    positions = remaining.select(*STATION_KEY, "lat", "lon").distinct()
    grid = StationGrid(positions, max_distance_m, crowd=512)
    while not (
        candidates := materialize(_find_nearest_shortages(remaining, grid))
    ).isEmpty():
        # A cell's closest pair sorts first on both sides, so every pass balances a station there.
        order_by = [F.asc_nulls_last("distance_m"), "taker_id"]
        remaining = run_matching_pass(
            _colocate_with_shortages(remaining, candidates, max_side_m), order_by
        )
    return union_all(planned_moves).select(
        *SHIFT_KEY,
        F.col("giver.station_id").alias("from_station_id"),
        F.col("taker.station_id").alias("to_station_id"),
        "bikes",
        "distance_m",
        F.col("giver.predicted_bikes").alias("from_predicted_bikes"),
        F.col("taker.predicted_bikes").alias("to_predicted_bikes"),
    )


def _find_nearest_shortages(stations: DataFrame, grid: StationGrid) -> DataFrame:
    """Find each source's nearest destination in range (``taker_id``), if any, and its distance."""
    sources, destinations = (
        stations.filter(f"surplus {op} 0").select(STATION_SHIFT_KEY) for op in "><"
    )
    nearest = grid.nearest(sources, destinations, SHIFT_KEY)
    return nearest.selectExpr(
        *STATION_SHIFT_KEY, "other.station_id AS taker_id", "distance_m"
    )


def _colocate_with_shortages(
    stations: DataFrame, candidates: DataFrame, side_m: float
) -> DataFrame:
    """Assign each destination to its grid cell and each source to its destination's cell.

    Destinations also get the distance to their closest candidate source.
    """
    destination_key = [*SHIFT_KEY, "taker_id"]
    destinations = stations.filter("surplus < 0").withColumns(
        {**geo.grid_cell(side_m), "taker_id": F.col("station_id")}
    )
    min_distances = candidates.groupBy(destination_key).agg(
        F.min("distance_m").alias("distance_m")
    )
    sources = stations.join(candidates, STATION_SHIFT_KEY).join(
        destinations.select(*destination_key, *geo.CELL_COLUMNS), destination_key
    )
    return destinations.join(min_distances, destination_key, "left").unionByName(
        sources
    )


def _match_within_groups(
    stations: DataFrame, group_by: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Allocate surpluses to shortages in sort order within each group, using cumulative sums.

    A station's ``end`` is the running total of its side, supply or demand. All bikes between two
    consecutive ends of either side move from the next source to end to the next destination to end.
    """
    is_source = F.col("surplus") > 0
    running_window = Window.partitionBy(*group_by).orderBy(
        *order_by, "lon", "lat", "station_id"
    )
    running_totals = stations.withColumn(
        "end",
        F.when(
            is_source, F.sum(F.expr("greatest(surplus, 0)")).over(running_window)
        ).otherwise(F.sum(F.expr("greatest(-surplus, 0)")).over(running_window)),
    )
    reverse_window = Window.partitionBy(*group_by).orderBy(F.desc("end"), "station_id")
    station = F.struct("station_id", "lat", "lon", "predicted_bikes")
    return running_totals.select(
        "network_id",
        "target_hour",
        F.last(F.when(is_source, station), ignorenulls=True)
        .over(reverse_window)
        .alias("giver"),
        F.last(F.when(~is_source, station), ignorenulls=True)
        .over(reverse_window)
        .alias("taker"),
        (F.col("end") - F.lead("end", default=0).over(reverse_window)).alias("bikes"),
    ).filter("giver IS NOT NULL AND taker IS NOT NULL AND bikes > 0")


def _apply_moves(stations: DataFrame, moves: DataFrame) -> DataFrame:
    """Apply ``moves`` and return the stations that are still imbalanced."""
    unpivot_expr = "stack(2, giver.station_id, -bikes, taker.station_id, bikes) AS (station_id, gain)"
    changes = moves.selectExpr("network_id", "target_hour", unpivot_expr)
    net_changes = changes.groupBy(STATION_SHIFT_KEY).agg(F.sum("gain").alias("gain"))
    return (
        stations.join(net_changes, STATION_SHIFT_KEY, "left")
        .withColumn("surplus", F.expr("surplus + coalesce(gain, 0)"))
        .filter("surplus != 0")
        .drop("gain")
    )
