"""Exact radius and nearest-neighbour searches that avoid all-pairs joins in dense areas.

Stations are indexed in a 3D grid with cells twice as wide as the search radius, so each search
probes eight cells. In sparse cells, the distance to every station is computed. Dense cells are
evaluated by bounding box instead: each is pruned, represented by a single station, or subdivided
into eight child cells that are processed the same way.
"""

from collections.abc import Callable, Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docktide.functions import geo
from docktide.functions.geo import AXES, CELL_COLUMNS
from docktide.functions.measures import has_position
from docktide.operators.components import connected_components
from docktide.operators.hourly_values import station_hours
from docktide.session import broadcast_if_small, checkpoint, materialize
from docktide.sources.schemas import NETWORK_HOUR_KEY, STATION_KEY
from docktide.sources.tables import union_all

WALKING_DISTANCE_M = 500.0

# Bounding-box distances this close to a threshold use the exact formula to avoid rounding errors.
_TOLERANCE_M = 1e-6

_NETWORK_CELL_KEY = ["network_id", *CELL_COLUMNS]


def station_positions(readings: DataFrame) -> DataFrame:
    """Return each station's latest valid ``lat`` and ``lon``; the greatest wins same-hour ties."""
    return (
        readings.filter(F.isnotnull("station_id") & has_position())
        .groupBy(*STATION_KEY, "lat", "lon")
        .agg(F.max("hour_match").alias("last_hour"))
        .groupBy(STATION_KEY)
        .agg(F.max(F.struct("last_hour", "lat", "lon")).alias("latest"))
        .select(*STATION_KEY, "latest.lat", "latest.lon")
    )


class StationGrid:
    """Spatial index of all networks' stations for searches within ``radius_m``, inclusive.

    A cell with more than ``crowd`` stations is dense. This threshold only affects performance.
    """

    def __init__(self, positions: DataFrame, radius_m: float, crowd: int = 64):
        self.positions = checkpoint(positions)
        self.radius_m = radius_m
        self._crowded_by_level: list[DataFrame] = []

        points = self.positions.withColumns(geo.cartesian_coordinates())
        while (side_m := self._side_m(len(self._crowded_by_level))) > _TOLERANCE_M:
            indexed = points.withColumns(geo.grid_cell(side_m))
            cells = indexed.groupBy(_NETWORK_CELL_KEY).agg(
                F.count("*").alias("size"), _is_single_location()
            )
            dense_cells = checkpoint(cells.filter(F.col("size") > crowd))
            if dense_cells.isEmpty():
                break
            self._crowded_by_level.append(dense_cells.select(_NETWORK_CELL_KEY))
            points = checkpoint(
                indexed.join(
                    dense_cells.filter("NOT one_spot"), _NETWORK_CELL_KEY, "semi"
                )
            )

    def links(self) -> DataFrame:
        """Return edges from each station to a nearby ``other_id`` that represents a station group.

        ``stations`` is the group size. Every station within the radius, including the origin, is
        counted in exactly one edge. Stations in a group are all within the radius of each other.
        """

        def evaluate_boxes(boxes: DataFrame) -> DataFrame:
            return boxes.withColumn(
                "settled", F.greatest("far_m", "width_m") < self.radius_m - _TOLERANCE_M
            )

        matches = self._search(
            self.positions, self.positions, ["network_id"], evaluate_boxes
        )
        return matches.select(
            *STATION_KEY, F.col("other.station_id").alias("other_id"), "stations"
        )

    def nearest(
        self, origins: DataFrame, targets: DataFrame, join_keys: Sequence[str]
    ) -> DataFrame:
        """Return each origin's nearest target within the radius as ``other``, with ``distance_m``.

        Origins and targets are matched on ``join_keys``, which must include ``network_id``. Both
        inputs must be unique by station and ``join_keys``. Ties go to the lowest station id.
        """
        origin_key = [*join_keys, "station_id"]

        def evaluate_boxes(boxes: DataFrame) -> DataFrame:
            # The smallest far-corner distance is an upper bound on the nearest target's distance.
            bounded = boxes.withColumn(
                "bound_m", F.min("far_m").over(Window.partitionBy(origin_key))
            )
            candidate_boxes = bounded.filter(
                F.col("near_m") <= F.col("bound_m") + _TOLERANCE_M
            )
            return candidate_boxes.withColumn("settled", F.lit(False))

        positions = broadcast_if_small(self.positions)
        with_positions = (df.join(positions, STATION_KEY) for df in (origins, targets))
        closest = F.min(F.struct("distance_m", "other")).alias("closest")
        matches = self._search(*with_positions, join_keys, evaluate_boxes)
        return matches.groupBy(origin_key).agg(closest).select(*origin_key, "closest.*")

    def _side_m(self, level: int) -> float:
        return 2 * (self.radius_m + _TOLERANCE_M) / 2**level

    def _search(
        self,
        origins: DataFrame,
        targets: DataFrame,
        join_keys: Sequence[str],
        evaluate_boxes: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        """Return candidate matches within the radius.

        ``evaluate_boxes`` may prune boxes, and marks those that need no subdivision as ``settled``.
        """
        cell_key = [*join_keys, *CELL_COLUMNS]
        output_columns = [*join_keys, "station_id", "lat", "lon", "other", "stations"]
        value_columns = [
            name for name in targets.columns if name not in (*join_keys, "station_id")
        ]
        target_struct = F.struct("station_id", *value_columns)
        targets = targets.withColumns(
            {**geo.cartesian_coordinates(), "other": target_struct}
        )
        base_cell = geo.grid_cell(self._side_m(0), shift_m=-self._side_m(0) / 2)
        probes = _explode_to_eight_cells(
            origins.withColumns(geo.cartesian_coordinates()).withColumns(base_cell), 1
        )

        candidate_dfs = []
        for level, dense_cells in enumerate(self._crowded_by_level):
            probes = checkpoint(probes)
            indexed = checkpoint(
                targets.withColumns(geo.grid_cell(self._side_m(level)))
            )
            sparse_targets = indexed.join(
                dense_cells, _NETWORK_CELL_KEY, "anti"
            ).select(*cell_key, "other")
            candidate_dfs.append(
                probes.join(sparse_targets, cell_key).withColumn("stations", F.lit(1))
            )

            targets = indexed.join(dense_cells, _NETWORK_CELL_KEY, "semi")
            boxes = _with_box_distances(
                probes.join(_bounding_boxes(targets, cell_key), cell_key)
            )
            evaluated = checkpoint(
                evaluate_boxes(
                    boxes.filter(F.col("near_m") <= self.radius_m + _TOLERANCE_M)
                )
            )
            candidate_dfs.append(evaluated.filter("settled OR one_spot"))
            to_subdivide = evaluated.filter("NOT (settled OR one_spot)")
            probes = _explode_to_eight_cells(to_subdivide.select(probes.columns), 2)

        indexed = targets.withColumns(
            geo.grid_cell(self._side_m(len(self._crowded_by_level)))
        )
        candidate_dfs.append(
            probes.join(
                indexed.select(*cell_key, "other", F.lit(1).alias("stations")), cell_key
            )
        )
        candidates = union_all(df.select(output_columns) for df in candidate_dfs)
        distance = geo.great_circle_m("lat", "lon", "other.lat", "other.lon")
        with_distance = candidates.withColumn("distance_m", distance)
        return with_distance.filter(F.col("distance_m") <= self.radius_m)


def _is_single_location() -> Column:
    return F.expr("min(lat) = max(lat) AND min(lon) = max(lon) AS one_spot")


def _explode_to_eight_cells(probes: DataFrame, scale: int) -> DataFrame:
    """Explode each row into the 2 x 2 x 2 cells starting at its cell index times ``scale``."""
    offsets = ", ".join(f"array{offset}" for offset in product((0, 1), repeat=3))
    shifted_cell = {
        name: F.expr(f"{name} * {scale} + step[{axis}]")
        for axis, name in enumerate(CELL_COLUMNS)
    }
    exploded = probes.withColumn("step", F.expr(f"explode(array({offsets}))"))
    return exploded.withColumns(shifted_cell).drop("step")


def _bounding_boxes(targets: DataFrame, cell_key: Sequence[str]) -> DataFrame:
    return targets.groupBy(*cell_key).agg(
        F.min("other").alias("other"),
        F.count("*").alias("stations"),
        _is_single_location(),
        *(F.min(axis).alias(f"low_{axis}") for axis in AXES),
        *(F.max(axis).alias(f"high_{axis}") for axis in AXES),
    )


def _with_box_distances(probed_boxes: DataFrame) -> DataFrame:
    return probed_boxes.withColumns(
        {
            "near_m": geo.chord_to_arc_m(
                *(f"greatest(low_{a} - {a}, {a} - high_{a}, 0)" for a in AXES)
            ),
            "far_m": geo.chord_to_arc_m(
                *(f"greatest({a} - low_{a}, high_{a} - {a})" for a in AXES)
            ),
            "width_m": geo.chord_to_arc_m(*(f"high_{a} - low_{a}" for a in AXES)),
        }
    )


def find_nearest_bikes(
    readings: DataFrame, radius_m: float = WALKING_DISTANCE_M
) -> DataFrame:
    """For each hour a station was empty, find the nearest one with a bike within ``radius_m``."""
    grid = StationGrid(station_positions(readings), radius_m)
    series = materialize(station_hours(readings).drop("hour"))
    empty_hours = series.filter("bikes = 0").select(*STATION_KEY, "hour_match")
    nearest = grid.nearest(empty_hours, series.filter("bikes > 0"), NETWORK_HOUR_KEY)
    return empty_hours.join(nearest, empty_hours.columns, "left").selectExpr(
        *empty_hours.columns,
        "other.station_id AS nearest_station_id",
        "distance_m",
        "other.bikes AS bikes_there",
    )


def walking_zones(grid: StationGrid) -> DataFrame:
    """Assign each station a zone: its connected component of links within the grid's radius."""
    edges = checkpoint(grid.links())
    neighbour_counts = edges.groupBy(STATION_KEY).agg(
        F.expr("sum(stations) - 1 AS neighbour_count")
    )
    members = neighbour_counts.join(
        connected_components(edges), STATION_KEY, "left"
    ).withColumn("component", F.coalesce("component", "station_id"))
    zone_key = ["network_id", "component"]
    zones = members.groupBy(zone_key).agg(
        F.min("station_id").alias("zone_id"), F.count("*").alias("zone_size")
    )
    return members.join(zones, zone_key).select(
        *STATION_KEY, "zone_id", "zone_size", "neighbour_count"
    )
