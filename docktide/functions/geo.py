"""Great-circle distances and a 3D grid with no discontinuities at the antimeridian or poles."""

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6_371_000

AXES = ("x", "y", "z")
CELL_COLUMNS = [f"cell_{axis}" for axis in AXES]


def great_circle_m(lat: str, lon: str, other_lat: str, other_lon: str) -> Column:
    """Return the haversine distance in metres between two points, given their column names."""
    haversine = (
        f"pow(sin(radians({other_lat} - {lat}) / 2), 2) + cos(radians({lat}))"
        f" * cos(radians({other_lat})) * pow(sin(radians({other_lon} - {lon}) / 2), 2)"
    )
    return F.expr(f"{2 * EARTH_RADIUS_M} * asin(sqrt(least({haversine}, 1)))")


def cartesian_coordinates() -> dict[str, Column]:
    """Convert ``lat`` and ``lon`` to Earth-centred ``x``, ``y`` and ``z`` coordinates in metres."""
    return {
        "x": F.expr(f"{EARTH_RADIUS_M} * cos(radians(lat)) * cos(radians(lon))"),
        "y": F.expr(f"{EARTH_RADIUS_M} * cos(radians(lat)) * sin(radians(lon))"),
        "z": F.expr(f"{EARTH_RADIUS_M} * sin(radians(lat))"),
    }


def grid_cell(cell_size_m: float, shift_m: float = 0.0) -> dict[str, Column]:
    """Return the grid cell indices of ``x``, ``y`` and ``z`` after shifting each by ``shift_m``."""
    return {
        f"cell_{axis}": F.expr(f"floor(({axis} + {shift_m}D) / {cell_size_m}D)")
        for axis in AXES
    }


def chord_to_arc_m(*offsets: str) -> Column:
    """Convert a chord, given by its per-axis offsets, to a great-circle distance in metres."""
    chord = f"sqrt({' + '.join(f'pow({offset}, 2)' for offset in offsets)})"
    return F.expr(
        f"{2 * EARTH_RADIUS_M} * asin(least({chord} / {2 * EARTH_RADIUS_M}, 1))"
    )
