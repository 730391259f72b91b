"""Validity checks and derived metrics for stored readings."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# All weather codes with rain or snow, from drizzle to thunderstorms.
WET_CODE_RANGE = (51, 99)


def finite_or_null(col_name: str) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(F.abs(col_name) < float("inf"), F.col(col_name))


def is_wet(weather_code: str = "weather_code") -> Column:
    return F.col(weather_code).between(*WET_CODE_RANGE)


def is_closed() -> Column:
    """Return true unless the station is reported as both installed and renting. Never null."""
    return F.expr("(is_installed = 1 AND is_renting = 1) IS NOT TRUE")


def has_position() -> Column:
    """Return whether ``lat`` and ``lon`` are in range and not the (0, 0) sentinel. Never null."""
    return F.expr(
        "(abs(lat) <= 90 AND abs(lon) <= 180 AND (lat != 0 OR lon != 0)) IS TRUE"
    )


def has_occupancy() -> Column:
    """Return whether the bike and dock counts are both non-negative and not both zero."""
    return F.expr(
        "num_bikes_available >= 0 AND num_docks_available >= 0"
        " AND (num_bikes_available > 0 OR num_docks_available > 0)"
    )


def places() -> Column:
    """Return available bikes plus available docks, as a double so extreme counts can't overflow."""
    return F.expr("double(num_bikes_available) + num_docks_available")


def occupancy() -> Column:
    """Return bikes as a fraction of bikes plus free docks. Filter on ``has_occupancy`` first."""
    return F.try_divide("num_bikes_available", places())
