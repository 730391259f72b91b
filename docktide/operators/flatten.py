"""Flatten nested documents into rows, without cleaning or shuffling the data."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docktide.functions import clock
from docktide.sources.schemas import STATIONS_FIELD_PATH

FILE_COLUMNS = ("file_id", "network_id")

# Maps each reading column to its source field in a status entry.
STATUS_COLUMNS = {
    "station_id": "station_id",
    "num_bikes_available": "numBikesAvailable",
    "num_docks_available": "numDocksAvailable",
    "is_installed": "is_installed",
    "is_renting": "is_renting",
    "is_returning": "is_returning",
}

# Maps each weather column of a reading to its source array in a forecast.
FORECAST_COLUMNS = {
    "weather_time": "time",
    "temperature": "temperature_2m",
    "weather_code": "weather_code",
}

DESCRIPTION_COLUMNS = ("capacity", "lat", "lon", "name")


def status_entries(
    snapshots: DataFrame, keep: Sequence[str] = FILE_COLUMNS
) -> DataFrame:
    """Explode status entries, including nulls, with the ``keep`` columns and ``position``."""
    fields = [f"{field} AS {column}" for column, field in STATUS_COLUMNS.items()]
    return _explode_with_position(snapshots, keep, F.col(STATIONS_FIELD_PATH), fields)


def explode_info_entries(
    snapshots: DataFrame, keep: Sequence[str] = FILE_COLUMNS
) -> DataFrame:
    """Explode station information entries, with the ``keep`` columns and ``position``."""
    return _explode_with_position(
        snapshots,
        keep,
        F.col(STATIONS_FIELD_PATH),
        ["station_id", *DESCRIPTION_COLUMNS],
    )


def explode_forecast_hours(
    snapshots: DataFrame,
    keep: Sequence[str] = FILE_COLUMNS,
    zone: str = clock.LOCAL_ZONE,
) -> DataFrame:
    """Explode a forecast's parallel arrays and derive the UTC ``hour_match`` from each time label.

    Shorter arrays are padded with nulls. A forecast with a missing array produces no rows.
    """
    fields = [f"{field} AS {column}" for column, field in FORECAST_COLUMNS.items()]
    exploded = _explode_with_position(snapshots, keep, _zip_forecast_arrays(), fields)
    return exploded.withColumn("hour_match", clock.label_hour("weather_time", zone))


def with_matching_forecast(
    df: DataFrame, zone: str, only_last: bool = False
) -> DataFrame:
    """Replace each row's ``hourly`` arrays with the forecast entry for its ``hour_match``.

    Multiple matches produce one row each, distinguished by ``forecast_number``, unless
    ``only_last`` is set. Rows without a match get nulls.
    """
    # Time labels sort chronologically, so only those near the target hour need to be parsed.
    with_bounds = df.withColumns(
        {
            "_from": clock.format_local_time(clock.hours_after("hour_match", -1), zone),
            "_to": clock.format_local_time(clock.hours_after("hour_match", 2), zone),
        }
    )

    def matches_hour(entry: Column) -> Column:
        in_range = entry["time"].between(F.col("_from"), F.col("_to"))
        return F.when(
            in_range, clock.label_hour(entry["time"], zone) == F.col("hour_match")
        )

    matches = F.filter(_zip_forecast_arrays(), matches_hour)
    if only_last:
        matches = F.array(F.try_element_at(matches, F.lit(-1)))
    matched = with_bounds.select(
        "*", F.posexplode_outer(matches).alias("forecast_number", "_match")
    )
    return matched.select(
        *(column for column in df.columns if column != "hourly"),
        "forecast_number",
        *(
            F.col("_match")[field].alias(column)
            for column, field in FORECAST_COLUMNS.items()
        ),
    )


def with_weather_description(df: DataFrame, weather_codes: DataFrame) -> DataFrame:
    """Add the description of each row's ``weather_code``, or null if it is not in the lookup table.

    There is no broadcast hint, so Spark checks the lookup table's size before broadcasting it.
    """
    return df.join(weather_codes, "weather_code", "left").select(
        *df.columns, "weather_description"
    )


def _zip_forecast_arrays() -> Column:
    return F.arrays_zip(*(f"hourly.{field}" for field in FORECAST_COLUMNS.values()))


def _explode_with_position(
    df: DataFrame, keep: Sequence[str], array_col: Column, fields: Sequence[str]
) -> DataFrame:
    exploded = df.select(*keep, F.posexplode(array_col).alias("index", "element"))
    return exploded.selectExpr(
        *keep, "index + 1 AS position", *(f"element.{field}" for field in fields)
    )
