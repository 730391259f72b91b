"""Data quality checks on the stored history, before it is used downstream."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docktide.functions import clock
from docktide.functions.measures import has_position
from docktide.sources.schemas import NETWORK_DAY_KEY, NETWORK_HOUR_KEY, SNAPSHOT_KEY

IMPLAUSIBLE_CONDITIONS = {
    "no_station_id": "station_id IS NULL",
    "missing_count": "num_bikes_available IS NULL OR num_docks_available IS NULL",
    "negative_count": "num_bikes_available < 0 OR num_docks_available < 0",
    # Fall back to comparing as a double if extreme counts overflow the integer sum.
    "over_capacity": """coalesce(try_add(num_bikes_available, num_docks_available) > capacity,
                                 double(num_bikes_available) + num_docks_available >= capacity)""",
    "bad_flag": """(is_installed IN (0, 1) AND is_renting IN (0, 1) AND is_returning IN (0, 1))
                   IS NOT TRUE""",
}


def with_utc_day(readings: DataFrame) -> DataFrame:
    """Set ``day`` to the UTC date of the reading's hour."""
    return readings.withColumn("day", clock.date_in("hour_match", "UTC"))


def get_end_hour(readings: DataFrame) -> datetime:
    """Return the hour after the latest ``hour_match``, or an arbitrary time for empty input."""
    max_epoch_seconds = readings.agg(F.unix_seconds(F.max("hour_match"))).first()[0]
    return datetime.fromtimestamp(max_epoch_seconds or 0, UTC) + timedelta(hours=1)


def implausible_counts(readings: DataFrame) -> DataFrame:
    """Count duplicate rows and rows with missing or invalid values, per network and UTC day."""
    rules = {name: F.expr(rule) for name, rule in IMPLAUSIBLE_CONDITIONS.items()}
    rules["bad_position"] = ~has_position()
    with_day = with_utc_day(readings)
    counts = with_day.groupBy(NETWORK_DAY_KEY).agg(
        F.count("*").alias("row_count"),
        *(F.count_if(rule).alias(name) for name, rule in rules.items()),
    )
    # Aggregate separately to keep the counters above out of the distinct count's shuffle.
    distinct_counts = with_day.groupBy(NETWORK_DAY_KEY).agg(
        F.count_distinct("snapshot_id", "station_id").alias("distinct_rows")
    )
    return counts.join(distinct_counts, NETWORK_DAY_KEY).selectExpr(
        *counts.columns, "row_count - no_station_id - distinct_rows AS surplus_rows"
    )


def hourly_gaps(readings: DataFrame) -> DataFrame:
    """Find ranges of hours with no readings between each network's first and last hour."""
    previous_hour = F.lag("hour_match").over(
        Window.partitionBy("network_id").orderBy("hour_match")
    )
    observed_hours = (
        readings.select(NETWORK_HOUR_KEY)
        .distinct()
        .withColumn("previous", previous_hour)
    )
    missing_hours = (
        clock.to_epoch_hour("hour_match") - clock.to_epoch_hour("previous") - 1
    )
    return observed_hours.select(
        "network_id",
        clock.hours_after("previous", 1).alias("first_missing"),
        clock.hours_after("hour_match", -1).alias("last_missing"),
        missing_hours.alias("missing_hours"),
    ).filter("missing_hours > 0")


def snapshot_totals(readings: DataFrame) -> DataFrame:
    """Compute ``row_count``, ``bikes`` and ``temperature_rows`` per snapshot."""
    return readings.groupBy(SNAPSHOT_KEY).agg(
        F.count("*").alias("row_count"),
        F.sum("num_bikes_available").alias("bikes"),
        F.count("temperature").alias("temperature_rows"),
    )


def daily_totals(readings: DataFrame) -> DataFrame:
    """Compute ``row_count``, ``snapshot_count`` and ``bikes`` per network and UTC day."""
    return (
        with_utc_day(readings)
        .groupBy(NETWORK_DAY_KEY)
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("snapshot_id").alias("snapshot_count"),
            F.sum("num_bikes_available").alias("bikes"),
        )
    )
