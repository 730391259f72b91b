"""Aggregate the history to one row per station and hour, the input to most reports and models."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docktide.functions import clock
from docktide.sources.schemas import STATION_KEY

# Station sort key. Sorting is fastest with the highest-cardinality column first.
STATION_ORDER = ["station_id", "network_id"]


def filter_valid_readings(readings: DataFrame) -> DataFrame:
    return readings.filter("station_id IS NOT NULL AND num_bikes_available >= 0")


def station_hours(readings: DataFrame, **measures: Column) -> DataFrame:
    """Return ``bikes`` per station and hour: the maximum valid count in its latest snapshot.

    ``hour`` is ``hour_match`` as an epoch hour, so window frames can use hours rather than rows.
    Each additional measure in ``measures`` is the maximum over the hour's rows with a valid count.
    """
    epoch_hour = clock.to_epoch_hour("hour_match")
    latest = F.max(F.struct("snapshot_id", "num_bikes_available"))
    # Spark uses sort-based aggregation for a max over strings. Leading the grouping key with a
    # hash lets the sort compare a single integer.
    grouped = filter_valid_readings(readings).groupBy(
        F.hash(*STATION_KEY, epoch_hour), *STATION_KEY, epoch_hour.alias("hour")
    )
    aggregated = grouped.agg(
        latest["num_bikes_available"].alias("bikes"),
        *(F.max(measure).alias(name) for name, measure in measures.items()),
    )
    hour_match = clock.from_epoch_hour(F.col("hour")).alias("hour_match")
    return aggregated.select(*STATION_KEY, hour_match, "hour", "bikes", *measures)
