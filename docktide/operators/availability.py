"""Availability reports from the history: how often stations were empty, full or out of service."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docktide.functions import clock
from docktide.functions.measures import (
    finite_or_null,
    has_occupancy,
    has_position,
    occupancy,
    places,
)
from docktide.operators.history_checks import with_utc_day
from docktide.operators.ordering import max_row_per_key
from docktide.partitioning import repartition_by_key
from docktide.sources.schemas import NETWORK_DAY_KEY, NETWORK_HOUR_KEY, STATION_KEY

# 2**14 HyperLogLog registers give a standard error of 0.8% and take at most 8 KB per sketch.
SKETCH_PRECISION = 14

# The rank error of an approximate quantile is at most 0.1% of the group's row count.
QUANTILE_ACCURACY = 1000


def hourly_network_totals(readings: DataFrame) -> DataFrame:
    """Return the totals of the latest snapshot per network and hour, counting each station once."""
    snapshot_key = [*NETWORK_HOUR_KEY, "snapshot_id"]
    stations = (
        repartition_by_key(readings, snapshot_key)
        .dropna(subset=[*snapshot_key, "station_id"])
        .groupBy(*snapshot_key, "station_id")
        .agg(
            F.expr(
                "max(num_bikes_available) FILTER (WHERE num_bikes_available >= 0) AS bikes"
            ),
            F.expr(
                "max(num_docks_available) FILTER (WHERE num_docks_available >= 0) AS docks"
            ),
            F.max(finite_or_null("temperature")).alias("temperature"),
        )
    )
    totals = stations.groupBy(snapshot_key).agg(
        F.count("*").alias("station_count"),
        F.expr("coalesce(sum(bikes), 0) AS bikes"),
        F.expr("coalesce(sum(docks), 0) AS docks"),
        F.expr("count_if(bikes = 0) AS empty_stations"),
        F.expr("count_if(docks = 0) AS full_stations"),
        F.max("temperature").alias("temperature"),
    )
    return max_row_per_key(totals, NETWORK_HOUR_KEY, ["snapshot_id"])


def daily_service(readings: DataFrame, zone: str = clock.LOCAL_ZONE) -> DataFrame:
    """Count the observed, out-of-service, empty and full hours per station and local day.

    A day has fewer than 64 consecutive hours, so each maps to one bit of a long. Storing sets of
    hours as bitmasks gives all distinct counts in one aggregation and one shuffle.
    """
    flagged = readings.filter("station_id IS NOT NULL").withColumns(
        {
            "day": clock.date_in("hour_match", zone),
            "bit": F.pmod(clock.to_epoch_hour("hour_match"), 64).cast("int"),
            "in_service": F.expr(
                "is_installed = 1 AND is_renting = 1 AND is_returning = 1"
            ),
        }
    )
    states = {
        "seen": "true",
        "out": "in_service IS NOT TRUE",
        "empty": "in_service AND num_bikes_available = 0",
        "full": "in_service AND num_docks_available = 0",
    }
    masks = flagged.groupBy(*STATION_KEY, "day").agg(
        *(
            F.expr(f"bit_or(if({condition}, shiftleft(1L, bit), 0)) AS {state}_mask")
            for state, condition in states.items()
        )
    )
    return masks.selectExpr(
        *STATION_KEY,
        "day",
        *(f"bigint(bit_count({state}_mask)) AS hours_{state}" for state in states),
        "bit_count(seen_mask & ~(out_mask | empty_mask | full_mask)) / hours_seen AS usable_share",
    )


def unusable_docks(readings: DataFrame, zone: str = clock.LOCAL_ZONE) -> DataFrame:
    """Return the stations and local days with docks reported as neither occupied nor available."""
    valid_readings = readings.filter(
        "station_id IS NOT NULL AND is_installed = 1 AND capacity > 0"
        " AND num_bikes_available >= 0 AND num_docks_available >= 0"
    )
    missing_docks_sql = (
        "greatest(greatest(capacity - num_bikes_available, 0) - num_docks_available, 0)"
    )
    return (
        valid_readings.withColumn("missing", F.expr(missing_docks_sql))
        .groupBy(*STATION_KEY, clock.date_in("hour_match", zone).alias("day"))
        .agg(
            F.count("*").alias("reading_count"),
            F.max("capacity").alias("capacity"),
            F.min("missing").alias("least_unusable"),
            F.max("missing").alias("most_unusable"),
            F.expr("sum(double(missing)) / sum(double(capacity)) AS unusable_share"),
        )
        .filter("most_unusable > 0")
    )


def emptiest_stations(readings: DataFrame, top: int = 10) -> DataFrame:
    """Return each network's ``top`` stations by hours spent renting with no bikes available."""
    counts = (
        readings.filter("station_id IS NOT NULL AND is_renting = 1")
        .withColumn("hour", clock.to_epoch_hour("hour_match"))
        .withColumn("bit", F.expr("shiftleft(1L, int(hour & 63))"))
        # Encode each 64-hour block as a bitmask to deduplicate hours before the shuffle.
        .groupBy(*STATION_KEY, F.shiftright("hour", 6))
        .agg(
            F.expr(
                "bit_count(bit_or(if(num_bikes_available = 0, bit, 0))) AS empty_hours"
            ),
            F.expr("bit_count(bit_or(bit)) AS open_hours"),
        )
        .groupBy(STATION_KEY)
        .agg(
            F.sum("empty_hours").alias("empty_hours"),
            F.sum("open_hours").alias("open_hours"),
        )
    )
    window = Window.partitionBy("network_id").orderBy(
        F.desc("empty_hours"), "station_id"
    )
    ranked = counts.filter("empty_hours > 0").withColumn(
        "place", F.row_number().over(window)
    )
    return ranked.filter(F.col("place") <= top).selectExpr(
        "network_id",
        "place",
        "station_id",
        "empty_hours",
        "open_hours",
        "empty_hours / open_hours AS empty_share",
    )


def cell_occupancy(
    readings: DataFrame, cells_per_degree: int = 128, zone: str = clock.LOCAL_ZONE
) -> DataFrame:
    """Compute station occupancy per network, grid cell and local hour of day."""
    return (
        readings.filter(has_occupancy() & has_position())
        .groupBy(
            "network_id",
            F.floor(F.col("lat") * cells_per_degree).cast("int").alias("cell_y"),
            F.floor(F.col("lon") * cells_per_degree).cast("int").alias("cell_x"),
            clock.hour_in("hour_match", zone).alias("local_hour"),
        )
        .agg(
            F.count("*").alias("reading_count"),
            F.count_distinct("station_id").alias("station_count"),
            (F.expr("sum(double(num_bikes_available))") / F.sum(places())).alias(
                "occupancy"
            ),
        )
    )


def daily_station_sketches(readings: DataFrame) -> DataFrame:
    """Build a mergeable HyperLogLog sketch of the renting stations per network and UTC day."""
    return (
        with_utc_day(readings.filter("station_id IS NOT NULL AND is_renting = 1"))
        .groupBy(*NETWORK_DAY_KEY, "station_id")
        .count()
        .groupBy(NETWORK_DAY_KEY)
        .agg(
            F.sum("count").alias("reading_count"),
            F.hll_sketch_agg(F.xxhash64(*STATION_KEY), SKETCH_PRECISION).alias(
                "stations"
            ),
        )
    )


def active_station_totals(sketches: DataFrame) -> DataFrame:
    """Merge daily sketches to estimate station counts by network, by day, by both and overall."""
    return sketches.cube(NETWORK_DAY_KEY).agg(
        F.sum("reading_count").alias("reading_count"),
        F.hll_sketch_estimate(F.hll_union_agg("stations")).alias("station_estimate"),
    )


def occupancy_quantiles(readings: DataFrame) -> DataFrame:
    """Estimate p10, p50 and p90 occupancy per network and weather description."""
    percentiles = (10, 50, 90)
    quantiles = F.percentile_approx(
        occupancy(), [p / 100 for p in percentiles], QUANTILE_ACCURACY
    )
    return (
        readings.filter(has_occupancy())
        .groupBy("network_id", "weather_description")
        .agg(
            F.count("*").alias("reading_count"),
            *(quantiles[index].alias(f"p{p}") for index, p in enumerate(percentiles)),
        )
    )
