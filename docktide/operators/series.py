"""Time-series metrics and features derived from each station's hourly bike counts.

A *series* is the output of ``station_hours``, so the windows here contain at most one row per
hour regardless of how often a station is polled.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from docktide.functions import clock
from docktide.functions.measures import is_closed, places
from docktide.operators.flatten import with_weather_description
from docktide.operators.hourly_values import STATION_ORDER, station_hours
from docktide.operators.weather import aggregate_hourly_conditions
from docktide.partitioning import repartition_by_key
from docktide.sources.schemas import NETWORK_HOUR_KEY, STATION_KEY


def station_hour_window() -> WindowSpec:
    return Window.partitionBy(STATION_ORDER).orderBy("hour")


def bikes_at_offset(offset: int) -> Column:
    """Return the bike count exactly ``offset`` hours from this row, or null for a missing hour."""
    window = station_hour_window()
    if abs(offset) > 2:
        return F.max("bikes").over(window.rangeBetween(offset, offset))

    # For small offsets, checking the neighbouring rows is cheaper than a range frame.
    def bikes_at_row(row_offset: int) -> Column:
        is_target_hour = (
            F.lead("hour", row_offset).over(window) == F.col("hour") + offset
        )
        return F.when(is_target_hour, F.lead("bikes", row_offset).over(window))

    return F.coalesce(
        *map(bikes_at_row, range(1, offset + 1) if offset > 0 else range(offset, 0))
    )


def compute_hourly_changes(series: DataFrame) -> DataFrame:
    """Add ``previous_bikes`` and ``change``, dropping rows with no value for the previous hour."""
    lagged = series.withColumn("previous_bikes", bikes_at_offset(-1)).filter(
        "previous_bikes IS NOT NULL"
    )
    return lagged.withColumn("change", F.expr("bikes - previous_bikes"))


def forward_fill_gaps(series: DataFrame, max_age_hours: int = 3) -> DataFrame:
    """Forward-fill gaps for up to ``max_age_hours``, never past a station's last hour."""
    gap_hours = F.coalesce(
        F.lead("hour").over(station_hour_window()) - F.col("hour") - 1, F.lit(0)
    )
    fill_ranges = series.withColumn(
        "reach", F.least(gap_hours, F.lit(max_age_hours)).cast("int")
    )
    return fill_ranges.withColumn(
        "age_hours", F.expr("explode(sequence(0, reach))")
    ).select(
        *STATION_KEY,
        clock.from_epoch_hour(F.expr("hour + age_hours")).alias("hour_match"),
        "bikes",
        "age_hours",
    )


def find_empty_periods(series: DataFrame) -> DataFrame:
    """Find periods of consecutive hours with no bikes, with the following hour's bike count."""
    empty_hours = series.withColumn("next_bikes", bikes_at_offset(1)).filter(
        "bikes = 0"
    )
    # Gaps and islands: hour minus row number is constant across consecutive empty hours.
    with_period_id = empty_hours.withColumn(
        "stretch", F.col("hour") - F.row_number().over(station_hour_window())
    )
    return (
        with_period_id.groupBy(*STATION_KEY, "stretch")
        .agg(
            F.min("hour_match").alias("first_hour"),
            F.max("hour_match").alias("last_hour"),
            F.count("*").alias("hour_count"),
            F.max_by("next_bikes", "hour").alias("bikes_after"),
        )
        .drop("stretch")
    )


def find_unchanged_periods(readings: DataFrame, min_hours: int = 12) -> DataFrame:
    """Find periods of at least ``min_hours`` consecutive hours with the same positive bike count.

    ``closed_hours`` distinguishes a closed station from one that was open but stuck.
    """
    series = station_hours(readings, closed=is_closed())
    flagged = series.withColumn(
        "moved", ~bikes_at_offset(-1).eqNullSafe(F.col("bikes"))
    )
    return (
        flagged.withColumn("stretch", F.count_if("moved").over(station_hour_window()))
        .groupBy(*STATION_KEY, "stretch")
        .agg(
            F.min("hour_match").alias("first_hour"),
            F.max("hour_match").alias("last_hour"),
            F.count("*").alias("hour_count"),
            F.max("bikes").alias("bikes"),
            F.count_if("closed").alias("closed_hours"),
        )
        .filter((F.col("hour_count") >= min_hours) & (F.col("bikes") > 0))
        .drop("stretch")
    )


def lost_pickups(readings: DataFrame, time_zone: str = clock.LOCAL_ZONE) -> DataFrame:
    """Return pickups and estimated lost pickups for each station that ran empty while open.

    Each hour that began empty is imputed with the station's mean pickups over hours that began
    with bikes, for the same local hour and day type (weekday or weekend). ``unknown_hours`` have no
    such baseline and contribute nothing, so the estimate is biased low.

    Two kinds of hour are counted but excluded from the estimate: ``closed_hours`` began or ended
    closed, and ``implausible_hours`` began or ended with more bikes than the station's capacity
    (or twice its median ``places`` if capacity is unknown).
    """
    series = station_hours(
        readings, closed=is_closed(), capacity=F.col("capacity"), places=places()
    )
    median_places = F.median("places").over(Window.partitionBy(STATION_ORDER))
    max_plausible_bikes = F.when(F.col("capacity") > 0, F.col("capacity")).otherwise(
        2 * median_places
    )
    flagged = series.withColumn(
        "implausible", (F.col("bikes") > max_plausible_bikes).eqNullSafe(True)
    )
    interval_flags = {
        flag: F.col(flag) | F.lag(flag).over(station_hour_window())
        for flag in ("closed", "implausible")
    }
    bucket_totals = (
        compute_hourly_changes(flagged.withColumns(interval_flags))
        .withColumn("counts", F.expr("NOT (closed OR implausible)"))
        .groupBy(
            *STATION_KEY,
            clock.hour_in("hour_match", time_zone),
            clock.is_weekend_in("hour_match", time_zone),
        )
        .agg(
            F.expr("count_if(counts AND previous_bikes = 0) AS empty"),
            F.expr("count_if(counts AND previous_bikes > 0) AS stocked"),
            F.expr("sum(if(counts, double(greatest(-change, 0)), 0)) AS taken"),
            F.expr("count_if(closed) AS closed"),
            F.expr("count_if(implausible AND NOT closed) AS implausible"),
        )
    )
    station_totals = bucket_totals.groupBy(STATION_KEY).agg(
        F.sum("empty").alias("empty_hours"),
        F.expr("sum(if(stocked = 0, empty, 0)) AS unknown_hours"),
        F.sum("closed").alias("closed_hours"),
        F.sum("implausible").alias("implausible_hours"),
        F.sum("taken").alias("pickups"),
        F.expr("sum(if(stocked = 0, 0, empty * taken / stocked)) AS lost_pickups"),
    )
    return station_totals.filter("empty_hours > 0")


def compute_daily_flows(
    series: DataFrame, time_zone: str = clock.LOCAL_ZONE
) -> DataFrame:
    """Infer bike returns and pickups per station and local day from the hourly changes."""
    return (
        compute_hourly_changes(series)
        .groupBy(*STATION_KEY, clock.date_in("hour_match", time_zone).alias("day"))
        .agg(
            F.count("*").alias("change_count"),
            F.expr("sum(greatest(change, 0)) AS bikes_in"),
            F.expr("sum(greatest(-change, 0)) AS bikes_out"),
            F.expr("max(abs(change)) AS largest_change"),
        )
    )


def compute_hourly_profiles(
    series: DataFrame, time_zone: str = clock.LOCAL_ZONE
) -> DataFrame:
    """Compute bike count statistics per station and local hour, for weekdays and weekends."""
    bucket_columns = {
        "weekend": clock.is_weekend_in("hour_match", time_zone),
        "local_hour": clock.hour_in("hour_match", time_zone),
    }
    # Spark's median builds a hash map per group, which for small groups costs more than a sort.
    rank_window = Window.partitionBy(*STATION_ORDER, *bucket_columns).orderBy("bikes")
    full_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_middle = (
        F.abs(2 * F.row_number().over(rank_window) - F.count("*").over(full_window) - 1)
        <= 1
    )
    return (
        series.withColumns(bucket_columns)
        .withColumn("is_middle", is_middle)
        .groupBy(*STATION_KEY, *bucket_columns)
        .agg(
            F.count("*").alias("hour_count"),
            F.avg("bikes").alias("mean_bikes"),
            F.expr("avg(bikes) FILTER (WHERE is_middle) AS median_bikes"),
            F.expr("avg(int(bikes = 0)) AS empty_share"),
        )
    )


def compute_hourly_turnover(readings: DataFrame) -> DataFrame:
    """Return station counts, total turnover and weather per network and hour.

    Only stations that also have a value for the previous hour are included.
    """
    totals = (
        compute_hourly_changes(station_hours(readings))
        .groupBy(NETWORK_HOUR_KEY)
        .agg(
            F.count("*").alias("stations"),
            F.expr("sum(double(abs(change))) AS turnover"),
            F.expr("count_if(bikes = 0) AS empty_stations"),
        )
    )
    return totals.join(aggregate_hourly_conditions(readings), NETWORK_HOUR_KEY)


def aggregate_turnover_by_weather(
    readings: DataFrame, weather_codes: DataFrame, band_degrees: int = 5
) -> DataFrame:
    """Compute mean turnover and share of empty stations by weather type and temperature band."""
    band = F.try_multiply(
        F.floor(F.col("temperature") / band_degrees), F.lit(band_degrees)
    )
    return (
        with_weather_description(compute_hourly_turnover(readings), weather_codes)
        .groupBy("weather_description", band.alias("temperature_band"))
        .agg(
            F.sum("stations").alias("station_hours"),
            F.expr("sum(turnover) / sum(stations) AS mean_turnover"),
            F.expr("sum(empty_stations) / sum(stations) AS empty_share"),
        )
    )


def build_lag_features(
    readings: DataFrame, time_zone: str = clock.LOCAL_ZONE
) -> DataFrame:
    """Build lag, calendar and weather features per station-hour, with next-hour bikes as target."""
    lagged = station_hours(repartition_by_key(readings, STATION_KEY)).select(
        *STATION_KEY,
        "hour_match",
        "bikes",
        *(
            bikes_at_offset(-hours).alias(f"bikes_{hours}h_ago")
            for hours in (1, 24, 168)
        ),
        F.avg("bikes")
        .over(station_hour_window().rangeBetween(-23, 0))
        .alias("mean_24h"),
        bikes_at_offset(1).alias("bikes_next_hour"),
    )
    *feature_columns, target_column = lagged.columns
    return lagged.join(
        aggregate_hourly_conditions(readings), NETWORK_HOUR_KEY, "left"
    ).select(
        *feature_columns,
        clock.hour_in("hour_match", time_zone).alias("local_hour"),
        clock.weekday_in("hour_match", time_zone).alias("weekday"),
        "temperature",
        "weather_code",
        target_column,
    )
