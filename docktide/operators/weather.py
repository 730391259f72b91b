"""Weather time series: latest forecasts, forecast revisions and imputation of missing values."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docktide.functions import clock
from docktide.functions.measures import finite_or_null
from docktide.operators.flatten import (
    FILE_COLUMNS,
    explode_forecast_hours,
    with_weather_description,
)
from docktide.operators.ordering import max_row_per_key
from docktide.session import materialize
from docktide.sources.schemas import NETWORK_HOUR_KEY

# Column order determines how ties between imputation donors are broken.
WEATHER_COLUMNS = ("temperature", "weather_code", "weather_time", "weather_description")


def count_weather_codes(weather: DataFrame, weather_codes: DataFrame) -> DataFrame:
    """Count forecasts per weather code. Codes missing from the lookup have no description."""
    counts = (
        weather.select(F.explode("hourly.weather_code").alias("weather_code"))
        .filter("weather_code IS NOT NULL")
        .groupBy("weather_code")
        .agg(F.count("*").alias("forecast_count"))
    )
    labelled = with_weather_description(counts, weather_codes)
    return labelled.select("weather_code", "weather_description", "forecast_count")


def get_latest_forecasts(
    weather: DataFrame, weather_codes: DataFrame, time_zone: str = clock.LOCAL_ZONE
) -> DataFrame:
    """Return the latest forecast with a non-null temperature for each network and hour."""
    forecasts = explode_forecast_hours(weather, zone=time_zone).filter(
        "temperature IS NOT NULL"
    )
    valid_forecasts = forecasts.filter(clock.is_readable_label("weather_time"))
    latest = max_row_per_key(valid_forecasts, NETWORK_HOUR_KEY, ["file_id", "position"])
    return with_weather_description(
        latest.select(*NETWORK_HOUR_KEY, "file_id", "temperature", "weather_code"),
        weather_codes,
    )


def compute_revisions_by_lead_time(
    weather: DataFrame, time_zone: str = clock.LOCAL_ZONE
) -> DataFrame:
    """Compare each hour's earlier forecasts with its final one, grouped by lead time in hours."""
    forecasts = explode_forecast_hours(weather, [*FILE_COLUMNS, "landed_at"], time_zone)
    # Both sides of the join below reuse this, so materialize it to parse each timestamp only once.
    parsed = materialize(
        forecasts.filter(finite_or_null("temperature").isNotNull()).drop("weather_time")
    )
    valid_forecasts = parsed.filter("hour_match IS NOT NULL")
    final_forecasts = max_row_per_key(
        valid_forecasts, NETWORK_HOUR_KEY, ["file_id", "position"]
    ).select(
        *NETWORK_HOUR_KEY,
        F.struct("file_id", "temperature", "weather_code").alias("final"),
    )
    lead_hours = clock.to_epoch_hour("hour_match") - clock.to_epoch_hour("landed_at")
    with_lead_time = valid_forecasts.withColumn("lead_hours", lead_hours).filter(
        "lead_hours >= 0"
    )
    return (
        max_row_per_key(with_lead_time, ["file_id", "hour_match"], ["position"])
        .join(final_forecasts.hint("shuffle_hash"), NETWORK_HOUR_KEY)
        .filter("file_id != final.file_id")
        .groupBy("lead_hours")
        .agg(
            F.count("*").alias("pair_count"),
            F.expr("avg(abs(temperature - final.temperature)) AS mean_abs_revision"),
            F.expr("count_if(weather_code != final.weather_code) AS code_changes"),
        )
    )


def weather_condition_columns() -> dict[str, Column]:
    """Return expressions for ``temperature`` (null if not finite) and ``weather_code``."""
    return {
        "temperature": finite_or_null("temperature"),
        "weather_code": F.col("weather_code"),
    }


def aggregate_hourly_conditions(readings: DataFrame) -> DataFrame:
    """Return the maximum of each of the ``weather_condition_columns`` per network and hour."""
    max_aggregates = (
        F.max(value).alias(name) for name, value in weather_condition_columns().items()
    )
    return readings.groupBy(NETWORK_HOUR_KEY).agg(*max_aggregates)


def find_weather_donors(readings: DataFrame, max_age_hours: int) -> DataFrame:
    """Find the imputation ``donor`` for each network and hour.

    The donor is the most recent original weather record at most ``max_age_hours`` old. Previously
    imputed rows have a ``donor_hour`` and are never used as donors.
    """
    order_columns = ["snapshot_id", *WEATHER_COLUMNS]
    originals = readings.filter("weather_time IS NOT NULL AND donor_hour IS NULL")
    candidates = originals.filter(finite_or_null("temperature").isNotNull()).select(
        *NETWORK_HOUR_KEY, *order_columns
    )
    hourly_donors = max_row_per_key(
        candidates.distinct(), NETWORK_HOUR_KEY, order_columns
    )
    exploded = hourly_donors.withColumn(
        "age", F.explode(F.lit(list(range(max_age_hours + 1))))
    )
    donor = F.struct(F.col("hour_match").alias("donor_hour"), *WEATHER_COLUMNS)
    target_hour = clock.hours_after("hour_match", F.col("age")).alias("hour_match")
    return (
        exploded.select("network_id", donor.alias("donor"), target_hour)
        .groupBy(NETWORK_HOUR_KEY)
        .agg(F.max("donor").alias("donor"))
    )


def impute_missing_weather(readings: DataFrame, donors: DataFrame) -> DataFrame:
    """Return all ``readings``, filling missing weather from that hour's donor where one exists."""
    missing_weather = readings.filter("weather_time IS NULL").join(
        donors, NETWORK_HOUR_KEY, "left"
    )
    imputed = missing_weather.withColumns(
        {
            column: F.expr(f"if(donor IS NULL, {column}, donor.{column})")
            for column in (*WEATHER_COLUMNS, "donor_hour")
        }
    )
    return readings.filter("weather_time IS NOT NULL").unionByName(
        imputed.drop("donor")
    )
