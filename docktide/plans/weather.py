"""Queries on weather data and its effect on bike usage."""

from pyspark.sql import DataFrame, SparkSession

from docktide.jobs.current_state import merge_hourly_weather
from docktide.models.sensitivity import fit_weather_coefficients
from docktide.operators import series, weather
from docktide.sources.tables import read_codes, read_readings, read_table, spread
from docktide.sources.warehouse import Warehouse
from docktide.sources.weather_codes import builtin_codes


def label_weather_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every forecast weather code with its built-in label, exposing unmapped codes."""
    forecasts = read_table(spark, data_dir, "weather_snapshots")
    return weather.count_weather_codes(forecasts, builtin_codes(spark))


def upsert_hourly_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert overlapping forecasts, keeping the latest value per network and hour."""
    forecasts = spread(read_table(spark, data_dir, "weather_snapshots"))
    table = merge_hourly_weather(
        forecasts, read_codes(spark, data_dir), Warehouse.of(spark)
    )
    return table.read().drop("day")


def forecast_revisions_by_lead(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure weather forecast revisions by lead time in hours."""
    return weather.compute_revisions_by_lead_time(
        spread(read_table(spark, data_dir, "weather_snapshots"))
    )


def turnover_by_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate bike turnover and stockout frequency by weather condition and temperature."""
    return series.aggregate_turnover_by_weather(
        read_readings(spark, data_dir), read_codes(spark, data_dir)
    )


def fit_weather_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the effect of temperature (per degree) and precipitation on turnover, per network."""
    return fit_weather_coefficients(
        series.compute_hourly_turnover(read_readings(spark, data_dir))
    )
