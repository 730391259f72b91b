"""Station availability and service-level reports."""

from pyspark.sql import DataFrame, SparkSession

from docktide.operators import availability, series
from docktide.operators.hourly_values import station_hours
from docktide.partitioning import repartition_by_key
from docktide.sources.outputs import publish
from docktide.sources.schemas import STATION_KEY
from docktide.sources.tables import read_readings
from docktide.sources.warehouse import Warehouse


def network_hourly_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate bikes, docks, empty and full stations, and temperature per network and hour."""
    return availability.hourly_network_totals(read_readings(spark, data_dir))


def station_daily_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the hours per local day in which each station was empty, full or out of service."""
    return availability.daily_service(read_readings(spark, data_dir))


def most_often_empty_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten stations per network that were most often empty while open for rentals."""
    return availability.emptiest_stations(read_readings(spark, data_dir))


def map_cell_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate station occupancy by map cell and local hour of day."""
    return availability.cell_occupancy(read_readings(spark, data_dir))


def approx_active_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate renting stations per network and day, with totals from stored daily sketches."""
    sketches = availability.daily_station_sketches(read_readings(spark, data_dir))
    stored_sketches = publish(
        sketches, Warehouse.of(spark).table_path("station_sketches")
    )
    return availability.active_station_totals(stored_sketches)


def approx_occupancy_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate occupancy quantiles per network and weather condition."""
    return availability.occupancy_quantiles(read_readings(spark, data_dir))


def hourly_station_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an hourly bike count series per station, forward-filling gaps of up to three hours."""
    return series.forward_fill_gaps(
        station_hours(repartition_by_key(read_readings(spark, data_dir), STATION_KEY))
    )


def station_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each station's typical bike count by local hour, for weekdays and weekends."""
    return series.compute_hourly_profiles(station_hours(read_readings(spark, data_dir)))


def stockout_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods of consecutive hours in which a station had no bikes."""
    return series.find_empty_periods(station_hours(read_readings(spark, data_dir)))


def station_daily_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each station's daily pickups and returns from hour-to-hour changes."""
    return series.compute_daily_flows(station_hours(read_readings(spark, data_dir)))


def unusable_docks_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report docks neither free nor holding a usable bike, per station and day, for repair crews."""
    return availability.unusable_docks(read_readings(spark, data_dir))


def stuck_station_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stations with a bike count unchanged for 12+ hours, e.g. broken bikes or terminals."""
    return series.find_unchanged_periods(read_readings(spark, data_dir))


def estimate_lost_pickups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the pickups each station lost to stockouts, to rank where to add bikes."""
    return series.lost_pickups(read_readings(spark, data_dir))
