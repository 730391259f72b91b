"""Queries that flatten landed raw files, group them into runs, and validate them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docktide.jobs.gates import gate_files
from docktide.operators import feed_health, file_checks, flatten, runs
from docktide.sources.tables import (
    read_codes,
    read_landed,
    read_readings,
    read_table,
    spread,
)
from docktide.sources.warehouse import Warehouse


def flatten_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten every status file version into one row per station reading."""
    status = read_table(spark, data_dir, "status_snapshots")
    timestamped = status.withColumn("collected_at", F.col("metadata.collected_at"))
    return flatten.status_entries(
        timestamped, [*flatten.FILE_COLUMNS, "collected_at"]
    ).select(
        "file_id", "position", "network_id", *flatten.STATUS_COLUMNS, "collected_at"
    )


def flatten_station_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten every information file version into one row per station entry."""
    return flatten.explode_info_entries(
        read_table(spark, data_dir, "info_snapshots")
    ).select(
        "file_id", "position", "network_id", "station_id", *flatten.DESCRIPTION_COLUMNS
    )


def flatten_forecast_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten every forecast file version into hourly rows with a weather label and UTC hour."""
    hours = flatten.explode_forecast_hours(
        read_table(spark, data_dir, "weather_snapshots")
    )
    value_columns = ("weather_time", "hour_match", "temperature", "weather_code")
    projected = hours.select("file_id", "position", "network_id", *value_columns)
    return flatten.with_weather_description(projected, read_codes(spark, data_dir))


def snapshot_ids_and_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the snapshot ID, output partition and actual UTC hour of each status file version."""
    return runs.resolve_snapshot_ids(read_table(spark, data_dir, "status_snapshots"))


def pair_run_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each run's three files by timestamp and flag whether the run is complete."""
    return runs.assemble_runs(read_landed(spark, data_dir)).select(
        "network_id",
        "snapshot_id",
        *runs.FILE_ID_COLUMNS,
        "complete",
        "write_count",
        "ready_at"
    )


def unprocessed_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """List status snapshots missing from the history, and whether each is ready to process."""
    return runs.find_unprocessed_snapshots(
        read_landed(spark, data_dir), read_readings(spark, data_dir)
    )


def landed_file_faults(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Quarantine files that would silently drop or corrupt rows; report the reason for each."""
    quarantine = gate_files(read_landed(spark, data_dir), Warehouse.of(spark), strict)
    return quarantine.read().select("kind", "file_id", "network_id", "path", "fault")


def unmatched_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stations with a status entry but no information entry, or vice versa."""
    landed = read_landed(spark, data_dir)
    return file_checks.find_unmatched_stations(landed.status, landed.info)


def duplicate_join_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate station IDs and forecast hours within a file, which cause join fan-out."""
    landed = read_landed(spark, data_dir)
    return file_checks.find_duplicate_keys(landed.info, spread(landed.weather))


def frozen_status_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stale periods in which a status feed served the same content with new timestamps."""
    return feed_health.find_stale_periods(
        spread(read_table(spark, data_dir, "status_snapshots"))
    )


def landing_delays_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the landing latency of status files, per network and day."""
    return feed_health.daily_landing_delays(
        read_table(spark, data_dir, "status_snapshots")
    )
