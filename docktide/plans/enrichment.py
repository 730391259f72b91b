"""Queries covering each entry point and option of the transform job."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from docktide.functions.paths import HOUR_PARTITION_COLUMNS
from docktide.jobs.hourly import run_hourly
from docktide.jobs.transform import CALL_REPORT_COLUMNS, Transform
from docktide.operators.enrich import JoinOptions, enrich_landed, join_coverage
from docktide.operators.stations import with_latest_description
from docktide.session import broadcast_if_small, generate_unique_name
from docktide.sources.schemas import READINGS_SCHEMA, SNAPSHOT_KEY
from docktide.sources.tables import (
    read_codes,
    read_landed,
    read_readings,
    read_responses,
    read_table,
)
from docktide.sources.warehouse import Warehouse


def enrich_snapshots(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Enrich all landed runs with station info and weather; write and return the readings."""
    warehouse = Warehouse.of(spark)
    transform = Transform(warehouse, read_codes(spark, data_dir), strict=strict)
    transform.landed_runs(read_landed(spark, data_dir))
    return warehouse.history.readings()


def hourly_extract_and_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land all three feeds as JSON and transform the complete runs; return the stored rows."""
    warehouse = Warehouse.of(spark)
    transform = Transform(warehouse, read_codes(spark, data_dir))
    run_hourly(read_responses(spark, data_dir), transform)
    return warehouse.history.readings()


def transform_given_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run transform calls with three input paths each; return the written rows with call IDs."""
    warehouse = Warehouse.of(spark, archive=read_readings(spark, data_dir))
    execution_id = generate_unique_name()
    outcomes = Transform(warehouse, read_codes(spark, data_dir)).calls(
        read_table(spark, data_dir, "transform_calls"),
        read_landed(spark, data_dir),
        execution_id,
    )
    history = warehouse.history
    written_calls = outcomes.filter("outcome = 'written'")
    written_rows = history.read_of_start(
        execution_id, history.folders_of(history.places_of(written_calls))
    )
    return written_rows.select(*READINGS_SCHEMA.names, "call_id")


def transform_call_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the transform calls; report which would write or be skipped, and why others fail."""
    calls = read_table(spark, data_dir, "transform_calls")
    warehouse = Warehouse.of(spark, archive=read_readings(spark, data_dir))
    return (
        Transform(warehouse)
        .decide(calls, read_landed(spark, data_dir))
        .select(*CALL_REPORT_COLUMNS)
    )


def backfill_date_range(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2026, 10, 23),
    last_day: date = date(2026, 10, 24),
) -> DataFrame:
    """Backfill the runs in a date range; return the appended rows with their partition columns."""
    warehouse = Warehouse.of(spark, archive=read_readings(spark, data_dir))
    transform = Transform(warehouse, read_codes(spark, data_dir))
    stored_snapshots = transform.backfill(
        read_landed(spark, data_dir), first_day, last_day
    ).stored
    appended_rows = warehouse.history.read_beside(stored_snapshots).join(
        broadcast_if_small(stored_snapshots), SNAPSHOT_KEY, "semi"
    )
    return appended_rows.select(*READINGS_SCHEMA.names, *HOUR_PARTITION_COLUMNS)


def enrich_on_utc_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich readings with forecast times parsed as UTC, as a plain cast in a UTC session would."""
    return _enrich(spark, data_dir, JoinOptions(weather_zone="UTC")).select(
        READINGS_SCHEMA.names
    )


def enrich_without_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exactly one enriched row per status entry, despite duplicate info or weather keys."""
    return _enrich(spark, data_dir, JoinOptions(fan_out=False)).select(
        *READINGS_SCHEMA.names, "position"
    )


def enrich_with_latest_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join readings to the latest known station info, so a missing file causes no data loss."""
    landed = read_landed(spark, data_dir)
    return with_latest_description(landed.status, landed.info)


def join_coverage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each run's enriched rows, and those with no matching station or weather."""
    return join_coverage(_enrich(spark, data_dir, JoinOptions()))


def _enrich(spark: SparkSession, data_dir: str, join_options: JoinOptions) -> DataFrame:
    return enrich_landed(
        read_landed(spark, data_dir), read_codes(spark, data_dir), join_options
    )
