"""Queries that read, validate, append to and maintain the history table."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docktide.functions import clock
from docktide.functions.paths import HOUR_PARTITION_COLUMNS, run_time_partition_values
from docktide.jobs import maintenance
from docktide.jobs.transform import Transform
from docktide.operators import history_checks
from docktide.operators.history_checks import snapshot_totals
from docktide.session import checkpoint
from docktide.sources.schemas import NETWORK_DAY_KEY, READINGS_SCHEMA, SNAPSHOT_KEY
from docktide.sources.tables import read_codes, read_landed, read_readings
from docktide.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)


def preview_processed_rows(
    spark: SparkSession, data_dir: str, rows: int = 10
) -> DataFrame:
    """Log the history table's schema and return a few untruncated rows."""
    readings = read_readings(spark, data_dir)
    logger.info("Columns of the processed readings:\n%s", readings.schema.treeString())
    return readings.limit(rows)


def scan_processed_day(
    spark: SparkSession, data_dir: str, day: date = date(2026, 10, 22)
) -> DataFrame:
    """Write the history partitioned by hour and read one day back, with its partition columns."""
    history = Warehouse.of(spark).history
    valid_readings = read_readings(spark, data_dir).filter(
        clock.is_valid_timestamp("collected_at")
    )
    history.append_missing(
        valid_readings.withColumns(run_time_partition_values("collected_at"))
    )
    return history.read_days(day, day).select(
        *READINGS_SCHEMA.names, *HOUR_PARTITION_COLUMNS
    )


def implausible_readings_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count readings with missing or impossible values, per network and day."""
    return history_checks.implausible_counts(read_readings(spark, data_dir))


def missing_hourly_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the gaps in each network's hourly history, which require a backfill."""
    return history_checks.hourly_gaps(read_readings(spark, data_dir))


def append_new_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the landed runs twice to a copy of the history; return totals per stored snapshot."""
    readings = read_readings(spark, data_dir)
    landed = read_landed(spark, data_dir)
    warehouse = _copy_to_warehouse(readings)
    transform = Transform(warehouse, read_codes(spark, data_dir))
    transform.landed_runs(landed)
    transform.landed_runs(landed)
    existing_snapshots = readings.select(
        *SNAPSHOT_KEY, F.lit(False).alias("appended")
    ).distinct()
    totals = snapshot_totals(warehouse.history.readings())
    return totals.join(existing_snapshots, SNAPSHOT_KEY, "left").fillna(
        {"appended": True}
    )


def replace_refetched_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reprocess stored snapshots from their current files; compare each before and after."""
    readings = read_readings(spark, data_dir)
    warehouse = _copy_to_warehouse(readings)
    transform = Transform(warehouse, read_codes(spark, data_dir))
    replaced_snapshots = maintenance.replace_snapshots(
        read_landed(spark, data_dir), transform
    )
    return (
        snapshot_totals(readings)
        .alias("before")
        .join(
            snapshot_totals(warehouse.history.readings()).alias("after"), SNAPSHOT_KEY
        )
        .join(
            replaced_snapshots.withColumn("replaced", F.lit(True)), SNAPSHOT_KEY, "left"
        )
        .selectExpr(
            *SNAPSHOT_KEY,
            "replaced IS TRUE AS replaced",
            "before.row_count AS rows_before",
            "after.row_count AS rows_after",
            "before.bikes AS bikes_before",
            "after.bikes AS bikes_after",
        )
    )


def repair_missing_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill in recent weather where a reading matched no forecast; return the updated history."""
    history = _copy_to_warehouse(read_readings(spark, data_dir)).history
    maintenance.repair_weather(history)
    return history.read().select(*READINGS_SCHEMA.names, "donor_hour")


def compact_processed_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact and deduplicate the history; compare row counts per network and day."""
    readings = read_readings(spark, data_dir)
    compacted_history = Warehouse.of(spark).history
    counts_before = checkpoint(
        history_checks.with_utc_day(readings).groupBy(NETWORK_DAY_KEY).count()
    )
    maintenance.compact_into(readings, compacted_history)
    totals_after = history_checks.daily_totals(compacted_history.readings())
    return counts_before.join(totals_after, NETWORK_DAY_KEY).selectExpr(
        *NETWORK_DAY_KEY,
        "count AS rows_before",
        "row_count AS rows_after",
        "snapshot_count",
        "bikes AS bikes_after",
    )


def _copy_to_warehouse(readings: DataFrame) -> Warehouse:
    warehouse = Warehouse.of(readings.sparkSession)
    warehouse.history.load(readings)
    return warehouse
