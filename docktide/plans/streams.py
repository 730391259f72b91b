"""Queries that run each streaming job once over the files in the data directory."""

from pyspark.sql import DataFrame, SparkSession

from docktide.jobs.transform import Transform
from docktide.operators.responses import summarize_documents
from docktide.sources.schemas import NETWORK_HOUR_KEY, SNAPSHOT_KEY, STATION_KEY
from docktide.sources.tables import (
    read_codes,
    read_readings,
    stream_landed,
    stream_table,
)
from docktide.sources.warehouse import Warehouse
from docktide.streaming import ingestion, monitors, scoring


def stream_land_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land all three feeds as responses arrive; list the stored documents."""
    warehouse = Warehouse.of(spark)
    ingestion.land_responses(stream_table(spark, data_dir, "feed_responses"), warehouse)
    return summarize_documents(warehouse.raw.read()).select(
        "network_id", "object_key", "response_id", "kind", "item_count"
    )


def stream_enrich_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transform each run as soon as all three feeds have arrived; return the stored rows."""
    warehouse = Warehouse.of(spark)
    transform = Transform(warehouse, read_codes(spark, data_dir))
    ingestion.enrich_arrivals(stream_landed(spark, data_dir), transform)
    return warehouse.history.readings()


def stream_hourly_status_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate live bike totals per network and hour, deduplicating rewritten files."""
    status = stream_table(spark, data_dir, "status_snapshots")
    totals = monitors.total_hourly_status(status, Warehouse.of(spark))
    return totals.read().selectExpr(
        *NETWORK_HOUR_KEY,
        "file_count",
        "entry_count",
        "empty_entries",
        "total_bikes / file_count AS mean_total_bikes",
    )


def stream_empty_station_watch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each station's current bike count and, if it is empty, when the stockout began."""
    status = stream_table(spark, data_dir, "status_snapshots")
    state_table = monitors.watch_empty_stations(status, Warehouse.of(spark))
    return state_table.read().select(
        *STATION_KEY, "observed_at", "bikes", "empty_since", "stale_count"
    )


def stream_overdue_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report runs that were still incomplete after an hour, when the next run is due."""
    runs = monitors.monitor_run_arrivals(
        stream_landed(spark, data_dir), Warehouse.of(spark)
    )
    overdue_runs = runs.read().filter("overdue_kinds IS NOT NULL")
    return overdue_runs.select(
        *SNAPSHOT_KEY, "first_landed_at", "overdue_kinds", "completed_at"
    )


def stream_score_next_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the history, then forecast the next hour for each entry of arriving status files."""
    warehouse = Warehouse.of(spark)
    scoring.train_live_model(read_readings(spark, data_dir), warehouse)
    status = stream_table(spark, data_dir, "status_snapshots")
    return scoring.score_arrivals(status, warehouse).read().drop("day")
