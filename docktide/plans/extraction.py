"""Extraction of feed responses into raw documents, and feed health reports."""

from pyspark.sql import DataFrame, SparkSession

from docktide.jobs.extract import extract
from docktide.jobs.gates import gate_responses
from docktide.operators import feed_health
from docktide.operators.responses import summarize_documents, select_responses
from docktide.sources.tables import read_responses
from docktide.sources.warehouse import Warehouse


def extract_station_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land valid status and information responses in their envelopes; list the documents."""
    return _land_responses(spark, data_dir, "both").select(
        "network_id",
        "object_key",
        "response_id",
        "kind",
        "collected_at",
        "record_count",
    )


def extract_weather_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land valid forecast responses unmodified; list the documents."""
    return _land_responses(spark, data_dir, "weather").selectExpr(
        "network_id",
        "object_key",
        "response_id",
        "item_count AS hour_count",
        "temperature_count",
    )


def station_payload_faults(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Quarantine invalid status and information responses; report each one's first failed rule."""
    faults = _quarantine_responses(spark, data_dir, "both", strict)
    return faults.select("response_id", "network_id", "kind", "fault")


def weather_payload_faults(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Quarantine invalid forecast responses; report each one's first failed rule."""
    faults = _quarantine_responses(spark, data_dir, "weather", strict)
    return faults.select("response_id", "network_id", "fault")


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fields and JSON types observed in the station feeds."""
    return feed_health.station_field_types(read_responses(spark, data_dir))


def feed_reliability_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failed fetches per feed and day, and how many were recovered by a retry."""
    return feed_health.daily_reliability(read_responses(spark, data_dir))


def _land_responses(spark: SparkSession, data_dir: str, selector: str) -> DataFrame:
    warehouse = Warehouse.of(spark)
    extract(read_responses(spark, data_dir), warehouse, selector)
    return summarize_documents(select_responses(warehouse.raw.read(), selector))


def _quarantine_responses(
    spark: SparkSession, data_dir: str, selector: str, strict: bool
) -> DataFrame:
    responses = select_responses(read_responses(spark, data_dir), selector)
    return select_responses(
        gate_responses(responses, Warehouse.of(spark), strict).read(), selector
    )
