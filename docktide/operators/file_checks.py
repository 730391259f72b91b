"""Data quality checks on landed files, for errors the transform would silently ignore."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docktide.functions import clock
from docktide.operators.runs import entry_count, get_latest_writes
from docktide.sources.schemas import (
    DOCUMENT_SCHEMAS,
    FILE_WRITE_SCHEMA,
    SNAPSHOT_KEY,
    STATION_KEY,
    STATIONS_FIELD_PATH,
)
from docktide.sources.tables import Landed, union_all

STATION_IDS = f"{STATIONS_FIELD_PATH}.station_id"


def find_invalid_files(landed: Landed) -> DataFrame:
    """Return each invalid file write with its ``kind``, first ``fault`` and JSON ``document``."""
    validated = [
        snapshots.select(
            F.lit(kind).alias("kind"),
            *FILE_WRITE_SCHEMA.names,
            (_forecast_error() if kind == "weather" else _station_list_error()).alias(
                "fault"
            ),
            F.to_json(F.struct(*DOCUMENT_SCHEMAS[kind].names)).alias("document"),
        )
        for kind, snapshots in landed.by_kind()
    ]
    return union_all(validated).filter("fault IS NOT NULL")


def _station_list_error() -> Column:
    return (
        F.when(F.isnull("data"), "unreadable")
        .when(entry_count() == 0, "no_stations")
        .when(~clock.is_valid_timestamp("metadata.collected_at"), "bad_time")
        .when(
            ~entry_count().eqNullSafe(F.col("metadata.record_count")), "count_mismatch"
        )
        .when(F.exists(STATION_IDS, F.isnull), "null_station_id")
    )


def _forecast_error() -> Column:
    label_count, temperature_count, code_count = (
        F.array_size(f"hourly.{name}")
        for name in ("time", "temperature_2m", "weather_code")
    )
    return (
        F.when(F.isnull("hourly"), "unreadable")
        .when(label_count.isNull() | (label_count == 0), "no_hours")
        .when(temperature_count.isNull() | code_count.isNull(), "missing_list")
        .when(
            (temperature_count != label_count) | (code_count != label_count),
            "uneven_lists",
        )
        .when(~F.forall("hourly.time", clock.is_readable_label), "bad_time")
    )


def find_duplicate_keys(
    info: DataFrame, weather: DataFrame, zone: str = clock.LOCAL_ZONE
) -> DataFrame:
    """Find station ids and forecast hours duplicated within a file, which cause join fan-out."""
    hours = F.transform("hourly.time", lambda label: clock.label_hour(label, zone))
    hour_text = F.substring(clock.format_local_time("key"), 1, len("YYYY-MM-DDTHH"))
    return _find_duplicates_in_files(
        info, "info", F.col(STATION_IDS), F.col("key").cast("string")
    ).unionByName(_find_duplicates_in_files(weather, "weather", hours, hour_text))


def _find_duplicates_in_files(
    files: DataFrame, kind: str, keys: Column, key_text: Column
) -> DataFrame:
    """Find duplicate keys within each row's array, so that only the duplicates are shuffled."""
    sorted_keys = files.select(
        "file_id", "network_id", F.sort_array(keys).alias("keys")
    )
    duplicates = F.filter("keys", lambda key, index: key == F.get("keys", index - 1))
    return (
        sorted_keys.select("file_id", "network_id", F.explode(duplicates).alias("key"))
        .groupBy(
            F.lit(kind).alias("kind"),
            "file_id",
            key_text.alias("join_key"),
            "network_id",
        )
        .agg((F.count("*") + 1).alias("occurrences"))
    )


def station_ids_per_snapshot(snapshots: DataFrame) -> DataFrame:
    """Return the non-null ``station_ids`` of each snapshot's latest write, skipping empty ones."""
    ids = snapshots.select(
        "file_id", "network_id", "path", F.col(STATION_IDS).alias("ids")
    )
    non_empty = get_latest_writes(ids).filter("size(ids) > 0")
    return non_empty.select(*SNAPSHOT_KEY, F.array_compact("ids").alias("station_ids"))


def find_unmatched_stations(status: DataFrame, info: DataFrame) -> DataFrame:
    """Find stations present in only one of the status and info feeds, and count affected runs."""
    status_ids = station_ids_per_snapshot(status).withColumnRenamed(
        "station_ids", "reporting"
    )
    info_ids = station_ids_per_snapshot(info).withColumnRenamed(
        "station_ids", "described"
    )
    unmatched_by_side = F.create_map(
        F.lit("status_only"),
        F.array_except("reporting", "described"),
        F.lit("info_only"),
        F.array_except("described", "reporting"),
    )
    return (
        status_ids.join(info_ids.hint("merge"), SNAPSHOT_KEY)
        .select(
            *SNAPSHOT_KEY, F.explode(unmatched_by_side).alias("side", "station_ids")
        )
        .withColumn("station_id", F.explode("station_ids"))
        .groupBy(*STATION_KEY, "side")
        .agg(
            F.count("*").alias("run_count"),
            F.min("snapshot_id").alias("first_snapshot_id"),
            F.max("snapshot_id").alias("last_snapshot_id"),
        )
    )
