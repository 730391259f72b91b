"""Station history: description versions, added and removed stations, and latest readings."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docktide.functions import clock
from docktide.functions.paths import stamp_day
from docktide.operators.flatten import (
    DESCRIPTION_COLUMNS,
    explode_info_entries,
    status_entries,
)
from docktide.operators.ordering import (
    max_row_per_key,
    collapse_unchanged_periods,
    with_preceding_max,
)
from docktide.operators.runs import entry_count, get_latest_writes
from docktide.session import broadcast_if_small, checkpoint
from docktide.sources.schemas import SNAPSHOT_KEY, STATION_KEY, STATIONS_FIELD_PATH

COUNT_COLUMNS = ("num_bikes_available", "num_docks_available")

# Sort order for selecting a station's latest reading. Stored readings have a null ``file_id``, so
# landed readings win ties.
READING_ORDER = ("observed_at", "file_id", "position")


def build_description_versions(info: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of station descriptions, with each version's snapshot range.

    A version starts whenever a value differs from the station's previous record, even if it
    reverts to an earlier value. Absence from a file neither ends nor starts a version.
    """
    entries = explode_info_entries(get_latest_writes(info), SNAPSHOT_KEY).filter(
        "station_id IS NOT NULL"
    )
    deduplicated = max_row_per_key(entries, [*SNAPSHOT_KEY, "station_id"], ["position"])
    descriptions = deduplicated.withColumn(
        "description", F.struct(*DESCRIPTION_COLUMNS)
    )
    version_window = Window.partitionBy(STATION_KEY).orderBy("first_snapshot_id")
    return collapse_unchanged_periods(descriptions, STATION_KEY, "description").select(
        *STATION_KEY,
        F.row_number().over(version_window).alias("version"),
        "description.*",
        F.col("first_snapshot_id").alias("valid_from"),
        F.col("last_snapshot_id").alias("last_seen"),
        F.lead("first_snapshot_id").over(version_window).alias("valid_to"),
        "snapshot_count",
    )


def detect_roster_changes(info: DataFrame) -> DataFrame:
    """Find stations ``added`` or ``removed`` between a network's consecutive non-empty snapshots.

    Only snapshot and file ids are sorted. Station lists are then joined on ``file_id`` to avoid
    skew: a frequently polled network can spread over as many tasks as it has files.
    """
    writes = info.select(
        "file_id", "network_id", "path", entry_count().alias("entry_count")
    )
    latest_writes = get_latest_writes(writes).filter("entry_count > 0")
    files = latest_writes.select(
        *SNAPSHOT_KEY, F.struct("snapshot_id", "file_id").alias("file")
    )
    snapshot_pairs = with_preceding_max(
        files,
        "previous",
        "file",
        ["network_id"],
        ["snapshot_id"],
        stamp_day("snapshot_id"),
    )
    for side in ("file", "previous"):
        station_ids = F.array_compact(f"{STATIONS_FIELD_PATH}.station_id").alias(
            f"{side}_ids"
        )
        with_join_key = snapshot_pairs.withColumn("file_id", F.col(f"{side}.file_id"))
        snapshot_pairs = with_join_key.join(
            info.select("file_id", station_ids).hint("merge"), "file_id"
        )
    events = F.create_map(
        F.lit("added"),
        F.array_except("file_ids", "previous_ids"),
        F.lit("removed"),
        F.array_except("previous_ids", "file_ids"),
    )
    return snapshot_pairs.select(
        *SNAPSHOT_KEY,
        F.col("previous.snapshot_id").alias("previous_snapshot_id"),
        F.explode(events).alias("event", "station_ids"),
    ).select(
        *SNAPSHOT_KEY,
        F.explode("station_ids").alias("station_id"),
        "event",
        "previous_snapshot_id",
    )


def with_latest_description(status: DataFrame, info: DataFrame) -> DataFrame:
    """Join each status entry to its station's latest description as of that snapshot.

    This as-of join unions both feeds into one timeline per station and forward-fills descriptions,
    which avoids joining each reading to all of its station's earlier descriptions.
    """
    readings = status_entries(get_latest_writes(status), SNAPSHOT_KEY).select(
        *SNAPSHOT_KEY, "position", "station_id", "num_bikes_available"
    )
    description = F.struct("snapshot_id", "position", *DESCRIPTION_COLUMNS)
    descriptions = (
        explode_info_entries(get_latest_writes(info), SNAPSHOT_KEY)
        .filter("station_id IS NOT NULL")
        .select(*SNAPSHOT_KEY, "station_id", description.alias("description"))
    )
    # Null station ids never match. Salt them by snapshot to avoid a skewed partition.
    timeline = readings.unionByName(descriptions, allowMissingColumns=True).withColumn(
        "apart", F.when(F.isnull("station_id"), F.col("snapshot_id"))
    )
    # Description rows have a null ``position``, so they sort before their snapshot's readings.
    matched = with_preceding_max(
        timeline,
        "latest",
        "description",
        key=[*STATION_KEY, "apart"],
        order=["snapshot_id", "position"],
        block=stamp_day("snapshot_id"),
    )
    return matched.filter("position IS NOT NULL").select(
        *readings.columns,
        F.col("latest.snapshot_id").alias("info_snapshot_id"),
        *(f"latest.{column}" for column in DESCRIPTION_COLUMNS),
    )


def extract_observed_entries(status: DataFrame) -> DataFrame:
    """Extract entries with a station id from all writes with a valid ``observed_at`` timestamp."""
    with_observed_at = status.filter(
        clock.is_valid_timestamp("metadata.collected_at")
    ).withColumn("observed_at", clock.instant("metadata.collected_at"))
    entries = status_entries(with_observed_at, ["file_id", "network_id", "observed_at"])
    return entries.filter("station_id IS NOT NULL")


def get_latest_landed_readings(status: DataFrame) -> DataFrame:
    """Return each station's latest reading by ``READING_ORDER`` from the landed status files."""
    latest = max_row_per_key(
        extract_observed_entries(status), STATION_KEY, READING_ORDER
    )
    return latest.select(
        *STATION_KEY, *READING_ORDER, *COUNT_COLUMNS, _source_column("landed")
    )


def get_latest_stored_readings(readings: DataFrame) -> DataFrame:
    """Return each station's latest stored reading, breaking ties by most bikes, then most docks."""
    # All readings of a snapshot share one timestamp, so parse each distinct string only once.
    time_strings = readings.select("collected_at").distinct()
    parsed_times = broadcast_if_small(
        checkpoint(time_strings.withColumn("instant", clock.instant("collected_at")))
    )
    # A station has few distinct counts, so pre-aggregating leaves few rows to sort.
    aggregated = (
        readings.filter("station_id IS NOT NULL")
        .join(parsed_times, "collected_at")
        .groupBy(*STATION_KEY, *COUNT_COLUMNS)
        .agg(F.max("instant").alias("observed_at"))
    )
    latest = max_row_per_key(aggregated, STATION_KEY, ["observed_at", *COUNT_COLUMNS])
    return latest.filter("observed_at IS NOT NULL").select(
        "*",
        F.lit(None).cast("bigint").alias("file_id"),
        F.lit(None).cast("int").alias("position"),
        _source_column("stored"),
    )


def _source_column(name: str) -> Column:
    return F.lit(name).alias("source")
