"""Streaming monitors for incoming files: hourly totals, empty stations and overdue runs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docktide.functions import clock
from docktide.functions.paths import extract_path_timestamp, stamp_day
from docktide.jobs.current_state import network_shard
from docktide.operators.history_checks import with_utc_day
from docktide.operators.ordering import with_preceding_max
from docktide.operators.runs import (
    ARRIVAL_COLUMNS,
    STATUS_METADATA_COLUMNS,
    entry_count,
    build_file_index,
    first_arrival_aggregates,
)
from docktide.operators.stations import extract_observed_entries
from docktide.session import checkpoint
from docktide.sources import schemas
from docktide.sources.folder_table import PartitionedTable
from docktide.sources.schemas import (
    DATE,
    DOUBLE,
    INSTANT,
    INT,
    KINDS,
    LONG,
    NETWORK_HOUR_KEY,
    SNAPSHOT_KEY,
    STATION_KEY,
    STATIONS_FIELD_PATH,
    TEXT,
)
from docktide.sources.tables import Landed, spread
from docktide.sources.warehouse import Warehouse
from docktide.streaming.runner import (
    process_available_batches,
    upsert_state,
    union_with_stored_state,
)

# Sum bikes as doubles so that an extreme count can't overflow and fail the stream.
TOTALS_COLUMN_TYPES = {
    "file_count": LONG,
    "entry_count": LONG,
    "empty_entries": LONG,
    "total_bikes": DOUBLE,
}

SEEN_PATHS_SCHEMA = schemas.struct(network_id=LONG, path=TEXT, stamp_day=TEXT)

HOURLY_TOTALS_SCHEMA = schemas.struct(
    network_id=LONG, hour_match=INSTANT, **TOTALS_COLUMN_TYPES, batch_id=LONG, day=DATE
)

STATION_STATE_SCHEMA = schemas.struct(
    network_id=LONG,
    station_id=LONG,
    observed_at=INSTANT,
    bikes=LONG,
    empty_since=INSTANT,
    stale_count=LONG,
    batch_id=LONG,
    shard=INT,
)

RUN_ARRIVALS_SCHEMA = schemas.struct(
    network_id=LONG,
    snapshot_id=TEXT,
    **dict.fromkeys(ARRIVAL_COLUMNS, INSTANT),
    first_landed_at=INSTANT,
    overdue_kinds=TEXT,
    completed_at=INSTANT,
    batch_id=LONG,
    day=TEXT,
)

# Number of file id ranges used to sort a station's readings within a batch.
ARRIVAL_BLOCKS = 32


def total_hourly_status(status: DataFrame, warehouse: Warehouse) -> PartitionedTable:
    """Maintain hourly ``TOTALS_COLUMN_TYPES`` sums per network, using each status path's first write."""
    seen_paths = warehouse.table(
        "seen_status_paths", SEEN_PATHS_SCHEMA, ["stamp_day"], ["network_id", "path"]
    )
    totals = warehouse.table(
        "hourly_status_totals", HOURLY_TOTALS_SCHEMA, ["day"], NETWORK_HOUR_KEY
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        first_writes = batch.groupBy(SEEN_PATHS_SCHEMA.names).agg(
            F.min("file").alias("file")
        )
        new_paths = checkpoint(
            first_writes.join(
                seen_paths.read_beside(batch), seen_paths.key, "left_anti"
            )
        )
        files = new_paths.select("network_id", "file.*")
        valid_files = files.filter("hour_match IS NOT NULL AND entry_count > 0")
        updated_totals = (
            union_with_stored_state(with_utc_day(valid_files), totals)
            .groupBy(*NETWORK_HOUR_KEY, "day")
            .agg(*(F.sum(name).alias(name) for name in TOTALS_COLUMN_TYPES))
        )
        upsert_state(updated_totals, totals, batch_id)
        # Mark paths as seen last so that a replay reprocesses any whose totals weren't stored.
        seen_paths.append(new_paths)

    process_available_batches(
        _compute_file_totals(status),
        warehouse.stream_path("hourly_status_totals"),
        process_batch,
    )
    return totals


def _compute_file_totals(status: DataFrame) -> DataFrame:
    bikes_field = f"{STATIONS_FIELD_PATH}.numBikesAvailable"
    summary = F.struct(
        "file_id",
        clock.floor_to_hour(clock.instant("metadata.collected_at")).alias("hour_match"),
        F.lit(1).alias("file_count"),
        entry_count().alias("entry_count"),
        F.expr(f"size(filter({bikes_field}, count -> count = 0)) AS empty_entries"),
        F.expr(
            f"aggregate({bikes_field}, 0D, (sum, count) -> sum + greatest(count, 0)) AS total_bikes"
        ),
    )
    day = F.coalesce(stamp_day(extract_path_timestamp("path")), F.lit("none"))
    return status.select(
        "network_id", "path", day.alias("stamp_day"), summary.alias("file")
    )


def watch_empty_stations(status: DataFrame, warehouse: Warehouse) -> PartitionedTable:
    """Track each station's latest bike count and, if it is empty, when it became empty.

    Files are applied in ``file_id`` order. A reading that is no newer than the station's current
    one is stale and only increments ``stale_count``.
    """
    state_table = warehouse.table(
        "station_watch", STATION_STATE_SCHEMA, ["shard"], STATION_KEY
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        readings = checkpoint(
            extract_observed_entries(spread(batch))
            .filter("num_bikes_available >= 0")
            .groupBy(
                *STATION_KEY, "file_id", "observed_at", network_shard().alias("shard")
            )
            .agg(F.max_by("num_bikes_available", "position").alias("bikes"))
        )
        min_file_id, max_file_id = readings.agg(
            F.min("file_id"), F.max("file_id")
        ).first()
        if min_file_id is not None:
            # Treat a station's stored state as a reading that precedes the batch's first file.
            readings_with_state = union_with_stored_state(readings, state_table).fillna(
                {"file_id": min_file_id - 1}
            )
            upsert_state(
                _compute_station_state(readings_with_state, min_file_id, max_file_id),
                state_table,
                batch_id,
            )

    process_available_batches(
        status, warehouse.stream_path("station_watch"), process_batch
    )
    return state_table


def _compute_station_state(
    readings: DataFrame, min_file_id: int, max_file_id: int
) -> DataFrame:
    # The current reading is the latest of the preceding ones, with ties broken by lowest file id.
    reading = F.struct(
        "observed_at", F.bitwise_not("file_id").alias("seniority"), "bikes"
    )
    readings_with_current = with_preceding_max(
        readings.withColumn("reading", reading),
        "current",
        "reading",
        key=[*STATION_KEY, "shard"],
        order=["file_id"],
        block=F.floor(
            F.col("file_id") / ((max_file_id - min_file_id + 1) / ARRIVAL_BLOCKS)
        ),
    )
    is_stale = F.expr("(observed_at <= current.observed_at) IS TRUE")
    becomes_empty = ~is_stale & F.expr("bikes = 0 AND (current.bikes = 0) IS NOT TRUE")
    latest_reading = F.max("reading")
    last_emptied_at = F.max(
        F.when(becomes_empty, F.coalesce("empty_since", "observed_at"))
    )
    return readings_with_current.groupBy(*STATION_KEY, "shard").agg(
        latest_reading["observed_at"].alias("observed_at"),
        latest_reading["bikes"].alias("bikes"),
        F.when(latest_reading["bikes"] == 0, last_emptied_at).alias("empty_since"),
        F.sum(F.coalesce("stale_count", is_stale.cast("bigint"))).alias("stale_count"),
    )


def monitor_run_arrivals(
    streams: Landed, warehouse: Warehouse, deadline_minutes: int = 60
) -> PartitionedTable:
    """Track each run's arrival times and list late kinds in ``overdue_kinds`` (null if none).

    The deadline is measured from the first arrival of any kind. A missing kind counts as overdue
    until a file shows that it landed on time, so the result is independent of delivery order.
    """
    state_table = warehouse.table(
        "run_arrivals", RUN_ARRIVALS_SCHEMA, ["day"], SNAPSHOT_KEY
    )
    first_landed_at = F.least(*ARRIVAL_COLUMNS)
    deadline = F.unix_micros(first_landed_at) + deadline_minutes * 60_000_000
    overdue_kinds = [
        F.when(F.unix_micros(arrival) <= deadline, None).otherwise(kind)
        for kind, arrival in zip(KINDS, ARRIVAL_COLUMNS)
    ]
    all_arrived = F.forall(F.array(*ARRIVAL_COLUMNS), F.isnotnull)
    derived_columns = {
        "first_landed_at": first_landed_at,
        "overdue_kinds": F.nullif(F.concat_ws(",", *overdue_kinds), F.lit("")),
        "completed_at": F.when(all_arrived, F.greatest(*ARRIVAL_COLUMNS)),
    }

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        by_run = batch.groupBy(*SNAPSHOT_KEY, stamp_day("snapshot_id").alias("day"))
        first_arrivals = (
            union_with_stored_state(
                by_run.agg(*first_arrival_aggregates()), state_table
            )
            .groupBy(*SNAPSHOT_KEY, "day")
            .agg(*(F.min(arrival).alias(arrival) for arrival in ARRIVAL_COLUMNS))
        )
        upsert_state(first_arrivals.withColumns(derived_columns), state_table, batch_id)

    process_available_batches(
        build_file_index(streams).drop(*STATUS_METADATA_COLUMNS),
        warehouse.stream_path("run_arrivals"),
        process_batch,
    )
    return state_table
